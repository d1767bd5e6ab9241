"""Boosted trees for many yes/no labels that share a few coarse features.

Orders repeat the same region, month, weekday and quantity over and over. So the orders are first
counted per label and distinct feature values, and each label's trees are fitted on those counts:
the same trees as on single orders, from a table that hardly grows with them. Labels are fitted side
by side, one task each.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TREE_SCHEMA = "label string, round int, node int, feature int, threshold double, value double"
#: Pulls leaf values of few orders towards zero.
RIDGE = 1.0


def grow_tree(values: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, depth: int) -> np.ndarray:
    """One tree as rows (feature, threshold, value) by node; node i has the children 2i+1 and 2i+2.

    values holds a column per feature. A node without a useful split has feature -1 and its value.
    """
    nodes = np.zeros((2 ** (depth + 1) - 1, 3))
    nodes[:, 0] = -1

    def split(node: int, rows: np.ndarray) -> None:
        g, h = gradient[rows].sum(), hessian[rows].sum()
        nodes[node, 2] = g / (h + RIDGE)
        if 2 * node + 2 >= len(nodes):
            return
        best, base = (1e-9, -1, 0.0), g * g / (h + RIDGE)
        for feature in range(values.shape[1]):
            distinct, code = np.unique(values[rows, feature], return_inverse=True)
            left_g = np.bincount(code, gradient[rows]).cumsum()[:-1]
            left_h = np.bincount(code, hessian[rows]).cumsum()[:-1]
            gain = left_g**2 / (left_h + RIDGE) + (g - left_g) ** 2 / (h - left_h + RIDGE) - base
            if len(gain) and gain.max() > best[0]:
                best = (gain.max(), feature, distinct[gain.argmax()])
        if best[1] >= 0:
            nodes[node, :2] = best[1:]
            low = values[rows, best[1]] <= best[2]
            split(2 * node + 1, rows[low])
            split(2 * node + 2, rows[~low])

    split(0, np.arange(len(values)))
    return nodes


def tree_values(nodes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The value of the leaf that each row ends in."""
    at = np.zeros(len(values), int)
    while (inner := nodes[at, 0] >= 0).any():
        feature = nodes[at[inner], 0].astype(int)
        at[inner] = 2 * at[inner] + 1 + (values[inner, feature] > nodes[at[inner], 1])
    return nodes[at, 2]


def fit_labels(rows: DataFrame, features: Sequence[str], rounds: int, depth: int, rate: float,
               count: str | None = None) -> DataFrame:
    """The trees of one model per label, from rows with `label`, `y` and the (non-null) features.

    Where a row stands for several orders, `count` names the column with their number, and y is how many
    of them hold the label."""
    counted = rows.groupBy("label", *features).agg(
        F.sum(count if count else F.lit(1)).alias("n"), F.sum("y").alias("positive"))

    def fit(counts: pd.DataFrame) -> pd.DataFrame:
        values = counts[list(features)].to_numpy(float)
        n, positive = counts["n"].to_numpy(float), counts["positive"].to_numpy(float)
        start = np.log((positive.sum() + 0.5) / (n.sum() - positive.sum() + 0.5))
        odds, trees = np.full(len(counts), start), [np.array([[-1.0, 0.0, start]])]
        for _ in range(rounds):
            p = 1 / (1 + np.exp(-odds))
            tree = grow_tree(values, positive - n * p, n * p * (1 - p), depth)
            tree[:, 2] *= rate
            odds += tree_values(tree, values)
            trees.append(tree)
        return pd.concat([
            pd.DataFrame({"label": counts["label"].iloc[0], "round": i, "node": range(len(t)), "feature": t[:, 0].astype(int),
                          "threshold": t[:, 1], "value": t[:, 2]}) for i, t in enumerate(trees)])

    return counted.groupBy("label").applyInPandas(fit, TREE_SCHEMA)


def score_labels(rows: DataFrame, trees: DataFrame, features: Sequence[str]) -> DataFrame:
    """`rows` with `score`, the probability that their label holds."""
    distinct = rows.select("label", *features).distinct()
    shape = ", ".join([f"{name} {kind}" for name, kind in distinct.dtypes] + ["score double"])

    def scored(own: pd.DataFrame, model: pd.DataFrame) -> pd.DataFrame:
        values = own[list(features)].to_numpy(float)
        odds = np.zeros(len(own))
        for _, tree in model.sort_values("node").groupby("round"):
            odds += tree_values(tree[["feature", "threshold", "value"]].to_numpy(float), values)
        return own.assign(score=1 / (1 + np.exp(-odds)))

    scores = distinct.groupBy("label").cogroup(trees.groupBy("label")).applyInPandas(scored, shape)
    return rows.join(scores, ["label", *features])
