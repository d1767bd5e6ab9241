"""Gradient-boosted trees over binned features.

Features are cut into a few dozen bins once. Rows that share all bins stay together in every tree, so
they are first summed into one row, exactly. Up to a few hundred thousand summed rows are trained on in one
Spark job. More of them stay in memory as blocks of arrays, and each level of a tree is one short job
that adds up the blocks' split statistics, whose size depends on the bins and the depth only.
"""

from __future__ import annotations

import math
import pickle
import sys
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import RDD, StorageLevel
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassa.session import ensure_checkpoint_dir

#: A tree is complete: node i of its splits has the children 2i+1 and 2i+2, and the last level are the values.
TREE_SCHEMA = "round int, feature array<int>, threshold array<double>, value array<double>"
BINS = 128
#: Pulls leaf values of little weight towards zero.
RIDGE = 1.0
#: The least curvature (for regression: weight) on each side of a split.
LEAST = 1.0
#: A level over this many rows takes one task about as long as Spark needs for a short job.
ROWS_PER_TASK = 500_000
#: Blocks depend on those of the tree before; after so many trees they are checkpointed.
CHECKPOINT_TREES = 25


class Loss(NamedTuple):
    """What a round of boosting needs to know about the target."""

    start: Callable[[float], float]
    slopes: Callable[[np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def _odds(mean: float) -> float:
    mean = min(max(mean, 1e-6), 1 - 1e-6)
    return math.log(mean / (1 - mean))


def _probability(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-margin))


def _logistic_slopes(weight: np.ndarray, total: np.ndarray, margin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    p = _probability(margin)
    return total - weight * p, weight * p * (1 - p)


LOGISTIC = Loss(_odds, _logistic_slopes)
SQUARED = Loss(float, lambda weight, total, margin: (total - weight * margin, weight))


def _known(name: str):
    """A feature as a double, null when it is missing or not a number."""
    value = F.col(f"`{name}`").cast("double")
    return F.when(~F.isnan(value), value)


def bin_limits(rows: DataFrame, features: Sequence[str], bins: int = BINS) -> list[list[float]]:
    """Up to `bins` ascending limits per feature, at its quantiles. The first is the lowest value."""
    shares = [i / bins for i in range(bins)]
    found = rows.agg(*[F.percentile_approx(_known(f), shares, 100 * bins).alias(f"q{i}") for i, f in enumerate(features)]).first()
    return [sorted({v for v in values or [] if math.isfinite(v)}) or [0.0] for values in found]


class Block(NamedTuple):
    """Summed rows: a row of bins per feature, and each row's weight, weighted label and prediction so far."""

    codes: np.ndarray
    weight: np.ndarray
    total: np.ndarray
    margin: np.ndarray


#: Per level of a tree, each node's feature and the last of its bins on the left.
Splits = list[tuple[np.ndarray, np.ndarray]]


class Growth:
    """The rows of a block on their way down a tree that is being grown."""

    def __init__(self, block: Block, loss: Loss):
        self.block, self.passed = block, 0
        self.slopes = loss.slopes(block.weight, block.total, block.margin)
        self.at, self.everyone = np.zeros(len(block.weight), np.int64), np.arange(len(block.weight))

    def descend(self, splits: Splits) -> np.ndarray:
        """The node of each row below all levels of `splits`."""
        codes = self.block.codes
        for feature, last in splits[self.passed:]:
            self.at = 2 * self.at + (codes[feature[self.at], self.everyone] > last[self.at])
        self.passed = len(splits)
        return self.at

    def sums(self, splits: Splits, bins: int) -> np.ndarray:
        """Slope and curve summed by feature, node of the next level and bin."""
        at, width = self.descend(splits) * bins, 2 ** len(splits)
        places = [at + code for code in self.block.codes]
        return np.array([[np.bincount(place, part, width * bins) for place in places] for part in self.slopes]) \
            .reshape(2, len(places), width, bins)

    def corrected(self, splits: Splits, value: np.ndarray) -> Block:
        """The block with the finished tree's values added to its predictions."""
        return self.block._replace(margin=self.block.margin + value[self.descend(splits)])


class LocalRows:
    """All rows in one block."""

    def __init__(self, block: Block, loss: Loss):
        self.loss, self.growth = loss, Growth(block, loss)

    def sums(self, splits: Splits, bins: int) -> np.ndarray:
        return self.growth.sums(splits, bins)

    def correct(self, splits: Splits, value: np.ndarray) -> None:
        self.growth = Growth(self.growth.corrected(splits, value), self.loss)


class SpreadRows:
    """Rows in many blocks, kept by the executors."""

    def __init__(self, blocks: RDD[Block], loss: Loss):
        self.loss, self.blocks, self.before, self.trees = loss, blocks.persist(StorageLevel.MEMORY_AND_DISK), None, 0

    def sums(self, splits: Splits, bins: int) -> np.ndarray:
        loss = self.loss
        found = sum(self.blocks.map(lambda block: Growth(block, loss).sums(splits, bins)).collect())
        if self.before is not None:  # the corrected blocks are stored by now
            self.before.unpersist()
            self.before = None
        return found

    def correct(self, splits: Splits, value: np.ndarray) -> None:
        loss, self.before = self.loss, self.blocks
        self.blocks = self.before.map(lambda block: Growth(block, loss).corrected(splits, value)) \
            .persist(StorageLevel.MEMORY_AND_DISK)
        self.trees += 1
        if self.trees % CHECKPOINT_TREES == 0:
            self.blocks.checkpoint()

    def release(self) -> None:
        for blocks in (self.before, self.blocks):
            if blocks is not None:
                blocks.unpersist()


def grow_tree(rows: LocalRows | SpreadRows, depth: int, bins: int) -> tuple[Splits, np.ndarray]:
    """The splits and leaf values of one complete tree. A node without a useful split sends every row to the left."""
    def worth(sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + RIDGE)

    splits = []
    for level in range(depth):
        width = 2**level
        left = rows.sums(splits, bins).cumsum(axis=3)
        total = left[..., -1:]
        gain = worth(left) + worth(total - left) - worth(total)
        gain[(left[1] < LEAST) | (total[1] - left[1] < LEAST)] = 0
        gain = gain.transpose(1, 0, 2).reshape(width, -1)
        best = gain.argmax(axis=1)
        useful = gain[np.arange(width), best] > 1e-9
        splits.append((np.where(useful, best // bins, 0), np.where(useful, best % bins, bins - 1)))
    feature, last = splits[-1]
    low = left[:, feature, np.arange(width), last]
    sums = np.stack([low, total[:, 0, :, 0] - low], axis=2).reshape(2, -1)
    return splits, sums[0] / (sums[1] + RIDGE)


def grow_trees(rows: LocalRows | SpreadRows, start: float, limits: list[list[float]], rounds: int, depth: int,
               rate: float) -> list[tuple[int, list[int], list[float], list[float]]]:
    """The rows of :data:`TREE_SCHEMA` of a model that begins with the constant `start`."""
    trees = [(0, [], [], [start])]
    for number in range(1, rounds + 1):
        splits, value = grow_tree(rows, depth, max(map(len, limits)) + 1)
        rows.correct(splits, rate * value)
        feature, last = (np.concatenate(part).tolist() for part in zip(*splits))
        threshold = [limits[f][b] if b < len(limits[f]) else math.inf for f, b in zip(feature, last)]
        trees.append((number, feature, threshold, (rate * value).tolist()))
    return trees


def fit_trees(rows: DataFrame, features: Sequence[str], label: str, loss: Loss, rounds: int, depth: int, rate: float,
              weight: str | None = None, bins: int = BINS, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """The trees of one model; round 0 is the constant that the others correct.

    Missing features and NaN count as lower than every value. Rows without a label or weight take no
    part; without any row the model is the constant of a mean of 0. Ties between splits go to the first
    feature, then the lowest limit. `rows` is read twice.

    Up to `rows_per_task` distinct rows of bins, the result trains anew each time it is read, so write it
    first. Beyond that, the trees are grown at once, over blocks of at most so many rows.
    """
    spark = rows.sparkSession
    ensure_checkpoint_dir(spark)
    limits = bin_limits(rows, features, bins)
    names = [f"b{i}" for i in range(len(features))]
    known = rows.select(
        *[F.coalesce(_known(f), F.lit(-math.inf)).alias(f"x{i}") for i, f in enumerate(features)],
        F.col(label).cast("double").alias("_label"), (F.col(weight).cast("double") if weight else F.lit(1.0)).alias("_weight"),
    ).dropna(subset=["_label", "_weight"])
    binned = Bucketizer(inputCols=[f"x{i}" for i in range(len(features))], outputCols=names,
                        splitsArray=[[-math.inf, *own, math.inf] for own in limits]).transform(known)
    counted = binned.groupBy(*[F.col(n).cast("int").alias(n) for n in names]).agg(
        F.sum("_weight").alias("weight"), F.sum(F.col("_weight") * F.col("_label")).alias("total")).checkpoint()
    found = counted.agg(F.count(F.lit(1)).alias("n"), F.sum("weight").alias("weight"), F.sum("total").alias("total")).first()

    def start_of(weight: float | None, total: float | None) -> float:
        return loss.start(total / weight if weight else 0.0)

    def block(frames: Iterator[pd.DataFrame], start: float | None = None) -> Block:
        """All rows of a task, predicted as `start` or, without it, by their own mean."""
        own = pd.concat([pd.DataFrame(columns=[*names, "weight", "total"], dtype=float), *frames]).sort_values(names)
        codes = np.ascontiguousarray(own[names].to_numpy(np.int16).T)
        weight, total = own["weight"].to_numpy(float), own["total"].to_numpy(float)
        return Block(codes, weight, total, np.full(len(own), start_of(weight.sum(), total.sum()) if start is None else start))

    if found["n"] <= rows_per_task:
        def fit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            own = block(frames)
            start = start_of(own.weight.sum(), own.total.sum())
            trees = grow_trees(LocalRows(own, loss), start, limits, rounds, depth, rate)
            yield pd.DataFrame(trees, columns=["round", "feature", "threshold", "value"])

        return counted.repartition(1).mapInPandas(fit, TREE_SCHEMA)

    start = start_of(found["weight"], found["total"])

    def packed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield pd.DataFrame({"block": [pickle.dumps(block(frames, start))]})

    tasks = max(math.ceil(found["n"] / rows_per_task), spark.sparkContext.defaultParallelism)
    blocks = counted.repartition(tasks, *names).mapInPandas(packed, "block binary").rdd.map(lambda row: pickle.loads(row.block))
    spread = SpreadRows(blocks, loss)
    trees = grow_trees(spread, start, limits, rounds, depth, rate)
    spread.release()
    return spark.createDataFrame(trees, TREE_SCHEMA)


def with_margin(rows: DataFrame, trees: DataFrame, features: Sequence[str], out: str) -> DataFrame:
    """`rows` with the sum of all trees' values. The trees, whose size the rounds and the depth fix, go to every task."""
    model = [(np.array(t.feature, int), np.array(t.threshold), np.array(t.value)) for t in trees.orderBy("round").collect()]
    shared = rows.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def margin(*columns: pd.Series) -> pd.Series:
        values = np.nan_to_num(np.column_stack(columns), nan=-np.inf, posinf=sys.float_info.max, neginf=-np.inf)
        result, everyone = np.zeros(len(values)), np.arange(len(values))
        for feature, threshold, value in shared.value:
            at = np.zeros(len(values), int)
            while len(feature) and at[0] < len(feature):  # all leaves are on one level
                at = 2 * at + 1 + (values[everyone, feature[at]] >= threshold[at])
            result += value[at - len(feature)]
        return pd.Series(result)

    return rows.withColumn(out, margin(*[F.col(f"`{f}`").cast("double") for f in features]))


def with_probability(rows: DataFrame, trees: DataFrame, features: Sequence[str], out: str = "score") -> DataFrame:
    """`rows` with the probability of class 1 by a model of :data:`LOGISTIC` loss."""
    return with_margin(rows, trees, features, out).withColumn(out, 1 / (1 + F.exp(-F.col(out))))
