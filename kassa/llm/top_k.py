"""Exact search for the vectors with the highest inner products.

Vectors are dealt to shards of bounded size, queries to blocks. For a shard and a block, one task
builds a ball tree over the shard and searches it by branch and bound: the inner product of a query
with any member of a ball is at most query . center + |query| * radius, so a node whose bound lies
under the query's k-th best score so far is skipped with all that is below it. Leaves come in the
order of their bounds.

Each query first searches one shard. The k-th score found there goes along to all other shards,
which then skip most nodes from the start.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Vectors in a shard and queries in a block, on average. Both fit in a task's memory many times.
SHARD_ROWS = 8192
BLOCK_ROWS = 2048
LEAF_ROWS = 256


class Ball(NamedTuple):
    """A node of a ball tree over rows of a matrix."""

    rows: np.ndarray
    center: np.ndarray
    radius: float
    children: tuple[Ball, ...]


def ball_tree(vectors: np.ndarray, rows: np.ndarray) -> Ball:
    """Halves the rows along the line between two far-apart ones until few are left."""
    own = vectors[rows]
    center = own.mean(axis=0)
    away = np.linalg.norm(own - center, axis=1)
    children: tuple[Ball, ...] = ()
    if len(rows) > LEAF_ROWS and away.max() > 0:
        one = own[away.argmax()]
        other = own[np.linalg.norm(own - one, axis=1).argmax()]
        order = np.argsort(own @ (one - other), kind="stable")
        half = len(rows) // 2
        children = tuple(ball_tree(vectors, rows[part]) for part in (order[:half], order[half:]))
    return Ball(rows, center, float(away.max()), children)


def search(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, floors: np.ndarray, k: int):
    """(scores, ids) of each query's `k` best rows, best first, ties to smaller ids; missing ones are -inf.

    floors: a score for each query under which nothing counts.
    """
    best = np.full((len(queries), k), -np.inf)
    whose = np.full((len(queries), k), np.iinfo(np.int64).max)
    lengths = np.linalg.norm(queries, axis=1)
    leaves: list[Ball] = []
    bounds: list[np.ndarray] = []

    def descend(node: Ball, alive: np.ndarray) -> None:
        # The slack covers rounding, so that no bound is too low.
        bound = queries @ node.center + lengths * node.radius
        bound = np.where(alive, bound + 1e-9 * np.abs(bound) + 1e-6, -np.inf)
        alive = bound >= floors
        if not alive.any():
            return
        if node.children:
            for child in node.children:
                descend(child, alive)
        else:
            leaves.append(node)
            bounds.append(np.where(alive, bound, -np.inf))

    descend(ball_tree(vectors, np.arange(len(ids))), np.ones(len(queries), bool))
    if not leaves:
        return best, whose
    bound = np.stack(bounds, axis=1)
    order = np.argsort(-bound, axis=1, kind="stable")
    for step in range(len(leaves)):
        leaf = order[:, step]
        ahead = bound[np.arange(len(queries)), leaf]
        alive = np.flatnonzero((ahead >= np.maximum(floors, best[:, -1])) & (ahead > -np.inf))
        if not len(alive):
            break
        for n in np.unique(leaf[alive]):
            who, rows = alive[leaf[alive] == n], leaves[n].rows
            scores = queries[who] @ vectors[rows].T
            scores[ids[rows][None, :] == query_ids[who][:, None]] = -np.inf
            scores = np.concatenate([best[who], scores], axis=1)
            named = np.concatenate([whose[who], np.broadcast_to(ids[rows], (len(who), len(rows)))], axis=1)
            top = np.lexsort((named, -scores), axis=1)[:, :k]
            best[who], whose[who] = np.take_along_axis(scores, top, 1), np.take_along_axis(named, top, 1)
    return best, whose


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width))
    for row, vector in enumerate(vectors):
        out[row, :len(vector)] = vector
    return out


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's `k` highest inner products with other vectors.

    vectors, queries: (vec_id long, vector array<double>). A query's own id is no candidate. Ties go to
    the smaller id; with fewer than `k` candidates all are returned. Vectors that are null or hold null
    or non-finite components, and rows without an id, take no part. Shorter vectors count as padded
    with zeros. Rows that repeat an id are vectors of their own. Scores are exact for whole numbers
    with products up to 2^53. Empty tables give an empty result.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & finite
    vectors = vectors.where(usable).select("vec_id", F.col("vector").cast("array<double>"))
    queries = queries.where(usable).select(
        F.col("vec_id").alias("query_id"), F.col("vector").cast("array<double>").alias("query"))
    n_shards = max(1, -(-vectors.count() // SHARD_ROWS))
    n_blocks = max(1, -(-queries.count() // BLOCK_ROWS))
    dealt = vectors.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(n_shards)).cast("int"))
    asked = queries.withColumn("home", F.pmod(F.xxhash64("query_id"), F.lit(n_shards)).cast("int")).withColumn(
        "block", F.pmod(F.xxhash64(F.lit(1), "query_id"), F.lit(n_blocks)).cast("int"))

    def found(rows: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or asking.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64"})
        width = max(rows["vector"].map(len).max(), asking["query"].map(len).max())
        scores, ids = search(
            rows["vec_id"].to_numpy(), _matrix(rows["vector"], width), asking["query_id"].to_numpy(),
            _matrix(asking["query"], width), asking["floor"].to_numpy(), k)
        who, place = np.nonzero(scores > -np.inf)
        return pd.DataFrame({"query_id": asking["query_id"].to_numpy()[who], "vec_id": ids[who, place], "score": scores[who, place]})

    shape = "query_id long, vec_id long, score double"
    no_floor = F.lit(float("-inf")).alias("floor")
    # Each query at home: a shard with its share of the queries.
    at_home = asked.select("query_id", "query", F.col("home").alias("shard"), "block", no_floor)
    all_blocks = F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("block")
    spread = dealt.select("vec_id", "vector", "shard", all_blocks)

    def searched(asking: DataFrame) -> DataFrame:
        return spread.groupBy("shard", "block").cogroup(asking.groupBy("shard", "block")).applyInPandas(found, shape)

    first = searched(at_home).checkpoint()
    # With fewer than k at home, anything counts elsewhere.
    floors = first.groupBy("query_id").agg(
        F.when(F.count("score") >= k, F.min("score")).otherwise(float("-inf")).alias("floor"))
    others = F.filter(F.sequence(F.lit(0), F.lit(n_shards - 1)), lambda s: s != F.col("home"))
    elsewhere = asked.join(floors, "query_id", "left").select(
        "query_id", "query", F.explode(others).alias("shard"), "block",
        F.coalesce("floor", F.lit(float("-inf"))).alias("floor"))
    everything = first.union(searched(elsewhere)) if n_shards > 1 else first
    best = F.slice(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("less"), "vec_id"))), 1, k)
    # A list holds at most k rows of each shard that beat the query's floor.
    return everything.groupBy("query_id").agg(best.alias("best")).select("query_id", F.posexplode("best")).select(
        "query_id", (F.col("pos") + 1).alias("rank"), "col.vec_id", (-F.col("col.less")).alias("score"))
