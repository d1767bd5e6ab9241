"""Hard negatives: for an anchor, the most similar vectors with another label that are clearly less similar
than a given positive.

Anchors with a similar direction share a list. In a shard of the vectors, each cluster of anchors sorts the
candidates once by the highest inner product that any direction within the cluster's widest angle can have
with them. Every member then walks down this list, and stops where the bound times its own length is below
all that it still looks for. What comes later is certain not to count.

The candidates of a shard are held in memory while the anchors stream by, cluster after cluster. So no
vector is copied for groups of anchors, and no number of anchors is too large for a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors in a shard, on average; with 1,000 components they take 250 MB.
SHARD_ROWS = 1 << 15
#: Candidates that a member looks at before it compares its bound again.
STEP = 512
#: Members that walk a list side by side.
MEMBERS = 1024
#: Anchors in a cluster, on average, and the most clusters there are.
CLUSTER_ANCHORS, CLUSTERS = 256, 256
#: Anchors that the cluster centres are fitted on. All anchors are then dealt to the nearest centre.
SAMPLE = 10_000


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Lists of numbers as rows; shorter lists are padded with zeros."""
    out = np.zeros((len(vectors), width))
    sizes = np.asarray(vectors.value_lengths(), np.int64)
    rows = np.repeat(np.arange(len(sizes)), sizes)
    out[rows, np.arange(len(rows)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = np.asarray(vectors.flatten(), float)
    return out


def directions(vectors: np.ndarray) -> np.ndarray:
    lengths = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(lengths > 0, lengths, 1)


def centres(sample: np.ndarray, n: int) -> np.ndarray:
    """Unit vectors that the sample's directions gather around."""
    units = directions(sample)
    found = units[np.linspace(0, len(units) - 1, n).astype(int)]
    for _ in range(8):
        nearest = (units @ found.T).argmax(axis=1)
        sums = np.zeros_like(found)
        np.add.at(sums, nearest, units)
        found = np.where(np.abs(sums).sum(axis=1, keepdims=True) > 0, directions(sums), found)
    return found


class Lists:
    """The `k` first entries of each of `n` lists: by falling score, then by id, then by row."""

    def __init__(self, n: int, k: int):
        self.k = k
        self.entries = np.empty(0, [("at", np.int64), ("score", float), ("id", np.int64), ("row", np.int64)])
        self.last = np.full(n, -np.inf)  # a lower score can't get in any more

    def add(self, at: np.ndarray, score: np.ndarray, ids: np.ndarray, rows: np.ndarray) -> None:
        new = np.empty(len(at), self.entries.dtype)
        new["at"], new["score"], new["id"], new["row"] = at, score, ids, rows
        both = np.concatenate([self.entries, new])
        both = both[np.lexsort((both["row"], both["id"], -both["score"], both["at"]))]
        place = np.arange(len(both)) - np.searchsorted(both["at"], both["at"])
        self.entries = both[place < self.k]
        full = both[place == self.k - 1]
        self.last[full["at"]] = full["score"]


def walk(members, own_rows, low, high, vectors, ids, rows, bound, k: int) -> np.ndarray:
    """Entries (at, score, id, row) of the first `k` candidates of each list of each member.

    low, high: (members, lists) limits of 100 times the scores that belong to a list. vectors, ids, rows: the
    candidates, by falling `bound` on their inner product with a unit vector among the members.
    """
    n_lists = low.shape[1]
    low = np.where(low <= high, low, np.inf)  # nothing to look for
    found = Lists(low.size, k)
    lengths = np.linalg.norm(members, axis=1)
    awake = np.arange(len(members))
    for start in range(0, len(vectors), STEP):
        most = lengths[awake] * bound[start]
        needed = np.maximum(low / 100, found.last.reshape(low.shape))[awake].min(axis=1)
        awake = awake[most + 1e-9 * np.abs(most) + 1e-6 >= needed]  # the slack covers rounding
        if not len(awake):
            break
        here = slice(start, start + STEP)
        scores = members[awake] @ vectors[here].T
        scores[own_rows[awake][:, None] == rows[here]] = np.nan
        for i in range(n_lists):
            who, which = np.nonzero(
                (scores >= found.last[awake * n_lists + i][:, None])
                & (100 * scores >= low[awake, i][:, None]) & (100 * scores <= high[awake, i][:, None]))
            found.add(awake[who] * n_lists + i, scores[who, which], ids[here][which], rows[here][which])
    return found.entries


def _clustered(anchors: DataFrame, width: int) -> tuple[DataFrame, np.ndarray, np.ndarray]:
    """The anchors with their cluster and their angle to its centre, the centres, and their widest angles."""
    sample = anchors.orderBy(F.xxhash64("_row")).limit(SAMPLE).select("vector").toArrow()["vector"].combine_chunks()
    n = min(CLUSTERS, max(1, -(-anchors.count() // CLUSTER_ANCHORS)), len(sample))
    found = centres(matrix(sample, width), n) if n else np.zeros((1, width))

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            likeness = directions(matrix(batch.column("vector"), width)) @ found.T
            angle = np.arccos(np.clip(likeness.max(axis=1), -1, 1))
            more = [pa.array(likeness.argmax(axis=1).astype(np.int32)), pa.array(angle)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *more], [*batch.schema.names, "cluster", "angle"])

    shape = anchors.select("*", F.lit(0).alias("cluster"), F.lit(0.0).alias("angle")).schema
    dealt = anchors.mapInArrow(nearest, shape).checkpoint()
    widest = np.zeros(len(found))
    for cluster, angle in dealt.groupBy("cluster").agg(F.max("angle")).collect():  # at most CLUSTERS rows
        widest[cluster] = angle
    return dealt, found, widest


def _searched(rows: DataFrame, anchors: DataFrame, n_shards: int, width: int, centre: np.ndarray, widest: np.ndarray,
              k: int, same_label: bool) -> DataFrame:
    """(anchor, list, id, row, score): the first `k` candidates of each anchor's lists in each shard.

    anchors have `low` and `high`, the limits of their lists' scores.
    """
    shape = ["_row", "id", "label", "vector"]
    shard = F.pmod(F.xxhash64("_row"), F.lit(n_shards)).cast("int").alias("shard")
    no_limits = F.lit(None).cast("array<double>")
    held = rows.select(shard, F.lit(-1).alias("cluster"), *shape, no_limits.alias("low"), no_limits.alias("high"))
    every = F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1))).alias("shard")
    passing = anchors.select(every, "cluster", *shape, "low", "high")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, cluster, parts = None, None, []
        for batch in batches:
            keys = np.stack([np.asarray(batch.column(i), np.int64) for i in (0, 1)], axis=1)
            for part in np.split(np.arange(len(keys)), np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1):
                if not len(part):
                    continue
                (at, kind), some = keys[part[0]], batch.slice(part[0], len(part))
                row, ids, label = (np.asarray(some.column(c), np.int64) for c in ("_row", "id", "label"))
                vectors = matrix(some.column("vector"), width)
                if at != now:
                    now, cluster, parts = at, None, []
                if kind < 0:
                    parts.append((row, ids, label, vectors))
                    continue
                if not parts:
                    continue
                if len(parts) > 1 or cluster is None:
                    parts = [tuple(map(np.concatenate, zip(*parts)))]
                rows_, ids_, labels_, vectors_ = parts[0]
                if kind != cluster:  # the shared list of this cluster
                    cluster = kind
                    lengths = np.linalg.norm(vectors_, axis=1)
                    angle = np.arccos(np.clip(directions(vectors_) @ centre[kind], -1, 1))
                    bound = lengths * np.cos(np.maximum(0, angle - widest[kind]))
                    order = np.argsort(-bound, kind="stable")
                low, high = (np.stack(some.column(c).to_numpy(zero_copy_only=False)) for c in ("low", "high"))
                for value in np.unique(label):
                    mine = order[(labels_[order] == value) == same_label]
                    members = np.flatnonzero(label == value)
                    for start in range(0, len(members), MEMBERS):
                        who = members[start:start + MEMBERS]
                        got = walk(vectors[who], row[who], low[who], high[who], vectors_[mine], ids_[mine], rows_[mine], bound[mine], k)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(x) for x in (row[who][got["at"] // low.shape[1]], got["at"] % low.shape[1], got["id"], got["row"], got["score"])],
                            ["anchor", "list", "id", "row", "score"])

    together = held.union(passing).repartition(n_shards, "shard").sortWithinPartitions("shard", "cluster")
    first = Window.partitionBy("anchor", "list").orderBy(F.desc("score"), "id", "row")
    found = together.mapInArrow(search, "anchor long, list long, id long, row long, score double")
    return found.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, n_positives: int = 5, n_negatives: int = 10, low_percent: int = 30,
                   high_percent: int = 90) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    vectors: (id long, label, vector, is_anchor boolean). Scores are inner products; higher ones come
    first, ties by the smaller id. An anchor's positives are the first `n_positives` other rows of its
    label. For each of them come the first `n_negatives` rows of other labels whose score is from
    `low_percent` to `high_percent` percent of the positive's. With fewer, all are returned.

    Rows without an id or label, and vectors that are null or hold null or non-finite components, take no
    part. Shorter vectors count as padded with zeros. Rows that repeat an id are rows of their own. Scores
    are exact for whole numbers with products up to 2^46. Empty tables give an empty result.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = vectors.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & finite)
    rows = usable.select(F.monotonically_increasing_id().alias("_row"), "id", F.xxhash64("label").alias("label"),
                         "vector", F.coalesce("is_anchor", F.lit(False)).alias("is_anchor")).checkpoint()
    n_rows, width = rows.agg(F.count("_row"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    n_shards = max(1, -(-n_rows // SHARD_ROWS))
    anchors, centre, widest = _clustered(rows.where("is_anchor").drop("is_anchor"), width)

    def search(asking: DataFrame, k: int, same_label: bool) -> DataFrame:
        return _searched(rows, asking, n_shards, width, centre, widest, k, same_label)

    no_limit = [F.array(F.lit(sign * float("inf"))).alias(name) for sign, name in ((-1, "low"), (1, "high"))]
    positives = search(anchors.select("*", *no_limit), n_positives, True).groupBy(F.col("anchor").alias("_row")).agg(
        F.sort_array(F.collect_list(F.struct("rank", "id", "score"))).alias("positives"))  # n_positives at most

    def limits(percent: int, none: float) -> Column:
        """A limit for each of `n_positives` lists, also where there are fewer positives."""
        places = F.sequence(F.lit(0), F.lit(n_positives - 1))
        return F.transform(places, lambda i: F.coalesce(F.get("positives", i)["score"] * percent, F.lit(none)))

    known = anchors.join(positives, "_row").withColumns(
        {"low": limits(low_percent, float("inf")), "high": limits(high_percent, float("-inf"))}).checkpoint()
    negatives = search(known.drop("positives"), n_negatives, False)
    named = known.select(F.col("_row").alias("anchor"), F.col("id").alias("anchor_id"), "positives")
    positive = F.get("positives", F.col("list").cast("int"))
    return negatives.withColumnsRenamed({"id": "negative_id", "score": "negative_score"}).join(named, "anchor").select(
        "anchor_id", positive["id"].alias("positive_id"), "rank", "negative_id",
        positive["score"].alias("positive_score"), "negative_score")
