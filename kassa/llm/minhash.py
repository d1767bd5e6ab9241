"""Near-duplicate documents by min-max hashing of their sets of word shingles.

1. Every permutation of the shingles gives two signature values, its minimum and its maximum, so half
   as many hashes are evaluated as values are kept. Bands of values make buckets. Documents with equal
   sets are one node by then.
2. Nodes that shared buckets connect, directly or over others, form a block. Blocks are dealt to cells
   with a bounded number of shingles, and only there the whole sets are compared. A cell takes one
   document after another as pivot and stops once all others are linked with each other, so a group of
   near-copies costs about one pass and no list of its pairs.
3. A block of several cells is dealt twice, in different ways, which links its parts over the members
   they share. What then is not in the block's largest group meets all of the block, cell by cell.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kassa.llm.components import connected_components
from kassa.llm.text import text_key

#: Signature values in a band. More of them make fewer false candidates and need more bands.
BAND_VALUES = 6
#: Chance that a pair exactly at the threshold shares no band.
MISSED = 1e-7
#: Shingles in a cell, on average: about a megabyte of sets.
CELL_SHINGLES = 1 << 17

ODD = np.uint64(0x9E3779B97F4A7C15)


def _mixed(values: np.ndarray, more: np.ndarray) -> np.ndarray:
    """Folds `more` into running hashes."""
    values = (values ^ more) * ODD
    return values ^ values >> np.uint64(31)


def shingle_set(text: str | None, shingle_words: int) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct word shingles. A text with fewer words is one shingle."""
    words = (text or "").encode().lower().split()  # bytes: only A-Z and ASCII white space count
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    width = min(shingle_words, len(words))
    shingles = np.full(len(words) - width + 1 if words else 0, width, np.uint64)
    for i in range(width):
        shingles = _mixed(shingles, hashes[i:i + len(shingles)])
    return np.unique(shingles)


def band_count(min_percent: int) -> int:
    """Bands that leave a pair at the threshold a chance of `MISSED` to share none; an even number."""
    return 2 * math.ceil(math.log(MISSED) / math.log1p(-((min_percent / 100) ** BAND_VALUES + 1e-12)) / 2)


class MinMaxBands:
    """Turns a set of shingle hashes into the keys of its bands."""

    def __init__(self, bands: int):
        draws = [xxhash.xxh32_intdigest(str(i)) for i in range(bands * BAND_VALUES)]
        self.factors = np.array(draws[::2], np.uint32) | np.uint32(1)
        self.shifts = np.array(draws[1::2], np.uint32)
        self.bands = np.arange(bands, dtype=np.uint64)

    def keys(self, shingles: np.ndarray) -> np.ndarray:
        small = (shingles >> np.uint64(32)).astype(np.uint32)
        low, high = ~np.zeros_like(self.shifts), np.zeros_like(self.shifts)
        for start in range(0, len(small), 1024):
            placed = small[start:start + 1024, None] * self.factors + self.shifts
            np.minimum(low, placed.min(axis=0), out=low)
            np.maximum(high, placed.max(axis=0), out=high)
        # Minima and maxima of one permutation come into different bands.
        values = np.concatenate([low, high]).astype(np.uint64).reshape(-1, BAND_VALUES)
        keys = self.bands
        for i in range(BAND_VALUES):
            keys = _mixed(keys, values[:, i])
        return keys.view(np.int64)


def signatures(docs: DataFrame, shingle_words: int, bands: int, id_col: str, text_col: str) -> DataFrame:
    """(id, text_key, n_shingles, node, bands) of every row; node is a hash of the whole set."""

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        minmax = MinMaxBands(bands)
        for batch in batches:
            sets = [shingle_set(x.as_py(), shingle_words) for x in batch.column(2)]
            nodes = np.array([xxhash.xxh3_64_intdigest(s) for s in sets], np.uint64).view(np.int64)
            keys = [minmax.keys(s) if len(s) else np.empty(0, np.int64) for s in sets]
            ends = np.cumsum([0, *map(len, keys)])
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.empty(0, np.int64), *keys])))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([len(s) for s in sets], pa.int64()), pa.array(nodes), lists],
                [id_col, "text_key", "n_shingles", "node", "bands"])

    shape = [(name, T.LongType()) for name in ("text_key", "n_shingles", "node")] + [("bands", T.ArrayType(T.LongType()))]
    schema = T.StructType([docs.schema[id_col], *[T.StructField(*x) for x in shape]])
    return docs.select(id_col, text_key(F.col(text_col)).alias("text_key"), text_col).mapInArrow(signed, schema)


def linking_pairs(sets: list[np.ndarray], labels: np.ndarray, min_percent: int) -> list[tuple[int, int]]:
    """Pairs of similar sets that, with `labels`, connect all sets which chains of similar pairs connect.

    labels: sets with equal labels are known to be connected. No set is empty.
    """
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    starts = np.cumsum(sizes) - sizes
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    in_pivot = np.zeros(codes.max() + 1, bool)
    label, waiting = labels.copy(), np.ones(len(sets), bool)
    found: list[tuple[int, int]] = []
    while True:
        names, members = np.unique(label[waiting], return_counts=True)
        if len(names) < 2:  # all pairs left are connected
            return found
        pivot = int(np.flatnonzero(waiting & (label == names[members.argmin()]))[0])
        own = codes[starts[pivot]:starts[pivot] + sizes[pivot]]
        in_pivot[own] = True
        shared = np.add.reduceat(in_pivot[codes], starts, dtype=np.int64)
        in_pivot[own] = False
        waiting[pivot] = False
        alike = (100 * shared >= min_percent * (sizes + sizes[pivot] - shared)) & (label != label[pivot])
        for other in np.unique(label[alike], return_index=True)[1]:
            found.append((pivot, int(np.flatnonzero(alike)[other])))
        label[np.isin(label, label[alike])] = label[pivot]


def _links(members: DataFrame, min_percent: int) -> DataFrame:
    """(a, b) links found in the cells of `members` (cell, block, node, label, shingles)."""

    def compared(cell: pa.Table) -> pa.Table:
        block, node, label = (cell.column(c).to_numpy() for c in ("block", "node", "label"))
        shingles = cell.column("shingles")
        order = np.argsort(block, kind="stable")
        links = [np.empty((0, 2), np.int64)]
        for rows in np.split(order, np.flatnonzero(np.diff(block[order])) + 1):
            sets = [np.frombuffer(shingles[int(i)].as_buffer(), np.uint64) for i in rows]
            pairs = np.array(linking_pairs(sets, label[rows], min_percent), np.int64).reshape(-1, 2)
            links.append(node[rows[pairs]])
        a, b = np.concatenate(links).T
        return pa.table({"a": a, "b": b})

    columns = members.select("cell", "block", "node", "label", "shingles")
    return columns.groupBy("cell").applyInArrow(compared, "a long, b long").where("a <> b")


def _parts(weight: Column) -> Column:
    return F.greatest(F.lit(1), F.ceil(weight / CELL_SHINGLES)).cast("int")


def _dealt(parts: str, seed: int = 0) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), "node"), F.col(parts)).cast("int")


def _blocks(signed: DataFrame) -> DataFrame:
    """(node, block) of the nodes that share a bucket with another."""
    keyed = signed.select("node", F.explode("bands").alias("bucket"))
    shared = keyed.groupBy("bucket").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first < last")
    stars = keyed.join(shared, "bucket").select(F.col("first").alias("a"), F.col("node").alias("b"))
    return connected_components(stars).withColumnRenamed("root", "block")


def _with_sets(docs: DataFrame, members: DataFrame, shingle_words: int, id_col: str, text_col: str) -> DataFrame:
    """`members` with the shingles of each node, read again from the one text that stands for it."""

    def again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(x.as_py(), shingle_words).tobytes() for x in batch.column(0)]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(sets, pa.binary())], [*batch.schema.names[1:], "shingles"])

    texts = docs.select(F.col(text_col).alias("_text"), text_key(F.col(text_col)).alias("text_key"), F.xxhash64(id_col).alias("id_key"))
    # Rows equal in id and text would give the same set again.
    joined = texts.join(members, ["text_key", "id_key"]).dropDuplicates(["text_key", "id_key"])
    kept = [f for f in members.schema.fields if f.name not in ("text_key", "id_key")]
    schema = T.StructType([*kept, T.StructField("shingles", T.BinaryType())])
    return joined.select("_text", *[f.name for f in kept]).mapInArrow(again, schema)


def near_links(docs: DataFrame, signed: DataFrame, shingle_words: int, min_percent: int, id_col: str, text_col: str) -> DataFrame:
    """(node, root) of all nodes that a chain of similar pairs connects with another."""
    one_text = F.min(F.struct("text_key", F.xxhash64(id_col).alias("id_key")))
    texts = signed.groupBy("node").agg(one_text.alias("one"), F.max("n_shingles").alias("n_shingles"))
    blocks = _blocks(signed)
    members = blocks.join(texts, "node").select("node", "block", "n_shingles", "one.*").checkpoint()
    sizes = members.groupBy("block").agg(_parts(F.sum("n_shingles")).alias("parts"))
    with_sets = _with_sets(docs, members.join(sizes, "block"), shingle_words, id_col, text_col).checkpoint()
    # Small blocks share cells, large ones have several to themselves.
    total = members.agg(_parts(F.coalesce(F.sum("n_shingles"), F.lit(0)))).first()[0]
    together = F.array(F.pmod(F.xxhash64("block"), F.lit(total)))
    apart = F.array(*[F.xxhash64(F.lit(seed), "block", _dealt("parts", seed)) for seed in (0, 1)])
    cells = with_sets.withColumn("cell", F.explode(F.when(F.col("parts") == 1, together).otherwise(apart)))
    links = _links(cells.withColumn("label", F.col("node")), min_percent).checkpoint()
    roots = connected_components(links)

    large = with_sets.where("parts > 1")
    if large.isEmpty():
        return roots
    labelled = large.join(roots.withColumnRenamed("root", "label"), "node", "left").withColumn("label", F.coalesce("label", "node"))
    groups = labelled.groupBy("block", "label").agg(F.count("node").alias("size"))
    largest = groups.groupBy("block").agg(F.max_by("label", F.struct("size", "label")).alias("largest"))
    placed = labelled.join(largest, "block")
    strays = placed.where("label <> largest")
    n_strays = strays.groupBy("block").agg(_parts(F.sum("n_shingles")).alias("stray_parts"))
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.col(parts) - 1))
    shape = ["block", "node", "label", "shingles"]
    # Every stray meets every member of its block in one cell.
    columns = placed.join(n_strays, "block").select(*shape, _dealt("parts").alias("row"), every("stray_parts").alias("column"))
    rows = strays.join(n_strays, "block").select(*shape, every("parts").alias("row"), _dealt("stray_parts", 2).alias("column"))
    met = columns.union(rows).withColumn("cell", F.xxhash64("block", "row", "column"))
    return connected_components(links.union(_links(met, min_percent)))


def near_duplicates(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id, n_shingles, component_id) of every row of `docs`; component_id is the smallest id that can be
    reached over pairs whose sets share at least `min_percent` percent of their union.

    Words are lower-cased (A-Z) and cut at ASCII white space. A text with fewer words than a shingle is
    one shingle. Null, empty and blank texts have no shingles and are linked with nothing: their
    component_id is their own id. A null id becomes a component_id only if its component has no other.
    Rows that repeat an id are kept, each with its own text. An empty table gives an empty result. Other
    columns are ignored.
    """
    hashed = signatures(docs, shingle_words, band_count(min_percent), id_col, text_col).checkpoint()
    signed = hashed.where("n_shingles > 0")
    roots = near_links(docs, signed, shingle_words, min_percent, id_col, text_col)
    firsts = signed.groupBy("node").agg(F.min(id_col).alias("first"))
    grouped = firsts.join(roots, "node", "left").select("node", "first", F.coalesce("root", "node").alias("root"))
    smallest = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    named = grouped.join(smallest, "root").select("node", "component_id")
    found = signed.join(named, "node").select(id_col, "n_shingles", "component_id")
    return found.union(hashed.where("n_shingles = 0").select(id_col, "n_shingles", F.col(id_col).alias("component_id")))
