"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

A fingerprint bit is 1 if it is set in over half of the document's shingle hashes, so texts that
share most shingles get fingerprints a few bits apart. Finding all pairs within `radius` bits takes
three steps:

1. Cut the 64 bits into `radius` + 2 blocks. Two fingerprints within the radius agree on at least
   two whole blocks, so they meet in the bucket of some pair of blocks. Copies are one fingerprint
   by then, and a bucket with a single fingerprint is left out.
2. Deal an oversized bucket into chunks, and compare chunk with chunk in separate tasks. No bucket
   is too large for a task, and no pair is left out.
3. Compare bit by bit instead of pair by pair. The members of a bucket lie in the lanes of 64-bit
   words, one word per bit plane, so one XOR compares a fingerprint with 64 others. Carry-save
   counters add up the differing bits of all lanes at once, and a word is abandoned as soon as all
   of its lanes exceed the radius.

Tasks emit the links of a spanning tree rather than all pairs, and the links' connected components
are the groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kassa.llm.components import connected_components
from kassa.llm.text import text_key

BITS = 64
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)
#: Fingerprints in one chunk of an oversized bucket; a task compares two chunks at a time.
CHUNK = 4096
#: Comparisons of a fingerprint with a word of 64 others that are held in memory at once.
HELD = 1 << 18


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The signed 64-bit SimHash of a whole text; 0 for a text without words."""
    words = (text or "").encode().lower().split()  # bytes: only A-Z and ASCII white space count
    if not words:
        return 0
    runs = [words[i:] for i in range(shingle_words)] if len(words) >= shingle_words else [[w] for w in words]
    ones = np.zeros(BITS, np.int64)
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, zip(*runs)), iter(lambda: 42, None))
    n = max(1, len(words) - shingle_words + 1)
    for start in range(0, n, 1 << 16):
        some = np.fromiter(hashes, np.uint64, min(1 << 16, n - start))
        ones += np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, fingerprint, text_key) of every row; texts are lower-cased (A-Z) and read whole."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(x.as_py(), shingle_words) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64()), batch.column(2)], [id_col, "fingerprint", "text_key"])

    schema = T.StructType([docs.schema[id_col], T.StructField("fingerprint", T.LongType()), T.StructField("text_key", T.LongType())])
    return docs.select(id_col, text_col, text_key(F.col(text_col)).alias("text_key")).mapInArrow(hashed, schema)


def bucket_keys(fingerprint: Column, radius: int) -> Column:
    """A key for each pair of blocks: the pair's number above the bits of both blocks."""
    edges = [BITS * i // (radius + 2) for i in range(radius + 3)]

    def block(i: int) -> Column:
        low, width = edges[i], edges[i + 1] - edges[i]
        return F.shiftrightunsigned(fingerprint, low).bitwiseAND(F.lit((1 << width) - 1))

    widest = max(b - a for a, b in zip(edges, edges[1:]))
    pairs = enumerate(combinations(range(radius + 2), 2))
    return F.array(*[
        F.shiftleft(F.lit(k).cast("long"), 2 * widest).bitwiseOR(F.shiftleft(block(i), widest)).bitwiseOR(block(j))
        for k, (i, j) in pairs
    ])


def near_in_groups(members: np.ndarray, sizes: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all fingerprints of a group which chains of pairs within `radius` connect.

    members: unsigned fingerprints, group after group; sizes: how many each group has.
    """
    n_words = -(-sizes // 64)
    first_word = np.cumsum(n_words) - n_words
    group = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(members)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    word, lane = first_word[group] + place // 64, (place % 64).astype(np.uint64)
    starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
    planes = np.stack([
        np.bitwise_or.reduceat((members >> np.uint64(b) & np.uint64(1)) << lane, starts) for b in range(BITS)
    ])
    filled = np.bitwise_or.reduceat(np.uint64(1) << lane, starts)
    root = np.arange(len(members))
    todo = first_word[group] + n_words[group] - word  # each fingerprint meets its own word and the later ones
    upto = np.cumsum(todo)
    low = 0
    while low < len(members):
        high = max(low + 1, int(np.searchsorted(upto, upto[low] - todo[low] + HELD, "right")))
        who = np.repeat(np.arange(low, high), todo[low:high])
        against = word[who] + np.arange(len(who)) - np.repeat(np.cumsum(todo[low:high]) - todo[low:high], todo[low:high])
        later = np.where(against == word[who], ALL << lane[who] << np.uint64(1), ALL)
        later[(against == word[who]) & (lane[who] == 63)] = 0
        who, against, near = _within(members, planes, who, against, ~(filled[against] & later), radius)
        for k in range(64):
            hit = np.flatnonzero(near >> np.uint64(k) & np.uint64(1))
            if len(hit):
                _join(root, who[hit], starts[against[hit]] + k)
        low = high
    joined = np.flatnonzero(root != np.arange(len(members)))
    return members[joined], members[root[joined]]


def _within(members, planes, who, against, over, radius):
    """The comparisons with a lane within the radius, and those lanes. over: lanes that do not count."""
    width = radius.bit_length()
    # Counters start so that the one beyond the radius overflows the top digit.
    spare = (1 << width) - 1 - radius
    digits = [np.full(len(who), ALL if spare >> i & 1 else 0, np.uint64) for i in range(width)]
    for b in range(BITS):
        carry = planes[b][against] ^ (np.uint64(0) - (members[who] >> np.uint64(b) & np.uint64(1)))
        for i in range(width):
            digits[i], carry = digits[i] ^ carry, digits[i] & carry
        over = over | carry
        if b % 8 == 7:
            alive = np.flatnonzero(over != ALL)
            if len(alive) < len(who):
                who, against, over = who[alive], against[alive], over[alive]
                digits = [d[alive] for d in digits]
    return who, against, ~over


def _join(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merges the sets of a[i] and b[i] in place; a set is named by its smallest member."""
    while True:
        low = np.minimum(root[a], root[b])
        apart = (root[a] != low) | (root[b] != low)
        if not apart.any():
            return
        np.minimum.at(root, root[a[apart]], low[apart])
        np.minimum.at(root, root[b[apart]], low[apart])
        while (root[root] != root).any():
            root[:] = root[root]


def near_links(distinct: DataFrame, radius: int = 3) -> DataFrame:
    """(a, b) links between the distinct values of column `fingerprint` that connect all of them
    which pairs within `radius` bits connect."""
    keyed = distinct.select("fingerprint", F.explode(bucket_keys(F.col("fingerprint"), radius)).alias("bucket"))
    shared = keyed.groupBy("bucket").count().where("count > 1")
    shared = shared.select("bucket", F.ceil(F.col("count") / CHUNK).cast("int").alias("chunks"))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("chunks")).cast("int")
    dealt = keyed.join(shared, "bucket").select(
        "bucket", "fingerprint", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("other")
    )
    cells = dealt.groupBy("bucket", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")).agg(
        F.collect_list("fingerprint").alias("members")
    )

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(0)
            sizes = np.asarray(lists.value_lengths(), np.int64)
            if len(sizes):
                a, b = near_in_groups(np.asarray(lists.flatten()).view(np.uint64), sizes, radius)
                yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    return cells.select("members").mapInArrow(compared, "a long, b long").distinct()


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id, fingerprint, component_id) of every row of `docs`; component_id is the smallest id that
    can be reached over fingerprints at most `radius` bits apart.

    Null, empty and blank texts have fingerprint 0 and are linked like any other. A null id never
    becomes a component_id unless a component has no other. Rows that repeat an id are kept, each
    with its own fingerprint. An empty table gives an empty result. Other columns are ignored.
    """
    return _grouped(docs, shingle_words, radius, id_col, text_col).select(id_col, "fingerprint", "component_id")


def without_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row of each group of near-duplicates, with all its columns: that with the smallest id, and among
    rows that share it the one with the smallest text hash. Rows without an id come last."""

    def key(hashed: Column) -> Column:
        return F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"), hashed.alias("text_key"))

    groups = _grouped(docs, shingle_words, radius, id_col, text_col)
    kept = groups.groupBy("root").agg(F.min(key(F.col("text_key"))).alias("_key")).select("_key")
    # Rows equal in id and text share a key, so only the first of them counts.
    rows = docs.withColumn("_key", key(text_key(F.col(text_col))))
    rows = rows.withColumn("_number", F.row_number().over(Window.partitionBy("_key").orderBy("_key"))).where("_number = 1")
    return rows.join(kept, "_key", "left_semi").select(docs.columns)


def _grouped(docs: DataFrame, shingle_words: int, radius: int, id_col: str, text_col: str) -> DataFrame:
    """The result of `near_duplicates` with text_key and root, a fingerprint that names the component."""
    hashed = fingerprints(docs, shingle_words, id_col, text_col).checkpoint()
    firsts = hashed.groupBy("fingerprint").agg(F.min(id_col).alias("first")).checkpoint()
    roots = connected_components(near_links(firsts, radius))
    grouped = firsts.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    smallest = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    classes = grouped.join(smallest, "root").select("fingerprint", "component_id", "root")
    return hashed.join(classes, "fingerprint")
