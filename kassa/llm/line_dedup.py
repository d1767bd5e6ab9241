"""Removes lines that an earlier document already has.

The lines' hashes are range-partitioned and sorted by document and place, so each task streams
through the occurrences of a line and knows its first document from the first row. A line that is
found in very many documents would fill one task; such lines are found beforehand by a frequent-item
count, and their first document by a pre-aggregated minimum.

What comes out is small: a bitmap of kept lines for each document that loses any. The texts
themselves are only read again to apply it. All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kassa.llm.text import WHITE, ascii_lower, text_key, whole

#: A line with more than this share of all lines is handled apart; there are at most 1 / share.
FREQUENT = 0.001


def line_keys(text: Column) -> Column:
    """The lines of a text as compared: stripped at both ends, A-Z in lower case."""
    return F.transform(F.split(ascii_lower(whole(text)), "\n"), lambda line: F.btrim(line, F.lit(WHITE)))


def keep_bitmaps(docs: DataFrame, min_chars: int = 10, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, text_key, keep, n_dropped) of the documents that lose lines.

    keep maps i // 64 to a word whose bit i % 64 is 1 if line i stays. Words without a dropped line
    are left out, so the bitmap of a long document with few dropped lines stays small.

    Lines of at least `min_chars` characters go if a document with a smaller id has them too. A
    document keeps its own repeats of a line that it is the first to have. Null texts are one empty
    line. Rows without an id lose nothing, and no other row loses a line to them. Rows that repeat
    an id count as one document; text_key tells them apart. An empty table gives an empty result.
    """
    # The hash and the keys are computed once for each text, which the rows of its lines then do without.
    keyed = docs.select(F.col(id_col).alias("doc"), text_key(F.col(text_col)).alias("text_key"), line_keys(F.col(text_col)).alias("keys"))
    lines = keyed.select("doc", "text_key", F.posexplode_outer("keys").alias("line", "key"))
    found = (
        lines.where(F.length("key") >= min_chars)
        .select("doc", "text_key", "line", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))
        .checkpoint()
    )
    candidates = found.stat.freqItems(["h1"], FREQUENT).select(F.explode("h1_freqItems").alias("h1"))
    # Bounded by 1 / FREQUENT rows, as is their aggregate.
    frequent = found.join(F.broadcast(candidates), "h1").groupBy("h1", "h2").agg(F.min("doc").alias("first"))
    known = found.join(F.broadcast(frequent), ["h1", "h2"])
    in_order = Window.partitionBy("h1", "h2").orderBy(F.col("doc").asc_nulls_last(), "line")
    streamed = (
        found.join(F.broadcast(candidates), "h1", "left_anti")
        .repartitionByRange("h1", "h2")
        .sortWithinPartitions("h1", "h2", F.col("doc").asc_nulls_last(), "line")
        .withColumn("first", F.first("doc").over(in_order))
    )
    dropped = streamed.where("doc > first").select("doc", "text_key", "line").union(
        known.where("doc > first").select("doc", "text_key", "line"))
    bit = F.expr("shiftleft(1L, line % 64)")
    by_word = (
        dropped.repartition("doc", "text_key")
        .groupBy("doc", "text_key", F.floor(F.col("line") / 64).cast("int").alias("word"))
        .agg(F.bit_or(bit).alias("bits"))
    )
    return by_word.groupBy(F.col("doc").alias(id_col), "text_key").agg(
        F.map_from_entries(F.collect_list(F.struct("word", F.bitwise_not("bits")))).alias("keep"),
        F.sum(F.bit_count("bits")).cast("long").alias("n_dropped"),
    )


def kept_text(text: Column, keep: Column) -> Column:
    """The text without the lines that its bitmap drops; without a bitmap, the text itself."""

    def stays(_: Column, i: Column) -> Column:
        bits = F.coalesce(F.try_element_at(keep, F.floor(i / 64).cast("int")), F.lit(-1).cast("long"))
        return F.getbit(bits, i % 64) == 1

    return F.when(keep.isNull(), whole(text)).otherwise(F.array_join(F.filter(F.split(whole(text), "\n"), stays), "\n"))


def without_repeated_lines(
    docs: DataFrame, min_chars: int = 10, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Every row of `docs` as a struct `doc`, with `kept` (its text after the removal) and `n_dropped`.

    The struct keeps columns of any names from clashing with the new ones.
    """
    keep = keep_bitmaps(docs, min_chars, id_col, text_col).select(
        F.col(id_col).alias("_id"), F.col("text_key").alias("_key"), "keep", "n_dropped")
    rows = docs.select(F.struct("*").alias("doc"))
    own = F.col(f"doc.{text_col}")
    return rows.join(keep, (F.col(f"doc.{id_col}") == F.col("_id")) & (text_key(own) == F.col("_key")), "left").select(
        "doc", kept_text(own, F.col("keep")).alias("kept"), F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"))
