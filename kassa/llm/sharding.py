"""Deals documents to shards of bounded size by extendible hashing.

A shard is a prefix of the documents' hash bits. The directory starts with as many bits as the total
size asks for. Only shards over the limit are split, on one more bit, and only their documents are
looked at again, so the work shrinks from round to round. Adding documents later splits the shards
that overflow and leaves all others as they are. All steps are DataFrame operations.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def prefix(hash_bits: Column, depth: int) -> Column:
    """The first `depth` bits of a 64-bit hash as a number."""
    return F.shiftrightunsigned(hash_bits, 64 - depth) if depth else F.lit(0).cast("long")


def _hash(id_col: str, text_col: str) -> Column:
    """Tells rows apart by id and text, so that rows without an id or with a repeated one spread as well."""
    return F.xxhash64(id_col, text_col)


def _size(text_col: str) -> Column:
    return F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long")


def directory(docs: DataFrame, max_bytes: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(depth, prefix, shard, shard_bytes) of each shard; shard is its prefix as binary digits.

    No shard holds over `max_bytes` of UTF-8 text unless it cannot be split: one document that is larger
    by itself, or rows equal in both id and text. Null texts have no bytes. If everything fits in one
    shard, its name is empty. An empty table gives an empty directory. Other columns are ignored.
    """
    left = docs.select(_size(text_col).alias("n_bytes"), _hash(id_col, text_col).alias("hash")).checkpoint()
    total = left.agg(F.coalesce(F.sum("n_bytes"), F.lit(0))).first()[0]
    depth = max(0, math.ceil(math.log2(max(1, total / max_bytes))))
    shards: list[DataFrame] = []
    while True:
        buckets = left.groupBy(prefix(F.col("hash"), depth).alias("prefix")).agg(
            F.sum("n_bytes").alias("shard_bytes"), (F.min("hash") == F.max("hash")).alias("indivisible")).checkpoint()
        fits = (F.col("shard_bytes") <= max_bytes) | F.col("indivisible")
        name = F.lpad(F.bin("prefix"), depth, "0")
        shards.append(buckets.where(fits).select(F.lit(depth).alias("depth"), "prefix", name.alias("shard"), "shard_bytes"))
        large = buckets.where(~fits).select("prefix")
        if large.isEmpty():
            return reduce(DataFrame.unionAll, shards)
        left = left.withColumn("prefix", prefix(F.col("hash"), depth)).join(large, "prefix", "left_semi").drop("prefix").checkpoint()
        depth += 1


def with_shard(docs: DataFrame, shards: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`docs` with the column `_shard`, looked up in the directory without moving the texts.

    The directory has about a row per `max_bytes` of text, so it is small enough to be sent to all tasks.
    """
    depths = sorted(d for d, in shards.select("depth").distinct().collect())  # 64 at most
    rows, found = docs.withColumn("_hash", _hash(id_col, text_col)), []
    for depth in depths:
        here = shards.where(F.col("depth") == depth).select(F.col("prefix").alias("_prefix"), F.col("shard").alias(f"_shard_{depth}"))
        rows = rows.join(F.broadcast(here), prefix(F.col("_hash"), depth) == F.col("_prefix"), "left").drop("_prefix")
        found.append(f"_shard_{depth}")
    name = F.coalesce(*found) if found else F.lit("")
    return rows.select(*[F.col(f"`{c}`") for c in docs.columns], name.alias("_shard"))


def write_shards(docs: DataFrame, shards: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Writes the documents to a new folder with one Parquet file per shard of the directory.

    Each shard goes to one task, which its byte limit keeps small.
    """
    rows = with_shard(docs, shards, id_col, text_col).withColumn("_shard", F.concat(F.lit("s"), "_shard"))
    rows.repartition("_shard").write.partitionBy("_shard").parquet(path)


def written_shards(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_bytes, shard, shard_bytes) of each row in the files that `write_shards` made of `docs`."""
    # A folder without rows has no file to take the columns from.
    files = docs.sparkSession.read.schema(T.StructType([*docs.schema.fields, T.StructField("_shard", T.StringType())])).parquet(path)
    rows = files.select(id_col, _size(text_col).alias("n_bytes"), F.expr("substring(_shard, 2)").alias("shard"))
    totals = rows.groupBy("shard").agg(F.sum("n_bytes").alias("shard_bytes"))
    return rows.join(totals, "shard").select(id_col, "n_bytes", "shard", "shard_bytes")
