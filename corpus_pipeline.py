"""Turns raw documents into packed training sequences.

Each stage takes (spark, docs, data_dir) and returns a DataFrame. `run` writes every stage's result
as Parquet below the session's checkpoint folder and reads it back as the next stage's input, so a
failure costs one stage. All but the last stage return the columns of the documents.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.llm import line_dedup, mixing, packing, quality_rules, simhash
from kassa.llm.jobs import END_ID, documents, vocabulary
from kassa.session import ensure_checkpoint_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leaves out the documents that the quality rules reject."""
    return docs.where(quality_rules.verdict(F.col("text"), language=F.col("lang"))["kept"])


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Removes lines that an earlier document has. Every document stays, with its other lines."""
    ensure_checkpoint_dir(spark)
    rows = line_dedup.without_repeated_lines(docs)
    new = {"text": F.col("kept"), "n_chars": F.length("kept").cast("long")}
    return rows.select(*[new[c].alias(c) if c in new else F.col("doc")[c].alias(c) for c in docs.columns])


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates, that with the smallest id."""
    ensure_checkpoint_dir(spark)
    return simhash.without_near_duplicates(docs, shingle_words=3, radius=3)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that each source has its share of the words."""
    ensure_checkpoint_dir(spark)
    return mixing.mixed(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of every document's tokens in training sequences of 4096 tokens."""
    ensure_checkpoint_dir(spark)
    return packing.pack_documents(docs, vocabulary(), END_ID)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", remove_repeated_lines),
    ("near-duplicates", remove_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of `data_dir`."""
    docs = documents(spark, data_dir)
    folder = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
