"""Corpus jobs: each reads a table folder, applies one operator to the whole table and returns a row
per document (or query), with digests in place of long texts so that results are easy to compare."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.llm import (
    alignment,
    hard_negatives,
    line_dedup,
    minhash,
    mixing,
    packing,
    pii,
    quality_model,
    quality_rules,
    sharding,
    simhash,
    token_counts,
    top_k,
)
from kassa.llm.text import whole
from kassa.llm.tokens import Vocabulary, read_vocabulary
from kassa.session import ensure_checkpoint_dir, output_path

#: Vocabulary that the token jobs count and pack with, in the folder that TOKENIZER_DIR names.
VOCABULARY = "word_bpe_49k.json"
#: Tokenizers whose tokens are aligned.
ALIGNED_TOKENIZERS = ("byte_bpe_50k.json", "piece_bpe_32k.model")
#: Documents with more tokens are marked as over the limit of a training sequence.
TOKEN_LIMIT = 2048
#: Token that ends each packed document.
END_ID = 1

#: Text in one shard at most.
SHARD_BYTES = 128 << 20


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def vocabulary() -> Vocabulary:
    return read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints of three-word shingles differ in three bits or fewer."""
    found = simhash.near_duplicates(documents(spark, data_dir), shingle_words=3, radius=3)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of five-word shingles share at least 85 percent, and the one to keep."""
    found = minhash.near_duplicates(documents(spark, data_dir), shingle_words=5, min_percent=85)
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's measures and whether the quality rules keep it."""
    judged = documents(spark, data_dir).select("doc_id", quality_rules.verdict(F.col("text"), language=F.col("lang")).alias("v"))
    counts = [F.col(f"v.measures.{c}") for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return judged.select("doc_id", *counts, "v.base_failed", "v.kept", F.array_join("v.broken", ",").alias("broken_rules"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in training sequences of 4096 tokens."""
    return packing.pack_documents(documents(spark, data_dir), vocabulary(), END_ID)


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines each document loses to earlier documents, and a digest of what stays."""
    rows = line_dedup.without_repeated_lines(documents(spark, data_dir))
    n_lines = F.size(F.split(whole(F.col("doc.text")), "\n")).cast("long")
    return rows.select("doc.doc_id", n_lines.alias("n_lines"), "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix with target weights takes from each document."""
    copies = mixing.document_copies(documents(spark, data_dir))
    return copies.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tokens of every document, and whether they are too many for one training sequence."""
    counts = token_counts.token_counts(documents(spark, data_dir), vocabulary())
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and of a piece tokenizer group and overlap in every document."""
    docs = documents(spark, data_dir)
    files = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ALIGNED_TOKENIZERS)
    path = f"{ensure_checkpoint_dir(spark)}/aligned-{uuid.uuid4().hex}"
    return alignment.align(docs, alignment.read_tokenizers(*files), path)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The personal data and secrets in every document: counts of four kinds, and all spans."""

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("seeds", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    found = pii.find_personal_data(documents(spark, data_dir))
    digest = F.sha2(joined(F.col("seeds")), 256).alias("base_sha256")
    return found.select("doc_id", *map(count, pii.KINDS), digest, joined(F.col("found")).alias("spans"))


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that each document is good, learned from labels outside a held-out third."""
    docs = documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out)
    model = quality_model.learn(docs, labels.select("doc_id", F.col("quality").alias("label")))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_model.score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the documents into shards, none with more text than a shard may hold, in a new folder below
    the output root. Returns the shard of every written document."""
    docs = documents(spark, data_dir)
    path = output_path(spark, "shards", uuid.uuid4().hex)
    sharding.write_shards(docs, sharding.directory(docs, SHARD_BYTES), path)
    return sharding.written_shards(docs, path)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 highest inner products of every twentieth vector with all others, in whole steps of 1/64."""
    ensure_checkpoint_dir(spark)
    raw = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    # Non-finite components stay as they are; the search leaves their vectors out.
    steps = F.transform("embedding", lambda x: F.when(F.abs(x) < float("inf"), F.floor(64 * x.cast("double")).cast("double")).otherwise(x.cast("double")))
    vectors = raw.select("vec_id", steps.alias("vector"))
    found = top_k.top_k(vectors, vectors.where(F.col("vec_id") % 20 == 0), 20)
    return found.withColumn("score", F.col("score").cast("long"))


def mined_hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten hard negatives for each of the five positives of every hundredth vector, in whole steps of 1/256.

    Every seventh vector counts as one of the next label, so that labels and directions do not agree everywhere.
    """
    ensure_checkpoint_dir(spark)
    raw = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    # A float holds such a step exactly. Non-finite components stay as they are; the search leaves them out.
    steps = F.transform("embedding", lambda x: F.when(F.abs(x) < float("inf"), F.floor(256 * x.cast("double")).cast("float")).otherwise(x))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = raw.select(F.col("vec_id").alias("id"), label.alias("label"), steps.alias("vector"), (F.col("vec_id") % 100 == 0).alias("is_anchor"))
    found = hard_negatives.hard_negatives(vectors, n_positives=5, n_negatives=10, low_percent=30, high_percent=90)
    return found.withColumns({c: F.col(c).cast("long") for c in ("positive_score", "negative_score")})
