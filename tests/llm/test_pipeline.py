"""The corpus pipeline from documents to packed sequences. All texts are made up for the test."""

from __future__ import annotations

import random
import zlib

from pyspark.sql import functions as F

import corpus_pipeline
from kassa.llm.jobs import END_ID, documents, vocabulary
from kassa.llm.tokens import ChunkIds

NOTICE = "All rights to this notice belong to its readers."


def story(seed: int) -> str:
    rng = random.Random(seed)
    plain = ["".join(rng.choices("abcdefghijklmnop", k=rng.randrange(3, 9))) for _ in range(80)]
    return " ".join(word for pair in zip(plain, rng.choices(["the", "of", "and", "to", "in", "is"], k=80)) for word in pair) + "."


def written(spark, folder, texts: dict[int, str | None]) -> str:
    rows = [(i, text, "en", f"s{i % 2}") for i, text in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    docs.withColumn("n_chars", F.length("text").cast("long")).write.parquet(str(folder / "documents.parquet"))
    return str(folder)


def after(spark, data_dir: str, n_stages: int) -> dict[int, str]:
    docs = documents(spark, data_dir)
    for _, stage in corpus_pipeline.STAGES[:n_stages]:
        columns, docs = docs.columns, stage(spark, docs, data_dir).checkpoint()
        assert docs.columns == columns
    return {r.doc_id: r.text for r in docs.collect()}


def test_each_filter_takes_effect(spark, tmp_path):
    stories = {i: story(i) for i in range(12)}
    texts = stories | {1: f"{stories[1]}\n{NOTICE}", 2: f"{stories[2]}\n{NOTICE}", 20: stories[3], 21: "too short", 22: None, 23: "# $ " * 90}
    data_dir = written(spark, tmp_path, texts)
    good = after(spark, data_dir, 1)
    assert good.keys() == stories.keys() | {20}
    lines = after(spark, data_dir, 2)
    assert lines[1] == texts[1] and lines[2] == stories[2]
    assert after(spark, data_dir, 3).keys() >= stories.keys() - {3}


def test_packed_sequences_hold_whole_documents_without_gaps(spark, tmp_path):
    data_dir = written(spark, tmp_path, {i: story(i) for i in range(40)})
    packed = corpus_pipeline.run(spark, data_dir).toPandas()
    assert set(packed["doc_id"]) <= set(range(40)) and len(packed) > 40  # the mix takes half as much again
    for _, sequence in packed.sort_values("offset").groupby("sequence_id"):
        assert sequence["offset"].tolist() == [0, *sequence["length"].cumsum().tolist()[:-1]]
        assert sequence["length"].sum() <= 4096
    ids = ChunkIds(vocabulary())
    expected = {i: zlib.crc32(ids.of_text(story(i)) + END_ID.to_bytes(4, "little")) for i in range(40)}
    assert all(row.ids_crc32 == expected[row.doc_id] for row in packed.itertuples())
