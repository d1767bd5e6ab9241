"""Exact token counts of whole texts."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from kassa.llm.tokens import ChunkCounts, Vocabulary, in_worker


def token_counts(docs: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_bytes, n_tokens) of each row of `docs`, as the tokenizer counts without added tokens.

    Pre-tokens that the vocabulary holds whole are counted directly; only the others are merged. The
    names of special tokens inside a text count as the tokenizer takes them by default. Null texts
    are empty. Repeated rows each have their counts. Rows are neither shuffled nor gathered.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = in_worker(ChunkCounts, shared.value)
        for batch in batches:
            texts = [text.as_py() or "" for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([len(t.encode()) for t in texts], pa.int64()),
                pa.array([counts.of_text(t) for t in texts], pa.int64()),
            ], [id_col, "n_bytes", "n_tokens"])

    schema = T.StructType([
        docs.schema[id_col], T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())])
    return docs.select(id_col, text_col).mapInArrow(counted, schema)
