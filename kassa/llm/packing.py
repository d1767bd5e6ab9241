"""Packs tokenized documents into as few sequences of a fixed length as it can.

Documents of equal length are interchangeable, so the packing is planned on the number of documents
of each length: at most as many figures as a sequence has tokens, however many documents there are.
The plan consists of patterns such as "3000 + 1000 + 96, used 12,345 times". Best-two-fit finds them:
fill a sequence greedily with the longest document that fits, then replace its smallest document by
two others if they fill the gap more tightly. Every document then takes its place in the plan by its
rank among the documents of its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kassa.llm.ordering import with_position
from kassa.llm.tokens import ChunkIds, Vocabulary, in_worker


def token_pieces(
    docs: DataFrame, vocabulary: Vocabulary, end_id: int, capacity: int = 4096, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id, piece, start, length, ids): the tokens of each row of `docs`, ended by `end_id`.

    Only documents of over `capacity` tokens are cut, into pieces of `capacity`; the last may be
    shorter. ids holds little-endian unsigned 32-bit integers. A null or empty text is the end token
    alone. Repeated rows each have their pieces.
    """
    ids_type = T.StructType([
        docs.schema[id_col], T.StructField("piece", T.IntegerType()), T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()), T.StructField("ids", T.BinaryType()),
    ])
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = in_worker(ChunkIds, shared.value)
        end = end_id.to_bytes(4, "little")
        for batch in batches:
            rows, pieces, starts, parts = [], [], [], []
            for row, text in enumerate(batch.column(1)):
                ids = known.of_text(text.as_py()) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    rows.append(row)
                    pieces.append(piece)
                    starts.append(at // 4)
                    parts.append(ids[at:at + 4 * capacity])
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()),
                pa.array([len(p) // 4 for p in parts], pa.int64()), pa.array(parts, pa.binary()),
            ], ids_type.names)

    return docs.select(id_col, text_col).mapInArrow(cut, ids_type)


def plan_sequences(counts: np.ndarray) -> pd.DataFrame:
    """Where the pieces of each length go. counts[n]: pieces of length n, up to the capacity.

    Each row of the plan serves `pieces` pieces of one `length`, `each` to a sequence side by side
    from `offset` on, in the sequences from `sequence` on.
    """
    capacity = len(counts) - 1
    left = counts.astype(np.int64).copy()
    left[0] = 0
    lengths = np.arange(capacity + 1)
    rows: list[tuple[int, int, int, int, int]] = []
    sequence = 0

    def longest() -> np.ndarray:
        """For each room, the longest length that fits and still has pieces; 0 for none."""
        return np.maximum.accumulate(np.where(left > 0, lengths, 0))

    while (fits := longest())[capacity] > 0:
        chosen, room = [], capacity
        while room and (n := int(fits[room])):
            times = min(room // n, int(left[n]))
            chosen += [n] * times
            left[n] -= times
            room -= n * times
            if left[n] == 0:
                fits = longest()
        if room and len(chosen) > 1:
            smallest = chosen[-1]
            gap = room + smallest
            fits = longest()
            larger = np.arange(1, gap)
            other = fits[gap - larger]
            # Two of the same length need two pieces of it.
            possible = (left[larger] > 0) & (other > 0) & ((other != larger) | (left[larger] > 1))
            filled = np.where(possible, larger + other, 0)
            if len(filled) and filled.max() > smallest:
                one = int(larger[filled.argmax()])
                left[smallest] += 1
                chosen[-1:] = [one, int(other[filled.argmax()])]
                left[chosen[-1]] -= 1
                left[one] -= 1
        used, each = np.unique(chosen, return_counts=True)
        times = 1 + int((left[used] // each).min())
        left[used] -= (times - 1) * each
        offset = 0
        for n, k in zip(used[::-1].tolist(), each[::-1].tolist()):
            rows.append((n, times * k, k, offset, sequence))
            offset += n * k
        sequence += times
    return pd.DataFrame(rows, columns=["length", "pieces", "each", "offset", "sequence"], dtype="int64")


def pack(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Adds sequence_id and offset to each row by its `length`, which is 1 to `capacity` tokens.

    `pieces` also needs an id in its first column, to spread equal lengths; other columns are carried
    along. Ties and repeated rows get places of their own. An empty table gives an empty result.

    Rows that share length and id, or have no id, are told apart by where they lie, so that many of them
    don't meet in one task. Pass a written or checkpointed table, whose rows stay where they are.
    """
    numbered = pieces.withColumn("_row", F.monotonically_increasing_id())
    placed = with_position(numbered, [F.col("length"), F.col(pieces.columns[0]), F.col("_row")])
    counts = np.zeros(capacity + 1, np.int64)
    for row in placed.groupBy("length").count().toLocalIterator():  # at most one row per length
        counts[row["length"]] = row["count"]
    plan = plan_sequences(counts).sort_values("length", kind="stable")
    # Positions follow the length, so the plan's rows tile them in this order.
    plan["first"] = plan["pieces"].cumsum() - plan["pieces"]
    # The plan has a few patterns per length at most, whatever the number of documents.
    shared = pieces.sparkSession.sparkContext.broadcast(plan.to_numpy())

    @F.pandas_udf("sequence_id long, offset long")
    def place(position: pd.Series) -> pd.DataFrame:
        length, _, each, offset, sequence, first = shared.value.T
        row = np.searchsorted(first, position.to_numpy(), "right") - 1
        rank = position.to_numpy() - first[row]
        return pd.DataFrame({
            "sequence_id": sequence[row] + rank // each[row], "offset": offset[row] + rank % each[row] * length[row],
        })

    return placed.withColumn("_place", place("position")).select(*pieces.columns, "_place.sequence_id", "_place.offset")


def pack_documents(docs: DataFrame, vocabulary: Vocabulary, end_id: int, capacity: int = 4096) -> DataFrame:
    """The place of each piece of `docs` (doc_id, text) with a CRC-32 of its tokens instead of the tokens.

    Only these few figures are shuffled. Packing reads the pieces twice, so they are checkpointed rather
    than tokenized again.
    """
    pieces = token_pieces(docs, vocabulary, end_id, capacity)
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(digests.checkpoint(), capacity)
