"""Aligns the tokens that two tokenizers make of the same texts.

Byte offsets where tokens of both end cut a text into groups. What is known about a range of bytes is a
`Fragment`: an open prefix (tokens up to the first common end), closed groups, and an open suffix.
Joining neighbouring fragments is associative and closes the group at the seam, so the pieces of a very
long document are tokenized in separate tasks and joined as a tree.

Neither tokenizer joins anything across a single space between two other characters. So a piece is
tokenized together with what lies between its ends and the next such spaces outside, and keeps the
tokens that end within its own bytes.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Callable, Iterator
from functools import lru_cache, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

#: A single space between two characters that are no white space.
CUT = re.compile(r"(?<=\S)(?= \S)")
#: How byte-level tokenizers cut a text before they merge.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters in one piece of a long document.
PIECE = 1 << 15
#: An end of a piece that is further than this from the next cuts moves to the later one.
MARGIN = 1 << 12
#: Fragments that one task joins at a time.
FAN_IN = 16
#: Pairs of token ids that are broadcast at most (about 50 MB); more of them are joined by a shuffle.
BROADCAST_PAIRS = 1_000_000


class Tokens(NamedTuple):
    """Token ids, and the byte offsets where the tokens end."""

    ids: np.ndarray = np.empty(0, np.int64)
    ends: np.ndarray = np.empty(0, np.int64)

    def within(self, low: float, high: float) -> Tokens:
        """Those that end after `low` and up to `high`."""
        first, last = np.searchsorted(self.ends, (low, high), "right")
        return Tokens(self.ids[first:last], self.ends[first:last])

    def then(self, more: Tokens) -> Tokens:
        return Tokens(*map(np.concatenate, zip(self, more)))


class Groups(NamedTuple):
    """Closed groups: `a1,a2|b1;` for each, a code for each pair of overlapping tokens, and token counts."""

    text: str = ""
    links: np.ndarray = np.empty(0, np.int64)
    n_a: int = 0
    n_b: int = 0


Open = tuple[Tokens, Tokens]


class Fragment(NamedTuple):
    """What a range of bytes holds; without a common end everything is in the prefix, and groups are None."""

    prefix: Open = (Tokens(), Tokens())
    groups: Groups | None = None
    suffix: Open = (Tokens(), Tokens())


@lru_cache
def _numbers(mark: str, size: int) -> np.ndarray:
    """The texts of all numbers below `size`, each twice: with a comma behind it, and with the mark."""
    return np.array([f"{i}{end}" for i in range(size) for end in (",", mark)], object)


def closed(a: Tokens, b: Tokens) -> Groups:
    """The groups of tokens that start and end together."""
    if not len(a.ids):
        return Groups()
    over_a, over_b = np.searchsorted(b.ends, a.ends), np.searchsorted(a.ends, b.ends)
    last_a, last_b = b.ends[over_a] == a.ends, a.ends[over_b] == b.ends  # the last tokens of their groups
    # Each end closes an overlap of one token with one other.
    links = np.concatenate([a.ids << 32 | b.ids[over_a], (a.ids[over_b] << 32 | b.ids)[~last_b]])
    upto_a, upto_b = np.flatnonzero(last_a) + 1, np.flatnonzero(last_b) + 1
    text = np.empty(len(a.ids) + len(b.ids), object)
    for own, last, before, mark in ((a, last_a, np.r_[0, upto_b], "|"), (b, last_b, upto_a, ";")):
        size = 1 << max(16, int(own.ids.max()).bit_length())
        place = np.arange(len(own.ids)) + before[np.cumsum(last) - last]
        text[place] = _numbers(mark, size)[2 * own.ids + last]
    return Groups("".join(text.tolist()), links, len(a.ids), len(b.ids))


def fragment(a: Tokens, b: Tokens) -> Fragment:
    common = np.intersect1d(a.ends, b.ends, assume_unique=True)
    if not len(common):
        return Fragment((a, b))
    first, last = common[0], common[-1]
    prefix, middle, suffix = ((a.within(*ends), b.within(*ends)) for ends in ((-1, first), (first, last), (last, np.inf)))
    return Fragment(prefix, closed(*middle), suffix)


def joined_groups(parts: list[Groups]) -> Groups:
    text, links, n_a, n_b = zip(*parts)
    return Groups("".join(text), np.concatenate(links), sum(n_a), sum(n_b))


def joined(left: Fragment | None, right: Fragment | None) -> Fragment | None:
    """The fragment of two neighbouring ranges; None stands for bytes that the tokens do not give back."""
    if left is None or right is None:
        return None
    before = left.prefix if left.groups is None else left.suffix
    seam = (before[0].then(right.prefix[0]), before[1].then(right.prefix[1]))
    if left.groups is None:
        return Fragment(seam, right.groups, right.suffix)
    if right.groups is None:
        return Fragment(left.prefix, left.groups, seam)
    return Fragment(left.prefix, joined_groups([left.groups, closed(*seam), right.groups]), right.suffix)


def complete(whole: Fragment | None) -> Groups | None:
    """The groups of a fragment that covers a document from its start to its end."""
    if whole is None or whole.groups is None or any(len(side.ids) for side in whole.suffix):
        return None
    return joined_groups([closed(*whole.prefix), whole.groups])


def byte_level_encoder(spec: str) -> tuple[Callable[[str], list[int]], list[bytes]]:
    """Encodes texts as a byte-level tokenizer's JSON file says; also returns the bytes of each id."""
    parts = json.loads(spec)
    ids = parts["model"]["vocab"]
    # A token has a letter for each byte: that of the same number if it can be seen, else the next from 256 on.
    seen = [*range(33, 127), *range(161, 173), *range(174, 256)]
    unseen = [i for i in range(256) if i not in seen]
    byte = {chr(i): i for i in seen} | {chr(256 + n): i for n, i in enumerate(unseen)}
    names = {i: bytes(map(byte.__getitem__, text)) for text, i in ids.items()}
    merged = [ids["".join(m.split(" ") if isinstance(m, str) else m)] for m in parts["model"]["merges"]]
    if parts["normalizer"]:
        raise ValueError("the byte-level tokenizer changes texts before it reads them")
    if merged == sorted(merged) and parts["pre_tokenizer"].get("use_regex"):
        # Merges come in the order of their ids, so a much faster library gives the same tokens.
        ranks = {name: i for i, name in names.items()}
        encode = tiktoken.Encoding("byte level", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    else:
        own = Tokenizer.from_str(spec)
        own.encode_special_tokens = True  # their strings inside texts are plain text
        encode = lambda text: own.encode(text, add_special_tokens=False).ids
    return encode, [names.get(i, b"") for i in range(max(names) + 1)]


class Aligner:
    """Tokenizes texts that have a space in front, which the second tokenizer adds by itself."""

    def __init__(self, byte_level: str, pieces: bytes):
        self.first, self.first_bytes = byte_level_encoder(byte_level)
        self.second = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        names = map(self.second.id_to_piece, range(self.second.vocab_size()))
        self.second_bytes = [bytes([int(x[3:5], 16)]) if self.second.is_byte(i) else x.replace("▁", " ").encode() for i, x in enumerate(names)]
        self.sizes = [np.array([*map(len, names)]) for names in (self.first_bytes, self.second_bytes)]

    def tokens(self, texts: list[str]) -> list[Open | None]:
        """The tokens of texts that start with a space; None for those that do not give back their bytes."""
        seconds = self.second.encode([text[1:] for text in texts], num_threads=1)
        return [self._offsets(text.encode(), self.first(text), second) for text, second in zip(texts, seconds)]

    def _offsets(self, raw: bytes, first: list[int], second: list[int]) -> Open | None:
        a, b = (Tokens(np.array(ids, np.int64), np.cumsum(sizes[ids])) for ids, sizes in zip((first, second), self.sizes))
        # A byte-level tokenizer without a normalizer gives every byte back, so its sum tells enough.
        same = a.ends[-1] == len(raw) and b"".join(map(self.second_bytes.__getitem__, second)) == raw
        return (a, b) if same else None

    def of_texts(self, texts: list[str | None]) -> list[Groups | None]:
        found = self.tokens([" " + text for text in texts if text])
        groups = iter([None if tokens is None else closed(*tokens) for tokens in found])
        return [next(groups) if text else None for text in texts]

    def of_piece(self, region: str, start: int, low: int, high: int) -> Fragment | None:
        """The fragment of the tokens that end after byte `low` and up to byte `high` of a document, of
        which the region starts at byte `start`."""
        tokens = self.tokens([region])[0]
        return None if tokens is None else fragment(*(Tokens(ids, ends + start).within(low, high) for ids, ends in tokens))


def pieces(text: str, size: int, margin: int) -> Iterator[tuple[str, int, int, int]]:
    """(region, start, low, high) for each `size` characters of a long text: its bytes after `low` up to
    `high`, and the region around them, which starts at byte `start`. The region reaches to the next cuts outside. Where cuts are over `margin` characters
    apart, an end between them moves to the later one."""
    text = " " + text
    spans = []  # of each end: the cut before it, itself, the cut after it
    at = 0
    while at + size < len(text):
        at += size
        before = [m.start() for m in CUT.finditer(text, max(0, at - margin), at + 2)]
        after = CUT.search(text, at)
        end = after.start() if after else len(text)
        start = max((b for b in before if b <= at), default=0)
        if end - start > margin:
            start = at = end
        if at < len(text):
            spans.append((start, at, end))
    edges = [(0, 0, 0), *spans, (len(text),) * 3]
    done = 0
    for (start, low, _), (_, high, end) in zip(edges, edges[1:]):
        upto = done + len(text[low:high].encode())
        yield text[start:end], done - len(text[start:low].encode()), done, upto
        done = upto


class Tokenizers(NamedTuple):
    """The contents of a byte-level tokenizer's JSON file and of a piece model; both have a fixed size."""

    byte_level: str
    pieces: bytes


def read_tokenizers(byte_level_path: str, pieces_path: str) -> Tokenizers:
    with open(byte_level_path, encoding="utf-8") as one, open(pieces_path, "rb") as two:
        return Tokenizers(one.read(), two.read())


@lru_cache(maxsize=1)
def _aligner(tokenizers: Tokenizers) -> Aligner:
    """The aligner that later tasks of the same worker find again."""
    return Aligner(*tokenizers)


REGION = ("region", "start", "low", "high")
LONGS = T.ArrayType(T.LongType())
SUMMARY = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<struct<a:int,b:int,n:int>>"
PAIR = pa.struct([("a", pa.int32()), ("b", pa.int32()), ("n", pa.int32())])


def _summary(found: list[Groups | None]) -> list[pa.Array]:
    """The columns of SUMMARY."""
    some = [g or Groups() for g in found]
    counted = [np.unique(g.links, return_counts=True) for g in some]
    codes, counts = (np.concatenate([np.empty(0, np.int64), *(c[i] for c in counted)]) for i in (0, 1))
    pairs = pa.StructArray.from_arrays(
        [pa.array(x.astype(np.int32)) for x in (codes >> 32, codes & 0xFFFFFFFF, counts)], fields=list(PAIR))
    ends = np.cumsum([0, *(len(c[0]) for c in counted)])
    numbers = [(g.n_a, g.n_b, g.n_a + g.n_b - len(g.links), len(g.links)) for g in some]
    return [
        *(pa.array([n[i] for n in numbers], pa.int64()) for i in range(4)),
        pa.array([hashlib.sha256(g.text[:-1].encode()).hexdigest() if g.text else "" for g in some], pa.string()),
        pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pairs),
    ]


def _long_documents(rows: DataFrame, tokenizers: Tokenizers, shape: T.StructType) -> DataFrame:
    """The summaries of documents that are dealt out in pieces."""

    size, margin = PIECE, MARGIN

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, text in enumerate(batch.column(2)):
                for n, piece in enumerate(pieces(text.as_py(), size, margin)):
                    yield pa.RecordBatch.from_arrays([
                        batch.column(0).slice(i, 1), batch.column(1).slice(i, 1), pa.array([n], pa.int64()),
                        *(pa.array([x]) for x in piece)], ["_row", "_id", "_piece", *REGION])

    tokens = T.ArrayType(LONGS)
    columns = {"_piece": T.LongType(), "sound": T.BooleanType(), "closed": T.BooleanType(), "text": T.StringType(),
               "links": LONGS, "n_a": T.LongType(), "n_b": T.LongType(), "prefix": tokens, "suffix": tokens}
    key = shape.fields[:2]
    schema = T.StructType([*key, *(T.StructField(n, t) for n, t in columns.items())])

    def stored(piece: int, f: Fragment | None) -> dict:
        held = f or Fragment()
        prefix, suffix = ([x for ids, ends in sides for x in (ids, ends)] for sides in (held.prefix, held.suffix))
        return {"_piece": piece, "sound": f is not None, "closed": held.groups is not None,
                **(held.groups or Groups())._asdict(), "prefix": prefix, "suffix": suffix}

    def restored(row: dict) -> Fragment | None:
        arrays = [[np.array(x, np.int64) for x in row[name]] for name in ("prefix", "suffix")]
        prefix, suffix = ((Tokens(*x[:2]), Tokens(*x[2:])) for x in arrays)
        groups = Groups(row["text"], np.array(row["links"], np.int64), row["n_a"], row["n_b"]) if row["closed"] else None
        return Fragment(prefix, groups, suffix) if row["sound"] else None

    def with_key(batch: pa.RecordBatch | pa.Table, found: list[dict]) -> dict:
        return {"_row": batch.column("_row").slice(0, len(found)), "_id": batch.column("_id").slice(0, len(found)),
                **{name: [f[name] for f in found] for name in columns}}

    arrow = {"_piece": pa.int64(), "sound": pa.bool_(), "closed": pa.bool_(), "text": pa.string(), "links": pa.list_(pa.int64()),
             "n_a": pa.int64(), "n_b": pa.int64(), "prefix": pa.list_(pa.list_(pa.int64())), "suffix": pa.list_(pa.list_(pa.int64()))}

    def typed(values: dict) -> dict:
        return {name: pa.array(x, arrow[name]) if name in arrow else x for name, x in values.items()}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(tokenizers)
        for batch in batches:
            for i, (piece, *region) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("_piece", *REGION)))):
                found = stored(piece, aligner.of_piece(*region))
                yield pa.RecordBatch.from_pydict(typed(with_key(batch.slice(i, 1), [found])))

    def together(table: pa.Table) -> pa.Table:
        parts = sorted(table.select(list(columns)).to_pylist(), key=lambda r: r["_piece"])
        found = reduce(joined, map(restored, parts))
        return pa.table(typed(with_key(table.combine_chunks(), [stored(parts[0]["_piece"] // FAN_IN, found)])))

    def finished(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = [complete(restored(row)) for row in batch.select(list(columns)).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("_row"), batch.column("_id"), *_summary(groups)], shape.names)

    cut_schema = T.StructType([*key, *T._parse_datatype_string("_piece long, region string, start long, low long, high long").fields])
    dealt = rows.mapInArrow(cut, cut_schema).repartition("_row", "_piece")
    parts = dealt.mapInArrow(read, schema).checkpoint()
    last = parts.agg(F.max("_piece")).first()[0] or 0
    while last:
        parts = parts.groupBy("_row", F.expr(f"_piece div {FAN_IN}")).applyInArrow(together, schema).checkpoint()
        last //= FAN_IN
    return parts.mapInArrow(finished, shape)


def aligned_tokens(docs: DataFrame, tokenizers: Tokenizers, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(_row, _id, n_a, n_b, n_groups, n_links, groups_sha256, pairs) of every row of `docs`.

    pairs: the id pairs that overlapping tokens form, with the number of such links; a pair may occur
    more than once. `_row` numbers the rows.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(tokenizers)
        for batch in batches:
            for start in range(0, len(batch), 256):  # so that few links are held at once
                part = batch.slice(start, 256)
                found = aligner.of_texts(part.column(2).to_pylist())
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), *_summary(found)], shape.names)

    rows = docs.select(F.monotonically_increasing_id().alias("_row"), F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    shape = T.StructType([*rows.schema.fields[:2], *T._parse_datatype_string(SUMMARY).fields])
    in_pieces = F.coalesce(F.length("_text") > PIECE, F.lit(False))
    return rows.where(~in_pieces).mapInArrow(read, shape).union(_long_documents(rows.where(in_pieces), tokenizers, shape))


def link_counts(aligned: DataFrame, path: str) -> DataFrame:
    """Adds n_best and count_sum to the rows of `aligned_tokens`, which are written to `path` on the way.

    A pair's count is the number of links that hold it in all documents. count_sum adds it up over the
    links of a document. n_best is the number of links whose pair has the highest count of its second id.
    """
    aligned.write.parquet(path)
    aligned = aligned.sparkSession.read.schema(aligned.schema).parquet(path)
    links = aligned.select("_row", F.explode("pairs").alias("pair")).select("_row", "pair.*")
    counts = links.groupBy("a", "b").agg(F.sum("n").alias("count")).checkpoint()
    highest = counts.groupBy("b").agg(F.max("count").alias("highest"))
    rated = counts.join(highest, "b").select("a", "b", "count", (F.col("count") == F.col("highest")).cast("int").alias("best"))
    rated = F.broadcast(rated) if counts.count() <= BROADCAST_PAIRS else rated
    sums = links.join(rated, ["a", "b"]).groupBy("_row").agg(
        F.sum(F.col("n") * F.col("best")).alias("n_best"), F.sum(F.col("n") * F.col("count")).alias("count_sum"))
    zero: list[Column] = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")]
    return aligned.drop("pairs").join(sums, "_row", "left").select(*aligned.drop("pairs").columns, *zero)


def align(docs: DataFrame, tokenizers: Tokenizers, path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256) of every row of `docs`.

    The texts are read whole, with a space in front. Null and empty texts have no tokens, nor have texts
    whose tokens do not give back their bytes; their counts are 0 and their digest is empty. Rows without
    an id or with a repeated one stay rows of their own. An empty table gives an empty result. Other
    columns are ignored. path: a new folder in shared storage for the aligned texts.
    """
    found = link_counts(aligned_tokens(docs, tokenizers, id_col, text_col), path)
    return found.select(F.col("_id").alias(id_col), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
