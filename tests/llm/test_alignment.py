"""Token alignment against a plain version over byte offsets. All texts are made up for the test."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter
from functools import reduce

import pytest
import sentencepiece
from tokenizers import Tokenizer, decoders

from kassa.llm import alignment

SCHEMA = "doc_id long, text string, _row string, pairs string"


@pytest.fixture(scope="module")
def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.fixture(scope="module")
def plain(paths):
    first, second = Tokenizer.from_file(paths[0]), sentencepiece.SentencePieceProcessor(model_file=paths[1])
    first.encode_special_tokens = True

    def spans(ids, sizes):
        at, out = 0, []
        for i, n in zip(ids, sizes):
            out.append((i, at, at + n))
            at += n
        return out

    def tokens(text):
        """Both tokenizers' (id, start, end), from offsets of whole texts."""
        if not text:
            return [], []
        found = first.encode(" " + text, add_special_tokens=False)
        letters = [len(x) for x in found.tokens]  # a letter of a byte-level token stands for one byte
        if decoders.ByteLevel().decode(found.tokens) != " " + text:
            return [], []
        names = [second.id_to_piece(i) for i in second.encode(text)]
        raw = [bytes([int(x[3:5], 16)]) if len(x) == 6 and x[:3] == "<0x" else x.replace("▁", " ").encode() for x in names]
        if b"".join(raw) != (" " + text).encode():
            return [], []
        return spans(found.ids, letters), spans(second.encode(text), map(len, raw))

    return tokens


def expected(texts, plain):
    links, rows = [], []
    for text in texts:
        a, b = plain(text)
        links.append([(x, y) for x, s, e in a for y, t, f in b if s < f and t < e])
        ends = sorted({e for *_, e in a} & {f for *_, f in b})
        groups = [[[str(x) for x, _, e in side if low < e <= high] for side in (a, b)] for low, high in zip([0, *ends], ends)]
        digest = hashlib.sha256(";".join("|".join(map(",".join, g)) for g in groups).encode()).hexdigest() if a else ""
        rows.append((len(a), len(b), len(ends), digest))
    count = Counter(pair for found in links for pair in found)
    best = {}
    for (_, b), n in count.items():
        best[b] = max(best.get(b, 0), n)
    return [(n_a, n_b, n_groups, len(found), sum(count[p] == best[p[1]] for p in found), sum(count[p] for p in found), digest)
            for (n_a, n_b, n_groups, digest), found in zip(rows, links)]


def texts():
    rng = random.Random(4)
    words = ["the", "House", "don't", "übermäßig", "x1y22", "東京都", "a,b;", "...", "  ", "\n\n", "\t", "naïve", "привет", "<|endoftext|>", "<s>", "<0x0A>", "🙂", "2024-01-02"]
    some = [" ".join(rng.choice(words) for _ in range(n)) for n in (1, 2, 5, 30, 200, 900)]
    return [*some, None, "", " ", "\n", " lead", "trail ", "a▁b is lost", "z" * 700, "東" * 900 + " end", "é ̈ x y \x85 z \x1f q", some[3], some[3]]


@pytest.mark.parametrize("piece, margin, pairs", [(1 << 15, 1 << 12, 10**6), (40, 30, 10**6), (7, 1000, 0)])
def test_counts_and_groups_are_those_of_whole_texts(spark, paths, plain, tmp_path, monkeypatch, piece, margin, pairs):
    """The same results in one piece, in many, and with pair counts that are too many to broadcast."""
    read = alignment.read_tokenizers(*paths)
    some = texts()
    docs = spark.createDataFrame([(i // 2, t, "clash", "clash") for i, t in enumerate(some)], SCHEMA)
    for name, value in (("PIECE", piece), ("MARGIN", margin), ("BROADCAST_PAIRS", pairs)):
        monkeypatch.setattr(alignment, name, value)
    found = [tuple(r) for r in alignment.align(docs, read, str(tmp_path / "aligned")).collect()]
    assert sorted(found) == sorted((i // 2, *row) for i, row in enumerate(expected(some, plain)))


def test_any_cut_of_the_bytes_joins_to_the_same_groups(paths):
    aligner = alignment.Aligner(*alignment.read_tokenizers(*paths))
    rng = random.Random(8)
    for text in filter(None, texts()):
        whole = aligner.tokens([" " + text])[0]
        if whole is None:
            continue
        size = len(text.encode()) + 1  # with the space in front
        edges = sorted({0, size, *(rng.randrange(size) for _ in range(5))})
        parts = [alignment.fragment(*(side.within(low, high) for side in whole)) for low, high in zip(edges, edges[1:])]
        split = rng.randrange(1, len(parts)) if len(parts) > 1 else 1
        halves = [reduce(alignment.joined, half) for half in (parts[:split], parts[split:]) if half]
        found, expected = alignment.complete(reduce(alignment.joined, halves)), aligner.of_texts([text])[0]
        assert (found.text, found.n_a, found.n_b) == (expected.text, expected.n_a, expected.n_b)
        assert sorted(found.links) == sorted(expected.links)


def test_pieces_cover_a_text_once(paths):
    aligner = alignment.Aligner(*alignment.read_tokenizers(*paths))
    text = " ".join(filter(None, texts())).replace("▁", "")
    parts = list(alignment.pieces(text, 25, 12))
    assert len(parts) > 50 and any(start < low for _, start, low, _ in parts)
    assert b"".join(region.encode()[low - start:high - start] for region, start, low, high in parts) == (" " + text).encode()
    fragments = [aligner.of_piece(*part) for part in parts]
    assert any(f.groups is None or len(f.suffix[0].ids) for f in fragments)
    assert alignment.complete(reduce(alignment.joined, fragments)).text == aligner.of_texts([text])[0].text


def test_empty_table(spark, paths, tmp_path):
    docs = spark.createDataFrame([], SCHEMA)
    assert alignment.align(docs, alignment.read_tokenizers(*paths), str(tmp_path / "none")).collect() == []
