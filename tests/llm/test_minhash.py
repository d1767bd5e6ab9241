"""Min-max hashing against a plain comparison of all pairs. All texts are made up for the test."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from kassa.llm import minhash

SCHEMA = "doc_id long, text string, node string, label string"


def plain_groups(rows, shingle_words, min_percent):
    """(n_shingles, smallest reachable id) by row, from every pair of sets."""
    sets = []
    for _, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        width = min(shingle_words, len(words))
        sets.append({tuple(words[i:i + width]) for i in range(len(words) - width + 1)} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= min_percent * len(a | b) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    return [(len(s), min(rows[j][0] for j in range(len(rows)) if group[j] == group[i])) for i, s in enumerate(sets)]


def changed(rng, words, n):
    words = list(words)
    for _ in range(n):
        words[rng.randrange(len(words))] = f"w{rng.randrange(10**6)}"
    return words


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    texts = []
    for _ in range(25):
        base = [f"w{rng.randrange(3000)}" for _ in range(rng.choice([6, 40, 200, 400]))]
        texts += [" ".join(changed(rng, base, rng.choice([0, 1, 2, 5]))) for _ in range(rng.choice([1, 2, 9]))]
    texts += [texts[0].upper(), texts[1] + " more", None, "", " \n", "one", "One", "one two", "ÉTÉ one", "été one", "a b c d e a b c d e a b c d e"]
    return [(i, t, "clash", "clash") for i, t in enumerate(texts)]


@pytest.mark.parametrize("cell_shingles", [1 << 17, 500])  # the second deals groups to many cells
def test_groups_are_those_of_all_pairs(spark, rows, cell_shingles, monkeypatch):
    monkeypatch.setattr(minhash, "CELL_SHINGLES", cell_shingles)
    found = minhash.near_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(3), 5, 85).collect()
    expected = plain_groups(rows, 5, 85)
    assert sorted(map(tuple, found)) == [(i, *expected[i]) for i in range(len(rows))]


def test_copies_that_are_similar_only_to_their_original(spark, monkeypatch):
    """Two changed copies differ too much from each other, so one text links the whole group."""
    monkeypatch.setattr(minhash, "CELL_SHINGLES", 600)
    rng = random.Random(9)
    base = [f"w{i}" for i in range(200)]
    rows = [(i + 5, " ".join(changed(rng, base, 3 if i else 0)), "", "") for i in range(40)]
    found = minhash.near_duplicates(spark.createDataFrame(rows, SCHEMA), 5, 85).collect()
    assert sorted((r[0], r[2]) for r in found) == [(i, g) for (i, *_), (_, g) in zip(rows, plain_groups(rows, 5, 85))]


def test_rows_without_an_id_repeated_rows_and_empty_tables(spark):
    text = "one two three four five six seven eight"
    rows = [(None, text, "", ""), (7, text, "", ""), (7, text, "", ""), (7, "other words", "", ""), (None, None, "", ""), (None, "alone here", "", "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = [tuple(r) for r in minhash.near_duplicates(docs).collect()]
    assert sorted(found, key=str) == sorted(
        [(None, 4, 7), (7, 4, 7), (7, 4, 7), (7, 1, 7), (None, 0, None), (None, 1, None)], key=str)
    assert minhash.near_duplicates(docs.limit(0)).collect() == []


def test_signature_halves_agree_as_often_as_sets_do():
    rng = np.random.default_rng(1)
    draws = minhash.MinMaxBands(600)
    draws_of = lambda s: draws.keys(np.sort(s))
    common, one, two = (rng.integers(0, 2**64, n, np.uint64) for n in (900, 50, 50))
    equal = np.mean(draws_of(np.r_[common, one]) == draws_of(np.r_[common, two]))
    assert abs(equal - 0.9 ** minhash.BAND_VALUES) < 0.08
