"""Hard negatives against a comparison of every pair of vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from kassa.llm import hard_negatives, jobs

SCHEMA = "id long, label int, vector array<float>, is_anchor boolean, row string, cluster string"


def plain(rows, n_positives, n_negatives, low, high):
    usable = [(i, label, np.array(v + [0.0] * (9 - len(v))), anchor) for i, label, v, anchor, *_ in rows
              if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for one in usable:
        if one[3]:
            scored = sorted((-float(one[2] @ r[2]), r[0], r[1]) for r in usable if r is not one)
            for p, positive, _ in [s for s in scored if s[2] == one[1]][:n_positives]:
                fitting = [s for s in scored if s[2] != one[1] and -low * p <= -100 * s[0] <= -high * p][:n_negatives]
                found += [(one[0], positive, place + 1, s[1], -p, -s[0]) for place, s in enumerate(fitting)]
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(2)
    heads = rng.integers(-20, 20, (6, 9))
    out = []
    for i in range(900):
        vector = (heads[i % 6] + rng.integers(-9, 9, 9)).astype(float)
        out.append((i, int(i % 6 if i % 7 else (i + 1) % 6), vector.tolist(), i % 10 == 0, "clash", "clash"))
    same = out[40][2]
    return [*out, *((1000 + i, i % 2, same, i == 3, "", "") for i in range(30)),  # ties
            (None, 1, same, True, "", ""), (2000, None, same, True, "", ""), (2001, 1, None, True, "", ""),
            (2002, 1, [1.0, None], True, "", ""), (2003, 1, [float("nan")], True, "", ""), (2004, 1, [float("inf")], False, "", ""),
            (2005, 1, [0.0] * 9, True, "", ""), (2006, 1, [], True, "", ""), (2007, 77, same, True, "", ""), (2008, 2, same[:4], None, "", "")]


@pytest.mark.parametrize("shard_rows, cluster", [(1 << 15, 256), (150, 9)])
def test_same_as_every_pair(spark, rows, shard_rows, cluster, monkeypatch):
    monkeypatch.setattr(hard_negatives, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(hard_negatives, "CLUSTER_ANCHORS", cluster)
    found = hard_negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(3), 5, 10, 30, 90).collect()
    assert sorted(map(tuple, found)) == plain(rows, 5, 10, 30, 90)


def test_rows_that_repeat_an_id_and_empty_tables(spark):
    rows = [(1, 1, [2.0, 1.0], True, "", ""), (1, 1, [3.0, 1.0], True, "", ""), (2, 2, [1.0, 1.0], False, "", ""), (2, 2, [1.0, 1.0], False, "", "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert sorted(map(tuple, hard_negatives.hard_negatives(docs).collect())) == plain(rows, 5, 10, 30, 90)
    assert hard_negatives.hard_negatives(docs.limit(0)).collect() == []


def test_a_walk_ends_early_when_the_rest_cannot_count():
    """Candidates that point away are never scored: reading them would fail."""
    rng = np.random.default_rng(1)
    near = np.abs(rng.normal(size=(hard_negatives.STEP, 4)))
    vectors = np.concatenate([near, np.full((5000, 4), np.nan)])
    bound = np.r_[np.full(len(near), 10.0), np.full(5000, -1.0)]
    ids = np.arange(len(vectors))
    got = hard_negatives.walk(np.ones((1, 4)), np.array([-1]), np.array([[-np.inf]]), np.array([[np.inf]]), vectors, ids, ids, bound, 3)
    assert got["id"].tolist() == np.argsort(-near.sum(axis=1))[:3].tolist()


def test_registered_job(spark, data_root):
    path = f"{data_root}/sf0.001"
    found = [tuple(r) for r in jobs.mined_hard_negatives(spark, path).collect()]
    raw = spark.read.parquet(f"{path}/embeddings.parquet").collect()
    width = len(raw[0].embedding)
    table = np.floor(256 * np.array([r.embedding for r in raw], float))
    scores = table @ table.T
    label = np.array([(r.label + 1) % 10 if r.vec_id % 7 == 0 else r.label for r in raw])
    ids = np.array([r.vec_id for r in raw])
    expected = []
    for a in np.flatnonzero(ids % 100 == 0):
        order = np.lexsort((ids, -scores[a]))
        for p in [i for i in order if i != a and label[i] == label[a]][:5]:
            fit = [i for i in order if label[i] != label[a] and 30 * scores[a, p] <= 100 * scores[a, i] <= 90 * scores[a, p]][:10]
            expected += [(ids[a], ids[p], n + 1, ids[i], scores[a, p], scores[a, i]) for n, i in enumerate(fit)]
    assert width and sorted(found) == sorted(expected)
