"""Multi-label report and one-hot indicators checked against plain Python on rows built here."""

from __future__ import annotations

import itertools
import random

import pytest

from kassa.operators import multilabel
from kassa.plans import label_jobs
from kassa.sources.tables import latest_output, write_output


def _prf(tp, fp, fn):
    p = tp / (tp + fp) if tp + fp else 0.0
    r = tp / (tp + fn) if tp + fn else 0.0
    return p, r, (2 * p * r / (p + r) if p + r else 0.0)


def test_report_matches_hand_computation(spark):
    rnd = random.Random(11)
    labels = ["a", "b", "c", "never"]
    rows = [(o, lab, int(rnd.random() < 0.4) if lab != "never" else 0, int(rnd.random() < 0.5))
            for o, lab in itertools.product(range(40), labels)]
    df = spark.createDataFrame(rows, "order_id long, label string, y int, yhat int")
    got = {r["label"]: r for r in multilabel.multilabel_report(df).collect()}
    counts = {}
    for lab in labels:
        sel = [(y, h) for _, lb, y, h in rows if lb == lab]
        counts[lab] = (sum(y & h for y, h in sel), sum((1 - y) & h for y, h in sel), sum(y & (1 - h) for y, h in sel),
                       sum(y for y, _ in sel))
    for lab, (tp, fp, fn, sup) in counts.items():
        assert (got[lab]["precision"], got[lab]["recall"], got[lab]["f1"]) == pytest.approx(_prf(tp, fp, fn))
        assert got[lab]["support"] == sup
    total = sum(c[3] for c in counts.values())
    micro = _prf(sum(c[0] for c in counts.values()), sum(c[1] for c in counts.values()), sum(c[2] for c in counts.values()))
    assert (got["micro avg"]["precision"], got["micro avg"]["recall"], got["micro avg"]["f1"]) == pytest.approx(micro)
    per = [_prf(*c[:3]) for c in counts.values()]
    assert got["macro avg"]["f1"] == pytest.approx(sum(x[2] for x in per) / len(per))
    weighted = sum(x[2] * c[3] for x, c in zip(per, counts.values())) / total
    assert got["weighted avg"]["f1"] == pytest.approx(weighted)
    samples = []
    for o in range(40):
        sel = [(y, h) for oo, _, y, h in rows if oo == o]
        samples.append(_prf(sum(y & h for y, h in sel), sum((1 - y) & h for y, h in sel), sum(y & (1 - h) for y, h in sel)))
    assert got["samples avg"]["recall"] == pytest.approx(sum(s[1] for s in samples) / 40)
    assert got["samples avg"]["f1"] == pytest.approx(sum(s[2] for s in samples) / 40)
    assert all(got[k]["support"] == total for k in ("micro avg", "macro avg", "weighted avg", "samples avg"))


def test_one_hot_drops_first_value_by_code_point(spark):
    rows = [(1, "België"), (2, "BE"), (3, "Belgium"), (4, "BE")]
    df = spark.createDataFrame(rows, "order_id long, region string")
    got = {(r["order_id"], r["region_value"]): r["indicator"] for r in multilabel.one_hot(df).collect()}
    vocab = sorted({r for _, r in rows})[1:]
    assert got == {(o, v): int(r == v) for o, r in rows for v in vocab}


def test_predictions_are_stored_for_the_files_they_cover(spark, tmp_path):
    (tmp_path / "orders").mkdir()
    (tmp_path / "orders" / "1.parquet").write_bytes(b"one")
    name = label_jobs._predictions_name(spark, str(tmp_path))
    write_output(spark.range(1), name)
    assert latest_output(spark, label_jobs._predictions_name(spark, str(tmp_path))) is not None
    (tmp_path / "orders" / "2.parquet").write_bytes(b"two")
    assert latest_output(spark, label_jobs._predictions_name(spark, str(tmp_path))) is None


def test_label_table_moves_orders_and_not_their_labels(spark):
    orders = [(o, "north", 1, 2, 3) for o in range(400)] + [(None, None, None, None, None)]
    features = spark.createDataFrame(orders, "order_id long, region string, month int, weekday int, quantity long")
    basket = spark.createDataFrame([(o, f"p{o % 60}", int(o % 3 > 0)) for o in range(300)], "order_id long, name string, in_basket int")
    top = spark.createDataFrame([(f"p{i}", i + 1) for i in range(50)], "name string, rank int")
    table = multilabel.label_table(features, basket, top)
    found = table.collect()
    expected = {(o, f"p{i}"): int(o is not None and o < 300 and o % 60 == i and o % 3 > 0) for o, *_ in orders for i in range(50)}
    assert len(found) == len(expected) and {(r.order_id, r.label): r.y for r in found} == expected
    plan = table._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate") < plan.index("Join"), "labels are listed after the join"


def test_labels_are_counted_per_distinct_features(spark):
    orders = spark.range(600).selectExpr(
        "id AS order_id", "int(id % 3) AS month", "CASE WHEN id % 2 = 0 THEN array(1) WHEN id % 5 = 0 THEN array(1, 2) ELSE array() END AS held")
    top = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], "name string, rank int")
    counts = multilabel.label_counts(orders, top, ["month"])
    rows = orders.collect()
    expected = {(name, m): (200, sum(r.month == m and rank in r.held for r in rows))
                for rank, name in enumerate("abc", 1) for m in range(3)}
    assert {(r.label, r.month): (r.n, r.y) for r in counts.collect()} == expected
    scored = counts.selectExpr("*", "CASE WHEN rank = month + 1 THEN 0.5 ELSE 0.4 END AS score")
    likely = multilabel.with_likely_labels(orders, scored, ["month"])
    assert likely.count() == 600, "one row per order, not one per label"
    assert {(r.order_id, r.label): (r.y, r.yhat) for r in multilabel.label_predictions(likely, top).collect()} == {
        (r.order_id, name): (int(rank in r.held), int(rank == r.month + 1)) for r in rows for rank, name in enumerate("abc", 1)}


def test_stored_orders_are_read_back_per_label(spark, tmp_path):
    (tmp_path / "1.parquet").write_bytes(b"one")
    name = label_jobs._predictions_name(spark, str(tmp_path))
    assert label_jobs._stored_predictions(spark, str(tmp_path)) is None
    write_output(spark.createDataFrame([("a", 1), ("b", 2)], "name string, rank int"), label_jobs._names_name(name))
    write_output(spark.createDataFrame([(7, [1], []), (8, [], [2])], "order_id long, held array<int>, likely array<int>"), name)
    found = label_jobs._stored_predictions(spark, str(tmp_path)).collect()
    assert {tuple(r) for r in found} == {(7, "a", 1, 0), (7, "b", 0, 0), (8, "a", 0, 0), (8, "b", 0, 1)}
