"""Demand windows against a plain loop over each product's lines."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from pyspark.sql import functions as F

from kassa.operators import cleaning, demand
from kassa.operators.ordered import neighbours
from kassa.sources.shop import Shop


def plain(lines):
    by_product, found = defaultdict(list), {}
    for r in lines:
        if r.product_id is not None and r.created_on is not None:
            by_product[r.product_id].append((r.created_on, r.line_id, r.amount or 0))
    for product, rows in by_product.items():
        rows.sort()
        amounts = [a for *_, a in rows]
        before, after = [0, *amounts[:-1]], [*amounts[1:], 0]
        for i, (at, line, _) in enumerate(rows):
            def back(values, days):
                return sum(values[j] for j in range(i + 1) if rows[j][0] > at - timedelta(days))
            ahead = sum(a for t, _, a in rows if at < t <= at + timedelta(7))
            found[line] = (product, back(before, 7), back(before, 30), back(after, 7), ahead)
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_exports(spark, data_root, folder):
    lines = cleaning.dedupe_by_key(Shop(spark, f"{data_root}/{folder}").lines, "line_id").checkpoint()
    found = {r[0]: tuple(r[1:]) for r in demand.demand_windows(lines).collect()}
    assert found == plain(lines.collect())


def test_edges_of_windows_and_periods(spark):
    start = datetime(2025, 1, 1)
    gaps = [0, 0, 1, 6.999999, 7, 7.000001, 23, 29.999999, 30, 30.5, 60, 60, 400]
    rows = [(i, 1, start + timedelta(g), i + 1) for i, g in enumerate(gaps)] + [(99, 2, datetime(1969, 12, 31), -4)]
    lines = spark.createDataFrame(rows, "line_id long, product_id long, created_on timestamp_ntz, amount long").repartition(3)
    assert {r[0]: tuple(r[1:]) for r in demand.demand_windows(lines).collect()} == plain(lines.collect())
    plan = demand.demand_windows(lines)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Generate explode") == 1


def test_lines_are_shuffled_twice_and_period_ends_once(spark):
    lines = spark.createDataFrame([(1, 1, datetime(2025, 1, 1), 1)], "line_id long, product_id long, created_on timestamp_ntz, amount long")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # so that the plan shows reused shuffles before it runs
    try:
        plan = demand.demand_windows(lines)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("Exchange hashpartitioning") - plan.count("ReusedExchange") == 3


def test_neighbours_on_both_sides_are_those_of_each_side(spark):
    rows = [(1, 0, 5), (1, 1, None), (1, 2, 7), (1, 19, 8), (1, 30, 9), (1, 31, None), (2, 3, 1), (None, 1, 2), (None, 2, 3), (3, None, 4)]
    d = spark.createDataFrame(rows, "g long, at long, x long").repartition(3)
    bucket = F.floor(F.col("at") / 10)
    prev, after, both = ({(r.g, r.at): r for r in neighbours(d, ["at"], bucket, ["x"], ["g"], side).collect()} for side in ("prev", "next", "both"))
    assert {k: (r.x, r.prev_x, r.next_x) for k, r in both.items()} == {k: (r.x, r.prev_x, after[k].next_x) for k, r in prev.items()}
    assert len(both) == 7 and (both[1, 19].prev_x, both[1, 19].next_x) == (7, 9)


def test_neighbours_on_both_sides_settle_ties_by_the_other_columns(spark):
    for values in ([3, 1, 2, 2], [2, 3, 2, 1]):
        d = spark.createDataFrame([(1, 5, x) for x in values], "g long, at long, x long")
        both = neighbours(d, ["at"], F.lit(0), ["x"], ["g"], "both").collect()
        assert {(r.x, r.prev_x, r.next_x) for r in both} == {(1, None, 2), (2, 1, 2), (2, 2, 3), (3, 2, None)} and len(both) == 4
