"""Quantiles against Spark's own exact aggregate, with ranges that must be narrowed several times."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from kassa.operators import quantiles

POINTS = [0.0, 0.01, 0.25, 0.5, 0.75, 0.999, 1.0]


@pytest.fixture(scope="module")
def table(spark):
    u, i = F.rand(7), F.col("id")
    return spark.range(40_000).select(
        F.when(i % 11 > 0, F.exp(20 * u)).alias("skewed"),
        F.lit(3.5).alias("constant"),
        F.when(i % 2 == 0, F.lit(1)).otherwise(i).alias("half_equal"),
        F.when(i < 20_000, -i).otherwise(F.lit(0)).alias("ends_in_a_tie"),
        F.when(i == 5, F.lit(float("nan"))).when(i < 9, F.lit(float("-inf"))).otherwise(u).alias("odd"),
        F.lit(None).cast("double").alias("empty"),
        F.when(i == 3, F.lit(2.0)).alias("single"),
    ).checkpoint()


@pytest.mark.parametrize("few, accuracy", [(50_000, 10_000), (20, 100), (1, 10)])
def test_same_as_percentile(table, few, accuracy, monkeypatch):
    monkeypatch.setattr(quantiles, "FEW", few)
    monkeypatch.setattr(quantiles, "ACCURACY", accuracy)
    found = quantiles.quantiles(table, {c: F.col(c) for c in table.columns}, POINTS).first()
    expected = table.agg(*[F.percentile(F.col(c).cast("double"), POINTS).alias(c) for c in table.columns]).first()
    assert found["empty"] is expected["empty"] is None
    for c in set(table.columns) - {"empty"}:
        assert found[c] == pytest.approx(expected[c], rel=1e-12, nan_ok=True), c


def test_no_task_gathers_more_than_the_limit(table, monkeypatch):
    monkeypatch.setattr(quantiles, "FEW", 50)
    monkeypatch.setattr(quantiles, "ACCURACY", 200)
    gathered = []
    collect = F.collect_list
    monkeypatch.setattr(quantiles.F, "collect_list", lambda x: gathered.append(table.agg(F.count(x)).first()[0]) or collect(x))
    quantiles.quantiles(table, {"skewed": F.col("skewed"), "half_equal": F.col("half_equal")}, [0.25, 0.5, 0.9])
    assert gathered and max(gathered) <= 50


def test_empty_table(spark):
    assert quantiles.quantiles(spark.range(0), {"id": F.col("id")}, [0.5]).first()["id"] is None
