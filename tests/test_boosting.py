"""Boosted trees against plain versions, over one task and over several."""

from __future__ import annotations

import itertools
import math
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from kassa.operators import boosting


@pytest.fixture(scope="module")
def measured(spark):
    """Rows whose target is a step of `a` plus a part of `b`; some features are missing."""
    a = F.when(F.col("id") % 11 > 0, (F.col("id") * 7 % 40).cast("double"))
    b = (F.col("id") * 13 % 17).cast("int")
    y = F.when(a.isNull(), 9.0).when(a < 20, 1.0).otherwise(5.0) + F.when(b > 8, b / 10).otherwise(0.0)
    return spark.range(3000).select("id", a.alias("a"), b.alias("b"), y.alias("y"), (1 + F.col("id") % 3).alias("w"))


def best_stump(rows: list, features: list[str]) -> tuple[float, dict[int, float]]:
    """The first tree of depth 1 by trying every split: the constant, and each row's value."""
    mean = sum(r.w * r.y for r in rows) / sum(r.w for r in rows)

    def value_and_worth(side: list) -> tuple[float, float]:
        slope, weight = sum(r.w * (r.y - mean) for r in side), sum(r.w for r in side)
        return slope / (weight + boosting.RIDGE), slope**2 / (weight + boosting.RIDGE)

    def split(feature: str, limit: float) -> tuple[list, list]:
        low = [r for r in rows if (-math.inf if r[feature] is None else r[feature]) < limit]
        return low, [r for r in rows if r not in low]

    limits = [(f, v) for f in features for v in {r[f] for r in rows} - {None}]
    sides = max((split(*limit) for limit in limits), key=lambda s: value_and_worth(s[0])[1] + value_and_worth(s[1])[1])
    return mean, {r.id: value_and_worth(side)[0] for side in sides for r in side}


def test_first_tree_is_the_best_split_of_all(spark, measured):
    rows = measured.where("id < 300")
    trees = boosting.fit_trees(rows, ["a", "b"], "y", boosting.SQUARED, rounds=1, depth=1, rate=0.5, weight="w")
    mean, values = best_stump(rows.collect(), ["a", "b"])
    got = {r.id: r.m for r in boosting.with_margin(rows, trees, ["a", "b"], "m").collect()}
    assert got == pytest.approx({i: mean + 0.5 * v for i, v in values.items()})


def test_tasks_side_by_side_grow_the_same_trees(spark, measured):
    alone, together = (
        boosting.fit_trees(measured, ["a", "b"], "y", boosting.SQUARED, 3, 2, 0.3, rows_per_task=n).orderBy("round").collect()
        for n in (10_000, 250))
    for one, other in itertools.zip_longest(alone, together):
        assert (one.feature, one.threshold) == (other.feature, other.threshold)
        assert one.value == pytest.approx(other.value)


def test_levels_over_many_blocks_take_no_second_each(spark, measured, monkeypatch):
    monkeypatch.setattr(boosting, "CHECKPOINT_TREES", 8)
    begun = time.monotonic()
    trees = boosting.fit_trees(measured, ["a", "b"], "y", boosting.SQUARED, 20, 3, 0.3, rows_per_task=250)
    assert trees.count() == 21
    assert time.monotonic() - begun < 50  # 60 levels
    assert not spark.sparkContext._jsc.getPersistentRDDs()


def test_boosted_regression_learns_steps_and_missing_values(spark, measured):
    trees = boosting.fit_trees(measured, ["a", "b"], "y", boosting.SQUARED, 80, 4, 0.3)
    errors = boosting.with_margin(measured, trees, ["a", "b"], "m").select(F.max(F.abs(F.col("m") - F.col("y")))).first()[0]
    assert errors < 0.05


def test_boosted_classes_and_weights(spark):
    rows = spark.range(2000).select((F.col("id") % 20).alias("a"), (F.col("id") % 20 == 3).cast("int").alias("label"),
                                    F.when(F.col("id") % 20 == 3, 19.0).otherwise(1.0).alias("w"))
    trees = boosting.fit_trees(rows, ["a"], "label", boosting.LOGISTIC, 30, 2, 0.3, weight="w").cache()
    assert trees.where("round = 0").first().value == pytest.approx([0.0])  # both classes weigh the same
    scored = boosting.with_probability(rows, trees, ["a"]).collect()
    assert all((r.score > 0.9) if r.label else (r.score < 0.1) for r in scored)


def test_odd_features_and_empty_tables(spark):
    rows = spark.createDataFrame(
        [(1.0, None, math.inf, 2.0), (1.0, None, math.nan, 4.0), (1.0, None, -math.inf, 6.0), (1.0, None, 0.0, None)],
        "same double, none double, far double, y double")
    features = ["same", "none", "far"]
    trees = boosting.fit_trees(rows, features, "y", boosting.SQUARED, 2, 2, 0.1)
    got = [r.m for r in boosting.with_margin(rows, trees, features, "m").collect()]
    assert np.isfinite(got).all() and len(got) == 4
    nothing = boosting.fit_trees(rows.limit(0), features, "y", boosting.SQUARED, 2, 2, 0.1)
    assert [r.m for r in boosting.with_margin(rows, nothing, features, "m").collect()] == [0.0] * 4
