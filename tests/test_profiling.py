"""Table profiles against plain numpy and Python versions, on clean and on odd exports."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from kassa.operators import metrics, ordered
from kassa.plans import profile_jobs
from kassa.sources.shop import Shop

KEY = "product_id"


def near(value):
    return pytest.approx(value, rel=1e-9, abs=1e-9)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def products(spark, folder):
    return Shop(spark, folder).products.collect()


@pytest.fixture(scope="module")
def orders(spark, folder):
    return Shop(spark, folder).orders


@pytest.fixture(scope="module")
def numbers(products):
    """Non-null values of each numeric column of the products."""
    names = ["product_id", "price", "total_stock", "to_buy", "weight", "delivery_time"]
    return {c: np.array([r[c] for r in products if r[c] is not None], float) for c in names}


def measures(numbers):
    return {c: x for c, x in numbers.items() if c != KEY}


def fences(x):
    q1, q3 = np.quantile(x, [0.25, 0.75])
    return q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)


def test_numeric_summary(spark, folder, numbers):
    found = {r.column_name: tuple(r[1:]) for r in profile_jobs.numeric_summary(spark, folder).collect()}
    assert found.keys() == numbers.keys()
    for c, x in numbers.items():
        expected = [x.mean(), x.std(ddof=1), x.min(), *np.quantile(x, [0.25, 0.5, 0.75]), x.max()]
        assert found[c][0] == len(x)
        assert found[c][1:] == pytest.approx(expected, abs=0.00501, rel=1e-12), c


def test_iqr_outliers(spark, folder, numbers, products):
    expected = {}
    for c, x in measures(numbers).items():
        low, high = fences(x)
        n = int(((x < low) | (x > high)).sum())
        pct = 100 * n / len(products)
        if low != high and n:
            expected[c] = (near(low), near(high), n, near(pct), "high" if pct > 10 else "medium" if pct > 5 else "low")
    assert expected and {r[0]: tuple(r[1:]) for r in profile_jobs.iqr_outliers(spark, folder).collect()} == expected


def test_zscore_outliers(spark, folder, numbers):
    expected = {c: (n, near(100 * n / len(x))) for c, x in measures(numbers).items()
                if x.std() > 0 and (n := int((np.abs(x - x.mean()) / x.std() > 3).sum()))}
    assert expected and {r[0]: tuple(r[1:]) for r in profile_jobs.zscore_outliers(spark, folder).collect()} == expected


def test_flag_outlier_rows(spark, folder, numbers, products):
    limits = {c: fences(numbers[c]) for c in ("price", "weight")}
    outside = lambda r, c: r[c] is not None and not limits[c][0] <= r[c] <= limits[c][1]
    expected = Counter((r[KEY], p := outside(r, "price"), w := outside(r, "weight"), p or w) for r in products)
    assert Counter(map(tuple, profile_jobs.flag_outlier_rows(spark, folder).collect())) == expected


def test_histogram(spark, folder, numbers):
    found = {(r.column_name, r.bin): (r.bin_lo, r.bin_hi, r["count"]) for r in profile_jobs.histogram(spark, folder).collect()}
    assert len(found) == 30 * len(measures(numbers))
    for c, x in measures(numbers).items():
        width = (x.max() - x.min()) / 30
        place = np.minimum(np.floor((x - x.min()) / width), 29) if width else np.zeros(len(x))
        for i in range(30):
            assert found[c, i + 1] == (near(x.min() + i * width), near(x.min() + (i + 1) * width), int((place == i).sum()))


def test_box_stats(spark, folder, numbers):
    found = {r.column_name: tuple(r[1:]) for r in profile_jobs.box_stats(spark, folder).collect()}
    assert found.keys() == measures(numbers).keys()
    for c, x in measures(numbers).items():
        low, high = fences(x)
        expected = [*np.quantile(x, [0.25, 0.5, 0.75]), x.mean(), x[x >= low].min(), x[x <= high].max(), ((x < low) | (x > high)).sum()]
        assert found[c] == near(expected), c


def test_density_curve(spark, folder, numbers):
    found = profile_jobs.density_curve(spark, folder).toPandas().sort_values("point")
    assert set(found.column_name) == measures(numbers).keys()
    for c, x in measures(numbers).items():
        mine = found[found.column_name == c]
        h, spread = x.std(ddof=1) * len(x) ** -0.2, x.max() - x.min()
        grid = np.linspace(x.min() - spread / 2, x.max() + spread / 2, 1000)
        density = np.exp(-(((grid[:, None] - x) / h) ** 2) / 2).sum(axis=1) / (len(x) * h * math.sqrt(2 * math.pi))
        assert mine.point.tolist() == list(range(1, 1001))
        assert np.allclose(mine.x, grid) and np.abs(mine.density - density).max() < 1e-9


def test_correlation_matrix(spark, folder, products, numbers):
    found = {tuple(r[:2]): r[2] for r in profile_jobs.correlation_matrix(spark, folder).collect()}
    names = [c for c, x in measures(numbers).items() if len(set(x)) > 1]
    assert found.keys() == {(a, b) for a in names for b in names}
    for a, b in found:
        both = np.array([(r[a], r[b]) for r in products if r[a] is not None and r[b] is not None], float)
        assert found[a, b] == near(np.corrcoef(both.T)[0, 1])


def test_overview_missing_and_duplicates(spark, folder, orders):
    rows = orders.collect()
    overview = {r.column_name: tuple(r[1:]) for r in profile_jobs.table_overview(spark, folder).collect()}
    assert overview == {c: (kind, "id" in c or "order" in c, len(rows), len(orders.columns)) for c, kind in orders.dtypes}
    missing = {c: n for c in orders.columns if (n := sum(r[c] is None for r in rows))}
    found = profile_jobs.missing_profile(spark, folder).collect()
    assert [tuple(r) for r in found] == [(c, n, near(100 * n / len(rows))) for c, n in sorted(missing.items(), key=lambda x: (-x[1], x[0]))]
    lines = Shop(spark, folder).lines.collect()
    copies = len(lines) - len(set(lines))
    assert tuple(profile_jobs.duplicate_profile(spark, folder).first()) == (len(lines), copies, near(100 * copies / len(lines)), len(lines) - copies)


def test_categories_and_times(spark, folder, orders):
    rows = orders.collect()
    expected = []
    for c in [name for name, kind in orders.dtypes if kind == "string"]:
        counts = Counter(r[c] for r in rows if r[c] is not None)
        top = sorted(counts.items(), key=lambda x: (-x[1], x[0].encode()))[:10]
        expected += [(c, i + 1, v, n, near(100 * n / sum(n for _, n in top)), len(counts)) for i, (v, n) in enumerate(top)]
    found = sorted(map(tuple, profile_jobs.categorical_profile(spark, folder).collect()), key=lambda r: r[:2])
    assert found == sorted(expected, key=lambda r: r[:2])
    spans = {r.column_name: tuple(r[1:]) for r in profile_jobs.datetime_profile(spark, folder).collect()}
    times = {c: [r[c] for r in rows if r[c] is not None] for c in ("created_on", "updated_on")}
    assert spans == {c: (min(x), max(x), len(rows) - len(x)) for c, x in times.items()}
    lines = Counter(r.created_on for r in Shop(spark, folder).lines.collect() if r.created_on)
    assert {r.value: r["count"] for r in profile_jobs.datetime_frequency(spark, folder).collect()} == lines


def test_quality_advice(spark, folder, orders):
    rows = orders.collect()
    missing = {c: sum(r[c] is None for r in rows) for c in orders.columns}
    expected = {("drop_column", c) for c, n in missing.items() if 2 * n > len(rows)}
    expected |= {("no_missing", None)} if not any(missing.values()) else set()
    expected |= {("remove_duplicates", None)} if len(set(rows)) < len(rows) else set()
    texts = [c for c, kind in orders.dtypes if kind == "string" and len({r[c] for r in rows} - {None}) > 50]
    expected |= {("encode", c) for c in texts[:3]}
    for c in [name for name, kind in orders.dtypes if kind in ("bigint", "double") and name != "order_id"]:
        x = np.array([r[c] for r in rows if r[c] is not None], float)
        low, high = fences(x) if len(x) else (0, 0)
        if low != high and ((x < low) | (x > high)).any():
            expected.add(("inspect_outliers", c))
    assert {tuple(r) for r in profile_jobs.quality_advice(spark, folder).collect()} == expected


def test_curves_over_scores_that_crowd_in_a_tiny_range(spark):
    """Most scores lie within 1e-9 of each other and still spread over many buckets."""
    i = F.col("id")
    scored = spark.range(3000).select(
        F.when(i % 50 == 0, i / 3000).otherwise(0.5 + i * 1e-13).alias("score"), (F.xxhash64("id") % 3 == 0).cast("int").alias("y")).checkpoint()
    bucket = ordered.value_bucket(scored, "score")
    sizes = [r["count"] for r in scored.groupBy(bucket.alias("b")).count().collect()]
    assert len(sizes) > 100 and max(sizes) < 100
    rows = sorted(((r.score, r.y) for r in scored.collect()), reverse=True)
    hits = np.cumsum([y for _, y in rows])
    found = sorted(map(tuple, metrics.roc_curve(scored).collect()))
    assert [r[3] for r in found[1:]] == near(hits / hits[-1])
    assert [r[2] for r in found[1:]] == near((np.arange(1, 3001) - hits) / (3000 - hits[-1]))
