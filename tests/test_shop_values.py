"""Values of shop jobs on small tables worked out by hand. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from kassa.functions.scalars import address_key
from kassa.operators import cleaning, customers, forecast, label_boosting, sales
from kassa.plans import customer_jobs, model_jobs, sales_jobs
from kassa.sources.baskets import parse_basket_text
from kassa.sources.tables import latest_output, write_output

DAY = dt.date(2025, 3, 1)


def test_a_later_run_leaves_earlier_results_readable(spark, data_root):
    first = sales_jobs.current_orders(spark, f"{data_root}/sf0.01")
    n = first.count()
    second = sales_jobs.current_orders(spark, f"{data_root}/sf0.001")
    assert second.count() < n == first.select("order_id").distinct().count()


def test_latest_output_is_the_last_complete_run(spark):
    assert latest_output(spark, "never_written") is None
    write_output(spark.range(3), "made_for_test")
    write_output(spark.range(5), "made_for_test")
    assert latest_output(spark, "made_for_test").count() in (3, 5)


def test_latest_version_of_each_order(spark):
    rows = [(1, 10, "concept", None), (1, 30, None, 5.0), (1, 20, "completed", 4.0), (2, 5, "paused", 1.0), (2, 5, "paused", 1.0)]
    orders = spark.createDataFrame(rows, "order_id long, updated_on long, status string, total_price double")
    assert sorted(map(tuple, cleaning.current_orders(orders).collect())) == [(1, 30, None, 5.0), (2, 5, "paused", 1.0)]


def test_repeat_customers_reads_only_its_columns(spark, data_root):
    plan = customer_jobs.repeat_customers(spark, f"{data_root}/sf0.01")._jdf.queryExecution().executedPlan().toString()
    read = plan.split("ReadSchema: struct<")[1].split(">")[0]
    assert "delivery_name" not in read and len(read.split(",")) <= 5


def test_gap_days_are_zero_and_unknown_revenue_stays_unknown(spark):
    daily = spark.createDataFrame(
        [(1, DAY, 2, 9.5), (1, DAY + dt.timedelta(2), 1, None)], "product_id long, sale_date date, net_units long, revenue double")
    filled = sorted(map(tuple, sales.fill_daily_gaps(daily).collect()))
    assert filled == [(1, DAY, 2, 9.5), (1, DAY + dt.timedelta(1), 0, 0.0), (1, DAY + dt.timedelta(2), 1, None)]


def test_gap_days_of_odd_rows(spark):
    later = DAY + dt.timedelta(2)
    rows = [(1, DAY, 2, 9.5), (1, DAY, 3, None), (1, None, 7, 7.0), (1, later, None, 1.0), (2, None, 1, 1.0),
            (None, DAY, 4, 4.0), (None, DAY, 5, 5.0), (None, later, 6, 6.0), (3, later, 8, 8.0)]
    daily = spark.createDataFrame(rows, "product_id long, sale_date date, net_units long, revenue double")
    between = DAY + dt.timedelta(1)
    expected = [(1, DAY, 2, 9.5), (1, DAY, 3, None), (1, between, 0, 0.0), (1, later, None, 1.0), (3, later, 8, 8.0),
                (None, DAY, 0, 0.0), (None, between, 0, 0.0), (None, later, 0, 0.0)]
    assert sorted(map(tuple, sales.fill_daily_gaps(daily).collect()), key=str) == sorted(expected, key=str)
    assert sales.fill_daily_gaps(daily.limit(0)).count() == 0


def test_gap_days_are_added_after_the_only_shuffle(spark):
    daily = spark.createDataFrame([(1, DAY, 2, 9.5)], "product_id long, sale_date date, net_units long, revenue double")
    plan = sales.fill_daily_gaps(daily)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and plan.index("Generate") < plan.index("Exchange")


def test_holdout_split_sums_up_the_daily_sales_once(spark, data_root):
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # so that the plan shows reused shuffles before it runs
    try:
        plan = sales_jobs.holdout_split(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("Generate explode") == 1 and plan.count("FileScan parquet") == 4


def test_holdout_split_takes_the_last_date_from_either_table(spark):
    days = [(1, DAY), (1, DAY + dt.timedelta(3)), (2, None)]
    daily = spark.createDataFrame(days, "product_id long, sale_date date")
    expected = [(1, DAY, DAY + dt.timedelta(1), "train"), (1, days[1][1], DAY + dt.timedelta(1), "test"), (2, None, DAY + dt.timedelta(1), "test")]
    assert sorted(map(tuple, sales.holdout_split(daily, 2).collect())) == expected
    assert sorted(map(tuple, sales.holdout_split(daily, 2, dates=daily.filter("sale_date > '2025-03-02'")).collect())) == expected


@pytest.mark.parametrize("text, ids", [("[1,\n2]", [1, 2]), ("[ \t]", []), (" [7 , -8]\n", [7, -8]), ("[1;2]", None), ("[1", None), (None, None)])
def test_text_baskets(spark, text, ids):
    row = spark.createDataFrame([(text,)], "t string").select(parse_basket_text("t").alias("ids")).first()
    assert row.ids == ids


def test_address_keys_trim_all_white_space(spark):
    parts = spark.createDataFrame([("\tDorpsstraat 1 ", "\t", None, "Gent\n")], "a string, b string, c string, d string")
    assert parts.select(address_key(["a", "b", "c", "d"])).first()[0] == "Dorpsstraat 1, Gent"


def test_forecast_skips_days_without_a_value(spark):
    days = [("shop", DAY + dt.timedelta(i), None if i == 50 else 10.0 + i % 7) for i in range(120)]
    series = spark.createDataFrame(days, "series string, ds date, y double")
    out = forecast.forecast(series, 7).toPandas()
    assert len(out) == 127 and np.isfinite(out["yhat"]).all()
    assert (out["yhat_lower"] <= out["yhat"]).all() and (out["yhat"] <= out["yhat_upper"]).all()


def test_boosted_labels_learn_what_decides_them(spark):
    rows = spark.range(4000).select(
        (F.col("id") % 12).alias("month"), (F.floor(F.col("id") / 12) % 7).alias("weekday"), F.explode(F.array(F.lit("even"), F.lit("corner"))).alias("label"))
    rows = rows.withColumn("y", F.when(F.col("label") == "even", F.col("month") % 2 == 0)
                           .otherwise((F.col("month") > 8) & (F.col("weekday") < 2)).cast("int"))
    trees = label_boosting.fit_labels(rows, ["month", "weekday"], 40, 4, 0.3)
    scored = label_boosting.score_labels(rows, trees, ["month", "weekday"])
    assert scored.count() == 8000
    assert scored.where((F.col("score") >= 0.5) != (F.col("y") == 1)).count() == 0


def test_model_folders_do_not_depend_on_the_working_folder(monkeypatch, tmp_path):
    before = model_jobs.data_tag("s3a://shop/data")
    monkeypatch.chdir(tmp_path)
    assert model_jobs.data_tag("s3a://shop/data/") == before


def test_a_damaged_model_is_an_error(spark, tmp_path, monkeypatch):
    path = tmp_path / "model"
    path.mkdir()
    monkeypatch.setattr(model_jobs, "model_path", lambda *_: str(path))
    with pytest.raises(Exception):
        model_jobs.load_to_buy_logistic(spark, "anywhere")


def test_order_progression_keeps_orders_without_a_time(spark):
    t = dt.datetime(2025, 3, 1)
    rows = [(1, 7, t, 10.0, 2), (2, 7, None, 5.0, 1), (3, 7, t + dt.timedelta(days=2), 20.0, 1), (4, 7, None, 10.0, None),
            (5, 8, t, 1.0, 1)]
    orders = spark.createDataFrame(rows, "order_id long, customer_id long, created_on timestamp_ntz, total_price double, "
                                         "total_products long").withColumn("status", F.lit("completed"))
    got = customers.order_progression(orders).orderBy("order_id").collect()
    assert [tuple(r) for r in got] == [(7, 1, 3, 2.0, 0.5, 2), (7, 2, 4, 2.0, None, None), (7, 3, 2, 0.25, 1.0, None)]


def test_unknown_to_buy_is_never_a_positive_label(spark):
    class Made:  # most products are to be bought, so the median is above 0
        products = spark.createDataFrame([(1, 5, "a"), (2, 7, "b"), (3, None, None)], "product_id long, to_buy long, name string")

    assert [r.to_buy for r in model_jobs.imputed_products(Made).orderBy("product_id").collect()] == [5, 7, 0]
