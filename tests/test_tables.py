"""Tables that are replaced while others read them."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from kassa.plans import bundle_jobs, cleaning_jobs, report_jobs, sales_jobs
from kassa.sources.tables import replace_table, superseded_versions, table_scan


def test_a_name_leads_to_the_newest_version_and_old_readers_go_on(spark):
    first = replace_table(spark.range(3), "kept/apart")
    by_name = table_scan(spark, "kept/apart")
    assert superseded_versions(spark, "kept/apart") == []
    replace_table(spark.range(5).withColumn("more", F.lit("x")), "kept/apart")
    assert (first.count(), by_name.count()) == (3, 3)
    assert table_scan(spark, "kept/apart").columns == ["id", "more"] and table_scan(spark, "kept/apart").count() == 5
    old, = superseded_versions(spark, "kept/apart")
    assert spark.read.parquet(old).count() == 3


def test_a_failed_replacement_leaves_the_table_as_it_was(spark):
    replace_table(spark.range(4), "survives")
    with pytest.raises(Exception, match="made to fail"):
        replace_table(spark.range(9).select(F.raise_error(F.lit("made to fail")).alias("id")), "survives")
    assert table_scan(spark, "survives").count() == 4


def test_jobs_replace_their_tables(spark, data_root):
    large, small = f"{data_root}/sf0.01", f"{data_root}/sf0.001"
    orders = sales_jobs.current_orders(spark, large)
    cleaning_jobs.clean_exports(spark, large).collect()
    before = table_scan(spark, "clean/orders")
    n = before.count()
    report = {r.table_name: r.rows_out for r in cleaning_jobs.clean_exports(spark, small).collect()}
    assert n == before.count() == orders.count() > report["orders"]
    assert {name: table_scan(spark, f"clean/{name}").count() for name in report} == report
    again = sales_jobs.current_orders(spark, small)
    assert table_scan(spark, "current_orders").exceptAll(again).isEmpty() and orders.count() == n


def test_products_and_json_reports_stay_readable(spark, data_root):
    products = cleaning_jobs.product_table_load(spark, f"{data_root}/sf0.01")
    report = bundle_jobs.write_json_lines(spark.range(2), "report_made_twice")
    n = products.count()
    assert cleaning_jobs.product_table_load(spark, f"{data_root}/sf0.001").count() < n == products.count()
    bundle_jobs.write_json_lines(spark.range(1), "report_made_twice")
    assert report.count() == 2


def test_supplier_risk_writes_its_products(spark, data_root):
    suppliers = report_jobs.supplier_lead_time_risk(spark, f"{data_root}/sf0.01")
    products = table_scan(spark, "products_at_risk")
    assert products.columns == ["product_id", "supplier_name", "total_stock", "demand", "revenue_at_risk"]
    assert products.where("total_stock >= demand").isEmpty()
    assert products.count() == suppliers.agg(F.sum("products_at_risk")).first()[0] > 0
