"""The report jobs compared with their reference SQL, on clean and on irregular tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pytest

from kassa.operators.cleaning import standardize_columns
from kassa.plans import report_jobs
from kassa.plans.common import reference_sql
from kassa.sources.order_exports import ORDER_COLUMNS, standard_orders
from kassa.sources.tables import csv_sink

#: Columns that name a row of each job's result.
KEYS = {
    "category_sales_trend": 2, "cohort_retention": 2, "segment_migration": 2, "late_lines": 2, "master_join_losses": 1,
    "also_bought": 2, "delivery_performance": 2, "supplier_lead_time_risk": 1, "bundle_campaign_uplift": 2,
}


def same(a, b) -> bool:
    if isinstance(a, float) and b is not None:
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", KEYS)
def test_report_matches_reference_sql(spark, data_root, folder, name):
    tables = os.path.join(data_root, folder)
    con = duckdb.connect()
    for path in glob.glob(f"{tables}/*.parquet"):
        con.execute(f"CREATE VIEW {os.path.basename(path)[:-8]} AS SELECT * FROM '{path}'")
    result = con.execute(reference_sql(name))
    columns = [c[0] for c in result.description]
    expected = {row[:KEYS[name]]: row for row in result.fetchall()}
    got = getattr(report_jobs, name)(spark, tables)
    assert got.columns == columns
    rows = [tuple(row) for row in got.collect()]
    assert len(rows) == len(expected) and {r[:KEYS[name]] for r in rows} == set(expected)
    assert [(r, expected[r[:KEYS[name]]]) for r in rows if not all(map(same, r, expected[r[:KEYS[name]]]))] == []


def test_text_export_keeps_odd_text_and_finds_renamed_columns(spark, tmp_path):
    # Made-up orders: text with quotes, commas, line breaks and outer spaces, and missing values.
    text = [' a "b", c\r\nd ', "N/A", "", None, "é\\"]
    rows = [(i, t, "2025-01-02 03:04:05.000006") for i, t in enumerate(text)]
    csv_sink(spark.createDataFrame(rows, "Id long, DeliveryCity string, Updated_On string"), f"{tmp_path}/made")
    got = standard_orders(spark, [f"{tmp_path}/made", f"{tmp_path}/made"]).orderBy("order_id").collect()
    assert [row.city for row in got] == [text[0], None, None, None, text[4]]
    assert {row.updated_on.microsecond for row in got} == {6} and {row.country for row in got} == {"Unknown"}


def test_two_headers_for_one_column_are_an_error(spark):
    with pytest.raises(ValueError, match="order_id"):
        standardize_columns(spark.createDataFrame([("1", "2")], "Id string, order_id string"), ORDER_COLUMNS)
