"""Jobs compared with their reference SQL, run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd
import pytest

from kassa.operators import mining
from kassa.plans import cleaning_jobs, customer_jobs, model_jobs, sales_jobs
from kassa.plans.common import ShopInputs, reference_sql

TABLES = ("shop_orders", "order_lines", "shop_products", "shop_customers", "product_stock", "address_geocodes")

JOBS = {
    "current_orders": sales_jobs.current_orders,
    "completed_orders": sales_jobs.completed_orders,
    "rfm_metrics": customer_jobs.rfm_metrics,
    "repeat_customers": customer_jobs.repeat_customers,
    "total_demand": sales_jobs.total_demand,
    "stock_positions": sales_jobs.stock_positions,
}

#: Jobs whose reference SQL reads the views of shop_views.sql.
VIEW_JOBS = {
    "master_dataset": sales_jobs.master_dataset,
    "net_sales": sales_jobs.net_sales,
    "order_baskets": sales_jobs.order_baskets,
    "basket_matrix": sales_jobs.basket_matrix,
    "daily_product_sales": sales_jobs.daily_product_sales,
    "order_features": sales_jobs.order_features,
    "product_sales_stats": sales_jobs.product_sales_stats,
    "first_sale_dates": sales_jobs.first_sale_dates,
    "first_sale_split": model_jobs.first_sale_split,
    "class_weights": model_jobs.class_weights,
    "items_with_products": sales_jobs.items_with_products,
    "top_products_by_units": sales_jobs.top_products_by_units,
    "top_products_by_lines": sales_jobs.top_products_by_lines,
    "fill_daily_gaps": sales_jobs.fill_daily_gaps,
    "holdout_split": sales_jobs.holdout_split,
    "reorder_points": sales_jobs.reorder_points,
    "purchase_intervals": customer_jobs.purchase_intervals,
    "rfm_scores": customer_jobs.rfm_scores,
    "customer_features": customer_jobs.customer_features,
    "best_order_times": customer_jobs.best_order_times,
    "impute_median": cleaning_jobs.impute_median,
    "impute_mode": cleaning_jobs.impute_mode,
    "impute_timestamp": cleaning_jobs.impute_timestamp,
    "country_codes": cleaning_jobs.country_codes,
    "bundle_labels": cleaning_jobs.bundle_labels,
    "geocode_fill": cleaning_jobs.geocode_fill,
}


def _duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    return con


def _normalise(df: pd.DataFrame) -> list[tuple]:
    def cell(v):
        if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
            return None
        if isinstance(v, float):
            return round(v, 6)
        if hasattr(v, "tolist"):
            return tuple(v.tolist())
        if isinstance(v, list):
            return tuple(v)
        if isinstance(v, pd.Timestamp):
            return v.to_pydatetime().replace(tzinfo=None)
        if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
            return dt.datetime.combine(v, dt.time())
        return v
    rows = [tuple(cell(v) for v in r) for r in df.astype(object).itertuples(index=False)]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, sf001, name):
    got = JOBS[name](spark, sf001)
    expected = _duck(sf001).execute(reference_sql(name)).df()
    assert list(got.columns) == list(expected.columns)
    g = _normalise(got.toPandas())
    e = _normalise(expected[list(got.columns)])
    assert len(g) == len(e) > 0
    assert g == e


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(VIEW_JOBS))
def test_job_matches_reference_sql_over_views(spark, data_root, folder, name):
    con = _duck(f"{data_root}/{folder}")
    con.execute(reference_sql("shop_views"))
    expected = con.execute(reference_sql(name)).df()
    got = VIEW_JOBS[name](spark, f"{data_root}/{folder}").toPandas()
    assert list(got.columns) == list(expected.columns)
    g, e = _normalise(got), _normalise(expected)
    assert len(g) == len(e) > 0
    for one, other in zip(g, e):
        assert one == tuple(pytest.approx(x, rel=1e-9, abs=2e-6) if isinstance(x, float) else x for x in other)


def test_frequent_itemsets_first_two_levels_match_sql(spark, sf001):
    net = ShopInputs(spark, sf001).net_sales
    sets = mining.frequent_itemsets(mining.basket_sets(net)).filter("size <= 2")
    con = duckdb.connect()
    con.register("net_sales", net.select("order_id", "product_id").toPandas())
    expected = con.execute(reference_sql("frequent_pairs")).df()
    g = _normalise(sets.toPandas())
    e = _normalise(expected[["items", "size", "support"]])
    assert len(g) == len(e) > 0
    assert g == e
