"""Segment and bundle jobs: profiles, labels, priced bundle tiers, recommendations, expected
performance, price points, campaigns, and the whole bundle run with its exported report.

The bundle operators take any ``(customer_id, segment)`` table. The single-table jobs below use
the customers' RFM recency score as the segment, which needs no clustering and so keeps each job
small; ``bundle_recommendation_run`` drives the same operators with the density segmentation.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.operators import bundles, customers
from kassa.plans.common import ShopInputs
from kassa.sources.tables import write_json_lines, write_output
from kassa.operators.values import with_values

CATALOG_COLUMNS = ["segment", "tier", "name", "target_price", "product_count", "discount_pct", "cross_sell"]


class BundleRun:
    """Every table of one bundle run over one segmentation; each is built once when first used."""

    def __init__(self, shop: ShopInputs, segments: DataFrame, as_of: str = "2026-01-01"):
        self.shop = shop
        self.segments = segments
        self.as_of = as_of

    @cached_property
    def customers(self) -> DataFrame:
        return bundles.segmented_customers(self.shop.customer_features, self.segments)

    @cached_property
    def segment_orders(self) -> DataFrame:
        return bundles.segment_orders(self.shop.completed_orders, self.segments)

    @cached_property
    def profiles(self) -> DataFrame:
        return bundles.segment_profiles(self.customers)

    @cached_property
    def labels(self) -> DataFrame:
        return bundles.segment_labels(self.profiles)

    @cached_property
    def catalog_with_month(self) -> DataFrame:
        return bundles.bundle_catalog(self.segment_orders, self.labels, self.customers)

    @property
    def catalog(self) -> DataFrame:
        return self.catalog_with_month.select(*CATALOG_COLUMNS)

    @cached_property
    def conversion(self) -> DataFrame:
        return bundles.bundle_conversion(self.catalog_with_month, self.customers)

    def recommendations(self, n: int = 3) -> DataFrame:
        return bundles.recommend_bundles(self.customers, self.catalog_with_month, self.conversion, self.as_of, n)

    def reasons(self, n: int = 3) -> DataFrame:
        return bundles.recommendation_reasons(self.customers, self.catalog_with_month, self.conversion, self.as_of, n)

    def performance(self, rounded: bool = True) -> DataFrame:
        return bundles.bundle_performance(self.catalog_with_month, self.conversion, self.customers, rounded)

    @cached_property
    def pricing(self) -> DataFrame:
        return bundles.optimize_bundle_prices(self.catalog_with_month, self.conversion, self.customers)

    @cached_property
    def campaigns(self) -> DataFrame:
        return bundles.segment_campaigns(self.customers, self.labels)

    @cached_property
    def peaks(self) -> DataFrame:
        return bundles.segment_peaks(self.segment_orders)

    def uplift(self) -> DataFrame:
        return bundles.revenue_uplift(self.performance(rounded=False), self.shop.completed_orders)

    def summary(self) -> DataFrame:
        return bundles.bundle_run_summary(self.customers, self.catalog_with_month)

    def report(self) -> DataFrame:
        """One row: the run's time stamp, counts, and its segment-level tables as arrays of rows.

        Every nested table has one row per segment or per bundle (at most four per segment), never
        one per customer or order; cross-sell and order-time figures are a handful of rows."""
        progression = customers.order_progression(self.shop.current_orders)
        nested = {
            "segment_profiles": self.profiles,
            "bundle_catalog": self.catalog,
            "bundle_performance": self.performance(),
            "price_optimization": self.pricing,
            "cross_sell": customers.cross_sell_summary(progression),
            "best_order_times": customers.best_order_times(self.shop.current_orders),
        }
        row = self.summary().select(F.current_timestamp().alias("generated_at"), F.struct("*").alias("counts"))
        for name, table in nested.items():
            row = row.transform(with_values, table.agg(F.collect_list(F.struct(*table.columns)).alias(name)))
        return row


def _recency_run(spark: SparkSession, data_dir: str) -> BundleRun:
    shop = ShopInputs(spark, data_dir)
    return BundleRun(shop, shop.recency_segments)


def segment_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed orders of segmented customers, with the segment."""
    return _recency_run(spark, data_dir).segment_orders.select("order_id", "customer_id", "segment")


def segment_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return _recency_run(spark, data_dir).profiles


def segment_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return _recency_run(spark, data_dir).labels


def bundle_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return _recency_run(spark, data_dir).catalog


def bundle_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    return _recency_run(spark, data_dir).conversion


def recommend_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    return _recency_run(spark, data_dir).recommendations()


def recommendation_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    return _recency_run(spark, data_dir).reasons()


def bundle_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return _recency_run(spark, data_dir).performance()


def optimize_bundle_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return _recency_run(spark, data_dir).pricing


def segment_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return _recency_run(spark, data_dir).peaks


def segment_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    return _recency_run(spark, data_dir).campaigns


def revenue_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    return _recency_run(spark, data_dir).uplift()


def bundle_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return _recency_run(spark, data_dir).summary()


def recommendation_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The run report as one JSON document, written below the output root and read back."""
    return write_json_lines(_recency_run(spark, data_dir).report(), "recommendation_export")


def bundle_recommendation_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole run on density segments: writes segments, catalog, recommendations with reasons,
    performance, pricing and the JSON report, and returns the recommendations."""
    shop = ShopInputs(spark, data_dir)
    run = BundleRun(shop, shop.density_segments)
    catalog = write_output(run.catalog_with_month, "bundle_run/catalog")
    write_output(run.performance(), "bundle_run/performance")
    write_output(run.pricing, "bundle_run/pricing")
    write_json_lines(run.report(), "bundle_run/report")
    recs = run.recommendations().join(run.reasons().select("customer_id", "rank", "reason"), ["customer_id", "rank"])
    out = recs.join(catalog.select("segment", "tier", "name", "target_price"), ["segment", "tier"])
    return write_output(out.select("customer_id", "rank", "segment", "tier", "name", "target_price", "score", "reason"),
                        "bundle_run/recommendations")
