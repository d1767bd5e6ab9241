"""Shared inputs of the jobs: the shop's exports read once per job, in their cleaned forms."""

from __future__ import annotations

from functools import cached_property
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from kassa.operators import cleaning, customers, sales, segments
from kassa.sources.shop import Shop
from kassa.sources.tables import write_output


def reference_sql(name: str) -> str:
    """DuckDB-dialect SQL stating what a job returns, over the raw tables as views of their names."""
    return resources.files("kassa.plans").joinpath("sql", f"{name}.sql").read_text()


class ShopInputs(Shop):
    """The exports of one data folder plus the cleaned views most jobs start from."""

    def __init__(self, spark: SparkSession, data_dir: str):
        super().__init__(spark, data_dir)

    @cached_property
    def current_orders(self) -> DataFrame:
        return cleaning.current_orders(self.orders)

    @cached_property
    def clean_lines(self) -> DataFrame:
        """Order lines without re-exported copies (rows equal in line_id are copies)."""
        return cleaning.dedupe_by_key(self.lines, "line_id")

    @cached_property
    def master(self) -> DataFrame:
        return sales.master_join(self.clean_lines, self.current_orders, self.products, self.customers)

    @cached_property
    def net_sales(self) -> DataFrame:
        return sales.net_sales(self.master)

    @cached_property
    def daily_sales(self) -> DataFrame:
        return sales.daily_product_sales(self.net_sales)

    @cached_property
    def customer_features(self) -> DataFrame:
        return customers.customer_features(self.current_orders)

    @cached_property
    def rfm_scores(self) -> DataFrame:
        return customers.rfm_scores(customers.rfm_metrics(self.current_orders))

    @cached_property
    def completed_orders(self) -> DataFrame:
        return cleaning.completed_orders(self.current_orders)

    @cached_property
    def recency_segments(self) -> DataFrame:
        """Segments by RFM recency score, a simple segmentation that needs no clustering."""
        return segments.recency_segments(self.rfm_scores)

    @cached_property
    def density_segments(self) -> DataFrame:
        """Density clusters of the scaled features, noise split by k-means; written once."""
        scaled = segments.scale_features(self.customer_features)
        clusters = segments.density_clusters(scaled)
        return write_output(segments.customer_segments(clusters, scaled), "customer_segments")
