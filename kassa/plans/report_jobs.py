"""Reports on how the shop develops: categories, cohorts, late lines, deliveries, suppliers and campaigns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kassa.operators import campaigns, cleaning, delivery, inventory, mining, sales, trends
from kassa.plans.common import ShopInputs
from kassa.sources.tables import replace_table


def category_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales per category against the same month a year earlier."""
    shop = ShopInputs(spark, data_dir)
    return trends.category_sales_trend(shop.net_sales, shop.products)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers of each first-order month come back, month by month."""
    return trends.cohort_retention(ShopInputs(spark, data_dir).current_orders)


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers who moved from one recency score to another within a year."""
    return trends.segment_migration(ShopInputs(spark, data_dir).current_orders)


def late_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines added an hour or more after their order, a measure of order edits."""
    shop = ShopInputs(spark, data_dir)
    return trends.late_lines(shop.clean_lines, shop.current_orders)


def master_join_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and revenue missing from the master table, by the reason."""
    shop = ShopInputs(spark, data_dir)
    return trends.master_join_losses(shop.clean_lines, shop.current_orders, shop.products, shop.customers)


def also_bought(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product, the five others most often in the same orders."""
    return mining.also_bought(ShopInputs(spark, data_dir).net_sales)


def delivery_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How punctual each carrier was in each month."""
    shop = ShopInputs(spark, data_dir)
    return delivery.delivery_performance(cleaning.dedupe_by_key(shop.shipments, "shipment_id"), shop.current_orders)


def supplier_lead_time_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suppliers whose products may sell out before a new delivery, and the revenue at risk. The products
    are written as the ``products_at_risk`` table."""
    shop = ShopInputs(spark, data_dir)
    points = inventory.reorder_points(shop.products, sales.product_sales_stats(shop.clean_lines))
    at_risk = replace_table(inventory.products_at_risk(points, shop.products), "products_at_risk")
    return inventory.supplier_risk(at_risk)


def bundle_campaign_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each bundle campaign earned beyond the offers held back for comparison."""
    shop = ShopInputs(spark, data_dir)
    offers = cleaning.dedupe_by_key(shop.bundle_offers, "offer_id")
    promotions = cleaning.dedupe_by_key(shop.line_promotions, ["line_id", "offer_id"])
    return campaigns.campaign_uplift(offers, promotions, shop.current_orders)
