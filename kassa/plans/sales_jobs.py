"""Jobs over orders and lines: the master table, net sales, baskets, daily series, restocking.

Each job takes a session and the folder holding the shop's exports and returns a DataFrame.
Jobs whose output is a stored table write it below the session's output root and return it
read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.operators import cleaning, inventory, sales
from kassa.plans.common import ShopInputs
from kassa.sources.tables import replace_table


def current_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest version of every order, written as the ``current_orders`` table."""
    shop = ShopInputs(spark, data_dir)
    return replace_table(shop.current_orders, "current_orders")


def completed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = ShopInputs(spark, data_dir)
    return cleaning.completed_orders(shop.current_orders).select("order_id", "customer_id", "created_on", "total_price")


def master_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide row per order line with its current order, product and customer; written."""
    shop = ShopInputs(spark, data_dir)
    return replace_table(shop.master, "master_dataset")


def net_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return ShopInputs(spark, data_dir).net_sales


def order_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.order_baskets(ShopInputs(spark, data_dir).net_sales)


def basket_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = ShopInputs(spark, data_dir)
    return sales.basket_matrix(shop.clean_lines, shop.products)


def daily_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return ShopInputs(spark, data_dir).daily_sales


def total_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.total_demand(ShopInputs(spark, data_dir).clean_lines)


def order_features(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = ShopInputs(spark, data_dir)
    return sales.order_features(shop.clean_lines, shop.current_orders)


def product_sales_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.product_sales_stats(ShopInputs(spark, data_dir).clean_lines)


def reorder_points(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = ShopInputs(spark, data_dir)
    return inventory.reorder_points(shop.products, sales.product_sales_stats(shop.clean_lines))


def restock_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products to reorder, with the stored to-buy model's probability; written as ``restock_list``."""
    from kassa.plans.model_jobs import to_buy_scores

    shop = ShopInputs(spark, data_dir)
    points = inventory.reorder_points(shop.products, sales.product_sales_stats(shop.clean_lines))
    scores = to_buy_scores(spark, data_dir).select("product_id", F.col("to_buy_probability").alias("p_sell"))
    plan = inventory.restock_list(points, scores)
    written = replace_table(plan, "restock_list")
    return written.orderBy(F.col("reorder_point").desc(), F.col("product_id").asc())


def top_products_by_units(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return sales.top_products_by_units(ShopInputs(spark, data_dir).daily_sales, k)


def top_products_by_lines(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    shop = ShopInputs(spark, data_dir)
    return sales.top_products_by_lines(shop.clean_lines, shop.products, k)


def fill_daily_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.fill_daily_gaps(ShopInputs(spark, data_dir).daily_sales)


def holdout_split(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    daily = ShopInputs(spark, data_dir).daily_sales
    filled = sales.fill_daily_gaps(daily)
    # Every day in `daily` has units sold. Reading them here too lets Spark sum up the daily sales once for both uses.
    sold = daily.filter(F.col("net_units") > 0)
    return sales.holdout_split(filled, days, dates=sold).select("product_id", "sale_date", "net_units", "part", "cutoff")


def first_sale_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = ShopInputs(spark, data_dir)
    return sales.first_sale_dates(shop.products, shop.clean_lines, shop.current_orders)


def items_with_products(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = ShopInputs(spark, data_dir)
    return sales.items_with_products(shop.clean_lines, shop.products)


def product_search(spark: SparkSession, data_dir: str, text: str = "zwart") -> DataFrame:
    shop = ShopInputs(spark, data_dir)
    return sales.product_search(shop.clean_lines, shop.products, text)


def drop_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.drop_duplicate_rows(ShopInputs(spark, data_dir).lines)


def stock_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse stock per product next to the product table's own stock figure."""
    shop = ShopInputs(spark, data_dir)
    return inventory.stock_positions(shop.stock, shop.products)
