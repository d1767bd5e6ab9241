"""Jobs that clean, impute, store and import the raw exports, and enrich orders and lines."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.operators import cleaning, enrich
from kassa.plans.common import ShopInputs
from kassa.sources import baskets
from kassa.sources.tables import replace_table, table_scan, write_output
from kassa.operators.values import with_values

PRODUCTS_TABLE = "products"


def cleaned_tables(shop: ShopInputs) -> dict[str, tuple[DataFrame, DataFrame]]:
    """(raw, cleaned) per entity: fixed column lists in snake_case; orders at their current version."""
    return {
        "customers": (shop.customers, cleaning.project_entity(shop.customers, cleaning.ENTITY_COLUMNS["customers"])),
        "orders": (shop.orders, shop.current_orders),
        "order_lines": (shop.lines, shop.lines),
        "products": (shop.products, shop.products),
        "stock": (shop.stock, cleaning.project_entity(shop.stock, cleaning.ENTITY_COLUMNS["stock"])),
    }


def clean_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the five cleaned tables; rows read and written per table."""
    shop = ShopInputs(spark, data_dir)
    reports = []
    for name, (raw, clean) in cleaned_tables(shop).items():
        written = replace_table(clean, f"clean/{name}")
        reports.append(raw.agg(F.count(F.lit(1)).alias("rows_in"))
                       .transform(with_values, written.agg(F.count(F.lit(1)).alias("rows_out")))
                       .select(F.lit(name).alias("table_name"), "rows_in", "rows_out"))
    return reduce(DataFrame.unionByName, reports)


def impute_table(df: DataFrame) -> DataFrame:
    """Numeric non-key nulls → exact median (0 if all null); string nulls → mode ('Unknown')."""
    return cleaning.impute_mode(cleaning.impute_median(df))


def impute_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the five imputed tables; null cells before and after, and cells, per table."""
    shop = ShopInputs(spark, data_dir)
    reports = []
    for name, (_, clean) in cleaned_tables(shop).items():
        written = replace_table(impute_table(clean), f"imputed/{name}")
        before = cleaning.null_cells(clean).select(F.col("missing").alias("missing_before"), "total_cells")
        after = cleaning.null_cells(written).select(F.col("missing").alias("missing_after"))
        reports.append(before.transform(with_values, after).select(
            F.lit(name).alias("table_name"), "missing_before", "missing_after", "total_cells"))
    return reduce(DataFrame.unionByName, reports)


PRODUCT_NUMERIC = ["price", "total_stock", "to_buy", "weight", "delivery_time"]
PRODUCT_TEXT = ["product_code", "name", "category", "supplier_name"]


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    products = ShopInputs(spark, data_dir).products
    return cleaning.impute_median(products, PRODUCT_NUMERIC).select("product_id", *PRODUCT_NUMERIC)


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    products = ShopInputs(spark, data_dir).products
    return cleaning.impute_mode(products, PRODUCT_TEXT).select("product_id", *PRODUCT_TEXT)


def impute_timestamp(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    lines = ShopInputs(spark, data_dir).clean_lines
    return cleaning.impute_timestamp(lines, ["created_on"], as_of).select("line_id", "created_on")


def product_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the catalog's products table with the imputed products and read it back whole."""
    products = impute_table(ShopInputs(spark, data_dir).products)
    replace_table(products, PRODUCTS_TABLE)
    return table_scan(spark, PRODUCTS_TABLE)


def basket_text_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse exported text baskets; invalid rows go to a quarantine table with their raw text."""
    parsed, quarantine = baskets.basket_text_import(ShopInputs(spark, data_dir).basket_export)
    write_output(quarantine, "basket_quarantine")
    return write_output(parsed, "basket_import")


def address_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = ShopInputs(spark, data_dir).current_orders
    return enrich.address_keys(orders).select("order_id", "address_key")


def geocode_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = ShopInputs(spark, data_dir)
    return enrich.geocode_fill(shop.current_orders, shop.geocodes).select(
        "order_id", "address_key", "lat", "lon", "geocoded")


def country_coordinate_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = ShopInputs(spark, data_dir)
    return enrich.filled_orders(shop.current_orders, shop.geocodes).select("order_id", "delivery_country", "lat", "lon")


def country_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = ShopInputs(spark, data_dir).current_orders
    return enrich.country_codes(orders).select("order_id", "delivery_country", "country_code")


def bundle_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    products = ShopInputs(spark, data_dir).products
    return enrich.bundle_labels(products).select("product_id", "label", "price_band", "weight_band")


def prepare_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines ready for modelling, written as the ``prepared_lines`` table."""
    shop = ShopInputs(spark, data_dir)
    prepared = enrich.prepare_dataset(shop.clean_lines, shop.current_orders, shop.geocodes, shop.products)
    return replace_table(prepared, "prepared_lines")
