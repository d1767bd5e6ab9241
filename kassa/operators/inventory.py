"""Restocking: reorder points from daily sales statistics and supplier lead times."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_LEAD_DAYS = 7
SERVICE_Z = 1.65


def reorder_points(products: DataFrame, stats: DataFrame, z: float = SERVICE_Z,
                   default_lead: int = DEFAULT_LEAD_DAYS) -> DataFrame:
    """Demand over the lead time plus safety stock; flags products whose stock is below the point.

    Products without sales statistics get mean 0 and deviation 0.
    """
    j = products.select("product_id", "total_stock", "delivery_time").join(
        stats.select("product_id", "avg_daily", "std_daily"), "product_id", "left")
    lead = F.coalesce(F.col("delivery_time"), F.lit(default_lead)).cast("long")
    avg = F.coalesce(F.col("avg_daily"), F.lit(0.0))
    std = F.coalesce(F.col("std_daily"), F.lit(0.0))
    out = j.select(
        "product_id", "total_stock", lead.alias("lead"),
        (avg * lead).alias("demand"),
        (F.lit(z) * std * F.sqrt(lead.cast("double"))).alias("safety_stock"),
    ).withColumn("reorder_point", F.col("demand") + F.col("safety_stock"))
    return out.withColumn("needs_restock", F.coalesce(F.col("total_stock") < F.col("reorder_point"), F.lit(False)))


def restock_list(points: DataFrame, scores: DataFrame | None = None) -> DataFrame:
    """Flagged products, highest reorder point first (ties by id), with the model's ``p_sell``."""
    flagged = points.filter(F.col("needs_restock")).select(
        "product_id", F.col("total_stock").alias("current_stock"), "reorder_point")
    if scores is not None:
        flagged = flagged.join(scores.select("product_id", "p_sell"), "product_id", "left")
    else:
        flagged = flagged.withColumn("p_sell", F.lit(None).cast("double"))
    return flagged.select("product_id", "current_stock", "reorder_point", "p_sell") \
        .orderBy(F.col("reorder_point").desc(), F.col("product_id").asc())


def stock_positions(stock: DataFrame, products: DataFrame) -> DataFrame:
    """Per product: warehouse rows, summed free, total and reserved stock, warehouses with negative
    free stock (backorders), and the difference to the product table's ``total_stock``.

    Exact copies of warehouse rows are removed first; products without a warehouse row get zero
    sums and a null difference only when their own total is null."""
    per = stock.dropDuplicates().groupBy("product_id").agg(
        F.count_distinct("warehouse_id").alias("n_warehouses"),
        F.coalesce(F.sum("free_stock"), F.lit(0)).alias("free_stock"),
        F.coalesce(F.sum("stock"), F.lit(0)).alias("warehouse_stock"),
        F.coalesce(F.sum("reserved"), F.lit(0)).alias("reserved"),
        F.count_if(F.col("free_stock") < 0).alias("n_backordered"))
    j = products.select("product_id", "total_stock").join(per, "product_id", "left")
    return j.select(
        "product_id", F.coalesce("n_warehouses", F.lit(0)).alias("n_warehouses"),
        F.coalesce("free_stock", F.lit(0)).alias("free_stock"),
        F.coalesce("warehouse_stock", F.lit(0)).alias("warehouse_stock"),
        F.coalesce("reserved", F.lit(0)).alias("reserved"),
        F.coalesce("n_backordered", F.lit(0)).alias("n_backordered"),
        "total_stock",
        (F.col("total_stock") - F.coalesce("warehouse_stock", F.lit(0))).alias("stock_gap"))


def products_at_risk(points: DataFrame, products: DataFrame) -> DataFrame:
    """Products whose stock is below the demand of their lead time, with their supplier (null: 'Unknown')
    and the missing units at list price. ``points`` comes from :func:`reorder_points`."""
    short = points.where("total_stock < demand").select("product_id", "total_stock", "demand")
    supplier = F.coalesce("supplier_name", F.lit("Unknown")).alias("supplier_name")
    price = F.greatest(F.coalesce("price", F.lit(0.0)), F.lit(0.0)).alias("price")
    return short.join(products.select("product_id", supplier, price), "product_id").select(
        "product_id", "supplier_name", "total_stock", "demand",
        ((F.col("demand") - F.col("total_stock")) * F.col("price")).alias("revenue_at_risk"))


def supplier_risk(at_risk: DataFrame) -> DataFrame:
    """Number and revenue at risk of each supplier's :func:`products_at_risk`."""
    return at_risk.groupBy("supplier_name").agg(
        F.count(F.lit(1)).alias("products_at_risk"), F.sum("revenue_at_risk").alias("revenue_at_risk"))
