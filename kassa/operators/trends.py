"""How sales develop: categories by month, customer cohorts, moves between recency scores, lines added
after their order, and what the master join leaves out.

Every operator reduces the lines or orders to a small grain (product and month, customer and month)
before it joins or ranks, so hot products and customers are summed up on the map side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kassa.functions.scalars import clean_name, epoch_micros, month_number, month_start, whole_days_between
from kassa.operators.customers import QUINTILE_EDGES, customer_orders
from kassa.operators.values import with_values

MICROS_PER_HOUR = 3_600_000_000


def category_sales_trend(net: DataFrame, products: DataFrame) -> DataFrame:
    """Units and revenue per cleaned category and month, with the change in percent against the same
    month a year earlier (null without a positive earlier value)."""
    per_product = net.where("sale_date is not null").groupBy("product_id", month_start("sale_date").alias("month")).agg(
        F.sum("net_amount").alias("net_units"), F.sum("revenue").alias("revenue"))
    category = clean_name("category", "uncategorized").alias("category")
    monthly = per_product.join(products.select("product_id", category), "product_id").groupBy("category", "month").agg(
        F.sum("net_units").alias("net_units"), F.sum("revenue").alias("revenue"))
    year_earlier = Window.partitionBy("category").orderBy(month_number("month")).rangeBetween(-12, -12)

    def change(name: str) -> Column:
        before = F.first(name).over(year_earlier)
        return F.when(before > 0, 100.0 * (F.col(name) - before) / before).alias(f"{name.removeprefix('net_')}_change_pct")

    return monthly.select("category", "month", "net_units", "revenue", change("net_units"), change("revenue"))


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Customers of each first-order month who order again in each later month, and what they spend."""
    monthly = customer_orders(orders).groupBy("customer_id", month_start("created_on").alias("month")).agg(
        F.sum("total_price").alias("spent"))
    cohort = F.min("month").over(Window.partitionBy("customer_id"))  # one row per month a customer ordered in
    since = (month_number("month") - month_number("cohort")).cast("int")
    active = monthly.withColumn("cohort", cohort).groupBy("cohort", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers"), F.coalesce(F.sum("spent"), F.lit(0.0)).alias("revenue"))
    everyone = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort"))
    return active.select(
        "cohort", "months_since", "active_customers", (F.col("active_customers") / everyone).alias("retention"), "revenue")


def segment_migration(orders: DataFrame, first: str = "2025-01-01", second: str = "2026-01-01") -> DataFrame:
    """Customers per recency score at the first snapshot and at the second (5 is most recent).

    A snapshot sees the orders before its midnight. Recency counts whole days, so its quantiles are
    taken from a table with a row per pair of recencies, not per customer."""
    snapshots = {"from": first, "to": second}

    def last_before(day: str) -> Column:
        return F.max(F.when(F.col("created_on") < F.lit(day).cast("timestamp_ntz"), F.col("created_on")))

    last = customer_orders(orders).groupBy("customer_id").agg(*[last_before(d).alias(s) for s, d in snapshots.items()])
    latest = last.agg(*[F.max(s).alias(f"{s}_latest") for s in snapshots])
    recency = last.transform(with_values, latest).groupBy(
        *[whole_days_between(s, f"{s}_latest").alias(s) for s in snapshots]).agg(F.count(F.lit(1)).alias("n"))
    edges = recency.agg(*[F.percentile(s, list(QUINTILE_EDGES), F.col("n")).alias(f"{s}_edges") for s in snapshots])

    def score(s: str) -> Column:
        return (5 - F.size(F.filter(f"{s}_edges", lambda edge: edge < F.col(s)))).cast("int").alias(f"{s}_score")

    known = recency.transform(with_values, edges).where(F.col("from").isNotNull())
    return known.groupBy(*map(score, snapshots)).agg(F.sum("n").alias("customers"))


def late_lines(lines: DataFrame, orders: DataFrame, hours: int = 1) -> DataFrame:
    """Lines added at least `hours` after their order, per day and product."""
    timed = lines.where("product_id is not null").select("order_id", "product_id", "amount", "created_on").join(
        orders.select("order_id", F.col("created_on").alias("ordered_on")), "order_id")
    delay = epoch_micros("created_on") - epoch_micros("ordered_on")
    late = timed.withColumn("delay", delay).where(F.col("delay") >= hours * MICROS_PER_HOUR)
    per_order = late.groupBy(F.to_date("created_on").alias("added_on"), "product_id", "order_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("units"), F.sum("delay").alias("delay"))
    return per_order.groupBy("added_on", "product_id").agg(
        F.sum("n").alias("late_lines"),
        F.count(F.lit(1)).alias("edited_orders"),
        F.coalesce(F.sum("units"), F.lit(0)).alias("late_units"),
        (F.sum("delay") / F.sum("n") / MICROS_PER_HOUR).alias("mean_delay_hours"),
    )


def master_join_losses(lines: DataFrame, orders: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Lines and revenue that the master join keeps, and those it loses by the first table without a match."""
    buyers = orders.select("order_id", "customer_id", F.lit(True).alias("has_order")).join(
        customers.select("customer_id", F.lit(True).alias("has_customer")), "customer_id", "left").drop("customer_id")
    known = products.select("product_id", F.lit(True).alias("has_product"))
    joined = lines.select("order_id", "product_id", "amount", "amount_cancelled", "price").join(
        buyers, "order_id", "left").join(known, "product_id", "left")
    outcome = (
        F.when(F.col("has_order").isNull(), "no order")
        .when(F.col("has_product").isNull(), "no product")
        .when(F.col("has_customer").isNull(), "no customer")
        .otherwise("kept")
    )
    net = F.col("amount") - F.coalesce("amount_cancelled", F.lit(0))
    return joined.groupBy(outcome.alias("outcome")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum(F.when(net > 0, net * F.col("price"))), F.lit(0.0)).alias("revenue"))
