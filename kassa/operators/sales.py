"""Sales tables: the master join, net sales, baskets, daily series and top-k product lists.

Joins are written at the smallest grain first: orders meet customers at order grain before the
order table meets the (much larger) line table, and aggregations use partial (map-side) steps, so
the hot product and the marketplace customer are pre-aggregated before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kassa.functions.scalars import month, weekday
from kassa.operators.values import with_values

FAR_FUTURE = "2100-01-01 00:00:00"


def master_join(lines: DataFrame, orders: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """One wide row per line; inner joins on order, product and the order's customer.

    ``lines`` should be de-duplicated and ``orders`` the current versions.
    """
    o = orders.select(
        "order_id", "customer_id", F.col("created_on").alias("order_ts"), "status", "total_price",
        "delivery_country", "delivery_city",
    )
    c = customers.select("customer_id", "lifetime_orders", "lifetime_value")
    order_side = o.join(c, "customer_id", "inner")
    p = products.select("product_id", F.col("price").alias("product_price"), "name", "category")
    li = lines.select(
        "line_id", "order_id", "product_id", "amount", "amount_cancelled", F.col("price").alias("item_price"),
        "weight", F.col("created_on").alias("line_ts"),
    )
    joined = li.join(order_side, "order_id", "inner").join(p, "product_id", "inner")
    return joined.select(
        "line_id", "order_id", "product_id", "customer_id", "amount", "amount_cancelled", "item_price", "weight",
        "line_ts", "order_ts", "status", "total_price", "delivery_country", "delivery_city", "product_price",
        "name", "category", "lifetime_orders", "lifetime_value",
    )


def net_sales(master: DataFrame) -> DataFrame:
    """Master lines with positive net amount; net revenue and the calendar date of the order."""
    net = F.col("amount") - F.coalesce(F.col("amount_cancelled"), F.lit(0))
    return (
        master.withColumn("net_amount", net)
        .filter(F.col("net_amount") > 0)
        .select(
            "line_id", "order_id", "customer_id", "product_id", F.to_date("order_ts").alias("sale_date"),
            "net_amount", "item_price", (F.col("net_amount") * F.col("item_price")).alias("revenue"),
        )
    )


def order_baskets(net: DataFrame) -> DataFrame:
    """Per order: its date, customer and sorted product ids, repeats kept."""
    return net.groupBy("order_id").agg(
        F.min("sale_date").alias("sale_date"),
        F.min("customer_id").alias("customer_id"),
        F.sort_array(F.collect_list("product_id")).alias("products"),
    )


def basket_matrix(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Long order × product-name matrix: summed quantity and a 0/1 indicator of a positive sum."""
    named = lines.select("order_id", "product_id", "amount").join(
        products.select("product_id", "name").filter(F.col("name").isNotNull()), "product_id", "inner")
    qty = named.groupBy("order_id", "name").agg(F.sum(F.coalesce("amount", F.lit(0))).alias("qty"))
    return qty.select("order_id", "name", "qty", (F.col("qty") > 0).cast("int").alias("in_basket"))


def daily_product_sales(net: DataFrame) -> DataFrame:
    """Net units and revenue per sale date and product."""
    return (
        net.filter(F.col("sale_date").isNotNull())
        .groupBy("sale_date", "product_id")
        .agg(F.sum("net_amount").alias("net_units"), F.sum("revenue").alias("revenue"))
    )


def total_demand(lines: DataFrame, grain: str | None = "day") -> DataFrame:
    """Shop-wide units per calendar day of the line time (``grain=None`` keeps exact instants)."""
    ds = F.to_date("created_on") if grain == "day" else F.col("created_on")
    return (
        lines.filter(F.col("created_on").isNotNull())
        .groupBy(ds.alias("ds"))
        .agg(F.sum("amount").alias("y"))
    )


def order_features(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Per order with a line: order date, region (null → 'Unknown'), total quantity, month, weekday."""
    qty = lines.groupBy("order_id").agg(F.sum(F.coalesce("amount", F.lit(0))).alias("quantity"))
    o = orders.select("order_id", "created_on", "delivery_country")
    return qty.join(o, "order_id", "inner").select(
        "order_id",
        F.to_date("created_on").alias("order_date"),
        F.coalesce("delivery_country", F.lit("Unknown")).alias("region"),
        "quantity",
        month("created_on").alias("month"),
        weekday("created_on").alias("weekday"),
    )


def product_sales_stats(lines: DataFrame, measure: str = "lines") -> DataFrame:
    """Mean and sample deviation of a product's daily line count (or units) over days with sales."""
    valid = lines.filter(F.col("product_id").isNotNull() & F.col("created_on").isNotNull())
    per_day_value = F.count(F.lit(1)) if measure == "lines" else F.sum(F.coalesce("amount", F.lit(0)))
    daily = valid.groupBy("product_id", F.to_date("created_on").alias("day")).agg(per_day_value.alias("n"))
    return daily.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("sale_days"),
        F.avg("n").alias("avg_daily"),
        F.coalesce(F.stddev_samp("n"), F.lit(0.0)).alias("std_daily"),
    )


def top_k(df: DataFrame, k: int, measure: str, tie: str) -> DataFrame:
    """The k rows with the largest ``measure``, ties by ``tie`` ascending, ranked 1..k.

    Spark plans ``orderBy(...).limit(k)`` as a per-partition top-k followed by a merge of k rows per
    partition; the rank window then runs over at most k rows."""
    top = df.orderBy(F.col(measure).desc(), F.col(tie).asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col(measure).desc(), F.col(tie).asc()))
    return top.withColumn("rank", rank.cast("int"))


def top_products_by_units(daily: DataFrame, k: int = 5) -> DataFrame:
    totals = daily.groupBy("product_id").agg(F.sum("net_units").alias("net_units"))
    return top_k(totals, k, "net_units", "product_id").select("rank", "product_id", "net_units")


def lines_per_name(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines per product name; lines are counted per product first (a partial aggregate
    before the shuffle), then summed over the products sharing a name."""
    per_product = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    named = per_product.join(products.select("product_id", "name"), "product_id", "inner") \
        .filter(F.col("name").isNotNull())
    return named.groupBy("name").agg(F.sum("n").alias("n_lines"))


def top_products_by_lines(lines: DataFrame, products: DataFrame, k: int = 50) -> DataFrame:
    return top_k(lines_per_name(lines, products), k, "n_lines", "name").select("rank", "name", "n_lines")


def fill_daily_gaps(daily: DataFrame) -> DataFrame:
    """Zero rows for every day between a product's own first and last sale day.

    Each sale day is followed by the days up to the product's next one, so only sale days are shuffled.
    Sales without a product give one zero row a day; those without a date are left out."""
    next_sale = F.lead("sale_date").over(Window.partitionBy("product_id").orderBy("sale_date"))
    dated = daily.filter(F.col("sale_date").isNotNull()).withColumn("_next", next_sale)
    dated = dated.filter(F.col("product_id").isNotNull() | F.col("_next").isNull() | (F.col("_next") > F.col("sale_date")))
    until = F.greatest("sale_date", F.date_sub("_next", 1))  # the sale day itself if it is the last or comes again
    days = dated.select("product_id", "net_units", "revenue", F.col("sale_date").alias("_sold_on"),
                        F.explode(F.sequence("sale_date", until)).alias("sale_date"))
    sold = F.col("product_id").isNotNull() & (F.col("sale_date") == F.col("_sold_on"))
    return days.select(
        "product_id", "sale_date",
        F.when(sold, F.col("net_units")).otherwise(0).cast("long").alias("net_units"),
        F.when(sold, F.col("revenue")).otherwise(0.0).alias("revenue"),
    )


def holdout_split(daily: DataFrame, days: int = 30, date_col: str = "sale_date", dates: DataFrame | None = None) -> DataFrame:
    """Cut at the global last date minus ``days``: train on or before the cutoff, test after.

    ``dates`` is a table with the same last date that is cheaper to read than ``daily``, such as the sales
    that a filled series was made from."""
    cutoff = (daily if dates is None else dates).agg(F.date_sub(F.max(date_col), days).alias("cutoff"))
    return daily.transform(with_values, cutoff).withColumn(
        "part", F.when(F.col(date_col) <= F.col("cutoff"), F.lit("train")).otherwise(F.lit("test")))


def first_sale_dates(products: DataFrame, lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Earliest order time per product over its lines' orders; never sold → 2100-01-01."""
    pairs = lines.select("order_id", "product_id").filter(F.col("product_id").isNotNull())
    timed = pairs.join(orders.select("order_id", "created_on").filter(F.col("created_on").isNotNull()),
                       "order_id", "inner")
    first = timed.groupBy("product_id").agg(F.min("created_on").alias("first_sale"))
    return products.select("product_id").join(first, "product_id", "left").select(
        "product_id", F.coalesce("first_sale", F.lit(FAR_FUTURE).cast("timestamp_ntz")).alias("first_sale"))


def items_with_products(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Every line with its product's price (which wins, even when null), stock and lead time."""
    p = products.select("product_id", F.col("price").alias("_p_price"), F.col("total_stock").alias("stock"),
                        F.col("delivery_time").alias("lead_time"), F.lit(True).alias("_matched"))
    j = lines.join(p, "product_id", "left")
    return j.select(
        "line_id", "product_id", "created_on", "amount",
        F.when(F.col("_matched"), F.col("_p_price")).otherwise(F.col("price")).alias("price"),
        "stock", "lead_time",
    )


def product_search(lines: DataFrame, products: DataFrame, text: str = "zwart") -> DataFrame:
    """Distinct names of sold products containing ``text``, ignoring case."""
    sold = products.join(lines.select("product_id").filter(F.col("product_id").isNotNull()), "product_id", "left_semi")
    return sold.filter(F.lower("name").contains(text.lower())).select("name").distinct()
