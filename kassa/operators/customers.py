"""Customer behaviour: RFM metrics and scores, purchase intervals, the sixteen segmentation
features, repeat customers, order-to-order progression and the busiest order times.

Per-customer sequences (gaps between orders, next orders) use the bucketed neighbour operator, so
the marketplace customer's orders are spread over one task per day instead of one task in all.
Global quantiles are exact and joined back as a one-row broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kassa.functions.scalars import hour, month, weekday, whole_days_between
from kassa.operators.cleaning import completed_orders
from kassa.operators.ordered import id_bucket, neighbours, running_sums
from kassa.operators.quantiles import quantiles
from kassa.operators.values import with_values
from kassa.session import ensure_checkpoint_dir

DEFAULT_AS_OF = "2026-01-01 00:00:00"
QUINTILE_EDGES = (0.2, 0.4, 0.6, 0.8)


def customer_orders(orders: DataFrame) -> DataFrame:
    """Completed orders that have a customer and a creation time."""
    return completed_orders(orders).filter(F.col("customer_id").isNotNull() & F.col("created_on").isNotNull())


def rfm_metrics(orders: DataFrame) -> DataFrame:
    """Recency in whole days to the latest order of all, frequency, and monetary value."""
    base = customer_orders(orders)
    per = base.groupBy("customer_id").agg(
        F.max("created_on").alias("_last"), F.count(F.lit(1)).alias("frequency"),
        F.coalesce(F.sum("total_price"), F.lit(0.0)).alias("monetary"))
    latest = base.agg(F.max("created_on").alias("_latest"))
    return per.transform(with_values, latest).select(
        "customer_id", whole_days_between("_last", "_latest").alias("recency"), "frequency", "monetary")


def _bucket_of(value: str, edges: str) -> F.Column:
    """1 + number of quantile edges strictly below the value."""
    return (F.lit(1) + F.size(F.filter(F.col(edges), lambda e: e < F.col(value)))).cast("int")


def rank_ascending(df: DataFrame, order_cols: list[str], id_col: str, name: str = "rank") -> DataFrame:
    """Exact 1-based position of each row in the global order of ``order_cols`` (the last being a
    unique id), computed in id-range buckets rather than one single-partition window."""
    bucket = F.struct(*[F.col(c) for c in order_cols[:-1]], id_bucket(df, id_col).alias("_ib"))
    return running_sums(df, order_cols, bucket, {name: F.lit(1).cast("long")})


def rfm_scores(rfm: DataFrame) -> DataFrame:
    """Quintile scores: recency reversed, frequency from its rank, money from interpolated edges."""
    ensure_checkpoint_dir(rfm.sparkSession)
    rfm = rfm.checkpoint()  # read several times from here on
    edges = rfm.agg(F.count(F.lit(1)).alias("_n")).transform(
        with_values, quantiles(rfm, {"_re": F.col("recency"), "_me": F.col("monetary")}, QUINTILE_EDGES))
    ranked = rank_ascending(rfm, ["frequency", "customer_id"], "customer_id", "_r")
    j = ranked.transform(with_values, edges)
    f_score = F.when(F.col("_n") <= 1, F.lit(1)).otherwise(
        F.greatest(F.lit(1), F.ceil(F.lit(5) * (F.col("_r") - 1) / (F.col("_n") - 1)))).cast("int")
    scored = j.select(
        "customer_id",
        (F.lit(6) - _bucket_of("recency", "_re")).cast("int").alias("r_score"),
        f_score.alias("f_score"),
        _bucket_of("monetary", "_me").alias("m_score"),
    )
    return scored.withColumn("rfm_code", F.concat(
        F.col("r_score").cast("string"), F.col("f_score").cast("string"), F.col("m_score").cast("string")))


def _with_previous(base: DataFrame) -> DataFrame:
    return neighbours(base, ["created_on", "order_id"], F.to_date("created_on"), ["created_on"],
                      partition_by=["customer_id"], direction="prev")


def purchase_intervals(orders: DataFrame) -> DataFrame:
    """Mean and population deviation of whole-day gaps between consecutive orders; 0 without a gap."""
    base = customer_orders(orders).select("customer_id", "order_id", "created_on")
    gaps = _with_previous(base).withColumn("gap", whole_days_between("prev_created_on", "created_on"))
    return gaps.groupBy("customer_id").agg(
        F.coalesce(F.avg("gap"), F.lit(0.0)).alias("avg_interval"),
        F.coalesce(F.stddev_pop("gap"), F.lit(0.0)).alias("regularity"),
    )


def customer_features(orders: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The sixteen behaviour features per customer over completed orders."""
    base = customer_orders(orders).select(
        "customer_id", "order_id", "created_on", "total_price", "total_products", "delivery_city",
        "shipping_amount", "lat", "lon")
    gaps = _with_previous(base.select("customer_id", "order_id", "created_on")) \
        .withColumn("gap", whole_days_between("prev_created_on", "created_on")) \
        .groupBy("customer_id").agg(
            F.coalesce(F.avg("gap"), F.lit(0.0)).alias("avg_purchase_interval"),
            F.coalesce(F.stddev_pop("gap"), F.lit(0.0)).alias("purchase_regularity"))
    months = base.groupBy("customer_id", month("created_on").alias("m")).agg(F.count(F.lit(1)).alias("n")) \
        .groupBy("customer_id").agg(F.min(F.struct((-F.col("n")).alias("neg"), "m")).alias("_pm"))
    main = base.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.coalesce(F.sum("total_price"), F.lit(0.0)).alias("total_revenue"),
        F.avg("total_price").alias("avg_order_value"),
        F.var_samp("total_price").alias("price_variance"),
        F.avg("total_products").alias("avg_products_per_order"),
        F.max("total_products").alias("max_products_in_order"),
        F.count_distinct("delivery_city").alias("unique_delivery_cities"),
        F.avg("shipping_amount").alias("shipping_preference"),
        F.avg("lat").alias("lat"),
        F.avg("lon").alias("lon"),
        F.min("created_on").alias("_first"),
    )
    days = whole_days_between("_first", F.lit(as_of).cast("timestamp_ntz"))
    j = main.join(gaps, "customer_id", "inner").join(months, "customer_id", "inner")
    return j.select(
        "customer_id", "total_orders", "total_revenue", "avg_order_value", "price_variance",
        "avg_products_per_order", "max_products_in_order", "avg_purchase_interval", "purchase_regularity",
        ((-F.col("_pm.neg")) / F.col("total_orders")).alias("seasonal_concentration"),
        F.col("_pm.m").cast("int").alias("preferred_month"),
        "unique_delivery_cities", "shipping_preference", "lat", "lon",
        days.alias("days_as_customer"),
        (F.col("total_revenue") / F.greatest(F.lit(1), days)).alias("lifetime_value_rate"),
    )


def repeat_customers(orders: DataFrame, min_orders: int = 2) -> DataFrame:
    """Customers with at least ``min_orders`` completed orders."""
    return completed_orders(orders).filter(F.col("customer_id").isNotNull()) \
        .groupBy("customer_id").agg(F.count(F.lit(1)).alias("n_orders")) \
        .filter(F.col("n_orders") >= min_orders)


def order_progression(orders: DataFrame) -> DataFrame:
    """Per consecutive order pair of a repeat customer: value and product-count ratios, days between.

    Orders without a time come last, and the days to or from them are null."""
    base = completed_orders(orders).select("customer_id", "order_id", "created_on", "total_price", "total_products")
    day = F.coalesce(F.to_date("created_on"), F.lit("9999-12-31").cast("date"))
    seq = neighbours(base.join(repeat_customers(orders), "customer_id", "left_semi"), ["created_on", "order_id"],
                     day, ["order_id", "created_on", "total_price", "total_products"],
                     partition_by=["customer_id"], direction="next")
    pairs = seq.filter(F.col("next_order_id").isNotNull())

    def ratio(nxt: str, cur: str) -> F.Column:
        return F.when(F.col(nxt).isNull() | F.col(cur).isNull(), F.lit(None).cast("double")) \
            .when(F.col(cur) <= 0, F.lit(1.0)).otherwise(F.col(nxt).cast("double") / F.col(cur))

    return pairs.select(
        "customer_id", "order_id", "next_order_id",
        ratio("next_total_price", "total_price").alias("value_ratio"),
        ratio("next_total_products", "total_products").alias("product_ratio"),
        whole_days_between("created_on", "next_created_on").alias("days_between"),
    )


def cross_sell_summary(progression: DataFrame) -> DataFrame:
    """Mean ratios, the truncated median gap and the shares of upsell, big upsell and stable pairs."""
    v = F.col("value_ratio")
    n_valid = F.count(v)

    def pct(cond: F.Column) -> F.Column:
        return F.when(n_valid > 0, 100.0 * F.count_if(cond) / n_valid)

    return progression.agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.avg("value_ratio").alias("mean_value_ratio"),
        F.avg("product_ratio").alias("mean_product_ratio"),
        F.median("days_between").cast("long").alias("median_days"),
        pct((v > 1.2) & (v < 2)).alias("pct_upsell"),
        pct(v > 2).alias("pct_big_upsell"),
        pct((v > 0.8) & (v < 1.2)).alias("pct_stable"),
    )


def calendar_features(orders: DataFrame) -> DataFrame:
    """Month, weekday (Monday 0), hour and date of each order's creation time."""
    return orders.select("order_id", month("created_on").alias("month"), weekday("created_on").alias("weekday"),
                         hour("created_on").alias("hour"), F.to_date("created_on").alias("order_date"))


def top_values_per_dimension(df: DataFrame, dims: dict[str, F.Column], k: int, group_by: tuple[str, ...] = (),
                             value_type: str = "int") -> DataFrame:
    """Per group and dimension, the k most frequent values (ties by value ascending), ranked 1..k.

    All dimensions are unpivoted into one ``(dimension, value)`` column pair and counted in one
    aggregate; the rank window runs over the counted values only."""
    long = df.select(*group_by, F.explode(F.array(*[
        F.struct(F.lit(name).alias("dimension"), expr.cast(value_type).alias("value")) for name, expr in dims.items()
    ])).alias("_d")).select(*group_by, "_d.*").filter(F.col("value").isNotNull())
    counts = long.groupBy(*group_by, "dimension", "value").agg(F.count(F.lit(1)).alias("n_orders"))
    w = Window.partitionBy(*group_by, "dimension").orderBy(F.col("n_orders").desc(), F.col("value").asc())
    return counts.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)


def best_order_times(orders: DataFrame, k: int = 3) -> DataFrame:
    """The k busiest months, weekdays and hours over completed orders."""
    base = completed_orders(orders).filter(F.col("created_on").isNotNull())
    dims = {"month": month("created_on"), "weekday": weekday("created_on"), "hour": hour("created_on")}
    return top_values_per_dimension(base, dims, k).select("dimension", "rank", "value", "n_orders")
