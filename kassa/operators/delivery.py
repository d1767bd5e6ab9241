"""Delivery: how punctual each carrier is."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassa.functions.scalars import MICROS_PER_DAY, clean_name, epoch_micros, month_start


def delivery_performance(shipments: DataFrame, orders: DataFrame, as_of: str = "2026-01-01") -> DataFrame:
    """On-time rate and delays per carrier and month, over parcels promised before `as_of`.

    A parcel without a delivery counts as not on time; the means leave it out. `shipments` should be
    free of copies and `orders` hold the current versions."""
    due = shipments.where(F.col("promised_on") < F.lit(as_of).cast("date"))
    timed = due.join(orders.select("order_id", "created_on"), "order_id", "left")
    days_late = F.date_diff(F.to_date("delivered_on"), "promised_on")
    order_days = (epoch_micros("delivered_on") - epoch_micros("created_on")) / MICROS_PER_DAY
    return timed.groupBy(clean_name("carrier", "unknown").alias("carrier"), month_start("promised_on").alias("month")).agg(
        F.count(F.lit(1)).alias("parcels"),
        (F.count_if(days_late <= 0) / F.count(F.lit(1))).alias("on_time_rate"),
        F.avg(days_late).alias("mean_days_late"),
        F.avg(order_days).alias("mean_order_days"),
    )
