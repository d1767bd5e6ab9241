"""Bundle campaigns: what the customers of sent offers spend beyond those whose offers were held back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassa.operators.cleaning import completed_orders, drop_incomplete_rows
from kassa.operators.ordered import running_sums

#: Money is summed in this type, so that the difference of two running sums is exact.
MONEY = "decimal(28,8)"


def offer_revenue(offers: DataFrame, orders: DataFrame) -> DataFrame:
    """(offer_id, revenue): what each offer's customer spent while the offer was valid.

    Revenue is the customer's running total at the end less that at the start. So a customer with very
    many orders and offers costs a row per order and two per offer, never a row per pair of them."""
    spent = orders.where("customer_id is not null and created_on is not null").select(
        "customer_id", F.col("created_on").alias("at"), F.lit(1).alias("turn"), F.lit(None).cast("long").alias("offer_id"),
        F.lit(0).alias("sign"), F.coalesce(F.col("total_price").try_cast(MONEY), F.lit(0).cast(MONEY)).alias("price"))
    edges = offers.where("offered_on < valid_until").select("customer_id", "offer_id", F.explode(F.array(
        F.struct(F.col("offered_on").alias("at"), F.lit(-1).alias("sign")),
        F.struct(F.col("valid_until").alias("at"), F.lit(1).alias("sign")))).alias("edge"))
    # At the same moment an edge comes before the orders: the start counts them in, the end leaves them out.
    edges = edges.select("customer_id", "edge.at", F.lit(0).alias("turn"), "offer_id", "edge.sign",
                         F.lit(0).cast(MONEY).alias("price"))
    buyers = spent.join(offers.select("customer_id").distinct(), "customer_id", "left_semi")
    totals = running_sums(buyers.unionByName(edges), ["at", "turn"], F.to_date("at"), {"total": F.col("price")}, ["customer_id"])
    return totals.where("offer_id is not null").groupBy("offer_id").agg(
        F.sum(F.col("sign") * F.col("total")).cast("double").alias("revenue"))


def campaign_uplift(offers: DataFrame, promotions: DataFrame, orders: DataFrame) -> DataFrame:
    """Offers, redemptions, discounts and revenue uplift per campaign and bundle tier.

    Offers with a null are left out. `offers` and `promotions` should be free of copies and `orders`
    hold the current versions; only completed orders count."""
    offers = drop_incomplete_rows(offers, offers.columns)
    redeemed = promotions.groupBy("offer_id").agg(F.lit(True).alias("redeemed"), F.sum("discount").alias("discount"))
    each = offers.join(offer_revenue(offers, completed_orders(orders)), "offer_id", "left").join(redeemed, "offer_id", "left")
    held, revenue = F.col("held_out"), F.coalesce("revenue", F.lit(0.0))
    grouped = each.groupBy("campaign_id", "bundle_tier").agg(
        F.count_if(~held).alias("sent"),
        F.count_if(held).alias("held_out"),
        F.count_if(~held & F.col("redeemed")).alias("redeemed"),
        F.coalesce(F.sum(F.when(~held, F.col("discount"))), F.lit(0.0)).alias("discount"),
        F.avg(F.when(~held, revenue)).alias("sent_mean"),
        F.avg(F.when(held, revenue)).alias("held_out_mean"),
    )
    return grouped.withColumn("uplift", (F.col("sent_mean") - F.col("held_out_mean")) * F.col("sent"))
