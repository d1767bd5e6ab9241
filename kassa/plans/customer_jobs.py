"""Jobs over customers: RFM, behaviour features, intervals, progression and busiest times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kassa.operators import customers
from kassa.plans.common import ShopInputs


def rfm_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.rfm_metrics(ShopInputs(spark, data_dir).current_orders)


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return ShopInputs(spark, data_dir).rfm_scores


def customer_features(spark: SparkSession, data_dir: str, as_of: str = customers.DEFAULT_AS_OF) -> DataFrame:
    return customers.customer_features(ShopInputs(spark, data_dir).current_orders, as_of)


def repeat_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.repeat_customers(ShopInputs(spark, data_dir).current_orders)


def purchase_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.purchase_intervals(ShopInputs(spark, data_dir).current_orders)


def order_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.order_progression(ShopInputs(spark, data_dir).current_orders)


def cross_sell_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.cross_sell_summary(customers.order_progression(ShopInputs(spark, data_dir).current_orders))


def best_order_times(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    return customers.best_order_times(ShopInputs(spark, data_dir).current_orders, k)


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.calendar_features(ShopInputs(spark, data_dir).current_orders)
