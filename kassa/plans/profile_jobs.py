"""Profiling jobs over the raw exports, as stored (copies included)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kassa.operators import profiling
from kassa.sources.shop import read_export

PRODUCT_KEY = ["product_id"]


def _products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_export(spark, data_dir, "shop_products")


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_export(spark, data_dir, "shop_orders")


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_export(spark, data_dir, "order_lines")


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.table_overview(_orders(spark, data_dir))


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.missing_profile(_orders(spark, data_dir))


def duplicate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.duplicate_profile(_lines(spark, data_dir))


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.numeric_summary(_products(spark, data_dir))


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.iqr_outliers(_products(spark, data_dir), exclude=PRODUCT_KEY)


def zscore_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.zscore_outliers(_products(spark, data_dir), exclude=PRODUCT_KEY)


def flag_outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.flag_outlier_rows(_products(spark, data_dir), ["price", "weight"], "product_id")


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.histogram(_products(spark, data_dir), bins=30, exclude=PRODUCT_KEY)


def density_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.density_curve(_products(spark, data_dir), points=1000, exclude=PRODUCT_KEY)


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.box_stats(_products(spark, data_dir), exclude=PRODUCT_KEY)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.correlation_matrix(_products(spark, data_dir), exclude=PRODUCT_KEY)


def categorical_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.categorical_profile(_orders(spark, data_dir))


def datetime_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.datetime_profile(_orders(spark, data_dir))


def datetime_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.datetime_frequency(_lines(spark, data_dir))


def quality_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.quality_advice(_orders(spark, data_dir), exclude=["order_id"])


def profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.profile_report(_orders(spark, data_dir), exclude=["order_id"])
