"""Jobs over per-line demand: trailing sales, labels, the training table, the demand regressor
and its error reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.operators import boosting, demand, forecast, metrics, models, sales
from kassa.plans.common import ShopInputs
from kassa.plans.model_jobs import data_tag
from kassa.sources.tables import write_output
from kassa.operators.values import with_values

DEMAND_FEATURES = ["price", "stock", "lead_time", "sold_7d", "sold_30d"]


def trailing_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.trailing_sales(ShopInputs(spark, data_dir).clean_lines)


def demand_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.demand_label(ShopInputs(spark, data_dir).clean_lines)


def training_table(shop: ShopInputs) -> DataFrame:
    items = sales.items_with_products(shop.clean_lines, shop.products)
    return demand.demand_training_table(items, demand.demand_windows(shop.clean_lines))


def demand_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return training_table(ShopInputs(spark, data_dir))


def naive_predictions(shop: ShopInputs) -> DataFrame:
    """A naive forecast for checking the error reports: the trailing 7-day sales predict the
    forward 7-day demand."""
    w = demand.demand_windows(shop.clean_lines)
    return w.select("line_id", F.col("forward_label").alias("actual"), F.col("sold_7d").alias("predicted"))


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.regression_metrics(naive_predictions(ShopInputs(spark, data_dir)))


def residual_histogram(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    pred = naive_predictions(ShopInputs(spark, data_dir))
    res = pred.select((F.col("actual") - F.col("predicted")).alias("residual"))
    return metrics.histogram(res, ["residual"], bins).drop("column_name")


def demand_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted regression trees of the seven-day label; stores the trees and the test residuals'
    histogram, and returns the test errors."""
    tag = data_tag(data_dir)
    table = write_output(models.random_split(training_table(ShopInputs(spark, data_dir)), "line_id", 0.2)
                         .select("part", "label", *DEMAND_FEATURES), f"models/{tag}/demand_lines")
    trees = boosting.fit_trees(table.filter(F.col("part") == "train"), DEMAND_FEATURES, "label", boosting.SQUARED,
                               rounds=200, depth=6, rate=0.05)
    trees = write_output(trees, f"models/{tag}/demand_regressor")
    test = boosting.with_margin(table.filter(F.col("part") == "test"), trees, DEMAND_FEATURES, "predicted") \
        .select(F.col("label").cast("double").alias("actual"), "predicted")
    residuals = test.select((F.col("actual") - F.col("predicted")).alias("residual"))
    write_output(metrics.histogram(residuals, ["residual"], 50).drop("column_name"), "demand_residuals")
    return metrics.regression_metrics(test)


BACKTEST_PRODUCTS = 5
BACKTEST_DAYS = 30
FORECAST_DAYS = 7


def demand_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest of the trend + seasonality model on the best-selling products' daily units: fit up to
    30 days before the last sale date, forecast each later day, and score the forecasts."""
    daily = ShopInputs(spark, data_dir).daily_sales
    top = sales.top_products_by_units(daily, BACKTEST_PRODUCTS)
    chosen = daily.join(F.broadcast(top.select("product_id")), "product_id", "left_semi")
    filled = sales.fill_daily_gaps(chosen).select("product_id", F.col("sale_date").alias("ds"), F.col("net_units").alias("y"))
    cutoff = daily.agg(F.date_sub(F.max("sale_date"), BACKTEST_DAYS).alias("cutoff"))
    test_days = filled.transform(with_values, cutoff).filter(F.col("ds") > F.col("cutoff")) \
        .groupBy("product_id").agg(F.count(F.lit(1)).alias("n_test"))
    forecasts = forecast.backtest(filled, cutoff)
    return forecast.forecast_errors(forecasts, top, test_days)


def forecast_total_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shop-wide daily units fitted over the whole history and forecast seven days ahead."""
    total = sales.total_demand(ShopInputs(spark, data_dir).clean_lines)
    series = total.select(F.lit("total").alias("series"), "ds", "y")
    return forecast.forecast(series, FORECAST_DAYS).select("ds", "yhat", "yhat_lower", "yhat_upper")
