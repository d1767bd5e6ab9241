"""Order-level label jobs: one-hot regions, the top-50 product label table and its report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.operators import label_boosting, models, multilabel, sales
from kassa.plans.common import ShopInputs
from kassa.plans.model_jobs import data_tag
from kassa.sources.tables import folder_version, latest_output, write_output
from kassa.operators.values import with_values

TOP_LABELS = 50
STAND_IN_POSITIVE_RANKS = 5


def _order_features(shop: ShopInputs) -> DataFrame:
    return sales.order_features(shop.clean_lines, shop.current_orders)


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region indicators per order, the alphabetically first region left out."""
    return multilabel.one_hot(_order_features(ShopInputs(spark, data_dir)), "region")


def label_table(spark: SparkSession, data_dir: str, k: int = TOP_LABELS) -> DataFrame:
    """Per order and top-k product name: region, month, weekday, quantity and y (with the label's rank)."""
    shop = ShopInputs(spark, data_dir)
    top = sales.top_products_by_lines(shop.clean_lines, shop.products, k)
    basket = sales.basket_matrix(shop.clean_lines, shop.products)
    return multilabel.label_table(_order_features(shop), basket, top)


def multilabel_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_table(spark, data_dir).drop("rank")


def multilabel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report of a rank rule that predicts the five most common products for every order; the
    baseline a trained recommender has to beat."""
    table = label_table(spark, data_dir)
    scored = table.withColumn("yhat", (F.col("rank") <= STAND_IN_POSITIVE_RANKS).cast("int"))
    return multilabel.multilabel_report(scored)


LABEL_FEATURES = ["region_index", "month", "weekday", "quantity"]
RECOMMENDER_ROUNDS = 100
RECOMMENDER_DEPTH = 4
RECOMMENDER_RATE = 0.1
TEST_SHARE = 0.25


def _predictions_name(spark: SparkSession, data_dir: str) -> str:
    """The table of test orders, with the labels they hold and those predicted, for what the folder holds now."""
    return f"multilabel/{data_tag(data_dir)}/test_orders/{folder_version(spark, data_dir)}"


def _names_name(predictions: str) -> str:
    """The table of label names that belongs to a table of predictions."""
    return f"{predictions}_labels"


def _test_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fits and stores one model per top label, and writes its predictions for the test orders."""
    name = _predictions_name(spark, data_dir)  # before the reads, so that later files make a new version
    tag = data_tag(data_dir)
    shop = ShopInputs(spark, data_dir)
    top = write_output(sales.top_products_by_lines(shop.clean_lines, shop.products, TOP_LABELS), _names_name(name))
    orders = multilabel.held_labels(_order_features(shop), sales.basket_matrix(shop.clean_lines, shop.products), top)
    split = write_output(models.random_split(orders, "order_id", TEST_SHARE), f"multilabel/{tag}/split")
    vocab = split.agg(F.array_sort(F.collect_set("region")).alias("_v"))
    # Orders without a time have no month or weekday; trees see them as their own value, -1.
    encoded = split.transform(with_values, vocab).select(
        "order_id", "part", "held", F.coalesce(F.array_position("_v", F.col("region")), F.lit(0)).cast("double").alias("region_index"),
        *[F.coalesce(F.col(c).cast("int"), F.lit(-1)).alias(c) for c in ("month", "weekday")],
        F.coalesce(F.col("quantity").cast("long"), F.lit(0)).alias("quantity"))
    train, test = (encoded.filter(F.col("part") == part) for part in ("train", "test"))
    trees = label_boosting.fit_labels(multilabel.label_counts(train, top, LABEL_FEATURES), LABEL_FEATURES,
                                      RECOMMENDER_ROUNDS, RECOMMENDER_DEPTH, RECOMMENDER_RATE, "n")
    # One folder per model; labels are product names and may be too long for a folder's name.
    named = trees.withColumn("model", F.hex(F.xxhash64("label")))
    stored = write_output(named, f"multilabel/{tag}/models", ["model"]).drop("model")
    scored = label_boosting.score_labels(multilabel.label_counts(test, top, LABEL_FEATURES), stored, LABEL_FEATURES)
    predicted = multilabel.with_likely_labels(test, scored, LABEL_FEATURES).select("order_id", "held", "likely")
    return multilabel.label_predictions(write_output(predicted, name), top)


def _stored_predictions(spark: SparkSession, data_dir: str) -> DataFrame | None:
    """The newest predictions for what the folder holds now, or None if there are none."""
    name = _predictions_name(spark, data_dir)
    orders, top = latest_output(spark, name), latest_output(spark, _names_name(name))
    return None if orders is None or top is None else multilabel.label_predictions(orders, top)


def multilabel_recommender(spark: SparkSession, data_dir: str) -> DataFrame:
    """One boosted classifier per top-50 product, predicting whether an order holds it from region,
    month, weekday and quantity; every model is stored, and the test orders' predictions are scored."""
    return multilabel.multilabel_report(_test_predictions(spark, data_dir))


def product_report(spark: SparkSession, data_dir: str, text: str = "zwart") -> DataFrame:
    """For every sold product name containing ``text`` (any case): its order-line count, whether it
    is one of the recommender's labels, and, for labels, the true and predicted positives among
    the test orders with precision, recall and F1."""
    shop = ShopInputs(spark, data_dir)
    names = sales.product_search(shop.clean_lines, shop.products, text)
    lines = sales.lines_per_name(shop.clean_lines, shop.products)
    stored = _stored_predictions(spark, data_dir)
    predictions = _test_predictions(spark, data_dir) if stored is None else stored
    per_label = multilabel.multilabel_report(predictions) \
        .withColumnRenamed("label", "name").withColumnRenamed("support", "true_test")
    predicted = predictions.groupBy(F.col("label").alias("name")) \
        .agg(F.sum("yhat").alias("predicted_test"))
    return names.join(lines.select("name", "n_lines"), "name", "left") \
        .join(per_label, "name", "left").join(predicted, "name", "left").select(
            "name", F.coalesce("n_lines", F.lit(0)).alias("n_lines"), F.col("true_test").isNotNull().alias("is_label"),
            "true_test", "predicted_test", "precision", "recall", "f1")
