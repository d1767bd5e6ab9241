"""Jobs that train, store, evaluate and apply the purchase models.

Fitted models are stored below the output root, in a folder named after the data folder they were
trained on, so scoring always uses the model of the same data.
"""

from __future__ import annotations

import hashlib
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.operators import boosting, cleaning, metrics, models, sales
from kassa.plans.common import ShopInputs
from kassa.session import output_path
from kassa.sources.tables import path_exists, write_output
from kassa.streaming import requests
from kassa.operators.values import with_values

LOGISTIC = "to_buy_logistic"


def imputed_products(shop: ShopInputs) -> DataFrame:
    """Products with numeric nulls at the column medians and string nulls at the modes. An unknown
    ``to_buy`` is 0, so that a median never makes it a positive label."""
    known = cleaning.fill_constants(shop.products, {"to_buy": 0})
    return cleaning.impute_mode(cleaning.impute_median(known))


def data_tag(data_dir: str) -> str:
    """Short stable name of a data folder, so outputs of different folders never mix."""
    return hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]


def model_path(spark: SparkSession, data_dir: str, name: str) -> str:
    return output_path(spark, "models", data_tag(data_dir), name)


def _store(model: PipelineModel, path: str) -> PipelineModel:
    model.write().overwrite().save(path)
    return PipelineModel.load(path)


def _to_buy_table(shop: ShopInputs) -> tuple[DataFrame, list[str]]:
    products = imputed_products(shop)
    table = products.withColumn("label", models.to_buy_label(products))
    return table, models.numeric_features(products, ["product_id", "to_buy"])


def train_to_buy_logistic(spark: SparkSession, data_dir: str) -> tuple[PipelineModel, DataFrame]:
    """Fit and store the logistic to-buy model; returns it with the split product table."""
    table, features = _to_buy_table(ShopInputs(spark, data_dir))
    split = models.random_split(table, "product_id", 0.2)
    model = models.fit_logistic(split.filter(F.col("part") == "train"), features)
    return _store(model, model_path(spark, data_dir, LOGISTIC)), split


def load_to_buy_logistic(spark: SparkSession, data_dir: str) -> PipelineModel:
    """The stored logistic model of this data folder, trained first if none is stored."""
    path = model_path(spark, data_dir, LOGISTIC)
    if path_exists(spark, path):
        return PipelineModel.load(path)
    return train_to_buy_logistic(spark, data_dir)[0]


def to_buy_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: the stored logistic model's to-buy probability."""
    model = load_to_buy_logistic(spark, data_dir)
    products = imputed_products(ShopInputs(spark, data_dir))
    return models.positive_probability(model, products, "to_buy_probability").select("product_id", "to_buy_probability")


def to_buy_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and store the logistic model; test-part accuracy, ROC AUC and average precision."""
    model, split = train_to_buy_logistic(spark, data_dir)
    test = models.positive_probability(model, split.filter(F.col("part") == "test")).withColumnRenamed("label", "y")
    return metrics.binary_metrics(test).select(F.lit("test").alias("split"), "*")


def _first_sale_table(shop: ShopInputs) -> tuple[DataFrame, list[str]]:
    table, features = _to_buy_table(shop)
    first = sales.first_sale_dates(shop.products, shop.clean_lines, shop.current_orders)
    return models.first_sale_split(table.join(first, "product_id", "inner")), features


def to_buy_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-balanced random forest on products first sold before 2025, tested on the rest."""
    table, features = _first_sale_table(ShopInputs(spark, data_dir))
    train = models.with_weights(table.filter(F.col("part") == "train"), "balanced")
    model = _store(models.fit_forest(train, features), model_path(spark, data_dir, "to_buy_forest"))
    test = models.positive_probability(model, table.filter(F.col("part") == "test")).withColumnRenamed("label", "y")
    n_train = table.filter(F.col("part") == "train").agg(F.count(F.lit(1)).alias("n_train"))
    m = metrics.binary_metrics(test)
    return n_train.transform(with_values, m).select("n_train", F.col("n").alias("n_test"), "accuracy", "roc_auc",
                                       "average_precision")


# Boosted settings: (weight scheme, rounds, depth, learning rate).
BOOSTED_SETTINGS = {"ratio": ("ratio", 200, 6, 0.1), "balanced": ("balanced", 300, 8, 0.05)}


def to_buy_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient-boosted to-buy classifiers in the ratio-weighted and balanced settings. Both models' trees
    are written; the result holds their measures on products first sold later."""
    table, features = _first_sale_table(ShopInputs(spark, data_dir))
    tag = data_tag(data_dir)
    table = write_output(table.select("label", "part", *features), f"models/{tag}/to_buy_products")

    def fit_one(setting: str) -> DataFrame:
        scheme, rounds, depth, rate = BOOSTED_SETTINGS[setting]
        train = models.with_weights(table.filter(F.col("part") == "train"), scheme)
        trees = boosting.fit_trees(train, features, "label", boosting.LOGISTIC, rounds, depth, rate, models.WEIGHT_COL)
        trees = write_output(trees, f"models/{tag}/to_buy_boosted_{setting}")
        test = boosting.with_probability(table.filter(F.col("part") == "test"), trees, features)
        return metrics.binary_metrics(test.withColumnRenamed("label", "y")).select(
            F.lit(setting).alias("setting"), F.col("n").alias("n_test"), "accuracy", "roc_auc", "average_precision")

    with ThreadPoolExecutor(len(BOOSTED_SETTINGS)) as pool:  # the fits don't depend on each other
        rows = list(pool.map(fit_one, BOOSTED_SETTINGS))
    return reduce(DataFrame.unionByName, rows)


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.random_split(ShopInputs(spark, data_dir).products.select("product_id"), "product_id", 0.2)


def first_sale_split(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = ShopInputs(spark, data_dir)
    first = sales.first_sale_dates(shop.products, shop.clean_lines, shop.current_orders)
    labels = shop.products.select("product_id", models.to_buy_label(shop.products).alias("label"))
    return models.first_sale_split(first).join(labels, "product_id").select("product_id", "first_sale", "part", "label")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    split = first_sale_split(spark, data_dir)
    return models.class_weights(split.filter(F.col("part") == "train"))


def stand_in_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A fixed scoring formula over products, for checking the evaluation jobs: label y from
    to_buy, score = logistic(0.01 × total_stock) with null stock as 0."""
    p = ShopInputs(spark, data_dir).products
    score = F.lit(1.0) / (F.lit(1.0) + F.exp(F.lit(-0.01) * F.coalesce(F.col("total_stock"), F.lit(0))))
    return p.select("product_id", models.to_buy_label(p).alias("y"), score.alias("score"))


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.binary_metrics(stand_in_scores(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.roc_curve(stand_in_scores(spark, data_dir))


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.precision_recall_curve(stand_in_scores(spark, data_dir))


def score_product_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer every distinct scoring request with the stored model's probability or a status."""
    shop = ShopInputs(spark, data_dir)
    requests = cleaning.dedupe_by_key(shop.score_requests, "request_id")
    return models.score_requests(requests, to_buy_scores(spark, data_dir))


def score_requests_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests scored as a stream into the ``answers`` sink; returns the whole sink.

    The product score table is written once and read back as the stream's static side, so each
    micro-batch scans it rather than re-running the model over the products."""
    tag = data_tag(data_dir)
    scores = write_output(to_buy_scores(spark, data_dir), f"streams/{tag}/product_scores")
    sink = output_path(spark, "streams", tag, "answers")
    requests.run_to_end(requests.request_stream(spark, data_dir), scores, sink, output_path(spark, "streams", tag, "_answered"))
    answers = requests.stored_answers(spark, sink)
    return models.score_requests(ShopInputs(spark, data_dir).score_requests.limit(0), scores) if answers is None else answers
