"""Purchase models on MLlib: labels, seeded splits, class weights, fitting and scoring.

Splits hash the key with the seed, so a row's part depends only on its own key: the same at any
partitioning and on every rerun. Models are MLlib ``PipelineModel``s (feature assembly plus the
estimator), fitted on distributed data and stored with their own writer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SEED = 42
FIRST_SALE_CUTOFF = "2025-01-01 00:00:00"
_HASH_SCALE = 1_000_000


def to_buy_label(products: DataFrame, col: str = "to_buy") -> F.Column:
    """1 when the buyer proposes to order units (``to_buy > 0``), else 0; null counts as 0."""
    return F.when(F.col(col) > 0, F.lit(1)).otherwise(F.lit(0)).cast("int")


def numeric_features(df: DataFrame, exclude: Sequence[str]) -> list[str]:
    """Numeric columns except the listed id and target columns."""
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.NumericType) and f.name not in set(exclude)]


def random_split(df: DataFrame, key: str, test: float = 0.2, seed: int = SEED) -> DataFrame:
    """Adds ``part`` ('train' / 'test') from a hash of the key and seed."""
    u = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(_HASH_SCALE)) / F.lit(float(_HASH_SCALE))
    return df.withColumn("part", F.when(u < F.lit(test), F.lit("test")).otherwise(F.lit("train")))


def first_sale_split(first_sales: DataFrame, cutoff: str = FIRST_SALE_CUTOFF) -> DataFrame:
    """'train' when first sold before the cutoff; the rest (never sold included) is 'test'."""
    return first_sales.withColumn(
        "part", F.when(F.col("first_sale") < F.lit(cutoff).cast("timestamp_ntz"), F.lit("train"))
        .otherwise(F.lit("test")))


def class_weights(train: DataFrame, label: str = "label") -> DataFrame:
    """Weights per scheme and class: balanced n / (2 n_class); ratio 1 and n0 / n1."""
    counts = train.agg(F.count_if(F.col(label) == 0).alias("n0"), F.count_if(F.col(label) == 1).alias("n1"))
    n = F.col("n0") + F.col("n1")
    rows = F.array(
        F.struct(F.lit("balanced").alias("scheme"), F.lit(0).alias("label"), F.col("n0").alias("n_class"),
                 F.try_divide(n.cast("double"), F.lit(2) * F.nullif(F.col("n0"), F.lit(0))).alias("weight")),
        F.struct(F.lit("balanced").alias("scheme"), F.lit(1).alias("label"), F.col("n1").alias("n_class"),
                 F.try_divide(n.cast("double"), F.lit(2) * F.nullif(F.col("n1"), F.lit(0))).alias("weight")),
        F.struct(F.lit("ratio").alias("scheme"), F.lit(0).alias("label"), F.col("n0").alias("n_class"),
                 F.when(F.col("n0") > 0, F.lit(1.0)).alias("weight")),
        F.struct(F.lit("ratio").alias("scheme"), F.lit(1).alias("label"), F.col("n1").alias("n_class"),
                 F.try_divide(F.col("n0").cast("double"), F.nullif(F.col("n1"), F.lit(0))).alias("weight")),
    )
    return counts.select(F.inline(rows)).select("scheme", F.col("label").cast("int"), "n_class", "weight")


WEIGHT_COL = "class_weight"


def with_weights(train: DataFrame, scheme: str, label: str = "label") -> DataFrame:
    """Attach the scheme's weight per row as ``class_weight`` (broadcast join of two rows)."""
    w = class_weights(train, label).filter(F.col("scheme") == scheme).select(
        F.col("label").alias("_wl"), F.coalesce("weight", F.lit(1.0)).alias(WEIGHT_COL))
    return train.join(F.broadcast(w), train[label] == w["_wl"], "left").drop("_wl")


def _pipeline(features: Sequence[str], estimator) -> Pipeline:
    assembler = VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="keep")
    return Pipeline(stages=[assembler, estimator])


def fit_logistic(train: DataFrame, features: Sequence[str], label: str = "label", max_iter: int = 1000) -> PipelineModel:
    """Ridge logistic regression with penalty strength 1 on the summed loss (λ = 1 / n on the mean
    loss, no feature standardisation), the usual default of ridge logistic solvers."""
    n = train.count()
    lr = LogisticRegression(featuresCol="features", labelCol=label, maxIter=max_iter,
                            regParam=1.0 / max(n, 1), elasticNetParam=0.0, standardization=False, tol=1e-6)
    return _pipeline(features, lr).fit(train)


def fit_forest(train: DataFrame, features: Sequence[str], label: str = "label", weight: str | None = WEIGHT_COL,
               trees: int = 100, depth: int = 10, seed: int = SEED) -> PipelineModel:
    rf = RandomForestClassifier(featuresCol="features", labelCol=label, numTrees=trees, maxDepth=depth,
                                featureSubsetStrategy="sqrt", seed=seed)
    if weight:
        rf.setWeightCol(weight)
    return _pipeline(features, rf).fit(train)


def positive_probability(model: PipelineModel, df: DataFrame, out: str = "score") -> DataFrame:
    """Score rows with a fitted classifier; ``out`` is the probability of class 1."""
    scored = model.transform(df)
    return scored.withColumn(out, vector_to_array(F.col("probability"))[1]).drop(
        "features", "rawPrediction", "probability", "prediction")


def score_requests(requests: DataFrame, scores: DataFrame, id_col: str = "product_id") -> DataFrame:
    """Answer scoring requests: parsed id, status (invalid_id / not_found / ok), probability and
    class 1 at probability ≥ 0.5. ``scores`` holds ``product_id, to_buy_probability`` per product."""
    from kassa.functions.scalars import parse_long_id

    parsed = requests.select("request_id", "received_at", parse_long_id(F.col(id_col)).alias("product_key"))
    s = scores.select(F.col("product_id").alias("_pid"), "to_buy_probability", F.lit(True).alias("_known"))
    j = parsed.join(s, parsed["product_key"] == s["_pid"], "left")
    status = F.when(F.col("product_key").isNull(), F.lit("invalid_id")) \
        .when(F.col("_known").isNull(), F.lit("not_found")).otherwise(F.lit("ok"))
    ok = status == "ok"
    return j.select(
        "request_id", "received_at", "product_key", status.alias("status"),
        F.when(ok, F.col("to_buy_probability")).alias("to_buy_probability"),
        F.when(ok, (F.col("to_buy_probability") >= 0.5).cast("int")).alias("prediction"),
    )
