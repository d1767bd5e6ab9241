"""Model evaluation over tables of predictions: ROC and precision-recall curves, accuracy, ROC AUC,
average precision, multi-label reports, regression errors and equal-width histograms.

Curves are built from per-score class counts and exact running sums in descending score order
(bucketed by score range, never one single-partition window). Every metric is an aggregate over
those points, so nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassa.operators.ordered import running_sums, value_bucket
from kassa.operators.values import with_values


def score_points(scored: DataFrame, label: str = "y", score: str = "score") -> DataFrame:
    """One row per distinct score, descending: class counts at the score and at or above it.

    Columns: threshold, pos, neg, tp (positives with score ≥ threshold), fp, point (1-based), n_pos, n_neg.
    """
    counts = scored.filter(F.col(score).isNotNull()).groupBy(F.col(score).alias("threshold")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg"))
    counts = counts.withColumn("_desc", -F.col("threshold"))
    bucket = value_bucket(counts, "_desc")
    cum = running_sums(counts, ["_desc"], bucket, {"tp": F.col("pos"), "fp": F.col("neg"), "point": F.lit(1)})
    totals = counts.agg(F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"))
    return cum.transform(with_values, totals).drop("_desc")


def roc_curve(scored: DataFrame, label: str = "y", score: str = "score") -> DataFrame:
    """False and true positive rates at every distinct threshold, plus the point (0, 0) first."""
    pts = score_points(scored, label, score)
    curve = pts.select(F.col("point").cast("int"), "threshold",
                       F.try_divide(F.col("fp"), F.col("n_neg")).alias("fpr"),
                       F.try_divide(F.col("tp"), F.col("n_pos")).alias("tpr"))
    origin = scored.sparkSession.createDataFrame([(0, None, 0.0, 0.0)], "point int, threshold double, fpr double, tpr double")
    return origin.unionByName(curve)


def precision_recall_curve(scored: DataFrame, label: str = "y", score: str = "score") -> DataFrame:
    """Precision and recall at every distinct threshold, plus (recall 0, precision 1)."""
    pts = score_points(scored, label, score)
    curve = pts.select("threshold", (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
                       F.try_divide(F.col("tp"), F.col("n_pos")).alias("recall"))
    end = scored.sparkSession.createDataFrame([(None, 1.0, 0.0)], "threshold double, precision double, recall double")
    return curve.unionByName(end)


def binary_metrics(scored: DataFrame, label: str = "y", score: str = "score", threshold: float = 0.5) -> DataFrame:
    """n, accuracy (class 1 at score ≥ threshold), trapezoid ROC AUC and average precision."""
    pts = score_points(scored, label, score)
    tp_prev = F.col("tp") - F.col("pos")
    fp_prev = F.col("fp") - F.col("neg")
    area = pts.agg(
        F.sum((F.col("fp") - fp_prev) * (F.col("tp") + tp_prev)).alias("_auc2"),
        F.sum(F.col("pos") * F.col("tp") / (F.col("tp") + F.col("fp"))).alias("_ap"),
        F.max("n_pos").alias("n_pos"), F.max("n_neg").alias("n_neg"))
    acc = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(((F.col(score) >= threshold).cast("int") == F.col(label)).cast("double")).alias("accuracy"))
    both_classes = (F.col("n_pos") > 0) & (F.col("n_neg") > 0)
    return acc.transform(with_values, area).select(
        "n", "accuracy",
        F.when(both_classes, F.col("_auc2") / (F.lit(2.0) * F.col("n_pos") * F.col("n_neg"))).alias("roc_auc"),
        F.when(both_classes, F.col("_ap") / F.col("n_pos")).alias("average_precision"),
    )


def _prf(tp: F.Column, fp: F.Column, fn: F.Column) -> tuple[F.Column, F.Column, F.Column]:
    precision = F.coalesce(F.try_divide(tp, tp + fp), F.lit(0.0))
    recall = F.coalesce(F.try_divide(tp, tp + fn), F.lit(0.0))
    f1 = F.coalesce(F.try_divide(F.lit(2.0) * precision * recall, precision + recall), F.lit(0.0))
    return precision, recall, f1


def regression_metrics(pred: DataFrame, actual: str = "actual", predicted: str = "predicted",
                       by: tuple[str, ...] = ()) -> DataFrame:
    """n, RMSE, MAE, R² (null when the actuals are constant) and MAPE over non-zero actuals."""
    a, p = F.col(actual).cast("double"), F.col(predicted).cast("double")
    err = a - p
    stats = pred.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
        F.sum(err * err).alias("_sse"),
        (F.var_pop(a) * F.count(a)).alias("_sst"),
        F.avg(F.when(a != 0, F.abs(err) / F.abs(a))).alias("mape"),
    )
    return stats.select(*by, "n", "rmse", "mae",
                        F.when(F.col("_sst") > 0, F.lit(1.0) - F.col("_sse") / F.col("_sst")).alias("r2"), "mape")


def histogram(df: DataFrame, cols: list[str], bins: int = 30) -> DataFrame:
    """Equal-width bins from min to max per column, [lo, hi) with the last bin closed; a constant
    column puts everything in bin 1; empty bins appear with count 0. All columns in one pass."""
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("x")) for c in cols
    ])).alias("_v")).select("_v.*").filter(F.col("x").isNotNull())
    rng = long.groupBy("column_name").agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / F.lit(bins)
    b = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(
        F.least(F.floor((F.col("x") - F.col("lo")) / width).cast("int") + 1, F.lit(bins)))
    counts = long.join(F.broadcast(rng), "column_name").groupBy("column_name", b.alias("bin")) \
        .agg(F.count(F.lit(1)).alias("count"))
    grid = rng.select("column_name", "lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return grid.join(counts, ["column_name", "bin"], "left").select(
        "column_name", F.col("bin").cast("int"),
        (F.col("lo") + (F.col("bin") - 1) * width).alias("bin_lo"),
        (F.col("lo") + F.col("bin") * width).alias("bin_hi"),
        F.coalesce("count", F.lit(0)).cast("long").alias("count"),
    )
