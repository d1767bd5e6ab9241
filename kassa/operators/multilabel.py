"""Order-level label tables and their scoring: one-hot regions, the top-product label table and
precision / recall / F1 reports for multi-label predictions.

Small vocabularies (the region values, the top-k label names) are gathered into one array in a
one-row aggregate and exploded per order, so no table is joined to itself or to another table
without a key. The k label names are bounded by k.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from kassa.operators.values import with_values


def one_hot(features: DataFrame, col: str = "region", key: str = "order_id") -> DataFrame:
    """Long-form indicators of ``col``: one row per key and vocabulary value after the first
    (values sorted by code point), 1 where the key's value equals it."""
    vocab = features.agg(F.slice(F.array_sort(F.collect_set(col)), 2, 1 << 30).alias("_vocab"))
    return features.select(key, col).transform(with_values, vocab) \
        .select(key, col, F.explode("_vocab").alias(f"{col}_value")) \
        .select(key, f"{col}_value", (F.col(col) == F.col(f"{col}_value")).cast("int").alias("indicator"))


def held_labels(features: DataFrame, basket: DataFrame, top_names: DataFrame) -> DataFrame:
    """The orders of `features` with `held`, the ranks of the top label names that each order holds."""
    held = basket.filter("in_basket = 1").join(F.broadcast(top_names.select("name", "rank")), "name") \
        .groupBy("order_id").agg(F.collect_set("rank").alias("held"))
    return features.join(held, "order_id", "left").withColumn("held", F.coalesce("held", F.array().cast("array<int>")))


def _holds(ranks: str) -> F.Column:
    return F.array_contains(ranks, F.col("rank")).cast("int")


def _per_label(rows: DataFrame, top_names: DataFrame) -> DataFrame:
    """Each row once per top label name, with `label` and `rank`."""
    names = top_names.agg(F.collect_list(F.struct("rank", F.col("name").alias("label"))).alias("_labels"))
    return rows.transform(with_values, names).select(*rows.columns, F.inline("_labels"))


def label_table(features: DataFrame, basket: DataFrame, top_names: DataFrame) -> DataFrame:
    """One row per order and top label name: the order's features and y = 1 if the order holds it.

    The labels that an order holds are gathered first, so only one row per order is moved, not one per label."""
    return _per_label(held_labels(features, basket, top_names), top_names).select(
        "order_id", "label", "rank", "region", F.col("month").cast("int").alias("month"),
        F.col("weekday").cast("int").alias("weekday"), F.col("quantity").cast("long").alias("quantity"), _holds("held").alias("y"))


def label_counts(orders: DataFrame, top_names: DataFrame, features: Sequence[str]) -> DataFrame:
    """Per label and distinct feature values: `n` orders, of which `y` hold the label.

    An order adds one row for itself (rank 0) and one per label that it holds. Labels are listed once these
    are counted, so the table moved depends on the distinct feature values, hardly on the orders."""
    counted = orders.select(*features, F.explode(F.array_append("held", F.lit(0))).alias("rank")) \
        .groupBy(*features, "rank").agg(F.count(F.lit(1)).alias("n"))
    found = counted.groupBy(*features).agg(F.map_from_entries(F.collect_list(F.struct("rank", "n"))).alias("found"))
    return _per_label(found, top_names).select(
        "label", "rank", *features, F.col("found")[F.lit(0)].alias("n"),
        F.coalesce(F.col("found")[F.col("rank")], F.lit(0)).alias("y"))


def with_likely_labels(orders: DataFrame, scored: DataFrame, features: Sequence[str]) -> DataFrame:
    """`orders` with `likely`, the ranks of the labels whose `score` is at least 0.5 for the order's features."""
    likely = scored.groupBy(*features).agg(F.collect_list(F.when(F.col("score") >= 0.5, F.col("rank"))).alias("likely"))
    return orders.join(likely, list(features))


def label_predictions(orders: DataFrame, top_names: DataFrame) -> DataFrame:
    """Per order and label: whether the order holds it (y) and whether it was likely to (yhat)."""
    return _per_label(orders.select("order_id", "held", "likely"), top_names) \
        .select("order_id", "label", _holds("held").alias("y"), _holds("likely").alias("yhat"))


def _ratio(num: F.Column, den: F.Column) -> F.Column:
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))


def _f1(p: F.Column, r: F.Column) -> F.Column:
    return F.when(p + r > 0, F.lit(2.0) * p * r / (p + r)).otherwise(F.lit(0.0))


def multilabel_report(scored: DataFrame, key: str = "order_id", label: str = "label",
                      y: str = "y", yhat: str = "yhat") -> DataFrame:
    """Per label precision, recall, F1 and support, then micro, macro, weighted and samples averages.

    0/0 counts as 0. The support of the average rows is the total number of positives."""
    t, p = F.col(y) == 1, F.col(yhat) == 1
    per_label = scored.groupBy(label).agg(
        F.count_if(t & p).alias("tp"), F.count_if(~t & p).alias("fp"), F.count_if(t & ~p).alias("fn"),
        F.count_if(t).alias("support"))
    prec, rec = _ratio(F.col("tp"), F.col("tp") + F.col("fp")), _ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    labels = per_label.select(label, prec.alias("precision"), rec.alias("recall"), "tp", "fp", "fn", "support") \
        .withColumn("f1", _f1(F.col("precision"), F.col("recall")))
    totals = labels.agg(
        F.sum("tp").alias("tp"), F.sum("fp").alias("fp"), F.sum("fn").alias("fn"), F.sum("support").alias("support"),
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        F.sum(F.col("precision") * F.col("support")).alias("wp"), F.sum(F.col("recall") * F.col("support")).alias("wr"),
        F.sum(F.col("f1") * F.col("support")).alias("wf"))
    per_key = scored.groupBy(key).agg(
        F.count_if(t & p).alias("tp"), F.count_if(p).alias("np"), F.count_if(t).alias("nt"))
    sp, sr = _ratio(F.col("tp"), F.col("np")), _ratio(F.col("tp"), F.col("nt"))
    samples = per_key.agg(F.avg(sp).alias("sp"), F.avg(sr).alias("sr"), F.avg(_f1(sp, sr)).alias("sf"))
    micro_p = _ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    micro_r = _ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    s = F.col("support")

    def row(name: str, pr: F.Column, rc: F.Column, f1: F.Column) -> F.Column:
        return F.struct(F.lit(name).alias(label), pr.alias("precision"), rc.alias("recall"), f1.alias("f1"),
                        s.alias("support"))

    averages = totals.transform(with_values, samples).select(F.inline(F.array(
        row("micro avg", micro_p, micro_r, _f1(micro_p, micro_r)),
        row("macro avg", F.col("mp"), F.col("mr"), F.col("mf")),
        row("weighted avg", _ratio(F.col("wp"), s), _ratio(F.col("wr"), s), _ratio(F.col("wf"), s)),
        row("samples avg", F.col("sp"), F.col("sr"), F.col("sf")),
    )))
    return labels.select(label, "precision", "recall", "f1", F.col("support").cast("long")) \
        .unionByName(averages.select(label, "precision", "recall", "f1", F.col("support").cast("long")))


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)
