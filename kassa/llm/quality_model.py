"""Learns what good documents look like, as a short list of weighted rules.

Shallow trees are grown over statistics of the text. Every path in them is a rule, such as "few
symbols and some stop words". A logistic regression with an L1 penalty then weighs the rules and
drops most of them. What remains is compiled into one Spark column, so scoring any number of
documents is a projection without user functions.
"""

from __future__ import annotations

import math
import re
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kassa.llm.quality_rules import measures
from kassa.llm.text import let

#: Labelled documents that the model is fitted on at most: those with the smallest hashes of their ids.
SAMPLE_ROWS = 20_000
FEATURES = (
    "n_words", "word_length", "symbols", "stop_words", "exclamations", "capitals", "repeated_words", "repeated_lines",
    "words_per_line",
)


class Condition(NamedTuple):
    feature: int
    above: bool
    threshold: float


class RuleModel(NamedTuple):
    """The log-odds of a good document: the intercept plus the weights of all rules that hold."""

    intercept: float
    rules: tuple[tuple[tuple[Condition, ...], float], ...]


def statistics(text: Column) -> Column:
    """The features of a whole text as an array of doubles, in the order of `FEATURES`."""

    def ratios(m: Column) -> Column:
        words, chars, lines = (F.greatest(m[c], F.lit(1)) for c in ("n_words", "word_chars", "n_lines"))
        return F.array(*[x.cast("double") for x in (
            m["n_words"], m["word_chars"] / words, m["n_symbols"] / words, m["n_stop_words"] / words, m["n_exclamations"] / words,
            m["n_capitals"] / chars, m["n_repeat_words"] / words, m["n_dup_lines"] / lines, m["n_words"] / lines)])

    return let(measures(text), ratios)


def tree_rules(description: str) -> list[tuple[Condition, ...]]:
    """Every path from a root to a node in a forest's printed trees, each once."""
    path: list[tuple[int, Condition]] = []
    found: dict[tuple[Condition, ...], None] = {}
    for line in description.splitlines():
        if line.lstrip().startswith("Tree"):
            path = []
        if test := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            indent = len(test[1])
            path = [step for step in path if step[0] < indent]
            path.append((indent, Condition(int(test[2]), test[3] == ">", float(test[4]))))
            found[tuple(condition for _, condition in path)] = None
    return list(found)


def holds(features: Column, rule: tuple[Condition, ...]) -> Column:
    met = F.lit(True)
    for c in rule:
        value = features[c.feature]
        met = met & ((value > c.threshold) if c.above else (value <= c.threshold))
    return met


def fit(labelled: DataFrame, trees: int = 20, depth: int = 3, penalty: float = 0.002) -> RuleModel:
    """Fits the rules to `labelled` (features array<double>, label 0 or 1), which the caller has bounded.

    Without examples of both labels there are no rules, and the intercept is their smoothed log-odds.
    """
    labelled = labelled.select("features", F.col("label").cast("double").alias("label")).checkpoint()
    good, n = labelled.agg(F.coalesce(F.sum("label"), F.lit(0.0)), F.count("label")).first()
    prior = math.log((good + 0.5) / (n - good + 0.5))
    if not 0 < good < n:
        return RuleModel(prior, ())
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=7, subsamplingRate=0.7, featureSubsetStrategy="onethird")
    grown = forest.fit(labelled.select(array_to_vector("features").alias("features"), "label"))
    rules = tree_rules(grown.toDebugString)
    if not rules:
        return RuleModel(prior, ())
    marks = F.array(*[holds(F.col("features"), rule).cast("double") for rule in rules])
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=100)
    weights = lasso.fit(labelled.select(array_to_vector(marks).alias("features"), "label").checkpoint())
    kept = tuple((rule, float(w)) for rule, w in zip(rules, weights.coefficients) if w)
    return RuleModel(float(weights.intercept), kept)


def score(text: Column, model: RuleModel) -> Column:
    """The probability that a whole text is good; null and empty texts have one too."""

    def odds(features: Column) -> Column:
        total = F.lit(model.intercept)
        for rule, weight in model.rules:
            total = total + F.when(holds(features, rule), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))

    return let(statistics(text), odds)


def learn(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS, id_col: str = "doc_id", text_col: str = "text") -> RuleModel:
    """Fits a model to the texts of `docs` that `labels` (id, label) marks.

    At most `rows` labels are used, so the model costs the same for any corpus. Null labels and ids are left out.
    """
    labels = labels.where(F.col("label").isNotNull() & F.col(id_col).isNotNull()).select(id_col, "label")
    chosen = labels.orderBy(F.xxhash64(id_col), id_col).limit(rows)
    # Bounded by `rows`.
    texts = docs.select(id_col, text_col).join(F.broadcast(chosen), id_col)
    return fit(texts.select(statistics(F.col(text_col)).alias("features"), "label"))
