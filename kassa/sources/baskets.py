"""Baskets exported as text, such as ``[3020000172, 3020000007]``, parsed into id arrays.

Parsing is strict: a bracketed, comma-separated list of integers, white space around entries
allowed and ``[]`` empty. Anything else is invalid and is kept aside with its raw text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A whole basket: brackets around zero or more comma-separated (optionally signed) integers.
BASKET_PATTERN = r"^\s*\[\s*(-?[0-9]+\s*(,\s*-?[0-9]+\s*)*)?\]\s*\z"


def parse_basket_text(text: str | F.Column) -> F.Column:
    """Array of ids in text order, repeats kept; null when the text is not a valid basket or an id
    does not fit in 64 bits."""
    t = F.col(text) if isinstance(text, str) else text
    inner = F.regexp_extract(t, r"(?s)\[(.*)\]", 1)
    pieces = F.split(inner, r"\s*,\s*")
    ids = F.when(inner.rlike(r"^\s*\z"), F.array().cast("array<bigint>")).otherwise(
        F.transform(pieces, lambda x: F.regexp_replace(x, r"\s+", "").try_cast("long")))
    parsed = F.when(t.rlike(BASKET_PATTERN), ids)
    return F.when(F.exists(parsed, lambda x: x.isNull()), F.lit(None).cast("array<bigint>")).otherwise(parsed)


def basket_text_import(export: DataFrame, text_col: str = "products") -> tuple[DataFrame, DataFrame]:
    """Parse every basket; returns (baskets, quarantine). Rows equal in order_id are copies."""
    distinct = export.dropDuplicates(["order_id"])
    parsed = distinct.withColumn("items", parse_basket_text(text_col)) \
        .withColumn("valid", F.col("items").isNotNull())
    baskets = parsed.select("order_id", "order_date", "customer_id", "items", "valid")
    quarantine = parsed.filter(~F.col("valid")).select("order_id", "order_date", "customer_id",
                                                        F.col(text_col).alias("raw_text"))
    return baskets, quarantine
