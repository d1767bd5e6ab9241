"""Per-line demand windows: trailing 7 and 30 day sales (shifted one line back), the backward
seven-day label built from next-line amounts, and the forward seven-day demand.

All sums are differences of running totals along a product's lines: those up to the line, minus those up
to the start of the window. Each product's lines are cut into 30-day periods, and a period also receives
the neighbouring lines that its windows reach into. So running totals within a period are enough, and a
product with very many lines is spread over as many tasks as it has periods.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kassa.functions.scalars import epoch_micros
from kassa.operators.ordered import neighbours

DAY = 86_400_000_000  # in microseconds
# No window reaches back further than one period, nor ahead further than AHEAD.
PERIOD = 30 * DAY
AHEAD = 7 * DAY


def _valid_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(F.col("product_id").isNotNull() & F.col("created_on").isNotNull()) \
        .select("line_id", "product_id", "created_on", F.coalesce("amount", F.lit(0)).alias("a"))


def demand_windows(lines: DataFrame) -> DataFrame:
    """Per valid line (non-null product and time): sold_7d, sold_30d, label and forward_label."""
    at, period = F.col("at"), F.floor(F.col("at") / F.lit(PERIOD))
    base = _valid_lines(lines).withColumn("at", epoch_micros("created_on")).drop("created_on")
    both = neighbours(base, ["at", "line_id"], period, ["a"], ["product_id"], "both")
    read_by = F.array(F.lit(0), F.lit(1), F.when(at - period * PERIOD < AHEAD, F.lit(-1)))
    spread = both.select(
        "line_id", "product_id", "a", F.coalesce("prev_a", F.lit(0)).alias("v"), F.coalesce("next_a", F.lit(0)).alias("w"),
        "at", F.explode(F.array_compact(read_by)).alias("_shift"))
    line = F.when(F.col("_shift") == 0, F.col("line_id"))  # only a line's own period returns it
    spread = spread.withColumns({"period": period + F.col("_shift"), "line_id": line})
    lines_so_far = Window.partitionBy("product_id", "period").orderBy("at", "line_id").rowsBetween(Window.unboundedPreceding, 0)

    def until(days: int) -> Window:
        """All lines of the period up to this one's time and so many days later."""
        return Window.partitionBy("product_id", "period").orderBy("at").rangeBetween(Window.unboundedPreceding, days * DAY)

    def since(value: str, days: int) -> F.Column:
        before = F.coalesce(F.sum(value).over(until(-days)), F.lit(0))
        return (F.sum(value).over(lines_so_far) - before).cast("long")

    ahead = F.sum("a").over(until(7)) - F.sum("a").over(until(0))
    return spread.select(
        "line_id", "product_id", "_shift", since("v", 7).alias("sold_7d"), since("v", 30).alias("sold_30d"),
        since("w", 7).alias("label"), ahead.cast("long").alias("forward_label")) \
        .filter("_shift = 0").drop("_shift")


def trailing_sales(lines: DataFrame) -> DataFrame:
    return demand_windows(lines).select("line_id", "product_id", "sold_7d", "sold_30d")


def demand_label(lines: DataFrame) -> DataFrame:
    return demand_windows(lines).select("line_id", "label", "forward_label")


DEFAULT_STOCK = 100
DEFAULT_LEAD = 7


def demand_training_table(items: DataFrame, windows: DataFrame) -> DataFrame:
    """Lines with price, stock (null → 100), lead time (null → 7), trailing sales and the label;
    lines without a product, a time or a price are left out."""
    valid = items.filter(F.col("product_id").isNotNull() & F.col("created_on").isNotNull()
                         & F.col("price").isNotNull())
    j = valid.join(windows.select("line_id", "sold_7d", "sold_30d", "label"), "line_id", "inner")
    return j.select(
        "line_id", "product_id", "price",
        F.coalesce("stock", F.lit(DEFAULT_STOCK)).cast("long").alias("stock"),
        F.coalesce("lead_time", F.lit(DEFAULT_LEAD)).cast("long").alias("lead_time"),
        "sold_7d", "sold_30d", "label")
