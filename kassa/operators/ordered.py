"""Order-dependent computations that stay balanced under heavy key skew.

A plain ``Window.partitionBy(key).orderBy(t)`` sends every row of a key to one task; with one
product carrying a tenth of all lines, that task holds a tenth of the table. The operators here
split each key into sub-buckets (a column that never decreases along the order, such as the
calendar day), work inside each ``(key, bucket)`` group, and stitch neighbouring buckets together
through a small per-bucket summary table. Results are exact.

``running_sums`` gives exact running totals (and therefore row numbers), and ``neighbours``
gives the previous or next row's values or both, in ascending order of the given columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET = "_bucket"


def _with_bucket(df: DataFrame, bucket: Column) -> DataFrame:
    return df.withColumn(_BUCKET, bucket)


def running_sums(df: DataFrame, order_cols: Sequence[str], bucket: Column, values: dict[str, Column],
                 partition_by: Sequence[str] = ()) -> DataFrame:
    """Add, for each ``name -> value``, the running sum of ``value`` over all rows of the same
    ``partition_by`` group up to and including this row, rows sorted ascending by ``order_cols``.

    ``bucket`` must not decrease along ``order_cols`` inside a group. ``order_cols`` should make the
    order total, or ties are summed in an arbitrary order.
    """
    parts = list(partition_by)
    d = _with_bucket(df, bucket)
    for name, value in values.items():
        d = d.withColumn(f"_v_{name}", value)
    totals = d.groupBy(*parts, _BUCKET).agg(*[F.sum(f"_v_{n}").alias(f"_t_{n}") for n in values])
    before = Window.partitionBy(*parts).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*parts, _BUCKET, *[
        F.coalesce(F.sum(f"_t_{n}").over(before), F.lit(0)).alias(f"_o_{n}") for n in values
    ])
    inside = Window.partitionBy(*parts, _BUCKET).orderBy(*order_cols) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = d.select("*", *[F.sum(f"_v_{n}").over(inside).alias(f"_l_{n}") for n in values])
    joined = local.join(offsets, [*parts, _BUCKET], "inner")
    out = joined.select(*df.columns, *[(F.col(f"_l_{n}") + F.col(f"_o_{n}")).alias(n) for n in values])
    return out


def neighbours(df: DataFrame, order_cols: Sequence[str], bucket: Column, cols: Sequence[str],
               partition_by: Sequence[str] = (), direction: str = "prev") -> DataFrame:
    """Add ``prev_<c>`` (or ``next_<c>``) with the value of ``c`` on the previous (next) row of the
    same group, rows sorted ascending by ``order_cols``; null on the first (last) row. The direction
    ``both`` adds both. Rows without a group or bucket are left out.

    Inside a bucket this is ``lag``/``lead``; the first (last) row of a bucket takes the last (first)
    row of the nearest earlier (later) non-empty bucket, found in a per-bucket summary table.
    """
    if direction not in ("prev", "next", "both"):
        raise ValueError("direction must be 'prev', 'next' or 'both'")
    parts = list(partition_by)
    if direction == "both":
        return _neighbours_on_both_sides(df, order_cols, bucket, cols, parts)
    d = _with_bucket(df, bucket)
    order = [F.col(c) for c in order_cols]
    w = Window.partitionBy(*parts, _BUCKET).orderBy(*order)
    shift = F.lag if direction == "prev" else F.lead
    edge = F.row_number().over(w if direction == "prev" else Window.partitionBy(*parts, _BUCKET)
                               .orderBy(*[o.desc() for o in order]))
    local = d.select("*", *[shift(F.col(c)).over(w).alias(f"_n_{c}") for c in cols], (edge == 1).alias("_edge"))

    packed = F.struct(*[F.col(c).alias(f"_k{i}") for i, c in enumerate(order_cols)],
                      *[F.col(c).alias(f"_c_{c}") for c in cols])
    agg = F.max(packed) if direction == "prev" else F.min(packed)
    per_bucket = d.groupBy(*parts, _BUCKET).agg(agg.alias("_end"))
    across = Window.partitionBy(*parts).orderBy(_BUCKET)
    carried = per_bucket.select(
        *parts, _BUCKET, (F.lag if direction == "prev" else F.lead)(F.col("_end")).over(across).alias("_adj"))
    joined = local.join(carried, [*parts, _BUCKET], "inner")
    prefix = "prev_" if direction == "prev" else "next_"
    return joined.select(*df.columns, *[
        F.when(F.col("_edge"), F.col(f"_adj._c_{c}")).otherwise(F.col(f"_n_{c}")).alias(prefix + c) for c in cols
    ])


def _neighbours_on_both_sides(df: DataFrame, order_cols: Sequence[str], bucket: Column, cols: Sequence[str],
                              parts: list[str]) -> DataFrame:
    """``neighbours`` in both directions, for buckets that mostly hold several rows.

    Only the first and last row of each bucket are shuffled again, by group. There a bucket's first row
    comes right after the last row of the bucket before it."""
    def beside(rows: DataFrame, window: Window, prefix: str) -> DataFrame:
        return rows.select("*", *[F.lag(c).over(window).alias(f"{prefix}prev_{c}") for c in cols],
                           *[F.lead(c).over(window).alias(f"{prefix}next_{c}") for c in cols])

    d = _with_bucket(df, bucket)
    for c in (*parts, _BUCKET):
        d = d.filter(F.col(c).isNotNull())
    # The rows are sorted once for the ends and once for the rest. Other columns settle ties, so that both agree.
    order = [*order_cols, *[c for c in df.columns if c not in order_cols and c not in parts]]
    inside = Window.partitionBy(*parts, _BUCKET).orderBy(*order)
    local = beside(d, inside, "").withColumns({
        "_first": F.lag(F.lit(1)).over(inside).isNull(), "_last": F.lead(F.lit(1)).over(inside).isNull()})
    is_end = F.col("_first") | F.col("_last")
    ends = beside(local.filter(is_end), Window.partitionBy(*parts).orderBy(_BUCKET, *order), "_far_")
    found = [f"{side}_{c}" for side in ("prev", "next") for c in cols]
    far = [F.when(F.col("_first" if c.startswith("prev_") else "_last"), F.col(f"_far_{c}")).otherwise(F.col(c)).alias(c)
           for c in found]
    return local.filter(~is_end).select(*df.columns, *found).unionByName(ends.select(*df.columns, *far))


def id_bucket(df: DataFrame, id_col: str, n_buckets: int = 4096) -> Column:
    """A bucket column of contiguous id ranges, about ``n_buckets`` of them over the id span.

    Reads the id span with one small aggregate (two scalars)."""
    row = df.agg(F.min(id_col).alias("lo"), F.max(id_col).alias("hi")).first()
    lo, hi = (row["lo"], row["hi"]) if row is not None and row["lo"] is not None else (0, 0)
    width = max(1, (hi - lo + n_buckets) // n_buckets)
    return F.floor((F.col(id_col) - F.lit(lo)) / F.lit(width)).cast("long")


def value_bucket(df: DataFrame, col: str, n_buckets: int = 256) -> Column:
    """A bucket column of ascending ranges of a numeric column that hold about equally many rows.

    The limits between them come from a sketch of the values (read as ``n_buckets`` numbers at most), so
    values that crowd in a tiny range are spread as well as others. Equal values share a bucket."""
    shares = [i / n_buckets for i in range(1, n_buckets)]
    limits = sorted(set(df.agg(F.percentile_approx(F.col(col).cast("double"), shares, 100 * n_buckets)).first()[0] or []))

    def place(first: int, last: int) -> Column:
        """The number of limits up to the value, which is from ``first`` to ``last``."""
        if first == last:
            return F.lit(first).cast("long")
        middle = (first + last) // 2
        return F.when(F.col(col) < F.lit(limits[middle]), place(first, middle)).otherwise(place(middle + 1, last))

    return place(0, len(limits))
