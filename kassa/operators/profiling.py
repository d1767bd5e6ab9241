"""Table profiling: every statistic is computed for all columns at once.

Per-column statistics are one wide aggregate (one job, however many columns), turned into one row
per column with ``inline``. Statistics that need a first result (outlier counts need fences,
whiskers need fences, z-scores need mean and deviation) take a second pass with the first
result joined as a one-row broadcast. Value-level profiles unpivot the columns into
``(column_name, value)`` pairs and count them in one aggregate; top-k ranks use a window whose
``rank <= k`` filter Spark plans as a per-partition group limit before the shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kassa.operators import metrics
from kassa.operators.quantiles import quantiles
from kassa.operators.values import with_values

IQR_K = 1.5
Z_LIMIT = 3.0
#: Bandwidths after which exp(−x² / 2) is zero in double precision.
KERNEL_REACH = 39.0


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.NumericType) and f.name not in set(exclude)]


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def time_columns(df: DataFrame, with_dates: bool = True) -> list[str]:
    kinds = (T.TimestampType, T.TimestampNTZType) + ((T.DateType,) if with_dates else ())
    return [f.name for f in df.schema.fields if isinstance(f.dataType, kinds)]


def _stat(c: str, name: str) -> str:
    return f"{c}__{name}"


def _per_column(wide: DataFrame, cols: Sequence[str], names: Sequence[str]) -> DataFrame:
    """Turn a one-row frame with ``<col>__<stat>`` fields into one row per column."""
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"),
                              *[F.col(_stat(c, n)).alias(n) for n in names]) for c in cols])
    return wide.select(F.inline(rows))


def table_overview(df: DataFrame) -> DataFrame:
    """One row per column: its type, whether it looks like a key, and the table's row and column
    counts."""
    spark = df.sparkSession
    schema_rows = [(f.name, f.dataType.simpleString(), "id" in f.name.lower() or "order" in f.name.lower())
                   for f in df.schema.fields]
    cols = spark.createDataFrame(schema_rows, "column_name string, spark_type string, likely_key boolean")
    counts = df.agg(F.count(F.lit(1)).alias("n_rows")).withColumn("n_columns", F.lit(len(df.columns)).cast("long"))
    return cols.transform(with_values, counts)


def missing_profile(df: DataFrame) -> DataFrame:
    """Null count and percent of each column with nulls, largest first."""
    wide = df.agg(F.count(F.lit(1)).alias("_n"),
                  *[F.count_if(F.col(c).isNull()).alias(_stat(c, "n_missing")) for c in df.columns])
    long = _per_column(wide.withColumns({_stat(c, "n") : F.col("_n") for c in df.columns}), df.columns,
                       ["n_missing", "n"])
    return long.filter(F.col("n_missing") > 0).select(
        "column_name", "n_missing", (F.lit(100.0) * F.col("n_missing") / F.col("n")).alias("pct_missing")) \
        .orderBy(F.col("n_missing").desc(), F.col("column_name"))


def duplicate_profile(df: DataFrame) -> DataFrame:
    """Rows beyond the first of each group of equal rows (nulls equal), and their share."""
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_c"))
    return groups.agg(F.sum("_c").alias("n_rows"), F.sum(F.col("_c") - 1).alias("n_duplicates")).select(
        F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce("n_duplicates", F.lit(0)).cast("long").alias("n_duplicates"),
        F.try_divide(F.lit(100.0) * F.col("n_duplicates"), F.col("n_rows")).alias("pct_duplicates"),
        (F.coalesce("n_rows", F.lit(0)) - F.coalesce("n_duplicates", F.lit(0))).cast("long").alias("n_distinct"))


def _quartiles(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row with the exact quartiles of each column as ``<col>__q``."""
    return quantiles(df, {_stat(c, "q"): F.col(c) for c in cols}, [0.25, 0.5, 0.75])


def numeric_summary(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles (interpolated) and max, rounded to 2 places."""
    cols = list(cols) if cols is not None else numeric_columns(df)
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(_stat(c, "count")), F.avg(x).alias(_stat(c, "mean")),
                 F.stddev_samp(x).alias(_stat(c, "std")), F.min(x).alias(_stat(c, "min")),
                 F.max(x).alias(_stat(c, "max"))]
    wide = df.agg(*aggs).transform(with_values, _quartiles(df, cols))
    for c in cols:
        for i, n in enumerate(("p25", "p50", "p75")):
            wide = wide.withColumn(_stat(c, n), F.col(_stat(c, "q"))[i])
    names = ["count", "mean", "std", "min", "p25", "p50", "p75", "max"]
    long = _per_column(wide, cols, names)
    return long.select("column_name", F.col("count").cast("long"),
                       *[F.round(n, 2).alias(n) for n in names[1:]])


def iqr_fences(df: DataFrame, cols: Sequence[str], k: float = IQR_K) -> DataFrame:
    """One row: q1, q3 and the fences of every column (``<col>__q1`` ...)."""
    wide = df.agg(F.count(F.lit(1)).alias("_rows")).transform(with_values, _quartiles(df, cols))
    out = []
    for c in cols:
        q1, q2, q3 = (F.col(_stat(c, "q"))[i] for i in range(3))
        iqr = q3 - q1
        out += [q1.alias(_stat(c, "q1")), q2.alias(_stat(c, "median")), q3.alias(_stat(c, "q3")),
                iqr.alias(_stat(c, "iqr")), (q1 - k * iqr).alias(_stat(c, "lower")),
                (q3 + k * iqr).alias(_stat(c, "upper"))]
    return wide.select("_rows", *out)


def _outside(c: str) -> F.Column:
    x = F.col(c).cast("double")
    return (x < F.col(_stat(c, "lower"))) | (x > F.col(_stat(c, "upper")))


def iqr_outliers(df: DataFrame, cols: Sequence[str] | None = None, k: float = IQR_K,
                 exclude: Sequence[str] = ()) -> DataFrame:
    """Outliers outside the IQR fences per column, with percent of all rows and a severity grade.
    Columns with IQR 0 or no outliers are left out."""
    cols = list(cols) if cols is not None else numeric_columns(df, exclude)
    if not cols:
        return df.sparkSession.createDataFrame(
            [], "column_name string, lower double, upper double, n_outliers bigint, pct double, severity string")
    fences = iqr_fences(df, cols, k)
    counted = df.transform(with_values, fences).groupBy(*fences.columns).agg(
        *[F.count_if(_outside(c)).alias(_stat(c, "n_outliers")) for c in cols])
    counted = counted.withColumns({_stat(c, "rows"): F.col("_rows") for c in cols})
    long = _per_column(counted, cols, ["lower", "upper", "iqr", "n_outliers", "rows"])
    pct = F.lit(100.0) * F.col("n_outliers") / F.col("rows")
    return long.filter((F.col("iqr") != 0) & (F.col("n_outliers") > 0)).select(
        "column_name", "lower", "upper", F.col("n_outliers").cast("long"), pct.alias("pct"),
        F.when(pct > 10, "high").when(pct > 5, "medium").otherwise("low").alias("severity"))


def zscore_outliers(df: DataFrame, cols: Sequence[str] | None = None, z: float = Z_LIMIT,
                    exclude: Sequence[str] = ()) -> DataFrame:
    """Values with |x − mean| / population deviation > z, as count and percent of non-null values."""
    cols = list(cols) if cols is not None else numeric_columns(df, exclude)
    stats = df.agg(*[e for c in cols for e in (
        F.avg(F.col(c).cast("double")).alias(_stat(c, "mean")), F.stddev_pop(F.col(c).cast("double")).alias(_stat(c, "sd")),
        F.count(c).alias(_stat(c, "count")))])
    over = {c: (F.abs(F.col(c).cast("double") - F.col(_stat(c, "mean"))) / F.col(_stat(c, "sd")) > z) for c in cols}
    counted = df.transform(with_values, stats).groupBy(*stats.columns).agg(
        *[F.count_if((F.col(_stat(c, "sd")) > 0) & over[c]).alias(_stat(c, "n_outliers")) for c in cols])
    long = _per_column(counted, cols, ["sd", "count", "n_outliers"])
    return long.filter((F.col("sd") > 0) & (F.col("count") > 0) & (F.col("n_outliers") > 0)).select(
        "column_name", F.col("n_outliers").cast("long"), (F.lit(100.0) * F.col("n_outliers") / F.col("count")).alias("pct"))


def flag_outlier_rows(df: DataFrame, cols: Sequence[str], key: str, k: float = IQR_K) -> DataFrame:
    """Per row: a flag per column for values strictly outside its IQR fences (null is false), and
    their OR."""
    fences = iqr_fences(df, cols, k)
    j = df.transform(with_values, fences)
    flags = [F.coalesce(_outside(c), F.lit(False)).alias(f"{c}_outlier") for c in cols]
    out = j.select(key, *flags)
    return out.withColumn("any_outlier", reduce(lambda a, b: a | b, [F.col(f"{c}_outlier") for c in cols]))


def histogram(df: DataFrame, cols: Sequence[str] | None = None, bins: int = 30, exclude: Sequence[str] = ()) -> DataFrame:
    cols = list(cols) if cols is not None else numeric_columns(df, exclude)
    return metrics.histogram(df, cols, bins)


def density_curve(df: DataFrame, cols: Sequence[str] | None = None, points: int = 1000,
                  exclude: Sequence[str] = ()) -> DataFrame:
    """Gaussian kernel density on an evenly spaced grid from min − range/2 to max + range/2, with
    bandwidth sd × n^(−1/5) (sample deviation). Each distinct value, weighted by its count, gives one
    array over the grid, and the arrays are added up within the tasks that make them. The kernel is only
    computed where it differs from zero."""
    cols = list(cols) if cols is not None else numeric_columns(df, exclude)
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in cols
    ])).alias("_v")).select("_v.*").filter(F.col("v").isNotNull())
    values = long.groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("w"))
    stats = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp("v").alias("sd"), F.min("v").alias("lo"), F.max("v").alias("hi"))
    stats = stats.filter((F.col("n") >= 2) & (F.col("sd") > 0)).select(
        "column_name", "n", (F.col("sd") * F.pow(F.col("n").cast("double"), F.lit(-0.2))).alias("h"),
        (F.col("lo") - (F.col("hi") - F.col("lo")) / 2).alias("x0"),
        ((F.col("hi") - F.col("lo")) * 2 / F.lit(points - 1)).alias("dx"))
    j = values.join(F.broadcast(stats), "column_name")
    at, reach = (F.col("v") - F.col("x0")) / F.col("dx"), F.lit(KERNEL_REACH) * F.col("h") / F.col("dx")
    first = F.greatest(F.lit(0), F.ceil(at - reach)).cast("int")
    last = F.least(F.lit(points - 1), F.floor(at + reach)).cast("int")
    x = lambda i: F.col("x0") + i * F.col("dx")
    kernel = F.transform(F.sequence("_first", "_last"), lambda i: F.exp(-F.pow((x(i) - F.col("v")) / F.col("h"), 2) / 2))
    zeros = lambda n: F.array_repeat(F.lit(0.0), n)
    curves = j.withColumns({"_first": first, "_last": last}).select(
        "column_name", F.col("w").cast("double").alias("w"),
        array_to_vector(F.concat(zeros(F.col("_first")), kernel, zeros(F.lit(points - 1) - F.col("_last")))).alias("curve"))
    # The weighted mean is the sum over all rows, divided by their number.
    sums = curves.groupBy("column_name").agg(vector_to_array(Summarizer.mean(F.col("curve"), F.col("w"))).alias("_mean"))
    return sums.join(F.broadcast(stats), "column_name").select(
        "column_name", "h", "x0", "dx", F.posexplode("_mean").alias("_i", "_d")).select(
        "column_name", (F.col("_i") + 1).alias("point"), x(F.col("_i")).alias("x"),
        (F.col("_d") / (F.col("h") * F.lit((2 * math.pi) ** 0.5))).alias("density"))


def box_stats(df: DataFrame, cols: Sequence[str] | None = None, k: float = IQR_K, exclude: Sequence[str] = ()) -> DataFrame:
    """Quartiles, mean, whiskers (furthest values inside the fences) and outlier count per column."""
    cols = list(cols) if cols is not None else numeric_columns(df, exclude)
    fences = iqr_fences(df, cols, k)
    j = df.transform(with_values, fences)
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(_stat(c, "mean")), F.count(x).alias(_stat(c, "count")),
                 F.min(F.when(x >= F.col(_stat(c, "lower")), x)).alias(_stat(c, "whisker_lo")),
                 F.max(F.when(x <= F.col(_stat(c, "upper")), x)).alias(_stat(c, "whisker_hi")),
                 F.count_if(_outside(c)).alias(_stat(c, "n_outliers"))]
    wide = j.groupBy(*fences.columns).agg(*aggs)
    long = _per_column(wide, cols, ["q1", "median", "q3", "mean", "whisker_lo", "whisker_hi", "n_outliers", "count"])
    return long.filter(F.col("count") > 0).select(
        "column_name", "q1", "median", "q3", "mean", "whisker_lo", "whisker_hi", F.col("n_outliers").cast("long"))


def correlation_matrix(df: DataFrame, cols: Sequence[str] | None = None, exclude: Sequence[str] = ()) -> DataFrame:
    """Pearson correlation of every ordered pair of non-constant numeric columns, each pair over
    the rows where both are non-null; null with fewer than two such rows or no spread."""
    cols = list(cols) if cols is not None else numeric_columns(df, exclude)
    spread = df.agg(*[(F.min(c) < F.max(c)).alias(c) for c in cols]).first() if cols else None
    keep = [c for c in cols if spread is not None and spread[c]]
    spark = df.sparkSession
    if not keep:
        return spark.createDataFrame([], "column_a string, column_b string, correlation double")
    aggs = []
    for i, a in enumerate(keep):
        for b in keep[i:]:
            ya, xb = F.col(a).cast("double"), F.col(b).cast("double")
            r = F.try_divide(F.regr_sxy(ya, xb), F.sqrt(F.regr_sxx(ya, xb) * F.regr_syy(ya, xb)))
            aggs.append(r.alias(f"{a}__{b}"))
    wide = df.agg(*aggs)
    pairs = []
    for i, a in enumerate(keep):
        for b in keep[i:]:
            pairs.append(F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"), F.col(f"{a}__{b}").alias("correlation")))
            if a != b:
                pairs.append(F.struct(F.lit(b).alias("column_a"), F.lit(a).alias("column_b"), F.col(f"{a}__{b}").alias("correlation")))
    return wide.select(F.inline(F.array(*pairs)))


def _value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols
    ])).alias("_v")).select("_v.*").filter(F.col("value").isNotNull())
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))


def categorical_profile(df: DataFrame, cols: Sequence[str] | None = None, k: int = 10) -> DataFrame:
    """Distinct count and the k most frequent values of every string column, with each value's share
    of those top values."""
    cols = list(cols) if cols is not None else string_columns(df)
    counts = _value_counts(df, cols)
    distinct = counts.groupBy("column_name").agg(F.count(F.lit(1)).alias("n_distinct"))
    w = Window.partitionBy("column_name").orderBy(F.col("count").desc(), F.col("value"))
    top = counts.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
    share = F.lit(100.0) * F.col("count") / F.sum("count").over(Window.partitionBy("column_name"))
    return top.withColumn("share", share).join(distinct, "column_name").select(
        "column_name", "rank", "value", "count", "share", "n_distinct")


def datetime_profile(df: DataFrame) -> DataFrame:
    """Earliest, latest and missing count of every timestamp and date column."""
    cols = time_columns(df)
    if not cols:
        return df.sparkSession.createDataFrame(
            [], "column_name string, min_value timestamp_ntz, max_value timestamp_ntz, n_missing bigint")
    wide = df.agg(*[e for c in cols for e in (
        F.min(F.col(c).cast("timestamp_ntz")).alias(_stat(c, "min_value")),
        F.max(F.col(c).cast("timestamp_ntz")).alias(_stat(c, "max_value")),
        F.count_if(F.col(c).isNull()).alias(_stat(c, "n_missing")))])
    return _per_column(wide, cols, ["min_value", "max_value", "n_missing"])


def datetime_frequency(df: DataFrame) -> DataFrame:
    """Row count per distinct instant of every timestamp column."""
    cols = time_columns(df, with_dates=False)
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("timestamp_ntz").alias("value")) for c in cols
    ])).alias("_v")).select("_v.*").filter(F.col("value").isNotNull())
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))


def quality_advice(df: DataFrame, exclude: Sequence[str] = (), encode_min_distinct: int = 50,
                   encode_limit: int = 3) -> DataFrame:
    """Advice rows (kind, column_name): drop mostly-null columns (or note that nothing is missing),
    remove duplicates, inspect IQR outliers, encode high-cardinality string columns."""
    spark = df.sparkSession
    missing = missing_profile(df)
    drop = missing.filter(F.col("pct_missing") > 50).select(F.lit("drop_column").alias("kind"), "column_name")
    none_missing = missing.agg(F.count(F.lit(1)).alias("_k")).filter(F.col("_k") == 0).select(
        F.lit("no_missing").alias("kind"), F.lit(None).cast("string").alias("column_name"))
    dups = duplicate_profile(df).filter(F.col("n_duplicates") > 0).select(
        F.lit("remove_duplicates").alias("kind"), F.lit(None).cast("string").alias("column_name"))
    outliers = iqr_outliers(df, exclude=exclude).select(F.lit("inspect_outliers").alias("kind"), "column_name")
    strings = string_columns(df)
    if strings:
        order = {c: i for i, c in enumerate(df.columns)}
        distinct = df.agg(*[F.count_distinct(c).alias(c) for c in strings])
        many = _per_column(distinct.select(*[F.col(c).alias(_stat(c, "n")) for c in strings]), strings, ["n"]) \
            .filter(F.col("n") > encode_min_distinct)
        pos = F.create_map(*[x for c in strings for x in (F.lit(c), F.lit(order[c]))])
        w = Window.orderBy(F.element_at(pos, F.col("column_name")))
        encode = many.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= encode_limit) \
            .select(F.lit("encode").alias("kind"), "column_name")
    else:
        encode = spark.createDataFrame([], "kind string, column_name string")
    return drop.unionByName(none_missing).unionByName(dups).unionByName(outliers).unionByName(encode)


def profile_report(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """The whole profile as one long table: section, column (if any) and the section's row as JSON."""
    sections = {
        "overview": table_overview(df),
        "missing": missing_profile(df),
        "duplicates": duplicate_profile(df),
        "numeric_summary": numeric_summary(df, numeric_columns(df, exclude)),
        "iqr_outliers": iqr_outliers(df, exclude=exclude),
        "zscore_outliers": zscore_outliers(df, exclude=exclude),
        "histogram": histogram(df, exclude=exclude),
        "box_stats": box_stats(df, exclude=exclude),
        "correlation": correlation_matrix(df, exclude=exclude).withColumnRenamed("column_a", "column_name"),
        "categorical": categorical_profile(df),
        "datetime": datetime_profile(df),
        "advice": quality_advice(df, exclude=exclude),
    }
    parts = []
    for name, part in sections.items():
        col = F.col("column_name") if "column_name" in part.columns else F.lit(None).cast("string")
        parts.append(part.select(F.lit(name).alias("section"), col.alias("column_name"),
                                 F.to_json(F.struct(*[F.col(c) for c in part.columns])).alias("detail")))
    return reduce(DataFrame.unionByName, parts)
