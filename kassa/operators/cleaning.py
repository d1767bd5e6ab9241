"""Cleaning: current order versions, duplicate removal, entity projection and null imputation.

Each operator is one declarative plan. Statistics needed for filling nulls are computed in a single
aggregate over all target columns (one job, however many columns) and joined back as a one-row
broadcast, so nothing is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kassa.functions.scalars import epoch_micros
from kassa.operators.quantiles import quantiles
from kassa.operators.values import with_values

# Column lists kept per cleaned entity.
ENTITY_COLUMNS = {
    "customers": ("customer_id", "external_id", "lifetime_orders", "lifetime_value"),
    "stock": ("product_id", "warehouse_id", "free_stock"),
}

COMPLETED = "completed"
UNKNOWN = "Unknown"


def current_orders(orders: DataFrame, key: str = "order_id", version: str = "updated_on") -> DataFrame:
    """Latest exported version of every order.

    Each column is reduced on its own, with a map-side partial step: a heavily re-exported order never
    gathers all its rows in one task, and columns that a job does not use are neither read nor
    shuffled. Rows equal in key and version are copies, so all columns come from equal rows.
    """
    rest = [c for c in orders.columns if c not in (key, version)]
    latest = [F.max(version).alias(version), *[F.max_by(c, version).alias(c) for c in rest]]
    return orders.groupBy(key).agg(*latest).select(*orders.columns)


def dedupe_by_key(df: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Remove copies of rows that are known to be equal whenever their key is equal."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.dropDuplicates(keys)


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Remove rows equal in every column (nulls equal to nulls)."""
    return df.dropDuplicates()


def completed_orders(orders: DataFrame, status: str = "status") -> DataFrame:
    """Orders whose status is exactly 'completed' (case- and space-sensitive)."""
    return orders.filter(F.col(status) == F.lit(COMPLETED))


def standardize_columns(df: DataFrame, columns: Mapping[str, tuple[str, Sequence[str]]]) -> DataFrame:
    """Columns of an export under their standard names, in a fixed order and with fixed types.

    ``columns`` maps a standard name to its type and to the headers it may have, in lower case without
    underscores; case, underscores and outer spaces of the export's headers don't matter. A column that
    the export lacks is null, other columns are left out, and two headers for one column are an error."""
    headers = [(c, c.strip().lower().replace("_", "")) for c in df.columns]

    def column(name: str, dtype: str, known: Sequence[str]) -> Column:
        found = [c for c, header in headers if header in known]
        if len(found) > 1:
            raise ValueError(f"{name} has several columns: {found}")
        value = F.col(f"`{found[0]}`") if found else F.lit(None)
        return value.try_cast(dtype).alias(name)

    return df.select(*[column(name, dtype, known) for name, (dtype, known) in columns.items()])


def project_entity(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep a fixed column list, in that order."""
    return df.select(*columns)


def fill_constants(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace nulls by a constant per column."""
    return df.fillna(dict(values))


def drop_incomplete_rows(df: DataFrame, subset: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any listed column."""
    return df.dropna(subset=list(subset))


def is_key_column(name: str, position: int) -> bool:
    """Key columns are the first column and every column named ``*_id``."""
    return position == 0 or name.endswith("_id")


def _numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]


def _string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def non_key_columns(df: DataFrame, kind: str) -> list[str]:
    pick = _numeric_columns(df) if kind == "numeric" else _string_columns(df)
    return [c for i, c in enumerate(df.columns) if c in pick and not is_key_column(c, i)]


def _medians(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """One row with the exact median of each column as ``_m_<column>``."""
    found = quantiles(df, {f"_m_{c}": value for c, value in columns.items()}, [0.5])
    return found.select(*[F.col(f"`{c}`")[0].alias(c) for c in found.columns])


def impute_median(df: DataFrame, cols: Iterable[str] | None = None, empty: float = 0.0,
                  fit_on: DataFrame | None = None) -> DataFrame:
    """Numeric nulls become the column's exact median over non-null values, as double.

    An all-null column becomes ``empty``. ``fit_on`` takes the medians from another table (for
    example a training part) instead of ``df`` itself.
    """
    cols = list(cols) if cols is not None else non_key_columns(df, "numeric")
    if not cols:
        return df
    source = fit_on if fit_on is not None else df
    stats = _medians(source, {c: F.col(c) for c in cols})
    filled = df.transform(with_values, stats)
    out = [
        F.coalesce(F.col(c).cast("double"), F.col(f"_m_{c}"), F.lit(float(empty))).alias(c)
        if c in cols else F.col(c)
        for c in df.columns
    ]
    return filled.select(*out)


def column_modes(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Most frequent non-null value of each column, smallest by code point on ties.

    Columns are unpivoted to ``(column, value)`` and counted in one distributed aggregate, so a
    column with millions of distinct values is never held in one buffer. Returns
    ``(column_name, mode)`` rows, one per column that has a value.
    """
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols
    ])).alias("_kv")).select("_kv.*").filter(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").count()
    best = counts.groupBy("column_name").agg(F.min(F.struct((-F.col("count")).alias("neg"), "value")).alias("_b"))
    return best.select("column_name", F.col("_b.value").alias("mode"))


def impute_mode(df: DataFrame, cols: Iterable[str] | None = None, empty: str = UNKNOWN,
                fit_on: DataFrame | None = None) -> DataFrame:
    """String nulls become the column's most frequent value (smallest on ties); all-null → ``empty``."""
    cols = list(cols) if cols is not None else non_key_columns(df, "string")
    if not cols:
        return df
    source = fit_on if fit_on is not None else df
    modes = column_modes(source, cols)
    wide = modes.agg(*[F.max(F.when(F.col("column_name") == c, F.col("mode"))).alias(f"_m_{c}") for c in cols])
    filled = df.transform(with_values, wide)
    out = [
        F.coalesce(F.col(c), F.col(f"_m_{c}"), F.lit(empty)).alias(c) if c in cols else F.col(c)
        for c in df.columns
    ]
    return filled.select(*out)


def impute_timestamp(df: DataFrame, cols: Sequence[str], as_of=None) -> DataFrame:
    """Timestamp nulls become the median instant (midpoint of the two middle ones, truncated to the
    microsecond); an all-null column becomes midnight of ``as_of`` (default: today)."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    stats = _medians(df, {c: epoch_micros(c) for c in cols})
    midnight = (F.lit(as_of).cast("date") if as_of is not None else F.current_date()).cast("timestamp_ntz")
    filled = df.transform(with_values, stats)
    out = []
    for c in df.columns:
        if c in cols:
            median_ts = F.timestamp_add("MICROSECOND", F.floor(F.col(f"_m_{c}")).cast("long"), epoch)
            out.append(F.coalesce(F.col(c), median_ts, midnight).alias(c))
        else:
            out.append(F.col(c))
    return filled.select(*out)


def null_cells(df: DataFrame) -> DataFrame:
    """One row: the number of null cells over all columns, and the number of cells."""
    n_cols = len(df.columns)
    nulls = sum((F.count_if(F.col(c).isNull()) for c in df.columns), F.lit(0))
    return df.agg(nulls.cast("long").alias("missing"), (F.count(F.lit(1)) * n_cols).cast("long").alias("total_cells"))
