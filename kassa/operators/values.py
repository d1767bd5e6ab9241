"""Attaching a one-row result (global statistics, fences, cutoffs, a small vocabulary) to a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_values(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """``df`` with the columns of the one-row table ``one_row`` added to every row.

    The row is read through one scalar subquery, which Spark computes once and hands to the tasks
    as a value. No join is planned and ``df`` is neither shuffled nor paired with another table.
    ``one_row`` must hold exactly one row, as a global aggregate does; more rows fail at run time."""
    packed = one_row.select(F.struct(*[F.col(f"`{c}`") for c in one_row.columns]).alias("_one")).scalar()
    return df.select("*", packed.alias("_one")).select(*[F.col(f"`{c}`") for c in df.columns], "_one.*")
