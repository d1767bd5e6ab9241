"""Places in a total order, found without bringing the rows together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_position(rows: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Adds each row's place, from 0, in the given order.

    The rows are range-partitioned and sorted, so equal leading values spread over several tasks as
    long as later ones differ. Only the number of rows in each partition is gathered, to shift the
    places within a partition by the rows before it. The result is checkpointed: a recomputed
    partition could sort ties in another way.
    """
    at = "_at_" + name
    placed = (
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn(at, F.monotonically_increasing_id())
        .checkpoint()
    )
    sizes = placed.groupBy(F.shiftright(at, 33).alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    # One row per partition, so the broadcast does not grow with the rows.
    return (
        placed.join(F.broadcast(starts), F.shiftright(at, 33) == F.col("_part"))
        .withColumn(name, F.col("_start") + F.col(at).bitwiseAND(F.lit((1 << 33) - 1)))
        .drop(at, "_part", "_start")
    )
