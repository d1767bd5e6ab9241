"""Exact quantiles of any number of rows, found by rank without sorting or gathering them.

Each wanted rank is known to lie in an open range of values. A sketch of the values inside names two
that enclose the rank closely, and an exact count of what lies below, at and between them shows where
the rank really is. This leaves about one row in 2,500 per round, so a few passes over the columns reach
a range with so few values that one task can sort them. Frequent values cost nothing extra: they are
counted, never gathered.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Values of one range that a single task sorts at most.
FEW = 50_000
#: The sketch finds a value within one in so many ranks of the wanted one.
ACCURACY = 10_000


class _Range(NamedTuple):
    """Ranks (from 0) wanted of a column, all of values above `low` and below `high`; None is no limit."""

    column: str
    ranks: tuple[int, ...]
    before: int  # values up to `low`
    inside: int
    low: float | None = None
    high: float | None = None

    def values(self, x: Column) -> Column:
        """The column's values inside the range, null for the others."""
        limits = [x > F.lit(self.low)] * (self.low is not None) + [x < F.lit(self.high)] * (self.high is not None)
        for limit in limits:
            x = F.when(limit, x)
        return x


def _row(df: DataFrame, values: Sequence[Column]) -> list:
    return list(df.agg(*[v.alias(f"_{i}") for i, v in enumerate(values)]).first()) if values else []


def _at(x: Column, places: list[int]) -> Column:
    """The values at some places (from 0) of the sorted values of `x`."""
    ordered = F.sort_array(F.collect_list(x))
    return F.array(*[F.get(ordered, F.lit(i)) for i in places])


def _narrowed(df: DataFrame, columns: Mapping[str, Column], ranges: list[_Range],
              found: dict[tuple[str, int], float]) -> list[_Range]:
    """Smaller ranges for the same ranks; ranks that fall on an enclosing value are added to `found`."""
    inside = [r.values(columns[r.column]) for r in ranges]
    shares = [[min(1.0, max(0.0, (rank - r.before + slack) / r.inside + slack * 2 / ACCURACY))
               for rank, slack in ((min(r.ranks), -1), (max(r.ranks), 1))] for r in ranges]
    ends = _row(df, [F.percentile_approx(x, share, ACCURACY) for x, share in zip(inside, shares)])
    counts = _row(df, [F.count_if(test) for x, (a, b) in zip(inside, ends)
                       for test in (x < F.lit(a), x == F.lit(a), (x > F.lit(a)) & (x < F.lit(b)), (x == F.lit(b)) & F.lit(b != a))])
    left = []
    for i, (r, (a, b)) in enumerate(zip(ranges, ends)):
        under, at_a, between, at_b = counts[4 * i:4 * i + 4]
        over = r.inside - under - at_a - between - at_b
        before = r.before
        for size, value, low, high in ((under, None, r.low, a), (at_a, a, None, None), (between, None, a, b),
                                       (at_b, b, None, None), (over, None, b, r.high)):
            here = tuple(rank for rank in r.ranks if before <= rank < before + size)
            if here and value is None:
                left.append(_Range(r.column, here, before, size, low, high))
            found.update({(r.column, rank): value for rank in here if value is not None})
            before += size
    return left


def quantiles(df: DataFrame, columns: Mapping[str, Column], points: Sequence[float]) -> DataFrame:
    """One row with an array for each name in `columns`: its value's quantiles at `points` (0 to 1).

    Values between two ranks are interpolated, as `percentile` does, and nulls are left out. A column
    without values has null. NaN counts as the largest value. The work is done in this call, in a few passes over
    `df`, so a table that is costly to compute should be stored before.
    """
    columns = {name: value.cast("double") for name, value in columns.items()}
    sizes = dict(zip(columns, _row(df, [F.count(x) for x in columns.values()])))
    places = {name: [(n - 1) * p for p in points] for name, n in sizes.items() if n}
    found: dict[tuple[str, int], float] = {}
    ranges = [_Range(name, tuple(sorted({f(at) for f in (math.floor, math.ceil)})), 0, sizes[name])
              for name, ats in places.items() for at in dict.fromkeys(ats)]
    few: list[_Range] = []
    while ranges:
        few += [r for r in ranges if r.inside <= FEW]
        ranges = [r for r in ranges if r.inside > FEW]
        ranges = _narrowed(df, columns, ranges, found) if ranges else []
    spans = {(r.column, r.low, r.high): r for r in few}  # ranks of one range share its values
    wanted = {key: sorted({(rank, rank - r.before) for r in few if (r.column, r.low, r.high) == key for rank in r.ranks}) for key in spans}
    picked = _row(df, [_at(r.values(columns[r.column]), [i for _, i in wanted[key]]) for key, r in spans.items()])
    for key, values in zip(spans, picked):
        found.update({(key[0], rank): value for (rank, _), value in zip(wanted[key], values)})

    def value(name: str, at: float) -> float:
        low, high = found[name, math.floor(at)], found[name, math.ceil(at)]
        return low if low == high or at == math.floor(at) else (math.ceil(at) - at) * low + (at - math.floor(at)) * high

    none = F.lit(None).cast("array<double>")
    return df.sparkSession.range(1).select(*[
        (F.array(*[F.lit(value(name, at)) for at in places[name]]) if name in places else none).alias(name) for name in columns])
