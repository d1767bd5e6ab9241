"""Column expressions shared by the jobs: calendar parts, countries, address keys, bands and ids.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Two-letter codes of the seven countries the shop ships to by name, matched on the exact name.
COUNTRY_CODES = {
    "Belgium": "BE",
    "Netherlands": "NL",
    "France": "FR",
    "Germany": "DE",
    "United Kingdom": "GB",
    "Spain": "ES",
    "Italy": "IT",
}

# Default coordinates (lat, lon) per country name; Belgium is also the fallback for any other country.
COUNTRY_POINTS = {
    "Belgium": (50.8503, 4.3517),
    "Netherlands": (52.1326, 5.2913),
    "France": (46.2276, 2.2137),
    "Germany": (51.1657, 10.4515),
    "United Kingdom": (55.3781, -3.4360),
    "Spain": (40.4637, -3.7492),
    "Italy": (41.8719, 12.5674),
}
FALLBACK_COUNTRY = "Belgium"

# Price bands: upper bounds (inclusive) and labels; above the last bound is Luxury.
PRICE_BANDS = ((20.0, "Budget"), (50.0, "Economy"), (100.0, "Mid-range"), (200.0, "Premium"))
PRICE_TOP_BAND = "Luxury"
# Weight bands in kg: upper bounds (inclusive) and labels; above the last bound is Bulk.
WEIGHT_BANDS = ((1.0, "Light"), (5.0, "Medium"), (10.0, "Heavy"))
WEIGHT_TOP_BAND = "Bulk"

MICROS_PER_DAY = 86_400_000_000
EPOCH_NTZ = "1970-01-01 00:00:00"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month(ts: str | Column) -> Column:
    return F.month(col_of(ts))


def weekday(ts: str | Column) -> Column:
    """Day of the week with Monday = 0 and Sunday = 6."""
    return F.weekday(col_of(ts))


def hour(ts: str | Column) -> Column:
    return F.hour(col_of(ts))


def month_start(day: str | Column) -> Column:
    """The first day of the calendar month."""
    return F.trunc(F.to_date(col_of(day)), "month")


def month_number(day: str | Column) -> Column:
    """Calendar months since year 0, so that differences count months."""
    return F.year(col_of(day)) * 12 + F.month(col_of(day))


def clean_name(name: str | Column, missing: str) -> Column:
    """A name in lower case without surrounding white space; null and blank names give `missing`."""
    trimmed = F.lower(F.btrim(col_of(name), F.lit(" \t\n\x0b\f\r")))
    return F.coalesce(F.nullif(trimmed, F.lit("")), F.lit(missing))


def epoch_micros(ts: str | Column) -> Column:
    """Microseconds since 1970 of a zone-less timestamp."""
    return F.timestamp_diff("MICROSECOND", F.lit(EPOCH_NTZ).cast("timestamp_ntz"), col_of(ts))


def whole_days_between(start: str | Column, end: str | Column) -> Column:
    """Elapsed whole 24-hour periods from start to end, floored (negative spans floor downwards)."""
    micros = epoch_micros(end) - epoch_micros(start)
    return F.floor(micros / F.lit(MICROS_PER_DAY)).cast("long")


def country_code(country: str | Column) -> Column:
    """Two-letter code for an exact country name; any other text or null gives null."""
    mapping = F.create_map(*[F.lit(x) for kv in COUNTRY_CODES.items() for x in kv])
    return F.try_element_at(mapping, col_of(country))


def country_point(country: str | Column, axis: int) -> Column:
    """Default latitude (axis 0) or longitude (axis 1) of a country; unknown or null is Belgium's."""
    mapping = F.create_map(*[x for name, pt in COUNTRY_POINTS.items() for x in (F.lit(name), F.lit(pt[axis]))])
    return F.coalesce(F.try_element_at(mapping, col_of(country)), F.lit(COUNTRY_POINTS[FALLBACK_COUNTRY][axis]))


def address_key(parts: Sequence[str | Column]) -> Column:
    """Trimmed, non-blank address parts joined with ', ' in the given order; null if none is left."""
    trimmed = F.array(*[F.regexp_replace(col_of(p), r"^\s+|\s+\z", "") for p in parts])
    kept = F.filter(trimmed, lambda x: x.isNotNull() & (x != F.lit("")))
    return F.when(F.size(kept) > 0, F.array_join(kept, ", "))


def _band(value: Column, bands, top: str) -> Column:
    expr = None
    for upper, label in bands:
        cond = value <= F.lit(upper)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.when(value.isNull() | (value < 0), F.lit(None).cast("string")).otherwise(expr.otherwise(F.lit(top)))


def price_band(price: str | Column) -> Column:
    """[0, 20] Budget, (20, 50] Economy, (50, 100] Mid-range, (100, 200] Premium, else Luxury."""
    return _band(col_of(price), PRICE_BANDS, PRICE_TOP_BAND)


def weight_band(weight: str | Column) -> Column:
    """[0, 1] Light, (1, 5] Medium, (5, 10] Heavy, else Bulk."""
    return _band(col_of(weight), WEIGHT_BANDS, WEIGHT_TOP_BAND)


def parse_long_id(text: str | Column) -> Column:
    """Parse an id sent as text: ASCII digits with an optional leading minus after trimming white
    space, within 64 bits. Anything else (decimals, letters, full-width digits, empty) is null."""
    t = F.regexp_replace(col_of(text), r"^\s+|\s+$", "")
    return F.when(t.rlike(r"^-?[0-9]+\z"), t.try_cast("long"))
