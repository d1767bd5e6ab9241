"""Enrichment of orders and lines: address keys, cached geocodes, country defaults, country codes
and bundle labels, and the prepared modelling table.

The geocode cache is reduced to one entry per address key with a grouped ``max(struct(...))``
before it meets the orders, so the join is a plain equi-join on the key: broadcast when the cache
is small, a shuffle join otherwise (AQE decides from runtime sizes).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kassa.functions.scalars import address_key, country_code, country_point, price_band, weight_band

ADDRESS_PARTS = ("delivery_address", "delivery_zipcode", "delivery_city", "delivery_country")
UNCATEGORIZED = "Uncategorized"


def address_keys(orders: DataFrame, parts=ADDRESS_PARTS) -> DataFrame:
    """Adds ``address_key``: trimmed non-blank parts joined with ', '; the name is never used."""
    return orders.withColumn("address_key", address_key(list(parts)))


def geocode_cache(geocodes: DataFrame) -> DataFrame:
    """One entry per address key: the latest lookup that found both coordinates."""
    found = geocodes.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    latest = found.groupBy("address_key").agg(F.max(F.struct("geocoded_at", "lat", "lon")).alias("_g"))
    return latest.select("address_key", F.col("_g.lat").alias("cache_lat"), F.col("_g.lon").alias("cache_lon"))


def geocode_fill(orders: DataFrame, geocodes: DataFrame) -> DataFrame:
    """Where lat or lon is null and the exact address key is cached, take both from the cache.

    Adds ``geocoded`` (true when the cache entry was used). A 0.0 coordinate is a value."""
    keyed = orders if "address_key" in orders.columns else address_keys(orders)
    j = keyed.join(geocode_cache(geocodes), "address_key", "left")
    use = (F.col("lat").isNull() | F.col("lon").isNull()) & F.col("cache_lat").isNotNull()
    return j.withColumn("geocoded", use) \
        .withColumn("lat", F.when(F.col("geocoded"), F.col("cache_lat")).otherwise(F.col("lat"))) \
        .withColumn("lon", F.when(F.col("geocoded"), F.col("cache_lon")).otherwise(F.col("lon"))) \
        .drop("cache_lat", "cache_lon")


def country_coordinate_fill(orders: DataFrame, country: str = "delivery_country") -> DataFrame:
    """Where lat or lon is still null, both become the country's default point (Belgium's for an
    unknown or null country)."""
    missing = F.col("lat").isNull() | F.col("lon").isNull()
    return orders.withColumn("_miss", missing) \
        .withColumn("lat", F.when(F.col("_miss"), country_point(country, 0)).otherwise(F.col("lat"))) \
        .withColumn("lon", F.when(F.col("_miss"), country_point(country, 1)).otherwise(F.col("lon"))) \
        .drop("_miss")


def country_codes(orders: DataFrame, country: str = "delivery_country") -> DataFrame:
    return orders.withColumn("country_code", country_code(country))


def bundle_labels(products: DataFrame) -> DataFrame:
    """Label from the category column when the table has one (null → 'Uncategorized'); otherwise
    from the price band, else the weight band, else 'Standard'. Price and weight bands are added
    whenever their columns exist."""
    cols = set(products.columns)
    if "category" in cols:
        label = F.coalesce(F.col("category"), F.lit(UNCATEGORIZED))
    elif "price" in cols:
        label = price_band("price")
    elif "weight" in cols:
        label = weight_band("weight")
    else:
        label = F.lit("Standard")
    out = products.withColumn("label", label)
    out = out.withColumn("price_band", price_band("price") if "price" in cols else F.lit(None).cast(T.StringType()))
    return out.withColumn("weight_band", weight_band("weight") if "weight" in cols else F.lit(None).cast(T.StringType()))


def filled_orders(orders: DataFrame, geocodes: DataFrame) -> DataFrame:
    """Current orders with address keys, cache-filled and then country-filled coordinates."""
    return country_coordinate_fill(geocode_fill(address_keys(orders), geocodes))


def prepare_dataset(lines: DataFrame, orders: DataFrame, geocodes: DataFrame, products: DataFrame) -> DataFrame:
    """Lines with order date, filled coordinates, country and code, and the product's bundle label."""
    o = filled_orders(orders.select("order_id", "created_on", "lat", "lon", *ADDRESS_PARTS), geocodes) \
        .select("order_id", F.to_date("created_on").alias("order_date"), "lat", "lon", "delivery_country",
                country_code("delivery_country").alias("country_code"))
    p = products.select("product_id", F.coalesce("category", F.lit(UNCATEGORIZED)).alias("bundle_label"))
    j = lines.select("line_id", "order_id", "product_id", "amount", "price") \
        .join(o, "order_id", "left").join(p, "product_id", "left")
    return j.select("line_id", "order_id", "product_id", "amount", "price", "order_date", "lat", "lon",
                    "delivery_country", "country_code", "bundle_label")
