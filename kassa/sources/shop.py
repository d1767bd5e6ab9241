"""Declared schemas of the shop's raw exports, and readers that apply them.

Every export is read with its declared schema, so a file with a drifted type fails loudly instead
of being re-inferred. Timestamps carry no zone (``timestamp_ntz``) and ids are 64-bit integers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _D, _S, _TS, _B = T.LongType(), T.DoubleType(), T.StringType(), T.TimestampNTZType(), T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SHOP_ORDERS = _schema(
    ("order_id", _L), ("source_order_id", _L), ("customer_id", _L), ("created_on", _TS),
    ("updated_on", _TS), ("total_price", _D), ("status", _S), ("shipping_amount", _D),
    ("delivery_name", _S), ("delivery_address", _S), ("delivery_zipcode", _S), ("delivery_city", _S),
    ("delivery_country", _S), ("total_products", _L), ("total_picked", _L), ("total_picklists", _L),
    ("picklist_id", _L), ("shipping_is_updated", _L), ("reference", _S), ("map", _S),
    ("id_template", _L), ("jaar_order", _L), ("jaar_order_nr", _L), ("lat", _D), ("lon", _D),
)

ORDER_LINES = _schema(
    ("line_id", _L), ("order_id", _L), ("product_id", _L), ("amount", _L), ("amount_cancelled", _L),
    ("price", _D), ("vat_group_id", _L), ("has_parts", _B), ("weight", _D), ("created_on", _TS),
)

SHOP_CUSTOMERS = _schema(
    ("customer_id", _L), ("external_id", _L), ("lifetime_orders", _L), ("lifetime_value", _D),
    ("updated_on", _TS),
)

SHOP_PRODUCTS = _schema(
    ("product_id", _L), ("price", _D), ("total_stock", _L), ("product_code", _S), ("name", _S),
    ("category", _S), ("to_buy", _L), ("weight", _D), ("supplier_name", _S), ("delivery_time", _L),
)

PRODUCT_STOCK = _schema(
    ("product_id", _L), ("warehouse_id", _L), ("free_stock", _L), ("stock", _L), ("reserved", _L),
)

ADDRESS_GEOCODES = _schema(
    ("address_key", _S), ("lat", _D), ("lon", _D), ("geocoded_at", _TS),
)

SCORE_REQUESTS = _schema(
    ("request_id", _L), ("received_at", _TS), ("product_id", _S),
)

BASKET_EXPORT = _schema(
    ("order_id", _L), ("order_date", T.DateType()), ("customer_id", _L), ("products", _S),
)

SHIPMENTS = _schema(
    ("shipment_id", _L), ("order_id", _L), ("carrier", _S), ("promised_on", T.DateType()), ("shipped_on", _TS),
    ("delivered_on", _TS),
)

BUNDLE_OFFERS = _schema(
    ("offer_id", _L), ("campaign_id", _L), ("customer_id", _L), ("bundle_tier", _S), ("held_out", _B),
    ("offered_on", _TS), ("valid_until", _TS),
)

LINE_PROMOTIONS = _schema(("line_id", _L), ("offer_id", _L), ("discount", _D))

SCHEMAS: dict[str, T.StructType] = {
    "shop_orders": SHOP_ORDERS,
    "order_lines": ORDER_LINES,
    "shop_customers": SHOP_CUSTOMERS,
    "shop_products": SHOP_PRODUCTS,
    "product_stock": PRODUCT_STOCK,
    "address_geocodes": ADDRESS_GEOCODES,
    "score_requests": SCORE_REQUESTS,
    "basket_export": BASKET_EXPORT,
    "shipments": SHIPMENTS,
    "bundle_offers": BUNDLE_OFFERS,
    "line_promotions": LINE_PROMOTIONS,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of one export inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_export(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw export with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


class Shop:
    """The shop's raw exports in one data folder, read lazily with declared schemas."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def read(self, name: str) -> DataFrame:
        return read_export(self.spark, self.data_dir, name)

    @property
    def orders(self) -> DataFrame:
        return self.read("shop_orders")

    @property
    def lines(self) -> DataFrame:
        return self.read("order_lines")

    @property
    def customers(self) -> DataFrame:
        return self.read("shop_customers")

    @property
    def products(self) -> DataFrame:
        return self.read("shop_products")

    @property
    def stock(self) -> DataFrame:
        return self.read("product_stock")

    @property
    def geocodes(self) -> DataFrame:
        return self.read("address_geocodes")

    @property
    def score_requests(self) -> DataFrame:
        return self.read("score_requests")

    @property
    def basket_export(self) -> DataFrame:
        return self.read("basket_export")

    @property
    def shipments(self) -> DataFrame:
        return self.read("shipments")

    @property
    def bundle_offers(self) -> DataFrame:
        return self.read("bundle_offers")

    @property
    def line_promotions(self) -> DataFrame:
        return self.read("line_promotions")
