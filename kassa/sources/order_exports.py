"""Order exports kept as headed text files whose column names, order and types differ."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from kassa.operators.cleaning import UNKNOWN, drop_duplicate_rows, fill_constants, standardize_columns
from kassa.sources.tables import csv_scan

#: Column -> its type and the headers it goes by in the exports, in lower case without underscores.
ORDER_COLUMNS = {
    "order_id": ("long", ("orderid", "id")),
    "customer_id": ("long", ("customerid", "idcustomer")),
    "order_date": ("timestamp_ntz", ("orderdate", "createdon")),
    "updated_on": ("timestamp_ntz", ("updatedon",)),
    "total_price": ("double", ("totalprice",)),
    "status": ("string", ("status",)),
    "city": ("string", ("city", "deliverycity")),
    "country": ("string", ("country", "deliverycountry")),
}


def standard_orders(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """All exports as one typed order table without exact copies; a missing country is 'Unknown'.

    Each path is one export with its own header. Text that is not a value of its column's type is null."""
    exports = [standardize_columns(csv_scan(spark, path), ORDER_COLUMNS) for path in paths]
    return drop_duplicate_rows(fill_constants(reduce(DataFrame.unionByName, exports), {"country": UNKNOWN}))
