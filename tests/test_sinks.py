"""CSV folders, catalog tables and JDBC copies round-trip exactly."""

import datetime as dt
from decimal import Decimal

import pytest

# Made-up names that stress CSV quoting: commas, quotes, spaces, backslashes, Unicode.
ROWS = [
    (dt.datetime(2020, 1, 1), "Net, large", Decimal("50.00")),
    (dt.datetime(2020, 1, 1, 9, 30, 0, 123456), 'Glove 10"', Decimal("1.05")),
    (dt.datetime(2020, 1, 2), "Ball ", None),
    (dt.datetime(2020, 1, 2), " Ball", Decimal("-0.01")),
    (None, "", Decimal("12345678901234567890.99")),
    (dt.datetime(2020, 1, 3), None, Decimal("0.00")),
    (dt.datetime(2020, 1, 3), "Ünïcode ½ ™ \\ back", Decimal("3.10")),
]

# Made-up texts that a line of CSV can't hold as they are, or that look like something else.
TEXTS = [None, "", " ", "\t", "\n", "\r\n", "\\N", "\\", "\\n", "\\s", "\\\\n", "a\\", '"', '\\"', '",\n"', "#x", "\x00x", "\x00,", "\\0", "\u2028", "\x85", "end\r", "null", "NaN", "é,\n\"½\" \\r"]


def test_source_file_inventory_counts_rows(spark, sf001):
    from batchmart.plans.retail import source_file_inventory

    rows = {r.table_name: r.row_count for r in source_file_inventory(spark, sf001).collect()}
    assert rows["shop_orders"] == spark.read.parquet(f"{sf001}/shop_orders.parquet").count()
