"""The shop's sales as a star schema for reporting tools.

One fact row per order item, and dimensions for dates, products and customers. Every key
of the fact table is either NULL or found exactly once in its dimension, so a report may
join them in any way without losing or doubling sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from batchmart import schemas
from batchmart.functions.columns import date_key_int
from batchmart.operators.calendar import calendar_columns
from batchmart.operators.retail import distinct_items, distinct_orders
from batchmart.session import run_folder, run_suffix
from batchmart.sinks.tables import create_table, overwrite_table
from batchmart.sources.tables import read_table

FACT = T.StructType([
    T.StructField("order_item_id", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("cobdate", T.IntegerType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("order_customer_id", T.LongType()),
    T.StructField("order_status", T.StringType()),
    T.StructField("order_item_quantity", T.IntegerType()),
    T.StructField("order_item_subtotal", schemas.MONEY),
])
CUSTOMERS = T.StructType([
    T.StructField("order_customer_id", T.LongType()),
    T.StructField("first_order_date", T.TimestampNTZType()),
    T.StructField("last_order_date", T.TimestampNTZType()),
])
TABLES = {"fact_sales": FACT, "dim_date": schemas.DIM_DATE, "dim_product": schemas.PRODUCTS, "dim_customer": CUSTOMERS}


def sales_facts(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Every order item with its order's date key, customer and status, whatever the status.

    A product that the catalogue lacks is NULL, as is all about an order that doesn't exist.
    """
    known = products.select(F.col("product_id")).distinct()
    headers = distinct_orders(orders).select("order_id", date_key_int(F.to_date("order_date")).alias("cobdate"), "order_customer_id", "order_status")
    lines = distinct_items(items)
    return lines.join(headers, lines.order_item_order_id == headers.order_id, "left").join(
        known, lines.order_item_product_id == known.product_id, "left").select(*FACT.fieldNames())


def order_calendar(orders: DataFrame) -> DataFrame:
    """The calendar from the first to the last order date; without dates it is empty."""
    span = orders.agg(F.to_date(F.min("order_date")).alias("first"), F.to_date(F.max("order_date")).alias("last")).where("first IS NOT NULL")
    days = span.select(F.explode(F.sequence("first", "last")).alias("date"))
    return days.select(*calendar_columns(F.col("date")))


def customers(orders: DataFrame) -> DataFrame:
    """Every customer with the dates of their first and last order."""
    return orders.where("order_customer_id IS NOT NULL").groupBy("order_customer_id").agg(
        F.min("order_date").alias("first_order_date"), F.max("order_date").alias("last_order_date"))


def publish_sales(orders: DataFrame, items: DataFrame, products: DataFrame, prefix: str, location: str) -> dict[str, str]:
    """Store the four tables as ``<prefix><table>`` under ``location``, replacing all their
    rows if they exist. Returns the catalog name of each."""
    spark = orders.sparkSession
    rows = {
        "dim_date": order_calendar(orders),
        "dim_product": products.dropDuplicates(["product_id"]),
        "dim_customer": customers(orders),
        # Last, so that a reader doesn't meet keys that the dimensions don't have yet.
        "fact_sales": sales_facts(orders, items, products),
    }
    for name, result in rows.items():
        create_table(spark, prefix + name, TABLES[name], f"{location}/{name}")
        overwrite_table(result, prefix + name)
    return {name: prefix + name for name in rows}


def sales_star_schema(spark: SparkSession, data_dir: str, prefix: str | None = None, location: str | None = None) -> DataFrame:
    """The fact table after storing all four. Without ``prefix`` and ``location`` every run
    makes tables of its own."""
    shop = (read_table(spark, data_dir, name) for name in ("shop_orders", "order_items", "products"))
    names = publish_sales(*shop, prefix or f"sales_{run_suffix()}_", location or run_folder(spark, "sales_star_schema"))
    return spark.table(names["fact_sales"])


# The fact table (DuckDB).
SALES_FACTS_SQL = """
SELECT i.order_item_id, o.order_id, CAST(strftime(o.order_date, '%Y%m%d') AS INT) AS cobdate, p.product_id,
       o.order_customer_id, o.order_status, i.order_item_quantity, i.order_item_subtotal
FROM (SELECT DISTINCT * FROM order_items) i
LEFT JOIN (SELECT DISTINCT * FROM shop_orders) o ON o.order_id = i.order_item_order_id
LEFT JOIN products p ON p.product_id = i.order_item_product_id
"""
