"""Hourly revenue from the live checkout feed, by a stream that never ends.

An order and its items are sent by different tills, in any order and up to ``APART`` from
each other, and reach the feed up to ``DELAY`` after they were sent. Messages wait in the
state store until the other side arrives. The watermark follows the time they were sent,
``DELAY`` behind the latest, and every message leaves the state once no punctual one can
match or repeat it. So the state holds about ten days of messages, however long the
stream runs.

Each batch adds its own sums to a log and touches nothing older. A batch that is replayed
after a stop replaces its part of the log, so nothing is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from batchmart import schemas
from batchmart.operators.retail import COMPLETED_STATUSES
from batchmart.session import run_folder
from batchmart.sources.tables import read_table, table_glob
from batchmart.streaming import state
from batchmart.streaming.jobs import run_stream

#: Hours between sending and arrival, and between an order and its item.
DELAY, APART = 48, 7 * 24
#: Event times are instants. Where the session's time zone changes its clock, they are up
#: to this many hours off the times as written, which decide.
CLOCK_CHANGE = 2

HOURLY_SUMS = T.StructType([
    T.StructField("sale_hour", T.TimestampNTZType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("units", T.LongType()),
    T.StructField("revenue", schemas.MONEY_SUM),
    T.StructField("batch_id", T.LongType()),
])


def punctual_messages(messages: DataFrame) -> DataFrame:
    """Each message that arrived in time, once, with ``event_time`` for the watermark."""
    delay = F.col("arrived_at") - F.col("sent_at")
    punctual = messages.where(delay.between(F.expr("INTERVAL '0' HOUR"), F.expr(f"INTERVAL '{DELAY}' HOUR")))
    timed = punctual.withColumn("event_time", F.col("sent_at").cast("timestamp"))
    return timed.withWatermark("event_time", f"{DELAY + CLOCK_CHANGE} hours").dropDuplicates(["message_id", "event_time"])


def sold_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """sold_at, product_id, quantity and subtotal of every item that meets a completed order."""
    settled = orders.where((F.col("kind") == "order") & F.col("order_status").isin(*COMPLETED_STATUSES) & F.col("order_id").isNotNull()).select(
        "order_id", F.col("sent_at").alias("sold_at"), F.col("event_time").alias("order_time"))
    lines = items.where("kind = 'item' AND order_id IS NOT NULL AND product_id IS NOT NULL").select(
        F.col("order_id").alias("item_order_id"), "sent_at", F.col("event_time").alias("item_time"), "product_id", "quantity", "subtotal")
    wide = F.expr(f"INTERVAL '{APART + CLOCK_CHANGE}' HOUR")
    apart = F.expr(f"INTERVAL '{APART}' HOUR")
    return settled.join(
        lines,
        (F.col("order_id") == F.col("item_order_id"))
        & (F.col("item_time") >= F.col("order_time") - wide) & (F.col("item_time") <= F.col("order_time") + wide)
        & (F.col("sent_at") - F.col("sold_at")).between(-apart, apart),
    ).select("sold_at", "product_id", "quantity", "subtotal")


def summed(rows: DataFrame, units: str, revenue: str) -> DataFrame:
    return rows.groupBy("sale_hour", "product_name").agg(F.sum(units).alias("units"), F.sum(revenue).cast(schemas.MONEY_SUM).alias("revenue"))


def hourly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """sale_hour, product_name, units and revenue as logged under ``root`` so far."""
    return summed(spark.read.schema(HOURLY_SUMS).parquet(f"{root}/revenue"), "units", "revenue")


def follow_checkouts(spark: SparkSession, source: str, products: DataFrame, root: str, max_files: int | None = None, once: bool = True):
    """Start the stream from the message files at ``source``, or go on where it stopped.

    Files must arrive in the order of their messages' arrival. ``once`` processes what is
    there and stops; otherwise the stream runs until it is stopped. Returns the query.
    """
    reader = spark.readStream.schema(schemas.CHECKOUT_MESSAGES)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    sold = sold_items(punctual_messages(reader.parquet(source)), punctual_messages(reader.parquet(source)))
    named = sold.join(products.select("product_id", "product_name"), "product_id").select(
        F.date_trunc("hour", "sold_at").cast("timestamp_ntz").alias("sale_hour"), "product_name", "quantity", "subtotal")
    return run_stream(named, lambda batch, number: state.append_log(summed(batch, "quantity", "subtotal"), f"{root}/revenue", number), f"{root}/_checkpoint", once=once)


def live_hourly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per hour and product from the stored checkout messages read as a stream."""
    root = run_folder(spark, "live_hourly_revenue")
    follow_checkouts(spark, table_glob(data_dir, "checkout_messages"), read_table(spark, data_dir, "products"), root)
    return hourly_revenue(spark, root)


# The same figures from all messages at once (DuckDB).
LIVE_HOURLY_REVENUE_SQL = """
WITH m AS (SELECT DISTINCT * FROM checkout_messages
           WHERE arrived_at - sent_at BETWEEN INTERVAL 0 HOUR AND INTERVAL 48 HOUR)
SELECT date_trunc('hour', o.sent_at) AS sale_hour, p.product_name, CAST(sum(i.quantity) AS BIGINT) AS units,
       CAST(sum(i.subtotal) AS DECIMAL(28,2)) AS revenue
FROM m o JOIN m i ON i.order_id = o.order_id AND i.sent_at BETWEEN o.sent_at - INTERVAL 168 HOUR AND o.sent_at + INTERVAL 168 HOUR
JOIN products p ON p.product_id = i.product_id
WHERE o.kind = 'order' AND o.order_status IN ('COMPLETE', 'CLOSED') AND i.kind = 'item'
GROUP BY ALL
"""
