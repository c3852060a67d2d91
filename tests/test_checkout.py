"""The checkout stream over several files: restarts, forgotten messages and late ones."""

import datetime as dt

from pyspark.sql import functions as F

from batchmart.schemas import CHECKOUT_MESSAGES
from batchmart.sources.tables import read_table
from batchmart.streaming import checkout
from oracle import diff

HOUR = dt.timedelta(hours=1)


def write_in_order(messages, folder, edges):
    """A file for the messages that arrive between each two edges."""
    for number, (first, last) in enumerate(zip(edges[:-1], edges[1:])):
        messages.where((F.col("arrived_at") >= F.lit(first)) & (F.col("arrived_at") < F.lit(last))).coalesce(1).write.parquet(f"{folder}/part={number:02d}")


def test_restarted_stream_forgets_old_messages_and_loses_none(spark, data_root, scratch):
    data = f"{data_root}/sf0.01"
    messages, products = read_table(spark, data, "checkout_messages"), read_table(spark, data, "products")
    span = messages.agg(F.min("arrived_at"), F.max("arrived_at")).first()
    edges = [span[0] + (span[1] - span[0]) / 6 * k for k in range(6)] + [span[1] + HOUR]
    write_in_order(messages, f"{scratch}/in", edges)
    checkout.follow_checkouts(spark, f"{scratch}/in/part=0[0-2]", products, f"{scratch}/job", max_files=1)
    query = checkout.follow_checkouts(spark, f"{scratch}/in/part=*", products, f"{scratch}/job", max_files=1)
    assert diff(checkout.hourly_revenue(spark, f"{scratch}/job"), data, checkout.LIVE_HOURLY_REVENUE_SQL) is None
    remembered = max(operator["numRowsTotal"] for operator in query.lastProgress["stateOperators"])
    assert 0 < remembered < messages.count() / 2


def test_limits_are_included(spark, scratch):
    """Made-up messages at and just beyond every limit, in files by arrival."""
    start, tick = dt.datetime(2022, 3, 20), dt.timedelta(microseconds=1)
    week, late = 168 * HOUR, 48 * HOUR
    order = lambda number, sent, arrived, key: (number, "order", sent, arrived, key, "CLOSED", None, None, None)
    item = lambda number, sent, arrived, key: (number, "item", sent, arrived, key, None, 1, 1, None)
    rows = [
        order(1, start, start, 1), item(2, start + week, start + week + late, 1), item(3, start + week + tick, start + week + tick, 1),
        item(4, start, start, 2), order(5, start + week, start + week + late, 2), item(6, start + week, start + week + late + tick, 2),
        item(7, start + week, start + week - tick, 2), order(8, start + 1000 * HOUR, start + 1000 * HOUR, 9),
    ]
    messages = spark.createDataFrame([*rows, rows[1]], CHECKOUT_MESSAGES)
    write_in_order(messages, f"{scratch}/in", [start + k * 216 * HOUR for k in range(6)])
    products = spark.createDataFrame([(1, None)], "product_id long, product_name string")
    checkout.follow_checkouts(spark, f"{scratch}/in/part=*", products, f"{scratch}/job", max_files=1)
    found = sorted(tuple(row) for row in checkout.hourly_revenue(spark, f"{scratch}/job").collect())
    assert found == [(start, None, 1, None), (start + week, None, 1, None)]
