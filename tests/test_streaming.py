"""Streaming jobs equal their batch results, also across a stop and restart."""

import datetime as dt
import glob
import os
from decimal import Decimal

from pyspark.sql import functions as F

from batchmart import schemas
from batchmart.operators import bars, retail
from batchmart.sources.tables import read_table
from batchmart.streaming import jobs


def _split(spark, df, folder, parts):
    """Write ``df`` as ``parts`` Parquet files, each a slice of its stored row order."""
    n = df.count()
    indexed = df.withColumn("_pos", F.monotonically_increasing_id())
    ordered = indexed.orderBy("_pos").withColumn("_part", (F.row_number().over(
        __import__("pyspark.sql").sql.Window.orderBy("_pos")) - 1) * parts / max(n, 1))
    paths = []
    for p in range(parts):
        path = f"{folder}/part={p:03d}"
        ordered.where(F.floor("_part") == p).drop("_pos", "_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_status_counts_survive_restart(spark, odd, scratch):
    orders = read_table(spark, odd, "shop_orders")
    _split(spark, orders, f"{scratch}/src", 3)
    root = f"{scratch}/job"
    jobs.order_status_counts(spark, f"{scratch}/src/part=000", root)
    first = _rows(jobs.order_status_counts(spark, f"{scratch}/src/part=000", root))
    assert first == _rows(retail.order_status_counts(spark.read.parquet(f"{scratch}/src/part=000")))
    final = jobs.order_status_counts(spark, f"{scratch}/src/part=*", root, max_files=1)
    assert _rows(final) == _rows(retail.order_status_counts(orders))


def test_daily_product_revenue_stream_with_late_rows(spark, odd, scratch):
    orders, items = read_table(spark, odd, "shop_orders"), read_table(spark, odd, "order_items")
    products = read_table(spark, odd, "products")
    _split(spark, orders, f"{scratch}/o", 2)
    _split(spark, items, f"{scratch}/i", 3)
    root = f"{scratch}/job"
    jobs.daily_product_revenue(spark, f"{scratch}/o/part=000", f"{scratch}/i/part=00[0-1]", products, root, 1)
    final = jobs.daily_product_revenue(spark, f"{scratch}/o/part=*", f"{scratch}/i/part=*", products, root, 1)
    assert _rows(final) == _rows(retail.daily_product_revenue(orders, items, products))


def test_revenue_stream_keeps_each_order_and_item_once(spark, scratch):
    when = [dt.datetime(2024, 1, day) for day in range(1, 5)]
    statuses = ["COMPLETE", "CLOSED", "NEW", None]
    orders = spark.createDataFrame([(n, when[n % 4], 1, statuses[n % 3]) for n in range(12)], schemas.SHOP_ORDERS)
    money = [Decimal("1.25"), None, Decimal("-3.10"), Decimal("7.00"), None]
    items = spark.createDataFrame([(n, n % 14, n % 3, 1, money[n % 5], None) for n in range(40)], schemas.ORDER_ITEMS)
    products = spark.createDataFrame([(0, 1, "pen", None, None, None), (1, 1, None, None, None, None)], schemas.PRODUCTS)
    # Every row arrives again in a later batch, items partly before their orders.
    _split(spark, orders.unionByName(orders), f"{scratch}/o", 3)
    _split(spark, items.unionByName(items), f"{scratch}/i", 4)
    root = f"{scratch}/job"
    final = jobs.daily_product_revenue(spark, f"{scratch}/o/part=*", f"{scratch}/i/part=*", products, root, 1)
    assert _rows(final) == _rows(retail.daily_product_revenue(orders, items, products))
    assert spark.read.parquet(*glob.glob(f"{root}/items/v=*")).count() == 40
    # No row goes through a state store one by one.
    assert not os.path.exists(f"{root}/_checkpoint/state")


def test_quote_bars_stream_is_order_independent(spark, odd, scratch):
    quotes = read_table(spark, odd, "quote_bars")
    reversed_rows = quotes.withColumn("_k", F.monotonically_increasing_id()).orderBy(F.desc("_k")).drop("_k")
    _split(spark, reversed_rows, f"{scratch}/q", 4)
    got = jobs.load_quote_bars(spark, f"{scratch}/q/part=*", f"{scratch}/job", max_files=1)
    assert _rows(got) == _rows(bars.current_bars(quotes))


def test_a_batch_of_landed_orders_reads_stored_orders_once(spark, scratch):
    when = lambda day: dt.datetime(2024, 1, day)
    row = lambda order, status, day=None: (order, when(1), 7, status, day and when(day), day and f"landing/orders/{day}.csv", day and 1)
    stored = [row(1, "NEW"), row(2, "OLD", 3), row(3, "OLD", 5), row(None, "NEW")]
    landed = [row(1, "CLOSED", 4), row(2, "CLOSED", 4), row(3, "CLOSED", 4), row(4, "CLOSED", 4)]
    spark.createDataFrame(stored, jobs.ORDERS_STATE).write.parquet(f"{scratch}/stored")
    newest = jobs.newest_orders(spark.read.parquet(f"{scratch}/stored"), spark.createDataFrame(landed, jobs.ORDERS_STATE))
    assert _rows(newest) == sorted([landed[0], landed[1], stored[2], landed[3], stored[3]], key=repr)
    assert newest._jdf.queryExecution().optimizedPlan().toString().count("parquet") == 1
