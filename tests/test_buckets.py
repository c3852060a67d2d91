"""Orders and items stored by order id are joined without a shuffle, hot orders included."""

import pytest

from batchmart.operators.retail import completed_items
from batchmart.plans import buckets
from batchmart.schemas import ORDER_ITEMS, SHOP_ORDERS
from batchmart.sources.tables import read_table

COLUMNS = ["order_item_id", "order_id", "order_date", "order_item_product_id", "order_item_subtotal"]


def plan(frame):
    return frame._jdf.queryExecution().executedPlan().toString()


def same_items(spark, stored, orders, items):
    found = buckets.completed_stored_items(spark, stored)
    assert "SortMergeJoin" in plan(found) and "Exchange" not in plan(found)
    assert sorted(map(str, found.select(COLUMNS).collect())) == sorted(map(str, completed_items(orders, items).select(COLUMNS).collect()))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_join_has_no_exchange_and_gives_the_same_items(spark, data_root, scratch, folder):
    orders, items = (read_table(spark, f"{data_root}/{folder}", name) for name in ("shop_orders", "order_items"))
    for _ in range(2):
        stored = buckets.store_by_order(orders, items, f"stored_{folder.replace('.', '_')}_", scratch)
    same_items(spark, stored, orders, items)


def test_storing_shuffles_each_table_once(spark):
    # Made up: an order and an item, each delivered twice.
    orders = spark.createDataFrame([(1, None, 1, "CLOSED")] * 2, SHOP_ORDERS)
    items = spark.createDataFrame([(1, 1, 1, 1, None, None)] * 2, ORDER_ITEMS)
    for rows in buckets.dealt(orders, items, 4).values():
        assert rows.count() == 1
        # The other exchange counts the items of each order.
        assert plan(rows).count("Exchange hashpartitioning") == 2
        assert plan(rows).count("Exchange hashpartitioning(order_id") == 1


def test_hot_order_is_dealt_over_parts(spark, data_root, scratch):
    orders, items = (read_table(spark, f"{data_root}/odd", name) for name in ("shop_orders", "order_items"))
    # Made up for the test: one completed order that holds 500 items.
    orders = orders.limit(0).union(spark.sql("SELECT id, timestamp_ntz'2024-01-01', 1L, 'COMPLETE' FROM range(5)"))
    rows = spark.range(600).selectExpr("id AS order_item_id", "if(id < 500, 1L, id % 5) AS order_item_order_id", "7L AS order_item_product_id",
                                       "1 AS order_item_quantity", "2.50BD AS order_item_subtotal", "2.50BD AS order_item_product_price")
    items = rows.selectExpr(*(f"CAST({c.name} AS {c.dataType.simpleString()}) AS {c.name}" for c in items.schema))
    stored = buckets.store_by_order(orders, items, "stored_hot_", scratch, part_items=100)
    same_items(spark, stored, orders, items)
    sizes = [row["count"] for row in spark.table(stored.items).where("order_id = 1").groupBy("part").count().collect()]
    assert len(sizes) == 6 and max(sizes) < 160
    assert spark.table(stored.orders).where("part = 0").count() == 5


def test_empty_tables(spark, data_root, scratch):
    orders, items = (read_table(spark, f"{data_root}/odd", name).limit(0) for name in ("shop_orders", "order_items"))
    assert buckets.completed_stored_items(spark, buckets.store_by_order(orders, items, "stored_none_", scratch)).isEmpty()
