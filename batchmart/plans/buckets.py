"""Orders and their items stored so that joining them needs no shuffle.

Both tables are cut into the same buckets by order id, once, when they are stored. Every
later job that matches items with orders then reads bucket by bucket, where the plain
tables would be shuffled whole each time.

An order with more than ``part_items`` items is stored in several parts, so that no bucket
holds a huge order alone: its items are dealt out by item id and its header is repeated in
each part. So a join must use both columns of ``KEY``, and orders are counted in part 0.
Orders and items without an order id match nothing and are not stored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchmart.operators.retail import completed_orders, revenue_of_lines
from batchmart.schemas import MONEY_SUM
from batchmart.session import run_folder, run_suffix
from batchmart.sources.tables import read_table

KEY = ("order_id", "part")
PART_ITEMS = 1_000_000
BUCKET_ITEMS = 5_000_000


@dataclass(frozen=True)
class StoredOrders:
    """Catalog names of the two tables."""

    orders: str
    items: str


def order_parts(items: DataFrame, part_items: int) -> DataFrame:
    """order_id and number of parts of the orders that need several."""
    sizes = items.groupBy(F.col("order_item_order_id").alias("order_id")).agg(F.count(F.lit(1)).alias("size"))
    return sizes.where(F.col("size") > part_items).select("order_id", F.ceil(F.col("size") / part_items).alias("parts"))


def dealt(orders: DataFrame, items: DataFrame, buckets: int, part_items: int = PART_ITEMS) -> dict[str, DataFrame]:
    """Distinct orders and items with their part, one partition per bucket.

    Copies of a row share its bucket, so they are removed there, and each table is shuffled
    only once. Of the orders in several parts there are fewer than item rows by ``part_items``,
    so every task gets their list.
    """
    parts = F.broadcast(order_parts(items, part_items))
    several = F.coalesce("parts", F.lit(1))
    headers = orders.where("order_id IS NOT NULL").join(parts, "order_id", "left")
    headers = headers.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), several - 1)))
    lines = items.where("order_item_order_id IS NOT NULL").withColumnRenamed("order_item_order_id", "order_id").join(parts, "order_id", "left")
    lines = lines.withColumn("part", F.pmod(F.xxhash64("order_item_id"), several))
    return {
        "orders": headers.drop("parts").repartition(buckets, *KEY).dropDuplicates([*KEY]),
        "items": lines.drop("parts").repartition(buckets, *KEY).dropDuplicates([*KEY, "order_item_id"]),
    }


def store_by_order(orders: DataFrame, items: DataFrame, prefix: str, location: str,
                   buckets: int | None = None, part_items: int = PART_ITEMS) -> StoredOrders:
    """Store distinct orders and items as ``<prefix>orders`` and ``<prefix>items``, replacing
    tables of these names. Every run writes to a new folder under ``location``, so jobs that
    still read the tables before are not disturbed; their files stay. Without ``buckets``
    there is one per ``BUCKET_ITEMS`` item rows, and at least one per shuffle partition of
    the session."""
    spark = orders.sparkSession
    if buckets is None:
        buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-items.count() // BUCKET_ITEMS))
    version = run_suffix()
    for name, result in dealt(orders, items, buckets, part_items).items():
        # One task per bucket, so each bucket is one file, which a join reads already sorted.
        bucketed = result.write.bucketBy(buckets, *KEY).sortBy(*KEY)
        bucketed.mode("overwrite").option("path", f"{location}/{version}/{name}").saveAsTable(prefix + name)
    return StoredOrders(prefix + "orders", prefix + "items")


def completed_stored_items(spark: SparkSession, stored: StoredOrders) -> DataFrame:
    """Items of completed orders with the order's date, joined within the buckets."""
    headers = completed_orders(spark.table(stored.orders)).select(*KEY, "order_date")
    return spark.table(stored.items).join(headers.hint("merge"), list(KEY))


def bucketed_product_revenue(spark: SparkSession, data_dir: str, prefix: str | None = None, location: str | None = None) -> DataFrame:
    """Daily product revenue from orders and items stored by order. Without ``prefix`` and
    ``location`` every run makes tables of its own."""
    orders, items, products = (read_table(spark, data_dir, name) for name in ("shop_orders", "order_items", "products"))
    stored = store_by_order(orders, items, prefix or f"by_order_{run_suffix()}_", location or run_folder(spark, "orders_by_id"))
    revenue = revenue_of_lines(completed_stored_items(spark, stored), products, ["order_date"])
    return revenue.select("order_date", "product_name", F.round("revenue", 2).cast(MONEY_SUM).alias("revenue"))
