"""Streaming jobs: keep shop and price tables current while rows arrive.

Each job is one Structured Streaming query reading Parquet files with a declared schema
and writing through ``foreachBatch`` into a batch-versioned table (see
``batchmart.streaming.state``). Progress lives in the query's checkpoint folder, so a
restarted query resumes after the last committed batch: rows are neither lost nor
applied twice.

* ``order_status_counts``: streaming de-duplication by order id (repeated rows are whole
  copies, so the state holds ids only) and a streaming count per status
  (state in the state store); each batch upserts the changed counts.
* ``daily_product_revenue``: orders and items arrive in one stream, since an item may come
  any time after its order (or before it). Those seen so far are kept as tables, which each
  batch joins as a whole; it adds the newly matched subtotals to the stored sums.
* ``load_quote_bars`` and ``merge_landed_orders``: each batch picks its winner per key
  and replaces the stored row only when the winner is newer (later ``fetched_at``, or a
  later landed position), so the result does not depend on arrival order.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from batchmart import schemas
from batchmart.operators.bars import merge_bars
from batchmart.operators.merge import DELIVERY_ORDER
from batchmart.operators.retail import COMPLETED_STATUSES, distinct_orders
from batchmart.sources import landing as L
from batchmart.session import ensure_state_store, run_folder
from batchmart.sources.tables import read_table, table_glob
from batchmart.streaming import state


def _null_safe_key(left: DataFrame, right: DataFrame, keys: list[str]):
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def upsert_rows(previous: DataFrame, changed: DataFrame, keys: list[str]) -> DataFrame:
    """Previous rows whose key did not change, plus the changed rows (keys NULL-safe)."""
    kept = previous.join(changed.select(*keys), _null_safe_key(previous, changed.select(*keys), keys), "left_anti")
    return kept.unionByName(changed.select(*previous.columns))


def run_stream(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
               output_mode: str = "append", once: bool = True):
    """Start ``stream`` with a foreachBatch sink; with ``once`` process what is available and stop."""
    ensure_state_store(stream.sparkSession)
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(handle).option("checkpointLocation", checkpoint)
    query = writer.trigger(availableNow=True).start() if once else writer.start()
    if once:
        query.awaitTermination()
    return query


def _source(spark: SparkSession, schema: T.StructType, path: str, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(path)


STATUS_COUNTS = T.StructType([
    T.StructField("order_status", T.StringType()), T.StructField("status_count", T.LongType()),
])


def order_status_counts(spark: SparkSession, orders_source: str, root: str, max_files: int | None = None) -> DataFrame:
    """Keep order counts per exact status current; returns the stored counts."""
    counts = (
        _source(spark, schemas.SHOP_ORDERS, orders_source, max_files)
        .dropDuplicates(["order_id"])
        .groupBy("order_status").agg(F.count(F.lit(1)).alias("status_count"))
    )
    table = f"{root}/status_counts"

    def handle(batch: DataFrame, batch_id: int) -> None:
        previous = state.read_version_before(spark, table, batch_id, STATUS_COUNTS)
        state.write_version(upsert_rows(previous, batch, ["order_status"]), table, batch_id)

    run_stream(counts, handle, f"{root}/_checkpoint", output_mode="update")
    return state.read_latest(spark, table, STATUS_COUNTS)


REVENUE_STATE = T.StructType([
    T.StructField("order_date", T.TimestampNTZType()), T.StructField("product_name", T.StringType()),
    T.StructField("total", T.DecimalType(38, 2)), T.StructField("valued_items", T.LongType()),
])


SEEN_ORDERS = T.StructType([schemas.SHOP_ORDERS[name] for name in ("order_id", "order_date")])
SEEN_ITEMS = T.StructType([schemas.ORDER_ITEMS[name] for name in (
    "order_item_id", "order_item_order_id", "order_item_product_id", "order_item_subtotal")])


def _unseen(arrived: DataFrame, seen: DataFrame, key: str) -> DataFrame:
    """One row per key that is not among the seen rows (repeated rows are whole copies)."""
    return arrived.dropDuplicates([key]).join(seen, _null_safe_key(arrived, seen, [key]), "left_anti")


def daily_product_revenue(spark: SparkSession, orders_source: str, items_source: str, products: DataFrame,
                          root: str, max_files: int | None = None) -> DataFrame:
    """Keep daily product revenue current while orders and items stream in.

    Completed orders and items are stored once each under ``root``. A batch matches its new
    items with all orders, and its new orders with the items that came before.
    """
    orders = _source(spark, schemas.SHOP_ORDERS, orders_source, max_files).select(
        F.struct("order_id", "order_date", "order_status").alias("an_order"))
    items = _source(spark, schemas.ORDER_ITEMS, items_source, max_files).select(F.struct(*SEEN_ITEMS.names).alias("an_item"))
    names = products.select("product_id", "product_name")
    table = f"{root}/revenue"

    def handle(batch: DataFrame, batch_id: int) -> None:
        old_orders = state.read_versions(spark, f"{root}/orders", SEEN_ORDERS, batch_id)
        old_items = state.read_versions(spark, f"{root}/items", SEEN_ITEMS, batch_id)
        completed = F.col("order_status").isin(*COMPLETED_STATUSES) & F.col("order_id").isNotNull()
        state.write_version(
            _unseen(batch.where("an_order IS NOT NULL").select("an_order.*"), old_orders, "order_id")
            .where(completed).select(*SEEN_ORDERS.names), f"{root}/orders", batch_id)
        state.write_version(
            _unseen(batch.where("an_item IS NOT NULL").select("an_item.*"), old_items, "order_item_id"), f"{root}/items", batch_id)
        new_orders = spark.read.schema(SEEN_ORDERS).parquet(f"{root}/orders/v={batch_id}")
        new_items = spark.read.schema(SEEN_ITEMS).parquet(f"{root}/items/v={batch_id}")

        meet = F.col("order_item_order_id") == F.col("order_id")
        matched = new_items.join(old_orders.unionByName(new_orders), meet).unionByName(old_items.join(new_orders, meet))
        # Summed per product id first, so that the catalogue meets few rows.
        sums = matched.groupBy("order_date", "order_item_product_id").agg(
            F.sum("order_item_subtotal").alias("total"), F.count("order_item_subtotal").alias("valued"))
        delta = sums.join(names, F.col("order_item_product_id") == F.col("product_id")).groupBy("order_date", "product_name").agg(
            F.sum("total").alias("d_total"), F.sum("valued").alias("d_valued"),
        )
        previous = state.read_version_before(spark, table, batch_id, REVENUE_STATE)
        both = previous.join(delta, _null_safe_key(previous, delta, ["order_date", "product_name"]), "full_outer")
        merged = both.select(
            F.coalesce(previous.order_date, delta.order_date).alias("order_date"),
            F.coalesce(previous.product_name, delta.product_name).alias("product_name"),
            (F.coalesce(previous.total, F.lit(0)) + F.coalesce(delta.d_total, F.lit(0))).cast("decimal(38,2)")
            .alias("total"),
            (F.coalesce(previous.valued_items, F.lit(0)) + F.coalesce(delta.d_valued, F.lit(0))).alias("valued_items"),
        )
        state.write_version(merged, table, batch_id)

    run_stream(orders.unionByName(items, allowMissingColumns=True), handle, f"{root}/_checkpoint")
    stored = state.read_latest(spark, table, REVENUE_STATE)
    return stored.select(
        "order_date", "product_name",
        F.when(F.col("valued_items") > 0, F.round("total", 2)).cast(schemas.MONEY_SUM).alias("revenue"),
    )


def load_quote_bars(spark: SparkSession, quotes_source: str, root: str, max_files: int | None = None) -> DataFrame:
    """Upsert arriving provider replies into the current bar table (later fetch wins)."""
    replies = _source(spark, schemas.QUOTE_BARS, quotes_source, max_files)
    table = f"{root}/bars"

    def handle(batch: DataFrame, batch_id: int) -> None:
        previous = state.read_version_before(spark, table, batch_id, schemas.BARS)
        state.write_version(merge_bars(previous, batch), table, batch_id)

    run_stream(replies, handle, f"{root}/_checkpoint")
    return state.read_latest(spark, table, schemas.BARS)


ORDERS_STATE = T.StructType(schemas.SHOP_ORDERS.fields + [
    T.StructField("landed_at", T.TimestampNTZType()), T.StructField("file_path", T.StringType()),
    T.StructField("line_number", T.IntegerType()),
])


def newest_orders(stored: DataFrame, landed: DataFrame) -> DataFrame:
    """Every order's later row, of the stored and the landed one (both one per order id).

    Rows of the starting table have no landing position and count as earliest. Stored rows
    are gone through once.
    """
    stored_key, landed_key = (F.struct(*[F.col(f"{side}.{c}") for c in DELIVERY_ORDER]) for side in ("p", "n"))
    newer = F.col("n.order_id").isNotNull() & (F.col("p.landed_at").isNull() | (landed_key > stored_key))
    return stored.alias("p").join(landed.alias("n"), F.col("p.order_id") == F.col("n.order_id"), "full_outer").select(
        *[F.when(newer, F.col(f"n.{c}")).otherwise(F.col(f"p.{c}")).alias(c) for c in ORDERS_STATE.fieldNames()])


def merge_landed_orders(spark: SparkSession, landing_source: str, stored_orders: DataFrame, root: str,
                        max_files: int | None = None) -> DataFrame:
    """Merge landed order lines into the orders table as landing files arrive.

    Bad lines go to a quarantine log. A landed row replaces the stored row of its order
    id when it was landed later (landed_at, then file_path, then line_number) than the
    row currently stored; rows of the starting table count as earliest.
    """
    lines = _source(spark, schemas.LANDING_LINES, landing_source, max_files).where(
        F.col("file_path").startswith(L.ORDERS.prefix)
    )
    table, quarantine = f"{root}/orders", f"{root}/quarantine"
    key = F.struct(*DELIVERY_ORDER)

    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = L.lines_of(batch, L.ORDERS).withColumn("reason", L.line_problem(L.ORDERS))
        state.append_log(checked.where(F.col("reason").isNotNull()).select("file_path", "line_number", "line", "reason"),
                         quarantine, batch_id)
        good = L.good_landed(batch, L.ORDERS)
        winners = good.groupBy("order_id").agg(
            F.max_by(F.struct(*[c for c in ORDERS_STATE.fieldNames() if c != "order_id"]), key).alias("w")
        ).select("order_id", "w.*")
        if not [v for v in state.versions(spark, table) if v < batch_id]:
            previous = distinct_orders(stored_orders).select(
                *schemas.SHOP_ORDERS.fieldNames(),
                *[F.lit(None).cast(f.dataType).alias(f.name) for f in ORDERS_STATE.fields[4:]],
            )
        else:
            previous = state.read_version_before(spark, table, batch_id, ORDERS_STATE)
        state.write_version(newest_orders(previous, winners), table, batch_id)

    run_stream(lines, handle, f"{root}/_checkpoint")
    return state.read_latest(spark, table, ORDERS_STATE).select(*schemas.SHOP_ORDERS.fieldNames())


def stream_order_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status counts kept current from the stored orders read as a stream."""
    return order_status_counts(spark, table_glob(data_dir, "shop_orders"), run_folder(spark, "stream_status_counts"))


def stream_daily_product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily product revenue kept current from the stored orders and items read as streams."""
    return daily_product_revenue(
        spark, table_glob(data_dir, "shop_orders"), table_glob(data_dir, "order_items"),
        read_table(spark, data_dir, "products"), run_folder(spark, "stream_daily_product_revenue"),
    )


def stream_load_quote_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current bars kept up to date from the stored replies read as a stream."""
    return load_quote_bars(spark, table_glob(data_dir, "quote_bars"), run_folder(spark, "stream_quote_bars"))


def stream_merge_landed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders table kept up to date from the landed lines read as a stream."""
    return merge_landed_orders(
        spark, table_glob(data_dir, "landing_lines"), read_table(spark, data_dir, "shop_orders"),
        run_folder(spark, "stream_merge_landed_orders"),
    )
