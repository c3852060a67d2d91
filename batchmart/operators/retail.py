"""Orders, items and products: completed-order matching and daily product revenue.

Rules shared by every revenue operator:

* An order is completed when its status is exactly 'COMPLETE' or 'CLOSED' (case and
  spaces matter, NULL is not completed).
* Identical repeated input rows count once. The stored tables deliver repeated rows
  only as whole copies (rows with the same order id, or item id, are equal), so
  removing repeats by that id gives the same rows as a full-row ``distinct``.
* Items meet their order on ``order_id = order_item_order_id`` and their product on
  ``product_id = order_item_product_id``; unmatched rows and NULL keys drop out.
* Money is summed exactly as decimals.

Scale notes. Repeated items are removed by id (``dropDuplicates``), which combines copies
map-side before its shuffle, so even a row repeated a billion times never lands whole in
one task, and only the columns a job uses are read. Orders that meet items are made
distinct on the order id and its columns, not on the id alone: the join then shuffles
them again on its own key, and adaptive execution can split an order that holds a large
share of all items. Item revenue is summed per (product id, order date) before it meets
the catalogue, so a best-selling product is collapsed by the map-side aggregation rather
than sent whole to one task. Spark picks broadcasts from measured sizes.

Each ``*_SQL`` constant states the same result in SQL over the stored tables
registered as views under their own names; tests compare the two.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchmart.functions.columns import money_sum
from batchmart.schemas import MONEY_SUM

COMPLETED_STATUSES = ("COMPLETE", "CLOSED")


def completed_orders(orders: DataFrame, statuses: Sequence[str] = COMPLETED_STATUSES) -> DataFrame:
    """Orders whose status is exactly one of ``statuses``; repeated rows stay repeated."""
    return orders.where(F.col("order_status").isin(*statuses))


COMPLETED_ORDERS_SQL = """
SELECT order_id, order_date, order_customer_id, order_status
FROM shop_orders WHERE order_status IN ('COMPLETE', 'CLOSED')
"""


CATALOGUE_SQL = "SELECT * FROM products"


def order_status_counts(orders: DataFrame) -> DataFrame:
    """Number of distinct orders per exact status value; NULL is its own row."""
    return (
        distinct_orders(orders)
        .groupBy("order_status")
        .agg(F.count(F.lit(1)).alias("status_count"))
    )


ORDER_STATUS_COUNTS_SQL = """
SELECT order_status, count(*) AS status_count
FROM (SELECT DISTINCT * FROM shop_orders) GROUP BY order_status
"""


def distinct_orders(orders: DataFrame) -> DataFrame:
    """One row per order id (repeated order rows are whole copies)."""
    return orders.dropDuplicates(["order_id"])


def distinct_items(items: DataFrame) -> DataFrame:
    """One row per item id (repeated item rows are whole copies)."""
    return items.dropDuplicates(["order_item_id"])


def whole_items(items: DataFrame) -> DataFrame:
    """The same rows as ``distinct_items``, for jobs that use every column.

    Grouping on the whole row keeps one copy of each value per item, where grouping on the id
    also keeps a flag beside every other column: in memory and in the shuffle.
    """
    return items.distinct()


def matched_orders(orders: DataFrame, statuses: Sequence[str] | None = COMPLETED_STATUSES) -> DataFrame:
    """Distinct orders with an id (optionally only those with a status in ``statuses``)."""
    if statuses is not None:
        orders = completed_orders(orders, statuses)
    return distinct_orders(orders.where(F.col("order_id").isNotNull()))


def order_dates(orders: DataFrame, *columns: str) -> DataFrame:
    """Distinct order_id, order_date and the given columns of orders with an id, for joins
    on the order id that must be able to split a hot order."""
    return orders.where(F.col("order_id").isNotNull()).select("order_id", "order_date", *columns).distinct()


def matched_items(items: DataFrame) -> DataFrame:
    """Distinct item rows with an order id."""
    return distinct_items(items.where(F.col("order_item_order_id").isNotNull()))


def order_item_lines(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Every item matched with its order, whatever the status."""
    o = order_dates(orders, "order_customer_id", "order_status")
    i = whole_items(items.where(F.col("order_item_order_id").isNotNull()))
    return i.join(o, i.order_item_order_id == o.order_id, "inner").select(
        "order_item_id", "order_id", "order_date", "order_customer_id", "order_status",
        "order_item_product_id", "order_item_quantity", "order_item_subtotal", "order_item_product_price",
    )


ORDER_ITEM_LINES_SQL = """
SELECT i.order_item_id, o.order_id, o.order_date, o.order_customer_id, o.order_status,
       i.order_item_product_id, i.order_item_quantity, i.order_item_subtotal, i.order_item_product_price
FROM (SELECT DISTINCT * FROM order_items) i JOIN (SELECT DISTINCT * FROM shop_orders) o
  ON i.order_item_order_id = o.order_id
"""


def completed_items(orders: DataFrame, items: DataFrame, statuses: Sequence[str] = COMPLETED_STATUSES) -> DataFrame:
    """Items of completed orders (product not yet checked), with the order's date."""
    o = order_dates(completed_orders(orders, statuses))
    i = matched_items(items)
    return i.join(o, i.order_item_order_id == o.order_id, "inner")


def completed_order_lines(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Order date, product name and subtotal of each item of a completed order whose product is known."""
    lines = completed_items(orders, items)
    p = products.select("product_id", "product_name")
    return lines.join(p, lines.order_item_product_id == p.product_id, "inner").select(
        "order_item_id", "order_date", "product_name", "order_item_subtotal"
    )


COMPLETED_ORDER_LINES_SQL = """
SELECT i.order_item_id, o.order_date, p.product_name, i.order_item_subtotal
FROM (SELECT DISTINCT * FROM order_items) i
JOIN (SELECT DISTINCT * FROM shop_orders) o ON i.order_item_order_id = o.order_id
JOIN (SELECT DISTINCT * FROM products) p ON i.order_item_product_id = p.product_id
WHERE o.order_status IN ('COMPLETE', 'CLOSED')
"""


def product_revenue_by(orders: DataFrame, items: DataFrame, products: DataFrame,
                       order_keys: dict[str, Column], product_columns: Sequence[str] = ("product_name",)) -> DataFrame:
    """Exact subtotal sums of completed-order items with a known product, grouped by the
    derived order keys and the product columns."""
    return revenue_of_lines(completed_items(orders, items).withColumns(order_keys), products, list(order_keys), product_columns)


def revenue_of_lines(lines: DataFrame, products: DataFrame, order_keys: Sequence[str],
                     product_columns: Sequence[str] = ("product_name",)) -> DataFrame:
    """Exact subtotal sums of item rows with a known product, by their ``order_keys`` columns
    and the product columns.

    Subtotals are summed per (product id, order keys) before they meet the catalogue, so
    the join moves aggregated rows whatever the catalogue's size.
    """
    per_product = lines.groupBy("order_item_product_id", *order_keys).agg(F.sum("order_item_subtotal").alias("partial_revenue"))
    p = products.select("product_id", *product_columns)
    joined = per_product.join(p, per_product.order_item_product_id == p.product_id, "inner")
    return joined.groupBy(*order_keys, *product_columns).agg(F.sum("partial_revenue").cast(MONEY_SUM).alias("revenue"))


def daily_product_revenue(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue of completed orders per (full order timestamp, exact product name).

    revenue is the exact subtotal sum rounded half away from zero to 2 places; a group
    whose subtotals are all NULL gets NULL, and a NULL order_date is its own group.
    """
    keys = {"order_date": F.col("order_date")}
    return product_revenue_by(orders, items, products, keys).select(
        "order_date", "product_name", F.round("revenue", 2).cast(MONEY_SUM).alias("revenue")
    )


def revenue_of_distinct(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """``daily_product_revenue`` of tables that were stored without copies, so that no shuffle
    is spent on removing them."""
    completed = completed_orders(orders).select("order_id", "order_date")
    lines = items.join(completed, F.col("order_item_order_id") == F.col("order_id"))
    return revenue_of_lines(lines, products, ["order_date"]).select(
        "order_date", "product_name", F.round("revenue", 2).cast(MONEY_SUM).alias("revenue")
    )


def daily_product_revenue_order() -> list[Column]:
    """Date ascending (NULL first), revenue descending (NULL last), then product name."""
    return [F.asc_nulls_first("order_date"), F.desc_nulls_last("revenue"), F.asc("product_name")]


def sort_daily_product_revenue(df: DataFrame) -> DataFrame:
    """Date ascending (NULL first), revenue descending (NULL last), then product name."""
    return df.orderBy(*daily_product_revenue_order())


DAILY_PRODUCT_REVENUE_SQL = """
SELECT o.order_date, p.product_name,
       CAST(round(sum(i.order_item_subtotal), 2) AS DECIMAL(28,2)) AS revenue
FROM (SELECT DISTINCT * FROM shop_orders) o
JOIN (SELECT DISTINCT * FROM order_items) i ON o.order_id = i.order_item_order_id
JOIN (SELECT DISTINCT * FROM products) p ON p.product_id = i.order_item_product_id
WHERE o.order_status IN ('COMPLETE', 'CLOSED')
GROUP BY o.order_date, p.product_name
"""

# The same query in Spark SQL over named inputs; used by the catalog-table job. Item
# copies (same id, same row) are removed by grouping on the id, so only the columns used
# here are read.
DAILY_PRODUCT_REVENUE_SPARK_SQL = """
SELECT o.order_date, p.product_name,
       CAST(round(sum(i.order_item_subtotal), 2) AS DECIMAL(28,2)) AS revenue
FROM (SELECT DISTINCT order_id, order_date
      FROM IDENTIFIER(:orders) WHERE order_status IN ('COMPLETE', 'CLOSED')) o
JOIN (SELECT order_item_id, any_value(order_item_order_id) AS order_item_order_id,
             any_value(order_item_product_id) AS order_item_product_id,
             any_value(order_item_subtotal) AS order_item_subtotal
      FROM IDENTIFIER(:items) GROUP BY order_item_id) i ON o.order_id = i.order_item_order_id
JOIN IDENTIFIER(:products) p ON p.product_id = i.order_item_product_id
GROUP BY o.order_date, p.product_name
"""


def dedup_order_items(items: DataFrame) -> DataFrame:
    """One row per item: re-delivered copies (same item id) removed."""
    return whole_items(items)


DEDUP_ORDER_ITEMS_SQL = "SELECT DISTINCT * FROM order_items"


def order_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per order with at least one item: item count, units and exact amount."""
    per_order = matched_items(items).groupBy("order_item_order_id").agg(
        F.count(F.lit(1)).alias("item_count"),
        F.sum(F.col("order_item_quantity").cast("bigint")).alias("total_quantity"),
        money_sum("order_item_subtotal").alias("order_total"),
    )
    o = matched_orders(orders, statuses=None)
    return o.join(per_order, o.order_id == per_order.order_item_order_id, "inner").select(
        "order_id", "order_date", "order_status", "item_count", "total_quantity", "order_total"
    )


ORDER_TOTALS_SQL = """
SELECT o.order_id, o.order_date, o.order_status, count(*) AS item_count,
       CAST(sum(i.order_item_quantity) AS BIGINT) AS total_quantity,
       CAST(sum(i.order_item_subtotal) AS DECIMAL(28,2)) AS order_total
FROM (SELECT DISTINCT * FROM shop_orders) o
JOIN (SELECT DISTINCT * FROM order_items) i ON o.order_id = i.order_item_order_id
GROUP BY o.order_id, o.order_date, o.order_status
"""
