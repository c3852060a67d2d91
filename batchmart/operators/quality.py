"""Data-quality reports over the shop tables: repeated keys, orphans, price checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchmart.operators.retail import distinct_items, distinct_orders, order_dates


def _duplicate_ids(df: DataFrame, id_col: str, table_name: str) -> DataFrame:
    # Copies are counted map-side first, so a heavily repeated row never moves whole.
    versions = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
    per_id = versions.groupBy(id_col).agg(
        F.sum("n").alias("copies"), F.count(F.lit(1)).alias("distinct_versions")
    )
    return per_id.where(F.col("copies") > 1).select(
        F.lit(table_name).alias("table_name"), F.col(id_col).alias("id"), "copies", "distinct_versions"
    )


def duplicate_key_report(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Order and item ids stored in more than one row, with copies and distinct versions."""
    return _duplicate_ids(orders, "order_id", "shop_orders").unionByName(
        _duplicate_ids(items, "order_item_id", "order_items")
    )


DUPLICATE_KEY_REPORT_SQL = """
SELECT 'shop_orders' AS table_name, order_id AS id, sum(n) AS copies, count(*) AS distinct_versions
FROM (SELECT order_id, count(*) AS n FROM shop_orders
      GROUP BY order_id, order_date, order_customer_id, order_status) GROUP BY order_id HAVING sum(n) > 1
UNION ALL
SELECT 'order_items', order_item_id, sum(n), count(*)
FROM (SELECT order_item_id, count(*) AS n FROM order_items
      GROUP BY order_item_id, order_item_order_id, order_item_product_id, order_item_quantity,
               order_item_subtotal, order_item_product_price) GROUP BY order_item_id HAVING sum(n) > 1
"""


def orphan_order_items(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Items whose order (NULL or unknown) or product is missing, with a flag for each.

    Neither lookup is grouped by its join key, so a best-selling product, or the items
    without an order id, can be split over tasks. Product ids are unique in the catalogue.
    """
    i = distinct_items(items)
    order_ids = order_dates(orders).select(F.col("order_id").alias("known_order"))
    product_ids = products.select(F.col("product_id").alias("known_product"))
    flagged = (
        i.join(order_ids, i.order_item_order_id == order_ids.known_order, "left")
        .join(product_ids, i.order_item_product_id == product_ids.known_product, "left")
        .select(
            "order_item_id", "order_item_order_id", "order_item_product_id",
            F.col("known_order").isNull().alias("missing_order"),
            F.col("known_product").isNull().alias("missing_product"),
        )
    )
    return flagged.where(F.col("missing_order") | F.col("missing_product"))


ORPHAN_ORDER_ITEMS_SQL = """
WITH i AS (SELECT DISTINCT * FROM order_items),
     f AS (SELECT i.order_item_id, i.order_item_order_id, i.order_item_product_id,
                  NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = i.order_item_order_id) AS missing_order,
                  NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = i.order_item_product_id) AS missing_product
           FROM i)
SELECT * FROM f WHERE missing_order OR missing_product
"""


def orders_without_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Distinct orders whose id is no item's order id."""
    o = distinct_orders(orders)
    item_orders = items.select("order_item_order_id").where(F.col("order_item_order_id").isNotNull())
    return o.join(item_orders, o.order_id == item_orders.order_item_order_id, "left_anti")


ORDERS_WITHOUT_ITEMS_SQL = """
SELECT * FROM (SELECT DISTINCT * FROM shop_orders) o
WHERE NOT EXISTS (SELECT 1 FROM order_items i WHERE i.order_item_order_id = o.order_id)
"""


def item_price_checks(items: DataFrame, products: DataFrame) -> DataFrame:
    """Items of known products whose unit price differs from the catalogue, or whose
    subtotal is not quantity × unit price (exact decimal comparison)."""
    i = distinct_items(items)
    p = products.select("product_id", F.col("product_price").alias("catalog_price"))
    joined = i.join(p, i.order_item_product_id == p.product_id, "inner")
    price_differs = F.coalesce(
        F.col("catalog_price").isNotNull() & (F.col("catalog_price") != F.col("order_item_product_price")), F.lit(False)
    )
    subtotal_differs = F.coalesce(
        F.col("order_item_quantity").isNotNull() & F.col("order_item_subtotal").isNotNull()
        & (F.col("order_item_subtotal") != F.col("order_item_quantity") * F.col("order_item_product_price")),
        F.lit(False),
    )
    return joined.select(
        "order_item_id", "order_item_product_id", "catalog_price", "order_item_product_price",
        "order_item_quantity", "order_item_subtotal",
        price_differs.alias("price_differs"), subtotal_differs.alias("subtotal_differs"),
    ).where(F.col("price_differs") | F.col("subtotal_differs"))


ITEM_PRICE_CHECKS_SQL = """
WITH j AS (
  SELECT i.order_item_id, i.order_item_product_id, p.product_price AS catalog_price, i.order_item_product_price,
         i.order_item_quantity, i.order_item_subtotal,
         coalesce(p.product_price IS NOT NULL AND p.product_price <> i.order_item_product_price, false) AS price_differs,
         coalesce(i.order_item_quantity IS NOT NULL AND i.order_item_subtotal IS NOT NULL
                  AND i.order_item_subtotal <> i.order_item_quantity * i.order_item_product_price, false)
           AS subtotal_differs
  FROM (SELECT DISTINCT * FROM order_items) i JOIN products p ON i.order_item_product_id = p.product_id)
SELECT * FROM j WHERE price_differs OR subtotal_differs
"""


def product_name_collisions(products: DataFrame) -> DataFrame:
    """Exact product names held by two or more distinct product ids, with the ids sorted."""
    ids = products.where(F.col("product_name").isNotNull()).select("product_name", "product_id").distinct()
    return (
        ids.groupBy("product_name")
        .agg(F.count(F.lit(1)).alias("product_count"), F.sort_array(F.collect_list("product_id")).alias("product_ids"))
        .where(F.col("product_count") >= 2)
    )


PRODUCT_NAME_COLLISIONS_SQL = """
SELECT product_name, count(DISTINCT product_id) AS product_count,
       list_sort(list(DISTINCT product_id)) AS product_ids
FROM products WHERE product_name IS NOT NULL AND product_id IS NOT NULL
GROUP BY product_name HAVING count(DISTINCT product_id) >= 2
"""


def input_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Stored row count of each named table, repeated rows included."""
    counts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
              for name, df in tables.items()]
    return reduce(DataFrame.unionByName, counts)


INPUT_ROW_COUNTS_SQL = """
SELECT 'shop_orders' AS table_name, count(*) AS row_count FROM shop_orders
UNION ALL SELECT 'order_items', count(*) FROM order_items
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'landing_lines', count(*) FROM landing_lines
UNION ALL SELECT 'securities', count(*) FROM securities
UNION ALL SELECT 'load_requests', count(*) FROM load_requests
UNION ALL SELECT 'quote_bars', count(*) FROM quote_bars
"""
