"""Revenue and customer analytics over completed orders.

Matching follows ``batchmart.operators.retail``: identical repeated rows once, status
exactly 'COMPLETE' or 'CLOSED', items matched to their order and a known product.
Totals are pre-aggregated (per product and day, or per order) before any further
join or grouping, and windows only run over small, already aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from batchmart.functions.columns import money_sum, weekday_name
from batchmart.operators.pairs import co_occurrence_counts
from batchmart.operators.retail import (
    completed_items,
    matched_items,
    matched_orders,
    product_revenue_by,
)
from batchmart.schemas import MONEY_SUM

# SQL prefix naming the matched completed-order lines ``m``.
MATCHED_LINES_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders WHERE order_status IN ('COMPLETE', 'CLOSED')),
     i AS (SELECT DISTINCT * FROM order_items),
     p AS (SELECT DISTINCT * FROM products),
     m AS (SELECT o.order_id, o.order_date, CAST(o.order_date AS DATE) AS order_day,
                  o.order_customer_id, i.order_item_id, i.order_item_subtotal,
                  p.product_id, p.product_name, p.product_category_id
           FROM o JOIN i ON o.order_id = i.order_item_order_id
                  JOIN p ON p.product_id = i.order_item_product_id)
"""


def _day(c: str = "order_date"):
    return F.to_date(c)


def daily_revenue(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Per calendar day: exact revenue, distinct orders and contributing item rows."""
    lines = completed_items(orders, items).where(F.col("order_date").isNotNull())
    known = products.select("product_id")
    matched = lines.join(known, lines.order_item_product_id == known.product_id, "left_semi")
    return matched.groupBy(_day().alias("order_day")).agg(
        money_sum("order_item_subtotal").alias("revenue"),
        F.countDistinct("order_id").alias("order_count"),
        F.count(F.lit(1)).alias("item_count"),
    )


DAILY_REVENUE_SQL = MATCHED_LINES_SQL + """
SELECT order_day, CAST(sum(order_item_subtotal) AS DECIMAL(28,2)) AS revenue,
       count(DISTINCT order_id) AS order_count, count(*) AS item_count
FROM m WHERE order_day IS NOT NULL GROUP BY order_day
"""


def daily_revenue_running_total(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Daily revenue with the running total since the first day (NULL revenue counts as 0).

    The running sum is split in two levels so no window holds every day: within a month
    the days are summed by a window partitioned by month, and each month adds the
    totals of all earlier months, taken from the small per-month aggregate.
    """
    daily = daily_revenue(orders, items, products).select("order_day", "revenue")
    month = F.trunc("order_day", "month")
    within = daily.withColumn("month_start", month).withColumn(
        "month_running",
        F.sum(F.coalesce("revenue", F.lit(0))).over(
            Window.partitionBy("month_start").orderBy("order_day")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
    )
    monthly = daily.groupBy(month.alias("month_start")).agg(F.sum(F.coalesce("revenue", F.lit(0))).alias("m_total"))
    before = monthly.withColumn(
        "earlier_months",
        F.coalesce(
            F.sum("m_total").over(Window.orderBy("month_start").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("month_start", "earlier_months")
    return within.join(before, "month_start").select(
        "order_day", "revenue",
        (F.col("earlier_months") + F.col("month_running")).cast("decimal(38,2)").alias("running_revenue"),
    )


DAILY_REVENUE_RUNNING_TOTAL_SQL = MATCHED_LINES_SQL + """
, d AS (SELECT order_day, CAST(sum(order_item_subtotal) AS DECIMAL(28,2)) AS revenue
        FROM m WHERE order_day IS NOT NULL GROUP BY order_day)
SELECT order_day, revenue,
       CAST(sum(coalesce(revenue, 0)) OVER (ORDER BY order_day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS DECIMAL(38,2)) AS running_revenue
FROM d
"""


def revenue_rollup(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue at day, month, year and grand-total level in one result.

    Days are aggregated first; the rollup then expands only the small daily result.
    """
    daily = daily_revenue(orders, items, products).select(
        F.year("order_day").alias("yr"), F.month("order_day").alias("mo"), "order_day", "revenue"
    )
    rolled = daily.rollup("yr", "mo", "order_day").agg(
        F.sum("revenue").cast(MONEY_SUM).alias("revenue"),
        F.grouping_id().alias("gid"),
    )
    level = (
        F.when(F.col("gid") == 0, "day").when(F.col("gid") == 1, "month")
        .when(F.col("gid") == 3, "year").otherwise("all")
    )
    return rolled.select(level.alias("level"), "yr", "mo", "order_day", "revenue")


REVENUE_ROLLUP_SQL = MATCHED_LINES_SQL + """
, d AS (SELECT year(order_day) AS yr, month(order_day) AS mo, order_day, sum(order_item_subtotal) AS revenue
        FROM m WHERE order_day IS NOT NULL GROUP BY order_day)
SELECT 'day' AS level, yr, mo, order_day, CAST(revenue AS DECIMAL(28,2)) AS revenue FROM d
UNION ALL SELECT 'month', yr, mo, NULL, CAST(sum(revenue) AS DECIMAL(28,2)) FROM d GROUP BY yr, mo
UNION ALL SELECT 'year', yr, NULL, NULL, CAST(sum(revenue) AS DECIMAL(28,2)) FROM d GROUP BY yr
UNION ALL SELECT 'all', NULL, NULL, NULL, CAST(sum(revenue) AS DECIMAL(28,2)) FROM d
"""


def monthly_product_revenue(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Exact revenue per (year, month of order_date, product name); NULL dates left out."""
    dated = orders.where(F.col("order_date").isNotNull())
    keys = {"yr": F.year("order_date"), "mo": F.month("order_date")}
    return product_revenue_by(dated, items, products, keys).select("yr", "mo", "product_name", "revenue")


MONTHLY_PRODUCT_REVENUE_SQL = MATCHED_LINES_SQL + """
SELECT CAST(year(order_date) AS INT) AS yr, CAST(month(order_date) AS INT) AS mo, product_name,
       CAST(sum(order_item_subtotal) AS DECIMAL(28,2)) AS revenue
FROM m WHERE order_date IS NOT NULL GROUP BY 1, 2, 3
"""


def category_daily_revenue(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue per (day, product category) and its share of the day's revenue."""
    dated = orders.where(F.col("order_date").isNotNull())
    keys = {"order_day": _day()}
    per_cat = product_revenue_by(dated, items, products, keys, product_columns=("product_category_id",))
    day_total = F.sum("revenue").over(Window.partitionBy("order_day"))
    return per_cat.select(
        "order_day", "product_category_id", "revenue",
        F.when(day_total != 0, F.col("revenue").cast("double") / day_total.cast("double")).alias("day_share"),
    )


CATEGORY_DAILY_REVENUE_SQL = MATCHED_LINES_SQL + """
, c AS (SELECT order_day, product_category_id, CAST(sum(order_item_subtotal) AS DECIMAL(28,2)) AS revenue
        FROM m WHERE order_day IS NOT NULL GROUP BY 1, 2)
SELECT order_day, product_category_id, revenue,
       CASE WHEN sum(revenue) OVER (PARTITION BY order_day) <> 0
            THEN CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER (PARTITION BY order_day) AS DOUBLE) END AS day_share
FROM c
"""


def top_products_per_day(orders: DataFrame, items: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best-selling product names of each day by revenue (ties by name).

    The rank filter lets Spark keep only the top rows of each day per partition before
    the shuffle (window group limit), so a busy day never moves all its names.
    """
    dated = orders.where(F.col("order_date").isNotNull())
    per_name = product_revenue_by(dated, items, products, {"order_day": _day()}).where(F.col("revenue").isNotNull())
    w = Window.partitionBy("order_day").orderBy(F.desc("revenue"), F.asc("product_name"))
    return (
        per_name.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("order_day", "rank", "product_name", "revenue")
    )


TOP_PRODUCTS_PER_DAY_SQL = MATCHED_LINES_SQL + """
, r AS (SELECT order_day, product_name, CAST(sum(order_item_subtotal) AS DECIMAL(28,2)) AS revenue
        FROM m WHERE order_day IS NOT NULL GROUP BY 1, 2)
SELECT order_day, CAST(rank AS INT) AS rank, product_name, revenue FROM (
  SELECT *, row_number() OVER (PARTITION BY order_day ORDER BY revenue DESC, product_name ASC) AS rank
  FROM r WHERE revenue IS NOT NULL) WHERE rank <= 5
"""


def revenue_by_weekday(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue per full English weekday name, with the number of contributing days."""
    daily = daily_revenue(orders, items, products)
    return daily.groupBy(weekday_name("order_day").alias("week_day")).agg(
        F.sum("revenue").cast(MONEY_SUM).alias("revenue"),
        F.count(F.lit(1)).alias("order_days"),
    )


REVENUE_BY_WEEKDAY_SQL = MATCHED_LINES_SQL + """
SELECT dayname(order_day) AS week_day, CAST(sum(order_item_subtotal) AS DECIMAL(28,2)) AS revenue,
       count(DISTINCT order_day) AS order_days
FROM m WHERE order_day IS NOT NULL GROUP BY 1
"""


def monthly_revenue_trend(orders: DataFrame, items: DataFrame, products: DataFrame, min_months: int = 3) -> DataFrame:
    """Least-squares line of each product name's monthly revenue over the month index."""
    monthly = monthly_product_revenue(orders, items, products).where(F.col("revenue").isNotNull())
    xy = monthly.select(
        "product_name",
        ((F.col("yr") - 2019) * 12 + (F.col("mo") - 1)).cast("double").alias("x"),
        F.col("revenue").cast("double").alias("y"),
    )
    fit = xy.groupBy("product_name").agg(
        F.count(F.lit(1)).alias("months_used"),
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
    )
    return fit.where(F.col("months_used") >= min_months)


MONTHLY_REVENUE_TREND_SQL = MATCHED_LINES_SQL + """
, mm AS (SELECT year(order_date) AS yr, month(order_date) AS mo, product_name, sum(order_item_subtotal) AS revenue
         FROM m WHERE order_date IS NOT NULL GROUP BY 1, 2, 3)
SELECT product_name, count(*) AS months_used,
       regr_slope(CAST(revenue AS DOUBLE), CAST((yr - 2019) * 12 + (mo - 1) AS DOUBLE)) AS slope,
       regr_intercept(CAST(revenue AS DOUBLE), CAST((yr - 2019) * 12 + (mo - 1) AS DOUBLE)) AS intercept
FROM mm WHERE revenue IS NOT NULL GROUP BY product_name HAVING count(*) >= 3
"""


def _completed_customer_orders(orders: DataFrame) -> DataFrame:
    return matched_orders(orders).where(F.col("order_customer_id").isNotNull())


def customer_revenue(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per customer: completed orders, exact revenue of their items, first and last order."""
    o = _completed_customer_orders(orders)
    per_order = matched_items(items).groupBy("order_item_order_id").agg(
        F.sum("order_item_subtotal").alias("order_value")
    )
    joined = o.join(per_order, o.order_id == per_order.order_item_order_id, "left")
    return joined.groupBy("order_customer_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("order_value").cast(MONEY_SUM).alias("revenue"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
    )


CUSTOMER_REVENUE_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders
           WHERE order_status IN ('COMPLETE', 'CLOSED') AND order_customer_id IS NOT NULL),
     v AS (SELECT order_item_order_id, sum(order_item_subtotal) AS order_value
           FROM (SELECT DISTINCT * FROM order_items) GROUP BY 1)
SELECT o.order_customer_id, count(*) AS order_count, CAST(sum(v.order_value) AS DECIMAL(28,2)) AS revenue,
       min(o.order_date) AS first_order, max(o.order_date) AS last_order
FROM o LEFT JOIN v ON o.order_id = v.order_item_order_id GROUP BY o.order_customer_id
"""


def _counted_customer_orders(orders: DataFrame) -> DataFrame:
    return _completed_customer_orders(orders).where(F.col("order_date").isNotNull())


def new_customers_per_month(orders: DataFrame) -> DataFrame:
    """Customers per month of their first completed order."""
    first = _counted_customer_orders(orders).groupBy("order_customer_id").agg(F.min("order_date").alias("first"))
    return first.groupBy(F.year("first").alias("yr"), F.month("first").alias("mo")).agg(
        F.count(F.lit(1)).alias("new_customers")
    )


NEW_CUSTOMERS_PER_MONTH_SQL = """
WITH f AS (SELECT order_customer_id, min(order_date) AS first FROM shop_orders
           WHERE order_status IN ('COMPLETE', 'CLOSED') AND order_customer_id IS NOT NULL
             AND order_date IS NOT NULL GROUP BY 1)
SELECT CAST(year(first) AS INT) AS yr, CAST(month(first) AS INT) AS mo, count(*) AS new_customers
FROM f GROUP BY 1, 2
"""


def customer_repeat_rate(orders: DataFrame) -> DataFrame:
    """Per month: buying customers, how many bought in an earlier month, and the share."""
    active = (
        _counted_customer_orders(orders)
        .select("order_customer_id", (F.year("order_date") * 12 + F.month("order_date") - 1).alias("ym"))
        .distinct()
    )
    first = active.groupBy("order_customer_id").agg(F.min("ym").alias("first_ym"))
    flagged = active.join(first, "order_customer_id")
    per_month = flagged.groupBy("ym").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count(F.when(F.col("first_ym") < F.col("ym"), True)).alias("returning"),
    )
    return per_month.select(
        (F.floor(F.col("ym") / 12)).cast("int").alias("yr"),
        (F.col("ym") % 12 + 1).cast("int").alias("mo"),
        "customers", "returning",
        (F.col("returning").cast("double") / F.col("customers").cast("double")).alias("repeat_rate"),
    )


CUSTOMER_REPEAT_RATE_SQL = """
WITH a AS (SELECT DISTINCT order_customer_id AS c, year(order_date) * 12 + month(order_date) - 1 AS ym
           FROM shop_orders WHERE order_status IN ('COMPLETE', 'CLOSED')
             AND order_customer_id IS NOT NULL AND order_date IS NOT NULL),
     f AS (SELECT c, min(ym) AS first_ym FROM a GROUP BY c)
SELECT CAST(a.ym // 12 AS INT) AS yr, CAST(a.ym % 12 + 1 AS INT) AS mo, count(*) AS customers,
       count(*) FILTER (WHERE f.first_ym < a.ym) AS returning,
       CAST(count(*) FILTER (WHERE f.first_ym < a.ym) AS DOUBLE) / count(*) AS repeat_rate
FROM a JOIN f USING (c) GROUP BY a.ym
"""


def customer_cohorts(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per month of a customer's first completed order and per later month: how many of
    those customers bought, their share, and the exact revenue of that month's orders.

    Orders are summed per customer and month before first months are looked up, so a
    customer's window holds one row a month, however many orders they placed.
    """
    o = _counted_customer_orders(orders).withColumn("month", F.trunc(F.to_date("order_date"), "month"))
    per_order = matched_items(items).groupBy("order_item_order_id").agg(F.sum("order_item_subtotal").alias("order_value"))
    active = o.join(per_order, o.order_id == per_order.order_item_order_id, "left").groupBy("order_customer_id", "month").agg(
        F.sum("order_value").alias("revenue"))
    first = F.min("month").over(Window.partitionBy("order_customer_id"))
    cohorts = active.withColumn("cohort_month", first).groupBy("cohort_month", "month").agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("revenue").cast(MONEY_SUM).alias("revenue"))
    # Every customer of a cohort is active in its first month.
    size = F.max(F.when(F.col("month") == F.col("cohort_month"), F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return cohorts.withColumn("cohort_size", size).select(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        "cohort_size", "active_customers", (F.col("active_customers") / F.col("cohort_size")).alias("retention"), "revenue",
    )


CUSTOMER_COHORTS_SQL = """
WITH o AS (SELECT DISTINCT order_id, order_customer_id AS c, CAST(date_trunc('month', order_date) AS DATE) AS m
           FROM shop_orders WHERE order_status IN ('COMPLETE', 'CLOSED')
             AND order_customer_id IS NOT NULL AND order_date IS NOT NULL),
     v AS (SELECT order_item_order_id AS order_id, sum(order_item_subtotal) AS order_value
           FROM (SELECT DISTINCT * FROM order_items) GROUP BY 1),
     f AS (SELECT c, min(m) AS first FROM o GROUP BY c),
     s AS (SELECT first, count(*) AS cohort_size FROM f GROUP BY first)
SELECT s.first AS cohort_month, CAST(datediff('month', s.first, o.m) AS INT) AS months_since, s.cohort_size,
       count(DISTINCT o.c) AS active_customers, count(DISTINCT o.c) / s.cohort_size AS retention,
       CAST(sum(v.order_value) AS DECIMAL(28,2)) AS revenue
FROM o JOIN f USING (c) JOIN s USING (first) LEFT JOIN v USING (order_id)
GROUP BY s.first, o.m, s.cohort_size
"""


def order_values(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Completed, dated orders with the exact sum of their item subtotals (non-NULL only)."""
    o = matched_orders(orders).where(F.col("order_date").isNotNull())
    per_order = matched_items(items).groupBy("order_item_order_id").agg(
        money_sum("order_item_subtotal").alias("order_value")
    )
    return o.join(per_order, o.order_id == per_order.order_item_order_id, "inner").where(
        F.col("order_value").isNotNull()
    ).select("order_id", "order_date", "order_customer_id", "order_value")


def order_value_quantiles(orders: DataFrame, items: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of completed order value per month.

    ``percentile_approx`` keeps a bounded quantile sketch per group and merges sketches
    across partitions, so no month's orders are gathered in one place; its rank error is
    at most n / ``accuracy``.
    """
    v = order_values(orders, items)
    q = v.groupBy(F.year("order_date").alias("yr"), F.month("order_date").alias("mo")).agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.percentile_approx("order_value", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return q.select(
        "yr", "mo", "n_orders",
        *[F.col("q")[i].cast(MONEY_SUM).alias(name) for i, name in enumerate(["p50", "p90", "p99"])],
    )


def approx_daily_customers(orders: DataFrame, method: str = "exact", relative_sd: float = 0.01) -> DataFrame:
    """Distinct customers and exact distinct orders per day of completed orders.

    ``method="exact"`` counts distinct customers in two aggregation stages: (day,
    customer) pairs are de-duplicated map-side, shuffled, then counted per day, so the
    result has no error. ``method="sketch"`` uses HyperLogLog++ (``approx_count_distinct``)
    and shuffles only one sketch per day and partition; it is cheaper on very large days
    but small days can be off by one customer through register collisions.
    """
    o = completed_orders_for_counts(orders).withColumn("order_day", _day())
    n_orders = o.groupBy("order_day").agg(F.countDistinct("order_id").alias("n_orders"))
    if method == "sketch":
        customers = o.groupBy("order_day").agg(
            F.approx_count_distinct("order_customer_id", relative_sd).alias("approx_customers"))
    elif method == "exact":
        customers = (
            o.select("order_day", "order_customer_id").distinct()
            .groupBy("order_day").agg(F.count(F.lit(1)).alias("approx_customers"))
        )
    else:
        raise ValueError(f"unknown method {method!r}")
    return customers.join(n_orders, "order_day").select("order_day", "approx_customers", "n_orders")


def completed_orders_for_counts(orders: DataFrame) -> DataFrame:
    return (
        orders.where(F.col("order_status").isin("COMPLETE", "CLOSED"))
        .where(F.col("order_date").isNotNull() & F.col("order_customer_id").isNotNull())
        .select("order_id", "order_date", "order_customer_id")
    )


def basket_product_pairs(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Number of completed orders containing each unordered pair of distinct known products."""
    lines = completed_items(orders, items)
    known = products.select("product_id")
    basket = (
        lines.join(known, lines.order_item_product_id == known.product_id, "left_semi")
        .select(F.col("order_id").alias("basket"), F.col("order_item_product_id").alias("item"))
    )
    pairs = co_occurrence_counts(basket, "basket", "item")
    return pairs.select(
        F.col("item_a").alias("product_a"), F.col("item_b").alias("product_b"), F.col("together").alias("order_count")
    )


BASKET_PRODUCT_PAIRS_SQL = MATCHED_LINES_SQL + """
, b AS (SELECT DISTINCT order_id, product_id FROM m)
SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS order_count
FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
GROUP BY 1, 2
"""
