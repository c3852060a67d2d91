"""Distinct customers over periods that overlap, from one stored summary per day.

A customer who buys on several days counts once in a period, so daily numbers can't be
added up. Sketches can be merged: each day keeps one, at most 16 KB however many customers
it had, and any period is answered from the days' sketches without reading an order.

For a period of n days, days are laid out in blocks of n. Every period then is the end of
one block and the beginning of the next, so two running merges per block serve all days.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batchmart.operators.retail import completed_orders

#: 2^14 registers: a standard error of 0.8 %.
SKETCH_LG = 14
PERIODS = (7, 28, 365)


def daily_customers(orders: DataFrame) -> DataFrame:
    """order_day and a sketch of the customers of completed orders on that day."""
    counted = completed_orders(orders).where("order_date IS NOT NULL AND order_customer_id IS NOT NULL")
    return counted.groupBy(F.to_date("order_date").alias("order_day")).agg(F.hll_sketch_agg("order_customer_id", SKETCH_LG).alias("customers"))


def _merged(left: Column, right: Column) -> Column:
    return F.coalesce(F.hll_union(left, right), left, right)


def _over(days: DataFrame, length: int) -> DataFrame:
    """order_day and active_<length>, the customers of the ``length`` days that end with it."""
    number = F.datediff("order_day", F.lit("1970-01-01").cast("date"))
    block = Window.partitionBy("block").orderBy("number")
    laid = days.select("order_day", "customers", number.alias("number"), F.floor(number / length).alias("block"))
    up_to = F.hll_union_agg("customers").over(block.rowsBetween(Window.unboundedPreceding, 0))
    since = F.hll_union_agg("customers").over(Window.partitionBy("block").orderBy(F.desc("number")).rowsBetween(Window.unboundedPreceding, 0))
    begun = laid.select("order_day", "number", "block", up_to.alias("begun"))
    # The rest of a block counts for the period that began before it: the first day with
    # orders after the period's start stands for the days without.
    rest = laid.select("number", (F.col("block") + 1).alias("block"), since.alias("rest"))
    kept = rest.withColumn("after", F.coalesce(F.lag("number").over(block), (F.col("block") - 1) * length - 1))
    spans = kept.select("block", "rest", F.explode(F.sequence(F.col("after") + 1, "number")).alias("start"))
    joined = begun.withColumn("start", F.col("number") - length + 1).join(spans, ["block", "start"], "left")
    return joined.select("order_day", F.hll_sketch_estimate(_merged(F.col("begun"), F.col("rest"))).alias(f"active_{length}"))


def trailing_customers(days: DataFrame, periods: tuple[int, ...] = PERIODS) -> DataFrame:
    """Per day of ``daily_customers``: order_day and the estimated number of different
    customers in each period that ends with it, the day included."""
    return reduce(lambda left, right: left.join(right, "order_day"), [_over(days, length) for length in periods])
