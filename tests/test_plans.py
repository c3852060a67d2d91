"""Physical plans: filters and columns reach the scans, top-k is limited before the
shuffle, partition filters prune the fact table, and no Python runs in the hot path."""

import contextlib
import io

from pyspark.sql import functions as F

from batchmart.operators import bars as B
from batchmart.operators import quality, retail
from batchmart.plans import prices
from batchmart.plans import retail as shop
from batchmart.schemas import TABLES
from batchmart.sources.tables import read_table


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_revenue_plan_pushes_status_filter_and_prunes_columns(spark, sf001):
    o, i, p = (read_table(spark, sf001, n) for n in ("shop_orders", "order_items", "products"))
    text = plan(retail.daily_product_revenue(o, i, p))
    assert "PushedFilters: [In(order_status, [CLOSED,COMPLETE])" in text
    assert "ReadSchema: struct<product_id:bigint,product_name:string>" in text
    # Copies are removed by id, so only the columns the revenue needs reach the scans.
    assert ("ReadSchema: struct<order_item_id:bigint,order_item_order_id:bigint,order_item_product_id:bigint,"
            "order_item_subtotal:decimal(18,2)>") in text
    assert "ReadSchema: struct<order_id:bigint,order_date:timestamp_ntz,order_status:string>" in text
    assert "Python" not in text


def test_current_bars_are_limited_map_side_and_pruned(spark, sf001):
    text = plan(prices.monthly_avg_close(spark, sf001))
    assert "WindowGroupLimit" in text and "Partial" in text
    assert "ReadSchema: struct<ticker:string,date:timestamp_ntz,adj_close:double,fetched_at:timestamp_ntz>" in text


def test_shop_and_price_jobs_stay_in_the_jvm(spark, sf001):
    for job in (shop.daily_revenue, shop.top_products_per_day, shop.customer_revenue, prices.monthly_avg_close,
                prices.daily_returns, prices.max_drawdown, prices.monthly_ohlc):
        text = plan(job(spark, sf001))
        assert "EvalPython" not in text and "PythonUDF" not in text, job.__name__


def test_top_k_is_limited_per_partition_before_the_shuffle(spark, sf001):
    text = plan(prices.top_volume_days(spark, sf001))
    assert "WindowGroupLimit" in text


def test_price_slice_reaches_the_scan(spark, sf001):
    text = plan(B.price_range_slice(read_table(spark, sf001, "quote_bars"), ["ASGV"], "2019-01-01", "2019-03-31"))
    assert "In(ticker, [ASGV])" in text or "EqualTo(ticker,ASGV)" in text
    assert "GreaterThanOrEqual(date," in text and "LessThan(date," in text


def test_pair_counts_are_an_equi_join_in_the_jvm(spark, sf001):
    text = plan(shop.basket_product_pairs(spark, sf001))
    assert "BroadcastNestedLoopJoin" not in text and "CartesianProduct" not in text
    assert "Python" not in text


def test_hot_order_and_hot_product_are_split(spark, sf001):
    o, i, p = (read_table(spark, sf001, n) for n in ("shop_orders", "order_items", "products"))
    # Made-up skew: half of the items in one order, two thirds of one product.
    hot = i.withColumns({
        "order_item_order_id": F.when(F.col("order_item_id") % 2 == 0, 1).otherwise(F.col("order_item_order_id")),
        "order_item_product_id": F.when(F.col("order_item_id") % 3 > 0, 1).otherwise(F.col("order_item_product_id")),
    })
    # Limits that fit these few rows, which the shuffle also compresses well.
    small = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
             "spark.sql.adaptive.coalescePartitions.enabled": "false",  # a split needs several map tasks
             "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
             "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}
    before = {key: spark.conf.get(key) for key in small}
    try:
        for key, value in small.items():
            spark.conf.set(key, value)
        for joined in (retail.order_item_lines(o, hot), quality.orphan_order_items(hot, o, p)):
            joined.collect()
            assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
