"""Overlapping customer counts from daily summaries, as-of joins and missing date ranges."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from batchmart.operators.asof import as_of
from batchmart.operators.coverage import missing_ranges
from batchmart.plans import prices
from batchmart.plans import retail as shop
from batchmart.operators import bars as B
from oracle import diff

DAY = dt.timedelta(days=1)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_trailing_customers_are_close_to_exact_counts(spark, data_root, folder):
    data = f"{data_root}/{folder}"
    bought = {}
    for row in spark.read.parquet(f"{data}/shop_orders.parquet").where("order_status IN ('COMPLETE', 'CLOSED') AND order_date IS NOT NULL AND order_customer_id IS NOT NULL").collect():
        bought.setdefault(row.order_date.date(), set()).add(row.order_customer_id)
    found = shop.trailing_active_customers(spark, data).collect()
    assert sorted(row.order_day for row in found) == sorted(bought)
    for row in found:
        for length in (7, 28, 365):
            exact = len(set().union(*(bought.get(row.order_day - k * DAY, ()) for k in range(length))))
            assert abs(row[f"active_{length}"] - exact) <= max(2, 0.05 * exact)


def test_as_of_equals_a_plain_search(spark):
    rng = random.Random(4)
    rows = [(rng.choice("ab"), rng.choice([None, *range(20)]), k) for k in range(60)]
    known = [(rng.choice("abc"), rng.choice([None, *range(0, 20, 3)]), rng.choice([None, 1, 2])) for _ in range(25)]
    found = as_of(spark.createDataFrame(rows, "g string, at int, id int"), spark.createDataFrame(known, "g string, at int, v int"), "at", "latest", by=["g"]).collect()
    assert len(found) == len(rows)
    for row in found:
        earlier = [(at, v is not None, v) for g, at, v in known if g == row.g and at is not None and row.at is not None and at <= row.at]
        assert (None if row.latest is None else (row.latest.at, row.latest.v)) == (None if not earlier else (max(earlier)[0], max(earlier)[2]))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_price_against_index_matches_sql_and_has_no_range_join(spark, data_root, folder):
    rows = prices.price_against_index(spark, f"{data_root}/{folder}")
    assert diff(rows, f"{data_root}/{folder}", B.PRICE_AGAINST_INDEX_SQL) is None
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_missing_ranges_equal_a_day_by_day_count(spark):
    rng = random.Random(9)
    start = dt.date(2020, 2, 1)

    def ranges(count, longest):
        for _ in range(count):
            first = start + rng.randint(0, 90) * DAY
            yield rng.choice("abc"), first, first + rng.randint(-2, longest) * DAY

    wanted, loaded = [*ranges(30, 25), ("d", start, start)], [*ranges(14, 12), ("e", start, start)]
    days = lambda rows: {(t, a + k * DAY) for t, a, b in rows for k in range((b - a).days + 1)}
    missing, expected = days(wanted) - days(loaded), []
    for ticker, day in sorted(missing):
        if (ticker, day - DAY) in missing:
            expected[-1][2] = day
        else:
            expected.append([ticker, day, day])
    schema = "ticker string, start_day date, end_day date"
    found = missing_ranges(spark.createDataFrame(wanted, schema), spark.createDataFrame(loaded, schema))
    assert sorted(map(list, found.collect())) == expected
    assert missing_ranges(spark.createDataFrame(loaded, schema), spark.createDataFrame(loaded, schema)).count() == 0
