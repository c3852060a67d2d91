"""Approximate aggregates stay inside their stated error bounds."""

import math

import pytest

from batchmart.plans import prices
from batchmart.plans import retail as shop
from oracle import duck_rows
from batchmart.operators.bars import CURRENT_BARS_SQL
from batchmart.operators.revenue import completed_orders_for_counts
from batchmart.sources.tables import read_table


def _rank_ok(values, answer, q, slack):
    values = sorted(values)
    n = len(values)
    lo, hi = (q - slack) * n, (q + slack) * n
    if hi < 1:
        return answer == values[0]
    ranks = [i + 1 for i, v in enumerate(values) if v == answer]
    return any(lo <= r <= hi for r in ranks) or any(abs(r - q * n) <= max(1, slack * n) for r in ranks)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_median_close_rank(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    got = {(r.ticker, r.yr): (r.n, r.median_close) for r in prices.approx_median_close(spark, d).collect()}
    sql = CURRENT_BARS_SQL + "SELECT ticker, year(trade_date), adj_close FROM cur WHERE adj_close IS NOT NULL"
    groups = {}
    for t, y, v in duck_rows(d, sql):
        groups.setdefault((t, y), []).append(v)
    assert set(got) == set(groups)
    for key, values in groups.items():
        n, median = got[key]
        assert n == len(values)
        assert _rank_ok(values, median, 0.5, 0.01)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_return_quantile_ranks(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    rets = prices.daily_returns(spark, d).where("ret IS NOT NULL").collect()
    groups = {}
    for r in rets:
        groups.setdefault((r.ticker, r.trade_date.year), []).append(r.ret)
    for r in prices.approx_return_quantiles(spark, d).collect():
        values = groups[(r.ticker, r.yr)]
        assert r.n == len(values)
        assert _rank_ok(values, r.p05, 0.05, 0.01) and _rank_ok(values, r.p95, 0.95, 0.01)


def test_order_value_quantile_ranks(spark, sf001):
    from batchmart.operators.revenue import order_values
    values = order_values(read_table(spark, sf001, "shop_orders"), read_table(spark, sf001, "order_items")).collect()
    groups = {}
    for v in values:
        groups.setdefault((v.order_date.year, v.order_date.month), []).append(v.order_value)
    for r in shop.order_value_quantiles(spark, sf001).collect():
        vals = groups[(r.yr, r.mo)]
        assert r.n_orders == len(vals)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(vals, got, q, 0.01)


def test_daily_customers_within_five_percent(spark, sf001):
    orders = completed_orders_for_counts(read_table(spark, sf001, "shop_orders")).collect()
    exact, ids = {}, {}
    for o in orders:
        exact.setdefault(o.order_date.date(), set()).add(o.order_customer_id)
        ids.setdefault(o.order_date.date(), set()).add(o.order_id)
    for r in shop.approx_daily_customers(spark, sf001).collect():
        truth = len(exact[r.order_day])
        assert abs(r.approx_customers - truth) <= max(0.05 * truth, 0.5) or math.isclose(r.approx_customers, truth)
        assert r.n_orders == len(ids[r.order_day])
