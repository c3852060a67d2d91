"""Hand-made edge cases: quoting, NULLs, merged names, shared dates, calendar and loads.

All rows below are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

import pytest

from batchmart import schemas
from batchmart.operators import bars as B
from batchmart.plans import retail as shop

D = dt.datetime


@pytest.fixture()
def shop_dir(spark, scratch):
    orders = [
        (1, D(2020, 1, 1), 10, "COMPLETE"), (2, D(2020, 1, 1), 11, "CLOSED"), (3, D(2020, 1, 1), 12, "PENDING"),
        (4, D(2020, 1, 2), 10, "complete"), (5, D(2020, 1, 2), 13, None), (6, D(2020, 1, 2, 9, 30), 14, "COMPLETE"),
        (2, D(2020, 1, 1), 11, "CLOSED"),
    ]
    m = Decimal
    items = [
        (1, 1, 100, 1, m("10.10"), m("10.10")), (2, 2, 101, 2, m("20.20"), m("10.10")),
        (3, 2, 102, 1, m("50.00"), m("50.00")), (4, 3, 100, 1, m("10.10"), m("10.10")),
        (5, 4, 100, 1, m("10.10"), m("10.10")), (6, 5, 100, 1, m("10.10"), m("10.10")),
        (7, 6, 100, 1, None, m("10.10")), (8, 1, 999, 1, m("5.00"), m("5.00")),
        (2, 2, 101, 2, m("20.20"), m("10.10")),
    ]
    products = [
        (100, 1, "Ball", None, m("10.10"), None), (101, 1, "Ball", None, m("10.10"), None),
        (102, 2, "Net, large", None, m("50.00"), None), (103, 2, "Ball ", None, m("1.00"), None),
    ]
    for name, rows, schema in [("shop_orders", orders, schemas.SHOP_ORDERS), ("order_items", items, schemas.ORDER_ITEMS),
                               ("products", products, schemas.PRODUCTS)]:
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def test_daily_product_revenue_edge_rows(spark, shop_dir):
    rows = [tuple(r) for r in shop.daily_product_revenue(spark, shop_dir).collect()]
    assert rows == [
        (D(2020, 1, 1), "Net, large", Decimal("50.00")),
        (D(2020, 1, 1), "Ball", Decimal("30.30")),
        (D(2020, 1, 2, 9, 30), "Ball", None),
    ]


def test_table_job_equals_csv_job_and_reruns_once(spark, shop_dir):
    first = shop.daily_product_revenue_table(spark, shop_dir, target="dpr_edge", location=f"{shop_dir}/dpr_table")
    again = shop.daily_product_revenue_table(spark, shop_dir, target="dpr_edge", location=f"{shop_dir}/dpr_table")
    csv_rows = sorted(map(tuple, shop.daily_product_revenue(spark, shop_dir).collect()), key=str)
    assert sorted(map(tuple, first.collect()), key=str) == csv_rows
    assert again.count() == 3


def _bars(spark):
    rows = [
        ("X", "2019-12-30", 100.00, 103.00, 102.00), ("Y", "2019-12-30", 50.00, 47.50, 47.00),
        ("X", "2019-12-31", 126.02, 128.02, 127.00), ("Y", "2019-12-31", 50.00, 55.00, 54.00),
        ("X", "2020-01-02", 100.00, 105.00, 104.00), ("Y", "2020-01-02", 50.00, 52.00, None),
        ("X", "2020-01-03", 100.00, 110.00, 109.00),
    ]
    fetched = D(2022, 1, 3)
    quotes = [(t, D.fromisoformat(d), o, max(o, c), min(o, c), c, a, 100, 1, fetched) for t, d, o, c, a in rows]
    return B.current_bars(spark.createDataFrame(quotes, schemas.QUOTE_BARS))


def test_joint_moves_edge(spark):
    got = sorted(tuple(r) for r in B.joint_moves(_bars(spark), "X", "Y", 2.0).collect())
    assert got == [(dt.date(2019, 12, 30), 3.0, 2.5), (dt.date(2019, 12, 31), 2.0, 5.0)]


def test_yearly_average_uses_each_series_own_dates(spark):
    got = {(r.ticker, r.yr): r.avg_close for r in B.yearly_avg_close(_bars(spark)).collect()}
    assert got == {("X", 2020): 106.5, ("X", 2019): 114.5, ("Y", 2020): None, ("Y", 2019): 50.5}


def test_yearly_pair_range_uses_shared_dates(spark):
    got = sorted(tuple(r) for r in B.yearly_pair_range(_bars(spark), "X", "Y").collect())
    assert got == [(2019, 127.0, 102.0, 54.0, 47.0), (2020, 104.0, 104.0, None, None)]


def test_latest_fetch_wins_and_nan_is_null(spark):
    early, late = D(2022, 1, 3), D(2022, 2, 3)
    quotes = spark.createDataFrame([
        ("X", D(2020, 1, 2), 1.0, 1.0, 1.0, 1.0, 1.0, 10, 1, late),
        ("X", D(2020, 1, 2, 5), 2.0, 2.0, 2.0, float("nan"), 2.0, 20, 2, early),
        ("X", D(2020, 1, 3, 5), 3.0, 3.0, 3.0, float("nan"), None, 3_000_000_000, 3, early),
    ], schemas.QUOTE_BARS)
    got = {r.trade_date: r for r in B.current_bars(quotes).collect()}
    assert got[dt.date(2020, 1, 2)].request_id == 1
    assert got[dt.date(2020, 1, 3)].close is None
    assert got[dt.date(2020, 1, 3)].volume == 3_000_000_000


def _quotes(spark, rows):
    return spark.createDataFrame(rows, schemas.QUOTE_BARS)


def test_bar_table_merge_keeps_latest_fetch_in_any_order(spark, scratch):
    early, late = D(2022, 1, 3), D(2022, 2, 3)
    first = _quotes(spark, [("X", D(2020, 1, 2), 1.0, 1.0, 1.0, 1.0, 1.0, 1, 1, late)])
    second = _quotes(spark, [("X", D(2020, 1, 2, 5), 2.0, 2.0, 2.0, 2.0, 2.0, 2, 2, early),
                             ("X", D(2020, 1, 3), 3.0, 3.0, 3.0, 3.0, 3.0, 3, 3, early)])
    merged = B.merge_bars(B.merge_bars(spark.createDataFrame([], schemas.BARS), second), first)
    again = B.merge_bars(B.merge_bars(spark.createDataFrame([], schemas.BARS), first), second)
    rows = sorted(map(tuple, merged.collect()))
    assert rows == sorted(map(tuple, again.collect()))
    assert [r[-2] for r in rows] == [1, 3]
    assert sorted(map(tuple, B.merge_bars(merged, second).collect())) == rows


def test_revenue_with_a_hot_order_and_hot_copies(spark, scratch):
    # Made-up shop rows: order 1 holds a third of all items, one item row is repeated
    # 3000 times, and a few rows have NULL keys or unknown products.
    m = Decimal
    orders = [(o, D(2021, 1, 1 + o % 3), o, "COMPLETE" if o % 4 else "CLOSED") for o in range(1, 301)]
    orders += [(1, D(2021, 1, 2), 1, "COMPLETE")] * 50 + [(301, D(2021, 1, 1), 9, "PENDING")]
    items = [(i, 1, 100 + i % 7, 1, m(f"{i % 50}.25"), m(f"{i % 50}.25")) for i in range(1, 1001)]
    items += [(1000 + i, 2 + i % 299, 100 + i % 5, 2, m("3.10"), m("1.55")) for i in range(1, 2001)]
    items += [(5000, 7, 103, 1, m("9.99"), m("9.99"))] * 3000
    items += [(6000, None, 100, 1, m("1.00"), m("1.00")), (6001, 7, None, 1, m("1.00"), m("1.00")),
              (6002, 7, 999, 1, m("1.00"), m("1.00")), (6003, 301, 100, 1, m("1.00"), m("1.00"))]
    products = [(p, 1, f"P{p % 4}", None, m("1.00"), None) for p in range(100, 107)]
    for name, rows, schema in [("shop_orders", orders, schemas.SHOP_ORDERS), ("order_items", items, schemas.ORDER_ITEMS),
                               ("products", products, schemas.PRODUCTS)]:
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/{name}.parquet")

    done = {o: d for o, d, _, s in set(orders) if s in ("COMPLETE", "CLOSED")}
    names = {p: n for p, _, n, *_ in products}
    want = {}
    for _, order_id, product_id, _, subtotal, _ in set(items):
        if order_id in done and product_id in names:
            key = (done[order_id], names[product_id])
            want[key] = want.get(key, 0) + subtotal
    got = {(r.order_date, r.product_name): r.revenue for r in shop.daily_product_revenue(spark, scratch).collect()}
    assert got == want


def test_same_fetch_same_day_keeps_the_later_timestamp(spark):
    # Made-up deliveries: one fetch holding two rows of the same day at different times.
    fetched = D(2022, 1, 3)
    quotes = _quotes(spark, [("X", D(2020, 1, 2, 16), 2.0, 2.0, 2.0, 2.0, 2.0, 2, 1, fetched),
                             ("X", D(2020, 1, 2, 9), 1.0, 1.0, 1.0, 1.0, 1.0, 1, 1, fetched)])
    for _ in range(3):
        rows = B.current_bars(quotes.repartition(2)).collect()
        assert [(r.trade_date, r.close, r.volume) for r in rows] == [(dt.date(2020, 1, 2), 2.0, 2)]
