"""Bar-by-bar measures checked against plain Python folds, and the price study against
the analyses it is made of.

The made-up bars below are invented for the tests.
"""

import datetime as dt
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from batchmart import schemas
from batchmart.operators import bars as B
from batchmart.operators import series
from batchmart.plans import prices

D = dt.datetime
ALPHA = 2 / 21


def brute_force_ema(rows):
    """{(ticker, day): ema} by folding each ticker's (day, adj_close) rows in day order."""
    by_ticker = defaultdict(list)
    for ticker, day, close in rows:
        by_ticker[ticker].append((day, close))
    out = {}
    for ticker, seq in by_ticker.items():
        ema = None
        for day, close in sorted(seq):
            if close is not None and not math.isnan(close):
                ema = close if ema is None else ALPHA * close + (1 - ALPHA) * ema
            out[(ticker, day)] = ema
    return out


def assert_matches(got_rows, want):
    got = {(r.ticker, r.trade_date): r.ema for r in got_rows}
    assert got.keys() == want.keys()
    for key, value in want.items():
        if value is None:
            assert got[key] is None, key
        else:
            assert got[key] == pytest.approx(value, rel=1e-12), key


def _quote(ticker, day, adj, fetched=D(2021, 1, 1), request=1):
    return (ticker, D(2020, 1, day), 1.0, 1.0, 1.0, 1.0, adj, 10, request, fetched)


def test_ema_on_made_up_bars(spark):
    quotes = [
        # leading NULLs, a NULL gap and a NaN (read as NULL) in the middle
        _quote("AAA", 2, None), _quote("AAA", 3, None), _quote("AAA", 6, 10.0), _quote("AAA", 7, None),
        _quote("AAA", 8, 12.0), _quote("AAA", 9, float("nan")), _quote("AAA", 10, 11.0),
        # a day fetched twice: the newer fetch is the current bar
        _quote("AAA", 13, 99.0, fetched=D(2021, 1, 1)), _quote("AAA", 13, 13.0, fetched=D(2021, 2, 1), request=2),
        # a ticker with no value at all, and one with a single bar
        _quote("BBB", 2, None), _quote("BBB", 3, None), _quote("CCC", 2, 5.0),
    ]
    bars = B.current_bars(spark.createDataFrame(quotes, schemas.QUOTE_BARS))
    got = series.ema_close(bars).collect()
    want = brute_force_ema([
        ("AAA", dt.date(2020, 1, 2), None), ("AAA", dt.date(2020, 1, 3), None), ("AAA", dt.date(2020, 1, 6), 10.0),
        ("AAA", dt.date(2020, 1, 7), None), ("AAA", dt.date(2020, 1, 8), 12.0), ("AAA", dt.date(2020, 1, 9), None),
        ("AAA", dt.date(2020, 1, 10), 11.0), ("AAA", dt.date(2020, 1, 13), 13.0),
        ("BBB", dt.date(2020, 1, 2), None), ("BBB", dt.date(2020, 1, 3), None), ("CCC", dt.date(2020, 1, 2), 5.0),
    ])
    assert_matches(got, want)
    assert want[("AAA", dt.date(2020, 1, 7))] == 10.0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ema_matches_fold_over_stored_bars(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    bars = prices._bars(spark, data_dir)
    rows = bars.select("ticker", "trade_date", "adj_close").collect()
    got = prices.ema_close(spark, data_dir).collect()
    assert len(got) == len(rows)
    assert_matches(got, brute_force_ema([tuple(r) for r in rows]))


def test_price_study_is_made_of_its_analyses(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    bars = prices._bars(spark, data_dir)
    left, right = B.default_pair(bars)
    study = prices.price_study(spark, data_dir, left, right)
    sections = {r.section: r["count"] for r in study.groupBy("section").count().collect()}
    pair = bars.where(F.col("ticker").isin(left, right))
    assert sections["monthly_avg_close"] == B.monthly_avg_close(pair).count()
    assert sections["yearly_avg_close"] == B.yearly_avg_close(pair).count()
    assert sections.get("joint_moves", 0) == B.joint_moves(bars, left, right, 2.0).count()
    assert sections["yearly_pair_range"] == B.yearly_pair_range(bars, left, right).count()
    moves = sorted((r.trade_date, r.value_1, r.value_2) for r in study.where("section = 'joint_moves'").collect())
    assert moves == sorted((r.trade_date, r.left_move, r.right_move)
                           for r in B.joint_moves(bars, left, right, 2.0).collect())
