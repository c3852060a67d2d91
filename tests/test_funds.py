"""Look-alike funds against a comparison of every fund with every other."""

import datetime as dt
import math

import numpy as np
import pytest

from batchmart.operators import funds
from batchmart.plans import prices
from oracle import duck_rows


def pairs(rows):
    return {(row[0], row[1]): (row[2], row[3]) for row in rows}


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_nine_in_ten_pairs_are_found_and_none_is_wrong(spark, data_root, folder):
    found = pairs(prices.lookalike_funds(spark, f"{data_root}/{folder}").collect())
    every = pairs(duck_rows(f"{data_root}/{folder}", funds.LOOKALIKE_FUNDS_SQL))
    assert len(found) >= 0.9 * len(every)
    for pair, (days, corr) in found.items():
        assert days == every[pair][0] and math.isclose(corr, every[pair][1], abs_tol=1e-9)


def test_recall_close_to_the_limit_and_with_short_histories(spark):
    """Made-up funds: one large family just above the limit, each priced for a part of the year."""
    rng = np.random.default_rng(3)
    market, rows = rng.normal(0, 0.01, 250), []
    for fund in range(90):
        own = rng.normal(0, 0.01, 250)
        moves = market + 0.18 * own if fund < 40 else own
        first = int(rng.integers(0, 120))
        worth = np.cumprod(1 + moves[first:]) * 10
        rows += [(fund, dt.date(2021, 1, 1) + dt.timedelta(int(day) * 7 // 5), float(price)) for day, price in zip(range(first, 250), worth)]
    table = spark.createDataFrame(rows, "fund_id long, price_date date, unit_price double")
    returns = {}
    for row in funds.fund_returns(table).collect():
        returns.setdefault(row.fund_id, {})[row.price_date] = row.day_return
    every = set()
    for a in returns:
        for b in range(a + 1, 90):
            days = sorted(returns[a].keys() & returns[b].keys())
            if len(days) >= 60 and np.corrcoef([returns[a][d] for d in days], [returns[b][d] for d in days])[0, 1] >= 0.95:
                every.add((a, b))
    found = {(row.fund_a, row.fund_b) for row in funds.lookalike_funds(table).collect()}
    assert found <= every and len(every) > 300
    assert len(found) >= 0.9 * len(every)


def test_still_funds_and_unknown_prices(spark):
    start = dt.date(2021, 3, 1)
    rng = np.random.default_rng(8)
    worth = 100 * np.cumprod(1 + rng.normal(0, 0.02, 80))
    rows = []
    for day in range(80):
        date = start + dt.timedelta(day)
        rows += [(1, date, float(worth[day])), (2, date, float("nan") if day == 40 else float(worth[day]) / 3), (3, date, 5.0), (4, date, 5.0), (5, date, None), (6, date, 0.0)]
    table = spark.createDataFrame([*rows, rows[0]], "fund_id long, price_date date, unit_price double")
    found = funds.lookalike_funds(table).collect()
    assert [(row.fund_a, row.fund_b, row.n_days) for row in found] == [(1, 2, 78)]
    assert funds.lookalike_funds(table.limit(0)).count() == 0


def test_a_fund_with_many_pairs_is_in_few_cells(spark, monkeypatch):
    monkeypatch.setattr(funds, "BLOCK", 10)
    family = [(a, b) for a in range(40) for b in range(a + 1, 40)]
    table = spark.createDataFrame([*family, (50, 51), (3, 50)], "fund_a long, fund_b long")
    rows = funds.in_cells(table).collect()
    assert sorted((row.fund_a, row.fund_b) for row in rows) == sorted([*family, (50, 51), (3, 50)])
    cells = {}
    for row in rows:
        for fund in (row.fund_a, row.fund_b):
            cells.setdefault(fund, set()).add(row.cell)
    assert max(len(found) for found in cells.values()) <= 5
