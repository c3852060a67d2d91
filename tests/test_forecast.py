"""Forecasts are scored on a month they did not see; clusters are checked for consistency."""

import statistics

from pyspark.sql import functions as F

from batchmart.operators import forecast
from batchmart.operators.bars import current_bars
from batchmart.sources.tables import read_table


def test_demand_forecast_beats_zero_on_held_out_month(spark, sf001):
    orders, items, products = (read_table(spark, sf001, n) for n in ("shop_orders", "order_items", "products"))
    fc = forecast.product_demand_forecast(orders, items, products, as_of="2021-11-30")
    actual = forecast.monthly_units(orders, items, products).where(F.col("m") == 2021 * 12 + 11)
    joined = fc.join(actual, "product_id", "left").select(
        "forecast_units", F.coalesce("units", F.lit(0)).alias("units")).collect()
    assert all(r.forecast_units >= 0 for r in joined)
    model_err = statistics.mean(abs(r.forecast_units - r.units) for r in joined)
    zero_err = statistics.mean(abs(r.units) for r in joined)
    assert model_err < zero_err
    assert fc.select("forecast_month").distinct().first()[0].isoformat() == "2021-12-01"


def test_volatility_forecast_held_out(spark, sf001):
    bars = current_bars(read_table(spark, sf001, "quote_bars"))
    fc = forecast.volatility_forecast(bars, as_of="2021-10-31")
    assert {r.forecast_month.isoformat() for r in fc.collect()} == {"2021-11-01"}
    assert fc.count() == bars.select("ticker").distinct().count()
    assert all((r.predicted_vol is None) == (r.reason is not None) for r in fc.collect())
    realized = forecast.monthly_volatility(bars).where(F.col("m") == 2021 * 12 + 10)
    rows = fc.where("predicted_vol IS NOT NULL").join(realized, "ticker").select("predicted_vol", "vol").collect()
    assert rows
    model_err = statistics.mean(abs(r.predicted_vol - r.vol) for r in rows)
    zero_err = statistics.mean(abs(r.vol) for r in rows)
    assert model_err < zero_err


def test_clusters_assign_each_ticker_to_nearest_centre(spark, sf001):
    bars = current_bars(read_table(spark, sf001, "quote_bars"))
    found = forecast.ticker_clusters(bars, k=3).collect()
    assert sorted(r.ticker for r in found) == sorted(r.ticker for r in bars.select("ticker").distinct().collect())
    assert all((r.cluster is None) == (r.returns < 20) == (r.reason is not None) for r in found)
    rows = [r for r in found if r.cluster is not None]
    mr = [r.mean_return for r in rows]
    vo = [r.volatility for r in rows]
    mu = (statistics.mean(mr), statistics.mean(vo))
    sd = (statistics.stdev(mr), statistics.stdev(vo))
    pts = {r.ticker: ((r.mean_return - mu[0]) / sd[0], (r.volatility - mu[1]) / sd[1]) for r in rows}
    centres = {}
    for r in rows:
        centres.setdefault(r.cluster, []).append(pts[r.ticker])
    centres = {c: (statistics.mean(p[0] for p in ps), statistics.mean(p[1] for p in ps)) for c, ps in centres.items()}
    for r in rows:
        p = pts[r.ticker]
        dist = {c: (p[0] - x) ** 2 + (p[1] - y) ** 2 for c, (x, y) in centres.items()}
        assert dist[r.cluster] <= min(dist.values()) + 1e-9


def test_price_models_without_bars_or_with_one_bar(spark, sf001):
    one = current_bars(read_table(spark, sf001, "quote_bars").limit(1))
    for bars, count in ((one.limit(0), 0), (one, 1)):
        for model in (forecast.volatility_forecast, forecast.ticker_clusters):
            rows = model(bars).collect()
            assert len(rows) == count and all(r.reason for r in rows)
