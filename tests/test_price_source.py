"""The quote provider as a table of requests and as a Spark data source."""

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from batchmart.sources.quotes import fetch_price_history, register_price_source


def provider(log):
    """A made-up provider with a bar on every day, which writes down what it is asked for."""

    def fetch(request):
        with open(f"{log}/{request['ticker']}-{request['start_day']}-{request['end_day']}", "x"):
            days = pd.date_range(request["start_day"], request["end_day"])
        return None if request["ticker"] == "NONE" else pd.DataFrame({"Date": days, "Close": 1.5, "Volume": range(len(days))})

    return fetch


def test_requests_share_tasks_and_none_is_lost(spark, tmp_path):
    day = dt.date(2020, 1, 30)
    requests = [(k, f"T{k}" if k % 5 else "NONE", day, day + dt.timedelta(days=k), "x") for k in range(23)]
    frame = spark.createDataFrame([r for r in requests], "request_id long, ticker string, start_day date, end_day date, note string")
    bars = fetch_price_history(frame, provider(tmp_path), max_concurrent=3)
    assert bars.rdd.getNumPartitions() == 3
    found = {row.request_id: row["count"] for row in bars.groupBy("request_id").count().collect()}
    assert found == {k: k + 1 for k in range(23) if k % 5}
    assert len(list(tmp_path.iterdir())) == 23


@pytest.mark.parametrize("condition, fetched", [
    ("ticker = 'A' AND date >= TIMESTAMP_NTZ '2020-03-05 00:00:00' AND date < TIMESTAMP_NTZ '2020-04-01 00:00:00'", {"A-2020-03-05-2020-03-31"}),
    ("ticker IN ('A', 'B') AND date > TIMESTAMP_NTZ '2020-12-30 12:00:00'", {"A-2020-12-30-2020-12-31", "B-2020-12-30-2020-12-31", "A-2021-01-01-2021-02-03", "B-2021-01-01-2021-02-03"}),
    ("ticker IN ('A', 'B') AND ticker IN ('B', 'C') AND date = TIMESTAMP_NTZ '2020-05-05 00:00:00'", {"B-2020-05-05-2020-05-05"}),
    ("ticker = 'A' AND date > TIMESTAMP_NTZ '2022-01-01 00:00:00'", set()),
])
def test_a_filter_reaches_the_fetch(spark, tmp_path, condition, fetched):
    register_price_source(spark, provider(tmp_path), "made_up_prices")
    prices = spark.read.format("made_up_prices").options(start="2019-01-01", end="2021-02-03").load()
    rows = prices.where(condition).select("ticker", "date", "close").collect()
    assert {file.name for file in tmp_path.iterdir()} == fetched
    every = spark.sql("SELECT explode(sequence(DATE '2019-01-01', DATE '2021-02-03')) AS day").select(F.col("day").cast("timestamp_ntz").alias("date"))
    expected = every.crossJoin(spark.createDataFrame([("A",), ("B",), ("C",)], "ticker string")).where(condition)
    assert sorted((r.ticker, r.date) for r in rows) == sorted((r.ticker, r.date) for r in expected.collect())


def test_prices_without_a_ticker_are_refused(spark, tmp_path):
    register_price_source(spark, provider(tmp_path), "made_up_prices")
    with pytest.raises(Exception, match="filter on ticker"):
        spark.read.format("made_up_prices").load().count()
