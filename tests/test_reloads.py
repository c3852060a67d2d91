import pandas as pd
import pytest

from batchmart.plans import retail as shop
from batchmart.session import ensure_state_store
from batchmart.sources.quotes import PROVIDER_COLUMNS, _reply_frame


def test_reply_with_provider_names_loads_and_incomplete_one_fails():
    reply = pd.DataFrame({"Date": ["2020-01-02"], "Close": [1.0], "Adj Close": [0.9]})  # made up for the test
    frame = _reply_frame(reply, {"request_id": 1, "ticker": "T"}, PROVIDER_COLUMNS)
    assert frame[["ticker", "close", "adj_close"]].values.tolist() == [["T", 1.0, 0.9]]
    with pytest.raises(ValueError, match="close"):
        _reply_frame(reply.drop(columns="Close"), {"request_id": 1}, PROVIDER_COLUMNS)


def test_revenue_in_several_files_comes_back_in_order(spark, sf001, scratch):
    rows = shop.daily_product_revenue(spark, sf001, f"{scratch}/revenue", num_files=5).collect()
    assert len(rows) > 100
    assert [r.order_date for r in rows if r.order_date] == sorted(r.order_date for r in rows if r.order_date)


def test_streams_keep_a_chosen_state_store(spark):
    key = "spark.sql.streaming.stateStore.providerClass"
    plain = spark.newSession()
    plain.conf.set(key, "chosen.by.the.Session")
    ensure_state_store(plain)
    assert plain.conf.get(key) == "chosen.by.the.Session"
