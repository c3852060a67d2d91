"""Price history from a remote quote provider, fetched in parallel Spark tasks.

There are two ways in, and both call the same ``fetch`` on the executors:

* ``fetch_price_history`` takes a table of requests, however long, and makes one fetch for
  each row. Loads use it.
* ``register_price_source`` makes the provider a Spark data source. A query names tickers
  and dates in its filter, and only those are fetched. Analysts use it.

At most ``max_concurrent`` tasks fetch at once. A fetch must be safe to repeat, because a
task can be retried after a lost executor.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource, DataSourceReader, EqualTo, Filter, GreaterThan, GreaterThanOrEqual, In, InputPartition, LessThan,
    LessThanOrEqual,
)
from pyspark.sql.pandas.types import to_arrow_schema

from batchmart.schemas import QUOTE_BARS

# fetch(request) -> provider reply for that request (columns of QUOTE_BARS, any order,
# possibly empty or with fewer columns when the provider has no data).
Fetch = Callable[[dict], pd.DataFrame]

# Short replies go back to Spark together: up to so many of them, or so many rows.
REPLIES = 200
REPLY_ROWS = 10_000

# Column names that quote services commonly use in their history downloads.
PROVIDER_COLUMNS = {
    "Date": "date", "Open": "open", "High": "high", "Low": "low", "Close": "close",
    "Adj Close": "adj_close", "Volume": "volume",
}


def _reply_frame(reply: pd.DataFrame | None, request: dict, columns: Mapping[str, str]) -> pd.DataFrame:
    names = QUOTE_BARS.fieldNames()
    if reply is None or len(reply) == 0 or len(reply.columns) <= 1:
        return pd.DataFrame({n: pd.Series([], dtype="object") for n in names})
    out = reply.rename(columns=dict(columns))
    missing = sorted({"date", "close"} - set(out.columns))
    if missing:
        raise ValueError(f"provider reply for request {request.get('request_id')} lacks {missing}; it has {list(reply.columns)}")
    for n in names:
        if n not in out.columns:
            out[n] = request.get(n)
    return out[names]


def fetch_price_history(requests: DataFrame, fetch: Fetch, max_concurrent: int = 10,
                        columns: Mapping[str, str] = PROVIDER_COLUMNS) -> DataFrame:
    """Provider replies for every request, as a typed table with QUOTE_BARS columns.

    ``requests`` has ticker, start_day and end_day (included), and a request_id if replies
    don't bring their own. ``fetch`` gets each row as a dict, further columns included.
    ``columns`` maps the provider's column names to those of QUOTE_BARS. An empty or
    one-column reply yields no rows for that request; a reply without date or close is an
    error. A fetch error fails the
    task (and, after Spark's retries, the job) instead of silently losing a window. NaN
    prices in a reply arrive as NULL (Arrow carries pandas NaN as a missing value).
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        replies: list[pd.DataFrame] = []
        for batch in batches:
            for request in batch.to_dict("records"):
                frame = _reply_frame(fetch(request), request, columns)
                if len(frame):
                    replies.append(frame)
                if sum(map(len, replies)) >= REPLY_ROWS or len(replies) >= REPLIES:
                    yield pd.concat(replies, ignore_index=True)
                    replies = []
        if replies:
            yield pd.concat(replies, ignore_index=True)

    return (
        requests.repartition(max_concurrent)
        .mapInPandas(run, schema=QUOTE_BARS)
        .select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in QUOTE_BARS.fields])
    )


@dataclass
class Fetches(InputPartition):
    """Requests that one task fetches, one after the other."""

    requests: list[dict]


def year_windows(tickers: Iterable[str], first: dt.date, last: dt.date) -> list[dict]:
    """A request for each ticker and calendar year between two days, both included."""
    return [
        {"ticker": ticker, "start_day": max(first, dt.date(year, 1, 1)), "end_day": min(last, dt.date(year, 12, 31))}
        for ticker in sorted(tickers) for year in range(first.year, last.year + 1)
    ]


class PriceReader(DataSourceReader):
    """Fetches what a query's filter on ticker and date asks for.

    Spark applies every filter to the replies again, so a provider may send more.
    """

    def __init__(self, fetch: Fetch, columns: Mapping[str, str], max_concurrent: int, first: dt.date, last: dt.date):
        self.fetch, self.columns, self.max_concurrent = fetch, columns, max_concurrent
        self.first, self.last, self.tickers = first, last, None

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for each in filters:
            if isinstance(each, (EqualTo, In)) and each.attribute == ("ticker",):
                named = {each.value} if isinstance(each, EqualTo) else set(each.value)
                self.tickers = named if self.tickers is None else self.tickers & named
            elif isinstance(each, (EqualTo, GreaterThan, GreaterThanOrEqual, LessThan, LessThanOrEqual)) and each.attribute == ("date",):
                day = each.value.date()
                if not isinstance(each, (LessThan, LessThanOrEqual)):
                    self.first = max(self.first, day)
                if isinstance(each, LessThan) and each.value.time() == dt.time.min:
                    day -= dt.timedelta(days=1)
                if not isinstance(each, (GreaterThan, GreaterThanOrEqual)):
                    self.last = min(self.last, day)
        return filters

    def partitions(self) -> list[InputPartition]:
        if self.tickers is None:
            raise ValueError("filter on ticker: the provider has no list of all tickers")
        wanted = year_windows(self.tickers - {None}, self.first, self.last) if self.first <= self.last else []
        return [Fetches(wanted[k :: self.max_concurrent]) for k in range(min(self.max_concurrent, len(wanted)))] or [Fetches([])]

    def read(self, partition: Fetches) -> Iterator[pa.RecordBatch]:
        for request in partition.requests:
            frame = _reply_frame(self.fetch(request), request, self.columns)
            if len(frame):
                yield from pa.Table.from_pandas(frame, to_arrow_schema(QUOTE_BARS), preserve_index=False).to_batches()


def register_price_source(spark: SparkSession, fetch: Fetch, name: str = "prices",
                          columns: Mapping[str, str] = PROVIDER_COLUMNS, max_concurrent: int = 10) -> None:
    """Let ``spark.read.format(name).load()`` read from the provider behind ``fetch``.

    The rows have the columns of QUOTE_BARS. A filter on ``ticker`` is required; one on
    ``date`` narrows the range, which else goes from the options ``start`` to ``end``
    (``YYYY-MM-DD``, by default 1970-01-01 and today).
    """
    class PriceSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return name

        def schema(self):
            return QUOTE_BARS

        def reader(self, schema) -> DataSourceReader:
            first = dt.date.fromisoformat(self.options.get("start", "1970-01-01"))
            last = dt.date.fromisoformat(self.options.get("end", dt.date.today().isoformat()))
            return PriceReader(fetch, columns, max_concurrent, first, last)

    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(PriceSource)
