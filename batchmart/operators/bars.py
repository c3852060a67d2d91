"""Daily price bars: the current bar per ticker and day, and statistics over them.

The provider re-fetches windows, so a (ticker, day) can hold several deliveries; the
current bar is the one with the latest ``fetched_at``. It is picked with a
``row_number() = 1`` filter over (ticker, day), which Spark plans as a window group
limit that keeps one row per key in each map partition before the shuffle, so a ticker
with many re-fetches is reduced where it is read. Every statistic below starts from the
current bars; per-ticker windows then hold at most one row per trading day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from batchmart.operators.asof import as_of
from batchmart.functions.columns import abs_move, exact_avg_3, nan_to_null, safe_ratio

PRICE_COLUMNS = ("open", "high", "low", "close", "adj_close")
BAR_COLUMNS = ("ticker", "trade_date", *PRICE_COLUMNS, "volume", "request_id", "fetched_at")


def latest_deliveries(quote_bars: DataFrame) -> DataFrame:
    """The latest-fetched delivery per (ticker, calendar day), all columns kept, plus
    ``trade_date``. Rows tied on (ticker, date, fetched_at) are identical copies; of two
    same-day rows from one fetch, the later timestamp is kept, so reruns agree.

    ``row_number() = 1`` is planned as a window group limit: each map partition keeps
    one row per (ticker, day) before the shuffle, so re-fetches collapse where they are
    read, and the columns a caller does not use are pruned down to the scan.
    """
    payload = [c for c in quote_bars.columns if c != "ticker"]
    newest_first = Window.partitionBy("ticker", "trade_date").orderBy(F.desc("fetched_at"), F.desc("date"))
    ranked = quote_bars.withColumn("trade_date", F.to_date("date")).withColumn(
        "fetch_rank", F.row_number().over(newest_first)
    )
    return ranked.where(F.col("fetch_rank") == 1).select("ticker", "trade_date", *payload)


def current_bars(quote_bars: DataFrame) -> DataFrame:
    """One bar per (ticker, trade_date) from the latest fetch, NaN prices as NULL."""
    latest = latest_deliveries(quote_bars)
    return latest.select(
        "ticker", "trade_date",
        *[nan_to_null(c).alias(c) for c in PRICE_COLUMNS],
        "volume", "request_id", "fetched_at",
    )


def merge_bars(stored: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Upsert deliveries into a bar table keyed by (ticker, trade_date).

    A delivered bar replaces the stored bar of its key only when it was fetched later,
    so merging in any order, or merging the same deliveries again, gives the same table.
    """
    incoming = current_bars(deliveries).alias("n")
    joined = incoming.join(stored.alias("p"), ["ticker", "trade_date"], "left")
    newer = joined.where(F.col("p.fetched_at").isNull() | (F.col("n.fetched_at") > F.col("p.fetched_at"))).select(
        "ticker", "trade_date", *[F.col(f"n.{c}").alias(c) for c in BAR_COLUMNS[2:]]
    )
    kept = stored.join(newer.select("ticker", "trade_date"), ["ticker", "trade_date"], "left_anti")
    return kept.select(*BAR_COLUMNS).unionByName(newer.select(*BAR_COLUMNS))


# SQL prefix naming the current bars ``cur`` (DuckDB).
CURRENT_BARS_SQL = """
WITH cur AS (
  SELECT ticker, trade_date,
         CASE WHEN isfinite(open) OR isinf(open) THEN open END AS open,
         CASE WHEN isfinite(high) OR isinf(high) THEN high END AS high,
         CASE WHEN isfinite(low) OR isinf(low) THEN low END AS low,
         CASE WHEN isfinite(close) OR isinf(close) THEN close END AS close,
         CASE WHEN isfinite(adj_close) OR isinf(adj_close) THEN adj_close END AS adj_close,
         volume, request_id, fetched_at, date
  FROM (SELECT *, CAST(date AS DATE) AS trade_date,
               row_number() OVER (PARTITION BY ticker, CAST(date AS DATE) ORDER BY fetched_at DESC, date DESC) AS rn
        FROM quote_bars)
  WHERE rn = 1)
"""

UPSERT_DAILY_CLOSE_SQL = CURRENT_BARS_SQL + """
SELECT ticker, trade_date, open, high, low, close, adj_close, volume, request_id, fetched_at FROM cur
"""


def _exact_avg3_sql(x: str) -> str:
    """Exact mean of a column read as DECIMAL(18,6), rounded half away from zero to 3
    places, written with integer arithmetic so it does not depend on float summation."""
    s = f"sum(CAST(CAST({x} AS DECIMAL(18,6)) * 1000000 AS HUGEINT))"
    n = f"count({x})"
    return (
        f"CASE WHEN {n} = 0 THEN NULL "
        f"WHEN {s} >= 0 THEN CAST((2 * {s} + {n} * 1000) // (2 * {n} * 1000) AS DOUBLE) / 1000 "
        f"ELSE -CAST((-2 * {s} + {n} * 1000) // (2 * {n} * 1000) AS DOUBLE) / 1000 END"
    )


def _ym(df: DataFrame) -> DataFrame:
    return df.withColumns({"yr": F.year("trade_date"), "mo": F.month("trade_date")})


def monthly_avg_close(bars: DataFrame) -> DataFrame:
    """Exact mean adjusted close per (ticker, year, month), rounded to 3 places."""
    return (
        _ym(bars).groupBy("ticker", "yr", "mo").agg(exact_avg_3("adj_close").alias("avg_close"))
        .orderBy("ticker", F.desc("yr"), F.desc("mo"))
    )


MONTHLY_AVG_CLOSE_SQL = CURRENT_BARS_SQL + f"""
SELECT ticker, CAST(year(trade_date) AS INT) AS yr, CAST(month(trade_date) AS INT) AS mo,
       {_exact_avg3_sql("adj_close")} AS avg_close
FROM cur GROUP BY 1, 2, 3
"""


def yearly_avg_close(bars: DataFrame) -> DataFrame:
    """Exact mean adjusted close per (ticker, year) over daily bars, rounded to 3 places."""
    return (
        _ym(bars).groupBy("ticker", "yr").agg(exact_avg_3("adj_close").alias("avg_close"))
        .orderBy("ticker", F.desc("yr"))
    )


YEARLY_AVG_CLOSE_SQL = CURRENT_BARS_SQL + f"""
SELECT ticker, CAST(year(trade_date) AS INT) AS yr, {_exact_avg3_sql("adj_close")} AS avg_close
FROM cur GROUP BY 1, 2
"""


def quarterly_avg_close(bars: DataFrame) -> DataFrame:
    """Exact mean adjusted close and trading days per (ticker, year, quarter)."""
    return bars.groupBy("ticker", F.year("trade_date").alias("yr"), F.quarter("trade_date").alias("quarter")).agg(
        exact_avg_3("adj_close").alias("avg_close"), F.count(F.lit(1)).alias("trading_days")
    )


QUARTERLY_AVG_CLOSE_SQL = CURRENT_BARS_SQL + f"""
SELECT ticker, CAST(year(trade_date) AS INT) AS yr, CAST(quarter(trade_date) AS INT) AS quarter,
       {_exact_avg3_sql("adj_close")} AS avg_close, count(*) AS trading_days
FROM cur GROUP BY 1, 2, 3
"""


def latest_months_avg_close(bars: DataFrame, months: int = 5) -> DataFrame:
    """The ``months`` most recent monthly averages of each ticker, rank 1 the latest."""
    monthly = _ym(bars).groupBy("ticker", "yr", "mo").agg(exact_avg_3("adj_close").alias("avg_close"))
    w = Window.partitionBy("ticker").orderBy(F.desc("yr"), F.desc("mo"))
    return (
        monthly.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= months)
        .select("ticker", "rank", "yr", "mo", "avg_close")
    )


LATEST_MONTHS_AVG_CLOSE_SQL = CURRENT_BARS_SQL + f"""
, m AS (SELECT ticker, CAST(year(trade_date) AS INT) AS yr, CAST(month(trade_date) AS INT) AS mo,
               {_exact_avg3_sql("adj_close")} AS avg_close FROM cur GROUP BY 1, 2, 3)
SELECT ticker, CAST(rank AS INT) AS rank, yr, mo, avg_close FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY yr DESC, mo DESC) AS rank FROM m) WHERE rank <= 5
"""


def monthly_ohlc(bars: DataFrame) -> DataFrame:
    """Monthly open (first bar), high, low, close (last bar), volume and bar count."""
    return _ym(bars).groupBy("ticker", "yr", "mo").agg(
        F.min_by("open", "trade_date").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "trade_date").alias("close"),
        F.sum("volume").alias("volume"),
        F.count(F.lit(1)).alias("bar_days"),
    )


MONTHLY_OHLC_SQL = CURRENT_BARS_SQL + """
SELECT ticker, CAST(year(trade_date) AS INT) AS yr, CAST(month(trade_date) AS INT) AS mo,
       arg_min_null(open, trade_date) AS open, max(high) AS high, min(low) AS low,
       arg_max_null(close, trade_date) AS close, CAST(sum(volume) AS BIGINT) AS volume, count(*) AS bar_days
FROM cur GROUP BY 1, 2, 3
"""


def top_volume_days(bars: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-volume ticker days of each year (ties by ticker, then day).

    The rank filter becomes a window group limit, so each partition sends at most ``k``
    rows per year to the shuffle and no year is gathered whole.
    """
    w = Window.partitionBy("yr").orderBy(F.desc("volume"), F.asc("ticker"), F.asc("trade_date"))
    return (
        bars.where(F.col("volume").isNotNull())
        .withColumn("yr", F.year("trade_date"))
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("yr", "rank", "ticker", "trade_date", "volume")
    )


TOP_VOLUME_DAYS_SQL = CURRENT_BARS_SQL + """
SELECT yr, CAST(rank AS INT) AS rank, ticker, trade_date, volume FROM (
  SELECT CAST(year(trade_date) AS INT) AS yr, ticker, trade_date, volume,
         row_number() OVER (PARTITION BY year(trade_date) ORDER BY volume DESC, ticker, trade_date) AS rank
  FROM cur WHERE volume IS NOT NULL) WHERE rank <= 10
"""


def yearly_close_range(bars: DataFrame) -> DataFrame:
    """Yearly highest and lowest adjusted close per ticker and the earliest day of each."""
    adj = F.col("adj_close")
    has = adj.isNotNull()
    return bars.groupBy("ticker", F.year("trade_date").alias("yr")).agg(
        F.max(adj).alias("max_adj_close"),
        F.min_by("trade_date", F.when(has, F.struct(-adj, F.col("trade_date")))).alias("max_day"),
        F.min(adj).alias("min_adj_close"),
        F.min_by("trade_date", F.when(has, F.struct(adj, F.col("trade_date")))).alias("min_day"),
    )


YEARLY_CLOSE_RANGE_SQL = CURRENT_BARS_SQL + """
, y AS (SELECT ticker, CAST(year(trade_date) AS INT) AS yr, max(adj_close) AS max_adj_close,
               min(adj_close) AS min_adj_close FROM cur GROUP BY 1, 2)
SELECT y.ticker, y.yr, y.max_adj_close,
       (SELECT min(trade_date) FROM cur c WHERE c.ticker = y.ticker AND year(c.trade_date) = y.yr
          AND c.adj_close = y.max_adj_close) AS max_day,
       y.min_adj_close,
       (SELECT min(trade_date) FROM cur c WHERE c.ticker = y.ticker AND year(c.trade_date) = y.yr
          AND c.adj_close = y.min_adj_close) AS min_day
FROM y
"""


def weekday_price_moves(bars: DataFrame, calendar: DataFrame) -> DataFrame:
    """Mean open-to-close move per (ticker, weekday name taken from the calendar by date key).

    ``calendar`` is a date dimension covering the bars' days (one row per day, so its
    size is bounded by the date range, not by the data).
    """
    keyed = bars.select("ticker", F.date_format("trade_date", "yyyyMMdd").cast("int").alias("cobdate"),
                        abs_move().alias("move"))
    days = calendar.select("cobdate", "week_day")
    joined = keyed.join(days, "cobdate", "inner")
    return joined.groupBy("ticker", "week_day").agg(
        F.count(F.lit(1)).alias("bars"), F.avg("move").alias("avg_move")
    )


WEEKDAY_PRICE_MOVES_SQL = CURRENT_BARS_SQL + """
SELECT ticker, dayname(trade_date) AS week_day, count(*) AS bars, avg(abs(close - open)) AS avg_move
FROM cur GROUP BY 1, 2
"""


def _side(bars: DataFrame, ticker: str, prefix: str, columns: dict) -> DataFrame:
    return bars.where(F.col("ticker") == F.lit(ticker)).select(
        "trade_date", *[expr.alias(f"{prefix}_{name}") for name, expr in columns.items()]
    )


def shared_trading_dates(bars: DataFrame, left: str, right: str) -> DataFrame:
    """The two tickers' close and adjusted close on each day both have a bar."""
    cols = {"close": F.col("close"), "adj_close": F.col("adj_close")}
    return _side(bars, left, "left", cols).join(_side(bars, right, "right", cols), "trade_date", "inner")


def yearly_pair_range(bars: DataFrame, left: str, right: str) -> DataFrame:
    """Yearly max and min adjusted close of both tickers over the days both traded."""
    shared = shared_trading_dates(bars, left, right)
    return shared.groupBy(F.year("trade_date").alias("yr")).agg(
        F.max("left_adj_close").alias("left_max"), F.min("left_adj_close").alias("left_min"),
        F.max("right_adj_close").alias("right_max"), F.min("right_adj_close").alias("right_min"),
    )


def joint_moves(bars: DataFrame, left: str, right: str, threshold: float = 2.0) -> DataFrame:
    """Days on which both tickers moved strictly more than ``threshold`` from open to
    close (either direction); moves are tested unrounded, then rounded to 3 places."""
    move = {"move": abs_move()}
    lhs = _side(bars, left, "left", move).where(F.col("left_move") > threshold)
    rhs = _side(bars, right, "right", move).where(F.col("right_move") > threshold)
    return lhs.join(rhs, "trade_date", "inner").select(
        "trade_date", F.round("left_move", 3).alias("left_move"), F.round("right_move", 3).alias("right_move")
    )


# The pair analyses name two tickers. Without explicit ones, the jobs take the two
# tickers with the most bar days (ties by ticker); this SQL prefix names them ``pair``.
DEFAULT_PAIR_SQL = """
, pair AS (SELECT max(CASE WHEN pos = 1 THEN ticker END) AS l, max(CASE WHEN pos = 2 THEN ticker END) AS r
           FROM (SELECT ticker, row_number() OVER (ORDER BY count(*) DESC, ticker) AS pos FROM cur GROUP BY ticker))
"""


def default_pair(bars: DataFrame) -> tuple[str, str]:
    """The two tickers with the most bar days, ties by ticker."""
    top = bars.groupBy("ticker").count().orderBy(F.desc("count"), "ticker").limit(2).collect()
    names = [r["ticker"] for r in top] + [None, None]
    return names[0], names[1]


SHARED_TRADING_DATES_SQL = CURRENT_BARS_SQL + DEFAULT_PAIR_SQL + """
SELECT a.trade_date, a.close AS left_close, a.adj_close AS left_adj_close,
       b.close AS right_close, b.adj_close AS right_adj_close
FROM cur a JOIN cur b ON a.trade_date = b.trade_date, pair
WHERE a.ticker = pair.l AND b.ticker = pair.r
"""

YEARLY_PAIR_RANGE_SQL = CURRENT_BARS_SQL + DEFAULT_PAIR_SQL + """
SELECT CAST(year(a.trade_date) AS INT) AS yr, max(a.adj_close) AS left_max, min(a.adj_close) AS left_min,
       max(b.adj_close) AS right_max, min(b.adj_close) AS right_min
FROM cur a JOIN cur b ON a.trade_date = b.trade_date, pair
WHERE a.ticker = pair.l AND b.ticker = pair.r GROUP BY 1
"""

JOINT_MOVES_SQL = CURRENT_BARS_SQL + DEFAULT_PAIR_SQL + """
SELECT a.trade_date, round(abs(a.close - a.open), 3) AS left_move, round(abs(b.close - b.open), 3) AS right_move
FROM cur a JOIN cur b ON a.trade_date = b.trade_date, pair
WHERE a.ticker = pair.l AND b.ticker = pair.r AND abs(a.close - a.open) > 2.0 AND abs(b.close - b.open) > 2.0
"""


def monthly_returns(bars: DataFrame) -> DataFrame:
    """close / open - 1 of each monthly bar (NULL when either is NULL or open is 0)."""
    ohlc = monthly_ohlc(bars)
    return ohlc.select("ticker", "yr", "mo", (safe_ratio("close", "open") - 1).alias("ret"))


def index_relative_strength(bars: DataFrame, securities: DataFrame, index_ticker: str = "^QMX") -> DataFrame:
    """Each non-index security's monthly return minus the index's return that month."""
    rets = monthly_returns(bars).where(F.col("ret").isNotNull())
    stocks = securities.where(~F.col("is_index")).select("ticker")
    index = rets.where(F.col("ticker") == F.lit(index_ticker)).select("yr", "mo", F.col("ret").alias("index_return"))
    mine = rets.join(stocks, "ticker", "left_semi")
    return mine.join(index, ["yr", "mo"], "inner").select(
        "ticker", "yr", "mo", F.col("ret").alias("ticker_return"), "index_return",
        (F.col("ret") - F.col("index_return")).alias("excess"),
    )


MONTHLY_RETURNS_SQL = CURRENT_BARS_SQL + """
, ohlc AS (SELECT ticker, CAST(year(trade_date) AS INT) AS yr, CAST(month(trade_date) AS INT) AS mo,
                  arg_min_null(open, trade_date) AS open, arg_max_null(close, trade_date) AS close FROM cur GROUP BY 1, 2, 3)
, mret AS (SELECT ticker, yr, mo, CASE WHEN open <> 0 THEN close / open - 1 END AS ret FROM ohlc)
"""

INDEX_RELATIVE_STRENGTH_SQL = MONTHLY_RETURNS_SQL + """
SELECT s.ticker, s.yr, s.mo, s.ret AS ticker_return, i.ret AS index_return, s.ret - i.ret AS excess
FROM mret s JOIN mret i ON s.yr = i.yr AND s.mo = i.mo AND i.ticker = '^QMX'
WHERE s.ticker IN (SELECT ticker FROM securities WHERE NOT is_index)
  AND s.ret IS NOT NULL AND i.ret IS NOT NULL
"""


def price_against_index(bars: DataFrame, securities: DataFrame, index_ticker: str = "^QMX") -> DataFrame:
    """Each non-index bar's adjusted close relative to the index's latest known one.

    The index is brought to each trading day first, however long its gap, so bars only
    meet one row per calendar day.
    """
    priced = bars.where(F.col("adj_close").isNotNull()).select("ticker", "trade_date", "adj_close")
    index = priced.where(F.col("ticker") == F.lit(index_ticker)).select("trade_date", "adj_close")
    stocks = priced.join(securities.where(~F.col("is_index")).select("ticker"), "ticker", "left_semi")
    days = as_of(stocks.select("trade_date").distinct(), index, "trade_date", "latest").select(
        "trade_date", F.col("latest.trade_date").alias("index_date"), F.col("latest.adj_close").alias("index_adj_close"))
    relative = F.when(F.col("index_adj_close") != 0, F.col("adj_close") / F.col("index_adj_close"))
    return stocks.join(days, "trade_date").select("ticker", "trade_date", "adj_close", "index_date", "index_adj_close", relative.alias("relative_price"))


PRICE_AGAINST_INDEX_SQL = CURRENT_BARS_SQL + """
SELECT s.ticker, s.trade_date, s.adj_close, i.trade_date AS index_date, i.adj_close AS index_adj_close,
       CASE WHEN i.adj_close <> 0 THEN s.adj_close / i.adj_close END AS relative_price
FROM (SELECT * FROM cur WHERE adj_close IS NOT NULL AND ticker IN (SELECT ticker FROM securities WHERE NOT is_index)) s
ASOF LEFT JOIN (SELECT * FROM cur WHERE adj_close IS NOT NULL AND ticker = '^QMX') i ON s.trade_date >= i.trade_date
"""


def sector_monthly_return(bars: DataFrame, securities: DataFrame) -> DataFrame:
    """Mean monthly return and contributing tickers per (sector, year, month)."""
    rets = monthly_returns(bars).where(F.col("ret").isNotNull())
    sectors = securities.where(F.col("sector").isNotNull()).select("ticker", "sector")
    return rets.join(sectors, "ticker", "inner").groupBy("sector", "yr", "mo").agg(
        F.count(F.lit(1)).alias("tickers"), F.avg("ret").alias("avg_return")
    )


SECTOR_MONTHLY_RETURN_SQL = MONTHLY_RETURNS_SQL + """
SELECT s.sector, m.yr, m.mo, count(*) AS tickers, avg(m.ret) AS avg_return
FROM mret m JOIN securities s ON m.ticker = s.ticker
WHERE s.sector IS NOT NULL AND m.ret IS NOT NULL GROUP BY 1, 2, 3
"""


def monthly_vwap(bars: DataFrame) -> DataFrame:
    """Volume-weighted mean close per (ticker, month) over bars with a close and volume > 0."""
    counted = F.col("close").isNotNull() & (F.col("volume") > 0)
    vol = F.sum(F.when(counted, F.col("volume")))
    return _ym(bars).groupBy("ticker", "yr", "mo").agg(
        (F.sum(F.when(counted, F.col("close") * F.col("volume"))) / vol).alias("vwap"),
        F.coalesce(vol, F.lit(0)).cast("bigint").alias("volume"),
    )


MONTHLY_VWAP_SQL = CURRENT_BARS_SQL + """
SELECT ticker, CAST(year(trade_date) AS INT) AS yr, CAST(month(trade_date) AS INT) AS mo,
       sum(close * volume) FILTER (WHERE close IS NOT NULL AND volume > 0)
         / sum(volume) FILTER (WHERE close IS NOT NULL AND volume > 0) AS vwap,
       CAST(coalesce(sum(volume) FILTER (WHERE close IS NOT NULL AND volume > 0), 0) AS BIGINT) AS volume
FROM cur GROUP BY 1, 2, 3
"""


def market_breadth(bars: DataFrame, securities: DataFrame) -> DataFrame:
    """Per day: bars of non-index tickers that rose, fell, stayed flat or are unknown."""
    indexes = securities.where(F.col("is_index")).select("ticker")
    stocks = bars.join(indexes, "ticker", "left_anti")
    o, c = F.col("open"), F.col("close")
    return stocks.groupBy("trade_date").agg(
        F.count(F.lit(1)).alias("bars"),
        F.count(F.when(c > o, True)).alias("advancers"),
        F.count(F.when(c < o, True)).alias("decliners"),
        F.count(F.when(c == o, True)).alias("unchanged"),
        F.count(F.when(o.isNull() | c.isNull(), True)).alias("unknown"),
    )


MARKET_BREADTH_SQL = CURRENT_BARS_SQL + """
SELECT trade_date, count(*) AS bars, count(*) FILTER (WHERE close > open) AS advancers,
       count(*) FILTER (WHERE close < open) AS decliners, count(*) FILTER (WHERE close = open) AS unchanged,
       count(*) FILTER (WHERE open IS NULL OR close IS NULL) AS unknown
FROM cur WHERE ticker NOT IN (SELECT ticker FROM securities WHERE is_index AND ticker IS NOT NULL)
GROUP BY trade_date
"""


def listing_span_check(quote_bars: DataFrame, securities: DataFrame) -> DataFrame:
    """Tickers with delivered days outside their listing period, or unknown to the master."""
    days = quote_bars.select("ticker", F.to_date("date").alias("d")).distinct()
    sec = securities.select("ticker", "listed_on", "delisted_on", F.lit(True).alias("known"))
    joined = days.join(sec, "ticker", "left")
    outside = F.col("known") & (
        (F.col("d") < F.col("listed_on")) | (F.col("delisted_on").isNotNull() & (F.col("d") > F.col("delisted_on")))
    )
    per_ticker = joined.groupBy("ticker").agg(
        F.max(F.col("known").isNull()).alias("unknown"),
        F.count(F.when(outside, True)).alias("bars_outside"),
    )
    return per_ticker.where(F.col("unknown") | (F.col("bars_outside") > 0))


LISTING_SPAN_CHECK_SQL = """
WITH d AS (SELECT DISTINCT ticker, CAST(date AS DATE) AS d FROM quote_bars),
     j AS (SELECT d.ticker, d.d, s.ticker IS NULL AS unknown,
                  s.ticker IS NOT NULL AND (d.d < s.listed_on OR (s.delisted_on IS NOT NULL AND d.d > s.delisted_on))
                    AS outside
           FROM d LEFT JOIN securities s ON d.ticker = s.ticker)
SELECT ticker, bool_or(unknown) AS unknown, count(*) FILTER (WHERE outside) AS bars_outside
FROM j GROUP BY ticker HAVING bool_or(unknown) OR count(*) FILTER (WHERE outside) > 0
"""


def approx_median_close(bars: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median of non-NULL adjusted closes per (ticker, year), with exact n."""
    valid = bars.where(F.col("adj_close").isNotNull())
    return valid.groupBy("ticker", F.year("trade_date").alias("yr")).agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("adj_close", 0.5, accuracy).alias("median_close")
    )


def price_range_slice(quote_bars: DataFrame, tickers: list[str] | DataFrame, start: str, end: str) -> DataFrame:
    """Current bars of the chosen tickers with trade_date in [start, end], both included.

    ``tickers`` is a list (pushed to the Parquet scan as an IN filter) or a one-column
    DataFrame of tickers (applied as a semi-join, so a long list never goes through the
    driver). The day range is applied to the raw deliveries as a predicate on the stored
    ``date`` column, so it reaches the scan too; the current bar of a (ticker, day) only
    depends on that day's deliveries.
    """
    lo = F.to_timestamp_ntz(F.lit(start))
    hi = F.to_timestamp_ntz(F.date_add(F.to_date(F.lit(end)), 1).cast("string"))
    wanted = quote_bars.where((F.col("date") >= lo) & (F.col("date") < hi))
    if isinstance(tickers, DataFrame):
        wanted = wanted.join(tickers.select("ticker").distinct(), "ticker", "left_semi")
    else:
        wanted = wanted.where(F.col("ticker").isin(*tickers))
    return current_bars(wanted).select(*BAR_COLUMNS)


# Default slice of the price_range_slice job: every security's ticker, calendar 2019.
PRICE_RANGE_SLICE_SQL = CURRENT_BARS_SQL + """
SELECT ticker, trade_date, open, high, low, close, adj_close, volume, request_id, fetched_at FROM cur
WHERE ticker IN (SELECT ticker FROM securities WHERE ticker IS NOT NULL)
  AND trade_date BETWEEN DATE '2019-01-01' AND DATE '2019-12-31'
"""
