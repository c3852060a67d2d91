"""Per-ticker time-series measures over the current bars: returns, moving averages,
drawdowns, correlations and adjustment jumps.

Windows are partitioned by ticker (or ticker and year) and ordered by trade_date. A
partition holds at most one row per trading day of one ticker, because the input is
the current bars, so its size is bounded by the calendar, not by the data volume.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from batchmart.functions.columns import abs_move, safe_ratio
from batchmart.operators.bars import CURRENT_BARS_SQL, DEFAULT_PAIR_SQL
from batchmart.operators.pairs import co_occurrence_counts

def _by_ticker():
    return Window.partitionBy("ticker").orderBy("trade_date")


def daily_returns(bars: DataFrame) -> DataFrame:
    """Close-to-close return against the ticker's previous bar."""
    prev = F.lag("close").over(_by_ticker())
    return bars.select("ticker", "trade_date", "close", prev.alias("prev_close")).withColumn(
        "ret", safe_ratio("close", "prev_close") - 1
    )


DAILY_RETURNS_SQL = CURRENT_BARS_SQL + """
, r AS (SELECT ticker, trade_date, close, lag(close) OVER (PARTITION BY ticker ORDER BY trade_date) AS prev_close
        FROM cur)
SELECT ticker, trade_date, close, prev_close, CASE WHEN prev_close <> 0 THEN close / prev_close - 1 END AS ret FROM r
"""


def moving_avg_close(bars: DataFrame, n: int = 20) -> DataFrame:
    """Trailing mean of the non-NULL adjusted closes over the last ``n`` bars (NULL until
    the ticker has ``n`` bars)."""
    frame = _by_ticker().rowsBetween(-(n - 1), Window.currentRow)
    return bars.select(
        "ticker", "trade_date", "adj_close",
        F.when(F.row_number().over(_by_ticker()) >= n, F.avg("adj_close").over(frame)).alias("ma20"),
    )


MOVING_AVG_CLOSE_SQL = CURRENT_BARS_SQL + """
SELECT ticker, trade_date, adj_close,
       CASE WHEN row_number() OVER (PARTITION BY ticker ORDER BY trade_date) >= 20
            THEN avg(adj_close) OVER (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
       END AS ma20
FROM cur
"""


def _ema_one_ticker(pdf: pd.DataFrame, alpha: float) -> pd.DataFrame:
    pdf = pdf.sort_values("trade_date")
    close = pdf["adj_close"].astype("float64")
    # adjust=False is the recursive form; ignore_na=True lets a NULL bar keep the
    # previous value, and bars before the first value stay NULL.
    ema = close.ewm(alpha=alpha, adjust=False, ignore_na=True).mean()
    return pd.DataFrame({
        "ticker": pdf["ticker"].to_numpy(), "trade_date": pdf["trade_date"].to_numpy(),
        "adj_close": close.to_numpy(), "ema": ema.to_numpy(),
    })


def ema_close(bars: DataFrame, alpha: float = 2 / 21) -> DataFrame:
    """Exponential moving average of the adjusted close, bar by bar.

    The recursion ``ema = alpha * x + (1 - alpha) * previous`` has no closed form that
    stays numerically safe over long histories, so each ticker's bars are folded in
    order by a grouped pandas function (a vectorised exponential filter, no per-row
    Python). A group is one ticker's current bars, at most one per trading day, so its
    size is bounded by the calendar whatever the data volume.
    """
    return bars.select("ticker", "trade_date", "adj_close").groupBy("ticker").applyInPandas(
        lambda pdf: _ema_one_ticker(pdf, alpha),
        schema="ticker string, trade_date date, adj_close double, ema double",
    )


def _drawdown():
    """Fall of the adjusted close from its highest value so far in the ticker's year."""
    so_far = Window.partitionBy("ticker", "yr").orderBy("trade_date").rowsBetween(Window.unboundedPreceding, 0)
    return 1 - safe_ratio("adj_close", F.max("adj_close").over(so_far))


def max_drawdown(bars: DataFrame) -> DataFrame:
    """Largest fall from the running peak of the adjusted close within each ticker-year."""
    valid = bars.where(F.col("adj_close").isNotNull()).withColumn("yr", F.year("trade_date"))
    return valid.withColumn("drawdown", _drawdown()).groupBy("ticker", "yr").agg(
        F.count(F.lit(1)).alias("bars"), F.max("drawdown").alias("max_drawdown")
    )


MAX_DRAWDOWN_SQL = CURRENT_BARS_SQL + """
, v AS (SELECT ticker, CAST(year(trade_date) AS INT) AS yr, trade_date, adj_close FROM cur WHERE adj_close IS NOT NULL)
, d AS (SELECT *, max(adj_close) OVER (PARTITION BY ticker, yr ORDER BY trade_date
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak FROM v)
SELECT ticker, yr, count(*) AS bars, max(CASE WHEN peak <> 0 THEN 1 - adj_close / peak END) AS max_drawdown
FROM d GROUP BY 1, 2
"""


def yearly_risk_report(bars: DataFrame, securities: DataFrame, index_ticker: str = "^QMX") -> DataFrame:
    """Per security (indexes left out) and year: return of the adjusted close, volatility
    of daily returns, their slope on the index's returns of the same days, and largest fall.

    A measure is NULL where its days are too few: no non-NULL adjusted close for the
    return, fewer than two returns for the volatility, fewer than two different returns
    of the index for the slope.
    """
    days = bars.select("ticker", "trade_date", "adj_close", safe_ratio("close", F.lag("close").over(_by_ticker())).alias("growth"))
    days = days.select("ticker", "trade_date", F.year("trade_date").alias("yr"), "adj_close", (F.col("growth") - 1).alias("ret"))
    index = days.where(F.col("ticker") == index_ticker).select("trade_date", F.col("ret").alias("index_ret"))
    own = days.join(securities.where(~F.col("is_index")).select("ticker"), "ticker", "left_semi")
    both = own.withColumn("drawdown", _drawdown()).join(index, "trade_date", "left")
    shared = F.when(F.col("ret").isNotNull(), F.col("index_ret"))
    priced = F.when(F.col("adj_close").isNotNull(), F.col("trade_date"))
    return both.groupBy("ticker", "yr").agg(
        F.count(F.lit(1)).alias("bars"),
        (safe_ratio(F.max_by("adj_close", priced), F.min_by("adj_close", priced)) - 1).alias("year_return"),
        F.when(F.count("ret") >= 2, F.stddev_samp("ret")).alias("volatility"),
        F.when(F.min(shared) < F.max(shared), F.regr_slope("ret", "index_ret")).alias("beta"),
        F.max("drawdown").alias("max_drawdown"),
    )


YEARLY_RISK_REPORT_SQL = CURRENT_BARS_SQL + """
, r AS (SELECT ticker, trade_date, CAST(year(trade_date) AS INT) AS yr, adj_close,
               CASE WHEN lag(close) OVER w <> 0 THEN close / lag(close) OVER w - 1 END AS ret
        FROM cur WINDOW w AS (PARTITION BY ticker ORDER BY trade_date))
, d AS (SELECT *, max(adj_close) OVER (PARTITION BY ticker, yr ORDER BY trade_date) AS peak FROM r)
, j AS (SELECT d.*, CASE WHEN d.ret IS NOT NULL THEN i.ret END AS x
        FROM d LEFT JOIN r i ON i.ticker = '^QMX' AND i.trade_date = d.trade_date
        WHERE d.ticker IN (SELECT ticker FROM securities WHERE NOT is_index))
SELECT ticker, yr, count(*) AS bars,
       CASE WHEN arg_min(adj_close, trade_date) FILTER (WHERE adj_close IS NOT NULL) <> 0
            THEN arg_max(adj_close, trade_date) FILTER (WHERE adj_close IS NOT NULL)
                 / arg_min(adj_close, trade_date) FILTER (WHERE adj_close IS NOT NULL) - 1 END AS year_return,
       stddev_samp(ret) AS volatility, CASE WHEN min(x) < max(x) THEN regr_slope(ret, x) END AS beta,
       max(CASE WHEN peak <> 0 THEN 1 - adj_close / peak END) AS max_drawdown
FROM j GROUP BY ticker, yr
"""


def return_correlation(bars: DataFrame, left: str, right: str) -> DataFrame:
    """Yearly Pearson correlation of two tickers' daily returns over days both have one."""
    rets = daily_returns(bars.where(F.col("ticker").isin(left, right))).where(F.col("ret").isNotNull())
    lhs = rets.where(F.col("ticker") == left).select("trade_date", F.col("ret").alias("x"))
    rhs = rets.where(F.col("ticker") == right).select("trade_date", F.col("ret").alias("y"))
    both = lhs.join(rhs, "trade_date").withColumn("yr", F.year("trade_date"))
    stats = both.groupBy("yr").agg(
        F.count(F.lit(1)).alias("n_days"), F.corr("x", "y").alias("c"),
        F.var_pop("x").alias("vx"), F.var_pop("y").alias("vy"),
    )
    return stats.select(
        "yr", "n_days",
        F.when((F.col("n_days") >= 2) & (F.col("vx") > 0) & (F.col("vy") > 0), F.col("c")).alias("corr"),
    )


RETURN_CORRELATION_SQL = CURRENT_BARS_SQL + DEFAULT_PAIR_SQL + """
, r AS (SELECT ticker, trade_date,
               CASE WHEN lag(close) OVER w <> 0 THEN close / lag(close) OVER w - 1 END AS ret
        FROM cur WINDOW w AS (PARTITION BY ticker ORDER BY trade_date))
, j AS (SELECT CAST(year(a.trade_date) AS INT) AS yr, a.ret AS x, b.ret AS y
        FROM r a JOIN r b ON a.trade_date = b.trade_date, pair
        WHERE a.ticker = pair.l AND b.ticker = pair.r AND a.ret IS NOT NULL AND b.ret IS NOT NULL)
SELECT yr, count(*) AS n_days,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS corr
FROM j GROUP BY yr
"""


def adjustment_events(bars: DataFrame, tolerance: float = 0.0005) -> DataFrame:
    """Bars whose adjusted-to-raw close ratio differs from the previous known ratio by
    more than ``tolerance`` (relative), marking dividends or mixed adjustment bases."""
    ratio = bars.select("ticker", "trade_date", safe_ratio("adj_close", "close").alias("ratio"))
    prev = F.last("ratio", ignorenulls=True).over(_by_ticker().rowsBetween(Window.unboundedPreceding, -1))
    with_prev = ratio.withColumn("prev_ratio", prev).withColumn("factor", safe_ratio("ratio", "prev_ratio"))
    return with_prev.where(
        F.col("ratio").isNotNull() & F.col("prev_ratio").isNotNull() & (F.abs(F.col("factor") - 1) > tolerance)
    ).select("ticker", "trade_date", "prev_ratio", "ratio", "factor")


ADJUSTMENT_EVENTS_SQL = CURRENT_BARS_SQL + """
, r AS (SELECT ticker, trade_date, CASE WHEN close <> 0 THEN adj_close / close END AS ratio FROM cur)
, p AS (SELECT *, last_value(ratio IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY trade_date
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_ratio FROM r)
SELECT ticker, trade_date, prev_ratio, ratio, ratio / prev_ratio AS factor FROM p
WHERE ratio IS NOT NULL AND prev_ratio IS NOT NULL AND prev_ratio <> 0 AND abs(ratio / prev_ratio - 1) > 0.0005
"""


def largest_daily_moves(bars: DataFrame, k: int = 10) -> DataFrame:
    """Each ticker's ``k`` largest open-to-close moves, ties by earlier day."""
    moves = bars.select("ticker", "trade_date", abs_move().alias("move")).where(F.col("move").isNotNull())
    w = Window.partitionBy("ticker").orderBy(F.desc("move"), F.asc("trade_date"))
    return moves.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "ticker", "rank", "trade_date", "move"
    )


LARGEST_DAILY_MOVES_SQL = CURRENT_BARS_SQL + """
SELECT ticker, CAST(rank AS INT) AS rank, trade_date, move FROM (
  SELECT ticker, trade_date, abs(close - open) AS move,
         row_number() OVER (PARTITION BY ticker ORDER BY abs(close - open) DESC, trade_date) AS rank
  FROM cur WHERE abs(close - open) IS NOT NULL) WHERE rank <= 10
"""


def approx_return_quantiles(bars: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 5th and 95th percentile of daily returns per (ticker, year), exact n."""
    rets = daily_returns(bars).where(F.col("ret").isNotNull())
    q = rets.groupBy("ticker", F.year("trade_date").alias("yr")).agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("ret", [0.05, 0.95], accuracy).alias("q")
    )
    return q.select("ticker", "yr", "n", F.col("q")[0].alias("p05"), F.col("q")[1].alias("p95"))


def joint_moves_all_pairs(bars: DataFrame, threshold: float = 2.0) -> DataFrame:
    """For every unordered ticker pair, the days on which both moved more than ``threshold``."""
    big = bars.where(abs_move() > threshold).select("trade_date", "ticker")
    pairs = co_occurrence_counts(big, "trade_date", "ticker")
    return pairs.select(
        F.col("item_a").alias("ticker_a"), F.col("item_b").alias("ticker_b"), F.col("together").alias("joint_days")
    )


JOINT_MOVES_ALL_PAIRS_SQL = CURRENT_BARS_SQL + """
, b AS (SELECT ticker, trade_date FROM cur WHERE abs(close - open) > 2.0)
SELECT x.ticker AS ticker_a, y.ticker AS ticker_b, count(*) AS joint_days
FROM b x JOIN b y ON x.trade_date = y.trade_date AND x.ticker < y.ticker GROUP BY 1, 2
"""
