"""Price jobs: each reads the stored provider tables under ``data_dir`` and returns a result.

Analyses start from the current bars (latest fetch per ticker and day, NaN as NULL).
Pair analyses default to the two tickers with the most bar days.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchmart.operators import bars as B
from batchmart.operators import deliveries as D
from batchmart.operators import forecast, funds, series
from batchmart.operators.calendar import date_dimension as calendar_dimension
from batchmart.schemas import BARS
from batchmart.session import run_folder
from batchmart.sources.tables import read_table
from batchmart.streaming import state


def _quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "quote_bars")


def _bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.current_bars(_quotes(spark, data_dir))


def _pair(bars: DataFrame, left: str | None, right: str | None) -> tuple[str, str]:
    if left is None or right is None:
        default_left, default_right = B.default_pair(bars)
        left, right = left or default_left, right or default_right
    return left, right


def upsert_daily_close(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """Merge the deliveries into the bar table at ``table_root`` (keyed by ticker and
    trading day, a later fetch replacing an earlier one) and return the new version.

    Each merge writes a new version folder next to the previous ones, so the stored
    table is never read and overwritten by the same query; rerunning with the same
    deliveries yields the same rows.
    """
    root = table_root or run_folder(spark, "daily_bars")
    found = state.versions(spark, root)
    stored = state.read_latest(spark, root, BARS)
    merged = B.merge_bars(stored, _quotes(spark, data_dir))
    state.write_version(merged, root, (found[-1] + 1) if found else 0)
    return state.read_latest(spark, root, BARS)


def run_load_requests(spark: SparkSession, data_dir: str, table_root: str | None = None, report_path: str | None = None) -> DataFrame:
    """Apply every delivered reply to the bar table at ``table_root``, and store and return
    a report of what each load request added, replaced and changed."""
    upsert_daily_close(spark, data_dir, table_root)
    path = report_path or run_folder(spark, "applied_requests")
    D.applied_requests(read_table(spark, data_dir, "load_requests"), _quotes(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def normalize_quote_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.normalize_quote_bars(_quotes(spark, data_dir))


def validate_quote_bars(spark: SparkSession, data_dir: str, quarantine_path: str | None = None,
                        good_path: str | None = None) -> DataFrame:
    """Write the bars that break no rule to one table for later jobs, and the others, with
    the first rule broken, to a quarantine table, which is returned."""
    good, bad = D.validate_quote_bars(_quotes(spark, data_dir))
    path = quarantine_path or run_folder(spark, "quote_bar_quarantine")
    good.write.mode("overwrite").parquet(good_path or run_folder(spark, "quote_bars_good"))
    bad.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def dedupe_quote_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.dedupe_quote_bars(_quotes(spark, data_dir))


def monthly_avg_close(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.monthly_avg_close(_bars(spark, data_dir))


def yearly_avg_close(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.yearly_avg_close(_bars(spark, data_dir))


def quarterly_avg_close(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.quarterly_avg_close(_bars(spark, data_dir))


def latest_months_avg_close(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.latest_months_avg_close(_bars(spark, data_dir))


def monthly_ohlc(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.monthly_ohlc(_bars(spark, data_dir))


def top_volume_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.top_volume_days(_bars(spark, data_dir))


def yearly_close_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.yearly_close_range(_bars(spark, data_dir))


def weekday_price_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean move per ticker and weekday, the weekday taken from a calendar dimension built
    over the bars' date span (its size is bounded by that span)."""
    bars = _bars(spark, data_dir)
    day = F.to_date("date")
    span = _quotes(spark, data_dir).agg(F.min(day).alias("lo"), F.max(day).alias("hi")).first()
    if span["lo"] is None:
        return B.weekday_price_moves(bars, calendar_dimension(spark, "2000-01-01", "2000-01-01").limit(0))
    return B.weekday_price_moves(bars, calendar_dimension(spark, span["lo"], span["hi"]))


def index_relative_strength(spark: SparkSession, data_dir: str, index_ticker: str = "^QMX") -> DataFrame:
    return B.index_relative_strength(_bars(spark, data_dir), read_table(spark, data_dir, "securities"), index_ticker)


def price_against_index(spark: SparkSession, data_dir: str, index_ticker: str = "^QMX") -> DataFrame:
    """Every security's price relative to the index, bridging days on which the index has none."""
    return B.price_against_index(_bars(spark, data_dir), read_table(spark, data_dir, "securities"), index_ticker)


def sector_monthly_return(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.sector_monthly_return(_bars(spark, data_dir), read_table(spark, data_dir, "securities"))


def monthly_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.monthly_vwap(_bars(spark, data_dir))


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.market_breadth(_bars(spark, data_dir), read_table(spark, data_dir, "securities"))


def listing_span_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.listing_span_check(_quotes(spark, data_dir), read_table(spark, data_dir, "securities"))


def approx_median_close(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.approx_median_close(_bars(spark, data_dir))


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.approx_return_quantiles(_bars(spark, data_dir))


def shared_trading_dates(spark: SparkSession, data_dir: str, left: str | None = None,
                         right: str | None = None) -> DataFrame:
    bars = _bars(spark, data_dir)
    return B.shared_trading_dates(bars, *_pair(bars, left, right))


def yearly_pair_range(spark: SparkSession, data_dir: str, left: str | None = None,
                      right: str | None = None) -> DataFrame:
    bars = _bars(spark, data_dir)
    return B.yearly_pair_range(bars, *_pair(bars, left, right))


def joint_moves(spark: SparkSession, data_dir: str, left: str | None = None, right: str | None = None,
                threshold: float = 2.0) -> DataFrame:
    bars = _bars(spark, data_dir)
    return B.joint_moves(bars, *_pair(bars, left, right), threshold)


def return_correlation(spark: SparkSession, data_dir: str, left: str | None = None,
                       right: str | None = None) -> DataFrame:
    bars = _bars(spark, data_dir)
    return series.return_correlation(bars, *_pair(bars, left, right))


def price_range_slice(spark: SparkSession, data_dir: str, tickers: list[str] | None = None,
                      start: str = "2019-01-01", end: str = "2019-12-31") -> DataFrame:
    """Current bars of ``tickers`` (default: every ticker in the security master) in [start, end]."""
    chosen = read_table(spark, data_dir, "securities").select("ticker") if tickers is None else tickers
    return B.price_range_slice(_quotes(spark, data_dir), chosen, start, end)


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.daily_returns(_bars(spark, data_dir))


def moving_avg_close(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.moving_avg_close(_bars(spark, data_dir))


def ema_close(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.ema_close(_bars(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.max_drawdown(_bars(spark, data_dir))


def adjustment_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.adjustment_events(_bars(spark, data_dir))


def largest_daily_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.largest_daily_moves(_bars(spark, data_dir))


def joint_moves_all_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.joint_moves_all_pairs(_bars(spark, data_dir))


def ticker_coverage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.ticker_coverage_summary(_quotes(spark, data_dir))


def missing_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.missing_trading_days(_quotes(spark, data_dir))


def failed_load_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.failed_load_windows(read_table(spark, data_dir, "load_requests"))


def parse_load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.parse_load_requests(read_table(spark, data_dir, "load_requests"), read_table(spark, data_dir, "securities"))


def load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.load_report(read_table(spark, data_dir, "load_requests"), _quotes(spark, data_dir))


def ticker_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.ticker_clusters(_bars(spark, data_dir))


def volatility_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.volatility_forecast(_bars(spark, data_dir))


def price_study(spark: SparkSession, data_dir: str, left: str | None = None, right: str | None = None,
                threshold: float = 2.0) -> DataFrame:
    """The whole two-security study in one long result: monthly and yearly average
    adjusted closes of both tickers, their joint moves and their yearly ranges.

    Columns: section, ticker, yr, mo, trade_date, value_1, value_2, value_3, value_4;
    each section documents which value columns it fills.
    """
    bars = _bars(spark, data_dir)
    left, right = _pair(bars, left, right)
    pair_bars = bars.where(F.col("ticker").isin(left, right))
    null = F.lit(None)
    monthly = B.monthly_avg_close(pair_bars).select(
        F.lit("monthly_avg_close").alias("section"), "ticker", "yr", "mo", null.cast("date").alias("trade_date"),
        F.col("avg_close").alias("value_1"), null.cast("double").alias("value_2"),
        null.cast("double").alias("value_3"), null.cast("double").alias("value_4"))
    yearly = B.yearly_avg_close(pair_bars).select(
        F.lit("yearly_avg_close").alias("section"), "ticker", "yr", null.cast("int").alias("mo"),
        null.cast("date").alias("trade_date"), F.col("avg_close").alias("value_1"),
        null.cast("double").alias("value_2"), null.cast("double").alias("value_3"), null.cast("double").alias("value_4"))
    moves = B.joint_moves(bars, left, right, threshold).select(
        F.lit("joint_moves").alias("section"), F.lit(f"{left}|{right}").alias("ticker"),
        F.year("trade_date").alias("yr"), F.month("trade_date").alias("mo"), "trade_date",
        F.col("left_move").alias("value_1"), F.col("right_move").alias("value_2"),
        null.cast("double").alias("value_3"), null.cast("double").alias("value_4"))
    ranges = B.yearly_pair_range(bars, left, right).select(
        F.lit("yearly_pair_range").alias("section"), F.lit(f"{left}|{right}").alias("ticker"), "yr",
        null.cast("int").alias("mo"), null.cast("date").alias("trade_date"),
        F.col("left_max").alias("value_1"), F.col("left_min").alias("value_2"),
        F.col("right_max").alias("value_3"), F.col("right_min").alias("value_4"))
    return reduce(DataFrame.unionByName, [monthly, yearly, moves, ranges])


def date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The calendar table over the span of the delivered bars' days."""
    span = _quotes(spark, data_dir).agg(F.min(F.to_date("date")).alias("lo"), F.max(F.to_date("date")).alias("hi")).first()
    if span["lo"] is None:
        return calendar_dimension(spark, "2000-01-01", "2000-01-01").limit(0)
    return calendar_dimension(spark, span["lo"], span["hi"])


def yearly_risk_report(spark: SparkSession, data_dir: str, index_ticker: str = "^QMX") -> DataFrame:
    return series.yearly_risk_report(_bars(spark, data_dir), read_table(spark, data_dir, "securities"), index_ticker)


def lookalike_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of funds whose daily returns have a correlation of at least 0.95."""
    return funds.lookalike_funds(read_table(spark, data_dir, "fund_prices"))
