"""Bring a stored bar table up to date by fetching only the days it lacks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchmart.operators.asof import as_of
from batchmart.operators.bars import current_bars
from batchmart.operators.coverage import missing_ranges
from batchmart.session import ensure_checkpoint_dir
from batchmart.sinks.tables import append_by_name


def catch_up(wanted: DataFrame, loaded: DataFrame, fetch: Callable[[DataFrame], DataFrame], bar_table: str, report_path: str) -> DataFrame:
    """Fetch the ``wanted`` days that aren't ``loaded``, append their bars and report.

    ``wanted`` and ``loaded`` have ticker, start_day and end_day. ``fetch`` gets the missing
    windows in that form and returns the provider's bars, such as
    ``lambda windows: fetch_price_history(windows, provider)``. Returns one row per
    window: ticker, start_date, end_date, n_days and rows_added, which also go to the
    reports stored at ``report_path``.
    """
    ensure_checkpoint_dir(wanted.sparkSession)
    windows = missing_ranges(wanted, loaded).checkpoint()
    bars = current_bars(fetch(windows)).checkpoint()
    append_by_name(bars, bar_table)
    placed = as_of(bars.select("ticker", F.col("trade_date").alias("start_day")), windows, "start_day", "window", by=["ticker"])
    added = placed.groupBy("ticker", F.col("window.start_day").alias("start_day")).agg(F.count("*").alias("rows_added"))
    report = windows.join(added, ["ticker", "start_day"], "left").select(
        "ticker", F.col("start_day").alias("start_date"), F.col("end_day").alias("end_date"),
        (F.datediff("end_day", "start_day") + 1).cast("long").alias("n_days"), F.coalesce("rows_added", F.lit(0)).alias("rows_added"),
    ).checkpoint()
    report.write.mode("append").parquet(report_path)
    return report
