"""Which requested days are still to be fetched, as few date ranges as possible."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _edges(ranges: DataFrame, wanted: int, loaded: int) -> DataFrame:
    """Two rows for each range (ticker, start_day, end_day): where it begins to count and
    where it no longer does."""
    edge = lambda day, sign: F.struct(day.alias("day"), F.lit(sign * wanted).alias("wanted"), F.lit(sign * loaded).alias("loaded"))
    return ranges.select("ticker", F.explode(F.array(edge(F.col("start_day"), 1), edge(F.date_add("end_day", 1), -1))).alias("edge")).select("ticker", "edge.*")


def missing_ranges(wanted: DataFrame, loaded: DataFrame) -> DataFrame:
    """The days in ``wanted`` ranges that no ``loaded`` range covers, as unbroken runs:
    ticker, start_day, end_day (both included).

    Ranges may overlap, touch or repeat; a range that ends before it starts covers
    nothing. Beginnings and ends are counted per ticker and day before a ticker's days
    are put in order, so a ticker never has more rows to sort than days.
    """
    right_way = F.col("end_day") >= F.col("start_day")
    edges = _edges(wanted.where(right_way), 1, 0).union(_edges(loaded.where(right_way), 0, 1))
    days = edges.groupBy("ticker", "day").agg(F.sum("wanted").alias("wanted"), F.sum("loaded").alias("loaded"))
    by_day = Window.partitionBy("ticker").orderBy("day")
    open_ranges = lambda name: F.sum(name).over(by_day.rowsBetween(Window.unboundedPreceding, 0))
    stretches = days.select("ticker", "day", ((open_ranges("wanted") > 0) & (open_ranges("loaded") == 0)).alias("missing"))
    # Where missing begins or ends; a stretch lasts until the next such day.
    turns = stretches.withColumn("before", F.coalesce(F.lag("missing").over(by_day), F.lit(False))).where("missing <> before")
    return turns.withColumn("next", F.lead("day").over(by_day)).where("missing").select("ticker", F.col("day").alias("start_day"), F.date_sub("next", 1).alias("end_day"))
