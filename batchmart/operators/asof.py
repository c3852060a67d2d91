"""As-of join: each row meets the latest known value at or before its own time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def as_of(rows: DataFrame, known: DataFrame, at: str, found: str, by: Sequence[str] = ()) -> DataFrame:
    """``rows`` with ``found``: the row of ``known`` that is latest at or before ``at``, as a
    struct, or NULL if there is none.

    Both sides have the columns ``by`` and ``at``. They are put under one another and
    sorted together, so a gap of any length costs nothing and no row meets more than one.
    Of known rows with the same ``at`` the greatest counts. Rows with a NULL ``at`` find
    nothing. Each ``by`` group is sorted in one task; without ``by`` that is everything,
    which suits rows as few as calendar days.
    """
    keys = [*by, at]
    other = known.where(F.col(at).isNotNull()).groupBy(*keys).agg(F.max(F.struct(*known.columns)).alias("_known"))
    both = other.select(*keys, "_known", F.lit(None).cast(rows.select(F.struct(*rows.columns)).schema[0].dataType).alias("_row")).unionByName(
        rows.select(*keys, F.lit(None).cast(other.schema["_known"].dataType).alias("_known"), F.struct(*rows.columns).alias("_row")))
    earlier = Window.partitionBy(*by).orderBy(F.asc_nulls_first(at), F.col("_row").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    return both.withColumn("_known", F.last("_known", ignorenulls=True).over(earlier)).where("_row IS NOT NULL").select("_row.*", F.col("_known").alias(found))
