"""Scalar column expressions: rounding, exact averages, calendar parts and keys.

All are JVM-side built-ins, so they stay inside whole-stage code generation.
Spark's ``round`` rounds half away from zero (``bround`` would round half to even).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from batchmart.schemas import MONEY_SUM


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL; every other value, NULL included, is kept."""
    c = col(c)
    return F.when(~F.isnan(c), c)


def money_sum(c: str | Column) -> Column:
    """Exact sum of DECIMAL(18,2) money, as DECIMAL(28,2); NULL when every value is NULL."""
    return F.sum(col(c)).cast(MONEY_SUM)


def exact_avg_3(c: str | Column) -> Column:
    """Mean of the non-NULL values read as decimals with 6 places, rounded half away
    from zero to 3 places and returned as a double; NULL if all are NULL.

    Averaging decimals instead of doubles makes the result independent of the order in
    which partial sums are combined, so it is the same on any partitioning.
    """
    return F.round(F.avg(col(c).cast("decimal(18,6)")), 3).cast("double")


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den, NULL when either is NULL or den is 0 (never a division error)."""
    num, den = col(num), col(den)
    return F.when(den != 0, num / den)


def abs_move(open_: str | Column = "open", close: str | Column = "close") -> Column:
    """Size of the open-to-close move, in double precision."""
    return F.abs(col(close) - col(open_))


def weekday_name(d: str | Column) -> Column:
    """Full English weekday name, e.g. 'Tuesday'."""
    return F.date_format(col(d), "EEEE")


def date_key_int(d: str | Column) -> Column:
    """Integer yyyymmdd key of a date or timestamp."""
    return F.date_format(col(d), "yyyyMMdd").cast("int")


def date_key_text(d: str | Column) -> Column:
    """Text 'yyyyMMdd' key of a date or timestamp."""
    return F.date_format(col(d), "yyyyMMdd")
