"""Small helpers for jobs that decide which documents stay."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchmart.session import run_folder



def free_name(docs: DataFrame, name: str) -> str:
    """The name, with underscores added until no column of ``docs`` has it."""
    while name.lower() in map(str.lower, docs.columns):
        name += "_"
    return name


def numbered(docs: DataFrame, *columns: str) -> DataFrame:
    """The given columns with a row number, which tells repeated rows apart within one pass."""
    return docs.select(*columns, F.monotonically_increasing_id().alias("row"))


def stored(frame: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """The frame written as Parquet to the shared folder and read again, for large results
    that several steps use: it cuts lineage like a checkpoint and is compressed."""
    folder = run_folder(frame.sparkSession, name)
    frame.write.parquet(folder, compression=compression)
    return frame.sparkSession.read.parquet(folder)


def lasting_rows(docs: DataFrame) -> DataFrame:
    """The documents, all their columns, with a row number that later passes see again. It
    is the last column, under a name that the documents don't use."""
    return stored(docs.withColumn(free_name(docs, "__row"), F.monotonically_increasing_id()), "rows", "zstd")


def without(rows: DataFrame, gone: DataFrame) -> DataFrame:
    """The documents of ``lasting_rows`` whose number isn't a ``row`` of ``gone``.

    Ids don't decide, since several documents may have the same one or none.
    """
    row = rows.columns[-1]
    return rows.join(gone.select(F.col("row").alias(row)), row, "left_anti").drop(row)
