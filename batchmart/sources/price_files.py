"""Price files as quote services hand them out: text with a header, columns in any order."""

from __future__ import annotations

import csv

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from batchmart.schemas import QUOTE_BARS
from batchmart.sources.quotes import PROVIDER_COLUMNS

COLUMNS = {"Ticker": "ticker", **PROVIDER_COLUMNS}


def file_headers(spark: SparkSession, folder: str) -> DataFrame:
    """One row per file: file_path, its header line and the number of data lines."""
    lines = spark.read.text(folder).select(
        "value", F.col("_metadata.file_path").alias("file_path"),
        F.struct(F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("line")).alias("place"))
    return lines.groupBy("file_path").agg(
        F.min_by("value", "place").alias("header"), (F.count_if(F.trim("value") != "") - 1).alias("data_lines"))


def read_price_files(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The bars of every file in ``folder``, and the rows read per file (file_path, rows_loaded).

    Columns bind by the names in each file's own header. A file with one column holds no
    data and counts 0 rows. A file that has several but lacks one of ``COLUMNS`` is an
    error at once; a value that doesn't fit its column is one when the bars are used.
    Files with the same header are read together; only headers and paths reach the driver.
    """
    files = file_headers(spark, folder).collect()
    by_header: dict[tuple[str, ...], list[str]] = {}
    report = []
    for file in files:
        header = tuple(name.strip() for name in next(csv.reader([file.header]), [""]))
        missing = sorted(set(COLUMNS) - set(header))
        if len(header) > 1 and missing:
            raise ValueError(f"{file.file_path} lacks the columns {missing}")
        if len(header) > 1:
            by_header.setdefault(header, []).append(file.file_path)
        report.append((file.file_path, file.data_lines if len(header) > 1 else 0))
    names = list(COLUMNS.values())
    bars = spark.createDataFrame([], T.StructType([QUOTE_BARS[name] for name in names]))
    for header, paths in by_header.items():
        schema = T.StructType([T.StructField(name, QUOTE_BARS[COLUMNS[name]].dataType if name in COLUMNS else T.StringType()) for name in header])
        rows = spark.read.options(header="true", escape='"', mode="FAILFAST").schema(schema).csv(paths)
        bars = bars.unionByName(rows.select(*[F.col(f"`{name}`").alias(column) for name, column in COLUMNS.items()]))
    return bars, spark.createDataFrame(report, "file_path string, rows_loaded long")
