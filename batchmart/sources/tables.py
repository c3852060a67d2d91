"""Scans of the stored Parquet tables with their declared schemas.

Only the columns a plan selects are read, and filters reach the Parquet scan, since the
scan is declared lazily and Catalyst prunes and pushes down into it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchmart import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def table_glob(data_dir: str, name: str) -> str:
    """A glob that matches exactly the table's file (file streams read folders or globs)."""
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table (``<data_dir>/<name>.parquet``) with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def register_views(spark: SparkSession, data_dir: str, names: list[str], suffix: str = "") -> dict[str, str]:
    """Name stored tables in the session catalog without copying them.

    Each view is declared with the table's schema over its Parquet files. Returns the
    mapping from table name to the registered view name.
    """
    registered = {}
    for name in names:
        view = f"{name}{suffix}"
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY VIEW `{view}` ({schemas.ddl(schemas.TABLES[name])}) "
            f"USING parquet OPTIONS (path '{table_path(data_dir, name)}')"
        )
        registered[name] = view
    return registered


def source_file_inventory(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per data file of each named table: file name, size in bytes and rows.

    Uses the scan's hidden ``_metadata`` column, so only file metadata and row counts are
    read; a file without rows does not appear.
    """
    parts = [
        df.select(F.lit(name).alias("table_name"), "_metadata.file_name", "_metadata.file_size")
        .groupBy("table_name", "file_name", "file_size").agg(F.count(F.lit(1)).alias("row_count"))
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)
