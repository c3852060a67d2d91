"""Batch-versioned tables for exactly-once ``foreachBatch`` sinks.

Parquet has no atomic MERGE, so a streaming upsert writes each micro-batch's result as
a new version folder named by the batch id, computed only from versions with a smaller
id. If a batch is replayed after a failure (the checkpoint had not committed it), it
recomputes and overwrites the same version from the same inputs, so nothing is lost or
applied twice. Readers take the highest version.

Append logs work the same way: a batch's rows go to the ``batch_id=<id>`` partition,
written with dynamic partition overwrite, and a batch reads only lower batch ids.

A table that only gains rows can hold just the new rows in each version; its readers take
all of them together (``read_versions``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _fs(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def versions(spark: SparkSession, root: str) -> list[int]:
    """Committed version ids under ``root`` (folders ``v=<id>`` holding a _SUCCESS marker)."""
    fs, path = _fs(spark, root)
    if not fs.exists(path):
        return []
    found = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("v=") and fs.exists(status.getPath().suffix("/_SUCCESS")):
            found.append(int(name[2:]))
    return sorted(found)


def _no_rows(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """An empty table that the optimizer knows to be empty, so joins with it cost nothing."""
    return spark.createDataFrame([], schema).limit(0)


def read_version_before(spark: SparkSession, root: str, batch_id: int, schema: T.StructType) -> DataFrame:
    """The newest version older than ``batch_id``, or an empty table."""
    older = [v for v in versions(spark, root) if v < batch_id]
    if not older:
        return _no_rows(spark, schema)
    return spark.read.schema(schema).parquet(f"{root}/v={older[-1]}")


def read_versions(spark: SparkSession, root: str, schema: T.StructType, before: int) -> DataFrame:
    """The rows of every version older than ``before`` together."""
    older = [f"{root}/v={v}" for v in versions(spark, root) if v < before]
    return spark.read.schema(schema).parquet(*older) if older else _no_rows(spark, schema)


def read_latest(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    found = versions(spark, root)
    if not found:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{root}/v={found[-1]}")


def write_version(df: DataFrame, root: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{root}/v={batch_id}")


def append_log(df: DataFrame, root: str, batch_id: int) -> None:
    """Store a batch's rows as partition ``batch_id`` (replaced if the batch is replayed)."""
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id").parquet(root)
    )
