"""Session settings and the shared work folder.

Jobs that write tables, files or streaming checkpoints put them under one shared
folder: the one the cluster names in ``spark.checkpoint.dir``. Each run takes a
fresh sub-folder, so concurrent or repeated runs never touch each other's output.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a job relies on; applied only where the session leaves them unset.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Streaming de-duplication and join state grows with the data; RocksDB keeps it on
    # local disk with changelog checkpoints instead of in executor memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str = "local[*]", app_name: str = "batchmart", **conf: str) -> SparkSession:
    """A session for local runs and tests. On a cluster, the cluster's session is used instead."""
    builder = SparkSession.builder.master(master).appName(app_name)
    settings = {**RECOMMENDED_CONF, "spark.ui.enabled": "false", "spark.sql.shuffle.partitions": "8"}
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting one only where the session has none.

    A session without ``spark.checkpoint.dir`` only gets a private folder when it runs in
    local mode; a cluster job must name a shared folder, since executors can be lost and
    a machine-local folder would not survive that.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if configured:
        if not current:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="batchmart-")
    spark.conf.set("spark.checkpoint.dir", folder)
    sc.setCheckpointDir(folder)
    return folder


def ensure_state_store(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session names a state store itself."""
    chosen = spark.conf.getAll
    if "spark.sql.streaming.stateStore.providerClass" not in chosen:
        for key, value in RECOMMENDED_CONF.items():
            if ".stateStore." in key and key not in chosen:
                spark.conf.set(key, value)


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, empty folder path for one run of the named job under the shared folder."""
    return f"{ensure_checkpoint_dir(spark)}/batchmart/{name}/{uuid.uuid4().hex}"


def run_suffix() -> str:
    """A short unique suffix for catalog names created by one run."""
    return uuid.uuid4().hex[:12]
