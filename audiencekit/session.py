"""Spark session settings and the shared folder for materialized runs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on: adaptive execution (runtime broadcast decisions
# from measured sizes, skew-join splitting, partition coalescing), UTC, and a
# RocksDB state store, because exact stream deduplication keeps every action
# id it has seen (state larger than executor memory).
RECOMMENDED_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "audiencekit",
                  driver_memory: str = "8g") -> SparkSession:
    builder = SparkSession.builder.master(master).appName(app).config("spark.driver.memory", driver_memory)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the cluster.

    It is read from the session (``spark.checkpoint.dir`` or the context's
    checkpoint directory). Only a local-mode session with none configured gets
    a fresh private folder, which is what tests and single-machine runs use.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            sc.setCheckpointDir(root)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running campaign jobs")
        root = tempfile.mkdtemp(prefix="audiencekit-ckpt-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared checkpoint root for one run."""
    return f"{checkpoint_root(spark).rstrip('/')}/audiencekit/{purpose}/{uuid.uuid4().hex}"


def write_and_read(df, path: str):
    """Write ``df`` as Parquet to ``path`` (shared storage) and return a scan of it.

    Later plans start from the written copy: its lineage is cut, it is
    computed once however many branches reuse it, and reads of it get column
    pruning and pushed filters.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
