"""Tables written once to shared storage, so that later steps don't repeat the work."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from audiencekit.session import checkpoint_root


def new_folder(spark: SparkSession) -> str:
    """A new path below the session's shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/llm/{uuid.uuid4().hex}"


def stage(frame: DataFrame) -> DataFrame:
    """Write a frame as Parquet to a new shared folder and return a scan of it.

    The copy cuts the lineage: it outlives lost executors and is computed once.
    """
    path = new_folder(frame.sparkSession)
    frame.write.option("compression", "zstd").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
