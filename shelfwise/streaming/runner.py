"""Shared plumbing for the streaming jobs: sinks and batch-partitioned tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwise.functions.ordering import desc_key, first_by
from shelfwise.sources.tables import path_exists

BATCH_COL = "batch_id"


def start(df: DataFrame, checkpoint: str, fmt: str = "parquet", path: str | None = None,
          options: dict | None = None, output_mode: str = "append", available_now: bool = True,
          processing_time: str | None = None) -> StreamingQuery:
    """Start ``df`` writing to a caller-chosen sink (a file format, or e.g. "kafka" with its
    options) with a checkpoint. By default it drains what is available and stops."""
    w = df.writeStream.format(fmt).outputMode(output_mode).option("checkpointLocation", checkpoint)
    for k, v in (options or {}).items():
        w = w.option(k, v)
    if path:
        w = w.option("path", path)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time or "10 seconds")
    return w.start()


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows as partition ``batch_id`` of the table at ``path``; a
    retried batch overwrites its own partition, so nothing is written twice."""
    df.write.mode("overwrite").parquet(os.path.join(path, f"{BATCH_COL}={batch_id}"))


def read_batches(spark: SparkSession, path: str, schema_df: DataFrame | None = None,
                 before: int | None = None) -> DataFrame | None:
    """All batches written so far (optionally only those before ``before``), or None."""
    if not path_exists(spark, path):
        return None
    df = spark.read.parquet(path)
    if before is not None:
        df = df.where(F.col(BATCH_COL) < before)
    return df


def latest_per_key(updates: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """The newest version of each key from an update log partitioned by batch_id."""
    return first_by(updates, keys, desc_key(BATCH_COL), columns)
