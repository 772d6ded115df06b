"""Request-log and application-log streams."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from shelfwise.functions.web import logged_path, route, seconds_between
from shelfwise.operators import logs
from shelfwise.session import scratch_path
from shelfwise.sources.tables import stream_table
from shelfwise.streaming.runner import latest_per_key, read_batches, start, write_batch


def start_publish_log_stream(spark: SparkSession, root: str, checkpoint: str, fmt: str = "parquet",
                             path: str | None = None, options: dict | None = None,
                             max_files_per_trigger: int | None = None, available_now: bool = True):
    """Forward application log records as {"message": ...} values, dropping the messaging
    client's own records ('kafka.' in the logger name). Stateless, so the sink's own
    exactly-once log (file sink) or the checkpoint (other sinks) prevents repeats on restart."""
    src = stream_table(spark, root, "log_records", max_files_per_trigger)
    return start(logs.publishable_records(src), checkpoint, fmt, path, options, "append", available_now)


def start_request_log_stream(spark: SparkSession, root: str, checkpoint: str, fmt: str = "parquet",
                             path: str | None = None, options: dict | None = None,
                             max_files_per_trigger: int | None = None, available_now: bool = True):
    """Publish one {"message": line} per logged request however often or late it is delivered.

    Repeated deliveries are dropped by streaming de-duplication on request_no; with no watermark
    the seen keys are kept in the state store (use the RocksDB provider at scale)."""
    src = (stream_table(spark, root, "http_requests", max_files_per_trigger)
           .where(logged_path())              # copies are identical: filter first, keep less state
           .dropDuplicates(["request_no"]))
    return start(logs.log_messages(logs.shape_records(src)), checkpoint, fmt, path, options, "append", available_now)


def _drain(query) -> None:
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def publish_log_stream(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Run the log publisher over everything available and return what was published."""
    out = output or scratch_path(spark, "log-stream")
    _drain(start_publish_log_stream(spark, root, os.path.join(out, "_checkpoint"), path=os.path.join(out, "messages")))
    return spark.read.parquet(os.path.join(out, "messages"))


def request_log_stream(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Run the request-log stream over everything available and return what was published."""
    out = output or scratch_path(spark, "request-log-stream")
    _drain(start_request_log_stream(spark, root, os.path.join(out, "_checkpoint"), path=os.path.join(out, "messages")))
    return spark.read.parquet(os.path.join(out, "messages"))


WINDOW_KEYS = ["window_start", "route"]
WINDOW_COLUMNS = ["requests", "client_errors", "server_errors", "_dur_sum", "_dur_n"]


def start_request_rate_windows(spark: SparkSession, root: str, updates_path: str, checkpoint: str,
                               max_files_per_trigger: int | None = None, available_now: bool = True):
    """Per one-minute window of started_at and route: requests, 4xx, 5xx and latency sums.

    No watermark, so late requests still update their window; each micro-batch's changed
    windows are appended to an update log partitioned by batch id (``current_request_rates``
    reads the newest version of every window)."""
    src = stream_table(spark, root, "http_requests", max_files_per_trigger).dropDuplicates(["request_no"])
    dur = seconds_between("started_at", "ended_at").cast("double")
    agg = (src.withColumn("route", route())
           .groupBy(F.window("started_at", "1 minute").start.alias("window_start"), "route")
           .agg(F.count(F.lit(1)).alias("requests"),
                F.count(F.when(F.col("status").between(400, 499), 1)).alias("client_errors"),
                F.count(F.when(F.col("status") >= 500, 1)).alias("server_errors"),
                F.sum(dur).alias("_dur_sum"), F.count(dur).alias("_dur_n")))
    q = (agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
         .foreachBatch(lambda df, bid: write_batch(df, updates_path, bid)))
    q = q.trigger(availableNow=True) if available_now else q.trigger(processingTime="10 seconds")
    return q.start()


def current_request_rates(spark: SparkSession, updates_path: str) -> DataFrame:
    """Newest counts of every (window, route) from the update log."""
    updates = read_batches(spark, updates_path)
    if updates is None:
        return spark.createDataFrame([], "window_start timestamp, route string, requests bigint, "
                                         "client_errors bigint, server_errors bigint, mean_duration double")
    latest = latest_per_key(updates, WINDOW_KEYS, WINDOW_COLUMNS)
    return latest.select(*WINDOW_KEYS, "requests", "client_errors", "server_errors",
                         F.try_divide(F.col("_dur_sum"), F.col("_dur_n")).alias("mean_duration"))


def request_rate_windows(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Run the per-minute request windows over everything available and return them."""
    out = output or scratch_path(spark, "request-windows")
    updates = os.path.join(out, "updates")
    _drain(start_request_rate_windows(spark, root, updates, os.path.join(out, "_checkpoint")))
    return current_request_rates(spark, updates)


REQUEST_RATE_WINDOWS_SQL = """
WITH r AS (SELECT DISTINCT ON (request_no) * FROM http_requests)
SELECT time_bucket(INTERVAL 1 minute, started_at) AS window_start,
       '/' || split_part(substring(path, 2), '/', 1) AS route, count(*) AS requests,
       count(*) FILTER (WHERE status BETWEEN 400 AND 499) AS client_errors,
       count(*) FILTER (WHERE status >= 500) AS server_errors,
       avg(epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS mean_duration
FROM r GROUP BY 1, 2
"""
