"""Request-log jobs over the raw requests and the application log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import logs
from shelfwise.sources.tables import scan_table


def request_log_records(spark: SparkSession, root: str) -> DataFrame:
    """Request log records of the distinct logged requests."""
    return logs.request_log_records(scan_table(spark, root, "http_requests"))


def request_log_lines(spark: SparkSession, root: str) -> DataFrame:
    """One name=value text line per request log record."""
    return logs.request_log_lines(scan_table(spark, root, "http_requests"))


def error_rate_by_route(spark: SparkSession, root: str) -> DataFrame:
    """Daily requests and errors per route."""
    return logs.error_rate_by_route(scan_table(spark, root, "http_requests"))


def request_latency_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate latency quantiles per day and route."""
    return logs.request_latency_quantiles(scan_table(spark, root, "http_requests"))


def item_page_views(spark: SparkSession, root: str) -> DataFrame:
    """Item page views and visitors from the request log."""
    return logs.item_page_views(scan_table(spark, root, "http_requests"))


def approx_distinct_visitors(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct visitors per day."""
    return logs.approx_distinct_visitors(scan_table(spark, root, "http_requests"))


def parse_request_log_messages(spark: SparkSession, root: str) -> DataFrame:
    """Typed fields parsed back out of the application's request log lines."""
    return logs.parse_request_log_messages(scan_table(spark, root, "log_records"))
