"""Request-log shaping and request analytics.

Raw requests become log records (duration, client address, host, parsed arguments), records
become ``name=value`` text lines, and lines parse back into typed fields. The analytics are
grouped aggregates by day and route; quantiles and distinct visitors use mergeable sketches
(``percentile_approx``, HyperLogLog++), so they combine map-side like any sum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from shelfwise.functions.jsontext import lower_control_escapes, message_envelope
from shelfwise.functions.text import as_number
from shelfwise.functions.urls import percent_decode
from shelfwise.functions.web import (bare_host, client_ip, logged_path, query_params, route, seconds_between,
                                     sorted_map, utc_date)

RECORD_COLUMNS = ["request_no", "method", "path", "status", "duration", "time", "ip", "host", "params",
                  "request_id"]


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request_no; repeated deliveries are identical copies, so callers filter
    *before* de-duplicating: the predicates then reach the Parquet scan and fewer rows are
    shuffled by request_no."""
    return requests.dropDuplicates(["request_no"])


def shape_records(requests: DataFrame) -> DataFrame:
    """Log records of the given requests (no de-duplication, so it also runs on a stream)."""
    duration = F.round(seconds_between("started_at", "ended_at"), 2).cast("double")
    epoch = F.floor(F.unix_micros("ended_at") / F.lit(1000000)).cast("bigint")
    return requests.where(logged_path()).select(
        "request_no", "method", "path", "status", duration.alias("duration"), epoch.alias("time"),
        client_ip().alias("ip"), bare_host().alias("host"), query_params().alias("params"), "request_id")


def request_log_records(requests: DataFrame) -> DataFrame:
    """Request log records of the distinct requests, skipping icon and static files."""
    return shape_records(distinct_requests(requests.where(logged_path())))


def _duration_text(d: Column) -> Column:
    fixed = d.cast("decimal(24,2)").cast("string")
    return F.when(fixed.endswith("0"), fixed.substr(F.lit(1), F.length(fixed) - 1)).otherwise(fixed)


def record_lines(records: DataFrame) -> DataFrame:
    """(request_no, line): 'method=.. path=.. status=.. duration=.. time=.. ip=.. host=.. params=..'
    plus ' request_id=..' when present. Arguments are compact JSON with sorted keys."""
    nul = F.lit("null")
    params = F.coalesce(lower_control_escapes(F.to_json(sorted_map(F.col("params")))), F.lit("{}"))
    rid = F.col("request_id")
    line = F.concat(
        F.lit("method="), F.coalesce(F.col("method"), nul),
        F.lit(" path="), F.coalesce(F.col("path"), nul),
        F.lit(" status="), F.coalesce(F.col("status").cast("string"), nul),
        F.lit(" duration="), F.coalesce(_duration_text(F.col("duration")), nul),
        F.lit(" time="), F.coalesce(F.col("time").cast("string"), nul),
        F.lit(" ip="), F.coalesce(F.col("ip"), nul),
        F.lit(" host="), F.coalesce(F.col("host"), nul),
        F.lit(" params="), params,
        F.when(rid.isNotNull() & (rid != ""), F.concat(F.lit(" request_id="), rid)).otherwise(F.lit("")),
    )
    return records.select("request_no", line.alias("line"))


def request_log_lines(requests: DataFrame) -> DataFrame:
    """One text line per request log record."""
    return record_lines(request_log_records(requests))


def log_messages(records: DataFrame) -> DataFrame:
    """(request_no, value) with value = {"message": line}, as published to the log topic."""
    return record_lines(records).select("request_no", message_envelope(F.col("line")).alias("value"))


def _by_day_route(requests: DataFrame) -> DataFrame:
    """Distinct requests (filter the input first) with their UTC day and route."""
    return distinct_requests(requests).withColumn("day", utc_date("started_at")).withColumn("route", route())


def _is_client_error(status: str = "status") -> Column:
    return F.col(status).between(400, 499)


def error_rate_by_route(requests: DataFrame) -> DataFrame:
    """Daily requests, client errors (4xx) and server errors (5xx and above) per route."""
    agg = _by_day_route(requests).groupBy("day", "route").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(_is_client_error(), 1)).alias("client_errors"),
        F.count(F.when(F.col("status") >= 500, 1)).alias("server_errors"))
    return agg.withColumn("error_share", (F.col("client_errors") + F.col("server_errors")) / F.col("requests"))


ERROR_RATE_BY_ROUTE_SQL = """
WITH r AS (SELECT DISTINCT ON (request_no) * FROM http_requests)
SELECT CAST(started_at AS DATE) AS day, '/' || split_part(substring(path, 2), '/', 1) AS route,
       count(*) AS requests, count(*) FILTER (WHERE status BETWEEN 400 AND 499) AS client_errors,
       count(*) FILTER (WHERE status >= 500) AS server_errors,
       (count(*) FILTER (WHERE status BETWEEN 400 AND 499) + count(*) FILTER (WHERE status >= 500)) / count(*) AS error_share
FROM r GROUP BY 1, 2
"""


def request_latency_quantiles(requests: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact request count and approximate p50/p95/p99 latency (seconds) per day and route;
    each quantile is an observed latency within 1/accuracy of the requested rank."""
    r = _by_day_route(requests.where(F.col("ended_at").isNotNull())) \
        .withColumn("latency", seconds_between("started_at", "ended_at").cast("double"))
    agg = r.groupBy("day", "route").agg(
        F.count(F.lit(1)).alias("requests"),
        F.percentile_approx("latency", [0.5, 0.95, 0.99], accuracy).alias("_q"))
    return agg.select("day", "route", "requests", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"),
                      F.col("_q")[2].alias("p99"))


def item_page_views(requests: DataFrame) -> DataFrame:
    """Successful GETs of item pages per (decoded) item id: views, distinct visitors, last view."""
    pattern = r"^/search_book/([^/]+)(/[^/]+)?$"
    wanted = requests.where((F.col("method") == "GET") & (F.col("status") == 200) & F.col("path").rlike(pattern))
    views = (distinct_requests(wanted)
             .select(percent_decode(F.regexp_extract("path", pattern, 1)).alias("item_id"),
                     client_ip().alias("ip"), "started_at"))
    return views.groupBy("item_id").agg(F.count(F.lit(1)).alias("views"), F.countDistinct("ip").alias("visitors"),
                                        F.max("started_at").alias("last_viewed_at"))


ITEM_PAGE_VIEWS_SQL = """
WITH r AS (SELECT DISTINCT ON (request_no) * FROM http_requests),
v AS (SELECT url_decode(regexp_extract(path, '^/search_book/([^/]+)(/[^/]+)?$', 1)) AS item_id,
             coalesce(forwarded_for, remote_addr) AS ip, started_at
      FROM r WHERE method = 'GET' AND status = 200 AND regexp_full_match(path, '/search_book/[^/]+(/[^/]+)?'))
SELECT item_id, count(*) AS views, count(DISTINCT ip) AS visitors, max(started_at) AS last_viewed_at
FROM v GROUP BY item_id
"""


def approx_distinct_visitors(requests: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Exact logged requests and estimated distinct client addresses per day."""
    r = distinct_requests(requests.where(logged_path()))
    return (r.groupBy(utc_date("started_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.approx_count_distinct(client_ip(), relative_sd).alias("visitors")))


# Field order of a request log line; each value runs to the next ' name=' of this order.
LINE_FIELDS = ["method", "path", "status", "duration", "time", "ip", "host", "params"]
_LINE_BODY = "^" + " ".join(f"{f}=(.*?)" for f in LINE_FIELDS)
LINE_PATTERN = "(?s)" + _LINE_BODY + r"\z"
LINE_WITH_ID_PATTERN = "(?s)" + _LINE_BODY + r" request_id=(.*)\z"


def parse_request_log_messages(log_records: DataFrame) -> DataFrame:
    """Typed fields of the application's request log lines; lines breaking the field order are
    skipped. Numbers that do not parse become null; params stays text."""
    msg = F.col("message")
    rows = log_records.where((F.col("logger") == "app") & msg.startswith("method=") & msg.rlike(LINE_PATTERN))
    with_id = msg.rlike(LINE_WITH_ID_PATTERN)
    field = lambda i: F.when(with_id, F.regexp_extract(msg, LINE_WITH_ID_PATTERN, i)) \
        .otherwise(F.regexp_extract(msg, LINE_PATTERN, i))
    return rows.select(
        "record_no",
        field(1).alias("method"), field(2).alias("path"),
        field(3).try_cast("int").alias("status"), as_number(field(4)).alias("duration"),
        field(5).try_cast("bigint").alias("time"), field(6).alias("ip"), field(7).alias("host"),
        field(8).alias("params"),
        F.when(with_id, F.regexp_extract(msg, LINE_WITH_ID_PATTERN, 9)).alias("request_id"),
    )


def publishable_records(log_records: DataFrame) -> DataFrame:
    """(record_no, value): records not from the messaging client itself ('kafka.' in the logger
    name, case-sensitive), each wrapped as {"message": ...}."""
    return (log_records.where(~F.col("logger").contains("kafka."))
            .select("record_no", message_envelope(F.col("message")).alias("value")))
