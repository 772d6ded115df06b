import datetime as dt
import json
import math
import urllib.parse
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from shelfwise.functions.jsontext import message_envelope
from shelfwise.operators import logs
from shelfwise.plans import logs as plan
from tests.oracle import assert_same


def _py_params(qs):
    out = {}
    for pair in qs.split("&"):
        if not pair:
            continue
        k, eq, v = pair.partition("=")
        out.setdefault(urllib.parse.unquote_plus(k, errors="replace"), []).append(
            urllib.parse.unquote_plus(v, errors="replace") if eq else "")
    return out


def _py_line(r):
    if r.path == "/favicon.ico" or r.path.startswith("/static"):
        return None
    if r.ended_at is None:
        dur, tm = "null", "null"
    else:
        micros = (r.ended_at - r.started_at) // dt.timedelta(microseconds=1)
        d = (Decimal(micros) / Decimal(1000000)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        dur = str(d)
        dur = dur[:-1] if dur.endswith("0") else dur
        tm = str(math.floor(r.ended_at.replace(tzinfo=dt.timezone.utc).timestamp()))
    ip = r.forwarded_for if r.forwarded_for is not None else r.remote_addr
    params = json.dumps(_py_params(r.query_string), sort_keys=True, ensure_ascii=False, separators=(",", ":"))
    line = (f"method={r.method} path={r.path} status={r.status} duration={dur} time={tm} ip={ip} "
            f"host={r.host.split(':', 1)[0]} params={params}")
    if r.request_id:
        line += f" request_id={r.request_id}"
    return line


@pytest.mark.parametrize("root_name", ["sf_small", "sf_odd"])
def test_lines_match_python(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    raw = spark.read.parquet(f"{root}/http_requests.parquet").dropDuplicates(["request_no"]).collect()
    want = {r.request_no: _py_line(r) for r in raw}
    want = {k: v for k, v in want.items() if v is not None}
    got = {r.request_no: r.line for r in plan.request_log_lines(spark, root).collect()}
    assert got == want
    values = {r.request_no: r.value for r in logs.log_messages(logs.request_log_records(
        spark.read.parquet(f"{root}/http_requests.parquet"))).collect()}
    assert values == {k: json.dumps({"message": v}) for k, v in want.items()}


@pytest.mark.parametrize("root_name", ["sf_small", "sf_odd"])
def test_request_aggregates_match_sql(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    assert_same(plan.error_rate_by_route(spark, root), root, logs.ERROR_RATE_BY_ROUTE_SQL)
    assert_same(plan.item_page_views(spark, root), root, logs.ITEM_PAGE_VIEWS_SQL)


def test_envelope_escapes_like_python(spark):
    # Made-up log messages with quotes, control characters, accents and an emoji.
    msgs = ['plain', 'quote " and \\ back', 'tab\tnew\nline\x1f\x0b', 'café ünïcode', 'emoji \U0001F600 end', None, '',
            'literal \\u001F and \\\\u000B text', 'mix \x1f\\u001F\x0e']
    df = spark.createDataFrame([(m,) for m in msgs], "m string")
    got = [r.v for r in df.select(message_envelope(F.col("m")).alias("v")).collect()]
    assert got == [json.dumps({"message": m}) for m in msgs]


def test_parse_lines_round_trip(spark, sf_small):
    lines = plan.request_log_lines(spark, sf_small).withColumnRenamed("request_no", "record_no")
    recs = lines.select("record_no", F.lit("app").alias("logger"), F.col("line").alias("message"))
    parsed = {r.record_no: r for r in logs.parse_request_log_messages(recs).collect()}
    records = {r.request_no: r for r in plan.request_log_records(spark, sf_small).collect()}
    assert set(parsed) == set(records)
    for k, rec in records.items():
        p = parsed[k]
        assert (p.method, p.path, p.status, p.time, p.ip, p.host) == (rec.method, rec.path, rec.status, rec.time, rec.ip, rec.host)
        assert p.duration == rec.duration
        assert p.request_id == (rec.request_id or None) or (rec.request_id == "" and p.request_id is None)


def test_parse_rejects_broken_order(spark):
    msgs = [(1, "app", "method=GET path=/a b status=200 duration=0.5 time=12 ip=1.2.3.4 host=h params={} request_id=r1"),
            (2, "app", "method=GET status=200 path=/ duration=0.5 time=12 ip=1 host=h params={}"),
            (3, "werkzeug", "method=GET path=/ status=200 duration=0.5 time=12 ip=1 host=h params={}"),
            (4, "app", "method=GET path=/ status=x duration=0.5 time=12 ip=1 host=h params={'q': ['a b']}")]
    df = spark.createDataFrame(msgs, "record_no bigint, logger string, message string")
    got = {r.record_no: r for r in logs.parse_request_log_messages(df).collect()}
    assert sorted(got) == [1, 4]
    assert got[1].path == "/a b" and got[1].request_id == "r1" and got[1].status == 200
    assert got[4].status is None and got[4].params == "{'q': ['a b']}" and got[4].request_id is None


def test_quantiles_and_visitors_within_bounds(spark, sf_mid):
    raw = spark.read.parquet(f"{sf_mid}/http_requests.parquet").dropDuplicates(["request_no"])
    q = {(r.day, r.route): r for r in plan.request_latency_quantiles(spark, sf_mid).collect()}
    groups = {}
    for r in raw.where("ended_at is not null").collect():
        lat = (r.ended_at - r.started_at) / dt.timedelta(seconds=1)
        groups.setdefault((r.started_at.date(), "/" + r.path[1:].split("/", 1)[0]), []).append(lat)
    assert set(q) == set(groups)
    for key, lats in groups.items():
        lats.sort()
        n = len(lats)
        assert q[key].requests == n
        for quant, val in ((0.5, q[key].p50), (0.95, q[key].p95), (0.99, q[key].p99)):
            lo, hi = math.floor(n * (quant - 0.01)), math.ceil(n * (quant + 0.01))
            ranks = [i + 1 for i, x in enumerate(lats) if abs(x - val) < 1e-9]
            assert any(max(lo, 1) <= rk <= max(hi, 1) for rk in ranks), (key, quant)
    v = plan.approx_distinct_visitors(spark, sf_mid)
    exact = (raw.where(~F.col("path").startswith("/static") & (F.col("path") != "/favicon.ico"))
             .groupBy(F.to_date("started_at").alias("day"))
             .agg(F.countDistinct(F.coalesce("forwarded_for", "remote_addr")).alias("exact")))
    assert v.join(exact, "day").where(F.abs(F.col("visitors") - F.col("exact")) > 0.05 * F.col("exact")).count() == 0


def test_days_are_utc_whatever_the_session_zone(spark, sf_small):
    utc = sorted((r.day, r.route, r.requests) for r in plan.error_rate_by_route(spark, sf_small).collect())
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        other = sorted((r.day, r.route, r.requests) for r in plan.error_rate_by_route(spark, sf_small).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert other == utc


def test_lines_escape_like_python(spark):
    # Made-up requests with control characters, quotes and non-ASCII in their arguments.
    t = dt.datetime(2024, 1, 1, 12, 0, 0)
    rows = [(1, "GET", "/x", 200, t, t + dt.timedelta(milliseconds=1250), None, "10.0.0.1", "Host:80",
             "a=%1F%0B&b=%22q%22&c=caf%C3%A9&a=&d&&e=x%zz", ""),
            (2, "POST", "/y", 500, t, None, "", "10.0.0.2", "h", "", "rid")]
    df = spark.createDataFrame(rows, "request_no bigint, method string, path string, status int, started_at timestamp, "
                                     "ended_at timestamp, forwarded_for string, remote_addr string, host string, "
                                     "query_string string, request_id string")
    got = {r.request_no: r.line for r in logs.request_log_lines(df).collect()}
    assert got == {r.request_no: _py_line(r) for r in df.collect()}
