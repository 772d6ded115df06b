"""Request fields as column expressions: routes, client address, host, query arguments."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from shelfwise.functions.urls import form_decode

STATIC_PREFIX = "/static"
ICON_PATH = "/favicon.ico"


def route(path: str = "path") -> Column:
    """'/' plus the first path segment: '/search_book/B0/2' gives '/search_book', '/' stays '/'."""
    return F.concat(F.lit("/"), F.substring_index(F.expr(f"substring({path}, 2)"), "/", 1))


def logged_path(path: str = "path") -> Column:
    """True for requests the request logger records (not the icon, not static files)."""
    p = F.col(path)
    return (p != ICON_PATH) & ~p.startswith(STATIC_PREFIX)


def client_ip(forwarded: str = "forwarded_for", remote: str = "remote_addr") -> Column:
    """The whole X-Forwarded-For value whenever present (even empty or a list), else the peer."""
    return F.coalesce(F.col(forwarded), F.col(remote))


def bare_host(host: str = "host") -> Column:
    """The Host header up to its first ':' (the port is dropped, case kept)."""
    return F.substring_index(F.col(host), ":", 1)


def utc_date(ts: str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(ts)) / 86400).cast("int"))


def seconds_between(start: str, end: str) -> Column:
    """Exact elapsed seconds as decimal(24,6); null if either end is null."""
    micros = F.unix_micros(F.col(end)) - F.unix_micros(F.col(start))
    return micros.cast("decimal(24,0)") / F.lit(1000000).cast("decimal(24,0)")


def query_params(qs: str = "query_string") -> Column:
    """Map of each query-string key to its form-decoded values in order. Pairs split on '&',
    key and value at the first '='; a pair without '=' has value ''; empty pairs are skipped."""
    pairs = F.filter(F.split(F.col(qs), "&"), lambda x: x != "")
    kv = F.transform(pairs, lambda x: F.struct(
        form_decode(F.substring_index(x, "=", 1)).alias("k"),
        F.when(F.instr(x, "=") > 0, form_decode(x.substr(F.instr(x, "=") + 1, F.lit(1 << 30))))
         .otherwise(F.lit("")).alias("v")))
    keys = F.array_distinct(F.transform(kv, lambda e: e["k"]))
    values = F.transform(keys, lambda k: F.transform(F.filter(kv, lambda e: e["k"] == k), lambda e: e["v"]))
    return F.map_from_arrays(keys, values)


def sorted_map(m: Column) -> Column:
    """The same map with its keys in ascending order (so JSON output lists them sorted)."""
    keys = F.array_sort(F.map_keys(m))
    return F.map_from_arrays(keys, F.transform(keys, lambda k: F.element_at(m, k)))
