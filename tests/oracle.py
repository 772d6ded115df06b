"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

import math
import os

import duckdb
import pandas as pd

TABLES = ["products", "reviews", "members", "review_lines", "review_posts", "signups", "http_requests",
          "log_records", "search_queries", "rec_snapshots", "best_snapshots", "item_neighbors", "documents", "page_visits"]


def duck(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None and hasattr(v, "astimezone"):
        import datetime
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.asDict().items()))
    if isinstance(v, (list, tuple)) or type(v).__name__ == "ndarray":
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item(), digits)
        except Exception:
            return v
    return v


def rows_of_spark(df, digits=6):
    cols = df.columns
    return cols, sorted((tuple(_norm(r[c], digits) for c in cols) for r in df.collect()), key=repr)


def rows_of_duck(con, sql, cols, digits=6):
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    out = []
    for r in rel.fetchall():
        rec = dict(zip(names, r))
        out.append(tuple(_norm(rec[c], digits) for c in cols))
    return sorted(out, key=repr)


def assert_same(df, root, sql, digits=6):
    cols, got = rows_of_spark(df, digits)
    want = rows_of_duck(duck(root), sql, cols, digits)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    diffs = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diffs, f"{len(diffs)} rows differ, first: {diffs[:3]}"
