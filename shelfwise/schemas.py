"""Explicit schemas of the stored tables. Non-key columns are nullable."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType, DoubleType, IntegerType, LongType, MapType, StringType,
    StructField, StructType, TimestampType,
)


def _s(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


RECOMMENDATION = StructType([
    StructField("item_idx", IntegerType(), True),
    StructField("score", DoubleType(), True),
])

PRODUCTS = _s(
    ("item_id", StringType()), ("item_idx", IntegerType()), ("title", StringType()),
    ("description", StringType()), ("image_url", StringType()), ("price", DoubleType()),
    ("created_at", TimestampType()), ("related", MapType(StringType(), ArrayType(StringType()))),
)

REVIEWS = _s(
    ("user_id", StringType()), ("item_id", StringType()), ("user_idx", IntegerType()),
    ("item_idx", IntegerType()), ("user_name", StringType()), ("helpful", ArrayType(IntegerType())),
    ("review_text", StringType()), ("summary", StringType()), ("rating", DoubleType()),
    ("reviewed_at", TimestampType()),
)

MEMBERS = _s(
    ("user_id", StringType()), ("user_name", StringType()), ("user_idx", IntegerType()),
    ("created_at", TimestampType()),
)

REVIEW_LINES = _s(("line_id", LongType()), ("file_name", StringType()), ("line", StringType()))

REVIEW_POSTS = _s(
    ("post_id", LongType()), ("user_id", StringType()), ("item_id", StringType()),
    ("rating", DoubleType()), ("review_text", StringType()), ("summary", StringType()),
    ("posted_at", TimestampType()), ("received_at", TimestampType()),
)

SIGNUPS = _s(
    ("signup_id", LongType()), ("email", StringType()), ("user_name", StringType()),
    ("submitted_at", TimestampType()),
)

HTTP_REQUESTS = _s(
    ("request_no", LongType()), ("method", StringType()), ("path", StringType()),
    ("status", IntegerType()), ("started_at", TimestampType()), ("ended_at", TimestampType()),
    ("forwarded_for", StringType()), ("remote_addr", StringType()), ("host", StringType()),
    ("query_string", StringType()), ("request_id", StringType()),
)

LOG_RECORDS = _s(
    ("record_no", LongType()), ("logger", StringType()), ("level", StringType()),
    ("message", StringType()), ("created_at", TimestampType()),
)

SEARCH_QUERIES = _s(
    ("query_id", LongType()), ("query", StringType()), ("user_id", StringType()),
    ("asked_at", TimestampType()),
)

REC_SNAPSHOTS = _s(
    ("user_idx", IntegerType()), ("recommendations", ArrayType(RECOMMENDATION)), ("run_ts", LongType()),
)

BEST_SNAPSHOTS = _s(
    ("item_id", StringType()), ("avg_rating", DoubleType()), ("review_count", LongType()),
    ("title", StringType()), ("price", DoubleType()), ("image_url", StringType()),
    ("description", StringType()), ("run_ts", LongType()),
)

ITEM_NEIGHBORS = _s(
    ("item_id", StringType()), ("other_item_id", StringType()), ("similarity", DoubleType()),
    ("rank", IntegerType()),
)

PAGE_VISITS = _s(
    ("visit_no", LongType()), ("session_id", StringType()), ("user_id", StringType()), ("path", StringType()),
    ("referrer", StringType()), ("status", IntegerType()), ("visited_at", TimestampType()),
)

# Stored tables that jobs compute from the others and may replace.
DERIVED = {"rec_snapshots", "best_snapshots", "item_neighbors"}

TABLES: dict[str, StructType] = {
    "page_visits": PAGE_VISITS,
    "products": PRODUCTS,
    "reviews": REVIEWS,
    "members": MEMBERS,
    "review_lines": REVIEW_LINES,
    "review_posts": REVIEW_POSTS,
    "signups": SIGNUPS,
    "http_requests": HTTP_REQUESTS,
    "log_records": LOG_RECORDS,
    "search_queries": SEARCH_QUERIES,
    "rec_snapshots": REC_SNAPSHOTS,
    "best_snapshots": BEST_SNAPSHOTS,
    "item_neighbors": ITEM_NEIGHBORS,
}
