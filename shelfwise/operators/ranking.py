"""Top-k lists, newest-row selection and paging."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from shelfwise.functions.ordering import asc_key, desc_key, desc_time_key, first_by
from shelfwise.operators.catalog import attach_catalog
from shelfwise.operators.numbering import number_rows
from shelfwise.operators.ratings import item_rating_stats

BEST_ITEM_COLUMNS = ["item_id", "avg_rating", "review_count", "title", "price", "image_url", "description"]


def best_items(reviews: DataFrame, products: DataFrame, minimum_count: int = 10, limit: int = 10) -> DataFrame:
    """Top ``limit`` items by mean rating (nulls last), then review count, then item_id, among
    items with at least ``minimum_count`` review rows; catalog details are joined only after
    the cut, so a chosen item missing from the catalog shortens the list.

    The cut is a global top-k (each task keeps its own best ``limit``), and the at most
    ``limit`` survivors are broadcast into the catalog scan, so the catalog is never shuffled.
    """
    top = (item_rating_stats(reviews)
           .where(F.col("review_count") >= minimum_count)
           .orderBy(F.col("avg_rating").desc_nulls_last(), F.col("review_count").desc(), F.col("item_id").asc())
           .limit(limit))
    return attach_catalog(F.broadcast(top), products).select(*BEST_ITEM_COLUMNS)


BEST_ITEMS_SQL = """
WITH s AS (SELECT item_id, count(*) AS review_count, avg(rating) AS avg_rating FROM reviews GROUP BY item_id),
top AS (SELECT * FROM s WHERE review_count >= 10
        ORDER BY avg_rating DESC NULLS LAST, review_count DESC, item_id ASC LIMIT 10)
SELECT t.item_id, t.avg_rating, t.review_count, p.title, p.price, p.image_url, p.description
FROM top t JOIN products p ON p.item_id = t.item_id
"""


def latest_run(history: DataFrame, run_col: str = "run_ts") -> DataFrame:
    """Rows of the newest run only; the one-row maximum is broadcast into the scan."""
    newest = history.agg(F.max(run_col).alias(run_col))
    return history.join(F.broadcast(newest), run_col, "left_semi")


def latest_best_items(best_snapshots: DataFrame, limit: int = 10) -> DataFrame:
    """The newest best-items run, ordered by stored mean, count and item_id, with positions."""
    rows = (latest_run(best_snapshots)
            .orderBy(F.col("avg_rating").desc_nulls_last(), F.col("review_count").desc(), F.col("item_id").asc())
            .limit(limit))
    w = Window.orderBy(F.col("avg_rating").desc_nulls_last(), F.col("review_count").desc(), F.col("item_id").asc())
    return rows.select(F.row_number().over(w).cast("int").alias("position"),
                       "item_id", "avg_rating", "review_count", "title", "price", "image_url",
                       "description", "run_ts")


LATEST_BEST_ITEMS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY avg_rating DESC NULLS LAST, review_count DESC, item_id) AS INTEGER) AS position,
       item_id, avg_rating, review_count, title, price, image_url, description, run_ts
FROM best_snapshots WHERE run_ts = (SELECT max(run_ts) FROM best_snapshots)
ORDER BY position LIMIT 10
"""


def neighbors_of_items(item_neighbors: DataFrame, k: int = 10, digits: int | None = None) -> DataFrame:
    """At most ``k`` stored neighbours per item by similarity desc (rounded to ``digits`` if given), then
    other_item_id; ties are cut. Spark applies the per-item limit before the shuffle (WindowGroupLimit)."""
    closeness = F.col("similarity") if digits is None else F.round("similarity", digits)
    w = Window.partitionBy("item_id").orderBy(closeness.desc_nulls_last(), F.col("other_item_id").asc())
    return (item_neighbors.select("item_id", "other_item_id", "similarity",
                                  F.row_number().over(w).alias("position"))
            .where(F.col("position") <= k)
            .select("item_id", F.col("position").cast("int"), "other_item_id", "similarity"))


NEIGHBORS_OF_ITEMS_SQL = """
SELECT item_id, CAST(position AS INTEGER) AS position, other_item_id, similarity FROM (
  SELECT item_id, other_item_id, similarity, row_number() OVER (PARTITION BY item_id
         ORDER BY similarity DESC NULLS LAST, other_item_id) AS position FROM item_neighbors)
WHERE position <= 10
"""


def top_neighbors(pairs: DataFrame, k: int = 10, digits: int = 9) -> DataFrame:
    """Competition rank of similarity (rounded to ``digits``) per item; ranks up to ``k`` are
    kept, so ties straddling rank ``k`` give more than ``k`` rows."""
    w = Window.partitionBy("item_id").orderBy(F.round("similarity", digits).desc())
    return (pairs.withColumn("rank", F.rank().over(w).cast("int"))
            .where(F.col("rank") <= k))


def latest_review(reviews: DataFrame) -> DataFrame:
    """Each reviewer's newest review row: reviewed_at desc (nulls last), item_id, rating."""
    keys = desc_time_key("reviewed_at") + [F.col("item_id")] + asc_key("rating")
    return first_by(reviews, ["user_id"], keys, ["item_id", "reviewed_at", "rating"])


LATEST_REVIEW_SQL = """
SELECT user_id, item_id, reviewed_at, rating FROM (
  SELECT user_id, item_id, reviewed_at, rating, row_number() OVER (PARTITION BY user_id
         ORDER BY reviewed_at DESC NULLS LAST, item_id ASC, rating ASC NULLS LAST) AS rn FROM reviews)
WHERE rn = 1
"""


def latest_recommendations(rec_snapshots: DataFrame) -> DataFrame:
    """Each user's newest stored recommendation list, even if they missed the latest run."""
    picked = first_by(rec_snapshots, ["user_idx"], desc_key("run_ts"), ["run_ts", "recommendations"])
    return picked.select("user_idx", "run_ts", "recommendations")


LATEST_RECOMMENDATIONS_SQL = """
SELECT user_idx, run_ts, recommendations FROM (
  SELECT *, row_number() OVER (PARTITION BY user_idx ORDER BY run_ts DESC) AS rn FROM rec_snapshots)
WHERE rn = 1
"""


def review_pages(reviews: DataFrame, page_size: int = 10) -> DataFrame:
    """Every item's reviews newest first, in 1-based pages with previous/next flags.

    Order: reviewed_at desc (nulls last), then user_id, rating, review_text ascending with
    nulls last; user_name settles rows equal in all of those, so reruns page identically. Numbering runs through ``number_rows``, so an item with a huge share of all
    reviews is split over many tasks instead of one window partition.
    """
    order = [F.col("reviewed_at").desc_nulls_last(), F.col("user_id").asc_nulls_last(),
             F.col("rating").asc_nulls_last(), F.col("review_text").asc_nulls_last(),
             F.col("user_name").asc_nulls_last()]
    cols = ["item_id", "user_id", "user_name", "rating", "review_text", "reviewed_at"]
    numbered = number_rows(reviews.select(*cols), ["item_id"], order, "_n", "total_reviews")
    page = F.ceil(F.col("_n") / page_size)
    return numbered.select(
        "item_id",
        page.cast("int").alias("page"),
        (F.col("_n") - (page - 1) * page_size).cast("int").alias("position"),
        F.col("total_reviews").cast("bigint").alias("total_reviews"),
        (page > 1).alias("has_prev"),
        (page * page_size < F.col("total_reviews")).alias("has_next"),
        "user_id", "user_name", "rating", "review_text", "reviewed_at",
    )


REVIEW_PAGES_SQL = """
SELECT item_id, CAST(ceil(n / 10.0) AS INTEGER) AS page,
       CAST(n - 10 * (ceil(n / 10.0) - 1) AS INTEGER) AS position, total_reviews,
       ceil(n / 10.0) > 1 AS has_prev, ceil(n / 10.0) * 10 < total_reviews AS has_next,
       user_id, user_name, rating, review_text, reviewed_at
FROM (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY reviewed_at DESC NULLS LAST,
             user_id ASC NULLS LAST, rating ASC NULLS LAST, review_text ASC NULLS LAST,
             user_name ASC NULLS LAST) AS n,
             count(*) OVER (PARTITION BY item_id) AS total_reviews
      FROM reviews)
"""
