"""Per-item and per-user rating statistics, review de-duplication and rating triples.

All of these are grouped aggregates, which Spark combines map-side before shuffling, so an
item or reviewer holding a large share of the rows costs no more than any other group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from shelfwise.functions.ordering import asc_key, first_by

REVIEW_COLUMNS = ["user_id", "item_id", "user_idx", "item_idx", "user_name", "helpful",
                  "review_text", "summary", "rating", "reviewed_at"]


def item_rating_stats(reviews: DataFrame) -> DataFrame:
    """Review rows and mean non-null rating per item_id; 0 is a rating, null ratings only count."""
    return reviews.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("review_count"),
        F.avg("rating").alias("avg_rating"),
    )


ITEM_RATING_STATS_SQL = """
SELECT item_id, count(*) AS review_count, avg(rating) AS avg_rating
FROM reviews GROUP BY item_id
"""


def user_rating_stats(reviews: DataFrame) -> DataFrame:
    """Activity summary per reviewer: rows, rated rows, mean rating, distinct items, active period."""
    return reviews.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("review_count"),
        F.count("rating").alias("rated_count"),
        F.avg("rating").alias("avg_rating"),
        F.countDistinct("item_id").alias("item_count"),
        F.min("reviewed_at").alias("first_reviewed_at"),
        F.max("reviewed_at").alias("last_reviewed_at"),
    )


USER_RATING_STATS_SQL = """
SELECT user_id, count(*) AS review_count, count(rating) AS rated_count, avg(rating) AS avg_rating,
       count(DISTINCT item_id) AS item_count, min(reviewed_at) AS first_reviewed_at,
       max(reviewed_at) AS last_reviewed_at
FROM reviews GROUP BY user_id
"""


def orphan_reviews(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Reviewed items missing from the catalog, with review and reviewer counts.

    The reviews are reduced to one row per item first, so the anti-join against the catalog
    shuffles one row per item rather than every review.
    """
    per_item = reviews.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("review_count"),
        F.countDistinct("user_id").alias("reviewer_count"),
        F.min("reviewed_at").alias("first_reviewed_at"),
        F.max("reviewed_at").alias("last_reviewed_at"),
    )
    return per_item.join(products.select("item_id"), "item_id", "left_anti")


ORPHAN_REVIEWS_SQL = """
SELECT item_id, count(*) AS review_count, count(DISTINCT user_id) AS reviewer_count,
       min(reviewed_at) AS first_reviewed_at, max(reviewed_at) AS last_reviewed_at
FROM reviews WHERE item_id NOT IN (SELECT item_id FROM products WHERE item_id IS NOT NULL)
GROUP BY item_id
"""


def approx_item_reviewers(reviews: DataFrame, precision: int = 12) -> DataFrame:
    """Exact review rows and a HyperLogLog estimate of distinct reviewers per item.

    The sketch stays a short list for items with few reviewers, and is exact there."""
    return reviews.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("review_count"),
        F.greatest(F.lit(1).cast("bigint"), F.hll_sketch_estimate(F.hll_sketch_agg("user_id", precision))).alias("reviewers"),
    )


def first_written_keys() -> list[Column]:
    """Sort keys that put the review written first in front: the earliest, ties by the other columns, nulls last."""
    return (asc_key(F.unix_micros("reviewed_at")) + asc_key("review_text") + asc_key("summary")
            + asc_key("rating") + asc_key("user_name") + asc_key("helpful"))


def dedupe_reviews(reviews: DataFrame) -> DataFrame:
    """One review per exact (user_id, item_id): the first written, all ten columns unchanged.

    Earliest ``reviewed_at`` wins (nulls last); ties fall to review_text, summary, rating,
    user_name and helpful, each ascending with nulls last.
    """
    keys = first_written_keys() + asc_key("user_idx") + asc_key("item_idx")
    payload = [c for c in REVIEW_COLUMNS if c not in ("user_id", "item_id")]
    kept = first_by(reviews, ["user_id", "item_id"], keys, payload)
    return kept.select(*REVIEW_COLUMNS)


DEDUPE_REVIEWS_SQL = """
SELECT user_id, item_id, user_idx, item_idx, user_name, helpful, review_text, summary, rating, reviewed_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY
      reviewed_at ASC NULLS LAST, review_text ASC NULLS LAST, summary ASC NULLS LAST,
      rating ASC NULLS LAST, user_name ASC NULLS LAST, helpful ASC NULLS LAST,
      user_idx ASC NULLS LAST, item_idx ASC NULLS LAST) AS rn
  FROM reviews
) WHERE rn = 1
"""


def rating_triples(df: DataFrame, user_col: str = "user_id", item_col: str = "item_id",
                   rating_col: str = "rating") -> DataFrame:
    """Project caller-named columns to (user_id, item_id, rating)."""
    return df.select(F.col(user_col).alias("user_id"), F.col(item_col).alias("item_id"),
                     F.col(rating_col).cast("double").alias("rating"))


def unique_ratings(reviews: DataFrame) -> DataFrame:
    """One rating per (user_id, item_id) from rows with a rating: the earliest by
    reviewed_at (nulls last), ties to the smaller rating."""
    rated = reviews.where(F.col("rating").isNotNull())
    keys = asc_key(F.unix_micros("reviewed_at")) + [F.col("rating")]
    return rating_triples(first_by(rated, ["user_id", "item_id"], keys, ["rating"]))


UNIQUE_RATINGS_SQL = """
SELECT user_id, item_id, rating FROM (
  SELECT user_id, item_id, rating, row_number() OVER (PARTITION BY user_id, item_id
      ORDER BY reviewed_at ASC NULLS LAST, rating ASC) AS rn
  FROM reviews WHERE rating IS NOT NULL
) WHERE rn = 1
"""


def rating_histogram(reviews: DataFrame) -> DataFrame:
    """Per item: review rows at each whole star 0..5 (the rating rounded down, capped to 0..5),
    rows without a rating, and all rows - the data behind a listing page's rating bars."""
    star = F.least(F.greatest(F.floor("rating"), F.lit(0)), F.lit(5))
    aggs = [F.count(F.when(star == s, 1)).alias(f"stars_{s}") for s in range(6)]
    return reviews.groupBy("item_id").agg(*aggs, F.count(F.when(F.col("rating").isNull(), 1)).alias("unrated"),
                                          F.count(F.lit(1)).alias("review_count"))


RATING_HISTOGRAM_SQL = """
SELECT item_id, """ + ", ".join(
    f"count(*) FILTER (WHERE least(greatest(floor(rating), 0), 5) = {s}) AS stars_{s}" for s in range(6)) + """,
       count(*) FILTER (WHERE rating IS NULL) AS unrated, count(*) AS review_count
FROM reviews GROUP BY item_id
"""


def review_helpfulness(reviews: DataFrame) -> DataFrame:
    """Per item: helpful and total votes summed over its reviews' ``helpful`` pairs, the number
    of reviews that received any vote, and the helpful share (null without votes)."""
    helpful = F.get(F.col("helpful"), 0).cast("bigint")
    total = F.get(F.col("helpful"), 1).cast("bigint")
    return (reviews.groupBy("item_id")
            .agg(F.sum(F.coalesce(helpful, F.lit(0))).alias("helpful_votes"),
                 F.sum(F.coalesce(total, F.lit(0))).alias("total_votes"),
                 F.count(F.when(total > 0, 1)).alias("voted_reviews"))
            .withColumn("helpful_share", F.try_divide(F.col("helpful_votes"), F.col("total_votes"))))


REVIEW_HELPFULNESS_SQL = """
SELECT item_id, sum(coalesce(CAST(helpful[1] AS BIGINT), 0)) AS helpful_votes,
       sum(coalesce(CAST(helpful[2] AS BIGINT), 0)) AS total_votes,
       count(*) FILTER (WHERE helpful[2] > 0) AS voted_reviews,
       CASE WHEN sum(coalesce(CAST(helpful[2] AS BIGINT), 0)) = 0 THEN NULL
            ELSE sum(coalesce(CAST(helpful[1] AS BIGINT), 0)) / sum(coalesce(CAST(helpful[2] AS BIGINT), 0)) END
         AS helpful_share
FROM reviews GROUP BY item_id
"""
