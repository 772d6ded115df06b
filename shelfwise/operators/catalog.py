"""Catalog-side operators: distinct titles, listing cards, id-or-title lookup, catalog joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from shelfwise.functions.urls import percent_decode
from shelfwise.operators.ratings import item_rating_stats
from shelfwise.session import checkpoint_root

CATALOG_DETAILS = ["title", "price", "image_url", "description"]


def distinct_titles(products: DataFrame) -> DataFrame:
    """Distinct non-null titles, compared exactly (case, padding and empty string all kept)."""
    return products.select("title").where(F.col("title").isNotNull()).distinct()


DISTINCT_TITLES_SQL = "SELECT DISTINCT title FROM products WHERE title IS NOT NULL"


def attach_catalog(df: DataFrame, products: DataFrame, columns: list[str] | None = None,
                   how: str = "inner") -> DataFrame:
    """Equi-join on item_id adding catalog columns (title, price, image and description by default)."""
    cols = columns or CATALOG_DETAILS
    return df.join(products.select("item_id", *cols), "item_id", how)


def items_by_keys(products: DataFrame, keys: DataFrame, key: str = "item_id") -> DataFrame:
    """Catalog rows whose ``key`` occurs in ``keys`` (a semi-join; duplicates in keys are harmless)."""
    return products.join(keys.select(key), key, "left_semi")


def stars(avg_rating) -> F.Column:
    """Whole stars: the mean truncated toward zero, 0 when there is no mean."""
    return F.coalesce(F.col(avg_rating).cast("int"), F.lit(0))


def with_current_stats(df: DataFrame, reviews: DataFrame, key: str = "item_id") -> DataFrame:
    """Left-join current review count (0 if none), mean rating and stars for each row's item."""
    stats = item_rating_stats(reviews).withColumnRenamed("item_id", key)
    return (df.join(stats, key, "left")
            .withColumn("review_count", F.coalesce("review_count", F.lit(0).cast("bigint")))
            .withColumn("stars", stars("avg_rating")))


def item_facts(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """``item_id, item_idx, title, review_count, avg_rating, stars`` of every catalog item, written down once.

    Feeds join it as their last step: with both sides of that join read from disk, adaptive execution can
    split an item that very many members see.
    """
    checkpoint_root(products.sparkSession)
    return with_current_stats(products.select("item_id", "item_idx", "title"), reviews).checkpoint()


def item_cards(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Listing card of every catalog item: display title, 400-character snippet and stars."""
    title = F.col("title")
    cards = products.select(
        "item_id",
        F.when(title.isNull() | (title == ""), F.lit("Untitled")).otherwise(title).alias("display_title"),
        F.substring("description", 1, 400).alias("snippet"),
        "price", "image_url",
    )
    return with_current_stats(cards, reviews).select(
        "item_id", "display_title", "snippet", "price", "image_url", "review_count", "avg_rating", "stars")


ITEM_CARDS_SQL = """
WITH s AS (SELECT item_id, count(*) AS n, avg(rating) AS a FROM reviews GROUP BY item_id)
SELECT p.item_id,
       CASE WHEN p.title IS NULL OR p.title = '' THEN 'Untitled' ELSE p.title END AS display_title,
       substring(p.description, 1, 400) AS snippet, p.price, p.image_url,
       coalesce(s.n, 0) AS review_count, s.a AS avg_rating,
       coalesce(CAST(trunc(s.a) AS INTEGER), 0) AS stars
FROM products p LEFT JOIN s ON p.item_id = s.item_id
"""


def lookup_items(queries: DataFrame, products: DataFrame, value_col: str = "query") -> DataFrame:
    """Resolve each looked-up value to one item: an exact id match wins, else the smallest
    item_id among items whose title equals the value exactly, else nulls.

    Distinct values are resolved once and joined back, so a value asked very often does not
    multiply the catalog join.
    """
    asked = queries.select("query_id", percent_decode(value_col).alias("value"))
    values = asked.select("value").distinct()
    by_id = products.select(F.col("item_id").alias("value"), F.col("item_id").alias("id_item"),
                            F.col("title").alias("id_title"))
    by_title = (items_by_keys(products, values.select(F.col("value").alias("title")), "title")
                .groupBy(F.col("title").alias("value")).agg(F.min("item_id").alias("title_item")))
    resolved = (values.join(by_id, "value", "left").join(by_title, "value", "left")
                .select(
                    "value",
                    F.coalesce("id_item", "title_item").alias("item_id"),
                    F.when(F.col("id_item").isNotNull(), F.col("id_title"))
                     .when(F.col("title_item").isNotNull(), F.col("value")).alias("title"),
                    F.when(F.col("id_item").isNotNull(), F.lit("id"))
                     .when(F.col("title_item").isNotNull(), F.lit("title")).alias("matched_by"),
                ))
    return asked.join(resolved, "value", "left").select("query_id", "value", "item_id", "title", "matched_by")


def best_snapshot_drift(best_snapshots: DataFrame, products: DataFrame) -> DataFrame:
    """Rows of the newest best-items run whose stored catalog copy no longer matches the
    catalog: a changed title, price or image (null-safe), or an item gone from the catalog."""
    newest = best_snapshots.agg(F.max("run_ts").alias("run_ts"))
    run = best_snapshots.join(F.broadcast(newest), "run_ts", "left_semi")
    cur = products.select("item_id", F.col("title").alias("_t"), F.col("price").alias("_p"),
                          F.col("image_url").alias("_i"), F.lit(True).alias("_found"))
    j = run.join(cur, "item_id", "left")
    found = F.coalesce(F.col("_found"), F.lit(False))
    out = j.select("run_ts", "item_id",
                   (~found).alias("missing_from_catalog"),
                   (found & ~F.col("title").eqNullSafe(F.col("_t"))).alias("title_changed"),
                   (found & ~F.col("price").eqNullSafe(F.col("_p"))).alias("price_changed"),
                   (found & ~F.col("image_url").eqNullSafe(F.col("_i"))).alias("image_changed"),
                   F.col("title").alias("stored_title"), F.col("_t").alias("current_title"),
                   F.col("price").alias("stored_price"), F.col("_p").alias("current_price"))
    return out.where("missing_from_catalog or title_changed or price_changed or image_changed")


BEST_SNAPSHOT_DRIFT_SQL = """
WITH run AS (SELECT * FROM best_snapshots WHERE run_ts = (SELECT max(run_ts) FROM best_snapshots)),
j AS (SELECT r.*, p.item_id AS p_id, p.title AS t, p.price AS pr, p.image_url AS iu
      FROM run r LEFT JOIN products p ON p.item_id = r.item_id)
SELECT * FROM (
  SELECT run_ts, item_id, p_id IS NULL AS missing_from_catalog,
         p_id IS NOT NULL AND title IS DISTINCT FROM t AS title_changed,
         p_id IS NOT NULL AND price IS DISTINCT FROM pr AS price_changed,
         p_id IS NOT NULL AND image_url IS DISTINCT FROM iu AS image_changed,
         title AS stored_title, t AS current_title, price AS stored_price, pr AS current_price FROM j)
WHERE missing_from_catalog OR title_changed OR price_changed OR image_changed
"""
