"""Home-page feeds for every member at once: best items, neighbours of the last review and
the newest recommendation list, each a section of one table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from shelfwise.functions.ordering import desc_time_key, first_by
from shelfwise.operators.catalog import item_facts, stars
from shelfwise.operators.ranking import latest_best_items, latest_recommendations, neighbors_of_items
from shelfwise.session import checkpoint_root

FEED_COLUMNS = ["user_id", "section", "position", "item_id", "title", "score", "review_count", "avg_rating", "stars"]


def user_activity(members: DataFrame, reviews: DataFrame, rec_snapshots: DataFrame) -> DataFrame:
    """Per member: review rows (exact user_id) and stored recommendation runs (by user_idx)."""
    review_counts = reviews.groupBy("user_id").agg(F.count(F.lit(1)).alias("review_count"))
    runs = rec_snapshots.groupBy("user_idx").agg(F.count(F.lit(1)).alias("snapshot_count"))
    out = (members.select("user_id", "user_idx")
           .join(review_counts, "user_id", "left")
           .join(runs, "user_idx", "left")
           .select("user_id",
                   F.coalesce("review_count", F.lit(0).cast("bigint")).alias("review_count"),
                   F.coalesce("snapshot_count", F.lit(0).cast("bigint")).alias("snapshot_count")))
    return out.withColumn("has_reviews", F.col("review_count") > 0) \
              .withColumn("has_recommendations", F.col("snapshot_count") > 0)


USER_ACTIVITY_SQL = """
WITH rc AS (SELECT user_id, count(*) AS n FROM reviews GROUP BY user_id),
sc AS (SELECT user_idx, count(*) AS n FROM rec_snapshots GROUP BY user_idx)
SELECT m.user_id, coalesce(rc.n, 0) AS review_count, coalesce(sc.n, 0) AS snapshot_count,
       coalesce(rc.n, 0) > 0 AS has_reviews, coalesce(sc.n, 0) > 0 AS has_recommendations
FROM members m LEFT JOIN rc ON m.user_id = rc.user_id LEFT JOIN sc ON m.user_idx = sc.user_idx
"""


def recommended_items(members: DataFrame, rec_snapshots: DataFrame, facts: DataFrame) -> DataFrame:
    """Each member's newest recommendation list as rows of ``facts`` (see ``item_facts``).

    Entries keep their 1-based array position; entries matching no catalog item are dropped
    without renumbering, and every catalog row sharing an item_idx is returned. The lists are written
    down before they meet the members, many of whom may share one user_idx.
    """
    checkpoint_root(members.sparkSession)
    lists = latest_recommendations(rec_snapshots).checkpoint()
    listed = members.where(F.col("user_idx").isNotNull()).select("user_id", "user_idx").join(lists, "user_idx")
    entries = listed.select("user_id", F.posexplode("recommendations").alias("_pos", "_e")).select(
        "user_id", (F.col("_pos") + 1).cast("int").alias("position"),
        F.col("_e.item_idx").alias("item_idx"), F.col("_e.score").alias("score"))
    return entries.join(facts.where("item_idx is not null"), "item_idx").select(
        "user_id", "position", "item_id", "title", "score", "review_count", "avg_rating", "stars")


_STATS_CTE = "s AS (SELECT item_id, count(*) AS n, avg(rating) AS a FROM reviews GROUP BY item_id)"

RECOMMENDED_ITEMS_SQL = f"""
WITH latest AS (
  SELECT user_idx, recommendations FROM (
    SELECT *, row_number() OVER (PARTITION BY user_idx ORDER BY run_ts DESC) AS rn FROM rec_snapshots)
  WHERE rn = 1),
e AS (SELECT user_idx, CAST(g.i AS INTEGER) AS position, recommendations[g.i].item_idx AS item_idx,
             recommendations[g.i].score AS score
      FROM latest, LATERAL (SELECT unnest(range(1, len(recommendations) + 1)) AS i) g),
{_STATS_CTE}
SELECT m.user_id, e.position, p.item_id, p.title, e.score, coalesce(s.n, 0) AS review_count,
       s.a AS avg_rating, coalesce(CAST(trunc(s.a) AS INTEGER), 0) AS stars
FROM members m JOIN e ON m.user_idx = e.user_idx JOIN products p ON p.item_idx = e.item_idx
LEFT JOIN s ON s.item_id = p.item_id
"""


def last_reviewed_items(reviews: DataFrame) -> DataFrame:
    """Each reviewer's newest reviewed item (reviewed_at desc, nulls last, then item_id)."""
    keys = desc_time_key("reviewed_at") + [F.col("item_id")]
    return first_by(reviews, ["user_id"], keys, ["item_id"])


def similar_to_last_review(members: DataFrame, reviews: DataFrame, item_neighbors: DataFrame, facts: DataFrame,
                           k: int = 10, digits: int | None = None) -> DataFrame:
    """For each member, the stored neighbours of their last-reviewed item (when that item is in
    the catalog), positioned 1..k before neighbours missing from the catalog are dropped.

    With ``digits`` neighbours are ordered by their rounded similarity. Seeds and neighbour lists are written
    down first, so an item that very many members reviewed last is split over several tasks.
    """
    checkpoint_root(members.sparkSession)
    own = reviews.join(members.select("user_id").distinct(), "user_id", "left_semi")
    seeds = last_reviewed_items(own).join(facts.select("item_id"), "item_id", "left_semi")
    seeds = members.select("user_id").join(seeds.withColumnRenamed("item_id", "seed_item_id"), "user_id").checkpoint()
    neighbours = neighbors_of_items(item_neighbors, k, digits).withColumnRenamed("item_id", "seed_item_id").checkpoint()
    rows = seeds.join(neighbours, "seed_item_id").withColumnRenamed("other_item_id", "item_id")
    return rows.join(facts, "item_id").select(
        "user_id", "seed_item_id", "position", "item_id", "title", "similarity",
        "review_count", "avg_rating", "stars")


SIMILAR_TO_LAST_REVIEW_SQL = f"""
WITH seed AS (
  SELECT user_id, item_id AS seed_item_id FROM (
    SELECT user_id, item_id, row_number() OVER (PARTITION BY user_id
           ORDER BY reviewed_at DESC NULLS LAST, item_id) AS rn FROM reviews) WHERE rn = 1),
nb AS (
  SELECT item_id, other_item_id, similarity, CAST(row_number() OVER (PARTITION BY item_id
         ORDER BY similarity DESC NULLS LAST, other_item_id) AS INTEGER) AS position FROM item_neighbors),
{_STATS_CTE}
SELECT m.user_id, seed.seed_item_id, nb.position, p.item_id, p.title, nb.similarity,
       coalesce(s.n, 0) AS review_count, s.a AS avg_rating, coalesce(CAST(trunc(s.a) AS INTEGER), 0) AS stars
FROM members m JOIN seed ON m.user_id = seed.user_id
JOIN products sp ON sp.item_id = seed.seed_item_id
JOIN nb ON nb.item_id = seed.seed_item_id AND nb.position <= 10
JOIN products p ON p.item_id = nb.other_item_id
LEFT JOIN s ON s.item_id = p.item_id
"""


def best_section(members: DataFrame, best_snapshots: DataFrame, limit: int = 10) -> DataFrame:
    """The newest best-items run, the same for every member.

    The run is cut to at most ``limit`` rows, so those rows are gathered once and attached to
    each member as a literal array; the member table is scanned without any join.
    """
    best = latest_best_items(best_snapshots, limit).collect()
    entries = [F.struct(F.lit(r.position).cast("int").alias("position"),
                        F.lit(r.item_id).alias("item_id"), F.lit(r.title).cast("string").alias("title"),
                        F.lit(r.review_count).cast("bigint").alias("review_count"),
                        F.lit(r.avg_rating).cast("double").alias("avg_rating")) for r in best]
    if not entries:
        return members.select("user_id").limit(0).select(
            "user_id", F.lit("best").alias("section"), F.lit(None).cast("int").alias("position"),
            F.lit(None).cast("string").alias("item_id"), F.lit(None).cast("string").alias("title"),
            F.lit(None).cast("double").alias("score"), F.lit(None).cast("bigint").alias("review_count"),
            F.lit(None).cast("double").alias("avg_rating"), F.lit(None).cast("int").alias("stars"))
    return (members.select("user_id", F.explode(F.array(*entries)).alias("_b"))
            .select("user_id", F.lit("best").alias("section"), "_b.position", "_b.item_id", "_b.title",
                    F.lit(None).cast("double").alias("score"), "_b.review_count", "_b.avg_rating",
                    stars("_b.avg_rating").alias("stars")))


def home_feed(members: DataFrame, best_snapshots: DataFrame, reviews: DataFrame, products: DataFrame,
              item_neighbors: DataFrame, rec_snapshots: DataFrame, digits: int | None = None) -> DataFrame:
    """Best, similar and recommended sections for every member; empty sections have no rows."""
    best = best_section(members, best_snapshots)
    facts = item_facts(products, reviews)
    similar = similar_to_last_review(members, reviews, item_neighbors, facts, digits=digits).select(
        "user_id", F.lit("similar").alias("section"), "position", "item_id", "title",
        F.col("similarity").alias("score"), "review_count", "avg_rating", "stars")
    recommended = recommended_items(members, rec_snapshots, facts).select(
        "user_id", F.lit("recommended").alias("section"), "position", "item_id", "title", "score",
        "review_count", "avg_rating", "stars")
    return best.select(*FEED_COLUMNS).unionByName(similar).unionByName(recommended)


HOME_FEED_SQL = f"""
WITH best AS (
  SELECT CAST(row_number() OVER (ORDER BY avg_rating DESC NULLS LAST, review_count DESC, item_id) AS INTEGER) AS position,
         item_id, title, review_count, avg_rating
  FROM best_snapshots WHERE run_ts = (SELECT max(run_ts) FROM best_snapshots)
  ORDER BY position LIMIT 10),
sim AS ({SIMILAR_TO_LAST_REVIEW_SQL}),
rec AS ({RECOMMENDED_ITEMS_SQL})
SELECT m.user_id, 'best' AS section, b.position, b.item_id, b.title, CAST(NULL AS DOUBLE) AS score,
       b.review_count, b.avg_rating, coalesce(CAST(trunc(b.avg_rating) AS INTEGER), 0) AS stars
FROM members m, best b
UNION ALL
SELECT user_id, 'similar', position, item_id, title, similarity, review_count, avg_rating, stars FROM sim
UNION ALL
SELECT user_id, 'recommended', position, item_id, title, score, review_count, avg_rating, stars FROM rec
"""


def recommendation_coverage(members: DataFrame, rec_snapshots: DataFrame, products: DataFrame) -> DataFrame:
    """Per catalog item: how many members' newest recommendation lists contain it and its best
    position there (null when no list does) - how much of the catalog the model reaches."""
    entries = (latest_recommendations(rec_snapshots)
               .select("user_idx", F.posexplode("recommendations").alias("_pos", "_e"))
               .select("user_idx", (F.col("_pos") + 1).alias("position"), F.col("_e.item_idx").alias("item_idx")))
    hits = (members.where(F.col("user_idx").isNotNull()).select("user_id", "user_idx")
            .join(entries, "user_idx")
            .groupBy("item_idx").agg(F.countDistinct("user_id").alias("members"),
                                     F.min("position").cast("int").alias("best_position")))
    return (products.select("item_id", "item_idx").join(hits, "item_idx", "left")
            .select("item_id", F.coalesce("members", F.lit(0).cast("bigint")).alias("recommended_to"),
                    "best_position"))


RECOMMENDATION_COVERAGE_SQL = """
WITH latest AS (
  SELECT user_idx, recommendations FROM (
    SELECT *, row_number() OVER (PARTITION BY user_idx ORDER BY run_ts DESC) AS rn FROM rec_snapshots) WHERE rn = 1),
e AS (SELECT user_idx, g.i AS position, recommendations[g.i].item_idx AS item_idx
      FROM latest, LATERAL (SELECT unnest(range(1, len(recommendations) + 1)) AS i) g),
h AS (SELECT e.item_idx, count(DISTINCT m.user_id) AS members, CAST(min(e.position) AS INTEGER) AS best_position
      FROM members m JOIN e ON m.user_idx = e.user_idx GROUP BY e.item_idx)
SELECT p.item_id, coalesce(h.members, 0) AS recommended_to, h.best_position
FROM products p LEFT JOIN h ON p.item_idx = h.item_idx
"""
