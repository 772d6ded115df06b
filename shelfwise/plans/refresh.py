"""Jobs that bring derived tables up to date and build what members see from them.

All of them write below a ``store``. With the tables' own root as store, every other job reads the results as
part of the stored tables; without one, a fresh folder under the checkpoint root is used.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from shelfwise.operators import feeds, intake
from shelfwise.operators import similarity as sim
from shelfwise.operators.catalog import item_facts
from shelfwise.operators.ratings import unique_ratings
from shelfwise.plans.catalog import publish_best_items, refresh_titles
from shelfwise.plans.intake import register_users
from shelfwise.plans.recommendations import publish_als_recommendations
from shelfwise.plans.similarity import build_similarity_table
from shelfwise.session import output_or_scratch
from shelfwise.sources.sinks import run_timestamp, write_replace
from shelfwise.sources.tables import ADDED, IMPORTED, REBUILT, added_path, path_exists, scan_table
from shelfwise.streaming.reviews import run_review_stream
from shelfwise.streaming.runner import BATCH_COL, read_batches

STEPS = (REBUILT["item_neighbors"], ADDED["rec_snapshots"], "titles", ADDED["best_snapshots"])


def nightly_refresh(spark: SparkSession, root: str, output_root: str | None = None,
                    run_ts: int | None = None) -> DataFrame:
    """Run the four daily jobs in schedule order and return one summary row per step:
    (step, path, rows, run_ts). Snapshot histories get this run's partition; the similarity and
    title tables are replaced. Rerunning with the same ``run_ts`` leaves the same tables."""
    out = output_or_scratch(spark, output_root, "nightly")
    ts = run_timestamp() if run_ts is None else int(run_ts)
    paths = {s: os.path.join(out, s) for s in STEPS}
    similar, recommended, titles, best = STEPS
    results = [
        build_similarity_table(spark, root, output=paths[similar]),
        publish_als_recommendations(spark, root, run_ts=ts, history=paths[recommended]),
        refresh_titles(spark, root, output=paths[titles]),
        publish_best_items(spark, root, run_ts=ts, history=paths[best]),
    ]
    summary = [(step, paths[step], df.count(), ts) for step, df in zip(STEPS, results)]
    return spark.createDataFrame(summary, "step string, path string, rows bigint, run_ts bigint")


def next_run(spark: SparkSession, root: str, store: str) -> int:
    """Now, or one second after the newest stored run if that lies ahead."""
    newest = [scan_table(spark, root, name, store=store).agg(F.max("run_ts")).first()[0]
              for name in ("rec_snapshots", "best_snapshots")]
    return max(run_timestamp(), *[n + 1 for n in newest if n is not None])


def daily_home_pages(spark: SparkSession, root: str, store: str | None = None, run_ts: int | None = None) -> DataFrame:
    """Refresh the derived tables and build every member's home page from the runs just made.

    A retry with the ``run_ts`` of a failed run replaces that run's rows.
    """
    store = output_or_scratch(spark, store, "daily")
    nightly_refresh(spark, root, store, next_run(spark, root, store) if run_ts is None else run_ts)
    t = lambda name: scan_table(spark, root, name, store=store)
    return feeds.home_feed(t("members"), t("best_snapshots"), t("reviews"), t("products"), t("item_neighbors"),
                           t("rec_snapshots"), digits=9)


def keep_similarity(spark: SparkSession, root: str, store: str) -> DataFrame:
    """Replace the similarity table below ``store`` by one that counts every review accepted so far.

    The sums behind it are kept in parts, each named for the last batch of accepted reviews it covers. Only the
    first part reads all ratings against each other; later ones join the new ratings alone. An import of review
    dumps starts a new first part.
    """
    imported = os.path.join(store, IMPORTED["reviews"])
    imports = spark.read.parquet(imported).agg(F.max("import_no")).first()[0] if path_exists(spark, imported) else 0
    parts = os.path.join(store, "rating_products", f"imports={imports or 0}")
    reviews = scan_table(spark, root, "reviews", store=store)
    accepted = read_batches(spark, added_path(store, "reviews"))
    newest = -1 if accepted is None else accepted.agg(F.coalesce(F.max(BATCH_COL), F.lit(-1))).first()[0]
    done = spark.read.parquet(parts).agg(F.max("upto")).first()[0] if path_exists(spark, parts) else None
    if done is None:
        sim.rating_products(unique_ratings(reviews)).write.mode("overwrite").parquet(os.path.join(parts, f"upto={newest}"))
    elif newest > done:
        new = unique_ratings(accepted.where(F.col(BATCH_COL) > done))
        sim.added_rating_products(new, unique_ratings(reviews)).write.mode("overwrite").parquet(
            os.path.join(parts, f"upto={newest}"))
    table = os.path.join(store, REBUILT["item_neighbors"])
    write_replace(sim.table_from_products(spark.read.parquet(parts)), table, root=root)
    return spark.read.parquet(table)


def intake_to_feed(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Take in waiting sign-ups and posted reviews, and show each member who posted what resembles their newest review.

    Accepted members and reviews, the reasons for all rejections and the new similarity table are kept below
    ``store``. A second run finds nothing new and returns no rows.
    """
    store = output_or_scratch(spark, store, "intake")
    if not path_exists(spark, os.path.join(store, "rating_products")):
        keep_similarity(spark, root, store)
    register_users(spark, root, added_path(store, "members"),
                   os.path.join(os.path.dirname(added_path(store, "members")), "rejected"), store)
    accepted = added_path(store, "reviews")
    before = read_batches(spark, accepted)
    seen = -1 if before is None else before.agg(F.coalesce(F.max(BATCH_COL), F.lit(-1))).first()[0]
    run_review_stream(spark, root, os.path.dirname(accepted), store=store)
    neighbors = keep_similarity(spark, root, store)
    t = lambda name: scan_table(spark, root, name, store=store)
    posted = read_batches(spark, accepted)
    members = t("members").select("user_id").distinct()
    members = members.join(posted.where(F.col(BATCH_COL) > seen).select("user_id"), "user_id", "left_semi") if posted is not None \
        else members.limit(0)
    return feeds.similar_to_last_review(members, t("reviews"), neighbors, item_facts(t("products"), t("reviews")), digits=9).drop("stars")


# The whole path as one query: `everyone` are members with new accounts, `every_review` includes accepted posts.
FEED_AFTER_INTAKE_SQL = f"""
WITH valid AS (SELECT *, row_number() OVER (PARTITION BY email ORDER BY submitted_at, signup_id) AS rn FROM signups
               WHERE regexp_full_match(email, '[^\\s@]+@[^\\s@.]+(\\.[^\\s@.]+)+') AND length(user_name) BETWEEN 4 AND 25),
everyone AS (SELECT user_id, user_name, user_idx FROM members UNION ALL
             SELECT email, user_name, NULL FROM valid WHERE rn = 1 AND email NOT IN (SELECT user_id FROM members)),
accepted AS ({intake.ACCEPTED_REVIEWS_SQL.replace("JOIN members m", "JOIN everyone m")}),
every_review AS (SELECT user_id, item_id, rating, reviewed_at FROM reviews UNION ALL
                 SELECT user_id, item_id, rating, reviewed_at FROM accepted),
near AS ({sim.SIMILARITY_TABLE_SQL.replace("FROM reviews", "FROM every_review")}),
seed AS (SELECT user_id, item_id AS seed_item_id,
                row_number() OVER (PARTITION BY user_id ORDER BY reviewed_at DESC NULLS LAST, item_id) AS rn FROM every_review),
place AS (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY round(similarity, 9) DESC, other_item_id) AS position FROM near),
s AS (SELECT item_id, count(*) AS n, avg(rating) AS a FROM every_review GROUP BY item_id)
SELECT seed.user_id, seed_item_id, CAST(position AS INTEGER) AS position, p.item_id, p.title, similarity, s.n AS review_count, s.a AS avg_rating
FROM seed JOIN products sp ON sp.item_id = seed_item_id JOIN place ON place.item_id = seed_item_id AND position <= 10
JOIN products p ON p.item_id = other_item_id JOIN s ON s.item_id = p.item_id
WHERE seed.rn = 1 AND seed.user_id IN (SELECT user_id FROM accepted)
"""
