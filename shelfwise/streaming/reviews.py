"""The review intake stream and the live views fed by it.

Posted reviews are read as a file stream; every micro-batch runs the intake rules
(``operators.intake.intake_outcomes``) inside ``foreachBatch`` against the pairs of user and item
reviewed before, so late posts are judged like any other. These pairs (``reviewed_pairs``) are
gathered from the stored reviews whenever the stream starts, in hash buckets of the user; a batch reads
only the buckets of its own users and adds what it accepts. Each batch writes, as its own ``batch_id`` partition (so a retried
batch replaces itself):

* ``accepted``  - accepted posts as review rows (the rows appended to the reviews table),
* ``rejected``  - every other post with its reasons,
* ``item_deltas`` - per-item review count and rating sums of the accepted posts,
* ``hourly_deltas`` - per (hour of posted_at, item) counts of the accepted posts.

The stored item statistics (``item_stats``) are updated in place: the table is partitioned
into hash buckets of item_id, each batch rewrites only the buckets its items fall in (dynamic
partition overwrite), and every rewritten row records the batch applied, so a retried batch
finds its buckets already updated and adds nothing.

Replayed posts already handled by an earlier batch are skipped by post_id. A single writer is
assumed while the stream runs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from shelfwise.operators import intake
from shelfwise.session import checkpoint_root, scratch_path
from shelfwise.sources.tables import ADDED, added_path, full_path, path_exists, scan_table, stream_table
from shelfwise.streaming.runner import BATCH_COL, read_batches, write_batch


STAT_BUCKETS = 64
PAIR_BUCKETS = 64


def _paths(output: str) -> dict[str, str]:
    return {name: os.path.join(output, name) for name in
            ("accepted", "rejected", "item_deltas", "hourly_deltas", "item_stats", "reviewed_pairs", "_checkpoint")}


def reviews_before(spark: SparkSession, root: str, output: str) -> DataFrame:
    """The stored reviews without those that the stream at ``output`` itself accepted."""
    own = full_path(spark, _paths(output)["accepted"]) == full_path(spark, added_path(root, "reviews"))
    return scan_table(spark, root, "reviews", skip=ADDED["reviews"] if own else None)


def _bucket(c: str = "item_id", buckets: int = STAT_BUCKETS) -> F.Column:
    return F.pmod(F.xxhash64(c), F.lit(buckets)).cast("int")


def gather_pairs(spark: SparkSession, root: str, output: str) -> None:
    """Write down which user has reviewed which item, in buckets of the user; ``batch_id`` is -1 for
    reviews that did not come from this stream."""
    pairs = reviews_before(spark, root, output).select(*intake.POST_KEYS, F.lit(-1).cast("bigint").alias(BATCH_COL))
    accepted = read_batches(spark, _paths(output)["accepted"])
    if accepted is not None:
        pairs = pairs.unionByName(accepted.select(*intake.POST_KEYS, F.col(BATCH_COL).cast("bigint")))
    pairs = pairs.withColumn("bucket", _bucket("user_id", PAIR_BUCKETS))
    (pairs.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(_paths(output)["reviewed_pairs"]))


def pairs_before(spark: SparkSession, output: str, posts: DataFrame, batch_id: int) -> DataFrame:
    """The pairs reviewed before a batch, from the buckets of its users alone."""
    buckets = [r[0] for r in posts.select(_bucket("user_id", PAIR_BUCKETS)).distinct().collect()]
    pairs = spark.read.parquet(_paths(output)["reviewed_pairs"])
    return pairs.where(F.col("bucket").isin(buckets) & (F.col(BATCH_COL) < batch_id)).select(*intake.POST_KEYS)


def _write_buckets(df: DataFrame, path: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("bucket").parquet(path))


def init_item_stats(spark: SparkSession, root: str, output: str) -> None:
    """Create the stored item statistics from the stored reviews, once."""
    path = _paths(output)["item_stats"]
    if path_exists(spark, path):
        return
    base = reviews_before(spark, root, output).groupBy("item_id").agg(
        F.count(F.lit(1)).alias("review_count"), F.sum("rating").alias("rating_sum"),
        F.count("rating").alias("rating_n"))
    _write_buckets(base.withColumn("applied_batch", F.lit(-1).cast("bigint")).withColumn("bucket", _bucket()), path)


def apply_item_deltas(spark: SparkSession, output: str, deltas: DataFrame, batch_id: int) -> None:
    """Fold one batch's per-item deltas into the buckets they touch, once per batch."""
    path = _paths(output)["item_stats"]
    deltas = deltas.withColumn("bucket", _bucket())
    touched = deltas.select("bucket").distinct()
    current = spark.read.parquet(path).join(touched, "bucket", "left_semi")
    done = current.where(F.col("applied_batch") >= batch_id).select("bucket").distinct()
    fresh = (current.join(done, "bucket", "left_anti").drop("applied_batch")
             .unionByName(deltas.join(done, "bucket", "left_anti"))
             .groupBy("bucket", "item_id").agg(F.sum("review_count").alias("review_count"),
                                               F.sum("rating_sum").alias("rating_sum"),
                                               F.sum("rating_n").alias("rating_n"))
             .withColumn("applied_batch", F.lit(batch_id).cast("bigint")))
    # Materialize first, so the rewrite never reads the partitions it replaces.
    fresh = fresh.checkpoint(eager=True)
    if not fresh.isEmpty():
        _write_buckets(fresh.select("item_id", "review_count", "rating_sum", "rating_n", "applied_batch", "bucket"),
                       path)


def process_batch(spark: SparkSession, root: str, output: str, posts: DataFrame, batch_id: int,
                  store: str | None = None) -> None:
    """Judge one micro-batch of posts and write its outputs."""
    p = _paths(output)
    members, products = (scan_table(spark, root, n, store=store) for n in ("members", "products"))
    posts = intake.distinct_posts(posts)
    earlier = [t for t in (read_batches(spark, p["accepted"], before=batch_id),
                           read_batches(spark, p["rejected"], before=batch_id)) if t is not None]
    ids = posts.select("post_id")
    for t in earlier:
        # Driven by this batch's (small) id set: the growing tables are only scanned past it.
        seen = t.select("post_id").join(ids, "post_id", "left_semi").distinct()
        posts = posts.join(seen, "post_id", "left_anti")
    stored = pairs_before(spark, output, posts, batch_id)
    outcomes = intake.intake_outcomes(posts, stored, members, products).persist()
    try:
        accepted = outcomes.where("accepted").select(*intake.ACCEPTED_COLUMNS)
        write_batch(accepted, p["accepted"], batch_id)
        write_batch(outcomes.where("not accepted").select("post_id", "user_id", "item_id", "errors"),
                    p["rejected"], batch_id)
        fresh = read_batches(spark, p["accepted"]).where(F.col(BATCH_COL) == batch_id)
        (fresh.select(*intake.POST_KEYS, F.col(BATCH_COL).cast("bigint"), _bucket("user_id", PAIR_BUCKETS).alias("bucket"))
         .coalesce(1).write.mode("append").partitionBy("bucket").parquet(p["reviewed_pairs"]))
        write_batch(fresh.groupBy("item_id").agg(F.count(F.lit(1)).alias("review_count"),
                                                 F.sum("rating").alias("rating_sum"),
                                                 F.count("rating").alias("rating_n")),
                    p["item_deltas"], batch_id)
        deltas = read_batches(spark, p["item_deltas"]).where(F.col(BATCH_COL) == batch_id).drop(BATCH_COL)
        apply_item_deltas(spark, output, deltas, batch_id)
        write_batch(fresh.groupBy(F.window("reviewed_at", "1 hour").start.alias("window_start"), "item_id")
                    .agg(F.count(F.lit(1)).alias("reviews")), p["hourly_deltas"], batch_id)
    finally:
        outcomes.unpersist()


def start_review_stream(spark: SparkSession, root: str, output: str, max_files_per_trigger: int | None = None,
                        available_now: bool = True, store: str | None = None):
    """Start the intake stream over ``review_posts`` writing under ``output``; ``store`` is where members were
    added, if not below the same root."""
    checkpoint_root(spark)
    gather_pairs(spark, root, output)
    init_item_stats(spark, root, output)
    src = stream_table(spark, root, "review_posts", max_files_per_trigger)
    q = (src.writeStream.option("checkpointLocation", _paths(output)["_checkpoint"])
         .foreachBatch(lambda df, bid: process_batch(df.sparkSession, root, output, df, bid, store)))
    q = q.trigger(availableNow=True) if available_now else q.trigger(processingTime="10 seconds")
    return q.start()


def run_review_stream(spark: SparkSession, root: str, output: str | None = None,
                      max_files_per_trigger: int | None = None, store: str | None = None) -> str:
    """Handle all posts available. Without ``output`` the accepted reviews become part of the stored ones:
    every job that scans the reviews table reads them too."""
    output = output or os.path.dirname(added_path(root, "reviews"))
    query = start_review_stream(spark, root, output, max_files_per_trigger, store=store)
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    return output


def accepted_reviews(spark: SparkSession, output: str) -> DataFrame:
    """Every post accepted so far, as review rows."""
    df = read_batches(spark, _paths(output)["accepted"])
    if df is None:
        return spark.createDataFrame([], "post_id bigint, user_id string, item_id string, user_idx int, "
                                         "item_idx int, user_name string, rating double, review_text string, "
                                         "summary string, reviewed_at timestamp")
    return df.select(*intake.ACCEPTED_COLUMNS)


def current_item_stats(spark: SparkSession, root: str, output: str) -> DataFrame:
    """The stored item statistics: review count and mean rating over the stored reviews plus
    every accepted post, as kept up to date by the stream."""
    init_item_stats(spark, root, output)
    stats = spark.read.parquet(_paths(output)["item_stats"])
    return stats.select("item_id", "review_count",
                        F.try_divide(F.col("rating_sum"), F.col("rating_n")).alias("avg_rating"))


def trending_items(spark: SparkSession, output: str, k: int = 10) -> DataFrame:
    """Per hour of posted_at, the ``k`` items with most accepted posts (ties by item_id)."""
    deltas = read_batches(spark, _paths(output)["hourly_deltas"])
    if deltas is None:
        return spark.createDataFrame([], "window_start timestamp, position int, item_id string, reviews bigint")
    counts = deltas.groupBy("window_start", "item_id").agg(F.sum("reviews").alias("reviews"))
    w = Window.partitionBy("window_start").orderBy(F.col("reviews").desc(), F.col("item_id").asc())
    return (counts.withColumn("position", F.row_number().over(w).cast("int")).where(F.col("position") <= k)
            .select("window_start", "position", "item_id", "reviews"))


def review_intake_stream(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Run the intake stream over all posts available and return the accepted reviews."""
    out = run_review_stream(spark, root, output or scratch_path(spark, "review-stream"))
    return accepted_reviews(spark, out)


def live_item_stats_stream(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Run the intake stream and return the item statistics it keeps current."""
    out = run_review_stream(spark, root, output or scratch_path(spark, "review-stream"))
    return current_item_stats(spark, root, out)


def trending_items_stream(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Run the intake stream and return the hourly top-10 items by accepted posts."""
    out = run_review_stream(spark, root, output or scratch_path(spark, "review-stream"))
    return trending_items(spark, out)


LIVE_ITEM_STATS_SQL = f"""
WITH accepted AS ({intake.ACCEPTED_REVIEWS_SQL}),
allr AS (SELECT item_id, rating FROM reviews UNION ALL SELECT item_id, rating FROM accepted)
SELECT item_id, count(*) AS review_count, avg(rating) AS avg_rating FROM allr GROUP BY item_id
"""

TRENDING_ITEMS_SQL = f"""
WITH accepted AS ({intake.ACCEPTED_REVIEWS_SQL}),
c AS (SELECT time_bucket(INTERVAL 1 hour, reviewed_at) AS window_start, item_id, count(*) AS reviews
      FROM accepted GROUP BY 1, 2)
SELECT window_start, CAST(pos AS INTEGER) AS position, item_id, reviews FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY reviews DESC, item_id) AS pos FROM c)
WHERE pos <= 10
"""
