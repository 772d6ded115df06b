import os
import tempfile

from pyspark.sql import Window, functions as F

from shelfwise.operators import intake, logs
from shelfwise.operators.ratings import item_rating_stats
from shelfwise.streaming import logs as log_streams
from shelfwise.streaming import reviews as review_streams
from tests.oracle import assert_same

OTHER_TABLES = ["reviews", "members", "products", "log_records", "http_requests", "review_posts"]


def split_source(spark, root, table, order_col, parts, replay=False):
    """A private copy of ``root`` where ``table`` is a folder of ``parts`` files in ``order_col``
    order (the rest are links to the originals); with ``replay`` the last file repeats rows."""
    work = tempfile.mkdtemp(prefix="stream-src-")
    for t in OTHER_TABLES:
        if t != table:
            os.symlink(os.path.join(root, f"{t}.parquet"), os.path.join(work, f"{t}.parquet"))
    df = spark.read.parquet(os.path.join(root, f"{table}.parquet"))
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    folder = os.path.join(work, f"{table}.parquet")
    for i in range(1, parts + 1):
        chunk = ranked.where(F.col("_part") == i).drop("_part")
        if replay and i == parts:
            chunk = chunk.unionByName(ranked.where(F.col("_part") == 1).drop("_part").limit(5))
        chunk.coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))
    return work, folder


def _files(folder):
    return sorted(os.path.join(folder, d) for d in os.listdir(folder))


def staged(spark, root, table, order_col, parts=3, replay=True):
    """Stage the split source: the first file now, the rest later (to test restarts)."""
    work, folder = split_source(spark, root, table, order_col, parts, replay=replay)
    hidden = tempfile.mkdtemp(prefix="stream-later-")
    later = []
    for d in _files(folder)[1:]:
        target = os.path.join(hidden, os.path.basename(d))
        os.rename(d, target)
        later.append(target)
    return work, folder, later


def release(folder, later):
    for d in later:
        for f in os.listdir(d):
            if f.endswith(".parquet"):
                os.rename(os.path.join(d, f), os.path.join(folder, f"{os.path.basename(d)}-{f}"))


def _flatten(folder):
    for d in _files(folder):
        if os.path.isdir(d):
            for f in os.listdir(d):
                if f.endswith(".parquet"):
                    os.rename(os.path.join(d, f), os.path.join(folder, f"{os.path.basename(d)}-{f}"))


def test_review_stream_restart_matches_batch(spark, sf_small):
    work, folder, later = staged(spark, sf_small, "review_posts", "received_at")
    _flatten(folder)
    out = tempfile.mkdtemp(prefix="review-out-")
    review_streams.run_review_stream(spark, work, out, max_files_per_trigger=1)
    first = review_streams.accepted_reviews(spark, out).count()
    release(folder, later)
    review_streams.run_review_stream(spark, work, out, max_files_per_trigger=1)
    review_streams.run_review_stream(spark, work, out, max_files_per_trigger=1)
    accepted = review_streams.accepted_reviews(spark, out)
    assert accepted.count() >= first
    assert accepted.select("post_id").distinct().count() == accepted.count()
    assert_same(accepted, sf_small, intake.ACCEPTED_REVIEWS_SQL)
    assert_same(review_streams.current_item_stats(spark, work, out), sf_small, review_streams.LIVE_ITEM_STATS_SQL)
    assert_same(review_streams.trending_items(spark, out), sf_small, review_streams.TRENDING_ITEMS_SQL)
    stats = review_streams.current_item_stats(spark, work, out)
    reviews = spark.read.parquet(f"{sf_small}/reviews.parquet")
    expected = item_rating_stats(reviews.select("item_id", "rating").unionByName(accepted.select("item_id", "rating")))
    diff = stats.join(expected.withColumnRenamed("review_count", "c").withColumnRenamed("avg_rating", "a"),
                      "item_id", "full_outer")
    assert diff.where((F.col("c") != F.col("review_count")) | (F.abs(F.coalesce("a", F.lit(-1.0)) -
                      F.coalesce("avg_rating", F.lit(-1.0))) > 1e-9) | F.col("c").isNull()
                      | F.col("review_count").isNull()).count() == 0
    trend = review_streams.trending_items(spark, out).collect()
    counts = {}
    for r in accepted.select(F.date_trunc("hour", "reviewed_at").alias("h"), "item_id").collect():
        counts[(r.h, r.item_id)] = counts.get((r.h, r.item_id), 0) + 1
    want = {}
    for (h, item), n in counts.items():
        want.setdefault(h, []).append((-n, item))
    want = {(h, pos + 1): (item, -n) for h, lst in want.items() for pos, (n, item) in enumerate(sorted(lst)[:10])}
    assert {(r.window_start, r.position): (r.item_id, r.reviews) for r in trend} == want


def test_log_stream_restart_publishes_once(spark, sf_small):
    work, folder, later = staged(spark, sf_small, "log_records", "record_no", replay=False)
    _flatten(folder)
    out = tempfile.mkdtemp(prefix="log-out-")
    log_streams.publish_log_stream(spark, work, out)
    release(folder, later)
    got = log_streams.publish_log_stream(spark, work, out)
    want = logs.publishable_records(spark.read.parquet(f"{sf_small}/log_records.parquet"))
    assert got.count() == want.count()
    assert got.select("record_no").distinct().count() == got.count()
    assert got.join(want, ["record_no", "value"], "left_anti").count() == 0


def test_request_streams_match_batch(spark, sf_small):
    work, folder, later = staged(spark, sf_small, "http_requests", "request_no")
    _flatten(folder)
    out1, out2 = tempfile.mkdtemp(prefix="req-out-"), tempfile.mkdtemp(prefix="win-out-")
    log_streams.request_log_stream(spark, work, out1)
    log_streams.request_rate_windows(spark, work, out2)
    release(folder, later)
    got = log_streams.request_log_stream(spark, work, out1)
    raw = spark.read.parquet(f"{sf_small}/http_requests.parquet")
    want = logs.log_messages(logs.request_log_records(raw))
    assert got.count() == want.count() == got.select("request_no").distinct().count()
    assert got.join(want, ["request_no", "value"], "left_anti").count() == 0
    windows = log_streams.request_rate_windows(spark, work, out2)
    assert_same(windows, sf_small, log_streams.REQUEST_RATE_WINDOWS_SQL)


def test_item_stats_retry_applies_a_batch_once(spark, sf_small):
    out = tempfile.mkdtemp(prefix="stats-")
    review_streams.init_item_stats(spark, sf_small, out)
    before = {r.item_id: (r.review_count, r.avg_rating) for r in review_streams.current_item_stats(spark, sf_small, out).collect()}
    delta = spark.createDataFrame([("new-item", 2, 9.0, 2), (next(iter(before)), 1, 5.0, 1)],
                                  "item_id string, review_count bigint, rating_sum double, rating_n bigint")
    review_streams.apply_item_deltas(spark, out, delta, 0)
    review_streams.apply_item_deltas(spark, out, delta, 0)
    after = {r.item_id: (r.review_count, r.avg_rating) for r in review_streams.current_item_stats(spark, sf_small, out).collect()}
    assert after["new-item"] == (2, 4.5)
    first = next(iter(before))
    assert after[first][0] == before[first][0] + 1
    assert len(after) == len(before) + 1
