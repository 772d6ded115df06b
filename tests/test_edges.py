"""Edge cases: empty inputs, zero norms, short snapshots, members without ratings."""

import datetime as dt

from shelfwise.operators import feeds, ranking

REVIEWS = "user_id string, item_id string, rating double, reviewed_at timestamp"
PRODUCTS = "item_id string, item_idx int, title string, description string, image_url string, price double"


def test_short_newest_run_is_not_filled_from_older_runs(spark):
    rows = [(f"i{i}", 5.0 - i / 10, 10, None, None, None, None, 1) for i in range(10)]
    rows += [("new1", 4.0, 12, None, None, None, None, 2), ("new2", 4.5, 11, None, None, None, None, 2)]
    hist = spark.createDataFrame(rows, "item_id string, avg_rating double, review_count bigint, title string, "
                                       "price double, image_url string, description string, run_ts bigint")
    got = [(r.position, r.item_id) for r in ranking.latest_best_items(hist).orderBy("position").collect()]
    assert got == [(1, "new2"), (2, "new1")]


def test_member_without_ratings_or_runs(spark):
    t = dt.datetime(2024, 1, 1)
    members = spark.createDataFrame([("a@x.io", "Ann", None, t), ("b@x.io", "Bob", 3, t)],
                                    "user_id string, user_name string, user_idx int, created_at timestamp")
    reviews = spark.createDataFrame([("b@x.io", "i1", 4.0, t)], REVIEWS)
    snaps = spark.createDataFrame([(3, [(1, 0.5)], 10)], "user_idx int, recommendations array<struct<item_idx:int,score:double>>, run_ts bigint")
    got = {r.user_id: (r.review_count, r.snapshot_count, r.has_reviews, r.has_recommendations)
           for r in feeds.user_activity(members, reviews, snaps).collect()}
    assert got == {"a@x.io": (0, 0, False, False), "b@x.io": (1, 1, True, True)}


def test_home_feed_without_best_runs(spark, sf_small):
    t = lambda n: spark.read.parquet(f"{sf_small}/{n}.parquet")
    empty_best = t("best_snapshots").limit(0)
    feed = feeds.home_feed(t("members"), empty_best, t("reviews"), t("products"), t("item_neighbors"),
                           t("rec_snapshots"))
    sections = {r.section for r in feed.select("section").distinct().collect()}
    assert "best" not in sections and sections <= {"similar", "recommended"}
    assert feed.columns == feeds.FEED_COLUMNS
