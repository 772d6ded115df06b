import pytest
from pyspark.sql import functions as F

from shelfwise.operators import ratings as op
from shelfwise.plans import ratings as plan
from tests.oracle import assert_same


@pytest.mark.parametrize("root_name", ["sf_small", "sf_odd"])
def test_item_and_user_stats_match_sql(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    assert_same(plan.item_rating_stats(spark, root), root, op.ITEM_RATING_STATS_SQL)
    assert_same(plan.user_rating_stats(spark, root), root, op.USER_RATING_STATS_SQL)
    assert_same(plan.orphan_reviews(spark, root), root, op.ORPHAN_REVIEWS_SQL)
    assert_same(plan.dedupe_reviews(spark, root), root, op.DEDUPE_REVIEWS_SQL)


def test_null_ratings_count_but_do_not_average(spark):
    df = spark.createDataFrame(
        [("u1", "a", 0.0), ("u2", "a", None), ("u3", "a", 4.0), ("u1", "b", None)],
        "user_id string, item_id string, rating double")
    got = {r.item_id: (r.review_count, r.avg_rating) for r in op.item_rating_stats(df).collect()}
    assert got == {"a": (3, 2.0), "b": (1, None)}


def test_approx_reviewers_within_five_percent(spark, sf_mid):
    reviews = spark.read.parquet(f"{sf_mid}/reviews.parquet")
    exact = reviews.groupBy("item_id").agg(F.countDistinct("user_id").alias("exact"))
    got = plan.approx_item_reviewers(spark, sf_mid).join(exact, "item_id")
    bad = got.where(F.abs(F.col("reviewers") - F.col("exact")) > 0.05 * F.col("exact")).count()
    assert bad == 0
    assert got.count() == reviews.select("item_id").distinct().count()


def test_unique_ratings_keeps_earliest_then_smaller(spark):
    import datetime as dt
    t1, t2 = dt.datetime(2020, 1, 1), dt.datetime(2020, 1, 2)
    df = spark.createDataFrame(
        [("u", "a", 5.0, t2), ("u", "a", 3.0, t1), ("u", "a", 1.0, None), ("u", "b", 4.0, t1),
         ("u", "b", 2.0, t1), ("v", "a", None, t1), ("v", "a", 2.0, None)],
        "user_id string, item_id string, rating double, reviewed_at timestamp")
    got = {(r.user_id, r.item_id): r.rating for r in op.unique_ratings(df).collect()}
    assert got == {("u", "a"): 3.0, ("u", "b"): 2.0, ("v", "a"): 2.0}
