import pytest

from shelfwise.operators import catalog, feeds, ratings
from shelfwise.plans import catalog as catalog_jobs
from shelfwise.plans import feeds as feed_jobs
from shelfwise.plans import ratings as rating_jobs
from tests.oracle import assert_same


@pytest.mark.parametrize("root_name", ["sf_small", "sf_odd"])
def test_added_queries_match_sql(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    assert_same(rating_jobs.rating_histogram(spark, root), root, ratings.RATING_HISTOGRAM_SQL)
    assert_same(feed_jobs.recommendation_coverage(spark, root), root, feeds.RECOMMENDATION_COVERAGE_SQL)
    assert_same(catalog_jobs.best_snapshot_drift(spark, root), root, catalog.BEST_SNAPSHOT_DRIFT_SQL)


@pytest.mark.parametrize("root_name", ["sf_small", "sf_odd"])
def test_review_helpfulness_matches_sql(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    assert_same(rating_jobs.review_helpfulness(spark, root), root, ratings.REVIEW_HELPFULNESS_SQL)


def test_review_helpfulness_odd_pairs(spark):
    df = spark.createDataFrame([("a", [2, 4]), ("a", None), ("a", [1]), ("b", [0, 0]), ("b", [])],
                               "item_id string, helpful array<int>")
    got = {r.item_id: (r.helpful_votes, r.total_votes, r.voted_reviews, r.helpful_share)
           for r in ratings.review_helpfulness(df).collect()}
    assert got == {"a": (3, 4, 1, 0.75), "b": (0, 0, 0, None)}
