import pytest

from shelfwise.operators import feeds
from shelfwise.operators.catalog import item_facts
from shelfwise.plans import feeds as plan
from tests.oracle import assert_same


@pytest.mark.parametrize("root_name", ["sf_small", "sf_odd"])
def test_feed_jobs_match_sql(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    assert_same(plan.user_activity(spark, root), root, feeds.USER_ACTIVITY_SQL)
    assert_same(plan.recommended_items(spark, root), root, feeds.RECOMMENDED_ITEMS_SQL)
    assert_same(plan.similar_to_last_review(spark, root), root, feeds.SIMILAR_TO_LAST_REVIEW_SQL)
    assert_same(plan.home_feed(spark, root), root, feeds.HOME_FEED_SQL)


def test_member_without_reviews_gets_no_similar_rows(spark):
    members = spark.createDataFrame([("a@x.io", "Ann", 1)], "user_id string, user_name string, user_idx int")
    reviews = spark.createDataFrame([("b@x.io", "i1", 3.0, None)],
                                    "user_id string, item_id string, rating double, reviewed_at timestamp")
    products = spark.createDataFrame([("i1", 1, "T1"), ("i2", 2, "T2")], "item_id string, item_idx int, title string")
    nb = spark.createDataFrame([("i1", "i2", 0.5)], "item_id string, other_item_id string, similarity double")
    assert feeds.similar_to_last_review(members, reviews, nb, item_facts(products, reviews)).count() == 0
