import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import catalog as cat
from shelfwise.operators import ranking as rk
from shelfwise.plans import catalog as plan
from tests.oracle import assert_same


@pytest.mark.parametrize("root_name", ["sf_small", "sf_odd"])
def test_catalog_jobs_match_sql(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    assert_same(plan.refresh_titles(spark, root), root, cat.DISTINCT_TITLES_SQL)
    assert_same(plan.publish_best_items(spark, root, run_ts=0).drop("run_ts"), root, rk.BEST_ITEMS_SQL)
    assert_same(plan.latest_best_items(spark, root), root, rk.LATEST_BEST_ITEMS_SQL)
    assert_same(plan.item_cards(spark, root), root, cat.ITEM_CARDS_SQL)
    assert_same(plan.latest_review(spark, root), root, rk.LATEST_REVIEW_SQL)
    assert_same(plan.neighbors_of_items(spark, root), root, rk.NEIGHBORS_OF_ITEMS_SQL)
    assert_same(plan.latest_recommendations(spark, root), root, rk.LATEST_RECOMMENDATIONS_SQL)


def test_review_pages_match_sql(spark, sf_small):
    df = plan.review_pages(spark, sf_small).drop("user_name")
    assert_same(df, sf_small, rk.REVIEW_PAGES_SQL.replace("user_id, user_name,", "user_id,"))


def _reviews(spark, rows):
    return spark.createDataFrame(rows, "user_id string, item_id string, rating double, reviewed_at timestamp")


def _products(spark, ids):
    return spark.createDataFrame([(i, f"t{i}", None, None, None) for i in ids],
                                 "item_id string, title string, price double, image_url string, description string")


def test_best_items_thresholds(spark):
    few = _reviews(spark, [(f"u{u}", f"i{i}", 5.0, None) for i in range(20) for u in range(4)])
    assert rk.best_items(few, _products(spark, [f"i{i}" for i in range(20)])).count() == 0
    rows = [(f"u{u}", f"a{i}", 5.0, None) for i in range(10) for u in range(10)]
    rows += [(f"u{u}", f"b{i}", 3.0, None) for i in range(9) for u in range(10)]
    prods = _products(spark, [f"a{i}" for i in range(10)] + [f"b{i}" for i in range(9)])
    got = rk.best_items(_reviews(spark, rows), prods).collect()
    assert sorted(r.item_id for r in got) == [f"a{i}" for i in range(10)]
    assert all(r.review_count == 10 and r.avg_rating == 5.0 for r in got)


def test_best_item_missing_from_catalog_shortens_list(spark):
    rows = [(f"u{u}", f"a{i}", 5.0 - i / 10, None) for i in range(12) for u in range(10)]
    got = rk.best_items(_reviews(spark, rows), _products(spark, [f"a{i}" for i in range(1, 12)])).collect()
    assert len(got) == 9 and "a0" not in {r.item_id for r in got}


def test_review_pages_split_a_hot_item(spark):
    base = dt.datetime(2020, 1, 1)
    rows = [(f"u{i:04d}", "hot", float(i % 5), base + dt.timedelta(seconds=i)) for i in range(2500)]
    rows += [("x", "cold", 1.0, None), ("y", "cold", None, None)]
    df = spark.createDataFrame(rows, "user_id string, item_id string, rating double, reviewed_at timestamp") \
        .withColumn("user_name", F.lit(None).cast("string")).withColumn("review_text", F.lit("t"))
    pages = rk.review_pages(df.repartition(7)).collect()
    hot = sorted((r.page, r.position, r.user_id) for r in pages if r.item_id == "hot")
    assert len(hot) == 2500 and hot[0] == (1, 1, "u2499") and hot[-1] == (250, 10, "u0000")
    assert len({(p, q) for p, q, _ in hot}) == 2500
    cold = sorted((r.page, r.position, r.user_id, r.has_prev, r.has_next, r.total_reviews)
                  for r in pages if r.item_id == "cold")
    assert cold == [(1, 1, "x", False, False, 2), (1, 2, "y", False, False, 2)]


def test_lookup_prefers_id_then_smallest_title_match(spark):
    prods = spark.createDataFrame(
        [("B1", "Dune"), ("B2", "Dune"), ("Dune", "Other"), ("B3", "C++")], "item_id string, title string")
    qs = spark.createDataFrame([(1, "Dune"), (2, "B2"), (3, "C%2B%2B"), (4, "nothing"), (5, "Other")],
                               "query_id bigint, query string")
    got = {r.query_id: (r.value, r.item_id, r.title, r.matched_by) for r in cat.lookup_items(qs, prods).collect()}
    assert got == {1: ("Dune", "Dune", "Other", "id"), 2: ("B2", "B2", "Dune", "id"),
                   3: ("C++", "B3", "C++", "title"), 4: ("nothing", None, None, None),
                   5: ("Other", "Dune", "Other", "title")}


def test_best_items_history_retry_replaces_run(spark, sf_small):
    import tempfile
    hist = tempfile.mkdtemp(prefix="best-") + "/history"
    n = plan.publish_best_items(spark, sf_small, run_ts=10, history=hist).count()
    plan.publish_best_items(spark, sf_small, run_ts=10, history=hist)
    plan.publish_best_items(spark, sf_small, run_ts=20, history=hist)
    stored = spark.read.parquet(hist)
    assert stored.where("run_ts = 10").count() == n and stored.count() == 2 * n


def test_titles_rerun_leaves_same_table(spark, sf_odd):
    import tempfile
    out = tempfile.mkdtemp(prefix="titles-") + "/titles"
    first = sorted(r.title for r in plan.refresh_titles(spark, sf_odd, out).collect())
    second = sorted(r.title for r in plan.refresh_titles(spark, sf_odd, out).collect())
    assert first == second and len(first) == len(set(first))


def test_stamped_run_keeps_bigint_run_ts(spark, sf_small):
    run = plan.publish_best_items(spark, sf_small, run_ts=1796000400)
    assert dict(run.dtypes)["run_ts"] == "bigint" and {r.run_ts for r in run.collect()} == {1796000400}
