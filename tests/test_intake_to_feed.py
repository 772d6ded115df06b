"""From sign-ups and posts to what members see, on private copies of the small tables."""

import os
import re
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F
from shelfwise.plans import refresh
from shelfwise.plans.feeds import home_feed
from shelfwise.sources.tables import scan_table
from shelfwise.streaming import reviews as review_streams
from tests.oracle import assert_same

@pytest.fixture
def own_copy(sf_small):
    root = tempfile.mkdtemp(prefix="own-tables-")
    for name in ("products", "reviews", "members", "review_posts", "signups", "rec_snapshots", "best_snapshots", "item_neighbors"):
        shutil.copy(os.path.join(sf_small, f"{name}.parquet"), root)
    return root


@pytest.mark.parametrize("root_name", ["sf_small", "sf_odd"])
def test_feed_after_intake_matches_sql(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    assert_same(refresh.intake_to_feed(spark, root), root, refresh.FEED_AFTER_INTAKE_SQL)


def test_a_batch_reads_only_the_buckets_of_its_users(spark, own_copy):
    out = review_streams.run_review_stream(spark, own_copy)
    posts = scan_table(spark, own_copy, "review_posts").where("user_id is not null").limit(1)
    pairs = review_streams.pairs_before(spark, out, posts, 10 ** 6)
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^]]*bucket", plan)
    bucket = posts.select(review_streams._bucket("user_id", review_streams.PAIR_BUCKETS)).first()[0]
    read = spark.read.parquet(f"{out}/reviewed_pairs").where(F.col("bucket") == bucket)
    assert pairs.count() == read.count() < scan_table(spark, own_copy, "reviews").count()


def test_home_pages_show_the_run_just_made(spark, own_copy):
    pages = refresh.daily_home_pages(spark, own_copy, own_copy)
    again = home_feed(spark, own_copy)
    key = lambda df, section: sorted((r.user_id, r.position, r.item_id) for r in df.where(F.col("section") == section).collect())
    for section in ("best", "recommended"):
        assert key(pages, section) == key(again, section) != []
    run = scan_table(spark, own_copy, "best_snapshots")
    newest = run.agg(F.max("run_ts")).first()[0]
    assert {r.item_id for r in run.where(F.col("run_ts") == newest).collect()} == {i for _, _, i in key(pages, "best")}
