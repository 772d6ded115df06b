"""Jobs that add to stored tables or rewrite them, on private copies of the small tables."""

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F
from shelfwise.plans import encoding, intake, ratings, similarity
from shelfwise.sources.tables import added_path, scan_table
from shelfwise.streaming import reviews as review_streams


@pytest.fixture
def own_copy(sf_small):
    root = tempfile.mkdtemp(prefix="own-tables-")
    for name in ("products", "reviews", "members", "review_posts", "signups"):
        shutil.copy(os.path.join(sf_small, f"{name}.parquet"), root)
    return root


def test_accepted_reviews_and_members_become_stored_rows(spark, own_copy):
    count = lambda name: scan_table(spark, own_copy, name).count()
    members, reviews = count("members"), count("reviews")
    new = intake.register_users(spark, own_copy, members_output=added_path(own_copy, "members")).count()
    assert new > 0 and count("members") == members + new
    assert intake.register_users(spark, own_copy, members_output=added_path(own_copy, "members")).count() == 0
    out = review_streams.run_review_stream(spark, own_copy)
    accepted = review_streams.accepted_reviews(spark, out).count()
    assert accepted > 0 and count("reviews") == reviews + accepted
    assert ratings.item_rating_stats(spark, own_copy).agg(F.sum("review_count")).first()[0] == reviews + accepted
    # The same posts once more, as a retried batch and as a new stream elsewhere.
    posts = scan_table(spark, own_copy, "review_posts")
    review_streams.process_batch(spark, own_copy, out, posts, 0)
    assert count("reviews") == reviews + accepted
    assert review_streams.review_intake_stream(spark, own_copy).count() == 0


def test_ids_are_rewritten_in_place(spark, own_copy):
    before = scan_table(spark, own_copy, "reviews").drop("user_idx", "item_idx").collect()
    coded = encoding.encode_ids(spark, own_copy, own_copy)
    after = scan_table(spark, own_copy, "reviews")
    assert after.count() == coded.count() == len(before) and after.where("user_idx is null or item_idx is null").count() == 0
    assert sorted(map(repr, after.drop("user_idx", "item_idx").collect())) == sorted(map(repr, before))
    first = {r.user_id: r for r in encoding.align_member_ids(spark, own_copy, own_copy).collect()}
    assert len({r.user_idx for r in first.values()}) == len(first) == scan_table(spark, own_copy, "members").count()
    ids = {r.user_id: r.user_idx for r in after.select("user_id", "user_idx").distinct().collect()}
    owner = {i: u for u, i in ids.items()}
    assert all(r.user_idx is not None and owner.get(r.user_idx, u) == u for u, r in first.items())
    assert all(r.user_idx == ids[u] for u, r in first.items() if u in ids)
    again = encoding.align_member_ids(spark, own_copy, own_copy).collect()
    assert all(r.user_idx == r.old_user_idx == first[r.user_id].user_idx for r in again)


def test_no_job_replaces_a_source_table(spark, own_copy):
    for path in (f"{own_copy}/reviews.parquet", f"file:{own_copy}/reviews.parquet", own_copy):
        with pytest.raises(ValueError):
            similarity.build_similarity_table(spark, own_copy, output=path)
    assert scan_table(spark, own_copy, "reviews").count() > 0
