import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import intake
from shelfwise.plans import intake as plan
from shelfwise.sources.review_dump import load_review_dump
from tests.oracle import assert_same


@pytest.mark.parametrize("root_name", ["sf_small", "sf_odd"])
def test_intake_jobs_match_sql(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    assert_same(plan.validate_reviews(spark, root), root, intake.VALIDATE_REVIEWS_SQL)
    assert_same(plan.validate_users(spark, root), root, intake.VALIDATE_USERS_SQL)
    assert_same(plan.reject_duplicate_reviews(spark, root), root, intake.REJECT_DUPLICATE_REVIEWS_SQL)
    assert_same(plan.enrich_new_reviews(spark, root), root, intake.ENRICH_NEW_REVIEWS_SQL)
    t = lambda n: spark.read.parquet(f"{root}/{n}.parquet")
    acc = intake.accepted_reviews(t("review_posts"), t("reviews"), t("members"), t("products"))
    assert_same(acc, root, intake.ACCEPTED_REVIEWS_SQL)


def test_review_checks(spark):
    rows = [(1, "u", "i", 5.0, "Great read"), (2, "u", "i", 5.0, None), (3, "u", "i", None, "Great read"),
            (4, "u", " ", 0.0, "ab"), (5, "u", "i", 6.0, "  \t "), (6, "u", "i", -1.0, "éèêë")]
    posts = spark.createDataFrame(rows, "post_id bigint, user_id string, item_id string, rating double, review_text string")
    got = {r.post_id: list(r.errors) for r in intake.validate_reviews(posts).collect()}
    assert got == {1: [], 2: ["missing_text"], 3: ["missing_rating"],
                   4: ["missing_rating", "short_text", "missing_item"], 5: ["missing_text"], 6: []}
    ranged = {r.post_id: list(r.errors) for r in intake.validate_reviews(posts, (1, 5)).collect()}
    assert ranged[5] == ["missing_text", "rating_out_of_range"] and ranged[6] == ["rating_out_of_range"]


def test_email_rule(spark):
    emails = ["a@b.co", "a@b", "@b.co", "a@@b.co", "a b@c.de", "a@b..co", "a@.b.co", "A.B@C.D.E", None, "a@b.co."]
    df = spark.createDataFrame([(i, e, "Name") for i, e in enumerate(emails)], "signup_id bigint, email string, user_name string")
    got = [("bad_email" not in r.errors) for r in intake.validate_users(df).orderBy("signup_id").collect()]
    assert got == [True, False, False, False, False, False, False, True, False, False]


def test_one_signup_per_email_and_new_ids(spark):
    t = dt.datetime(2024, 1, 1)
    signups = spark.createDataFrame(
        [(1, "new@x.io", "Newbie", t), (2, "new@x.io", "Newbie", t), (3, "old@x.io", "Oldie", t),
         (4, "OLD@x.io", "Oldie", t), (5, "bad", "Name", t)],
        "signup_id bigint, email string, user_name string, submitted_at timestamp")
    members = spark.createDataFrame([("old@x.io", "Old", 41, t)], "user_id string, user_name string, user_idx int, created_at timestamp")
    got = sorted((r.signup_id, r.user_id, r.user_idx) for r in intake.register_users(signups, members).collect())
    assert got == [(1, "new@x.io", 42), (4, "OLD@x.io", 43)]
    outcomes = intake.signup_outcomes(signups, members)
    assert outcomes.count() == 5 and outcomes.where("accepted").count() == 2


def test_dump_lines_round_trip(spark, sf_odd):
    lines = spark.read.parquet(f"{sf_odd}/review_lines.parquet")
    good, bad = load_review_dump(lines)
    assert good.count() + bad.count() == lines.count()
    assert good.select("line_id").distinct().count() == good.count()
    assert good.where(F.col("user_id").isNull() | F.col("item_id").isNull()).count() == 0


def test_dump_line_forms(spark):
    # Made-up dump lines covering the accepted and rejected shapes.
    lines = [
        '{"reviewerID": "A1", "asin": "B1", "overall": "4.0", "helpful": [1, "2"], "unixReviewTime": "1367107200"}',
        "{'reviewerID': 'A2', 'asin': 'B2', 'overall': 5, 'extra': {'x': [1]}}",
        "{'reviewerID': None, 'asin': 'B3'}",
        "{'reviewerID': u'A4', 'asin': 'B4'}",
        '{"reviewerID": "A5", "asin": "B5", "overall": 3',
        "",
        '{"asin": "B6"}',
    ]
    df = spark.createDataFrame([(i, "f.json.gz", l) for i, l in enumerate(lines)], "line_id bigint, file_name string, line string")
    good, bad = load_review_dump(df)
    rows = {r.line_id: r for r in good.collect()}
    assert sorted(rows) == [0, 1]
    assert rows[0].rating == 4.0 and list(rows[0].helpful) == [1, 2]
    assert rows[0].reviewed_at == dt.datetime(2013, 4, 28, 0, 0)
    assert rows[1].rating == 5.0 and rows[1].reviewed_at is None
    assert sorted(r.line_id for r in bad.collect()) == [2, 3, 4, 5, 6]


def test_dump_files_read_back(spark, tmp_path):
    import gzip
    # Made-up dump lines: one good, one broken.
    path = tmp_path / "dump.json.gz"
    with gzip.open(path, "wt", encoding="utf-8") as fh:
        fh.write('{"reviewerID": "A1", "asin": "B1", "overall": 5.0}\n')
        fh.write("{'reviewerID': None}\n")
    from shelfwise.sources.review_dump import read_dump_files
    lines = read_dump_files(spark, str(path))
    good, bad = load_review_dump(lines)
    assert lines.count() == 2 and good.count() == 1 and bad.count() == 1
    assert good.first().item_id == "B1" and bad.first().file_name.endswith("dump.json.gz")
