"""Small rules at the edges of the intake, log and stream readers. All rows here are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from shelfwise.functions.text import as_number
from shelfwise.operators.intake import EMAIL_PATTERN
from shelfwise.operators.ratings import approx_item_reviewers
from shelfwise.sources.review_dump import load_review_dump
from shelfwise.sources.tables import stream_table


def test_email_ending_in_a_newline_is_invalid(spark):
    df = spark.createDataFrame([("a@b.co",), ("a@b.co\n",), ("a @b.co",)], "e string")
    assert [r[0] for r in df.select(F.col("e").rlike(EMAIL_PATTERN)).collect()] == [True, False, False]


def test_only_written_out_numbers_count(spark):
    df = spark.createDataFrame([("0.5",), ("0.5d",), ("NaN",), ("1e3",), ("-2.",), ("",), (None,)], "t string")
    assert [r[0] for r in df.select(as_number(F.col("t"))).collect()] == [0.5, None, None, 1000.0, -2.0, None, None]


def test_dump_line_with_text_after_the_object_is_quarantined(spark):
    one = '{"reviewerID": "u", "asin": "i", "overall": 4.0}'
    lines = [one, one + " " + one, one + " junk}", one + "," + one, one + "  ", one + "]", one + "]]", one + "] junk"]
    df = spark.createDataFrame([(i, "f", t) for i, t in enumerate(lines)], "line_id bigint, file_name string, line string")
    good, bad = load_review_dump(df)
    assert sorted(r.line_id for r in good.collect()) == [0, 4]
    assert sorted(r.line_id for r in bad.collect()) == [1, 2, 3, 5, 6, 7]


@pytest.mark.parametrize("name", ["review_posts", "http_requests"])
def test_folder_tables_stream_by_uri(spark, sf_small, tmp_path, name):
    whole = spark.read.parquet(f"{sf_small}/{name}.parquet")
    whole.repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    query = (stream_table(spark, f"file://{tmp_path}", name).writeStream.format("memory").queryName(f"seen_{name}")
             .option("checkpointLocation", str(tmp_path / "progress")).trigger(availableNow=True).start())
    query.awaitTermination()
    assert spark.table(f"seen_{name}").count() == whole.count()


def test_estimated_reviewers_within_five_percent(spark, data_root):
    reviews = spark.read.parquet(f"{data_root}/sf0.1/reviews.parquet")
    exact = reviews.groupBy("item_id").agg(F.countDistinct("user_id").alias("n"))
    off = approx_item_reviewers(reviews).join(exact, "item_id").where(F.abs(F.col("reviewers") - F.col("n")) > 0.05 * F.col("n"))
    assert off.count() == 0
