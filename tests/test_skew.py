"""A third of all rows on one item and one reviewer: results stay exact and hot groups split."""

import datetime as dt

from pyspark.sql import functions as F

from shelfwise.functions.ordering import asc_key, first_by
from shelfwise.operators import ranking, ratings


def _skewed(spark, n=3000):
    base = dt.datetime(2021, 1, 1)
    rows = []
    for i in range(n):
        if i % 3 == 0:
            user, item = "hot-user", f"i{i % 400}"
        elif i % 3 == 1:
            user, item = f"u{i % 700}", "hot-item"
        else:
            user, item = f"u{i % 700}", f"i{i % 400}"
        rows.append((user, item, float(i % 6), base + dt.timedelta(minutes=i % 97)))
    return spark.createDataFrame(rows, "user_id string, item_id string, rating double, reviewed_at timestamp").repartition(6)


def test_hot_groups_aggregate_exactly(spark):
    df = _skewed(spark)
    stats = {r.item_id: r.review_count for r in ratings.item_rating_stats(df).collect()}
    assert stats["hot-item"] == 1000
    users = {r.user_id: r.review_count for r in ratings.user_rating_stats(df).collect()}
    assert users["hot-user"] == 1000
    pages = ranking.review_pages(df.withColumn("user_name", F.lit(None).cast("string"))
                                 .withColumn("review_text", F.lit("x")))
    hot = pages.where(F.col("item_id") == "hot-item")
    assert hot.count() == 1000 and hot.select("page", "position").distinct().count() == 1000
    assert hot.agg(F.max("page")).first()[0] == 100
    first = first_by(df, ["user_id"], asc_key(F.unix_micros("reviewed_at")) + [F.col("item_id")], ["item_id"])
    want = df.where(F.col("user_id") == "hot-user").orderBy("reviewed_at", "item_id").first().item_id
    assert first.where(F.col("user_id") == "hot-user").first().item_id == want
