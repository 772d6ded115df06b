import os
import tempfile

import pytest
from pyspark.sql import functions as F

from shelfwise.operators.catalog import attach_catalog, items_by_keys
from shelfwise.operators.ratings import rating_triples
from shelfwise.sources.sinks import upsert, write_replace, write_snapshot, write_upsert
from shelfwise.sources.tables import scan_table


def test_scan_registers_view(spark, sf_small):
    df = scan_table(spark, sf_small, "products", view=True)
    assert spark.sql("SELECT count(*) AS n FROM products").first().n == df.count()
    assert "related" in df.columns and dict(df.dtypes)["price"] == "double"


def test_upsert_replaces_keys_and_keeps_rows(spark):
    old = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], "k string, v int")
    new = spark.createDataFrame([("b", 20), ("d", 40)], "k string, v int")
    got = sorted(tuple(r) for r in upsert(old, new, ["k"]).collect())
    assert got == [("a", 1), ("b", 20), ("c", 3), ("d", 40)]


def test_writers_refuse_their_own_input(spark):
    base = tempfile.mkdtemp(prefix="sink-")
    path = os.path.join(base, "t")
    spark.createDataFrame([("a", 1)], "k string, v int").write.parquet(path)
    stored = spark.read.parquet(path)
    with pytest.raises(ValueError):
        write_replace(stored.withColumn("v", F.col("v") + 1), path)
    with pytest.raises(ValueError):
        write_upsert(stored, stored, ["k"], path)
    other = os.path.join(base, "t2")
    write_upsert(stored, spark.createDataFrame([("a", 5), ("z", 9)], "k string, v int"), ["k"], other)
    assert sorted(tuple(r) for r in spark.read.parquet(other).collect()) == [("a", 5), ("z", 9)]
    assert spark.read.parquet(path).count() == 1


def test_snapshot_retry_replaces_only_its_run(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="snap-"), "h")
    df = spark.createDataFrame([("a",), ("b",)], "k string")
    write_snapshot(df, path, 1)
    write_snapshot(df, path, 2)
    write_snapshot(df.limit(1), path, 2)
    got = sorted((r.run_ts, r.k) for r in spark.read.parquet(path).collect())
    assert [g for g in got if g[0] == 1] == [(1, "a"), (1, "b")] and len([g for g in got if g[0] == 2]) == 1


def test_key_semi_join_and_catalog_join(spark):
    prods = spark.createDataFrame([("i1", 1, "T1"), ("i2", 2, "T2")], "item_id string, item_idx int, title string")
    keys = spark.createDataFrame([(2,), (2,), (7,)], "item_idx int")
    assert [r.item_id for r in items_by_keys(prods, keys, "item_idx").collect()] == ["i2"]
    rows = spark.createDataFrame([("i1", 3.0), ("i9", 1.0)], "item_id string, score double")
    assert [(r.item_id, r.title) for r in attach_catalog(rows, prods, ["title"]).collect()] == [("i1", "T1")]
    tri = rating_triples(spark.createDataFrame([("u", "i", 4)], "who string, what string, stars int"),
                         "who", "what", "stars")
    assert tri.columns == ["user_id", "item_id", "rating"] and tri.first().rating == 4.0
