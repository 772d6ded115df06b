"""Scans read only the columns a job uses, and simple filters reach the Parquet reader."""

import re

from shelfwise.plans import catalog, logs, ratings


def _scans(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.findall(r"ReadSchema: (struct<[^>\n]*>)", plan), plan


def test_stats_read_two_columns(spark, sf_small):
    schemas, _ = _scans(ratings.item_rating_stats(spark, sf_small))
    assert schemas == ["struct<item_id:string,rating:double>"]


def test_best_items_prunes_catalog_and_reviews(spark, sf_small):
    from shelfwise.operators.ranking import best_items
    from shelfwise.sources.tables import scan_table
    df = best_items(scan_table(spark, sf_small, "reviews"), scan_table(spark, sf_small, "products"))
    schemas, _ = _scans(df)
    assert "struct<item_id:string,rating:double>" in schemas
    assert all("related" not in s and "created_at" not in s for s in schemas)


def test_request_filters_are_pushed(spark, sf_small):
    schemas, plan = _scans(logs.item_page_views(spark, sf_small))
    assert "PushedFilters: [" in plan and "EqualTo(method,GET)" in plan and "EqualTo(status,200)" in plan
    assert all("query_string" not in s and "request_id" not in s for s in schemas)


def test_latest_best_items_reads_history_once_per_use(spark, sf_small):
    schemas, _ = _scans(catalog.latest_best_items(spark, sf_small))
    assert "struct<run_ts:bigint>" in schemas
