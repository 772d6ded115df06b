"""Catalog jobs: the title table, best-items runs, listing cards and lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import catalog as cat
from shelfwise.operators import ranking as rk
from shelfwise.session import output_or_scratch
from shelfwise.sources.sinks import read_run, run_timestamp, write_replace, write_snapshot
from shelfwise.sources.tables import scan_table


def refresh_titles(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Distinct catalog titles, replacing the stored titles table at ``output`` (a fresh
    folder under the checkpoint root when none is given); returns the table as written."""
    output = output_or_scratch(spark, output, "titles")
    write_replace(cat.distinct_titles(scan_table(spark, root, "products")), output, root=root)
    return spark.read.parquet(output)


def publish_best_items(spark: SparkSession, root: str, run_ts: int | None = None,
                       history: str | None = None, minimum_count: int = 10, limit: int = 10) -> DataFrame:
    """One best-items run stamped with ``run_ts`` (now, by default), appended to the
    run_ts-partitioned ``history`` (a fresh folder under the checkpoint root when none is
    given); a retry of the same run replaces its rows. Returns the stored run."""
    ts = run_timestamp() if run_ts is None else int(run_ts)
    run = rk.best_items(scan_table(spark, root, "reviews"), scan_table(spark, root, "products"),
                        minimum_count, limit)
    history = output_or_scratch(spark, history, "best-items")
    write_snapshot(run, history, ts, root=root)
    return read_run(spark, history, ts).select(*rk.BEST_ITEM_COLUMNS, "run_ts")


def latest_best_items(spark: SparkSession, root: str) -> DataFrame:
    """The newest stored best-items run with positions."""
    return rk.latest_best_items(scan_table(spark, root, "best_snapshots"))


def item_cards(spark: SparkSession, root: str) -> DataFrame:
    """Listing card of every catalog item."""
    return cat.item_cards(scan_table(spark, root, "products"), scan_table(spark, root, "reviews"))


def lookup_items(spark: SparkSession, root: str) -> DataFrame:
    """Resolve every searched value to a catalog item by id, else by title."""
    return cat.lookup_items(scan_table(spark, root, "search_queries"), scan_table(spark, root, "products"))


def review_pages(spark: SparkSession, root: str, page_size: int = 10) -> DataFrame:
    """Every item's reviews in pages, newest first."""
    return rk.review_pages(scan_table(spark, root, "reviews"), page_size)


def latest_review(spark: SparkSession, root: str) -> DataFrame:
    """Each reviewer's newest review."""
    return rk.latest_review(scan_table(spark, root, "reviews"))


def neighbors_of_items(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """At most ``k`` stored neighbours per item."""
    return rk.neighbors_of_items(scan_table(spark, root, "item_neighbors"), k)


def latest_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Each user's newest stored recommendation list."""
    return rk.latest_recommendations(scan_table(spark, root, "rec_snapshots"))


def best_snapshot_drift(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the newest best-items run that are stale against the catalog."""
    return cat.best_snapshot_drift(scan_table(spark, root, "best_snapshots"), scan_table(spark, root, "products"))
