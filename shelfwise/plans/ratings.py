"""Rating statistics jobs over the stored reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import ratings as op
from shelfwise.session import output_or_scratch
from shelfwise.sources.sinks import write_replace
from shelfwise.sources.tables import scan_table


def item_rating_stats(spark: SparkSession, root: str) -> DataFrame:
    """Review count and mean rating of every reviewed item."""
    return op.item_rating_stats(scan_table(spark, root, "reviews"))


def user_rating_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per-reviewer activity and rating habits."""
    return op.user_rating_stats(scan_table(spark, root, "reviews"))


def orphan_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Reviewed items with no catalog entry."""
    return op.orphan_reviews(scan_table(spark, root, "reviews"), scan_table(spark, root, "products"))


def approx_item_reviewers(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct reviewers per item (HyperLogLog++, about 1% standard error)."""
    return op.approx_item_reviewers(scan_table(spark, root, "reviews"))


def dedupe_reviews(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """One review per (user, item), the first written, written to ``output`` (never the reviews
    table itself; a fresh folder under the checkpoint root when none is given)."""
    output = output_or_scratch(spark, output, "deduped-reviews")
    write_replace(op.dedupe_reviews(scan_table(spark, root, "reviews")), output, root=root)
    return spark.read.parquet(output)


def rating_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Per-item counts of reviews at each whole star."""
    return op.rating_histogram(scan_table(spark, root, "reviews"))


def review_helpfulness(spark: SparkSession, root: str) -> DataFrame:
    """Helpful-vote totals and share per item."""
    return op.review_helpfulness(scan_table(spark, root, "reviews"))
