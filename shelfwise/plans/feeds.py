"""Feed jobs over all members."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import feeds
from shelfwise.operators.catalog import item_facts
from shelfwise.sources.tables import scan_table


def user_activity(spark: SparkSession, root: str) -> DataFrame:
    """Which home-page sections apply to each member."""
    return feeds.user_activity(scan_table(spark, root, "members"), scan_table(spark, root, "reviews"),
                               scan_table(spark, root, "rec_snapshots"))


def recommended_items(spark: SparkSession, root: str) -> DataFrame:
    """Each member's newest recommendations as catalog rows."""
    t = lambda name: scan_table(spark, root, name)
    return feeds.recommended_items(t("members"), t("rec_snapshots"), item_facts(t("products"), t("reviews")))


def similar_to_last_review(spark: SparkSession, root: str) -> DataFrame:
    """Neighbours of each member's last-reviewed item."""
    t = lambda name: scan_table(spark, root, name)
    facts = item_facts(t("products"), t("reviews"))
    return feeds.similar_to_last_review(t("members"), t("reviews"), t("item_neighbors"), facts)


def home_feed(spark: SparkSession, root: str) -> DataFrame:
    """Every member's home page as sections."""
    t = lambda name: scan_table(spark, root, name)
    return feeds.home_feed(t("members"), t("best_snapshots"), t("reviews"), t("products"),
                           t("item_neighbors"), t("rec_snapshots"))


def recommendation_coverage(spark: SparkSession, root: str) -> DataFrame:
    """How many members' newest recommendation lists reach each catalog item."""
    t = lambda name: scan_table(spark, root, name)
    return feeds.recommendation_coverage(t("members"), t("rec_snapshots"), t("products"))
