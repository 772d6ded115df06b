"""Similarity jobs: co-rated pair sums, the three similarity measures and the daily table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import nearest, similarity as sim
from shelfwise.operators.ratings import unique_ratings
from shelfwise.session import output_or_scratch
from shelfwise.sources.sinks import write_replace
from shelfwise.sources.tables import scan_table


def corated_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Common raters and rating-product sums of every ordered item pair."""
    return sim.corated_pairs(unique_ratings(scan_table(spark, root, "reviews")))


def cosine_similarity(spark: SparkSession, root: str) -> DataFrame:
    """Cosine similarity of every ordered pair of co-rated items, uncut."""
    return sim.item_similarity(unique_ratings(scan_table(spark, root, "reviews")), "cosine")


def adjusted_cosine_similarity(spark: SparkSession, root: str) -> DataFrame:
    """Similarity on ratings centred by each user's mean."""
    return sim.item_similarity(unique_ratings(scan_table(spark, root, "reviews")), "adjusted_cosine")


def pearson_similarity(spark: SparkSession, root: str) -> DataFrame:
    """Similarity on ratings centred by each item's mean."""
    return sim.item_similarity(unique_ratings(scan_table(spark, root, "reviews")), "pearson")


def approx_similar_items(spark: SparkSession, root: str) -> DataFrame:
    """Each item's ten most similar items by cosine, at a cost that grows with the ratings and not with their pairs."""
    return nearest.approx_similar_items(unique_ratings(scan_table(spark, root, "reviews")))


def build_similarity_table(spark: SparkSession, root: str, method: str = "cosine", k: int = 10,
                           output: str | None = None) -> DataFrame:
    """The daily top-``k`` neighbour table, replacing the stored table at ``output`` (a fresh
    folder under the checkpoint root when none is given). An unknown ``method`` raises before
    anything is read."""
    sim.check_method(method)
    table = sim.similarity_table(scan_table(spark, root, "reviews"), method, k)
    output = output_or_scratch(spark, output, "item-similarity")
    write_replace(table, output, root=root)
    return spark.read.parquet(output)
