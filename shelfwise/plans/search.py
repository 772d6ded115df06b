"""Search jobs over all logged search strings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import search
from shelfwise.session import output_or_scratch
from shelfwise.sources.sinks import write_replace
from shelfwise.sources.tables import scan_table


def clean_queries(spark: SparkSession, root: str) -> DataFrame:
    """Decoded search strings with a validity flag."""
    return search.clean_queries(scan_table(spark, root, "search_queries"))


def text_postings(spark: SparkSession, root: str) -> DataFrame:
    """Term statistics of catalog titles, descriptions and the title table."""
    return search.text_postings(scan_table(spark, root, "products"))


def index_titles(spark: SparkSession, root: str, output: str | None = None) -> str:
    """Store what title suggestions read of the catalog at ``output`` (a fresh folder under the checkpoint root when
    none is given), replacing an older index there. Returns the folder."""
    output = output_or_scratch(spark, output, "title-index")
    postings = os.path.join(output, "postings")
    write_replace(search.title_postings(scan_table(spark, root, "products")), postings, root=root)
    write_replace(search.best_gains(spark.read.parquet(postings)), os.path.join(output, "gains"), root=root)
    return output


def suggest_titles(spark: SparkSession, root: str, index: str | None = None) -> DataFrame:
    """Ten best-matching distinct titles per search, from the ``index`` that ``index_titles`` stored; without one, the
    catalog is indexed first."""
    index = index or index_titles(spark, root)
    postings, gains = (spark.read.parquet(os.path.join(index, part)) for part in ("postings", "gains"))
    return search.suggest_from_postings(scan_table(spark, root, "search_queries"), postings, gains)


def search_items(spark: SparkSession, root: str, page: int = 1) -> DataFrame:
    """One result page of ranked catalog items per search."""
    return search.search_items(scan_table(spark, root, "search_queries"), scan_table(spark, root, "products"), page)


def rank_by_edit_distance(spark: SparkSession, root: str) -> DataFrame:
    """Ten closest titles by edit distance per search."""
    return search.rank_by_edit_distance(scan_table(spark, root, "search_queries"),
                                        scan_table(spark, root, "products"))


def zero_result_queries(spark: SparkSession, root: str) -> DataFrame:
    """Valid searches matching no catalog text."""
    return search.zero_result_queries(scan_table(spark, root, "search_queries"), scan_table(spark, root, "products"))


def popular_queries(spark: SparkSession, root: str) -> DataFrame:
    """Search strings by frequency, case- and padding-insensitive."""
    return search.popular_queries(scan_table(spark, root, "search_queries"))
