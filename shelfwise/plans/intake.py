"""Intake jobs: review dump loading, review checks, sign-up registration."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from shelfwise.operators import intake
from shelfwise.sources.review_dump import REVIEW_ROW_COLUMNS, load_review_dump as parse_dump, parse_review_lines, read_dump_files
from shelfwise.session import output_or_scratch
from shelfwise.sources.sinks import refuse_own_input, write_replace
from shelfwise.sources.tables import IMPORTED, path_exists, scan_table


def load_review_dump(spark: SparkSession, root: str, output_root: str | None = None) -> DataFrame:
    """Typed review rows from the raw dump lines. The rows are written to ``reviews.parquet``
    and the unparsable lines to ``quarantine.parquet`` under ``output_root`` (a fresh folder
    under the checkpoint root when none is given); a rerun replaces both."""
    good, bad = parse_dump(scan_table(spark, root, "review_lines"))
    output_root = output_or_scratch(spark, output_root, "review-dump")
    write_replace(good, os.path.join(output_root, "reviews.parquet"), root=root)
    write_replace(bad, os.path.join(output_root, "quarantine.parquet"), root=root)
    return spark.read.parquet(os.path.join(output_root, "reviews.parquet"))


def import_review_dumps(spark: SparkSession, root: str, dumps: str, store: str | None = None) -> DataFrame:
    """Add the reviews of the dump files at ``dumps`` to the stored ones, each user and item once.

    New reviews and unreadable lines are kept below ``store`` (a fresh folder under the checkpoint root when none
    is given); with the tables' own root they are stored reviews from then on, and a second run adds none.
    Returns for each file how many lines were unreadable, repeated or added.
    """
    store = output_or_scratch(spark, store, "review-import")
    added = os.path.join(store, IMPORTED["reviews"])
    run = 1 + (spark.read.parquet(added).agg(F.coalesce(F.max("import_no"), F.lit(0))).first()[0] if path_exists(spark, added) else 0)
    outcomes = os.path.join(store, "review_imports", "outcomes", f"import_no={run}")
    parsed = os.path.join(store, "review_imports", "lines", f"import_no={run}")
    # Lines get their numbers while they are read, so they are written down before they meet each other.
    parse_review_lines(read_dump_files(spark, dumps)).write.mode("overwrite").parquet(parsed)
    intake.dump_outcomes(spark.read.parquet(parsed), scan_table(spark, root, "reviews", store=store)).write.mode(
        "overwrite").partitionBy("outcome").parquet(outcomes)
    outcomes = spark.read.parquet(outcomes)
    new = outcomes.where("outcome = 'added'")
    new.select(*[c for c in REVIEW_ROW_COLUMNS if c != "line_id"]).write.mode("overwrite").parquet(os.path.join(added, f"import_no={run}"))
    return intake.count_outcomes(outcomes)


def validate_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Reasons each posted review fails, if any."""
    return intake.validate_reviews(scan_table(spark, root, "review_posts"))


def validate_users(spark: SparkSession, root: str) -> DataFrame:
    """Reasons each sign-up fails, if any."""
    return intake.validate_users(scan_table(spark, root, "signups"))


def reject_duplicate_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Posts repeating a stored review or an earlier post of the same pair."""
    return intake.reject_duplicate_reviews(scan_table(spark, root, "review_posts"), scan_table(spark, root, "reviews"))


def enrich_new_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Posts with member and item ids attached and unknown ids flagged."""
    t = lambda name: scan_table(spark, root, name)
    return intake.enrich_new_reviews(t("review_posts"), t("members"), t("products"))


def register_users(spark: SparkSession, root: str, members_output: str | None = None,
                   rejects_output: str | None = None, store: str | None = None) -> DataFrame:
    """New members from the sign-up batch. They are appended to the folder ``members_output`` and
    rejected sign-ups with their reasons written to ``rejects_output``; fresh folders under the
    checkpoint root are used when none are given. With ``added_path(root, "members")`` as
    ``members_output`` they are members from then on, so a second run adds none; ``store`` is where
    members were added before, if not below the same root.
    Returns the new member rows as written."""
    signups, members = scan_table(spark, root, "signups"), scan_table(spark, root, "members", store=store)
    new = intake.register_users(signups, members)
    base = output_or_scratch(spark, None, "registration")
    rejects_output = rejects_output or os.path.join(base, "rejected.parquet")
    members_output = members_output or os.path.join(base, "members.parquet")
    new_output = os.path.join(base, "new_members.parquet")
    write_replace(new, new_output)
    new = spark.read.parquet(new_output)
    write_replace(intake.signup_outcomes(signups, members).where("not accepted"), rejects_output, root=root)
    refuse_own_input(new, members_output, root)
    new.drop("signup_id").write.mode("append").parquet(members_output)
    return new
