"""Exact copies by sorting the corpus by content."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from shelfwise.llm.rows import documents, ids_and_text, settle, shuffle_width

EXACT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def mark_exact_copies(docs: DataFrame, keep: str = "smallest", normalise=None, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """For every row: which row of its group of equal texts stays.

    Texts are range-partitioned by their first bytes and digest, with sampled splitters, and sorted by
    their normalised bytes (spilling to disk as needed), so equal texts become neighbours and are compared in full.
    Only a text with more copies than two tasks' fair share is cut into pieces by document id. One row of each such
    piece, with its text, is gathered to agree on the group's size and on the row that stays.

    ``normalise`` maps the text column to the compared one (default: unchanged). A null text
    equals an empty one. Of rows with the same id and text, one stays. Null ids lose to others.
    Returns ``doc_id, keep_id, group_size, kept, text_sha256``, one row per input row.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep is 'smallest' or 'largest'")
    width = shuffle_width(docs.sparkSession)
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = ids_and_text(docs, id_col, text_col).select(
        "doc_id", (normalise(text) if normalise else text).cast("binary").alias("body"))
    rows = rows.withColumn("text_sha256", F.sha2("body", 256))
    copies = settle(rows.groupBy("text_sha256").agg(F.count(F.lit(1)).alias("copies")))
    share = max(1, (copies.agg(F.sum("copies")).first()[0] or 0) // width)
    # At most half as many texts as tasks can have so many copies.
    hot = copies.where(F.col("copies") > 2 * share).select("text_sha256", F.ceil(F.col("copies") / share).alias("pieces"))
    place = ["head", "text_sha256", "piece"]
    rows = rows.join(F.broadcast(hot), "text_sha256", "left").select(
        F.substring("body", 1, 16).alias("head"), "text_sha256", "body", "doc_id", F.col("pieces").isNotNull().alias("cut"),
        F.coalesce(F.pmod(F.xxhash64("doc_id"), "pieces"), F.lit(0)).alias("piece"))
    best, first = (F.min, F.col("doc_id").asc_nulls_last()) if keep == "smallest" else \
        (F.max, F.col("doc_id").desc_nulls_last())
    equal = Window.partitionBy(*place, "body")
    marked = settle(
        rows.repartitionByRange(width, *place)
        .withColumn("place", F.row_number().over(equal.orderBy(first)))
        .withColumn("piece_size", F.count(F.lit(1)).over(equal))
        .select("doc_id", "piece", "place", "piece_size", "text_sha256",
                F.when(F.col("cut") & (F.col("place") == 1), F.col("body")).alias("body")))
    group = Window.partitionBy("text_sha256", "body")
    heads = marked.where("place = 1").select(
        "text_sha256", "piece", best("doc_id").over(group).alias("keep_id"),
        F.sum("piece_size").over(group).alias("group_size"))
    return marked.join(heads, ["text_sha256", "piece"]).select(
        "doc_id", "keep_id", "group_size",
        ((F.col("place") == 1) & F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"), "text_sha256")


def drop_exact_copies(docs: DataFrame, keep: str = "smallest", id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with their own columns.

    Rows are matched by id and text digest; rows repeated in both leave one row.
    """
    stays = mark_exact_copies(docs, keep, None, id_col, text_col).where("kept").select(
        F.col("doc_id").alias("stay_id"), F.col("text_sha256").alias("stay_sha256"))
    digest = F.sha2(F.coalesce(docs[text_col], F.lit("")).cast("binary"), 256)
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                         docs[id_col].alias("row_id"), digest.alias("row_sha256"))
    same_row = Window.partitionBy("row_id", "row_sha256").orderBy("row_id")
    return (packed.join(stays, F.col("row_id").eqNullSafe(F.col("stay_id"))
                        & (F.col("row_sha256") == F.col("stay_sha256")), "left_semi")
            .withColumn("copy", F.row_number().over(same_row)).where("copy = 1").select("row.*"))


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the copy that stays: the one with the largest id of each group."""
    return mark_exact_copies(documents(spark, root), keep="largest")
