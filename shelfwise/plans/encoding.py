"""Id encoding jobs: fitting dictionaries, re-encoding both tables, extending the user ids and aligning members."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import encoding as enc
from shelfwise.session import output_or_scratch
from shelfwise.sources.sinks import swap_in, upsert, write_replace
from shelfwise.sources.tables import full_path, scan_table, table_path


def encode_items(spark: SparkSession, root: str) -> DataFrame:
    """Item dictionary fitted on the catalog."""
    return enc.encode_items(scan_table(spark, root, "products"))


def encode_users(spark: SparkSession, root: str) -> DataFrame:
    """Reviewer dictionary fitted on the reviews, most active first."""
    return enc.encode_users(scan_table(spark, root, "reviews"))


def store_tables(spark: SparkSession, root: str, output_root: str, tables: dict[str, DataFrame]) -> None:
    """Write source tables with new content below ``output_root``: in place if that is ``root``."""
    if full_path(spark, output_root) == full_path(spark, root):
        swap_in(spark, root, tables)
    else:
        for name, df in tables.items():
            write_replace(df, table_path(output_root, name), root=root)


def encode_ids(spark: SparkSession, root: str, output_root: str | None = None) -> DataFrame:
    """Re-encoded reviews. The two dictionaries and both rewritten tables are written under
    ``output_root`` (``item_index``, ``user_index``, ``products``, ``reviews``; a fresh folder
    under the checkpoint root when none is given). With ``root`` itself as ``output_root`` the stored
    tables are rewritten in place: the old versions are kept beside them."""
    reviews, products, items, users = enc.encode_ids(scan_table(spark, root, "reviews"),
                                                     scan_table(spark, root, "products"))
    output_root = output_or_scratch(spark, output_root, "encoded")
    for name, df in (("item_index", items), ("user_index", users)):
        write_replace(df, table_path(output_root, name), root=root)
    store_tables(spark, root, output_root, {"products": products, "reviews": reviews})
    return spark.read.parquet(table_path(output_root, "reviews"))


def extend_user_dictionary(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Extended reviewer dictionary. It is written to ``output``/user_index.parquet, and the reviews with their
    missing user_idx filled from it to ``output``/reviews.parquet (a fresh folder under the checkpoint root when
    none is given; the stored reviews are rewritten in place when ``output`` is ``root``)."""
    output = output_or_scratch(spark, output, "user-dictionary")
    reviews = scan_table(spark, root, "reviews")
    index = write_replace(enc.extend_user_dictionary(reviews), os.path.join(output, "user_index.parquet"), root=root)
    dictionary = spark.read.parquet(index)
    store_tables(spark, root, output, {"reviews": enc.apply_user_dictionary(reviews, dictionary)})
    return dictionary


def align_member_ids(spark: SparkSession, root: str, output_root: str | None = None) -> DataFrame:
    """An integer id of their own for every member, the one their reviews carry where they have any.

    The members table with these ids is written below ``output_root`` (a fresh folder under the checkpoint
    root when none is given; in place when it is ``root``)."""
    members = scan_table(spark, root, "members")
    output_root = output_or_scratch(spark, output_root, "member-ids")
    aligned = write_replace(enc.align_member_ids(members, scan_table(spark, root, "reviews")),
                            os.path.join(output_root, "member_ids.parquet"), root=root)
    aligned = spark.read.parquet(aligned)
    changed = aligned.where("NOT user_idx <=> old_user_idx").select("user_id").distinct()
    rows = aligned.join(changed, "user_id", "left_semi").select(*members.columns)
    store_tables(spark, root, output_root, {"members": upsert(members, rows, ["user_id"])})
    return aligned.select("user_id", "user_idx", "old_user_idx", "source")


def extend_item_dictionary(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Item dictionary keeping stored catalog ids and numbering new items, written to ``output``
    (a fresh folder under the checkpoint root when none is given)."""
    output = output_or_scratch(spark, output, "item-dictionary")
    write_replace(enc.extend_item_dictionary(scan_table(spark, root, "products")), output, root=root)
    return spark.read.parquet(output)
