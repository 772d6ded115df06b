"""Scanning the stored tables.

A table lives at ``<root>/<name>.parquet`` (one file or a folder of part files). Reads
always carry the explicit schema, so no job depends on inference, and Catalyst prunes
columns and pushes filters into the Parquet scan. Rows that intake and daily jobs add are kept
beside the table (``ADDED``) and read together with it; a table that a daily job builds anew
(``REBUILT``) is read instead of the stored one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shelfwise.schemas import TABLES

# Where jobs add rows to a stored table, and where they build one anew, below the same root.
ADDED = {"reviews": "review_intake/accepted", "members": "member_intake/accepted",
         "rec_snapshots": "recommendations", "best_snapshots": "best_items"}
REBUILT = {"item_neighbors": "item_similarity"}
IMPORTED = {"reviews": "review_imports/added"}


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def added_path(root: str, name: str) -> str:
    return os.path.join(root, ADDED[name])


def scan_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet",
               options: dict | None = None, view: bool = False, added: bool = True,
               store: str | None = None, skip: str | None = None) -> DataFrame:
    """Load a named table with its declared schema; optionally register a view of that name.

    What jobs have added or built anew below ``store`` (default: the same root) is part of the table
    unless ``added`` is false; ``skip`` names one folder of added rows to leave out.
    """
    store = store or root
    reader = spark.read.format(fmt).options(**(options or {}))
    schema = TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    added = added and fmt == "parquet"
    if added and name in REBUILT and is_folder(spark, os.path.join(store, REBUILT[name])):
        df = reader.load(os.path.join(store, REBUILT[name]))
    else:
        df = reader.load(table_path(root, name) if fmt == "parquet" else os.path.join(root, name))
    for folder in (ADDED.get(name), IMPORTED.get(name)) if added else ():
        if folder and folder != skip and is_folder(spark, os.path.join(store, folder)):
            df = df.unionByName(spark.read.schema(schema).parquet(os.path.join(store, folder)).select(*schema.names))
    if view:
        df.createOrReplaceTempView(name)
    return df


def _located(spark: SparkSession, path: str):
    """The path and the file system it names."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where, where.getFileSystem(spark._jsc.hadoopConfiguration())


def full_path(spark: SparkSession, path: str) -> str:
    """The path with its file system, so that two spellings of one place are equal."""
    where, files = _located(spark, path)
    return files.makeQualified(where).toString()


def path_exists(spark: SparkSession, path: str) -> bool:
    where, files = _located(spark, path)
    return files.exists(where)


def is_folder(spark: SparkSession, path: str) -> bool:
    where, files = _located(spark, path)
    return files.exists(where) and files.getFileStatus(where).isDirectory()


def move(spark: SparkSession, path: str, target: str) -> None:
    where, files = _located(spark, path)
    if not files.rename(where, _located(spark, target)[0]):
        raise OSError(f"could not rename {path} to {target}")


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table as a file stream: new files appearing for it become new micro-batches.

    A table stored as one file is watched through its folder with a file-name filter, taking no other
    table's partition folders for its own; a table stored as a folder of part files is watched directly.
    """
    path = table_path(root, name)
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_folder(spark, path):
        return reader.parquet(path)
    return (reader.option("pathGlobFilter", os.path.basename(path)).option("recursiveFileLookup", True)
            .parquet(os.path.dirname(path)))
