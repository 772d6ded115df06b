"""Idempotent writers.

* ``write_replace`` replaces a derived table, so rerunning a job leaves the same table.
* ``write_snapshot`` appends one stamped run into a ``run_ts``-partitioned history with
  dynamic partition overwrite: a retried run replaces its own partition, never duplicates it.
* ``write_upsert`` rewrites a table with changed rows swapped in, into a *new* location;
  overwriting a Parquet path the same plan reads would destroy the input.
* ``swap_in`` gives stored tables new content that may be computed from the old.
"""

from __future__ import annotations

import os
import time
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, functions as F

from shelfwise.schemas import DERIVED, TABLES
from shelfwise.sources.tables import ADDED, IMPORTED, full_path, move, path_exists, table_path


def refuse_own_input(df: DataFrame, path: str, root: str | None = None) -> None:
    """Raise if writing to ``path`` would destroy what ``df`` reads, or a source table below ``root``.

    The source tables are known by name, so they are safe even from a plan whose link to them a
    checkpoint has cut.
    """
    spark = df.sparkSession
    target = full_path(spark, path)
    sources = [full_path(spark, table_path(root, name)) for name in TABLES if name not in DERIVED] if root else []
    if any(s == target or s.startswith(target + "/") for s in sources):
        raise ValueError(f"refusing to overwrite {path}: it is a source table")
    if not path_exists(spark, path):
        return
    for source in df.inputFiles():
        source = unquote(source).replace("file:///", "file:/")
        if source == target or source.startswith(target + "/"):
            raise ValueError(f"refusing to overwrite {path}: the plan reads it")


def write_replace(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None,
                  root: str | None = None) -> str:
    """Replace the table at ``path`` with ``df``; refuses when ``df`` reads ``path`` itself, or when
    ``path`` is a source table below ``root``."""
    refuse_own_input(df, path, root)
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def swap_in(spark: SparkSession, root: str, tables: dict[str, DataFrame]) -> None:
    """Give the named stored tables below ``root`` new content that may be computed from the old.

    All new tables are written beside the old ones first, so a run that fails while writing changes
    nothing. Then each old table, with the rows added to it since, is renamed to end in
    ``.until-<run>``, and the new one takes its name. Old versions stay until someone removes them.
    """
    run = uuid.uuid4().hex[:12]
    for name, df in tables.items():
        df.write.parquet(f"{table_path(root, name)}.{run}")
    for name in tables:
        path = table_path(root, name)
        for folder in (ADDED.get(name), IMPORTED.get(name)):
            if folder and path_exists(spark, os.path.join(root, folder)):
                move(spark, os.path.join(root, folder), os.path.join(root, f"{folder}.until-{run}"))
        move(spark, path, f"{path}.until-{run}")
        move(spark, f"{path}.{run}", path)


def run_timestamp(now: float | None = None) -> int:
    """Whole UTC epoch seconds of a run."""
    return int(now if now is not None else time.time())


def stamp(df: DataFrame, run_ts: int, column: str = "run_ts") -> DataFrame:
    return df.withColumn(column, F.lit(int(run_ts)).cast("bigint"))


def write_snapshot(df: DataFrame, path: str, run_ts: int, column: str = "run_ts", fmt: str = "parquet",
                   root: str | None = None) -> str:
    """Append ``df`` stamped with ``run_ts`` as one partition of the history at ``path``, which must not be a
    source table below ``root``.

    Dynamic partition overwrite touches only the partition of this run, so older runs stay and
    a retry of the same run replaces its earlier attempt.
    """
    refuse_own_input(df, path, root)
    stamped = stamp(df.drop(column) if column in df.columns else df, run_ts, column)
    (stamped.write.mode("overwrite").format(fmt).option("partitionOverwriteMode", "dynamic")
     .partitionBy(column).save(path))
    return path


def read_run(spark, path: str, run_ts: int, column: str = "run_ts", fmt: str = "parquet") -> DataFrame:
    """One run of a stamped history. The partition value is read back as ``bigint`` (Spark
    would infer ``int`` for epoch seconds before 2038), and the filter prunes other runs."""
    history = spark.read.format(fmt).load(path)
    return history.where(F.col(column) == int(run_ts)).withColumn(column, F.col(column).cast("bigint"))


def upsert(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``old`` whose keys ``new`` does not hold, plus all of ``new``."""
    return old.join(new.select(*keys).distinct(), keys, "left_anti").unionByName(new, allowMissingColumns=True)


def write_upsert(old: DataFrame, new: DataFrame, keys: list[str], path: str, fmt: str = "parquet") -> str:
    """Write ``upsert(old, new, keys)`` to ``path``, which must differ from both inputs."""
    merged = upsert(old, new, keys)
    return write_replace(merged, path, fmt)
