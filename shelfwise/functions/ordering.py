"""Order keys and skew-safe "first row of a group" selection.

``first_by`` picks one row per group with ``min`` over a struct of sort keys and payload.
That is an ordinary aggregate, so Spark combines it map-side before the shuffle: a group
holding a third of all rows never lands whole in one task, unlike a window ``row_number``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def asc_key(c: Column | str, nulls_last: bool = True) -> list[Column]:
    """Struct sort keys that order ``c`` ascending; nulls last unless told otherwise."""
    c = _col(c)
    return [c.isNull() if nulls_last else c.isNotNull(), c]


def desc_key(c: Column | str, nulls_last: bool = True) -> list[Column]:
    """Struct sort keys that order a numeric ``c`` descending."""
    c = _col(c)
    return [c.isNull() if nulls_last else c.isNotNull(), F.negative(c)]


def desc_time_key(c: Column | str, nulls_last: bool = True) -> list[Column]:
    """Struct sort keys that order a timestamp ``c`` newest first."""
    c = _col(c)
    return [c.isNull() if nulls_last else c.isNotNull(), F.negative(F.unix_micros(c))]


def first_by(df: DataFrame, group: list[str], keys: list[Column], payload: list[str]) -> DataFrame:
    """For each ``group``, the payload columns of the row that sorts first on ``keys``."""
    names = [f"k{i}" for i in range(len(keys))]
    packed = F.struct(*[k.alias(n) for k, n in zip(keys, names)],
                      *[F.col(p).alias(f"p_{p}") for p in payload])
    out = df.groupBy(*group).agg(F.min(packed).alias("_first"))
    return out.select(*group, *[F.col(f"_first.p_{p}").alias(p) for p in payload])
