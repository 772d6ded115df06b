"""Shared row handling: Arrow-batch text functions, durable intermediate tables, row selection."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from shelfwise.session import checkpoint_root
from shelfwise.sources.tables import scan_table


def documents(spark: SparkSession, root: str) -> DataFrame:
    return scan_table(spark, root, "documents")


def settle(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder once and go on from there.

    What follows neither recomputes it nor depends on a single executor's disk.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def shuffle_width(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def in_slices(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows a few at a time, so that only few texts are Python objects at once."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def hand_back_memory() -> None:
    """Return what Python and Arrow have freed to the system: a worker stays for later tasks and keeps it otherwise."""
    pa.default_memory_pool().release_unused()
    ctypes.CDLL(None).malloc_trim(0)


def broadcast_if_small(df: DataFrame, most_bytes: int = 8 << 20) -> DataFrame:
    """``df``, an already written table, marked for broadcast if its rows take at most ``most_bytes`` as JSON."""
    size = df.agg(F.sum(F.length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(df) if size <= most_bytes else df


def append_from_text(df: DataFrame, text_col: str, added: str, make: Callable[[], Callable],
                     keep_text: bool = True) -> DataFrame:
    """Add the columns of the DDL string ``added``, computed from each whole text as UTF-8 bytes.

    ``make`` runs once per task and returns a function from a list of texts (``bytes`` or
    ``None``) to one list or Arrow array per added column. Existing columns of the same names
    are replaced; all others pass through untouched, the text itself only with ``keep_text``.
    """
    fields = StructType.fromDDL(added)
    types = [to_arrow_type(f.dataType) for f in fields.fields]
    kept = [c for c in df.columns if c not in fields.names and c != text_col]
    names = kept + ([text_col] if keep_text else []) + fields.names
    schema = StructType([df.schema[c] for c in names[:-len(types)]] + fields.fields)
    n = len(kept)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in in_slices(batches):
            columns = compute(batch.column(n).cast(pa.binary()).to_pylist())
            yield pa.RecordBatch.from_arrays(
                batch.columns[:n + keep_text]
                + [c if isinstance(c, pa.Array) else pa.array(c, t) for c, t in zip(columns, types)], names=names)
        compute = batch = columns = None
        hand_back_memory()

    done = df.select(*[f"`{c}`" for c in kept + [text_col]]).mapInArrow(run, schema)
    order = [c for c in df.columns if c in names[:-len(types)]] + fields.names
    return done.select(*[f"`{c}`" for c in order])


def ids_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the two columns an operator reads, under fixed names, so no other column can clash."""
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
