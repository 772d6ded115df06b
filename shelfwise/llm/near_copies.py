"""Near copies: SimHash fingerprints linked within a small bit distance."""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from shelfwise.llm.components import connected_components
from shelfwise.llm.rows import append_from_text, documents, ids_and_text, settle

STEP = 1 << 16  # shingles hashed at a time


def simhash(text: bytes | None, words: int = 3) -> int:
    """64-bit SimHash of a text's word shingles, repeats included.

    Words are runs of anything but ASCII white space, after lower-casing A-Z. A bit is set if
    more than half of the shingles' XXH64 values (seed 42) have it. A shorter text is one
    shingle; a text without words has fingerprint zero.
    """
    import xxhash
    digest = xxhash.xxh64_intdigest
    parts = (text or b"").lower().split()
    if not parts:
        return 0
    n = max(1, len(parts) - words + 1)
    ones = np.zeros(64, np.int64)
    for lo in range(0, n, STEP):
        window = [parts[lo + k:lo + k + min(STEP, n - lo)] for k in range(words)] if len(parts) >= words else None
        hashes = [digest(b" ".join(p), 42) for p in zip(*window)] if window else [digest(b" ".join(parts), 42)]
        octets = np.array(hashes, np.uint64).astype("<u8").view(np.uint8).reshape(-1, 8) + OCTET_START
        ones += (np.bincount(octets.ravel(), minlength=2048).reshape(8, 256) @ OCTET_BITS).ravel()
    return int(sum(1 << i for i in range(64) if 2 * ones[i] > n))


OCTET_START = np.arange(8, dtype=np.int16) * 256
OCTET_BITS = (np.arange(256)[:, None] >> np.arange(8)) & 1


def link_fingerprints(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links ``a, b`` that connect all distinct values ``print`` within ``max_bits`` bits.

    Every fingerprint emits all values within half the distance. Two fingerprints within the
    whole distance share one of them, and all that share one are within the whole distance of
    each other, so linking each to the next in such a group loses no connection and needs no
    list of all pairs. A group holds at most as many fingerprints as the half ball has values.
    """
    if max_bits < 0 or max_bits % 2:
        raise ValueError("max_bits must be even: the ball around a fingerprint has half that radius")
    masks = [sum(1 << b for b in bits) for r in range(max_bits // 2 + 1) for bits in combinations(range(64), r)]
    signed = F.array(*[F.lit(m - (1 << 64) if m >> 63 else m).cast("bigint") for m in masks])
    variants = prints.select("print", F.explode(signed).alias("mask")).select(
        "print", F.col("print").bitwiseXOR(F.col("mask")).alias("variant"))
    before = F.lag("print").over(Window.partitionBy("variant").orderBy("print"))
    return (variants.select(before.alias("a"), F.col("print").alias("b")).where("a is not null").distinct()
            .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))


def mark_near_copies(docs: DataFrame, words: int = 3, max_bits: int = 2, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row; the component is the smallest id reachable.

    Documents with equal fingerprints are one node of the link graph, so a large group of copies
    adds no links. Null and empty texts share fingerprint zero. A null id is in no way smaller
    than others; a component of null ids only has a null id.
    """
    def make():
        def signed(text):
            value = simhash(text, words)
            return value - (1 << 64) if value >> 63 else value
        return lambda texts: [[signed(t) for t in texts]]

    prints = settle(append_from_text(ids_and_text(docs, id_col, text_col), "text", "print bigint", make,
                                     keep_text=False))
    nodes = settle(prints.groupBy("print").agg(F.min("doc_id").alias("first_id")))
    roots = connected_components(link_fingerprints(nodes, max_bits))
    rooted = settle(nodes.join(roots.withColumnRenamed("node", "print"), "print", "left")
                    .withColumn("root", F.coalesce("root", "print")))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = settle(rooted.join(smallest, "root").select("print", "component_id"))
    return prints.join(named, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_copies(docs: DataFrame, words: int = 3, max_bits: int = 2, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose id names their component: one document of each group.

    Rows that share that id all stay, as do those without an id in a group of such rows.
    """
    stays = (mark_near_copies(docs, words, max_bits, id_col, text_col)
             .where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("stay_id")))
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), docs[id_col].alias("row_id"))
    return packed.join(stays, F.col("row_id").eqNullSafe(F.col("stay_id")), "left_semi").select("row.*")


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its fingerprint over three-word shingles and its group within two bits."""
    return mark_near_copies(documents(spark, root), words=3, max_bits=2)
