"""Sharding by consistent hashing with bounded loads."""

from __future__ import annotations

import json
from bisect import bisect_left
from hashlib import blake2b

from pyspark.sql import DataFrame, SparkSession, functions as F

from shelfwise.llm.rows import documents, settle, shuffle_width

ROW_BITS = 33  # monotonically_increasing_id counts rows in its low 33 bits, partitions above


def ring_points(shards: int, points: int, cells: int) -> list[tuple[int, int]]:
    """``(cell, shard)`` of every virtual node in ring order. A shard's nodes do not depend on the other shards."""
    def place(shard, k):
        return int.from_bytes(blake2b(f"{shard}/{k}".encode(), digest_size=8).digest(), "big")
    order = sorted((place(shard, k), shard) for shard in range(shards) for k in range(points))
    return [(at * cells >> 64, shard) for at, shard in order]


def fill_ring(runs: list[tuple[int, int, int]], shards: int, points: int, cells: int) -> list[dict]:
    """Decide for ``runs`` of keys, ``(part, cell, rows)`` in ring order, which rows go to which shard.

    A shard takes the keys before its own nodes until it is full: one row more than the mean rounded down for as
    many shards as that leaves rows over, none more for the rest. Keys that find their shard full go on clockwise
    to the next node whose shard has room. Each piece of a run ends the run or fills a shard, so there are at most
    two pieces for each run, and one more for each shard.
    """
    nodes = ring_points(shards, points, cells)
    at = [cell for cell, _ in nodes]
    total = sum(rows for _, _, rows in runs)
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    used = [0] * shards
    pieces, waiting = [], []

    def take(part, cell, first, rows, node):
        shard = nodes[node][1]
        fits = min(rows, room[shard])
        if fits:
            pieces.append({"part": part, "cell": cell, "first": first, "last": first + fits - 1, "shard": shard, "slot": used[shard]})
            room[shard] -= fits
            used[shard] += fits
        return first + fits, rows - fits

    for part, cell, rows in runs:
        home = bisect_left(at, cell) % len(nodes)
        first, rest = take(part, cell, 0, rows, home)
        if rest:
            waiting.append((part, cell, first, rest, home))
    for part, cell, first, rest, node in waiting:
        while rest:
            node = (node + 1) % len(nodes)
            first, rest = take(part, cell, first, rest, node)
    return pieces


def assign_shards(docs: DataFrame, shards: int = 24, points: int = 64, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for every row.

    Row counts of any two shards differ by one at most, and a new shard moves few rows between the old ones.
    ``slot`` numbers the rows of a shard from 0 without gaps. ``size`` is the text's UTF-8 bytes plus 8; a null
    text has none. Rows that repeat an id, and rows without one, are placed one by one: they lie at one point of
    the ring, and those that do not fit go on clockwise. An empty table gives no rows.

    Only ids, sizes and checksums are shuffled. They are range-sorted along the ring, so a repeated id is cut over
    several tasks. What reaches the driver, and goes back to all tasks, is one count for each ring cell and task.
    """
    if shards < 1 or points < 1:
        raise ValueError("shards and points must be positive")
    bits = (2 * shards * points).bit_length()
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rows = settle(docs.select(
        F.col(id_col).alias("doc_id"), (F.octet_length(text) + F.lit(8)).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"), F.shiftrightunsigned(F.xxhash64(F.lit(17), F.col(id_col)), 1).alias("place")))
    along = ["place", "doc_id", "text_crc32", "size", "row_no"]
    sorted_rows = settle(
        rows.withColumn("row_no", F.monotonically_increasing_id())
        .repartitionByRange(shuffle_width(docs.sparkSession), *along).sortWithinPartitions(*along)
        .select("doc_id", "size", "text_crc32", F.shiftright("place", 63 - bits).cast("int").alias("cell"),
                F.monotonically_increasing_id().alias("row_no"))
        .withColumn("part", F.shiftright("row_no", ROW_BITS).cast("int")))
    runs = (sorted_rows.groupBy("part", "cell").agg(F.count(F.lit(1)).alias("rows"), F.min("row_no").alias("start"))
            .orderBy("start").collect())
    start = {(r["part"], r["cell"]): r["start"] for r in runs}
    pieces = fill_ring([(r["part"], r["cell"], r["rows"]) for r in runs], shards, points, 1 << bits)
    for piece in pieces:
        begin = start[piece["part"], piece["cell"]]
        piece["first"], piece["last"] = piece["first"] + begin, piece["last"] + begin
    plan = docs.sparkSession.range(1).select(F.inline(F.from_json(
        F.lit(json.dumps(pieces)), "array<struct<part int, cell int, first bigint, last bigint, shard int, slot bigint>>")))
    return (sorted_rows.join(F.broadcast(plan), ["part", "cell"]).where("row_no between first and last")
            .select("doc_id", "size", "text_crc32", "shard", (F.col("slot") + F.col("row_no") - F.col("first")).alias("slot")))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 24 shards of equal row counts, give or take one."""
    return assign_shards(documents(spark, root), shards=24).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
