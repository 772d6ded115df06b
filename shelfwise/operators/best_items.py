"""Each member's best items by a factor model, without scoring every member against every item.

A score is at most the product of both vectors' lengths. A bounded table of the longest item vectors therefore gives each
member a first list, and only items long enough to beat its last entry are scored after that. The more items there are,
the smaller the share that can still win. Members and items meet in parts of bounded size, so no task holds either side whole.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, functions as F

from shelfwise.session import checkpoint_root

# Executors need not have this library installed: its functions travel with the tasks.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LONGEST = 16384
USER_PART, ITEM_PART, TILE, CHUNK = 32768, 65536, 256, 4096
SLACK = 1e-5  # relative rounding error of single precision products


def _vectors(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    lists = rows.column("features")
    lists = lists.combine_chunks() if isinstance(rows, pa.Table) else lists
    return np.asarray(lists.flatten(), dtype=np.float32).reshape(len(lists), -1)


def _best(users: np.ndarray, items: np.ndarray, ids: np.ndarray, least: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """(row in ``users``, item id, score) of up to ``k`` best items for each user among those scoring at least ``least``."""
    hits = [np.nonzero(users @ items[start:start + CHUNK].T >= least[:, None]) for start in range(0, len(items), CHUNK)]
    row = np.concatenate([np.zeros(0, np.int64), *(r for r, _ in hits)])
    item = np.concatenate([np.zeros(0, np.int64), *(i + n * CHUNK for n, (_, i) in enumerate(hits))])
    score = np.einsum("ij,ij->i", users[row], items[item], dtype=np.float64).astype(np.float32)
    order = np.lexsort((ids[item], -score, row))
    row, item, score = row[order], item[order], score[order]
    first = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[first], ids[item[first]], score[first]


def best_items(users: DataFrame, items: DataFrame, k: int = 10, longest: int = LONGEST, user_part: int = USER_PART,
               item_part: int = ITEM_PART) -> DataFrame:
    """``user_idx, recommendations``: the ``k`` items (item_idx, rating) with the highest products of factor vectors, best first.

    ``users`` and ``items`` hold one row ``id, features`` for each vector.
    """
    checkpoint_root(users.sparkSession)
    longest = max(longest, k)
    items = items.select("id", "features",
                         F.sqrt(F.aggregate("features", F.lit(0.0), lambda s, v: s + v * v)).alias("length")).checkpoint()
    n_items, n_users = items.count(), users.count()
    top = items.orderBy(F.col("length").desc(), "id").limit(longest).toArrow()
    top_ids, top_vectors = np.asarray(top.column("id")), _vectors(top) if len(top) else None

    def first_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch) if len(top_ids) else 0, TILE):
                part = batch.slice(start, TILE)
                own = _vectors(part)
                scores = own @ top_vectors.T
                some = min(k, len(top_ids))
                least = np.partition(scores, -some, axis=1)[:, -some]
                slack = SLACK * np.linalg.norm(own, axis=1) * np.linalg.norm(top_vectors[0])
                row, item, score = _best(own, top_vectors, top_ids, least - slack, k)
                ends = np.searchsorted(row, np.arange(len(part) + 1)).astype(np.int32)
                yield pa.record_batch({
                    "id": part.column("id"), "features": part.column("features"), "least": pa.array(least - slack, pa.float32()),
                    "items": pa.ListArray.from_arrays(ends, pa.array(item, pa.int32())),
                    "scores": pa.ListArray.from_arrays(ends, pa.array(score, pa.float32()))})

    lists = users.select(F.col("id").cast("int").alias("id"), "features").mapInArrow(
        first_lists, "id int, features array<float>, least float, items array<int>, scores array<float>").checkpoint()
    found = lists.select(F.col("id").alias("user_idx"), F.explode(F.arrays_zip("items", "scores")).alias("e")).select(
        "user_idx", F.col("e.items").alias("item_idx"), F.col("e.scores").alias("rating"))
    if n_items > longest:
        found = found.unionByName(_search_rest(lists, items, top_ids, float(np.linalg.norm(top_vectors[-1])), k,
                                                 -(-n_users // user_part), -(-n_items // item_part)))
    entry = F.struct((-F.col("rating")).alias("order"), "item_idx", "rating")
    return found.groupBy("user_idx").agg(F.slice(F.array_sort(F.collect_list(entry)), 1, k).alias("e")).select(
        "user_idx", F.transform("e", lambda e: F.struct(e["item_idx"].alias("item_idx"), e["rating"].alias("rating"))).alias("recommendations"))


def _search_rest(lists: DataFrame, items: DataFrame, done: np.ndarray, longest_left: float, k: int, user_parts: int,
                   item_parts: int) -> DataFrame:
    """Items outside ``done`` that may belong on a user's list: ``user_idx, item_idx, rating``."""
    def search(users: pa.Table, others: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int32), np.zeros(0, np.int32), np.zeros(0, np.float32))]
        if len(users) and len(others):
            own, least, names = _vectors(users), np.asarray(users.column("least")), np.asarray(users.column("id"))
            needed = np.asarray(users.column("needed"))
            vectors, ids, lengths = _vectors(others), np.asarray(others.column("id")), np.asarray(others.column("length"))
            by_length, by_need = np.argsort(-lengths), np.argsort(-needed)
            vectors, ids, lengths = vectors[by_length], ids[by_length], lengths[by_length]
            for start in range(0, len(own), TILE):
                rows = by_need[start:start + TILE]
                n = np.searchsorted(-lengths, -needed[rows[-1]], side="right")
                row, item, score = _best(own[rows], vectors[:n], ids[:n], least[rows], k)
                found.append((names[rows[row]], item, score))
        columns = [np.concatenate(c) for c in zip(*found)]
        return pa.table(dict(zip(("user_idx", "item_idx", "rating"), columns)),
                        schema=pa.schema([("user_idx", pa.int32()), ("item_idx", pa.int32()), ("rating", pa.float32())]))

    own_length = F.sqrt(F.aggregate("features", F.lit(0.0), lambda s, v: s + v * v))
    # An item must be at least this long; to a vector of zeros all items are equal.
    users = (lists.withColumn("needed", F.try_divide(F.col("least").cast("double"), own_length))
             .where(F.col("needed") <= longest_left)
             .withColumn("user_part", F.pmod(F.hash("id"), F.lit(user_parts)))
             .select("id", "features", "least", "needed", "user_part", F.explode(F.sequence(F.lit(0), F.lit(item_parts - 1))).alias("item_part")))
    known = items.sparkSession.createDataFrame(pa.table({"id": done}))
    others = (items.join(F.broadcast(known), "id", "left_anti")
              .withColumn("item_part", F.pmod(F.hash("id"), F.lit(item_parts)))
              .select("id", "features", "length", "item_part", F.explode(F.sequence(F.lit(0), F.lit(user_parts - 1))).alias("user_part")))
    keys = ["user_part", "item_part"]
    return users.groupBy(*keys).cogroup(others.groupBy(*keys)).applyInArrow(search, "user_idx int, item_idx int, rating float")
