"""Ring sharding: exact balance, gapless slots, few moved rows."""

from collections import Counter
from zlib import crc32

import pytest

from shelfwise.llm import sharding


@pytest.fixture(scope="module")
def docs(spark):
    # Made-up rows: a third share one id, some have no id or no text.
    rows = [(7 if i % 3 == 0 else None if i % 50 == 1 else i, None if i % 11 == 0 else "é" * (i % 40), "clash", i) for i in range(3000)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, shard string, row_no int").repartition(5)


def test_every_row_has_a_slot_and_shards_are_even(docs):
    got = sharding.assign_shards(docs, shards=13).collect()
    rows = Counter(r.shard for r in got)
    assert len(got) == 3000 and set(rows) == set(range(13)) and max(rows.values()) - min(rows.values()) <= 1
    assert {(r.shard, r.slot) for r in got} == {(s, k) for s, n in rows.items() for k in range(n)}
    want = Counter((r.doc_id, len((r.text or "").encode()) + 8, crc32((r.text or "").encode())) for r in docs.collect())
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in got) == want


def test_a_new_shard_moves_few_other_rows(spark):
    docs = spark.range(20_000).selectExpr("id AS doc_id", "'x' AS text")
    before, after = ({r.doc_id: r.shard for r in sharding.assign_shards(docs, n).collect()} for n in (24, 25))
    moved = sum(after[i] not in (24, shard) for i, shard in before.items())
    assert moved < 0.06 * 20_000
    assert sharding.assign_shards(docs, 24).count() == 20_000


def test_full_shards_pass_keys_on_clockwise():
    nodes = sharding.ring_points(2, 1, 8)
    (cell, home), other = nodes[0], 1 - nodes[0][1]
    pieces = sharding.fill_ring([(0, cell, 7)], 2, 1, 8)
    assert [(p["first"], p["last"], p["shard"]) for p in pieces] == (
        [(0, 3, home), (4, 6, other)] if home == 0 else [(0, 2, home), (3, 6, other)])


def test_few_rows_and_none(spark, docs):
    assert sharding.assign_shards(docs.limit(2), 24).select("shard").distinct().count() == 2
    assert sharding.assign_shards(docs.where("false"), 24).count() == 0
    with pytest.raises(ValueError):
        sharding.assign_shards(docs, 0)
