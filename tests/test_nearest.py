import pytest
from shelfwise.operators.nearest import approx_similar_items
from shelfwise.operators.ratings import unique_ratings


def check_rows(exact, rows):
    lists = {}
    for r in rows:
        assert r.similarity == pytest.approx(exact[r.item_id, r.other_item_id], rel=1e-9)
        lists.setdefault(r.item_id, []).append((r.position, -r.similarity, r.other_item_id))
    for found in lists.values():
        places = sorted(found)
        assert [p for p, _, _ in places] == list(range(1, len(places) + 1))
        assert [(s, o) for _, s, o in places] == sorted((s, o) for _, s, o in found)


def test_no_ratings(spark):
    empty = spark.createDataFrame([], "user_id string, item_id string, rating double")
    assert approx_similar_items(empty).collect() == []
