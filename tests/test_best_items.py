import numpy as np
import pytest
from shelfwise.operators.best_items import best_items


def frame(spark, vectors):
    return spark.createDataFrame([(n, v.tolist()) for n, v in enumerate(vectors)], "id int, features array<float>")


@pytest.mark.parametrize("longest", [1000, 40, 4])
def test_same_scores_as_scoring_everything(spark, longest):
    draw = np.random.default_rng(3)
    users, items = draw.normal(size=(60, 5)).astype(np.float32), draw.normal(size=(700, 5)).astype(np.float32)
    items[100:130] = items[7]
    users[5] = 0
    rows = best_items(frame(spark, users), frame(spark, items), 10, longest, user_part=25, item_part=150).collect()
    assert sorted(r.user_idx for r in rows) == list(range(60))
    for r in rows:
        scores = items.astype(float) @ users[r.user_idx].astype(float)
        assert [e.rating for e in r.recommendations] == pytest.approx(sorted(scores, reverse=True)[:10], abs=1e-5)
        assert [e.rating for e in r.recommendations] == pytest.approx([scores[e.item_idx] for e in r.recommendations], abs=1e-5)
        assert len({e.item_idx for e in r.recommendations}) == len(r.recommendations)


def test_no_items(spark):
    assert best_items(frame(spark, np.ones((2, 2), np.float32)), frame(spark, np.ones((0, 2), np.float32))).collect() == []
