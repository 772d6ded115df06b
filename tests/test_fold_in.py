import numpy as np
import pytest

from shelfwise.operators import fold_in


def test_members_without_known_items_have_no_vector(spark):
    vectors = spark.createDataFrame([("a", [1.0, 0.0]), ("b", [0.0, 2.0])], "item_id string, features array<double>")
    ratings = spark.createDataFrame([("u", "a", 4.0), ("u", "b", None), ("v", "z", 5.0), ("w", "b", None)],
                                    "user_id string, item_id string, rating double")
    row, = fold_in.solve_members(ratings, vectors, rank=2).collect()
    assert row.user_id == "u" and row.features == pytest.approx([4 / 1.01, 0.0])
