import pytest
from shelfwise.plans import similarity as plan

# The worked example: users u1..u5 rating items A..D (missing cells are unrated).
WORKED = [("u1", "A", 5.0), ("u1", "B", 3.0), ("u1", "C", 1.0), ("u2", "A", 4.0), ("u2", "B", 2.0),
          ("u3", "B", 5.0), ("u3", "C", 4.0), ("u4", "A", 1.0), ("u5", "D", 3.0)]
EXPECTED = {
    "cosine": {("A", "B"): 0.575720, ("A", "C"): 0.187120, ("B", "C"): 0.904923},
    "adjusted_cosine": {("A", "B"): -0.400000, ("A", "C"): -0.867722, ("B", "C"): -0.108465},
    "pearson": {("A", "B"): -0.227128, ("A", "C"): -0.400320, ("B", "C"): 0.654654},
}


def test_unknown_method_rejected_before_work(spark):
    with pytest.raises(ValueError):
        plan.build_similarity_table(spark, "/nonexistent", method="jaccard")
