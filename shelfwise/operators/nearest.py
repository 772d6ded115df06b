"""Each item's most similar items without scoring every pair that some member rated.

A member with n ratings makes about n²/2 pairs, so a few very active members cause most of the work. Here each
member's ratings are weighed by ``rating / norm(item)``, their share in any cosine, and only pairs with at least one of
the member's ``heads`` heaviest items are formed. That work grows with the ratings, and members with few ratings lose
nothing. What a pair can lack is bounded by the weights left out; wherever that could change an item's list, the pair's
cosine is computed in full, so every similarity returned is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from shelfwise.operators.similarity import MIN_NORM, mirror
from shelfwise.session import checkpoint_root


def _weighed(ratings: DataFrame) -> DataFrame:
    """``user_id, item_id, rating, norm, weight`` of all ratings that can add to a cosine."""
    norms = ratings.groupBy("item_id").agg(F.sqrt(F.sum(F.col("rating") * F.col("rating"))).alias("norm"))
    norms = norms.where(F.col("norm") >= MIN_NORM).checkpoint()
    return (ratings.where("rating > 0").select("user_id", "item_id", "rating").join(norms, "item_id")
            .withColumn("weight", F.col("rating") / F.col("norm")).checkpoint())


def _head_lists(entries: DataFrame, heads: int) -> DataFrame:
    """Per member: the ``heads`` heaviest items, and the weight of the next one (null when there is none)."""
    place = F.row_number().over(Window.partitionBy("user_id").orderBy(F.col("weight").desc(), "item_id"))
    item = F.struct("item_id", "rating", "norm")
    return (entries.withColumn("place", place).where(F.col("place") <= heads + 1).groupBy("user_id")
            .agg(F.collect_list(F.when(F.col("place") <= heads, item)).alias("head"),
                 F.max(F.when(F.col("place") > heads, F.col("weight"))).alias("next")).checkpoint())


def _head_pairs(listed: DataFrame) -> DataFrame:
    """Each pair once, with its rating products summed over the members who have one of the two in their head."""
    met = listed.select("item_id", "rating", "norm", "in_head", F.explode("head").alias("h"))
    met = met.where(F.when(F.col("in_head"), F.col("item_id") < F.col("h.item_id")).otherwise(True))
    swap = F.col("item_id") > F.col("h.item_id")
    norms = F.struct(F.when(swap, F.col("h.norm")).otherwise(F.col("norm")).alias("a"),
                     F.when(swap, F.col("norm")).otherwise(F.col("h.norm")).alias("b"))
    return (met.groupBy(F.least("item_id", "h.item_id").alias("item_id"), F.greatest("item_id", "h.item_id").alias("other_item_id"))
            .agg(F.sum(F.col("rating") * F.col("h.rating")).alias("dot"), F.first(norms).alias("norms")))


def _full_dots(pairs: DataFrame, entries: DataFrame) -> DataFrame:
    """Rating products of the given pairs over all members, found from the item of the pair with the smaller norm."""
    swap = F.col("norms.a") > F.col("norms.b")
    rare = F.when(swap, F.col("other_item_id")).otherwise(F.col("item_id"))
    often = F.when(swap, F.col("item_id")).otherwise(F.col("other_item_id"))
    own = entries.select(F.col("item_id").alias("rare"), "user_id", F.col("rating").alias("_r"))
    met = entries.select(F.col("item_id").alias("often"), "user_id", F.col("rating").alias("_s"))
    return (pairs.select("item_id", "other_item_id", rare.alias("rare"), often.alias("often"))
            .join(own, "rare").join(met, ["often", "user_id"])
            .groupBy("item_id", "other_item_id").agg(F.sum(F.col("_r") * F.col("_s")).alias("full")))


def approx_similar_items(ratings: DataFrame, k: int = 10, heads: int = 10) -> DataFrame:
    """``item_id, position, other_item_id, similarity``: up to ``k`` most cosine-similar items of each item.

    ``ratings`` holds one row per member and item, never negative. Similarities are exact. An item can be missing from a
    list only if no common rater has either of the two among their ``heads`` heaviest items.
    """
    checkpoint_root(ratings.sparkSession)
    entries = _weighed(ratings)
    listed = (entries.join(_head_lists(entries, heads), "user_id")
              .withColumn("in_head", F.array_contains("head.item_id", F.col("item_id"))))
    pairs = _head_pairs(listed).withColumn(
        "similarity", F.col("dot") / (F.col("norms.a") * F.col("norms.b"))).checkpoint()

    # The most that an item's pairs can lack: members who have neither item in their head.
    lacks = (listed.where(~F.col("in_head")).groupBy("item_id").agg(F.sum(F.col("weight") * F.col("next")).alias("lack")))
    best = Window.partitionBy("item_id").orderBy(F.col("similarity").desc(), "other_item_id")
    kth = (mirror(pairs, ["similarity"]).withColumn("position", F.row_number().over(best)).where(F.col("position") <= k)
           .groupBy("item_id").agg(F.max(F.when(F.col("position") == k, F.col("similarity"))).alias("kth")))
    bounds = lacks.join(kth, "item_id").select("item_id", "lack", F.coalesce("kth", F.lit(0.0)).alias("kth")).checkpoint()
    other = bounds.select(F.col("item_id").alias("other_item_id"), F.col("lack").alias("_lack"), F.col("kth").alias("_kth"))
    reach = F.col("similarity") + F.least("lack", "_lack")
    unsure = pairs.join(bounds, "item_id").join(other, "other_item_id").where(reach >= F.least("kth", "_kth"))
    full = _full_dots(unsure.select("item_id", "other_item_id", "norms"), entries).checkpoint()

    dot = F.coalesce("full", "dot")
    exact = (pairs.join(full, ["item_id", "other_item_id"], "left")
             .withColumn("similarity", dot / (F.col("norms.a") * F.col("norms.b"))))
    return (mirror(exact, ["similarity"]).withColumn("position", F.row_number().over(best).cast("int"))
            .where(F.col("position") <= k).select("item_id", "position", "other_item_id", "similarity"))
