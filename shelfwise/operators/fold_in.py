"""New factor vectors for members whose ratings changed, from a saved model and without training it again.

With the item vectors fixed, a member's best vector solves a small linear system. Its terms are sums over the member's
ratings, so Spark adds them up inside each task first, and even a member with very many ratings ends as one short row.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession, functions as F

from shelfwise.operators.als import RANK, REG_PARAM
from shelfwise.operators.best_items import best_items
from shelfwise.operators.encoding import fit_index
from shelfwise.session import checkpoint_root


def item_vectors(spark: SparkSession, bundle: str) -> DataFrame:
    """``item_idx, item_id, features`` of a saved model and its item dictionary."""
    vectors = ALSModel.load(os.path.join(bundle, "model")).itemFactors
    named = spark.read.parquet(os.path.join(bundle, "item_index"))
    return vectors.withColumnRenamed("id", "item_idx").join(named, "item_idx").select(
        "item_idx", "item_id", F.col("features").cast("array<double>").alias("features"))


def solve_members(ratings: DataFrame, vectors: DataFrame, rank: int = RANK, reg_param: float = REG_PARAM) -> DataFrame:
    """``user_id, features``: the vector x that minimises Σ(rating - x·y)² + reg_param·n·|x|² over a member's n ratings.

    Null ratings and items without a vector don't count; a member left without any has no row.
    """
    y = [F.col("features")[i] for i in range(rank)]
    known = ratings.where("rating is not null").join(vectors.select("item_id", "features"), "item_id")
    products = [F.sum(y[i] * y[j]) for i in range(rank) for j in range(rank) if i <= j]
    sums = known.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), F.array(*products).alias("products"),
                                        F.array(*[F.sum(F.col("rating") * v) for v in y]).alias("target"))
    upper = np.triu_indices(rank)

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if rows.empty:
                continue
            system = np.zeros((len(rows), rank, rank))
            system[:, upper[0], upper[1]] = np.stack(rows["products"])
            system[:, upper[1], upper[0]] = system[:, upper[0], upper[1]]
            system += reg_param * rows["n"].to_numpy()[:, None, None] * np.eye(rank)
            found = np.linalg.solve(system, np.stack(rows["target"])[:, :, None])[:, :, 0]
            yield pd.DataFrame({"user_id": rows["user_id"], "features": list(found)})

    return sums.mapInPandas(solve, "user_id string, features array<double>")


def model_with_members(bundle: str, members: DataFrame, path: str) -> ALSModel:
    """Save the bundle's model to the new folder ``path`` with ``members`` (id, features) in place of its own users."""
    ALSModel.load(os.path.join(bundle, "model")).save(path)
    (members.select(F.col("id").cast("int").alias("id"), F.col("features").cast("array<float>").alias("features"))
     .write.mode("overwrite").parquet(os.path.join(path, "userFactors")))
    return ALSModel.load(path)


def name_recommendations(recommended: DataFrame, vectors: DataFrame) -> DataFrame:
    """``user_idx, recommendations``: the model's lists with item ids instead of indexes, best first."""
    entries = recommended.select("user_idx", F.posexplode("recommendations").alias("place", "entry"))
    named = entries.withColumn("item_idx", F.col("entry.item_idx")).join(vectors.select("item_idx", "item_id"), "item_idx")
    row = F.struct("place", "item_id", F.col("entry.rating").cast("double").alias("score"))
    return named.groupBy("user_idx").agg(F.array_sort(F.collect_list(row)).alias("rows")).select(
        "user_idx", F.transform("rows", lambda r: F.struct(r["item_id"].alias("item_id"), r["score"].alias("score")))
        .alias("recommendations"))


def update_members(ratings: DataFrame, bundle: str, path: str, k: int = 10) -> DataFrame:
    """``kind, id, features, recommendations``: every item of the saved model ``bundle``, and a new vector and the ``k``
    best items for each member in ``ratings``. The model with these members is saved to the new folder ``path``."""
    spark = ratings.sparkSession
    checkpoint_root(spark)
    vectors = item_vectors(spark, bundle)
    solved = solve_members(ratings, vectors).checkpoint()
    members = solved.join(fit_index(solved, "user_id", "user_idx").select("user_id", "user_idx"), "user_id").checkpoint()
    model = model_with_members(bundle, members.withColumnRenamed("user_idx", "id"), path)
    lists = name_recommendations(best_items(model.userFactors, model.itemFactors, k), vectors)
    items = vectors.select(F.lit("item").alias("kind"), F.col("item_id").alias("id"), "features",
                           F.lit(None).cast("array<struct<item_id:string,score:double>>").alias("recommendations"))
    return items.unionByName(members.join(lists, "user_idx").select(
        F.lit("member").alias("kind"), F.col("user_id").alias("id"), "features", "recommendations"))
