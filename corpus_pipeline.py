"""Prepare the document corpus for training, one stage after the other.

Each stage is ``(name, function)``; the function takes ``(spark, docs, root)`` and returns what it
keeps. ``run`` writes each stage's result to a fresh shared scratch folder and reads it again, so a lost
executor costs work of the current stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.llm import exact_copies, mixing, near_copies, pieces, toxicity
from shelfwise.llm.rows import documents
from shelfwise.session import scratch_path


def remove_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the classifier chain does not find toxic; it learns from the stored labels."""
    return toxicity.drop_toxic(docs, toxicity.learn_stored_labels(spark, root, documents(spark, root)))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of equal texts, the one with the smallest id."""
    return exact_copies.drop_exact_copies(docs, keep="smallest")


def remove_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group linked by fingerprints within two bits."""
    return near_copies.drop_near_copies(docs, words=3, max_bits=2)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents in training order, those of small sources up to twice."""
    return mixing.mix_documents(docs, max_passes=2.0)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Piece ids of every reading of every document."""
    return pieces.encode_pieces(docs, pieces.read_model())


STAGES = [
    ("toxicity", remove_toxic),
    ("exact copies", remove_exact_copies),
    ("near copies", remove_near_copies),
    ("source mix", mix_sources),
    ("pieces", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    docs = documents(spark, root)
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "_"))
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
