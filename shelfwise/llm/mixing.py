"""Mixing sources to target weights by temperature."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from shelfwise.llm.rows import broadcast_if_small, documents, settle

KEY_BITS, BLOCK_BITS = 60, 12


def count_words(text) -> F.Column:
    """Words of a text as its token count; 0 for a null text."""
    return F.coalesce(F.size(F.array_remove(F.split(text, "[ \\t-\\r]+"), "")), F.lit(0)).cast("bigint")


def find_exponent(totals: DataFrame, max_passes: float | None, entropy: float | None) -> float:
    """Bisect the exponent of the source shares, four halvings per job over the source totals.

    With ``entropy`` (a share of the most that so many sources can have): the largest exponent
    whose weights reach it. With ``max_passes``: the smallest exponent at which no source is
    read more often while the largest is read once.
    """
    low, high = 0.0, 1.0
    whole = totals.agg(F.sum("tokens").alias("s"), F.max("tokens").alias("most"), F.min("tokens").alias("least"),
                       F.count(F.lit(1)).alias("n")).first()
    if not whole["n"] or whole["n"] == 1:
        return 1.0
    for _ in range(6):
        tries = [low + (high - low) * k / 16 for k in range(1, 16)]
        if entropy is None:
            met = [(whole["most"] / whole["least"]) ** (1 - a) <= max_passes for a in tries]
        else:
            share = F.col("tokens") / F.lit(float(whole["s"]))
            sums = totals.agg(*[f(F.pow(share, F.lit(a))) for a in tries
                                for f in (F.sum, lambda w: F.sum(w * F.log(w)))]).first()
            met = [math.log(z) - wl / z < entropy * math.log(whole["n"]) for z, wl in zip(sums[::2], sums[1::2])]
        first = met.index(True) if True in met else 15
        low, high = low + (high - low) * first / 16, low + (high - low) * (first + 1) / 16
    return high if entropy is None else low


def plan_mix(docs: DataFrame, max_passes: float = 2.0, entropy: float | None = None, budget: int | None = None,
             seed: int = 7, source_col: str = "source", id_col: str = "doc_id",
             text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """``(rows, sources)``: how often each document and each source is read.

    Source weights are the token shares to the power of the exponent found by ``find_exponent``.
    Without a ``budget`` (tokens of the whole mix) the largest source is read exactly once, so no
    document is lost, and smaller ones are repeated. A source's documents are permuted by a
    hash of their ids, in 4096 blocks of 4096 smaller ones. Full passes take all blocks; the rest of the
    source's budget takes blocks from the front, up to the small block that would exceed it.

    ``rows`` has ``source, key, n_tokens, doc_id``; ``sources`` has one row per source: ``tokens,
    weight, passes, full`` (whole passes) and ``cut`` (keys below it are read once more). A null
    source is a source of its own.
    """
    key = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col)), 64 - KEY_BITS)
    rows = settle(docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                              count_words(F.col(text_col)).alias("n_tokens"), key.alias("key")))
    blocks = settle(rows.groupBy("source", F.shiftright("key", KEY_BITS - BLOCK_BITS).alias("block"))
                    .agg(F.sum("n_tokens").alias("tokens")))
    totals = settle(blocks.groupBy("source").agg(F.greatest(F.sum("tokens"), F.lit(1)).alias("tokens")))
    power = find_exponent(totals, max_passes, entropy)
    whole = totals.agg(F.sum(F.pow("tokens", F.lit(power))), F.max("tokens")).first()
    scale = whole[0] or 1.0
    size = float(budget) if budget else scale * float(whole[1] or 1) ** (1 - power)
    weight = F.pow("tokens", F.lit(power)) / F.lit(float(scale))
    sources = (totals.withColumn("weight", weight).withColumn("passes", F.round(F.col("weight") * size / F.col("tokens"), 9))
               .withColumn("full", F.floor("passes")).withColumn("rest", (F.col("passes") - F.col("full")) * F.col("tokens")))

    def border(parts: DataFrame, rest: DataFrame) -> DataFrame:
        """Per source, the first block that the rest does not cover whole, and what is left for it."""
        so_far = F.sum("tokens").over(Window.partitionBy("source").orderBy("block"))
        left = parts.withColumn("before", so_far - F.col("tokens")).withColumn("after", so_far)
        joined = left.withColumnRenamed("source", "s").join(rest, F.col("s").eqNullSafe(F.col("source")))
        return (joined.where("after > rest").groupBy("source")
                .agg(F.min(F.struct("block", (F.col("rest") - F.col("before")).alias("rest"))).alias("b"))
                .select("source", "b.block", "b.rest"))

    outer = settle(border(blocks, sources.select("source", "rest")))
    within = rows.withColumnRenamed("source", "s").join(
        broadcast_if_small(outer), F.col("s").eqNullSafe(F.col("source"))
        & (F.shiftright("key", KEY_BITS - BLOCK_BITS) == F.col("block"))).groupBy(
        "source", F.shiftright("key", KEY_BITS - 2 * BLOCK_BITS).alias("block")).agg(F.sum("n_tokens").alias("tokens"))
    inner = border(within, outer.select("source", "rest")).select(
        F.col("source").alias("s"), F.shiftleft("block", KEY_BITS - 2 * BLOCK_BITS).alias("cut"))
    return rows, settle(sources.join(inner, F.col("s").eqNullSafe(F.col("source")), "left")
                        .select("source", "tokens", "weight", "passes", "full", F.coalesce("cut", F.lit(0)).alias("cut")))


def repeat_rows(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Each row of ``rows`` (with ``source, key``) once per reading, with ``pass`` and ``position``.

    ``position`` runs from 0 to 1 over the whole mix. Every pass visits the source's blocks in another
    order, and all sources advance at their own pace, so any stretch of the mix has the target weights.
    """
    plan = broadcast_if_small(sources.select(F.col("source").alias("plan_source"), "passes", "full", "cut"))
    readings = F.col("full") + (F.col("key") < F.col("cut")).cast("bigint")
    turned = F.when(F.col("pass") > F.col("full"), F.col("key")).otherwise(F.col("key").bitwiseXOR(
        F.shiftleft(F.pmod(F.xxhash64("pass"), F.lit(1 << BLOCK_BITS)), KEY_BITS - BLOCK_BITS)))
    return (rows.join(plan, F.col("source").eqNullSafe(F.col("plan_source")))
            .withColumn("readings", readings).where("readings > 0")
            .withColumn("pass", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("readings"))))
            .withColumn("position", (F.col("pass") - 1 + turned / F.lit(float(1 << KEY_BITS))) / F.col("passes"))
            .drop("plan_source", "passes", "full", "cut", "readings"))


def mix_documents(docs: DataFrame, **settings) -> DataFrame:
    """The rows of ``docs`` as often as the mix reads them, in its order; see ``plan_mix``."""
    _, sources = plan_mix(docs, **settings)
    key = F.shiftrightunsigned(F.xxhash64(F.lit(settings.get("seed", 7)), F.col(settings.get("id_col", "doc_id"))),
                               64 - KEY_BITS)
    packed = docs.select(F.struct(*[f"`{c}`" for c in docs.columns]).alias("row"),
                         F.col(settings.get("source_col", "source")).alias("source"), key.alias("key"))
    return (repeat_rows(packed, sources).repartitionByRange("position").sortWithinPartitions("position").select("row.*"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Every reading of every document in a mix that repeats small sources up to twice."""
    rows, sources = plan_mix(documents(spark, root), max_passes=2.0)
    return repeat_rows(rows, sources).select("doc_id", "source", "n_tokens", "pass", "position")
