"""Quality rules: fixed limits first, then robust multivariate outliers within each language and source."""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import DataFrame, SparkSession, functions as F

from shelfwise.llm.rows import broadcast_if_small, documents, settle

SPACE = "[ \\t-\\r]+"
# Transformed statistics and the least spread each is given, so that near-constant ones cannot
# make a harmless difference look extreme.
VECTOR = {
    "x0": ("ln(word_chars / n_words)", 0.08),
    "x1": ("sqrt(n_symbols / word_chars)", 0.03),
    "x2": ("sqrt(n_capitals / word_chars)", 0.08),
    "x3": ("sqrt(n_repeat_words / n_words)", 0.10),
    "x4": ("sqrt(n_dup_lines / n_words)", 0.05),
}


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                    source_col: str = "source") -> DataFrame:
    """Word, symbol, line and repetition counts of every whole text, computed within the row.

    Repeated three-word windows are found by sorting their hashes with their positions, only in texts that
    have any. A null text has no words. Null languages and sources count as empty ones.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(lang_col), F.lit("")).alias("lang"),
                       F.coalesce(F.col(source_col), F.lit("")).alias("source"), text.alias("text"))
    rows = rows.withColumn("words", F.array_remove(F.split("text", SPACE), "")).withColumn(
        "lines", F.filter(F.split("text", "\n"), lambda line: line.rlike("[^ \\t-\\r]")))
    rows = rows.select(
        "doc_id", "lang", "source", F.size("words").cast("bigint").alias("n_words"),
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
        F.regexp_count("text", F.lit("[A-Z]")).cast("bigint").alias("n_capitals"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        F.expr("""if(size(words) < 3, cast(array() as array<bigint>),
                  slice(transform(words, (w, i) -> xxhash64(w, get(words, i + 1), get(words, i + 2))),
                        1, size(words) - 2))""").alias("windows"))
    rows = rows.withColumn("sorted", F.expr(
        """if(size(array_distinct(windows)) = size(windows), null,
              sort_array(transform(windows, (h, i) -> struct(h AS h, i AS i))))"""))
    rows = rows.withColumn("places", F.expr(
        """sort_array(transform(filter(sorted, (w, j) -> w.h = get(sorted, j - 1).h OR w.h = get(sorted, j + 1).h),
                                w -> w.i))"""))
    repeated = F.expr("""aggregate(transform(places, (p, j) -> least(3, coalesce(get(places, j + 1) - p, 3))),
                                   0, (a, n) -> a + n)""")
    return rows.withColumn("n_repeat_words", F.coalesce(repeated, F.lit(0)).cast("bigint")).drop(
        "windows", "sorted", "places")


def chi_squared(share: float, dims: int) -> float:
    """Quantile of the chi-squared distribution (Wilson and Hilferty's approximation)."""
    v = 2 / (9 * dims)
    return dims * (1 - v + NormalDist().inv_cdf(share) * v ** 0.5) ** 3


def factored(groups: DataFrame, names: list[str]) -> DataFrame:
    """``groups`` with the entries ``l_i_j`` of its covariance's lower Cholesky factor."""
    for i in range(len(names)):
        for j in range(i + 1):
            entry = F.col(f"c_{names[j]}_{names[i]}")
            for k in range(j):
                entry = entry - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}")
            groups = groups.withColumn(f"l_{i}_{j}", F.sqrt(entry) if i == j else entry / F.col(f"l_{j}_{j}"))
    return groups


def with_distance(rows: DataFrame, groups: DataFrame, keys: list[str], names: list[str]) -> DataFrame:
    """``rows`` with ``d2``, the squared Mahalanobis distance from their group's centre.

    ``groups`` is a written table with one row for each group; while it is small, no row of ``rows`` is shuffled.
    """
    own = [c for c in rows.columns if c not in keys]
    joined = rows.join(broadcast_if_small(groups), keys, "left")
    for i, name in enumerate(names):
        part = F.col(name) - F.col(f"m_{name}")
        for k in range(i):
            part = part - F.col(f"l_{i}_{k}") * F.col(f"z_{k}")
        joined = joined.withColumn(f"z_{i}", part / F.col(f"l_{i}_{i}"))
    total = sum((F.col(f"z_{i}") * F.col(f"z_{i}") for i in range(len(names))), F.lit(0.0))
    scale = F.col("scale") if "scale" in groups.columns else F.lit(1.0)
    return joined.select(*keys, *own, (total / scale).alias("d2"))


def fit_mcd(rows: DataFrame, keys: list[str], spread: dict[str, float], share: float = 0.75,
            steps: int = 3) -> DataFrame:
    """Minimum-covariance-determinant centre and covariance of each group of ``rows``.

    Starts from the columns' medians and quartile ranges. Each concentration step keeps the ``share`` of
    a group's rows that lie nearest and takes their mean and covariance, which never raises its
    determinant. ``spread`` maps each column to its least standard deviation. Every pass combines rows
    in their own tasks first; only one row per group is shuffled or joined back.
    """
    names = list(spread)
    middle = rows.groupBy(*keys).agg(*[F.percentile_approx(n, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), 1000).alias(n)
                                       for n in names])
    entries = [F.col(n)[1].alias(f"m_{n}") for n in names]
    for i, a in enumerate(names):
        for b in names[i:]:
            wide = F.greatest((F.col(a)[2] - F.col(a)[0]) / 1.349, F.lit(spread[a]))
            entries.append((wide * wide if a == b else F.lit(0.0)).alias(f"c_{a}_{b}"))
    groups = settle(factored(middle.select(*keys, *entries), names))
    for _ in range(steps):
        near = with_distance(rows, groups, keys, names)
        cut = settle(near.groupBy(*keys).agg(F.percentile_approx("d2", F.lit(share), 1000).alias("cut")))
        inner = near.join(broadcast_if_small(cut), keys).where("d2 <= cut")
        moments = [F.avg(n).alias(f"m_{n}") for n in names]
        for i, a in enumerate(names):
            for b in names[i:]:
                moments.append((F.covar_pop(a, b) + F.lit(spread[a] ** 2 if a == b else 0.0)).alias(f"c_{a}_{b}"))
        groups = settle(factored(inner.groupBy(*keys).agg(*moments), names))
    # The inner rows understate the spread of all; scale so that the median distance is as expected.
    typical = with_distance(rows, groups, keys, names).groupBy(*keys).agg(
        F.percentile_approx("d2", 0.5, 1000).alias("middle"), F.count(F.lit(1)).alias("n_rows"))
    expected = chi_squared(0.5, len(names))
    return settle(groups.join(typical, keys).withColumn("scale", F.greatest(F.col("middle") / expected, F.lit(1.0))))


def blended(own: DataFrame, wide: DataFrame, keys: list[str], names: list[str], prior_rows: int) -> DataFrame:
    """Estimates of ``own`` drawn towards those of the wider group that ``wide`` has for the same ``keys``.

    The wider estimate weighs as much as ``prior_rows`` rows, so each further row moves the blend a little.
    """
    entries = [f"m_{n}" for n in names] + [f"c_{a}_{b}" for i, a in enumerate(names) for b in names[i:]]
    both = own.join(wide.select(*keys, *[F.col(e).alias(f"wide_{e}") for e in entries]), keys)
    weight = F.col("n_rows") / (F.col("n_rows") + F.lit(prior_rows))
    return both.withColumns({e: weight * F.col(e) + (1 - weight) * F.col(f"wide_{e}") for e in entries}).drop(
        *[f"wide_{e}" for e in entries])


def judge_quality(docs: DataFrame, tail: float = 1e-13, prior_rows: int = 30, **columns) -> DataFrame:
    """Counts, ``base_failed`` and ``kept`` for every document.

    A text fails the base rules with fewer than 50 words, or with more than half of its words in repeated
    three-word windows. Others are kept unless their vector of transformed statistics lies farther
    from the robust centre of their language and source than a share ``tail`` of regular ones would.
    That estimate is blended with the one of the whole language, and this with the one of all texts, by their
    numbers of rows: ``prior_rows`` texts weigh as much as the wider group.
    """
    counted = settle(text_statistics(docs, **columns).withColumn(
        "base_failed", F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")).withColumns(
        {x: F.expr(f"if(base_failed, null, {rule})") for x, (rule, _) in VECTOR.items()}))
    levels = F.expr("""explode(array(struct(0 AS level, lang AS of_lang, source AS of_source),
                                     struct(1 AS level, lang AS of_lang, '' AS of_source),
                                     struct(2 AS level, '' AS of_lang, '' AS of_source)))""")
    wide = counted.where("NOT base_failed").select(levels.alias("of"), *VECTOR).select("of.*", *VECTOR)
    names = list(VECTOR)
    fitted = fit_mcd(wide, ["level", "of_lang", "of_source"], {x: s for x, (_, s) in VECTOR.items()})
    fitted = fitted.withColumns({f"c_{a}_{b}": F.col(f"c_{a}_{b}") * F.col("scale") for i, a in enumerate(names) for b in names[i:]})
    level = [fitted.where(F.col("level") == k).drop("level", "scale", "middle", *[c for c in fitted.columns if c.startswith("l_")])
             for k in range(3)]
    everything = level[2].withColumnRenamed("of_lang", "above").drop("of_source")
    languages = blended(level[1].withColumn("above", F.lit("")).drop("of_source"), everything, ["above"], names, prior_rows)
    sources = blended(level[0], languages, ["of_lang"], names, prior_rows)
    keys = ["lang", "source"]
    groups = settle(factored(sources.withColumnsRenamed({"of_lang": "lang", "of_source": "source"}).drop("n_rows"), names))
    limit = chi_squared(1 - tail, len(VECTOR))
    return with_distance(counted, groups, keys, names).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.coalesce("d2", F.lit(0.0)) <= limit)).alias("kept"), "lang", "source", "d2")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Statistics and verdict of every document."""
    return judge_quality(documents(spark, root))
