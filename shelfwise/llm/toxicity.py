"""Toxicity by a chain of linear classifiers."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from shelfwise.llm.rows import append_from_text, documents, settle
from shelfwise.sources.tables import scan_table

LETTERS = bytes(b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
UPPER = bytes(range(65, 91))
MARKS = bytes(b for b in range(33, 127) if not chr(b).isalnum())
SHAPES = 4
CHANCE = 25  # chi-squared that a word reaches by chance once in about two million


def read_text(text: bytes | None) -> tuple[set[bytes], list[float]]:
    """Distinct words of a text, without case or marks, and its shape: shares of capitals, marks
    and repeated words, and its length."""
    text = text or b""
    words = text.lower().translate(LETTERS).split()
    distinct = set(words)
    size = max(1, len(text))
    return distinct, [1 - len(text.translate(None, UPPER)) / size, 1 - len(text.translate(None, MARKS)) / size,
                      1 - len(distinct) / max(1, len(words)), np.log1p(len(words)) / 10]


class Features:
    """Rows of word marks, held as (row, word) pairs, and of a few dense columns, the last of them 1."""

    def __init__(self, n_words: int, counts: np.ndarray, word: np.ndarray, shapes: np.ndarray):
        self.n_words, self.word = n_words, word
        self.row = np.repeat(np.arange(len(counts)), counts)
        self.dense = np.hstack([shapes.reshape(len(counts), SHAPES), np.ones((len(counts), 1))])

    @classmethod
    def of(cls, rows: list[tuple], words: dict[bytes, int]) -> Features:
        """From ``read_text`` of some texts."""
        found = [[words[w] for w in r[0] if w in words] for r in rows]
        return cls(len(words), np.array([len(f) for f in found], np.int64), np.array([w for f in found for w in f], np.int64),
                   np.array([r[1] for r in rows], float))

    def add(self, column: np.ndarray) -> None:
        self.dense = np.hstack([self.dense[:, :-1], column[:, None], self.dense[:, -1:]])

    def times(self, w: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, w[self.word], len(self.dense)) + self.dense @ w[self.n_words:]

    def sums(self, r: np.ndarray, power: int = 1) -> np.ndarray:
        """Each column's values, to that power, times ``r``, added up."""
        return np.concatenate([np.bincount(self.word, r[self.row], self.n_words), (self.dense ** power).T @ r])


def fit_logistic(x: Features, y: np.ndarray, used: np.ndarray, start: np.ndarray | None = None,
                 ridge: float = 0.1, rounds: int = 25) -> np.ndarray:
    """Ridge logistic regression on the ``used`` rows; the last weight is the intercept.

    Newton's method, each step solved by conjugate gradients, so no matrix of words by words is held.
    """
    w = np.zeros(x.n_words + x.dense.shape[1]) if start is None else start.copy()
    penalty = np.full(len(w), ridge)
    penalty[-1] = 1e-3
    for _ in range(rounds):
        p = chance(x.times(w))
        curve = used * p * (1 - p)
        rest = x.sums(used * (y - p)) - penalty * w
        scale = x.sums(curve, 2) + penalty
        step, goal = np.zeros(len(w)), 0.03 * np.sqrt(rest @ (rest / scale))
        along = rest / scale
        size = rest @ along
        for _ in range(500):
            if np.sqrt(size) <= goal:
                break
            bent = x.sums(curve * x.times(along)) + penalty * along
            far = size / (along @ bent)
            step += far * along
            rest = rest - far * bent
            before, size = size, rest @ (rest / scale)
            along = rest / scale + size / before * along
        w += step
        if np.abs(step).max() < 1e-3:
            break
    return w


def chance(z):
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


@dataclass
class ToxicityChain:
    """One linear model per category; each also reads the probabilities of those before it."""
    categories: list[str]
    words: dict[bytes, int]
    weights: list[np.ndarray]

    def score(self, rows: list[tuple]) -> np.ndarray:
        x = Features.of(rows, self.words)
        for w in self.weights:
            x.add(chance(x.times(w)))
        return x.dense[:, SHAPES:-1]


def numbered_words(seen: DataFrame, words: list[bytes], ys: list[str]) -> pa.Table:
    """The rows of ``seen`` in a fixed order, with the places of their words in ``words``, as compact columns."""
    def number(batches):
        known = pa.array(words, pa.binary())
        for batch in batches:
            at = pc.index_in(batch.column(0).flatten(), value_set=known)
            owner = pc.list_parent_indices(batch.column(0)).filter(at.is_valid())
            ends = np.cumsum(np.bincount(owner, minlength=batch.num_rows))
            lists = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), at.drop_null())
            yield pa.RecordBatch.from_arrays([lists, *batch.columns[1:]], ["words", *batch.schema.names[1:]])

    id_type = dict(seen.dtypes)["label_id"]
    columns = f"words array<int>, shape array<double>, label_id {id_type}, " + ", ".join(f"{y} double" for y in ys)
    return (seen.select("words", "shape", "label_id", *ys).mapInArrow(number, columns)
            .orderBy(F.xxhash64("label_id"), "label_id", "shape").drop("label_id").toArrow())


def fit_chain(docs: DataFrame, labels: DataFrame, categories: list[str], max_rows: int = 20_000,
              folds: int = 3, id_col: str = "doc_id", text_col: str = "text") -> ToxicityChain:
    """Learn the chain from at most ``max_rows`` labelled documents, chosen by a hash of their ids.

    ``labels`` has the id and a 0/1 column per category; rows with a null in any are passed over,
    and a repeated id counts as 1 where any of its rows does. So do equal texts, which are one piece of
    evidence however often they were copied. All words that tell a category apart by more than
    chance (chi-squared, which needs a word in at least five texts) become features. While learning, later models read out-of-fold
    probabilities of the earlier categories, so they see errors like those on new documents.
    Without labelled documents every probability is near 0.
    """
    chosen = (labels.select(F.col(id_col).alias("label_id"), *categories).dropna()
              .groupBy("label_id").agg(*[F.max(c).cast("double").alias(f"y{i}") for i, c in enumerate(categories)])
              .orderBy(F.xxhash64("label_id"), "label_id").limit(max_rows))
    ys = [f"y{i}" for i in range(len(categories))]

    def make():
        def run(texts):
            read = [read_text(t) for t in texts]
            return [list(r[0]) for r in read], [r[1] for r in read]
        return run

    # The labels were cut to max_rows, which bounds the broadcast.
    texts = docs.select(F.col(id_col).alias("label_id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "label_id")
    texts = texts.groupBy(F.coalesce("text", F.lit("")).alias("text")).agg(
        F.min("label_id").alias("label_id"), *[F.max(y).alias(y) for y in ys])
    seen = settle(append_from_text(texts, "text", "words array<binary>, shape array<double>", make,
                                   keep_text=False))
    size = seen.agg(F.count(F.lit(1)), *[F.sum(y) for y in ys]).first()
    words: dict[bytes, int] = {}
    if size[0]:
        by_word = settle(seen.select(F.explode("words").alias("word"), *ys).groupBy("word")
                         .agg(F.count(F.lit(1)).cast("double").alias("n"), *[F.sum(y).alias(y) for y in ys])
                         .where("n >= 5"))
        for y, positive in zip(ys, size[1:]):
            share = positive / size[0]
            expected = F.col("n") * share
            gain = (F.col(y) - expected) ** 2 / (expected * (1 - share) * (1 - F.col("n") / (size[0] + 1)) + 1e-9)
            for row in by_word.where(gain > CHANCE).orderBy("word").select("word").collect():
                words.setdefault(bytes(row[0]), len(words))
    chain = ToxicityChain(list(categories), words, [])
    rows = numbered_words(seen, list(words), ys)
    found, shapes = (rows[c].combine_chunks() for c in ("words", "shape"))
    x = Features(len(words), np.asarray(found.value_lengths(), np.int64), found.flatten().to_numpy().astype(np.int64),
                 shapes.flatten().to_numpy())
    fold = np.arange(len(rows)) % folds
    for y in ys:
        target = rows[y].to_numpy()
        if not len(rows):
            chain.weights.append(np.append(np.zeros(len(words) + x.dense.shape[1] - 1), -30.0))
            x.add(np.zeros(0))
            continue
        chain.weights.append(fit_logistic(x, target, np.ones(len(rows))))
        unseen = np.zeros(len(rows))
        if y != ys[-1]:
            for k in range(folds):
                if (fold != k).any():
                    w = fit_logistic(x, target, (fold != k).astype(float), chain.weights[-1])
                    unseen[fold == k] = chance(x.times(w))[fold == k]
        x.add(unseen)
    return chain


def score_toxicity(docs: DataFrame, chain: ToxicityChain, column: str = "category_scores",
                   text_col: str = "text", keep_text: bool = True) -> DataFrame:
    """``docs`` with one probability per category of the chain, in order, from every whole text."""
    def make():
        def run(texts):
            out = []
            for lo in range(0, len(texts), 512):
                out += chain.score([read_text(t) for t in texts[lo:lo + 512]]).tolist()
            return [out]
        return run
    return append_from_text(docs, text_col, f"{column} array<double>", make, keep_text)


def label_categories(spark: SparkSession, root: str) -> DataFrame:
    """The stored labels as categories: ``low_quality`` tells junk from prose before ``toxic`` is judged."""
    return scan_table(spark, root, "labels").selectExpr("doc_id", "1 - quality AS low_quality", "toxic")


def learn_stored_labels(spark: SparkSession, root: str, docs: DataFrame) -> ToxicityChain:
    return fit_chain(docs, label_categories(spark, root), ["low_quality", "toxic"])


def drop_toxic(docs: DataFrame, chain: ToxicityChain, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose last category is less likely than ``threshold``; no column changes."""
    column = "category_scores"
    while column in docs.columns:
        column += "_"
    return score_toxicity(docs, chain, column).where(F.element_at(column, -1) < threshold).drop(column)


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Per document: the chain's probabilities, and whether the document is toxic."""
    docs = documents(spark, root)
    chain = learn_stored_labels(spark, root, docs)
    return score_toxicity(docs.select("doc_id", "text"), chain, keep_text=False).select(
        "doc_id", (F.element_at("category_scores", 2) >= 0.5).alias("toxic"),
        F.element_at("category_scores", 2).alias("toxic_score"),
        F.element_at("category_scores", 1).alias("low_quality_score"))
