"""Language identification by prediction by partial matching over bytes."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from shelfwise.llm.rows import append_from_text, documents, ids_and_text

BITS = 7            # a folded byte
ORDER = 2           # bytes of context at most
STEP = 1 << 20      # bytes scored at a time
LETTER = re.compile(rb"[A-Za-z]")


def _fold() -> bytes:
    """Bytes to 128 symbols: letters without case, all white space, digits and marks as one each,
    and UTF-8 continuation and lead bytes nearly as they are."""
    table = bytearray(128 * [2] + 128 * [127])
    for b in range(33):
        table[b] = 0
    for b in b"0123456789":
        table[b] = 1
    for i in range(26):
        table[97 + i] = table[65 + i] = 3 + i
    for b in range(0x80, 0xE0):
        table[b] = 29 + b - 0x80
    for b in range(0xE0, 0xF0):
        table[b] = 126
    return bytes(table)


FOLD = _fold()


def context_keys(text: bytes):
    """Packed (context, symbol) keys of each byte of a text, in blocks; white space precedes the text."""
    folded = np.frombuffer(bytes(ORDER) + text.translate(FOLD), np.uint8)
    for lo in range(0, len(text), STEP):
        part = folded[lo:lo + STEP + ORDER].astype(np.int32)
        keys = part[ORDER:].copy()
        for back in range(1, ORDER + 1):
            keys |= part[ORDER - back:len(part) - back] << (BITS * back)
        yield keys


@dataclass
class LanguageModel:
    """Bits that each language's frozen context tree spends on a byte after its context."""
    languages: list[str]
    bits: np.ndarray  # (packed key, language)

    def score(self, text: bytes | None) -> tuple[str, float]:
        """The language with the shortest code, and its probability if all are equally likely before."""
        if not self.languages or not text or not (
                LETTER.search(text) or any(map(str.isalpha, text.decode("utf-8", "replace")))):
            return "und", 0.0
        spent = np.zeros(len(self.languages))
        for keys in context_keys(text):
            spent += self.bits.take(keys, axis=0).sum(0, dtype=np.float64)
        best = int(spent.argmin())
        return self.languages[best], float(1 / np.exp2(np.maximum(spent[best] - spent, -1000)).sum())


def code_lengths(counts: np.ndarray) -> np.ndarray:
    """Bits for every (context, symbol) from the counts of the longest contexts.

    A context that saw the symbol predicts it by its share; otherwise it pays its escape
    (as likely as the number of its distinct symbols) and the next shorter context predicts.
    An unseen context costs nothing. The empty context escapes to an even choice.
    """
    size = 1 << BITS
    chance = np.full(size, 1 / size)
    for order in range(ORDER + 1):
        seen = counts.reshape(-1, size ** order, size).sum(0) if order < ORDER else counts.reshape(-1, size)
        total, kinds = seen.sum(1, keepdims=True), (seen > 0).sum(1, keepdims=True)
        shorter = np.tile(chance.reshape(-1, size), (len(seen) * size // chance.size, 1))
        with np.errstate(invalid="ignore", divide="ignore"):
            chance = np.where(seen > 0, seen / (total + kinds), np.where(total > 0, kinds / (total + kinds), 1) * shorter)
    return -np.log2(chance).ravel().astype(np.float32)


def learn_languages(docs: DataFrame, lang_col: str = "lang", text_col: str = "text") -> LanguageModel:
    """Count the contexts of every labelled text and freeze one tree per language.

    Rows without text or label teach nothing. Tasks add up their own counts before the shuffle. What
    reaches the driver is one number per language and context seen, at most 2,097,152 each.
    """
    def count(batches):
        import pyarrow as pa
        sums: dict[str, list] = {}

        def merged(parts):
            keys, where = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
            return keys, np.bincount(where, np.concatenate([p[1] for p in parts])).astype(np.int64)

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                for keys in context_keys(text):
                    parts = sums.setdefault(lang, [])
                    parts.append((keys, np.ones(len(keys), np.int8)))
                    if sum(len(p[0]) for p in parts[1:]) > 2 * STEP or len(parts) > 4000:
                        sums[lang] = [merged(parts)]
        for lang, parts in sums.items():
            keys, n = merged(parts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(keys), pa.string()), pa.array(keys, pa.int32()),
                                              pa.array(n, pa.int64())], names=["lang", "key", "n"])

    labelled = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).cast("binary").alias("text")).dropna()
    counts = (labelled.mapInArrow(count, "lang string, key int, n bigint")
              .groupBy("lang", "key").agg(F.sum("n").alias("n")).toArrow())
    names = np.array(counts.column("lang").to_pylist(), dtype=object)
    keys, n = counts.column("key").to_numpy(), counts.column("n").to_numpy()
    languages = sorted(set(names.tolist()))
    bits = np.zeros((1 << (BITS * (ORDER + 1)), len(languages)), np.float32)
    for i, lang in enumerate(languages):
        own = np.zeros(len(bits), np.int64)
        own[keys[names == lang]] = n[names == lang]
        bits[:, i] = code_lengths(own)
    return LanguageModel(languages, bits)


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text",
                       keep_text: bool = True) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` of every whole text.

    ``und`` with score 0 stands for a null text, one without any letter, and an empty model.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.languages, model.bits))

    def make():
        frozen = LanguageModel(*shared.value)

        def run(texts):
            found = [frozen.score(t) for t in texts]
            return [f[0] for f in found], [f[1] for f in found]
        return run
    return append_from_text(docs, text_col, "lang_pred string, score double", make, keep_text)


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of all ids, on which the model can be measured."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language per document, learned from three quarters of the labelled documents."""
    docs = documents(spark, root)
    model = learn_languages(docs.where(~held_out(F.col("doc_id"))))
    marked = ids_and_text(docs).withColumn("held_out", held_out(F.col("doc_id")))
    return identify_languages(marked, model, keep_text=False)
