"""Which tokens of two tokenizers stand for the same text: inverted pair bitmaps over the corpus."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from shelfwise.llm.rows import documents, hand_back_memory, ids_and_text, in_slices, settle

MARK = "▁"               # stands for a space in pieces
BLOCK_DOCS = 1 << 15     # documents that share a bitmap
BLOCK_LINKS = 2_000_000  # a block of long documents ends sooner
LEARNT_WORDS = 5_000     # encoded in one call
CACHED_BYTES = 4 << 20   # of words whose alignment is kept
NUMBERS = ["n_a", "n_b", "n_groups", "n_links"]
WEIGHT = "shiftleft(1L, greatest(plane - 1, 0))"  # links that a one in a plane stands for


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies: itself where it is visible,
    else the next character from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + k): b for k, b in enumerate(hidden)}


class WordAligner:
    """Aligns both tokenizers' tokens word by word, each distinct word once.

    Texts are cut before a space or line feed that follows a visible character. Neither tokenizer has a token
    across such a place, and neither looks beyond it, so the tokens of a text are those of its words.
    """

    def __init__(self, byte_bpe: str, piece_model: bytes):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2
        from tokenizers import Tokenizer

        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(piece_model)
        if not proto.normalizer_spec.add_dummy_prefix or proto.normalizer_spec.remove_extra_whitespaces:
            raise ValueError("the piece model must add a space in front and keep white space")
        if any(re.search(f"[^{MARK}]{MARK}|.\n|\n.", p.piece, re.S) for p in proto.pieces):
            raise ValueError("this model has pieces that run across words")
        self.a = Tokenizer.from_str(byte_bpe)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=piece_model)
        self.mark_id = self.b.piece_to_id(MARK)
        alphabet = byte_alphabet()
        size = self.a.get_vocab_size()
        self.bytes_a = [bytes(alphabet.get(c, 0) for c in self.a.id_to_token(i) or "") for i in range(size)]
        self.bytes_b = [bytes([int(p.piece[3:5], 16)]) if p.type == p.BYTE else p.piece.replace(MARK, " ").encode()
                        for p in proto.pieces]
        self.length_a, self.length_b = (np.array([len(t) for t in side]) for side in (self.bytes_a, self.bytes_b))
        # How each token is written among the groups, by what follows it.
        self.written = ([b"%d%s" % (i, end) for end in (b",", b"|") for i in range(size)]
                        + [b"%d%s" % (i, end) for end in (b",", b";", b"\n") for i in range(len(proto.pieces))])
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.groups: list[bytes] = []            # per word: its groups as text
        self.numbers: list[np.ndarray] = []      # per word: tokens of a and b, groups; zeros where the bytes differ
        self.pairs: list[np.ndarray] = []        # the linked tokens of all words in turn, a in the upper half
        self.changed: set[int] = set()           # words whose bytes a tokenizer does not keep
        self.size = 0

    @staticmethod
    def words(text: str) -> list[str]:
        if text[0].isspace() or "\0" in text or re.search(r"\s[ \n]", text):
            return re.split(r"(?<=\S)(?=[ \n])", " " + text)
        return (" " + text.replace(" ", "\0 ").replace("\n", "\0\n")).split("\0")

    def learn(self, words: list[str]) -> None:
        ids_a = [e.ids for e in self.a.encode_batch_fast(words, add_special_tokens=False)]
        # The model puts a space in front: it is the word's own, or else a token to drop.
        ids_b = self.b.encode([w[1:] if w[0] == " " else w for w in words], num_threads=1)
        ids_b = [(ids or [self.mark_id]) if w[0] == " " else ids[1:] for w, ids in zip(words, ids_b)]
        raw = [w.encode() for w in words]
        same = np.array([b"".join(map(self.bytes_a.__getitem__, a)) == w == b"".join(map(self.bytes_b.__getitem__, b))
                         for w, a, b in zip(raw, ids_a, ids_b)])
        numbers = np.zeros((len(words), 3), np.int64)
        groups = [b""] * len(words)
        good = np.flatnonzero(same)
        if len(good):
            a, b = ([ids[i] for i in good] for ids in (ids_a, ids_b))
            flat_a, flat_b = (np.fromiter(chain.from_iterable(x), np.int64) for x in (a, b))
            last_a, last_b = (np.cumsum([len(i) for i in x]) for x in (a, b))
            end_a, end_b = np.cumsum(self.length_a[flat_a]), np.cumsum(self.length_b[flat_b])
            meet_a = end_b[np.searchsorted(end_b, end_a)] == end_a
            meet_b = end_a[np.searchsorted(end_a, end_b)] == end_b
            upto = np.cumsum(meet_a)
            numbers[good] = np.stack([np.diff(x, prepend=0) for x in (last_a, last_b, upto[last_a - 1])], axis=1)
            self.pairs.append(flat_a[meet_a] << 32 | flat_b[meet_b])
            follows = meet_b.astype(np.int64)
            follows[last_b - 1] = 2
            tokens = np.concatenate([flat_a + meet_a * len(self.bytes_a),
                                     flat_b + follows * len(self.bytes_b) + 2 * len(self.bytes_a)])
            order = np.argsort(np.concatenate([2 * (upto - meet_a), 2 * (np.cumsum(meet_b) - meet_b) + 1]), kind="stable")
            text = b"".join(map(self.written.__getitem__, tokens[order].tolist())).split(b"\n")
            for i, groups_of_word in zip(good.tolist(), text):
                groups[i] = groups_of_word
        self.known.update(zip(words, range(len(self.groups), len(self.groups) + len(words))))
        self.changed.update((np.flatnonzero(~same) + len(self.groups)).tolist())
        self.groups += groups
        self.numbers.append(numbers)
        self.size += sum(map(len, raw))

    def align(self, texts: list[str]) -> list[np.ndarray]:
        """Per text, the numbers of its words."""
        split = [self.words(t) if t else [] for t in texts]
        fresh = list(dict.fromkeys(w for w in chain.from_iterable(split) if w not in self.known))
        for lo in range(0, len(fresh), LEARNT_WORDS):
            self.learn(fresh[lo:lo + LEARNT_WORDS])
        return [np.fromiter(map(self.known.__getitem__, words), np.int32, len(words)) for words in split]

    def groups_sha256(self, words: np.ndarray) -> str:
        return sha256(b";".join(map(self.groups.__getitem__, words.tolist()))).hexdigest()


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of equal sorted values begins, and how long it is."""
    first = np.flatnonzero(np.diff(values, prepend=-1))
    return first, np.diff(first, append=len(values))


def bitmaps(names: np.ndarray, pairs: np.ndarray, slots: np.ndarray, docs: int) -> Iterator[tuple]:
    """``(pairs, plane, slots, bits)``: the documents that hold each pair (plane 0), then one plane for each binary
    digit of how often they link it again (plane 1: once more, plane 2: twice more, plane 3: four times more).

    Sparse bitmaps are lists of 16-bit positions, others have one bit for each document. ``pairs`` and ``slots``
    have an entry for each link: the place of its pair in ``names``, and its document.
    """
    places = np.sort(pairs << 16 | slots)
    first, times = runs(places)
    places, again = places[first], times - 1
    for plane in range(1 + int(again.max()).bit_length()):
        ones = places if not plane else places[again >> (plane - 1) & 1 == 1]
        first, count = runs(ones >> 16)
        at = ones[first] >> 16
        where = (ones & 0xFFFF).astype("<u2")
        dense = count * 16 > docs
        bits = [None] * len(at)
        for i in np.flatnonzero(dense):
            row = np.zeros(docs, np.uint8)
            row[where[first[i]:first[i] + count[i]]] = 1
            bits[i] = np.packbits(row, bitorder="little").tobytes()
        ends = np.append(first, len(ones)).astype(np.int32) * 2
        valid = np.packbits(~dense, bitorder="little")
        sparse = pa.Array.from_buffers(pa.binary(), len(at), [pa.py_buffer(x.tobytes()) for x in (valid, ends, where)])
        yield names[at], plane, sparse, pa.array(bits, pa.binary())


def index_alignments(docs: DataFrame, byte_bpe: str, piece_model: bytes, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Align every whole text once and write down what both tokenizers link.

    Two kinds of rows: documents, with ``doc`` (their id and counts) at place ``slot`` of their ``block``, and
    bitmaps, with a token pair ``a, b``. Texts that are null, empty, or that either tokenizer changes, have zeros.
    """
    df = ids_and_text(docs, id_col, text_col)
    kind = dict(df.dtypes)["doc_id"]

    def run(batches):
        aligner = WordAligner(byte_bpe, piece_model)
        part, closed = TaskContext.get().partitionId(), 0
        ids, words, digests, links = [], [], [], 0

        def close():
            nonlocal ids, words, digests, links, closed
            block = part << 32 | closed
            numbers = np.concatenate([*aligner.numbers, np.zeros((1, 3), np.int64)])
            owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
            every = np.concatenate([*words, np.zeros(0, np.int32)])
            counts = np.zeros((len(words), 3), np.int64)
            np.add.at(counts, owner, numbers[every])
            n = len(words)
            doc = pa.StructArray.from_arrays(
                [pa.chunked_array(ids).combine_chunks(), *(pa.array(c) for c in counts.T), pa.array(counts[:, 2]), pa.array(digests)],
                ["doc_id", *NUMBERS, "groups_sha256"])
            none = [pa.nulls(n, t) for t in (pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.binary())]
            names = ["block", "slot", "doc", "a", "b", "plane", "slots", "bits"]
            yield pa.RecordBatch.from_arrays([pa.array(np.full(n, block)), pa.array(np.arange(n, dtype=np.int32)), doc, *none], names)
            if counts[:, 2].any():
                starts = np.cumsum(numbers[:, 2]) - numbers[:, 2]
                size = numbers[every, 2]
                within = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
                names_of_pairs, pair = np.unique(np.concatenate(aligner.pairs), return_inverse=True)
                linked = pair[np.repeat(starts[every], size) + within]
                for pairs, plane, slots, bits in bitmaps(names_of_pairs, linked, np.repeat(owner, size), n):
                    for lo in range(0, len(pairs), 20_000):
                        p = pairs[lo:lo + 20_000]
                        m = len(p)
                        yield pa.RecordBatch.from_arrays([
                            pa.array(np.full(m, block)), pa.nulls(m, pa.int32()), pa.nulls(m, doc.type),
                            pa.array((p >> 32).astype(np.int32)), pa.array((p & 0xFFFFFFFF).astype(np.int32)),
                            pa.array(np.full(m, plane, np.int32)), slots.slice(lo, m), bits.slice(lo, m)], names)
            ids, words, digests, links, closed = [], [], [], 0, closed + 1
            if aligner.size > CACHED_BYTES:
                aligner.forget()

        for batch in in_slices(batches, 500):
            ids.append(batch.column(0).take(pa.array(np.arange(batch.num_rows))))  # a copy: the texts can go
            found = aligner.align([t or "" for t in batch.column(1).to_pylist()])
            for text in found:
                whole = len(text) and aligner.changed.isdisjoint(text.tolist())
                words.append(text if whole else text[:0])
                digests.append(aligner.groups_sha256(text) if whole else "")
                links += 2 * len(words[-1])
            if links > BLOCK_LINKS or len(words) + 500 > BLOCK_DOCS:
                yield from close()
        if words:
            yield from close()
        aligner = None
        hand_back_memory()

    schema = (f"block bigint, slot int, doc struct<doc_id: {kind}, {', '.join(n + ': bigint' for n in NUMBERS)}, "
              "groups_sha256: string>, a int, b int, plane int, slots binary, bits binary")
    return settle(df.mapInArrow(run, schema))


def count_pairs(index: DataFrame) -> DataFrame:
    """``a, b, n_docs, n_links, best`` for every token pair linked anywhere.

    Blocks hold different documents, so the union of a pair's bitmaps has as many ones as they have together.
    ``best``: no other token is linked with ``b`` more often.
    """
    ones = F.coalesce(F.octet_length("slots") / 2, F.bitmap_count("bits")).cast("bigint")
    pairs = settle(index.where("a is not null").groupBy("a", "b").agg(
        F.sum(F.when(F.col("plane") == 0, ones)).alias("n_docs"), F.sum(ones * F.expr(WEIGHT)).alias("n_links")))
    most = pairs.groupBy("b").agg(F.max("n_links").alias("most"))
    return pairs.join(most, "b").select("a", "b", "n_docs", "n_links", (F.col("n_links") == F.col("most")).alias("best"))


def score_documents(index: DataFrame, pairs: DataFrame) -> DataFrame:
    """Each document's counts, with ``n_best`` (links whose pair is ``best``) and ``count_sum`` (of their pairs' links).

    Every bitmap meets its pair's counts and hands them to the documents it names, one block in a task.
    """
    scored = index.where("a is not null").join(pairs, ["a", "b"]).select(
        "block", "slots", "bits", (F.expr(WEIGHT) * F.col("n_links")).alias("links"), F.when(F.col("best"), F.expr(WEIGHT)).otherwise(0).alias("best"))

    def hand_out(table: pa.Table) -> pa.Table:
        sums = np.zeros((2, BLOCK_DOCS), np.int64)
        for batch in table.to_batches():
            values = [batch.column(i).to_numpy() for i in (4, 3)]
            sparse = [s or b"" for s in batch.column(1).to_pylist()]
            slots, count = np.frombuffer(b"".join(sparse), "<u2"), [len(s) // 2 for s in sparse]
            for total, value in zip(sums, values):
                np.add.at(total, slots, np.repeat(value, count))
            for i in np.flatnonzero(np.asarray(batch.column(2).is_valid())):
                ones = np.flatnonzero(np.unpackbits(np.frombuffer(batch.column(2)[int(i)].as_py(), np.uint8), bitorder="little"))
                for total, value in zip(sums, values):
                    total[ones] += value[i]
        slot = np.flatnonzero(sums[1])
        block = pa.array(np.full(len(slot), table.column(0)[0].as_py()))
        return pa.Table.from_arrays([block, pa.array(slot.astype(np.int32)), pa.array(sums[0, slot]), pa.array(sums[1, slot])],
                                    names=["block", "slot", "n_best", "count_sum"])

    scores = scored.groupBy("block").applyInArrow(hand_out, "block bigint, slot int, n_best bigint, count_sum bigint")
    none = F.lit(0).cast("bigint")
    return index.where("doc is not null").select("block", "slot", "doc.*").join(scores, ["block", "slot"], "left").select(
        "doc_id", *NUMBERS, F.coalesce("n_best", none).alias("n_best"), F.coalesce("count_sum", none).alias("count_sum"),
        "groups_sha256")


def align_tokenizers(docs: DataFrame, byte_bpe: str, piece_model: bytes, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """How a byte-level vocabulary (a) and a piece vocabulary (b) cut every whole text, and how usual their links are.

    Both encode the text behind one space. Where a token of each ends at the same byte, the text is cut into
    groups and the two tokens are linked. One row for each input row, repeated ids included; null ids stay null.
    """
    index = index_alignments(docs, byte_bpe, piece_model, id_col, text_col)
    return score_documents(index, count_pairs(index))


def read_tokenizers(folder: str | None = None) -> tuple[str, bytes]:
    """The byte-level vocabulary and the piece model in ``folder`` (default: the one ``TOKENIZER_DIR`` names)."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as a, \
            open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as b:
        return a.read(), b.read()


def document_alignments(spark: SparkSession, root: str) -> DataFrame:
    """All documents under the shared vocabularies."""
    return align_tokenizers(documents(spark, root), *read_tokenizers())
