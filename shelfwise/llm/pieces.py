"""SentencePiece encoding and decoding with the tokenizers library."""

from __future__ import annotations

import os
import re
from array import array

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from shelfwise.llm.rows import append_from_text, documents, ids_and_text

MARK = "▁"     # stands for a space in pieces
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
CACHED_WORDS, CACHED_LETTERS = 300_000, 8_000_000
LEARNT_WORDS = 5_000  # encoded in one call: the library's results take over a kilobyte a word until they are packed


class PieceCodec:
    """Encodes whole texts with the rules of a SentencePiece model file's content.

    No piece holds a space behind another character, so a text's ids are those of its words, each with
    the spaces before it. Each distinct word is encoded once by the tokenizers library, and checked
    against SentencePiece itself and against its own decoding.
    """

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2
        from tokenizers import Tokenizer, decoders, models, normalizers

        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        pieces, trained, norm = proto.pieces, proto.trainer_spec, proto.normalizer_spec
        if any(p.type == USER_DEFINED for p in pieces) or trained.treat_whitespace_as_suffix or not norm.escape_whitespaces:
            raise ValueError("models with user-defined pieces or unusual white space are not supported")
        if any(re.search(f"[^{MARK}]{MARK}", p.piece) for p in pieces if p.type == NORMAL):
            raise ValueError("this model has pieces that run across words")
        self.prefix, self.squeeze = norm.add_dummy_prefix, norm.remove_extra_whitespaces
        self.charsmap = normalizers.Precompiled(norm.precompiled_charsmap) if norm.precompiled_charsmap else None
        unknown = next(i for i, p in enumerate(pieces) if p.type == UNKNOWN)
        if trained.model_type == trained.UNIGRAM:
            engine = models.Unigram([(p.piece, p.score) for p in pieces], unk_id=unknown, byte_fallback=trained.byte_fallback)
        elif trained.model_type == trained.BPE:
            engine = models.BPE(vocab={p.piece: i for i, p in enumerate(pieces)}, merges=self.merges(pieces), fuse_unk=True,
                                byte_fallback=trained.byte_fallback, unk_token=pieces[unknown].piece)
        else:
            raise ValueError("only unigram and BPE models are supported")
        self.tokenizer = Tokenizer(engine)
        self.tokenizer.decoder = decoders.Sequence([decoders.Replace(MARK, " "), decoders.ByteFallback(), decoders.Fuse()])
        self.reference = SentencePieceProcessor(model_proto=model)
        self.mark_id = self.reference.piece_to_id(MARK)
        self.known: dict[str, bytes] = {}
        self.size = 0  # letters of all known words
        self.odd: dict[str, tuple[bool, bool]] = {}  # words on which the libraries or the decoding differ

    @staticmethod
    def merges(pieces) -> list[tuple[str, str]]:
        """Pairs that join into each piece, best piece first: the score is the order of merging."""
        ids = {p.piece: i for i, p in enumerate(pieces) if p.type == NORMAL}
        pairs = []
        for piece, i in sorted(ids.items(), key=lambda x: (-pieces[x[1]].score, x[1])):
            cuts = ((piece[:k], piece[k:]) for k in range(1, len(piece)))
            pairs += sorted((c for c in cuts if c[0] in ids and c[1] in ids), key=lambda c: (ids[c[0]], ids[c[1]]))
        return pairs

    def normalise(self, text: str) -> str:
        if self.charsmap:
            text = self.charsmap.normalize_str(text)
        text = text.replace(MARK, " ")
        return " ".join(filter(None, text.split(" "))) if self.squeeze else text

    def words(self, text: str) -> list[str]:
        """The text cut before each run of spaces; a leading space stands for the added prefix."""
        if not text:
            return []
        text = " " + text if self.prefix else text
        if "  " in text or not self.prefix or text[-1] == " ":
            return re.findall(" +[^ ]*|[^ ]+", text)
        return [" " + w for w in text[1:].split(" ")]

    def learn(self, words: list[str]) -> None:
        """Encode words not met yet, in one multithreaded batch, and check them."""
        encoded = [e.ids for e in self.tokenizer.encode_batch_fast([w.replace(" ", MARK) for w in words],
                                                                   add_special_tokens=False)]
        decoded = self.tokenizer.decode_batch(encoded, skip_special_tokens=False)
        plain = [w[1:] if self.prefix else w for w in words]
        expected = self.reference.encode(plain, num_threads=1) if not self.squeeze else \
            [self.reference.encode(w.strip(" ")) for w in words]
        expected = [want or [self.mark_id] for want in expected]
        if encoded != expected or decoded != words:
            for i, (word, back, want) in enumerate(zip(words, decoded, expected)):
                if encoded[i] != want or back != word:
                    self.odd[word] = encoded[i] == want, back == word
                    encoded[i] = want
        self.known.update(zip(words, [array("i", ids).tobytes() for ids in encoded]))
        self.size += sum(map(len, words))

    def encode(self, texts: list[str]) -> list[tuple[bytes, bool, bool]]:
        """Per text: its ids as 32-bit integers, whether both libraries agree, and whether the ids decode
        to the normalised text."""
        if len(self.known) > CACHED_WORDS or self.size > CACHED_LETTERS:
            self.known.clear()
            self.odd.clear()
            self.size = 0
        split = [self.words(self.normalise(t)) for t in texts]
        fresh = list(set().union(*split) - self.known.keys())
        for lo in range(0, len(fresh), LEARNT_WORDS):
            self.learn(fresh[lo:lo + LEARNT_WORDS])
        out = []
        for words in split:
            odd = [self.odd[w] for w in self.odd.keys() & set(words)] if self.odd else []
            out.append((b"".join(map(self.known.__getitem__, words)), all(o[0] for o in odd), all(o[1] for o in odd)))
        return out

    def decode(self, ids: list[int]) -> str:
        text = self.tokenizer.decode(ids, skip_special_tokens=False)
        return text[1:] if self.prefix and text.startswith(" ") else text


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def read_model(path: str | None = None) -> bytes:
    """The model file's bytes, read once and sent along with the tasks."""
    with open(path or default_model(), "rb") as f:
        return f.read()


def encode_pieces(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, ids, n_ids, agrees, decodes`` for every whole text.

    The ids are the tokenizers library's. ``agrees``: SentencePiece gives the same ones for every word (a word on
    which it differs gets its ids).
    ``decodes``: the ids decode to the text as the model normalises it. Null and empty texts have no ids.
    """
    def make():
        import pyarrow as pa
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "true")
        os.environ.setdefault("RAYON_NUM_THREADS", "2")
        codec = PieceCodec(model)

        def run(texts):
            rows = []
            for lo in range(0, len(texts), 500):
                rows += codec.encode([(t or b"").decode("utf-8", "replace") for t in texts[lo:lo + 500]])
            sizes = np.fromiter((len(r[0]) // 4 for r in rows), np.int64, len(rows))
            starts = np.concatenate([[0], np.cumsum(sizes)])
            ids = pa.array(np.frombuffer(b"".join([r[0] for r in rows]), np.int32))
            return [pa.ListArray.from_arrays(pa.array(starts, pa.int32()), ids), pa.array(sizes),
                    [r[1] for r in rows], [r[2] for r in rows]]
        return run
    return append_from_text(ids_and_text(docs, id_col, text_col), "text",
                            "ids array<int>, n_ids bigint, agrees boolean, decodes boolean", make, keep_text=False)


def decode_pieces(encoded: DataFrame, model: bytes) -> DataFrame:
    """``doc_id, text`` from ``doc_id, ids``; null ids give a null text."""
    def run(batches):
        import pyarrow as pa
        codec = PieceCodec(model)
        for batch in batches:
            texts = [None if ids is None else codec.decode(ids) for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["doc_id", "text"])
    kind = dict(encoded.dtypes)["doc_id"]
    return encoded.select("doc_id", "ids").mapInArrow(run, f"doc_id {kind}, text string")


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Piece ids of every document under the shared vocabulary."""
    return encode_pieces(documents(spark, root), read_model())
