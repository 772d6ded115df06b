"""Token alignment against both tokenizers run on whole texts. All texts are made up for the test."""

import os
import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shelfwise.llm import alignment

ODD = [None, "", " ", "  ", "a ", "\n", "\nfoo", " \n foo", "a  b\n\n c", "a\tb \t c", "x▁y", "<|endoftext|> hi <s> <unk> <0x41>",
       "it's we'll there   x", "a\x1c b\x1dc \x85 d\0e", "é" * 3000, "ab " * 5000, "　日本語 テスト 🎉", "don 't 's", "\r\n a\r\nb",
       "ﬁ ½ é", "x" * 5000, "123 89\n" * 50, " lead", "trail  "]


def brute(rows):
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    alphabet = alignment.byte_alphabet()

    def piece(i):
        return bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()

    found, count = {}, Counter()
    for i, text in rows:
        found[i] = (0, 0, "", [])
        whole = f" {text or ''}".encode()
        ids = [a.encode(f" {text}", add_special_tokens=False).ids, b.encode(text)] if text else [[], []]
        raw = [[bytes(alphabet[c] for c in a.id_to_token(t)) for t in ids[0]], [piece(t) for t in ids[1]]]
        if text and all(b"".join(r) == whole for r in raw):
            ends = [np.cumsum([len(t) for t in r]).tolist() for r in raw]
            groups, links, before = [], [], 0
            for end in sorted(set(ends[0]) & set(ends[1])):
                sides = [[t for t, e in zip(x, y) if before < e <= end] for x, y in zip(ids, ends)] if len(text) < 4000 else \
                    [x[np.searchsorted(y, before, "right"):np.searchsorted(y, end, "right")] for x, y in zip(ids, ends)]
                groups.append("|".join(",".join(map(str, side)) for side in sides))
                links.append((sides[0][-1], sides[1][-1]))
                before = end
            count.update(links)
            found[i] = (len(ids[0]), len(ids[1]), sha256(";".join(groups).encode()).hexdigest(), links)
    most = Counter()
    for (_, right), n in count.items():
        most[right] = max(most[right], n)
    return count, {i: (na, nb, len(links), len(links), sum(count[x] == most[x[1]] for x in links), sum(count[x] for x in links), digest)
                   for i, (na, nb, digest, links) in found.items()}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    made = [" ".join(rng.choice(["river", "Stein,", "tree\nof", "niño", "über-alt", "x9!"]) + rng.choice(["", "", "a", "  "])
                     for _ in range(rng.randrange(1, 200))) for _ in range(60)]
    return list(enumerate(ODD + made + made[:3]))


def test_alignment_matches_whole_texts(spark, rows):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id bigint, text string, n_a string").repartition(3)
    count, want = brute(rows)
    index = alignment.index_alignments(docs, *alignment.read_tokenizers())
    pairs = alignment.count_pairs(index)
    got = {r.doc_id: tuple(r)[1:] for r in alignment.score_documents(index, pairs).collect()}
    assert got == want
    assert {(r.a, r.b): r.n_links for r in pairs.collect()} == count


def test_alignment_of_repeated_ids_and_of_nothing(spark):
    tokenizers = alignment.read_tokenizers()
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a b c")], "doc_id bigint, text string")
    got = alignment.align_tokenizers(docs, *tokenizers).collect()
    assert sorted((r.doc_id or 0, r.n_links, r.count_sum) for r in got) == [(0, 3, 7), (1, 2, 6), (1, 2, 6)]
    assert alignment.align_tokenizers(docs.where("false"), *tokenizers).count() == 0


def test_bitmaps_count_documents_and_links():
    rng = np.random.default_rng(3)
    pair, slot = rng.integers(0, 4, 6000), rng.integers(0, 300, 6000) ** 2 // 300
    pair[:40], slot[:40] = 5, np.arange(40) % 7
    docs, links = Counter(), Counter()
    for names, plane, slots, bits in alignment.bitmaps(np.arange(6) * 10, pair, slot, 300):
        for name, sparse, dense in zip(names.tolist(), slots.to_pylist(), bits.to_pylist()):
            ones = len(sparse) // 2 if dense is None else int.from_bytes(dense, "little").bit_count()
            docs[name] += ones * (plane == 0)
            links[name] += ones << max(plane - 1, 0)
    assert links == Counter((pair * 10).tolist())
    assert docs == Counter(p * 10 for p, _ in set(zip(pair.tolist(), slot.tolist())))
