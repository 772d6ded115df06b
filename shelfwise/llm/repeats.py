"""Passages that repeat across documents, found with suffix arrays.

A corpus-wide suffix array would hold one entry per byte. Instead, every window of ``least`` bytes
names an anchor: the short byte string in it with the smallest hash. Equal windows name equal anchors,
so only anchors that occur in several texts can belong to a repeat, and the text around equal anchors
meets in one task. There an enhanced suffix array of the distinct snippets is scanned for common-prefix
intervals, whose left-diverse ones are the maximal repeats with all their occurrences.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from shelfwise.llm.rows import documents, ids_and_text, in_slices, settle, shuffle_width

ANCHOR = 20            # bytes of an anchor
STEP = 1 << 20         # windows looked at together
LOW = (1 << 40) - 1    # bits of an anchor's hash kept beside its bucket
BUCKET_TEXT = 2 << 20  # bytes of text for each bucket
CROWD = 100_000        # different surroundings of one anchor that are compared in one task
BYTE_HASH = np.random.default_rng(20).integers(0, 1 << 64, 256, dtype=np.uint64)
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def anchor_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the ``ANCHOR`` bytes from each position, built from strings of doubling length."""
    power, part, size, done, out = FACTOR, BYTE_HASH[data], 1, 0, None
    bits = ANCHOR
    while bits:
        if bits & 1:
            n = len(data) - done - size + 1
            out = part[:n].copy() if out is None else out[:n] * power + part[done:done + n]
            done += size
        bits >>= 1
        if bits:
            part = part[:len(part) - size] * power + part[size:]
            power = power * power
            size *= 2
    out ^= out >> np.uint64(29)
    out *= np.uint64(0xBF58476D1CE4E5B9)
    return out ^ (out >> np.uint64(32))


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:len(values) - size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def snippets(text: bytes, least: int, bucket_bits: int):
    """``(anchor, start, end, ends)`` arrays, in blocks: runs of windows that name the same anchor, and a hash of the
    first and last bytes of each run.

    One anchor serves at most as many windows as it has places in them; in text that repeats itself, equal
    anchors follow each other, and their run is cut into pieces of that length.
    """
    places = least - ANCHOR + 1
    with np.errstate(over="ignore"):
        for lo in range(0, len(text) - least + 1, STEP):
            data = np.frombuffer(text, np.uint8, min(STEP + least - 1, len(text) - lo), lo)
            hashes = anchor_hashes(data)
            low = window_minima(hashes, places)
            start = np.flatnonzero(np.concatenate([[True], low[1:] != low[:-1]]))
            run = np.diff(np.append(start, len(low)))
            cuts = -(-run // places)
            within = np.arange(cuts.sum()) - np.repeat(np.cumsum(cuts) - cuts, cuts)
            start = np.repeat(start, cuts) + within * places
            end = np.append(start[1:], len(low)) + least - 1
            anchor = low[start]
            # The low bits pick the bucket: as a minimum, an anchor's high bits are mostly zero.
            bucket = anchor & np.uint64((1 << bucket_bits) - 1)
            anchor = (bucket << np.uint64(40)) | ((anchor >> np.uint64(bucket_bits)) & np.uint64(LOW))
            ends = hashes[start] ^ (hashes[end - ANCHOR] >> np.uint64(1))
            yield anchor.astype(np.int64), start + lo, end + lo, ends


def pack(values: np.ndarray, width: int) -> np.ndarray:
    """Integers as rows of their ``width`` low bytes."""
    return np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width])


def unpack(data: bytes, width: int) -> np.ndarray:
    """Integers from byte planes as ``anchors_by_bucket`` stores them."""
    planes = np.frombuffer(data, np.uint8).reshape(width, -1)
    out = np.zeros((planes.shape[1], 8), np.uint8)
    out[:, :width] = planes.T
    return out.view("<i8").ravel()


def anchors_by_bucket(least: int, bucket_bits: int):
    """Task function: all anchors of a batch of texts, as one packed row per bucket."""
    def run(batches):
        for batch in in_slices(batches, 3000):
            anchors, ids, around = [], [], []
            for doc_id, skip, text in zip(*[c.to_pylist() for c in batch.columns]):
                if not skip and text is not None and len(text) >= least:
                    for anchor, _, _, ends in snippets(text, least, bucket_bits):
                        anchor, first = np.unique(anchor, return_index=True)
                        anchors.append(anchor)
                        around.append(ends[first])
                        ids.append(np.full(len(anchor), doc_id, np.int64))
            if not anchors:
                continue
            anchor, doc = np.concatenate(anchors), np.concatenate(ids)
            order = np.argsort(anchor, kind="stable")
            anchor, doc, around = anchor[order], doc[order], np.concatenate(around)[order]
            bucket = anchor >> 40
            cuts = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1]])).tolist() + [len(bucket)]
            columns = {"anchors": pack(anchor, 5), "ids": pack(doc, 8), "around": pack(around, 2)}
            yield pa.RecordBatch.from_arrays(
                [pa.array(bucket[cuts[:-1]], pa.int64())]
                + [pa.array([c[a:b].T.tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()) for c in columns.values()],
                names=["bucket", *columns])
    return run


def shared_anchors(crowd: int):
    """Group function: the (document, anchor) pairs of one bucket whose anchor occurs in several documents.

    Anchors with more than about ``crowd`` different surroundings are returned inverted, below zero. Surroundings are
    known by 16-bit hashes, of which so many would fill the share ``taken``.
    """
    taken = -np.expm1(-crowd / (1 << 16))

    def run(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        anchor, doc, around = (np.concatenate([unpack(b, width) for b in table.column(name).to_pylist()])
                               for name, width in (("anchors", 5), ("ids", 8), ("around", 2)))
        order = np.argsort(anchor, kind="stable")
        anchor, doc, around = anchor[order], doc[order], around[order]
        first = np.concatenate([[True], anchor[1:] != anchor[:-1]])
        heads = np.flatnonzero(first)
        several = (np.minimum.reduceat(doc, heads) != np.maximum.reduceat(doc, heads))[np.cumsum(first) - 1]
        anchor |= key[0].as_py() << 40
        ends = np.append(heads[1:], len(anchor))
        for a, b in zip(*[x[ends - heads > crowd].tolist() for x in (heads, ends)]):
            if len(np.unique(around[a:b])) > taken * (1 << 16):
                anchor[a:b] = ~anchor[a:b]
        return pa.table({"doc_id": pa.array(doc[several]), "anchor": pa.array(anchor[several])})
    return run


def snippets_to_compare(least: int, bucket_bits: int):
    """Task function: the text around shared anchors; equal snippets of a few texts share one row.

    Around a crowded anchor, every window is a snippet of its own and goes to the bucket that its own bytes name.
    """
    mask = (1 << bucket_bits) - 1

    def run(batches):
        for batch in in_slices(batches):
            where: dict[tuple[int, bytes], list[int]] = {}
            docs, marks, starts = [], [], []
            for doc_id, text, shared in zip(*[c.to_pylist() if i < 2 else c for i, c in enumerate(batch.columns)]):
                if not shared.is_valid or text is None:
                    continue
                mark, wanted = zlib.crc32(text), shared.values.to_numpy()
                crowded = ~wanted[wanted < 0]
                for anchor, start, end, _ in snippets(text, least, bucket_bits):
                    hit = np.isin(anchor, wanted)
                    found = list(zip((anchor[hit] >> 40).tolist(), start[hit].tolist(), end[hit].tolist()))
                    if len(crowded):
                        hit = np.isin(anchor, crowded)
                        found += [(zlib.crc32(text[p:p + least]) & mask, p, p + least)
                                  for s, e in zip(start[hit].tolist(), end[hit].tolist()) for p in range(s, e - least + 1)]
                    for b, s, e in found:
                        where.setdefault((b, text[s:e]), []).append(len(docs))
                        docs.append(doc_id)
                        marks.append(mark)
                        starts.append(s)
            if where:
                order = np.concatenate([np.array(v) for v in where.values()])
                offsets = pa.array(np.cumsum([0] + [len(v) for v in where.values()]), pa.int32())
                lists = [pa.ListArray.from_arrays(offsets, pa.array(np.array(v, np.int64)[order]))
                         for v in (docs, marks, starts)]
                yield pa.RecordBatch.from_arrays([pa.array([k[0] for k in where], pa.int64()),
                                                  pa.array([k[1] for k in where], pa.binary())] + lists,
                                                 names=["bucket", "snippet", "docs", "marks", "starts"])
    return run


def suffix_array(texts: list[bytes], least: int) -> tuple[np.ndarray, ...]:
    """Sorted suffixes of at least ``least`` bytes: text number, offset, common prefix with the one before, and
    the byte to the left (-1 at a text's start)."""
    size = np.fromiter(map(len, texts), np.int64, len(texts))
    begin = np.cumsum(size) - size
    count = size - least + 1
    text = np.repeat(np.arange(len(texts)), count)
    offset = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    deepest = int(size.max())
    data = np.frombuffer(b"".join(texts) + bytes(deepest), np.uint8)
    at, left_over = begin[text] + offset, size[text] - offset
    rows = np.lib.stride_tricks.sliding_window_view(data, deepest)[at]
    rows[np.arange(deepest) >= left_over[:, None]] = 0
    order = np.argsort(rows.view(f"S{deepest}").ravel(), kind="stable")
    rows, left_over = rows[order], left_over[order]
    differs = rows[1:] != rows[:-1]
    common = np.where(differs.any(1), differs.argmax(1), deepest)
    common = np.concatenate([[0], np.minimum(common, np.minimum(left_over[1:], left_over[:-1]))])
    text, offset = text[order], offset[order]
    left = np.where(offset > 0, data[np.maximum(at[order] - 1, 0)].astype(np.int64), -1)
    return text, offset, common, left


def maximal_repeats(common: np.ndarray, left: np.ndarray, least: int):
    """Common-prefix intervals ``(first, last, length)`` of at least ``least`` bytes that cannot be extended to the left.

    Stretches whose suffixes all follow the same byte hold none and are passed over at once. In the others a
    stack holds the open intervals of growing length; one closes when the common prefix gets shorter,
    and counts if its suffixes follow different bytes or start a text.
    """
    starts = np.flatnonzero(common < least)
    ends = np.append(starts[1:], len(common))
    low, high = np.minimum.reduceat(left, starts), np.maximum.reduceat(left, starts)
    for s, e in zip(*[x[(ends - starts > 1) & ((low != high) | (low < 0))].tolist() for x in (starts, ends)]):
        depth, before = common[s:e].tolist(), left[s:e].tolist()
        stack: list[list[int]] = []  # length, first suffix, byte on the left (-1: several)
        for i in range(1, e - s + 1):
            now = depth[i] if i < e - s else 0
            first, byte = i - 1, before[i - 1]
            while stack and stack[-1][0] > now:
                length, first, seen = stack.pop()
                byte = seen if seen == byte else -1
                if byte < 0:
                    yield s + first, s + i - 1, length
            if stack and stack[-1][0] == now:
                stack[-1][2] = stack[-1][2] if stack[-1][2] == byte else -1
            elif now >= least:
                stack.append([now, first, byte])


def covered_spans(least: int):
    """Group function: for every occurrence in the bucket, the bytes that an earlier document also has."""
    def run(table: pa.Table) -> pa.Table:
        numbers: dict[bytes, int] = {}
        which = np.array([numbers.setdefault(s, len(numbers)) for s in table.column("snippet").to_pylist()])
        docs, marks, starts = (table.column(c).combine_chunks() for c in ("docs", "marks", "starts"))
        snippet = np.repeat(which, np.diff(docs.offsets.to_numpy()))
        docs, marks, starts = (a.flatten().to_numpy() for a in (docs, marks, starts))
        order = np.lexsort((docs, snippet))
        snippet, docs, marks, starts = (a[order] for a in (snippet, docs, marks, starts))
        n = len(numbers)
        begin = np.searchsorted(snippet, np.arange(n + 1))
        owner, texts = docs[begin[:-1]], list(numbers)
        # A snippet that several documents have is itself a repeat with all its occurrences.
        found = [(np.arange(n), np.zeros(n, np.int64), np.fromiter(map(len, texts), np.int64, n), owner)]
        text, offset, common, left = suffix_array(texts, least)
        groups = np.array(list(maximal_repeats(common, left, least)), np.int64).reshape(-1, 3)
        size = groups[:, 1] - groups[:, 0] + 1
        if len(groups):
            member = np.repeat(groups[:, 0] - np.cumsum(size) + size, size) + np.arange(size.sum())
            first = np.minimum.reduceat(owner[text[member]], np.cumsum(size) - size)
            found.append((text[member], offset[member], np.repeat(groups[:, 2], size), np.repeat(first, size)))
        text, offset, length, first = (np.concatenate(c) for c in zip(*found))
        # By snippet and first document: the span that repeats of documents up to that one cover. Spans of one
        # snippet overlap, as each is longer than half of it, so the lowest start and highest end say it all.
        order = np.lexsort((first, text))
        text, offset, length, first = text[order], offset[order], length[order], first[order]
        base = text * (2 * least)
        low = np.minimum.accumulate(offset - base) + base
        high = np.maximum.accumulate(offset + length + base) - base
        ranks = np.unique(np.concatenate([first, docs]))
        place = lambda number, doc: number * len(ranks) + np.searchsorted(ranks, doc)
        last = np.searchsorted(place(text, first), place(snippet, docs)) - 1  # of smaller documents
        later = (last >= 0) & (text[last] == snippet)
        spot, last = np.flatnonzero(later), last[later]
        low, high = low[last], high[last]
        return pa.table({"doc_id": docs[spot], "mark": marks[spot], "start": starts[spot] + low, "end": starts[spot] + high})
    return run


def without_spans(text: bytes, spans: list[tuple[int, int]]) -> tuple[list[tuple[int, int]], bytes]:
    """Maximal removed runs, and what remains."""
    runs: list[list[int]] = []
    for s, e in sorted(spans):
        if runs and s <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], e)
        else:
            runs.append([s, e])
    kept, at = [], 0
    for s, e in runs:
        kept.append(text[at:s])
        at = e
    return [tuple(r) for r in runs], b"".join(kept + [text[at:]])


def find_repeats(docs: DataFrame, least: int = 50, id_col: str = "doc_id", text_col: str = "text",
                 crowd: int = CROWD) -> DataFrame:
    """For every row, the byte spans that also occur in a document with a smaller id, and what remains.

    A span is covered by strings of ``least`` bytes that start in a smaller document as well. Returns ``doc_id,
    n_bytes, removed (array of start, end), kept`` (the remaining bytes). Whole copies count as one text of
    their smallest document while searching. A null text is empty; a row with a null id keeps its text and
    takes nothing from others. Rows that share an id are compared with other ids only. ``crowd`` bounds how many
    different surroundings of one common phrase meet in one task; it doesn't change the result.
    """
    if least < 2 * ANCHOR:
        raise ValueError(f"repeats are at least {2 * ANCHOR} bytes long")
    width = shuffle_width(docs.sparkSession)
    rows = ids_and_text(docs, id_col, text_col).select(
        "doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    digests = settle(rows.where("doc_id is not null").select(
        "doc_id", F.unhex(F.sha2("text", 256)).alias("digest"), F.octet_length("text").alias("size")).distinct())
    total = digests.agg(F.sum("size")).first()[0] or 0
    # Small buckets: two or more to a task, and more of them as the text grows.
    bits = min(23, max(8, (2 * width - 1).bit_length(), (total // BUCKET_TEXT).bit_length()))
    firsts = digests.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("n")).where("n > 1")
    copies = settle(digests.join(firsts, "digest").where("doc_id > first_id").select("doc_id", "digest"))
    # One exchange of the texts by id serves all three reads below.
    by_id = rows.repartition(width, "doc_id")
    known = copies.groupBy("doc_id").agg(F.collect_set("digest").alias("copied"))
    copied = F.coalesce(F.array_contains("copied", F.unhex(F.sha2("text", 256))), F.lit(False))
    texts = by_id.join(known, "doc_id", "left").select("doc_id", "text", copied.alias("copied"))

    anchors = (texts.select("doc_id", (F.col("copied") | F.col("doc_id").isNull()).alias("skip"), "text")
               .mapInArrow(anchors_by_bucket(least, bits), "bucket bigint, anchors binary, ids binary, around binary"))
    shared = (anchors.groupBy("bucket").applyInArrow(shared_anchors(crowd), "doc_id bigint, anchor bigint")
              .groupBy("doc_id").agg(F.collect_list("anchor").alias("shared")))
    around = (texts.join(shared, "doc_id", "left").select("doc_id", "text", F.when(~F.col("copied"), F.col("shared")).alias("shared"))
              .mapInArrow(snippets_to_compare(least, bits),
                          "bucket bigint, snippet binary, docs array<bigint>, marks array<bigint>, starts array<bigint>"))
    spans = (around.groupBy("bucket").applyInArrow(covered_spans(least), "doc_id bigint, mark bigint, start bigint, end bigint")
             .groupBy("doc_id").agg(F.collect_list(F.struct("mark", "start", "end")).alias("spans")))

    def remove(batches):
        for batch in in_slices(batches):
            out = []
            for text, copied, spans in zip(*[c.to_pylist() for c in batch.columns[1:]]):
                mark = zlib.crc32(text) if spans else 0
                own = [(0, len(text))] if copied and len(text) >= least else \
                    [(s["start"], s["end"]) for s in spans or () if s["mark"] == mark]
                out.append((len(text), *without_spans(text, own)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([o[0] for o in out], pa.int64()),
                 pa.array([[{"start": s, "end": e} for s, e in o[1]] for o in out],
                          pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                 pa.array([o[2] for o in out], pa.binary())], names=["doc_id", "n_bytes", "removed", "kept"])

    return texts.join(spans, "doc_id", "left").select("doc_id", "text", "copied", "spans").mapInArrow(
        remove, "doc_id bigint, n_bytes bigint, removed array<struct<start:bigint,end:bigint>>, kept binary")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Per document: how many bytes repeat an earlier document, in how many runs, and a digest of the rest."""
    return find_repeats(documents(spark, root)).selectExpr(
        "doc_id", "n_bytes", "coalesce(aggregate(removed, 0L, (n, r) -> n + r.end - r.start), 0L) AS n_removed",
        "cast(size(removed) as bigint) AS n_spans", "sha2(kept, 256) AS kept_sha256")
