"""License mentions in documents, found by ordered signature rules."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from shelfwise.llm.license_rules import LICENSES, PHRASES
from shelfwise.llm.rows import append_from_text, documents, ids_and_text

WORD_BYTES = bytes(b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))

ONE_LINE = bytes(32 if b in b"\t\n\r" else b for b in range(256))

# How each rule kind wraps a license's own pattern: (priority, confidence, text before, text after).
TAG, LINK, GRANT, NAME = (4, 1.0), (3, 0.95), (2, 0.9), (1, 0.7)
SPDX = re.compile(rb"spdx-license-identifier:\s*(\(*[\w.+-]+\)*(?:\s+(?:and|or|with)\s+\(*[\w.+-]+\)*)*)")
LATER = rb"(?:-only|-or-later|\+)?(?![\w.+-]*\w)"
LICENSED = rb"licen[sc]ed(?:\s+\w+){0,2}\s+under\s+(?:the\s+)?"
GRANT_BEFORE = (rb"(?:licen[sc]ed|released|distributed|available|published|covered|provided|redistribute it)"
                rb"(?:\s+\w+){0,3}\s+(?:under|by)\s+(?:the\s+)?(?:terms\s+of\s+(?:the\s+)?)?")


def rules() -> list[tuple[bytes, tuple[int, float], str, re.Pattern]]:
    """All rules as (keyword, (priority, confidence), label, pattern), highest priority first.

    Tag patterns hold within the license expression of an SPDX tag only, all others anywhere.
    """
    built, tagged = [], set()
    for line in LICENSES.strip().splitlines():
        label, keyword, name, link = (part.strip() for part in line.split(" ; "))
        tag = re.escape(label).encode()
        own = name.replace("[- ]?", r"[-\s]*").replace(" ?", r"\s*").replace("[- ]", r"[-\s]+").replace(" ", r"\s+").encode()
        if label not in tagged:
            tagged.add(label)
            built.append((b"spdx", TAG, label, rb"(?<![\w.+-])" + tag + LATER))
            built.append((label.encode(), GRANT, label, LICENSED + tag + LATER))
        built.append((keyword.encode(), GRANT, label, GRANT_BEFORE + own + rb"(?!\w)"))
        built.append((keyword.encode(), NAME, label, rb"(?<!\w)" + own + rb"(?!\w)"))
        if link != "-":
            built.append((link.split("/")[0].encode(), LINK, label,
                          rb"(?:https?://)?(?:www\.)?" + re.escape(link).encode() + rb"(?![\w])"))
    built.sort(key=lambda r: -r[1][0])
    return [(k, p, label, re.compile(pattern)) for k, p, label, pattern in built]


def detections(low: bytes, table: list) -> list[tuple[int, int, int, float, str]]:
    """``start, end, priority, confidence, label`` of the rule matches that stand.

    Rules run from the highest priority down; a match that lies inside one of a higher
    priority, or inside a longer one of the same priority, is suppressed.
    """
    low = low.translate(ONE_LINE)
    present: dict[bytes, bool] = {}
    found = []
    tags = [m.span(1) for m in SPDX.finditer(low)]
    for keyword, (priority, confidence), label, pattern in table:
        if keyword not in present:
            present[keyword] = keyword in low
        if present[keyword]:
            spans = tags if priority == TAG[0] else [(0, len(low))]
            found += [(m.start(), m.end(), priority, confidence, label) for span in spans for m in pattern.finditer(low, *span)]
    kept, reach = [], {}
    for priority in sorted({f[2] for f in found}, reverse=True):
        level = sorted((f for f in found if f[2] == priority), key=lambda f: (f[0], -f[1], f[4]))
        above = _merge_reach(reach)
        standing, furthest = [], -1
        for f in level:
            if f[1] <= furthest or _inside(above, f[0], f[1]):
                continue
            furthest = f[1]
            standing.append(f)
        kept += standing
        for f in standing:
            reach[f[0]] = max(reach.get(f[0], 0), f[1])
    return sorted(kept)


def _merge_reach(reach: dict[int, int]) -> tuple[list[int], list[int]]:
    """Starts in order, and the furthest end of any interval that starts there or before."""
    starts, ends, far = sorted(reach), [], 0
    for s in starts:
        far = max(far, reach[s])
        ends.append(far)
    return starts, ends


def _inside(above: tuple[list[int], list[int]], start: int, end: int) -> bool:
    from bisect import bisect_right
    i = bisect_right(above[0], start)
    return i > 0 and above[1][i - 1] >= end


def scan_text(text: bytes | None, table: list) -> dict:
    """Words, phrase places (word positions) and rule detections (byte positions) of one text."""
    low = (text or b"").lower()
    words = low.translate(WORD_BYTES).split()
    joined = b" " + b" ".join(words) + b" "
    places = []
    for phrase, label in PHRASES:
        needle = b" " + phrase.encode() + b" "
        at = joined.find(needle)
        seen, word = 0, 0
        while at >= 0:
            word += joined.count(b" ", seen, at)
            places.append((word, label))
            seen = at
            at = joined.find(needle, at + 1)
    return {"n_words": len(words), "places": places, "detections": detections(low, table)}


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """License mentions of every whole text; one row per input row.

    ``n_words``; ``places`` (the base phrases: first word's position and label);
    ``detections`` (the signature rules' matches: byte span, priority, confidence, label). A null text
    counts as empty and has neither.
    """
    def make():
        table = rules()

        def run(texts):
            scans = [scan_text(t, table) for t in texts]
            return [[s["n_words"] for s in scans],
                    [[{"word": w, "label": n} for w, n in s["places"]] for s in scans],
                    [[dict(zip(("start", "end", "priority", "confidence", "label"), d)) for d in s["detections"]]
                     for s in scans]]
        return run

    return append_from_text(
        ids_and_text(docs, id_col, text_col), "text",
        "n_words bigint, places array<struct<word:bigint,label:string>>, "
        "detections array<struct<start:bigint,end:bigint,priority:int,confidence:double,label:string>>", make, keep_text=False)


def license_labels(spark: SparkSession, root: str) -> DataFrame:
    """Per document: base phrase counts and positions, their labels, and all labels with a confidence."""
    return scan_licenses(documents(spark, root)).selectExpr(
        "doc_id", "n_words", "cast(size(places) as bigint) AS n_base", "array_min(places.word) AS first_word",
        "array_max(places.word) AS last_word",
        "array_join(array_sort(array_distinct(places.label)), ',') AS base_labels",
        "array_join(array_sort(array_distinct(concat(places.label, detections.label))), ',') AS labels",
        "coalesce(array_max(detections.confidence), if(size(places) > 0, 0.5D, 0D)) AS score", "detections")
