"""Secrets in documents: pattern matches, and encoded keys confirmed by their structure."""

from __future__ import annotations

import base64
import binascii
import json
import re
from bisect import bisect_right

from pyspark.sql import DataFrame, SparkSession

from shelfwise.llm.rows import append_from_text, documents, ids_and_text

ASSIGN = re.compile(rb"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.I)
ASSIGN_WORDS = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
HEX_RUN = bytes(120 if b in b"0123456789abcdef" else 32 for b in range(256))
CODE_RUN = bytes(120 if chr(b) in "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/=-_" else 32
                 for b in range(256))
# A signed token: three base64url parts, the first of which starts as '{"' does.
TOKEN = re.compile(rb"(?<![\w-])eyJ([\w-]+)\.([\w-]+)\.([\w-]+)", re.ASCII)
ARMOUR = re.compile(rb"-----(BEGIN|END) ([A-Z ]{0,40}PRIVATE KEY)-----")
BREAK = re.compile(rb"(?<!\\)\\++[rn]")  # a line break written as \n, as in JSON
HEADER = re.compile(rb"\s*[A-Za-z][A-Za-z0-9-]*:")
LONGEST_KEY = 1 << 17  # base64 or hex digits; the largest keys in use have a tenth
PART = re.compile(rb"[^=]+=*")  # '=' ends a name or a key and stands in neither
# Where an encoded key can start: first, or behind a name or prefix.
KEY_START = re.compile(rb"(?:^|(?<=[-_/+]))(?=M|b3BlbnNzaC1rZXktdjEA|30)")
SSH_MAGIC = b"openssh-key-v1\0"
KINDS = ("assign", "access", "hex", "der_key", "ssh_key", "signed_token")


def runs(flags: bytes, least: int) -> list[tuple[int, int]]:
    """Maximal runs of ``x`` of at least ``least`` bytes."""
    found, need = [], b"x" * least
    at = flags.find(need)
    while at >= 0:
        end = flags.find(b" ", at)
        end = len(flags) if end < 0 else end
        found.append((at, end))
        at = flags.find(need, end)
    return found


def der_fields(data: bytes) -> list[tuple[int, bytes]] | None:
    """The tag-length-value fields that fill ``data`` exactly, or None."""
    fields, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size = data[at], data[at + 1]
        at += 2
        if size & 0x80:
            n = size & 0x7F
            if not 1 <= n <= 4 or at + n > len(data):
                return None
            size = int.from_bytes(data[at:at + n], "big")
            at += n
        if at + size > len(data):
            return None
        fields.append((tag, data[at:at + size]))
        at += size
    return fields


def key_kind(data: bytes) -> str | None:
    """``der_key`` or ``ssh_key`` if the bytes are an encoded private key whose lengths nest exactly."""
    if data.startswith(SSH_MAGIC):
        at = len(SSH_MAGIC)
        for _ in range(3):  # cipher, key derivation and its options, each behind its length
            if at + 4 > len(data):
                return None
            at += 4 + int.from_bytes(data[at:at + 4], "big")
        return "ssh_key" if at + 4 <= len(data) and 1 <= int.from_bytes(data[at:at + 4], "big") <= 64 else None
    outer = der_fields(data) if data[:1] == b"\x30" else None
    if not outer or len(outer) != 1:
        return None
    inner = der_fields(outer[0][1])
    if not inner or len(inner) < 3 or inner[0][0] != 2 or len(inner[0][1]) != 1:
        return None
    tags = [tag for tag, _ in inner]
    if tags[1] == 0x30 and tags[2] == 4:  # version, algorithm, wrapped key
        algorithm = der_fields(inner[1][1])
        return "der_key" if algorithm and algorithm[0][0] == 6 else None
    if len(inner) >= 9 and set(tags[:9]) == {2}:  # version and the eight numbers of an RSA key
        return "der_key"
    if tags[1] == 4 and 0xA0 in tags[2:]:  # version, elliptic-curve key, curve
        return "der_key"
    return None


def decode_base64(text: bytes) -> bytes | None:
    plain = re.sub(rb"\s+", b"", text).rstrip(b"=").replace(b"-", b"+").replace(b"_", b"/")
    try:
        return base64.b64decode(plain + b"=" * (-len(plain) % 4), validate=True)
    except (binascii.Error, ValueError):
        return None


def fills(head: bytes | None, size: int) -> bool:
    """Whether a DER sequence that starts with ``head`` is ``size`` bytes long."""
    if not head or len(head) < 6 or head[0] != 0x30:
        return False
    n = head[1] & 0x7F if head[1] & 0x80 else 0
    return n <= 4 and 2 + n + (int.from_bytes(head[2:2 + n], "big") if n else head[1]) == size


def bare_key(part: bytes) -> tuple[int, str] | None:
    """Offset and kind of the private key in base64 or hex that ends ``part``.

    The length in its first bytes must fit before a candidate is decoded whole.
    """
    part = part.rstrip(b"-=_")
    for m in KEY_START.finditer(part, max(0, len(part) - LONGEST_KEY)):
        at, size = m.start(), len(part) - m.start()
        data = None
        if part.startswith(b"b3B", at):
            data = decode_base64(part[at:at + 4096])  # its structure shows at the front
        elif fills(decode_base64(part[at:at + 12]), size * 3 // 4):
            data = decode_base64(part[at:])
        elif part.startswith(b"30", at) and re.fullmatch(rb"[0-9a-fA-F]{12}", part[at:at + 12]) and \
                fills(bytes.fromhex(part[at:at + 12].decode()), size // 2) and re.fullmatch(rb"(?:[0-9a-fA-F]{2})+", part[at:]):
            data = bytes.fromhex(part[at:].decode())
        if data and (kind := key_kind(data)):
            return at, kind
    return None


def armoured_keys(text: bytes) -> list[tuple[int, int, str | None]]:
    """``start, end, kind`` of what stands between each BEGIN marker of a private key and its END marker.

    The markers are found first, so a text full of unclosed ones costs no more than any other. Lines with a
    name and a colon may stand before the key.
    """
    found, opened = [], None
    for m in ARMOUR.finditer(text):
        if m[1] == b"BEGIN":
            opened = m
        elif opened:
            if opened[2] == m[2]:
                lines = BREAK.sub(b"\n", text[opened.end():m.start()]).splitlines()
                first = next((i for i, line in enumerate(lines) if line.strip() and not HEADER.match(line)), len(lines))
                data = decode_base64(b"".join(lines[first:]))
                # An encrypted body shows no structure but whole cipher blocks.
                locked = data and len(data) % 8 == 0 and any(b"ENCRYPTED" in line for line in lines[:first])
                found.append((opened.start(), m.end(), "der_key" if locked else key_kind(data) if data else None))
            opened = None
    return found


def is_token_header(part: bytes) -> bool:
    data = decode_base64(part)
    try:
        header = json.loads(data) if data else None
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def find_secrets(text: bytes | None) -> list[tuple[int, int, str]]:
    """``start, end, kind`` in bytes of all secrets of one text, in order of start and kind.

    ``assign``, ``access`` and ``hex`` are plain patterns. The other kinds are reported only
    after decoding: private keys in armour, base64 or hex, and signed tokens.
    """
    text = text or b""
    found = []
    low = text.lower()
    if any(w in low for w in ASSIGN_WORDS):
        found += [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if b"AKIA" in text:
        found += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    hexes = runs(text.translate(HEX_RUN), 24)
    found += [(s, e, "hex") for s, e in hexes]
    armoured = armoured_keys(text) if b"-----BEGIN" in text else []
    found += [key for key in armoured if key[2]]
    closed = [end for _, end, _ in armoured]
    for s, e in runs(text.translate(CODE_RUN), 44):
        i = bisect_right(closed, s)
        if i < len(armoured) and armoured[i][0] <= s:
            continue
        for part in PART.finditer(text, s, e):
            if part.end() - part.start() >= 44 and (key := bare_key(part[0])):
                found.append((part.start() + key[0], part.end(), key[1]))
    if b"eyJ" in text:
        found += [(m.start(), m.end(), "signed_token") for m in TOKEN.finditer(text) if is_token_header(b"eyJ" + m[1])]
    return sorted(found, key=lambda f: (f[0], KINDS.index(f[2])))


def in_characters(text: bytes | None, spans: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    """The same spans in code points."""
    if not spans or text.isascii():
        return spans
    points, at, seen = {}, 0, 0
    for p in sorted({p for s in spans for p in s[:2]}):
        seen += len(text[at:p].decode("utf-8", "replace"))
        points[p], at = seen, p
    return [(points[s], points[e], kind) for s, e, kind in spans]


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``secrets``: start, end (exclusive, in code points) and kind of every secret.

    Whole texts are read; a null or empty text has none.
    """
    def make():
        return lambda texts: [[[dict(zip(("start", "end", "kind"), s)) for s in in_characters(t, find_secrets(t))]
                               for t in texts]]
    return append_from_text(ids_and_text(docs, id_col, text_col), "text",
                            "secrets array<struct<start:bigint,end:bigint,kind:string>>", make, keep_text=False)


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Per document: counts of the plain patterns, a digest of their spans, and all spans."""
    plain = "filter(secrets, s -> s.kind IN ('assign', 'access', 'hex'))"
    joined = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    count = "cast(size(filter(secrets, s -> s.kind = '{0}')) as bigint) AS n_{0}"
    return scan_secrets(documents(spark, root)).selectExpr(
        "doc_id", *[count.format(k) for k in ("assign", "access", "hex")],
        f"sha2({joined.format(plain)}, 256) AS base_sha256", f"{joined.format('secrets')} AS spans")
