"""URL text decoding as column expressions.

``url_decode`` turns '+' into a space and fails on a '%' that does not start a hex pair.
Escaping those characters first gives the two decodings the jobs need.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# A '%' that does not begin a two-digit hex escape.
STRAY_PERCENT = r"%(?![0-9A-Fa-f]{2})"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def percent_decode(c: Column | str) -> Column:
    """Decode %XX escapes as UTF-8 bytes (invalid sequences become U+FFFD); '+' and a stray
    '%' stay literal, so 'C%2B%2B' gives 'C++' and '100%' stays '100%'."""
    c = _col(c)
    escaped = F.regexp_replace(F.regexp_replace(c, r"\+", "%2B"), STRAY_PERCENT, "%25")
    return F.coalesce(F.try_url_decode(escaped), c)


def form_decode(c: Column | str) -> Column:
    """HTML-form decoding of a query-string part: '+' is a space, %XX is a UTF-8 byte; a stray
    '%' stays literal."""
    c = _col(c)
    escaped = F.regexp_replace(c, STRAY_PERCENT, "%25")
    return F.coalesce(F.try_url_decode(escaped), c)
