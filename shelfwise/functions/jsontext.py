"""JSON text in the exact forms the log consumers expect, built from Spark's own JSON writer.

``to_json`` writes compact JSON with non-ASCII characters as they are and upper-case hex in
control-character escapes. The message envelope instead wants ``{"message": ...}`` with a space
after the colon, every non-ASCII character as a lower-case ``\\uXXXX`` escape (astral characters
as surrogate pairs) and lower-case control escapes.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Control characters whose JSON escape has letters in its hex digits (the rest are digits only
# or use the short forms \b \t \n \f \r).
_UPPER_CONTROL_ESCAPES = ["000B", "000E", "000F", "001A", "001B", "001C", "001D", "001E", "001F"]


def lower_control_escapes(c: Column) -> Column:
    """Rewrite the writer's upper-case control-character escapes (``\\u001F``) in lower case."""
    # Only escapes the writer produced: a backslash preceded by an even number of backslashes
    # (an escaped backslash followed by the text "u000B" stays as it is).
    for code in _UPPER_CONTROL_ESCAPES:
        c = F.regexp_replace(c, r"(?<!\\)((?:\\\\)*)\\u" + code, "$1\\\\u" + code.lower())
    return c


def _hex4(n: Column) -> Column:
    return F.lpad(F.lower(F.hex(n)), 4, "0")


def _escape_char(ch: Column) -> Column:
    cp = F.ascii(ch)
    astral = cp - 0x10000
    return (F.when(cp < 128, ch)
            .when(cp < 0x10000, F.concat(F.lit("\\u"), _hex4(cp)))
            .otherwise(F.concat(F.lit("\\u"), _hex4(F.lit(0xD800) + F.shiftright(astral, 10)),
                                F.lit("\\u"), _hex4(F.lit(0xDC00) + astral.bitwiseAND(0x3FF)))))


def ascii_json_string(c: Column) -> Column:
    """A JSON string literal for ``c`` using only ASCII; null for null."""
    wrapped = F.to_json(F.struct(c.alias("s")))          # {"s":"..."}
    body = F.regexp_replace(wrapped, r'^\{"s":|\}$', "")
    body = lower_control_escapes(body)
    escaped = F.array_join(F.transform(F.regexp_extract_all(body, F.lit("(?s)."), F.lit(0)), _escape_char), "")
    return F.when(c.isNull(), F.lit(None)).when(body.rlike(r"[^\x00-\x7F]"), escaped).otherwise(body)


def message_envelope(c: Column) -> Column:
    """``{"message": <c as an ASCII JSON string>}``, or ``{"message": null}``."""
    return F.concat(F.lit('{"message": '), F.coalesce(ascii_json_string(c), F.lit("null")), F.lit("}"))
