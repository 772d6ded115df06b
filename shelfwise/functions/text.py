"""Text terms as column expressions: lower-case, runs of letters and digits, S-stemmer.

The S-stemmer (Harman, 1991) strips English plurals with three ordered rules:
'ies' -> 'y' (not after 'e' or 'a'); else 'es' -> 'e' (not 'aes', 'ees', 'oes');
else a final 's' is dropped (not 'us', 'ss'). No stop words are removed.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Maximal runs of Unicode letters and decimal digits.
TERM_PATTERN = r"[\p{L}\p{Nd}]+"
# White space at either end, Unicode-aware (also the ASCII separator controls).
EDGE_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def s_stem(t: Column) -> Column:
    """Apply the S-stemmer to one lower-case term."""
    cut = lambda n: t.substr(F.lit(1), F.length(t) - n)
    return (F.when(t.endswith("ies") & ~t.endswith("eies") & ~t.endswith("aies"), F.concat(cut(3), F.lit("y")))
            .when(t.endswith("es") & ~t.endswith("aes") & ~t.endswith("ees") & ~t.endswith("oes"), cut(1))
            .when(t.endswith("s") & ~t.endswith("us") & ~t.endswith("ss"), cut(1))
            .otherwise(t))


def terms(c: Column | str) -> Column:
    """Array of stemmed terms of a text, in order, repeats kept; null text gives null."""
    raw = F.regexp_extract_all(F.lower(_col(c)), F.lit(TERM_PATTERN), F.lit(0))
    return F.transform(raw, s_stem)


def strip_space(c: Column | str) -> Column:
    """Remove white space at both ends."""
    return F.regexp_replace(_col(c), EDGE_SPACE, "")


def is_blank(c: Column | str) -> Column:
    """True when the text is empty after stripping white space (null for null)."""
    return strip_space(c) == ""


def as_number(text: Column) -> Column:
    """A decimal number written out in ``text`` as a double; null for anything else, such as ``NaN`` or ``0.5d``."""
    return F.when(text.rlike(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"), text.try_cast("double"))
