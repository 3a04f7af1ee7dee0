"""Text column expressions: Unicode-aware trimming, locale numbers, labels, article text.

All are built-in Spark expressions, so they stay inside whole-stage code
generation.  Spark's ``trim`` removes only ASCII spaces; these helpers use a
Unicode white-space class so that no-break and thin spaces count too.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex with Unicode character classes: \s matches every Unicode white space.
_EDGE_SPACE = r"(?U)^\s+|\s+$"
_SPACE_RUN = r"(?U)\s+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ustrip(c: Column | str) -> Column:
    """Strip surrounding Unicode white space (line breaks too); inner text stays."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def collapse_space(c: Column | str) -> Column:
    """Make every white-space run one space, then strip the ends."""
    return ustrip(F.regexp_replace(_col(c), _SPACE_RUN, " "))


def blank_to_null(c: Column | str) -> Column:
    """Strip the text; an empty result becomes null."""
    s = ustrip(c)
    return F.when(F.length(s) > 0, s)


def parse_locale_number(c: Column | str) -> Column:
    """Read a number written with a decimal comma and space grouping.

    Spaces, no-break spaces (U+00A0, U+202F) and thin spaces (U+2009) are
    removed and a decimal comma becomes a point.  Anything else that is not a
    number gives null instead of failing.
    """
    cleaned = F.regexp_replace(_col(c), "[ \u00a0\u2009\u202f]", "")
    cleaned = F.regexp_replace(cleaned, ",", ".")
    return F.when(cleaned.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"), cleaned.try_cast("double"))


def decimal_comma(c: Column | str) -> Column:
    """A decimal-comma number to double; bad input gives null (callers decide whether to fail)."""
    return parse_locale_number(c)


def sanitize_label(c: Column | str, max_len: int = 120) -> Column:
    """A safe feature name: strip, slashes to '÷', white-space runs to one space, first 120 characters."""
    s = ustrip(c)
    s = F.translate(s, "/\\", "÷÷")
    s = F.regexp_replace(s, _SPACE_RUN, " ")
    return F.substring(s, 1, max_len)


def build_text(title: Column | str, bodies: list[Column | str]) -> Column:
    """The text to score: stripped title, then the first non-blank body field, joined by '. '.

    A null or blank part is left out; with nothing left the text is empty.
    """
    first_body = F.coalesce(*[blank_to_null(b) for b in bodies]) if bodies else F.lit(None).cast("string")
    return F.concat_ws(". ", blank_to_null(title), first_body)


def polarity(scores: Column | str, digits: int = 4) -> Column:
    """round(p_positive - p_negative, 4) from a label -> probability map; labels ignore case."""
    lowered = F.transform_keys(_col(scores), lambda k, v: F.lower(k))
    pos = F.coalesce(F.try_element_at(lowered, F.lit("positive")), F.lit(0.0))
    neg = F.coalesce(F.try_element_at(lowered, F.lit("negative")), F.lit(0.0))
    return F.round(pos - neg, digits)
