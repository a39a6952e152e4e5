"""Column functions for landed text: word splitting and strict number parsing.

All of them are JVM expressions (no Python per row), so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal integer: optional sign, ASCII digits, nothing else (no
# spaces, no exponent, no decimal point). \z anchors at the very end, so a
# trailing newline or carriage return does not match.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_words(line: str | Column) -> Column:
    """Split at every single space (U+0020 only), dropping trailing empty tokens.

    Leading and inner empty tokens stay; an empty line gives one empty token
    and a line of only spaces gives none. Tabs, punctuation and case stay
    inside tokens.
    """
    s = _c(line)
    trimmed = F.rtrim(s)
    return (F.when(s.isNull(), F.lit(None))
            .when(s == "", F.array(F.lit("")))
            .when(trimmed == "", F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ", -1)))


def split_fields(line: str | Column, sep: str = ",") -> Column:
    """Split at every ``sep``, dropping trailing empty fields; nothing is trimmed."""
    s = _c(line)
    stripped = F.regexp_replace(s, f"[{sep}]+\\z", "")
    return F.when(stripped == "", F.array().cast("array<string>")).otherwise(F.split(stripped, f"[{sep}]", -1))


def strict_int(text: str | Column) -> Column:
    """The 32-bit integer ``text`` spells exactly, else null (see INTEGER_PATTERN)."""
    s = _c(text)
    return F.when(s.rlike(INTEGER_PATTERN), s.try_cast("int"))


def strict_long(text: str | Column) -> Column:
    """The 64-bit integer ``text`` spells exactly, else null."""
    s = _c(text)
    return F.when(s.rlike(INTEGER_PATTERN), s.try_cast("long"))


def utf8_or_null(value: str | Column) -> Column:
    """Bytes decoded as UTF-8; null when null or not valid UTF-8."""
    s = _c(value).cast("string")
    return F.when(F.is_valid_utf8(s), s)


def utf8_lenient(value: str | Column) -> Column:
    """Bytes decoded as UTF-8, each invalid sequence replaced by U+FFFD."""
    return F.make_valid_utf8(_c(value).cast("string"))
