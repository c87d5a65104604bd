"""Text expressions: white-space tokens, stripping and keyword tests.

A token is a maximal run of non-white-space, where white space includes tabs and Unicode
spaces.  The patterns use Java's Unicode character classes (``(?U)``) so that ``\\s`` covers
the same characters as Python's ``str.split()`` and ``str.strip()``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text before the last three tokens, including any leading white space.
_HEAD_BEFORE_LAST_THREE = r"(?sU)^(.*\S)(?:\s+\S+){3}\s*$"
# The last token, matched at the start of the reversed text: one anchored linear pass instead
# of a search retried from every position.
_LAST_TOKEN_REVERSED = r"(?U)^\s*(\S+)"
_FIRST_TOKEN = r"(?U)(\S+)"
_OUTER_SPACE = r"(?U)^\s+|\s+$"
_DIGITS = r"^[0-9]+$"


def _empty_to_null(c: Column) -> Column:
    return F.when(c != F.lit(""), c)


def strip_ws(c: Column) -> Column:
    """Remove surrounding white space (tabs and Unicode spaces included); null stays null."""
    return F.regexp_replace(c, _OUTER_SPACE, "")


def drop_last_tokens(c: Column) -> Column:
    """Text without its last three tokens and the white space before them.

    With three tokens or fewer, the first token.  Null when the text is null or blank.
    """
    head = _empty_to_null(F.regexp_extract(c, _HEAD_BEFORE_LAST_THREE, 1))
    return F.coalesce(head, first_token(c))


def first_token(c: Column) -> Column:
    return _empty_to_null(F.regexp_extract(c, _FIRST_TOKEN, 1))


def last_token(c: Column) -> Column:
    """Last token of the text; null when the text is null or blank."""
    return _empty_to_null(F.reverse(F.regexp_extract(F.reverse(c), _LAST_TOKEN_REVERSED, 1)))


def is_digits(c: Column) -> Column:
    """True when the text is plain ASCII decimal digits."""
    return c.rlike(_DIGITS)


def digits_to_int(c: Column) -> Column:
    """The text as an integer when it is plain decimal digits, else null."""
    return F.when(is_digits(c), c.try_cast("int"))


def contains_any(c: Column, alternatives: str | Iterable[str]) -> Column:
    """Case-sensitive substring test of any alternative (``'a|b'`` or a list).

    The alternatives are literal text, not regular expressions.  Null input gives null.
    """
    alts = alternatives.split("|") if isinstance(alternatives, str) else list(alternatives)
    out = None
    for a in alts:
        t = c.contains(a)
        out = t if out is None else (out | t)
    return out


def pandas_or(a: Column, b: Column) -> Column:
    """OR with the missing-value rule of element-wise ``a | b`` on object columns.

    The result is false when ``a`` is missing, even if ``b`` is true; a missing ``b`` counts as
    false.  Never null.
    """
    return F.when(a.isNull(), F.lit(False)).otherwise(a | F.coalesce(b, F.lit(False)))
