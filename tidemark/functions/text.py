"""Text expressions: trimming, event-type spelling, tokenising and null-safe joining."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space removed when a field is "trimmed": space, tab, line feed, carriage return.
WHITESPACE = " \t\n\r"

# Behaviour types the tracking topic defines, in their canonical spelling.
EVENT_TYPES = ("view", "click", "addCart", "focus", "pay")


def strip(col: Column) -> Column:
    """Trim ASCII white space from both ends."""
    return F.trim(col, F.lit(WHITESPACE))


def canonical_event_type(col: Column) -> Column:
    """Map a raw type to its canonical spelling, matched after trimming and without case; else NULL."""
    key = F.lower(strip(col))
    expr = None
    for name in EVENT_TYPES:
        cond = key == F.lit(name.lower())
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def is_event_type(col: Column, name: str) -> Column:
    """True when a raw type equals ``name`` after trimming, compared without case."""
    return F.lower(strip(col)) == F.lit(name.lower())


def split_on_whitespace_runs(col: Column) -> Column:
    """Tokens separated by runs of ASCII white space; empty tokens removed."""
    return F.filter(F.split(col, "[ \t\r\n]+", -1), lambda t: t != F.lit(""))


def split_on_literal(col: Column, separator: str) -> Column:
    """Pieces between every occurrence of a literal separator; empty pieces removed."""
    import re

    return F.filter(F.split(col, re.escape(separator), -1), lambda t: t != F.lit(""))


def concat_null_as_text(*cols: Column) -> Column:
    """Concatenate without separator, writing a NULL argument as the text 'null'."""
    return F.concat(*[F.coalesce(c.cast("string"), F.lit("null")) for c in cols])


# A decimal number; NaN, Infinity and Java's type suffixes (5d) are none.
DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def to_number(text: Column) -> Column:
    """Text as a double, NULL unless it is a decimal number that a double can hold."""
    number = F.when(text.rlike(DECIMAL_NUMBER), text.try_cast("double"))
    return F.when(F.abs(number) < float("inf"), number)
