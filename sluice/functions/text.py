"""String helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def count_char(c: Column, ch: str) -> Column:
    """Number of occurrences of one character in ``c``."""
    return F.length(c) - F.length(F.replace(c, F.lit(ch), F.lit("")))


def dash_part(c: Column, index: int) -> Column:
    """The ``index``-th (0-based) piece of ``c`` split on '-', without validation."""
    return F.substring_index(F.substring_index(c, "-", index + 1), "-", -1)


def has_year_month(c: Column) -> Column:
    """True when date text has at least two '-' (so a year and a month part)."""
    return c.isNotNull() & (count_char(c, "-") >= 2)


def last_first_name(c: Column) -> Column:
    """'ANA DE SOUZA' → 'SOUZA, ANA'; a single word repeats; NULL stays NULL."""
    return F.concat(F.substring_index(c, " ", -1), F.lit(", "), F.substring_index(c, " ", 1))


def label(*parts: Column, sep: str = " - ") -> Column:
    """Join parts with ``sep``, skipping NULL parts and their separators."""
    return F.concat_ws(sep, *parts)


def normalize_whitespace(c: Column) -> Column:
    """Collapse every run of Unicode white space to one space, trim, close '> <'."""
    collapsed = F.regexp_replace(c, r"(?U)\s+", " ")
    return F.replace(F.regexp_replace(collapsed, r"^ | $", ""), F.lit("> <"), F.lit("><"))


def last_token(c: Column, sep: str) -> Column:
    """Text after the last ``sep`` (the whole text when absent)."""
    return F.substring_index(c, sep, -1)


def word_count(c: Column) -> Column:
    """Number of maximal runs of non-white-space characters."""
    return F.coalesce(F.regexp_count(c, F.lit(r"\S+")), F.lit(0)).cast("long")
