"""Parsing and arithmetic on numbers that arrive as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact decimal type used for sums that must not depend on row order.
EXACT = "decimal(38,6)"

# A count written with ASCII digits, optionally one '.', starting with a digit.
COUNT_PATTERN = r"^[0-9]+(\.[0-9]*)?$"
# A signed decimal number: optional sign, digits with an optional fraction.
SIGNED_DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# The same with a comma or a point, an optional exponent, and blanks around it.
DECIMAL_COMMA_PATTERN = r"^\s*[+-]?([0-9]+([.,][0-9]*)?|[.,][0-9]+)([eE][+-]?[0-9]+)?\s*$"


def is_count_text(c: Column) -> Column:
    """True when ``c`` reads as a non-negative count; NULL input gives false."""
    return F.coalesce(c.rlike(COUNT_PATTERN), F.lit(False))


def count_or_zero(c: Column) -> Column:
    """The count in ``c`` as an exact decimal, or 0 for anything unparsable."""
    return F.when(is_count_text(c), c.try_cast(EXACT)).otherwise(F.lit(0).cast(EXACT))


def signed_decimal(c: Column) -> Column:
    """``c`` as an exact decimal when it is a plain signed decimal, else NULL.

    'NaN', '', '1,5', '1e2' and NULL all give NULL.
    """
    return F.when(F.coalesce(c.rlike(SIGNED_DECIMAL_PATTERN), F.lit(False)), c.try_cast(EXACT))


def nonnegative_or_zero(c: Column) -> Column:
    """A reading as an exact decimal; negative or unparsable readings become 0."""
    return F.greatest(F.coalesce(signed_decimal(c), F.lit(0).cast(EXACT)), F.lit(0).cast(EXACT))


def decimal_comma(c: Column) -> Column:
    """'1000,50' → 1000.5; thousands separators, type suffixes ('12d'), 'Infinity' and other text give NULL."""
    return F.when(c.rlike(DECIMAL_COMMA_PATTERN), F.translate(c, ",", ".").try_cast("double"))


def truncated_ratio(numerator: Column, denominator: Column, places: int = 2) -> Column:
    """numerator / denominator truncated (not rounded) to ``places`` decimals."""
    scale = 10 ** places
    return (F.floor(numerator * scale / denominator) / scale).cast(f"decimal(20,{places})")


def truncated_percent(part: Column, whole: Column) -> Column:
    """floor(100 * part / whole) as an int; NULL when whole is NULL or zero."""
    return F.when(whole != 0, F.floor(part * 100 / whole)).cast("int")
