"""Date parsing and formatting that never throws under ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strict_yyyymmdd(c: Column) -> Column:
    """A date only when ``c`` is exactly eight digits forming a real date.

    '0', '20210230', other shapes and NULL give NULL.
    """
    return F.when(F.coalesce(c.rlike(r"^[0-9]{8}$"), F.lit(False)), F.try_to_date(c, "yyyyMMdd"))


def to_ddmmyyyy(d: Column) -> Column:
    """Format a date as dd/MM/yyyy text."""
    return F.date_format(d, "dd/MM/yyyy")


def reformat_yyyymmdd(c: Column) -> Column:
    """yyyyMMdd text → dd/MM/yyyy text, or NULL when not a real date."""
    return to_ddmmyyyy(strict_yyyymmdd(c))


def text_date(c: Column) -> Column:
    """The calendar date written in the first ten characters of ``c``.

    No time-zone shift: '2026-03-01T23:59:59.000Z' is 2026-03-01.
    """
    return F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd")


def iso_instant(c: Column) -> Column:
    """An ISO-8601 UTC instant, with or without milliseconds, as a timestamp."""
    return F.coalesce(
        F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSX")),
        F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ssX")),
    )


def weekday_name(d: Column) -> Column:
    """English three-letter weekday name (Mon … Sun)."""
    return F.date_format(d, "E")


def wall_clock_utc(c: Column) -> Column:
    """A zone-less timestamp read as UTC wall-clock time, as an instant (TIMESTAMP)."""
    return F.make_timestamp(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c),
                            F.date_part(F.lit("SECOND"), c), F.lit("UTC"))


def run_day(instant: Column, start_hour: int = 9) -> Column:
    """The run day whose window [day start_hour:00, next day start_hour:00) UTC holds ``instant``.

    Equivalent to the start of ``window(instant, '1 day', '1 day', f'{start_hour} hours')``,
    computed from epoch seconds so the session time zone plays no part.
    """
    shifted = F.unix_seconds(instant) - start_hour * 3600
    return F.date_from_unix_date(F.floor(shifted / 86400).cast("int"))


def elapsed_seconds(start: Column, end: Column) -> Column:
    """Seconds from ``start`` to ``end`` (timestamps), with microsecond precision."""
    return F.timestamp_diff("MICROSECOND", start, end) / 1_000_000
