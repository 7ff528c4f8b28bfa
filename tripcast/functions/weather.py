"""Weather column expressions: time strings, epoch conversion and rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A valid 'HH:mm:ss' time: two-digit hour 00-23, minutes and seconds 00-59.
HMS_PATTERN = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_hms(s: Column | str) -> Column:
    """True for a valid 'HH:mm:ss' string, false otherwise, null for null."""
    return _col(s).rlike(HMS_PATTERN)


def normalize_time(s: Column | str) -> Column:
    """Keep a valid 'HH:mm:ss' time unchanged; anything else becomes null."""
    s = _col(s)
    return F.when(is_valid_hms(s), s)


def hour_of_time(s: Column | str) -> Column:
    """The integer hour of a valid 'HH:mm:ss' time, else null."""
    s = _col(s)
    return F.when(is_valid_hms(s), F.substring(s, 1, 2).cast("int"))


def utc_time_of_epoch(seconds: Column | str) -> Column:
    """'HH:mm:ss' in UTC of epoch seconds, without the session zone; null for null."""
    s = _col(seconds).cast("bigint")
    sod = F.pmod(s, F.lit(86400))
    text = F.format_string("%02d:%02d:%02d", (sod / 3600).cast("int"),
                           ((sod % 3600) / 60).cast("int"), (sod % 60).cast("int"))
    return F.when(s.isNotNull(), text)


def utc_datetime_of_epoch(seconds: Column | str) -> Column:
    """'yyyy-MM-dd HH:mm:ss' in UTC of epoch seconds, without the session zone; null for null."""
    s = _col(seconds).cast("bigint")
    return F.concat(utc_date_of_epoch(s).cast("string"), F.lit(" "), utc_time_of_epoch(s))


def time_of_day(datetime_text: Column | str) -> Column:
    """The 'HH:mm:ss' part of a 'yyyy-MM-dd HH:mm:ss' string."""
    return F.substring(_col(datetime_text), 12, 8)


def utc_date_of_epoch(seconds: Column | str) -> Column:
    """UTC calendar date of epoch seconds (fractions round toward the past)."""
    s = _col(seconds).cast("double")
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(s / 86400).cast("int"))


def round_half_even_2(x: Column | str) -> Column:
    """Round a double to two decimals the way numpy does: scale, rint, unscale.

    1.015 is stored just below 1.015, so it gives 1.01.  Adding 0.0 turns a
    negative zero into zero.
    """
    return F.rint(_col(x).cast("double") * 100.0) / 100.0 + F.lit(0.0)
