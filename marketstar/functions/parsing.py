"""Strict text parsing for staged payloads.

Staging holds text. A load accepts a number only when it is a plain decimal
(optional sign, digits, optional fraction) that fits the target type after
rounding half away from zero; anything else is malformed, never silently null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A plain decimal number: optional sign, digits with an optional fraction.
PLAIN_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"
#: A plain integer: optional sign and digits.
PLAIN_INTEGER = r"^[+-]?[0-9]+\z"
#: Year-month-day with one- or two-digit month and day.
YMD = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def decimal_text(text: Column, precision: int, scale: int) -> Column:
    """``text`` as DECIMAL(precision, scale), rounded half away from zero.

    Null when ``text`` is null, is not a plain decimal, or does not fit.
    """
    dtype = f"decimal({precision},{scale})"
    return F.when(text.rlike(PLAIN_DECIMAL), text.try_cast(dtype))


def integer_text(text: Column) -> Column:
    """``text`` as BIGINT; null unless it is a plain integer that fits."""
    return F.when(text.rlike(PLAIN_INTEGER), text.try_cast("bigint"))


def malformed(text: Column, parsed: Column) -> Column:
    """True when a present text failed to parse."""
    return text.isNotNull() & parsed.isNull()


def ymd_date(text: Column) -> Column:
    """``text`` read as year-month-day; null when it is not a real date."""
    # The regex admits only year-month-day digits; the native cast then rejects impossible dates.
    return F.when(text.rlike(YMD), text.try_cast("date"))


def date_key(d: Column) -> Column:
    """yyyymmdd as an integer."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def month_key(key: Column) -> Column:
    """yyyymm from a yyyymmdd key."""
    return (key / 100).cast("int")


#: Matches an ISO-8601 instant: local date-time, optional fraction, optional 'Z' or offset.
ISO_INSTANT = r"^([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)(Z|[+-][0-9]{2}:[0-9]{2})?\z"


def utc_instant(text: Column) -> Column:
    """The UTC wall-clock instant of an ISO-8601 time, independent of the session zone.

    A time with an offset is shifted by it; a time without one, or with 'Z', is UTC.
    """
    local = F.regexp_extract(text, ISO_INSTANT, 1).try_cast("timestamp_ntz")
    zone = F.regexp_extract(text, ISO_INSTANT, 3)
    sign = F.when(zone.startswith("-"), F.lit(-1)).otherwise(F.lit(1))
    offset_s = F.when(
        zone.rlike("^[+-]"),
        sign * (F.substring(zone, 2, 2).cast("int") * 3600 + F.substring(zone, 5, 2).cast("int") * 60),
    ).otherwise(F.lit(0))
    shifted = F.timestamp_add("SECOND", -offset_s, local)
    return F.when(text.rlike(ISO_INSTANT), shifted)


def wall_clock(value) -> Column:
    """A TIMESTAMP_NTZ literal of a naive wall-clock time.

    Built from text, so neither the Python process's nor the session's time
    zone can shift it (a ``datetime`` literal is first read as a local instant).
    """
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
