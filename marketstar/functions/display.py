"""Formatting of panel rows: dates, values and changes as the page shows them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Longest description shown on a news card, in characters.
DESCRIPTION_LIMIT = 150


def display_date(d: Column) -> Column:
    """English month abbreviation, two-digit day, comma and year: 'Jan 07, 2024'."""
    return F.date_format(d, "MMM dd, yyyy")


def shortened(text: Column, limit: int = DESCRIPTION_LIMIT) -> Column:
    """First ``limit`` characters with '...' when longer; null for null or empty text."""
    return F.when(
        text.isNotNull() & (F.length(text) > 0),
        F.when(F.length(text) > limit, F.concat(F.substring(text, 1, limit), F.lit("..."))).otherwise(text),
    )


def fixed_text(value: Column, scale: int) -> Column:
    """A decimal printed with exactly ``scale`` decimals, without exponent or grouping."""
    return F.bround(value, scale).cast(f"decimal(38,{scale})").cast("string")


def change_text(change: Column) -> Column:
    """A non-zero change rounded half to even to two places with a trailing '%'."""
    return F.when(change.isNotNull() & (change != 0), F.concat(fixed_text(change, 2), F.lit("%")))


def direction(change: Column) -> Column:
    return F.when(change > 0, F.lit("up")).when(change < 0, F.lit("down"))
