"""Calendar attributes of a date column, as the date dimension stores them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Day and month names are blank-padded to nine characters, the width of the longest name.
NAME_WIDTH = 9


def day_name(d: Column) -> Column:
    return F.rpad(F.date_format(d, "EEEE"), NAME_WIDTH, " ")


def month_name(d: Column) -> Column:
    return F.rpad(F.date_format(d, "MMMM"), NAME_WIDTH, " ")


def is_weekend(d: Column) -> Column:
    # Spark numbers Sunday 1 and Saturday 7.
    return F.dayofweek(d).isin(1, 7)
