"""Dimension members: the calendar, securities and economic indicators.

Dimensions are insert-only: a member, once given a surrogate key, keeps it.
New members are numbered after the largest existing key in binary order of
their natural key (see ``marketstar.operators.ranking.dense_keys``).

Attributes that staging lacks come from a lookup: a table with one row for each
``symbol`` (any of ``company_name``, ``sector``, ``industry``) or ``series_id`` (any
of ``units``, ``frequency``). A caller's lookup replaces the values of the default
symbols; for series it fills in before them. Ids compare exactly; an absent entry
or a null value leaves the default.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstar.functions.calendar import day_name, is_weekend, month_name
from marketstar.functions.parsing import date_key, wall_clock
from marketstar.operators.cleaning import CALENDAR_END, CALENDAR_START
from marketstar.operators.ranking import dense_keys

#: Company names of the four default symbols; their sector is Technology and industry Software.
KNOWN_COMPANIES = {
    "AAPL": "Apple Inc.",
    "MSFT": "Microsoft Corporation",
    "GOOGL": "Alphabet Inc.",
    "TSLA": "Tesla, Inc.",
}
KNOWN_SECTOR = "Technology"
KNOWN_INDUSTRY = "Software"
UNKNOWN = "Unknown"

#: Units of the default economic series; any other series is in 'Units'.
SERIES_UNITS = {
    "GDP": "Billions of Dollars",
    "UNRATE": "Percent",
    "CPIAUCSL": "Index 1982-1984=100",
    "FEDFUNDS": "Percent",
}
DEFAULT_UNITS = "Units"
#: Frequency of the default series; any other series is 'Monthly'.
SERIES_FREQUENCY = {"GDP": "Quarterly"}
DEFAULT_FREQUENCY = "Monthly"


def _lookup(mapping: dict[str, str], key, default: str):
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), key), F.lit(default))


def calendar(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive (4,018 rows by default)."""
    days = spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("full_date"))
    d = F.col("full_date")
    return days.select(
        date_key(d).alias("date_key"),
        d.alias("full_date"),
        day_name(d).alias("day_name"),
        month_name(d).alias("month_name"),
        F.month(d).alias("month_num"),
        F.quarter(d).alias("quarter"),
        F.year(d).alias("year"),
        is_weekend(d).alias("is_weekend"),
        F.lit(False).alias("is_holiday"),
    )


def new_calendar_days(spark: SparkSession, existing: DataFrame | None = None, **bounds) -> DataFrame:
    """Calendar days not yet in the date dimension."""
    days = calendar(spark, **bounds)
    if existing is None:
        return days
    return days.join(F.broadcast(existing.select("full_date")), "full_date", "left_anti").select(days.columns)


def max_key(existing: DataFrame | None, key: str) -> int:
    """Largest surrogate key given so far (0 for an empty dimension): one scalar, not the data."""
    if existing is None:
        return 0
    value = existing.agg(F.max(key)).first()[0]
    return int(value or 0)


def _new_members(candidates: DataFrame, column: str, existing: DataFrame | None) -> DataFrame:
    members = candidates.select(column).distinct()
    if existing is not None:
        members = members.join(existing.select(column), column, "left_anti")
    return members


def _looked_up(members: DataFrame, lookup: DataFrame | None, key: str, defaults: dict[str, Column]) -> DataFrame:
    """``members`` with one column for each of ``defaults``, taken from the lookup where it has a value.

    An id given twice takes the smallest value of each attribute, so the lookup never adds members.
    """
    given = [c for c in defaults if lookup is not None and c in lookup.columns]
    if not given:
        return members.select("*", *[value.alias(c) for c, value in defaults.items()])
    entries = lookup.groupBy(key).agg(*[F.min(c).alias(f"given_{c}") for c in given])
    value = lambda c: F.coalesce(f"given_{c}", defaults[c]) if c in given else defaults[c]
    return members.join(entries, key, "left").select(*[members[c] for c in members.columns], *[value(c).alias(c) for c in defaults])


def security_members(
    raw_prices: DataFrame, existing: DataFrame | None = None, run_ts=None, lookup: DataFrame | None = None
) -> DataFrame:
    """New rows of the security dimension: every unseen symbol of all staged prices, valid or not.

    Keys continue after the largest existing key, in binary order of symbol.
    """
    new = _new_members(raw_prices, "symbol", existing)
    keyed = dense_keys(new, "symbol", "security_key", start=max_key(existing, "security_key"))
    symbol = F.col("symbol")
    known = symbol.isin(*KNOWN_COMPANIES) if lookup is None else F.lit(False)
    names = F.create_map(*[F.lit(x) for kv in KNOWN_COMPANIES.items() for x in kv])
    defaults = {
        "company_name": F.coalesce(F.when(known, F.try_element_at(names, symbol)), F.split_part(symbol, F.lit("."), F.lit(1))),
        "sector": F.when(known, F.lit(KNOWN_SECTOR)).otherwise(F.lit(UNKNOWN)),
        "industry": F.when(known, F.lit(KNOWN_INDUSTRY)).otherwise(F.lit(UNKNOWN)),
    }
    ts = wall_clock(run_ts) if run_ts is not None else F.localtimestamp()
    return _looked_up(keyed, lookup, "symbol", defaults).select(
        F.col("security_key").cast("int").alias("security_key"),
        "symbol",
        *defaults,
        F.lit(0).cast("bigint").alias("market_cap"),
        ts.alias("created_at"),
    )


def series_titles(raw_econ: DataFrame) -> DataFrame:
    """Each staged series with the title of its earliest staged row by created_at, then id."""
    first = raw_econ.groupBy("series_id").agg(F.min(F.struct("created_at", "id", "series_name")).alias("first"))
    return first.select("series_id", F.col("first.series_name").alias("series_name"))


def indicator_members(
    raw_econ: DataFrame, existing: DataFrame | None = None, lookup: DataFrame | None = None
) -> DataFrame:
    """New rows of the indicator dimension: every unseen series of all staged observations."""
    titles = series_titles(raw_econ)
    if existing is not None:
        titles = titles.join(existing.select("series_id"), "series_id", "left_anti")
    keyed = dense_keys(titles, "series_id", "indicator_key", start=max_key(existing, "indicator_key"))
    keyed = keyed.join(titles, "series_id")
    sid = F.col("series_id")
    defaults = {
        "units": _lookup(SERIES_UNITS, sid, DEFAULT_UNITS),
        "frequency": _lookup(SERIES_FREQUENCY, sid, DEFAULT_FREQUENCY),
    }
    return _looked_up(keyed, lookup, "series_id", defaults).select(
        F.col("indicator_key").cast("int").alias("indicator_key"),
        "series_id",
        F.col("series_name").alias("indicator_name"),
        F.col("series_name").alias("description"),
        *defaults,
    )
