"""Typing and validation of staged rows.

Every staged row ends in exactly one of three places: it is *malformed* (a
value that cannot be typed, which would make a strict load fail; such rows go
to a reject table with the reason), *dropped* (typed but outside what the load
accepts, such as an empty date or a non-positive close), or *clean* (what the
load inserts from). Conflicts are clean keys staged with different typed
versions; the first staged version wins under quarantine.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketstar.functions.parsing import date_key, decimal_text, integer_text, malformed, ymd_date

#: First and last day of the calendar the warehouse covers; rows dated outside are dropped.
CALENDAR_START = dt.date(2020, 1, 1)
CALENDAR_END = dt.date(2030, 12, 31)

PRICE_COLUMNS = ["open_price", "high_price", "low_price", "close_price"]
VERSION_COLUMNS = [*PRICE_COLUMNS, "volume"]


def _in_calendar(d: Column, start: dt.date, end: dt.date) -> Column:
    return d.between(F.lit(start), F.lit(end))


def _first_reason(checks: list[tuple[str, Column]]) -> Column:
    expr = None
    for name, failed in reversed(checks):
        expr = F.when(failed, F.lit(name)) if expr is None else F.when(failed, F.lit(name)).otherwise(expr)
    return expr


def _typed_once(raw: DataFrame, columns: list[Column]) -> DataFrame:
    """Evaluate ``columns`` once per row.

    Filters over typed values would otherwise be pushed below the projection
    and re-evaluate every parse in the filter and again in the output. A
    generator output is a boundary predicate pushdown does not cross, so the
    text of each row is parsed exactly once.
    """
    return raw.select(F.inline(F.array(F.struct(*columns))))


def typed_prices(raw: DataFrame) -> DataFrame:
    """Staged bars with typed columns and ``reason``, the first failing column (null when well formed).

    Only the staged date text is kept beside the typed values, for the reject table.
    """
    typed = _typed_once(
        raw,
        [
            F.col("id"),
            F.col("symbol"),
            F.col("trade_date").alias("trade_date_text"),
            ymd_date(F.col("trade_date")).alias("trade_date"),
            *[decimal_text(F.col(c), 10, 2).alias(c) for c in PRICE_COLUMNS],
            integer_text(F.col("volume")).alias("volume"),
            F.col("created_at"),
            *[F.col(c).alias(f"{c}_text") for c in VERSION_COLUMNS],
        ],
    )
    checks = [("trade_date", (F.col("trade_date_text") != "") & F.col("trade_date").isNull())]
    checks += [(c, malformed(F.col(f"{c}_text"), F.col(c))) for c in VERSION_COLUMNS]
    return typed.withColumn("reason", _first_reason(checks)).drop(*[f"{c}_text" for c in VERSION_COLUMNS])


def clean_typed_prices(t: DataFrame, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """Accepted bars from :func:`typed_prices` rows."""
    kept = t.filter(
        F.col("reason").isNull()
        & F.col("trade_date").isNotNull()
        & _in_calendar(F.col("trade_date"), start, end)
        & F.col("close_price").isNotNull()
        & (F.col("close_price") > 0)
    )
    return kept.select(
        "id",
        "symbol",
        "trade_date",
        date_key(F.col("trade_date")).alias("date_key"),
        *PRICE_COLUMNS,
        "volume",
        "created_at",
    )


def clean_prices(raw: DataFrame, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """Staged bars the price load accepts, typed; repeated rows stay."""
    return clean_typed_prices(typed_prices(raw), start, end)


def typed_price_rejects(t: DataFrame) -> DataFrame:
    """Malformed bars from :func:`typed_prices` rows."""
    bad = t.filter(F.col("reason").isNotNull())
    return bad.select("id", "symbol", F.col("trade_date_text").alias("trade_date"), "reason", "created_at")


def price_rejects(raw: DataFrame) -> DataFrame:
    """Staged bars that cannot be typed, with the first failing column as ``reason``."""
    return typed_price_rejects(typed_prices(raw))


def _conflicts(clean: DataFrame, key: list[str], version: list[str]) -> DataFrame:
    """Keys carrying two or more distinct versions; nulls compare equal.

    Two partial aggregations: versions per key, then keys. Hot keys are
    collapsed map-side before any shuffle.
    """
    per_version = clean.groupBy(*key, *version).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(F.struct("created_at", "id")).alias("first"),
    )
    per_key = per_version.groupBy(*key).agg(
        F.count(F.lit(1)).alias("versions"),
        F.sum("rows").alias("staged_rows"),
        F.min("first").alias("first"),
    )
    return per_key.filter(F.col("versions") >= 2).select(
        *key, "versions", "staged_rows", F.col("first.id").alias("kept_id")
    )


def price_conflicts(clean: DataFrame) -> DataFrame:
    """(symbol, trade_date) keys of clean bars staged with different typed versions."""
    return _conflicts(clean, ["symbol", "trade_date"], VERSION_COLUMNS)


def first_staged(clean: DataFrame, key: list[str], values: list[str]) -> DataFrame:
    """One row per key with the values of its earliest staged row by created_at, then id.

    ``min`` over a struct led by (created_at, id) aggregates partially on the
    map side, so a key staged by thousands of fetches costs one row per task.
    """
    first = clean.groupBy(*key).agg(F.min(F.struct("created_at", "id", *values)).alias("first"))
    return first.select(*key, *[F.col(f"first.{c}").alias(c) for c in ["created_at", "id", *values]])


def first_versions(rows: DataFrame, key: list[str], values: list[str]) -> DataFrame:
    """As :func:`first_staged`, with ``contradicted``: whether a later row of the key has other values."""
    version = F.struct(*values)
    first = rows.groupBy(*key).agg(
        F.min(F.struct("created_at", "id", *values)).alias("first"), F.min(version).alias("low"), F.max(version).alias("high"))
    return first.select(*key, *[F.col(f"first.{c}").alias(c) for c in ["created_at", "id", *values]],
                        (~F.col("low").eqNullSafe(F.col("high"))).alias("contradicted"))


def contradicting_rows(rows: DataFrame, key: list[str], values: list[str], first: DataFrame | None = None) -> DataFrame:
    """Rows whose values differ from those of the earliest staged row of their key: ``key``, ``id``, ``kept_id``.

    Only rows of keys with more than one version are joined. ``first`` gives the
    :func:`first_versions` of the rows where the caller has them already.
    """
    first = first_versions(rows, key, values) if first is None else first
    kept = first.where("contradicted").select(*key, F.struct("id", *values).alias("kept"))
    differs = [~F.col(v).eqNullSafe(F.col(f"kept.{v}")) for v in values]
    return rows.join(kept, key).where(reduce(Column.__or__, differs)).select(*key, "id", F.col("kept.id").alias("kept_id"))


# --- news -------------------------------------------------------------------------------


def news_dated(raw: DataFrame, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """Staged hits with a url and a publication date inside the calendar, added as ``published_date``."""
    published_date = ymd_date(F.substring(F.col("published_at"), 1, 10))
    dated = raw.withColumn("published_date", published_date)
    return dated.filter(
        F.col("published_at").isNotNull()
        & (F.col("published_at") != "")
        & F.col("url").isNotNull()
        & F.col("published_date").isNotNull()
        & _in_calendar(F.col("published_date"), start, end)
    )


def staged_symbols(raw_prices: DataFrame) -> DataFrame:
    """Distinct symbols of all staged price rows, valid or not."""
    return raw_prices.select("symbol").distinct()


def clean_news(
    raw_news: DataFrame, raw_prices: DataFrame, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END
) -> DataFrame:
    """Staged news hits the news load accepts: dated inside the calendar, for a staged symbol."""
    dated = news_dated(raw_news, start, end)
    symbols = staged_symbols(raw_prices).withColumnRenamed("symbol", "symbol_searched")
    kept = dated.join(symbols, "symbol_searched", "left_semi")
    return kept.select(
        "id",
        "symbol_searched",
        "title",
        "description",
        "url",
        "source_name",
        "published_date",
        date_key(F.col("published_date")).alias("date_key"),
        "created_at",
    )


def news_waiting_for_symbol(
    raw_news: DataFrame, raw_prices: DataFrame, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END
) -> DataFrame:
    """Staged news that would load but for its symbol, which has no staged price yet."""
    waiting = waiting_news(raw_news, raw_prices, start, end)
    return waiting.select("id", "symbol_searched", "url", "published_date")


def waiting_news(
    raw_news: DataFrame, known: DataFrame, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END
) -> DataFrame:
    """The staged rows of :func:`news_waiting_for_symbol` in full, for any table of known symbols."""
    symbols = staged_symbols(known).withColumnRenamed("symbol", "symbol_searched")
    return news_dated(raw_news, start, end).join(symbols, "symbol_searched", "left_anti").select(
        *raw_news.columns, "published_date"
    )


# --- observations -----------------------------------------------------------------------


def typed_observations(raw: DataFrame) -> DataFrame:
    """Staged observations with typed date and value and ``reason`` (null when well formed)."""
    typed = _typed_once(
        raw,
        [
            F.col("id"),
            F.col("series_id"),
            F.col("series_date").alias("series_date_text"),
            ymd_date(F.col("series_date")).alias("series_date"),
            F.col("series_value").alias("series_value_text"),
            decimal_text(F.col("series_value"), 15, 4).alias("value"),
            F.col("series_name"),
            F.col("created_at"),
        ],
    )
    checks = [
        ("series_date", (F.col("series_date_text") != "") & F.col("series_date").isNull()),
        ("series_value", malformed(F.col("series_value_text"), F.col("value"))),
    ]
    return typed.withColumn("reason", _first_reason(checks))


def clean_typed_observations(
    t: DataFrame, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END
) -> DataFrame:
    """Accepted observations from :func:`typed_observations` rows."""
    kept = t.filter(
        F.col("reason").isNull()
        & F.col("value").isNotNull()
        & F.col("series_date").isNotNull()
        & _in_calendar(F.col("series_date"), start, end)
    )
    return kept.select(
        "id",
        "series_id",
        "series_date",
        date_key(F.col("series_date")).alias("date_key"),
        "value",
        "series_name",
        "created_at",
    )


def clean_observations(
    raw: DataFrame, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END
) -> DataFrame:
    """Staged observations the economics load accepts, typed; repeated rows stay."""
    return clean_typed_observations(typed_observations(raw), start, end)


def typed_observation_rejects(t: DataFrame) -> DataFrame:
    bad = t.filter(F.col("reason").isNotNull())
    return bad.select(
        "id",
        "series_id",
        F.col("series_date_text").alias("series_date"),
        F.col("series_value_text").alias("series_value"),
        "reason",
        "created_at",
    )


def observation_rejects(raw: DataFrame) -> DataFrame:
    """Staged observations that cannot be typed, with the reason."""
    return typed_observation_rejects(typed_observations(raw))


def observation_conflicts(clean: DataFrame) -> DataFrame:
    """(series_id, series_date) keys of clean observations staged with different values."""
    return _conflicts(clean, ["series_id", "series_date"], ["value"])


def indicator_title_conflicts(raw: DataFrame) -> DataFrame:
    """Series staged under two or more titles; ``kept_name`` is the earliest staged title."""
    per_name = raw.groupBy("series_id", "series_name").agg(
        F.min(F.struct("created_at", "id", "series_name")).alias("first")
    )
    per_series = per_name.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("names"), F.min("first").alias("first")
    )
    return per_series.filter(F.col("names") >= 2).select(
        "series_id", "names", F.col("first.series_name").alias("kept_name")
    )
