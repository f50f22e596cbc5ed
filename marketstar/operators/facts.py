"""Fact deltas and the indicator change update.

A delta is what one load appends: clean staged rows, reduced to the fact's
grain with the first staged version winning, keyed through the dimensions,
minus the keys the target already holds (a left anti-join, so a retry or a
rerun appends nothing twice).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketstar.functions.arith import percent_change
from marketstar.functions.parsing import month_key, wall_clock
from marketstar.operators.cleaning import VERSION_COLUMNS, first_staged

#: Stored change_percent is DECIMAL(8,4): a rounded change of 10,000% or more does not fit.
CHANGE_LIMIT = 10_000


def _run_ts(run_ts):
    return wall_clock(run_ts) if run_ts is not None else F.localtimestamp()


def grain_id(entity_key: str) -> F.Column:
    """Row id derived from the grain (entity key, yyyymmdd), so every retry gives the same id."""
    return F.col(entity_key).cast("bigint") * F.lit(100_000_000) + F.col("date_key").cast("bigint")


def price_delta(
    clean: DataFrame, dim_security: DataFrame | None, existing: DataFrame | None = None, run_ts=None
) -> DataFrame:
    """fact_prices rows for (security, day) keys not yet loaded; first staged version wins.

    Without a security dimension the rows carry a null ``security_key``.
    """
    first = first_staged(clean, ["symbol", "trade_date", "date_key"], VERSION_COLUMNS)
    if dim_security is None:
        # Analytics that identify securities by symbol need no surrogate key.
        keyed = first.withColumn("security_key", F.lit(None).cast("int"))
    else:
        keyed = first.join(dim_security.select("symbol", "security_key"), "symbol", "inner")
    keyed = keyed.withColumn("month_key", month_key(F.col("date_key")))
    if existing is not None:
        keyed = keyed.join(
            existing.select("month_key", "date_key", "security_key"),
            ["month_key", "date_key", "security_key"],
            "left_anti",
        )
    return keyed.select(
        grain_id("security_key").alias("id"),
        F.col("date_key").cast("int"),
        F.col("security_key").cast("int"),
        "symbol",
        *VERSION_COLUMNS[:4],
        "volume",
        F.lit(None).cast("decimal(10,2)").alias("adjusted_close"),
        _run_ts(run_ts).alias("created_at"),
        "month_key",
    )


def article_id(*parts: str) -> F.Column:
    """A UUID-layout text from the md5 of the given columns: stable across retries."""
    h = F.md5(F.concat_ws("\u001f", *[F.coalesce(F.col(p).cast("string"), F.lit("")) for p in parts]))
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.substring(h, 13, 4),
        F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )


#: Up to so many different urls (some 20 MB) a batch's urls are sent to the stored ones instead of moving those.
BATCH_URLS = 200_000


def known_urls(existing: DataFrame, hits: DataFrame) -> DataFrame:
    """The urls of ``hits`` that ``existing`` holds.

    Stored urls grow with every load while a load's own are few, so theirs are
    sent to each task that scans stored ones and no stored url is shuffled.
    """
    urls = hits.select("url").distinct().checkpoint()
    few = urls.count() <= BATCH_URLS
    return existing.select("url").join(F.broadcast(urls) if few else urls, "url", "left_semi").distinct()


def news_delta(
    clean: DataFrame, dim_security: DataFrame, existing: DataFrame | None = None, run_ts=None
) -> DataFrame:
    """fact_news rows: every accepted staged hit whose url the target does not hold yet.

    Urls are checked against the target only, so within one batch a repeated
    url loads every time it is staged, under every symbol.
    """
    keyed = clean.join(
        dim_security.select(F.col("symbol").alias("symbol_searched"), "security_key"), "symbol_searched", "inner"
    )
    if existing is not None:
        keyed = keyed.join(known_urls(existing, keyed), "url", "left_anti")
    return keyed.select(
        article_id("url", "symbol_searched", "id").alias("article_id"),
        F.col("date_key").cast("int"),
        F.col("security_key").cast("int"),
        F.col("symbol_searched").alias("symbol"),
        "title",
        "description",
        "url",
        "source_name",
        F.lit(0).cast("decimal(3,2)").alias("sentiment_score"),
        _run_ts(run_ts).alias("created_at"),
        F.col("id").alias("staged_id"),
        month_key(F.col("date_key")).alias("month_key"),
    )


def economics_delta(
    clean: DataFrame, dim_indicator: DataFrame, existing: DataFrame | None = None, run_ts=None
) -> DataFrame:
    """fact_economics rows for (indicator, day) keys not yet loaded; first staged value wins."""
    first = first_staged(clean, ["series_id", "series_date", "date_key"], ["value"])
    keyed = first.join(dim_indicator.select("series_id", "indicator_key"), "series_id", "inner")
    keyed = keyed.withColumn("month_key", month_key(F.col("date_key")))
    if existing is not None:
        keyed = keyed.join(
            existing.select("month_key", "date_key", "indicator_key"),
            ["month_key", "date_key", "indicator_key"],
            "left_anti",
        )
    return keyed.select(
        grain_id("indicator_key").alias("id"),
        F.col("date_key").cast("int"),
        F.col("indicator_key").cast("int"),
        "series_id",
        "value",
        F.lit(0).cast("decimal(8,4)").alias("change_percent"),
        _run_ts(run_ts).alias("created_at"),
        "month_key",
    )


def with_full_history_change(fact_economics: DataFrame) -> DataFrame:
    """Recompute change_percent of every row from the previous row of its series.

    The window is per indicator ordered by date; a series holds at most one row
    per calendar day, so a window group is bounded by the calendar length.
    """
    w = Window.partitionBy("indicator_key").orderBy("date_key")
    previous = F.lag("value").over(w)
    change = percent_change(F.col("value"), previous, 4, 8, 4, limit=CHANGE_LIMIT)
    first_or_zero_base = previous.isNull() | (previous == 0)
    return fact_economics.withColumn(
        "change_percent",
        F.when(first_or_zero_base, F.lit(0).cast("decimal(8,4)")).otherwise(change).cast("decimal(8,4)"),
    )


def star_prices(fact_prices: DataFrame, dim_date: DataFrame, dim_security: DataFrame) -> DataFrame:
    """The price fact with its calendar and security attributes.

    The calendar is a fixed 4,018-row table and is broadcast; the security
    dimension is joined by key and left to adaptive execution, which broadcasts
    it when its measured size allows.
    """
    wide = fact_prices.drop("symbol").join(F.broadcast(dim_date), "date_key", "inner").join(
        dim_security.select("security_key", "symbol", "company_name", "sector", "industry"), "security_key", "inner"
    )
    return wide.select(
        "date_key",
        "full_date",
        "day_name",
        "month_name",
        "quarter",
        "year",
        "is_weekend",
        "security_key",
        "symbol",
        "company_name",
        "sector",
        "industry",
        "open_price",
        "high_price",
        "low_price",
        "close_price",
        "volume",
    )


def year_over_year(fact_economics: DataFrame) -> DataFrame:
    """Change of each observation against the same calendar date one year earlier.

    An equi-join of the fact with itself on (indicator, date key - 10000): each
    side holds one row per key, so the join emits at most one partner per row.
    Rows without an observation a year earlier are left out; a zero base or a
    change of 10,000% or more gives null.
    """
    now = fact_economics.select("indicator_key", "series_id", "date_key", "value")
    before = fact_economics.select(
        "indicator_key",
        (F.col("date_key") + F.lit(10000)).alias("date_key"),
        F.col("date_key").alias("year_before_key"),
        F.col("value").alias("year_before_value"),
    )
    paired = now.join(before, ["indicator_key", "date_key"])
    return paired.select(
        "series_id",
        "date_key",
        "value",
        "year_before_key",
        "year_before_value",
        percent_change(F.col("value"), F.col("year_before_value"), 4, 8, 4, limit=CHANGE_LIMIT).alias(
            "change_percent"
        ),
    )
