"""The page's questions: recent prices, news and indicators, chart series and card rows.

Look-backs are inclusive, count back from an explicit ``as_of`` date and have
no upper bound (later rows are kept). Each adds a bound on the fact's
``month_key`` partition column as well, so stored facts are pruned by
partition before any file is opened.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketstar.functions.display import change_text, direction, display_date, shortened

#: Look-back windows of the page, in days before as_of.
PRICE_DAYS = 30
NEWS_DAYS = 7
INDICATOR_DAYS = 90
#: Rows the page shows.
NEWS_LIMIT = 10
TOP_INDICATORS = 8


def since(as_of: dt.date, days: int) -> dt.date:
    return as_of - dt.timedelta(days=days)


def on_or_after(first_day: dt.date) -> Column:
    """Rows dated on or after ``first_day``, by date key and by partition."""
    key = first_day.year * 10000 + first_day.month * 100 + first_day.day
    return (F.col("month_key") >= F.lit(key // 100)) & (F.col("date_key") >= F.lit(key))


def full_date() -> Column:
    return F.to_date(F.col("date_key").cast("string"), "yyyyMMdd")


def price_history(
    fact_prices: DataFrame, dim_security: DataFrame, as_of: dt.date, days: int = PRICE_DAYS
) -> DataFrame:
    """Closes and volumes from ``as_of - days`` on, ordered by date then symbol."""
    recent = fact_prices.filter(on_or_after(since(as_of, days))).select(
        "security_key", full_date().alias("full_date"), "close_price", "volume"
    )
    named = recent.join(dim_security.select("security_key", "symbol", "company_name"), "security_key")
    return named.select("full_date", "symbol", "company_name", "close_price", "volume").orderBy(
        "full_date", "symbol"
    )


def latest_news(fact_news: DataFrame, as_of: dt.date, days: int = NEWS_DAYS, limit: int = NEWS_LIMIT) -> DataFrame:
    """The newest ``limit`` articles from ``as_of - days`` on; ties broken by the text columns."""
    recent = fact_news.filter(on_or_after(since(as_of, days))).select(
        "title", "description", "url", "source_name", "symbol", full_date().alias("full_date")
    )
    return recent.orderBy(
        F.desc("full_date"),
        F.asc_nulls_last("url"),
        F.asc_nulls_last("symbol"),
        F.asc_nulls_last("title"),
        F.asc_nulls_last("description"),
        F.asc_nulls_last("source_name"),
    ).limit(limit)


def recent_indicator_rows(
    fact_economics: DataFrame, dim_indicator: DataFrame, as_of: dt.date, days: int = INDICATOR_DAYS
) -> DataFrame:
    recent = fact_economics.filter(on_or_after(since(as_of, days))).select(
        "indicator_key", "value", "change_percent", full_date().alias("full_date")
    )
    named = recent.join(dim_indicator.select("indicator_key", "indicator_name"), "indicator_key")
    return named.select("indicator_name", "value", "change_percent", "full_date")


def recent_indicators(
    fact_economics: DataFrame, dim_indicator: DataFrame, as_of: dt.date, days: int = INDICATOR_DAYS
) -> DataFrame:
    """Observations from ``as_of - days`` on, newest first, then by indicator name."""
    rows = recent_indicator_rows(fact_economics, dim_indicator, as_of, days)
    return rows.orderBy(F.desc("full_date"), F.asc_nulls_last("indicator_name"))


def top_indicators(recent: DataFrame, limit: int = TOP_INDICATORS) -> DataFrame:
    """The first ``limit`` recent indicator rows; exact ties ordered by value, then change."""
    return recent.orderBy(
        F.desc("full_date"),
        F.asc_nulls_last("indicator_name"),
        F.asc_nulls_last("value"),
        F.asc_nulls_last("change_percent"),
    ).limit(limit)


def news_cards(news: DataFrame) -> DataFrame:
    """Display rows of the news panel."""
    return news.select(
        "title",
        "url",
        "source_name",
        "symbol",
        display_date(F.col("full_date")).alias("display_date"),
        shortened(F.col("description")).alias("description_text"),
    )


def indicator_cards(indicators: DataFrame) -> DataFrame:
    """Display rows of the indicator panel."""
    return indicators.select(
        "indicator_name",
        display_date(F.col("full_date")).alias("display_date"),
        F.col("value").cast("decimal(15,4)").cast("string").alias("value_text"),
        direction(F.col("change_percent")).alias("direction"),
        change_text(F.col("change_percent")).alias("change_text"),
    )


def _series(history: DataFrame) -> DataFrame:
    # A symbol's rows are bounded by the look-back: at most one per calendar day.
    grouped = history.groupBy("symbol").agg(
        F.array_sort(F.collect_list(F.struct("full_date", "close_price", "volume"))).alias("points")
    )
    return grouped.select(
        "symbol",
        F.transform("points", lambda p: F.date_format(p["full_date"], "yyyy-MM-dd")).alias("dates"),
        F.transform("points", lambda p: p["close_price"].cast("double")).alias("prices"),
        F.transform("points", lambda p: p["volume"]).alias("volumes"),
    )


def price_series(history: DataFrame) -> DataFrame:
    """Per symbol, date-ordered arrays of dates, closes and volumes for the line chart."""
    return _series(history)


def volume_series(history: DataFrame) -> DataFrame:
    """Per symbol, date-ordered arrays of dates and volumes for the bar chart."""
    return _series(history).select("symbol", "dates", "volumes")


def panel_counts(news: DataFrame, indicators: DataFrame) -> DataFrame:
    """Sizes of the news panel and of the whole indicator result, in one aggregate."""
    tagged = news.select(F.lit(True).alias("is_news")).unionByName(indicators.select(F.lit(False).alias("is_news")))
    return tagged.agg(
        F.count_if(F.col("is_news")).alias("news_count"),
        F.count_if(~F.col("is_news")).alias("economic_count"),
    )


#: Securities on the volume leaderboard.
VOLUME_LEADERS = 10


def volume_leaders(history: DataFrame, limit: int = VOLUME_LEADERS) -> DataFrame:
    """The ``limit`` securities with the most traded volume over the look-back, ties by symbol.

    One partial aggregate per symbol, then a top-k that Spark plans as a
    bounded take: no task ever holds more than ``limit`` rows per partition.
    """
    totals = history.groupBy("symbol", "company_name").agg(
        F.sum("volume").alias("total_volume"), F.count(F.lit(1)).alias("sessions")
    )
    top = totals.orderBy(F.desc_nulls_last("total_volume"), F.asc("symbol")).limit(limit)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc_nulls_last("total_volume"), "symbol")))
    return ranked.select(F.col("rank").cast("int").alias("rank"), "symbol", "company_name", "total_volume", "sessions")


def news_flow(fact_news: DataFrame, as_of: dt.date, days: int = NEWS_DAYS) -> DataFrame:
    """Articles and distinct urls per symbol and day from ``as_of - days`` on."""
    recent = fact_news.filter(on_or_after(since(as_of, days)))
    return recent.groupBy("symbol", full_date().alias("full_date")).agg(
        F.count(F.lit(1)).alias("articles"), F.count_distinct("url").alias("distinct_urls")
    )


def period_bars(fact_prices: DataFrame) -> DataFrame:
    """Weekly (from Monday) and monthly bars of every security, unfinished periods included."""
    day = F.to_date(F.col("date_key").cast("string"), "yyyyMMdd")
    periods = F.array(*[F.struct(F.lit(p).alias("period"), F.trunc(day, p).alias("period_start")) for p in ("week", "month")])
    each = fact_prices.withColumn("p", F.explode(periods)).select("*", "p.*")
    edge = lambda pick, c: pick(F.struct("date_key", c))[c].alias(c)
    return each.groupBy("symbol", "period", "period_start").agg(
        edge(F.min, "open_price"), F.max("high_price").alias("high_price"), F.min("low_price").alias("low_price"), edge(F.max, "close_price"),
        F.sum(F.col("volume").cast("decimal(28,0)")).cast("decimal(38,0)").alias("volume"), F.count(F.lit(1)).alias("sessions"))
