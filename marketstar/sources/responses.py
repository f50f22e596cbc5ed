"""Landed API responses: triage and flattening into staging rows.

Each landed response is judged on its own, so one failed or rate-limited key
never stops the others. Usable bodies are parsed once with ``from_json`` into
maps, which keeps the difference between an absent key and a JSON null: an
absent text field becomes ``''``, a JSON null stays null. Values are copied as
text; typing happens at load time.

A response landed twice (same ``response_id``) is the same row twice and is
read once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketstar.functions.parsing import utc_instant, ymd_date

#: Feed names of the landing zone.
PRICES, NEWS, SERIES, OBSERVATIONS = "prices", "news", "series", "observations"

#: Top-level keys of the price feed: the daily series and the error markers.
PRICE_SERIES_KEY = "Time Series (Daily)"
PRICE_ERROR_KEY = "Error Message"
PRICE_LIMIT_KEY = "Note"
#: Fields of one daily bar, in staging column order.
BAR_FIELDS = {
    "open_price": "1. open",
    "high_price": "2. high",
    "low_price": "3. low",
    "close_price": "4. close",
    "volume": "5. volume",
}

#: Symbols and series the scheduled extraction asks for by default.
DEFAULT_SYMBOLS = ["AAPL", "MSFT", "GOOGL", "TSLA"]
DEFAULT_SERIES = ["GDP", "UNRATE", "CPIAUCSL", "FEDFUNDS"]
#: Request windows of the extraction: news of the last week, newest 50 per
#: symbol; observations of the last two years.
NEWS_DAYS = 7
NEWS_PAGE_SIZE = 50
OBSERVATION_DAYS = 730


def distinct_responses(responses: DataFrame) -> DataFrame:
    """One row per response_id (rows equal in response_id are copies)."""
    return responses.dropDuplicates(["response_id"])


def _has(keys: Column, key: str) -> Column:
    return F.coalesce(F.array_contains(keys, key), F.lit(False))


def _is_object(body: Column) -> Column:
    """Whether the body is one JSON object with nothing after it.

    As the only element of an array it must be one value, and with a second
    element after it two; text that closes the array itself passes only one of both.
    """
    elements = lambda end: F.json_array_length(F.concat(F.lit("["), body, F.lit(end)))
    return F.coalesce(F.json_object_keys(body).isNotNull() & (elements("]") == 1) & (elements(",0]") == 2), F.lit(False))


def _text_at(body: Column, key: str) -> Column:
    return F.get_json_object(body, f"$['{key}']")


def triage_responses(responses: DataFrame) -> DataFrame:
    """Status and message per distinct response; non-'ok' rows are the reject table."""
    r = distinct_responses(responses)
    keys = F.json_object_keys(F.col("body"))
    body = F.col("body")
    feed = F.col("feed")
    http_error = F.col("http_status").isNull() | (F.col("http_status") >= 400)
    news_ok = F.coalesce(F.get_json_object(body, "$.status") == "ok", F.lit(False))
    status = (
        F.when(http_error, "http_error")
        .when(~_is_object(body), "malformed")
        .when(feed == PRICES,
              F.when(_has(keys, PRICE_ERROR_KEY), "api_error")
              .when(_has(keys, PRICE_LIMIT_KEY), "rate_limited")
              .when(~_has(keys, PRICE_SERIES_KEY), "no_data")
              .otherwise("ok"))
        .when(feed == NEWS, F.when(news_ok, "ok").otherwise("api_error"))
        .when(feed == SERIES, "ok")
        .when(feed == OBSERVATIONS, F.when(_has(keys, "error"), "api_error").otherwise("ok"))
        .otherwise("unknown_feed")
    )
    judged = r.withColumn("status", status)
    s = F.col("status")
    message = (
        F.when((s == "api_error") & (feed == PRICES), _text_at(body, PRICE_ERROR_KEY))
        .when(s == "rate_limited", _text_at(body, PRICE_LIMIT_KEY))
        .when((s == "api_error") & (feed == NEWS), _text_at(body, "message"))
        .when((s == "api_error") & (feed == OBSERVATIONS), _text_at(body, "error"))
    )
    return judged.select(
        "response_id", "feed", "request_key", "request_seq", "fetched_at", "status", message.alias("message"), "body"
    )


def usable(triaged: DataFrame, feed: str) -> DataFrame:
    return triaged.filter((F.col("feed") == feed) & (F.col("status") == "ok"))


def _present_text(m: Column, key: str) -> Column:
    """Text under ``key``: '' when the key is absent, null when it holds JSON null."""
    return F.when(F.map_contains_key(m, key), F.try_element_at(m, F.lit(key))).otherwise(F.lit(""))


def ingest_prices(triaged: DataFrame) -> DataFrame:
    """One text row per (usable price response, trading day); each bar judged alone."""
    schema = f"struct<`{PRICE_SERIES_KEY}`: map<string, map<string, string>>>"
    parsed = usable(triaged, PRICES).select(
        "response_id", "request_key", "fetched_at", F.from_json("body", schema).alias("j")
    )
    entries = parsed.select(
        "response_id",
        F.col("request_key").alias("symbol"),
        "fetched_at",
        F.explode(F.col("j").getField(PRICE_SERIES_KEY)).alias("trade_date", "bar"),
    )
    return entries.select(
        "response_id",
        "symbol",
        "trade_date",
        *[F.try_element_at(F.col("bar"), F.lit(field)).alias(col) for col, field in BAR_FIELDS.items()],
        "fetched_at",
    )


def ingest_news(triaged: DataFrame) -> DataFrame:
    """One text row per article of a usable news response, tagged with the searched symbol."""
    parsed = usable(triaged, NEWS).select(
        "response_id",
        "request_key",
        "fetched_at",
        F.from_json("body", "struct<articles: array<map<string, string>>>").alias("j"),
    )
    articles = parsed.select(
        "response_id",
        "request_key",
        "fetched_at",
        F.posexplode(F.col("j.articles")).alias("position", "a"),
    )
    a = F.col("a")
    source = F.from_json(F.try_element_at(a, F.lit("source")), "map<string, string>")
    source_name = (
        F.when(~F.map_contains_key(a, "source"), F.lit(""))
        .when(F.try_element_at(a, F.lit("source")).isNull(), F.lit(None).cast("string"))
        .otherwise(_present_text(source, "name"))
    )
    return articles.select(
        "response_id",
        F.col("position").cast("int").alias("position"),
        F.col("request_key").alias("symbol_searched"),
        _present_text(a, "title").alias("title"),
        _present_text(a, "description").alias("description"),
        _present_text(a, "url").alias("url"),
        source_name.alias("source_name"),
        _present_text(a, "publishedAt").alias("published_at"),
        "fetched_at",
    )


def ingest_series_titles(responses: DataFrame) -> DataFrame:
    """Series title per metadata response: the first entry's title, else the series id."""
    r = distinct_responses(responses.filter((F.col("feed") == SERIES) & (F.col("http_status") == 200))).filter(
        _is_object(F.col("body"))
    )
    first = F.get(F.from_json("body", "struct<seriess: array<map<string, string>>>").getField("seriess"), 0)
    title = F.try_element_at(first, F.lit("title"))
    return r.select(
        "response_id",
        F.col("request_key").alias("series_id"),
        "fetched_at",
        F.coalesce(title, F.col("request_key")).alias("series_name"),
    )


def series_metadata(responses: DataFrame) -> DataFrame:
    """``series_id``, ``units`` and ``frequency`` from each series' latest metadata response that has an entry."""
    r = responses.filter((F.col("feed") == SERIES) & (F.col("http_status") == 200) & _is_object(F.col("body")))
    entries = F.from_json("body", "struct<seriess: array<map<string, string>>>").getField("seriess")
    field = lambda name: F.try_element_at(F.get(entries, 0), F.lit(name)).alias(name)
    latest = r.where(F.size(entries) > 0).groupBy(F.col("request_key").alias("series_id")).agg(
        F.max(F.struct("fetched_at", "response_id", field("units"), field("frequency"))).alias("last"))
    return latest.select("series_id", "last.units", "last.frequency")


def ingest_observations(triaged: DataFrame, titles: DataFrame) -> DataFrame:
    """Observation rows of usable responses, without missing-value markers, with their series title.

    The title is that of the latest metadata response for the series fetched
    at or before the observation response (ties by higher response id): an
    as-of lookup done as one ordered window over the series' responses, which
    are metadata (one row per fetch), not observation rows.
    """
    obs = usable(triaged, OBSERVATIONS)
    heads = obs.select("response_id", F.col("request_key").alias("series_id"), "fetched_at", F.lit(1).alias("kind"))
    marks = titles.select("response_id", "series_id", "fetched_at", F.lit(0).alias("kind"), "series_name")
    timeline = heads.withColumn("series_name", F.lit(None).cast("string")).unionByName(marks)
    w = (
        Window.partitionBy("series_id")
        .orderBy("fetched_at", "kind", "response_id")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    named = timeline.withColumn("title", F.last("series_name", ignorenulls=True).over(w)).filter(F.col("kind") == 1)
    named = named.select("response_id", F.coalesce("title", "series_id").alias("series_name"))

    parsed = obs.select(
        "response_id",
        F.col("request_key").alias("series_id"),
        "fetched_at",
        F.posexplode(
            F.from_json("body", "struct<observations: array<map<string, string>>>").getField("observations")
        ).alias("position", "o"),
    )
    o = F.col("o")
    value = F.try_element_at(o, F.lit("value"))
    rows = parsed.filter(F.map_contains_key(o, "value") & value.isNotNull() & (value != ".")).select(
        "response_id",
        F.col("position").cast("int").alias("position"),
        "series_id",
        _present_text(o, "date").alias("series_date"),
        value.alias("series_value"),
        "fetched_at",
    )
    return rows.join(named, "response_id").select(
        "response_id", "position", "series_id", "series_date", "series_value", "series_name", "fetched_at"
    )


def extraction_window_news(
    news: DataFrame,
    as_of: dt.date,
    symbols: Sequence[str] = DEFAULT_SYMBOLS,
    days: int = NEWS_DAYS,
    page_size: int = NEWS_PAGE_SIZE,
) -> DataFrame:
    """The news request window restated on landed rows.

    One row per (symbol, url), from the newest fetch; published within
    ``days`` before ``as_of`` (inclusive); per symbol the ``page_size`` newest
    by publication instant, ties by url. The per-symbol top-k is a row_number
    filter, which Spark plans as a window group limit applied before the
    shuffle, so a busy symbol sends at most ``page_size`` rows per task.
    """
    picked = news.filter(F.col("symbol_searched").isin(*symbols))
    newest = picked.groupBy("symbol_searched", "url").agg(
        F.max(
            F.struct(
                F.col("fetched_at"),
                F.col("response_id"),
                (-F.col("position")).alias("neg_position"),
                "position",
                "title",
                "description",
                "source_name",
                "published_at",
            )
        ).alias("n")
    )
    rows = newest.select(
        F.col("n.response_id").alias("response_id"),
        F.col("n.position").alias("position"),
        "symbol_searched",
        F.col("n.title").alias("title"),
        F.col("n.description").alias("description"),
        "url",
        F.col("n.source_name").alias("source_name"),
        F.col("n.published_at").alias("published_at"),
    )
    day = ymd_date(F.substring(F.col("published_at"), 1, 10))
    dated = rows.filter(
        F.col("published_at").isNotNull()
        & (F.col("published_at") != "")
        & day.between(F.lit(as_of - dt.timedelta(days=days)), F.lit(as_of))
    )
    w = Window.partitionBy("symbol_searched").orderBy(
        F.desc_nulls_last(utc_instant(F.col("published_at"))), F.asc("url")
    )
    return dated.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= page_size).drop("rank")


def extraction_window_observations(
    observations: DataFrame,
    as_of: dt.date,
    series: Sequence[str] = DEFAULT_SERIES,
    days: int = OBSERVATION_DAYS,
) -> DataFrame:
    """Observation rows of the default series dated within ``days`` before ``as_of``."""
    d = ymd_date(F.col("series_date"))
    return observations.filter(
        F.col("series_id").isin(*series) & d.between(F.lit(as_of - dt.timedelta(days=days)), F.lit(as_of))
    ).select("response_id", "position", "series_id", "series_date", "series_value", "series_name")
