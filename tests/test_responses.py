"""Triage and flattening of landed responses, on invented bodies of every kind."""

from __future__ import annotations

import datetime as dt
import json

from marketstar import schemas
from marketstar.sources import responses as landed

T0 = dt.datetime(2024, 2, 1, 10, 0, 0)


def landed_rows(spark, rows):
    """rows: (response_id, feed, key, status, body) — invented API responses."""
    full = [(rid, feed, key, 1, status, T0 + dt.timedelta(minutes=rid), body) for rid, feed, key, status, body in rows]
    return spark.createDataFrame(full, schemas.relaxed(schemas.RESPONSES))


BARS = {"Time Series (Daily)": {
    "2024-01-30": {"1. open": "1.0", "2. high": "2.0", "3. low": "0.5", "4. close": "1.5", "5. volume": "10"},
    "2024-01-29": {"1. open": "1.0", "2. high": "2.0", "3. low": "0.5", "4. close": None},
    "2024-01-26": {"1. open": "1.0", "2. high": "2.0", "3. low": "0.5", "4. close": "abc", "5. volume": "7"},
}}


def test_triage_statuses(spark):
    r = landed_rows(spark, [
        (1, "prices", "AAPL", 200, json.dumps(BARS)),
        (1, "prices", "AAPL", 200, json.dumps(BARS)),
        (2, "prices", "MSFT", 429, "<html>Too Many Requests</html>"),
        (3, "prices", "MSFT", None, None),
        (4, "prices", "TSLA", 200, '{"Error Message": "Invalid API call"}'),
        (5, "prices", "GOOGL", 200, '{"Note": "Thank you for using our API"}'),
        (6, "prices", "X", 200, '{"Information": "premium endpoint"}'),
        (7, "prices", "Y", 200, '{"Time Series (Daily)": {"2024-01-30": {"1. open"'),
        (8, "news", "AAPL", 200, '{"status": "error", "code": "rateLimited", "message": "slow down"}'),
        (9, "news", "AAPL", 200, '{"status": "ok", "articles": []}'),
        (10, "observations", "GDP", 200, '{"error_code": 400, "error": "Bad Request"}'),
        (11, "series", "GDP", 200, '{"seriess": []}'),
        (12, "weather", "GDP", 200, "{}"),
    ])
    got = {row.response_id: (row.status, row.message) for row in landed.triage_responses(r).collect()}
    assert got == {
        1: ("ok", None), 2: ("http_error", None), 3: ("http_error", None),
        4: ("api_error", "Invalid API call"), 5: ("rate_limited", "Thank you for using our API"),
        6: ("no_data", None), 7: ("malformed", None), 8: ("api_error", "slow down"), 9: ("ok", None),
        10: ("api_error", "Bad Request"), 11: ("ok", None), 12: ("unknown_feed", None),
    }


def test_each_bar_is_judged_alone(spark):
    r = landed.triage_responses(landed_rows(spark, [(1, "prices", "AAPL", 200, json.dumps(BARS))]))
    bars = {row.trade_date: row for row in landed.ingest_prices(r).collect()}
    assert set(bars) == {"2024-01-30", "2024-01-29", "2024-01-26"}
    assert bars["2024-01-29"].close_price is None and bars["2024-01-29"].volume is None
    assert bars["2024-01-26"].close_price == "abc" and bars["2024-01-30"].symbol == "AAPL"


def test_news_absent_keys_versus_json_null(spark):
    body = {"status": "ok", "articles": [
        {"title": "A", "description": "Text", "url": "https://news.example/a", "source": {"name": "Wire"},
         "publishedAt": "2024-01-30T23:30:00Z"},
        {"title": "B", "description": None, "url": "https://news.example/b", "publishedAt": "2024-01-29T08:00:00Z"},
        {"title": None, "url": "https://news.example/c", "source": None},
        {"title": "D", "url": "https://news.example/d", "source": {"id": None}},
    ]}
    r = landed.triage_responses(landed_rows(spark, [(1, "news", "AAPL", 200, json.dumps(body))]))
    rows = {row.position: row for row in landed.ingest_news(r).collect()}
    assert rows[0].source_name == "Wire" and rows[0].symbol_searched == "AAPL"
    assert rows[1].description is None and rows[1].source_name == ""
    assert rows[2].title is None and rows[2].source_name is None and rows[2].description == ""
    assert rows[2].published_at == "" and rows[3].source_name == ""


def test_series_titles_and_observations(spark):
    r = landed_rows(spark, [
        (1, "series", "UNRATE", 200, '{"seriess": [{"title": "Unemployment Rate"}]}'),
        (2, "observations", "UNRATE", 200, json.dumps({"observations": [
            {"date": "2023-11-01", "value": "3.7"}, {"date": "2023-12-01", "value": "."},
            {"date": "2024-01-01", "value": None}, {"value": "3.9"}]})),
        (3, "series", "UNRATE", 200, '{"seriess": [{"title": "Civilian Unemployment Rate"}]}'),
        (4, "observations", "UNRATE", 200, '{"observations": [{"date": "2024-02-01", "value": "4.0"}]}'),
        (5, "series", "GDP", 200, '{"seriess": []}'),
        (6, "observations", "FEDFUNDS", 200, '{"observations": [{"date": "2024-02-01", "value": "5.3"}]}'),
    ])
    titles = landed.ingest_series_titles(r)
    assert {row.response_id: row.series_name for row in titles.collect()} == {
        1: "Unemployment Rate", 3: "Civilian Unemployment Rate", 5: "GDP"}
    obs = landed.ingest_observations(landed.triage_responses(r), titles)
    got = sorted((row.response_id, row.position, row.series_date, row.series_name) for row in obs.collect())
    assert got == [(2, 0, "2023-11-01", "Unemployment Rate"), (2, 3, "", "Unemployment Rate"),
                   (4, 0, "2024-02-01", "Civilian Unemployment Rate"), (6, 0, "2024-02-01", "FEDFUNDS")]
