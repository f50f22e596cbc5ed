"""Golden cases: small invented staging rows with known outcomes."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from marketstar import schemas
from marketstar.operators import cleaning, dimensions, facts, market
from marketstar.plans.transform import pending_change_update

TS = dt.datetime(2024, 1, 10, 12, 0, 0)


def prices(spark, rows):
    """rows: (id, symbol, trade_date, close, volume[, open]) — invented values."""
    full = []
    for r in rows:
        rid, sym, day, close, vol = r[:5]
        opn = r[5] if len(r) > 5 else "1.00"
        full.append((rid, sym, day, opn, opn, opn, close, vol, TS + dt.timedelta(seconds=rid)))
    return spark.createDataFrame(full, schemas.relaxed(schemas.RAW_STOCK_PRICES))


def test_price_typing_rounding_and_rejects(spark):
    raw = prices(
        spark,
        [
            (1, "AAPL", "2024-01-02", "1.005", "100"),
            (2, "AAPL", "2024-01-03", "0.004", "100"),
            (3, "AAPL", "2024-01-04", "-1", "100"),
            (4, "AAPL", "2024-01-05", None, "100"),
            (5, "AAPL", "2024-01-08", "abc", "100"),
            (6, "AAPL", "2024-01-09", "", "100"),
            (7, "AAPL", "2024-01-10", "100000000", "100"),
            (8, "AAPL", "2024-01-11", "5.00", "12.7"),
            (9, "AAPL", "2024-02-30", "5.00", "1"),
            (10, "AAPL", "2024-1-9", "5.00", None),
            (11, "AAPL", "2019-12-31", "5.00", "1"),
            (12, "AAPL", "", "5.00", "1"),
            (13, "BRK.B", "2024-01-02", "99999999.99", "1"),
            (14, "AAPL", "2024-01-12", "5.00", "1", "N/A"),
        ],
    )
    clean = {r.id: r for r in cleaning.clean_prices(raw).collect()}
    assert clean[1].close_price == Decimal("1.01")
    assert clean[10].trade_date == dt.date(2024, 1, 9) and clean[10].volume is None
    assert clean[13].close_price == Decimal("99999999.99")
    assert set(clean) == {1, 10, 13}
    rejects = {r.id: r.reason for r in cleaning.price_rejects(raw).collect()}
    assert rejects == {5: "close_price", 6: "close_price", 7: "close_price", 8: "volume", 9: "trade_date",
                       14: "open_price"}


def test_first_staged_version_wins_and_conflicts(spark):
    raw = prices(
        spark,
        [
            (1, "AAPL", "2024-01-02", "1.5", "10"),
            (2, "AAPL", "2024-01-02", "1.5000", "10"),
            (3, "MSFT", "2024-01-02", "1.6", "10"),
            (4, "MSFT", "2024-01-02", "1.5", "10"),
        ],
    )
    clean = cleaning.clean_prices(raw)
    conflicts = cleaning.price_conflicts(clean).collect()
    assert [(r.symbol, r.versions, r.staged_rows, r.kept_id) for r in conflicts] == [("MSFT", 2, 2, 3)]
    rows = {r.symbol: r.close_price for r in facts.price_delta(clean, None).collect()}
    assert rows == {"AAPL": Decimal("1.50"), "MSFT": Decimal("1.60")}


def test_security_dimension_keys_and_names(spark):
    raw = prices(spark, [(1, "MSFT", "2024-01-02", "1", "1"), (2, "BRK.B", "2024-01-02", "1", "1"),
                         (3, " MSFT", "2024-01-02", "1", "1"), (4, "AAPL", "x", "1", "1")])
    dim = {r.symbol: r for r in dimensions.security_members(raw, run_ts=TS).collect()}
    assert [dim[s].security_key for s in [" MSFT", "AAPL", "BRK.B", "MSFT"]] == [1, 2, 3, 4]
    assert dim["BRK.B"].company_name == "BRK" and dim["BRK.B"].sector == "Unknown"
    assert dim["AAPL"].company_name == "Apple Inc." and dim["AAPL"].industry == "Software"


def _bars(spark, rows):
    df = spark.createDataFrame(rows, "symbol string, full_date date, close_price decimal(10,2)")
    return df.select(
        "symbol",
        F.lit(None).cast("int").alias("security_key"),
        "full_date",
        F.date_format("full_date", "yyyyMMdd").cast("int").alias("date_key"),
        "close_price",
    )


def test_market_breadth_compares_with_the_global_latest_session(spark):
    d = dt.date
    bars = _bars(
        spark,
        [
            ("AAPL", d(2024, 1, 29), Decimal("100.00")), ("AAPL", d(2024, 1, 30), Decimal("110.00")),
            ("MSFT", d(2024, 1, 26), Decimal("200.00")), ("MSFT", d(2024, 1, 30), Decimal("190.00")),
            ("GOOGL", d(2024, 1, 29), Decimal("50.00")), ("GOOGL", d(2024, 1, 30), Decimal("50.00")),
            ("TSLA", d(2024, 1, 26), Decimal("10.00")), ("TSLA", d(2024, 1, 29), Decimal("20.00")),
            ("NEW.B", d(2024, 1, 30), Decimal("5.00")),
        ],
    )
    row = market.market_breadth(market.price_changes(*market.latest_and_previous(bars))).first()
    assert tuple(row) == (4, 1, 1, 2, Decimal("10.00"), Decimal("-5.00"))
    assert tuple(market.market_breadth(market.day_changes(bars)).first()) == tuple(row)
    history = {r.session_date: r for r in market.breadth_history(bars).collect()}
    assert tuple(history[d(2024, 1, 30)])[1:] == tuple(row)


def test_half_cent_mean_rounds_half_to_even(spark):
    d = dt.date
    bars = _bars(spark, [("X", d(2024, 1, 1), Decimal("200.00")), ("X", d(2024, 1, 2), Decimal("204.25"))])
    changes = market.price_changes(*market.latest_and_previous(bars))
    assert changes.first().price_change == Decimal("2.125000")
    assert market.market_breadth(changes).first().avg_gain == Decimal("2.12")


def test_empty_breadth_is_all_zero(spark):
    bars = _bars(spark, [("X", dt.date(2024, 1, 1), Decimal("1.00"))])
    row = market.market_breadth(market.price_changes(*market.latest_and_previous(bars))).first()
    assert tuple(row) == (0, 0, 0, 0, Decimal("0.00"), Decimal("0.00"))


def _econ(spark, values):
    rows = [(i + 1, 1, "S", 20240101 + i, Decimal(v), Decimal(0)) for i, v in enumerate(values)]
    return spark.createDataFrame(
        rows, "id bigint, indicator_key int, series_id string, date_key int, value decimal(15,4), "
        "change_percent decimal(8,4)"
    )


def _changes(df):
    return [r.change_percent for r in df.orderBy("date_key").collect()]


def test_full_history_change_examples(spark):
    z = Decimal("0.0000")
    assert _changes(facts.with_full_history_change(_econ(spark, ["100", "110", "110"]))) == [z, Decimal("10"), z]
    assert _changes(facts.with_full_history_change(_econ(spark, ["-10", "-5"]))) == [z, Decimal("-50")]
    assert _changes(facts.with_full_history_change(_econ(spark, ["0", "5"]))) == [z, z]
    assert _changes(facts.with_full_history_change(_econ(spark, ["1", "101"]))) == [z, None]
    assert _changes(facts.with_full_history_change(_econ(spark, ["3", "3.0001"]))) == [z, Decimal("0.0033")]


def test_pending_update_compares_with_older_zero_rows(spark):
    first = pending_change_update(_econ(spark, ["100", "110", "110"]))
    assert _changes(first) == [0, Decimal("10"), 0]
    rerun = pending_change_update(first)
    assert _changes(rerun) == [0, Decimal("10"), Decimal("10")]
    added = first.unionByName(_econ(spark, ["100", "110", "110", "121"]).filter("date_key = 20240104"))
    assert _changes(pending_change_update(added)) == [0, Decimal("10"), Decimal("10"), Decimal("10")]


def news(spark, rows):
    """rows: (id, symbol, url, published_at, created_at) — invented hits."""
    full = [(i, s, f"title {i}", None, u, "Wire", p, c) for i, s, u, p, c in rows]
    return spark.createDataFrame(full, schemas.relaxed(schemas.RAW_NEWS_ARTICLES))


def test_news_acceptance_rules(spark):
    raw_prices = prices(spark, [(1, "AAPL", "2024-01-02", "1", "1"), (2, "MSFT", "2024-01-02", "1", "1")])
    raw_news = news(
        spark,
        [
            (1, "AAPL", "https://news.example/a", "2024-01-30T23:30:00-08:00", TS),
            (2, "MSFT", "https://news.example/a", "2024-01-30T23:30:00Z", TS),
            (3, "ZZZ", "https://news.example/b", "2024-01-30T10:00:00Z", TS),
            (4, "AAPL", "https://news.example/c", "", TS),
            (5, "AAPL", "https://news.example/d", None, TS),
            (6, "AAPL", "https://news.example/e", "2019-12-31T10:00:00Z", TS),
        ],
    )
    clean = {r.id: r for r in cleaning.clean_news(raw_news, raw_prices).collect()}
    assert set(clean) == {1, 2} and clean[1].published_date == dt.date(2024, 1, 30)
    waiting = [r.id for r in cleaning.news_waiting_for_symbol(raw_news, raw_prices).collect()]
    assert waiting == [3]
    dim = dimensions.security_members(raw_prices, run_ts=TS)
    loaded = facts.news_delta(cleaning.clean_news(raw_news, raw_prices), dim)
    assert loaded.count() == 2 and loaded.select("article_id").distinct().count() == 2
    later = news(spark, [(7, "MSFT", "https://news.example/a", "2024-01-31T10:00:00Z", TS)])
    assert facts.news_delta(cleaning.clean_news(later, raw_prices), dim, existing=loaded).count() == 0


def test_calendar(spark):
    cal = dimensions.calendar(spark)
    assert cal.count() == 4018
    assert cal.filter("is_weekend").count() == 1148
    jan7 = cal.filter(F.col("date_key") == 20240107).first()
    assert (jan7.quarter, jan7.is_weekend, jan7.day_name, jan7.month_name) == (1, True, "Sunday   ", "January  ")


def test_stale_securities_against_a_brute_force_count(spark):
    d = dt.date
    rows = [("A", d(2024, 1, k), Decimal("1.00")) for k in (2, 3, 4, 5)]
    rows += [("B", d(2024, 1, 2), Decimal("1.00")), ("B", d(2024, 1, 3), Decimal("1.00"))]
    rows += [("C", d(2024, 1, 4), Decimal("1.00"))]
    got = {r.symbol: (r.last_date, r.sessions_missed) for r in market.stale_securities(_bars(spark, rows)).collect()}
    sessions = sorted({day for _, day, _ in rows})
    want = {}
    for sym in {s for s, _, _ in rows}:
        last = max(day for s, day, _ in rows if s == sym)
        missed = len([x for x in sessions if x > last])
        if missed:
            want[sym] = (last, missed)
    assert got == want == {"B": (d(2024, 1, 3), 2), "C": (d(2024, 1, 4), 1)}


def test_breadth_means_round_half_to_even_on_exact_changes(spark):
    # Closes made up so that the mean change is exactly 0.015 percent.
    rows = [("600.05",), ("600.11",), ("600.11",)]
    changes = spark.createDataFrame(rows, "c string").select(
        F.col("c").cast("decimal(10,2)").alias("current_price"), F.lit("600.00").cast("decimal(10,2)").alias("previous_price"))
    assert market.market_breadth(changes).first().avg_gain == Decimal("0.02")


def test_latest_session_of_no_bars_is_one_row(spark):
    bars = spark.createDataFrame([], "symbol string, security_key int, full_date date, date_key int, close_price decimal(10,2)")
    assert [tuple(r) for r in market.latest_session(bars).collect()] == [(None, 0)]


def test_text_that_ends_in_a_line_feed_is_malformed(spark):
    raw = prices(spark, [(1, "AAPL", "2024-01-02", "5\n", "1"), (2, "AAPL", "2024-01-03\n", "5", "1"), (3, "AAPL", "2024-01-04", "5", "1")])
    assert [r.id for r in cleaning.clean_prices(raw).collect()] == [3]


def test_text_after_a_json_object_is_malformed(spark):
    from marketstar.sources.responses import ingest_series_titles, triage_responses

    # Made-up bodies: a complete object, and one with an error page behind it.
    rows = [(i, feed, "GDP", 1, 200, TS, body) for i, (feed, body) in enumerate(
        [("news", '{"status":"ok"}'), ("news", '{"status":"ok"}<html>'), ("series", '{"seriess":[]}{}'), ("series", '{"seriess":[]}')])]
    landed = spark.createDataFrame(rows, "response_id long, feed string, request_key string, request_seq int, http_status int, fetched_at timestamp_ntz, body string")
    assert [r.status for r in triage_responses(landed).orderBy("response_id").collect()] == ["ok", "malformed", "malformed", "ok"]
    assert [r.response_id for r in ingest_series_titles(landed).collect()] == [3]
