"""Writing jobs: checked loads, retries, incremental runs, replays and the streaming load."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from marketstar import schemas, tables
from marketstar.functions.parsing import wall_clock
from marketstar.operators import cleaning, dimensions, facts
from marketstar.plans import replay
from marketstar.plans.transform import LoadRejected, pending_change_update, run_transform
from marketstar.sources.warehouse import Warehouse


def counts(result) -> dict[str, int]:
    return {r.table_name: r.row_count for r in result.counts.collect()}


def test_fail_mode_writes_nothing_then_quarantine_loads_once(spark, sf0001, scratch):
    staging = tables.staging(spark, sf0001)
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    with pytest.raises(LoadRejected):
        run_transform(spark, staging, wh, on_error="fail")
    assert all(wh.read(t).count() == 0 for t in ["dim_security", "fact_prices", "fact_news", "fact_economics"])
    first = run_transform(spark, staging, wh, on_error="quarantine")
    c1 = counts(first)
    assert c1["dim_date"] == 4018 and c1["fact_prices"] > 0
    before = {r.id: r.change_percent for r in wh.read("fact_economics").collect()}
    second = run_transform(spark, staging, wh, on_error="quarantine")
    assert counts(second) == c1 and set(second.appended.values()) == {0}
    assert {r.id: r.change_percent for r in wh.read("fact_economics").collect()} == before
    grain = wh.read("fact_prices").groupBy("date_key", "security_key").count().filter("count > 1")
    assert grain.count() == 0


class Stop(RuntimeError):
    pass


def test_retry_after_a_stop_finishes_without_duplicates(spark, sf0001, scratch):
    staging = tables.staging(spark, sf0001)
    reference = counts(run_transform(spark, staging, Warehouse(spark, os.path.join(scratch, "ref")),
                                     on_error="quarantine"))
    wh = Warehouse(spark, os.path.join(scratch, "wh"))

    def stop(table):
        if table == "fact_prices":
            raise Stop(table)

    with pytest.raises(Stop):
        run_transform(spark, staging, wh, on_error="quarantine", after_write=stop)
    assert all(wh.read(t).isEmpty() for t in schemas.WAREHOUSE)  # readers see none of the stopped load
    assert counts(run_transform(spark, staging, wh, on_error="quarantine")) == reference
    assert wh.read("fact_news").groupBy("staged_id").count().filter("count > 1").count() == 0
    assert wh.read("fact_news").select("article_id").distinct().count() == reference["fact_news"]


def test_incremental_runs_number_new_symbols_after_old_ones(spark, sf0001, scratch):
    staging = tables.staging(spark, sf0001)
    cutoff = dt.datetime(2024, 1, 19)
    early = {k: v.filter(F.col("created_at") < wall_clock(cutoff)) for k, v in staging.items()}
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    run_transform(spark, early, wh, on_error="quarantine", feeds=("prices",))
    run1 = {r.symbol: r.security_key for r in wh.read("dim_security").collect()}
    run_transform(spark, staging, wh, on_error="quarantine", feeds=("prices",))
    run2 = {r.symbol: r.security_key for r in wh.read("dim_security").collect()}
    assert {s: run2[s] for s in run1} == run1
    new = sorted(s for s in run2 if s not in run1)
    assert [run2[s] for s in new] == list(range(len(run1) + 1, len(run1) + 1 + len(new)))
    all_keys = cleaning.clean_prices(staging["raw_stock_prices"]).select("symbol", "trade_date").distinct().count()
    assert wh.read("fact_prices").count() == all_keys


def _hours(df):
    return {r.h for r in df.select(F.date_trunc("hour", "created_at").alias("h")).collect()}


def test_hourly_news_replay_equals_a_loop_over_hours(spark, sf0001):
    raw_news = tables.read_table(spark, sf0001, "raw_news_articles").filter(F.col("created_at") < "2023-10-01")
    raw_prices = tables.read_table(spark, sf0001, "raw_stock_prices").filter(F.col("created_at") < "2023-10-01")
    dim = dimensions.security_members(raw_prices)
    hours = sorted(_hours(raw_news) | _hours(raw_prices))
    loaded = None
    for h in hours:
        upto = F.date_trunc("hour", "created_at") <= F.lit(h)
        delta = facts.news_delta(
            cleaning.clean_news(raw_news.filter(upto), raw_prices.filter(upto)), dim, existing=loaded
        ).select("staged_id", "url").checkpoint(eager=True)
        loaded = delta if loaded is None else loaded.unionByName(delta).checkpoint(eager=True)
    want = sorted(r.staged_id for r in loaded.collect())
    got = sorted(r.staged_id for r in replay.replay_news_hourly(raw_news, raw_prices, dim).collect())
    assert got == want


class StopInBatch(RuntimeError):
    pass


def test_rows_committed_late_load_in_the_next_run(spark, scratch):
    from tests.test_golden import news, prices

    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    # Invented staging: the second batch is committed after the first run, but stamped before it.
    bar = lambda i, symbol, at: prices(spark, [(i, symbol, "2024-01-02", "1.00", "1")]).withColumn("created_at", wall_clock(at))
    hit = lambda i, symbol, at: news(spark, [(i, symbol, f"https://news.example/{i}", "2024-01-01T10:00:00Z", at)])
    econ = tables.read_table(spark, os.environ["TEST_DATA_DIR"] + "/sf0.001", "raw_econ_data").limit(0)
    value = lambda i, series, at: spark.createDataFrame(
        [(i, series, "2024-01-01", "1.5", series, at)], "id long, series_id string, series_date string, series_value string, series_name string, created_at timestamp_ntz"
    ).select(*econ.columns)
    first = {"raw_stock_prices": bar(1, "AAPL", t2), "raw_news_articles": hit(1, "AAPL", t2), "raw_econ_data": value(1, "GDP", t2)}
    both = {"raw_stock_prices": first["raw_stock_prices"].unionByName(bar(2, "XYZ", t1)),
            "raw_news_articles": first["raw_news_articles"].unionByName(hit(2, "XYZ", t1)),
            "raw_econ_data": first["raw_econ_data"].unionByName(value(2, "LATE", t1))}
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    run_transform(spark, first, wh, on_error="quarantine")
    run_transform(spark, both, wh, on_error="quarantine")
    assert {r.symbol for r in wh.read("fact_prices").collect()} == {r.symbol for r in wh.read("dim_security").collect()} == {"AAPL", "XYZ"}
    assert sorted(r.staged_id for r in wh.read("fact_news").collect()) == [1, 2]
    assert {r.series_id for r in wh.read("fact_economics").collect()} == {"GDP", "LATE"}


def test_conflicting_rows_are_stored_once_with_the_kept_row(spark, scratch):
    from tests.test_golden import prices

    # Invented staging: row 2 revises the close of row 1, row 3 repeats it, row 5 retitles the series of row 4.
    at = dt.datetime(2024, 1, 3)
    bars = prices(spark, [(i, "AAPL", "2024-01-02", close, "1") for i, close in [(1, "5.00"), (2, "5.01"), (3, "5.0000")]])
    econ = spark.createDataFrame(
        [(4, "GDP", "2024-01-01", "1.5", "Output", at), (5, "GDP", "2024-01-01", "1.7", None, at)],
        "id long, series_id string, series_date string, series_value string, series_name string, created_at timestamp_ntz")
    staging = {"raw_stock_prices": bars.withColumn("created_at", wall_clock(at)), "raw_econ_data": econ,
               "raw_news_articles": None}
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    for _ in range(2):
        run_transform(spark, staging, wh, on_error="quarantine", feeds=("prices", "economics"))
        stored = wh.read_side("conflicts", schemas.CONFLICTS).select("table_name", "id", "kept_id")
        assert sorted(map(tuple, stored.collect())) == [
            ("dim_economic_indicator", 5, 4), ("fact_economics", 5, 4), ("fact_prices", 2, 1)]


def test_fail_mode_writes_nothing_when_a_change_is_too_large(spark, scratch):
    t = dt.datetime(2024, 1, 1)
    given = {k: v.limit(0) for k, v in tables.staging(spark, os.environ["TEST_DATA_DIR"] + "/sf0.001").items()}
    rows = [(1, "GDP", "2024-01-01", "0.001", "GDP", t), (2, "GDP", "2024-02-01", "900", "GDP", t)]
    econ = spark.createDataFrame(rows, "id long, series_id string, series_date string, series_value string, series_name string, created_at timestamp_ntz")
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    with pytest.raises(LoadRejected):
        run_transform(spark, given | {"raw_econ_data": econ.select(*given["raw_econ_data"].columns)}, wh, on_error="fail")
    assert wh.read("fact_economics").isEmpty() and wh.read("dim_economic_indicator").isEmpty()


def test_waiting_news_loads_when_its_symbol_arrives_in_a_prices_only_run(spark, scratch):
    from tests.test_golden import news, prices

    t1, t2, t3 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 3)
    # Invented staging: a hit for XYZ waits until XYZ prices are staged by a later fetch.
    hits = news(spark, [(1, "XYZ", "https://news.example/x", "2024-01-01T10:00:00Z", t1),
                        (2, "AAPL", "https://news.example/a", "2024-01-01T10:00:00Z", t1)])
    bars_1 = prices(spark, [(1, "AAPL", "2024-01-02", "1.00", "1")]).withColumn("created_at", wall_clock(t1))
    bars_2 = prices(spark, [(2, "XYZ", "2024-01-02", "1.00", "1")]).withColumn("created_at", wall_clock(t2))
    empty_econ = tables.read_table(spark, os.environ["TEST_DATA_DIR"] + "/sf0.001", "raw_econ_data").limit(0)
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    first = {"raw_stock_prices": bars_1, "raw_news_articles": hits, "raw_econ_data": empty_econ}
    run_transform(spark, first, wh, on_error="quarantine", run_ts=t1)
    later = dict(first, raw_stock_prices=bars_1.unionByName(bars_2))
    run_transform(spark, later, wh, on_error="quarantine", feeds=("prices",), run_ts=t2)
    run_transform(spark, later, wh, on_error="quarantine", feeds=("news",), run_ts=t3)
    assert sorted(r.staged_id for r in wh.read("fact_news").collect()) == [1, 2]
