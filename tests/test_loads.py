"""Loads over several runs: what is read, what readers see, which files are rewritten, and caller lookups."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marketstar import reports, schemas, tables
from marketstar.functions.parsing import wall_clock
from marketstar.plans.transform import FEED_TABLES, run_transform
from marketstar.sources import batches
from marketstar.sources import responses as landed
from marketstar.sources.warehouse import VersionConflict, Warehouse

ECON = "id long, series_id string, series_date string, series_value string, series_name string, created_at timestamp_ntz"


def by_table(df):
    return {r.table_name: tuple(r)[1:] for r in df.collect()}


def counts_of(spark, staging, scratch, name):
    return {t: n for t, (n,) in by_table(run_transform(spark, staging, Warehouse(spark, f"{scratch}/{name}"), on_error="quarantine").counts).items()}


@pytest.fixture(scope="module")
def expected(spark, sf0001, tmp_path_factory):
    """Counts of whole first loads: over all staging, and over each first run's rows; and the news of all runs."""
    staging, scratch = tables.staging(spark, sf0001), str(tmp_path_factory.mktemp("loads"))
    on = {"early": F.col("created_at") < wall_clock(reports.SECOND_RUN_FROM), "on_time": F.col("created_at") >= wall_clock(reports.COMMITTED_LATE_BEFORE)}
    out = {"all": counts_of(spark, staging, scratch, "all")}
    accepted = reports.clean_news(spark, sf0001).select("id", "url").collect()
    for name, seen in on.items():
        part = {t: df.where(seen) for t, df in staging.items()}
        out[name] = counts_of(spark, part, scratch, name)
        urls = {r.url for r in reports.FirstLoad(spark, part).clean_news.collect()}
        out[f"news after {name}"] = out[name]["fact_news"] + sum(r.url not in urls for r in accepted)
    return out


def test_readers_see_all_of_a_load_or_none(spark, sf0001, expected):
    got = by_table(reports.all_or_nothing_load(spark, sf0001))
    after = expected["all"] | {"fact_news": expected["news after early"]}
    assert got == {t: (n, n, n, after[t]) for t, n in expected["early"].items()}


def test_a_strict_load_changes_nothing_and_late_rows_load(spark, sf0001, expected):
    got = by_table(reports.failed_load_recovery(spark, sf0001))
    after = expected["all"] | {"fact_news": expected["news after on_time"]}
    assert got == {t: (n, n, after[t]) for t, n in expected["on_time"].items()}


def test_a_run_reads_only_new_batches(spark, sf0001, scratch):
    staging = tables.staging(spark, sf0001)
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    first = {t: df.where(F.col("created_at") < wall_clock(reports.SECOND_RUN_FROM)) for t, df in staging.items()}
    run_transform(spark, first, wh, on_error="quarantine")
    log = wh.read_side(batches.LOADED_BATCHES, batches.SCHEMA)
    for table in FEED_TABLES.values():
        new = batches.unloaded_batches(staging[table], table, log)
        assert batches.rows_of(staging[table], new).count() == staging[table].count() - first[table].count()
        # A batch that gained a row is read again.
        grown = first[table].unionByName(first[table].limit(1).withColumn("id", F.lit(-1).cast("long")))
        assert batches.unloaded_batches(grown, table, log).count() == 1
        assert batches.rows_of(first[table], batches.unloaded_batches(first[table], table, log)).isEmpty()


def econ(spark, rows):
    return {"raw_econ_data": spark.createDataFrame([(i, "GDP", day, value, "GDP", at) for i, day, value, at in rows], ECON)}


def test_only_months_with_changed_rows_are_rewritten(spark, scratch):
    # Invented values: the third fetch brings a missing month late, which changes the one after it.
    t = [dt.datetime(2024, 6, d) for d in (1, 2, 3)]
    fetched = [(1, "2024-01-01", "10", t[0]), (2, "2024-03-01", "20", t[0]), (3, "2024-04-01", "30", t[1]), (4, "2024-02-01", "16", t[2])]
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    seen = []
    for n in (2, 3, 4):
        run_transform(spark, econ(spark, fetched[:n]), wh, on_error="quarantine", feeds=("economics",))
        seen.append({f.rpartition("=")[2]: f for f in wh.view().folders["fact_economics"]})
    assert {m: f for m, f in seen[1].items() if m != "202404"} == seen[0]
    assert {m for m in seen[1] if seen[1][m] != seen[2][m]} == {"202403"} and len(seen[2]) == 4
    got = {r.date_key: r.change_percent for r in wh.read("fact_economics").collect()}
    assert got == {20240101: 0, 20240201: 60, 20240301: 25, 20240401: 50}


def test_versions(spark, scratch):
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    assert set(wh.create()) == set(schemas.WAREHOUSE) and wh.create() == []
    days = lambda *keys: spark.createDataFrame([(k,) for k in keys], "date_key int").select(
        *[F.col("date_key") if f.name == "date_key" else F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.DIM_DATE.fields])
    for k in (1, 2, 3):
        wh.append("dim_date", days(k))
    reader = wh.view()
    assert wh.compact(most=2) == ["dim_date"] and wh.compact(most=2) == []
    assert len(wh.view().folders["dim_date"]) == 1 and len(reader.folders["dim_date"]) == 3
    slow, fast = wh.begin(), wh.begin()
    slow.replace("dim_date", days(7))
    fast.append("dim_date", days(8))
    fast.commit()
    with pytest.raises(VersionConflict):
        slow.commit()
    keys = lambda view: sorted(r.date_key for r in view.read("dim_date").collect())
    assert keys(wh) == [1, 2, 3, 8] and keys(reader) == [1, 2, 3] and keys(slow) == [7]


def test_sector_breadth_sums_to_the_market(spark, sf0001):
    whole = reports.market_breadth(spark, sf0001).first()
    sectors = {r.sector: r for r in reports.sector_breadth(spark, sf0001).collect()}
    assert set(sectors) == {"Technology", "Communication", "Automobiles", "Unknown"}
    for c in ("total_securities", "gainers", "losers", "unchanged"):
        assert sum(r[c] for r in sectors.values()) == whole[c]
    changes = {r.symbol: r.price_change for r in reports.price_changes(spark, sf0001).collect()}
    tsla, car = changes["TSLA"], sectors["Automobiles"]
    assert (car.total_securities, car.gainers, car.losers) == (1, int(tsla > 0), int(tsla < 0))
    assert abs(car.avg_gain + car.avg_loss - tsla) <= Decimal("0.005001")


def test_series_lookup_fills_what_it_knows(spark, scratch, sf0001):
    # Invented metadata: a later empty response and one that failed don't hide the last usable entry.
    at = dt.datetime(2024, 1, 1)
    body = lambda **entry: '{"seriess": [%s]}' % ", ".join([str(entry).replace("'", '"').replace("None", "null")] if entry else [])
    rows = [(1, "GDP", 200, at, body(units="Old", frequency="Old")), (2, "GDP", 200, at, body(units=" Bil. $ ", frequency=None)),
            (3, "GDP", 200, at + dt.timedelta(1), body()), (4, "GDP", 500, at + dt.timedelta(2), body(units="x")), (5, "NEVER", 200, at, body(units="y"))]
    responses = spark.createDataFrame([(i, "series", key, 1, status, t, text) for i, key, status, t, text in rows], landed_schema())
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    staged = econ(spark, [(1, "2024-01-01", "1", at)])["raw_econ_data"].unionByName(spark.createDataFrame([(2, "OTHER", "2024-01-01", "1", "O", at)], ECON))
    run_transform(spark, {"raw_econ_data": staged}, wh, on_error="quarantine", feeds=("economics",), series=landed.series_metadata(responses))
    assert {r.series_id: (r.units, r.frequency) for r in wh.read("dim_economic_indicator").collect()} == {
        "GDP": (" Bil. $ ", "Quarterly"), "OTHER": ("Units", "Monthly")}
    plain, given = (df.drop("units", "frequency").collect() for df in (reports.load_dim_indicator(spark, sf0001), reports.indicator_metadata_lookup(spark, sf0001)))
    assert sorted(plain) == sorted(given)


def landed_schema():
    return "response_id long, feed string, request_key string, request_seq int, http_status int, fetched_at timestamp_ntz, body string"


def test_text_after_an_object_is_malformed_even_if_it_closes_the_array(spark):
    bodies = ['{"status":"ok"}]<html>', '{"status":"ok"},{}', '{"status":"ok"}', '{"status":"ok"}]', '[{"status":"ok"}]']
    rows = [(i, "news", "AAPL", 1, 200, dt.datetime(2024, 1, 1), body) for i, body in enumerate(bodies)]
    got = {r.response_id: r.status for r in landed.triage_responses(spark.createDataFrame(rows, landed_schema())).collect()}
    assert got == {0: "malformed", 1: "malformed", 2: "ok", 3: "malformed", 4: "malformed"}
