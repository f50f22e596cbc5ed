"""Physical plans: partition pruning, broadcast of the calendar, no Python in the hot path."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from marketstar import reports, tables
from marketstar.operators import cleaning, facts, market, panels
from marketstar.plans.transform import materialize, run_transform
from marketstar.sources.warehouse import Warehouse


def plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_stored_fact_plans(spark, sf0001, scratch):
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    run_transform(spark, tables.staging(spark, sf0001), wh, on_error="quarantine")
    history = panels.price_history(wh.read("fact_prices"), wh.read("dim_security"), dt.date(2024, 2, 5))
    text = history._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month_key" in text and "202401" in text
    wide = facts.star_prices(wh.read("fact_prices"), wh.read("dim_date"), wh.read("dim_security"))
    assert "BroadcastHashJoin" in plan(wide)
    breadth = market.market_breadth(market.day_changes(market.bars(wh.read("fact_prices"))))
    text = plan(breadth)
    assert "PythonUDF" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "WindowGroupLimit" in text and "Partial" in text
    # The top-2 pass feeds both the day's change and the latest-session scalar: no self-join.
    assert "SortMergeJoin" not in text and "BroadcastHashJoin" not in text


def test_staging_scan_prunes_columns(spark, sf0001):
    df = reports.clean_news(spark, sf0001)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<symbol:string>" in text


def test_stored_steps_are_files_whose_size_joins_know(spark):
    """A small stored step is sent to the tasks that hold a large table, which stays where it is."""
    few = materialize(spark.range(1000).select((F.col("id") % 7).alias("k")).distinct())
    assert few.inputFiles() and few.count() == 7
    plan = spark.range(10**9).select((F.col("id") % 9).alias("k")).join(few, "k")._jdf.queryExecution().sparkPlan().toString()
    assert "BroadcastHashJoin" in plan


def test_contradicting_rows_take_the_first_versions_that_are_given(spark):
    rows = spark.createDataFrame([(1, "a", 5, 0), (2, "a", 5, 1), (3, "a", 6, 2), (4, "b", 1, 3), (5, None, 1, 4), (6, None, 2, 5)], "id int, k string, v int, created_at int")
    first = materialize(cleaning.first_versions(rows, ["k"], ["v"]))
    found = cleaning.contradicting_rows(rows, ["k"], ["v"], first)
    assert "Aggregate" not in found._jdf.queryExecution().sparkPlan().toString()
    assert [tuple(r) for r in found.collect()] == [tuple(r) for r in cleaning.contradicting_rows(rows, ["k"], ["v"]).collect()] == [("a", 3, 1)]
