"""Article feed, backfill plan and source corrections against loops over the collected rows."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marketstar import reports, tables
from marketstar.operators.articles import article_link
from marketstar.operators.backfill import backfill_plan
from marketstar.operators.cleaning import VERSION_COLUMNS
from marketstar.plans.corrections import apply_source_corrections
from marketstar.plans.merging import merge_symbol_spellings
from marketstar.plans.transform import run_transform
from marketstar.reports import FirstLoad
from marketstar.sources.warehouse import Warehouse
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return f"{data_root()}/{request.param}"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def plain_link(url):
    link = url.removeprefix("https://") if url.startswith("https://") else url.removeprefix("http://")
    before, mark, rest = link.partition("?")
    query, sharp, fragment = rest.partition("#")
    left = [p for p in query.split("&") if not p.startswith("utm_")]
    return before + (mark + "&".join(left) if left and mark else "") + sharp + fragment


def test_links_of_one_article(spark):
    # Made-up links.
    urls = ["http://a.b/c", "https://a.b/c?utm_source=x", "a.b/c?", "a.b/c?x=1&utm_a=2&y=3#utm_b", "a.b/c#d?utm_a=1", "a.b?utm_a=1&utm_b=2#e", "a?b?utm_c=1",
            "http://https://a", "HTTP://a", "a?&utm_x=1", "", "a?x=1\n&utm_y=2\n", "a?utm=1&utm_"]
    got = spark.createDataFrame([(u,) for u in urls], "url string").select("url", article_link(F.col("url")).alias("link")).collect()
    assert {r.url: r.link for r in got} == {u: plain_link(u) for u in urls}


def test_news_feed(spark, folder):
    groups = defaultdict(list)
    for r in FirstLoad.of_folder(spark, folder).clean_news.collect():
        groups[plain_link(r.url)].append(r)
    want = []
    for hits in groups.values():
        hits.sort(key=lambda r: (r.created_at, r.id))
        first, last = hits[0], hits[-1]
        want.append((first.url, last.title, last.description, last.source_name, last.published_date,
                     sorted({r.symbol_searched for r in hits}, key=str.encode), first.created_at, len(hits)))
    assert rows(reports.news_feed(spark, folder)) == sorted(want, key=repr)


def plain_plan(symbols, bars, compact=100):
    days = sorted({d for _, d in bars})
    plan = []
    for symbol in symbols:
        held = {d for s, d in bars if s == symbol}
        missing = [i for i, d in enumerate(days) if d not in held and (not held or d > min(held))]
        if missing:
            gaps = sum(i - 1 not in missing for i in missing)
            size = "compact" if missing[0] >= len(days) - compact else "full"
            plan.append((symbol, len(missing), gaps, days[missing[0]], days[missing[-1]], size))
    return sorted(plan, key=repr)


def test_backfill_plan(spark, folder):
    w = FirstLoad.of_folder(spark, folder)
    symbols, bars = [r.symbol for r in w.dim_security.collect()], [(r.symbol, r.full_date) for r in w.symbol_bars.collect()]
    assert rows(reports.backfill_plan(spark, folder)) == plain_plan(symbols, bars)


def test_backfill_plan_of_small_tables(spark):
    day = lambda n: dt.date(2024, 1, n)
    bars = [("A", day(n)) for n in range(1, 10)] + [("B", day(n)) for n in (3, 4, 7)] + [("C", day(9))]
    symbols = spark.createDataFrame([(s,) for s in "ABCD"], "symbol string")
    table = spark.createDataFrame(bars, "symbol string, full_date date")
    assert rows(backfill_plan(symbols, table, compact=5)) == plain_plan("ABCD", bars, 5) == [
        ("B", 4, 2, day(5), day(9), "compact"), ("D", 9, 1, day(1), day(9), "full")]
    assert rows(backfill_plan(symbols, table.limit(0))) == []


def test_source_corrections(spark, folder, scratch):
    staging, wh = tables.staging(spark, folder), Warehouse(spark, os.path.join(scratch, "wh"))
    run_transform(spark, staging, wh, on_error="quarantine", feeds=("prices", "economics"))
    facts = {"fact_prices": ("symbol", VERSION_COLUMNS), "fact_economics": ("series_id", ["value", "change_percent"])}
    stored = lambda: {(t, r[member], dt.datetime.strptime(str(r.date_key), "%Y%m%d").date(), c): r[c]
                      for t, (member, columns) in facts.items() for r in wh.read(t).collect() for c in columns}
    before = stored()
    want = dict(before)
    w = FirstLoad.of_folder(spark, folder)
    for r in sorted(w.clean_prices.collect(), key=lambda r: (r.created_at, r.id)):
        want |= {("fact_prices", r.symbol, r.trade_date, c): r[c] for c in VERSION_COLUMNS if r[c] is not None}
    for r in sorted(w.clean_observations.collect(), key=lambda r: (r.created_at, r.id)):
        want["fact_economics", r.series_id, r.series_date, "value"] = r.value
    report = apply_source_corrections(staging, wh).collect()
    after = stored()
    is_change = lambda k: k[3] == "change_percent"
    assert {k: v for k, v in after.items() if not is_change(k)} == {k: v for k, v in want.items() if not is_change(k)}
    assert {(r.table_name, r.member, r.full_date, r.column_name): (r.loaded_value, r.corrected_value) for r in report} == {
        k: (before[k], v) for k, v in after.items() if v != before[k]}
    assert len(report) == sum(v != before[k] for k, v in after.items()) > 0
    series = defaultdict(list)
    for (table, member, day, column), value in after.items():
        if column == "value" and table == "fact_economics":
            series[member].append((day, value))
    for member, values in series.items():
        values.sort()
        for (_, a), (day, b) in zip(values, values[1:]):
            change = after["fact_economics", member, day, "change_percent"]
            assert change is None or not a or abs(change - (b - a) * 100 / a) <= Decimal("0.00005")
    version = wh.view().version
    assert apply_source_corrections(staging, wh).isEmpty() and wh.view().version == version


def test_merged_spellings(spark, folder, scratch):
    staging, wh = tables.staging(spark, folder), Warehouse(spark, os.path.join(scratch, "wh"))
    # Made-up spellings beside those of the table: one without its proper form, and several with a bar on one day.
    symbols = [r.symbol for r in staging["raw_stock_prices"].select("symbol").distinct().orderBy("symbol").limit(3).collect()]
    extra = [staging["raw_stock_prices"].where(F.col("symbol") == symbols[0]).withColumns({"symbol": F.lit(s), "id": F.col("id") + n * 10**9})
             for n, s in enumerate([" zz.new", "Zz.new ", symbols[0].lower() + " "], 1)]
    for more in extra:
        staging["raw_stock_prices"] = staging["raw_stock_prices"].unionByName(more)
    run_transform(spark, staging, wh, on_error="quarantine", feeds=("prices", "news"))
    proper = lambda s: "".join(c.upper() if "a" <= c <= "z" else c for c in s.strip(" "))
    keys = {r.symbol: r.security_key for r in wh.read("dim_security").collect()}
    bars, articles = defaultdict(dict), defaultdict(int)
    for r in wh.read("fact_prices").collect():
        bars[proper(r.symbol), r.date_key][r.symbol] = r.close_price
    for r in wh.read("fact_news").collect():
        articles[r.symbol] += 1
    stays = {k: min(v, key=lambda s: (s != k[0], s.encode())) for k, v in bars.items()}
    want = []
    for s in keys:
        if s != proper(s):
            of = [k for k, v in bars.items() if s in v]
            moved = sum(stays[k] == s for k in of)
            want.append((s, proper(s), moved, len(of) - moved, articles[s]))
    assert rows(merge_symbol_spellings(wh)) == sorted(want, key=repr) and len(want) >= 3

    after = {r.symbol: r.security_key for r in wh.read("dim_security").collect()}
    assert set(after) == {proper(s) for s in keys} and all(after[s] == k for s, k in keys.items() if s in after)
    assert len(set(after.values())) == len(after)
    stored = wh.read("fact_prices").collect()
    assert {(r.symbol, r.date_key): r.close_price for r in stored} == {k: bars[k][s] for k, s in stays.items()} and len(stored) == len(stays)
    assert all(r.security_key == after[r.symbol] for r in stored) and len({r.id for r in stored}) == len(stored)
    news = wh.read("fact_news").collect()
    assert len(news) == sum(articles.values()) and all(r.security_key == after[r.symbol] for r in news)
    version = wh.view().version
    assert merge_symbol_spellings(wh).isEmpty() and wh.view().version == version
