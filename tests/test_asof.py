"""Lookups by time, row outcomes and monitoring against loops over the collected rows."""

from __future__ import annotations

import datetime as dt
import statistics
from collections import Counter, defaultdict
from decimal import ROUND_HALF_EVEN, Decimal

import pytest
from pyspark.sql import functions as F

from marketstar import reports, tables
from marketstar.operators import latency
from marketstar.reports import FirstLoad


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    from tests.conftest import data_root

    return f"{data_root()}/{request.param}"


@pytest.fixture(scope="module")
def loaded(spark, folder):
    """Typed rows and changes of the folder, collected once."""
    w = FirstLoad.of_folder(spark, folder)
    moves = {(r.symbol, r.full_date): r.price_change for r in reports.daily_price_changes(spark, folder).collect()}
    return {"bars": [(r.symbol, r.full_date) for r in w.symbol_bars.collect()], "observations": w.clean_observations.collect(),
            "news": w.clean_news.collect(), "prices": w.clean_prices.collect(), "moves": moves}


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def first_after(days, day):
    return min((d for d in days if d >= day), default=None)


def test_indicators_as_known(spark, folder, loaded):
    series = defaultdict(list)
    for r in loaded["observations"]:
        series[r.series_id].append((r.series_date, r.created_at, r.id, r.value))
    want = []
    for day in {d for _, d in loaded["bars"]}:
        for name, known in series.items():
            seen = [x for x in known if x[1] < dt.datetime.combine(day, dt.time())]
            if seen:
                date, at, _, value = max(seen)
                want.append((day, name, date, value, at))
    assert rows(reports.indicators_as_known(spark, folder)) == sorted(want, key=repr)


def test_news_price_reaction(spark, folder, loaded):
    days, urls = defaultdict(set), defaultdict(set)
    for symbol, day in loaded["bars"]:
        days[symbol].add(day)
    for r in loaded["news"]:
        urls[r.symbol_searched, r.published_date].add(r.url)
    want = []
    for (symbol, day), found in urls.items():
        session = first_after(days[symbol], day)
        want.append((symbol, day, len(found), session, loaded["moves"].get((symbol, session))))
    assert rows(reports.news_price_reaction(spark, folder)) == sorted(want, key=repr)


def released(observations):
    first, begun = {}, {}
    for r in observations:
        key = (r.series_id, r.series_date)
        first[key] = min(first.get(key, r.created_at), r.created_at)
        begun[r.series_id] = min(begun.get(r.series_id, r.created_at), r.created_at)
    known = defaultdict(lambda: dt.date.min)
    for r in observations:
        if r.created_at == begun[r.series_id]:
            known[r.series_id] = max(known[r.series_id], r.series_date)
    return first, {k: at for k, at in first.items() if k[1] > known[k[0]]}


def test_release_lag_and_market_reaction(spark, folder, loaded):
    first, new = released(loaded["observations"])
    want = []
    for name in {s for s, _ in first}:
        lags = sorted((at.date() - day).days for (s, day), at in new.items() if s == name)
        summary = (lags[0], float(statistics.median(lags)), lags[-1]) if lags else (None, None, None)
        want.append((name, sum(s == name for s, _ in first), len(lags), *summary))
    assert rows(reports.indicator_release_lag(spark, folder)) == sorted(want, key=repr)

    moves = defaultdict(list)
    for (_, day), move in loaded["moves"].items():
        moves[day].append(move)
    sessions = {d for _, d in loaded["bars"]}
    got = reports.release_market_reaction(spark, folder).collect()
    assert {(r.series_id, r.series_date): r.released_at for r in got} == new and len(got) == len(new)
    for r in got:
        session = first_after(sessions, r.released_at.date())
        found = moves.get(session, [])
        mean = (sum(found) / len(found)).quantize(Decimal("0.01"), ROUND_HALF_EVEN) if found else None
        assert (r.session_date, r.securities, r.gainers, r.losers, r.market_change) == (
            session, len(found), sum(x > 0 for x in found), sum(x < 0 for x in found), mean)


def test_every_staged_row_has_one_outcome(spark, folder, loaded):
    staging = tables.staging(spark, folder)
    got = defaultdict(dict)
    for r in reports.load_reconciliation(spark, folder).collect():
        got[r.table_name][r.outcome] = r.staged_rows
    assert {t: sum(n.values()) for t, n in got.items()} == {t: df.count() for t, df in staging.items()}
    values = lambda r: (r.open_price, r.high_price, r.low_price, r.close_price, r.volume)
    kept, outcome = {}, Counter()
    for r in sorted(loaded["prices"], key=lambda r: (r.created_at, r.id)):
        old = kept.setdefault((r.symbol, r.trade_date), r)
        outcome["loaded" if old is r else "repeated" if values(old) == values(r) else "conflict"] += 1
    outcome["rejected"] = reports.price_rejects(spark, folder).count()
    assert {k: n for k, n in got["raw_stock_prices"].items() if k != "dropped"} == {k: n for k, n in outcome.items() if n}
    waiting = reports.news_waiting_for_symbol(spark, folder).count()
    assert (got["raw_news_articles"]["loaded"], got["raw_news_articles"].get("waiting", 0)) == (len(loaded["news"]), waiting)

    versions = defaultdict(lambda: defaultdict(list))
    for r in loaded["prices"]:
        versions[r.symbol, r.trade_date][values(r)].append((r.created_at, r.id))
    want = []
    for key, found in versions.items():
        first = min(found, key=lambda v: min(found[v]))
        newest = max(max(at) for at in found.values())
        want += [(*key, *first, *v, min(at)[1], min(at)[0], max(at)[0], len(at), max(at) == newest) for v, at in found.items() if v != first]
    assert rows(reports.price_revisions(spark, folder)) == sorted(want, key=repr)


def test_period_bars_sum_to_the_same_totals(spark, folder, loaded):
    got = reports.period_bars(spark, folder)
    by = {p: {r.symbol: (r.n, r.v) for r in got.where(F.col("period") == p).groupBy("symbol").agg(F.sum("sessions").alias("n"), F.sum("volume").alias("v")).collect()} for p in ("week", "month")}
    assert by["week"] == by["month"] and sum(n for n, _ in by["week"].values()) == len(loaded["bars"])
    symbol, day = max(loaded["bars"], key=lambda b: (b[1], b[0]))
    first = {}
    for r in sorted(loaded["prices"], key=lambda r: (r.created_at, r.id)):
        if r.symbol == symbol:
            first.setdefault(r.trade_date, r)
    week = sorted((r for d, r in first.items() if day - dt.timedelta(day.weekday()) <= d <= day), key=lambda r: r.trade_date)
    bar = got.where((F.col("symbol") == symbol) & (F.col("period") == "week")).orderBy(F.desc("period_start")).first()
    assert (bar.open_price, bar.close_price, bar.sessions) == (week[0].open_price, week[-1].close_price, len(week))
    assert bar.high_price == max((r.high_price for r in week if r.high_price is not None), default=None)


def test_monitoring_counts_each_request_once(spark, folder):
    log = {r.request_id: r for r in tables.read_table(spark, folder, "request_log").collect()}
    want = defaultdict(lambda: [0, 0, 0])
    for r in log.values():
        n = want[r.endpoint, r.requested_at.replace(minute=0, second=0, microsecond=0)]
        n[0] += 1
        n[1] += r.http_status is None or r.http_status >= 400
        n[2] += r.elapsed_ms is not None and r.elapsed_ms > 1000
    expected = [(*k, n, n / 3600, bad, bad / n, slow) for k, (n, bad, slow) in want.items()]
    assert rows(reports.endpoint_monitoring(spark, folder)) == sorted(expected, key=repr)


def test_medians_by_counts(spark):
    # Two far middle values, one hot value, a single sample and times of zero.
    times = {"far": [1.0, 2.0, 30_000.0, 90_000.0], "hot": [5.5] * 90 + [1.0] * 20 + [700.0] * 30, "one": [0.0], "odd": [3.0, 0.0, 9.25], "close": [10.0, 10.001, 10.002, 10.003]}
    df = spark.createDataFrame([(e, x) for e, found in times.items() for x in found], "endpoint string, elapsed_ms double").repartition(4)
    got = {r.endpoint: r.median_ms for r in latency.exact_medians(df).collect()}
    assert got == {e: statistics.median(found) for e, found in times.items()}
