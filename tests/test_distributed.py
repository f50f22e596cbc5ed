"""Distributed algorithms against brute force on small invented inputs, hot groups included."""

from __future__ import annotations

import datetime as dt
import random
import statistics

from marketstar.operators import latency
from marketstar.operators.ranking import dense_keys, numbered


def test_numbered_matches_row_number_with_a_hot_group(spark):
    rng = random.Random(7)
    rows = [("hot" if rng.random() < 0.6 else f"g{rng.randint(0, 9)}", rng.randint(0, 50)) for _ in range(3000)]
    df = spark.createDataFrame(rows, "g string, v int").repartition(5)
    got = numbered(df, ["v"], group=["g"], name="n", partitions=7)
    by_group: dict[str, list[tuple[int, int]]] = {}
    for r in got.collect():
        by_group.setdefault(r.g, []).append((r.n, r.v))
    for g, pairs in by_group.items():
        pairs.sort()
        assert [n for n, _ in pairs] == list(range(1, len(pairs) + 1)), g
        assert [v for _, v in pairs] == sorted(v for _, v in pairs), g
    assert sum(len(p) for p in by_group.values()) == len(rows)


def test_dense_keys_start_after_offset(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("c",), ("a",)], "s string")
    keys = {r.s: r.k for r in dense_keys(df, "s", "k", start=10).collect()}
    assert keys == {"a": 11, "b": 12, "c": 13}


def _log(spark, rows):
    """rows: (request_id, endpoint, status, elapsed) — an invented request log."""
    ts = dt.datetime(2024, 1, 1)
    return spark.createDataFrame(
        [(i, e, s, x, ts) for i, e, s, x in rows],
        "request_id bigint, endpoint string, http_status int, elapsed_ms double, requested_at timestamp_ntz",
    )


def test_latency_stats_against_python_statistics(spark):
    rng = random.Random(3)
    rows = [(i, "/" if i % 3 else "/health", 200, round(rng.uniform(1, 500), 3)) for i in range(1, 400)]
    rows += [(1, "/", 200, rows[0][3]), (400, "/", 500, 9999.0), (401, "/", None, None), (402, "/one", 200, 5.0)]
    rows += [(403, "/zero", 200, 0.0)]
    got = {r.endpoint: r for r in latency.latency_stats(_log(spark, rows)).collect()}
    seen = {}
    for i, e, s, x in rows:
        if s == 200 and x is not None:
            seen[i] = (e, x)
    for endpoint in ["/", "/health"]:
        values = [x for e, x in seen.values() if e == endpoint]
        r = got[endpoint]
        assert r.samples == len(values)
        assert r.median_ms == statistics.median(values)
        assert abs(r.stdev_ms - statistics.stdev(values)) < 1e-9
        assert abs(r.mean_ms - statistics.fmean(values)) < 1e-9
    assert got["/one"].stdev_ms == 0 and got["/one"].median_ms == 5.0
    assert got["/zero"].spread_pct is None


def test_approximate_quantiles_meet_the_rank_error_bound(spark):
    rng = random.Random(11)
    rows = [(i, "/", 200, rng.expovariate(1 / 200)) for i in range(1, 5001)]
    r = latency.latency_stats_approx(_log(spark, rows)).first()
    values = sorted(x for _, _, _, x in rows)
    n = len(values)
    for q, got in [(0.5, r.p50_ms), (0.9, r.p90_ms), (0.99, r.p99_ms)]:
        ranks = [k + 1 for k, v in enumerate(values) if v == got]
        assert ranks and min(abs(k / n - q) for k in ranks) <= 0.01


def test_top_two_per_symbol_plans_a_group_limit(spark):
    from marketstar.operators.market import last_two

    df = spark.createDataFrame(
        [("A", dt.date(2024, 1, d), None, 20240100 + d, None) for d in range(1, 20)],
        "symbol string, full_date date, security_key int, date_key int, close_price decimal(10,2)",
    )
    plan = last_two(df)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    assert last_two(df).first().b2.full_date == dt.date(2024, 1, 18)


def test_dense_keys_number_repeated_values_in_order(spark):
    df = spark.createDataFrame([(f"s{i % 97:03d}",) for i in range(500)], "s string")
    assert {r.s: r.k for r in dense_keys(df, "s", "k", start=3).collect()} == {f"s{i:03d}": i + 4 for i in range(97)}
