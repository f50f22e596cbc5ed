"""Each query with independent SQL agrees with it, row for row, on the sf0.01 and odd tables."""

from __future__ import annotations

import pytest

from marketstar import reports
from marketstar.oracles import oracle_queries
from tests.compare import duckdb_rows, normalised, spark_rows

TABLES = ["raw_stock_prices", "raw_news_articles", "raw_econ_data", "responses", "request_log"]
ORACLES = oracle_queries()


@pytest.mark.parametrize("name", sorted(ORACLES))
@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_query_matches_sql(spark, request, folder_name, name):
    folder = request.getfixturevalue(folder_name)
    got = spark_rows(getattr(reports, name)(spark, folder))
    want = duckdb_rows(folder, ORACLES[name], TABLES)
    g, w = normalised(got), normalised(want)
    assert g == w, f"{name}: only in spark {list((g - w).items())[:3]}; only in sql {list((w - g).items())[:3]}"
