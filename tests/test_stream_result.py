"""The streamed load ends with the keys the flattened responses call for, however it is batched."""

from __future__ import annotations

from pyspark.sql import functions as F

from marketstar import reports, tables
from marketstar.operators import cleaning
from marketstar.sources import responses as landed


def test_stream_load_distinct_keys(spark, sf0001):
    r = tables.read_table(spark, sf0001, "responses")
    t = landed.triage_responses(r)
    prices = landed.ingest_prices(t)
    news = landed.ingest_news(t).filter("title is not null and url is not null")
    obs = landed.ingest_observations(t, landed.ingest_series_titles(r))
    stamp = F.lit("2030-01-01 00:00:00").cast("timestamp_ntz").alias("created_at")
    ident = F.monotonically_increasing_id().alias("id")
    raw_p = prices.select(ident, "symbol", "trade_date", "open_price", "high_price", "low_price", "close_price",
                          "volume", stamp)
    raw_n = news.select(ident, "symbol_searched", "title", "description", "url", "source_name", "published_at", stamp)
    raw_o = obs.select(ident, "series_id", "series_date", "series_value", "series_name", stamp)
    want = {
        "dim_date": 4018,
        "dim_security": prices.select("symbol").distinct().count(),
        "dim_economic_indicator": obs.select("series_id").distinct().count(),
        "fact_prices": cleaning.clean_prices(raw_p).select("symbol", "trade_date").distinct().count(),
        "fact_economics": cleaning.clean_observations(raw_o).select("series_id", "series_date").distinct().count(),
        "fact_news": cleaning.clean_news(raw_n, raw_p).select("url").distinct().count(),
    }
    got = {row.table_name: row.distinct_keys for row in reports.stream_load(spark, sf0001).collect()}
    assert got == want


def test_a_folder_of_files_streams_like_a_single_file(spark, sf0001, scratch):
    table = spark.read.parquet(f"{sf0001}/responses.parquet")
    table.repartition(3).write.parquet(f"{scratch}/responses.parquet")
    rows = lambda folder: sorted(map(tuple, reports.stream_staging(spark, folder).collect()))
    assert rows(scratch) == rows(sf0001) and any(n > 0 for _, n in rows(scratch))
