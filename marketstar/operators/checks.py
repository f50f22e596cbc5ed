"""Integrity checks that Parquet does not enforce: required columns, unique keys, foreign keys.

Each check returns the offending rows (or per-column counts), so a load can
inspect them before it writes and a report can show them. Every check is one
aggregation or one anti-join; none collects data to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketstar.operators.cleaning import VERSION_COLUMNS

#: Columns the schema marks required, per table.
REQUIRED_COLUMNS = {
    "raw_stock_prices": ["symbol", "trade_date"],
    "raw_news_articles": ["symbol_searched", "title", "url"],
    "raw_econ_data": ["series_id", "series_date"],
    "fact_prices": ["date_key", "security_key"],
    "fact_news": ["article_id", "date_key", "security_key", "title", "url"],
    "fact_economics": ["date_key", "indicator_key"],
}


def null_counts(table_name: str, df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(table_name, column_name, null_rows) for ``columns`` of one table, in one pass."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
    stacked = counts.selectExpr(f"stack({len(columns)}, {pairs}) as (column_name, null_rows)")
    return stacked.select(F.lit(table_name).alias("table_name"), "column_name", F.col("null_rows").cast("bigint"))


def check_not_null(frames: Mapping[str, DataFrame], required: Mapping[str, Sequence[str]] = REQUIRED_COLUMNS) -> DataFrame:
    """Null counts of every required column of the given tables; 0 where none is null."""
    parts = [null_counts(name, df, required[name]) for name, df in frames.items() if name in required]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _shared_keys(candidates: DataFrame, table_name: str, key_text) -> DataFrame:
    return (
        candidates.groupBy(key_text.alias("key_text"))
        .agg(F.count(F.lit(1)).alias("candidates"))
        .filter(F.col("candidates") >= 2)
        .select(F.lit(table_name).alias("table_name"), "key_text", "candidates")
    )


def _ymd(c: str):
    return F.date_format(F.col(c), "yyyy-MM-dd")


def check_unique(
    clean_prices: DataFrame,
    clean_observations: DataFrame,
    raw_econ: DataFrame,
    staging: Mapping[str, DataFrame],
) -> DataFrame:
    """Keys a strict first load would insert twice, and ids repeated within a staging table.

    Candidates are the distinct typed rows the load inserts; two of them for
    one key would break the key's uniqueness.
    """
    prices = clean_prices.select("symbol", "trade_date", *VERSION_COLUMNS).distinct()
    econ = clean_observations.select("series_id", "series_date", "value").distinct()
    names = raw_econ.select("series_id", "series_name").distinct()
    parts = [
        _shared_keys(prices, "fact_prices", F.concat_ws("|", F.col("symbol"), _ymd("trade_date"))),
        _shared_keys(econ, "fact_economics", F.concat_ws("|", F.col("series_id"), _ymd("series_date"))),
        _shared_keys(names, "dim_economic_indicator", F.col("series_id")),
    ]
    for name, df in staging.items():
        parts.append(_shared_keys(df.select("id"), name, F.col("id").cast("string")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphans(fact: DataFrame, table_name: str, column: str, dim: DataFrame, dim_column: str | None = None) -> DataFrame:
    """Fact rows whose ``column`` has no row in ``dim``, counted per missing key."""
    dim_keys = dim.select(F.col(dim_column or column).alias(column)).distinct()
    missing = fact.select(column).join(dim_keys, column, "left_anti")
    return missing.groupBy(column).agg(F.count(F.lit(1)).alias("orphan_rows")).select(
        F.lit(table_name).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.col(column).cast("bigint").alias("key_value"),
        "orphan_rows",
    )


def check_foreign_keys(
    fact_prices: DataFrame,
    fact_news: DataFrame,
    fact_economics: DataFrame,
    dim_date: DataFrame,
    dim_security: DataFrame,
    dim_indicator: DataFrame,
) -> DataFrame:
    """Orphaned date, security and indicator keys of the three facts."""
    parts = [
        orphans(fact_prices, "fact_prices", "date_key", dim_date),
        orphans(fact_prices, "fact_prices", "security_key", dim_security),
        orphans(fact_news, "fact_news", "date_key", dim_date),
        orphans(fact_news, "fact_news", "security_key", dim_security),
        orphans(fact_economics, "fact_economics", "date_key", dim_date),
        orphans(fact_economics, "fact_economics", "indicator_key", dim_indicator),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_counts(frames: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, row_count) per table, 0 for an empty one: one tagged union, one aggregation."""
    names = list(frames)
    any_frame = next(iter(frames.values()))
    seed = any_frame.sparkSession.range(1).select(
        F.explode(F.array(*[F.lit(n) for n in names])).alias("table_name"), F.lit(0).alias("n")
    )
    tagged = seed
    for name, df in frames.items():
        tagged = tagged.unionByName(df.select(F.lit(name).alias("table_name"), F.lit(1).alias("n")))
    return tagged.groupBy("table_name").agg(F.sum("n").cast("bigint").alias("row_count"))


def reject_summary(price_rejects: DataFrame, observation_rejects: DataFrame, triage: DataFrame) -> DataFrame:
    """Rejected rows per source and reason."""
    parts = [
        price_rejects.select(F.lit("raw_stock_prices").alias("source"), "reason"),
        observation_rejects.select(F.lit("raw_econ_data").alias("source"), "reason"),
        triage.filter(F.col("status") != "ok").select(F.lit("responses").alias("source"), F.col("status").alias("reason")),
    ]
    tagged = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return tagged.groupBy("source", "reason").agg(F.count(F.lit(1)).alias("rows"))
