"""Merge securities that were loaded under several spellings of one symbol."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketstar.operators import dimensions
from marketstar.operators.facts import grain_id
from marketstar.sources.warehouse import Load, Warehouse


def proper_symbol(symbol: Column) -> Column:
    """A symbol without spaces around it and with a to z in upper case."""
    return F.translate(F.trim(symbol), ascii_lowercase, ascii_uppercase)


def _move(load: Load, table: str, spellings: DataFrame, moved: DataFrame) -> None:
    """Replace a fact's rows of these spellings by ``moved``. Months without such rows keep their files."""
    stored = load.read(table)
    months = [r.month_key for r in stored.join(spellings, "security_key", "left_semi").select("month_key").distinct().collect()]
    if months:
        others = stored.where(F.col("month_key").isin(months)).join(spellings, "security_key", "left_anti")
        load.replace_months(table, others.unionByName(moved.select(*stored.columns)), months)


def merge_symbol_spellings(warehouse: Warehouse, run_ts=None) -> DataFrame:
    """Leave one security per proper symbol; one row per other spelling, with what became of its facts.

    A proper symbol without a security gets one, with a new key; all other keys
    stay. Where several spellings have a bar on one day, that of the proper one
    is kept, else that of the first in binary order. No article is removed.
    Readers see the repair at once, and a second one changes nothing, unless
    later loads brought such spellings again.
    """
    load = warehouse.begin()
    securities, prices, news = load.read("dim_security"), load.read("fact_prices"), load.read("fact_news")
    other = securities.select("security_key", "symbol", proper_symbol(F.col("symbol")).alias("proper_symbol")).where("symbol != proper_symbol")
    created = dimensions.security_members(other.select(F.col("proper_symbol").alias("symbol")), securities, run_ts=run_ts).checkpoint()
    merged = securities.unionByName(created.select(*securities.columns)).join(other, "security_key", "left_anti")
    target = merged.select(F.col("symbol").alias("proper_symbol"), F.col("security_key").alias("proper_key"))
    spellings = other.join(target, "proper_symbol").checkpoint()

    renamed = lambda fact: fact.join(spellings.drop("symbol"), "security_key").withColumnRenamed("symbol", "spelling")
    held = prices.select(F.col("security_key").alias("proper_key"), "date_key", F.lit(True).alias("taken"))
    first = F.row_number().over(Window.partitionBy("proper_key", "date_key").orderBy("spelling")) == 1
    bars = renamed(prices).join(held, ["proper_key", "date_key"], "left").withColumn("stays", F.col("taken").isNull() & first).checkpoint()
    articles = renamed(news).checkpoint()
    as_proper = lambda rows: rows.withColumn("security_key", F.col("proper_key")).withColumn("symbol", F.col("proper_symbol"))

    if not spellings.isEmpty():
        _move(load, "fact_prices", spellings, as_proper(bars.where("stays")).withColumn("id", grain_id("security_key")))
        _move(load, "fact_news", spellings, as_proper(articles))
        load.replace("dim_security", merged)
        load.commit()
    counts = bars.groupBy("security_key").agg(F.count_if("stays").alias("moved_bars"), F.count_if(~F.col("stays")).alias("removed_bars"))
    moved = articles.groupBy("security_key").agg(F.count(F.lit(1)).alias("moved_articles"))
    report = spellings.join(counts, "security_key", "left").join(moved, "security_key", "left")
    return report.select("symbol", "proper_symbol", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("moved_bars", "removed_bars", "moved_articles")])
