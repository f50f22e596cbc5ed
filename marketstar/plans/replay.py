"""Replay of the hourly schedule for news: what the warehouse holds after one load per staging hour.

News has a closed form, so no loop over hours is needed. A staged hit becomes
loadable in the hour it was staged or, if later, the first hour its symbol has
staged prices. A url loads in the first hour any of its hits is loadable, with
every hit loadable by then, and never again. So a hit loads exactly when its
own loadable hour equals the earliest loadable hour of its url: one grouped
minimum per url and a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketstar.operators import cleaning, facts


def _hour(c: str) -> F.Column:
    return F.date_trunc("hour", F.col(c))


def replay_news_hourly(raw_news: DataFrame, raw_prices: DataFrame, dim_security: DataFrame) -> DataFrame:
    """fact_news after one load per staging hour of news and prices."""
    accepted = cleaning.clean_news(raw_news, raw_prices)
    priced_from = raw_prices.groupBy(F.col("symbol").alias("symbol_searched")).agg(
        F.min(_hour("created_at")).alias("priced_hour")
    )
    loadable = accepted.join(priced_from, "symbol_searched").withColumn(
        "load_hour", F.greatest(_hour("created_at"), F.col("priced_hour"))
    )
    first = loadable.groupBy("url").agg(F.min("load_hour").alias("first_hour"))
    loaded = loadable.join(first, "url").filter(F.col("load_hour") == F.col("first_hour"))
    return facts.news_delta(loaded.drop("priced_hour", "load_hour", "first_hour"), dim_security)
