"""Lookups by time: what was known on a day, and what came next.

Both sides of such a lookup are put into one ordered sequence per symbol or
series, and a running value is carried along it. There is no join on a range. A
sequence is bounded by the calendar, as each side has one row per day at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketstar.functions.arith import percent_change
from marketstar.operators.market import daily_price_changes


def indicators_as_known(clean_observations: DataFrame, bars: DataFrame) -> DataFrame:
    """Each series' newest observation in every trading session, as staged before that day began.

    A revision counts from the first session after it was staged and never
    changes earlier ones. Sessions before a series was first staged have no row.
    """
    # Of all rows staged by a day, the greatest by date, then by staging time, is the one known.
    row = F.struct("series_date", "created_at", "id", "value")
    per_day = clean_observations.groupBy("series_id", F.date_add(F.to_date("created_at"), 1).alias("day")).agg(F.max(row).alias("known"))
    sessions = bars.select("full_date").distinct().agg(F.collect_list("full_date")).scalar()
    series = clean_observations.select("series_id").distinct()
    asked = series.select("series_id", F.explode(sessions).alias("day"), F.lit(None).cast(per_day.schema["known"].dataType).alias("known"), F.lit(True).alias("session"))
    order = Window.partitionBy("series_id").orderBy("day", "session").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = per_day.withColumn("session", F.lit(False)).unionByName(asked).withColumn("newest", F.max("known").over(order))
    return carried.where(F.col("session") & F.col("newest").isNotNull()).select(
        F.col("day").alias("session_date"), "series_id", "newest.series_date", "newest.value", F.col("newest.created_at").alias("staged_at"))


def next_session(events: DataFrame, bars: DataFrame) -> DataFrame:
    """For each ``symbol, day`` of ``events``, the symbol's first bar on or after that day.

    Adds ``session_date`` and ``price_change``, the bar's change from the bar
    before it; both are null if there is none.
    """
    by_date = Window.partitionBy("symbol").orderBy("full_date")
    change = percent_change(F.col("close_price"), F.lag("close_price").over(by_date), 2, 19, 6)
    bar = F.struct(F.col("full_date").alias("session_date"), change.alias("price_change"))
    moves = bars.select("symbol", F.col("full_date").alias("day"), bar.alias("bar"), F.lit(False).alias("asked"))
    wanted = events.select("symbol", "day").distinct().withColumn("asked", F.lit(True))
    # From the last day backwards, a bar comes before the events of its day.
    backwards = Window.partitionBy("symbol").orderBy(F.desc("day"), "asked").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = moves.unionByName(wanted, allowMissingColumns=True).withColumn("next", F.last("bar", ignorenulls=True).over(backwards))
    return events.join(found.where("asked").select("symbol", "day", "next.session_date", "next.price_change"), ["symbol", "day"])


def news_price_reaction(fact_news: DataFrame, bars: DataFrame) -> DataFrame:
    """How each security moved in the first session on or after every day it was in the news."""
    days = fact_news.groupBy("symbol", F.to_date(F.col("date_key").cast("string"), "yyyyMMdd").alias("day")).agg(
        F.count_distinct("url").alias("articles"))
    return next_session(days, bars).select("symbol", F.col("day").alias("news_date"), "articles", "session_date", "price_change")


def releases(clean_observations: DataFrame) -> DataFrame:
    """Each observation with ``staged_at``, when it was first staged, and ``released``, whether that tells its release.

    A series' first fetch also brings old observations. Those dated at or before
    the newest one in that fetch were published at an unknown earlier time.
    """
    first = clean_observations.groupBy("series_id", "series_date").agg(F.min("created_at").alias("staged_at"))
    series = Window.partitionBy("series_id")
    begun = first.withColumn("begun", F.min("staged_at").over(series))
    known = F.max(F.when(F.col("staged_at") == F.col("begun"), F.col("series_date"))).over(series)
    return begun.withColumn("known", known).select("series_id", "series_date", "staged_at", (F.col("series_date") > F.col("known")).alias("released"))


def indicator_release_lag(clean_observations: DataFrame) -> DataFrame:
    """Days from the date of a series' observations to the fetch that first staged them."""
    lag = F.when(F.col("released"), F.date_diff(F.to_date("staged_at"), "series_date"))
    return releases(clean_observations).withColumn("lag", lag).groupBy("series_id").agg(
        F.count(F.lit(1)).alias("observations"), F.count("lag").alias("releases"), F.min("lag").alias("min_lag_days"),
        F.median("lag").alias("median_lag_days"), F.max("lag").alias("max_lag_days"))


def release_market_reaction(clean_observations: DataFrame, fact_economics: DataFrame, bars: DataFrame) -> DataFrame:
    """How the whole market moved in the first session on or after every economic release."""
    new = releases(clean_observations).where("released").drop("released").withColumn("day", F.to_date("staged_at"))
    # At most one row per calendar day on either side, so this one ordered pass is bounded.
    days = new.select("day").distinct().withColumn("asked", F.lit(True))
    sessions = bars.select(F.col("full_date").alias("day"), F.lit(False).alias("asked"), F.col("full_date").alias("session_date")).distinct()
    backwards = Window.orderBy(F.desc("day"), "asked").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    following = sessions.unionByName(days, allowMissingColumns=True).withColumn("next", F.last("session_date", ignorenulls=True).over(backwards))
    move = F.col("price_change")
    market = daily_price_changes(bars).groupBy(F.col("full_date").alias("session_date")).agg(
        F.count(F.lit(1)).alias("securities"), F.count_if(move > 0).alias("gainers"), F.count_if(move < 0).alias("losers"),
        F.bround(F.avg(move), 2).cast("decimal(16,2)").alias("market_change"))
    placed = new.join(following.where("asked").select("day", F.col("next").alias("session_date")), "day").join(market, "session_date", "left")
    stored = fact_economics.select("series_id", F.to_date(F.col("date_key").cast("string"), "yyyyMMdd").alias("series_date"), "value", "change_percent")
    count = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return placed.join(stored, ["series_id", "series_date"]).select(
        "series_id", "series_date", F.col("staged_at").alias("released_at"), "value", "change_percent", "session_date",
        *map(count, ("securities", "gainers", "losers")), "market_change")
