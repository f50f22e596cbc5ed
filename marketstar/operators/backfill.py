"""What is missing from the price history, and the request that fills it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Bars that a compact price response holds, the newest ones.
COMPACT_BARS = 100


def backfill_plan(dim_security: DataFrame, bars: DataFrame, compact: int = COMPACT_BARS) -> DataFrame:
    """Each security's sessions without a bar, and whether a compact response reaches back far enough.

    Sessions are the days on which any security has a bar. Those before a
    security's first bar are not missing, as it may not have been listed yet; one
    without any bar misses all. Sessions are numbered, so what is missing after
    a bar follows from the number of the next one and no row per missing session is made.
    """
    # One entry per calendar day at most.
    days = bars.select("full_date").distinct().agg(F.sort_array(F.collect_list("full_date")).alias("days"))
    numbered = days.select(F.posexplode("days").alias("position", "full_date")).select("full_date", (F.col("position") + 1).alias("session"))
    sessions = days.select(F.size("days")).scalar()
    held = bars.select("symbol", "full_date").join(numbered, "full_date").select("symbol", "session")
    # A security without a bar has its last one before all sessions.
    placed = dim_security.select("symbol").join(held, "symbol", "left").withColumn("session", F.coalesce("session", F.lit(0)))
    following = F.coalesce(F.lead("session").over(Window.partitionBy("symbol").orderBy("session")), sessions + 1)
    runs = placed.withColumn("next", following).where(F.col("next") > F.col("session") + 1)
    plan = runs.groupBy("symbol").agg(
        F.sum(F.col("next") - F.col("session") - 1).alias("missing_sessions"), F.count(F.lit(1)).alias("gaps"),
        (F.min("session") + 1).alias("first"), (F.max("next") - 1).alias("last"))
    day = lambda number: F.try_element_at(days.scalar(), F.col(number))
    return plan.select(
        "symbol", "missing_sessions", "gaps", day("first").alias("first_missing"), day("last").alias("last_missing"),
        F.when(F.col("first") > sessions - compact, "compact").otherwise("full").alias("output_size"))
