"""Market analytics over the price fact: sessions, latest and previous closes, breadth.

"Latest" is per security; "previous" means before the *global* latest session,
so a security without a bar on that day is compared with itself and counts as
unchanged, and one whose only bars fall on that day is left out.

Top-1-per-security is a ``max`` over a struct led by the date: an aggregate
with map-side partial aggregation, so a security with a long history never
lands in one task whole. Per-security windows (bar-to-bar change) hold at most
one row per calendar day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketstar.functions.arith import exact_ratio_percent, percent_change


def bars(fact_prices: DataFrame) -> DataFrame:
    """Close of each loaded bar with its date: (symbol, security_key, full_date, date_key, close_price)."""
    return fact_prices.select(
        "symbol",
        "security_key",
        F.to_date(F.col("date_key").cast("string"), "yyyyMMdd").alias("full_date"),
        "date_key",
        "close_price",
    )


def latest_session(bars_df: DataFrame) -> DataFrame:
    """One row: the greatest bar date and how many securities have a bar on it (null and 0 without bars)."""
    per_day = bars_df.groupBy("full_date").agg(F.count(F.lit(1)).alias("n"))
    return per_day.agg(F.max(F.struct("full_date", "n")).alias("last")).select(
        F.col("last.full_date").alias("latest_date"), F.coalesce("last.n", F.lit(0)).alias("symbols_on_latest")
    )


def _bar(prefix: str) -> list:
    return [
        F.col(f"{prefix}.security_key").alias("security_key"),
        F.col(f"{prefix}.close_price").alias("close_price"),
        F.col(f"{prefix}.full_date").alias("full_date"),
        F.col(f"{prefix}.date_key").alias("date_key"),
    ]


def last_two(bars_df: DataFrame) -> DataFrame:
    """Per symbol its newest bar ``b1`` and the one before ``b2`` (null when there is none).

    A ``row_number() <= 2`` filter is planned as a window group limit that
    keeps two rows per symbol and task before the shuffle; the following
    per-symbol aggregate reuses the window's partitioning.
    """
    w = Window.partitionBy("symbol").orderBy(F.desc("full_date"))
    bar = F.struct("full_date", "date_key", "close_price", "security_key")
    top = bars_df.withColumn("rk", F.row_number().over(w)).filter(F.col("rk") <= 2)
    return top.groupBy("symbol").agg(
        F.max(F.when(F.col("rk") == 1, bar)).alias("b1"), F.max(F.when(F.col("rk") == 2, bar)).alias("b2")
    )


def latest_prices(bars_df: DataFrame) -> DataFrame:
    """Each security's newest bar."""
    return last_two(bars_df).select("symbol", *_bar("b1"))


def _previous(two: DataFrame) -> DataFrame:
    latest_day = two.agg(F.max("b1.full_date")).scalar()
    chosen = two.select(
        "symbol", F.when(F.col("b1.full_date") < latest_day, F.col("b1")).otherwise(F.col("b2")).alias("p")
    )
    return chosen.filter(F.col("p").isNotNull()).select("symbol", *_bar("p"))


def previous_prices(bars_df: DataFrame) -> DataFrame:
    """Each security's newest bar dated strictly before the global latest session.

    A security without a bar on that day keeps its newest bar; otherwise it is
    the bar before, so both come from one top-2-per-symbol pass.
    """
    return _previous(last_two(bars_df))


def day_changes(bars_df: DataFrame) -> DataFrame:
    """The columns of :func:`price_changes` from one top-2 pass, without joining two sides.

    Each symbol's top-2 row already holds its latest bar and the one before;
    the previous close is the latest bar itself when it is older than the
    global latest session, else the bar before.
    """
    two = last_two(bars_df)
    latest_day = two.agg(F.max("b1.full_date")).scalar()
    prev = F.when(F.col("b1.full_date") < latest_day, F.col("b1")).otherwise(F.col("b2"))
    rows = two.select(
        "symbol",
        F.col("b1.security_key").alias("security_key"),
        F.col("b1.close_price").alias("current_price"),
        prev.getField("close_price").alias("previous_price"),
        prev.isNotNull().alias("compared"),
    ).filter(F.col("compared"))
    return rows.select(
        "symbol",
        "security_key",
        "current_price",
        "previous_price",
        percent_change(F.col("current_price"), F.col("previous_price"), 2, 19, 6).alias("price_change"),
    )


def latest_and_previous(bars_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both sides of the day's change from a single top-2 pass over the bars."""
    two = last_two(bars_df)
    return two.select("symbol", *_bar("b1")), _previous(two)


def price_changes(latest: DataFrame, previous: DataFrame) -> DataFrame:
    """Latest versus previous close per security, change rounded half away from zero to 6 places."""
    joined = latest.select(
        "symbol", "security_key", F.col("close_price").alias("current_price")
    ).join(previous.select("symbol", F.col("close_price").alias("previous_price")), "symbol")
    return joined.select(
        "symbol",
        "security_key",
        "current_price",
        "previous_price",
        percent_change(F.col("current_price"), F.col("previous_price"), 2, 19, 6).alias("price_change"),
    )


def _breadth_aggs(current: str, previous: str) -> list:
    diff = F.col(current) - F.col(previous)
    exact = exact_ratio_percent(F.col(current), F.col(previous))

    def mean(cond):
        return F.coalesce(F.bround(F.round(F.avg(F.when(cond, exact)), 15), 2), F.lit(0)).cast("decimal(16,2)")

    return [
        F.count(F.lit(1)).alias("total_securities"),
        F.count_if(diff > 0).alias("gainers"),
        F.count_if(diff < 0).alias("losers"),
        F.count_if(diff == 0).alias("unchanged"),
        mean(diff > 0).alias("avg_gain"),
        mean(diff < 0).alias("avg_loss"),
    ]


def market_breadth(changes: DataFrame) -> DataFrame:
    """One row: securities compared, gainers, losers, unchanged, mean gain and mean loss.

    Means are taken over the exact changes and rounded half to even to two
    places; with nothing to average they are 0.
    """
    return changes.agg(*_breadth_aggs("current_price", "previous_price"))


def sector_breadth(changes: DataFrame, dim_security: DataFrame) -> DataFrame:
    """The columns of :func:`market_breadth` for each sector with a compared security."""
    placed = changes.join(dim_security.select("security_key", "sector"), "security_key")
    return placed.groupBy("sector").agg(*_breadth_aggs("current_price", "previous_price"))


def daily_changes(bars_df: DataFrame) -> DataFrame:
    """Every bar that has an earlier bar of its security, with that bar's date and close."""
    w = Window.partitionBy("symbol").orderBy("full_date")
    with_prev = bars_df.select(
        "symbol",
        "security_key",
        "full_date",
        "close_price",
        F.lag("full_date").over(w).alias("previous_date"),
        F.lag("close_price").over(w).alias("previous_price"),
    )
    return with_prev.filter(F.col("previous_date").isNotNull())


def daily_price_changes(bars_df: DataFrame) -> DataFrame:
    """Bar-to-bar percent change, rounded half away from zero to 6 places."""
    return daily_changes(bars_df).select(
        "symbol",
        "full_date",
        "close_price",
        "previous_date",
        "previous_price",
        percent_change(F.col("close_price"), F.col("previous_price"), 2, 19, 6).alias("price_change"),
    )


def breadth_history(bars_df: DataFrame) -> DataFrame:
    """Market breadth for every session D, as if D were the latest and later bars did not exist.

    For D, a security with a bar on D and an earlier bar moves by its
    bar-to-bar change; one with earlier bars but none on D is unchanged. So the
    per-day gainers, losers and means come from bar-to-bar changes grouped by
    date, and the total is the number of securities whose first bar is before
    D. The running total runs over distinct sessions, at most one per calendar
    day, so its single ordered window is bounded by the calendar length.
    """
    moves = daily_changes(bars_df).groupBy("full_date").agg(
        *[a for a in _breadth_aggs("close_price", "previous_price") if a is not None]
    )
    moves = moves.select(
        F.col("full_date").alias("session_date"), "gainers", "losers", "avg_gain", "avg_loss"
    )
    firsts = bars_df.groupBy("symbol").agg(F.min("full_date").alias("session_date"))
    starting = firsts.groupBy("session_date").agg(F.count(F.lit(1)).alias("starting"))
    sessions = bars_df.select(F.col("full_date").alias("session_date")).distinct()
    running = Window.orderBy("session_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = sessions.join(starting, "session_date", "left").select(
        "session_date",
        (F.sum(F.coalesce(F.col("starting"), F.lit(0))).over(running) - F.coalesce(F.col("starting"), F.lit(0)))
        .cast("bigint")
        .alias("total_securities"),
    )
    out = totals.join(moves, "session_date", "left")
    zero2 = F.lit(0).cast("decimal(16,2)")
    gainers = F.coalesce(F.col("gainers"), F.lit(0)).cast("bigint")
    losers = F.coalesce(F.col("losers"), F.lit(0)).cast("bigint")
    return out.select(
        "session_date",
        "total_securities",
        gainers.alias("gainers"),
        losers.alias("losers"),
        (F.col("total_securities") - gainers - losers).alias("unchanged"),
        F.coalesce(F.col("avg_gain"), zero2).alias("avg_gain"),
        F.coalesce(F.col("avg_loss"), zero2).alias("avg_loss"),
    )


def stale_securities(bars_df: DataFrame) -> DataFrame:
    """Securities whose newest bar is older than the latest session, with the sessions they missed.

    Sessions are the distinct bar dates, at most one per calendar day, so the
    one ordered window that numbers them is bounded by the calendar length.
    """
    sessions = bars_df.select(F.col("full_date").alias("session")).distinct()
    numbered_sessions = sessions.withColumn("n", F.row_number().over(Window.orderBy("session")))
    last = bars_df.groupBy("symbol").agg(F.max("full_date").alias("last_date"))
    latest = numbered_sessions.agg(F.max(F.struct("session", "n")).alias("latest"))
    placed = last.join(numbered_sessions, last["last_date"] == numbered_sessions["session"])
    return placed.select(
        "symbol",
        "last_date",
        latest.select("latest.session").scalar().alias("latest_date"),
        (latest.select("latest.n").scalar() - F.col("n")).cast("bigint").alias("sessions_missed"),
    ).filter(F.col("sessions_missed") > 0)
