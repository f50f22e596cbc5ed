"""The transform job: staging into the star schema in one checked run.

Order of work:

1. Find the staged batches that no earlier run has loaded
   (``marketstar.sources.batches``); only their rows are typed. News that waits
   for its symbol is kept from run to run.
2. Validate them. Under ``on_error="fail"`` any malformed row, any key of an
   unloaded fact staged with two versions, or a new series with two titles
   stops the run before anything is written. Under ``"quarantine"`` those rows
   are appended to quarantine tables and the first staged version wins. A
   conflicting row is stored once, with the id of the row that was kept.
3. Build every delta (calendar days, securities, indicators, prices, news,
   observations) against the current tables and store it. Of the stored
   facts, only months that the delta touches are read.
4. Check the deltas: required columns, unique grain, foreign keys.
5. Write dimensions, then facts. ``change_percent`` of new observations is
   computed before they are written (full history by default, or the pending-rows
   variant); if it changes in stored rows, their months are written anew.
6. Commit. Until then readers see the warehouse as the last run left it, and so
   does the next run if this one stops: it finds the same batches unloaded and
   gives the same keys.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketstar import schemas
from marketstar.functions.arith import percent_change
from marketstar.functions.parsing import date_key, month_key, wall_clock
from marketstar.operators import checks, cleaning, dimensions, facts
from marketstar.session import scratch_path
from marketstar.sources import batches
from marketstar.sources.warehouse import Load, Warehouse

ON_ERROR = ("fail", "quarantine")
CHANGE_MODES = ("full", "pending")
#: The staging table of each feed.
FEED_TABLES = {"prices": "raw_stock_prices", "news": "raw_news_articles", "economics": "raw_econ_data"}
FEEDS = tuple(FEED_TABLES)
#: What identifies a staged fact, with the calendar key of its date.
PRICE_KEY = ["symbol", "trade_date", "date_key"]
OBSERVATION_KEY = ["series_id", "series_date", "date_key"]
#: Staged news whose symbol has no staged price yet, kept until it has.
WAITING_NEWS = "waiting_news"


class LoadRejected(RuntimeError):
    """Raised before any write when staging or deltas fail validation."""


@dataclass
class TransformResult:
    counts: DataFrame
    appended: dict[str, int] = field(default_factory=dict)
    deltas: dict[str, DataFrame] = field(default_factory=dict)
    run_ts: dt.datetime | None = None


def now_utc() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def materialize(df: DataFrame) -> DataFrame:
    """Store in the shared folder and read back: cuts lineage, fixes values for the writes that follow.

    A compressed table takes a fraction of a checkpoint, its readers get only the columns that they need,
    and joins know its size, so that a small one is sent to the tasks that hold the other side.
    """
    path = scratch_path(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def pending_change_update(fact_economics: DataFrame) -> DataFrame:
    """The change update restricted to rows still at exactly zero change.

    Only those rows enter the window; each with an earlier such row of its
    series gets the change from the nearest one (0 on a zero base), others
    keep their value. Null changes are skipped. Not idempotent by design: a
    rerun compares a flat row with an older zero row.
    """
    cp = F.col("change_percent")
    considered = fact_economics.filter(cp == 0)
    w = Window.partitionBy("indicator_key").orderBy("date_key")
    previous = F.lag("value").over(w)
    updated = considered.withColumn(
        "change_percent",
        F.when(previous.isNull(), cp)
        .when(previous == 0, F.lit(0).cast("decimal(8,4)"))
        .otherwise(percent_change(F.col("value"), previous, 4, 8, 4, limit=facts.CHANGE_LIMIT))
        .cast("decimal(8,4)"),
    )
    others = fact_economics.filter(cp.isNull() | (cp != 0))
    return others.unionByName(updated)


def _not_loaded(conflicts: DataFrame, fact: DataFrame, entity: str, date_col: str) -> DataFrame:
    """Conflicting keys that the fact does not hold yet; revisions of loaded keys are ignored."""
    keyed = conflicts.withColumn("date_key", date_key(F.col(date_col)))
    return keyed.join(fact.select(entity, "date_key"), [entity, "date_key"], "left_anti").drop("date_key")


def _new_rows_by_id(rows: DataFrame, stored: DataFrame) -> DataFrame:
    return rows.join(stored.select("id"), "id", "left_anti")


def _months(rows: DataFrame) -> list[int]:
    """The months of typed or fact rows, at most as many as the calendar has."""
    month = F.col("month_key") if "month_key" in rows.columns else month_key(F.col("date_key"))
    return sorted(r.m for r in rows.select(month.alias("m")).distinct().collect())


def _unloaded(load: Load, staging: Mapping[str, DataFrame], tables: Iterable[str]) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """For each staging table, the batches still to load and their rows."""
    log = load.read_side(batches.LOADED_BATCHES, batches.SCHEMA)
    first = load.is_empty(batches.LOADED_BATCHES)
    new, rows = {}, {}
    for table in tables:
        found = batches.staged_batches(staging[table], table) if first else batches.unloaded_batches(staging[table], table, log)
        new[table] = materialize(found)
        rows[table] = staging[table] if first else batches.rows_of(staging[table], new[table])
    return new, rows


def _write_changes(load: Load, delta: DataFrame, update: Callable[[DataFrame], DataFrame], whole_series: bool) -> None:
    """Append new observations with their change, and rewrite the months in which stored changes differ.

    ``whole_series`` says that the update of a series depends on that series
    alone, so that only series with new rows are read.
    """
    stored = load.read("fact_economics")
    touched = stored.join(delta.select("indicator_key").distinct(), "indicator_key", "left_semi") if whole_series else stored
    before = touched.select("*", F.lit(False).alias("is_new"), F.col("change_percent").alias("was"))
    added = delta.select(*stored.columns, F.lit(True).alias("is_new"), F.col("change_percent").alias("was"))
    updated = materialize(update(before.unionByName(added)))
    months = _months(updated.where(~F.col("is_new") & ~F.col("change_percent").eqNullSafe(F.col("was"))))
    if months:
        in_months = F.col("month_key").isin(months)
        same = stored.where(in_months).join(updated.select("id"), "id", "left_anti")
        load.replace_months("fact_economics", same.unionByName(updated.where(in_months).select(stored.columns)), months)
    appended = updated.where("is_new") if not months else updated.where("is_new").where(~F.col("month_key").isin(months))
    if not appended.isEmpty():
        load.append("fact_economics", appended)


def run_transform(
    spark: SparkSession,
    staging: Mapping[str, DataFrame],
    warehouse: Warehouse,
    on_error: str = "fail",
    change_mode: str = "full",
    run_ts: dt.datetime | None = None,
    after_write: Callable[[str], None] | None = None,
    feeds: Iterable[str] = FEEDS,
    companies: DataFrame | None = None,
    series: DataFrame | None = None,
) -> TransformResult:
    """Load staging into ``warehouse``; return table counts and what was appended.

    ``after_write`` is called with each table name once it is written, before
    readers see it (for progress reporting or to stop a run part way).
    ``feeds`` limits the run to some of "prices", "news" and "economics".
    ``companies`` and ``series`` are lookups of attributes for new dimension
    members (see ``marketstar.operators.dimensions``).
    """
    if on_error not in ON_ERROR:
        raise ValueError(f"on_error must be one of {ON_ERROR}")
    if change_mode not in CHANGE_MODES:
        raise ValueError(f"change_mode must be one of {CHANGE_MODES}")
    run_ts = run_ts or now_utc()
    notify = after_write or (lambda _table: None)

    feeds = set(feeds)
    prices_on, news_on, econ_on = "prices" in feeds, "news" in feeds, "economics" in feeds
    warehouse.create()
    load = warehouse.begin()
    cur = {t: load.read(t) for t in schemas.WAREHOUSE}

    # 1. what to read; new symbols of all staged prices are known to the news feed too
    wanted = {FEED_TABLES[f] for f in feeds} | ({"raw_stock_prices"} if news_on else set())
    new_batches, raw = _unloaded(load, staging, sorted(wanted))
    raw_prices, raw_econ = raw.get("raw_stock_prices"), raw.get("raw_econ_data")
    # Staged text is typed once per run; rejects, conflicts and deltas all read the typed rows.
    typed_p = materialize(cleaning.typed_prices(raw_prices)) if prices_on else None
    typed_o = materialize(cleaning.typed_observations(raw_econ)) if econ_on else None
    clean_p = cleaning.clean_typed_prices(typed_p) if prices_on else None
    clean_o = cleaning.clean_typed_observations(typed_o) if econ_on else None

    def stored_months(table: str, rows: DataFrame) -> DataFrame:
        return cur[table] if load.is_empty(table) else cur[table].where(F.col("month_key").isin(_months(rows)))

    old_prices = stored_months("fact_prices", clean_p) if prices_on else None
    old_econ = stored_months("fact_economics", clean_o) if econ_on else None

    # 2. validation
    rejects: dict[str, DataFrame] = {}
    if prices_on:
        rejects["price_rejects"] = cleaning.typed_price_rejects(typed_p)
    if econ_on:
        rejects["observation_rejects"] = cleaning.typed_observation_rejects(typed_o)
    quarantined = {
        name: load.read_side(name, schemas.relaxed(rows.schema).add("quarantined_at", "timestamp_ntz"))
        for name, rows in rejects.items()
    }
    if on_error == "fail":
        # Staging still holds the rows that earlier runs put into quarantine.
        problems = {name: rows.unionByName(quarantined[name].drop("quarantined_at")) for name, rows in rejects.items()}
        if prices_on:
            problems["price_conflicts"] = _not_loaded(cleaning.price_conflicts(clean_p), old_prices, "symbol", "trade_date")
        if econ_on:
            problems["observation_conflicts"] = _not_loaded(
                cleaning.observation_conflicts(clean_o), old_econ, "series_id", "series_date"
            )
            problems["indicator_title_conflicts"] = cleaning.indicator_title_conflicts(raw_econ).join(
                cur["dim_economic_indicator"].select("series_id"), "series_id", "left_anti"
            )
        tagged = None
        for name, df in problems.items():
            part = df.select(F.lit(name).alias("problem")).limit(1)
            tagged = part if tagged is None else tagged.unionByName(part)
        found = sorted(r.problem for r in tagged.collect()) if tagged is not None else []
        if found:
            raise LoadRejected(f"staging has rows that break the load: {', '.join(found)}")

    # 3. deltas; a feed left out of this run contributes an empty delta
    def none(table: str) -> DataFrame:
        return cur[table].limit(0)

    new_days = materialize(dimensions.new_calendar_days(spark, cur["dim_date"]))
    new_sec = (
        materialize(dimensions.security_members(raw_prices, cur["dim_security"], run_ts=run_ts, lookup=companies))
        if prices_on or news_on else none("dim_security")
    )
    new_ind = (
        materialize(dimensions.indicator_members(raw_econ, cur["dim_economic_indicator"], lookup=series))
        if econ_on else none("dim_economic_indicator")
    )
    all_days = cur["dim_date"].unionByName(new_days)
    all_sec = cur["dim_security"].unionByName(new_sec)
    all_ind = cur["dim_economic_indicator"].unionByName(new_ind)
    # The first version of each key is found once, for the facts and for the conflicts.
    first_p = materialize(cleaning.first_versions(clean_p, PRICE_KEY, cleaning.VERSION_COLUMNS)) if prices_on else None
    first_o = materialize(cleaning.first_versions(clean_o, OBSERVATION_KEY, ["value"])) if econ_on else None
    d_prices = (
        materialize(facts.price_delta(first_p, all_sec, old_prices, run_ts=run_ts))
        if prices_on else none("fact_prices")
    )
    d_news, waiting = none("fact_news"), None
    if news_on:
        raw_news = raw["raw_news_articles"]
        held = load.read_side(WAITING_NEWS, raw_news.schema)
        candidates = raw_news.unionByName(held)
        # The security dimension now holds every staged symbol, so it stands in for price staging.
        stored_news = None if load.is_empty("fact_news") else cur["fact_news"]
        d_news = materialize(facts.news_delta(cleaning.clean_news(candidates, all_sec), all_sec, stored_news, run_ts=run_ts))
        waiting = materialize(cleaning.waiting_news(candidates, all_sec).drop("published_date").dropDuplicates(["id"]))
    d_econ = (
        materialize(facts.economics_delta(first_o, all_ind, old_econ, run_ts=run_ts))
        if econ_on else none("fact_economics")
    )

    # 4. checks on what is about to be written
    nulls = checks.check_not_null(
        {"fact_prices": d_prices, "fact_news": d_news, "fact_economics": d_econ}
    ).filter(F.col("null_rows") > 0)
    orphans = checks.check_foreign_keys(d_prices, d_news, d_econ, all_days, all_sec, all_ind)
    repeated = (
        d_prices.groupBy("date_key", "security_key").count().filter("count > 1").select(F.lit("fact_prices").alias("t"))
        .unionByName(d_econ.groupBy("date_key", "indicator_key").count().filter("count > 1")
                     .select(F.lit("fact_economics").alias("t")))
        .unionByName(d_news.groupBy("article_id").count().filter("count > 1").select(F.lit("fact_news").alias("t")))
    )
    failed = (
        nulls.select(F.lit("not-null").alias("check"))
        .unionByName(orphans.select(F.lit("foreign-key").alias("check")))
        .unionByName(repeated.select(F.lit("unique").alias("check")))
        .distinct()
        .collect()
    )
    if failed:
        names = ", ".join(sorted(r.check for r in failed))
        raise LoadRejected(f"the load's deltas fail the {names} check")

    update = facts.with_full_history_change if change_mode == "full" else pending_change_update
    if econ_on and on_error == "fail":  # before anything is written
        whole = cur["fact_economics"].unionByName(d_econ.select(*cur["fact_economics"].columns))
        if not update(whole).filter(F.col("change_percent").isNull()).isEmpty():
            raise LoadRejected("a change of 10,000% or more does not fit change_percent")

    if on_error == "quarantine":
        for name, rows in rejects.items():
            load.append(name, _new_rows_by_id(rows, quarantined[name]).withColumn("quarantined_at", wall_clock(run_ts)))
        conflicts = []
        if prices_on:
            kept = materialize(first_p.where("contradicted"))
            rows = cleaning.contradicting_rows(clean_p, PRICE_KEY, cleaning.VERSION_COLUMNS, kept)
            conflicts.append(("fact_prices", _not_loaded(rows, old_prices, "symbol", "trade_date")))
        if econ_on:
            kept = materialize(first_o.where("contradicted"))
            rows = cleaning.contradicting_rows(clean_o, OBSERVATION_KEY, ["value"], kept)
            conflicts.append(("fact_economics", _not_loaded(rows, old_econ, "series_id", "series_date")))
            rows = cleaning.contradicting_rows(raw_econ, ["series_id"], ["series_name"])
            conflicts.append(("dim_economic_indicator", rows.join(cur["dim_economic_indicator"], "series_id", "left_anti")))
        if conflicts:
            found = [rows.select(F.lit(table).alias("table_name"), "id", "kept_id", wall_clock(run_ts).alias("quarantined_at"))
                     for table, rows in conflicts]
            load.append("conflicts", reduce(DataFrame.unionByName, found))

    # 5. dimensions before facts
    deltas = {
        "dim_date": new_days,
        "dim_security": new_sec,
        "dim_economic_indicator": new_ind,
        "fact_prices": d_prices,
        "fact_news": d_news,
        "fact_economics": d_econ,
    }
    appended = {r.table_name: r.row_count for r in checks.table_counts(deltas).collect()}
    for table, delta in deltas.items():
        if table == "fact_economics" and econ_on and (appended[table] or change_mode == "pending"):
            _write_changes(load, delta, update, whole_series=change_mode == "full")
        elif appended[table]:
            load.append(table, delta)
        notify(table)
    if waiting is not None and not (waiting.isEmpty() and load.is_empty(WAITING_NEWS)):
        load.replace(WAITING_NEWS, waiting)
    for feed in sorted(feeds):
        if not new_batches[FEED_TABLES[feed]].isEmpty():
            load.append(batches.LOADED_BATCHES, new_batches[FEED_TABLES[feed]])

    # 6. readers see everything at once
    load.commit()
    return TransformResult(counts=load.counts(), appended=appended, deltas=deltas, run_ts=run_ts)
