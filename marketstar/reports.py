"""Ready-made jobs over a data folder, one per question the warehouse answers.

Each function takes a session and a folder holding the staging and landing
tables (``raw_stock_prices.parquet``, ``raw_news_articles.parquet``,
``raw_econ_data.parquet``, ``responses.parquet``, ``request_log.parquet``) and
returns a DataFrame. Read-only analytics run over the warehouse that a first
load of the folder's staging builds, expressed as lazy DataFrames; jobs that
must write (loads, snapshots, streams) write under the session's shared
checkpoint folder and return what they stored, read back.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstar import schemas, tables
from marketstar.functions.parsing import wall_clock
from marketstar.operators import articles, asof, backfill, checks, cleaning, dimensions, facts, latency, market, outcomes, panels
from marketstar.plans import corrections, merging, replay, snapshot
from marketstar.plans.load import run_load as load_job
from marketstar.plans.load import stage_feeds
from marketstar.plans.transform import LoadRejected
from marketstar.plans.transform import run_transform as transform_job
from marketstar.session import scratch_path
from marketstar.sources import responses as landed
from marketstar.sources.staging import StagingArea
from marketstar.sources.warehouse import Warehouse
from marketstar.streaming import load_stream

#: The day the page questions are asked on; every look-back counts back from it.
AS_OF = dt.date(2024, 2, 5)


class FirstLoad:
    """The warehouse a first load of the given staging builds, as DataFrames.

    Malformed and conflicting rows are quarantined (the first staged version
    wins); nothing is written.
    """

    def __init__(self, spark: SparkSession, staging: dict[str, DataFrame], run_ts=None):
        self.spark = spark
        self.raw_prices = staging["raw_stock_prices"]
        self.raw_news = staging["raw_news_articles"]
        self.raw_econ = staging["raw_econ_data"]
        self.run_ts = run_ts

    @classmethod
    def of_folder(cls, spark: SparkSession, folder: str) -> FirstLoad:
        return cls(spark, tables.staging(spark, folder))

    @cached_property
    def dim_date(self) -> DataFrame:
        return dimensions.calendar(self.spark)

    @cached_property
    def dim_security(self) -> DataFrame:
        return dimensions.security_members(self.raw_prices, run_ts=self.run_ts)

    @cached_property
    def dim_indicator(self) -> DataFrame:
        return dimensions.indicator_members(self.raw_econ)

    @cached_property
    def clean_prices(self) -> DataFrame:
        return cleaning.clean_prices(self.raw_prices)

    @cached_property
    def clean_news(self) -> DataFrame:
        return cleaning.clean_news(self.raw_news, self.raw_prices)

    @cached_property
    def clean_observations(self) -> DataFrame:
        return cleaning.clean_observations(self.raw_econ)

    @cached_property
    def fact_prices(self) -> DataFrame:
        return facts.price_delta(self.clean_prices, self.dim_security, run_ts=self.run_ts)

    @cached_property
    def fact_news(self) -> DataFrame:
        return facts.news_delta(self.clean_news, self.dim_security, run_ts=self.run_ts)

    @cached_property
    def fact_economics_inserted(self) -> DataFrame:
        return facts.economics_delta(self.clean_observations, self.dim_indicator, run_ts=self.run_ts)

    @cached_property
    def fact_economics(self) -> DataFrame:
        """The economics fact after the full-history change update."""
        return facts.with_full_history_change(self.fact_economics_inserted)

    @cached_property
    def bars(self) -> DataFrame:
        return market.bars(self.fact_prices)

    @cached_property
    def symbol_bars(self) -> DataFrame:
        """Bars identified by symbol alone, for analytics that show no surrogate key."""
        return market.bars(facts.price_delta(self.clean_prices, None, run_ts=self.run_ts))


# --- market analytics -------------------------------------------------------------------


def star_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Price fact rows joined to their calendar and security attributes."""
    w = FirstLoad.of_folder(spark, folder)
    return facts.star_prices(w.fact_prices, w.dim_date, w.dim_security)


def latest_session(spark: SparkSession, folder: str) -> DataFrame:
    """The latest trading date over all securities and how many traded on it."""
    return market.latest_session(FirstLoad.of_folder(spark, folder).symbol_bars)


def latest_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Each security's newest loaded bar."""
    return market.latest_prices(FirstLoad.of_folder(spark, folder).bars)


def previous_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Each security's newest bar before the global latest session."""
    return market.previous_prices(FirstLoad.of_folder(spark, folder).bars)


def price_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Percent change of each security from its previous close to its latest close."""
    return market.day_changes(FirstLoad.of_folder(spark, folder).bars)


def market_breadth(spark: SparkSession, folder: str) -> DataFrame:
    """How many securities rose, fell or stayed flat in the latest session, and by how much."""
    b = FirstLoad.of_folder(spark, folder).symbol_bars
    return market.market_breadth(market.day_changes(b))


def breadth_history(spark: SparkSession, folder: str) -> DataFrame:
    """Market breadth for every trading session of the whole price history."""
    return market.breadth_history(FirstLoad.of_folder(spark, folder).symbol_bars)


def daily_price_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Bar-to-bar percent change of every security over its whole history."""
    return market.daily_price_changes(FirstLoad.of_folder(spark, folder).symbol_bars)


def stale_securities(spark: SparkSession, folder: str) -> DataFrame:
    """Securities whose price feed stopped: newest bar before the latest session, sessions missed."""
    return market.stale_securities(FirstLoad.of_folder(spark, folder).symbol_bars)


#: A company lookup as a caller may supply it, used by the breadth per sector.
SECTORS = {"AAPL": "Technology", "MSFT": "Technology", "GOOGL": "Communication", "TSLA": "Automobiles"}


def sector_breadth(spark: SparkSession, folder: str) -> DataFrame:
    """Market breadth of the latest session per sector, with sectors from a lookup given to the load."""
    companies = spark.createDataFrame(list(SECTORS.items()), "symbol string, sector string")
    wh = _fresh_warehouse(spark, "sectors")
    transform_job(spark, tables.staging(spark, folder), wh, on_error="quarantine", feeds=("prices",), companies=companies)
    loaded = wh.view()
    return market.sector_breadth(market.day_changes(market.bars(loaded.read("fact_prices"))), loaded.read("dim_security"))


def period_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly and monthly bars of every security, for charts beyond the page's 30 days."""
    return panels.period_bars(FirstLoad.of_folder(spark, folder).fact_prices)


def indicators_as_known(spark: SparkSession, folder: str) -> DataFrame:
    """Each indicator's newest value as it was known on the morning of every session."""
    w = FirstLoad.of_folder(spark, folder)
    return asof.indicators_as_known(w.clean_observations, w.symbol_bars)


def news_price_reaction(spark: SparkSession, folder: str) -> DataFrame:
    """How each security moved in the first session on or after each day it was in the news."""
    w = FirstLoad.of_folder(spark, folder)
    return asof.news_price_reaction(w.fact_news, w.symbol_bars)


def indicator_release_lag(spark: SparkSession, folder: str) -> DataFrame:
    """How many days after their date the observations of each series are first staged."""
    return asof.indicator_release_lag(clean_observations(spark, folder))


def release_market_reaction(spark: SparkSession, folder: str) -> DataFrame:
    """How the market moved in the first session on or after each new economic release."""
    w = FirstLoad.of_folder(spark, folder)
    return asof.release_market_reaction(w.clean_observations, w.fact_economics, w.symbol_bars)


# --- validation -------------------------------------------------------------------------


def clean_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Staged price bars the price load accepts, typed."""
    return cleaning.clean_prices(tables.read_table(spark, folder, "raw_stock_prices"))


def _quarantined(spark: SparkSession, name: str, rows: DataFrame) -> DataFrame:
    """Append rejected rows to a quarantine table beside a warehouse; return what it holds."""
    wh = Warehouse(spark, scratch_path(spark, "quarantine"))
    wh.append(name, rows)
    return wh.read_side(name, rows.schema)


def price_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Staged price rows that cannot be typed, quarantined with the first failing column."""
    raw = tables.read_table(spark, folder, "raw_stock_prices")
    return _quarantined(spark, "price_rejects", cleaning.price_rejects(raw))


def price_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Bar keys staged with two or more typed versions."""
    return cleaning.price_conflicts(clean_prices(spark, folder))


def clean_news(spark: SparkSession, folder: str) -> DataFrame:
    """Staged news hits the news load accepts, typed."""
    return FirstLoad.of_folder(spark, folder).clean_news


def news_waiting_for_symbol(spark: SparkSession, folder: str) -> DataFrame:
    """Staged news held back until its symbol has a staged price."""
    return cleaning.news_waiting_for_symbol(
        tables.read_table(spark, folder, "raw_news_articles"), tables.read_table(spark, folder, "raw_stock_prices")
    )


def clean_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Staged observations the economics load accepts, typed."""
    return cleaning.clean_observations(tables.read_table(spark, folder, "raw_econ_data"))


def observation_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Staged observations that cannot be typed, quarantined with the reason."""
    raw = tables.read_table(spark, folder, "raw_econ_data")
    return _quarantined(spark, "observation_rejects", cleaning.observation_rejects(raw))


def observation_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Observation keys staged with two or more values."""
    return cleaning.observation_conflicts(clean_observations(spark, folder))


def indicator_title_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Series staged under two or more titles."""
    return cleaning.indicator_title_conflicts(tables.read_table(spark, folder, "raw_econ_data"))


def load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """How many staged rows a first load takes, skips or refuses, per table and reason."""
    w = FirstLoad.of_folder(spark, folder)
    return outcomes.load_reconciliation(w.raw_prices, w.raw_news, w.raw_econ)


def price_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded bars that the source staged again with other values, and those values."""
    return outcomes.price_revisions(clean_prices(spark, folder))


# --- first load -------------------------------------------------------------------------


def _first_load(spark: SparkSession, folder: str, feeds) -> Warehouse:
    """Run the checked transform for ``feeds`` into an empty warehouse and return it."""
    wh = Warehouse(spark, scratch_path(spark, "first-load"))
    transform_job(spark, tables.staging(spark, folder), wh, on_error="quarantine", feeds=feeds)
    return wh


def load_dim_security(spark: SparkSession, folder: str) -> DataFrame:
    """Security dimension after a first load: every staged symbol with a stable key."""
    return _first_load(spark, folder, ("prices",)).read("dim_security")


def load_dim_indicator(spark: SparkSession, folder: str) -> DataFrame:
    """Economic indicator dimension after a first load."""
    return _first_load(spark, folder, ("economics",)).read("dim_economic_indicator")


def load_fact_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Price fact after a first load: one row per security and day, first staged version wins."""
    return _first_load(spark, folder, ("prices",)).read("fact_prices")


def load_fact_news(spark: SparkSession, folder: str) -> DataFrame:
    """News fact after a first load: every accepted staged hit."""
    return _first_load(spark, folder, ("news",)).read("fact_news").drop("staged_id")


def load_fact_economics(spark: SparkSession, folder: str) -> DataFrame:
    """Economics fact rows a first load appends, as inserted (before the change update)."""
    wh = Warehouse(spark, scratch_path(spark, "first-load"))
    result = transform_job(spark, tables.staging(spark, folder), wh, on_error="quarantine", feeds=("economics",))
    return result.deltas["fact_economics"]


def indicator_metadata_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """The indicator dimension loaded with units and frequency from the landed series metadata."""
    wh = _fresh_warehouse(spark, "series-lookup")
    metadata = landed.series_metadata(tables.read_table(spark, folder, "responses"))
    transform_job(spark, tables.staging(spark, folder), wh, on_error="quarantine", feeds=("economics",), series=metadata)
    return wh.read("dim_economic_indicator")


def indicator_change(spark: SparkSession, folder: str) -> DataFrame:
    """Percent change of each observation from the previous one of its series, as stored after a load."""
    fe = _first_load(spark, folder, ("economics",)).read("fact_economics")
    return fe.select(
        "series_id",
        "indicator_key",
        "date_key",
        F.to_date(F.col("date_key").cast("string"), "yyyyMMdd").alias("full_date"),
        "value",
        "change_percent",
    )


# --- page results -----------------------------------------------------------------------


def _price_history(w: FirstLoad, as_of: dt.date = AS_OF) -> DataFrame:
    return panels.price_history(w.fact_prices, w.dim_security, as_of)


def _recent(w: FirstLoad, as_of: dt.date = AS_OF) -> DataFrame:
    return panels.recent_indicators(w.fact_economics, w.dim_indicator, as_of)


def price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Closes and volumes of the last 30 days, by date then symbol."""
    return _price_history(FirstLoad.of_folder(spark, folder))


def latest_news(spark: SparkSession, folder: str) -> DataFrame:
    """The ten newest articles of the last seven days."""
    return panels.latest_news(FirstLoad.of_folder(spark, folder).fact_news, AS_OF)


def recent_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Observations of the last 90 days with their change, newest first."""
    return _recent(FirstLoad.of_folder(spark, folder))


def top_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """The first eight recent indicator rows."""
    return panels.top_indicators(_recent(FirstLoad.of_folder(spark, folder)))


def news_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Display rows of the news panel."""
    return panels.news_cards(latest_news(spark, folder))


def indicator_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Display rows of the indicator panel."""
    return panels.indicator_cards(top_indicators(spark, folder))


def price_series(spark: SparkSession, folder: str) -> DataFrame:
    """Per-symbol price chart series over the 30-day history."""
    return panels.price_series(price_history(spark, folder))


def volume_series(spark: SparkSession, folder: str) -> DataFrame:
    """Per-symbol volume chart series over the 30-day history."""
    return panels.volume_series(price_history(spark, folder))


def volume_leaders(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most-traded securities over the 30-day price history."""
    return panels.volume_leaders(price_history(spark, folder))


def news_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Articles per symbol and day over the seven-day news look-back."""
    return panels.news_flow(FirstLoad.of_folder(spark, folder).fact_news, AS_OF)


def news_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Each article once, however many searches and link variants found it, with all its symbols."""
    return articles.news_feed(FirstLoad.of_folder(spark, folder).clean_news)


def backfill_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Each security's sessions without a loaded bar, and the request size that fills them."""
    w = FirstLoad.of_folder(spark, folder)
    return backfill.backfill_plan(w.dim_security, w.symbol_bars)


def indicator_year_over_year(spark: SparkSession, folder: str) -> DataFrame:
    """Each observation's change against the same date one year earlier."""
    return facts.year_over_year(FirstLoad.of_folder(spark, folder).fact_economics_inserted)


def panel_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Sizes of the news panel and of the whole indicator result."""
    w = FirstLoad.of_folder(spark, folder)
    return panels.panel_counts(panels.latest_news(w.fact_news, AS_OF), _recent(w))


# --- web page latency -------------------------------------------------------------------


def latency_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Exact response-time statistics per endpoint."""
    return latency.latency_stats(tables.read_table(spark, folder, "request_log"))


def latency_stats_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate p50, p90 and p99 response times per endpoint."""
    return latency.latency_stats_approx(tables.read_table(spark, folder, "request_log"))


def endpoint_monitoring(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly throughput, error rate and slow requests of each web endpoint."""
    return latency.endpoint_monitoring(tables.read_table(spark, folder, "request_log"))


# --- integrity --------------------------------------------------------------------------


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Null counts of required columns in staging and in the loaded facts."""
    w = FirstLoad.of_folder(spark, folder)
    return checks.check_not_null(
        {
            "raw_stock_prices": w.raw_prices,
            "raw_news_articles": w.raw_news,
            "raw_econ_data": w.raw_econ,
            "fact_prices": w.fact_prices,
            "fact_news": w.fact_news,
            "fact_economics": w.fact_economics,
        }
    )


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Keys a strict first load would insert twice, and repeated staging ids."""
    w = FirstLoad.of_folder(spark, folder)
    return checks.check_unique(
        w.clean_prices,
        w.clean_observations,
        w.raw_econ,
        {"raw_stock_prices": w.raw_prices, "raw_news_articles": w.raw_news, "raw_econ_data": w.raw_econ},
    )


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows whose keys have no dimension row."""
    w = FirstLoad.of_folder(spark, folder)
    return checks.check_foreign_keys(
        w.fact_prices, w.fact_news, w.fact_economics, w.dim_date, w.dim_security, w.dim_indicator
    )


def table_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the staging tables and of the three facts after a first load."""
    w = FirstLoad.of_folder(spark, folder)
    return checks.table_counts(
        {
            "raw_stock_prices": w.raw_prices,
            "raw_news_articles": w.raw_news,
            "raw_econ_data": w.raw_econ,
            "fact_prices": w.fact_prices,
            "fact_news": w.fact_news,
            "fact_economics": w.fact_economics_inserted,
        }
    )


# --- landing zone -----------------------------------------------------------------------


def _triaged(spark: SparkSession, folder: str, feed: str | None = None) -> DataFrame:
    """Judged responses; of one ``feed`` if given, so that other feeds' bodies are never moved."""
    landed_rows = tables.read_table(spark, folder, "responses")
    return landed.triage_responses(landed_rows if feed is None else landed_rows.where(F.col("feed") == feed))


def triage_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Each landed response judged usable or not, with a reason; unusable ones are kept as rejects."""
    judged = _triaged(spark, folder).drop("body")
    _quarantined(spark, "responses", judged.filter(F.col("status") != "ok"))
    return judged


def ingest_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Usable price responses flattened to one text row per symbol and day."""
    return landed.ingest_prices(_triaged(spark, folder, landed.PRICES))


def ingest_news(spark: SparkSession, folder: str) -> DataFrame:
    """Usable news responses flattened to one text row per article hit."""
    return landed.ingest_news(_triaged(spark, folder, landed.NEWS))


def ingest_series_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Series titles from metadata responses, falling back to the series id."""
    return landed.ingest_series_titles(tables.read_table(spark, folder, "responses"))


def ingest_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Usable observation rows with their series title."""
    titles = landed.ingest_series_titles(tables.read_table(spark, folder, "responses"))
    return landed.ingest_observations(_triaged(spark, folder, landed.OBSERVATIONS), titles)


def extraction_window_news(spark: SparkSession, folder: str) -> DataFrame:
    """The news request window (default symbols, last week, newest 50) on landed rows."""
    return landed.extraction_window_news(ingest_news(spark, folder), AS_OF)


def extraction_window_observations(spark: SparkSession, folder: str) -> DataFrame:
    """The observation request window (default series, last 730 days) on landed rows."""
    return landed.extraction_window_observations(ingest_observations(spark, folder), AS_OF)


def reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected rows per source and reason."""
    return checks.reject_summary(
        price_rejects(spark, folder), observation_rejects(spark, folder), _triaged(spark, folder)
    )


# --- jobs that write --------------------------------------------------------------------

#: Staging rows created before this instant form the first of two incremental runs.
SECOND_RUN_FROM = dt.datetime(2024, 1, 19)


def _fresh_warehouse(spark: SparkSession, label: str) -> Warehouse:
    return Warehouse(spark, scratch_path(spark, label))


def _before(staging: dict[str, DataFrame], cutoff: dt.datetime) -> dict[str, DataFrame]:
    return {name: df.filter(F.col("created_at") < wall_clock(cutoff)) for name, df in staging.items()}


def run_transform(spark: SparkSession, folder: str) -> DataFrame:
    """One checked transform of all staging into an empty warehouse; row count per table."""
    wh = _fresh_warehouse(spark, "transform")
    return transform_job(spark, tables.staging(spark, folder), wh, on_error="quarantine").counts


class _StopAfter(RuntimeError):
    pass


def transform_retry(spark: SparkSession, folder: str) -> DataFrame:
    """A transform stopped after its first fact write, then rerun twice; counts after the rerun."""
    staging = tables.staging(spark, folder)
    wh = _fresh_warehouse(spark, "retry")

    def stop(table: str) -> None:
        if table == "fact_prices":
            raise _StopAfter(table)

    try:
        transform_job(spark, staging, wh, on_error="quarantine", after_write=stop)
    except _StopAfter:
        pass
    second = transform_job(spark, staging, wh, on_error="quarantine")
    counts = second.counts.checkpoint(eager=True)
    transform_job(spark, staging, wh, on_error="quarantine")
    return counts


def _counts_by_run(runs: dict[str, DataFrame]) -> DataFrame:
    """``table_name`` and one column of row counts for each entry."""
    names = iter(runs.items())
    column, first = next(names)
    out = first.withColumnRenamed("row_count", column)
    for column, counts in names:
        out = out.join(counts.withColumnRenamed("row_count", column), "table_name")
    return out


def all_or_nothing_load(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts that readers find after a load, after one that stops while writing, and after its rerun."""
    staging = tables.staging(spark, folder)
    wh = _fresh_warehouse(spark, "all-or-nothing")
    after_run1 = transform_job(spark, _before(staging, SECOND_RUN_FROM), wh, on_error="quarantine").counts

    def stop(table: str) -> None:
        if table == "fact_prices":
            raise _StopAfter(table)

    try:
        transform_job(spark, staging, wh, on_error="quarantine", after_write=stop)
    except _StopAfter:
        pass
    open_reader = wh.view()
    after_stop = wh.counts()
    after_run3 = transform_job(spark, staging, wh, on_error="quarantine").counts
    return _counts_by_run({"rows_after_run1": after_run1, "rows_after_stop": after_stop, "rows_open_reader": open_reader.counts(),
                           "rows_after_run3": after_run3})


#: Staging rows created before this instant are committed late, after the first run.
COMMITTED_LATE_BEFORE = dt.datetime(2024, 1, 1)


def failed_load_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts after a load, after a strict one that bad rows stop, and after one that puts them into quarantine."""
    staging = tables.staging(spark, folder)
    on_time = {name: df.filter(F.col("created_at") >= wall_clock(COMMITTED_LATE_BEFORE)) for name, df in staging.items()}
    wh = _fresh_warehouse(spark, "recovery")
    runs = {"rows_after_run1": transform_job(spark, on_time, wh, on_error="quarantine").counts}
    try:
        transform_job(spark, staging, wh, on_error="fail")
    except LoadRejected:
        pass
    runs["rows_after_run2"] = wh.counts()
    runs["rows_after_run3"] = transform_job(spark, staging, wh, on_error="quarantine").counts
    return _counts_by_run(runs)


def _two_runs(spark: SparkSession, folder: str, label: str, feeds, change_mode: str = "full"):
    staging = tables.staging(spark, folder)
    wh = _fresh_warehouse(spark, label)
    transform_job(spark, _before(staging, SECOND_RUN_FROM), wh, on_error="quarantine", feeds=feeds,
                  change_mode=change_mode)
    second = transform_job(spark, staging, wh, on_error="quarantine", feeds=feeds, change_mode=change_mode)
    return wh, second


def assign_keys_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Security keys over two loads: new symbols numbered after existing ones."""
    wh, second = _two_runs(spark, folder, "keys", feeds=("prices",))
    run2 = wall_clock(second.run_ts)
    return wh.read("dim_security").select(
        "symbol", "security_key", F.when(F.col("created_at") == run2, 2).otherwise(1).alias("first_run")
    )


def quarantine_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Staged rows that contradict the version kept by the first of two loads that saw their key."""
    wh, second = _two_runs(spark, folder, "conflicts", feeds=("prices", "economics"))
    run2 = F.col("quarantined_at") == wall_clock(second.run_ts)
    return wh.read_side("conflicts", schemas.CONFLICTS).select(
        "table_name", "id", "kept_id", F.when(run2, 2).otherwise(1).alias("run"))


def _appended_by(df: DataFrame, run_ts: dt.datetime) -> DataFrame:
    return df.filter(F.col("created_at") == wall_clock(run_ts))


def incremental_price_load(spark: SparkSession, folder: str) -> DataFrame:
    """Price fact rows the second of two incremental loads appends."""
    wh, second = _two_runs(spark, folder, "inc-prices", feeds=("prices",))
    return _appended_by(wh.read("fact_prices"), second.run_ts)


def incremental_news_load(spark: SparkSession, folder: str) -> DataFrame:
    """News fact rows the second of two incremental loads appends."""
    wh, second = _two_runs(spark, folder, "inc-news", feeds=("news",))
    return _appended_by(wh.read("fact_news"), second.run_ts).drop("staged_id")


def incremental_econ_load(spark: SparkSession, folder: str) -> DataFrame:
    """Economics fact rows the second incremental load appends, with full-history changes."""
    wh, second = _two_runs(spark, folder, "inc-econ", feeds=("economics",))
    return _appended_by(wh.read("fact_economics"), second.run_ts)


def indicator_change_pending(spark: SparkSession, folder: str) -> DataFrame:
    """fact_economics after two loads, each followed by the pending-rows change update."""
    wh, _ = _two_runs(spark, folder, "pending", feeds=("economics",), change_mode="pending")
    return wh.read("fact_economics").select("series_id", "date_key", "value", "change_percent")


def hourly_replay_news(spark: SparkSession, folder: str) -> DataFrame:
    """fact_news after one load per staging hour."""
    w = FirstLoad.of_folder(spark, folder)
    wh = _fresh_warehouse(spark, "replay-news")
    wh.append("fact_news", replay.replay_news_hourly(w.raw_news, w.raw_prices, w.dim_security))
    return wh.read("fact_news").select(
        "article_id", "security_key", "date_key", "symbol", "title", "description", "url", "source_name",
        "sentiment_score",
    )


def _loaded(spark: SparkSession, folder: str, label: str) -> Warehouse:
    wh = _fresh_warehouse(spark, label)
    transform_job(spark, tables.staging(spark, folder), wh, on_error="quarantine")
    return wh


def apply_source_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored value that differs once loaded rows take over the source's latest values."""
    staging = tables.staging(spark, folder)
    wh = _fresh_warehouse(spark, "corrections")
    transform_job(spark, staging, wh, on_error="quarantine", feeds=("prices", "economics"))
    return corrections.apply_source_corrections(staging, wh)


def merge_symbol_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Spellings of a symbol that were securities of their own after a load, and what became of their facts."""
    wh = _fresh_warehouse(spark, "spellings")
    transform_job(spark, tables.staging(spark, folder), wh, on_error="quarantine", feeds=("prices", "news"))
    return merging.merge_symbol_spellings(wh)


def refresh_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """After a load, store the four page results; row count per result."""
    return snapshot.refresh_snapshot(_loaded(spark, folder, "refresh"), AS_OF)


def export_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The page refresh payload written as a JSON-lines dataset, read back."""
    wh = _loaded(spark, folder, "export")
    return snapshot.export_snapshot(wh, AS_OF, f"{wh.root}/_export/snapshot")


def _stage(spark: SparkSession, folder: str, feed: str, table: str) -> DataFrame:
    area = StagingArea(spark, scratch_path(spark, f"stage-{feed}"), {table: tables.read_table(spark, folder, table)})
    result = stage_feeds(spark, tables.read_table(spark, folder, "responses"), area, feeds=(feed,))
    return result.appended[table]


def stage_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Rows the prices extraction appends to price staging."""
    return _stage(spark, folder, "prices", "raw_stock_prices")


def stage_news(spark: SparkSession, folder: str) -> DataFrame:
    """Rows the news extraction appends to news staging."""
    return _stage(spark, folder, "news", "raw_news_articles").drop("position")


def stage_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Rows the economic extraction appends to observation staging."""
    return _stage(spark, folder, "observations", "raw_econ_data")


def run_load(spark: SparkSession, folder: str) -> DataFrame:
    """Landed responses staged after the given staging, then transformed; row count per table."""
    area = StagingArea(spark, scratch_path(spark, "load-staging"), tables.staging(spark, folder))
    wh = _fresh_warehouse(spark, "load")
    return load_job(spark, tables.read_table(spark, folder, "responses"), area, wh).counts


def _stream(spark: SparkSession, folder: str, label: str, warehouse: bool, **loader_args):
    area = StagingArea(spark, scratch_path(spark, f"{label}-staging"))
    wh = _fresh_warehouse(spark, label) if warehouse else None
    loader = load_stream.BatchLoader(area, wh, **loader_args)
    # As a pattern, the name matches a table of one file as well as a folder of files.
    query = load_stream.start_load_stream(
        spark, f"{folder.rstrip('/')}/responses.{{parquet}}", scratch_path(spark, f"{label}-checkpoint"), loader
    )
    query.awaitTermination()
    return area, wh


def stream_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Landed responses streamed into empty staging tables; row count per table."""
    from marketstar.operators.checks import table_counts

    area, _ = _stream(spark, folder, "stream-staging", warehouse=False)
    return table_counts(area.tables())


def stream_load(spark: SparkSession, folder: str) -> DataFrame:
    """Landed responses streamed through staging into the warehouse; distinct keys per table."""
    _, wh = _stream(spark, folder, "stream-load", warehouse=True, refresh_as_of=AS_OF)
    return load_stream.distinct_keys(wh)


def stream_news_load(spark: SparkSession, folder: str) -> DataFrame:
    """Landed news and prices streamed into the news fact, batch by batch."""
    _, wh = _stream(
        spark, folder, "stream-news", warehouse=True, stage=("prices", "news"), load=("prices", "news")
    )
    return wh.read("fact_news").drop("staged_id")

