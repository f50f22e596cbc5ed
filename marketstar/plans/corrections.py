"""Bring loaded values up to the source's latest ones.

Loads keep the first staged version of a bar or an observation. This job takes
over what the source has corrected since, and reports every value it alters.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketstar.operators import facts
from marketstar.operators.cleaning import VERSION_COLUMNS, clean_observations, clean_prices
from marketstar.sources.warehouse import Load, Warehouse


def latest_values(clean: DataFrame, key: list[str], columns: list[str]) -> DataFrame:
    """For each key and column, the value staged last by ``created_at``, then id. Nulls never replace a value."""
    newest = [F.max(F.when(F.col(c).isNotNull(), F.struct("created_at", "id", c)))[c].alias(c) for c in columns]
    return clean.groupBy(*key).agg(*newest)


def _with_latest(stored: DataFrame, latest: DataFrame, key: list[str], columns: list[str]) -> DataFrame:
    """Stored rows with the latest values, and the stored ones as ``loaded``."""
    new = latest.select(*key, F.struct(*columns).alias("latest"))
    joined = stored.withColumn("loaded", F.struct(*stored.columns)).join(new, key, "left")
    return joined.withColumns({c: F.coalesce(F.col(f"latest.{c}"), F.col(c)) for c in columns}).drop("latest")


def _differs(column: str) -> Column:
    return ~F.col(column).eqNullSafe(F.col(f"loaded.{column}"))


def _store(load: Load, table: str, corrected: DataFrame, columns: list[str]) -> DataFrame:
    """Write the months that hold altered rows anew; return those rows."""
    altered = corrected.where(reduce(Column.__or__, map(_differs, columns))).checkpoint()
    months = [r.month_key for r in altered.select("month_key").distinct().collect()]
    if months:
        stored = load.read(table)
        others = stored.where(F.col("month_key").isin(months)).join(altered.select("id"), "id", "left_anti")
        load.replace_months(table, others.unionByName(altered.select(*stored.columns)), months)
    return altered


def _report(table: str, altered: DataFrame, member: str, columns: list[str]) -> DataFrame:
    """One row per altered value."""
    number = lambda c: F.col(c).cast("decimal(23,4)")
    values = [F.when(_differs(c), F.struct(F.lit(c).alias("column_name"), number(f"loaded.{c}").alias("loaded_value"), number(c).alias("corrected_value")))
              for c in columns]
    return altered.select(
        F.lit(table).alias("table_name"), F.col(member).alias("member"), F.to_date(F.col("date_key").cast("string"), "yyyyMMdd").alias("full_date"),
        F.inline(F.array_compact(F.array(*values))))


def apply_source_corrections(staging: dict[str, DataFrame], warehouse: Warehouse) -> DataFrame:
    """Update stored bars and observations to their latest staged values; one row per altered value.

    Changes of observations are computed again, so the one after a corrected
    value may alter too. No row is added or removed, readers see all corrections
    at once, and months without any keep their files. A second run without new
    staging alters nothing.
    """
    load = warehouse.begin()
    latest = latest_values(clean_prices(staging["raw_stock_prices"]), ["symbol", "date_key"], VERSION_COLUMNS)
    bars = _store(load, "fact_prices", _with_latest(load.read("fact_prices"), latest, ["symbol", "date_key"], VERSION_COLUMNS), VERSION_COLUMNS)
    latest = latest_values(clean_observations(staging["raw_econ_data"]), ["series_id", "date_key"], ["value"])
    corrected = _with_latest(load.read("fact_economics"), latest, ["series_id", "date_key"], ["value"])
    columns = ["value", "change_percent"]
    observations = _store(load, "fact_economics", facts.with_full_history_change(corrected), columns)
    if not (bars.isEmpty() and observations.isEmpty()):
        load.commit()
    return _report("fact_prices", bars, "symbol", VERSION_COLUMNS).unionByName(_report("fact_economics", observations, "series_id", columns))
