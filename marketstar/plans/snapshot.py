"""The page refresh: recompute the four page results and store them; export the payload.

Results are stored as side tables of the warehouse (``results/<name>``). All of
a refresh's results replace the earlier ones at once, and no file that a reader
may hold open is removed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketstar.operators import market, panels
from marketstar.operators.checks import table_counts
from marketstar.sources.warehouse import View, Warehouse

RESULTS = ("price_history", "latest_news", "recent_indicators", "market_breadth")


def page_results(warehouse: View, as_of: dt.date) -> dict[str, DataFrame]:
    """The four page results over the stored warehouse."""
    fp = warehouse.read("fact_prices")
    sec = warehouse.read("dim_security")
    fe = warehouse.read("fact_economics")
    ind = warehouse.read("dim_economic_indicator")
    bars = market.bars(fp)
    return {
        "price_history": panels.price_history(fp, sec, as_of),
        "latest_news": panels.latest_news(warehouse.read("fact_news"), as_of),
        "recent_indicators": panels.recent_indicators(fe, ind, as_of),
        "market_breadth": market.market_breadth(
            market.day_changes(bars)
        ),
    }


def refresh_snapshot(warehouse: Warehouse, as_of: dt.date) -> DataFrame:
    """Overwrite the four result tables; return (result_name, row_count) of what was stored."""
    load = warehouse.begin()
    results = page_results(load, as_of)
    for name, df in results.items():
        load.replace(f"results/{name}", df)
    load.commit()
    counts = table_counts({name: load.read_side(f"results/{name}", df.schema) for name, df in results.items()})
    return counts.select(F.col("table_name").alias("result_name"), "row_count")


def snapshot_lines(warehouse: Warehouse, as_of: dt.date) -> DataFrame:
    """The refresh payload: one 'series' line per symbol, one 'summary' line."""
    fp = warehouse.read("fact_prices")
    sec = warehouse.read("dim_security")
    history = panels.price_history(fp, sec, as_of)
    series = panels.price_series(history).select(
        F.lit("series").alias("kind"),
        "symbol",
        F.to_json(F.struct("symbol", "dates", "prices", "volumes")).alias("json"),
    )
    bars = market.bars(fp)
    breadth = market.market_breadth(market.day_changes(bars))
    news = panels.latest_news(warehouse.read("fact_news"), as_of)
    indicators = panels.recent_indicators(warehouse.read("fact_economics"), warehouse.read("dim_economic_indicator"), as_of)
    counts = panels.panel_counts(news, indicators)
    summary = breadth.select(
        F.lit("summary").alias("kind"),
        F.lit(None).cast("string").alias("symbol"),
        F.to_json(
            F.struct(
                "total_securities",
                "gainers",
                "losers",
                "unchanged",
                "avg_gain",
                "avg_loss",
                counts.select("news_count").scalar().alias("news_count"),
                counts.select("economic_count").scalar().alias("economic_count"),
            )
        ).alias("json"),
    )
    return series.unionByName(summary)


def export_snapshot(warehouse: Warehouse, as_of: dt.date, path: str) -> DataFrame:
    """Write the payload as a JSON-lines dataset at ``path``; return it read back."""
    snapshot_lines(warehouse, as_of).write.mode("errorifexists").json(path)
    return warehouse.spark.read.schema("kind string, symbol string, json string").json(path)
