"""marketstar: a Spark market-data warehouse.

Landed JSON feeds of daily stock prices, news search hits and macro-economic
series are triaged and flattened into append-only staging tables, loaded
incrementally into a checked star schema on Parquet, and queried for price
history, market breadth, recent news and period-over-period indicator change.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's own
operators; I/O lives in ``marketstar.sources`` and the jobs in
``marketstar.plans`` and ``marketstar.streaming``.
"""

__all__ = ["schemas", "session", "tables"]
