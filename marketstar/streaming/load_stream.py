"""The hourly load as a Structured Streaming job over landed responses.

Landed response files are read with the file source; each micro-batch is
staged (triage, flatten, append) and, when a warehouse is given, transformed.
Progress lives in the stream's checkpoint, so a restart resumes after the last
committed batch.

``foreachBatch`` runs a batch at least once. Replays are harmless:

* staging keeps each row's ``response_id``, and a batch stages only responses
  not staged before, so a replayed or twice-landed response stages once;
* the transform appends only keys its targets do not hold yet.

No watermark is used: a response is staged and loaded however late it lands,
as a late observation is still a valid, unseen key.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketstar import schemas
from marketstar.plans.load import stage_feeds
from marketstar.plans.snapshot import refresh_snapshot
from marketstar.plans.transform import now_utc, run_transform
from marketstar.sources.staging import StagingArea
from marketstar.sources.warehouse import Warehouse

STAGE_FEEDS = ("prices", "news", "observations")


def stream_responses(
    spark: SparkSession, source: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Landed responses in ``source``, a folder or a file pattern, as a stream with the landing schema."""
    reader = spark.readStream.schema(schemas.relaxed(schemas.RESPONSES))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


class BatchLoader:
    """What one micro-batch does: stage its responses, then optionally transform and refresh.

    With ``refresh_as_of`` set, the four page result tables are recomputed and
    stored after every batch's load, so readers of the page always see results
    of a complete load.
    """

    def __init__(
        self,
        area: StagingArea,
        warehouse: Warehouse | None = None,
        stage: Iterable[str] = STAGE_FEEDS,
        load: Iterable[str] = ("prices", "news", "economics"),
        refresh_as_of: dt.date | None = None,
    ):
        self.area = area
        self.warehouse = warehouse
        self.stage = tuple(stage)
        self.load = tuple(load)
        self.refresh_as_of = refresh_as_of

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        run_ts = now_utc()
        stage_feeds(spark, batch, self.area, run_ts=run_ts, feeds=self.stage)
        if self.warehouse is not None:
            run_transform(
                spark,
                self.area.tables(),
                self.warehouse,
                on_error="quarantine",
                change_mode="full",
                run_ts=run_ts,
                feeds=self.load,
            )
            if self.refresh_as_of is not None:
                refresh_snapshot(self.warehouse, self.refresh_as_of)


def start_load_stream(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    loader: BatchLoader,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream; with ``available_now`` it processes what has landed and stops."""
    writer = (
        stream_responses(spark, source, max_files_per_trigger)
        .writeStream.foreachBatch(loader)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 hour")
    return writer.start()


def distinct_keys(warehouse: Warehouse) -> DataFrame:
    """Number of distinct natural keys per warehouse table."""
    parts = [
        warehouse.read("dim_date").agg(F.count_distinct("full_date").alias("n")).select(F.lit("dim_date").alias("t"), "n"),
        warehouse.read("dim_security").agg(F.count_distinct("symbol").alias("n")).select(
            F.lit("dim_security").alias("t"), "n"
        ),
        warehouse.read("dim_economic_indicator").agg(F.count_distinct("series_id").alias("n")).select(
            F.lit("dim_economic_indicator").alias("t"), "n"
        ),
        warehouse.read("fact_prices").agg(F.count_distinct("security_key", "date_key").alias("n")).select(
            F.lit("fact_prices").alias("t"), "n"
        ),
        warehouse.read("fact_economics").agg(F.count_distinct("indicator_key", "date_key").alias("n")).select(
            F.lit("fact_economics").alias("t"), "n"
        ),
        warehouse.read("fact_news").agg(F.count_distinct("url").alias("n")).select(F.lit("fact_news").alias("t"), "n"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(F.col("t").alias("table_name"), F.col("n").cast("bigint").alias("distinct_keys"))
