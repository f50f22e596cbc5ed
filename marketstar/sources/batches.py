"""Which staged rows a load still has to read.

Rows staged together share one ``created_at``: they are a *batch*. A warehouse
logs each batch that it has loaded, with its number of rows and a checksum of
their ids. A load compares these with what staging holds, which reads two narrow
columns, and types only the rows of batches that are new or have changed. A batch
committed late, with an older time, is new like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from marketstar.functions.parsing import wall_clock

LOADED_BATCHES = "loaded_batches"
SCHEMA = StructType([
    StructField("table_name", StringType(), True),
    StructField("created_at", TimestampNTZType(), True),
    StructField("staged_rows", LongType(), True),
    StructField("checksum", LongType(), True),
])


def staged_batches(raw: DataFrame, table: str) -> DataFrame:
    """One row per batch of a staging table."""
    each = raw.groupBy("created_at").agg(F.count(F.lit(1)).alias("staged_rows"), F.bit_xor(F.xxhash64("id")).alias("checksum"))
    return each.select(F.lit(table).alias("table_name"), *SCHEMA.fieldNames()[1:])


def unloaded_batches(raw: DataFrame, table: str, log: DataFrame) -> DataFrame:
    """Batches that no load has logged as they are now."""
    return staged_batches(raw, table).join(log, SCHEMA.fieldNames(), "left_anti")


def rows_of(raw: DataFrame, batches: DataFrame) -> DataFrame:
    """The staged rows of ``batches``. Their span of time lets the scan skip files and row groups."""
    span = batches.agg(F.min("created_at").alias("first"), F.max("created_at").alias("last")).first()
    if span["first"] is None:
        return raw.limit(0)
    within = raw.where(F.col("created_at").between(wall_clock(span["first"]), wall_clock(span["last"])))
    return within.join(batches.select("created_at").distinct(), "created_at", "left_semi").select(raw.columns)
