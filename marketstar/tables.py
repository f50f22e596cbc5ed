"""Reading the staging, landing and log tables of a data folder with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketstar import schemas


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with the table's declared schema.

    An explicit schema skips inference and keeps column types stable across
    files; the scan still prunes columns and pushes filters into Parquet.
    """
    known = {**schemas.STAGING, **schemas.LANDING}
    schema = schemas.relaxed(known[name])
    return spark.read.schema(schema).parquet(f"{folder.rstrip('/')}/{name}.parquet")


def staging(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The three staging tables of a folder."""
    return {name: read_table(spark, folder, name) for name in schemas.STAGING}
