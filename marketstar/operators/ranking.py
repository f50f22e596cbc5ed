"""Row numbering that never funnels a group into a single task.

``row_number()`` over a window without ``partitionBy`` (or over a hot group)
moves every row of the group into one task. Dimension keys, staging ids and
exact order statistics need dense numbers over arbitrarily large inputs, so
here the rows are range-partitioned and sorted by (group, order), which splits
even a huge group across many tasks. The sorted result is checkpointed so that
partition ids and row positions are fixed; then each partition numbers its own
rows, and a small table of per-partition counts supplies each partition's
offset within the group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketstar.session import shared_dir

_PID = "__pid"
_POS = "__pos"
_FIRST = "__first"
_BEFORE = "__before"


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def numbered(
    df: DataFrame,
    order: Sequence[str | Column],
    group: Sequence[str] = (),
    name: str = "row_number",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: 1, 2, ... within each ``group`` in ``order``; ties get distinct numbers.

    The input is checkpointed to the shared checkpoint folder once sorted, so a
    lost executor recomputes from the checkpoint and numbers never shift.
    """
    shared_dir(df.sparkSession)
    group = list(group)
    keys = [F.col(g) for g in group] + [F.col(o) if isinstance(o, str) else o for o in order]
    ranged = df.repartitionByRange(_partitions(df, partitions), *keys).sortWithinPartitions(*keys)
    ranged = ranged.checkpoint(eager=True)
    # Within a partition, monotonically_increasing_id counts rows in their stored order.
    positioned = ranged.withColumn(_PID, F.spark_partition_id()).withColumn(
        _POS, F.monotonically_increasing_id()
    )
    counts = positioned.groupBy(_PID, *group).agg(
        F.min(_POS).alias(_FIRST), F.count(F.lit(1)).alias("__n")
    )
    earlier = Window.partitionBy(*group).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn(_BEFORE, F.coalesce(F.sum("__n").over(earlier), F.lit(0))).drop("__n")
    if not group:
        # One row per partition: the count table is bounded by the partition count.
        offsets = F.broadcast(offsets)
    joined = positioned.join(offsets, [_PID, *group], "inner")
    return joined.withColumn(name, F.col(_BEFORE) + (F.col(_POS) - F.col(_FIRST)) + F.lit(1)).drop(
        _PID, _POS, _FIRST, _BEFORE
    )


def dense_keys(values: DataFrame, column: str, name: str, start: Column | int = 0) -> DataFrame:
    """Number the distinct values of ``column`` in binary order as ``start + 1, start + 2, ...``.

    ``values`` may hold repeats; only distinct values are numbered.
    """
    keyed = numbered(values.select(column).distinct(), [column], name=name)
    base = start if isinstance(start, Column) else F.lit(start)
    return keyed.withColumn(name, (F.col(name) + base).cast("int"))
