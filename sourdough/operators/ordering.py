"""Consecutive positions over a global sort order without a single-task window.

``row_number()`` over an unpartitioned window pulls every row into one task.
Instead the rows are range-partitioned by the sort keys, numbered inside each
partition, and shifted by the row counts of all earlier partitions (a table
with one row per partition).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import work_folder


def global_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add ``name``: 1, 2, 3, ... following ``order`` across the whole frame.

    The range-partitioned rows are checkpointed to the shared work folder so
    that the per-partition counts and the numbering read the same partitions.
    """
    work_folder(df.sparkSession)
    parts = df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()).checkpoint()
    counts = parts.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    )
    local = F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    return (
        parts.join(F.broadcast(offsets), "_part", "left")
        .withColumn(name, (F.coalesce(F.col("_offset"), F.lit(0)) + local).cast("bigint"))
        .drop("_part", "_offset")
    )
