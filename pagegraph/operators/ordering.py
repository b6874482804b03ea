"""Global positions in a total order without funnelling rows through one task.

The rows are range-partitioned on the sort key and sorted within each
partition.  Inside a partition the row number is ``monotonically_increasing_id``
minus the partition's base id; each partition's offset is the number of rows
in all earlier partitions, computed from one count per partition.  Only that
per-partition table (one row per partition) is broadcast back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagegraph.session import default_partitions, write_table_once


def with_positions(df: DataFrame, order: list[Column], partitions: int | None = None) -> DataFrame:
    """``df`` plus ``position`` (BIGINT, 1-based) in the given total order."""
    spark = df.sparkSession
    parts = partitions or default_partitions(spark)
    ranged = df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    tagged = ranged.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    # Materialize once so the ids and the partition counts come from the same run.
    fixed = write_table_once(tagged, "positions")
    counts = fixed.groupBy("_part").agg(F.count("*").alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = F.col("_mid") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    joined = fixed.join(F.broadcast(offsets), "_part")
    return joined.select(
        *[c for c in df.columns], (F.col("_offset") + local + 1).cast("bigint").alias("position")
    )
