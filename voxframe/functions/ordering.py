"""Positions in a total order without funnelling all rows through one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def global_positions(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order`` (which must be total).

    The rows are range-partitioned by the sort, numbered inside each
    partition, and shifted by the row counts of the partitions before them.
    Only the per-partition counts (one row per partition) meet in one place.
    The sorted rows are persisted so both passes see the same partitioning.
    """
    ranked = df.orderBy(*order).withColumn("_pid", F.spark_partition_id()).persist()
    counts = ranked.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid", F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset")
    )
    local = ranked.withColumn("_local", F.row_number().over(Window.partitionBy("_pid").orderBy(*order)))
    out = local.join(F.broadcast(offsets), "_pid").withColumn(name, (F.col("_offset") + F.col("_local")).cast("long"))
    return out.drop("_pid", "_offset", "_local")
