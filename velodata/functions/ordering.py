"""Global row positions without funnelling rows through one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velodata.session import materialized

# Bits of monotonically_increasing_id that hold the row index within its partition.
_ROW_BITS = 33


def with_global_position(df: DataFrame, order: list[str], name: str = "position",
                         partitions: int | None = None) -> DataFrame:
    """Add the 1-based position of each row in the total order ``order``.

    A window without a partition key would send every row to one task. Here
    rows are range-partitioned and sorted, each row gets its index within its
    partition, and a prefix sum over the per-partition counts (one row per
    partition) gives the offsets. ``order`` must be a total order. The ranges come
    from a sample, so the ranged rows are written once: computing them again for
    the counts could cut them elsewhere.
    """
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    ranged = materialized(df.repartitionByRange(n, *order).sortWithinPartitions(*order)
                          .withColumn("_pid", F.spark_partition_id())
                          .withColumn("_idx", F.monotonically_increasing_id()
                                      - F.shiftleft(F.spark_partition_id().cast("bigint"), _ROW_BITS)))
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_offset"))
    return (ranged.join(F.broadcast(offsets), "_pid")
            .withColumn(name, F.col("_offset") + F.col("_idx") + 1)
            .drop("_pid", "_idx", "_offset"))
