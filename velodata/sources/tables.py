"""Reading the landed input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer partitions than the cluster has cores.

    A large file written as one row group is read by one task, and parsing
    its JSON or times would then run on one core. Scans of many files
    already yield enough partitions and pass through without a shuffle.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        partitions = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without a local context (Spark Connect) leave the scan as planned.
        return df
    return df.repartition(cores) if partitions < cores else df


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One landed Parquet table, ``<data_dir>/<name>.parquet``, spread over the cores."""
    return spread(spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet"))
