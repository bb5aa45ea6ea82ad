"""The trip lake: Parquet under ``year=YYYY/month=MM``, one partition per file month.

The partition is the month of the source file, never the month a ride
started, so a corrected file replaces exactly what it delivered before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velodata.schema import TRIP_COLUMNS


def month_path(lake: str, year: int, month: int) -> str:
    return f"{lake.rstrip('/')}/year={year:04d}/month={month:02d}"


def overwrite_month(batch: DataFrame, lake: str, year: int, month: int) -> None:
    """Replace one month of the lake with ``batch``; other months are untouched.

    Writing straight into the month's folder also empties it when the batch
    is empty, which a dynamic partition overwrite would not do.
    """
    batch.select(*TRIP_COLUMNS).write.mode("overwrite").parquet(month_path(lake, year, month))


def read_lake(spark: SparkSession, lake: str) -> DataFrame:
    """The whole lake with ``year`` and ``month`` from the folder names."""
    return spark.read.parquet(lake).withColumn("year", F.col("year").cast("int")).withColumn(
        "month", F.col("month").cast("int"))


def read_month(spark: SparkSession, lake: str, year: int, month: int) -> DataFrame:
    """One month of the lake in stored-table order; the filter prunes every other partition."""
    lake_df = spark.read.parquet(lake)
    return lake_df.where((F.col("year") == year) & (F.col("month") == month)).select(*TRIP_COLUMNS)


def write_quarantine(rejects: DataFrame, root: str) -> None:
    """Write rejected lines beside the lake, partitioned by the same file months."""
    (rejects.withColumnRenamed("file_year", "year").withColumnRenamed("file_month", "month")
     .write.mode("overwrite").partitionBy("year", "month").parquet(root))


def overwrite_quarantine_month(rejects: DataFrame, root: str, year: int, month: int) -> None:
    """Replace one file month of the quarantine, like the lake month it belongs to."""
    (rejects.drop("file_year", "file_month")
     .write.mode("overwrite").parquet(month_path(root, year, month)))
