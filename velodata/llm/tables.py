"""Reading the corpus tables and keeping intermediate results in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from velodata.session import prepare, work_area

#: Documents handed to a Python worker at a time, few enough for long texts.
BATCH_ROWS = 1000
#: Bytes handed over at a time; a single longer text goes alone.
BATCH_BYTES = 32 << 20


def prepare_corpus(spark: SparkSession) -> SparkSession:
    """The session settings of all jobs, and batches small enough for long texts."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    return prepare(spark)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One corpus table, ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str, group_bytes: int | None = None) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    A result used several times is computed once, and a lost executor costs a
    re-read instead of a recomputation. ``group_bytes`` makes the row groups of
    the files smaller than usual, for rows so long that a batch of them is large.
    """
    path = work_area(df.sparkSession, name)
    writer = df.write if group_bytes is None else df.write.option("parquet.block.size", group_bytes)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
