"""Session settings every job relies on, and the shared work area for written tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings the operators assume.

    Times are UTC throughout: zone-less trip times are read and truncated as UTC
    wall-clock, and epoch report times become UTC instants. Adaptive execution
    re-plans joins from runtime sizes and coalesces small shuffle partitions.
    Of a key repeated within a JSON object, the last value counts.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """Folder shared by all executors where jobs may write tables.

    It is the cluster's ``spark.checkpoint.dir``, which also becomes the
    context's checkpoint directory. Only a local session without one gets a
    fresh temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir must name a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="velodata-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_area(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/velodata/{name}-{uuid.uuid4().hex}"


def materialized(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, cutting its lineage.

    For a result that a job reuses several times: it is computed once, and a
    lost executor costs a re-read instead of a recomputation.
    """
    path = work_area(df.sparkSession, "materialized")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
