"""A stream's state table, one complete Parquet folder per micro-batch.

The state before batch N is what batch N-1 left, found by its name alone.
Only a batch that follows a gap looks through the folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from velodata.sinks import files


def _folder(root: str, batch_id: int) -> str:
    return f"{root}/b={batch_id:09d}"


def is_complete(spark: SparkSession, root: str, batch_id: int) -> bool:
    return files.exists(spark, f"{_folder(root, batch_id)}/_SUCCESS")


def before(spark: SparkSession, root: str, batch_id: int) -> DataFrame | None:
    """The state that the batches before ``batch_id`` left, or None."""
    if batch_id > 0 and is_complete(spark, root, batch_id - 1):
        return spark.read.parquet(_folder(root, batch_id - 1))
    earlier = sorted((int(n[2:]) for n in files.child_folders(spark, root)
                      if n.startswith("b=") and int(n[2:]) < batch_id), reverse=True)
    found = next((b for b in earlier if is_complete(spark, root, b)), None)
    return None if found is None else spark.read.parquet(_folder(root, found))


def latest(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest complete state, or None."""
    return before(spark, root, 10 ** 9)


def write(state: DataFrame, root: str, batch_id: int) -> None:
    """Store the state after ``batch_id``; a replayed batch overwrites its own."""
    state.write.mode("overwrite").parquet(_folder(root, batch_id))
