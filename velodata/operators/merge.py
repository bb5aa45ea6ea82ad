"""Merging a batch into a stored table by key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHANGE = "_change"


def marked_changes(stored: DataFrame, batch: DataFrame, key: list[str]) -> DataFrame:
    """All rows of both tables, each marked ``kept``, ``replaced`` (stored, with its key in the batch) or ``loaded``.

    The delete is never limited to a partition or month: rides re-listed by a
    later file replace their earlier copy wherever it is.
    """
    again = batch.select(*key).withColumn("_again", F.lit(True))
    marked = stored.join(again, key, "left").withColumn(
        CHANGE, F.when(F.col("_again"), "replaced").otherwise("kept")).drop("_again")
    return marked.unionByName(batch.withColumn(CHANGE, F.lit("loaded")))


def without_replaced(marked: DataFrame) -> DataFrame:
    """The merged table, from its marked rows."""
    return marked.where(F.col(CHANGE) != "replaced").drop(CHANGE)


def replace_by_key(stored: DataFrame, batch: DataFrame, key: list[str]) -> DataFrame:
    """The table after deleting every stored row whose key is in the batch, then inserting the batch."""
    return without_replaced(marked_changes(stored, batch, key))
