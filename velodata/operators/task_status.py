"""Rebalancing tasks followed from pending to completed or cancelled, and what the crews moved.

Status reports come late, repeated and out of order, so a task's state is
derived from the set of its reports: ordered by when the status changed, the
first final one ends the task and nothing after it counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velodata.schema import TASK_STATUSES

FINAL_STATUSES = ["completed", "cancelled"]
TASK_STATE_COLUMNS = ["id", "station_id", "action", "bike_count", "status", "created_at", "started_at", "finished_at"]


def task_states(tasks: DataFrame, events: DataFrame) -> DataFrame:
    """Every task with its current status and when it was started and finished.

    One aggregate per task over its usable reports. A start reported after the
    end was never applied, so it leaves ``started_at`` NULL.
    """
    report = F.struct("changed_at", "event_id", "status")
    per_task = (events.where(F.col("status").isin(*TASK_STATUSES)).groupBy("task_id")
                .agg(F.min(F.when(F.col("status").isin(*FINAL_STATUSES), report)).alias("_final"),
                     F.min(F.when(F.col("status") == "in_progress", report)).alias("_start"),
                     F.max(report).alias("_last")))
    applied_start = F.col("_final").isNull() | (F.col("_start") < F.col("_final"))
    return (tasks.drop("started_at", "finished_at").join(per_task, tasks["id"] == per_task["task_id"], "left")
            .withColumn("status", F.coalesce("_final.status", "_last.status", "status"))
            .withColumn("started_at", F.when(applied_start, F.col("_start.changed_at")))
            .withColumn("finished_at", F.col("_final.changed_at"))
            .select(*TASK_STATE_COLUMNS))


def unusable_events(tasks: DataFrame, events: DataFrame) -> DataFrame:
    """Status reports that change no task, because of their status or because no such task exists."""
    known = tasks.select(F.col("id").alias("task_id"), F.lit(True).alias("_known"))
    reason = (F.when(~F.coalesce(F.col("status").isin(*TASK_STATUSES), F.lit(False)), F.lit("unknown_status"))
              .when(F.col("_known").isNull(), F.lit("unknown_task")))
    return (events.join(known, "task_id", "left").withColumn("reason", reason)
            .where(F.col("reason").isNotNull()).select("event_id", "task_id", "status", "changed_at", "reason"))


def completed(states: DataFrame) -> DataFrame:
    """Completed tasks with ``completed_at``."""
    return (states.where(F.col("status") == "completed")
            .select(F.col("id").alias("task_id"), "station_id", "action", "bike_count",
                    F.col("finished_at").alias("completed_at")))
