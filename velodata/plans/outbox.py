"""Task intake, the outbox relay's reads and writes, and delivery reports."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from velodata.operators import outbox as ob
from velodata.operators import tasks
from velodata.operators.quality import enforced, outbox_rules, task_rules
from velodata.session import prepare, work_area
from velodata.sinks import files, versions
from velodata.sources.tables import read_table
from velodata.streaming.outbox_relay import file_publisher

# Instant the outbox backlog is measured at.
BACKLOG_AS_OF = "2024-04-01 00:00:00"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, data_dir, name)


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    return spark.read.parquet(path) if files.exists(spark, path) else None


def run_intake(spark: SparkSession, requests: DataFrame, tasks_path: str, outbox_path: str,
               rejects_path: str | None = None) -> None:
    """Accept new tasks into the task table, then add their created events to the outbox.

    Both steps read what is stored, so running again after a crash between
    the two writes adds the missing events and no task twice. Requests that
    create no task are added to ``rejects_path`` with the reason, each once.
    """
    stored = _read_or_none(spark, tasks_path)
    enforced(tasks.intake(requests, stored), task_rules()).write.mode("append").parquet(tasks_path)
    all_tasks = spark.read.parquet(tasks_path)
    if rejects_path is not None:
        rejects, reported = tasks.request_rejects(requests, all_tasks), _read_or_none(spark, rejects_path)
        if reported is not None:
            rejects = rejects.join(reported.select("request_id"), "request_id", "left_anti")
        rejects.write.mode("append").parquet(rejects_path)
    events = tasks.created_events(all_tasks, _read_or_none(spark, outbox_path))
    enforced(events, outbox_rules()).write.mode("append").parquet(outbox_path)


def rebalance_task_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tasks accepted from the requests, one per key, after a run and a rerun of the intake."""
    requests = _table(spark, data_dir, "task_requests")
    area = work_area(spark, "tasks")
    run_intake(spark, requests, f"{area}/tasks", f"{area}/outbox", f"{area}/rejects")
    run_intake(spark, requests, f"{area}/tasks", f"{area}/outbox", f"{area}/rejects")
    return spark.read.parquet(f"{area}/tasks").select(*tasks.TASK_COLUMNS)


def task_request_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every task request that did not create a task, with the reason."""
    return tasks.request_rejects(_table(spark, data_dir, "task_requests"))


def outbox_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 oldest unpublished outbox events."""
    return ob.pending(_table(spark, data_dir, "outbox_events"))


def outbox_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pending event of a mapped type as a keyed message for its topic."""
    outbox = _table(spark, data_dir, "outbox_events")
    return ob.route(outbox.where(outbox["published_at"].isNull()))


def outbox_mark_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """The outbox after applying the broker's acknowledgements."""
    marked = ob.mark_published(_table(spark, data_dir, "outbox_events"),
                               _table(spark, data_dir, "delivery_acks"))
    return marked.select("id", "published_at", marked["published_at"].isNull().alias("pending"))


def redeliver(spark: SparkSession, outbox: DataFrame, acks: DataFrame, store: str,
              publish: Callable[[DataFrame, int], DataFrame], attempt: int = 0) -> DataFrame:
    """Send every unacknowledged event again and store the outbox as the new delivery reports leave it.

    Run on a schedule, it needs no new outbox rows to retry what failed.
    Returns the messages that were sent.
    """
    due_path = f"{store}/due/attempt={attempt}"
    ob.unacknowledged(outbox, acks).write.mode("overwrite").parquet(due_path)
    due = spark.read.parquet(due_path)
    reports = publish(due.select("topic", "key", "value", "outbox_id"), attempt)
    known = ["outbox_id", "topic", "reported_at", "error"]
    versions.write_next(spark, ob.mark_published(outbox, acks.select(*known).unionByName(reports.select(*known))),
                        f"{store}/outbox")
    return due


def outbox_redelivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """The messages sent again because no acknowledgement covers them, with their failures so far."""
    store = work_area(spark, "redelivery")
    return redeliver(spark, _table(spark, data_dir, "outbox_events"), _table(spark, data_dir, "delivery_acks"),
                     store, file_publisher(f"{store}/messages"))


def outbox_backlog_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pending events per type after acknowledgements, and the age of the oldest."""
    marked = ob.mark_published(_table(spark, data_dir, "outbox_events"),
                               _table(spark, data_dir, "delivery_acks"))
    return ob.backlog_age(marked, BACKLOG_AS_OF)


def rebalance_event_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per delivered outbox id, however often it was delivered."""
    return ob.delivered_once(_table(spark, data_dir, "delivery_acks"))
