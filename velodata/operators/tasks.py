"""Rebalancing task intake: one task per idempotency key, and its created event."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velodata.schema import TASK_ACTIONS, TASK_AGGREGATE, TASK_CREATED

TASK_COLUMNS = ["id", "idempotency_key", "station_id", "action", "bike_count", "status", "created_at"]
REQUEST_COLUMNS = ["request_id", "idempotency_key", "station_id", "action", "bike_count", "received_at"]


def invalid_reason() -> Column:
    """Why a request can never create a task, or NULL when it is valid. Text is exact."""
    return (F.when(F.col("idempotency_key").isNull(), F.lit("missing_key"))
            .when(F.col("station_id").isNull(), F.lit("missing_station"))
            .when(~F.coalesce(F.col("action").isin(*TASK_ACTIONS), F.lit(False)), F.lit("invalid_action"))
            .when(~F.coalesce(F.col("bike_count") > 0, F.lit(False)), F.lit("invalid_bike_count")))


def accepted_requests(requests: DataFrame) -> DataFrame:
    """Per key, the earliest valid request by (received_at, request_id).

    An aggregate rather than a window, so that a client retrying one key
    without end is collapsed map-side instead of sorted in one task.
    """
    first = F.min_by(F.struct(*REQUEST_COLUMNS), F.struct("received_at", "request_id"))
    return (requests.where(invalid_reason().isNull())
            .groupBy("idempotency_key").agg(first.alias("_a"))
            .select(*[F.col(f"_a.{c}").alias(c) for c in REQUEST_COLUMNS]))


def intake(requests: DataFrame, stored_tasks: DataFrame | None = None) -> DataFrame:
    """New pending tasks: accepted requests whose key is not stored yet.

    Retries with a known key, equal or not, add nothing, so rerunning over the
    same requests and the stored tasks adds no task.
    """
    accepted = accepted_requests(requests)
    if stored_tasks is not None:
        accepted = accepted.join(stored_tasks.select("idempotency_key"), "idempotency_key", "left_anti")
    return accepted.select(F.col("request_id").alias("id"), "idempotency_key", "station_id", "action",
                           "bike_count", F.lit("pending").alias("status"),
                           F.col("received_at").alias("created_at"))


def created_events(tasks: DataFrame, outbox: DataFrame | None = None) -> DataFrame:
    """One 'created' outbox row per stored task that has none yet.

    Derived from the stored tasks rather than written beside them, so a rerun
    after a crash between the two writes fills in the missing events. The
    outbox id is the task id: one created event per task keeps it unique.
    """
    payload = F.to_json(F.struct(F.col("id").alias("task_id"), "station_id", "action", "bike_count"))
    events = tasks.select(
        F.col("id").alias("id"), F.lit(TASK_AGGREGATE).alias("aggregate_type"),
        F.col("id").alias("aggregate_id"), F.lit(TASK_CREATED).alias("event_type"),
        payload.alias("payload"), "created_at", F.lit(None).cast("timestamp").alias("published_at"))
    if outbox is not None:
        seen = outbox.where(F.col("event_type") == TASK_CREATED).select(F.col("aggregate_id"))
        events = events.join(seen, "aggregate_id", "left_anti")
    return events.select("id", "aggregate_type", "aggregate_id", "event_type", "payload",
                         "created_at", "published_at")


def request_rejects(requests: DataFrame, stored_tasks: DataFrame | None = None) -> DataFrame:
    """Every request that created no task, with why.

    Invalid requests get the first failing check; valid ones that lost to an
    earlier request of their key are a 'retry' when station, action and count
    equal the accepted request's, else a 'key_conflict'. ``stored_tasks`` names
    the accepted requests of this and all earlier runs; without it, the
    requests are taken to be all there are.
    """
    invalid = (requests.withColumn("reason", invalid_reason()).where(F.col("reason").isNotNull())
               .select("request_id", "idempotency_key", "reason"))
    accepted = (accepted_requests(requests).withColumnRenamed("request_id", "id") if stored_tasks is None
                else stored_tasks).select(
        "idempotency_key", F.col("id").alias("_accepted_id"),
        F.struct("station_id", "action", "bike_count").alias("_accepted"))
    valid = requests.where(invalid_reason().isNull())
    same = F.struct("station_id", "action", "bike_count") == F.col("_accepted")
    losers = (valid.join(accepted, "idempotency_key")
              .where(F.col("request_id") != F.col("_accepted_id"))
              .select("request_id", "idempotency_key",
                      F.when(same, F.lit("retry")).otherwise(F.lit("key_conflict")).alias("reason")))
    return invalid.unionByName(losers)
