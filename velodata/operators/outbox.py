"""The transactional outbox: pending events, routing to topics, acknowledgements."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velodata.functions.columns import iso_utc_text
from velodata.schema import OUTBOX_ROUTES

OUTBOX_COLUMNS = ["id", "aggregate_type", "aggregate_id", "event_type", "payload", "created_at"]


def pending(outbox: DataFrame, limit: int = 100) -> DataFrame:
    """The ``limit`` oldest unpublished events by (created_at, id), position 1 the oldest."""
    batch = (outbox.where(F.col("published_at").isNull())
             .orderBy("created_at", "id").limit(limit))
    w = Window.orderBy("created_at", "id")
    return batch.select(F.row_number().over(w).cast("int").alias("position"), *OUTBOX_COLUMNS)


def topic_of(event_type: Column) -> Column:
    """The topic an event type is routed to, NULL when unmapped."""
    routes = F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in OUTBOX_ROUTES.items()))
    return F.element_at(routes, event_type)


def route(events: DataFrame) -> DataFrame:
    """Keyed message envelopes for events of a mapped type; unmapped events are left out.

    The key is the outbox id as text, so consumers can deduplicate redeliveries.
    The payload is nested as a JSON object and ``created_at`` is ISO-8601 UTC.
    """
    envelope = F.struct(
        F.col("id").alias("outbox_id"), "event_type", "aggregate_type", "aggregate_id",
        F.try_parse_json(F.col("payload")).alias("payload"), iso_utc_text(F.col("created_at")).alias("created_at"))
    routed = events.withColumn("topic", topic_of(F.col("event_type"))).where(F.col("topic").isNotNull())
    return routed.select(F.col("id").alias("outbox_id"), "topic", F.col("id").cast("string").alias("key"),
                         F.to_json(envelope, {"ignoreNullFields": "false"}).alias("value"))


def first_acknowledgements(acks: DataFrame) -> DataFrame:
    """Per outbox id, the earliest delivery the broker acknowledged (error NULL)."""
    return (acks.where(F.col("error").isNull())
            .groupBy("outbox_id").agg(F.min("reported_at").alias("acked_at")))


def mark_published(outbox: DataFrame, acks: DataFrame) -> DataFrame:
    """The outbox with ``published_at`` set from acknowledgements, never cleared or moved.

    Only routed events can have been delivered, so only they take an
    acknowledgement; failed reports and reports for unknown ids change nothing.
    """
    first = first_acknowledgements(acks)
    joined = outbox.join(first, outbox["id"] == first["outbox_id"], "left")
    routed = topic_of(F.col("event_type")).isNotNull()
    published = F.coalesce(F.col("published_at"), F.when(routed, F.col("acked_at")))
    return joined.select(*OUTBOX_COLUMNS, published.alias("published_at"))


def unacknowledged(outbox: DataFrame, acks: DataFrame) -> DataFrame:
    """A message for every event of a mapped type that no acknowledgement covers, with its failures so far.

    All of them, not a first batch: whatever a broker outage left behind goes
    out again. Exact copies of a failure report count once.
    """
    marked = mark_published(outbox, acks)
    failures = (acks.where(F.col("error").isNotNull()).distinct().groupBy("outbox_id")
                .agg(F.count(F.lit(1)).alias("failed_attempts"),
                     F.max(F.struct("reported_at", "error")).alias("_last")))
    return (route(marked.where(F.col("published_at").isNull())).join(failures, "outbox_id", "left")
            .select("outbox_id", "topic", "key", "value", F.coalesce("failed_attempts", F.lit(0)).alias("failed_attempts"),
                    F.col("_last.error").alias("last_error")))


def backlog_age(marked: DataFrame, as_of: str) -> DataFrame:
    """Per event type: pending events, the oldest one's creation time and its age in seconds."""
    waiting = F.col("published_at").isNull()
    oldest = F.min(F.when(waiting, F.col("created_at")))
    age = F.timestamp_diff("MICROSECOND", F.col("oldest_created_at"), F.lit(as_of).cast("timestamp")) / 1e6
    return (marked.groupBy("event_type")
            .agg(F.count_if(waiting).alias("pending"), oldest.alias("oldest_created_at"))
            .withColumn("max_age_seconds", age))


def delivered_once(acks: DataFrame) -> DataFrame:
    """Per outbox id acknowledged at least once: deliveries and the first delivery's position."""
    ok = acks.where(F.col("error").isNull())
    first = F.min_by(F.struct("reported_at", "partition", "offset"), F.struct("reported_at", "offset"))
    return (ok.groupBy("outbox_id")
            .agg(F.count(F.lit(1)).alias("deliveries"), first.alias("_f"))
            .select("outbox_id", "deliveries", F.col("_f.reported_at").alias("first_reported_at"),
                    F.col("_f.partition").alias("first_partition"), F.col("_f.offset").alias("first_offset")))
