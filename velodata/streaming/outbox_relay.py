"""The outbox relay as a stream: publish pending events at least once, mark them once acknowledged.

Every unpublished event of a mapped type becomes a message that waits in keyed
state until an acknowledgement for it arrives. It is sent when it comes in, and a
timer sends it again whenever the wait was in vain, so a failed delivery goes out
again even if no further events arrive. Delivery reports come back as a second
stream, from the folder to which the relay writes them. State holds pending
events only. Consumers can drop redeliveries by the message key, the outbox id.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from velodata.operators import outbox as ob
from velodata.sinks import files
from velodata.sinks.messages import write_messages
from velodata.streaming.keyed_state import disk_backed
from velodata.streaming.sources import file_stream

#: Takes the messages of a batch and its number, and returns delivery reports.
Publisher = Callable[[DataFrame, int], DataFrame]

REPORTS = "outbox_id bigint, topic string, reported_at timestamp, error string"
#: How long a message waits for its acknowledgement before it is sent again.
RETRY_SECONDS = 30

_MESSAGE = "outbox_id bigint, topic string, key string, value string"


def file_publisher(messages_path: str) -> Publisher:
    """Publish by appending the messages to a Parquet message log, one folder per batch.

    A completed write acknowledges every message of the batch; a batch sent
    again after a restart is appended again, which consumers drop by key.
    """
    def publish(messages: DataFrame, batch_id: int) -> DataFrame:
        folder = f"{messages_path}/batch_id={batch_id}"
        write_messages(messages, folder)
        written = messages.sparkSession.read.parquet(folder)
        return written.select(F.col("key").cast("bigint").alias("outbox_id"), "topic",
                              F.current_timestamp().alias("reported_at"),
                              F.lit(None).cast("string").alias("error"))
    return publish


class PendingMessages(StatefulProcessor):
    """Holds one message until it is acknowledged, and sends it again when its timer runs out."""

    def __init__(self, retry_seconds: float):
        self.retry_ms = int(retry_seconds * 1000)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.message = handle.getValueState("message", "topic string, key string, value string")

    def _send(self, key, timerValues) -> Row:
        topic, message_key, value = self.message.get()
        self.handle.registerTimer(timerValues.getCurrentProcessingTimeInMs() + self.retry_ms)
        return Row(outbox_id=key[0], topic=topic, key=message_key, value=value)

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        rows = list(rows)  # an event and its delivery reports: one or a few
        if any(row.acknowledged for row in rows):
            self.message.clear()
            for timer in list(self.handle.listTimers()):
                self.handle.deleteTimer(timer)
            return
        event = next((row for row in rows if row.value is not None), None)
        if event is not None and not self.message.exists():
            self.message.update((event.topic, event.key, event.value))
            yield self._send(key, timerValues)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        if self.message.exists():
            yield self._send(key, timerValues)

    def close(self) -> None:
        """Nothing is held outside the state."""


def due_messages(outbox_rows: DataFrame, reports: DataFrame, retry_seconds: float = RETRY_SECONDS) -> DataFrame:
    """Messages to send now, given the streams of outbox rows and of delivery reports.

    Events are routed first: those of unmapped types and those already published
    never enter the state. A failure report leaves the timer running.
    """
    events = ob.route(outbox_rows.where(F.col("published_at").isNull()))
    nothing = F.lit(None).cast("string")
    answers = reports.select("outbox_id", nothing.alias("topic"), nothing.alias("key"), nothing.alias("value"),
                             F.col("error").isNull().alias("acknowledged"))
    rows = events.withColumn("acknowledged", F.lit(False)).unionByName(answers)
    return rows.groupBy("outbox_id").transformWithState(
        PendingMessages(retry_seconds), _MESSAGE, "Append", "ProcessingTime")


def start_outbox_relay(outbox_rows: DataFrame, reports_path: str, checkpoint: str, publish: Publisher,
                       max_per_batch: int | None = None, retry_seconds: float = RETRY_SECONDS,
                       trigger: dict | None = None) -> StreamingQuery:
    """Start relaying a stream of outbox rows through ``publish``.

    Delivery reports are written to ``reports_path``, a folder for each batch,
    and read from there. With ``max_per_batch`` the oldest due messages go out,
    and the others when their timers run out.
    """
    spark = outbox_rows.sparkSession
    if not files.exists(spark, reports_path):  # a stream needs its folder to exist
        spark.createDataFrame([], REPORTS).write.parquet(f"{reports_path}/start")
    reports = file_stream(spark, f"{reports_path}/*", REPORTS)

    def send(batch: DataFrame, batch_id: int) -> None:
        due = batch if max_per_batch is None else batch.orderBy("outbox_id").limit(max_per_batch)
        due = due.persist()  # publishing and reporting must see the same messages
        try:
            if not due.isEmpty():
                (publish(due, batch_id).select("outbox_id", "topic", "reported_at", "error")
                 .write.mode("overwrite").parquet(f"{reports_path}/batch_id={batch_id}"))
        finally:
            due.unpersist()

    with disk_backed(spark):
        return (due_messages(outbox_rows, reports, retry_seconds).writeStream.foreachBatch(send)
                .option("checkpointLocation", checkpoint)
                .trigger(**(trigger or {"processingTime": "5 seconds"})).start())


def relay_state(spark: SparkSession, outbox: DataFrame, reports_path: str) -> DataFrame:
    """The outbox with the relay's acknowledgements so far: id, event type, published_at, pending."""
    reports = spark.read.schema(REPORTS).parquet(f"{reports_path}/*")
    marked = ob.mark_published(outbox, reports)
    return marked.select("id", "event_type", "published_at", F.col("published_at").isNull().alias("pending"))
