"""Snapshot rows written per minute of arrival, counted by a stream.

Counts include replays that the insert ignores: this is the consumer's
write rate, not the table's growth. The counts are the stream's own state and
no minute is ever closed, so a record counts however late it comes: the state
grows by one row a minute, not with the traffic. Every micro-batch stores the
whole table, and readers take the newest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from velodata.sinks import batch_state
from velodata.sources.status_messages import decode_messages, normalize
from velodata.streaming.keyed_state import disk_backed


def start_ingest_rate(messages: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start counting usable records per one-minute tumbling window of ``arrived_at``."""
    rates = (normalize(decode_messages(messages)).groupBy(F.window("arrived_at", "1 minute").alias("w"))
             .agg(F.count(F.lit(1)).alias("rows_written")).select(F.col("w.start").alias("window_start"), "rows_written"))

    def handle(totals: DataFrame, batch_id: int) -> None:
        batch_state.write(totals, out, batch_id)

    with disk_backed(messages.sparkSession):
        return (rates.writeStream.outputMode("complete").foreachBatch(handle)
                .option("checkpointLocation", checkpoint)
                .trigger(**(trigger or {"processingTime": "1 minute"})).start())


def read_rates(spark: SparkSession, out: str) -> DataFrame | None:
    """The count of every minute so far, or None before the first batch."""
    return batch_state.latest(spark, out)
