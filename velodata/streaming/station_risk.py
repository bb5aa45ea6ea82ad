"""The ranking of stations that run out of bikes first, kept current by a stream of status messages.

Each station's reports within the time window are its state, so a micro-batch
reads only the stations it brings news of, however many snapshots are stored.
Late records count as long as they lie in the window. The drain rates of all
stations, one row each, are written after every batch.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from velodata.operators import risk
from velodata.sinks import batch_state
from velodata.sources.status_messages import decode_messages, normalize
from velodata.streaming.keyed_state import disk_backed

WINDOW_MINUTES = 30

_REPORTS = "array<struct<last_reported:bigint,num_bikes_available:int>>"


class RecentReports(StatefulProcessor):
    """Keeps the first arrival of each report of a station, and returns all of them when there is a new one."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.reports = handle.getMapState("reports", "last_reported bigint", "num_bikes_available int")

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        held = {time: bikes for (time,), (bikes,) in self.reports.iterator()}
        known = len(held)
        for row in sorted(rows, key=lambda row: (row.arrived_at, row.partition, row.offset)):
            if row.last_reported not in held:
                held[row.last_reported] = row.num_bikes_available
                self.reports.updateValue((row.last_reported,), (row.num_bikes_available,))
        if len(held) > known:
            yield Row(station_id=key[0], reports=sorted(held.items()))

    def close(self) -> None:
        """Nothing is held outside the state."""


def start_station_risk(messages: DataFrame, rates: str, checkpoint: str, as_of: str,
                       window_minutes: int = WINDOW_MINUTES, trigger: dict | None = None) -> StreamingQuery:
    """Keep the drain rates of all stations at ``as_of`` current over a stream of keyed status messages.

    Replayed records change nothing, and a batch repeated after a restart
    starts from the state before it and replaces its own rates.
    """
    recent = risk.within_window(normalize(decode_messages(messages)), as_of, window_minutes).select(
        "station_id", "last_reported", "num_bikes_available", "arrived_at", "partition", "offset")
    windows = recent.groupBy("station_id").transformWithState(
        RecentReports(), f"station_id string, reports {_REPORTS}", "Update", "None")

    def refresh(batch: DataFrame, batch_id: int) -> None:
        reports = batch.select("station_id", F.inline("reports")).withColumn(
            "observed_at", F.timestamp_seconds("last_reported"))
        changed = risk.drain_rates(reports, as_of, window_minutes)
        before = batch_state.before(batch.sparkSession, rates, batch_id)
        if before is not None:
            # One pass over both: of a station's two rows, the new one stays.
            both = before.withColumn("_new", F.lit(False)).unionByName(changed.withColumn("_new", F.lit(True)))
            changed = both.groupBy("station_id").agg(F.max_by(F.struct(*changed.columns[1:]), "_new").alias("rate")).select(
                "station_id", "rate.*")
        batch_state.write(changed, rates, batch_id)

    with disk_backed(messages.sparkSession):
        return (windows.writeStream.outputMode("update").foreachBatch(refresh)
                .option("checkpointLocation", checkpoint)
                .trigger(**(trigger or {"processingTime": "5 seconds"})).start())


def read_ranking(spark: SparkSession, rates: str, top: int = 50) -> DataFrame | None:
    """The ``top`` stations soonest to run empty as of the last batch, or None before the first one."""
    newest = batch_state.latest(spark, rates)
    return None if newest is None else risk.soonest_empty(newest, top)
