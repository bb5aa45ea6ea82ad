"""The status poller as a stream: per-station change detection with keyed state.

A station is emitted when it was not in its system's previous good poll or a
tracked field changed, exactly as the batch change log does over an archive.

The stations of a system are dealt into a fixed number of parts. Each good poll
sends one row to every part, with the part's stations in it, also if there are
none, so every part knows which poll came before. A part keeps its last good poll
and the last listing of each of its stations. Only entries of stations that a
poll lists are written, and a large system is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from velodata.schema import POLL_TRACKED, STATUS_TOPIC
from velodata.sources.status_feed import classified_polls
from velodata.streaming.keyed_state import disk_backed

#: Parts that the stations of a system are dealt into: several for each core, so that the cores get like shares.
PARTS = 32

_MESSAGES = "poll_id bigint, key string, value string"
_LISTING = f"poll_id bigint, {', '.join(f'{name} bigint' for name in POLL_TRACKED)}"


def station_parts(payloads: DataFrame, parts: int = PARTS) -> DataFrame:
    """One row per good poll and part: poll_id, system_id, part and its stations in the order of the payload.

    Of a station listed twice in a poll, both records are there; the later one counts.
    Polls are long and arrive many to a file, so they are dealt to all cores before they are parsed.
    """
    station = lambda rec: F.try_variant_get(rec, "$.station_id", "string")
    record = lambda rec: F.struct(
        station(rec).alias("station_id"),
        *[F.try_variant_get(rec, f"$.{name}", "bigint").alias(name) for name in POLL_TRACKED],
        F.to_json(rec).alias("record"), F.pmod(F.xxhash64(station(rec)), F.lit(parts)).alias("part"))
    spread = payloads.repartition(payloads.sparkSession.sparkContext.defaultParallelism)
    good = classified_polls(spread).where(F.col("reason").isNull())
    # The one-row generator keeps the records from being taken apart again for each part.
    listed = good.select("poll_id", "system_id", F.inline(F.array(F.struct(F.transform("_stations", record).alias("all")))))
    of_part = lambda part: F.struct(part.alias("part"), F.filter("all", lambda s: s["part"] == part).alias("stations"))
    return listed.select("poll_id", "system_id", F.inline(F.transform(F.sequence(F.lit(0), F.lit(parts - 1)), of_part)))


class ChangeDetector(StatefulProcessor):
    """Compares each poll with the one before, for one part of a system's stations."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.last_poll = handle.getValueState("last_poll", "poll_id bigint")
        self.listings = handle.getMapState("listings", "station_id string", _LISTING)

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        before = self.last_poll.get()[0] if self.last_poll.exists() else None
        known: dict[str, tuple | None] = {}  # listings read or changed in this batch
        touched = set()
        for poll in sorted(rows, key=lambda row: row.poll_id):
            if before is not None and poll.poll_id <= before:
                continue
            for station, listed in {s["station_id"]: s for s in poll.stations if s["station_id"] is not None}.items():
                _, *fields, record, _ = listed.values()
                if station not in known:
                    held = (station,)
                    known[station] = tuple(self.listings.getValue(held)) if self.listings.containsKey(held) else None
                if known[station] is None or known[station] != (before, *fields):
                    yield Row(poll_id=poll.poll_id, key=station, value=record)
                known[station] = (poll.poll_id, *fields)
                touched.add(station)
            before = poll.poll_id
        for station in touched:
            self.listings.updateValue((station,), known[station])
        if before is not None:
            self.last_poll.update((before,))

    def close(self) -> None:
        """Nothing is held outside the state."""


def detect_changes(payloads: DataFrame, parts: int = PARTS) -> DataFrame:
    """The messages of a stream of status polls: poll_id, topic, key (the station) and value (its record).

    Polls must arrive in the order of their ids, in batches of any size. A poll
    that is not newer than its system's last one changes nothing.
    """
    changes = station_parts(payloads, parts).groupBy("system_id", "part").transformWithState(
        ChangeDetector(), _MESSAGES, "Append", "None")
    return changes.select("poll_id", F.lit(STATUS_TOPIC).alias("topic"), "key", "value")


def start_status_changes(payloads: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Publish the changes of a stream of polls.

    Every batch writes one folder of the sink. A batch repeated after a restart
    starts from the state before it and replaces its own messages.
    """
    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    with disk_backed(payloads.sparkSession):
        return (detect_changes(payloads).writeStream.foreachBatch(publish)
                .option("checkpointLocation", checkpoint)
                .trigger(**(trigger or {"processingTime": "30 seconds"})).start())


def read_messages(spark: SparkSession, sink: str) -> DataFrame:
    """Messages published so far: poll_id, topic, key, value."""
    return spark.read.parquet(sink).select("poll_id", "topic", "key", "value")
