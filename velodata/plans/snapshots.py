"""Status messages to stored snapshots, and the reports built on the snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velodata.operators import risk
from velodata.operators import snapshots as snap_ops
from velodata.session import prepare, work_area
from velodata.sinks import snapshot_store
from velodata.sources import status_messages as msg
from velodata.sources.tables import read_table

# End of the message archive: the instant the risk ranking and empty minutes are taken at.
ARCHIVE_END = "2024-03-28 19:00:00"


def decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status messages with a value, parsed, with the record kept as a variant."""
    prepare(spark)
    return msg.decode_messages(read_table(spark, data_dir, "status_messages"))


def usable_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed usable status records, replays included."""
    return msg.normalize(decoded(spark, data_dir))


def snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """One snapshot per (station_id, last_reported), first arrival winning."""
    return snap_ops.first_arrivals(usable_records(spark, data_dir))


def status_event_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status messages with a value, parsed; redeliveries included."""
    return decoded(spark, data_dir).select("partition", "offset", "key", "parsed", "station_id",
                                           "last_reported", "arrived_at")


def status_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each usable status record typed."""
    return usable_records(spark, data_dir)


def status_event_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status messages that cannot become snapshots, with the reason."""
    return msg.quarantine(decoded(spark, data_dir))


def snapshot_insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each (station, report time) once, first arrival winning, and read the table back.

    Messages are written in two arrival-ordered batches, the second deduplicated
    against what the first stored, as a consumer appending batch by batch does.
    """
    store = work_area(spark, "snapshots")
    records = usable_records(spark, data_dir)
    split = records.select(F.percentile_approx(F.unix_micros("arrived_at"), 0.5, 1000)).first()[0]
    if split is not None:
        early = records.where(F.unix_micros("arrived_at") <= split)
        late = records.where(F.unix_micros("arrived_at") > split)
        for part in (early, late):
            snapshot_store.append_new(spark, snap_ops.first_arrivals(part), store)
    stored = snapshot_store.read_store(spark, store)
    if stored is None:
        return snapshots(spark, data_dir).limit(0)
    return stored.select(*snap_ops.SNAPSHOT_COLUMNS)


def snapshot_daily_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshots stored by UTC day of observation, read back with the day."""
    store = work_area(spark, "snapshots")
    snapshot_store.append_new(spark, snapshots(spark, data_dir), store)
    return (snapshot_store.read_days(spark, store)
            .select("observed_date", "station_id", "last_reported", "observed_at"))


def snapshot_retention_prune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshots left after dropping whole days older than one day before 2024-03-29."""
    store = work_area(spark, "snapshots")
    snapshot_store.append_new(spark, snapshots(spark, data_dir), store)
    cutoff = snapshot_store.retention_cutoff("2024-03-29 00:00:00", 1)
    snapshot_store.drop_days_before(spark, store, cutoff)
    stored = snapshot_store.read_store(spark, store)
    if stored is None:
        return snapshots(spark, data_dir).select(
            F.to_date("observed_at").alias("observed_date"), "station_id", "last_reported").limit(0)
    return stored.select("observed_date", "station_id", "last_reported")


def stg_station_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten snapshot columns analysts use."""
    return snap_ops.staged(snapshots(spark, data_dir))


def station_status_hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly bike availability per station."""
    return snap_ops.hourly_rollup(snapshots(spark, data_dir))


def station_empty_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes each station had no bikes, up to the end of the archive."""
    return snap_ops.empty_minutes(snapshots(spark, data_dir), ARCHIVE_END)


def station_full_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes each station had no docks free, up to the end of the archive."""
    return snap_ops.empty_minutes(snapshots(spark, data_dir), ARCHIVE_END, "num_docks_available", "full_minutes")


def station_silence_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations that sent nothing for more than 20 minutes, up to the end of the archive."""
    return snap_ops.silence_spells(snapshots(spark, data_dir), ARCHIVE_END)


def status_report_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate delivery lag percentiles per station."""
    return snap_ops.report_lag_quantiles(usable_records(spark, data_dir))


def minutes_to_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 stations closest to running out of bikes at the end of the archive."""
    return risk.minutes_to_empty(snapshots(spark, data_dir), ARCHIVE_END)


def risk_task_proposals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dropoff tasks proposed for ranked stations that run empty within the hour."""
    ranking = risk.minutes_to_empty(snapshots(spark, data_dir), ARCHIVE_END)
    return risk.dropoff_proposals(ranking, ARCHIVE_END)


def stream_ingest_rate_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable records per minute of arrival, computed in one batch."""
    return snap_ops.rows_per_minute(usable_records(spark, data_dir))
