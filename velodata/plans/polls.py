"""The status poller over an archive of polls: flattening, change detection, messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velodata.operators import polls as poll_ops
from velodata.operators.snapshots import SNAPSHOT_COLUMNS
from velodata.plans.snapshots import snapshots
from velodata.schema import STATUS_TOPIC
from velodata.session import materialized, prepare, work_area
from velodata.sinks import snapshot_store
from velodata.sinks.messages import write_messages
from velodata.sources import status_feed, status_messages
from velodata.sources.tables import read_table


def _payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, data_dir, "status_feed_payloads")


def latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per good poll and station, the later listing winning."""
    return poll_ops.latest_per_poll(status_feed.poll_records(_payloads(spark, data_dir)))


def sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense numbering of each system's good polls, stored, since the joins size it before they use it."""
    return materialized(poll_ops.poll_sequence(status_feed.good_poll_ids(_payloads(spark, data_dir))))


def status_feed_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per good poll and station, with the tracked fields and the whole record."""
    return latest(spark, data_dir).select("poll_id", "system_id", "fetched_at", "station_id",
                                          "num_bikes_available", "num_docks_available",
                                          "last_reported", "record")


def status_feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polls that could not be used: failed fetches, empty or unparseable payloads."""
    return status_feed.poll_rejects(_payloads(spark, data_dir))


def status_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per system, stations new or changed between its first two good polls."""
    diff = poll_ops.first_pair_diff(latest(spark, data_dir), sequence(spark, data_dir))
    return diff.select("poll_id", "station_id", "num_bikes_available", "num_docks_available",
                       "last_reported")


def listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every station listing of every good poll, repeats within a poll included."""
    return status_feed.poll_records(_payloads(spark, data_dir))


def status_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every station the poller emits over the archive of polls."""
    changes = poll_ops.change_log(listings(spark, data_dir), sequence(spark, data_dir))
    return changes.select("poll_id", "station_id", "num_bikes_available", "num_docks_available",
                          "last_reported")


def status_event_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed messages for every emitted station, written to a message sink and read back."""
    changes = poll_ops.change_log(listings(spark, data_dir), sequence(spark, data_dir))
    target = work_area(spark, "station-status-messages")
    write_messages(poll_ops.encode_messages(changes), target)
    return spark.read.parquet(target).select("poll_id", "topic", "key", "value")


def status_station_dropouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station, the good polls it was missing from after first appearing."""
    return poll_ops.dropouts(listings(spark, data_dir), sequence(spark, data_dir))


def backfill_snapshots(spark: SparkSession, payloads: DataFrame, store: str, rejects: str) -> None:
    """Add the changes found in archived polls to the snapshot store, where it has no such report yet.

    Records are typed like messages of the status topic, the earliest poll
    winning; those that cannot be used are kept with a reason.
    """
    sequence_of_polls = materialized(poll_ops.poll_sequence(status_feed.good_poll_ids(payloads)))
    emitted = poll_ops.with_previous(status_feed.poll_records(payloads), sequence_of_polls).where(poll_ops.is_change())
    messages = materialized(emitted.select(
        F.lit(STATUS_TOPIC).alias("topic"), F.lit(0).alias("partition"), F.col("poll_id").alias("offset"),
        F.col("station_id").alias("key"), F.col("record").alias("value"), F.col("fetched_at").alias("arrived_at")))
    decoded = status_messages.decode_messages(messages)
    w = Window.partitionBy("station_id", "last_reported").orderBy("offset")
    offered = (status_messages.normalize(decoded).withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1)
               .withColumnRenamed("arrived_at", "ingested_at"))
    snapshot_store.append_new(spark, offered, store)
    (status_messages.with_fields(decoded).withColumn("reason", status_messages.unusable_reason())
     .where(F.col("reason").isNotNull()).select(F.col("offset").alias("poll_id"), "key", "value", "reason")
     .write.mode("overwrite").parquet(rejects))


def snapshot_gap_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The snapshot store after filling its gaps from the archived status polls."""
    area = work_area(spark, "snapshot-backfill")
    stored = snapshots(spark, data_dir)
    snapshot_store.append_new(spark, stored, f"{area}/snapshots")
    backfill_snapshots(spark, _payloads(spark, data_dir), f"{area}/snapshots", f"{area}/rejects")
    filled = snapshot_store.read_store(spark, f"{area}/snapshots")
    return (stored.limit(0) if filled is None else filled).select(*SNAPSHOT_COLUMNS)
