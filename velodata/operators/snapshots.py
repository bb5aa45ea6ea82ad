"""Station status snapshots: first arrival per report, and what analysts derive from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velodata.functions.joins import join_computed
from velodata.schema import STATUS_COUNTS, STATUS_FLAGS

SNAPSHOT_COLUMNS = ["station_id", "last_reported", "observed_at", *STATUS_COUNTS, *STATUS_FLAGS,
                    "ingested_at"]
KEY = ["station_id", "last_reported"]


def first_arrivals(records: DataFrame) -> DataFrame:
    """One snapshot per (station_id, last_reported): the first record by arrival order.

    Arrival order is (arrived_at, partition, offset). Replays and records with
    new counts under an old report time are ignored. ``ingested_at`` is the
    arrival time of the kept record.
    """
    # observed_at follows from last_reported; keying on it too lets a time filter
    # downstream be pushed below the deduplication.
    w = Window.partitionBy(*KEY, "observed_at").orderBy("arrived_at", "partition", "offset")
    return (records.withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") == 1)
            .select(*[c for c in SNAPSHOT_COLUMNS if c != "ingested_at"],
                    F.col("arrived_at").alias("ingested_at")))


def not_yet_stored(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Snapshots of ``batch`` whose key is not stored yet; the first write wins.

    The join also matches on the UTC day, which the key determines; against
    the day-partitioned store this lets the planner read only the days the
    batch touches.
    """
    day = F.to_date(F.col("observed_at"))
    keyed = batch.withColumn("observed_date", day)
    seen = stored.select("observed_date", *KEY)
    return keyed.join(seen, ["observed_date", *KEY], "left_anti").drop("observed_date")


def staged(snapshots: DataFrame) -> DataFrame:
    """The ten columns analysts use: no report epoch, no ingest time."""
    return snapshots.select("station_id", "observed_at", *STATUS_COUNTS, *STATUS_FLAGS)


def hourly_rollup(snapshots: DataFrame) -> DataFrame:
    """Per station and UTC hour: snapshot count, min, max, mean and last bikes, empty snapshots."""
    bikes = F.col("num_bikes_available")
    return (snapshots.groupBy("station_id", F.date_trunc("hour", "observed_at").alias("hour"))
            .agg(F.count(F.lit(1)).alias("snapshots"), F.min(bikes).alias("min_bikes"),
                 F.max(bikes).alias("max_bikes"), F.avg(bikes).alias("avg_bikes"),
                 F.max_by(bikes, F.col("observed_at")).alias("last_bikes"),
                 F.count_if(bikes == 0).alias("empty_snapshots")))


def with_next_observed(rows: DataFrame) -> DataFrame:
    """Snapshots with the time of the station's next one, NULL for its last.

    The ordered pass runs per station and UTC day, so even a station holding a
    large share of all snapshots is split into one task per day; each day's
    last snapshot takes the first time of the station's next day, from a table
    with one row per station-day.
    """
    rows = rows.withColumn("_day", F.to_date(F.col("observed_at")))
    firsts = rows.groupBy("station_id", "_day").agg(F.min("observed_at").alias("_first"))
    by_day = Window.partitionBy("station_id").orderBy("_day")
    next_day = firsts.select("station_id", "_day", F.lead("_first").over(by_day).alias("_next_day_first"))
    within = Window.partitionBy("station_id", "_day").orderBy("observed_at")
    return (rows.withColumn("next_observed_at", F.lead("observed_at").over(within))
            .join(next_day, ["station_id", "_day"], "left")
            .withColumn("next_observed_at", F.coalesce("next_observed_at", "_next_day_first"))
            .drop("_day", "_next_day_first"))


def silence_spells(snapshots: DataFrame, end: str, minutes: int = 20) -> DataFrame:
    """Stretches of more than ``minutes`` in which a station sent no snapshot, up to ``end``.

    A spell still open at ``end`` has no ``silent_to``. Snapshots are ordered by
    when they were taken, so one that arrives late still ends its spell.
    """
    end_ts = F.lit(end).cast("timestamp")
    seen = with_next_observed(snapshots.where(F.col("observed_at") <= end_ts).select("station_id", "observed_at"))
    until = F.coalesce(F.col("next_observed_at"), end_ts)
    length = F.timestamp_diff("MICROSECOND", F.col("observed_at"), until) / 60_000_000.0
    return (seen.select("station_id", F.col("observed_at").alias("silent_from"),
                        F.col("next_observed_at").alias("silent_to"), length.alias("silent_minutes"))
            .where(F.col("silent_minutes") > minutes))


def empty_minutes(snapshots: DataFrame, end: str, column: str = "num_bikes_available",
                  name: str = "empty_minutes") -> DataFrame:
    """Minutes each station spent with no bikes, reading snapshots as a step function.

    ``column`` names the count whose zero is measured (docks give the minutes
    a station was full) and ``name`` the output column.

    Each value holds until the station's next snapshot, the last one until
    ``end`` (nothing when it is later).
    """
    end_ts = F.lit(end).cast("timestamp")
    spans = with_next_observed(snapshots.select("station_id", "observed_at", F.col(column).alias("_count"))).withColumn(
        "_until", F.coalesce(F.col("next_observed_at"), F.greatest(end_ts, F.col("observed_at"))))
    minutes = F.timestamp_diff("MICROSECOND", F.col("observed_at"), F.col("_until")) / 60_000_000.0
    return (spans.select("station_id", "_count", minutes.alias("minutes"))
            .groupBy("station_id")
            .agg(F.sum(F.when(F.col("_count") == 0, F.col("minutes")).otherwise(0.0)).alias(name),
                 F.sum("minutes").alias("observed_minutes")))


def report_lag_quantiles(records: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Per station: records, and approximate median and 95th percentile of arrival lag.

    Lag is arrival minus report time in seconds, negative when the clock of
    the station runs ahead. Sketches merge across partitions.
    """
    lag = F.timestamp_diff("MICROSECOND", F.col("observed_at"), F.col("arrived_at")) / 1_000_000.0
    q = F.percentile_approx(lag, [0.5, 0.95], accuracy)
    return (records.groupBy("station_id")
            .agg(F.count(F.lit(1)).alias("records"), q.alias("_q"))
            .select("station_id", "records", F.col("_q")[0].alias("p50_lag_s"),
                    F.col("_q")[1].alias("p95_lag_s")))


def rows_per_minute(records: DataFrame) -> DataFrame:
    """Records per one-minute tumbling window of arrival, replays counted."""
    return (records.groupBy(F.window("arrived_at", "1 minute"))
            .agg(F.count(F.lit(1)).alias("rows_written"))
            .select(F.col("window.start").alias("window_start"), "rows_written"))


def fill_rate_hourly(snapshots: DataFrame, versions: DataFrame) -> DataFrame:
    """Per station and UTC hour: how full the station was, against the capacity then in force.

    Each snapshot is matched to the station version valid at its observation
    time; versions are a small dimension, broadcast once counted. ``avg_fill``
    is the mean of bikes over capacity, NULL when no capacity is known.
    """
    v = versions.select(F.col("station_id").alias("_sid"), F.col("capacity"),
                        F.col("valid_from").alias("_from"), F.col("valid_to").alias("_to"))
    cond = ((F.col("station_id") == F.col("_sid")) & (F.col("observed_at") >= F.col("_from"))
            & (F.col("_to").isNull() | (F.col("observed_at") < F.col("_to"))))
    matched = join_computed(snapshots.select("station_id", "observed_at", "num_bikes_available"), v, cond, "left")
    fill = F.try_divide(F.col("num_bikes_available").cast("double"), F.nullif(F.col("capacity"), F.lit(0)))
    return (matched.groupBy("station_id", F.date_trunc("hour", "observed_at").alias("hour"))
            .agg(F.count(F.lit(1)).alias("snapshots"), F.avg("num_bikes_available").alias("avg_bikes"),
                 F.max_by("capacity", "observed_at").alias("capacity"), F.avg(fill).alias("avg_fill")))
