"""The data tests of the models and the stored tables' constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velodata.operators import quality as q
from velodata.plans import common
from velodata.plans.snapshots import snapshots
from velodata.plans.stations import history
from velodata.schema import RIDEABLE_TYPES, RIDER_TYPES
from velodata.sources.tables import read_table


def not_null_checks(trips: DataFrame, snaps: DataFrame, weather_rows: DataFrame, mart: DataFrame) -> DataFrame:
    """The twelve NOT NULL tests: five trip, two snapshot, one weather and four mart columns."""
    return q.union_all([
        q.null_counts(trips, "trips", ["ride_id", "rideable_type", "started_at", "ended_at", "member_casual"]),
        q.null_counts(snaps, "snapshots", ["station_id", "observed_at"]),
        q.null_counts(weather_rows, "weather", ["observed_at"]),
        q.null_counts(mart, "mart", ["station_id", "hour", "departures", "arrivals"]),
    ])


def unique_checks(trips: DataFrame, weather_rows: DataFrame) -> DataFrame:
    """Repeated trip ride ids and repeated weather hours (as UTC text)."""
    hour_text = F.date_format(F.col("observed_at"), "yyyy-MM-dd HH:mm:ss")
    return q.repeated_values(trips, "trips", "ride_id").unionByName(
        q.repeated_values(weather_rows, "weather", "observed_at", hour_text))


def accepted_value_checks(trips: DataFrame) -> DataFrame:
    """Bike and rider types outside their accepted values."""
    return q.unaccepted_values(trips, "rideable_type", RIDEABLE_TYPES).unionByName(
        q.unaccepted_values(trips, "member_casual", RIDER_TYPES))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts of the twelve required model columns; 0 passes."""
    return not_null_checks(common.valid_lines(spark, data_dir), snapshots(spark, data_dir),
                           common.hours_of_weather(spark, data_dir), common.mart(spark, data_dir))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated ride ids among valid trip lines, and repeated hours among weather rows."""
    return unique_checks(common.valid_lines(spark, data_dir), common.hours_of_weather(spark, data_dir))


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip bike and rider types outside the accepted values."""
    return accepted_value_checks(common.valid_lines(spark, data_dir))


def table_constraints(trips: DataFrame, versions: DataFrame, snaps: DataFrame, requests: DataFrame,
                      outbox: DataFrame) -> DataFrame:
    """The nine key, NOT NULL, range and domain rules of the stored tables."""
    candidates = q.first_per_key(requests)
    return q.union_all([
        q.rule("trips_rideable_type_not_null", trips, F.col("rideable_type").isNull()),
        q.key_repeats("trips_ride_id_unique", trips, ["ride_id"]),
        *[q.rule(name, versions, broken) for name, broken in q.station_range_rule().items()],
        q.extra_open_versions("stations_one_open", versions),
        q.key_repeats("snapshots_key_unique", snaps, ["station_id", "last_reported"]),
        *[q.rule(name, candidates, broken) for name, broken in q.task_rules().items()],
        *[q.rule(name, outbox, broken) for name, broken in q.outbox_rules().items()],
    ])


def check_table_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of the stored tables' constraints, checked before any write."""
    return table_constraints(common.stored_trips(spark, data_dir), history(spark, data_dir),
                             snapshots(spark, data_dir), read_table(spark, data_dir, "task_requests"),
                             read_table(spark, data_dir, "outbox_events"))
