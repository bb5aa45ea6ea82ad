"""Batch ingest jobs: landing trip months in the lake, loading the trip table, the weather
table and the demand mart, with their checks and counts.

A store is one folder holding ``lake/`` (trips by file month), ``trips/``
(by start month), ``weather/`` (numbered versions) and ``mart/``. Every job is idempotent:
rerunning a month replaces the same lake partition, replaces the same rides
by id and upserts the same weather hours.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from velodata.functions.columns import file_month_number, file_year
from velodata.operators import quality as q
from velodata.operators import trips as trip_ops
from velodata.operators.demand import demand_mart, hourly_flow
from velodata.operators.stations import history_from_fetches
from velodata.operators.weather import merge_weather
from velodata.plans import common
from velodata.plans.quality import accepted_value_checks, not_null_checks
from velodata.plans.snapshots import snapshots
from velodata.schema import TRIP_COLUMNS
from velodata.session import materialized, prepare, work_area
from velodata.sinks import lake, trip_table, versions
from velodata.sources.archives import archive_lines, archive_months
from velodata.sources.station_feed import parsed_fetches, station_records
from velodata.sources.tables import read_table
from velodata.sources.trip_lines import typed_trip_lines
from velodata.sources.weather import weather_hours

FILE_MONTHS = [(2024, 1), (2024, 2), (2024, 3)]
# The one station whose demand history is looked up: the hub.
HUB_STATION = "5329.03"


@dataclass
class IngestReport:
    """Counts of one monthly run, gathered while writing: rides cleaned, replaced and loaded, and NULL bike types."""
    year: int
    month: int
    counts: dict[str, int] = field(default_factory=dict)


def month_batch(typed_lines: DataFrame, year: int, month: int) -> DataFrame:
    """A file month's cleaned trips: its CSV lines, valid, one per ride id."""
    lines = typed_lines.where((F.col("file_year") == year) & (F.col("file_month") == month))
    return trip_ops.dedupe_per_month(trip_ops.valid_trips(lines))


def load_trips(spark: SparkSession, batch: DataFrame, table: str) -> dict[str, int]:
    """Replace stored rides that the batch, a stored table, holds, and add the rest.

    The key and the NOT NULL columns that cleaning guarantees are checked
    before writing, and a failure stops the write. NULL bike types are kept,
    as cleaning keeps them, and are counted by the table constraint checks.
    """
    rules = q.union_all([
        q.rule("trips_not_null", batch,
               F.greatest(*[F.col(c).isNull() for c in ["ride_id", "started_at", "ended_at", "member_casual"]])),
        q.key_repeats("trips_ride_id_unique", batch, ["ride_id"]),
    ])
    q.require_passing(rules, "violations", ["rule"])
    stamped = batch.select(*TRIP_COLUMNS).withColumn("loaded_at", F.lit(datetime.now(timezone.utc)))
    return trip_table.replace_rides(spark, stamped, table)


def upsert_month_weather(spark: SparkSession, responses: DataFrame, table: str, year: int, month: int) -> None:
    """Upsert the hours of the responses that start in the month into the weather table."""
    first = F.make_date(F.lit(year), F.lit(month), F.lit(1))
    in_month = responses.where((F.to_date(F.col("start_date")) >= first)
                               & (F.to_date(F.col("start_date")) <= F.last_day(first)))
    state = merge_weather(weather_hours(in_month), versions.latest(spark, table))
    versions.write_next(spark, state, table)


def load_month(spark: SparkSession, lines: DataFrame, store: str, year: int, month: int) -> IngestReport:
    """Clean a file month's lines, land them and their quarantine in the lake and replace trips by ride id."""
    typed = typed_trip_lines(lines, csv_only=False)
    written = Observation()
    batch = month_batch(typed.where(F.col("is_csv")), year, month).observe(
        written, F.count(F.lit(1)).alias("cleaned"), F.count_if(F.col("rideable_type").isNull()).alias("null_bike_types"))
    lake.overwrite_month(batch, f"{store}/lake", year, month)
    lake.overwrite_quarantine_month(trip_ops.reject_reasons(typed), f"{store}/quarantine", year, month)
    landed = lake.read_month(spark, f"{store}/lake", year, month)
    report = IngestReport(year, month, {name: int(n) for name, n in written.get.items()})
    report.counts.update(load_trips(spark, landed, f"{store}/trips"))
    return report


def monthly_ingest_run(spark: SparkSession, data_dir: str, store: str, year: int, month: int,
                       weather: bool = True) -> IngestReport:
    """Load a file month from the landed line table and upsert the month's weather."""
    prepare(spark)
    lines = read_table(spark, data_dir, "trip_csv_rows").where(
        F.col("archive").startswith(f"{year:04d}{month:02d}"))
    report = load_month(spark, lines, store, year, month)
    if weather:
        upsert_month_weather(spark, read_table(spark, data_dir, "weather_responses"),
                             f"{store}/weather", year, month)
    return report


def monthly_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """February 2024 ingested twice into empty stores; the trip table after the second run."""
    store = work_area(spark, "ingest")
    for _ in range(2):
        monthly_ingest_run(spark, data_dir, store, 2024, 2)
    return trip_table.read(spark, f"{store}/trips")


def landed_months(spark: SparkSession, data_dir: str) -> list[tuple[int, int]]:
    """The file months of all landed archives, in order: at most twelve a year."""
    archive = F.col("archive")
    months = read_table(spark, data_dir, "trip_csv_rows").select(
        file_year(archive).alias("year"), file_month_number(archive).alias("month")).distinct()
    return sorted((row["year"], row["month"]) for row in months.collect() if row["year"] and row["month"])


def backfill(spark: SparkSession, data_dir: str, store: str,
             months: list[tuple[int, int]] | None = None) -> list[IngestReport]:
    """Run the monthly ingest in ascending order, for every landed file month unless ``months`` names some."""
    months = landed_months(spark, data_dir) if months is None else sorted(months)
    return [monthly_ingest_run(spark, data_dir, store, y, m) for y, m in months]


def load_archives(spark: SparkSession, folder: str, store: str) -> list[IngestReport]:
    """Load every month whose zip archives lie in ``folder``, in ascending order."""
    prepare(spark)
    return [load_month(spark, materialized(archive_lines(spark, folder, f"{y:04d}{m:02d}")), store, y, m)
            for y, m in archive_months(spark, folder)]


def trip_backfill_all_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trip table after ingesting every file month in order."""
    store = work_area(spark, "backfill")
    backfill(spark, data_dir, store)
    return trip_table.read(spark, f"{store}/trips").select(*TRIP_COLUMNS)


def trip_month_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lake after writing January to March and then February again."""
    prepare(spark)
    root = f"{work_area(spark, 'lake')}/lake"
    typed = common.typed_lines(spark, data_dir)
    for y, m in [*FILE_MONTHS, (2024, 2)]:
        lake.overwrite_month(month_batch(typed, y, m), root, y, m)
    return lake.read_lake(spark, root).select("year", "month", *TRIP_COLUMNS)


def trip_lake_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """March 2024 read back from the lake, only its partition scanned."""
    prepare(spark)
    root = f"{work_area(spark, 'lake')}/lake"
    typed = common.typed_lines(spark, data_dir)
    for y, m in FILE_MONTHS:
        lake.overwrite_month(month_batch(typed, y, m), root, y, m)
    return lake.read_month(spark, root, 2024, 3)


def trips_replace_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trip table after merging January, February, March, then January again."""
    prepare(spark)
    table = f"{work_area(spark, 'trips')}/trips"
    lines = read_table(spark, data_dir, "trip_csv_rows")
    for y, m in [*FILE_MONTHS, (2024, 1)]:
        # By the archives' names, the scan leaves out files and row groups of other months.
        typed = typed_trip_lines(lines.where(F.col("archive").startswith(f"{y:04d}{m:02d}")))
        load_trips(spark, materialized(month_batch(typed, y, m)), table)
    return trip_table.read(spark, table).select(*TRIP_COLUMNS)


def load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows cleaned, replaced and loaded per trip month; versions opened and closed per fetch."""
    store = work_area(spark, "backfill")
    reports = backfill(spark, data_dir, store)
    trip_rows = [("trips", f"{r.year:04d}-{r.month:02d}", metric, int(r.counts[metric]))
                 for r in reports for metric in ("cleaned", "replaced", "loaded")]
    trips_df = spark.createDataFrame(trip_rows, "job string, step string, metric string, value bigint")
    payloads = read_table(spark, data_dir, "station_feed_payloads")
    fetch_ids = parsed_fetches(payloads).where(F.col("ok")).select("fetch_id")
    hist = history_from_fetches(station_records(payloads))
    per_fetch = hist.groupBy(F.col("opened_by").alias("fetch_id")).agg(
        F.count(F.lit(1)).alias("opened"), F.count_if(F.col("replaces")).alias("closed"))
    station_counts = (fetch_ids.join(per_fetch, "fetch_id", "left")
                      .select(F.col("fetch_id").cast("string").alias("step"),
                              F.coalesce("opened", F.lit(0)).cast("bigint").alias("opened"),
                              F.coalesce("closed", F.lit(0)).cast("bigint").alias("closed"))
                      .selectExpr("'stations' AS job", "step",
                                  "stack(2, 'opened', opened, 'closed', closed) AS (metric, value)"))
    return trips_df.unionByName(station_counts)


def materialize_mart(mart: DataFrame, path: str, partitions: int | None = None) -> None:
    """Replace the mart table in full, files ordered by (station_id, hour).

    Range partitioning by station keeps each station in few files and sorted
    row groups let a one-station lookup skip the rest by their statistics.
    """
    n = partitions or mart.sparkSession.sparkContext.defaultParallelism
    (mart.repartitionByRange(n, "station_id", "hour").sortWithinPartitions("station_id", "hour")
     .write.mode("overwrite").parquet(path))


def demand_history(spark: SparkSession, mart_path: str, station_id: str) -> DataFrame:
    """One station's mart rows in hour order; the station filter is pushed to the Parquet scan.

    All files are filtered in parallel; only the station's rows are then sorted.
    """
    rows = spark.read.parquet(mart_path).where(F.col("station_id") == station_id)
    return rows.orderBy("hour")


def mart_materialize(spark: SparkSession, data_dir: str) -> DataFrame:
    """The demand mart rebuilt in full and read back."""
    path = f"{work_area(spark, 'mart')}/mart"
    materialize_mart(common.mart(spark, data_dir), path)
    return spark.read.parquet(path)


def station_demand_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hub station's demand history from the materialized mart."""
    path = f"{work_area(spark, 'mart')}/mart"
    materialize_mart(common.mart(spark, data_dir), path)
    return demand_history(spark, path, HUB_STATION)


def data_tests(trips: DataFrame, weather_rows: DataFrame, snaps: DataFrame, mart: DataFrame) -> DataFrame:
    """The sixteen data tests of the models as (test, failures).

    Trips and weather are tested as they arrived, before deduplication, which
    would hide every repeated key.
    """
    nulls = not_null_checks(trips, snaps, weather_rows, mart).select(
        F.concat_ws(".", F.lit("not_null"), "model", "column_name").alias("test"), "failures")
    unique = q.union_all([
        q.key_repeats("unique.trips.ride_id", trips, ["ride_id"]),
        q.key_repeats("unique.weather.observed_at", weather_rows, ["observed_at"]),
    ]).select(F.col("rule").alias("test"), F.col("violations").alias("failures"))
    accepted = accepted_value_checks(trips).groupBy("column_name").agg(F.sum("rows").alias("failures"))
    accepted_all = (trips.sparkSession.createDataFrame([("rideable_type",), ("member_casual",)],
                                                           "column_name string")
                    .join(accepted, "column_name", "left")
                    .select(F.concat(F.lit("accepted_values.trips."), "column_name").alias("test"),
                            F.coalesce("failures", F.lit(0)).cast("bigint").alias("failures")))
    return q.union_all([nulls, unique, accepted_all])


def refresh_demand_models(spark: SparkSession, data_dir: str, out: str,
                          fail_on_violation: bool = True) -> DataFrame:
    """Scheduled model run: staging views and flow (not stored), the mart replaced in full,
    then the data tests, whose report is written beside the mart.

    Raises ``ConstraintViolation`` naming each failing test when asked to.
    """
    stored = common.stored_trips(spark, data_dir)
    weather_tbl = common.weather(spark, data_dir)
    mart = demand_mart(hourly_flow(stored), weather_tbl)
    materialize_mart(mart, f"{out}/mart")
    built = spark.read.parquet(f"{out}/mart")
    report = data_tests(common.valid_lines(spark, data_dir), common.hours_of_weather(spark, data_dir),
                        snapshots(spark, data_dir), built)
    report.write.mode("overwrite").parquet(f"{out}/data_tests")
    if fail_on_violation:
        q.require_passing(spark.read.parquet(f"{out}/data_tests"), "failures", ["test"])
    return built


def demand_mart_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mart after a scheduled model run; failing data tests are reported beside it."""
    return refresh_demand_models(spark, data_dir, work_area(spark, "models"), fail_on_violation=False)
