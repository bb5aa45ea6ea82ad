"""Batch ingest jobs: lake months, replace-by-key loads, weather upserts and the mart."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import assert_matches_sql
from velodata.plans import ingest, ingest_sql
from velodata.schema import TRIP_COLUMNS
from velodata.session import work_area
from velodata.sinks import files, key_filters, lake, trip_table

CASES = [
    (ingest.trip_month_overwrite, ingest_sql.TRIP_MONTH_OVERWRITE_SQL, ["year", "month", "ride_id"]),
    (ingest.trip_lake_scan, ingest_sql.TRIP_LAKE_SCAN_SQL, ["ride_id"]),
    (ingest.trips_replace_by_key, ingest_sql.TRIPS_REPLACE_BY_KEY_SQL, ["ride_id"]),
    (ingest.trip_backfill_all_months, ingest_sql.TRIP_BACKFILL_ALL_MONTHS_SQL, ["ride_id"]),
    (ingest.load_counts, ingest_sql.LOAD_COUNTS_SQL, ["job", "step", "metric"]),
    (ingest.mart_materialize, ingest_sql.MART_MATERIALIZE_SQL, ["station_id", "hour"]),
    (ingest.station_demand_history, ingest_sql.STATION_DEMAND_HISTORY_SQL, ["hour"]),
    (ingest.demand_mart_refresh, ingest_sql.DEMAND_MART_REFRESH_SQL, ["station_id", "hour"]),
]


@pytest.mark.parametrize("job,ref,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, job, ref, key):
    assert_matches_sql(job(spark, data_dir), data_dir, ref, key)


def test_monthly_ingest_keeps_the_month_once(spark, odd_dir):
    got = ingest.monthly_ingest(spark, odd_dir)
    assert_matches_sql(got.drop("loaded_at"), odd_dir, ingest_sql.MONTHLY_INGEST_SQL, ["ride_id"])
    assert got.where("loaded_at IS NULL").count() == 0


def test_an_empty_batch_empties_its_month(spark, data_dir):
    from velodata.plans import common
    root = f"{work_area(spark, 'lake')}/lake"
    typed = common.typed_lines(spark, data_dir)
    for y, m in ingest.FILE_MONTHS:
        lake.overwrite_month(ingest.month_batch(typed, y, m), root, y, m)
    lake.overwrite_month(ingest.month_batch(typed, 2024, 2).limit(0), root, 2024, 2)
    months = {(r.year, r.month) for r in lake.read_lake(spark, root).select("year", "month").distinct().collect()}
    assert months == {(2024, 1), (2024, 3)}


def test_lake_month_read_prunes_partitions(spark, data_dir):
    df = ingest.trip_lake_scan(spark, data_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "month" in plan


def test_hub_lookup_pushes_the_station_filter(spark, data_dir):
    df = ingest.station_demand_history(spark, data_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(station_id), EqualTo(station_id,5329.03)]" in plan


def load_rides(spark, table, *rides):
    """Load made-up rides, given by id and start time."""
    rows = spark.createDataFrame(list(rides), "ride_id string, started string").select(
        "*", F.to_timestamp_ntz("started").alias("started_at"), F.lit("member").alias("member_casual"))
    known = {"ride_id", "started_at", "ended_at", "member_casual"}
    return ingest.load_trips(spark, rows.withColumn("ended_at", F.col("started_at")).select(
        "*", *[F.lit(None).cast("double" if c.endswith(("lat", "lng")) else "string").alias(c)
               for c in TRIP_COLUMNS if c not in known]), table)


def test_a_load_writes_only_the_months_it_changes(spark):
    """Made-up rides: one moves from January to March, another is new, and February stays as it was."""
    table = f"{work_area(spark, 'months')}/trips"
    first = load_rides(spark, table, ("A", "2024-01-05 10:00:00"), ("B", "2024-02-05 10:00:00"))
    assert first == {"replaced": 0, "loaded": 2}
    second = load_rides(spark, table, ("A", "2024-03-05 10:00:00"), ("C", "2024-03-06 10:00:00"))
    assert second == {"replaced": 1, "loaded": 2}
    assert {r.ride_id: r.started_at.month for r in trip_table.read(spark, table).collect()} == {"A": 3, "B": 2, "C": 3}
    assert {m.month: row.version for m, row in trip_table.stored_months(spark, table).items()} == {
        2: "v=000001", 3: "v=000002"}
    assert files.child_folders(spark, f"{table}/rides/v=000002") == ["started_month=2024-03-01"]


def test_months_without_a_ride_of_the_batch_are_not_read(spark, tmp_path):
    """February's file is spoilt on purpose: a load that read it would fail."""
    table = str(tmp_path / "trips")
    load_rides(spark, table, ("A", "2024-01-05 10:00:00"), ("B", "2024-02-05 10:00:00"))
    for part in (tmp_path / "trips/rides/v=000001/started_month=2024-02-01").glob("part-*"):
        part.write_bytes(b"not a table")
    assert load_rides(spark, table, ("A", "2024-01-06 10:00:00"), ("C", "2024-03-06 10:00:00")) == {
        "replaced": 1, "loaded": 2}


def test_a_load_that_breaks_off_changes_nothing(spark, monkeypatch):
    table = f"{work_area(spark, 'broken')}/trips"
    load_rides(spark, table, ("A", "2024-01-05 10:00:00"), ("B", "2024-02-05 10:00:00"))
    moved = ("A", "2024-02-07 10:00:00")

    def months():
        return sorted((r.ride_id, r.started_at.month) for r in trip_table.read(spark, table).collect())

    with monkeypatch.context() as patch:
        patch.setattr(trip_table, "_write_filters", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            load_rides(spark, table, moved)
    assert months() == [("A", 1), ("B", 2)]
    assert load_rides(spark, table, moved) == {"replaced": 1, "loaded": 1}
    assert months() == [("A", 2), ("B", 2)]


def test_filters_pass_every_stored_key_and_few_others(spark):
    keys = spark.range(40_000).select(F.lit("x").alias("part"), F.concat(F.lit("ride"), "id").alias("ride_id"))
    blocks = key_filters.blocks_for(40_000)
    filters = key_filters.build(keys.withColumn("blocks", F.lit(blocks).cast("bigint")), "part", "ride_id")
    assert key_filters.passing(filters, "part", keys, "ride_id", {1, blocks}).count() == 40_000
    others = keys.select(F.concat(F.lit("other"), "ride_id").alias("ride_id"))
    assert key_filters.passing(filters, "part", others, "ride_id", {1, blocks}).count() < 20


def test_a_monthly_run_reports_missing_bike_types(spark, odd_dir):
    store = work_area(spark, "report")
    report = ingest.monthly_ingest_run(spark, odd_dir, store, 2024, 2, weather=False)
    missing = trip_table.read(spark, f"{store}/trips").where("rideable_type IS NULL").count()
    assert report.counts["null_bike_types"] == missing > 0
