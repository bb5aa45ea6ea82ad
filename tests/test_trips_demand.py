"""Trip cleaning and demand models against the same definitions in DuckDB SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import assert_matches_sql
from velodata.functions.columns import strict_trip_time
from velodata.plans import demand, demand_sql, trips, trips_sql

CASES = [
    (trips.trip_archive_expand, trips_sql.TRIP_ARCHIVE_EXPAND_SQL, ["archive", "member"]),
    (trips.trip_csv_scan, trips_sql.TRIP_CSV_SCAN_SQL, ["member", "line_no"]),
    (trips.trip_validity_filter, trips_sql.TRIP_VALIDITY_FILTER_SQL, ["member", "line_no"]),
    (trips.trip_dedupe, trips_sql.TRIP_DEDUPE_SQL, ["file_month", "ride_id"]),
    (trips.trip_cross_file_duplicates, trips_sql.TRIP_CROSS_FILE_DUPLICATES_SQL, ["ride_id"]),
    (demand.weather_hourly_unnest, demand_sql.WEATHER_HOURLY_UNNEST_SQL, ["fetch_id", "observed_at"]),
    (demand.stg_weather, demand_sql.STG_WEATHER_SQL, ["observed_at"]),
    (demand.hourly_departures, demand_sql.HOURLY_DEPARTURES_SQL, ["station_id", "hour"]),
    (demand.hourly_arrivals, demand_sql.HOURLY_ARRIVALS_SQL, ["station_id", "hour"]),
    (trips.stg_trips, trips_sql.STG_TRIPS_SQL, ["ride_id"]),
    (trips.trip_month_spill, trips_sql.TRIP_MONTH_SPILL_SQL, ["file_month"]),
    (trips.trip_reject_quarantine, trips_sql.TRIP_REJECT_QUARANTINE_SQL, ["member", "line_no"]),
    (demand.weather_upsert, demand_sql.WEATHER_UPSERT_SQL, ["observed_at"]),
    (demand.station_hourly_flow, demand_sql.STATION_HOURLY_FLOW_SQL, ["station_id", "hour"]),
    (demand.station_hourly_demand, demand_sql.STATION_HOURLY_DEMAND_SQL, ["station_id", "hour"]),
    (demand.station_daily_demand, demand_sql.STATION_DAILY_DEMAND_SQL, ["station_id", "day"]),
    (demand.station_imbalance_ranking, demand_sql.STATION_IMBALANCE_RANKING_SQL, ["day", "rank"]),
    (demand.citywide_hourly_demand, demand_sql.CITYWIDE_HOURLY_DEMAND_SQL, ["hour"]),
    (demand.demand_by_weather_band, demand_sql.DEMAND_BY_WEATHER_BAND_SQL, ["temp_band_c", "wet"]),
    (demand.hour_of_week_demand_profile, demand_sql.HOUR_OF_WEEK_DEMAND_PROFILE_SQL,
     ["station_id", "weekday", "hour"]),
    (demand.trip_od_flows, demand_sql.TRIP_OD_FLOWS_SQL, ["month", "start_station_id", "end_station_id"]),
    (demand.station_rider_mix_monthly, demand_sql.STATION_RIDER_MIX_MONTHLY_SQL, ["month", "station_id"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, job, sql, key):
    assert_matches_sql(job(spark, data_dir), data_dir, sql, key)


@pytest.mark.parametrize("job,sql,key", CASES[:15], ids=[c[0].__name__ for c in CASES[:15]])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, job, sql, key):
    assert_matches_sql(job(spark, odd_dir), odd_dir, sql, key)


def test_trip_times_must_have_exactly_their_form(spark):
    good = ["2024-02-29 23:59:59.999", "0001-01-01 00:00:00.000"]
    bad = ["2023-02-29 01:00:00.000", "2024-01-01 24:00:00.000", "2024-01-01 00:00:60.000", "2024-01-01 00:00:00.00",
           "2024-01-01 00:00:00.000\n", " 2024-01-01 00:00:00.000", "2024-01-01T00:00:00.000", "2024-01-01", ""]
    rows = spark.createDataFrame([(text,) for text in good + bad], "text string")
    parsed = rows.select("text", strict_trip_time(F.col("text")).cast("string").alias("time")).where("time is not null")
    assert sorted(map(tuple, parsed.collect())) == [(good[1], "0001-01-01 00:00:00"), (good[0], good[0])]
