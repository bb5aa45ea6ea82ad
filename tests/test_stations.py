"""The station dimension and its reads, against the same definitions in DuckDB SQL."""

from __future__ import annotations

import pytest

from compare import assert_matches_sql
from velodata.plans import stations as stn
from velodata.plans import stations_sql as sql

CASES = [
    (stn.station_info_flatten, sql.STATION_INFO_FLATTEN_SQL, ["fetch_id", "station_id"]),
    (stn.station_feed_rejects, sql.STATION_FEED_REJECTS_SQL, ["fetch_id", "station_id", "reason"]),
    (stn.station_dimension_refresh, sql.STATION_DIMENSION_REFRESH_SQL, ["station_id", "valid_from"]),
    (stn.stations_current, sql.STATIONS_CURRENT_SQL, ["station_id"]),
    (stn.stations_as_of, sql.STATIONS_AS_OF_SQL, ["station_id"]),
    (stn.station_lookup, sql.STATION_LOOKUP_SQL, ["station_id"]),
    (stn.stations_page, sql.STATIONS_PAGE_SQL, ["station_id"]),
    (stn.stations_scd2_close, sql.STATIONS_SCD2_CLOSE_SQL, ["station_id", "valid_from"]),
    (stn.stations_scd2_merge, sql.STATIONS_SCD2_MERGE_SQL, ["station_id", "valid_from"]),
    (stn.station_history_page, sql.STATION_HISTORY_PAGE_SQL, ["station_id", "observed_at"]),
    (stn.trip_station_enrich, sql.TRIP_STATION_ENRICH_SQL, ["ride_id"]),
    (stn.station_fill_rate_hourly, sql.STATION_FILL_RATE_HOURLY_SQL, ["station_id", "hour"]),
]


@pytest.mark.parametrize("job,ref,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, job, ref, key):
    assert_matches_sql(job(spark, data_dir), data_dir, ref, key)


@pytest.mark.parametrize("job,ref,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, job, ref, key):
    assert_matches_sql(job(spark, odd_dir), odd_dir, ref, key)
