"""Status messages to snapshots, against the same definitions in DuckDB SQL."""

from __future__ import annotations

import pytest

from compare import assert_matches_sql
from velodata.plans import snapshots as snap
from velodata.plans import snapshots_sql as sql

CASES = [
    (snap.status_event_decode, sql.STATUS_EVENT_DECODE_SQL, ["partition", "offset"]),
    (snap.status_event_quarantine, sql.STATUS_EVENT_QUARANTINE_SQL, ["partition", "offset"]),
    (snap.status_normalize, sql.STATUS_NORMALIZE_SQL, ["partition", "offset"]),
    (snap.snapshot_insert_if_absent, sql.SNAPSHOTS_SQL, ["station_id", "last_reported"]),
    (snap.stg_station_status, sql.STG_STATION_STATUS_SQL, ["station_id", "observed_at"]),
    (snap.snapshot_daily_partitions, sql.SNAPSHOT_DAILY_PARTITIONS_SQL, ["station_id", "last_reported"]),
    (snap.snapshot_retention_prune, sql.SNAPSHOT_RETENTION_PRUNE_SQL, ["station_id", "last_reported"]),
    (snap.station_status_hourly_rollup, sql.STATION_STATUS_HOURLY_ROLLUP_SQL, ["station_id", "hour"]),
    (snap.station_empty_minutes, sql.STATION_EMPTY_MINUTES_SQL, ["station_id"]),
    (snap.station_full_minutes, sql.STATION_FULL_MINUTES_SQL, ["station_id"]),
    (snap.minutes_to_empty, sql.MINUTES_TO_EMPTY_SQL, ["station_id"]),
    (snap.stream_ingest_rate_batch, sql.STREAM_INGEST_RATE_SQL, ["window_start"]),
]


@pytest.mark.parametrize("job,ref,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, job, ref, key):
    assert_matches_sql(job(spark, data_dir), data_dir, ref, key)


@pytest.mark.parametrize("job,ref,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, job, ref, key):
    assert_matches_sql(job(spark, odd_dir), odd_dir, ref, key)
