"""Reports that reconcile stock, trips and tasks, and the jobs that mend gaps, against DuckDB SQL."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from compare import assert_frames_equal, assert_matches_sql, duck
from velodata.plans import outbox, polls, reconcile, snapshots, stations
from velodata.plans import outbox_sql, polls_sql, reconcile_sql, snapshots_sql, stations_sql

CASES = [
    (reconcile.rebalance_task_status, reconcile_sql.REBALANCE_TASK_STATUS_SQL, ["id"]),
    (reconcile.station_bike_balance, reconcile_sql.STATION_BIKE_BALANCE_SQL, ["station_id", "hour"]),
    (reconcile.lost_ride_estimate, reconcile_sql.LOST_RIDE_ESTIMATE_SQL, ["station_id"]),
    (reconcile.trip_rebalancing_effect, reconcile_sql.TRIP_REBALANCING_EFFECT_SQL, ["task_id"]),
    (snapshots.station_silence_spells, snapshots_sql.STATION_SILENCE_SPELLS_SQL, ["station_id", "silent_from"]),
    (stations.station_history_pages, stations_sql.STATION_HISTORY_PAGES_SQL, ["station_id", "observed_at"]),
    (polls.snapshot_gap_backfill, polls_sql.SNAPSHOT_GAP_BACKFILL_SQL, ["station_id", "last_reported"]),
]


@pytest.mark.parametrize("job,ref,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, job, ref, key):
    assert_matches_sql(job(spark, data_dir), data_dir, ref, key)


@pytest.mark.parametrize("job,ref,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, job, ref, key):
    assert_matches_sql(job(spark, odd_dir), odd_dir, ref, key)


def test_redelivery_sends_every_unacknowledged_event(spark, data_dir):
    sent = outbox.outbox_redelivery(spark, data_dir).toPandas()
    assert_frames_equal(sent.drop(columns="value"), duck(data_dir, outbox_sql.OUTBOX_REDELIVERY_SQL), ["outbox_id"])
    assert all(json.loads(v)["outbox_id"] == i for i, v in zip(sent["outbox_id"], sent["value"]))


def test_redelivery_leaves_nothing_to_send_once_acknowledged(spark, data_dir, tmp_path):
    from velodata.operators.outbox import unacknowledged
    from velodata.streaming.outbox_relay import file_publisher

    events = spark.read.parquet(f"{data_dir}/outbox_events.parquet")
    acks = spark.read.parquet(f"{data_dir}/delivery_acks.parquet")
    assert outbox.redeliver(spark, events, acks, str(tmp_path), file_publisher(f"{tmp_path}/messages")).count() > 0
    stored = spark.read.parquet(f"{tmp_path}/outbox/v=000001")
    assert stored.count() == events.count()
    assert unacknowledged(stored, acks).count() == 0


def test_following_the_cursor_gives_the_next_page(spark, data_dir):
    from velodata.operators.stations import history_page

    pages = stations.station_history_pages(spark, data_dir).cache()
    first = pages.where("page = 1 AND next_cursor IS NOT NULL").orderBy("station_id").first()
    if first is None:
        pytest.skip("no station has a second page at this scale")
    rows = history_page(snapshots.snapshots(spark, data_dir), first.station_id, str(first.next_cursor)).collect()
    second = pages.where((F.col("station_id") == first.station_id) & (F.col("page") == 2)).orderBy("position").collect()
    assert [r.observed_at for r in rows[:50]] == [r.observed_at for r in second]


def test_unusable_task_reports_are_kept_with_a_reason(spark):
    from velodata.operators.task_status import task_states, unusable_events

    # Made-up tasks and reports.
    tasks = spark.sql("SELECT 1L AS id, 's1' AS station_id, 'pickup' AS action, 3 AS bike_count, 'pending' AS status, "
                      "TIMESTAMP '2024-03-01 00:00:00' AS created_at")
    events = spark.sql("""SELECT * FROM VALUES
        (1L, 1L, 'completed', TIMESTAMP '2024-03-01 02:00:00'), (2L, 1L, 'in_progress', TIMESTAMP '2024-03-01 03:00:00'),
        (3L, 1L, 'COMPLETED', TIMESTAMP '2024-03-01 01:00:00'), (4L, 9L, 'completed', TIMESTAMP '2024-03-01 01:00:00')
        AS t(event_id, task_id, status, changed_at)""")
    state = task_states(tasks, events).first()
    assert (state.status, state.started_at, state.finished_at.hour) == ("completed", None, 2)
    assert {(r.event_id, r.reason) for r in unusable_events(tasks, events).collect()} == {
        (3, "unknown_status"), (4, "unknown_task")}
