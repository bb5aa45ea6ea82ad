"""The status poller over an archive of polls, against DuckDB SQL and hand-built polls."""

from __future__ import annotations

import json

import pytest

from compare import assert_matches_sql, duck
from velodata.operators import polls as poll_ops
from velodata.plans import polls, polls_sql

CASES = [
    (polls.status_feed_rejects, polls_sql.STATUS_FEED_REJECTS_SQL, ["poll_id"]),
    (polls.status_change_log, polls_sql.STATUS_CHANGE_LOG_SQL, ["poll_id", "station_id"]),
    (polls.status_snapshot_diff, polls_sql.STATUS_SNAPSHOT_DIFF_SQL, ["poll_id", "station_id"]),
    (polls.status_station_dropouts, polls_sql.STATUS_STATION_DROPOUTS_SQL, ["system_id", "station_id"]),
]


@pytest.mark.parametrize("job,ref,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, job, ref, key):
    assert_matches_sql(job(spark, data_dir), data_dir, ref, key)


@pytest.mark.parametrize("job,ref,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, job, ref, key):
    assert_matches_sql(job(spark, odd_dir), odd_dir, ref, key)


def test_flatten_keeps_whole_records(spark, odd_dir):
    got = polls.status_feed_flatten(spark, odd_dir).toPandas()
    want = duck(odd_dir, polls_sql.STATUS_FEED_FLATTEN_SQL)
    assert len(got) == len(want)
    g = {(r.poll_id, r.station_id): json.loads(r.record) for r in got.itertuples()}
    w = {(r.poll_id, r.station_id): json.loads(r.record) for r in want.itertuples()}
    assert g == w


def test_encoded_messages_equal_the_change_log(spark, data_dir):
    messages = polls.status_event_encode(spark, data_dir).toPandas()
    changes = duck(data_dir, polls_sql.STATUS_CHANGE_LOG_SQL)
    assert set(messages["topic"]) == {"station.status"}
    assert sorted(zip(messages.poll_id, messages.key)) == sorted(zip(changes.poll_id, changes.station_id))
    for value, key in zip(messages.value, messages.key):
        assert json.loads(value)["station_id"] == key


def _polls(spark, rows):
    """Hand-built archive rows: (poll_id, [(station, bikes, docks, last_reported)])."""
    data = []
    for poll_id, stations in rows:
        payload = {"data": {"stations": [
            {"station_id": s, "num_bikes_available": b, "num_docks_available": d, "last_reported": t}
            for s, b, d, t in stations]}}
        data.append((poll_id, "sys", 200, json.dumps(payload)))
    return spark.createDataFrame(
        data, "poll_id bigint, system_id string, http_status int, payload string"
    ).selectExpr("*", "timestamp'2024-01-01 00:00:00' AS fetched_at")


def _changes(spark, rows):
    from velodata.sources import status_feed
    payloads = _polls(spark, rows)
    latest = poll_ops.latest_per_poll(status_feed.poll_records(payloads))
    seq = poll_ops.poll_sequence(status_feed.good_poll_ids(payloads))
    return sorted((r.poll_id, r.station_id) for r in poll_ops.change_log(latest, seq).collect())


def test_only_the_changed_station_is_emitted(spark):
    rows = [(1, [("s1", 5, 10, 100), ("s2", 3, 12, 200)]), (2, [("s1", 5, 10, 100), ("s2", 2, 13, 250)])]
    assert _changes(spark, rows) == [(1, "s1"), (1, "s2"), (2, "s2")]


def test_a_vanished_station_emits_nothing(spark):
    rows = [(1, [("s1", 5, 10, 100), ("s2", 3, 12, 200)]), (2, [("s2", 3, 12, 200)])]
    assert _changes(spark, rows) == [(1, "s1"), (1, "s2")]


def test_a_new_report_time_alone_is_a_change(spark):
    rows = [(1, [("s1", 5, 10, 100)]), (2, [("s1", 5, 10, 150)])]
    assert _changes(spark, rows) == [(1, "s1"), (2, "s1")]


def test_a_station_back_after_a_gap_is_emitted_again(spark):
    rows = [(1, [("s1", 5, 10, 100)]), (2, [("s2", 1, 1, 1)]), (3, [("s1", 5, 10, 100)])]
    assert _changes(spark, rows) == [(1, "s1"), (2, "s2"), (3, "s1")]


def test_the_later_duplicate_in_a_poll_wins(spark):
    rows = [(1, [("s1", 5, 10, 100)]), (2, [("s1", 4, 10, 100), ("s1", 5, 10, 100)])]
    assert _changes(spark, rows) == [(1, "s1")]
