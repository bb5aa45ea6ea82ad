"""Task intake and the outbox, against DuckDB SQL and hand-built events."""

from __future__ import annotations

import json
from datetime import timezone

import pytest

from compare import assert_matches_sql, duck
from velodata.operators import outbox as ob
from velodata.plans import outbox, outbox_sql

CASES = [
    (outbox.rebalance_task_intake, outbox_sql.REBALANCE_TASK_INTAKE_SQL, ["id"]),
    (outbox.task_request_rejects, outbox_sql.TASK_REQUEST_REJECTS_SQL, ["request_id"]),
    (outbox.outbox_pending, outbox_sql.OUTBOX_PENDING_SQL, ["id"]),
    (outbox.outbox_mark_published, outbox_sql.OUTBOX_MARK_PUBLISHED_SQL, ["id"]),
    (outbox.outbox_backlog_age, outbox_sql.OUTBOX_BACKLOG_AGE_SQL, ["event_type"]),
    (outbox.rebalance_event_dedupe, outbox_sql.REBALANCE_EVENT_DEDUPE_SQL, ["outbox_id"]),
]


@pytest.mark.parametrize("job,ref,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, job, ref, key):
    assert_matches_sql(job(spark, data_dir), data_dir, ref, key)


@pytest.mark.parametrize("job,ref,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, job, ref, key):
    assert_matches_sql(job(spark, odd_dir), odd_dir, ref, key)


def test_route_builds_the_envelope(spark, data_dir):
    got = outbox.outbox_route(spark, data_dir).toPandas()
    rows = duck(data_dir, "SELECT * FROM outbox_events WHERE published_at IS NULL "
                          "AND event_type = 'rebalance_task.created'")
    assert sorted(got.outbox_id) == sorted(rows.id)
    assert set(got.topic) == {"rebalance.tasks"}
    by_id = {r.id: r for r in rows.itertuples()}
    for r in got.itertuples():
        src = by_id[r.outbox_id]
        value = json.loads(r.value)
        assert r.key == str(r.outbox_id)
        assert value["outbox_id"] == src.id and value["aggregate_id"] == src.aggregate_id
        assert value["event_type"] == src.event_type and value["aggregate_type"] == src.aggregate_type
        assert value["payload"] == json.loads(src.payload)
        assert value["created_at"] == src.created_at.to_pydatetime().astimezone(timezone.utc).isoformat()


def test_acknowledged_and_failed_deliveries(spark):
    events = spark.createDataFrame(
        [(1, "rebalance_task", 10, "rebalance_task.created", '{"station_id": "s1", "action": "pickup"}'),
         (2, "rebalance_task", 11, "rebalance_task.created", '{"station_id": "s2", "action": "dropoff"}'),
         (3, "rebalance_task", 12, "some.unmapped.event", "{}")],
        "id bigint, aggregate_type string, aggregate_id bigint, event_type string, payload string"
    ).selectExpr("*", "timestamp'2024-03-01 00:00:00' AS created_at", "CAST(NULL AS timestamp) AS published_at")
    acks = spark.createDataFrame(
        [(1, None), (2, "broker unavailable"), (3, None), (99, None)], "outbox_id bigint, error string"
    ).selectExpr("*", "timestamp'2024-03-01 00:01:00' AS reported_at")
    routed = {r.outbox_id: r for r in ob.route(events).collect()}
    assert set(routed) == {1, 2}
    assert routed[1].key == "1" and routed[1].topic == "rebalance.tasks"
    marked = {r.id: r.published_at for r in ob.mark_published(events, acks).collect()}
    assert marked[1] is not None and marked[2] is None and marked[3] is None
