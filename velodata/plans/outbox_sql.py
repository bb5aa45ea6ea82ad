"""Reference SQL (DuckDB dialect) for task intake and the outbox."""

from __future__ import annotations

from velodata.plans.sqltext import with_parts

_VALID = ("idempotency_key IS NOT NULL AND station_id IS NOT NULL AND action IN ('pickup', 'dropoff') "
          "AND bike_count IS NOT NULL AND bike_count > 0")

_RANKED = {
    "ranked": f"""SELECT *, row_number() OVER w AS rk,
                         first_value(station_id) OVER w AS f_station, first_value(action) OVER w AS f_action,
                         first_value(bike_count) OVER w AS f_count
                  FROM task_requests WHERE {_VALID}
                  WINDOW w AS (PARTITION BY idempotency_key ORDER BY received_at, request_id)""",
}

REBALANCE_TASK_INTAKE_SQL = with_parts(_RANKED, """
SELECT request_id AS id, idempotency_key, station_id, action, bike_count, 'pending' AS status,
       received_at AS created_at
FROM ranked WHERE rk = 1
""")

TASK_REQUEST_REJECTS_SQL = with_parts(_RANKED, f"""
SELECT request_id, idempotency_key,
       CASE WHEN idempotency_key IS NULL THEN 'missing_key'
            WHEN station_id IS NULL THEN 'missing_station'
            WHEN action IS NULL OR action NOT IN ('pickup', 'dropoff') THEN 'invalid_action'
            ELSE 'invalid_bike_count' END AS reason
FROM task_requests WHERE NOT coalesce({_VALID}, false)
UNION ALL
SELECT request_id, idempotency_key,
       CASE WHEN station_id = f_station AND action = f_action AND bike_count = f_count
            THEN 'retry' ELSE 'key_conflict' END
FROM ranked WHERE rk > 1
""")

OUTBOX_PENDING_SQL = """
SELECT CAST(row_number() OVER (ORDER BY created_at, id) AS INTEGER) AS position,
       id, aggregate_type, aggregate_id, event_type, payload, created_at
FROM outbox_events WHERE published_at IS NULL
QUALIFY position <= 100
"""

# published_at after acknowledgements.
MARKED_OUTBOX_SQL = """
SELECT o.*, coalesce(o.published_at, CASE WHEN o.event_type = 'rebalance_task.created' THEN a.acked END)
           AS marked_at
FROM outbox_events o
LEFT JOIN (SELECT outbox_id, min(reported_at) AS acked FROM delivery_acks WHERE error IS NULL GROUP BY ALL) a
       ON a.outbox_id = o.id
"""

OUTBOX_MARK_PUBLISHED_SQL = with_parts({"m": MARKED_OUTBOX_SQL}, """
SELECT id, marked_at AS published_at, marked_at IS NULL AS pending FROM m
""")

OUTBOX_BACKLOG_AGE_SQL = with_parts({"m": MARKED_OUTBOX_SQL}, """
SELECT event_type, count(*) FILTER (WHERE marked_at IS NULL) AS pending,
       min(created_at) FILTER (WHERE marked_at IS NULL) AS oldest_created_at,
       epoch_us(TIMESTAMPTZ '2024-04-01 00:00:00+00' - min(created_at) FILTER (WHERE marked_at IS NULL))
           / 1000000.0 AS max_age_seconds
FROM m GROUP BY ALL
""")

REBALANCE_EVENT_DEDUPE_SQL = """
SELECT outbox_id, count(*) AS deliveries, min(reported_at) AS first_reported_at,
       arg_min(partition, (reported_at, "offset")) AS first_partition,
       arg_min("offset", (reported_at, "offset")) AS first_offset
FROM delivery_acks WHERE error IS NULL GROUP BY ALL
"""

# After the relay has run: every mapped event is published, other types stay pending.
STREAM_OUTBOX_RELAY_SQL = """
SELECT id, event_type, published_at IS NULL AND event_type <> 'rebalance_task.created' AS pending
FROM outbox_events
"""

# Unacknowledged events with their failed deliveries; the message value is compared apart, as parsed JSON.
OUTBOX_REDELIVERY_SQL = with_parts({
    "m": MARKED_OUTBOX_SQL,
    "f": """SELECT outbox_id, count(*) AS n, arg_max(error, (reported_at, error)) AS last_error
            FROM (SELECT DISTINCT * FROM delivery_acks WHERE error IS NOT NULL) GROUP BY ALL""",
}, """
SELECT m.id AS outbox_id, 'rebalance.tasks' AS topic, CAST(m.id AS VARCHAR) AS key,
       coalesce(f.n, 0) AS failed_attempts, f.last_error
FROM m LEFT JOIN f ON f.outbox_id = m.id
WHERE m.marked_at IS NULL AND m.event_type = 'rebalance_task.created'
""")
