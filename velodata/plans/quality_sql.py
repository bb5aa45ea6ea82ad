"""Reference SQL (DuckDB dialect) for the data tests."""

from __future__ import annotations

from velodata.plans.demand_sql import STATION_HOURLY_DEMAND_SQL, WEATHER_HOURS_SQL
from velodata.plans.snapshots_sql import SNAPSHOTS_SQL
from velodata.plans.sqltext import with_parts
from velodata.plans.stations_sql import STATION_VERSIONS_SQL
from velodata.plans.trips_sql import STORED_TRIPS_SQL, VALID_TRIP_LINES_SQL

CHECK_NOT_NULL_SQL = with_parts({
    "t": VALID_TRIP_LINES_SQL, "s": SNAPSHOTS_SQL, "w": WEATHER_HOURS_SQL, "m": STATION_HOURLY_DEMAND_SQL,
}, """
SELECT 'trips' AS model, 'ride_id' AS column_name, count(*) FILTER (WHERE ride_id IS NULL) AS failures FROM t
UNION ALL SELECT 'trips', 'rideable_type', count(*) FILTER (WHERE rideable_type IS NULL) FROM t
UNION ALL SELECT 'trips', 'started_at', count(*) FILTER (WHERE started_at IS NULL) FROM t
UNION ALL SELECT 'trips', 'ended_at', count(*) FILTER (WHERE ended_at IS NULL) FROM t
UNION ALL SELECT 'trips', 'member_casual', count(*) FILTER (WHERE member_casual IS NULL) FROM t
UNION ALL SELECT 'snapshots', 'station_id', count(*) FILTER (WHERE station_id IS NULL) FROM s
UNION ALL SELECT 'snapshots', 'observed_at', count(*) FILTER (WHERE observed_at IS NULL) FROM s
UNION ALL SELECT 'weather', 'observed_at', count(*) FILTER (WHERE observed_at IS NULL) FROM w
UNION ALL SELECT 'mart', 'station_id', count(*) FILTER (WHERE station_id IS NULL) FROM m
UNION ALL SELECT 'mart', 'hour', count(*) FILTER (WHERE hour IS NULL) FROM m
UNION ALL SELECT 'mart', 'departures', count(*) FILTER (WHERE departures IS NULL) FROM m
UNION ALL SELECT 'mart', 'arrivals', count(*) FILTER (WHERE arrivals IS NULL) FROM m
""")

CHECK_UNIQUE_SQL = with_parts({"t": VALID_TRIP_LINES_SQL, "w": WEATHER_HOURS_SQL}, """
SELECT 'trips' AS model, 'ride_id' AS column_name, ride_id AS value, count(*) AS occurrences
FROM t WHERE ride_id IS NOT NULL GROUP BY ride_id HAVING count(*) > 1
UNION ALL
SELECT 'weather', 'observed_at', strftime(observed_at, '%Y-%m-%d %H:%M:%S'), count(*)
FROM w WHERE observed_at IS NOT NULL GROUP BY observed_at HAVING count(*) > 1
""")

CHECK_ACCEPTED_VALUES_SQL = with_parts({"t": VALID_TRIP_LINES_SQL}, """
SELECT 'rideable_type' AS column_name, rideable_type AS value, count(*) AS rows FROM t
WHERE rideable_type NOT IN ('classic_bike', 'electric_bike') GROUP BY ALL
UNION ALL
SELECT 'member_casual', member_casual, count(*) FROM t
WHERE member_casual NOT IN ('member', 'casual') GROUP BY ALL
""")

CHECK_TABLE_CONSTRAINTS_SQL = with_parts({
    "t": STORED_TRIPS_SQL, "v": STATION_VERSIONS_SQL, "s": SNAPSHOTS_SQL,
    "c": """SELECT * FROM task_requests WHERE idempotency_key IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY idempotency_key ORDER BY received_at, request_id) = 1""",
}, """
SELECT 'trips_rideable_type_not_null' AS rule, count(*) FILTER (WHERE rideable_type IS NULL) AS violations FROM t
UNION ALL SELECT 'trips_ride_id_unique', coalesce(sum(n) FILTER (WHERE n > 1), 0)
          FROM (SELECT count(*) AS n FROM t GROUP BY ride_id)
UNION ALL SELECT 'stations_valid_range', count(*) FILTER (WHERE valid_to <= valid_from) FROM v
UNION ALL SELECT 'stations_one_open', coalesce(sum(n - 1), 0)
          FROM (SELECT count(*) AS n FROM v WHERE valid_to IS NULL GROUP BY station_id)
UNION ALL SELECT 'snapshots_key_unique', coalesce(sum(n) FILTER (WHERE n > 1), 0)
          FROM (SELECT count(*) AS n FROM s GROUP BY station_id, last_reported)
UNION ALL SELECT 'tasks_action_domain', count(*) FILTER (WHERE action IS NULL OR action NOT IN ('pickup', 'dropoff')) FROM c
UNION ALL SELECT 'tasks_bike_count_positive', count(*) FILTER (WHERE bike_count IS NULL OR bike_count <= 0) FROM c
UNION ALL SELECT 'tasks_station_not_null', count(*) FILTER (WHERE station_id IS NULL) FROM c
UNION ALL SELECT 'outbox_required_not_null', count(*) FILTER (WHERE id IS NULL OR aggregate_type IS NULL
          OR aggregate_id IS NULL OR event_type IS NULL OR payload IS NULL OR created_at IS NULL) FROM outbox_events
""")
