"""Reference SQL for the reports that reconcile trips, stock and tasks."""

from velodata.plans.outbox_sql import REBALANCE_TASK_INTAKE_SQL
from velodata.plans.snapshots_sql import SNAPSHOTS_SQL
from velodata.plans.sqltext import with_parts
from velodata.plans.stations_sql import STATION_VERSIONS_SQL, STATIONS_CURRENT_SQL
from velodata.plans.trips_sql import STORED_TRIPS_SQL

# Each task after its reports: the first final one ends it.
REBALANCE_TASK_STATUS_SQL = with_parts({
    "tasks": REBALANCE_TASK_INTAKE_SQL,
    "reports": """SELECT *, row_number() OVER (PARTITION BY task_id ORDER BY changed_at, event_id) AS n
                  FROM task_status_events WHERE status IN ('pending', 'in_progress', 'completed', 'cancelled')""",
    "ends": "SELECT task_id, min(n) AS last FROM reports WHERE status IN ('completed', 'cancelled') GROUP BY ALL",
    "applied": "SELECT r.*, e.last FROM reports r LEFT JOIN ends e USING (task_id) WHERE n <= coalesce(last, n)",
}, """
SELECT t.id, any_value(t.station_id) AS station_id, any_value(t.action) AS action,
       any_value(t.bike_count) AS bike_count, coalesce(arg_max(a.status, a.n), 'pending') AS status,
       any_value(t.created_at) AS created_at, min(a.changed_at) FILTER (WHERE a.status = 'in_progress') AS started_at,
       min(a.changed_at) FILTER (WHERE a.n = a.last) AS finished_at
FROM tasks t LEFT JOIN applied a ON a.task_id = t.id GROUP BY t.id
""")

_HOURS = """SELECT TIMESTAMPTZ '2024-03-28 16:00:00+00' + to_hours(CAST(i AS INTEGER)) AS hour,
                   TIMESTAMPTZ '2024-03-28 17:00:00+00' + to_hours(CAST(i AS INTEGER)) AS hour_end FROM range(3) r(i)"""

STATION_BIKE_BALANCE_SQL = with_parts({
    "snaps": SNAPSHOTS_SQL, "cur": STATIONS_CURRENT_SQL, "stored": STORED_TRIPS_SQL,
    "states": REBALANCE_TASK_STATUS_SQL, "hours": _HOURS,
    "stock": """SELECT station_id, hour,
                       arg_max(num_bikes_available + num_bikes_disabled, observed_at) AS at_end,
                       arg_max(num_bikes_available + num_bikes_disabled, observed_at)
                           FILTER (WHERE observed_at <= hour) AS at_start
                FROM snaps JOIN hours ON observed_at <= hour_end GROUP BY ALL HAVING at_start IS NOT NULL""",
    "moves": """SELECT start_station_id AS short_name, date_trunc('hour', started_at) AS h, -1 AS d FROM stored
                UNION ALL SELECT end_station_id, date_trunc('hour', ended_at), 1 FROM stored""",
    "flow": "SELECT short_name, CAST(h AS TIMESTAMPTZ) AS hour, sum(d) AS net FROM moves GROUP BY ALL",
    "crew": """SELECT station_id, date_trunc('hour', finished_at) AS hour,
                      sum(CASE action WHEN 'dropoff' THEN bike_count ELSE -bike_count END) AS bikes
               FROM states WHERE status = 'completed' GROUP BY ALL""",
    "joined": """SELECT s.station_id, s.hour, at_end - at_start AS stock_change,
                        CASE WHEN c.short_name IS NOT NULL THEN coalesce(f.net, 0) END AS trip_net_flow,
                        coalesce(w.bikes, 0) AS crew_bikes
                 FROM stock s LEFT JOIN cur c USING (station_id)
                 LEFT JOIN flow f ON f.short_name = c.short_name AND f.hour = s.hour
                 LEFT JOIN crew w ON w.station_id = s.station_id AND w.hour = s.hour""",
}, "SELECT *, stock_change - trip_net_flow - crew_bikes AS unexplained_bikes FROM joined")

LOST_RIDE_ESTIMATE_SQL = with_parts({
    "snaps": SNAPSHOTS_SQL, "cur": STATIONS_CURRENT_SQL, "stored": STORED_TRIPS_SQL, "hours": _HOURS,
    "spans": """SELECT station_id, num_bikes_available AS bikes, num_docks_available AS docks, observed_at AS a,
                       lead(observed_at, 1, TIMESTAMPTZ '2024-03-28 19:00:00+00')
                           OVER (PARTITION BY station_id ORDER BY observed_at) AS b
                FROM snaps WHERE observed_at < TIMESTAMPTZ '2024-03-28 19:00:00+00'""",
    "parts": """SELECT station_id, bikes, docks, hour(hour) AS h,
                       greatest(0, epoch_us(least(b, hour_end)) - epoch_us(greatest(a, hour))) / 3.6e9 AS share
                FROM spans, hours""",
    "rides": """SELECT start_station_id AS s, started_at AS t, 'out' AS way FROM stored
                UNION ALL SELECT end_station_id, ended_at, 'in' FROM stored""",
    "typical": """SELECT s, way, hour(t) AS h, count(*) / 13.0 AS per_hour FROM rides
                  WHERE isodow(t) = 4 AND t >= TIMESTAMP '2024-01-01' AND t < TIMESTAMP '2024-04-01' GROUP BY ALL""",
}, """
SELECT p.station_id,
       sum(CASE WHEN c.short_name IS NULL THEN NULL WHEN bikes = 0 THEN share * coalesce(o.per_hour, 0) ELSE 0 END)
           AS lost_departures,
       sum(CASE WHEN c.short_name IS NULL THEN NULL WHEN docks = 0 THEN share * coalesce(i.per_hour, 0) ELSE 0 END)
           AS blocked_arrivals
FROM parts p LEFT JOIN cur c USING (station_id)
LEFT JOIN typical o ON o.s = c.short_name AND o.h = p.h AND o.way = 'out'
LEFT JOIN typical i ON i.s = c.short_name AND i.h = p.h AND i.way = 'in'
GROUP BY p.station_id
""")

TRIP_REBALANCING_EFFECT_SQL = with_parts({
    "states": REBALANCE_TASK_STATUS_SQL, "vers": STATION_VERSIONS_SQL, "stored": STORED_TRIPS_SQL,
    "done": """SELECT s.id, s.station_id, s.action, s.bike_count, s.finished_at AS done_at, v.short_name
               FROM states s LEFT JOIN vers v ON v.station_id = s.station_id AND s.finished_at >= v.valid_from
                AND (v.valid_to IS NULL OR s.finished_at < v.valid_to)
               WHERE s.status = 'completed'""",
    "rides": """SELECT start_station_id AS s, CAST(started_at AS TIMESTAMPTZ) AS t, -1 AS d FROM stored
                UNION ALL SELECT end_station_id, CAST(ended_at AS TIMESTAMPTZ), 1 FROM stored""",
    "flows": """SELECT id, sum(d) FILTER (WHERE t < done_at) AS net_b, sum(d) FILTER (WHERE t >= done_at) AS net_a
                FROM done JOIN rides ON s = short_name AND t >= done_at - INTERVAL 24 HOURS AND t < done_at + INTERVAL 24 HOURS
                GROUP BY id""",
    "judged": """SELECT d.*, short_name IS NOT NULL
                             AND done_at + INTERVAL 24 HOURS <= TIMESTAMPTZ '2024-04-01 00:00:00+00' AS ok,
                        coalesce(net_b, 0) AS b, coalesce(net_a, 0) AS a FROM done d LEFT JOIN flows USING (id)""",
}, """
SELECT id AS task_id, station_id, action, bike_count, done_at AS completed_at, short_name,
       CASE WHEN ok THEN b END AS net_flow_before, CASE WHEN ok THEN a END AS net_flow_after,
       CASE WHEN ok THEN a - b END AS flow_change
FROM judged
""")
