"""Reference SQL (DuckDB dialect) for the ingest jobs."""

from __future__ import annotations

from velodata.plans.demand_sql import STATION_HOURLY_DEMAND_SQL
from velodata.plans.sqltext import with_parts
from velodata.plans.stations_sql import STATION_RECORDS_SQL
from velodata.plans.trips_sql import MONTHLY_BATCHES_SQL, STORED_TRIPS_SQL

_TRIP_COLUMNS = ("ride_id, rideable_type, started_at, ended_at, start_station_id, start_station_name, "
                 "end_station_id, end_station_name, start_lat, start_lng, end_lat, end_lng, member_casual")

TRIP_MONTH_OVERWRITE_SQL = with_parts({"b": MONTHLY_BATCHES_SQL}, f"""
SELECT file_year AS year, file_month AS month, {_TRIP_COLUMNS} FROM b
WHERE file_year = 2024 AND file_month BETWEEN 1 AND 3
""")

TRIP_LAKE_SCAN_SQL = with_parts({"b": MONTHLY_BATCHES_SQL}, f"""
SELECT {_TRIP_COLUMNS} FROM b WHERE file_year = 2024 AND file_month = 3
""")

MONTHLY_INGEST_SQL = with_parts({"b": MONTHLY_BATCHES_SQL}, f"""
SELECT {_TRIP_COLUMNS} FROM b WHERE file_year = 2024 AND file_month = 2
""")

TRIP_BACKFILL_ALL_MONTHS_SQL = STORED_TRIPS_SQL

# Batches January, February, March, then January again: the last batch holding a ride wins.
TRIPS_REPLACE_BY_KEY_SQL = with_parts({"b": MONTHLY_BATCHES_SQL}, f"""
SELECT {_TRIP_COLUMNS} FROM b
WHERE file_year = 2024 AND file_month BETWEEN 1 AND 3
QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY CASE file_month WHEN 1 THEN 4 ELSE file_month END DESC) = 1
""")

MART_MATERIALIZE_SQL = STATION_HOURLY_DEMAND_SQL
DEMAND_MART_REFRESH_SQL = STATION_HOURLY_DEMAND_SQL

STATION_DEMAND_HISTORY_SQL = with_parts({"m": STATION_HOURLY_DEMAND_SQL}, """
SELECT * FROM m WHERE station_id = '5329.03' ORDER BY hour
""")

LOAD_COUNTS_SQL = with_parts({
    "b": MONTHLY_BATCHES_SQL,
    "months": "SELECT DISTINCT file_month FROM b WHERE file_year = 2024 AND file_month BETWEEN 1 AND 3",
    "per": """SELECT m.file_month,
                     (SELECT count(*) FROM b WHERE b.file_year = 2024 AND b.file_month = m.file_month) AS cleaned,
                     (SELECT count(*) FROM b WHERE b.file_year = 2024 AND b.file_month = m.file_month
                        AND ride_id IN (SELECT ride_id FROM b AS e WHERE e.file_year = 2024
                                        AND e.file_month < m.file_month)) AS replaced
              FROM months m""",
    "r": STATION_RECORDS_SQL,
    "marked": """SELECT *, lag(name) OVER w AS p_name, lag(short_name) OVER w AS p_short, lag(lat) OVER w AS p_lat,
                        lag(lon) OVER w AS p_lon, lag(capacity) OVER w AS p_cap, lag(region_id) OVER w AS p_region,
                        row_number() OVER w AS n
                 FROM r WINDOW w AS (PARTITION BY station_id ORDER BY fetched_at, fetch_id)""",
    "starts": """SELECT fetch_id, n > 1 AS replaces FROM marked
                 WHERE n = 1 OR name IS DISTINCT FROM p_name OR short_name IS DISTINCT FROM p_short
                    OR lat IS DISTINCT FROM p_lat OR lon IS DISTINCT FROM p_lon OR capacity IS DISTINCT FROM p_cap
                    OR region_id IS DISTINCT FROM p_region""",
    "fetches": """SELECT fetch_id FROM station_feed_payloads
                  WHERE http_status = 200 AND json_valid(payload) AND starts_with(ltrim(payload), '{')""",
}, """
SELECT 'trips' AS job, printf('2024-%02d', file_month) AS step, 'cleaned' AS metric, cleaned AS value FROM per
UNION ALL SELECT 'trips', printf('2024-%02d', file_month), 'replaced', replaced FROM per
UNION ALL SELECT 'trips', printf('2024-%02d', file_month), 'loaded', cleaned FROM per
UNION ALL SELECT 'stations', CAST(f.fetch_id AS VARCHAR), 'opened', count(s.fetch_id)
          FROM fetches f LEFT JOIN starts s USING (fetch_id) GROUP BY f.fetch_id
UNION ALL SELECT 'stations', CAST(f.fetch_id AS VARCHAR), 'closed', count(s.fetch_id) FILTER (WHERE s.replaces)
          FROM fetches f LEFT JOIN starts s USING (fetch_id) GROUP BY f.fetch_id
""")
