"""Reference SQL (DuckDB dialect) for the station dimension."""

from __future__ import annotations

from velodata.plans.snapshots_sql import SNAPSHOTS_SQL
from velodata.plans.sqltext import with_parts
from velodata.plans.trips_sql import STORED_TRIPS_SQL

# Every station object of a good fetch, typed, with how often its id is listed in the fetch.
LISTED_STATIONS_SQL = """
WITH fetches AS (
    SELECT fetch_id, system_id, fetched_at,
           CASE WHEN http_status = 200 AND json_valid(payload) AND starts_with(ltrim(payload), '{')
                THEN payload END AS p
    FROM station_feed_payloads
), recs AS (
    SELECT fetch_id, system_id, fetched_at, unnest(json_extract(p, '$.data.stations[*]')) AS rec
    FROM fetches WHERE p IS NOT NULL
), typed AS (
    SELECT fetch_id, system_id, fetched_at,
           nullif(json_extract_string(rec, '$.station_id'), '') AS station_id,
           nullif(json_extract_string(rec, '$.name'), '') AS name,
           nullif(json_extract_string(rec, '$.short_name'), '') AS short_name,
           TRY_CAST(json_extract_string(rec, '$.lat') AS DOUBLE) AS lat,
           TRY_CAST(json_extract_string(rec, '$.lon') AS DOUBLE) AS lon,
           TRY_CAST(json_extract_string(rec, '$.capacity') AS INTEGER) AS capacity,
           nullif(json_extract_string(rec, '$.region_id'), '') AS region_id
    FROM recs
)
SELECT *, CASE WHEN station_id IS NOT NULL THEN count(*) OVER (PARTITION BY fetch_id, station_id) END AS listings
FROM typed
"""

STATION_RECORDS_SQL = with_parts({"l": LISTED_STATIONS_SQL}, """
SELECT fetch_id, system_id, fetched_at, station_id, name, short_name, lat, lon, capacity, region_id
FROM l WHERE station_id IS NOT NULL AND name IS NOT NULL AND listings = 1
""")

STATION_INFO_FLATTEN_SQL = with_parts({"r": STATION_RECORDS_SQL}, """
SELECT fetch_id, fetched_at, station_id, name, short_name, lat, lon, capacity, region_id FROM r
""")

STATION_FEED_REJECTS_SQL = with_parts({"l": LISTED_STATIONS_SQL}, """
SELECT fetch_id, NULL::VARCHAR AS station_id, 'bad_fetch' AS reason FROM station_feed_payloads
WHERE NOT coalesce(http_status = 200 AND json_valid(payload) AND starts_with(ltrim(payload), '{'), false)
UNION ALL
SELECT fetch_id, station_id, CASE WHEN station_id IS NULL THEN 'missing_station_id' ELSE 'missing_name' END
FROM l WHERE station_id IS NULL OR name IS NULL
UNION ALL
SELECT DISTINCT fetch_id, station_id, 'repeated_station_id' FROM l
WHERE station_id IS NOT NULL AND name IS NOT NULL AND listings > 1
""")

# All versions: a version starts where a station's attributes differ from its previous listing.
STATION_VERSIONS_SQL = with_parts({
    "r": STATION_RECORDS_SQL,
    "marked": """
        SELECT *, lag(name) OVER w AS p_name, lag(short_name) OVER w AS p_short, lag(lat) OVER w AS p_lat,
               lag(lon) OVER w AS p_lon, lag(capacity) OVER w AS p_cap, lag(region_id) OVER w AS p_region,
               row_number() OVER w AS n
        FROM r WINDOW w AS (PARTITION BY station_id ORDER BY fetched_at, fetch_id)""",
    "starts": """
        SELECT * FROM marked
        WHERE n = 1 OR name IS DISTINCT FROM p_name OR short_name IS DISTINCT FROM p_short
           OR lat IS DISTINCT FROM p_lat OR lon IS DISTINCT FROM p_lon OR capacity IS DISTINCT FROM p_cap
           OR region_id IS DISTINCT FROM p_region""",
}, """
SELECT station_id, name, short_name, lat, lon, capacity, region_id, fetched_at AS valid_from,
       lead(fetched_at) OVER (PARTITION BY station_id ORDER BY fetched_at, fetch_id) AS valid_to
FROM starts
""")

STATION_DIMENSION_REFRESH_SQL = STATION_VERSIONS_SQL

STATIONS_CURRENT_SQL = with_parts({"v": STATION_VERSIONS_SQL}, """
SELECT station_id, name, short_name, lat, lon, capacity, region_id FROM v WHERE valid_to IS NULL
""")

STATIONS_AS_OF_SQL = with_parts({"v": STATION_VERSIONS_SQL}, """
SELECT station_id, name, short_name, lat, lon, capacity, region_id, valid_from FROM v
WHERE valid_from <= TIMESTAMPTZ '2024-02-15 00:00:00+00'
  AND (valid_to IS NULL OR valid_to > TIMESTAMPTZ '2024-02-15 00:00:00+00')
""")

STATION_LOOKUP_SQL = with_parts({"c": STATIONS_CURRENT_SQL}, """
SELECT DISTINCT t.station_id, c.station_id IS NOT NULL AS known
FROM task_requests t LEFT JOIN c ON t.station_id = c.station_id
WHERE t.station_id IS NOT NULL
""")

STATIONS_PAGE_SQL = with_parts({
    "c": STATIONS_CURRENT_SQL,
    "n": "SELECT *, row_number() OVER (ORDER BY station_id) AS pos, count(*) OVER () AS total FROM c",
    "p": """SELECT *, CAST((pos - 1) // 50 + 1 AS INTEGER) AS page, CAST((pos - 1) % 50 + 1 AS INTEGER) AS position
            FROM n""",
}, """
SELECT p.page, p.position, p.station_id, p.name, p.short_name, p.lat, p.lon, p.capacity, p.region_id,
       CASE WHEN p.page * 50 < p.total THEN last.station_id END AS next_cursor
FROM p LEFT JOIN p AS last ON last.page = p.page AND last.position = 50
""")

# First two good fetches per system: versions the second closes, and those it opens.
_PAIR = {
    "r": STATION_RECORDS_SQL,
    "f": """SELECT system_id, fetch_id, row_number() OVER (PARTITION BY system_id ORDER BY fetched_at, fetch_id) AS k
            FROM station_feed_payloads
            WHERE http_status = 200 AND json_valid(payload) AND starts_with(ltrim(payload), '{')""",
    "a": "SELECT r.* FROM r JOIN f USING (fetch_id) WHERE k = 1",
    "b": "SELECT r.* FROM r JOIN f USING (fetch_id) WHERE k = 2",
    "closing": """
        SELECT a.*, b.fetched_at AS as_of FROM a JOIN b USING (station_id)
        WHERE a.name IS DISTINCT FROM b.name OR a.short_name IS DISTINCT FROM b.short_name
           OR a.lat IS DISTINCT FROM b.lat OR a.lon IS DISTINCT FROM b.lon
           OR a.capacity IS DISTINCT FROM b.capacity OR a.region_id IS DISTINCT FROM b.region_id""",
}

STATIONS_SCD2_CLOSE_SQL = with_parts(_PAIR, """
SELECT station_id, name, short_name, lat, lon, capacity, region_id, fetched_at AS valid_from, as_of AS valid_to
FROM closing
""")

STATIONS_SCD2_MERGE_SQL = with_parts(_PAIR, """
SELECT station_id, name, short_name, lat, lon, capacity, region_id, fetched_at AS valid_from,
       NULL::TIMESTAMPTZ AS valid_to
FROM b
WHERE station_id NOT IN (SELECT station_id FROM a WHERE station_id NOT IN (SELECT station_id FROM closing))
""")

STATION_HISTORY_PAGE_SQL = with_parts({
    "c": STATIONS_CURRENT_SQL,
    "s": SNAPSHOTS_SQL,
    "ranked": """SELECT s.*, row_number() OVER (PARTITION BY s.station_id ORDER BY observed_at DESC) AS rk,
                        count(*) OVER (PARTITION BY s.station_id) AS total
                 FROM s WHERE station_id IN (SELECT station_id FROM c)""",
}, """
SELECT station_id, CAST(rk AS INTEGER) AS position, observed_at, num_bikes_available, num_bikes_disabled,
       num_docks_available, num_docks_disabled, num_ebikes_available, is_installed, is_renting, is_returning,
       CASE WHEN total > 50 THEN min(observed_at) OVER (PARTITION BY station_id) END AS next_cursor
FROM ranked WHERE rk <= 50
""")

TRIP_STATION_ENRICH_SQL = with_parts({
    "t": STORED_TRIPS_SQL,
    "v": STATION_VERSIONS_SQL,
    "m": """SELECT t.ride_id, t.start_station_id, v.station_id AS station_uuid, v.capacity, v.region_id
            FROM t LEFT JOIN v ON t.start_station_id = v.short_name
             AND timezone('UTC', t.started_at) >= v.valid_from
             AND (v.valid_to IS NULL OR timezone('UTC', t.started_at) < v.valid_to)""",
}, """
SELECT ride_id, start_station_id, station_uuid, capacity, region_id FROM m
QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY station_uuid NULLS LAST) = 1
""")

# Hourly fill of each station against the capacity of the version in force at each snapshot.
STATION_FILL_RATE_HOURLY_SQL = with_parts({
    "s": SNAPSHOTS_SQL,
    "v": STATION_VERSIONS_SQL,
    "m": """SELECT s.station_id, s.observed_at, s.num_bikes_available, v.capacity
            FROM s LEFT JOIN v ON s.station_id = v.station_id AND s.observed_at >= v.valid_from
             AND (v.valid_to IS NULL OR s.observed_at < v.valid_to)""",
}, """
SELECT station_id, date_trunc('hour', observed_at) AS hour, count(*) AS snapshots,
       avg(num_bikes_available) AS avg_bikes, arg_max(capacity, observed_at) AS capacity,
       avg(num_bikes_available / nullif(capacity, 0)) AS avg_fill
FROM m GROUP BY ALL
""")

STATION_HISTORY_PAGES_SQL = with_parts({
    "c": STATIONS_CURRENT_SQL,
    "s": SNAPSHOTS_SQL,
    "ranked": """SELECT s.*, row_number() OVER (PARTITION BY s.station_id ORDER BY observed_at DESC) - 1 AS rk,
                        count(*) OVER (PARTITION BY s.station_id) AS total
                 FROM s WHERE station_id IN (SELECT station_id FROM c)""",
    "paged": "SELECT *, CAST(rk // 50 + 1 AS INTEGER) AS page, CAST(rk % 50 + 1 AS INTEGER) AS position FROM ranked",
}, """
SELECT station_id, page, position, observed_at, num_bikes_available, num_bikes_disabled,
       num_docks_available, num_docks_disabled, num_ebikes_available, is_installed, is_renting, is_returning,
       CASE WHEN total > page * 50 THEN min(observed_at) OVER (PARTITION BY station_id, page) END AS next_cursor
FROM paged
""")
