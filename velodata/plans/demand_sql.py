"""Reference SQL (DuckDB dialect) for weather and the demand models."""

from __future__ import annotations

from velodata.plans.sqltext import with_parts
from velodata.plans.trips_sql import STORED_TRIPS_SQL

# Hourly rows of every weather response, zipped up to the shortest array.
WEATHER_HOURS_SQL = """
SELECT fetch_id, fetched_at, i AS pos,
       strptime(hourly.time[i + 1], '%Y-%m-%dT%H:%M') AS observed_at,
       hourly.temperature_2m[i + 1] AS temperature_c,
       hourly.precipitation[i + 1] AS precipitation_mm
FROM weather_responses,
     range(CAST(least(coalesce(len(hourly.time), 0), coalesce(len(hourly.temperature_2m), 0),
                      coalesce(len(hourly.precipitation), 0)) AS BIGINT)) AS r(i)
WHERE hourly IS NOT NULL
"""

# Upserted weather: the latest-fetched response per hour wins, NULLs included.
WEATHER_UPSERT_SQL = with_parts({"hours": WEATHER_HOURS_SQL}, """
SELECT observed_at, temperature_c, precipitation_mm,
       min(fetched_at) OVER (PARTITION BY observed_at) AS loaded_at
FROM hours
QUALIFY row_number() OVER (PARTITION BY observed_at ORDER BY fetched_at DESC, fetch_id DESC, pos DESC) = 1
""")

# Every trip is a departure at one station and an arrival at another; each station-hour counts both.
STATION_HOURLY_FLOW_SQL = with_parts({"stored": STORED_TRIPS_SQL}, """
SELECT station_id, hour, count(*) FILTER (leaves) AS departures, count(*) FILTER (NOT leaves) AS arrivals
FROM (SELECT unnest([{'station_id': start_station_id, 'hour': date_trunc('hour', started_at), 'leaves': true},
                     {'station_id': end_station_id, 'hour': date_trunc('hour', ended_at), 'leaves': false}],
                    recursive := true) FROM stored)
WHERE station_id IS NOT NULL
GROUP BY station_id, hour
""")

# The demand mart: flow, net flow and the hour's weather.
STATION_HOURLY_DEMAND_SQL = with_parts({
    "flow": STATION_HOURLY_FLOW_SQL,
    "weather": WEATHER_UPSERT_SQL,
}, """
SELECT f.station_id, f.hour, f.departures, f.arrivals, f.arrivals - f.departures AS net_flow,
       w.temperature_c, w.precipitation_mm
FROM flow f LEFT JOIN weather w ON f.hour = w.observed_at
""")

# Daily rollup of the mart.
STATION_DAILY_DEMAND_SQL = with_parts({"mart": STATION_HOURLY_DEMAND_SQL}, """
SELECT station_id, CAST(hour AS DATE) AS day, sum(departures) AS departures, sum(arrivals) AS arrivals,
       sum(net_flow) AS net_flow, count(*) AS active_hours
FROM mart GROUP BY ALL
""")

# Per day, the ten stations with the most negative net flow.
STATION_IMBALANCE_RANKING_SQL = with_parts({
    "flow": STATION_HOURLY_FLOW_SQL,
    "daily": """SELECT CAST(hour AS DATE) AS day, station_id, sum(arrivals - departures) AS net_flow
                FROM flow GROUP BY ALL""",
}, """
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY net_flow, station_id) AS INTEGER) AS rank,
       station_id, net_flow
FROM daily
QUALIFY rank <= 10
""")

# Trips started and ended per hour, all stations, with weather.
CITYWIDE_HOURLY_DEMAND_SQL = with_parts({
    "stored": STORED_TRIPS_SQL,
    "weather": WEATHER_UPSERT_SQL,
    "ends": """SELECT date_trunc('hour', started_at) AS hour, 1 AS dep, 0 AS arr FROM stored
               UNION ALL SELECT date_trunc('hour', ended_at), 0, 1 FROM stored""",
}, """
SELECT e.hour, sum(dep) AS departures, sum(arr) AS arrivals,
       any_value(w.temperature_c) AS temperature_c, any_value(w.precipitation_mm) AS precipitation_mm
FROM ends e LEFT JOIN weather w ON e.hour = w.observed_at
GROUP BY e.hour
""")

# Mean departures per 5-degree band and wet or dry hour.
DEMAND_BY_WEATHER_BAND_SQL = with_parts({"mart": STATION_HOURLY_DEMAND_SQL}, """
SELECT CAST(5 * floor(temperature_c / 5) AS INTEGER) AS temp_band_c, precipitation_mm > 0 AS wet,
       count(*) AS station_hours, avg(departures) AS avg_departures
FROM mart GROUP BY ALL
""")

# Weekday-hour profile of departures over the first quarter of 2024, idle hours as zero.
HOUR_OF_WEEK_DEMAND_PROFILE_SQL = with_parts({
    "stored": STORED_TRIPS_SQL,
    "q": """SELECT * FROM stored WHERE start_station_id IS NOT NULL
              AND started_at >= TIMESTAMP '2024-01-01' AND started_at < TIMESTAMP '2024-04-01'""",
    "stations": "SELECT DISTINCT start_station_id AS station_id FROM q",
    "slots": """SELECT station_id, CAST(d AS INTEGER) AS weekday, CAST(h AS INTEGER) AS hour
                FROM stations, range(1, 8) AS a(d), range(0, 24) AS b(h)""",
    "counts": """SELECT start_station_id AS station_id, CAST(isodow(started_at) AS INTEGER) AS weekday,
                        CAST(hour(started_at) AS INTEGER) AS hour, count(*) AS n
                 FROM q GROUP BY ALL""",
}, """
SELECT s.station_id, s.weekday, s.hour, coalesce(c.n, 0) / 13.0 AS avg_departures
FROM slots s LEFT JOIN counts c USING (station_id, weekday, hour)
""")

# Monthly origin-destination counts and mean durations.
TRIP_OD_FLOWS_SQL = with_parts({"stored": STORED_TRIPS_SQL}, """
SELECT strftime(started_at, '%Y-%m') AS month, start_station_id, end_station_id, count(*) AS trips,
       avg(round(epoch_us(ended_at - started_at) / 1000000.0)) AS avg_duration_seconds
FROM stored WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL
GROUP BY ALL
""")

WEATHER_HOURLY_UNNEST_SQL = with_parts({"hours": WEATHER_HOURS_SQL}, """
SELECT fetch_id, observed_at, temperature_c, precipitation_mm FROM hours
""")

STG_WEATHER_SQL = with_parts({"w": WEATHER_UPSERT_SQL}, """
SELECT observed_at, temperature_c, precipitation_mm FROM w
""")

HOURLY_DEPARTURES_SQL = with_parts({"stored": STORED_TRIPS_SQL}, """
SELECT start_station_id AS station_id, date_trunc('hour', started_at) AS hour, count(*) AS departures
FROM stored WHERE start_station_id IS NOT NULL GROUP BY ALL
""")

HOURLY_ARRIVALS_SQL = with_parts({"stored": STORED_TRIPS_SQL}, """
SELECT end_station_id AS station_id, date_trunc('hour', ended_at) AS hour, count(*) AS arrivals
FROM stored WHERE end_station_id IS NOT NULL GROUP BY ALL
""")

STATION_RIDER_MIX_MONTHLY_SQL = with_parts({"stored": STORED_TRIPS_SQL}, """
SELECT strftime(started_at, '%Y-%m') AS month, start_station_id AS station_id, count(*) AS trips,
       count(*) FILTER (WHERE member_casual = 'member') AS member_trips,
       count(*) FILTER (WHERE member_casual = 'casual') AS casual_trips,
       count(*) FILTER (WHERE rideable_type = 'electric_bike') / count(*) AS electric_share
FROM stored WHERE start_station_id IS NOT NULL GROUP BY ALL
""")
