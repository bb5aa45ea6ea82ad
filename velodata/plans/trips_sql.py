"""Reference SQL (DuckDB dialect) for the trip cleaning jobs."""

from __future__ import annotations

from velodata.plans.sqltext import with_parts

# Every CSV line typed: strict yyyy-MM-dd HH:mm:ss.SSS times, file year and month from the archive.
TYPED_TRIP_LINES_SQL = r"""
SELECT archive, member, line_no,
       CAST(substr(archive, 1, 4) AS INTEGER) AS file_year,
       CAST(substr(archive, 5, 2) AS INTEGER) AS file_month,
       ride_id, rideable_type,
       CASE WHEN regexp_full_match(started_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}')
            THEN try_strptime(started_at, '%Y-%m-%d %H:%M:%S.%g') END AS started_at,
       CASE WHEN regexp_full_match(ended_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}')
            THEN try_strptime(ended_at, '%Y-%m-%d %H:%M:%S.%g') END AS ended_at,
       start_station_id, start_station_name, end_station_id, end_station_name,
       start_lat, start_lng, end_lat, end_lng, member_casual,
       suffix(member, '.csv') AS is_csv
FROM trip_csv_rows
"""

# Valid CSV lines, repeats kept.
VALID_TRIP_LINES_SQL = with_parts({"typed": TYPED_TRIP_LINES_SQL}, """
SELECT * FROM typed
WHERE is_csv AND ride_id IS NOT NULL AND started_at IS NOT NULL AND ended_at IS NOT NULL
  AND member_casual IS NOT NULL AND ended_at >= started_at
""")

# One valid line per file month and ride id.
MONTHLY_BATCHES_SQL = with_parts({"valid": VALID_TRIP_LINES_SQL}, """
SELECT * FROM valid
QUALIFY row_number() OVER (PARTITION BY file_year, file_month, ride_id
                           ORDER BY started_at, member, line_no) = 1
""")

# Stored trips: one per ride id, from the latest file month holding it.
STORED_TRIPS_SQL = with_parts({"valid": VALID_TRIP_LINES_SQL}, """
SELECT ride_id, rideable_type, started_at, ended_at, start_station_id, start_station_name,
       end_station_id, end_station_name, start_lat, start_lng, end_lat, end_lng, member_casual
FROM valid
QUALIFY row_number() OVER (PARTITION BY ride_id
                           ORDER BY file_year DESC, file_month DESC, started_at, member, line_no) = 1
""")

# Stored trips with whole-second durations, half away from zero.
STG_TRIPS_SQL = with_parts({"stored": STORED_TRIPS_SQL}, """
SELECT *, CAST(round(epoch_us(ended_at - started_at) / 1000000.0) AS INTEGER) AS duration_seconds
FROM stored
""")

# Per file month, cleaned trips starting before or after the month.
TRIP_MONTH_SPILL_SQL = with_parts({"batches": MONTHLY_BATCHES_SQL}, """
SELECT printf('%04d-%02d', file_year, file_month) AS file_month,
       count(*) AS cleaned,
       count(*) FILTER (WHERE started_at < make_timestamp(file_year, file_month, 1, 0, 0, 0)) AS started_before,
       count(*) FILTER (WHERE started_at >= make_timestamp(file_year, file_month, 1, 0, 0, 0) + INTERVAL 1 MONTH)
           AS started_after
FROM batches
GROUP BY file_year, file_month
""")

# Lines the per-month cleaning drops, with the first failing reason.
TRIP_REJECT_QUARANTINE_SQL = with_parts({
    "typed": TYPED_TRIP_LINES_SQL,
    "tagged": """
        SELECT *, CASE WHEN NOT is_csv THEN 'not_csv_member'
                       WHEN ride_id IS NULL THEN 'missing_ride_id'
                       WHEN started_at IS NULL THEN 'bad_started_at'
                       WHEN ended_at IS NULL THEN 'bad_ended_at'
                       WHEN member_casual IS NULL THEN 'missing_member_casual'
                       WHEN ended_at < started_at THEN 'ends_before_start' END AS reason
        FROM typed""",
    "ranked": """
        SELECT *, row_number() OVER (PARTITION BY reason IS NULL, file_year, file_month, ride_id
                                     ORDER BY started_at, member, line_no) AS rn
        FROM tagged""",
}, """
SELECT member, line_no, ride_id,
       CASE WHEN reason IS NULL AND rn > 1 THEN 'duplicate_ride_id' ELSE reason END AS reason
FROM ranked
WHERE reason IS NOT NULL OR rn > 1
""")

# The CSV members the ingest reads, with every line counted.
TRIP_ARCHIVE_EXPAND_SQL = """
SELECT archive, member, CAST(substr(archive, 1, 4) AS INTEGER) AS file_year,
       CAST(substr(archive, 5, 2) AS INTEGER) AS file_month, count(*) AS lines
FROM trip_csv_rows WHERE suffix(member, '.csv') GROUP BY ALL
"""

_LINE_COLUMNS = ("member, line_no, ride_id, rideable_type, started_at, ended_at, start_station_id, "
                 "start_station_name, end_station_id, end_station_name, start_lat, start_lng, end_lat, end_lng, "
                 "member_casual")

# Every CSV line typed.
TRIP_CSV_SCAN_SQL = with_parts({"typed": TYPED_TRIP_LINES_SQL}, f"""
SELECT {_LINE_COLUMNS} FROM typed WHERE is_csv
""")

# Valid lines, repeats kept.
TRIP_VALIDITY_FILTER_SQL = with_parts({"valid": VALID_TRIP_LINES_SQL}, f"""
SELECT {_LINE_COLUMNS} FROM valid
""")

# One valid line per file month and ride id.
TRIP_DEDUPE_SQL = with_parts({"batches": MONTHLY_BATCHES_SQL}, f"""
SELECT printf('%04d-%02d', file_year, file_month) AS file_month, {_LINE_COLUMNS} FROM batches
""")

# Rides in two or more file months, and whether those copies differ.
TRIP_CROSS_FILE_DUPLICATES_SQL = with_parts({"batches": MONTHLY_BATCHES_SQL}, """
SELECT ride_id, list_sort(list(printf('%04d-%02d', file_year, file_month))) AS file_months,
       count(DISTINCT (rideable_type, started_at, ended_at, start_station_id, start_station_name, end_station_id,
                       end_station_name, start_lat, start_lng, end_lat, end_lng, member_casual)) > 1 AS copies_differ
FROM batches GROUP BY ride_id HAVING count(*) >= 2
""")
