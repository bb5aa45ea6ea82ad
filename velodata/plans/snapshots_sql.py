"""Reference SQL (DuckDB dialect) for status messages and snapshots."""

from __future__ import annotations

from velodata.plans.sqltext import with_parts

# Messages with a value, parsed: object test, station id and report epoch.
DECODED_MESSAGES_SQL = """
SELECT partition, "offset", key, value, arrived_at,
       coalesce(json_type(value) = 'OBJECT', false) AS parsed,
       json_extract_string(value, '$.station_id') AS station_id,
       TRY_CAST(json_extract_string(value, '$.last_reported') AS BIGINT) AS last_reported
FROM (SELECT partition, "offset", key, arrived_at,
             CASE WHEN json_valid(value) AND starts_with(ltrim(value), '{') THEN value END AS value
      FROM status_messages WHERE value IS NOT NULL)
"""

STATUS_EVENT_DECODE_SQL = with_parts({"d": DECODED_MESSAGES_SQL}, """
SELECT partition, "offset", key, parsed, station_id, last_reported, arrived_at FROM d
""")

_COUNTS = ["num_bikes_available", "num_bikes_disabled", "num_docks_available",
           "num_docks_disabled", "num_ebikes_available"]
_FLAGS = ["is_installed", "is_renting", "is_returning"]


def _count(c: str) -> str:
    return (f"CASE WHEN json_type(value, '$.{c}') IS NULL THEN 0 "
            f"WHEN json_type(value, '$.{c}') = 'NULL' THEN NULL "
            f"ELSE TRY_CAST(json_extract_string(value, '$.{c}') AS INTEGER) END")


def _flag(c: str) -> str:
    return (f"CASE WHEN json_type(value, '$.{c}') = 'BOOLEAN' THEN json_extract_string(value, '$.{c}') = 'true' "
            f"WHEN json_type(value, '$.{c}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
            f"THEN TRY_CAST(json_extract_string(value, '$.{c}') AS DOUBLE) <> 0 ELSE false END")


_BAD_COUNT = " OR ".join(f"(json_type(value, '$.{c}') IS NOT NULL AND ({_count(c)}) IS NULL)" for c in _COUNTS)

# Every message with a value tagged with why it cannot become a snapshot (NULL when it can).
TAGGED_MESSAGES_SQL = with_parts({"d": DECODED_MESSAGES_SQL}, f"""
SELECT *, CASE WHEN NOT parsed THEN 'unparseable'
               WHEN station_id IS NULL THEN 'missing_station_id'
               WHEN last_reported IS NULL THEN 'missing_last_reported'
               WHEN {_BAD_COUNT} THEN 'null_count' END AS reason
FROM d
""")

STATUS_EVENT_QUARANTINE_SQL = with_parts({"t": TAGGED_MESSAGES_SQL}, """
SELECT partition, "offset", reason FROM t WHERE reason IS NOT NULL
""")

# Usable records typed.
STATUS_NORMALIZE_SQL = with_parts({"t": TAGGED_MESSAGES_SQL}, f"""
SELECT partition, "offset", station_id, last_reported, to_timestamp(last_reported) AS observed_at,
       {", ".join(f"{_count(c)} AS {c}" for c in _COUNTS)},
       {", ".join(f"{_flag(c)} AS {c}" for c in _FLAGS)},
       arrived_at
FROM t WHERE reason IS NULL
""")

# First arrival per (station_id, last_reported).
SNAPSHOTS_SQL = with_parts({"n": STATUS_NORMALIZE_SQL}, f"""
SELECT station_id, last_reported, observed_at, {", ".join(_COUNTS)}, {", ".join(_FLAGS)},
       arrived_at AS ingested_at
FROM n
QUALIFY row_number() OVER (PARTITION BY station_id, last_reported ORDER BY arrived_at, partition, "offset") = 1
""")

STG_STATION_STATUS_SQL = with_parts({"s": SNAPSHOTS_SQL}, f"""
SELECT station_id, observed_at, {", ".join(_COUNTS)}, {", ".join(_FLAGS)} FROM s
""")

SNAPSHOT_DAILY_PARTITIONS_SQL = with_parts({"s": SNAPSHOTS_SQL}, """
SELECT CAST(observed_at AS DATE) AS observed_date, station_id, last_reported, observed_at FROM s
""")

SNAPSHOT_RETENTION_PRUNE_SQL = with_parts({"s": SNAPSHOTS_SQL}, """
SELECT CAST(observed_at AS DATE) AS observed_date, station_id, last_reported FROM s
WHERE CAST(observed_at AS DATE) >= DATE '2024-03-28'
""")

STATION_STATUS_HOURLY_ROLLUP_SQL = with_parts({"s": SNAPSHOTS_SQL}, """
SELECT station_id, date_trunc('hour', observed_at) AS hour, count(*) AS snapshots,
       min(num_bikes_available) AS min_bikes, max(num_bikes_available) AS max_bikes,
       avg(num_bikes_available) AS avg_bikes, arg_max(num_bikes_available, observed_at) AS last_bikes,
       count(*) FILTER (WHERE num_bikes_available = 0) AS empty_snapshots
FROM s GROUP BY ALL
""")

STATION_EMPTY_MINUTES_SQL = with_parts({
    "s": SNAPSHOTS_SQL,
    "spans": """
        SELECT station_id, num_bikes_available,
               epoch_us(coalesce(lead(observed_at) OVER (PARTITION BY station_id ORDER BY observed_at),
                                 greatest(TIMESTAMPTZ '2024-03-28 19:00:00+00', observed_at))
                        - observed_at) / 60000000.0 AS minutes
        FROM s""",
}, """
SELECT station_id, sum(CASE WHEN num_bikes_available = 0 THEN minutes ELSE 0 END) AS empty_minutes,
       sum(minutes) AS observed_minutes
FROM spans GROUP BY ALL
""")

MINUTES_TO_EMPTY_SQL = with_parts({
    "s": SNAPSHOTS_SQL,
    "w": """
        SELECT station_id, observed_at, num_bikes_available,
               num_bikes_available - lag(num_bikes_available) OVER (PARTITION BY station_id ORDER BY observed_at)
                   AS delta
        FROM s
        WHERE observed_at > TIMESTAMPTZ '2024-03-28 18:30:00+00' AND observed_at <= TIMESTAMPTZ '2024-03-28 19:00:00+00'""",
    "per": """
        SELECT station_id, arg_max(num_bikes_available, observed_at) AS bikes_now,
               sum(delta) FILTER (WHERE delta < 0) / 30.0 AS drain_per_min
        FROM w GROUP BY ALL""",
}, """
SELECT station_id, bikes_now, drain_per_min, bikes_now / -drain_per_min AS minutes_to_empty
FROM per
ORDER BY minutes_to_empty ASC NULLS LAST, station_id
LIMIT 50
""")

STREAM_INGEST_RATE_SQL = with_parts({"n": STATUS_NORMALIZE_SQL}, """
SELECT time_bucket(INTERVAL 1 MINUTE, arrived_at) AS window_start, count(*) AS rows_written
FROM n GROUP BY ALL
""")

STATION_FULL_MINUTES_SQL = with_parts({
    "s": SNAPSHOTS_SQL,
    "spans": """
        SELECT station_id, num_docks_available,
               epoch_us(coalesce(lead(observed_at) OVER (PARTITION BY station_id ORDER BY observed_at),
                                 greatest(TIMESTAMPTZ '2024-03-28 19:00:00+00', observed_at))
                        - observed_at) / 60000000.0 AS minutes
        FROM s""",
}, """
SELECT station_id, sum(CASE WHEN num_docks_available = 0 THEN minutes ELSE 0 END) AS full_minutes,
       sum(minutes) AS observed_minutes
FROM spans GROUP BY ALL
""")

# Stretches of more than 20 minutes without a snapshot.
STATION_SILENCE_SPELLS_SQL = with_parts({
    "s": SNAPSHOTS_SQL,
    "n": """SELECT station_id, observed_at AS silent_from,
                   lead(observed_at) OVER (PARTITION BY station_id ORDER BY observed_at) AS silent_to
            FROM s WHERE observed_at <= TIMESTAMPTZ '2024-03-28 19:00:00+00'""",
}, """
SELECT *, (epoch_us(coalesce(silent_to, TIMESTAMPTZ '2024-03-28 19:00:00+00')) - epoch_us(silent_from)) / 6e7
           AS silent_minutes
FROM n WHERE silent_minutes > 20
""")
