"""Reference SQL (DuckDB dialect) for the status poller over an archive of polls."""

from __future__ import annotations

from velodata.plans.snapshots_sql import SNAPSHOTS_SQL
from velodata.plans.sqltext import with_parts

_GOOD = ("http_status = 200 AND payload IS NOT NULL AND json_valid(payload) "
         "AND starts_with(ltrim(payload), '{') AND json_type(payload, '$.data.stations') = 'ARRAY'")

# Polls classified: NULL reason for a good poll.
CLASSIFIED_POLLS_SQL = f"""
SELECT poll_id, system_id, fetched_at,
       CASE WHEN http_status <> 200 THEN 'http_error'
            WHEN payload IS NULL THEN 'no_payload'
            WHEN NOT coalesce({_GOOD}, false) THEN 'unparseable' END AS reason
FROM (SELECT poll_id, system_id, fetched_at, http_status,
             CASE WHEN json_valid(payload) THEN payload END AS payload,
             payload IS NULL AS no_payload
      FROM status_feed_payloads)
"""

STATUS_FEED_REJECTS_SQL = with_parts({"c": f"""
SELECT poll_id, system_id,
       CASE WHEN http_status <> 200 THEN 'http_error'
            WHEN raw IS NULL THEN 'no_payload'
            WHEN NOT coalesce({_GOOD}, false) THEN 'unparseable' END AS reason
FROM (SELECT poll_id, system_id, http_status, payload AS raw,
             CASE WHEN json_valid(payload) THEN payload END AS payload
      FROM status_feed_payloads)"""}, """
SELECT poll_id, system_id, reason FROM c WHERE reason IS NOT NULL
""")

# One record per good poll and station; the later listing wins.
LATEST_PER_POLL_SQL = with_parts({
    "good": f"""SELECT poll_id, system_id, fetched_at, json_extract(payload, '$.data.stations[*]') AS l
                FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS p FROM status_feed_payloads)
                WHERE http_status = 200 AND p IS NOT NULL AND starts_with(ltrim(p), '{{')
                  AND json_type(p, '$.data.stations') = 'ARRAY'""",
    "recs": """SELECT poll_id, system_id, fetched_at, unnest(l) AS rec, unnest(range(len(l))) AS pos FROM good""",
    "typed": """SELECT poll_id, system_id, fetched_at, pos, json_extract_string(rec, '$.station_id') AS station_id,
                       TRY_CAST(json_extract_string(rec, '$.num_bikes_available') AS BIGINT) AS num_bikes_available,
                       TRY_CAST(json_extract_string(rec, '$.num_docks_available') AS BIGINT) AS num_docks_available,
                       TRY_CAST(json_extract_string(rec, '$.last_reported') AS BIGINT) AS last_reported,
                       CAST(rec AS VARCHAR) AS record
                FROM recs""",
}, """
SELECT poll_id, system_id, fetched_at, station_id, num_bikes_available, num_docks_available, last_reported, record
FROM typed WHERE station_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY poll_id, station_id ORDER BY pos DESC) = 1
""")

STATUS_FEED_FLATTEN_SQL = LATEST_PER_POLL_SQL

# Per station listing: its poll's dense number and the previous listing.
_LISTINGS = {
    "latest": LATEST_PER_POLL_SQL,
    "seq": """SELECT poll_id, row_number() OVER (PARTITION BY system_id ORDER BY poll_id) AS poll_seq
              FROM (SELECT DISTINCT poll_id, system_id FROM latest)""",
    "listed": """
        SELECT l.*, s.poll_seq,
               lag(s.poll_seq) OVER w AS p_seq, lag(num_bikes_available) OVER w AS p_bikes,
               lag(num_docks_available) OVER w AS p_docks, lag(last_reported) OVER w AS p_rep
        FROM latest l JOIN seq s USING (poll_id)
        WINDOW w AS (PARTITION BY system_id, station_id ORDER BY s.poll_seq)""",
}

STATUS_CHANGE_LOG_SQL = with_parts(_LISTINGS, """
SELECT poll_id, station_id, num_bikes_available, num_docks_available, last_reported FROM listed
WHERE p_seq IS NULL OR p_seq <> poll_seq - 1 OR num_bikes_available IS DISTINCT FROM p_bikes
   OR num_docks_available IS DISTINCT FROM p_docks OR last_reported IS DISTINCT FROM p_rep
""")

STATUS_SNAPSHOT_DIFF_SQL = with_parts(_LISTINGS, """
SELECT poll_id, station_id, num_bikes_available, num_docks_available, last_reported FROM listed
WHERE poll_seq = 2 AND (p_seq IS NULL OR num_bikes_available IS DISTINCT FROM p_bikes
   OR num_docks_available IS DISTINCT FROM p_docks OR last_reported IS DISTINCT FROM p_rep)
""")

STATUS_STATION_DROPOUTS_SQL = with_parts({
    **_LISTINGS,
    "totals": "SELECT system_id, count(DISTINCT poll_id) AS polls FROM latest GROUP BY ALL",
}, """
SELECT l.system_id, station_id, min(poll_id) AS first_poll_id,
       any_value(t.polls) - min(poll_seq) - (count(*) - 1) AS missing_polls,
       count(*) FILTER (WHERE p_seq IS NOT NULL AND p_seq <> poll_seq - 1) AS returns
FROM listed l JOIN totals t USING (system_id)
GROUP BY l.system_id, station_id
""")

# The emitted records as status messages, so that they can be typed like those.
_EMITTED_MESSAGES_SQL = with_parts(_LISTINGS, """
SELECT 'station.status' AS topic, 0 AS partition, poll_id AS "offset", station_id AS key,
       CAST(record AS VARCHAR) AS value, fetched_at AS arrived_at
FROM listed
WHERE p_seq IS NULL OR p_seq <> poll_seq - 1 OR num_bikes_available IS DISTINCT FROM p_bikes
   OR num_docks_available IS DISTINCT FROM p_docks OR last_reported IS DISTINCT FROM p_rep
""")

SNAPSHOT_GAP_BACKFILL_SQL = with_parts({
    "stored": SNAPSHOTS_SQL,
    "emitted": _EMITTED_MESSAGES_SQL,
    "offered": SNAPSHOTS_SQL.replace("status_messages", "emitted").replace(
        "ORDER BY arrived_at, partition,", "ORDER BY"),
}, """
SELECT * FROM stored
UNION ALL
SELECT * FROM offered WHERE (station_id, last_reported) NOT IN (SELECT (station_id, last_reported) FROM stored)
""")
