"""Column orders and fixed values shared by the operators."""

from __future__ import annotations

# The 13 trip fields in the order they appear in a monthly trip CSV file.
TRIP_CSV_COLUMNS = [
    "ride_id", "rideable_type", "started_at", "ended_at",
    "start_station_name", "start_station_id", "end_station_name", "end_station_id",
    "start_lat", "start_lng", "end_lat", "end_lng", "member_casual",
]

# The same 13 fields in stored-table order: station id before station name.
TRIP_COLUMNS = [
    "ride_id", "rideable_type", "started_at", "ended_at",
    "start_station_id", "start_station_name", "end_station_id", "end_station_name",
    "start_lat", "start_lng", "end_lat", "end_lng", "member_casual",
]

# Spark DDL of a trip CSV file, by position; ids stay text.
TRIP_CSV_DDL = (
    "ride_id string, rideable_type string, started_at string, ended_at string, "
    "start_station_name string, start_station_id string, end_station_name string, "
    "end_station_id string, start_lat double, start_lng double, end_lat double, "
    "end_lng double, member_casual string"
)

# Spark DDL of the trip table.
TRIP_TABLE_SCHEMA = (
    "ride_id string, rideable_type string, started_at timestamp_ntz, ended_at timestamp_ntz, "
    "start_station_id string, start_station_name string, end_station_id string, "
    "end_station_name string, start_lat double, start_lng double, end_lat double, "
    "end_lng double, member_casual string, loaded_at timestamp"
)

# Trip time format of the CSV files: zone-less, with milliseconds.
TRIP_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"

# Accepted values of the two trip enumerations.
RIDEABLE_TYPES = ["classic_bike", "electric_bike"]
RIDER_TYPES = ["member", "casual"]

# Attributes of a station record, and the six that open a new version on change.
STATION_FIELDS = ["station_id", "name", "short_name", "lat", "lon", "capacity", "region_id"]
STATION_TRACKED = ["name", "short_name", "lat", "lon", "capacity", "region_id"]

# Counts and flags of a station status record.
STATUS_COUNTS = [
    "num_bikes_available", "num_bikes_disabled", "num_docks_available",
    "num_docks_disabled", "num_ebikes_available",
]
STATUS_FLAGS = ["is_installed", "is_renting", "is_returning"]

# Fields whose change makes the poller publish a station again.
POLL_TRACKED = ["num_bikes_available", "num_docks_available", "last_reported"]

# Topics of the two message streams.
STATUS_TOPIC = "station.status"
TASK_TOPIC = "rebalance.tasks"

# Outbox event types routed to a topic; other types stay pending.
OUTBOX_ROUTES = {"rebalance_task.created": TASK_TOPIC}

# Rebalancing task domains.
TASK_ACTIONS = ["pickup", "dropoff"]
TASK_STATUSES = ["pending", "in_progress", "completed", "cancelled"]
TASK_AGGREGATE = "rebalance_task"
TASK_CREATED = "rebalance_task.created"
