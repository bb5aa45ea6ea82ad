"""Hand-built scenarios for pages, lookups and the semantic corners of each operator."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from velodata.functions.columns import iso_utc_text, strict_trip_time, whole_seconds_between
from velodata.operators import snapshots as snap_ops
from velodata.operators import stations as stn
from velodata.operators import tasks
from velodata.sources.status_messages import decode_messages, normalize, quarantine
from velodata.sources.weather import weather_hours

# Every row below is made up for the tests.
T0 = datetime(2024, 3, 1, 8, 0)
VERSION_SCHEMA = ("station_id string, name string, short_name string, lat double, lon double, capacity int, "
                  "region_id string, valid_from timestamp, valid_to timestamp")


def _open_station(sid):
    return (sid, f"Station {sid}", None, 0.0, 0.0, 10, None, T0, None)


def test_station_pages_walk_in_id_order(spark):
    df = spark.createDataFrame([_open_station(s) for s in ["station-b", "station-c", "station-a"]], VERSION_SCHEMA)
    first = [r.station_id for r in stn.page_after(stn.current(df), None, 2).collect()]
    assert first == ["station-a", "station-b", "station-c"]
    page, cursor = first[:2], first[1]
    assert page == ["station-a", "station-b"] and len(first) > 2
    second = [r.station_id for r in stn.page_after(stn.current(df), cursor, 2).collect()]
    assert second == ["station-c"]


def test_binary_order_puts_upper_case_first(spark):
    df = spark.createDataFrame([_open_station(s) for s in ["b", "B", "a", "A"]], VERSION_SCHEMA)
    assert [r.station_id for r in stn.page_after(df, None, 10).collect()] == ["A", "B", "a", "b"]


def test_unknown_station_is_not_known(spark):
    history = spark.createDataFrame([_open_station("station-a"),
                                     ("station-z", "Old", None, 0.0, 0.0, 5, None, T0, T0 + timedelta(days=1))],
                                    VERSION_SCHEMA)
    requests = spark.createDataFrame([("station-a",), ("station-z",), ("nope",), (None,)], "station_id string")
    known = {r.station_id: r.known for r in stn.lookup(requests, history).collect()}
    assert known == {"station-a": True, "station-z": False, "nope": False}


def test_history_page_is_newest_first_with_a_cursor(spark):
    counts = ["num_bikes_available", "num_bikes_disabled", "num_docks_available", "num_docks_disabled",
              "num_ebikes_available"]
    rows = [("station-a", T0 + timedelta(minutes=i), *([i] * 5), True, True, True) for i in range(5)]
    rows.append(("station-b", T0, *([0] * 5), True, True, True))
    snaps = spark.createDataFrame(rows, "station_id string, observed_at timestamp, "
                                  + ", ".join(f"{c} int" for c in counts)
                                  + ", is_installed boolean, is_renting boolean, is_returning boolean")
    open_ids = spark.createDataFrame([("station-a",), ("station-b",)], "station_id string")
    page = {(r.station_id, r.position): r for r in stn.first_history_pages(snaps, open_ids, 2).collect()}
    assert sorted(page) == [("station-a", 1), ("station-a", 2), ("station-b", 1)]
    assert page[("station-a", 1)].observed_at == T0 + timedelta(minutes=4)
    assert page[("station-a", 2)].next_cursor == T0 + timedelta(minutes=3)
    assert page[("station-b", 1)].next_cursor is None


def test_trip_times_parse_strictly_and_round_half_away(spark):
    df = spark.createDataFrame([("2024-01-01 10:00:00.000", "2024-01-01 10:00:02.500"),
                                ("2024-01-01 10:00:00", "2024-01-01 10:00:01.000"),
                                ("NULL", "2024-01-01 10:00:00.12")], "a string, b string")
    out = df.select(strict_trip_time(F.col("a")).alias("a"), strict_trip_time(F.col("b")).alias("b")).collect()
    assert out[1].a is None and out[2].a is None and out[2].b is None
    secs = df.limit(1).select(whole_seconds_between(strict_trip_time(F.col("a")), strict_trip_time(F.col("b"))))
    assert secs.first()[0] == 3


def test_weather_stops_at_the_shortest_array(spark):
    hourly = ("struct<time: array<string>, temperature_2m: array<double>, precipitation: array<double>>")
    df = spark.createDataFrame(
        [(1, T0, (["2024-02-01T00:00", "2024-02-01T01:00", "2024-02-01T02:00"], [1.0, None, 3.0], [0.0, 0.5])),
         (2, T0, None)], f"fetch_id bigint, fetched_at timestamp, hourly {hourly}")
    rows = weather_hours(df).orderBy("pos").collect()
    assert [(r.fetch_id, r.temperature_c, r.precipitation_mm) for r in rows] == [(1, 1.0, 0.0), (1, None, 0.5)]


def test_iso_text_keeps_microseconds_only_when_set(spark):
    df = spark.createDataFrame([(datetime(2024, 3, 1, 2, 56, 4, 819075),), (datetime(2024, 3, 1, 2, 56, 4),)],
                               "t timestamp")
    assert [r[0] for r in df.select(iso_utc_text(F.col("t"))).collect()] == [
        "2024-03-01T02:56:04.819075+00:00", "2024-03-01T02:56:04+00:00"]


MESSAGE = "topic string, partition int, offset bigint, key string, value string, arrived_at timestamp"


def test_flags_counts_and_unusable_records(spark):
    values = [
        {"station_id": "s1", "last_reported": 1711641600, "num_bikes_available": 3, "is_installed": 1,
         "is_renting": 0, "is_returning": True},
        {"station_id": "s2", "last_reported": 1711641600, "is_installed": 2.5, "is_renting": None},
        {"station_id": "s3", "last_reported": 1711641600, "num_docks_available": None},
        {"station_id": "s4"},
        {"last_reported": 1711641600},
    ]
    rows = [("station.status", 0, i, None, json.dumps(v), T0) for i, v in enumerate(values)]
    rows += [("station.status", 0, 9, "s5", '{"station_id": "s5", "num', T0), ("station.status", 0, 10, "s6", None, T0)]
    decoded = decode_messages(spark.createDataFrame(rows, MESSAGE))
    typed = {r.station_id: r for r in normalize(decoded).collect()}
    assert set(typed) == {"s1", "s2"}
    s1, s2 = typed["s1"], typed["s2"]
    assert (s1.is_installed, s1.is_renting, s1.is_returning, s1.num_bikes_available) == (True, False, True, 3)
    assert (s2.is_installed, s2.is_renting, s2.is_returning, s2.num_docks_disabled) == (True, False, False, 0)
    reasons = {r.offset: r.reason for r in quarantine(decoded).collect()}
    assert reasons == {2: "null_count", 3: "missing_last_reported", 4: "missing_station_id", 9: "unparseable"}


def test_first_arrival_wins_even_with_new_counts(spark):
    records = spark.createDataFrame(
        [("s1", 100, 5, T0 + timedelta(seconds=1), 0, 1), ("s1", 100, 9, T0, 1, 7), ("s1", 101, 4, T0, 0, 2)],
        "station_id string, last_reported bigint, num_bikes_available int, arrived_at timestamp, "
        "partition int, offset bigint")
    filled = records.select("*", F.timestamp_seconds("last_reported").alias("observed_at"),
                            *[F.lit(0).alias(c) for c in ["num_bikes_disabled", "num_docks_available",
                                                          "num_docks_disabled", "num_ebikes_available"]],
                            *[F.lit(True).alias(c) for c in ["is_installed", "is_renting", "is_returning"]])
    kept = {(r.last_reported, r.num_bikes_available) for r in snap_ops.first_arrivals(filled).collect()}
    assert kept == {(100, 9), (101, 4)}


REQUEST = "request_id bigint, idempotency_key string, station_id string, action string, bike_count int, " \
          "received_at timestamp"


def test_one_task_per_key_and_why_others_were_refused(spark):
    rows = [(1, "k1", "s1", "pickup", 3, T0), (2, "k1", "s1", "pickup", 3, T0 + timedelta(seconds=5)),
            (3, "k1", "s2", "pickup", 3, T0 + timedelta(seconds=6)), (4, "K1", "s1", "dropoff", 2, T0),
            (5, None, "s1", "pickup", 1, T0), (6, "k2", "s1", "PICKUP", 1, T0), (7, "k3", "s1", "swap", 1, T0),
            (8, "k4", "s1", "dropoff", 0, T0), (9, "k5", None, "dropoff", 1, T0)]
    requests = spark.createDataFrame(rows, REQUEST)
    accepted = {r.id: r.idempotency_key for r in tasks.intake(requests).collect()}
    assert accepted == {1: "k1", 4: "K1"}
    again = tasks.intake(requests, tasks.intake(requests))
    assert again.count() == 0
    reasons = {r.request_id: r.reason for r in tasks.request_rejects(requests).collect()}
    assert reasons == {2: "retry", 3: "key_conflict", 5: "missing_key", 6: "invalid_action",
                       7: "invalid_action", 8: "invalid_bike_count", 9: "missing_station"}
    events = tasks.created_events(tasks.intake(requests)).collect()
    assert {e.aggregate_id for e in events} == {1, 4} and {e.event_type for e in events} == {"rebalance_task.created"}


def test_close_and_open_share_one_instant(spark):
    as_of = T0 + timedelta(days=7)
    history = spark.createDataFrame([_open_station("s1"), _open_station("s2"), _open_station("s3")], VERSION_SCHEMA)
    feed = spark.createDataFrame(
        [("s1", "Station s1", None, 0.0, 0.0, 10, None, as_of),      # unchanged
         ("s2", "Station s2", None, 0.0, 0.0, 12, None, as_of),      # capacity changed
         ("s4", "Station s4", None, 0.0, 0.0, 10, None, as_of)],     # new; s3 absent stays open
        "station_id string, name string, short_name string, lat double, lon double, capacity int, "
        "region_id string, as_of timestamp")
    after = stn.apply_feed(history, feed)
    rows = {(r.station_id, r.valid_from, r.valid_to) for r in after.collect()}
    assert rows == {("s1", T0, None), ("s2", T0, as_of), ("s2", as_of, None), ("s3", T0, None), ("s4", as_of, None)}


def test_zip_archives_read_like_the_landed_lines(spark, tmp_path):
    import zipfile

    from velodata.sources.archives import archive_lines
    from velodata.sources.trip_lines import archive_members, typed_trip_lines

    header = ("ride_id,rideable_type,started_at,ended_at,start_station_name,start_station_id,end_station_name,"
              "end_station_id,start_lat,start_lng,end_lat,end_lng,member_casual\n")
    lines = ['AAA1,classic_bike,2024-02-01 10:00:00.000,2024-02-01 10:10:00.500,"Main St, North",6364.07,'
             'Pier,5329.03,40.1,-74.1,40.2,-74.2,member\n',
             "AAA2,electric_bike,2024-02-01 11:00:00,2024-02-01 11:05:00.000,,,,,40.1,-74.1,,,casual\n"]
    path = tmp_path / "202402-bs-aa-tripdata.zip"
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr("202402-bs-aa-tripdata_1.csv", header + "".join(lines))
        zf.writestr("202402-bs-aa-tripdata_readme.txt", "# notes\nmade up\n")
        zf.writestr("__MACOSX/._202402-bs-aa-tripdata_1.csv", "\x00\x05junk\n")
    fields = archive_lines(spark, str(tmp_path), "202402")
    members = {(r.member, r.lines) for r in archive_members(fields).collect()}
    assert members == {("202402-bs-aa-tripdata_1.csv", 2), ("__MACOSX/._202402-bs-aa-tripdata_1.csv", 1)}
    typed = {r.ride_id: r for r in typed_trip_lines(fields).collect()}
    first = typed["AAA1"]
    assert (first.file_year, first.file_month, first.line_no) == (2024, 2, 2)
    assert first.start_station_name == "Main St, North" and first.start_station_id == "6364.07"
    assert first.end_lat == 40.2 and typed["AAA2"].started_at is None and typed["AAA2"].end_station_id is None


def test_trip_zone_shifts_the_weather_hours(spark):
    from velodata.operators.demand import weather_by_hour

    weather = spark.createDataFrame([(datetime(2024, 1, 1, 15, 0), 1.5, 0.0)],
                                    "observed_at timestamp, temperature_c double, precipitation_mm double")
    utc = weather_by_hour(weather).first().hour
    local = weather_by_hour(weather, "America/New_York").first().hour
    assert (utc, local) == (datetime(2024, 1, 1, 15, 0), datetime(2024, 1, 1, 10, 0))


def test_another_time_format_can_accept_missing_fractions(spark):
    df = spark.createDataFrame([("2024-01-01 10:00:00",), ("2024-01-01 10:00:00.250",)], "t string")
    got = [r[0] for r in df.select(strict_trip_time(F.col("t"), "yyyy-MM-dd HH:mm:ss[.SSS]")).collect()]
    assert got == [datetime(2024, 1, 1, 10, 0), datetime(2024, 1, 1, 10, 0, 0, 250000)]


FEED = "fetch_id bigint, system_id string, fetched_at timestamp, http_status int, payload string"


def _feed(fetch_id, day, stations, status=200, raw=None):
    payload = raw if raw is not None else json.dumps({"data": {"stations": stations}})
    return (fetch_id, "sys", T0 + timedelta(days=day), status, payload)


def test_station_feed_records_and_history(spark):
    from velodata.sources.station_feed import feed_rejects, station_records

    a = {"station_id": "u1", "name": "Main St", "short_name": "1.1", "lat": 1.0, "lon": 2.0, "capacity": 10,
         "region_id": "7", "rental_uris": {"ios": "x"}}
    rows = [
        _feed(1, 0, [a, {"station_id": "u2", "name": "Pier", "short_name": ""},
                     {"station_id": "u3"}, {"name": "No id"}]),
        _feed(2, 7, [], status=503, raw=""),
        _feed(3, 14, [{**a, "capacity": 12}, {**a, "capacity": 14}, {"station_id": "u2", "name": "Pier"}]),
        _feed(4, 21, [{**a, "name": "main st"}], raw=None),
        _feed(5, 28, [], raw='{"data": {"stations": [{"station_id": "u1"'),
    ]
    payloads = spark.createDataFrame(rows, FEED)
    recs = {(r.fetch_id, r.station_id): r for r in station_records(payloads).collect()}
    assert set(recs) == {(1, "u1"), (1, "u2"), (3, "u2"), (4, "u1")}
    assert recs[(1, "u2")].short_name is None and recs[(1, "u1")].capacity == 10
    history = sorted((r.station_id, r.name, r.valid_from, r.valid_to)
                     for r in stn.history_from_fetches(station_records(payloads)).collect())
    assert history == [("u1", "Main St", T0, T0 + timedelta(days=21)),
                       ("u1", "main st", T0 + timedelta(days=21), None),
                       ("u2", "Pier", T0, None)]
    reasons = sorted((r.fetch_id, r.station_id or "", r.reason) for r in feed_rejects(payloads).collect())
    assert reasons == [(1, "", "missing_station_id"), (1, "u3", "missing_name"), (2, "", "bad_fetch"),
                       (3, "u1", "repeated_station_id"), (5, "", "bad_fetch")]


def test_positions_are_exact_over_many_rows(spark):
    from velodata.functions.ordering import with_global_position

    stations = spark.range(20_000).selectExpr("lpad(cast((id * 7919) % 20000 as string), 6, '0') AS station_id",
                                              "repeat('name ', 8) AS name", "id % 50 AS capacity")
    rows = with_global_position(stations, ["station_id"], partitions=8).select("position", "station_id").collect()
    assert sorted(tuple(r) for r in rows) == [(i + 1, f"{i:06d}") for i in range(20_000)]


def test_intake_keeps_the_rejects_of_every_run(spark, tmp_path):
    from velodata.operators.tasks import REQUEST_COLUMNS
    from velodata.plans.outbox import run_intake

    schema = ("request_id bigint, idempotency_key string, station_id string, action string, bike_count int, "
              "received_at timestamp")
    paths = [str(tmp_path / name) for name in ("tasks", "outbox", "rejects")]
    now = datetime(2024, 3, 1)
    first = [(1, "a", "s1", "pickup", 2, now), (2, None, "s1", "pickup", 2, now)]
    second = [(3, "a", "s1", "pickup", 2, now), (4, "a", "s1", "pickup", 5, now), (5, "b", "s1", "swap", 1, now)]
    for rows in (first, second, second):
        run_intake(spark, spark.createDataFrame(rows, schema).select(*REQUEST_COLUMNS), *paths)
    assert sorted((r.request_id, r.reason) for r in spark.read.parquet(paths[2]).collect()) == [
        (2, "missing_key"), (3, "retry"), (4, "key_conflict"), (5, "invalid_action")]


def test_replaying_an_older_weather_response_changes_nothing(spark):
    from velodata.operators.weather import merge_weather

    hour = datetime(2024, 2, 1)
    schema = ("fetch_id bigint, fetched_at timestamp, pos int, observed_at timestamp, temperature_c double, "
              "precipitation_mm double")
    old = spark.createDataFrame([(1, datetime(2024, 2, 4), 0, hour, 1.0, 0.0)], schema)
    new = spark.createDataFrame([(2, datetime(2024, 3, 4), 0, hour, 9.0, 0.5)], schema)
    state = merge_weather(new, merge_weather(old))
    assert merge_weather(old, state).collect() == state.collect()
    assert state.first().temperature_c == 9.0


def test_empty_minutes_carry_across_midnight(spark):
    rows = [("s1", datetime(2024, 3, 27, 23, 50), 0), ("s1", datetime(2024, 3, 28, 0, 20), 3),
            ("s1", datetime(2024, 3, 28, 0, 30), 0), ("s2", datetime(2024, 3, 28, 0, 0), 0)]
    snaps = spark.createDataFrame(rows, "station_id string, observed_at timestamp, num_bikes_available int")
    got = {r.station_id: (r.empty_minutes, r.observed_minutes)
           for r in snap_ops.empty_minutes(snaps, "2024-03-28 01:00:00").collect()}
    assert got == {"s1": (30.0 + 30.0, 70.0), "s2": (60.0, 60.0)}


def test_empty_labels_and_trend_see_across_bucket_edges(spark):
    from velodata.operators import forecast as fc

    edge = datetime(2024, 3, 28, 6, 0)
    rows = [("s1", edge - timedelta(minutes=20), 5), ("s1", edge - timedelta(minutes=5), 4),
            ("s1", edge + timedelta(minutes=5), 0), ("s1", edge + timedelta(minutes=30), 2)]
    snaps = spark.createDataFrame(rows, "station_id string, observed_at timestamp, num_bikes_available int")
    labels = {r.observed_at: r.label for r in fc.empty_labels(snaps).collect()}
    assert [labels[r[1]] for r in rows] == [1, 1, 0, 0]
    trends = {r.observed_at: r.trend for r in fc.empty_features(snaps).collect()}
    assert trends[edge + timedelta(minutes=5)] == -1 and trends[edge - timedelta(minutes=20)] == 0
    assert trends[edge + timedelta(minutes=30)] == 1


def test_extracted_csv_files_read_by_position(spark, tmp_path):
    from velodata.sources.trip_lines import read_trip_csv

    # A made-up trip file: a header, a quoted name with a comma, a time without milliseconds.
    (tmp_path / "202403-bs-aa-tripdata_1.csv").write_text(
        "ride_id,rideable_type,started_at,ended_at,start_station_name,start_station_id,end_station_name,"
        "end_station_id,start_lat,start_lng,end_lat,end_lng,member_casual\n"
        'B1,classic_bike,2024-03-01 08:00:00.000,2024-03-01 08:12:00.000,"Pier, South",0100.10,Main,6364.07,'
        "40.5,-74.0,40.6,-74.1,member\n"
        "B2,electric_bike,2024-03-01 09:00:00,2024-03-01 09:02:00.000,,,,,40.5,-74.0,,,casual\n")
    rows = {r.ride_id: r for r in read_trip_csv(spark, [str(tmp_path)]).collect()}
    assert rows["B1"].start_station_name == "Pier, South" and rows["B1"].start_station_id == "0100.10"
    assert rows["B1"].started_at == datetime(2024, 3, 1, 8, 0) and rows["B1"].end_lng == -74.1
    assert rows["B2"].started_at is None and rows["B2"].end_station_id is None


def test_weather_upsert_in_steps_equals_all_at_once(spark):
    from velodata.operators.weather import upsert_weather

    hours = spark.createDataFrame(
        [(1, datetime(2024, 2, 4), 0, datetime(2024, 2, 1, 0), 1.0, 0.0),
         (1, datetime(2024, 2, 4), 1, datetime(2024, 2, 1, 1), 2.0, 0.1),
         (2, datetime(2024, 3, 4), 0, datetime(2024, 2, 1, 1), None, 0.3),
         (2, datetime(2024, 3, 4), 1, datetime(2024, 2, 1, 2), 4.0, None)],
        "fetch_id bigint, fetched_at timestamp, pos int, observed_at timestamp, temperature_c double, "
        "precipitation_mm double")
    at_once = sorted(upsert_weather(hours).collect())
    first = spark.createDataFrame(upsert_weather(hours.where("fetch_id = 1")).collect(),
                                  "observed_at timestamp, temperature_c double, precipitation_mm double, "
                                  "loaded_at timestamp")
    stepped = upsert_weather(hours.where("fetch_id = 2"), first)
    assert sorted(stepped.collect()) == at_once
    again = spark.createDataFrame(stepped.collect(), first.schema)
    assert sorted(upsert_weather(hours.where("fetch_id = 2"), again).collect()) == at_once
    by_hour = {r.observed_at: r for r in at_once}
    assert by_hour[datetime(2024, 2, 1, 1)].temperature_c is None
    assert by_hour[datetime(2024, 2, 1, 1)].loaded_at == datetime(2024, 2, 4)


def test_materialized_mart_files_hold_disjoint_station_ranges(spark, tmp_path):
    import pyarrow.parquet as pq

    from velodata.plans.ingest import materialize_mart

    mart = spark.createDataFrame([(f"s{i % 40:02d}", datetime(2024, 1, 1, i % 24), 1, 1, 0, None, None)
                                  for i in range(400)],
                                 "station_id string, hour timestamp_ntz, departures bigint, arrivals bigint, "
                                 "net_flow bigint, temperature_c double, precipitation_mm double")
    materialize_mart(mart, str(tmp_path / "mart"), partitions=4)
    ranges = []
    for f in sorted((tmp_path / "mart").glob("*.parquet")):
        ids = pq.read_table(f, columns=["station_id"]).column("station_id").to_pylist()
        if ids:
            assert ids == sorted(ids)
            ranges.append((ids[0], ids[-1]))
    ranges.sort()
    assert all(a[1] <= b[0] for a, b in zip(ranges, ranges[1:]))


def test_small_side_is_broadcast_only_under_its_bound(spark):
    from velodata.functions.joins import join_small

    big = spark.range(1000).withColumnRenamed("id", "k")
    small = spark.range(10).withColumnRenamed("id", "k")
    under = join_small(big, small, "k", max_rows=100)
    over = join_small(big, small, "k", max_rows=5)
    assert under.count() == over.count() == 10
    assert "BroadcastHashJoin" in under._jdf.queryExecution().executedPlan().toString()
    assert "broadcast" not in str(over._jdf.queryExecution().logical()).lower()
