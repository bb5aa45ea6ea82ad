"""Streams over hand-built micro-batches: replays, restarts, retries and gaps."""

from __future__ import annotations

import json
import tempfile
import time
from datetime import datetime, timezone

from pyspark.sql import functions as F
from velodata.streaming import  status_changes

# All rows below are made up for the tests.
T0 = datetime(2024, 3, 28, 16, 0, tzinfo=timezone.utc)


def _status(station, bikes, reported):
    return json.dumps({"station_id": station, "num_bikes_available": bikes, "num_docks_available": 10,
                       "is_installed": 1, "is_renting": True, "last_reported": reported})


def _land(spark, folder, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def _run(query):
    query.awaitTermination()


OUTBOX = "id bigint, aggregate_type string, aggregate_id bigint, event_type string, payload string, " \
         "created_at timestamp, published_at timestamp"


def _wait_for(condition, seconds=120):
    end = time.time() + seconds
    while not condition() and time.time() < end:
        time.sleep(0.5)
    assert condition()


PAYLOADS = "poll_id bigint, system_id string, fetched_at timestamp, http_status int, payload string"


def _poll(poll_id, stations, status=200):
    payload = json.dumps({"data": {"stations": [
        {"station_id": s, "num_bikes_available": b, "num_docks_available": d, "last_reported": t}
        for s, b, d, t in stations]}}) if status == 200 else None
    return (poll_id, "sys", T0, status, payload)


def test_polls_of_one_file_are_parsed_by_several_tasks(spark):
    polls = spark.createDataFrame([_poll(n, [("s1", n, 0, n)]) for n in range(1, 41)], PAYLOADS).coalesce(1)
    parts = status_changes.station_parts(polls, 2)
    assert parts.select(F.spark_partition_id()).distinct().count() == spark.sparkContext.defaultParallelism
    assert sorted((r.poll_id, r.n) for r in parts.groupBy("poll_id").agg(F.sum(F.size("stations")).alias("n")).collect()) == [
        (n, 1) for n in range(1, 41)]
