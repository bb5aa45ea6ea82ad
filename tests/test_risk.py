"""Tasks proposed for stations that run empty."""

from __future__ import annotations

from pyspark.sql import functions as F

from velodata.operators import risk

AS_OF = "2024-03-28 19:00:00"


def _ranking(spark):
    """Made-up stations: one falls from 40 to 10 bikes within the half hour, one from 12 to 11, one gains."""
    rows = [("fast", "18:31:00", 40), ("fast", "18:59:00", 10), ("slow", "18:31:00", 12), ("slow", "18:59:00", 11),
            ("rising", "18:31:00", 1), ("rising", "18:59:00", 5), ("old", "18:29:00", 9)]
    snapshots = spark.createDataFrame([(s, f"2024-03-28 {t}", n) for s, t, n in rows],
                                      "station_id string, at string, num_bikes_available int")
    return risk.minutes_to_empty(snapshots.withColumn("observed_at", F.to_timestamp("at")), AS_OF)


def test_only_stations_that_run_empty_within_the_horizon_get_a_task(spark):
    ranking = {r.station_id: r.minutes_to_empty for r in _ranking(spark).collect()}
    assert ranking == {"fast": 10.0, "slow": 330.0, "rising": None}
    task, = risk.dropoff_proposals(_ranking(spark), AS_OF).collect()
    # One bike a minute leaves: 60 within the hour, of which 10 are there.
    assert (task.station_id, task.action, task.bike_count) == ("fast", "dropoff", 50)


def test_proposing_again_gives_the_same_key(spark):
    first, again = (risk.dropoff_proposals(_ranking(spark), AS_OF).first().idempotency_key for _ in range(2))
    assert first == again
    later = risk.dropoff_proposals(_ranking(spark), "2024-03-28 19:00:01").first()
    assert later.idempotency_key != first
