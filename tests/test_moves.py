"""The crews' plan: who gives, who gets, and what fits in the hour."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from velodata.operators.moves import plan_moves, station_needs

NEEDS = "station_id string, lat double, lon double, fill double, spare bigint, lacks bigint"


def test_the_emptiest_get_bikes_from_the_fullest(spark):
    """Made-up stations; the last one lies in another area, where nobody has bikes to spare."""
    needs = spark.createDataFrame([
        ("full", 40.01, -74.01, 1.0, 5, 0), ("half", 40.01, -74.01, 0.7, 9, 0), ("fine", 40.01, -74.01, 0.4, 0, 0),
        ("empty", 40.01, -74.01, 0.0, 0, 7), ("low", 40.01, -74.01, 0.1, 0, 2), ("far", 41.01, -74.01, 0.0, 0, 3)], NEEDS)
    plan = plan_moves(needs).orderBy("position").collect()
    assert [(r.position, r.from_station_id, r.to_station_id, r.bikes) for r in plan] == [
        (1, "full", "empty", 5), (2, "half", "empty", 2), (3, "half", "low", 2)]
    # Four minutes a move and one a bike; all are at the same place.
    assert [r.done_after_minutes for r in plan] == [9.0, 15.0, 21.0]
    assert plan_moves(needs, minutes=15).count() == 2
    assert plan_moves(needs.limit(0)).count() == 0


def test_expected_rides_count(spark):
    """A made-up station that 6 bikes leave at this weekday and hour, in one of two weeks."""
    snapshots = spark.sql("""SELECT id AS station_id, TIMESTAMP '2024-01-15 08:59:00' AS observed_at, bikes AS
        num_bikes_available, 20 - bikes AS num_docks_available, open AS is_renting, true AS is_returning
        FROM VALUES ('a', 5, true), ('b', 16, true), ('c', 0, false) AS t(id, bikes, open)""")
    stations = spark.sql("SELECT id AS station_id, upper(id) AS short_name, 40D AS lat, -74D AS lon "
                         "FROM VALUES ('a'), ('b'), ('c') AS t(id)")
    flow = spark.sql("""SELECT 'A' AS station_id, hour, 6L AS departures, 0L AS arrivals FROM VALUES
        (TIMESTAMP_NTZ '2024-01-08 09:00:00'), (TIMESTAMP_NTZ '2024-01-09 09:00:00') AS t(hour)""")
    got = station_needs(snapshots, stations, flow, "2024-01-15 09:00:00", "2024-01-01 00:00:00")
    assert {r.station_id: (r.spare, r.lacks) for r in got.collect()} == {"a": (0, 2), "b": (6, 0)}


def test_no_station_gives_or_gets_more_than_planned(spark):
    """Made-up needs of 400 stations in a few areas, without a limit of time."""
    i = F.col("id")
    needs = spark.range(400).select(
        F.concat(F.lit("s"), i).alias("station_id"), (40 + i % 20 / 100).alias("lat"), (-74 - i % 7 / 100).alias("lon"),
        (F.abs(F.hash(i)) % 100 / 100).alias("fill")).selectExpr(
        "*", "CASE WHEN fill > 0.5 THEN CAST(fill * 20 AS bigint) - 9 ELSE 0L END AS spare",
        "CASE WHEN fill < 0.2 THEN 5L ELSE 0L END AS lacks")
    given, got, spare, lacks = Counter(), Counter(), Counter(), Counter()
    for r in plan_moves(needs, minutes=1e9).collect():
        given[r.from_station_id] += r.bikes
        got[r.to_station_id] += r.bikes
    planned = {r.station_id: r for r in needs.collect()}
    assert all(n <= planned[s].spare for s, n in given.items()) and all(n <= planned[s].lacks for s, n in got.items())
    for r in planned.values():
        area = int(r.lat // 0.05), int(r.lon // 0.05)
        spare[area] += r.spare
        lacks[area] += r.lacks
    assert sum(got.values()) == sum(min(spare[a], lacks[a]) for a in spare)
