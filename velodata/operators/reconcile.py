"""Where trips, station stock and crew moves are held against each other."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velodata.operators.demand import hour_of_week_profile, hourly_flow
from velodata.operators.snapshots import with_next_observed


def _instant(t: datetime) -> Column:
    return F.lit(t.isoformat(sep=" ")).cast("timestamp")


def hours_from(start: str, hours: int) -> list[datetime]:
    """The starts of ``hours`` successive hours, and the end of the last."""
    first = datetime.fromisoformat(start)
    return [first + timedelta(hours=h) for h in range(hours + 1)]


def bike_balance(snapshots: DataFrame, stations: DataFrame, trips: DataFrame, moves: DataFrame,
                 start: str, hours: int) -> DataFrame:
    """Per station and hour: the change in stock, and the part that neither trips nor crews explain.

    Stock at an instant is what the latest snapshot by then says, broken bikes
    included. ``stations`` is the current dimension and ``moves`` holds
    completed tasks. All of a station's instants come from one aggregate, so a
    station with most of the snapshots is reduced before the shuffle.
    """
    edges = hours_from(start, hours)
    bikes = F.col("num_bikes_available") + F.col("num_bikes_disabled")
    stock = snapshots.where(F.col("observed_at") <= _instant(edges[-1])).groupBy("station_id").agg(*[
        F.max_by(bikes, F.when(F.col("observed_at") <= _instant(t), F.col("observed_at"))).alias(f"_s{i}")
        for i, t in enumerate(edges)])
    per_hour = F.array(*[F.struct(_instant(t).alias("hour"), F.col(f"_s{i}").alias("_from"),
                                  F.col(f"_s{i + 1}").alias("_to")) for i, t in enumerate(edges[:-1])])
    changes = (stock.select("station_id", F.inline(per_hour)).where(F.col("_from").isNotNull())
               .select("station_id", "hour", (F.col("_to") - F.col("_from")).cast("bigint").alias("stock_change")))
    in_period = F.col("hour").between(_instant(edges[0]), _instant(edges[-2]))
    flow = (hourly_flow(trips).withColumn("hour", F.col("hour").cast("timestamp")).where(in_period)
            .select(F.col("station_id").alias("short_name"), "hour",
                    (F.col("arrivals") - F.col("departures")).alias("_flow")))
    signed = F.when(F.col("action") == "dropoff", F.col("bike_count")).otherwise(-F.col("bike_count"))
    crews = (moves.withColumn("hour", F.date_trunc("hour", "completed_at")).where(in_period)
             .groupBy("station_id", "hour").agg(F.sum(signed).cast("bigint").alias("_crew")))
    known = F.col("short_name").isNotNull()
    return (changes.join(stations.select("station_id", "short_name"), "station_id", "left")
            .join(flow, ["short_name", "hour"], "left").join(crews, ["station_id", "hour"], "left")
            .withColumn("trip_net_flow", F.when(known, F.coalesce("_flow", F.lit(0))))
            .withColumn("crew_bikes", F.coalesce("_crew", F.lit(0)))
            .select("station_id", "hour", "stock_change", "trip_net_flow", "crew_bikes",
                    (F.col("stock_change") - F.col("trip_net_flow") - F.col("crew_bikes"))
                    .alias("unexplained_bikes")))


def lost_rides(snapshots: DataFrame, stations: DataFrame, trips: DataFrame, start: str, hours: int,
               profile_start: str, profile_end: str, weeks: int) -> DataFrame:
    """Rides each station probably lost while it had no bikes, or no docks to return one to.

    The share of an hour that a station was empty counts against its typical
    departures at that weekday and hour, the share it was full against its
    typical arrivals. Time before the first snapshot counts as neither.
    """
    edges = hours_from(start, hours)
    end = _instant(edges[-1])
    rows = snapshots.where(F.col("observed_at") < end).select(
        "station_id", "observed_at", "num_bikes_available", "num_docks_available")
    spans = with_next_observed(rows).withColumn("_until", F.coalesce("next_observed_at", end))
    slots = F.array(*[F.struct(F.lit(t.isoweekday()).alias("weekday"), F.lit(t.hour).alias("hour"),
                               _instant(t).alias("_h0"), _instant(u).alias("_h1"))
                      for t, u in zip(edges, edges[1:])])
    overlap = F.timestamp_diff("MICROSECOND", F.greatest("observed_at", "_h0"), F.least("_until", "_h1"))
    share = F.greatest(overlap, F.lit(0)) / 3_600_000_000.0
    shares = (spans.select("*", F.inline(slots)).withColumn("_share", share)
              .groupBy("station_id", "weekday", "hour")
              .agg(F.sum(F.when(F.col("num_bikes_available") == 0, F.col("_share")).otherwise(0.0)).alias("_empty"),
                   F.sum(F.when(F.col("num_docks_available") == 0, F.col("_share")).otherwise(0.0)).alias("_full")))

    def typical(rides: DataFrame, name: str) -> DataFrame:
        profile = hour_of_week_profile(rides, profile_start, profile_end, weeks)
        return profile.select(F.col("station_id").alias("short_name"), "weekday", "hour",
                              F.col("avg_departures").alias(name))

    returns = trips.select(F.col("end_station_id").alias("start_station_id"), F.col("ended_at").alias("started_at"))
    slot = ["short_name", "weekday", "hour"]
    joined = (shares.join(stations.select("station_id", "short_name"), "station_id", "left")
              .join(typical(trips, "_departures"), slot, "left").join(typical(returns, "_arrivals"), slot, "left"))
    known = F.col("short_name").isNotNull()
    return joined.groupBy("station_id").agg(
        F.sum(F.when(known, F.col("_empty") * F.coalesce("_departures", F.lit(0.0)))).alias("lost_departures"),
        F.sum(F.when(known, F.col("_full") * F.coalesce("_arrivals", F.lit(0.0)))).alias("blocked_arrivals"))


def _net_flow_until(trips: DataFrame, probes: DataFrame) -> DataFrame:
    """For each probe (short_name, at): arrivals minus departures at the station before ``at``.

    Trips and probes are ordered together and summed as they pass, so no trip
    is paired with a task. The ordered pass runs per station and day; what came
    before the day is added from a table with one row per station-day.
    """
    ends = F.array(F.struct(F.col("start_station_id").alias("short_name"), F.col("started_at").alias("at"),
                            F.lit(-1).alias("delta")),
                   F.struct(F.col("end_station_id").alias("short_name"), F.col("ended_at").alias("at"),
                            F.lit(1).alias("delta")))
    moves = (trips.select(F.inline(ends)).where(F.col("short_name").isNotNull())
             .join(probes.select("short_name").distinct(), "short_name", "left_semi")
             .select("short_name", F.col("at").cast("timestamp").alias("at"), "delta", F.lit(1).alias("_kind"),
                     F.lit(None).cast("bigint").alias("task_id"), F.lit(None).cast("string").alias("edge")))
    asked = probes.select("short_name", "at", F.lit(0).alias("delta"), F.lit(0).alias("_kind"), "task_id", "edge")
    line = moves.unionByName(asked).withColumn("_day", F.to_date("at"))
    # A probe sorts before trips at the same instant: only earlier ones count.
    within = Window.partitionBy("short_name", "_day").orderBy("at", "_kind").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    days = line.groupBy("short_name", "_day").agg(F.sum("delta").alias("_sum"))
    by_day = Window.partitionBy("short_name").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    before = days.select("short_name", "_day", F.coalesce(F.sum("_sum").over(by_day), F.lit(0)).alias("_before"))
    return (line.withColumn("_run", F.sum("delta").over(within)).where(F.col("_kind") == 0)
            .join(before, ["short_name", "_day"])
            .select("task_id", "edge", (F.col("_run") + F.col("_before")).alias("net")))


def rebalancing_effect(done: DataFrame, versions: DataFrame, trips: DataFrame, trips_end: str) -> DataFrame:
    """Net trip flow at the station in the 24 hours before and after each completed task.

    Both are NULL when the station had no short name at that time, or when the
    later day is not wholly covered by trips, which end at ``trips_end``.
    """
    v = versions.select(F.col("station_id").alias("_sid"), "short_name", "valid_from", "valid_to")
    at = F.col("completed_at")
    in_force = (F.col("station_id") == F.col("_sid")) & (at >= F.col("valid_from")) & (
        F.col("valid_to").isNull() | (at < F.col("valid_to")))
    tasks = done.join(v, in_force, "left").drop("_sid", "valid_from", "valid_to")
    day = F.expr("INTERVAL 24 HOURS")
    covered = tasks.where(F.col("short_name").isNotNull() & (at + day <= F.lit(trips_end).cast("timestamp")))
    edges = F.array(*[F.struct(F.lit(name).alias("edge"), t.alias("at"))
                      for name, t in (("from", at - day), ("done", at), ("to", at + day))])
    net = _net_flow_until(trips, covered.select("task_id", "short_name", F.inline(edges)))
    flows = net.groupBy("task_id").agg(*[F.max(F.when(F.col("edge") == e, F.col("net"))).alias(f"_{e}")
                                         for e in ("from", "done", "to")])
    return (tasks.join(flows, "task_id", "left")
            .withColumn("net_flow_before", F.col("_done") - F.col("_from"))
            .withColumn("net_flow_after", F.col("_to") - F.col("_done"))
            .select("task_id", "station_id", "action", "bike_count", "completed_at", "short_name",
                    "net_flow_before", "net_flow_after",
                    (F.col("net_flow_after") - F.col("net_flow_before")).alias("flow_change")))
