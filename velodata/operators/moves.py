"""Which bikes crews move between stations within the hour, and in what order.

Each crew works one area of a few kilometres. Stations expected to run short
get bikes from stations with more than half of their docks taken: the emptiest
first, from the fullest.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Side of an area in degrees, about 5 km from north to south.
AREA = 0.05
#: Share of its docks that a station should have bikes in.
LOW = 0.2
#: Bikes that fit on a truck.
TRUCK = 20
#: Minutes to drive a kilometre, to park at both stations of a move, and to load and unload a bike.
PER_KM, PER_MOVE, PER_BIKE = 3.0, 4.0, 1.0


def station_needs(snapshots: DataFrame, stations: DataFrame, flow: DataFrame, as_of: str,
                  flow_start: str) -> DataFrame:
    """Per station in use: bikes it can ``spare`` or ``lacks``, and ``fill``, its expected share of bikes.

    What is expected is the stock at ``as_of`` and the mean net flow of that
    weekday and hour since ``flow_start``. A station without trips is expected
    to stay as it is; one without a place can't be planned for and is left out.
    """
    now = datetime.fromisoformat(as_of)
    weeks = max((now - datetime.fromisoformat(flow_start)).days // 7, 1)
    state = F.struct("num_bikes_available", "num_docks_available", "is_renting", "is_returning")
    latest = (snapshots.where(F.col("observed_at") <= F.lit(as_of).cast("timestamp")).groupBy("station_id")
              .agg(F.max_by(state, "observed_at").alias("_now")).select("station_id", "_now.*")
              .where(F.col("is_renting") & F.col("is_returning")))
    hour = F.col("hour")
    same_slot = ((hour >= F.lit(flow_start).cast("timestamp_ntz")) & (hour < F.lit(as_of).cast("timestamp_ntz"))
                 & (F.weekday(hour) == now.weekday()) & (F.hour(hour) == now.hour))
    change = flow.where(same_slot).groupBy(F.col("station_id").alias("short_name")).agg(
        (F.sum(F.col("arrivals") - F.col("departures")) / weeks).alias("_change"))
    placed = stations.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(
        "station_id", "short_name", "lat", "lon")
    bikes, docks = F.col("num_bikes_available"), F.col("num_docks_available")
    size, later = bikes + docks, bikes + F.coalesce("_change", F.lit(0.0))
    return (latest.where(size > 0).join(placed, "station_id").join(change, "short_name", "left")
            .select("station_id", "lat", "lon", (later / size).alias("fill"),
                    F.greatest(F.least(F.floor(later - size / 2), bikes), F.lit(0)).cast("bigint").alias("spare"),
                    F.greatest(F.least(F.ceil(size * LOW - later), docks), F.lit(0)).cast("bigint").alias("lacks")))


def _km(a: str, b: str) -> Column:
    """Distance between two places, exact enough within a city."""
    north = F.col(f"{a}.lat") - F.col(f"{b}.lat")
    east = (F.col(f"{a}.lon") - F.col(f"{b}.lon")) * F.cos(F.radians(F.col(f"{a}.lat")))
    return 111.2 * F.sqrt(north * north + east * east)


def plan_moves(needs: DataFrame, minutes: float = 60) -> DataFrame:
    """The moves that each area's crew finishes within ``minutes``, in order.

    Spare and lacking bikes are each laid end to end by urgency; where a
    station's stretch of one line meets a station's stretch of the other, those
    bikes move. That takes one sorted pass over an area, not its pairs of stations.
    """
    area = [F.floor(F.col(c) / AREA).cast("int").alias(f"area_{c}") for c in ("lat", "lon")]
    place = F.struct("station_id", "lat", "lon")
    key = ["area_lat", "area_lon"]

    def line(bikes: str, side: str, order: Column) -> DataFrame:
        ahead = Window.partitionBy(*key).orderBy(order, "station_id").rowsBetween(
            Window.unboundedPreceding, Window.currentRow)
        return (needs.where(F.col(bikes) > 0).select("*", *area)
                .select(*key, F.sum(bikes).over(ahead).alias("end"), place.alias(side)))

    ends = (line("spare", "source", F.desc("fill")).unionByName(line("lacks", "target", F.asc("fill")), True)
            .groupBy(*key, "end").agg(F.max("source").alias("source"), F.max("target").alias("target")))
    order = Window.partitionBy(*key).orderBy("end")
    rest = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    moves = (ends.select(*key, "end", (F.col("end") - F.lag("end", 1, 0).over(order)).alias("bikes"),
                         *[F.first(side, ignorenulls=True).over(rest).alias(side) for side in ("source", "target")])
             .where(F.col("source").isNotNull() & F.col("target").isNotNull())
             .withColumn("_last", F.lag("target").over(order)))
    loads = F.ceil(F.col("bikes") / TRUCK)
    takes = (PER_KM * (F.coalesce(_km("_last", "source"), F.lit(0.0)) + (2 * loads - 1) * _km("source", "target"))
             + PER_MOVE * loads + PER_BIKE * F.col("bikes"))
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (moves.withColumn("_takes", takes)
            .select(*key, F.row_number().over(order).alias("position"), F.col("source.station_id").alias("from_station_id"),
                    F.col("target.station_id").alias("to_station_id"), "bikes",
                    F.sum("_takes").over(so_far).alias("done_after_minutes"))
            .where(F.col("done_after_minutes") <= minutes))
