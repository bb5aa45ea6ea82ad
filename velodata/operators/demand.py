"""Hourly station demand: departures, arrivals, net flow and the hour's weather.

Departures count stored trips by start station and start hour, arrivals by
end station and end hour. Rather than two aggregates and a full outer join,
each trip is unfolded into its departure and its arrival and one aggregate
sums both, so the flow costs one scan and one shuffle; partial aggregation
before the shuffle absorbs hot stations. Idle hours have no row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velodata.functions.columns import as_utc_wall_clock, hour_ntz, whole_seconds_between
from velodata.functions.joins import join_small


def hourly_departures(trips: DataFrame) -> DataFrame:
    """Trips per non-NULL start station and start hour."""
    return (trips.where(F.col("start_station_id").isNotNull())
            .groupBy(F.col("start_station_id").alias("station_id"),
                     hour_ntz(F.col("started_at")).alias("hour"))
            .agg(F.count(F.lit(1)).alias("departures")))


def hourly_arrivals(trips: DataFrame) -> DataFrame:
    """Trips per non-NULL end station and end hour."""
    return (trips.where(F.col("end_station_id").isNotNull())
            .groupBy(F.col("end_station_id").alias("station_id"),
                     hour_ntz(F.col("ended_at")).alias("hour"))
            .agg(F.count(F.lit(1)).alias("arrivals")))


def hourly_flow(trips: DataFrame) -> DataFrame:
    """Departures and arrivals per (station, hour) with any activity; a missing side is 0."""
    ends = F.array(
        F.struct(F.col("start_station_id").alias("station_id"),
                 hour_ntz(F.col("started_at")).alias("hour"),
                 F.lit(1).alias("dep"), F.lit(0).alias("arr")),
        F.struct(F.col("end_station_id").alias("station_id"),
                 hour_ntz(F.col("ended_at")).alias("hour"),
                 F.lit(0).alias("dep"), F.lit(1).alias("arr")))
    return (trips.select(F.inline(ends))
            .where(F.col("station_id").isNotNull())
            .groupBy("station_id", "hour")
            .agg(F.sum("dep").cast("bigint").alias("departures"),
                 F.sum("arr").cast("bigint").alias("arrivals")))


def weather_by_hour(weather: DataFrame, trip_tz: str = "UTC") -> DataFrame:
    """Weather keyed by the zone-less hour that trip hours use.

    Trip files carry zone-less times; ``trip_tz`` names the zone they are in
    (UTC unless the operator's files say otherwise), and weather hours, which
    are UTC instants, are shifted to that zone's wall clock.
    """
    hour = as_utc_wall_clock(F.col("observed_at"))
    if trip_tz != "UTC":
        hour = F.from_utc_timestamp(F.col("observed_at"), trip_tz).cast("timestamp_ntz")
    return weather.select(hour.alias("hour"), "temperature_c", "precipitation_mm")


def demand_mart(flow: DataFrame, weather: DataFrame, trip_tz: str = "UTC") -> DataFrame:
    """The demand mart: the flow, ``net_flow = arrivals - departures`` and the hour's weather.

    Weather holds one row per hour of the covered period, so it is broadcast
    once its row count is checked; hours without weather get NULL measures.
    """
    mart = join_small(flow, weather_by_hour(weather, trip_tz), "hour", "left")
    return mart.select("station_id", "hour", "departures", "arrivals",
                       (F.col("arrivals") - F.col("departures")).alias("net_flow"),
                       "temperature_c", "precipitation_mm")


def daily_demand(mart: DataFrame) -> DataFrame:
    """Per station and day: departures, arrivals and net flow summed, and active hours."""
    return (mart.groupBy("station_id", F.to_date(F.col("hour")).alias("day"))
            .agg(F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals"),
                 F.sum("net_flow").alias("net_flow"), F.count(F.lit(1)).alias("active_hours")))


def imbalance_ranking(mart: DataFrame, top: int = 10) -> DataFrame:
    """Per day, the ``top`` stations with the most negative net flow, ties by station id.

    Daily sums are aggregated first, so the ranking window sees one row per
    station and day; the ``rank <= top`` filter becomes a per-partition group
    limit before the shuffle.
    """
    daily = (mart.groupBy(F.to_date(F.col("hour")).alias("day"), "station_id")
             .agg(F.sum("net_flow").alias("net_flow")))
    w = Window.partitionBy("day").orderBy(F.col("net_flow").asc(), F.col("station_id").asc())
    return (daily.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= top)
            .select("day", "rank", "station_id", "net_flow"))


def citywide_hourly(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Trips started and ended per hour across all stations, NULL stations included."""
    ends = F.array(
        F.struct(hour_ntz(F.col("started_at")).alias("hour"), F.lit(1).alias("dep"), F.lit(0).alias("arr")),
        F.struct(hour_ntz(F.col("ended_at")).alias("hour"), F.lit(0).alias("dep"), F.lit(1).alias("arr")))
    hourly = (trips.select(F.inline(ends)).groupBy("hour")
              .agg(F.sum("dep").cast("bigint").alias("departures"),
                   F.sum("arr").cast("bigint").alias("arrivals")))
    return (join_small(hourly, weather_by_hour(weather), "hour", "left")
            .select("hour", "departures", "arrivals", "temperature_c", "precipitation_mm"))


def demand_by_weather_band(mart: DataFrame, band_c: int = 5) -> DataFrame:
    """Mean departures of station-hours per temperature band and wet or dry hour."""
    band = (F.floor(F.col("temperature_c") / band_c) * band_c).cast("int")
    return (mart.groupBy(band.alias("temp_band_c"), (F.col("precipitation_mm") > 0).alias("wet"))
            .agg(F.count(F.lit(1)).alias("station_hours"),
                 F.avg("departures").alias("avg_departures")))


def hour_of_week_profile(trips: DataFrame, start: str, end: str, weeks: int) -> DataFrame:
    """Mean departures per station, weekday (1 = Monday) and hour, idle hours counted as 0.

    Only trips starting in [start, end) count; ``weeks`` is how many of each
    weekday-hour the period holds. Counts are aggregated per slot first; each
    station's 168 slots are generated from its own row, so no cross join.
    """
    in_period = trips.where((F.col("started_at") >= F.lit(start).cast("timestamp_ntz"))
                            & (F.col("started_at") < F.lit(end).cast("timestamp_ntz"))
                            & F.col("start_station_id").isNotNull())
    weekday = ((F.dayofweek(F.col("started_at")) + 5) % 7 + 1)
    counts = (in_period.groupBy(F.col("start_station_id").alias("station_id"),
                                weekday.alias("weekday"), F.hour("started_at").alias("hour"))
              .agg(F.count(F.lit(1)).alias("n")))
    slots = (counts.select("station_id").distinct()
             .select("station_id", F.explode(F.sequence(F.lit(0), F.lit(167))).alias("slot"))
             .select("station_id", (F.col("slot") / 24 + 1).cast("int").alias("weekday"),
                     (F.col("slot") % 24).cast("int").alias("hour")))
    return (slots.join(counts, ["station_id", "weekday", "hour"], "left")
            .select("station_id", "weekday", "hour",
                    (F.coalesce(F.col("n"), F.lit(0)) / F.lit(float(weeks))).alias("avg_departures")))


def od_flows(trips: DataFrame) -> DataFrame:
    """Trips and mean whole-second duration per start month and station pair."""
    month = F.date_format(F.col("started_at"), "yyyy-MM")
    return (trips.where(F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull())
            .groupBy(month.alias("month"), "start_station_id", "end_station_id")
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.avg(whole_seconds_between(F.col("started_at"), F.col("ended_at")))
                 .alias("avg_duration_seconds")))


def duration_quantiles(trips: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Per start station: trips, and approximate median and 90th percentile duration.

    ``percentile_approx`` merges fixed-size sketches across partitions, so a
    hot station costs no more memory than any other; ``accuracy`` 1,000
    bounds the rank error to 1/1,000 of the station's trips.
    """
    d = whole_seconds_between(F.col("started_at"), F.col("ended_at"))
    q = F.percentile_approx(d, [0.5, 0.9], accuracy)
    return (trips.where(F.col("start_station_id").isNotNull())
            .groupBy(F.col("start_station_id").alias("station_id"))
            .agg(F.count(F.lit(1)).alias("trips"), q.alias("_q"))
            .select("station_id", "trips", F.col("_q")[0].cast("double").alias("p50_s"),
                    F.col("_q")[1].cast("double").alias("p90_s")))


def destination_counts(trips: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per start station: trips, and the approximate number of distinct end stations.

    HyperLogLog++ sketches merge map-side, so a hot station is no bottleneck;
    ``rsd`` 1% keeps the estimate well within 5% of the exact count.
    """
    return (trips.where(F.col("start_station_id").isNotNull())
            .groupBy(F.col("start_station_id").alias("station_id"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.approx_count_distinct("end_station_id", rsd).alias("destinations")))


def rider_mix_monthly(trips: DataFrame) -> DataFrame:
    """Per start month and start station: trips, member and casual trips, and the e-bike share.

    Rider and bike types count by exact text, so legacy or mistyped values
    fall in neither group but still count as trips.
    """
    month = F.date_format(F.col("started_at"), "yyyy-MM")
    return (trips.where(F.col("start_station_id").isNotNull())
            .groupBy(month.alias("month"), F.col("start_station_id").alias("station_id"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.count_if(F.col("member_casual") == "member").alias("member_trips"),
                 F.count_if(F.col("member_casual") == "casual").alias("casual_trips"),
                 (F.count_if(F.col("rideable_type") == "electric_bike") / F.count(F.lit(1))).alias("electric_share")))
