"""Demand models and reports: hourly flow, the demand mart and its rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from velodata.operators import demand as demand_ops
from velodata.operators.weather import staged_weather
from velodata.plans import common
from velodata.session import prepare
from velodata.sources.tables import read_table
from velodata.sources.weather import weather_hours


def weather_hourly_unnest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each weather response's parallel arrays as hourly UTC rows."""
    prepare(spark)
    hours = weather_hours(read_table(spark, data_dir, "weather_responses"))
    return hours.select("fetch_id", "observed_at", "temperature_c", "precipitation_mm")


def weather_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly weather upserted across all responses in fetch order."""
    return common.weather(spark, data_dir)


def stg_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three weather columns analysts use."""
    return staged_weather(common.weather(spark, data_dir))


def hourly_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored trips leaving each station per hour."""
    return demand_ops.hourly_departures(common.stored_trips(spark, data_dir))


def hourly_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored trips ending at each station per hour."""
    return demand_ops.hourly_arrivals(common.stored_trips(spark, data_dir))


def station_hourly_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly departures and arrivals per station, a missing side counted as zero."""
    return demand_ops.hourly_flow(common.stored_trips(spark, data_dir))


def station_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """The demand mart: hourly station flow, net flow and the citywide weather."""
    return common.mart(spark, data_dir)


def station_daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily departures, arrivals, net flow and active hours per station."""
    return demand_ops.daily_demand(common.mart(spark, data_dir))


def station_imbalance_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's ten stations losing the most bikes to trips."""
    flow = demand_ops.hourly_flow(common.stored_trips(spark, data_dir))
    return demand_ops.imbalance_ranking(
        flow.withColumn("net_flow", flow["arrivals"] - flow["departures"]))


def citywide_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips started and ended per hour across all stations, with the hour's weather."""
    return demand_ops.citywide_hourly(common.stored_trips(spark, data_dir),
                                      common.weather(spark, data_dir))


def demand_by_weather_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean hourly station departures per 5 °C band and wet or dry hour."""
    return demand_ops.demand_by_weather_band(common.mart(spark, data_dir))


def hour_of_week_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typical departures per station for each weekday and hour of the first quarter of 2024."""
    return demand_ops.hour_of_week_profile(common.stored_trips(spark, data_dir),
                                           "2024-01-01 00:00:00", "2024-04-01 00:00:00", 13)


def trip_od_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly trips and mean durations between station pairs."""
    return demand_ops.od_flows(common.stored_trips(spark, data_dir))


def trip_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile trip duration per start station."""
    return demand_ops.duration_quantiles(common.stored_trips(spark, data_dir))


def station_destination_count_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct destinations per start station."""
    return demand_ops.destination_counts(common.stored_trips(spark, data_dir))


def station_rider_mix_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members, casual riders and e-bike share of the trips starting at each station, per month."""
    return demand_ops.rider_mix_monthly(common.stored_trips(spark, data_dir))
