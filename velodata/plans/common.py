"""Inputs that many jobs share, built lazily from the landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from velodata.operators import trips as trip_ops
from velodata.operators.demand import demand_mart, hourly_flow
from velodata.operators.weather import upsert_weather
from velodata.session import prepare
from velodata.sources.tables import read_table
from velodata.sources.trip_lines import typed_trip_lines
from velodata.sources.weather import weather_hours


def typed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed lines of every CSV member of every trip archive."""
    prepare(spark)
    return typed_trip_lines(read_table(spark, data_dir, "trip_csv_rows"))


def valid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid trip lines before deduplication."""
    return trip_ops.valid_trips(typed_lines(spark, data_dir))


def monthly_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid lines, one per ride id within each file month."""
    return trip_ops.dedupe_per_month(valid_lines(spark, data_dir))


def stored_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trip table as loading every file month in order leaves it."""
    return trip_ops.stored_trips(valid_lines(spark, data_dir))


def hours_of_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hourly row of every weather response, before the upsert."""
    prepare(spark)
    return weather_hours(read_table(spark, data_dir, "weather_responses"))


def weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """The upserted weather table."""
    return upsert_weather(hours_of_weather(spark, data_dir))


def mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly station demand mart over the stored trips and weather."""
    return demand_mart(hourly_flow(stored_trips(spark, data_dir)), weather(spark, data_dir))
