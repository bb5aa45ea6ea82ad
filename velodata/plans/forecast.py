"""Forecasting jobs: hourly station departures, and the chance a station runs empty soon."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velodata.operators import forecast as fc
from velodata.operators.demand import weather_by_hour
from velodata.plans import common
from velodata.plans.snapshots import snapshots
from velodata.session import materialized

# Training history, the week held out to choose the method, and the forecast period.
TRAIN_START, VALIDATE_FROM, TRAIN_END = "2024-01-01 00:00:00", "2024-03-11 00:00:00", "2024-03-18 00:00:00"
FORECAST_END = "2024-04-01 00:00:00"
METHODS = ["median", "mean", "mean_weather"]

# The empty-station model trains before this instant and scores the half hour after it.
SCORE_FROM, SCORE_TO = "2024-03-28 18:00:00", "2024-03-28 18:30:00"


def _stations_with_departures(mart: DataFrame, start: str, end: str) -> DataFrame:
    return (mart.where((F.col("hour") >= F.lit(start).cast("timestamp_ntz"))
                       & (F.col("hour") < F.lit(end).cast("timestamp_ntz")) & (F.col("departures") > 0))
            .select("station_id").distinct())


def choose_method(mart: DataFrame, weather: DataFrame) -> str:
    """The method with the lowest error on the held-out last week of training."""
    model = fc.slot_model(mart, TRAIN_START, VALIDATE_FROM)
    factors = fc.weather_factors(mart, weather, TRAIN_START, VALIDATE_FROM)
    grid = fc.forecast_grid(_stations_with_departures(mart, TRAIN_START, VALIDATE_FROM), VALIDATE_FROM, TRAIN_END)
    errors = {m: fc.mean_absolute_error(fc.predict(grid, model, m, weather, factors), mart).first()["mae"]
              for m in METHODS}
    return min(METHODS, key=lambda m: (errors[m] is None, errors[m]))


def hourly_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures forecast for every hour of 18-31 March 2024, per station seen departing before."""
    mart = materialized(common.mart(spark, data_dir))
    weather = materialized(weather_by_hour(common.weather(spark, data_dir)))
    method = choose_method(mart, weather)
    model = fc.slot_model(mart, TRAIN_START, TRAIN_END)
    factors = fc.weather_factors(mart, weather, TRAIN_START, TRAIN_END)
    grid = fc.forecast_grid(_stations_with_departures(mart, TRAIN_START, TRAIN_END), TRAIN_END, FORECAST_END)
    return fc.predict(grid, model, method, weather, factors)


def empty_risk_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance that each station shows no bikes within 30 minutes, for snapshots of 18:00-18:30."""
    snaps = materialized(fc.empty_features(snapshots(spark, data_dir)))
    labelled = fc.empty_labels(snaps)
    score_from, score_to = F.lit(SCORE_FROM).cast("timestamp"), F.lit(SCORE_TO).cast("timestamp")
    train = labelled.where(F.col("observed_at") < score_from)
    fine, coarse = fc.fit_empty_model(train)
    rows = snaps.where((F.col("observed_at") >= score_from) & (F.col("observed_at") < score_to))
    return fc.score_empty(rows, fine, coarse).select("station_id", "observed_at", "p_empty")
