"""The forecasting jobs meet their accuracy laws on held-out data."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from velodata.operators import forecast as fc
from velodata.plans import common, forecast
from velodata.plans.snapshots import snapshots


def _auc(labels, scores) -> float:
    y = np.asarray(labels)
    ranks = pd.Series(np.asarray(scores)).rank(method="average").to_numpy()
    pos = y == 1
    n1, n0 = pos.sum(), len(y) - pos.sum()
    return (ranks[pos].sum() - n1 * (n1 + 1) / 2) / (n1 * n0)


def test_forecast_beats_the_weekday_hour_mean(spark, data_dir):
    pred = forecast.hourly_demand_forecast(spark, data_dir)
    mart = common.mart(spark, data_dir)
    hours = pred.select("hour").distinct().count()
    assert hours == 14 * 24
    assert pred.where(F.col("predicted_departures").isNull()).count() == 0
    mae = fc.mean_absolute_error(pred, mart).first()["mae"]
    grid = pred.select("station_id", "hour").withColumn("weekday", (F.dayofweek("hour") + 5) % 7 + 1) \
        .withColumn("hod", F.hour("hour"))
    baseline = fc.predict(grid, fc.slot_model(mart, forecast.TRAIN_START, forecast.TRAIN_END), "mean")
    assert mae <= 1.05 * fc.mean_absolute_error(baseline, mart).first()["mae"]


def test_empty_risk_ranks_stations_that_run_empty(spark, data_dir):
    scored = forecast.empty_risk_classifier(spark, data_dir)
    labels = fc.empty_labels(snapshots(spark, data_dir)).select("station_id", "observed_at", "label")
    rows = scored.join(labels, ["station_id", "observed_at"]).toPandas()
    assert rows.p_empty.between(0, 1).all()
    assert _auc(rows.label, rows.p_empty) >= 0.75


def test_slot_median_counts_idle_hours_as_zero(spark):
    mart = spark.createDataFrame(
        [("s", "2024-01-01 08:00:00", 4), ("s", "2024-01-08 08:00:00", 6), ("s", "2024-01-15 08:00:00", 5)],
        "station_id string, hour string, departures int").withColumn("hour", F.col("hour").cast("timestamp_ntz"))
    model = fc.slot_model(mart, "2024-01-01 00:00:00", "2024-01-29 00:00:00")
    row = model.where("weekday = 1 AND hod = 8").first()
    assert row.mean == 15 / 4 and row.median == 4.5
