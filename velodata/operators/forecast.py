"""Learning from history: hourly departure forecasts and the chance a station runs empty.

Both models are aggregates over the training data, fitted and applied with
joins: no rows are collected and no station's history is gathered in one
place beyond a handful of values per weekday-hour slot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velodata.functions.joins import join_computed, join_small


def _ts(text: str) -> Column:
    return F.lit(text).cast("timestamp_ntz")


def _weekday(hour: Column) -> Column:
    """1 = Monday .. 7 = Sunday."""
    return (F.dayofweek(hour) + 5) % 7 + 1


def calendar(spark, start: str, end: str) -> DataFrame:
    """Every hour in [start, end) with its weekday and hour of day; one row per hour of the period."""
    hours = spark.range(1).select(F.explode(F.sequence(
        _ts(start), _ts(end) - F.expr("INTERVAL 1 HOUR"), F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    return hours.select("hour", _weekday(F.col("hour")).alias("weekday"), F.hour("hour").alias("hod"))


def slot_model(mart: DataFrame, start: str, end: str) -> DataFrame:
    """Per station and weekday-hour slot over [start, end): mean and median departures, idle hours as 0.

    A slot occurs once a week, so it holds at most one value per week of the
    period; the median is read from the sorted active values, with the idle
    hours counted as leading zeros.
    """
    spark = mart.sparkSession
    slots = calendar(spark, start, end).groupBy("weekday", "hod").agg(F.count(F.lit(1)).alias("n"))
    active = (mart.where((F.col("hour") >= _ts(start)) & (F.col("hour") < _ts(end)) & (F.col("departures") > 0))
              .select("station_id", _weekday(F.col("hour")).alias("weekday"), F.hour("hour").alias("hod"),
                      "departures"))
    per = (active.groupBy("station_id", "weekday", "hod")
           .agg(F.sum("departures").alias("total"), F.array_sort(F.collect_list("departures")).alias("vals")))
    per = join_small(per, slots, ["weekday", "hod"])
    zeros = F.col("n") - F.size("vals")

    def at(p: Column) -> Column:
        return F.when(p < zeros, F.lit(0)).otherwise(F.element_at(F.col("vals"), (p - zeros + 1).cast("int")))

    lo, hi = F.floor((F.col("n") - 1) / 2), F.ceil((F.col("n") - 1) / 2)
    return per.select("station_id", "weekday", "hod",
                      (F.col("total") / F.col("n")).alias("mean"),
                      ((at(lo) + at(hi)) / 2.0).alias("median"))


def weather_factors(mart: DataFrame, weather_hours: DataFrame, start: str, end: str) -> DataFrame:
    """Citywide departures in wet and in dry hours relative to all hours of [start, end).

    The result has one row per bucket, so its last window runs over two rows.
    """
    spark = mart.sparkSession
    hours = join_small(calendar(spark, start, end), weather_hours, "hour", "left")
    wet = F.coalesce(F.col("precipitation_mm") > 0, F.lit(False))
    per_hour = (mart.where((F.col("hour") >= _ts(start)) & (F.col("hour") < _ts(end)))
                .groupBy("hour").agg(F.sum("departures").alias("dep")))
    joined = hours.join(per_hour, "hour", "left").withColumn("dep", F.coalesce("dep", F.lit(0)))
    buckets = joined.groupBy(wet.alias("wet")).agg(F.sum("dep").alias("dep"), F.count(F.lit(1)).alias("hours"))
    everything = Window.partitionBy()
    overall = F.sum("dep").over(everything) / F.sum("hours").over(everything)
    return buckets.select("wet", F.try_divide(F.col("dep") / F.col("hours"), overall).alias("factor"))


def forecast_grid(stations: DataFrame, start: str, end: str) -> DataFrame:
    """Every (station, hour) of [start, end), generated from each station's own row."""
    seq = F.sequence(_ts(start), _ts(end) - F.expr("INTERVAL 1 HOUR"), F.expr("INTERVAL 1 HOUR"))
    return (stations.select("station_id", F.explode(seq).alias("hour"))
            .select("station_id", "hour", _weekday(F.col("hour")).alias("weekday"), F.hour("hour").alias("hod")))


def predict(grid: DataFrame, model: DataFrame, method: str, weather_hours: DataFrame | None = None,
            factors: DataFrame | None = None) -> DataFrame:
    """Predicted departures per grid row by ``method``: 'median', 'mean' or 'mean_weather'."""
    joined = grid.join(model, ["station_id", "weekday", "hod"], "left")
    base = F.coalesce(F.col("median" if method == "median" else "mean"), F.lit(0.0))
    if method == "mean_weather":
        wet = F.coalesce(F.col("precipitation_mm") > 0, F.lit(False))
        joined = join_small(joined, weather_hours.select("hour", "precipitation_mm"), "hour", "left")
        joined = join_computed(joined.withColumn("wet", wet), factors, "wet", "left")
        base = base * F.coalesce(F.col("factor"), F.lit(1.0))
    return joined.select("station_id", "hour", base.cast("double").alias("predicted_departures"))


def mean_absolute_error(predicted: DataFrame, mart: DataFrame) -> DataFrame:
    """MAE of predictions against mart departures, absent station-hours counting 0."""
    actual = mart.select("station_id", "hour", "departures")
    return (predicted.join(actual, ["station_id", "hour"], "left")
            .agg(F.avg(F.abs(F.col("predicted_departures") - F.coalesce("departures", F.lit(0)))).alias("mae")))


# Time buckets of the per-station windows; rows near a bucket edge are copied into the neighbour.
BUCKET_S = 6 * 3600


def _with_halo(snapshots: DataFrame, reach_s: int) -> DataFrame:
    """Each snapshot in its station's 6-hour bucket, plus copies in the neighbouring buckets
    when it lies within ``reach_s`` of their edge (``_own`` is false for the copies).

    A window over (station, bucket) then sees everything within ``reach_s`` of its
    own rows, so a station with a large share of all snapshots is split into one
    task per bucket instead of one task in all.
    """
    t = F.unix_seconds(F.col("observed_at"))
    bucket = F.floor(t / BUCKET_S)
    base = snapshots.withColumn("_bucket", bucket)
    own = base.withColumn("_own", F.lit(True))
    into_prev = (base.where(t - F.col("_bucket") * BUCKET_S <= reach_s)
                 .withColumn("_bucket", F.col("_bucket") - 1).withColumn("_own", F.lit(False)))
    into_next = (base.where((F.col("_bucket") + 1) * BUCKET_S - t <= reach_s)
                 .withColumn("_bucket", F.col("_bucket") + 1).withColumn("_own", F.lit(False)))
    return own.unionByName(into_prev).unionByName(into_next)


def empty_labels(snapshots: DataFrame, horizon_s: int = 1800) -> DataFrame:
    """Each snapshot labelled 1 when the station shows 0 bikes in (t, t + horizon]."""
    t = F.unix_seconds(F.col("observed_at"))
    ahead = Window.partitionBy("station_id", "_bucket").orderBy(t).rangeBetween(1, horizon_s)
    label = F.coalesce((F.min("num_bikes_available").over(ahead) == 0).cast("int"), F.lit(0))
    return (_with_halo(snapshots, horizon_s).withColumn("label", label)
            .where(F.col("_own")).drop("_bucket", "_own"))


def empty_features(snapshots: DataFrame, lookback_s: int = 1800) -> DataFrame:
    """Features known at each snapshot: bikes now, and the change over the last half hour."""
    t = F.unix_seconds(F.col("observed_at"))
    back = Window.partitionBy("station_id", "_bucket").orderBy(t).rangeBetween(-lookback_s, 0)
    first_in_window = F.min_by("num_bikes_available", t).over(back)
    bikes = F.col("num_bikes_available")
    bikes_bucket = F.when(bikes <= 10, bikes).when(bikes <= 15, F.lit(13)).otherwise(F.lit(20))
    trend = F.signum(bikes - first_in_window).cast("int")
    return (_with_halo(snapshots, lookback_s).withColumn("bikes_bucket", bikes_bucket).withColumn("trend", trend)
            .where(F.col("_own")).drop("_bucket", "_own"))


def fit_empty_model(train: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Smoothed rates of the label per (bikes bucket, trend), and per bikes bucket as a fallback."""
    rate = (F.sum("label") + 1) / (F.count(F.lit(1)) + 2)
    fine = train.groupBy("bikes_bucket", "trend").agg(rate.alias("p_fine"))
    coarse = train.groupBy("bikes_bucket").agg(rate.alias("p_coarse"))
    return fine, coarse


def score_empty(rows: DataFrame, fine: DataFrame, coarse: DataFrame) -> DataFrame:
    """p_empty for each row from the fitted rates; unseen buckets fall back to coarser ones."""
    scored = join_computed(join_computed(rows, fine, ["bikes_bucket", "trend"], "left"), coarse, "bikes_bucket", "left")
    return scored.withColumn("p_empty", F.coalesce("p_fine", "p_coarse", F.lit(0.5)).cast("double"))
