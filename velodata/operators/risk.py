"""Which stations run out of bikes first at their current drain rate, and what to send them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _instant(text: str):
    return F.lit(text).cast("timestamp")


def within_window(snapshots: DataFrame, as_of: str, window_minutes: int) -> DataFrame:
    """Snapshots observed in (as_of - window, as_of]."""
    end = _instant(as_of)
    start = end - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(window_minutes))
    return snapshots.where((F.col("observed_at") > start) & (F.col("observed_at") <= end))


def drain_rates(snapshots: DataFrame, as_of: str, window_minutes: int = 30) -> DataFrame:
    """Per station over (as_of - window, as_of]: latest bikes, drain per minute, minutes to empty.

    Deltas are taken between consecutive snapshots inside the window. The
    drain is the sum of the negative deltas over the window length, so it is
    negative, and NULL when bikes never fell; minutes to empty is then NULL.
    """
    recent = within_window(snapshots, as_of, window_minutes)
    w = Window.partitionBy("station_id").orderBy("observed_at")
    delta = F.col("num_bikes_available") - F.lag("num_bikes_available").over(w)
    per = (recent.select("station_id", "observed_at", "num_bikes_available", delta.alias("delta"))
           .groupBy("station_id")
           .agg(F.max_by("num_bikes_available", "observed_at").alias("bikes_now"),
                F.sum(F.when(F.col("delta") < 0, F.col("delta"))).alias("_fall")))
    drain = F.col("_fall") / F.lit(float(window_minutes))
    return per.select(
        "station_id", "bikes_now", drain.alias("drain_per_min"),
        F.try_divide(F.col("bikes_now").cast("double"), -drain).alias("minutes_to_empty"))


def soonest_empty(rates: DataFrame, top: int = 50) -> DataFrame:
    """The ``top`` stations soonest to run empty, NULLs last, ties by station id.

    Planned as a per-partition top-k merged once, not a global sort.
    """
    return rates.orderBy(F.col("minutes_to_empty").asc_nulls_last(),
                         F.col("station_id").asc()).limit(top)


def minutes_to_empty(snapshots: DataFrame, as_of: str, top: int = 50,
                     window_minutes: int = 30) -> DataFrame:
    """The ``top`` stations soonest to run empty at their drain rate over the window before ``as_of``."""
    return soonest_empty(drain_rates(snapshots, as_of, window_minutes), top)


def dropoff_proposals(ranking: DataFrame, as_of: str, horizon_minutes: int = 60) -> DataFrame:
    """Proposed dropoff tasks for ranked stations that run empty within the horizon.

    The bike count covers the drain expected over the horizon beyond the bikes
    on hand, at least one. The idempotency key is a name-based UUID of station,
    action and ranking time, so re-proposing the same ranking adds no task.
    """
    needed = F.ceil(-F.col("drain_per_min") * horizon_minutes - F.col("bikes_now"))
    digest = F.sha2(F.concat_ws("|", F.col("station_id"), F.lit("dropoff"), F.lit(as_of)), 256)
    key = F.concat_ws("-", F.substring(digest, 1, 8), F.substring(digest, 9, 4),
                      F.substring(digest, 13, 4), F.substring(digest, 17, 4),
                      F.substring(digest, 21, 12))
    return (ranking.where(F.col("minutes_to_empty") <= horizon_minutes)
            .select(key.alias("idempotency_key"), "station_id", F.lit("dropoff").alias("action"),
                    F.greatest(needed, F.lit(1)).cast("int").alias("bike_count"),
                    "bikes_now", "minutes_to_empty", _instant(as_of).alias("as_of")))
