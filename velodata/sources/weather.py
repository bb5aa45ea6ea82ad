"""Hourly weather archive responses as hourly rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def weather_hours(responses: DataFrame) -> DataFrame:
    """One row per response and array position, up to the shortest of the three arrays.

    ``arrays_zip`` pads short arrays with NULL, so the zip is sliced to the
    shortest length first; a NULL array counts as empty. Times
    ('yyyy-MM-ddTHH:mm') are UTC. NULL elements stay NULL. ``pos`` is the
    0-based array position, which decides between repeats of an hour.
    """
    h = F.col("hourly")
    n = F.least(F.coalesce(F.size(h["time"]), F.lit(0)),
                F.coalesce(F.size(h["temperature_2m"]), F.lit(0)),
                F.coalesce(F.size(h["precipitation"]), F.lit(0)))
    zipped = F.arrays_zip(
        F.sequence(F.lit(0), F.greatest(n - 1, F.lit(0))).alias("pos"),
        h["time"].alias("time"),
        h["temperature_2m"].alias("temperature_c"),
        h["precipitation"].alias("precipitation_mm"))
    rows = (responses.where(h.isNotNull() & (n > 0))
            .select("fetch_id", "fetched_at", F.inline(F.slice(zipped, 1, n))))
    return rows.select(
        "fetch_id", "fetched_at", "pos",
        F.try_to_timestamp(F.col("time"), F.lit("yyyy-MM-dd'T'HH:mm")).alias("observed_at"),
        "temperature_c", "precipitation_mm")
