"""Upserting hourly weather by observation time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: The stored weather table: measures, first load time, and which response supplied the measures.
STORED_COLUMNS = ["observed_at", "temperature_c", "precipitation_mm", "loaded_at", "fetched_at", "fetch_id", "pos"]


def merge_weather(hours: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """The stored weather table after applying responses.

    Of all responses for an hour, the one fetched last supplies both measures,
    NULLs included, and within one response the later array position;
    ``loaded_at`` keeps the time of the first response that supplied the hour.
    The winner's fetch is stored with its measures, so replaying an older
    response changes nothing. A ``stored`` table without these columns
    counts as fetched when it was first loaded.
    """
    rows = hours.select("observed_at", "temperature_c", "precipitation_mm", F.col("fetched_at").alias("loaded_at"),
                        "fetched_at", F.col("fetch_id").cast("bigint").alias("fetch_id"),
                        F.col("pos").cast("bigint").alias("pos"))
    if stored is not None:
        if "fetched_at" not in stored.columns:
            stored = stored.withColumns({"fetched_at": F.col("loaded_at"), "fetch_id": F.lit(0).cast("bigint"),
                                         "pos": F.lit(0).cast("bigint")})
        rows = stored.select(*STORED_COLUMNS).unionByName(rows)
    won = F.max_by(F.struct("temperature_c", "precipitation_mm", "fetched_at", "fetch_id", "pos"),
                   F.struct("fetched_at", "fetch_id", "pos"))
    return (rows.where(F.col("observed_at").isNotNull()).groupBy("observed_at")
            .agg(won.alias("_w"), F.min("loaded_at").alias("loaded_at"))
            .select("observed_at", "_w.temperature_c", "_w.precipitation_mm", "loaded_at", "_w.fetched_at",
                    "_w.fetch_id", "_w.pos"))


def upsert_weather(hours: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """The weather of each hour after applying responses in fetch order, without their bookkeeping."""
    return merge_weather(hours, stored).select(*STORED_COLUMNS[:4])


def staged_weather(weather: DataFrame) -> DataFrame:
    """The three weather columns analysts use, without the load time."""
    return weather.select("observed_at", "temperature_c", "precipitation_mm")
