"""Station status polls: which polls are usable, and their station records.

A poll is one full station_status payload. Good polls have status 200 and a
payload that is a JSON object whose ``data.stations`` is an array; anything
else is reported and otherwise changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velodata.functions.columns import is_json_object_text, whole_json, with_computed


def classified_polls(payloads: DataFrame) -> DataFrame:
    """Every poll with ``reason`` (NULL for a good poll) and its stations as a variant array."""
    v = whole_json(F.col("payload"))
    stations = F.try_variant_get(F.col("_v"), "$.data.stations", "array<variant>")
    with_v = with_computed(with_computed(payloads, {"_v": v}), {"_stations": stations})
    is_object = is_json_object_text(F.col("payload"), F.col("_v"))
    reason = (F.when(F.col("http_status") != 200, F.lit("http_error"))
              .when(F.col("payload").isNull(), F.lit("no_payload"))
              .when(~is_object | F.col("_stations").isNull(), F.lit("unparseable")))
    return with_v.withColumn("reason", reason).drop("_v")


def poll_rejects(payloads: DataFrame) -> DataFrame:
    """Polls that could not be used, with the reason."""
    return (classified_polls(payloads).where(F.col("reason").isNotNull())
            .select("poll_id", "system_id", "reason"))


def good_poll_ids(payloads: DataFrame) -> DataFrame:
    """The thin (poll_id, system_id) list of good polls, with no payload attached."""
    return (classified_polls(payloads).where(F.col("reason").isNull())
            .select("poll_id", "system_id", "fetched_at"))


def poll_records(payloads: DataFrame) -> DataFrame:
    """Every station record listed by a good poll, with its array position.

    Tracked fields are typed (NULL when absent or null) and ``record`` keeps the
    whole object as JSON text, undeclared fields included.
    """
    polls = classified_polls(payloads).where(F.col("reason").isNull())
    rows = polls.select("poll_id", "system_id", "fetched_at",
                        F.posexplode("_stations").alias("pos", "rec"))
    rec = F.col("rec")
    return rows.select(
        "poll_id", "system_id", "fetched_at", "pos",
        F.try_variant_get(rec, "$.station_id", "string").alias("station_id"),
        F.try_variant_get(rec, "$.num_bikes_available", "bigint").alias("num_bikes_available"),
        F.try_variant_get(rec, "$.num_docks_available", "bigint").alias("num_docks_available"),
        F.try_variant_get(rec, "$.last_reported", "bigint").alias("last_reported"),
        F.to_json(rec).alias("record"))
