"""Station information fetches as typed station records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velodata.functions.columns import is_json_object_text, whole_json, with_computed


def _text(rec: Column, name: str) -> Column:
    """A text field; absent, null and empty text all become NULL."""
    return F.nullif(F.try_variant_get(rec, f"$.{name}", "string"), F.lit(""))


def parsed_fetches(payloads: DataFrame) -> DataFrame:
    """Fetches with ``ok``: status 200 and a payload that parses as a JSON object."""
    v = whole_json(F.col("payload"))
    with_v = with_computed(payloads, {"_v": v})
    ok = ((F.col("http_status") == 200) & F.col("payload").isNotNull()
          & is_json_object_text(F.col("payload"), F.col("_v")))
    return with_v.withColumn("ok", F.coalesce(ok, F.lit(False)))


def listed_records(payloads: DataFrame) -> DataFrame:
    """Every station object listed by a good fetch, typed, with how often its id is listed.

    ``listings`` counts the records of the same fetch sharing the station id
    (NULL ids are not counted). Undeclared fields are ignored.
    """
    fetches = parsed_fetches(payloads).where(F.col("ok"))
    stations = F.try_variant_get(F.col("_v"), "$.data.stations", "array<variant>")
    rows = fetches.select("fetch_id", "system_id", "fetched_at",
                          F.posexplode(stations).alias("pos", "rec"))
    rec = F.col("rec")
    typed = rows.select(
        "fetch_id", "system_id", "fetched_at", "pos",
        _text(rec, "station_id").alias("station_id"),
        _text(rec, "name").alias("name"),
        _text(rec, "short_name").alias("short_name"),
        F.try_variant_get(rec, "$.lat", "double").alias("lat"),
        F.try_variant_get(rec, "$.lon", "double").alias("lon"),
        F.try_variant_get(rec, "$.capacity", "int").alias("capacity"),
        _text(rec, "region_id").alias("region_id"))
    per_id = Window.partitionBy("fetch_id", "station_id")
    return typed.withColumn(
        "listings", F.when(F.col("station_id").isNotNull(), F.count(F.lit(1)).over(per_id)))


def station_records(payloads: DataFrame) -> DataFrame:
    """Usable station records per good fetch: id and name present, id listed once."""
    return (listed_records(payloads)
            .where(F.col("station_id").isNotNull() & F.col("name").isNotNull()
                   & (F.col("listings") == 1))
            .select("fetch_id", "system_id", "fetched_at", "station_id", "name", "short_name",
                    "lat", "lon", "capacity", "region_id"))


def feed_rejects(payloads: DataFrame) -> DataFrame:
    """Fetches and records a dimension refresh cannot use, with the reason.

    A failed or unparseable fetch gives one 'bad_fetch' row. In good fetches a
    record without id or name is reported per record; a repeated id once per
    station and fetch.
    """
    bad = (parsed_fetches(payloads).where(~F.col("ok"))
           .select("fetch_id", F.lit(None).cast("string").alias("station_id"),
                   F.lit("bad_fetch").alias("reason")))
    listed = listed_records(payloads)
    reason = (F.when(F.col("station_id").isNull(), F.lit("missing_station_id"))
              .when(F.col("name").isNull(), F.lit("missing_name"))
              .when(F.col("listings") > 1, F.lit("repeated_station_id")))
    tagged = listed.select("fetch_id", "station_id", reason.alias("reason")).where(F.col("reason").isNotNull())
    per_record = tagged.where(F.col("reason") != "repeated_station_id")
    per_station = tagged.where(F.col("reason") == "repeated_station_id").distinct()
    return bad.unionByName(per_record).unionByName(per_station)
