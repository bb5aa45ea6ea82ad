"""The station dimension built from station information fetches, and reads of it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velodata.functions.ordering import with_global_position
from velodata.operators import stations as st
from velodata.operators.snapshots import fill_rate_hourly
from velodata.plans import common
from velodata.plans.snapshots import snapshots as stored_snapshots
from velodata.schema import STATION_FIELDS
from velodata.session import prepare
from velodata.sources import station_feed
from velodata.sources.tables import read_table

PAGE_LIMIT = 50
# Instant of the point-in-time station read.
AS_OF_INSTANT = "2024-02-15 00:00:00"


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable station records of every good station information fetch."""
    prepare(spark)
    return station_feed.station_records(read_table(spark, data_dir, "station_feed_payloads"))


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every station version after applying all good fetches in fetch order."""
    return st.history_from_fetches(records(spark, data_dir))


def station_info_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed station records per good fetch."""
    return records(spark, data_dir).select("fetch_id", "fetched_at", *STATION_FIELDS)


def station_feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station fetches and records the refresh cannot use, with a reason."""
    prepare(spark)
    return station_feed.feed_rejects(read_table(spark, data_dir, "station_feed_payloads"))


def station_dimension_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The type-2 station history after every fetch."""
    return history(spark, data_dir).select(*st.VERSION_COLUMNS)


def _first_two_fetches(spark: SparkSession, data_dir: str):
    """Per system, the records of its first and of its second good fetch (as ``as_of``)."""
    recs = records(spark, data_dir)
    # Counted among all good fetches: one that lists no usable station still is the second.
    fetches = station_feed.parsed_fetches(read_table(spark, data_dir, "station_feed_payloads")).where("ok").select(
        "system_id", "fetch_id", "fetched_at")
    w = Window.partitionBy("system_id").orderBy("fetched_at", "fetch_id")
    ranked = fetches.withColumn("_n", F.row_number().over(w)).where(F.col("_n") <= 2)
    # At most two fetches per system: a list small enough to broadcast by construction.
    tagged = recs.join(F.broadcast(ranked.select("fetch_id", "_n")), "fetch_id")
    first = tagged.where(F.col("_n") == 1).select(
        *STATION_FIELDS, F.col("fetched_at").alias("valid_from"),
        F.lit(None).cast("timestamp").alias("valid_to"))
    second = tagged.where(F.col("_n") == 2).select(*STATION_FIELDS, F.col("fetched_at").alias("as_of"))
    return first, second


def stations_scd2_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per system, the versions opened by the first fetch that the second fetch closes."""
    first, second = _first_two_fetches(spark, data_dir)
    return st.close_changed(first, second)


def stations_scd2_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per system, the versions the second fetch opens for new or just-closed stations."""
    first, second = _first_two_fetches(spark, data_dir)
    return st.open_missing(first, second)


def stations_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's open version."""
    return st.current(history(spark, data_dir))


def stations_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station attributes as they stood on 2024-02-15 00:00 UTC."""
    return st.as_of(history(spark, data_dir), AS_OF_INSTANT)


def station_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each station id named by a task request has an open version."""
    requests = read_table(spark, data_dir, "task_requests")
    return st.lookup(requests, history(spark, data_dir))


def stations_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """All keyset pages of open stations in id order, 50 per page, with next-page cursors."""
    opened = with_global_position(st.current(history(spark, data_dir)), ["station_id"], "_pos")
    paged = (opened.withColumn("page", ((F.col("_pos") - 1) / PAGE_LIMIT).cast("int") + 1)
             .withColumn("position", ((F.col("_pos") - 1) % PAGE_LIMIT).cast("int") + 1))
    # A page has a cursor when a further page starts; both sides hold one row per page.
    followed = paged.where(F.col("position") == 1).select((F.col("page") - 1).alias("page"))
    cursors = (paged.where(F.col("position") == PAGE_LIMIT)
               .select("page", F.col("station_id").alias("next_cursor"))
               .join(followed, "page", "left_semi"))
    return (paged.join(cursors, "page", "left")
            .select("page", "position", *STATION_FIELDS, "next_cursor"))


def station_history_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """First page of each open station's snapshots, newest first, with the next cursor."""
    open_ids = st.current(history(spark, data_dir)).select("station_id")
    return st.first_history_pages(stored_snapshots(spark, data_dir), open_ids, PAGE_LIMIT)


def station_history_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page of each open station's snapshots, newest first, with the cursor to the next."""
    open_ids = st.current(history(spark, data_dir)).select("station_id")
    return st.history_pages(stored_snapshots(spark, data_dir), open_ids, PAGE_LIMIT)


def trip_station_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored trip with the station version in force at its start."""
    return st.trip_start_versions(common.stored_trips(spark, data_dir), history(spark, data_dir))


def station_fill_rate_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """How full each station was per hour, against the capacity in force at each snapshot."""
    return fill_rate_hourly(stored_snapshots(spark, data_dir), history(spark, data_dir))
