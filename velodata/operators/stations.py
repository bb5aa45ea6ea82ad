"""The type-2 station dimension: versions, open stations, point-in-time reads and pages.

A version of a station holds its six tracked attributes from ``valid_from``
until ``valid_to`` (NULL while open). A fetch closes the open version of a
listed station whose attributes differ (NULL equal to NULL) and opens a new
one at the same instant; stations absent from a fetch stay open.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velodata.functions.columns import differs
from velodata.functions.joins import join_computed
from velodata.schema import STATION_FIELDS, STATION_TRACKED, STATUS_COUNTS, STATUS_FLAGS

VERSION_COLUMNS = [*STATION_FIELDS, "valid_from", "valid_to"]


def _tracked(prefix: str = "") -> list:
    return [F.col(f"{prefix}{c}") for c in STATION_TRACKED]


def history_from_fetches(records: DataFrame) -> DataFrame:
    """All versions after applying every good fetch in fetch order.

    Because a change closes the open version and opens the next at the same
    instant, a new version starts exactly where a station's attributes differ
    from its previous listing, and ends where the next one starts. So the
    whole history is two window passes per station, in one shuffle, instead
    of one merge per fetch. ``opened_by`` is the fetch that opened a version.
    """
    w = Window.partitionBy("station_id").orderBy("fetched_at", "fetch_id")
    prev = F.lag(F.struct(*_tracked())).over(w)
    listed = records.withColumn("_prev", prev)
    starts = listed.where(F.col("_prev").isNull()
                          | differs([F.col(f"_prev.{c}") for c in STATION_TRACKED], _tracked()))
    nxt = Window.partitionBy("station_id").orderBy("fetched_at", "fetch_id")
    return starts.select(
        *STATION_FIELDS,
        F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(nxt).alias("valid_to"),
        F.col("fetch_id").alias("opened_by"),
        F.col("_prev").isNotNull().alias("replaces"))


def extend_history(history: DataFrame | None, records: DataFrame) -> DataFrame:
    """The history after further fetches, each later than those already in it.

    A station's open version stands for its last listing, so only open versions
    are compared with the new records; closed ones pass through. Keeps
    ``opened_by`` and ``replaces`` for the next extension.
    """
    if history is None:
        return history_from_fetches(records)
    opened = history.where(F.col("valid_to").isNull())
    last = opened.select(F.col("opened_by").alias("fetch_id"), F.col("valid_from").alias("fetched_at"), *STATION_FIELDS)
    listed = records.select("fetch_id", "fetched_at", *STATION_FIELDS)
    before = opened.select("station_id", F.col("opened_by").alias("_by"), F.col("replaces").alias("_replaces"))
    # The first version of a known station is the stored one, which may itself have replaced another.
    grown = (history_from_fetches(last.unionByName(listed)).join(before, "station_id", "left")
             .withColumn("replaces", F.when(F.col("opened_by") == F.col("_by"), F.col("_replaces"))
                         .otherwise(F.col("replaces"))).drop("_by", "_replaces"))
    return history.where(F.col("valid_to").isNotNull()).unionByName(grown)


def close_changed(history: DataFrame, feed: DataFrame) -> DataFrame:
    """Open versions that the feed closes, with ``valid_to`` set to the feed's ``as_of``.

    ``feed`` holds the fetched station records and an ``as_of`` column.
    Stations absent from the feed are not closed.
    """
    open_v = history.where(F.col("valid_to").isNull()).alias("h")
    f = feed.select("station_id", "as_of", *[F.col(c).alias(f"new_{c}") for c in STATION_TRACKED])
    joined = open_v.join(f, "station_id")
    changed = joined.where(differs(_tracked(), _tracked("new_")))
    return changed.select(*STATION_FIELDS, "valid_from", F.col("as_of").alias("valid_to"))


def open_missing(history: DataFrame, feed: DataFrame) -> DataFrame:
    """After closing, a new version for each feed station without an open version."""
    still_open = (history.where(F.col("valid_to").isNull())
                  .join(close_changed(history, feed).select("station_id", "valid_from"),
                        ["station_id", "valid_from"], "left_anti"))
    fresh = feed.join(still_open.select("station_id"), "station_id", "left_anti")
    return fresh.select(*STATION_FIELDS, F.col("as_of").alias("valid_from"),
                        F.lit(None).cast("timestamp").alias("valid_to"))


def apply_feed(history: DataFrame, feed: DataFrame) -> DataFrame:
    """The history after one fetch: changed versions closed, then missing ones opened."""
    closed = close_changed(history, feed)
    kept = history.join(closed.select("station_id", "valid_from"), ["station_id", "valid_from"], "left_anti")
    return (kept.select(*VERSION_COLUMNS).unionByName(closed)
            .unionByName(open_missing(history, feed)))


def current(history: DataFrame) -> DataFrame:
    """The seven attributes of each station's open version."""
    return history.where(F.col("valid_to").isNull()).select(*STATION_FIELDS)


def as_of(history: DataFrame, t: str) -> DataFrame:
    """Each station's version in force at instant ``t``, with its ``valid_from``."""
    ts = F.lit(t).cast("timestamp")
    live = (F.col("valid_from") <= ts) & (F.col("valid_to").isNull() | (F.col("valid_to") > ts))
    return history.where(live).select(*STATION_FIELDS, "valid_from")


def lookup(requested_ids: DataFrame, history: DataFrame) -> DataFrame:
    """For each distinct requested id, whether it has an open version."""
    ids = requested_ids.where(F.col("station_id").isNotNull()).select("station_id").distinct()
    known = current(history).select("station_id", F.lit(True).alias("known"))
    return (ids.join(known, "station_id", "left")
            .select("station_id", F.coalesce(F.col("known"), F.lit(False)).alias("known")))


def trip_start_versions(trips: DataFrame, history: DataFrame) -> DataFrame:
    """Each trip with the station version in force at its start, matched by short name.

    Versions form a dimension small enough to broadcast once counted, so the
    trip side is never shuffled for the join; the smallest matching station id
    wins, chosen by an aggregate on ride id.
    """
    versions = history.where(F.col("short_name").isNotNull()).select(
        F.col("short_name").alias("_short"), F.col("station_id").alias("station_uuid"),
        "capacity", "region_id", F.col("valid_from").alias("_from"), F.col("valid_to").alias("_to"))
    start = F.col("started_at").cast("timestamp")
    cond = ((F.col("start_station_id") == F.col("_short")) & (start >= F.col("_from"))
            & (F.col("_to").isNull() | (start < F.col("_to"))))
    matched = join_computed(trips.select("ride_id", "start_station_id", "started_at"), versions, cond, "left")
    best = F.min(F.struct(F.col("station_uuid").isNull().alias("_none"), "station_uuid",
                          "capacity", "region_id"))
    return (matched.groupBy("ride_id", "start_station_id").agg(best.alias("_b"))
            .select("ride_id", "start_station_id", F.col("_b.station_uuid").alias("station_uuid"),
                    F.col("_b.capacity").alias("capacity"), F.col("_b.region_id").alias("region_id")))


def page_after(stations: DataFrame, after: str | None, limit: int = 50) -> DataFrame:
    """One keyset page: stations with id above ``after``, ascending, plus one row.

    The extra row tells whether a next page exists; the page's last id is the
    cursor. Planned as a top-k, not a sort of everything.
    """
    if not 1 <= limit <= 200:
        raise ValueError("limit must be between 1 and 200")
    rows = stations if after is None else stations.where(F.col("station_id") > F.lit(after))
    return rows.orderBy("station_id").limit(limit + 1)


def first_history_pages(snapshots: DataFrame, open_ids: DataFrame, limit: int = 50) -> DataFrame:
    """For every open station at once, its newest ``limit`` snapshots and the next-page cursor.

    A station's history is served only while it has an open version. The
    cursor is the page's oldest observation when more exist; the next page
    takes ``observed_at < cursor``. ``rank <= limit + 1`` becomes a
    per-partition group limit, so a busy station never ships its whole history.
    """
    snaps = snapshots.join(open_ids, "station_id", "left_semi")
    w = Window.partitionBy("station_id").orderBy(F.col("observed_at").desc())
    top = snaps.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= limit + 1)
    per = Window.partitionBy("station_id")
    more = F.max("_rank").over(per) > limit
    oldest = F.min(F.when(F.col("_rank") <= limit, F.col("observed_at"))).over(per)
    return (top.withColumn("next_cursor", F.when(more, oldest))
            .where(F.col("_rank") <= limit)
            .select("station_id", F.col("_rank").cast("int").alias("position"), "observed_at",
                    *STATUS_COUNTS, *STATUS_FLAGS, "next_cursor"))


def history_page(snapshots: DataFrame, station_id: str, before: str | None = None, limit: int = 50) -> DataFrame:
    """One page of one station's snapshots, newest first, and one row more.

    ``before`` is the cursor of the page before, its oldest observation; the
    extra row tells whether a next page exists. Planned as a top-k.
    """
    if not 1 <= limit <= 200:
        raise ValueError("limit must be between 1 and 200")
    rows = snapshots.where(F.col("station_id") == station_id)
    if before is not None:
        rows = rows.where(F.col("observed_at") < F.lit(before).cast("timestamp"))
    return (rows.orderBy(F.col("observed_at").desc()).limit(limit + 1)
            .select("observed_at", *STATUS_COUNTS, *STATUS_FLAGS))


def history_pages(snapshots: DataFrame, open_ids: DataFrame, limit: int = 50) -> DataFrame:
    """Every page of every open station's history, as following the cursors to the end gives them.

    A snapshot's place is its rank within its UTC day plus what the station
    holds on later days, so no task orders a station's whole history.
    """
    snaps = (snapshots.join(open_ids, "station_id", "left_semi")
             .withColumn("_day", F.to_date("observed_at")))
    days = snaps.groupBy("station_id", "_day").agg(F.count(F.lit(1)).alias("_n"))
    per = Window.partitionBy("station_id")
    later = per.orderBy(F.col("_day").desc()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = days.select("station_id", "_day", F.coalesce(F.sum("_n").over(later), F.lit(0)).alias("_later"),
                          F.sum("_n").over(per).alias("_total"))
    within = Window.partitionBy("station_id", "_day").orderBy(F.col("observed_at").desc())
    placed = (snaps.withColumn("_rank", F.row_number().over(within)).join(offsets, ["station_id", "_day"])
              .withColumn("_place", F.col("_later") + F.col("_rank") - 1)
              .withColumn("page", (F.floor(F.col("_place") / limit) + 1).cast("int"))
              .withColumn("position", (F.col("_place") % limit + 1).cast("int")))
    oldest = F.min("observed_at").over(Window.partitionBy("station_id", "page"))
    cursor = F.when(F.col("_total") > F.col("page") * limit, oldest)
    return (placed.withColumn("next_cursor", cursor)
            .select("station_id", "page", "position", "observed_at", *STATUS_COUNTS, *STATUS_FLAGS, "next_cursor"))
