"""Change detection over successive status polls.

The poller publishes a station when it is new to the poll before (first
poll, or back after missing one) or when its bikes, docks or report time
changed. Over an archive of polls this is a window per station over the
system's good polls, numbered densely so that a missing poll shows as a gap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velodata.functions.columns import differs
from velodata.functions.joins import join_small
from velodata.schema import POLL_TRACKED, STATUS_TOPIC


def latest_per_poll(records: DataFrame) -> DataFrame:
    """One record per (poll, station): the later listing in the payload wins."""
    rec = F.struct(*POLL_TRACKED, "record")
    return (records.where(F.col("station_id").isNotNull())
            .groupBy("poll_id", "system_id", "fetched_at", "station_id")
            .agg(F.max_by(rec, F.col("pos")).alias("_r"))
            .select("poll_id", "system_id", "fetched_at", "station_id",
                    *[F.col(f"_r.{c}").alias(c) for c in POLL_TRACKED], F.col("_r.record").alias("record")))


def poll_sequence(good_polls: DataFrame) -> DataFrame:
    """Number each system's good polls 1, 2, ... in poll_id order.

    The window runs over the thin poll list only (one row per poll), never
    over station records.
    """
    w = Window.partitionBy("system_id").orderBy("poll_id")
    return good_polls.select("poll_id", "system_id", F.row_number().over(w).alias("poll_seq"))


def with_previous(records: DataFrame, sequence: DataFrame) -> DataFrame:
    """Each station listing with the sequence number and tracked fields of its previous listing.

    ``records`` may still list a station twice in one poll (with ``pos``): the
    earlier listing is dropped in the same window pass that finds the
    previous poll's listing, so the records are shuffled once, by station.
    """
    numbered = join_small(records.where(F.col("station_id").isNotNull()),
                          sequence.select("poll_id", "poll_seq"), "poll_id")
    order = ["poll_seq", "pos"] if "pos" in records.columns else ["poll_seq"]
    w = Window.partitionBy("system_id", "station_id").orderBy(*order)
    if "pos" in records.columns:
        numbered = (numbered.withColumn("_later", F.lead("poll_seq").over(w) == F.col("poll_seq"))
                    .where(~F.coalesce(F.col("_later"), F.lit(False))).drop("_later"))
    prev = F.lag(F.struct(F.col("poll_seq"), *POLL_TRACKED)).over(w)
    return numbered.withColumn("_prev", prev)


def is_change() -> Column:
    """New to the previous good poll (first, or after a gap), or a tracked field differs."""
    prev = F.col("_prev")
    return (prev.isNull() | (prev["poll_seq"] != F.col("poll_seq") - 1)
            | differs([prev[c] for c in POLL_TRACKED], [F.col(c) for c in POLL_TRACKED]))


def change_log(latest: DataFrame, sequence: DataFrame) -> DataFrame:
    """Every emitted (poll, station) over the archive, with the tracked fields of that poll.

    ``latest`` is either one record per poll and station or the raw listings.
    """
    return (with_previous(latest, sequence).where(is_change())
            .select("poll_id", "system_id", "station_id", *POLL_TRACKED, "record"))


def first_pair_diff(latest: DataFrame, sequence: DataFrame) -> DataFrame:
    """Per system, stations of its second good poll that are new or changed since the first.

    At most two polls per system are kept, so the poll lists broadcast safely.
    """
    first_two = sequence.where(F.col("poll_seq") <= 2)
    return (change_log(latest.join(F.broadcast(first_two.select("poll_id")), "poll_id"), first_two)
            .join(F.broadcast(first_two.where(F.col("poll_seq") == 2).select("poll_id")), "poll_id"))


def encode_messages(changes: DataFrame) -> DataFrame:
    """One keyed message per change: key is the station id, value the whole record."""
    return changes.select("poll_id", F.lit(STATUS_TOPIC).alias("topic"),
                          F.col("station_id").alias("key"), F.col("record").alias("value"))


def dropouts(latest: DataFrame, sequence: DataFrame) -> DataFrame:
    """Per station: first poll, good polls of its system missed after it, and returns after a gap."""
    listed = with_previous(latest, sequence)
    gap = F.col("_prev").isNotNull() & (F.col("_prev.poll_seq") != F.col("poll_seq") - 1)
    per_station = (listed.groupBy("system_id", "station_id")
                   .agg(F.min("poll_id").alias("first_poll_id"), F.min("poll_seq").alias("_first_seq"),
                        F.count(F.lit(1)).alias("_listed"), F.count_if(gap).alias("returns")))
    totals = sequence.groupBy("system_id").agg(F.max("poll_seq").alias("_polls"))
    return (join_small(per_station, totals, "system_id")
            .select("system_id", "station_id", "first_poll_id",
                    (F.col("_polls") - F.col("_first_seq") - (F.col("_listed") - 1)).alias("missing_polls"),
                    "returns"))
