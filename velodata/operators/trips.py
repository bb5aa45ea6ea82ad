"""Cleaning trips: validity, one ride per file month, the stored trip table.

A monthly file repeats lines, re-lists rides of the month before (sometimes
corrected) and spills across month boundaries. Each file month is cleaned on
its own; the stored table keeps one row per ride, from the latest file
holding it, exactly as loading the months in order with replace-by-key does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velodata.functions.columns import month_label, whole_seconds_between
from velodata.schema import TRIP_COLUMNS


def _within_month_order() -> list[Column]:
    """Within one file month the surviving copy of a ride: earliest start, then first line."""
    return [F.col("started_at").asc_nulls_last(), F.col("member").asc_nulls_last(),
            F.col("line_no").asc_nulls_last()]


def validity(df: DataFrame) -> Column:
    """A line is valid with ride id, both times and rider type, not ending before it starts.

    NULL stations, NULL bike type, zero-length and multi-day trips stay valid.
    """
    return (F.col("ride_id").isNotNull() & F.col("started_at").isNotNull()
            & F.col("ended_at").isNotNull() & F.col("member_casual").isNotNull()
            & (F.col("ended_at") >= F.col("started_at")))


def valid_trips(typed: DataFrame) -> DataFrame:
    """Valid typed lines, repeated lines kept."""
    return typed.where(validity(typed))


def dedupe_per_month(valid: DataFrame) -> DataFrame:
    """One valid line per (file month, ride id): earliest start, then smallest (member, line_no).

    ``row_number() == 1`` is planned with a per-partition group limit before the
    shuffle, so repeated rides are thinned map-side.
    """
    w = Window.partitionBy("file_year", "file_month", "ride_id").orderBy(*_within_month_order())
    return (valid.withColumn("_rank", F.row_number().over(w))
                 .where(F.col("_rank") == 1).drop("_rank"))


def stored_trips(valid: DataFrame) -> DataFrame:
    """The trip table after loading every file month in ascending order.

    Each month's load replaces rides by id, so a ride keeps the copy of the
    latest file month holding it, and within that month the per-month survivor.
    One window over ride id computes it in a single shuffle.
    """
    w = Window.partitionBy("ride_id").orderBy(
        F.col("file_year").desc(), F.col("file_month").desc(), *_within_month_order())
    return (valid.withColumn("_rank", F.row_number().over(w))
                 .where(F.col("_rank") == 1).drop("_rank"))


def with_duration(trips: DataFrame) -> DataFrame:
    """Trips with ``duration_seconds``: whole seconds, half away from zero."""
    return trips.withColumn("duration_seconds",
                            whole_seconds_between(F.col("started_at"), F.col("ended_at")))


def trip_table(trips: DataFrame) -> DataFrame:
    """The 13 trip columns in stored-table order."""
    return trips.select(*TRIP_COLUMNS)


def reject_reasons(typed_all: DataFrame) -> DataFrame:
    """Every line the per-month cleaning does not keep, with the first reason it fails.

    ``typed_all`` holds all lines, with ``is_csv`` telling CSV members apart.
    Losers of the per-month deduplication get 'duplicate_ride_id'. The file
    year and month are kept so the quarantine can sit beside its lake month.
    """
    reason = (F.when(~F.col("is_csv"), "not_csv_member")
              .when(F.col("ride_id").isNull(), "missing_ride_id")
              .when(F.col("started_at").isNull(), "bad_started_at")
              .when(F.col("ended_at").isNull(), "bad_ended_at")
              .when(F.col("member_casual").isNull(), "missing_member_casual")
              .when(F.col("ended_at") < F.col("started_at"), "ends_before_start"))
    tagged = typed_all.withColumn("reason", reason)
    invalid = tagged.where(F.col("reason").isNotNull())
    # Only valid lines, which all have a ride id, are ranked; NULL ids never form one hot window.
    w = Window.partitionBy("file_year", "file_month", "ride_id").orderBy(*_within_month_order())
    losers = (tagged.where(F.col("reason").isNull()).withColumn("_rank", F.row_number().over(w))
              .where(F.col("_rank") > 1).withColumn("reason", F.lit("duplicate_ride_id")))
    return invalid.unionByName(losers.drop("_rank")).select(
        "file_year", "file_month", "member", "line_no", "ride_id", "reason")


def month_spill(deduped: DataFrame) -> DataFrame:
    """Per file month: cleaned trips, and how many started before or after that month."""
    first = F.make_timestamp_ntz(F.col("file_year"), F.col("file_month"), F.lit(1),
                                 F.lit(0), F.lit(0), F.lit(0))
    next_first = F.make_timestamp_ntz(
        F.col("file_year") + (F.col("file_month") == 12).cast("int"),
        F.col("file_month") % 12 + 1, F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    return (deduped.groupBy("file_year", "file_month")
            .agg(F.count(F.lit(1)).alias("cleaned"),
                 F.count_if(F.col("started_at") < first).alias("started_before"),
                 F.count_if(F.col("started_at") >= next_first).alias("started_after"))
            .select(month_label(F.col("file_year"), F.col("file_month")).alias("file_month"),
                    "cleaned", "started_before", "started_after"))


def cross_file_duplicates(deduped: DataFrame) -> DataFrame:
    """Rides present in two or more file months, and whether those copies disagree.

    Copies are compared over the 13 trip columns with NULL equal to NULL: all
    copies agree exactly when the smallest and largest copy are equal, so no
    rows are paired. A ride has one copy per file month, so its set of months
    stays small.
    """
    copy = F.struct(*[F.col(c) for c in TRIP_COLUMNS])
    label = month_label(F.col("file_year"), F.col("file_month"))
    return (deduped.groupBy("ride_id")
            .agg(F.sort_array(F.collect_set(label)).alias("file_months"),
                 F.min(copy).alias("_low"), F.max(copy).alias("_high"),
                 F.count(F.lit(1)).alias("_months"))
            .where(F.col("_months") >= 2)
            .select("ride_id", "file_months",
                    (~F.col("_low").eqNullSafe(F.col("_high"))).alias("copies_differ")))
