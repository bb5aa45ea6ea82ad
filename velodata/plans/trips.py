"""Trip cleaning reports over the landed trip archive lines.

Each function takes a session and the folder of landed tables and returns a
DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velodata.operators import trips as trip_ops
from velodata.plans import common
from velodata.schema import TRIP_COLUMNS
from velodata.session import prepare, work_area
from velodata.sinks import lake
from velodata.sources.tables import read_table
from velodata.sources.trip_lines import archive_members, typed_trip_lines

_LINE_COLUMNS = ["member", "line_no", *TRIP_COLUMNS]


def trip_archive_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archive members the ingest reads (names ending '.csv'), with their line counts."""
    prepare(spark)
    return archive_members(read_table(spark, data_dir, "trip_csv_rows"))


def trip_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every CSV line as the 13 typed trip columns; unparseable times become NULL."""
    return common.typed_lines(spark, data_dir).select(*_LINE_COLUMNS)


def trip_validity_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid trip lines, repeats kept."""
    return common.valid_lines(spark, data_dir).select(*_LINE_COLUMNS)


def trip_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """One valid line per file month and ride id."""
    batches = common.monthly_batches(spark, data_dir)
    return batches.select(
        F.format_string("%04d-%02d", "file_year", "file_month").alias("file_month"),
        *_LINE_COLUMNS)


def stg_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored trips with their duration in whole seconds."""
    trips = trip_ops.with_duration(common.stored_trips(spark, data_dir))
    return trips.select(*TRIP_COLUMNS, "duration_seconds")


def trip_month_spill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file month, cleaned trips that started before or after the file's month."""
    return trip_ops.month_spill(common.monthly_batches(spark, data_dir))


def trip_cross_file_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides in more than one monthly file, and whether the copies disagree."""
    return trip_ops.cross_file_duplicates(common.monthly_batches(spark, data_dir))


def trip_reject_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip line the ingest does not load, with the first reason it fails.

    The quarantine is written beside the lake, one partition per file month,
    and read back.
    """
    prepare(spark)
    lines = typed_trip_lines(read_table(spark, data_dir, "trip_csv_rows"), csv_only=False)
    root = f"{work_area(spark, 'lake')}/quarantine"
    lake.write_quarantine(trip_ops.reject_reasons(lines), root)
    return spark.read.parquet(root).select("member", "line_no", "ride_id", "reason")
