"""Trip archives and CSV lines as typed trip rows.

Trip history arrives as monthly zip archives of CSV files. The landed line
table holds one row per line of each archive member, its 13 CSV fields still
text (coordinates already numeric), identified by ``(member, line_no)``. The
same typing applies to CSV files read directly with ``read_trip_csv``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velodata.functions.columns import file_month_number, file_year, strict_trip_time, with_computed
from velodata.schema import TRIP_COLUMNS, TRIP_CSV_DDL


def csv_members(lines: DataFrame) -> DataFrame:
    """Lines of archive members whose path ends in '.csv', compared case-sensitively.

    Read-me text members are dropped; resource-fork members such as
    '__MACOSX/._x.csv' end in '.csv' and are kept, so their junk lines fail typing.
    """
    return lines.where(F.col("member").endswith(".csv"))


def archive_members(lines: DataFrame) -> DataFrame:
    """The CSV members the ingest reads, with the file month and every line counted."""
    return (csv_members(lines)
            .groupBy("archive", "member")
            .agg(F.count(F.lit(1)).alias("lines"))
            .select("archive", "member",
                    file_year(F.col("archive")).alias("file_year"),
                    file_month_number(F.col("archive")).alias("file_month"),
                    "lines"))


def type_trip_fields(df: DataFrame) -> DataFrame:
    """Type the two trip times strictly; other text is copied unchanged."""
    return with_computed(df, {"started_at": strict_trip_time(F.col("started_at")),
                              "ended_at": strict_trip_time(F.col("ended_at"))})


def typed_trip_lines(lines: DataFrame, csv_only: bool = True) -> DataFrame:
    """Every line of a CSV member as the 13 typed trip columns, none dropped or merged.

    Adds ``file_year`` and ``file_month`` from the archive name: the month of
    the file, which is what partitions the lake, never the month of the ride.
    With ``csv_only=False`` lines of other members are kept too, flagged by
    ``is_csv``, for reporting what the ingest skips.
    """
    source = csv_members(lines) if csv_only else lines
    typed = type_trip_fields(source)
    extra = [] if csv_only else [F.col("member").endswith(".csv").alias("is_csv")]
    return typed.select(
        "archive", "member", "line_no",
        file_year(F.col("archive")).alias("file_year"),
        file_month_number(F.col("archive")).alias("file_month"),
        *TRIP_COLUMNS, *extra,
    )


def read_trip_csv(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read trip CSV files by position with the fixed 13-column schema.

    Headers are skipped, nothing is inferred and ids stay text; times keep
    their text until ``type_trip_fields`` parses them strictly.
    """
    raw = (spark.read.schema(TRIP_CSV_DDL)
           .option("header", True)
           .option("mode", "PERMISSIVE")
           .csv(paths))
    return type_trip_fields(raw).select(*TRIP_COLUMNS)
