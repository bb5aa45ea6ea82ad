"""The trip table: rides by the month they started in, changed by one commit for each load.

A load writes all months that lose or gain a ride in one job, as a new version
under ``rides/``, and the Bloom filters of their ids under ``filters/``. The
last thing it writes is the next version of ``months/``, one row a month that
names the version holding it. Readers start there, so they see all of a load
or nothing, and a load that breaks off changes nothing.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from velodata.functions.joins import join_small
from velodata.operators.merge import CHANGE, marked_changes, without_replaced
from velodata.schema import TRIP_TABLE_SCHEMA
from velodata.session import materialized
from velodata.sinks import key_filters, versions

MONTH = "started_month"
MONTHS_SCHEMA = f"{MONTH} date, version string, blocks bigint"


def stored_months(spark: SparkSession, table: str) -> dict[date, Row]:
    """For each month with rides, the version that holds it and the blocks of its filter."""
    months = versions.latest(spark, f"{table}/months")
    return {} if months is None else {row[MONTH]: row for row in months.collect()}


def _read(spark: SparkSession, root: str, schema: str, months: Iterable[Row]) -> DataFrame:
    """The named months' rows below ``root``, with the month."""
    paths = [f"{root}/{row.version}/{MONTH}={row[MONTH]}" for row in months]
    if not paths:
        return spark.createDataFrame([], f"{schema}, {MONTH} date")
    return spark.read.schema(f"{schema}, {MONTH} date, v int").option("basePath", root).parquet(*paths).drop("v")


def read(spark: SparkSession, table: str) -> DataFrame:
    """The trips as the loads so far left them."""
    return _read(spark, f"{table}/rides", TRIP_TABLE_SCHEMA, stored_months(spark, table).values()).drop(MONTH)


def _found_months(rows: DataFrame) -> set[date]:
    return {row[MONTH] for row in rows.select(MONTH).distinct().collect()}


def _months_holding(spark: SparkSession, table: str, months: dict[date, Row], batch: DataFrame) -> set[date]:
    """The stored months that hold a ride of the batch.

    Of the stored rides, only the ids of months whose filter lets some ride of the batch pass are read.
    """
    if not months:
        return set()
    filters = _read(spark, f"{table}/filters", key_filters.FILTER_SCHEMA, months.values())
    maybe = materialized(key_filters.passing(filters, MONTH, batch, "ride_id", {m.blocks for m in months.values()}))
    stored = _read(spark, f"{table}/rides", TRIP_TABLE_SCHEMA, [months[m] for m in sorted(_found_months(maybe))])
    return _found_months(join_small(stored.select("ride_id", MONTH), maybe, ["ride_id", MONTH], "left_semi"))


def _write_filters(spark: SparkSession, table: str, version: str) -> list[tuple[date, str, int]]:
    """Write the filters of the months in a new version of the rides; returns their rows for ``months/``."""
    rides = spark.read.schema(f"{TRIP_TABLE_SCHEMA}, {MONTH} date").parquet(f"{table}/rides/{version}")
    blocks = {row[MONTH]: key_filters.blocks_for(row["count"]) for row in rides.groupBy(MONTH).count().collect()}
    sizes = spark.createDataFrame(list(blocks.items()), f"{MONTH} date, blocks bigint")
    filters = key_filters.build(rides.join(F.broadcast(sizes), MONTH), MONTH, "ride_id")
    filters.write.mode("overwrite").partitionBy(MONTH).parquet(f"{table}/filters/{version}")
    return [(month, version, n) for month, n in blocks.items()]


def replace_rides(spark: SparkSession, batch: DataFrame, table: str) -> dict[str, int]:
    """Replace the stored rides that ``batch`` holds, add the rest, and count both.

    ``batch`` has one row per ride id and is read several times, so it should
    be a stored table. The counts are taken by the tasks that write the rides.
    """
    months = stored_months(spark, table)
    batch = batch.withColumn(MONTH, F.trunc(F.to_date("started_at"), "month"))
    changed = _found_months(batch) | _months_holding(spark, table, months, batch)
    if not changed:
        return {"replaced": 0, "loaded": 0}
    stored = _read(spark, f"{table}/rides", TRIP_TABLE_SCHEMA, [months[m] for m in sorted(changed & months.keys())])
    counts = Observation()
    # Counting behind the last shuffle keeps the counts right when a lost executor's shuffle output is made again.
    marked = marked_changes(stored, batch, ["ride_id"]).hint("rebalance", F.col(MONTH)).observe(
        counts, *[F.count_if(F.col(CHANGE) == change).alias(change) for change in ("replaced", "loaded")])
    path = versions.write_next(spark, without_replaced(marked), f"{table}/rides", [MONTH])
    rows = [tuple(row) for month, row in months.items() if month not in changed]
    rows += _write_filters(spark, table, path.rsplit("/", 1)[1])
    versions.write_next(spark, spark.createDataFrame(rows, MONTHS_SCHEMA).coalesce(1), f"{table}/months")
    return {change: int(n) for change, n in counts.get.items()}
