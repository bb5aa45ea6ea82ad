"""The station history kept current by a stream of station information fetches.

Each micro-batch applies the fetches it holds, in the order they were made,
to the stored history: one merge for the batch, however many fetches landed
together. The history, and how many versions each fetch opened and closed,
are written under the batch's id, the history last. A batch replayed after a
restart starts from the state before it, and a fetch that lands again is
recognised by its id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from velodata.operators.quality import enforced, station_rules
from velodata.operators.stations import VERSION_COLUMNS, extend_history
from velodata.session import materialized
from velodata.sinks import batch_state, files
from velodata.sources.station_feed import parsed_fetches, station_records


def refresh_batch(payloads: DataFrame, batch_id: int, state: str) -> None:
    """Apply the fetches of one batch that were not applied before."""
    spark = payloads.sparkSession
    history = batch_state.before(spark, f"{state}/history", batch_id)
    if history is not None:
        applied = spark.read.parquet(f"{state}/fetches").where(F.col("batch_id") < batch_id).select("fetch_id")
        payloads = payloads.join(applied, "fetch_id", "left_anti")
    payloads = materialized(payloads.dropDuplicates(["fetch_id"]))
    merged = materialized(enforced(extend_history(history, station_records(payloads)), station_rules()))
    opened = merged.groupBy(F.col("opened_by").alias("fetch_id")).agg(
        F.count(F.lit(1)).alias("opened"), F.count_if("replaces").alias("closed"))
    (parsed_fetches(payloads).where("ok").select("fetch_id", "fetched_at").join(opened, "fetch_id", "left")
     .fillna(0, ["opened", "closed"]).write.mode("overwrite").parquet(f"{state}/fetches/batch_id={batch_id}"))
    batch_state.write(merged, f"{state}/history", batch_id)


def start_station_refresh(payloads: DataFrame, state: str, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Start applying a stream of station information fetches."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        refresh_batch(batch, batch_id, state)

    return (payloads.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "1 minute"})).start())


def read_history(spark: SparkSession, state: str) -> DataFrame | None:
    """All station versions so far, or None before the first batch."""
    stored = batch_state.latest(spark, f"{state}/history")
    return None if stored is None else stored.select(*VERSION_COLUMNS)


def fetch_report(spark: SparkSession, state: str) -> DataFrame | None:
    """Versions opened and closed by each applied fetch."""
    path = f"{state}/fetches"
    return spark.read.parquet(path) if files.exists(spark, path) else None
