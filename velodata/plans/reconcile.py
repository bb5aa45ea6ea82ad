"""Jobs that hold trips, station stock and rebalancing tasks against each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velodata.operators import moves, reconcile
from velodata.operators import stations as st
from velodata.operators import task_status as ts
from velodata.operators import tasks
from velodata.operators.demand import hourly_flow
from velodata.plans import common
from velodata.plans.snapshots import ARCHIVE_END, snapshots
from velodata.plans.stations import history
from velodata.session import materialized, prepare, work_area
from velodata.sinks import versions
from velodata.sources.tables import read_table

# The hours that the status feed covers whole, and the quarter that typical demand is taken from.
FIRST_HOUR, HOURS = "2024-03-28 16:00:00", 3
QUARTER = ("2024-01-01 00:00:00", "2024-04-01 00:00:00", 13)


def update_task_table(spark: SparkSession, new_tasks: DataFrame, events: DataFrame, store: str) -> None:
    """Store the tasks as their status reports leave them, and the reports that changed nothing with a reason.

    The state is derived from the whole report log, so late, repeated and
    replayed reports all lead to the same table.
    """
    versions.write_next(spark, ts.task_states(new_tasks, events), f"{store}/tasks")
    ts.unusable_events(new_tasks, events).write.mode("overwrite").parquet(f"{store}/unusable_events")


def _states(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return ts.task_states(tasks.intake(read_table(spark, data_dir, "task_requests")),
                          read_table(spark, data_dir, "task_status_events"))


def rebalance_task_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rebalancing task with its current status, from the stored task table."""
    prepare(spark)
    store = work_area(spark, "task-status")
    update_task_table(spark, tasks.intake(read_table(spark, data_dir, "task_requests")),
                      read_table(spark, data_dir, "task_status_events"), store)
    return versions.latest(spark, f"{store}/tasks")


def station_bike_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bikes per station and hour that neither trips nor crews account for."""
    return reconcile.bike_balance(snapshots(spark, data_dir), st.current(history(spark, data_dir)),
                                  common.stored_trips(spark, data_dir), ts.completed(_states(spark, data_dir)),
                                  FIRST_HOUR, HOURS)


def lost_ride_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides each station probably lost for want of a bike or of a free dock."""
    return reconcile.lost_rides(snapshots(spark, data_dir), st.current(history(spark, data_dir)),
                                common.stored_trips(spark, data_dir), FIRST_HOUR, HOURS, *QUARTER)


def effect_by_action(effects: DataFrame) -> DataFrame:
    """Mean change in net flow after pickups and after dropoffs."""
    return effects.groupBy("action").agg(F.count("flow_change").alias("tasks"),
                                         F.avg("flow_change").alias("mean_flow_change"))


def trip_rebalancing_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net trip flow a day before and after each completed task; the means per action are stored beside it."""
    out = work_area(spark, "rebalancing-effect")
    reconcile.rebalancing_effect(ts.completed(_states(spark, data_dir)), history(spark, data_dir),
                                 common.stored_trips(spark, data_dir), QUARTER[1]).write.parquet(f"{out}/tasks")
    effects = spark.read.parquet(f"{out}/tasks")
    effect_by_action(effects).write.parquet(f"{out}/by_action")
    return effects


def rebalance_move_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bikes that crews move in the hour after the archive ends, in the order of their stops."""
    needs = moves.station_needs(snapshots(spark, data_dir), st.current(history(spark, data_dir)),
                                hourly_flow(common.stored_trips(spark, data_dir)), ARCHIVE_END, QUARTER[0])
    return moves.plan_moves(materialized(needs))
