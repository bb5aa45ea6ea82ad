"""Data-quality checks: each returns violation counts per rule, zero meaning pass.

Files enforce no constraints, so the jobs run these before writing and stop
when a rule fails (``require_passing``), or have the writing tasks themselves
stop at a row that breaks a rule (``enforced``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velodata.schema import TASK_ACTIONS

OUTBOX_REQUIRED = ["id", "aggregate_type", "aggregate_id", "event_type", "payload", "created_at"]


class ConstraintViolation(RuntimeError):
    """Raised when a check finds violations before a write."""


def null_counts(df: DataFrame, model: str, columns: list[str]) -> DataFrame:
    """(model, column_name, failures): NULLs per column, in one pass over ``df``."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
    return counts.selectExpr(f"'{model}' AS model", f"stack({len(columns)}, {pairs}) AS (column_name, failures)")


def repeated_values(df: DataFrame, model: str, column: str, as_text: Column | None = None) -> DataFrame:
    """(model, column_name, value, occurrences) for each non-NULL value found more than once."""
    value = as_text if as_text is not None else F.col(column).cast("string")
    return (df.where(F.col(column).isNotNull())
            .groupBy(value.alias("value")).agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1)
            .select(F.lit(model).alias("model"), F.lit(column).alias("column_name"), "value", "occurrences"))


def unaccepted_values(df: DataFrame, column: str, accepted: list[str]) -> DataFrame:
    """(column_name, value, rows) for each non-NULL value outside ``accepted``; text is exact."""
    return (df.where(F.col(column).isNotNull() & ~F.col(column).isin(*accepted))
            .groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(column).alias("column_name"), "value", "rows"))


def rule(name: str, df: DataFrame, violation: Column) -> DataFrame:
    """(rule, violations): rows of ``df`` for which ``violation`` holds."""
    return df.agg(F.count_if(F.coalesce(violation, F.lit(False))).alias("violations")).select(
        F.lit(name).alias("rule"), "violations")


def key_repeats(name: str, df: DataFrame, key: list[str]) -> DataFrame:
    """(rule, violations): rows whose key occurs more than once."""
    counted = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
    return counted.agg(F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0))
                       .cast("bigint").alias("violations")).select(F.lit(name).alias("rule"), "violations")


def extra_open_versions(name: str, versions: DataFrame) -> DataFrame:
    """(rule, violations): open versions beyond the first per station."""
    opened = versions.where(F.col("valid_to").isNull()).groupBy("station_id").agg(F.count(F.lit(1)).alias("_n"))
    return opened.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("violations")).select(
        F.lit(name).alias("rule"), "violations")


def task_rules() -> dict[str, Column]:
    """What no stored rebalancing task may be, by rule."""
    return {"tasks_action_domain": ~F.coalesce(F.col("action").isin(*TASK_ACTIONS), F.lit(False)),
            "tasks_bike_count_positive": ~F.coalesce(F.col("bike_count") > 0, F.lit(False)),
            "tasks_station_not_null": F.col("station_id").isNull()}


def outbox_rules() -> dict[str, Column]:
    return {"outbox_required_not_null": F.greatest(*[F.col(c).isNull() for c in OUTBOX_REQUIRED])}


def station_range_rule() -> dict[str, Column]:
    return {"stations_valid_range": F.col("valid_to") <= F.col("valid_from")}


def station_rules() -> dict[str, Column]:
    """What no station version may be: closed before it began, or open beside another open one."""
    open_versions = F.count_if(F.col("valid_to").isNull()).over(Window.partitionBy("station_id"))
    return station_range_rule() | {"stations_one_open": open_versions > 1}


def repeated_key_rule(name: str, key: list[str]) -> dict[str, Column]:
    return {name: F.count(F.lit(1)).over(Window.partitionBy(*key)) > 1}


def enforced(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """``df`` as it is, but a row that breaks a rule fails the job that writes it, naming the rule.

    The check rides on the write, so it costs no second pass, and Spark never
    commits the files of a failed write.
    """
    broken = F.coalesce(*[F.when(violation, F.lit(name)) for name, violation in rules.items()])
    column = df.columns[0]
    stop = F.raise_error(F.concat(F.lit("rule broken by a row to write: "), broken))
    return df.withColumn(column, F.when(broken.isNull(), F.col(column)).otherwise(stop))


def first_per_key(requests: DataFrame) -> DataFrame:
    """The first request per non-NULL idempotency key by (received_at, request_id), unvalidated."""
    columns = requests.columns
    first = F.min_by(F.struct(*columns), F.struct("received_at", "request_id"))
    return (requests.where(F.col("idempotency_key").isNotNull())
            .groupBy("idempotency_key").agg(first.alias("_f"))
            .select(*[F.col(f"_f.{c}").alias(c) for c in columns]))


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def require_passing(results: DataFrame, count_column: str, label_columns: list[str]) -> None:
    """Raise ``ConstraintViolation`` when any check fails, naming the first twenty failures."""
    failing = results.where(F.col(count_column) > 0)
    shown = failing.limit(20).collect()
    if shown:
        detail = "; ".join(f"{'/'.join(str(r[c]) for c in label_columns)}: {r[count_column]}" for r in shown)
        raise ConstraintViolation(f"{failing.count()} failing checks: {detail}")
