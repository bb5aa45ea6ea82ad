"""Keyed station status messages: decoding, typing and quarantine.

Each message carries one station status record as JSON. Records are parsed
into variants, so that a field that is absent can be told from one that is
an explicit null, and numbers and booleans can both serve as flags.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velodata.functions.columns import is_json_object_text, truthy_flag, variant_field, whole_json, with_computed
from velodata.schema import STATUS_COUNTS, STATUS_FLAGS


#: Report times in epoch seconds that a timestamp, 64 bits of microseconds, can hold.
REPORT_TIMES = (-(1 << 63) // 1_000_000 + 1, (1 << 63) // 1_000_000 - 1)


def decode_messages(messages: DataFrame) -> DataFrame:
    """Messages with a value, redeliveries included, parsed.

    ``parsed`` is true when the value is a JSON object; ``station_id`` and
    ``last_reported`` come from it (NULL when absent, null or unparsed). The
    variant ``record`` is kept for typing.
    """
    v = whole_json(F.col("value"))
    with_v = with_computed(messages.where(F.col("value").isNotNull()), {"_v": v})
    parsed = is_json_object_text(F.col("value"), F.col("_v"))
    record = F.when(parsed, F.col("_v"))
    return with_v.select(
        "topic", "partition", "offset", "key", "value", "arrived_at",
        parsed.alias("parsed"), record.alias("record"),
        F.try_variant_get(record, "$.station_id", "string").alias("station_id"),
        F.try_variant_get(record, "$.last_reported", "bigint").alias("last_reported"))


def _field(name: str) -> Column:
    return F.col(f"_f_{name}")


def with_fields(decoded: DataFrame) -> DataFrame:
    """Extract each count and flag field once, as a variant (NULL when absent)."""
    return with_computed(decoded, {f"_f_{c}": variant_field(F.col("record"), c)
                                   for c in [*STATUS_COUNTS, *STATUS_FLAGS]})


def _count(name: str) -> Column:
    """A count: 0 when absent, NULL when an explicit null or not a number."""
    field = _field(name)
    return (F.when(field.isNull(), F.lit(0))
            .when(F.is_variant_null(field), F.lit(None).cast("int"))
            .otherwise(F.try_variant_get(field, "$", "int")))


def _flag(name: str) -> Column:
    return truthy_flag(_field(name))


def _bad_count() -> Column:
    bad = [_field(c).isNotNull() & _count(c).isNull() for c in STATUS_COUNTS]
    out = bad[0]
    for b in bad[1:]:
        out = out | b
    return out


def unusable_reason() -> Column:
    """Why a decoded message (with its fields extracted) cannot become a snapshot, or NULL."""
    return (F.when(~F.col("parsed"), F.lit("unparseable"))
            .when(F.col("station_id").isNull(), F.lit("missing_station_id"))
            .when(F.col("last_reported").isNull(), F.lit("missing_last_reported"))
            .when(_bad_count(), F.lit("null_count"))
            .when(~F.col("last_reported").between(*REPORT_TIMES), F.lit("impossible_last_reported")))


def quarantine(decoded: DataFrame) -> DataFrame:
    """Messages with a value that cannot become snapshots, with the first reason."""
    return (with_fields(decoded).withColumn("reason", unusable_reason())
            .where(F.col("reason").isNotNull())
            .select("partition", "offset", "reason"))


def normalize(decoded: DataFrame) -> DataFrame:
    """Usable records typed: absent counts 0, flags coerced, ``observed_at`` from the report epoch."""
    fields = with_fields(decoded)
    usable = fields.where(unusable_reason().isNull())
    return usable.select(
        "partition", "offset", "station_id", "last_reported",
        # Filters may be reordered, so the conversion itself must not fail on what they drop.
        F.timestamp_seconds(F.when(F.col("last_reported").between(*REPORT_TIMES), F.col("last_reported")))
        .alias("observed_at"),
        *[_count(c).alias(c) for c in STATUS_COUNTS],
        *[_flag(c).alias(c) for c in STATUS_FLAGS],
        "arrived_at")
