"""Column expressions used across the operators; all are Spark built-ins."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velodata.schema import TRIP_TIME_FORMAT

# Exactly yyyy-MM-dd HH:mm:ss.SSS: a parser alone also accepts other forms.
_TRIP_TIME_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}\z"


def with_computed(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add (or replace) columns whose values are computed exactly once per row.

    Catalyst pushes a filter below the projection that defines the columns it
    reads, substituting their definitions; an expensive parse then runs again
    in the filter, and before any repartition that was meant to spread it.
    Producing the columns from a one-row generator keeps later filters above
    the computation.
    """
    kept = [c for c in df.columns if c not in columns]
    packed = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select(*kept, F.inline(F.array(packed)))


def strict_trip_time(text: Column, fmt: str = TRIP_TIME_FORMAT) -> Column:
    """Parse a zone-less trip time strictly; any other text gives NULL.

    The value is read as UTC wall-clock and kept zone-less, so the session
    must run in UTC (see ``velodata.session.prepare``). For the standard
    format the text must have exactly its shape, and a cast, much faster than
    a parser for any format, does the rest. Another ``fmt`` (say, with an
    optional fraction) is left to the parser alone.
    """
    if fmt == TRIP_TIME_FORMAT:
        return F.when(text.rlike(_TRIP_TIME_SHAPE), text.try_cast("timestamp_ntz"))
    return F.try_to_timestamp(text, F.lit(fmt)).cast("timestamp_ntz")


def hour_ntz(ts: Column) -> Column:
    """Truncate a zone-less time to its hour, keeping it zone-less."""
    return F.date_trunc("hour", ts).cast("timestamp_ntz")


def as_utc_wall_clock(ts: Column) -> Column:
    """A UTC instant as a zone-less value showing its UTC wall-clock time."""
    return ts.cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Exact seconds from start to end, fraction kept, as a double."""
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(1_000_000.0)


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Seconds from start to end rounded half away from zero (2.5 s gives 3)."""
    return F.round(seconds_between(start, end), 0).cast("int")


def file_year(archive: Column) -> Column:
    """Year of an archive named ``YYYYMM-...``."""
    return F.substring(archive, 1, 4).try_cast("int")


def file_month_number(archive: Column) -> Column:
    """Month of an archive named ``YYYYMM-...``."""
    return F.substring(archive, 5, 2).try_cast("int")


def month_label(year: Column, month: Column) -> Column:
    """'YYYY-MM' text of a year and month."""
    return F.format_string("%04d-%02d", year, month)


def differs(left: list[Column], right: list[Column]) -> Column:
    """True when any pair differs, NULL equal to NULL."""
    return ~reduce(lambda a, b: a & b, [l.eqNullSafe(r) for l, r in zip(left, right)])


def iso_utc_text(ts: Column) -> Column:
    """ISO-8601 UTC text: seconds, then microseconds only when non-zero, then +00:00."""
    micros = F.unix_micros(ts) % 1_000_000
    base = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    frac = F.when(micros != 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))).otherwise("")
    return F.concat(base, frac, F.lit("+00:00"))


def variant_field(v: Column, name: str) -> Column:
    """A field of a variant object as a variant; NULL when absent."""
    return F.try_variant_get(v, f"$.{name}", "variant")


def truthy_flag(field: Column) -> Column:
    """A flag held as a variant, as boolean: true only for JSON true or a non-zero number."""
    kind = F.schema_of_variant(field)
    is_number = kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
    return (F.when(kind == "BOOLEAN", F.try_variant_get(field, "$", "boolean"))
            .when(is_number, F.try_variant_get(field, "$", "double") != 0)
            .otherwise(F.lit(False)))


def whole_json(text: Column) -> Column:
    """The JSON value of a text as a variant; NULL when the text holds anything else besides it.

    The parser stops after the first value, so the text is parsed as the
    element of an array, which whatever follows the value then breaks or makes
    longer than one element.
    """
    parsed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    # Within an array's transform the parsed value has a name, so the text is parsed once.
    only = F.transform(F.array(parsed), lambda values: F.when(
        F.try_variant_get(values, "$[1]", "variant").isNull(), F.try_variant_get(values, "$[0]", "variant")))
    return F.get(only, F.lit(0))


def is_json_object_text(text: Column, parsed: Column) -> Column:
    """True when text parsed as JSON and its value is an object."""
    return parsed.isNotNull() & text.rlike(r"^\s*\{") & F.rtrim(text, F.lit(" \t\r\n")).endswith("}")
