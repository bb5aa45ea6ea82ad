"""Joins against a side that is small only when checked to be."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velodata.session import materialized

# Largest side, in rows and in bytes of its values written as JSON, that is broadcast to every executor.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 256 << 20


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner",
               max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join ``big`` to ``small``, broadcasting ``small`` only after measuring it.

    Lookup tables such as hourly weather or a topic map stay small by nature,
    but nothing enforces that. One cheap job counts the rows and bytes of the
    small side; past ``max_rows`` or :data:`BROADCAST_MAX_BYTES` the join is left
    to the planner, which shuffles both sides.
    """
    rows, size = small.agg(F.count(F.lit(1)), F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()
    if rows <= max_rows and (size or 0) <= BROADCAST_MAX_BYTES:
        small = F.broadcast(small)
    return big.join(small, on, how)


def join_computed(big: DataFrame, small: DataFrame, on, how: str = "inner",
                  max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``join_small`` for a side that takes work to compute: it is stored first, so counting does not repeat the work."""
    return join_small(big, materialized(small), on, how, max_rows)
