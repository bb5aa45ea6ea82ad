"""Bike-share operations analytics on Spark.

Trip archives become a cleaned, deduplicated trip table and an hourly station
demand mart with weather; station feeds become a type-2 station history; live
status polls and messages become change events and deduplicated snapshots; an
outbox of task events is routed and marked as the broker acknowledges it.

Every operator is a ``DataFrame -> DataFrame`` function; readers and writers sit
at the edge (``sources``, ``sinks``), whole jobs in ``plans``, and streaming
queries in ``streaming`` reuse the batch operators.
"""

__version__ = "0.1.0"
