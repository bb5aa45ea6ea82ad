"""Keyed message sinks: Kafka when brokers are configured, else Parquet files of messages."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_messages(messages: DataFrame, path: str | None = None,
                   kafka_options: dict[str, str] | None = None) -> None:
    """Write (topic, key, value) messages.

    With ``kafka_options`` (at least ``kafka.bootstrap.servers``) each row goes
    to its ``topic``, keyed, so one station's messages stay in one partition.
    Otherwise the messages are appended as Parquet under ``path``.
    """
    out = messages.select("topic", "key", "value", *[c for c in messages.columns
                                                     if c not in ("topic", "key", "value")])
    if kafka_options:
        (out.select("topic", "key", "value").write.format("kafka")
         .options(**kafka_options).save())
        return
    if path is None:
        raise ValueError("a path or Kafka options are needed")
    out.write.mode("append").parquet(path)
