"""Outbound destinations: Kafka topics, channel folders and append logs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyforge.sinks.tables import write_batch


def kafka_sink_options(bootstrap_servers: str, client_id: str | None = None, acks: str = "all", extra: dict | None = None) -> dict[str, str]:
    """Options for ``df.write.format("kafka")``; ``acks=all`` so sends are not lost silently."""
    if not bootstrap_servers:
        raise ValueError("bootstrap_servers is required")
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "kafka.acks": acks,
        "kafka.compression.type": "snappy",
        "kafka.linger.ms": "100",
    }
    if client_id:
        opts["kafka.client.id"] = client_id
    opts.update({k: str(v) for k, v in (extra or {}).items()})
    return opts


def write_kafka(rows: DataFrame, options: dict[str, str]) -> None:
    """Send (topic, key, value) rows with Spark's Kafka sink; needs the connector."""
    out = rows.select("topic", F.col("key").cast("binary"), F.col("value").cast("binary"))
    out.write.format("kafka").options(**options).save()


def kafka_writer(options: dict[str, str]) -> Callable[[DataFrame, int], None]:
    """:func:`write_kafka` as the ``send`` of a streaming job."""
    return lambda rows, batch_id: write_kafka(rows, options)


def write_channels(rows: DataFrame, root: str, batch_id: int) -> str:
    """One folder per channel value (``channel=<name>``) in the batch's attempt
    folder; a replayed batch supersedes its earlier attempt."""
    return write_batch(rows, root, batch_id, partition_by=["channel"])


def append_log(rows: DataFrame, root: str, batch_id: int) -> str:
    """Append entries to a log table, one attempt folder per batch."""
    return write_batch(rows, root, batch_id)
