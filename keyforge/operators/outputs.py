"""Projections that shape records for outbound destinations.

Every destination is a projection followed by a writer (see ``keyforge.sinks``):
an append log, channels, an outbound topic, or forwarding of accepted records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyforge.functions import utf8_text
from keyforge.operators.records import parse_records


def epoch_millis_text(ts: Column) -> Column:
    """Whole milliseconds since 1970-01-01 UTC, truncated, as decimal text."""
    return F.floor(F.unix_micros(ts) / 1000).cast("long").cast("string")


def append_log_rows(records: DataFrame, stream: str, clock: Column | None = None) -> DataFrame:
    """Entries for an append log: the raw value text and a millisecond clock.

    The clock defaults to the record timestamp; null values are filtered.
    """
    clock = F.col("timestamp") if clock is None else clock
    return records.filter(F.col("value").isNotNull()).select(
        F.lit(stream).alias("stream"), utf8_text("value").alias("json_in"), epoch_millis_text(clock).alias("value_ts")
    )


def channel_rows(records: DataFrame, channel: Column | None = None) -> DataFrame:
    """Messages for pub/sub channels chosen per record (default: the topic)."""
    channel = F.col("topic") if channel is None else channel
    return records.filter(F.col("value").isNotNull()).select(
        channel.alias("channel"), utf8_text("value").alias("message")
    )


def outbound_rows(records: DataFrame, topic: str, key: Column | None = None) -> DataFrame:
    """Outbound broker records keyed by the record time in milliseconds; null values filtered."""
    key = epoch_millis_text(F.col("timestamp")) if key is None else key
    return records.filter(F.col("value").isNotNull()).select(
        F.lit(topic).alias("topic"), key.alias("key"), utf8_text("value").alias("value")
    )


def forward_split(records: DataFrame, out_topic: str, key_field: str = "id", value_field: str = "name"):
    """Split parsed records into (forwarded, rejected) frames.

    Forwarded rows: source identity, ``out_topic``, the payload key as the
    outbound key and the decoded value unchanged. Rejected rows carry a reason.
    """
    parsed = parse_records(records, key_field, value_field, keep=("topic", "partition", "offset"))
    fwd = parsed.filter(F.col("reason").isNull()).select(
        "topic",
        "partition",
        F.col("offset").alias("off"),
        F.lit(out_topic).alias("out_topic"),
        F.col("kv_key").alias("out_key"),
        F.col("value_text").alias("out_value"),
    )
    rej = parsed.filter(F.col("reason").isNotNull()).select(
        "topic", "partition", "offset", F.col("value_text").alias("value"), "reason"
    )
    return fwd, rej
