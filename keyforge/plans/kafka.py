"""Jobs that read from Kafka, and write back to it.

They need Spark's Kafka connector on the classpath. ``max_records`` limits a
micro-batch, also the first one after a long stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from keyforge.settings import apply_session_settings
from keyforge.sinks.outbound import kafka_sink_options, kafka_writer
from keyforge.sources.records import ScramLogin, Subscription, kafka_source_options, read_kafka_stream
from keyforge.streaming import jobs
from keyforge.streaming.keyed_ingest import KeyWriter

INTERVAL = "500 milliseconds"
MAX_RECORDS = 1_000_000


def subscribe(
    spark: SparkSession, servers: str, subscription: Subscription, login: ScramLogin | None = None, max_records: int = MAX_RECORDS
) -> DataFrame:
    """The record stream of a subscription."""
    apply_session_settings(spark)
    options = kafka_source_options(servers, subscription, login)
    return read_kafka_stream(spark, {"maxOffsetsPerTrigger": str(max_records)} | options)


def topics_to_keyed_table(
    spark: SparkSession,
    servers: str,
    subscription: Subscription,
    out: str,
    login: ScramLogin | None = None,
    key_writer: KeyWriter | None = None,
    max_records: int = MAX_RECORDS,
    interval: str | None = INTERVAL,
) -> StreamingQuery:
    """Keep the latest value per key of the subscribed topics in ``out/keyed``."""
    return jobs.ingest_keys(subscribe(spark, servers, subscription, login, max_records), out, key_writer=key_writer, interval=interval)


def forward_to_topic(
    spark: SparkSession,
    servers: str,
    subscription: Subscription,
    out: str,
    out_topic: str,
    out_servers: str | None = None,
    login: ScramLogin | None = None,
    max_records: int = MAX_RECORDS,
    interval: str | None = INTERVAL,
) -> StreamingQuery:
    """Send accepted records on to ``out_topic``, at least once, on the same brokers or others."""
    send = kafka_writer(kafka_sink_options(out_servers or servers))
    return jobs.forward_records(subscribe(spark, servers, subscription, login, max_records), out, out_topic, send, interval)
