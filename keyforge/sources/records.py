"""Broker record sources.

A record stream has the column layout of Spark's Kafka source (the *envelope*):
``key binary, value binary, topic string, partition int, offset long,
timestamp timestamp, timestampType int``. The same transforms run on a live
Kafka subscription and on records archived as Parquet, which is how backfills,
replays and tests feed the jobs.
"""

from __future__ import annotations

import json
import os
import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)
RECORD_COLUMNS = [f.name for f in RECORD_SCHEMA.fields]

# The event topics the keyed ingest subscribes to, and the pattern naming their family.
EVENT_TOPICS = (
    "event-stream-web",
    "event-stream-app",
    "event-stream-partner",
    "event-stream-batch",
)
EVENT_TOPIC_PATTERN = "event-stream-.*"


@dataclass(frozen=True)
class ScramLogin:
    """SASL/SCRAM credentials for a secured broker."""

    username: str
    password: str
    mechanism: str = "SCRAM-SHA-512"
    protocol: str = "SASL_SSL"

    def __repr__(self) -> str:  # keep secrets out of logs
        return f"ScramLogin(username={self.username!r}, mechanism={self.mechanism!r})"


@dataclass(frozen=True)
class Subscription:
    """Which topics to read and where to start.

    Exactly one of ``topics`` and ``pattern``. ``pattern`` must match the whole
    topic name, as the broker client does. ``starting_offsets`` is
    ``"earliest"``, ``"latest"`` or a mapping ``{topic: {partition: offset}}``.
    """

    topics: tuple[str, ...] = ()
    pattern: str | None = None
    starting_offsets: str | dict = "earliest"
    extra: dict = field(default_factory=dict)

    def validate(self) -> "Subscription":
        if bool(self.topics) == bool(self.pattern):
            raise ValueError("give exactly one of topics and pattern")
        for t in self.topics:
            if not isinstance(t, str) or not t or "," in t:
                raise ValueError(f"invalid topic name {t!r}")
        if self.pattern:
            re.compile(self.pattern)
        so = self.starting_offsets
        if isinstance(so, str) and so not in ("earliest", "latest"):
            raise ValueError("starting_offsets must be earliest, latest or a mapping")
        if isinstance(so, dict):
            for topic, parts in so.items():
                for p, off in parts.items():
                    if int(off) < -2:
                        raise ValueError(f"invalid start offset {off} for {topic}/{p}")
        return self


def _jaas_quote(text: str) -> str:
    return '"' + text.replace("\\", "\\\\").replace('"', '\\"') + '"'


def kafka_source_options(
    bootstrap_servers: str,
    subscription: Subscription,
    login: ScramLogin | None = None,
    metadata_max_age_ms: int = 5000,
) -> dict[str, str]:
    """Options for ``spark.readStream.format("kafka")``.

    Offsets are tracked in the query checkpoint, so no consumer group, key or
    value deserializer and no auto-commit are passed (Spark rejects them).
    """
    if not bootstrap_servers:
        raise ValueError("bootstrap_servers is required")
    sub = subscription.validate()
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "kafka.metadata.max.age.ms": str(metadata_max_age_ms),
        "failOnDataLoss": "true",
    }
    if sub.topics:
        opts["subscribe"] = ",".join(sub.topics)
    else:
        opts["subscribePattern"] = sub.pattern
    so = sub.starting_offsets
    opts["startingOffsets"] = so if isinstance(so, str) else json.dumps(
        {t: {str(p): int(o) for p, o in parts.items()} for t, parts in so.items()}
    )
    if login is not None:
        opts["kafka.security.protocol"] = login.protocol
        opts["kafka.sasl.mechanism"] = login.mechanism
        opts["kafka.sasl.jaas.config"] = (
            "org.apache.kafka.common.security.scram.ScramLoginModule required "
            f"username={_jaas_quote(login.username)} password={_jaas_quote(login.password)};"
        )
    opts.update({k: str(v) for k, v in sub.extra.items()})
    return opts


def read_kafka_stream(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """Subscribe to Kafka; needs the Spark Kafka connector on the classpath."""
    return spark.readStream.format("kafka").options(**options).load().select(*RECORD_COLUMNS)


def select_topics(records: DataFrame, subscription: Subscription) -> DataFrame:
    """Keep the records a subscription selects (whole-name pattern match)."""
    sub = subscription.validate()
    if sub.topics:
        return records.filter(F.col("topic").isin(list(sub.topics)))
    return records.filter(F.col("topic").rlike(f"^(?:{sub.pattern})$"))


def exact_file_glob(path: str) -> str:
    """A glob matching exactly one local file, since the file stream source
    needs a folder or a glob, not a file path."""
    head, name = os.path.split(path)
    return os.path.join(head, f"[{name[0]}]{name[1:]}")


def read_archived_records(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of records archived as Parquet (a file or a folder)."""
    return spark.read.schema(RECORD_SCHEMA).parquet(path)


def read_archived_stream(
    spark: SparkSession,
    path: str,
    subscription: Subscription | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream records archived as Parquet files, oldest files first.

    Each file is read once per checkpoint. A numeric ``starting_offsets``
    mapping filters each topic-partition from its start offset.
    """
    reader = spark.readStream.schema(RECORD_SCHEMA).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if os.path.isfile(path):
        path = exact_file_glob(path)
    records = reader.parquet(path)
    if subscription is None:
        return records
    records = select_topics(records, subscription)
    so = subscription.starting_offsets
    if isinstance(so, dict):
        cond = F.lit(False)
        for topic, parts in so.items():
            for p, off in parts.items():
                start = F.lit(int(off))
                cond = cond | (
                    (F.col("topic") == topic)
                    & (F.col("partition") == int(p))
                    & ((start < 0) | (F.col("offset") >= start))
                )
        records = records.filter(cond)
    return records
