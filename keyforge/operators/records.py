"""Record-level transforms over the broker record envelope.

All of them are narrow (no shuffle) unless they deduplicate redelivered copies
or aggregate. A redelivered copy repeats (topic, partition, offset) with equal
columns; deduplication projects to the needed columns first, so the shuffle
carries only those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyforge.functions import json_type, render_text, utf8_text, with_payload
from keyforge.functions.payload import parse_once
from keyforge.settings import ensure_json_settings

IDENTITY = ["topic", "partition", "offset"]


def decode_records(records: DataFrame) -> DataFrame:
    """Key and value as UTF-8 text (invalid bytes as U+FFFD), with topic and position."""
    return records.select(
        "topic",
        "partition",
        F.col("offset").alias("off"),
        utf8_text("key").alias("key"),
        utf8_text("value").alias("value"),
    )


def parse_records(
    records: DataFrame,
    key_field: str = "id",
    value_field: str = "name",
    render: str = "json",
    keep: tuple[str, ...] = ("topic", "partition", "offset", "timestamp"),
    partitions: int | None = None,
) -> DataFrame:
    """Columns ``keep`` plus ``value_text``, ``kv_key``, ``kv_value`` and ``reason``.

    ``partitions`` spreads the records over that many tasks before they are
    parsed, for sources with fewer splits than the cluster has cores.
    """
    needed = records.select(*keep, "value")
    decoded = (needed.repartition(partitions) if partitions else needed).select(*keep, utf8_text("value").alias("value_text"))
    return with_payload(decoded, "value_text", key_field, value_field, render)


def accepted_records(
    records: DataFrame,
    key_field: str = "id",
    value_field: str = "name",
    render: str = "json",
    keep: tuple[str, ...] = ("topic", "partition", "offset", "timestamp"),
) -> DataFrame:
    """Accepted records only: ``keep`` columns plus ``kv_key`` and ``kv_value``."""
    parsed = parse_records(records, key_field, value_field, render, keep)
    return parsed.filter(F.col("reason").isNull()).select(*keep, "kv_key", "kv_value")


def extract_key_value(records: DataFrame, key_field: str = "id", value_field: str = "name") -> DataFrame:
    """One row per record: the payload's key and value members as JSON text, or nulls."""
    parsed = parse_records(records, key_field, value_field, keep=("topic", "partition", "offset"))
    return parsed.select("topic", "partition", F.col("offset").alias("off"), "kv_key", "kv_value")


def drop_invalid(records: DataFrame, key_field: str = "id", value_field: str = "name") -> DataFrame:
    """Only the records whose payload yields both a key and a value."""
    acc = accepted_records(records, key_field, value_field, keep=("topic", "partition", "offset"))
    return acc.select("topic", "partition", F.col("offset").alias("off"), "kv_key", "kv_value")


def dead_letters(records: DataFrame, key_field: str = "id", value_field: str = "name") -> DataFrame:
    """Rejected records with the first reason that applies."""
    parsed = parse_records(records, key_field, value_field, keep=("topic", "partition", "offset"))
    return parsed.filter(F.col("reason").isNotNull()).select(
        "topic", "partition", "offset", F.col("value_text").alias("value"), "reason"
    )


def topic_counts(records: DataFrame, key_field: str = "id", value_field: str = "name") -> DataFrame:
    """Received, accepted and rejected records per topic (partial aggregation, one shuffle)."""
    parsed = parse_records(records, key_field, value_field, keep=("topic",))
    return parsed.groupBy("topic").agg(
        F.count(F.lit(1)).alias("received"),
        F.count_if(F.col("reason").isNull()).alias("accepted"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"),
    )


def dead_letter_counts(records: DataFrame, key_field: str = "id", value_field: str = "name") -> DataFrame:
    """Rejected records per topic, reason and UTC hour of record time, for
    alerting on a producer that starts sending bad payloads. One partial
    aggregate; copies count as delivered."""
    parsed = parse_records(records, key_field, value_field, keep=("topic", "timestamp"))
    rejected = parsed.filter(F.col("reason").isNotNull())
    hour = F.window("timestamp", "1 hour").start.alias("hour")
    return rejected.groupBy("topic", "reason", hour).agg(F.count(F.lit(1)).alias("rejected"))


def parse_json_object(records: DataFrame) -> DataFrame:
    """Whether each value is one JSON object, and its number of distinct members."""
    ensure_json_settings(records.sparkSession)
    decoded = records.select("topic", "partition", "offset", utf8_text("value").alias("t"))
    parsed = decoded.withColumn("_v", parse_once(F.col("t")))
    is_object = (
        F.when(F.col("t").isNull(), F.lit(None).cast("boolean"))
        .when(F.col("_v").isNull(), F.lit(False))
        .otherwise(F.col("t").rlike(r"^[ \t\r\n]*\{"))
    )
    members = F.size(
        F.call_function("try_variant_get", F.col("_v"), F.lit("$"), F.lit("map<string,variant>"))
    ).cast("int")
    return parsed.select(
        "topic",
        "partition",
        F.col("offset").alias("off"),
        is_object.alias("is_object"),
        F.when(is_object, members).alias("n_members"),
    )


def payload_shape_counts(records: DataFrame, key_field: str = "id", value_field: str = "name") -> DataFrame:
    """Count records per (root type, key member type, value member type)."""
    from keyforge.functions.payload import member_path

    ensure_json_settings(records.sparkSession)
    decoded = records.select(utf8_text("value").alias("t"))
    parsed = decoded.withColumn("_v", parse_once(F.col("t")))
    v = F.col("_v")
    root = (
        F.when(F.col("t").isNull(), F.lit("absent"))
        .when(v.isNull(), F.lit("invalid"))
        .otherwise(json_type(F.col("t")))
    )

    def member_type(name: str):
        m = F.call_function("try_variant_get", v, F.lit(member_path(name)), F.lit("variant"))
        return F.when(root == "object", F.coalesce(json_type(F.to_json(m)), F.lit("absent")))

    shapes = parsed.select(
        root.alias("root_type"), member_type(key_field).alias("id_type"), member_type(value_field).alias("name_type")
    )
    return shapes.groupBy("root_type", "id_type", "name_type").agg(F.count(F.lit(1)).alias("n"))


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset); copies are equal, so any one is kept."""
    return df.dropDuplicates(IDENTITY)


def dedup_redeliveries(records: DataFrame) -> DataFrame:
    """Remove redelivered copies, keeping all envelope columns."""
    return distinct_records(records)


def oversize_records(records: DataFrame, limit_bytes: int = 8192) -> DataFrame:
    """Records whose raw value is longer than ``limit_bytes`` (filtered before the dedup shuffle)."""
    sized = records.select(*IDENTITY, F.octet_length("value").alias("n_bytes"))
    big = sized.filter(F.col("n_bytes") > int(limit_bytes))
    return distinct_records(big).select("topic", "partition", F.col("offset").alias("off"), "n_bytes")


def payload_size_quantiles(records: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of raw value byte length per topic.

    ``percentile_approx`` keeps a bounded sketch per topic and merges partial
    sketches, so a hot topic never gathers its rows in one place; the rank
    error is about 1/accuracy.
    """
    sized = records.filter(F.col("value").isNotNull()).select(
        *IDENTITY, F.octet_length("value").cast("long").alias("n")
    )
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], int(accuracy))
    return (
        distinct_records(sized)
        .groupBy("topic")
        .agg(q.alias("q"))
        .select("topic", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def partition_skew(records: DataFrame) -> DataFrame:
    """Records, keyless records, distinct keys and share of topic per topic-partition."""
    from pyspark.sql import Window

    dist = distinct_records(records.select(*IDENTITY, "key"))
    per = dist.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("key").isNull()).alias("keyless"),
        F.count_distinct("key").alias("distinct_keys"),
    )
    # One row per topic-partition: this window is small whatever the data size.
    share = F.col("records") / F.sum("records").over(Window.partitionBy("topic"))
    return per.select("topic", "partition", "records", "keyless", "distinct_keys", share.alias("share"))


def record_key_mismatch(records: DataFrame, key_field: str = "id", value_field: str = "name") -> DataFrame:
    """Accepted records whose broker key differs from the payload id text."""
    acc = accepted_records(
        records.filter(F.col("key").isNotNull()),
        key_field,
        value_field,
        keep=("topic", "partition", "offset", "key"),
    )
    payload_id = render_text(F.col("kv_key"))
    cmp = acc.select(
        "topic",
        "partition",
        "offset",
        utf8_text("key").alias("record_key"),
        "kv_key",
        payload_id.alias("_id"),
    ).filter(~F.col("record_key").eqNullSafe(F.col("_id")))
    return distinct_records(cmp).select(
        "topic", "partition", F.col("offset").alias("off"), "record_key", "kv_key"
    )
