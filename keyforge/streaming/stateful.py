"""Stateful streaming jobs: latest value per key held as Spark state, dedup, rates."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyforge.operators.records import parse_records
from keyforge.settings import use_disk_backed_state
from keyforge.sinks.keyed_table import LAYER_SCHEMA, read_keyed_table, write_layer
from keyforge.sinks.tables import committed_attempts, read_batches, write_batch
from keyforge.streaming.micro_batch import start_micro_batches

IDENTITY = ["topic", "partition", "offset"]


def latest_state(stream: DataFrame, key_field: str = "id", value_field: str = "name") -> DataFrame:
    """Streaming aggregate holding one state row per key: its latest record.

    Run in update mode it emits, per micro-batch, the keys whose state the
    batch touched, with ``_changed`` true when the winning record arrived in
    this batch. The batch's processing time stamps each record, so a record
    older than the stored winner never replaces it. Partial aggregation runs
    before the state shuffle, so a hot key sends one row per partition.
    """
    acc = parse_records(stream, key_field, value_field, keep=("topic", "partition", "offset", "timestamp"))
    acc = acc.filter(F.col("reason").isNull()).withColumn("_arrived", F.current_timestamp())
    order = F.struct("timestamp", "topic", "partition", "offset")
    first_arrival = F.struct(order, -F.unix_micros("_arrived"))  # a redelivered copy changes nothing
    agg = acc.groupBy("kv_key").agg(
        F.max_by(F.struct("kv_value", "_arrived"), first_arrival).alias("_w"),
        F.max(order).alias("_o"),
        F.max("_arrived").alias("_batch_time"),
    )
    return agg.select(
        "kv_key",
        F.col("_w.kv_value").alias("kv_value"),
        *[F.col(f"_o.{c}").alias(c) for c in ("timestamp", "topic", "partition", "offset")],
        (F.col("_w._arrived") == F.col("_batch_time")).alias("_changed"),
    )


def start_latest_state(stream: DataFrame, out_root: str, checkpoint: str, available_now: bool = True,
                       interval: str | None = None, key_writer: Callable[[DataFrame, int], None] | None = None):
    """Run :func:`latest_state` and write each batch's changed keys as a layer.

    ``key_writer`` receives the changed keys instead, for a store that can't
    compare record order itself: no older value ever follows a newer one.
    """

    def emit(batch: DataFrame, batch_id: int) -> None:
        changed = batch.filter("_changed").drop("_changed")
        if key_writer is not None:
            key_writer(changed, batch_id)
        else:
            write_layer(changed, out_root, batch_id, "fail")

    use_disk_backed_state(stream.sparkSession)

    writer = (
        latest_state(stream)
        .writeStream.outputMode("update")
        .foreachBatch(emit)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval or "500 milliseconds")
    return writer.start()


def read_latest_state(spark: SparkSession, out_root: str) -> DataFrame:
    """Final keyed table from the changed-key layers."""
    return read_keyed_table(spark, out_root)


POSITION_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)


def write_new_records(batch: DataFrame, batch_id: int, out_root: str, watermark: str = "10 minutes") -> None:
    """Write the records of a micro-batch whose position no earlier batch has written.

    ``state`` holds the positions of records up to ``watermark`` behind the
    newest one; each batch writes the next state and needs only the last. A
    record from before that is compared with the positions written so far in the
    range of offsets of such late records, so it is neither lost nor doubled.
    """
    spark, state_root, rows_root = batch.sparkSession, f"{out_root}/state", f"{out_root}/records"
    records = batch.dropDuplicates(IDENTITY).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        last = committed_attempts(spark, state_root, before=batch_id)
        newest_state = max((int(path.split("batch_id=")[1].split("/")[0]) for path in last), default=-1)
        state = read_batches(spark, state_root, POSITION_SCHEMA, after=newest_state - 1, before=batch_id)
        start = F.expr(f"max(timestamp) - INTERVAL {watermark}")
        known_from = state.agg(start).first()[0]
        is_late = F.lit(False) if known_from is None else F.col("timestamp") < F.lit(known_from)
        new = records.where(~is_late).join(state, IDENTITY, "left_anti")
        late = records.where(is_late)
        low, high = late.agg(F.min("offset"), F.max("offset")).first()
        if low is not None:
            written = read_batches(spark, rows_root, batch.schema, before=batch_id).where(F.col("offset").between(low, high))
            new = new.unionByName(late.join(written, IDENTITY, "left_anti"))
        write_batch(new.select(*batch.columns), rows_root, batch_id)
        seen = state.unionByName(records.select(*POSITION_SCHEMA.fieldNames())).dropDuplicates(IDENTITY)
        known_from = seen.agg(start).first()[0]
        write_batch(seen.where(F.col("timestamp") >= F.lit(known_from)), state_root, batch_id)
    finally:
        records.unpersist()


RATE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("accepted", T.BooleanType()),
    ]
)


def record_minutes(batch: DataFrame, key_field: str = "id", value_field: str = "name") -> DataFrame:
    """One narrow row per record: its position, its minute, and whether it is accepted."""
    parsed = parse_records(batch, key_field, value_field)
    minute = F.date_trunc("minute", "timestamp").alias("window_start")
    return parsed.select(*IDENTITY, minute, F.col("reason").isNull().alias("accepted"))


WINDOW_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("records", T.LongType()),
        T.StructField("accepted", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def write_minute_rates(batch: DataFrame, batch_id: int, out_root: str) -> None:
    """Write the counts of every minute that a micro-batch has records of.

    One narrow row for each record is kept beside them, so a late record changes
    its minute's count and a redelivered one doesn't. Only rows from the first to
    the last minute of the batch are read again.
    """
    spark, records_root = batch.sparkSession, f"{out_root}/records"
    write_batch(record_minutes(batch), records_root, batch_id)
    touched = read_batches(spark, records_root, RATE_SCHEMA, after=batch_id - 1, before=batch_id + 1)
    first, last = touched.agg(F.min("window_start"), F.max("window_start")).first()
    known = read_batches(spark, records_root, RATE_SCHEMA, before=batch_id + 1)
    known = known.where(F.col("window_start").between(F.lit(first), F.lit(last)))
    known = known.join(touched.select("topic", "window_start").distinct(), ["topic", "window_start"], "left_semi")
    counts = known.groupBy("topic", "window_start", "partition", "offset").agg(F.max("accepted").alias("accepted"))
    rates = counts.groupBy("topic", "window_start").agg(F.count("*").alias("records"), F.count_if("accepted").alias("accepted"))
    write_batch(rates, f"{out_root}/windows", batch_id)


def start_minute_rates(stream: DataFrame, out_root: str, checkpoint: str, available_now: bool = True,
                       interval: str | None = None):
    """Per micro-batch, write the new counts of the minutes it touches."""
    interval = None if available_now else interval or "500 milliseconds"
    write = partial(write_minute_rates, out_root=out_root)
    return start_micro_batches(stream, write, checkpoint, interval=interval, available_now=available_now)


def read_minute_rates(spark: SparkSession, out_root: str) -> DataFrame:
    """Records and accepted records per topic and one-minute window of record
    time, each window as its last batch left it; a redelivered record counts once."""
    latest = F.max_by(F.struct("records", "accepted"), "batch_id").alias("_last")
    windows = read_batches(spark, f"{out_root}/windows", WINDOW_SCHEMA).groupBy("topic", "window_start").agg(latest)
    return windows.select("topic", "window_start", "_last.records", "_last.accepted")


__all__ = [
    "LAYER_SCHEMA",
    "latest_state",
    "read_latest_state",
    "read_minute_rates",
    "record_minutes",
    "start_latest_state",
    "start_minute_rates",
    "write_minute_rates",
    "write_new_records",
]
