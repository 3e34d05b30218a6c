"""Batch jobs over the archived record log (``record_log``) and its companions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyforge.operators import history, keyed, offsets, outputs, records, schema
from keyforge.operators import settings as settings_ops
from keyforge.settings import apply_session_settings, table_path
from keyforge.sources.records import read_archived_records

UTC = dt.timezone.utc


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    apply_session_settings(spark)
    if name == "record_log":
        return read_archived_records(spark, table_path(tables_dir, name))
    return spark.read.parquet(table_path(tables_dir, name))


def decode_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record with key and value decoded as UTF-8 text."""
    return records.decode_records(_table(spark, tables_dir, "record_log"))


def extract_key_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record with its payload id and name as JSON text (null when rejected)."""
    return records.extract_key_value(_table(spark, tables_dir, "record_log"))


def drop_invalid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted records only."""
    return records.drop_invalid(_table(spark, tables_dir, "record_log"))


def dead_letters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected records with their reason, written to a table of their own."""
    from keyforge.sinks.outbound import append_log

    return _written(spark, "dead-letters", records.dead_letters(_table(spark, tables_dir, "record_log")), append_log)


def dead_letter_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected records per topic, reason and hour."""
    return records.dead_letter_counts(_table(spark, tables_dir, "record_log"))


def topic_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Received, accepted and rejected counts per topic."""
    return records.topic_counts(_table(spark, tables_dir, "record_log"))


def parse_json_object(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each value is a JSON object and how many members it has."""
    return records.parse_json_object(_table(spark, tables_dir, "record_log"))


def payload_shape_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts per payload root type and member types."""
    return records.payload_shape_counts(_table(spark, tables_dir, "record_log"))


def latest_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyed table rebuilt in batch from all topics."""
    return keyed.latest_by_key(records.accepted_records(_table(spark, tables_dir, "record_log")))


def dedup_redeliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per broker position."""
    return records.dedup_redeliveries(_table(spark, tables_dir, "record_log"))


def oversize_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records with a payload over 8 KiB."""
    return records.oversize_records(_table(spark, tables_dir, "record_log"), 8192)


def payload_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate payload size percentiles per topic."""
    return records.payload_size_quantiles(_table(spark, tables_dir, "record_log"))


def partition_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spread of records and keys over each topic's partitions."""
    return records.partition_skew(_table(spark, tables_dir, "record_log"))


def record_key_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted records whose broker key differs from the payload id."""
    return records.record_key_mismatch(_table(spark, tables_dir, "record_log"))


def kv_with_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed table with update counts and first and last times."""
    return keyed.kv_with_stats(records.accepted_records(_table(spark, tables_dir, "record_log")))


def hot_keys_topk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten keys with the most accepted updates."""
    return keyed.hot_keys_topk(records.accepted_records(_table(spark, tables_dir, "record_log")), 10)


def distinct_keys_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct keys per topic."""
    parsed = records.parse_records(_table(spark, tables_dir, "record_log"), keep=("topic",))
    return keyed.distinct_keys_approx(parsed)


def kv_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key, the records at which its value changed."""
    return keyed.change_log(records.accepted_records(_table(spark, tables_dir, "record_log")))


def kv_merge_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyed-store dump with the latest stream values upserted.

    Only the stream's latest values are written, as a new layer beside the
    dump; keys without new records stay in the dump and are not rewritten.
    """
    from keyforge.settings import new_work_dir
    from keyforge.sinks.keyed_table import LAYER_SCHEMA, write_layer
    from keyforge.sinks.tables import read_batches

    root = new_work_dir(spark, "merge")
    latest = keyed.latest_with_order(records.accepted_records(_table(spark, tables_dir, "record_log")))
    write_layer(latest, root, 0, on_error="fail")
    layer = read_batches(spark, root, LAYER_SCHEMA).select("kv_key", "kv_value")
    return keyed.merge_snapshot(_table(spark, tables_dir, "kv_snapshot"), layer)


def kv_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each lookup request answered from the keyed table."""
    req = _table(spark, tables_dir, "lookup_requests").select("request_id", "kv_key")
    return keyed.lookup(req, latest_by_key(spark, tables_dir))


def kv_lookup_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each lookup request should have returned at the moment it was made."""
    accepted = records.accepted_records(_table(spark, tables_dir, "record_log"))
    return history.lookup_as_of(_table(spark, tables_dir, "lookup_requests"), accepted, _table(spark, tables_dir, "kv_snapshot"))


def payload_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every member and type in each topic's payloads, with first and last appearance."""
    return schema.payload_schema(_table(spark, tables_dir, "record_log"))


def erase_closed_accounts(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The record archive without the records of closed accounts.

    ``out`` gets the new ``archive`` and the ``keyed`` table rebuilt without the
    accounts' keys, so that no older layer still holds them. The tables they
    replace are the caller's to delete.
    """
    from keyforge.settings import new_work_dir
    from keyforge.sinks.keyed_table import write_layer
    from keyforge.sinks.tables import read_batches, write_batch

    out = out or new_work_dir(spark, "erased")
    log = _table(spark, tables_dir, "record_log")
    closed = history.closed_codes(_table(spark, tables_dir, "bi_accounts"))
    write_batch(history.without_owners(log, closed), f"{out}/archive", 0)
    archive = read_batches(spark, f"{out}/archive", log.schema)
    write_layer(history.keyed_without(keyed.latest_with_order(records.accepted_records(archive)), closed), f"{out}/keyed", 0)
    return archive


def kv_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed-store dump against the keyed table rebuilt from the stream."""
    old = _table(spark, tables_dir, "kv_snapshot").select("kv_key", "kv_value")
    return keyed.kv_diff(old, latest_by_key(spark, tables_dir))


def kv_reconcile_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed table against the account table of record."""
    return keyed.reconcile_accounts(latest_by_key(spark, tables_dir), _table(spark, tables_dir, "bi_accounts"))


def offset_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing offset runs per topic-partition."""
    return offsets.offset_gaps(_table(spark, tables_dir, "record_log"))


def late_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records more than ten minutes behind earlier offsets of their partition."""
    return offsets.late_records(_table(spark, tables_dir, "record_log"), 600)


def group_offsets_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current committed position of every group on every partition."""
    return offsets.group_offsets_latest(_table(spark, tables_dir, "group_offsets"))


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each group is behind each partition's end."""
    return offsets.consumer_lag(_table(spark, tables_dir, "group_offsets"), _table(spark, tables_dir, "record_log"))


def decode_base64(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every encoded setting decoded leniently."""
    return settings_ops.decode_settings(_table(spark, tables_dir, "encoded_settings"))


def settings_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current decoded value of each setting per scope."""
    return settings_ops.current_settings(_table(spark, tables_dir, "encoded_settings"))


def _written(spark: SparkSession, purpose: str, rows: DataFrame, writer) -> DataFrame:
    """Write ``rows`` with ``writer(rows, root, batch_id)`` into a new folder and read them back."""
    from keyforge.settings import new_work_dir

    from keyforge.sinks.tables import read_batches

    root = new_work_dir(spark, purpose)
    writer(rows, root, 0)
    return read_batches(spark, root, rows.schema)


def stream_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append every non-null record value to the ``audit`` log, clocked by record time."""
    from keyforge.sinks.outbound import append_log

    rows = outputs.append_log_rows(_table(spark, tables_dir, "record_log"), "audit")
    return _written(spark, "append-log", rows, append_log)


def channel_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every non-null record value to a channel per topic (one folder per channel)."""
    from keyforge.sinks.outbound import write_channels

    rows = outputs.channel_rows(_table(spark, tables_dir, "record_log"))
    return _written(spark, "channels", rows, write_channels)


def kafka_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outbound records to topic ``out`` keyed by record time in milliseconds,
    written to an outbound table (``keyforge.sinks.outbound.write_kafka`` sends
    the same rows to a broker)."""
    from keyforge.sinks.outbound import append_log

    rows = outputs.outbound_rows(_table(spark, tables_dir, "record_log"), "out")
    return _written(spark, "outbound", rows, append_log)


def parquet_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived partner records of 2026-03-05 (UTC): filter and pruning reach the scan."""
    rl = _table(spark, tables_dir, "record_log")
    lo = dt.datetime(2026, 3, 5, tzinfo=UTC)
    hi = dt.datetime(2026, 3, 6, tzinfo=UTC)
    f = rl.filter(
        (F.col("topic") == "event-stream-partner") & (F.col("timestamp") >= F.lit(lo)) & (F.col("timestamp") < F.lit(hi))
    )
    from keyforge.functions import utf8_text

    return f.select("partition", F.col("offset").alias("off"), utf8_text("value").alias("value"))


MARK = dt.datetime(2026, 3, 9, tzinfo=UTC)


def kv_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set keys from accepted records in two batches (before and after
    2026-03-09 UTC); keys that can't be written are recorded and skipped; read
    the table back."""
    from keyforge.settings import new_work_dir
    from keyforge.sinks.keyed_table import read_keyed_table, write_layer

    root = new_work_dir(spark, "kv-set")
    acc = records.accepted_records(_table(spark, tables_dir, "record_log"))
    before = F.col("timestamp") < F.lit(MARK)
    for batch_id, cond in enumerate([before, ~before]):
        write_layer(keyed.latest_with_order(acc.filter(cond)), root, batch_id, on_error="skip")
    return read_keyed_table(spark, root)


def kv_put(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two rounds of account puts; later puts overwrite; a write error fails the job."""
    from keyforge.settings import new_work_dir
    from keyforge.sinks.keyed_table import read_keyed_table, write_layer

    root = new_work_dir(spark, "kv-put")
    accounts = _table(spark, tables_dir, "bi_accounts")
    order = F.struct("updated_at", "account_id").alias("_order")
    from keyforge.functions import json_quote

    rounds = [
        accounts.filter(F.col("display_name").isNotNull()).select(
            json_quote("account_code").alias("kv_key"), json_quote("display_name").alias("kv_value"), order
        ),
        accounts.filter(~F.col("is_active") & F.col("segment").isNotNull()).select(
            json_quote("account_code").alias("kv_key"), json_quote("segment").alias("kv_value"), order
        ),
    ]
    for batch_id, puts in enumerate(rounds):
        last = puts.groupBy("kv_key").agg(F.max_by("kv_value", "_order").alias("kv_value"))
        write_layer(last, root, batch_id, on_error="fail")
    return read_keyed_table(spark, root, later_batch_wins=True)


def rebalance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records spread evenly over 3 partitions before writing."""
    from keyforge.functions import utf8_text
    from keyforge.operators.partitioning import rebalance as spread

    rl = _table(spark, tables_dir, "record_log")
    out = spread(rl, 3)
    return out.select("topic", "partition", F.col("offset").alias("off"), utf8_text("value").alias("value"))


# Expected-result SQL (DuckDB dialect, tables registered as views under their names)
# stating the results of the jobs above whose output plain SQL can express.

DEDUP_REDELIVERIES_SQL = """
SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp", timestampType FROM record_log
"""

OFFSET_GAPS_SQL = """
WITH d AS (SELECT DISTINCT topic, "partition", "offset" FROM record_log),
n AS (SELECT topic, "partition", "offset",
             lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS nxt FROM d)
SELECT topic, "partition", "offset" + 1 AS gap_start, nxt - 1 AS gap_end, nxt - "offset" - 1 AS missing
FROM n WHERE nxt > "offset" + 1
"""

LATE_RECORDS_SQL = """
WITH d AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM record_log),
m AS (SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM d)
SELECT topic, "partition", "offset" AS off, "timestamp",
       (epoch_us(prior) - epoch_us("timestamp")) // 1000 AS lateness_ms
FROM m WHERE epoch_us(prior) - epoch_us("timestamp") > 600000000
"""

GROUP_OFFSETS_LATEST_SQL = """
SELECT group_id, topic, "partition", committed_offset, committed_at FROM (
  SELECT *, row_number() OVER (PARTITION BY group_id, topic, "partition"
                               ORDER BY committed_at DESC, committed_offset DESC) AS rn
  FROM group_offsets) WHERE rn = 1
"""

CONSUMER_LAG_SQL = """
WITH pos AS (""" + GROUP_OFFSETS_LATEST_SQL + """),
ends AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM record_log GROUP BY 1, 2)
SELECT p.group_id, p.topic, p."partition", p.committed_offset, e.end_offset,
       e.end_offset - p.committed_offset AS lag
FROM pos p LEFT JOIN ends e ON p.topic = e.topic AND p."partition" = e."partition"
"""

OVERSIZE_RECORDS_SQL = """
SELECT DISTINCT topic, "partition", "offset" AS off, octet_length(value)::INTEGER AS n_bytes
FROM record_log WHERE octet_length(value) > 8192
"""

PARTITION_SKEW_SQL = """
WITH d AS (SELECT DISTINCT topic, "partition", "offset", key FROM record_log),
p AS (SELECT topic, "partition", count(*) AS records, count(*) FILTER (WHERE key IS NULL) AS keyless,
             count(DISTINCT key) AS distinct_keys FROM d GROUP BY 1, 2)
SELECT topic, "partition", records, keyless, distinct_keys,
       records / sum(records) OVER (PARTITION BY topic) AS share FROM p
"""
