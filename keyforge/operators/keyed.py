"""Keyed-table transforms: latest value per key, merges, lookups, diffs, history.

The keyed table holds one row per key with the value of the key's latest
accepted record. Aggregations use ``max_by`` over the record order, which Spark
plans as a partial aggregate before the shuffle: a hot key contributes one row
per input partition, never all of its records to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyforge.functions import json_quote, json_values_equal, record_order, render_text
from keyforge.settings import ensure_json_settings

ORDER_COLUMNS = ["timestamp", "topic", "partition", "offset"]


def latest_by_key(accepted: DataFrame) -> DataFrame:
    """One row per ``kv_key`` with the ``kv_value`` of its latest record.

    Latest is the greatest (timestamp, topic, partition, offset). Redelivered
    copies are equal and change nothing, so no deduplication is needed.
    """
    return accepted.groupBy("kv_key").agg(F.max_by("kv_value", record_order()).alias("kv_value"))


def latest_with_order(accepted: DataFrame) -> DataFrame:
    """Like :func:`latest_by_key`, keeping the winning record's order columns so
    partial results (per micro-batch, per file) can be merged again later."""
    order = record_order()
    best = accepted.groupBy("kv_key").agg(
        F.max_by("kv_value", order).alias("kv_value"), F.max(order).alias("_o")
    )
    return best.select("kv_key", "kv_value", *[F.col(f"_o.{c}").alias(c) for c in ORDER_COLUMNS])


def merge_snapshot(snapshot: DataFrame, latest: DataFrame) -> DataFrame:
    """Upsert the latest stream values into a keyed-store dump.

    Keys with an accepted record take its value (``origin = 'stream'``); other
    snapshot keys keep their stored text unchanged (``origin = 'snapshot'``).
    Both sides hold one row per key, so the full outer join has no skew.
    """
    s = snapshot.select("kv_key", F.col("kv_value").alias("_old"))
    n = latest.select("kv_key", F.col("kv_value").alias("_new"), F.lit(True).alias("_hit"))
    j = s.join(n, "kv_key", "full")
    return j.select(
        "kv_key",
        F.when(F.col("_hit"), F.col("_new")).otherwise(F.col("_old")).alias("kv_value"),
        F.when(F.col("_hit"), F.lit("stream")).otherwise(F.lit("snapshot")).alias("origin"),
    )


def lookup(requests: DataFrame, keyed: DataFrame, key_col: str = "kv_key") -> DataFrame:
    """Attach the keyed table's value for exactly the requested key text.

    A left join: every request stays; misses and null keys get null. A hot key
    requested very often skews the join's left side; adaptive execution splits
    such partitions, and a keyed table under the broadcast limit is broadcast.
    """
    k = keyed.select(F.col("kv_key").alias("_k"), F.col("kv_value"))
    return requests.join(k, requests[key_col] == k["_k"], "left").drop("_k")


def kv_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compare two keyed tables key by key: added, kept, unchanged or updated."""
    ensure_json_settings(old.sparkSession)
    o = old.select("kv_key", F.col("kv_value").alias("old_value"), F.lit(True).alias("_in_old"))
    n = new.select("kv_key", F.col("kv_value").alias("new_value"), F.lit(True).alias("_in_new"))
    j = o.join(n, "kv_key", "full")
    change = (
        F.when(F.col("_in_old").isNull(), F.lit("added"))
        .when(F.col("_in_new").isNull(), F.lit("kept"))
        .when(json_values_equal(F.col("old_value"), F.col("new_value")), F.lit("unchanged"))
        .otherwise(F.lit("updated"))
    )
    return j.select("kv_key", "old_value", "new_value", change.alias("change"))


def distinct_accepted(accepted: DataFrame) -> DataFrame:
    """Accepted records with redelivered copies removed.

    Copies share the key, so grouping on (kv_key, topic, partition, offset)
    deduplicates with a partial aggregate and no extra columns in the shuffle.
    """
    return accepted.dropDuplicates(["kv_key", "topic", "partition", "offset"])


def kv_with_stats(accepted: DataFrame) -> DataFrame:
    """Latest value per key with update count and first and last record time."""
    d = distinct_accepted(accepted)
    return d.groupBy("kv_key").agg(
        F.max_by("kv_value", record_order()).alias("kv_value"),
        F.count(F.lit(1)).alias("updates"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )


def hot_keys_topk(accepted: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` keys with most distinct accepted records, ranked 1..k.

    Counting is a partial aggregate; the top k is taken with a bounded
    ``TakeOrderedAndProject`` (k rows per task), never a global sort.
    """
    counts = distinct_accepted(accepted).groupBy("kv_key").agg(F.count(F.lit(1)).alias("records"))
    top = counts.orderBy(F.col("records").desc(), F.col("kv_key").asc()).limit(int(k))
    # At most k rows reach this window, so one partition is fine.
    w = Window.orderBy(F.col("records").desc(), F.col("kv_key").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "kv_key", "records")


def distinct_keys_approx(parsed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct accepted keys per topic (0 if none)."""
    key = F.when(F.col("reason").isNull(), F.col("kv_key"))
    return parsed.groupBy("topic").agg(
        F.approx_count_distinct(key, rsd).cast("double").alias("distinct_keys")
    )


def latest_account_rows(accounts: DataFrame, value_col: str = "display_name") -> DataFrame:
    """Per account code, the row with the greatest updated_at (ties: greater account_id),
    among rows whose ``value_col`` is set."""
    rows = accounts.filter(F.col(value_col).isNotNull())
    order = F.struct("updated_at", "account_id")
    return rows.groupBy("account_code").agg(F.max_by(F.col(value_col), order).alias(value_col))


def accounts_to_keyed(accounts: DataFrame) -> DataFrame:
    """Keyed rows from the account table: code and display name as JSON strings."""
    latest = latest_account_rows(accounts, "display_name")
    return latest.select(
        json_quote("account_code").alias("kv_key"), json_quote("display_name").alias("kv_value")
    )


def reconcile_accounts(keyed: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compare string keys of the keyed table with the account table, code by code."""
    kv = keyed.filter(F.col("kv_key").startswith('"')).select(
        render_text(F.col("kv_key")).alias("code"), "kv_value", F.lit(True).alias("_in_kv")
    )
    order = F.struct("updated_at", "account_id")
    acc = accounts.groupBy("account_code").agg(F.max_by("display_name", order).alias("display_name"))
    acc = acc.select(F.col("account_code").alias("code"), "display_name", F.lit(True).alias("_in_src"))
    j = acc.join(kv, "code", "full")
    is_string = F.col("kv_value").startswith('"')
    match = is_string & F.col("display_name").isNotNull() & (render_text(F.col("kv_value")) == F.col("display_name"))
    status = (
        F.when(F.col("_in_kv").isNull(), F.lit("missing_in_kv"))
        .when(F.col("_in_src").isNull(), F.lit("missing_in_source"))
        .when(F.coalesce(match, F.lit(False)), F.lit("match"))
        .otherwise(F.lit("differs"))
    )
    return j.select("code", "display_name", "kv_value", status.alias("status"))


def time_bucket(ts: Column, seconds: int) -> Column:
    """Whole buckets of ``seconds`` since the epoch, independent of the session time zone."""
    return F.floor(F.unix_micros(ts) / F.lit(int(seconds) * 1_000_000)).cast("long")


def change_log(accepted: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """The records at which each key's value changed, in record order.

    Each record is compared with the key's previous record. A window over the
    whole key would put a hot key's entire history in one task, so records are
    hash-partitioned and windowed per (key, time bucket); the first records of
    the buckets, one row per key and bucket, carry their bucket's last value and
    are windowed per key to find the last value of the bucket before. The single
    shuffle on (key, bucket) serves the deduplication of redelivered copies and
    the window within a bucket.
    """
    ensure_json_settings(accepted.sparkSession)
    cols = ["kv_key", "kv_value", *ORDER_COLUMNS]
    d = accepted.select(*cols).withColumn("_b", time_bucket(F.col("timestamp"), bucket_seconds))
    d = d.repartition("kv_key", "_b").dropDuplicates(["kv_key", "_b", "topic", "partition", "offset"])
    w = Window.partitionBy("kv_key", "_b").orderBy(*ORDER_COLUMNS)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = (
        d.withColumn("_rn", F.row_number().over(w))
        .withColumn("_prev", F.lag("kv_value").over(w))
        .withColumn("_blast", F.last("kv_value").over(whole))
    )
    wb = Window.partitionBy("kv_key").orderBy("_b")
    firsts = ranked.filter(F.col("_rn") == 1).select(
        *cols, F.lag("_blast").over(wb).alias("_p2"), F.lag("_b").over(wb).isNotNull().alias("_has_prev")
    )
    rest = ranked.filter(F.col("_rn") > 1).select(*cols, F.col("_prev").alias("_p2"), F.lit(True).alias("_has_prev"))
    allrows = firsts.unionByName(rest)
    changed = ~F.col("_has_prev") | ~F.coalesce(json_values_equal(F.col("kv_value"), F.col("_p2")), F.lit(False))
    return allrows.filter(changed).select(
        "kv_key",
        "topic",
        "partition",
        F.col("offset").alias("off"),
        F.col("timestamp").alias("valid_from"),
        "kv_value",
    )
