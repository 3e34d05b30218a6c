"""What the keyed table held at a moment, and who owns a record."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyforge.functions import render_text, utf8_text, with_payload
from keyforge.operators.keyed import ORDER_COLUMNS, time_bucket


def lookup_as_of(requests: DataFrame, accepted: DataFrame, snapshot: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """The value that each request's key had when it was asked for.

    That is the value of the key's latest accepted record up to ``requested_at``,
    with the record's time in ``set_at``; failing that the snapshot's; else null.

    Records and requests are sorted by time within a key's hour, so a hot key is
    split over tasks. A request without a record in its own hour takes the last
    one of an earlier hour from a table with one row for each key and hour.
    """
    asked = requests.select("request_id", "kv_key", F.col("requested_at").alias("_at"))
    known = asked.where(F.col("kv_key").isNotNull())
    held = F.struct("timestamp", "kv_value")
    records = accepted.select("kv_key", F.col("timestamp").alias("_at"), F.struct(*ORDER_COLUMNS).alias("_order"), held.alias("_held"))
    events = records.unionByName(known, allowMissingColumns=True)
    events = events.withColumn("_hour", time_bucket(F.col("_at"), bucket_seconds))

    # Of one moment, records come first: a request also sees those of its own time.
    by_time = Window.partitionBy("kv_key", "_hour").orderBy("_at", F.asc_nulls_last("_order"))
    answered = events.withColumn("_within", F.last("_held", ignorenulls=True).over(by_time)).where("request_id IS NOT NULL")

    hours = events.groupBy("kv_key", "_hour").agg(F.max_by("_held", "_order").alias("_held"))
    earlier = Window.partitionBy("kv_key").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    before = hours.select("kv_key", "_hour", F.last("_held", ignorenulls=True).over(earlier).alias("_before"))

    stored = snapshot.select("kv_key", F.col("kv_value").alias("_stored"))
    found = F.coalesce("_within", "_before")
    joined = answered.join(before, ["kv_key", "_hour"], "left").join(stored, "kv_key", "left")
    value = F.when(found.isNotNull(), found["kv_value"]).otherwise(F.col("_stored"))
    result = joined.select("request_id", "kv_key", value.alias("kv_value"), found["timestamp"].alias("set_at"))
    keyless = asked.where(F.col("kv_key").isNull()).select("request_id", "kv_key")
    return result.unionByName(keyless, allowMissingColumns=True)


def closed_codes(accounts: DataFrame) -> DataFrame:
    """Account codes of which no row is active; a re-opened account isn't closed."""
    return accounts.groupBy("account_code").agg(F.bool_or("is_active").alias("_open")).where("NOT coalesce(_open, false)").select("account_code")


def without_owners(records: DataFrame, codes: DataFrame, key_field: str = "id") -> DataFrame:
    """``records`` without those that belong to one of the codes.

    A record belongs to the id in its payload, as plain text, or to its broker
    key if the payload has none. Records with neither stay.
    """
    columns = records.columns
    parsed = with_payload(records.withColumn("_text", utf8_text("value")), "_text", key_field, key_field, "text")
    owner = F.when(F.col("reason").isNull(), F.col("kv_key")).otherwise(utf8_text("key"))
    owned = parsed.select(*columns, owner.alias("_owner"))
    return owned.join(codes.select(F.col("account_code").alias("_owner")), "_owner", "left_anti").select(*columns)


def keyed_without(keyed: DataFrame, codes: DataFrame) -> DataFrame:
    """The keyed table without the codes' keys, as JSON strings or as bare numbers."""
    named = keyed.withColumn("_owner", render_text(F.col("kv_key")))
    return named.join(codes.select(F.col("account_code").alias("_owner")), "_owner", "left_anti").select(*keyed.columns)
