"""One keyed table from several sources, the newest value per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyforge.functions import json_quote


def newest(entries: DataFrame, key: Column, value: Column, time: Column, *ties: str | Column) -> DataFrame:
    """``(kv_key, kv_value, time)`` of each key's newest entry, null times lowest;
    ``ties`` order entries of one time."""
    order = F.struct(time.alias("time"), *ties)
    best = entries.select(key.alias("kv_key"), value.alias("kv_value"), order.alias("order"))
    best = best.groupBy("kv_key").agg(F.max_by("kv_value", "order").alias("kv_value"), F.max("order").alias("order"))
    return best.select("kv_key", "kv_value", "order.time")


def newest_account_names(accounts: DataFrame) -> DataFrame:
    """The latest display name that each account code had, and its time."""
    named = accounts.where(F.col("display_name").isNotNull())
    return newest(named, json_quote("account_code"), json_quote("display_name"), F.col("updated_at"), "account_id")


def newest_csv_rows(rows: DataFrame) -> DataFrame:
    """The latest CSV row of each id with an id and a name."""
    full = rows.where((F.col("id") != "") & (F.col("name") != ""))
    return newest(full, json_quote("id"), json_quote("name"), F.try_to_timestamp("updated_at"), "file_path", "_row")


def merge_sources(sources: dict[str, DataFrame]) -> DataFrame:
    """``(kv_key, kv_value, origin)``: per key, the newest of all sources'
    entries. On equal times the source named later wins. Each source has one row
    per key, so no key is hot."""
    entries = None
    for rank, (name, rows) in enumerate(sources.items()):
        ranked = rows.select("kv_key", F.struct("time", F.lit(rank).alias("rank")).alias("order"), F.struct("kv_value", F.lit(name).alias("origin")).alias("entry"))
        entries = ranked if entries is None else entries.unionByName(ranked)
    return entries.groupBy("kv_key").agg(F.max_by("entry", "order").alias("entry")).select("kv_key", "entry.*")
