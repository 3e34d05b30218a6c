"""Offset bookkeeping: consumer-group positions, lag, gaps and late records.

Per topic-partition order questions (gaps, lateness) are answered without a
window over the whole partition: a busy partition can hold a large share of
all records. Offsets are cut into fixed ranges; each range is windowed on its
own, and a small per-range summary carries what the previous ranges know.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TP = ["topic", "partition"]


def group_offsets_latest(commits: DataFrame) -> DataFrame:
    """Latest commit per (group, topic, partition): greatest committed_at, ties to
    the greater offset. Rewinds count like any commit; repeated rows change nothing."""
    order = F.struct("committed_at", "committed_offset")
    latest = commits.groupBy("group_id", *TP).agg(F.max(order).alias("_c"))
    return latest.select(
        "group_id",
        *TP,
        F.col("_c.committed_offset").alias("committed_offset"),
        F.col("_c.committed_at").alias("committed_at"),
    )


def end_offsets(records: DataFrame) -> DataFrame:
    """Next offset to be written per topic-partition: 1 + the largest present."""
    return records.groupBy(*TP).agg((F.max("offset") + 1).alias("end_offset"))


def consumer_lag(commits: DataFrame, records: DataFrame) -> DataFrame:
    """Per group and topic-partition: committed position, end offset and lag."""
    pos = group_offsets_latest(commits)
    j = pos.join(end_offsets(records), TP, "left")
    return j.select(
        "group_id",
        *TP,
        "committed_offset",
        "end_offset",
        (F.col("end_offset") - F.col("committed_offset")).alias("lag"),
    )


def takeover_starts(commits: DataFrame, records: DataFrame, group_id: str) -> DataFrame:
    """Start offset per topic-partition for taking over a stopped group.

    Every partition present in ``records`` of a topic the group committed for
    starts at the group's latest commit, or at its smallest offset without one.
    One row per topic-partition: a small table.
    """
    pos = group_offsets_latest(commits.filter(F.col("group_id") == group_id)).select(*TP, "committed_offset")
    topics = pos.select("topic").distinct()
    parts = records.join(topics, "topic", "left_semi").groupBy(*TP).agg(F.min("offset").alias("_first"))
    j = parts.join(pos, TP, "left")
    return j.select(*TP, F.coalesce("committed_offset", "_first").alias("start_offset"))


def records_from(records: DataFrame, starts: DataFrame) -> DataFrame:
    """Records at or after their partition's start offset.

    ``starts`` has one row per topic-partition, a count the broker bounds
    (thousands, not billions), so it is broadcast: a shuffle join on
    (topic, partition) would put each busy partition's records in one task.
    """
    j = records.join(F.broadcast(starts), TP, "inner")
    return j.filter(F.col("offset") >= F.col("start_offset")).drop("start_offset")


def _offset_ranges(records: DataFrame, range_size: int, extra: list[str]) -> DataFrame:
    """Records with their offset range ``_r``, redelivered copies included.

    Hash-partitioning on (topic, partition, _r) once serves both the per-range
    window and the summary, so there is a single shuffle. Copies are left to the
    windows: removing them first would hold every offset in a task's memory.
    """
    cols = [*TP, "offset", *extra]
    r = records.select(*cols).withColumn("_r", F.floor(F.col("offset") / int(range_size)).cast("long"))
    return r.repartition(*TP, "_r")


def offset_gaps(records: DataFrame, range_size: int = 1 << 20) -> DataFrame:
    """Maximal runs of missing offsets strictly inside each partition's offset span."""
    d = _offset_ranges(records, range_size, [])
    w = Window.partitionBy(*TP, "_r").orderBy("offset")
    inner = d.select(*TP, F.col("offset").alias("_a"), F.lead("offset").over(w).alias("_z"))
    inner = inner.filter(F.col("_z").isNotNull())
    summary = d.groupBy(*TP, "_r").agg(F.min("offset").alias("_lo"), F.max("offset").alias("_hi"))
    wr = Window.partitionBy(*TP).orderBy("_r")
    across = summary.select(*TP, F.col("_hi").alias("_a"), F.lead("_lo").over(wr).alias("_z"))
    across = across.filter(F.col("_z").isNotNull())
    pairs = inner.unionByName(across).filter(F.col("_z") > F.col("_a") + 1)
    return pairs.select(
        *TP,
        (F.col("_a") + 1).alias("gap_start"),
        (F.col("_z") - 1).alias("gap_end"),
        (F.col("_z") - F.col("_a") - 1).alias("missing"),
    )


def late_records(records: DataFrame, lateness_seconds: int = 600, range_size: int = 1 << 20) -> DataFrame:
    """Records whose time is more than ``lateness_seconds`` before the greatest
    time of any earlier offset of the same topic-partition."""
    d = _offset_ranges(records, range_size, ["timestamp"])
    # By offset, not by row: a record isn't compared with its own copies.
    w = Window.partitionBy(*TP, "_r").orderBy("offset").rangeBetween(Window.unboundedPreceding, -1)
    local = d.withColumn("_m", F.max("timestamp").over(w))
    summary = d.groupBy(*TP, "_r").agg(F.max("timestamp").alias("_rmax"))
    wr = Window.partitionBy(*TP).orderBy("_r").rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select(*TP, "_r", F.max("_rmax").over(wr).alias("_before"))
    j = local.join(carried, [*TP, "_r"], "left")
    prior = F.greatest("_m", "_before")
    lateness_us = F.unix_micros(prior) - F.unix_micros("timestamp")
    late = j.filter(lateness_us > int(lateness_seconds) * 1_000_000).dropDuplicates([*TP, "_r", "offset"])
    return late.select(
        *TP,
        F.col("offset").alias("off"),
        "timestamp",
        F.floor(lateness_us / 1000).cast("long").alias("lateness_ms"),
    )
