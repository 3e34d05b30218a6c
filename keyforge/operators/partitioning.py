"""Spreading records over partitions before a write."""

from __future__ import annotations

from pyspark.sql import DataFrame


def rebalance(df: DataFrame, partitions: int, key_col: str | None = None) -> DataFrame:
    """Spread rows evenly over ``partitions`` (round-robin), or with ``key_col``
    hash them so all rows of a key share one partition (e.g. before a keyed
    write where per-key order matters). Rows are not changed."""
    if partitions < 1:
        raise ValueError("partitions must be at least 1")
    if key_col:
        return df.repartition(partitions, key_col)
    return df.repartition(partitions)
