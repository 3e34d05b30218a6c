"""Table sinks that are safe to replay without deleting anything.

Every attempt at writing micro-batch N goes to a new folder
``<root>/batch_id=N/attempt=<time>-<id>``; Spark's commit protocol marks a
finished attempt with ``_SUCCESS``. Readers take, per batch, the newest
finished attempt, so running a batch again after a failure replaces its output
for readers while nothing is ever deleted (stale attempts stay unread).
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_batch(df: DataFrame, root: str, batch_id: int, partition_by: list[str] | None = None) -> str:
    """Write one attempt of batch ``batch_id`` under ``root``; returns its folder."""
    attempt = f"{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"
    path = f"{root.rstrip('/')}/batch_id={int(batch_id)}/attempt={attempt}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def committed_attempts(spark: SparkSession, root: str, after: int = -1, before: int | None = None) -> list[str]:
    """Folder of the newest finished attempt of every batch under ``root``
    with a batch id greater than ``after`` and less than ``before``.

    Lists folder names only (one entry per batch and attempt); the data files
    are listed by Spark's reader.
    """
    sc = spark.sparkContext
    jvm = sc._jvm
    base = jvm.org.apache.hadoop.fs.Path(root)
    fs = base.getFileSystem(sc._jsc.hadoopConfiguration())
    if not fs.exists(base):
        return []
    chosen = []
    for batch in fs.listStatus(base):
        name = batch.getPath().getName()
        if not (batch.isDirectory() and name.startswith("batch_id=")):
            continue
        number = int(name.split("=", 1)[1])
        if number <= after or before is not None and number >= before:
            continue
        done = [
            a.getPath()
            for a in fs.listStatus(batch.getPath())
            if a.isDirectory()
            and a.getPath().getName().startswith("attempt=")
            and fs.exists(jvm.org.apache.hadoop.fs.Path(a.getPath(), "_SUCCESS"))
        ]
        if done:
            chosen.append(max(done, key=lambda p: p.getName()).toString())
    return sorted(chosen)


def read_batches(
    spark: SparkSession, root: str, schema: T.StructType | str | None = None, after: int = -1, before: int | None = None
) -> DataFrame:
    """The finished batches under ``root`` (batch ids above ``after`` and below
    ``before``) with a ``batch_id`` column when the schema asks for it (an empty
    frame if none). Folder names are read as the schema's types: ``007`` stays text."""
    if isinstance(schema, str):
        schema = T.StructType.fromDDL(schema)
    paths = committed_attempts(spark, root, after, before)
    if not paths:
        if schema is None:
            raise FileNotFoundError(f"no finished batch under {root}")
        return spark.createDataFrame([], schema)
    reader = spark.read.option("basePath", root.rstrip("/"))
    if schema is None:
        return reader.parquet(*paths).drop("attempt")
    return reader.schema(schema).parquet(*paths).select(*schema.fieldNames())
