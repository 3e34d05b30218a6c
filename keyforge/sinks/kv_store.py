"""Writes to, and lookups in, an external key-value store through a
user-supplied client.

The client factory is called on executors, once per partition and only when
the partition has rows. Clients follow the redis-py shape: ``pipeline()``
returning an object with ``set``, ``xadd`` or ``publish`` and ``execute()``;
``mget(keys)`` for lookups; and ``close()``. Writes go in bounded chunks, one
round trip per chunk.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

Command = Callable[[object, tuple], None]


def set_command(pipe, row) -> None:
    """SET key value."""
    pipe.set(row[0], row[1])


def xadd_command(pipe, row) -> None:
    """XADD stream * json_in <value> value_ts <millis>."""
    pipe.xadd(row[0], {"json_in": row[1], "value_ts": row[2]})


def publish_command(pipe, row) -> None:
    """PUBLISH channel message."""
    pipe.publish(row[0], row[1])


@dataclass
class PipelinedWriter:
    """Send one command per row through pipelined chunks per partition.

    ``on_error="fail"`` fails the task (and so the batch, which is retried);
    ``"skip"`` logs the failed chunk and goes on.
    """

    client_factory: Callable[[], object]
    command: Command
    columns: tuple[str, ...]
    chunk_size: int = 500
    on_error: str = "fail"

    def __post_init__(self) -> None:
        if self.on_error not in ("fail", "skip"):
            raise ValueError("on_error must be 'fail' or 'skip'")
        if self.chunk_size < 1:
            raise ValueError("chunk_size must be positive")

    def _write_partition(self, rows: Iterable) -> None:
        client = None
        chunk: list[tuple] = []

        def flush() -> None:
            nonlocal client
            if not chunk:
                return
            if client is None:
                client = self.client_factory()
            try:
                pipe = client.pipeline()
                for r in chunk:
                    self.command(pipe, r)
                pipe.execute()
            except Exception:
                if self.on_error == "fail":
                    raise
                log.exception("skipped a failed write of %d rows", len(chunk))
            chunk.clear()

        try:
            for r in rows:
                chunk.append(tuple(r))
                if len(chunk) >= self.chunk_size:
                    flush()
            flush()
        finally:
            if client is not None and hasattr(client, "close"):
                client.close()

    def write(self, df: DataFrame, batch_id: int | None = None) -> None:
        df.select(*self.columns).foreachPartition(self._write_partition)

    __call__ = write


@dataclass
class KeyValueStoreWriter:
    """SET ``kv_key`` to ``kv_value`` for every row. Rows are hash-partitioned
    by key first so writes of one key never race within a batch."""

    client_factory: Callable[[], object]
    chunk_size: int = 500
    on_error: str = "fail"
    partitions: int | None = None

    def write(self, df: DataFrame, batch_id: int | None = None) -> None:
        rows = df.select("kv_key", "kv_value").filter(F.col("kv_key").isNotNull())
        rows = rows.repartition(self.partitions, "kv_key") if self.partitions else rows.repartition("kv_key")
        PipelinedWriter(self.client_factory, set_command, ("kv_key", "kv_value"), self.chunk_size, self.on_error).write(rows)

    __call__ = write


def append_to_store_streams(rows: DataFrame, client_factory, chunk_size: int = 500) -> None:
    """XADD each (stream, json_in, value_ts) row; errors fail the batch."""
    PipelinedWriter(client_factory, xadd_command, ("stream", "json_in", "value_ts"), chunk_size).write(rows)


def publish_to_channels(rows: DataFrame, client_factory, chunk_size: int = 500) -> None:
    """PUBLISH each (channel, message) row; errors fail the batch."""
    PipelinedWriter(client_factory, publish_command, ("channel", "message"), chunk_size).write(rows)


def lookup_in_store(df: DataFrame, client_factory, key_col: str = "kv_key") -> DataFrame:
    """Add ``kv_value`` fetched from the store with one MGET per Arrow batch.

    A missing or null key gives null. One client per partition, opened on the
    first batch with rows.
    """
    out_schema = ", ".join(
        [f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields] + ["kv_value string"]
    )

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        client = None
        try:
            for b in batches:
                if b.num_rows == 0:
                    continue
                if client is None:
                    client = client_factory()
                keys = b.column(b.schema.get_field_index(key_col)).to_pylist()
                asked = [k for k in keys if k is not None]
                got = dict(zip(asked, client.mget(asked))) if asked else {}
                vals = [None if k is None else got.get(k) for k in keys]
                vals = [v.decode("utf-8", "replace") if isinstance(v, (bytes, bytearray)) else v for v in vals]
                yield pa.RecordBatch.from_arrays(
                    [*b.columns, pa.array(vals, pa.string())], names=[*b.schema.names, "kv_value"]
                )
        finally:
            if client is not None and hasattr(client, "close"):
                client.close()

    return df.mapInArrow(fetch, out_schema)
