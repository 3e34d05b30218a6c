"""Micro-batch runner: apply a batch job to each micro-batch of a stream.

Progress is recorded in the checkpoint only after the batch function returns,
so a restart resumes after the last finished batch and re-runs an unfinished
one; batch functions therefore write idempotently per ``batch_id``.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

log = logging.getLogger(__name__)

BatchFunction = Callable[[DataFrame, int], None]


def _validate_trigger(interval: str | None, available_now: bool) -> None:
    if available_now and interval:
        raise ValueError("choose either a processing-time interval or available_now")
    if not available_now and not interval:
        raise ValueError("a processing-time interval is required unless available_now is set")


def start_micro_batches(
    stream: DataFrame,
    batch_fn: BatchFunction,
    checkpoint: str,
    *,
    interval: str | None = "500 milliseconds",
    available_now: bool = False,
    skip_empty: bool = True,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start ``batch_fn(batch_df, batch_id)`` on every micro-batch of ``stream``.

    ``interval`` is the processing-time trigger; ``available_now=True`` is the
    run-once mode for backfills: it processes what is available and stops.
    Empty batches are skipped when ``skip_empty`` (a one-row probe, not a count).
    """
    if not stream.isStreaming:
        raise ValueError("start_micro_batches needs a streaming DataFrame")
    if not checkpoint:
        raise ValueError("a checkpoint location is required")
    if available_now:
        interval = None
    _validate_trigger(interval, available_now)

    def run(batch: DataFrame, batch_id: int) -> None:
        # Probing with no columns lets columnar sources answer from metadata.
        if skip_empty and batch.select(F.lit(1)).isEmpty():
            log.debug("batch %s is empty, skipped", batch_id)
            return
        batch_fn(batch, batch_id)

    writer = stream.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def run_until_done(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for a run-once query and raise its failure, if any."""
    finished = query.awaitTermination(timeout_s) if timeout_s else query.awaitTermination()
    if finished is False:
        query.stop()
        raise TimeoutError(f"streaming query {query.name or query.id} did not finish in {timeout_s}s")
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")
