"""Per-partition user code on record batches, with lazily opened clients."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


class PartitionHandler:
    """Base for per-partition code: ``open()`` runs at most once per partition,
    on the first non-empty Arrow batch; ``process`` maps a batch to output
    rows; ``close()`` runs at the end if ``open`` ran."""

    def open(self) -> None:
        pass

    def process(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        raise NotImplementedError

    def close(self) -> None:
        pass


def apply_handler(df: DataFrame, make_handler: Callable[[], PartitionHandler], schema: str) -> DataFrame:
    """Run a handler over each partition with ``mapInArrow`` (Arrow batches, no
    per-row Python)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        handler = make_handler()
        opened = False
        try:
            for b in batches:
                if b.num_rows == 0:
                    continue
                if not opened:
                    handler.open()
                    opened = True
                yield handler.process(b)
        finally:
            if opened:
                handler.close()

    return df.mapInArrow(run, schema)


class PayloadSizeHandler(PartitionHandler):
    """Measures the byte length of each raw value (null for null)."""

    SCHEMA = "topic string, partition int, off bigint, n_bytes int"

    def process(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        t = pa.Table.from_batches([batch])
        sizes = pc.binary_length(t.column("value")).cast(pa.int32())
        return pa.RecordBatch.from_arrays(
            [
                t.column("topic").combine_chunks(),
                t.column("partition").combine_chunks(),
                t.column("offset").combine_chunks(),
                sizes.combine_chunks(),
            ],
            names=["topic", "partition", "off", "n_bytes"],
        )
