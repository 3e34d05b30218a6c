"""Helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from keyforge.settings import apply_session_settings, new_work_dir, table_path

CHUNK_BYTES = 1 << 20


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table ``name`` of ``tables_dir``, with the session set up for Python workers."""
    apply_session_settings(spark)
    return spark.read.parquet(table_path(tables_dir, name))


def stored(df: DataFrame, purpose: str, compression: str = "snappy") -> DataFrame:
    """``df`` written once to a new folder in the shared checkpoint folder and
    read back: later steps survive lost executors without computing it again."""
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


def utf8(text: Column | str) -> Column:
    """A text column as UTF-8 bytes, null as no bytes."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")).cast("binary")


# Letters, digits and every byte of a character beyond ASCII stay, in lower case.
_WORD_BYTES = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in range(256)).lower()


def word_bytes(text: bytes) -> bytes:
    """A UTF-8 text in lower case with a space for every ASCII character that is no letter or digit."""
    return text.translate(_WORD_BYTES)


def words_of(text: bytes) -> list[bytes]:
    """The lower-cased words of a UTF-8 text without ASCII punctuation."""
    return word_bytes(text).split()


def in_chunks(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[pa.RecordBatch]:
    """The rows again, cut so that ``text`` holds about ``CHUNK_BYTES`` a batch.

    Bounds what a worker unpacks at a time; a longer single text stays whole.
    """
    for batch in batches:
        start = size = 0
        for i, value in enumerate(batch.column(text)):
            n = len(value.as_buffer() or b"")
            if size and size + n > CHUNK_BYTES:
                yield batch.slice(start, i - start)
                start, size = i, 0
            size += n
        if start < batch.num_rows:
            yield batch.slice(start)


def per_chunk(df: DataFrame, text: str, work: Callable[[pa.RecordBatch], dict], schema: str) -> DataFrame:
    """``work`` applied to bounded batches of rows; it returns the new columns by name."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in in_chunks(batches, text):
            yield pa.RecordBatch.from_pydict(work(chunk))

    return df.mapInArrow(run, schema)
