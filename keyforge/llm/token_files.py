"""Tokenised documents in Arrow files of equal-length sequences.

A shard is one Arrow IPC file. Each of its rows is a sequence: a fixed-size list
of token ids and a fixed-size list that masks padding. All batches but the last
have the same number of rows, so sequence k is row ``k % rows`` of batch ``k //
rows`` and, on a memory-mapped file, a view without a copy. Documents follow
each other without gaps in ascending id order, over the shards in order; only a
shard's last sequence is padded. A second file beside it lists the shard's
documents with their token counts.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from keyforge.llm.common import in_chunks, read_table, stored, utf8
from keyforge.llm.tokens import tokenizer_file, word_tokens
from keyforge.settings import new_work_dir

SEQUENCE_TOKENS = 2048
BATCH_SEQUENCES = 256
_SHARDS = "shard int, tokens_file string, documents_file string, n_documents long, n_tokens long"


def _filesystem(path: str):
    """The file system and path that a URI or an absolute local path names."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(path)


class SequenceWriter:
    """Writes a stream of token ids as batches of equal-length sequences."""

    def __init__(self, sink, length: int, dtype: np.dtype):
        self._length, self._dtype = length, dtype
        ids, mask = pa.list_(pa.from_numpy_dtype(dtype), length), pa.list_(pa.bool_(), length)
        self._schema = pa.schema([pa.field("ids", ids), pa.field("mask", mask)])
        self._file = pa.ipc.new_file(sink, self._schema)
        self._waiting: list[np.ndarray] = []
        self._n = 0

    def add(self, ids: np.ndarray) -> None:
        self._waiting.append(ids.astype(self._dtype))
        self._n += len(ids)
        size = self._length * BATCH_SEQUENCES
        if self._n >= size:
            ids = np.concatenate(self._waiting)
            whole = len(ids) - len(ids) % size
            for at in range(0, whole, size):
                self._write(ids[at : at + size], size)
            self._waiting, self._n = [ids[whole:]], len(ids) - whole

    def close(self) -> None:
        if self._n:
            ids = np.concatenate(self._waiting)
            padded = np.zeros(-(-len(ids) // self._length) * self._length, self._dtype)
            padded[: len(ids)] = ids
            self._write(padded, len(ids))
        self._file.close()

    def _write(self, ids: np.ndarray, used: int) -> None:
        columns = [
            pa.FixedSizeListArray.from_arrays(pa.array(values), self._length)
            for values in (ids, np.arange(len(ids)) < used)
        ]
        self._file.write_batch(pa.RecordBatch.from_arrays(columns, schema=self._schema))


class SequenceFile:
    """Random access to the sequences and the token stream of one shard."""

    def __init__(self, path: str):
        filesystem, name = _filesystem(path)
        local = filesystem.type_name == "local"
        self._source = pa.memory_map(name) if local else filesystem.open_input_file(name)
        self._file = pa.ipc.open_file(self._source)
        self.length = self._file.schema.field("ids").type.list_size
        self._batch = -1
        self._columns: tuple[np.ndarray, pa.Array] | None = None

    def __enter__(self) -> SequenceFile:
        return self

    def __exit__(self, *exc) -> None:
        self._source.close()

    def _open(self, batch: int) -> tuple[np.ndarray, pa.Array]:
        if batch != self._batch:
            rows = self._file.get_batch(batch)
            self._batch, self._columns = batch, (rows["ids"].values.to_numpy(), rows["mask"].values)
        return self._columns

    def sequence(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Token ids and mask of sequence ``k``."""
        ids, mask = self._open(k // BATCH_SEQUENCES)
        at = k % BATCH_SEQUENCES * self.length
        return ids[at : at + self.length], mask[at : at + self.length].to_numpy(zero_copy_only=False)

    def tokens(self, start: int, end: int) -> np.ndarray:
        """Ids ``start`` to ``end`` of the shard's stream."""
        size, found = self.length * BATCH_SEQUENCES, []
        while start < end:
            ids, _ = self._open(start // size)
            part = ids[start % size : start % size + end - start]
            found.append(part)
            start += len(part)
        return np.concatenate(found) if len(found) > 1 else found[0] if found else np.array([], "u2")


def write_token_files(
    docs: DataFrame,
    out_dir: str,
    tokenizer: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    length: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Tokenise ``docs`` and write them below ``out_dir``; returns the shards.

    ``end_id`` is appended to every document, so a null or empty text has one
    token. Rows with equal ids stay next to each other; a null id comes first.
    A task that runs again writes files of its own, and only those of the
    attempt that counted are listed.
    """
    rows = docs.select(F.col(id_col).alias("id"), utf8(text_col).alias("text"))
    end = np.array([end_id], "<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        shard = TaskContext.get().partitionId()
        encoder = word_tokens(tokenizer)
        dtype = np.dtype("<u2" if encoder.n_ids <= 1 << 16 else "<u4")
        stem = f"{out_dir}/shard-{shard:06d}-{uuid.uuid4().hex[:12]}"
        filesystem, name = _filesystem(stem)
        filesystem.create_dir(name.rpartition("/")[0], recursive=True)
        n_documents = n_tokens = 0
        listed = pa.schema([pa.field("id", first.schema.field("id").type), pa.field("n_tokens", pa.int64())])
        with filesystem.open_output_stream(f"{name}.tokens.arrow") as sink, filesystem.open_output_stream(
            f"{name}.documents.arrow"
        ) as index:
            sequences = SequenceWriter(sink, length, dtype)
            with pa.ipc.new_stream(index, listed) as documents:
                for chunk in in_chunks(_again(first, batches), "text"):
                    encoded = [ids + end for ids in encoder.encode(chunk.column("text").to_pylist())]
                    for ids in encoded:
                        sequences.add(np.frombuffer(ids, "<u4"))
                    counts = pa.array([len(ids) // 4 for ids in encoded], pa.int64())
                    documents.write_batch(pa.RecordBatch.from_arrays([chunk.column("id"), counts], schema=listed))
                    n_documents += len(encoded)
                    n_tokens += sum(counts.to_pylist())
            sequences.close()
        yield pa.RecordBatch.from_pydict(
            {
                "shard": pa.array([shard], pa.int32()),
                "tokens_file": [f"{stem}.tokens.arrow"],
                "documents_file": [f"{stem}.documents.arrow"],
                "n_documents": [n_documents],
                "n_tokens": [n_tokens],
            }
        )

    ordered = rows.withColumn("tie", F.xxhash64("text")).repartitionByRange("id", "tie").sortWithinPartitions("id", "tie")
    return stored(ordered.select("id", "text").mapInArrow(write, _SHARDS), "token-shards")


def _again(first, rest):
    yield first
    yield from rest


def read_token_files(shards: DataFrame, id_type: str = "bigint") -> DataFrame:
    """``(id, start, n_tokens, ids)`` of every document in the shards' files.

    ``start`` counts the ids of all documents before it; ``ids`` are its token
    ids as little-endian 32-bit integers.
    """
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row a shard
    placed = shards.select(
        "tokens_file", "documents_file", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start")
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            filesystem, name = _filesystem(row["documents_file"])
            at = 0
            with SequenceFile(row["tokens_file"]) as tokens, filesystem.open_input_stream(name) as index:
                for documents in pa.ipc.open_stream(index):
                    counts = documents["n_tokens"].to_numpy()
                    ends = at + np.cumsum(counts)
                    ids = [tokens.tokens(e - n, e).astype("<u4").tobytes() for e, n in zip(ends, counts)]
                    yield pa.RecordBatch.from_pydict(
                        {
                            "id": documents["id"],
                            "start": pa.array(row["start"] + ends - counts),
                            "n_tokens": documents["n_tokens"],
                            "ids": pa.array(ids, pa.binary()),
                        }
                    )
                    at = int(ends[-1])

    spread = placed.repartition(F.col("tokens_file"))
    return spread.mapInArrow(read, f"id {id_type}, start long, n_tokens long, ids binary")


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the whole ``documents`` table as token files and list, from the
    files, each document's place in the token stream and its ids' checksum."""
    docs = read_table(spark, tables_dir, "documents")
    out = new_work_dir(spark, "token-files")
    shards = write_token_files(docs, out, tokenizer_file("word_bpe_49k.json"), end_id=1)
    found = read_token_files(shards, docs.schema["doc_id"].dataType.simpleString())
    return found.select(F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
