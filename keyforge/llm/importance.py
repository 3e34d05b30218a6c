"""Draw documents that resemble a target corpus.

Texts are described by hashed word runs. A bucket that is more frequent in the
target than in the documents adds to a document's weight, and one that is rarer
takes from it. Weights with Gumbel noise give a score; the highest scores are a
sample without replacement, in proportion to the importance of each document.

Runs are hashed by CRC-32 straight from the bytes of many texts at once. CRC is
linear: every byte adds a fixed value that depends on its distance from the end,
so a table of positions and one XOR over each span give all hashes. Longer spans
are folded in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import floor, log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from keyforge.llm.common import in_chunks, per_chunk, read_table, stored, utf8, word_bytes

BUCKETS = 10_000
MAX_RUN = 1  # words in the longest run
MIN_WORDS = 20  # shorter documents aren't drawn
PERCENT = 10
SEED = 2024
_BLOCK = 64


def _position_table() -> np.ndarray:
    """What a byte adds to the CRC, by its distance from the end and its value."""
    nothing = crc32(b"\0")
    rows = [np.array([crc32(bytes([value])) ^ nothing for value in range(256)], np.uint32)]
    for _ in range(_BLOCK - 1):
        rows.append(rows[-1] >> np.uint32(8) ^ rows[0][rows[-1] & np.uint32(255)])
    return np.concatenate(rows)


_TABLE = _position_table()
_CONSTANTS = np.array([crc32(bytes(length)) for length in range(_BLOCK + 1)], np.uint32)


def _linear(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The linear part of the CRC of spans with 1 to ``_BLOCK`` bytes."""
    if not len(starts):
        return np.zeros(0, np.uint32)
    ends = np.cumsum(lengths)
    places = np.arange(ends[-1])
    behind = np.repeat(ends, lengths) - 1 - places
    added = _TABLE[behind * 256 + data[places + np.repeat(starts - ends + lengths, lengths)]]
    return np.bitwise_xor.reduceat(added, ends - lengths)


def span_crcs(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32 of each span of ``data``; no span is empty."""
    first = (lengths - 1) % _BLOCK + 1
    crcs = _linear(data, starts, first)
    long = np.flatnonzero(lengths > _BLOCK)
    done = first[long]
    while len(long):
        moved = np.zeros(len(long), np.uint32)
        for byte in range(4):  # the value so far acts as if it were added to the next block's first bytes
            moved ^= _TABLE[(_BLOCK - 1 - byte) * 256 + (crcs[long] >> np.uint32(8 * byte) & np.uint32(255))]
        crcs[long] = moved ^ _linear(data, starts[long] + done, np.full(len(long), _BLOCK))
        done = done + _BLOCK
        left = done < lengths[long]
        long, done = long[left], done[left]
    sizes, which = np.unique(lengths, return_inverse=True)
    constants = [_CONSTANTS[n] if n <= _BLOCK else crc32(bytes(n)) for n in sizes.tolist()]
    return crcs ^ np.array(constants, np.uint32)[which]


def run_buckets(texts: list[bytes], max_run: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket and the text number of every run of 1 to ``max_run`` words, and each text's words."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    data = np.frombuffer(word_bytes(b" ".join(texts)) + b" ", np.uint8)
    is_word = data != 32
    after_word = np.concatenate([[False], is_word[:-1]])
    edges = np.flatnonzero(is_word != after_word)
    of = np.searchsorted(np.cumsum(sizes + 1), edges[::2], side="right")
    lengths = edges[1::2] - edges[::2]
    data = data[is_word | after_word]  # one space behind each word
    starts = np.cumsum(lengths + 1) - lengths - 1
    found, owners = [], []
    for run in range(1, max_run + 1):
        last = np.arange(run - 1, len(starts))
        inside = of[last] == of[last - run + 1]
        last = last[inside]
        begins = starts[last - run + 1]
        found.append(span_crcs(data, begins, starts[last] + lengths[last] - begins) % np.uint32(buckets))
        owners.append(of[last])
    return np.concatenate(found).astype(np.int64), np.concatenate(owners), np.bincount(of, minlength=len(texts))


def count_buckets(texts: DataFrame, text_col: str = "text", max_run: int = MAX_RUN, buckets: int = BUCKETS) -> np.ndarray:
    """How many word runs of all rows fall in each bucket. A task and the
    driver hold one number for each bucket, whatever the table's size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for rows in in_chunks(batches, "_utf8"):
            counts += np.bincount(run_buckets(rows.column("_utf8").to_pylist(), max_run, buckets)[0], minlength=buckets)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"bucket": used, "n": counts[used]})

    counted = texts.select(utf8(text_col).alias("_utf8")).mapInArrow(run, "bucket long, n long")
    totals = np.zeros(buckets, np.int64)
    for row in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        totals[row["bucket"]] = row["n"]
    return totals


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of how much more frequent each bucket is in the target, rounded down."""
    all_source, all_target = float(source.sum() + len(source)), float(target.sum() + len(target))
    ratios = [(t + 1.0) * all_source / ((s + 1.0) * all_target) for s, t in zip(source.tolist(), target.tolist())]
    return np.array([floor(1000 * log(ratio)) for ratio in ratios], np.int64)


def importance_scores(
    docs: DataFrame, gains: np.ndarray, id_col: str = "doc_id", text_col: str = "text", max_run: int = MAX_RUN, seed: int = SEED
) -> DataFrame:
    """``docs`` without the text, with ``n_words``, ``n_features``, ``weight`` and ``score``."""
    measures = ("n_words", "n_features", "weight")
    kept = [c for c in docs.columns if c not in (text_col, *measures, "score", "rank")]
    schema = docs.select(*kept).withColumns({name: F.lit(0).cast("long") for name in measures}).schema
    shared = docs.sparkSession.sparkContext.broadcast(gains)  # one number for each bucket

    def work(rows: pa.RecordBatch) -> dict:
        found, of, n_words = run_buckets(rows.column("_utf8").to_pylist(), max_run, len(shared.value))
        n = np.bincount(of, minlength=rows.num_rows)
        total = np.bincount(of, shared.value[found], rows.num_rows).astype(np.int64)
        columns = zip(measures, (n_words, n, total // np.maximum(n, 1)))
        return {c: rows.column(c) for c in kept} | {name: pa.array(values, pa.int64()) for name, values in columns}

    weighed = per_chunk(docs.select(*kept, utf8(text_col).alias("_utf8")), "_utf8", work, schema)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / float(1 << 32)
    return weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform))))


def ranked(scored: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS, id_col: str = "doc_id") -> DataFrame:
    """``scored`` with ``rank``: from 1 for the ``percent`` highest scores of rows
    with enough words, null for the others. Ties go to the smaller id.

    Rows are counted by score first. Scores are whole numbers within a fixed
    range, so that table is small; only rows at or above the last score drawn
    are sorted, each score on its own.
    """
    long_enough = F.col("n_words") >= min_words
    levels = scored.where(long_enough).groupBy("score").agg(F.count("*").alias("n"))
    drawn = percent * (levels.agg(F.sum("n")).first()[0] or 0) // 100
    higher = F.sum("n").over(Window.orderBy(F.desc("score"))) - F.col("n")
    levels = levels.select("score", higher.alias("_higher")).where(F.col("_higher") < drawn)
    least = levels.agg(F.min("score")).first()[0]
    reached = long_enough & (F.col("score") >= F.lit(least)) if least is not None else F.lit(False)
    in_level = F.row_number().over(Window.partitionBy("score").orderBy(F.asc_nulls_last(id_col)))
    place = F.col("_higher") + in_level
    top = scored.where(reached).join(F.broadcast(levels), "score").withColumn("rank", F.when(place <= drawn, place))
    rest = scored.where(~reached).withColumn("rank", F.lit(None).cast("long"))
    return top.select(*scored.columns, "rank").union(rest)


def importance_sample(
    docs: DataFrame,
    target: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    target_text_col: str = "text",
    max_run: int = MAX_RUN,
    buckets: int = BUCKETS,
    seed: int = SEED,
    percent: int = PERCENT,
    min_words: int = MIN_WORDS,
) -> DataFrame:
    """``docs`` without the text, with each row's measures, ``score`` and ``rank``
    in the sample; rows that aren't drawn have no rank.

    Null texts have no words and weight zero. A null id takes part like an empty
    one. Repeated rows score alike and are drawn one by one. Columns of ``docs``
    with the new names are replaced.
    """
    counts = [count_buckets(table, column, max_run, buckets) for table, column in ((docs, text_col), (target, target_text_col))]
    scored = stored(importance_scores(docs, bucket_gains(*counts), id_col, text_col, max_run, seed), "importance")
    return ranked(scored, percent, min_words, id_col)


def document_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A sample of ``documents`` that resembles ``benchmark``: every document's weight, score and rank."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    sample = importance_sample(docs, read_table(spark, tables_dir, "benchmark"))
    return sample.select("doc_id", "n_features", "weight", "score", "rank")
