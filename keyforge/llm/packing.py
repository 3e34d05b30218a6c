"""Pack token pieces of many lengths into few sequences of equal capacity.

Best fit, longest pieces first, in bulk. Pieces and gaps are sorted by size.
Each round takes the pieces of one length and sweeps from the smallest gap that
holds them upwards; pieces that want the same gap get places by rank, and the
gaps shrink before the next round. Pieces of one length are interchangeable, so
a round works on counts and rank ranges. Its tables have at most a few rows for
each possible length, however many pieces there are. Spark sorts the pieces by
length, which gives the ranks, and places each from the finished ranges.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import LongType, StructField, StructType

from keyforge.llm.common import per_chunk, read_table, stored, utf8
from keyforge.llm.tokens import tokenizer_file, word_tokens

SEQUENCE_TOKENS = 2048
_PIECES = "piece int, start long, length long, ids binary"


def best_fit(counts: dict[int, int], capacity: int) -> tuple[np.ndarray, int]:
    """Places for ``counts[length]`` pieces of each length, and the number of sequences.

    A row ``(length, rank, each, sequence, offset)`` places the pieces of that
    length from that rank on, up to the next row: ``each`` in a sequence, one
    behind the other from ``offset``, over consecutive sequences.
    """
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # size: runs of (first sequence, how many)
    sizes: list[int] = []
    places, opened = [], 0

    def leave(size: int, first: int, many: int) -> None:
        if size and many:
            if not gaps[size]:
                insort(sizes, size)
            gaps[size].append((first, many))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(sizes, length)
            if at < len(sizes):
                size = sizes[at]
                first, many = gaps[size].pop()
                if not gaps[size]:
                    sizes.pop(at)
            else:
                size, first, many = capacity, opened, -(-left // (capacity // length))
                opened += many
            each = size // length
            full = min(many, left // each)
            rest = min(left - full * each, each - 1) if full < many else 0
            places.append((length, rank, each, first, capacity - size))
            leave(size - each * length, first, full)
            if rest:
                leave(size - rest * length, first + full, 1)
            leave(size, first + full + bool(rest), many - full - bool(rest))
            rank += full * each + rest
            left -= full * each + rest
    return np.array(sorted(places), np.int64).reshape(-1, 5), opened


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset`` for their column ``length``.

    Lengths are whole numbers from 1 to ``capacity``. A sequence's pieces fill
    it from offset 0 without gaps. Other columns pass through; those named like
    the two new ones are replaced.
    """
    spark = pieces.sparkSession
    columns = [c for c in pieces.columns if c not in ("sequence_id", "offset", "_part", "_row")]
    once = stored(pieces.select(*columns), "pieces")  # the range sort reads its input twice
    ordered = stored(
        once.repartitionByRange("length", F.xxhash64(*columns))
        .sortWithinPartitions("length")
        .withColumns({"_part": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}),
        "pieces-by-length",
    )
    # Sorted by range, a partition shares at most its first and last length with others: few rows.
    ranges = ordered.groupBy("length", "_part").agg(F.count("*").alias("n"), F.min("_row").alias("first")).collect()
    counts: dict[int, int] = defaultdict(int)
    first_rank = []
    for r in sorted(ranges):
        first_rank.append((r["length"], r["first"], counts[r["length"]]))
        counts[r["length"]] += r["n"]
    if counts and not 1 <= min(counts) <= max(counts) <= capacity:
        raise ValueError(f"lengths must be from 1 to {capacity}")
    plan = spark.sparkContext.broadcast((np.array(first_rank, np.int64).reshape(-1, 3), best_fit(counts, capacity)[0]))
    added = StructType([StructField("sequence_id", LongType()), StructField("offset", LongType())])

    def place(batches):
        ranks, places = plan.value
        rank_keys, place_keys = _pairs(ranks[:, 0], ranks[:, 1]), _pairs(places[:, 0], places[:, 1])
        for batch in batches:
            length, row = (batch.column(c).to_numpy() for c in ("length", "_row"))
            _, first, base = ranks[np.searchsorted(rank_keys, _pairs(length, row), "right") - 1].T
            rank = base + row - first
            _, start, each, sequence, offset = places[np.searchsorted(place_keys, _pairs(length, rank), "right") - 1].T
            behind = rank - start
            arrays = [batch.column(c) for c in columns]
            arrays += [pa.array(sequence + behind // each), pa.array(offset + behind % each * length)]
            yield pa.RecordBatch.from_arrays(arrays, [*columns, "sequence_id", "offset"])

    return ordered.mapInArrow(place, StructType([*once.schema.fields, *added.fields]))


def _pairs(major: np.ndarray, minor: np.ndarray) -> np.ndarray:
    """Pairs of whole numbers that compare by the first, then the second."""
    out = np.empty(len(major), [("major", "i8"), ("minor", "i8")])
    out["major"], out["minor"] = major, minor
    return out


def token_pieces(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """``(<id_col>, piece, start, length, ids)``: each document's token ids with
    ``end_id`` behind them, cut every ``capacity`` ids.

    ``ids`` are little-endian 32-bit integers. A null text counts as empty and
    has the end id alone.
    """
    rows = docs.select(F.col(id_col).alias("id"), utf8(text_col).alias("text"))
    end = np.array([end_id], "<u4").tobytes()

    def work(chunk: pa.RecordBatch) -> dict:
        encoded = [ids + end for ids in word_tokens(tokenizer).encode(chunk.column("text").to_pylist())]
        cut = [(i, at) for i, ids in enumerate(encoded) for at in range(0, len(ids), 4 * capacity)]
        ids = [encoded[i][at : at + 4 * capacity] for i, at in cut]
        return {
            "id": chunk.column("id").take(pa.array([i for i, _ in cut])),
            "piece": pa.array([at // (4 * capacity) for _, at in cut], pa.int32()),
            "start": pa.array([at // 4 for _, at in cut], pa.int64()),
            "length": pa.array([len(x) // 4 for x in ids], pa.int64()),
            "ids": pa.array(ids, pa.binary()),
        }

    found = per_chunk(rows, "text", work, f"id {rows.schema['id'].dataType.simpleString()}, {_PIECES}")
    return found.withColumnRenamed("id", id_col)


def pack_documents(docs: DataFrame, end_id: int = 0) -> DataFrame:
    """Where each piece of each document goes, with a checksum of its ids."""
    pieces = token_pieces(docs, tokenizer_file("word_bpe_49k.json"), end_id)
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def document_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole ``documents`` table packed into sequences of 2048 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"))
