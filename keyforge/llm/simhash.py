"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has 64 bits, each the majority vote of its hashed
word shingles. Documents whose fingerprints differ in few bits are linked, and
linked documents form groups.

Pairs are found by the ring form of the pigeonhole principle. With the 64 bits
as a ring of eight 8-bit segments, two fingerprints that differ in at most
three bits have a segment from which every chain of k segments differs in at
most ``3k/8`` bits: none in the first two, at most one in the first five. So at
least two of the third to fifth segments agree too, and an equi-join on four
agreeing segments (32 bits) finds every such pair. Only those candidates reach
the full bit count.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from keyforge.llm.common import per_chunk, read_table, stored, utf8
from keyforge.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 3
_SEED = 42
_BLOCK = 1 << 16
_ALL = (1 << 64) - 1


def simhash64(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of UTF-8 ``text`` as an unsigned integer; 0 without words.

    A-Z are lower-cased and ASCII white space separates words. A text with
    fewer words than a shingle has one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    n = min(shingle_words, len(words))
    total = len(words) - n + 1
    ones = np.zeros(64, np.int64)
    for start in range(0, total, _BLOCK):
        part = words[start : start + _BLOCK + n - 1]
        hashes = [xxhash.xxh64_intdigest(b" ".join(s), _SEED) for s in zip(*(part[i:] for i in range(n)))]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(id, bits)`` for every row; ``bits`` is the fingerprint as a signed long."""

    def work(rows: pa.RecordBatch) -> dict:
        bits = np.array([simhash64(t, shingle_words) for t in rows.column("text").to_pylist()], np.uint64)
        return {"id": rows.column("id"), "bits": pa.array(bits.view(np.int64))}

    rows = docs.select(F.col(id_col).alias("id"), utf8(text_col).alias("text"))
    return per_chunk(rows, "text", work, f"id {rows.schema['id'].dataType.simpleString()}, bits long")


def _chains() -> list[int]:
    """For each first segment and each of the third to fifth segments left
    out, the mask of the four segments that have to agree."""
    masks = []
    for first in range(8):
        for left_out in (2, 3, 4):
            kept = [(first + k) % 8 for k in range(5) if k != left_out]
            masks.append(sum(255 << 8 * s for s in kept))
    return masks


def _long(bits: int) -> str:
    """A 64-bit pattern as a SQL long literal."""
    value = bits - (1 << 64) if bits >> 63 else bits
    return f"{value}L" if value != -(1 << 63) else "shiftleft(1L, 63)"


def near_pairs(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``(a, b)``, ``a < b``, of the distinct values in column ``bits``
    that differ in at most ``max_bits`` (up to 3) bits, each pair once."""
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be from 0 to {MAX_BITS}")
    masks = _chains()
    keys = ", ".join(f"struct({i} AS chain, bits & {_long(m)} AS agreed)" for i, m in enumerate(masks))
    keyed = prints.select("bits").distinct().selectExpr("bits", f"inline(array({keys}))")
    a, b = keyed.alias("a"), keyed.alias("b")
    differ = "(a.bits ^ b.bits)"
    first = " ".join(f"WHEN {differ} & {_long(m)} = 0 THEN {i}" for i, m in enumerate(masks))
    close = f"a.bits < b.bits AND bit_count({differ}) <= {max_bits} AND a.chain = CASE {first} END"
    same_key = (F.col("a.chain") == F.col("b.chain")) & (F.col("a.agreed") == F.col("b.agreed"))
    return a.join(b, same_key & F.expr(close)).select(F.col("a.bits").alias("a"), F.col("b.bits").alias("b"))


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """``(<id_col>, fingerprint, component_id)`` for every row of ``docs``.

    ``fingerprint`` is 16 lowercase hex digits. ``component_id`` is the smallest
    id reachable over links, the row's own included. Copies share one
    fingerprint and take part in the search once. Texts without words have
    fingerprint zero and are linked like any other. Repeated rows stay. A null
    id never names a group unless all its ids are null.
    """
    prints = stored(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    least = prints.groupBy("bits").agg(F.min("id").alias("least"))
    groups = connected_components(near_pairs(prints, max_bits)).withColumnRenamed("node", "bits")
    names = groups.join(least, "bits").groupBy("component").agg(F.min("least").alias("name"))
    named = least.join(groups.join(names, "component"), "bits", "left")
    return prints.join(named.select("bits", F.coalesce("name", "least").alias("component_id")), "bits").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **limits: int) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: that with the smallest
    id, and of rows with one id that with the smallest text hash."""
    rows = docs.withColumn("_key", F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("hash")))
    groups = near_duplicates(rows, "_key", text_col, **limits)
    firsts = groups.where("_key = component_id").select("_key").distinct()
    return rows.join(firsts, "_key", "left_semi").dropDuplicates(["_key"]).drop("_key")


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups over the whole ``documents`` table."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
