"""Find and remove benchmark passages in training documents.

Benchmark items are normalised to words and cut into windows of ten; an item
with fewer words is one window. A hash set of the windows is broadcast in blocks
of bounded size, and each block is scanned over all documents: token windows
that hit by hash are verified word by word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from keyforge.llm.common import in_chunks, read_table, stored, utf8, words_of

WINDOW_WORDS = 10
BLOCK_BYTES = 32 << 20
_MIX = np.uint64(0x9E3779B97F4A7C15)
_FILTER_BITS = 22
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")


class WindowSet:
    """The windows of some benchmark items, searchable in long word sequences."""

    def __init__(self, items: list[tuple[str | None, bytes]], window: int = WINDOW_WORDS):
        self._items: dict[bytes, set[str | None]] = {}
        self._ids: dict[bytes, int] = {}
        found: dict[int, set[bytes]] = {}
        for item, text in items:
            words = words_of(text)
            n = min(window, len(words))
            for at in range(len(words) - n + 1 if n else 0):
                key = b" ".join(words[at : at + n])
                self._items.setdefault(key, set()).add(item)
                found.setdefault(n, set()).add(key)
            for word in words:
                self._ids.setdefault(word, len(self._ids) + 1)
        self._filters = {}
        for n, keys in found.items():
            ids = np.array([[self._ids[w] for w in key.split(b" ")] for key in keys], np.uint64)
            bits = np.zeros(1 << _FILTER_BITS, bool)
            bits[self._slots([ids[:, k] for k in range(n)])] = True
            self._filters[n] = bits

    @staticmethod
    def _slots(columns: list[np.ndarray]) -> np.ndarray:
        """A filter slot for each window, given the word ids at its places."""
        mixed = np.zeros(len(columns[0]), np.uint64)
        for ids in columns:
            mixed = (mixed ^ ids) * _MIX
            mixed ^= mixed >> np.uint64(29)
        return mixed >> np.uint64(64 - _FILTER_BITS)

    def search(self, words: list[bytes]) -> Iterator[tuple[int, int, set[str | None]]]:
        """``(first word, word count, items)`` of every window that occurs."""
        ids = np.fromiter(map(self._ids.get, words, repeat(0)), np.uint64, len(words))
        for n, bits in self._filters.items():
            if len(ids) < n:
                continue
            unknown = np.concatenate([[0], np.cumsum(ids == 0)])
            starts = np.flatnonzero(unknown[n:] == unknown[:-n])  # only known words
            for at in starts[bits[self._slots([ids[starts + k] for k in range(n)])]].tolist():
                if items := self._items.get(b" ".join(words[at : at + n])):
                    yield at, n, items


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = WINDOW_WORDS,
) -> DataFrame:
    """``docs`` with ``n_words``, ``hits`` and ``items``.

    ``hits`` are the spans of words, first to last from 0, that windows cover,
    merged and in order; ``items`` are the ids, as sorted strings, of the items
    with windows in the text. Null texts have no words. An item without an id
    hits but isn't listed. Columns of ``docs`` with the new names are replaced.

    A benchmark beyond ``BLOCK_BYTES`` is scanned in several passes, each over
    all documents, so a worker never holds more than one block.
    """
    spark = docs.sparkSession
    texts = benchmark.select(F.col(item_col).cast("string").alias("item"), utf8(item_text_col).alias("text"))
    size = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES) or 1
    nothing = {"hits": "array<struct<first:int,last:int>>", "items": "array<string>"}
    found = docs.withColumn("n_words", F.lit(0).cast("long")).withColumns(
        {name: F.array().cast(kind) for name, kind in nothing.items()}
    )
    for block in range(blocks):
        part = texts.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block)
        windows = spark.sparkContext.broadcast([(r["item"], bytes(r["text"])) for r in part.collect()])
        found = _scan(found, windows, text_col, window)
        if block + 1 < blocks:
            found = stored(found, "benchmark-scan")
    return found


def _scan(docs: DataFrame, items, text_col: str, window: int) -> DataFrame:
    built: list[WindowSet] = []
    kept = [c for c in docs.columns if c not in ("n_words", "hits", "items")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not built:
            built.append(WindowSet(items.value, window))
        for rows in in_chunks(batches, "_utf8"):
            words = [words_of(text) for text in rows["_utf8"].to_pylist()]
            before = zip(rows["hits"].to_pylist(), rows["items"].to_pylist())
            found = [_merge(built[0], w, *b) for w, b in zip(words, before)]
            new = {
                "n_words": pa.array([len(w) for w in words], pa.int64()),
                "hits": pa.array([hits for hits, _ in found], schema_of["hits"]),
                "items": pa.array([ids for _, ids in found], pa.list_(pa.string())),
            }
            yield pa.RecordBatch.from_arrays([rows[c] for c in kept] + list(new.values()), [*kept, *new])

    schema_of = {"hits": pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))}
    ordered = docs.select(*kept, "n_words", "hits", "items")
    return ordered.withColumn("_utf8", utf8(text_col)).mapInArrow(run, ordered.schema)


def _merge(windows: WindowSet, words: list[bytes], hits: list[dict], items: list[str]) -> tuple[list[dict], list[str]]:
    spans = [(h["first"], h["last"]) for h in hits]
    ids = set(items)
    for at, n, of in windows.search(words):
        spans.append((at, at + n - 1))
        ids.update(i for i in of if i is not None)
    merged: list[dict] = []
    for first, last in sorted(spans):
        if merged and first <= merged[-1]["last"] + 1:
            merged[-1]["last"] = max(last, merged[-1]["last"])
        else:
            merged.append({"first": first, "last": last})
    return merged, sorted(ids)


def cut_spans(text: bytes, hits: list[dict]) -> bytes:
    """``text`` without the spans of words in ``hits``."""
    places = [m.span() for m in _WORD.finditer(text)]
    kept, at = [], 0
    for hit in hits:
        kept.append(text[at : places[hit["first"]][0]])
        at = places[hit["last"]][1]
    return b"".join([*kept, text[at:]])


def decontaminate(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", remove: str = "documents", **names) -> DataFrame:
    """``docs`` without benchmark passages.

    ``remove="documents"`` drops every document with a hit; ``"spans"`` keeps it
    and cuts the covered words out of its text.
    """
    if remove not in ("documents", "spans"):
        raise ValueError("remove must be 'documents' or 'spans'")
    found = find_passages(docs, benchmark, text_col, **names)
    if remove == "documents":
        return found.where(F.size("hits") == 0).select(*docs.columns)
    cut = F.udf(lambda text, hits: cut_spans((text or "").encode(), [h.asDict() for h in hits]).decode(), "string")
    # The function also sees rows without hits, null texts among them.
    text = F.when(F.size("hits") > 0, cut(text_col, "hits")).otherwise(F.col(text_col))
    return found.withColumn(text_col, text).select(*docs.columns)


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every row of ``documents``: how many of its words lie in windows of
    the ``benchmark`` table, and which items they come from."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_passages(docs, read_table(spark, tables_dir, "benchmark"))
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, h: n + h["last"] - h["first"] + 1)
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )
