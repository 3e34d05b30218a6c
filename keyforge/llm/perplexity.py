"""Quality rules with a language-model check.

Simple counts reject very short and very repetitive texts. The others are read
by an n-gram model over bytes: Spark counts the n-grams of all documents and
estimates a modified Kneser-Ney model from them, which workers hold whole, as
sorted arrays. Each language has a band of usual perplexities, taken from its
own documents; texts below or above it are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import LongType, StructField, StructType

from keyforge.llm.common import in_chunks, per_chunk, read_table, stored, utf8, words_of

ORDER = 4
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
BAND_WIDTH = 3.0  # spreads between a language's middle half and the band's ends
SHORT_WORDS = 50  # at this length the band is sqrt(2) times as wide as for a long text
LEAST_SPREAD = 0.2  # in nats a word; copies can make half of a language's texts alike
_COUNTED_AT_ONCE = 2_000_000
_SPACE = b" \t\n\r\x0b\x0c"
_CONTINUATION = bytes(range(0x80, 0xC0))
_SYMBOLS = b"#*$%&|<>"


def _grams(text: bytes, order: int) -> np.ndarray:
    """Each run of ``order`` bytes as one number, first byte highest."""
    data = np.frombuffer(text, np.uint8).astype(np.uint32)
    n = max(0, len(data) - order + 1)
    keys = np.zeros(n, np.uint32)
    for k in range(order):
        keys = keys << np.uint32(8) | data[k : k + n]
    return keys


def _keys(kind: int, grams: np.ndarray) -> np.ndarray:
    """N-grams as numbers of their own; kinds keep orders, and values of one order, apart."""
    return grams.astype(np.int64) << 4 | kind


def count_ngrams(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``(gram, n)`` over all documents, added up in each task before the shuffle."""

    def merge(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        grams, where = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
        return grams, np.bincount(where, np.concatenate([n for _, n in parts])).astype(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for chunk in in_chunks(batches, "text"):
            keys = np.concatenate([_grams(t, ORDER) for t in chunk.column("text").to_pylist()])
            held.append(np.unique(keys, return_counts=True))
            if len(held) > 16:
                held = [merge(held)]
                if len(held[0][0]) > _COUNTED_AT_ONCE:
                    yield _counts(*held.pop())
        if held:
            yield _counts(*merge(held))

    def _counts(grams: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"gram": grams.astype(np.int64), "n": n})

    return docs.select(utf8(text_col).alias("text")).mapInArrow(run, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def _discounts(counts: DataFrame) -> list[float]:
    """What modified Kneser-Ney takes off counts of one, two, and more."""
    n1, n2, n3, n4 = counts.agg(*[F.count_if(F.col("n") == k) for k in range(1, 5)]).first()
    if not (n1 and n2 and n3):
        return [0.5, 1.0, 1.5]
    y = n1 / (n1 + 2 * n2)
    return [min(max(d, 0.1), k) for k, d in enumerate((1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3), 1)]


def estimate(counts: DataFrame) -> DataFrame:
    """``(kind, gram, value)``: log probabilities of the n-grams of each order
    (kind: the order) and log back-off weights of their contexts (kind: the
    order plus 8)."""
    levels = {ORDER: counts}
    for order in range(ORDER - 1, 0, -1):  # how many different bytes an n-gram follows
        suffix = F.col("gram").bitwiseAND((1 << 8 * order) - 1).alias("gram")
        levels[order] = levels[order + 1].groupBy(suffix).agg(F.count("*").alias("n"))
    lower, out = None, []
    for order in range(1, ORDER + 1):
        one, two, more = _discounts(levels[order])
        taken = F.when(F.col("n") == 1, one).when(F.col("n") == 2, two).otherwise(more)
        grams = levels[order].withColumns({"context": F.shiftright("gram", 8), "taken": taken})
        contexts = grams.groupBy("context").agg((F.sum("taken") / F.sum("n")).alias("weight"), F.sum("n").alias("total"))
        known = grams.join(contexts, "context")
        if lower is None:
            known = known.withColumn("lower", F.lit(1 / 256))
        else:
            known = known.withColumn("suffix", F.col("gram").bitwiseAND((1 << 8 * (order - 1)) - 1)).join(lower, "suffix")
        level = stored(
            known.select("gram", ((F.col("n") - F.col("taken")) / F.col("total") + F.col("weight") * F.col("lower")).alias("p")),
            "ngram-level",
        )
        lower = level.select(F.col("gram").alias("suffix"), F.col("p").alias("lower"))
        out.append(level.select(F.lit(order).alias("kind"), "gram", F.log("p").alias("value")))
        out.append(contexts.select(F.lit(order + 8).alias("kind"), F.col("context").alias("gram"), F.log("weight").alias("value")))
    whole = out[0]
    for part in out[1:]:
        whole = whole.union(part)
    return whole


@dataclass
class NgramModel:
    """The value of every n-gram by its key, the keys sorted."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def from_rows(cls, keys: np.ndarray, values: np.ndarray) -> NgramModel:
        order = np.argsort(keys)
        return cls(keys[order], values[order])

    def _find(self, kind: int, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        wanted = _keys(kind, grams)
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return self.keys[at] == wanted, self.values[at]

    def log_perplexity(self, text: bytes) -> float | None:
        """Mean surprise in nats a word; none without words or ``ORDER`` bytes.

        Symbols and punctuation add surprise, but aren't words.
        """
        left, total, n = _grams(text, ORDER), 0.0, len(words_of(text))
        if not n or not len(left) or not len(self.keys):
            return None
        for order in range(ORDER, 0, -1):
            seen, value = self._find(order, left)
            total += float(value[seen].sum(dtype=np.float64))
            left = left[~seen]
            if not len(left):
                return -total / n
            seen, value = self._find(order + 8, left >> np.uint32(8))
            total += float(value[seen].sum(dtype=np.float64))
            left = left & np.uint32((1 << 8 * (order - 1)) - 1)
        return (len(left) * np.log(256) - total) / n


def fit_ngrams(docs: DataFrame, text_col: str = "text") -> NgramModel:
    """The model of all of ``docs``."""
    rows = estimate(stored(count_ngrams(docs, text_col), "ngram-counts"))
    key = F.shiftleft("gram", 4).bitwiseOR(F.col("kind").cast("long"))  # as _keys
    table = rows.select(key.alias("key"), F.col("value").cast("float")).toArrow()
    return NgramModel.from_rows(*(table.column(c).to_numpy() for c in ("key", "value")))


def text_counts(text: bytes) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines, and words within
    three-word runs that occur more than once."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    runs = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(runs)) < len(runs):
        seen: dict[tuple, int] = {}
        hit = bytearray(len(words))
        for at, run in enumerate(runs):
            first = seen.setdefault(run, at)
            if first != at:
                hit[first : first + 3] = hit[at : at + 3] = b"\1\1\1"
        repeated = sum(hit)
    return (
        len(words),
        len(text.translate(None, _SPACE + _CONTINUATION)),
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated,
    )


_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def judge_quality(docs: DataFrame, model: NgramModel, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``docs`` without the text, with its counts, ``log_perplexity``,
    ``base_failed`` and ``kept``.

    A null text counts as empty and fails for its few words. Documents without a
    language share one band. Earlier columns with the new names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # 12 bytes for each n-gram
    new = [*_COUNTS, "log_perplexity", "base_failed", "kept"]
    kept = [c for c in docs.columns if c not in (text_col, *new)]
    schema = StructType([*docs.select(*kept).schema, *(StructField(c, LongType()) for c in _COUNTS)]).add("log_perplexity", "double")

    def work(rows: pa.RecordBatch) -> dict:
        texts = rows.column("_utf8").to_pylist()
        counts = zip(*map(text_counts, texts))
        out = {c: rows.column(c) for c in kept} | {c: pa.array(n, pa.int64()) for c, n in zip(_COUNTS, counts)}
        return out | {"log_perplexity": pa.array(map(shared.value.log_perplexity, texts), pa.float64())}

    read = stored(per_chunk(docs.select(*kept, utf8(text_col).alias("_utf8")), "_utf8", work, schema), "quality")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    judged = read.withColumn("base_failed", failed)
    middle = F.percentile_approx("log_perplexity", [0.25, 0.75], 1000)
    bands = judged.where("NOT base_failed").groupBy(F.col(lang_col).alias("_lang")).agg(middle.alias("_middle"))
    low, high = F.col("_middle")[0], F.col("_middle")[1]
    width = BAND_WIDTH * F.greatest(high - low, F.lit(LEAST_SPREAD)) * F.sqrt(1 + SHORT_WORDS / F.greatest("n_words", F.lit(1)))
    usual = F.col("log_perplexity").between(low - width, high + width)
    return (
        judged.join(bands, F.col(lang_col).eqNullSafe(F.col("_lang")), "left")
        .withColumn("kept", ~F.col("base_failed") & F.coalesce(usual, F.lit(False)))
        .drop("_lang", "_middle")
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and a verdict for every row of ``documents``, by a model of all of them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    judged = judge_quality(docs, fit_ngrams(docs))
    return judged.select("doc_id", *_COUNTS, "base_failed", "kept", "log_perplexity")
