"""Importance sampling against plain loops, and CRC by positions against zlib's."""

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from keyforge.llm.importance import importance_sample, run_buckets, span_crcs

DOCS = [
    (1, "The cat sat on the mat. " * 6),
    (2, None),
    (3, ""),
    (4, "--- !!!"),
    (5, "Über 10 Äpfel, ÉTÉ\n" * 9),
    (6, "x" * 1000 + " " + "0123456789" * 31 + "é"),
    *((n, f"cat number{n % 7} and dog{n % 5} " * (n % 4 + 3)) for n in range(10, 90)),
]
TARGET = ["A cat, a cat and a dog", "dog3 number2", None, ""]


def _features(text: str | None, max_run: int) -> list[str]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lowered)
    return [" ".join(words[at : at + n]) for n in range(1, max_run + 1) for at in range(len(words) - n + 1)]


def _expected(docs: list, target: list, max_run: int, buckets: int) -> dict:
    def hashed(text):
        return [crc32(feature.encode()) % buckets for feature in _features(text, max_run)]

    s, t = (Counter(b for text in texts for b in hashed(text)) for texts in ([text for _, text in docs], target))
    all_s, all_t = sum(s.values()), sum(t.values())
    rows = {}
    for doc_id, text in docs:
        gains = [math.floor(1000 * math.log((t[b] + 1) * (all_s + buckets) / ((s[b] + 1) * (all_t + buckets)))) for b in hashed(text)]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        rows[doc_id] = [len(gains), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    usable = [i for i, text in docs if len(_features(text, 1)) >= 20]
    for rank, i in enumerate(sorted(usable, key=lambda i: (-rows[i][2], i))[: 10 * len(usable) // 100], 1):
        rows[i][3] = rank
    return rows


@pytest.mark.parametrize("max_run, buckets", [(1, 10_000), (3, 50)])
def test_same_sample_as_plain_loops(spark, max_run, buckets):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string").withColumn("score", F.lit("old"))
    target = spark.createDataFrame([(t,) for t in TARGET], "text string")
    rows = importance_sample(docs.repartition(3), target, max_run=max_run, buckets=buckets).collect()
    found = {r["doc_id"]: [r["n_features"], r["weight"], r["score"], r["rank"]] for r in rows}
    assert found == _expected(DOCS, TARGET, max_run, buckets)
    assert len(rows) == len(DOCS) and any(r["rank"] for r in rows)


def test_ties_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(7, "one two three " * 9)] * 30 + [(None, "four " * 30)], "doc_id long, text string")
    nothing = docs.where("false")
    ranks = [r["rank"] for r in importance_sample(docs, nothing, percent=50).collect()]
    assert sorted(r for r in ranks if r) == list(range(1, 16))
    assert importance_sample(nothing, docs).collect() == []


def test_crc_of_spans_of_any_length():
    data = np.random.default_rng(1).integers(0, 256, 5000).astype(np.uint8)
    lengths = np.array([1, 2, 3, 4, 5, 63, 64, 65, 127, 128, 129, 1000, 4999])
    starts = 5000 - lengths
    assert span_crcs(data, starts, lengths).tolist() == [crc32(data[5000 - n :].tobytes()) for n in lengths]


def test_runs_stay_within_their_text():
    _, of, words = run_buckets([b"a b", b"", b"c"], 2, 10)
    assert sorted(of.tolist()) == [0, 0, 0, 2] and words.tolist() == [2, 0, 1]
