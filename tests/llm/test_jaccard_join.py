"""Groups of similar documents against a comparison of all pairs."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from keyforge.llm import jaccard_join
from keyforge.llm.jaccard_join import prefix_matches, similar_documents


def _shingles(text: str | None, size: int) -> set:
    words = (text or "").encode().lower().split()
    return {tuple(words[at : at + size]) for at in range(max(1, len(words) - size + 1))} if words else set()


def _expected(docs: list, size: int, percent: int) -> dict:
    sets = [_shingles(text, size) for _, text in docs]
    group = list(range(len(docs)))
    for a, first in enumerate(sets):
        for b, second in enumerate(sets[:a]):
            if first and second and 100 * len(first & second) >= percent * len(first | second):
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    least = {g: min(docs[k][0] for k in range(len(docs)) if group[k] == g) for g in set(group)}
    return {doc_id: (len(sets[k]), least[group[k]]) for k, (doc_id, _) in enumerate(docs)}


def _edited_copies(seed: int) -> list:
    """Made-up texts: some alone, some edited copies of others, and a passage that many share."""
    draw = random.Random(seed)
    words = [f"w{k}" for k in range(400)]
    passage = draw.choices(words, k=12)
    docs = []
    for _ in range(12):
        text = draw.choices(words, k=draw.choice([1, 3, 5, 30, 80]))
        for _ in range(draw.choice([1, 2, 15])):
            copy = list(text)
            for _ in range(draw.randrange(4)):
                copy[draw.randrange(len(copy))] = draw.choice(words)
            docs.append(" ".join(copy + passage * draw.randrange(2)))
    docs += ["", " \t\n", None, "A b C", "a B c", "a b", docs[0], docs[0].upper()]
    draw.shuffle(docs)
    return [(7 * k + 3, text) for k, text in enumerate(docs)]


@pytest.mark.parametrize("seed, size, percent", [(1, 4, 85), (2, 1, 60), (3, 2, 75)])
def test_same_groups_as_all_pairs(spark, seed, size, percent):
    docs = _edited_copies(seed)
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumn("set", F.lit("other"))
    rows = similar_documents(table.repartition(3), shingle_words=size, min_percent=percent).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == _expected(docs, size, percent)
    assert len(rows) == len(docs)


def test_links_that_no_head_finds(spark, monkeypatch):
    """Members that resemble only some of a large group are found by the second join."""
    monkeypatch.setattr(jaccard_join, "HEADS", 1)
    base = [f"w{k}" for k in range(60)]
    docs = [(n, " ".join(base[n:] + [f"x{n}_{k}" for k in range(n)])) for n in range(0, 40, 2)]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    rows = similar_documents(table, shingle_words=1).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == _expected(docs, 1, 85)


def test_sets_just_short_of_the_similarity_rarely_meet(spark, monkeypatch):
    """A large group whose members are alike, but none of them enough, makes few rows."""
    draw = random.Random(5)
    base = [f"w{k}" for k in range(300)]
    docs = []
    for n in range(40):
        changed = set(draw.sample(range(300), 20))
        docs.append((n, " ".join(f"x{n % 20}_{k}" if k in changed else word for k, word in enumerate(base)).encode()))
    made = []
    join = jaccard_join._met_between_groups
    monkeypatch.setattr(jaccard_join, "_met_between_groups", lambda *args: made.append(join(*args)) or made[-1])
    sets = jaccard_join._whole_sets(spark.createDataFrame(docs, "`set` long, text binary"), 1)
    assert jaccard_join.linked_sets(sets, 85).count() == 0
    assert made[0].count() < len(docs)


def test_repeated_and_null_ids_and_empty_table(spark):
    rows = [(None, "a b c d e"), (5, "a b c d e"), (5, "f g h i"), (9, "f g h i"), (None, "alone here"), (5, "a b c d e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted(tuple(r) for r in similar_documents(docs.na.fill({"doc_id": -1})).collect())
    assert found == [(-1, 1, -1), (-1, 2, -1), (5, 1, 5), (5, 2, -1), (5, 2, -1), (9, 1, 5)]
    found = similar_documents(docs).where("doc_id IS NULL").collect()
    assert sorted((r["n_shingles"], r["component_id"]) for r in found if r["component_id"]) == [(2, 5)]
    assert similar_documents(docs.where("false")).collect() == []


def test_costly_documents_take_longer_prefixes():
    assert prefix_matches(np.array([2] * 4 + [5000] * 16), 17) == 1
    assert prefix_matches(np.array([900] * 8 + [1000] * 40), 41) > 1
