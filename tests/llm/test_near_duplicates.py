import random
from collections import defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from keyforge.llm import simhash
from keyforge.llm.components import connected_components
from keyforge.llm.line_dedup import drop_repeated_lines, near_pairs

DOCS = "doc_id long, text string, lang string"


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    runs = [words[i : i + 3] for i in range(len(words) - 2)] or [words][: len(words)]
    hashes = [xxhash.xxh64_intdigest(b" ".join(run), 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups_of(nodes, linked):
    """The smallest node reachable from each node."""
    found = {}
    for start in sorted(nodes):
        waiting = [start]
        while waiting:
            node = waiting.pop()
            if node not in found:
                found[node] = start
                waiting += linked[node]
    return found


def test_fingerprints_and_groups_equal_brute_force(spark):
    rng = random.Random(5)
    base = [" ".join(rng.choice("ab cd ef gh ij kl mn".split()) + str(rng.randint(0, 9)) for _ in range(60)) for _ in range(12)]
    texts = [None, "", " \n", "One", "one", "two words", *base, *base[:4]]
    for text in base * 3:
        words = text.split()
        words[rng.randrange(60)] = "changed"
        texts.append(" ".join(words))
    rows = list(enumerate(texts))
    prints = {i: plain_fingerprint(t) for i, t in rows}
    linked = defaultdict(list)
    for i, a in prints.items():
        linked[i] = [j for j, b in prints.items() if (a ^ b).bit_count() <= 3]
    expected = groups_of(prints, linked)
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], DOCS)
    got = simhash.near_duplicates(docs).collect()
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in got} == {
        (i, f"{prints[i]:016x}", expected[i]) for i in prints
    }


def test_all_pairs_within_three_bits_are_found_once(spark):
    rng = random.Random(1)
    values = {0, (1 << 64) - 1}
    while len(values) < 400:
        value = rng.choice(sorted(values)) if rng.random() < 0.8 else rng.getrandbits(64)
        for bit in rng.sample(range(64), rng.randint(1, 4)):
            value ^= 1 << bit
        values.add(value)
    signed = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    expected = [(a, b) for i, a in enumerate(signed) for b in signed[i + 1 :] if ((a ^ b) % (1 << 64)).bit_count() <= 3]
    got = simhash.near_pairs(spark.createDataFrame([(v,) for v in signed], "bits long")).collect()
    assert sorted(map(tuple, got)) == expected


def test_one_document_of_a_group_stays(spark):
    text = " ".join(f"word{i}" for i in range(40))
    rows = [(3, text, "x"), (1, text, "y"), (1, text, "y"), (None, "another text altogether", "z"), (7, None, "z"), (8, "", "z")]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((r.doc_id or 0, r.lang) for r in kept) == [(0, "z"), (1, "y"), (7, "z")]
    assert simhash.drop_near_duplicates(spark.createDataFrame([], DOCS)).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    star = [(50, i) for i in range(1, 30)] + [(50, 50), (3, 2)]
    found = connected_components(spark.createDataFrame(chain + star, "a long, b long"))
    expected = {i: 100 for i in range(100, 141)} | {i: 1 for i in [*range(1, 30), 50]}
    assert {r.node: r.component for r in found.collect()} == expected


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


@pytest.mark.parametrize("limit", [1, 2, 3])
def test_line_pairs_equal_brute_force(spark, limit):
    rng = random.Random(limit)
    lines = set()
    while len(lines) < 150:
        chars = list(rng.choice(sorted(lines))) if lines and rng.random() < 0.7 else rng.choices("abcé😀", k=rng.randint(4, 14))
        for _ in range(rng.randint(0, 3)):
            at = rng.randrange(len(chars))
            chars[at : at + rng.randint(0, 1)] = rng.choice(["", "a", "b"]) if len(chars) > 4 else "c"
        lines.add("".join(chars))
    lines = sorted(lines)
    expected = {(a, b) for a in range(len(lines)) for b in range(a) if edits(lines[a], lines[b]) <= limit}
    pieces = spark.createDataFrame([(n, n, n, line) for n, line in enumerate(lines)], "name long, check long, at long, piece string")
    got = near_pairs(pieces, limit).collect()
    assert sorted((r["name"], r.kept) for r in got) == sorted(expected)


def test_repeated_lines_go_but_the_first(spark):
    long = "A line that is long enough to be compared with the others."
    near = long.replace("others", "other")
    rows = [
        (2, f"{near}\nshort\nshore\nown text, which no other document holds a copy of", "a"),
        (1, f"short\n***\n{long}\n{long}\n***", "b"),
        (1, f"short\n***\n{long}\n{long}\n***", "b"),
        (5, long, "c"),
        (None, None, "d"),
        (6, "", "e"),
    ]
    docs = spark.createDataFrame(rows, DOCS).withColumn("line", F.lit(1)).withColumn("n_lines_dropped", F.lit("old"))
    got = {(r.doc_id, r.text, r.lang, r.n_lines_dropped) for r in drop_repeated_lines(docs).collect()}
    assert got == {
        (2, "shore\nown text, which no other document holds a copy of", "a", 2),
        (1, f"short\n***\n{long}\n***", "b", 1),
        (5, "", "c", 1),
        (None, None, "d", 0),
        (6, "", "e", 0),
    }
    assert drop_repeated_lines(docs).count() == len(rows)
    assert drop_repeated_lines(docs.limit(0)).count() == 0


def _texts_left(spark, texts):
    rows = [(n, text, "") for n, text in enumerate(texts)]
    return [r.text for r in sorted(drop_repeated_lines(spark.createDataFrame(rows, DOCS)).collect())]


def test_passages_within_longer_lines_go(spark):
    passage = [
        "The old mill by the river has ground the corn of four villages since it was built.",
        "Its wheel turned day and night in autumn, when carts stood in a long row at the gate.",
        "Yes.",
        "Nobody remembers today who carved the two lions over the door of the miller's house.",
    ]
    typo = passage[3].replace("remembers", "remembrs")
    own = "These words of a guide book stand in no other text, so they have to stay where they are."
    last = "This is how the chapter ends, and it is not told anywhere else what became of the mill."
    texts = [" ".join(passage), f"{own} {' '.join([*passage[:3], typo])} {last}\n\nend"]
    assert _texts_left(spark, texts) == [texts[0], f"{own} {last}\n\nend"]


def test_passages_without_sentence_ends_go_wherever_they_stand(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("aeioubcdfgklmnprst", k=rng.randint(2, 8)))
    passage = " ".join(word() for _ in range(150))
    starts = [" ".join(word() for _ in range(n)) for n in (3, 17, 40)]
    left = _texts_left(spark, [f"{start} {passage}" for start in starts])
    assert left[0] == f"{starts[0]} {passage}"
    for text, start in zip(left[1:], starts[1:]):
        assert text.startswith(start) and len(text) < len(start) + len(passage) / 3


def test_sentences_that_say_something_else_stay(spark):
    capital = "The capital city of {} is {}, as every child learns at school there."
    texts = [capital.format(*names) for names in (("France", "Paris"), ("Spain", "Paris"), ("Spain", "Madrid"))]
    texts += [f"In the year {year} the river rose higher than ever before." for year in (1911, 1912)]
    texts += [f"It was told that {name} had seen the ship from the tower." for name in ("Mark", "Mary")]
    assert _texts_left(spark, texts) == texts


def test_small_changes_do_not_add_up(spark):
    """Of lines that each differ by one more letter, none goes without a near copy that stays."""
    line = "the lines of this poem change by one letter at a time until none is left"
    texts = [("z" * n + line[n:]).replace(" ", "-") for n in range(19)]
    left = [text for text in _texts_left(spark, texts) if text]
    assert left[0] == texts[0] and texts[-1] in left
    assert all(text in left or any(edits(text, other) <= 1 for other in left) for text in texts)
