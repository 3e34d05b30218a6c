"""Quality counts against plain Python, and verdicts for texts without words."""

import re
from collections import Counter

from keyforge.llm.perplexity import fit_ngrams, judge_quality, text_counts

TEXTS = [
    "",
    " \n\t\n ",
    "one two three one two three\n\n one\n one\n#*$ %&|<>",
    "a a a a a",
    "été à la carte\nété à la carte\n",
    "x\x0by\x0cz w",
]


def _expected(text: str) -> tuple:
    words = re.findall("[^\x20\x09-\x0d]+", text)
    runs = Counter(zip(words, words[1:], words[2:]))
    hit = {at + k for at in range(len(words) - 2) if runs[tuple(words[at : at + 3])] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search("[^\x20\x09-\x0d]", line)]
    repeated = sum(line in lines[:at] for at, line in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(hit)


def test_counts_as_in_plain_python():
    for text in TEXTS:
        assert text_counts(text.encode()) == _expected(text), text


def test_texts_without_words_fail(spark):
    good = " ".join(f"word{n % 90} follows{n}" for n in range(120))
    rows = [(1, None, "en"), (2, "", None), (3, " \n", "en"), (4, good, "en"), (5, good, None), (5, good, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    judged = {r["doc_id"]: (r["base_failed"], r["kept"]) for r in judge_quality(docs, fit_ngrams(docs)).collect()}
    assert judged == {1: (True, False), 2: (True, False), 3: (True, False), 4: (False, True), 5: (False, True)}
