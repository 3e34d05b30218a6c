"""Fill-in-middle texts against a loop over units, and back to the original."""

import hashlib
import re

from pyspark.sql import functions as F

from keyforge.llm.fill_in_middle import fill_in_middle, restored

TEXTS = [
    "One two, three.",
    "",
    None,
    "No cuts in here: <M> is a marker",
    "été à Paris 🙂\n\n  x",
    "<<P",
    "S>" * 40,
    "word " * 3000,
    "\r\n\t",
    *(f"Text number {n}, with some words" for n in range(60)),
]


def _expected(doc_id: int, text: str) -> tuple:
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return text, len(units), "plain", None, None
    a, b = sorted(n % (len(units) + 1) for n in h[:2])
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < 20:
        return f"<S>{suffix}<P>{prefix}<M>{middle}", len(units), "spm", len(prefix), len(middle)
    return f"<P>{prefix}<S>{suffix}<M>{middle}", len(units), "psm", len(prefix), len(middle)


def test_cuts_and_round_trip(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").withColumn("form", F.lit("old"))
    docs = docs.union(docs.limit(1))  # a repeated row
    rows = fill_in_middle(docs).withColumn("back", restored("text", "form")).collect()
    assert len(rows) == len(TEXTS) + 1
    for row in rows:
        text = TEXTS[row["doc_id"]] or ""
        assert (row["text"], row["n_units"], row["form"], row["prefix_chars"], row["middle_chars"]) == _expected(row["doc_id"], text)
        assert row["back"] == text
    assert {row["form"] for row in rows} == {"plain", "psm", "spm"}


def test_null_id_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b c")], "doc_id long, text string")
    assert fill_in_middle(docs, plain_percent=0).first()["form"] != "plain"
    assert fill_in_middle(docs.where("false")).collect() == []
