"""Rearrange documents so that a model learns to fill in a missing middle.

A text is a row of units, each a run of letters or one other character. One
match of the repeated unit over the whole text keeps the end of every
repetition, which gives the number of units and the places of both cuts. The
parts are written back in another order, behind markers from which the text can
be put together again.
"""

from __future__ import annotations

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from keyforge.llm.common import per_chunk, read_table, utf8

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN_PERCENT = 10  # of texts left as they are
SUFFIX_FIRST_PERCENT = 20  # of the rearranged ones
_UNITS = regex.compile("([A-Za-z]+|[^A-Za-z])*")
_NEW = ("n_units", "form", "prefix_chars", "middle_chars")


def rearrange(text: str, draw: bytes, plain_percent: int, suffix_first_percent: int) -> tuple:
    """The text for training, its number of units, its form, and the characters
    of prefix and middle. ``draw`` holds four big-endian 32-bit numbers: two
    cuts and two choices."""
    ends = _UNITS.fullmatch(text).ends(1)
    first, second, plain, order = (int.from_bytes(draw[at : at + 4], "big") for at in (0, 4, 8, 12))
    if not text or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)) or plain % 100 >= 100 - plain_percent:
        return text, len(ends), "plain", None, None
    a, b = (ends[cut - 1] if cut else 0 for cut in sorted(n % (len(ends) + 1) for n in (first, second)))
    if order % 100 < suffix_first_percent:
        return f"{SUFFIX}{text[b:]}{PREFIX}{text[:a]}{MIDDLE}{text[a:b]}", len(ends), "spm", a, b - a
    return f"{PREFIX}{text[:a]}{SUFFIX}{text[b:]}{MIDDLE}{text[a:b]}", len(ends), "psm", a, b - a


def fill_in_middle(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    seed: int = 1,
    plain_percent: int = PLAIN_PERCENT,
    suffix_first_percent: int = SUFFIX_FIRST_PERCENT,
) -> DataFrame:
    """``docs`` with rearranged texts, and how each was cut.

    New columns: ``n_units``; ``form``, which is ``psm`` (prefix, suffix,
    middle), ``spm`` (suffix first) or ``plain``; and the code points of prefix
    and middle, null in plain texts. Empty and null texts, and texts that hold a
    marker, stay plain; a null text becomes an empty one. Cuts depend on the seed
    and the id alone, so rows with one id and text share their outcome; a null id
    counts as an empty one. Columns of ``docs`` with the new names are replaced.
    A worker holds one list entry for each unit of a text.
    """
    kept = [c for c in docs.columns if c not in (text_col, *_NEW)]
    new = {"n_units": "long", "form": "string", "prefix_chars": "long", "middle_chars": "long"}
    empty = {text_col: F.lit("")} | {name: F.lit(None).cast(kind) for name, kind in new.items()}
    schema = docs.select(*kept).withColumns(empty).schema
    named = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit("")))

    def work(rows: pa.RecordBatch) -> dict:
        pairs = zip(rows.column("_utf8").to_pylist(), rows.column("_draw").to_pylist())
        found = [rearrange(text.decode(), draw, plain_percent, suffix_first_percent) for text, draw in pairs]
        columns = zip((text_col, *_NEW), zip(*found), (pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()))
        return {c: rows.column(c) for c in kept} | {name: pa.array(values, kind) for name, values, kind in columns}

    drawn = docs.select(*kept, utf8(text_col).alias("_utf8"), F.unhex(F.sha2(named, 256)).alias("_draw"))
    return per_chunk(drawn, "_utf8", work, schema)


def restored(text: Column | str, form: Column | str) -> Column:
    """The text as it was before :func:`fill_in_middle`."""
    text, form = (F.col(c) if isinstance(c, str) else c for c in (text, form))
    in_order = f"(?s)^{PREFIX}(.*?){SUFFIX}(.*?){MIDDLE}(.*)\\z"
    suffix_first = f"(?s)^{SUFFIX}(.*?){PREFIX}(.*?){MIDDLE}(.*)\\z"
    return (
        F.when(form == "psm", F.regexp_replace(text, in_order, "$1$3$2"))
        .when(form == "spm", F.regexp_replace(text, suffix_first, "$2$3$1"))
        .otherwise(text)
    )


def document_fill_in_middle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every row of ``documents`` is cut, with digests of the text for
    training and of the text put together from it again."""
    made = fill_in_middle(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return made.select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("text", 256).alias("output_sha256"),
        F.sha2(restored("text", "form"), 256).alias("restored_sha256"),
    )
