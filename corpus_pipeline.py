"""Turn crawled documents into packed training sequences.

Each stage takes the rows that the one before kept, with the columns of
``documents``; the last places every document's tokens in training sequences.

Null texts count as empty and stay until the last stage, which gives them an end
token. Repeated rows share their outcome, except that one document of each group
of near duplicates stays. Columns beside the id and the text are carried along
and can have any names; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from keyforge.llm import decontaminate, line_dedup, packing, simhash, toxicity
from keyforge.llm.common import read_table, stored


def _by_text(docs: DataFrame, work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``work`` applied to ids and texts; the other columns wait in one column
    meanwhile, so that none of them is taken for one that ``work`` adds."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    packed = F.struct(*others) if others else F.lit(True)
    done = work(docs.select("doc_id", "text", packed.alias("others")))
    return done.select(*[F.col("others")[c].alias(c) if c in others else F.col(c) for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below the threshold."""
    model = toxicity.fit_on_labels(spark, tables_dir)
    return _by_text(docs, lambda texts: toxicity.score_toxicity(texts, model).where(F.col("score") < toxicity.THRESHOLD))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without lines and passages that an earlier one has. The
    first by document id and place stays; ``n_chars`` follows the text."""
    cut = _by_text(docs, line_dedup.drop_repeated_lines)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cut


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id."""
    return _by_text(docs, simhash.drop_near_duplicates)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    benchmark = read_table(spark, tables_dir, "benchmark")
    return _by_text(docs, lambda texts: decontaminate.decontaminate(texts, benchmark))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where each document's tokens go in sequences of 2048."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table, each written before the next reads it."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), "corpus-stage")
    return docs
