"""All stages in a row, over odd rows with columns that clash with names used inside."""

import corpus_pipeline
from keyforge.llm.common import read_table, stored
from pyspark.sql import functions as F


def test_stages_keep_columns_and_clean_documents(spark, odd_tables):
    docs = read_table(spark, odd_tables, "documents")
    for name in ("score", "hits", "id", "_key", "gone"):
        docs = docs.withColumn(name, F.lit(name))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stored(stage(spark, docs, odd_tables), "stage")
        assert kept.columns == docs.columns
        assert 0.8 * docs.count() < kept.count() <= docs.count()
        docs = kept
    assert docs.where("score <> 'score' OR n_chars <> length(text)").count() == 0
    placed = stored(corpus_pipeline.pack(spark, docs, odd_tables), "placed")
    assert placed.where("piece = 0").count() == docs.count()
    nothing = docs.where("false")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, nothing, odd_tables).count() == 0
