"""The corpus pipeline's stages on odd rows and on a whole small corpus."""

from __future__ import annotations

from conftest import prose
from pyspark.sql import functions as F

import corpus_pipeline
from starmart.llm import pii


def test_every_stage_takes_odd_rows_and_empty_tables(spark, docs, no_docs, sf001):
    docs = docs.withColumn("doc_id", F.col("doc_id") + 1_000_000)  # ids without labels
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, sf001)
        assert result.schema.names == docs.columns, name
        assert result.where("doc_id between 1000100 and 1000199").select("doc_id").distinct().count() == 40, name
        assert not stage(spark, no_docs, sf001).count()


def test_rows_that_repeat_an_id_are_told_apart(spark):
    copied, unique, other = prose(1), prose(2), prose(3)
    rows = [(5, copied), (7, copied), (7, unique), (7, unique), (42, other), (None, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each(spark, frame, "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(5, copied), (7, unique), (42, other), (None, None)], key=str)


def test_stages_follow_each_other(spark, sf01):
    docs, sizes = spark.read.parquet(f"{sf01}/documents.parquet"), []
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf01).cache()
        assert docs.columns == columns
        sizes.append(docs.count())
    assert 800 < sizes[-1] <= sizes[1] == sizes[0] < 1000
    assert docs.where("n_chars <> length(text)").count() == 0
    assert pii.find_personal_data(docs).where("size(spans) > 0").count() == 0


def test_run_packs_what_is_left(spark, sf001):
    assert corpus_pipeline.run(spark, sf001).selectExpr("sum(length) as n").first().n > 0
