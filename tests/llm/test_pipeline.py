"""The corpus pipeline on a table with nulls and repeated rows."""

import os

from pyspark.sql import functions as F

import corpus_pipeline
from pricelens.llm.components import staged


def test_each_stage_keeps_what_it_should(spark, odd):
    docs = before = spark.read.parquet(os.path.join(odd, "documents.parquet"))
    counts = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = staged(stage(spark, docs, odd), "test")
        assert docs.columns == before.columns, name
        assert docs.join(before, "doc_id", "left_anti").count() == 0
        counts.append(docs.count())
    assert before.count() * 0.97 < counts[0] and counts[0] > counts[1] > counts[2] == counts[3] > 800
    assert docs.where(F.col("text").contains("[credential]")).count() > 0
    done = corpus_pipeline.STAGES[-1][1](spark, docs, odd)
    assert done.columns == ["doc_id", "tokens", "decoded_sha256"]
    changed = done.join(docs.select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("own")), "doc_id")
    assert changed.where("own <> decoded_sha256").count() == 0
    assert done.where(F.size("tokens") > 0).count() == counts[-1]


def test_stages_bear_empty_tables_and_other_columns(spark, odd):
    docs = spark.read.parquet(os.path.join(odd, "documents.parquet")).limit(40)
    for extra in ("row", "found", "spans", "slot", "key"):
        docs = docs.withColumn(extra, F.lit(1))
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), odd).count() == 0
        assert 0 < stage(spark, docs, odd).count() <= 40
