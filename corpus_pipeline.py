"""Turns raw documents into token ids for training, stage by stage.

Every stage takes (spark, docs, root), works on all documents that the one before kept, and
is written to the shared working folder before the next one reads it.  A lost executor or a
restart therefore costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm import benchmarks, credentials, languages, similar, tokens
from pricelens.llm.components import staged


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that are in no known language; fill in missing language labels.

    Null texts and texts without letters are in no language.
    """
    model = languages.fit_languages(docs)
    found = docs.withColumn("_found", languages.predict_language(F.col("text"), model, spark))
    return (found.where("_found.accepted").withColumn("lang", F.coalesce("lang", "_found.lang"))
            .select(docs.columns))


def one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the first document of every group of similar ones.

    Rows without an id can't represent a group and stay as they are.
    """
    groups = similar.similar_documents(docs)
    first = groups.where("doc_id = component_id").select("doc_id").distinct()
    kept = docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.unionByName(docs.where("doc_id is null")).select(docs.columns)


def no_test_items(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that contain an item of a benchmark."""
    items = spark.read.parquet(f"{root}/benchmark.parquet")
    return docs.where(F.size(benchmarks.contained_items(F.col("text"), items)) == 0)


def masked_credentials(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace live-looking credentials by a mark; widely copied examples stay."""
    masked = credentials.mask_credentials(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def token_ids(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Encode every text with the byte-level vocabulary in TOKENIZER_DIR and decode it again.

    ``decoded_sha256`` is the digest of the decoded text, so a reader of the tokens can tell
    that they give back the text.
    """
    codec = tokens.BytePairCodec(spark, os.path.join(os.environ["TOKENIZER_DIR"], tokens.BYTE_BPE))
    return docs.select("doc_id", codec.round_trip("text").alias("x")).select(
        "doc_id", "x.tokens", F.sha2("x.decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("language", known_language),
    ("similar documents", one_of_each_group),
    ("benchmark items", no_test_items),
    ("credentials", masked_credentials),
    ("tokens", token_ids),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table under ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
