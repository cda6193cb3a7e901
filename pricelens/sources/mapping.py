"""The price-code to index-code mapping (a small seed table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.tables import SCHEMAS

MAPPING_COLUMNS = ["kostat_code", "kostat_name", "ecos_code", "ecos_name",
                   "mapping_notes", "confidence"]


def load_mapping(mapping: DataFrame) -> DataFrame:
    """Unique (kostat_code, ecos_code) pairs with ``confidence`` defaulting to ``HIGH``.

    Repeated pairs keep one row (the smallest by the remaining columns, so the choice
    does not depend on file order).
    """
    rest = ["kostat_name", "ecos_name", "mapping_notes", "confidence"]
    pairs = mapping.groupBy("kostat_code", "ecos_code").agg(
        F.min(F.struct(*rest)).alias("r"))
    return pairs.select(
        "kostat_code", F.col("r.kostat_name").alias("kostat_name"), "ecos_code",
        F.col("r.ecos_name").alias("ecos_name"), F.col("r.mapping_notes").alias("mapping_notes"),
        F.coalesce(F.col("r.confidence"), F.lit("HIGH")).alias("confidence"))


def read_mapping_csv(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """Read a mapping seed file as text columns (codes keep their leading zeros)."""
    raw = spark.read.csv(path, schema=SCHEMAS["item_mapping"], header=header)
    return load_mapping(raw)


LOAD_MAPPING_SQL = """
SELECT kostat_code, min(kostat_name) AS kostat_name, ecos_code, min(ecos_name) AS ecos_name,
       min(mapping_notes) AS mapping_notes, coalesce(min(confidence), 'HIGH') AS confidence
FROM item_mapping GROUP BY kostat_code, ecos_code
"""
