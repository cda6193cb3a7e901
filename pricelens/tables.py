"""Declared schemas of the raw, log and mart tables, and a reader for them.

Tables are read with their declared schema, never an inferred one, so a code such
as ``001`` stays text and a changed file is caught at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


_SIMPLE = {
    "string": T.StringType(), "int": T.IntegerType(), "bigint": T.LongType(), "long": T.LongType(),
    "double": T.DoubleType(), "date": T.DateType(), "timestamp_ntz": T.TimestampNTZType(),
    "boolean": T.BooleanType(),
}


def _type(name: str) -> T.DataType:
    if name.startswith("decimal("):
        precision, scale = name[len("decimal("):-1].split(",")
        return T.DecimalType(int(precision), int(scale))
    if name.startswith("array<"):
        return T.ArrayType(_type(name[len("array<"):-1]))
    return _SIMPLE[name]


def schema_of(columns: str) -> T.StructType:
    """A StructType from ``"name type, name type, ..."`` (flat columns; types as Spark names)."""
    fields = []
    for part in columns.split(", "):
        name, type_name = part.strip().split(" ")
        fields.append(T.StructField(name, _type(type_name), True))
    return T.StructType(fields)


_schema = schema_of


SCHEMAS: dict[str, T.StructType] = {
    "listings": _schema(
        "collected_at timestamp_ntz, item_code string, item_name string, product_id string, "
        "product_name string, sale_price int, discount_price int, benefit_price int, "
        "price_date date, api_call_id string"),
    "index_rows": _schema(
        "id bigint, collected_at timestamp_ntz, stat_code string, stat_name string, "
        "item_code1 string, item_name1 string, item_code2 string, item_name2 string, "
        "item_code3 string, item_name3 string, item_code4 string, item_name4 string, "
        "unit_name string, weight decimal(10,2), time_period string, data_value decimal(10,2), "
        "api_call_id string"),
    "run_log": _schema(
        "id string, source string, endpoint string, request_params string, "
        "started_at timestamp_ntz, finished_at timestamp_ntz, status string, "
        "records_fetched int, error_message string, http_status int"),
    "price_pages": _schema(
        "request_id string, run_id string, item_code string, start_date date, end_date date, "
        "page_no int, fetched_at timestamp_ntz, http_status int, body string"),
    "index_pages": _schema(
        "request_id string, run_id string, stat_code string, start_period string, "
        "end_period string, page_no int, fetched_at timestamp_ntz, body string"),
    "catalog_pages": _schema(
        "fetch_id string, fetched_at timestamp_ntz, page_no int, body string"),
    "baselines": _schema(
        "id bigint, source string, check_type string, baseline_value string, "
        "checked_at timestamp_ntz, drift_detected boolean, drift_details string"),
    "check_log": _schema(
        "id bigint, check_name string, source string, status string, "
        "metric_value decimal(12,4), threshold decimal(12,4), details string, "
        "checked_at timestamp_ntz"),
    "anomaly_flags": _schema(
        "item_code string, item_name string, price_date date, previous_median int, "
        "current_median int, pct_change decimal(8,2), iqr_range int, "
        "flagged_at timestamp_ntz, resolved boolean"),
    "item_mapping": _schema(
        "kostat_code string, kostat_name string, ecos_code string, ecos_name string, "
        "mapping_notes string, confidence string"),
}

# Mart schemas (written by the refresh jobs).
SUMMARY_SCHEMA = _schema(
    "item_code string, item_name string, price_date date, product_count int, "
    "median_price int, mean_price decimal(12,2), min_price int, max_price int, "
    "p25_price int, p75_price int, median_discount decimal(5,2), computed_at timestamp_ntz")
CPI_SCHEMA = _schema(
    "year_month string, item_code string, item_name string, index_value decimal(10,2), "
    "weight decimal(10,2), parent_code string, computed_at timestamp_ntz")

SUMMARY_COLUMNS = [f.name for f in SUMMARY_SCHEMA.fields if f.name != "computed_at"]
CPI_COLUMNS = [f.name for f in CPI_SCHEMA.fields if f.name != "computed_at"]


def table_path(root: str, name: str) -> str:
    """Path of a table under a data root: a ``<name>.parquet`` file or folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one of the known tables under ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """Lazy accessor for the tables under one data root: ``Tables(spark, root).listings``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
