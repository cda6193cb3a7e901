"""Parsing of archived XML pages with a declared schema (``from_xml``, never inferred).

Both the price feed and the item catalog use one envelope:
``response{header{resultCode, resultMsg}, body{items{item[]}, totalCount}}``.  Leaf
values are read as text exactly as written (entities decoded, no trimming); an empty
tag is NULL.  A truncated or otherwise malformed body sets ``_corrupt_record``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

XML_OPTIONS = {
    "ignoreSurroundingSpaces": "false",
    "nullValue": "",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
}


def envelope_schema(item_fields: Sequence[str]) -> T.StructType:
    """Schema of the XML envelope with ``item`` elements holding ``item_fields`` as text."""
    item = T.StructType([T.StructField(f, T.StringType()) for f in item_fields])
    return T.StructType([
        T.StructField("header", T.StructType([
            T.StructField("resultCode", T.StringType()),
            T.StructField("resultMsg", T.StringType())])),
        T.StructField("body", T.StructType([
            T.StructField("items", T.StructType([T.StructField("item", T.ArrayType(item))])),
            T.StructField("totalCount", T.StringType())])),
        T.StructField("_corrupt_record", T.StringType()),
    ])


def parse_envelope(body: Column, item_fields: Sequence[str]) -> Column:
    """The parsed envelope struct of one XML body.

    The struct comes out of a one-element ``explode``.  Spark moves no filter and copies no
    expression through a generator, so a body is parsed once however many columns and
    filters use the result.
    """
    return F.explode(F.array(F.from_xml(body, envelope_schema(item_fields), XML_OPTIONS)))


def envelope_columns(x: Column, http_status: Column | None = None) -> list[Column]:
    """Derived page columns: result code and message, total, items, item count,
    whether the body parsed, and the quarantine reason (NULL for a good page)."""
    malformed = x.isNull() | x["_corrupt_record"].isNotNull()
    items = F.when(~malformed, x["body"]["items"]["item"])
    reason = F.when(x.isNull(), F.lit("null body")).when(
        x["_corrupt_record"].isNotNull(), F.lit("malformed xml"))
    if http_status is not None:
        reason = F.when(http_status.isNull() | (http_status != 200),
                        F.concat(F.lit("http status "), F.coalesce(http_status.cast("string"),
                                                                  F.lit("missing")))
                        ).otherwise(reason)
    return [
        F.coalesce(x["header"]["resultCode"], F.lit("")).alias("result_code"),
        F.coalesce(x["header"]["resultMsg"], F.lit("")).alias("result_msg"),
        F.coalesce(x["body"]["totalCount"].try_cast("int"), F.lit(0)).alias("total_count"),
        items.alias("items"),
        F.when(items.isNull(), F.lit(0)).otherwise(F.size(items)).cast("int").alias("item_count"),
        (~malformed).alias("parsed"),
        reason.alias("reason"),
    ]
