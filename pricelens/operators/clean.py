"""Typing of parsed source rows: listings from price items, index rows from JSON rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.functions import lenient_decimal, lenient_int, strict_date
from pricelens.sources.index_pages import FIELD_COLUMNS


def is_listing(item: Column) -> Column:
    """Whether :func:`clean_listings` keeps a parsed price item: its date must be year-month-day."""
    return strict_date(item["sd"]).isNotNull()


def clean_listings(items: DataFrame, catalog: DataFrame) -> DataFrame:
    """Typed listing rows from parsed price items (request item code attached).

    ``items`` has request_id, page_no, pos, item_code (from the request) and the text
    fields pi, pn, sp, dp, bp, sd.  Rows whose date is not year-month-day are dropped;
    prices lose thousands commas and are NULL when not an integer.  ``item_name`` is the
    code's name in ``catalog`` (item_code, item_name), a small dimension joined by code.
    """
    names = catalog.select("item_code", F.col("item_name").alias("_catalog_name"))
    typed = items.select(
        *[c for c in items.columns if c not in ("pi", "pn", "sp", "dp", "bp", "sd")],
        F.col("pi").alias("product_id"), F.col("pn").alias("product_name"),
        lenient_int(F.col("sp")).alias("sale_price"),
        lenient_int(F.col("dp")).alias("discount_price"),
        lenient_int(F.col("bp")).alias("benefit_price"),
        strict_date(F.col("sd")).alias("price_date"),
    ).where(F.col("price_date").isNotNull())
    return typed.join(names, "item_code", "left").withColumnRenamed("_catalog_name", "item_name")


CLEAN_LISTING_COLUMNS = ["request_id", "page_no", "pos", "item_code", "item_name", "product_id",
                         "product_name", "sale_price", "discount_price", "benefit_price",
                         "price_date"]


def clean_index_rows(rows: DataFrame) -> DataFrame:
    """Weight and value as decimal(10,2): the source's NULL markers (``null`` for weight,
    ``-`` for value), empty and non-numeric text become NULL; commas are not stripped."""
    text = [dst for _, dst in FIELD_COLUMNS if dst not in ("weight", "data_value")]
    keep = [c for c in rows.columns if c not in text + ["weight", "data_value"]]
    return rows.select(
        *keep, *text,
        lenient_decimal(F.col("weight"), ("null", "")).alias("weight"),
        lenient_decimal(F.col("data_value"), ("-", "")).alias("data_value"))
