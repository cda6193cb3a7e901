"""The item catalog: XML snapshots of (code, name, validity) per item."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.config import ACTIVE_MARKER
from pricelens.sources.xml_pages import envelope_columns, parse_envelope

CATALOG_FIELDS = ["rn", "ic", "in", "ed"]


def catalog_page_view(catalog_pages: DataFrame) -> DataFrame:
    """Catalog pages with their envelope parsed once."""
    parsed = catalog_pages.select("fetch_id", "fetched_at", "page_no",
                                  parse_envelope(F.col("body"), CATALOG_FIELDS).alias("_x"))
    return parsed.select("fetch_id", "fetched_at", "page_no", *envelope_columns(F.col("_x")))


def parse_catalog(catalog_pages: DataFrame) -> DataFrame:
    """One row per (fetch_id, item_code) of every well-formed catalog page.

    Items with an empty or missing code are dropped; a code listed twice in a fetch
    keeps its later occurrence in document order (page, then position).  Name and
    validity are the texts as written, ``''`` when empty or missing.
    """
    view = catalog_page_view(catalog_pages).where(F.col("parsed"))
    items = view.select("fetch_id", "fetched_at", "page_no",
                        F.posexplode("items").alias("pos", "it"))
    rows = items.select(
        "fetch_id", "fetched_at", "page_no", "pos",
        F.col("it")["ic"].alias("item_code"),
        F.coalesce(F.col("it")["in"], F.lit("")).alias("item_name"),
        F.coalesce(F.col("it")["ed"], F.lit("")).alias("validity"),
    ).where(F.col("item_code").isNotNull() & (F.col("item_code") != ""))
    last = rows.groupBy("fetch_id", "item_code").agg(
        F.max_by(F.struct("item_name", "validity"), F.struct("page_no", "pos")).alias("v"),
        F.max("fetched_at").alias("fetched_at"))
    return last.select("fetch_id", "item_code", F.col("v.item_name").alias("item_name"),
                       F.col("v.validity").alias("validity"), "fetched_at")


def newest_fetch(catalog: DataFrame) -> DataFrame:
    """The one fetch with the greatest fetched_at among fetches with items (ties: fetch_id)."""
    fetches = catalog.groupBy("fetch_id").agg(F.max("fetched_at").alias("fetch_time"))
    return (fetches.orderBy(F.col("fetch_time").desc(), F.col("fetch_id").desc()).limit(1)
            .select(F.col("fetch_id").alias("newest_fetch_id")))


def current_catalog(catalog_pages: DataFrame) -> DataFrame:
    """Parsed rows of the newest fetch that yields at least one item."""
    # A snapshot lists a few hundred items, so one fetch is one bounded row; that way the
    # pages are parsed once for both finding the newest fetch and reading it.
    item = F.struct("item_code", "item_name", "validity", "fetched_at")
    fetches = parse_catalog(catalog_pages).groupBy("fetch_id").agg(
        F.max("fetched_at").alias("fetch_time"), F.collect_list(item).alias("items"))
    newest = fetches.orderBy(F.col("fetch_time").desc(), F.col("fetch_id").desc()).limit(1)
    return newest.select("fetch_id", F.inline("items"))


def active_items(catalog: DataFrame, item_codes: Sequence[str] | None = None) -> DataFrame:
    """Items whose validity text contains the "since" marker, optionally allow-listed."""
    kept = catalog.where(F.col("validity").contains(ACTIVE_MARKER))
    if item_codes:
        kept = kept.where(F.col("item_code").isin(list(item_codes)))
    return kept.select("item_code", "item_name", "validity")
