"""Schema and catalog drift: catalog changes against a rolling baseline, and index field
presence against the fixed field list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelens import config
from pricelens.functions import latest_per_key
from pricelens.sources.catalog import catalog_page_view, parse_catalog
from pricelens.sources.index_pages import index_page_view

BASELINE_VALUE_SCHEMA = T.MapType(T.StringType(), T.StructType([
    T.StructField("name", T.StringType()), T.StructField("ed", T.StringType())]))


def latest_baseline(baselines: DataFrame) -> DataFrame:
    """The newest baseline per (source, check_type), one row per catalog item in it."""
    latest = latest_per_key(baselines, ["source", "check_type"], ["checked_at", "id"],
                            ["id", "checked_at", "baseline_value"])
    items = latest.select(
        "source", "check_type", F.col("id").alias("baseline_id"), "checked_at",
        F.explode(F.from_json("baseline_value", BASELINE_VALUE_SCHEMA)).alias("item_code", "v"))
    return items.select("source", "check_type", "baseline_id", "checked_at", "item_code",
                        F.col("v.name").alias("item_name"),
                        F.coalesce(F.col("v.ed"), F.lit("")).alias("validity"))


def catalog_baseline(baselines: DataFrame, source: str = config.CATALOG_SOURCE,
                     check_type: str = config.CATALOG_CHECK_TYPE) -> DataFrame:
    """Items of the newest stored catalog baseline (item_code, item_name, validity)."""
    b = baselines.where((F.col("source") == source) & (F.col("check_type") == check_type))
    return latest_baseline(b).select("item_code", "item_name", "validity")


def renamed_items(current: DataFrame, baseline: DataFrame) -> DataFrame:
    """Codes in both snapshots whose names differ exactly (NULL equals only NULL)."""
    c = current.select("item_code", F.col("item_name").alias("new_name"))
    b = baseline.select("item_code", F.col("item_name").alias("old_name"))
    return (b.join(c, "item_code").where(~F.col("old_name").eqNullSafe(F.col("new_name")))
            .select("item_code", "old_name", "new_name"))


def _changes(joined: DataFrame, keys: list[str]) -> DataFrame:
    in_c, in_b = F.col("_in_c").isNotNull(), F.col("_in_b").isNotNull()
    change = (F.when(in_c & ~in_b, "added").when(in_b & ~in_c, "removed")
              .when(~F.col("old_name").eqNullSafe(F.col("new_name")), "renamed"))
    return joined.select(*keys, change.alias("change"), "old_name", "new_name") \
        .where(F.col("change").isNotNull())


def catalog_changes(current: DataFrame, baseline: DataFrame) -> DataFrame:
    """Added, removed and renamed codes between a baseline and the current catalog."""
    c = current.select("item_code", F.col("item_name").alias("new_name"), F.lit(1).alias("_in_c"))
    b = baseline.select("item_code", F.col("item_name").alias("old_name"), F.lit(1).alias("_in_b"))
    out = _changes(b.join(c, "item_code", "full_outer"), ["item_code"])
    return out.select(
        "item_code", "change",
        F.when(F.col("change") != "added", F.col("old_name")).alias("old_name"),
        F.when(F.col("change") != "removed", F.col("new_name")).alias("new_name"))


def newest_catalog_fetch(catalog_pages: DataFrame) -> DataFrame:
    """The single newest fetch of the catalog pages, whether or not it parsed."""
    fetches = catalog_pages.groupBy("fetch_id").agg(F.max("fetched_at").alias("fetch_time"))
    return fetches.orderBy(F.col("fetch_time").desc(), F.col("fetch_id").desc()).limit(1)


def check_catalog_drift(catalog_pages: DataFrame, baselines: DataFrame) -> DataFrame:
    """One row: drift, added, removed, renamed, details, error for the newest fetch."""
    newest = newest_catalog_fetch(catalog_pages)
    current = parse_catalog(catalog_pages).join(F.broadcast(newest.select("fetch_id")), "fetch_id")
    baseline = catalog_baseline(baselines)
    changes = catalog_changes(current, baseline)
    unreadable = (catalog_page_view(catalog_pages).where(~F.col("parsed"))
                  .join(F.broadcast(newest.select("fetch_id")), "fetch_id", "left_semi")
                  .agg(F.count(F.lit(1)).alias("n_bad")))
    n_cur = current.agg(F.count(F.lit(1)).alias("n_cur"))
    n_base = baseline.agg(F.count(F.lit(1)).alias("n_base"))
    ch = F.col("change")
    # The changed codes of one catalog snapshot: a bounded list (a few hundred items at most).
    counts = changes.agg(
        F.count_if(ch == "added").alias("a"), F.count_if(ch == "removed").alias("r"),
        F.count_if(ch == "renamed").alias("n"),
        F.sort_array(F.collect_list(F.when(ch == "added", F.col("item_code")))).alias("la"),
        F.sort_array(F.collect_list(F.when(ch == "removed", F.col("item_code")))).alias("lr"),
        F.sort_array(F.collect_list(F.when(ch == "renamed", F.col("item_code")))).alias("ln"))
    row = n_cur.crossJoin(n_base).crossJoin(counts).crossJoin(unreadable)  # one row each
    # A fetch of which a page is unreadable would report that page's items as removed.
    error = (F.col("n_cur") == 0) | (F.col("n_bad") > 0)
    first = F.col("n_base") == 0
    any_change = (F.col("a") + F.col("r") + F.col("n")) > 0

    def count(c: str) -> Column:
        return F.when(error, F.lit(None)).when(first, F.lit(0)).otherwise(F.col(c)).cast("long")

    details = F.when(~error & ~first & any_change, F.to_json(F.struct(
        F.col("la").alias("added"), F.col("lr").alias("removed"), F.col("ln").alias("renamed"))))
    return row.select(
        (~error & ~first & any_change).alias("drift"),
        count("a").alias("added"), count("r").alias("removed"), count("n").alias("renamed"),
        details.alias("details"),
        F.when(error, F.lit("newest catalog fetch is malformed or has no items")).alias("error"))


def catalog_drift_history(catalog_pages: DataFrame) -> DataFrame:
    """Every catalog fetch replayed in time order against a rolling baseline.

    The baseline seen by a good fetch is the previous good fetch, so each fetch's rows
    are joined once with its predecessor's rows: work is linear in the catalog rows.  The
    window over fetches holds one row per fetch (one per check run).
    """
    fetches = catalog_pages.groupBy("fetch_id").agg(F.max("fetched_at").alias("fetched_at"))
    rows = parse_catalog(catalog_pages).select("fetch_id", "item_code", "item_name")
    unreadable = catalog_page_view(catalog_pages).where(~F.col("parsed")).select("fetch_id").distinct()
    good = (rows.select("fetch_id").distinct().join(unreadable, "fetch_id", "left_anti")
            .withColumn("_good", F.lit(True)))
    f = fetches.join(good, "fetch_id", "left").withColumn("_good", F.coalesce("_good", F.lit(False)))
    w = Window.orderBy("fetched_at", "fetch_id")
    prev_good = F.last(F.when(F.col("_good"), F.col("fetch_id")), ignorenulls=True).over(
        w.rowsBetween(Window.unboundedPreceding, -1))
    f = f.withColumn("prev_fetch_id", prev_good)
    pairs = f.where(F.col("_good") & F.col("prev_fetch_id").isNotNull()).select(
        "fetch_id", "prev_fetch_id")
    cur = rows.join(pairs.select("fetch_id"), "fetch_id").select(
        "fetch_id", "item_code", F.col("item_name").alias("new_name"), F.lit(1).alias("_in_c"))
    prev_rows = rows.select(F.col("fetch_id").alias("prev_fetch_id"), "item_code",
                            F.col("item_name").alias("old_name"))
    prev = prev_rows.join(pairs, "prev_fetch_id").select(
        "fetch_id", "item_code", "old_name", F.lit(1).alias("_in_b"))
    changes = _changes(prev.join(cur, ["fetch_id", "item_code"], "full_outer"),
                       ["fetch_id", "item_code"])
    ch = F.col("change")
    counts = changes.groupBy("fetch_id").agg(
        F.count_if(ch == "added").alias("a"), F.count_if(ch == "removed").alias("r"),
        F.count_if(ch == "renamed").alias("n"))
    out = f.join(counts, "fetch_id", "left")

    def count(c: str) -> Column:
        return F.when(~F.col("_good"), F.lit(None)).otherwise(F.coalesce(F.col(c), F.lit(0))).cast("long")

    drift = F.col("_good") & ((count("a") + count("r") + count("n")) > 0)
    return out.select("fetch_id", "fetched_at", F.coalesce(drift, F.lit(False)).alias("drift"),
                      (~F.col("_good")).alias("error"), count("a").alias("added"),
                      count("r").alias("removed"), count("n").alias("renamed"))


def check_field_drift(index_pages: DataFrame,
                      expected: list[str] | None = None) -> DataFrame:
    """Per index page: fields of the first row missing from / added to the fixed list."""
    expected = expected or config.INDEX_FIELDS
    view = index_page_view(index_pages)
    exp = F.array(*[F.lit(f) for f in expected])
    keys = F.map_keys(F.col("rows")[0])
    has_rows = F.col("row_count") > 0
    missing = F.when(~F.col("has_data"), F.lit(None)).when(~has_rows, F.array().cast("array<string>")) \
        .otherwise(F.array_sort(F.array_except(exp, keys)))
    extra = F.when(~F.col("has_data"), F.lit(None)).when(~has_rows, F.array().cast("array<string>")) \
        .otherwise(F.array_sort(F.array_except(keys, exp)))
    drift = F.when(~F.col("has_data"), True).otherwise((F.size(missing) > 0) | (F.size(extra) > 0))
    return view.select("request_id", "page_no", drift.alias("drift"),
                       missing.cast("array<string>").alias("missing"),
                       extra.cast("array<string>").alias("extra"))


def field_baselines(index_pages: DataFrame) -> DataFrame:
    """The field set of every index page that returned rows, as a baseline row.

    The page's first row is the sample.  ``baseline_value`` is a JSON object with the sorted
    field names, and ``drift_details`` names what is missing or extra.
    """
    view = index_page_view(index_pages).where(F.col("row_count") > 0).select(
        "request_id", "page_no", "fetched_at", F.array_sort(F.map_keys(F.col("rows")[0])).alias("fields"))
    expected = F.array(*map(F.lit, config.INDEX_FIELDS))
    missing, extra = F.array_except(expected, "fields"), F.array_except("fields", expected)
    drift = (F.size(missing) > 0) | (F.size(extra) > 0)
    details = F.concat_ws("; ", F.when(F.size(missing) > 0, F.concat(F.lit("missing: "), F.array_join(missing, ", "))),
                          F.when(F.size(extra) > 0, F.concat(F.lit("extra: "), F.array_join(extra, ", "))))
    return view.select(
        F.lit("ECOS").alias("source"), F.lit("field_presence").alias("check_type"),
        F.to_json(F.struct("fields")).alias("baseline_value"), F.col("fetched_at").alias("checked_at"),
        drift.alias("drift_detected"), F.when(drift, details).alias("drift_details"))


# DuckDB statement of the newest baseline per source and check type over a ``baselines`` view.
LATEST_BASELINE_SQL = """
WITH b AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source, check_type
                                              ORDER BY checked_at DESC, id DESC) AS rn
                 FROM baselines) WHERE rn = 1),
k AS (SELECT source, check_type, id, checked_at, baseline_value,
             unnest(json_keys(baseline_value)) AS item_code FROM b)
SELECT source, check_type, id AS baseline_id, checked_at, item_code,
       json_extract_string(json_extract(baseline_value, '$."' || item_code || '"'), '$.name') AS item_name,
       coalesce(json_extract_string(json_extract(baseline_value, '$."' || item_code || '"'), '$.ed'), '')
         AS validity
FROM k
"""
