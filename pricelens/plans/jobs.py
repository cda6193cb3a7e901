"""Jobs: price ingest, index ingest and mart refresh over a Parquet store.

Each job is a short chain of lazy operators ending in a few writes.  Parsed pages are
written once to the store (the page ledger and a staging table) and reread, so the XML
or JSON is parsed a single time per load and a lost executor only recomputes a stage
from durable files.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import functools
import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelens.functions.partitions import prune_months
from pricelens.operators import clean as clean_ops
from pricelens.operators.cpi import monthly_cpi_index
from pricelens.operators.summary import daily_price_summary, group_sizes, summary_by_size
from pricelens.sinks import store as S
from pricelens.sources import catalog as catalog_src
from pricelens.sources import index_pages as index_src
from pricelens.sources import price_pages as price_src

log = logging.getLogger(__name__)

LEDGER_SCHEMA = S.schema_of(
    "run_id string, request_id string, page_no int, page_status string, item_count int, "
    "fetched_at timestamp_ntz, rows_loaded long, load_id string")

# Listings of one item and date that one task may hold; larger groups are split over tasks.
LARGE_GROUP = 20_000_000


class IngestFailed(RuntimeError):
    """Raised after a job has logged runs that failed."""


@dataclasses.dataclass
class PriceIngestResult:
    listings: DataFrame   # rows written by this load
    stats: DataFrame      # collection_stats per run
    runs: DataFrame       # run_log_state of this load's runs


def read_ledger(spark: SparkSession, store: str) -> DataFrame:
    """The page ledger: one row per stored (run, request, page) with its status and rows loaded."""
    return S.of_complete_loads(spark, store, S.read_store(
        spark, S.path_join(store, "page_ledger"), LEDGER_SCHEMA))


def collection_stats(pages: DataFrame, loaded: DataFrame) -> DataFrame:
    """Per run: requests, with and without data, records, errors, first five error items.

    ``pages``: consumed pages (run_id, request_id, item_code, page_status, fetched_at);
    ``loaded``: clean listing rows per page or request (run_id, request_id, rows).
    """
    per_request = pages.groupBy("run_id", "request_id").agg(
        F.first("item_code", ignorenulls=True).alias("item_code"),
        F.max((F.col("page_status") == "ERROR").cast("int")).alias("error"),
        F.min("fetched_at").alias("first_fetched"))
    per_req_rows = loaded.groupBy("run_id", "request_id").agg(F.sum("rows").alias("rows"))
    req = per_request.join(per_req_rows, ["run_id", "request_id"], "left")
    w = Window.partitionBy("run_id").orderBy("first_fetched", "request_id")
    # At most five error requests per run are kept before collecting.
    first_errors = (req.where(F.col("error") == 1)
                    .withColumn("_n", F.row_number().over(w)).where(F.col("_n") <= 5)
                    .groupBy("run_id").agg(F.sort_array(F.collect_list(
                        F.struct("_n", "item_code"))).alias("e")))
    agg = req.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if((F.col("error") == 0) & (F.coalesce(F.col("rows"), F.lit(0)) > 0))
        .alias("with_data"),
        F.coalesce(F.sum("rows"), F.lit(0)).alias("records"),
        F.count_if(F.col("error") == 1).alias("error_requests"))
    out = agg.join(first_errors, "run_id", "left")
    return out.select(
        "run_id", F.col("requests").cast("long"), F.col("with_data").cast("long"),
        (F.col("requests") - F.col("with_data") - F.col("error_requests")).cast("long")
        .alias("without_data"),
        F.col("records").cast("long"), F.col("error_requests").cast("long"),
        F.coalesce(F.transform("e", lambda x: x["item_code"]),
                   F.array().cast("array<string>")).alias("error_items"))


def load_price_pages(spark: SparkSession, pages: DataFrame, catalog_pages: DataFrame,
                     store: str, now: dt.datetime, load_id: str,
                     already_stored: DataFrame | None = None) -> DataFrame:
    """Parse, classify and load the consumable pages of ``pages`` not yet stored.

    Writes listings, quarantined pages and ledger entries under ``load_id``; rewriting the
    same load id replaces them, so a retried load is idempotent.  The load is completed
    after all its writes; interrupted before that, none of its rows count and its pages
    are loaded again.  Returns the ledger rows of this load.
    """
    # Parsing is CPU-heavy: pages are first spread over tasks by (request_id, page_no), so it
    # runs in parallel even when a few large files hold the archive, and copies of a page meet
    # and are parsed once.  Their listings are counted there, so the ledger needs no items.
    parsed = S.path_join(store, "_staging", f"parsed_{load_id}")
    loaded = F.when(F.col("page_status") == "OK", F.size(F.filter("items", clean_ops.is_listing))).otherwise(0)
    (price_src.price_page_view(pages.repartition(*price_src.PAGE_KEYS).dropDuplicates(price_src.PAGE_KEYS))
     .withColumn("rows_loaded", loaded.cast("long")).write.mode("overwrite").parquet(parsed))
    parsed_pages = spark.read.parquet(parsed)
    # Which pages to load follows from their counts alone, so their items stay where they are.
    consumed = price_src.consumed_pages(parsed_pages.drop("items"))
    if already_stored is not None:
        consumed = consumed.join(already_stored.select("run_id", "request_id", "page_no"),
                                 ["run_id", "request_id", "page_no"], "left_anti")
    stage = S.path_join(store, "_staging", f"pages_{load_id}")
    consumed.select(*price_src.PAGE_KEYS).write.mode("overwrite").parquet(stage)
    staged = parsed_pages.join(spark.read.parquet(stage), price_src.PAGE_KEYS, "left_semi")

    quarantine = staged.where(F.col("reason").isNotNull()).select(
        "run_id", "request_id", "page_no", "fetched_at", "http_status", "reason")
    ok = staged.where(F.col("page_status") == "OK")
    names = catalog_src.current_catalog(catalog_pages)
    cleaned = clean_ops.clean_listings(price_src.page_items(ok), names)
    rows = S.listing_rows(cleaned.withColumn("api_call_id", F.col("run_id")), now)
    ledger = staged.withColumn("load_id", F.lit(load_id)).select(*LEDGER_SCHEMA.fieldNames())

    # Three independent writes over the staged pages, submitted as concurrent jobs.
    with ThreadPoolExecutor(max_workers=3) as pool:
        done = [pool.submit(lambda: quarantine.write.mode("overwrite").parquet(
                    S.path_join(store, "quarantine", f"load_id={load_id}"))),
                pool.submit(S.append_listings, spark, rows, store, load_id, False),
                pool.submit(S.write_partitions, ledger, S.path_join(store, "page_ledger"),
                            ["load_id"])]
        for f in done:
            f.result()
    S.complete_load(spark, store, load_id)
    S.remove_own_folder(spark, stage)
    S.remove_own_folder(spark, parsed)
    return read_ledger(spark, store).where(F.col("load_id") == load_id)


def price_run_events(pages: DataFrame, now: dt.datetime) -> DataFrame:
    runs = pages.groupBy("run_id").agg(F.min("start_date").alias("s"), F.max("end_date").alias("e"))
    params = F.to_json(F.struct(F.date_format("s", "yyyyMMdd").alias("start_date"),
                                F.date_format("e", "yyyyMMdd").alias("end_date")))
    return runs.select(
        F.col("run_id").alias("id"), F.lit("start").alias("event"), F.lit("KOSTAT").alias("source"),
        F.lit("getPriceInfo").alias("endpoint"), params.alias("request_params"),
        F.lit(now).cast("timestamp_ntz").alias("at"), F.lit("RUNNING").alias("status"),
        F.lit(0).alias("records_fetched"), F.lit(None).cast("string").alias("error_message"),
        F.lit(None).cast("int").alias("http_status"))


def _price_finish_events(stats: DataFrame, now: dt.datetime) -> DataFrame:
    failed = F.col("error_requests") > 0
    return stats.select(
        F.col("run_id").alias("id"), F.lit("finish").alias("event"),
        F.lit(None).cast("string").alias("source"), F.lit(None).cast("string").alias("endpoint"),
        F.lit(None).cast("string").alias("request_params"),
        F.lit(now).cast("timestamp_ntz").alias("at"),
        F.when(failed, "FAILED").otherwise("SUCCESS").alias("status"),
        F.col("records").cast("int").alias("records_fetched"),
        F.when(failed, F.format_string("%d requests failed: %s", F.col("error_requests"),
                                       F.array_join("error_items", ", "))).alias("error_message"),
        F.when(failed, F.lit(None)).otherwise(200).cast("int").alias("http_status"))


def ingest_prices(spark: SparkSession, pages: DataFrame, catalog_pages: DataFrame, store: str,
                  now: dt.datetime, load_id: str | None = None, resume: bool = True,
                  started: bool = False) -> PriceIngestResult:
    """Price collection: archived XML pages -> listings appended to ``<store>/listings``.

    Every request is replayed by the paging rule; a failing request never stops the
    others and its good pages still load.  A run is RUNNING while loading, then SUCCESS
    with its record count or FAILED when any of its requests failed (good rows kept).
    With ``resume`` pages already recorded in the ledger are skipped, so restarting a
    stopped ingest finishes the rest without duplicates and completes its runs.  A caller
    that has recorded the start of the runs itself says so with ``started``.
    """
    load_id = load_id or S.new_load_id()
    if not started:
        S.append_run_events(spark, price_run_events(pages, now), store, load_id, "start")
    stored = read_ledger(spark, store).where(F.col("load_id") != load_id) if resume else None
    load_price_pages(spark, pages, catalog_pages, store, now, load_id, stored)
    # Statistics cover every page stored for the runs of this input (earlier loads too).
    run_ids = pages.select("run_id").distinct()
    ledger = read_ledger(spark, store).join(run_ids, "run_id", "left_semi")
    items = pages.select("run_id", "request_id", "item_code").distinct()
    consumed = ledger.join(items, ["run_id", "request_id"], "left")
    stats = collection_stats(consumed, ledger.select(
        "run_id", "request_id", F.col("rows_loaded").alias("rows")))
    stats_path = S.path_join(store, "collection_stats", f"load_id={load_id}")
    stats.write.mode("overwrite").parquet(stats_path)
    stats = spark.read.parquet(stats_path)
    S.append_run_events(spark, _price_finish_events(stats, now), store, load_id, "finish")
    listings = S.read_listings(spark, store).where(F.col("load_id") == load_id) \
        .select(*S.LISTING_OUTPUT)
    runs = S.run_log_state(S.read_run_events(spark, store)).join(run_ids.withColumnRenamed(
        "run_id", "id"), "id", "left_semi")
    return PriceIngestResult(listings, stats, runs)


# ---- index ingest ----------------------------------------------------------------------

def prepare_index_rows(pages: DataFrame) -> DataFrame:
    """Clean rows of the consumed OK pages of ``pages``, with ``api_call_id`` = run."""
    consumed = index_src.consumed_index_pages(index_src.index_page_view(pages))
    rows = index_src.flatten_rows(consumed.where(F.col("page_status") == "OK"))
    return clean_ops.clean_index_rows(rows).withColumn("api_call_id", F.col("run_id"))


def index_collection_stats(pages: DataFrame, inserted: DataFrame) -> DataFrame:
    """Per run of ``pages``: rows fetched from consumed OK pages, rows inserted, failed pages."""
    consumed = index_src.consumed_index_pages(index_src.index_page_view(pages))
    per_run = consumed.groupBy("run_id").agg(
        F.sum(F.when(F.col("page_status") == "OK", F.col("row_count")).otherwise(0))
        .cast("long").alias("rows_fetched"),
        F.count_if(F.col("page_status").isin(index_src.FAILED_STATUSES)).cast("long")
        .alias("failed_pages"))
    ins = inserted.groupBy(F.col("api_call_id").alias("run_id")).agg(
        F.count(F.lit(1)).cast("long").alias("rows_inserted"))
    runs = pages.select("run_id").distinct()
    return (runs.join(per_run, "run_id", "left").join(ins, "run_id", "left")
            .select("run_id", F.coalesce("rows_fetched", F.lit(0)).alias("rows_fetched"),
                    F.coalesce("rows_inserted", F.lit(0)).alias("rows_inserted"),
                    F.coalesce("failed_pages", F.lit(0)).alias("failed_pages")))


def ingest_index(spark: SparkSession, pages: DataFrame, existing: DataFrame, store: str,
                 now: dt.datetime, load_id: str | None = None,
                 raise_on_failure: bool = True) -> DataFrame:
    """Index collection: archived JSON pages -> rows appended to ``<store>/index_rows``.

    First row wins per (stat_code, item_code1, time_period, run) within the load; keys
    already in ``existing`` (or the store) are skipped; each inserted row gets a new id.
    Pages whose rows the store holds are skipped as a whole, which also covers rows without
    a code.  An interrupted load doesn't count and is repeated.
    Pages classified AUTH_ERROR, RATE_LIMIT, RETRY or UNEXPECTED fail their run (logged,
    then raised when ``raise_on_failure``); NO_DATA does not.  No credential is ever
    written: request paths carry a placeholder for the key.
    """
    load_id = load_id or S.new_load_id()
    runs = pages.groupBy("run_id").agg(F.min("start_period").alias("s"),
                                       F.max("end_period").alias("e"),
                                       F.first("stat_code").alias("stat"))
    start = runs.select(
        F.col("run_id").alias("id"), F.lit("start").alias("event"), F.lit("ECOS").alias("source"),
        F.lit("StatisticSearch").alias("endpoint"),
        F.to_json(F.struct(F.col("stat").alias("stat_code"), F.col("s").alias("start_period"),
                           F.col("e").alias("end_period"))).alias("request_params"),
        F.lit(now).cast("timestamp_ntz").alias("at"), F.lit("RUNNING").alias("status"),
        F.lit(0).alias("records_fetched"), F.lit(None).cast("string").alias("error_message"),
        F.lit(None).cast("int").alias("http_status"))
    S.append_run_events(spark, start, store, load_id, "start")

    stored = S.read_index_rows(spark, store).where(F.col("load_id") != load_id).drop("load_id")
    known = existing.select(*S.INDEX_KEY).unionByName(stored.select(*S.INDEX_KEY))
    keys = ["run_id", "request_id", "page_no"]
    loaded = S.loaded_index_pages(spark, store).where(F.col("load_id") != load_id).select(*keys)
    fresh = S.new_index_rows(prepare_index_rows(pages).join(loaded, keys, "left_anti"), known)
    read = index_src.consumed_index_pages(index_src.index_page_view(pages)).where(F.col("page_status") == "OK")
    first_id = max(S._next_id(existing), S._next_id(stored))
    inserted = S.append_index_rows(spark, fresh, store, load_id, now, first_id,
                                   read.select(*keys).join(loaded, keys, "left_anti"))

    stats_path = S.path_join(store, "index_collection_stats", f"load_id={load_id}")
    index_collection_stats(pages, inserted).write.mode("overwrite").parquet(stats_path)
    stats = spark.read.parquet(stats_path)
    failed = F.col("failed_pages") > 0
    finish = stats.select(
        F.col("run_id").alias("id"), F.lit("finish").alias("event"),
        F.lit(None).cast("string").alias("source"), F.lit(None).cast("string").alias("endpoint"),
        F.lit(None).cast("string").alias("request_params"),
        F.lit(now).cast("timestamp_ntz").alias("at"),
        F.when(failed, "FAILED").otherwise("SUCCESS").alias("status"),
        F.col("rows_inserted").cast("int").alias("records_fetched"),
        F.when(failed, F.format_string("%d pages failed", F.col("failed_pages")))
        .alias("error_message"),
        F.when(failed, F.lit(None)).otherwise(200).cast("int").alias("http_status"))
    S.append_run_events(spark, finish, store, load_id, "finish")
    if raise_on_failure:
        bad = finish.where(F.col("status") == "FAILED").agg(F.count("*"), F.min("id")).first()
        if bad[0]:
            raise IngestFailed(f"{bad[0]} index runs failed, the first is {bad[1]}; the run records "
                               f"of load {load_id} have them all")
    return inserted.select("stat_code", "item_code1", "item_name1", "time_period", "weight",
                           "data_value", "api_call_id", "collected_at")


# ---- mart refresh ----------------------------------------------------------------------

def _pending_summaries(listings: DataFrame, sizes: DataFrame, mart: DataFrame) -> DataFrame:
    """Summaries of the listings whose item and date have no row in the mart yet.

    One small job finds the span of the pending dates and the groups too large for one task.
    """
    keys = ["item_code", "price_date"]
    first = mart.isEmpty()
    pending = sizes if first else sizes.join(mart.select(*keys), keys, "left_anti")
    low, high, large = pending.agg(
        F.min("price_date"), F.max("price_date"),
        F.collect_list(F.when(F.col("listings") > LARGE_GROUP, F.struct(*keys)))).first()
    if not first:
        listings = listings.limit(0) if low is None else prune_months(listings, low, high).where(
            F.col("price_date").between(F.lit(low), F.lit(high))).join(pending, keys, "left_semi")
    return summary_by_size(listings, [tuple(k) for k in large if None not in k])


def refresh_marts(spark: SparkSession, listings: DataFrame, index_rows: DataFrame,
                  mart_root: str, now: dt.datetime, price_date: dt.date | None = None,
                  year_month: str | None = None, touched: DataFrame | None = None) -> DataFrame:
    """Refresh both marts and return (mart, upserted) rows.

    With ``price_date`` / ``year_month`` that date or month is recomputed from all raw
    rows (taking in late rows and revisions); without, only keys missing from a mart are
    computed: the distinct pending keys are found first, then only their months are read.
    ``touched`` tells the keys that ``listings`` has and how often, as the store keeps them
    (:func:`pricelens.sinks.store.touched_keys`); the raw rows are then not read for that.
    Only touched month partitions are rewritten; counts are taken before writing;
    a rerun is idempotent (a second default run upserts nothing).  The two marts are
    independent, so their jobs are submitted concurrently.
    """
    if price_date is not None:
        summaries = daily_price_summary(prune_months(listings, price_date, price_date).where(
            F.col("price_date") == F.lit(price_date)))
    else:
        if touched is None:
            touched = group_sizes(listings)
        sizes = touched.groupBy("item_code", "price_date").agg(F.sum("listings").alias("listings"))
        summaries = _pending_summaries(listings, sizes, S.read_summary_mart(spark, mart_root))
    if year_month is not None:
        index_sel = index_rows.where(F.col("time_period") == F.lit(year_month))
    else:
        # A rejected version stays rejected until a newer one of its key arrives.
        done = S.read_cpi_mart(spark, mart_root).select("year_month", "item_code")
        cpi_keys = done.select(F.col("year_month").alias("time_period"),
                               F.col("item_code").alias("item_code1"))
        index_sel = index_rows.join(cpi_keys, ["time_period", "item_code1"], "left_anti")
    with ThreadPoolExecutor(max_workers=2) as pool:
        n_summary = pool.submit(S.upsert_summary, spark, mart_root, summaries, now)
        n_cpi = pool.submit(S.upsert_cpi, spark, mart_root, monthly_cpi_index(index_sel), now)
        counts = [("summary", n_summary.result()), ("cpi", n_cpi.result())]
    return spark.createDataFrame(counts, "mart string, upserted long")


# ---- drift ------------------------------------------------------------------------------

def _catalog_verdict(spark, catalog_pages, baselines, store, now) -> tuple[bool, str | None]:
    from pricelens.operators import drift as D

    verdict = D.check_catalog_drift(catalog_pages, baselines).first()
    if store is not None and verdict["error"] is None:
        newest = D.newest_catalog_fetch(catalog_pages).select("fetch_id")
        S.append_baseline(spark, catalog_src.parse_catalog(catalog_pages).join(newest, "fetch_id"), store,
                          "KOSTAT", "item_catalog", bool(verdict["drift"]), verdict["details"], now)
    return bool(verdict["drift"]), verdict["error"]


def _field_verdict(spark, index_pages, store) -> tuple[bool, str | None]:
    from pricelens.operators import drift as D

    drift = D.check_field_drift(index_pages).agg(F.max("drift")).first()[0]
    if store is not None:
        S.append_field_baselines(spark, D.field_baselines(index_pages), store)
    return bool(drift), None


def run_drift_checks(spark: SparkSession, catalog_pages: DataFrame, baselines: DataFrame,
                     index_pages: DataFrame, store: str | None, now: dt.datetime) -> DataFrame:
    """Catalog and index-field drift with isolated errors and an overall flag.

    Each check is materialised in its own ``try`` (one verdict row each).  Unless the
    catalog check reported an error, the newest snapshot is appended as the new baseline
    (when ``store`` is given).  Never raises: drift only reports.
    """
    rows = []
    for source, check_type, check in (
            ("KOSTAT", "item_catalog", lambda: _catalog_verdict(spark, catalog_pages, baselines, store, now)),
            ("ECOS", "field_presence", lambda: _field_verdict(spark, index_pages, store))):
        try:
            rows.append((source, check_type, *check()))
        except Exception as exc:  # one failing check must not hide the other
            rows.append((source, check_type, False, f"This check could not run: {exc}"))
    any_drift = any(r[2] for r in rows)
    return spark.createDataFrame([(*r, any_drift) for r in rows],
                                 "source string, check_type string, drift boolean, error string, "
                                 "any_drift boolean")


# ---- the whole run ----------------------------------------------------------------------

@dataclasses.dataclass
class RunAllResult:
    drift: DataFrame
    listings: DataFrame | None
    index_rows: DataFrame | None
    marts: DataFrame
    checks: DataFrame
    alerts: DataFrame


def run_all(spark: SparkSession, root: str, store: str, mart_root: str, as_of: dt.date,
            now: dt.datetime, sources: tuple[str, ...] = ("prices", "index"),
            refresh_before_checks: bool = True, notify=None) -> RunAllResult:
    """Drift checks, price ingest, index ingest, mart refresh, quality checks, alerts.

    ``root`` holds the archived pages and existing raw tables; new rows go to ``store``
    and the marts to ``mart_root``.  A source not listed in ``sources`` is skipped.
    Failed checks never stop the run.  The marts are refreshed before the checks so that
    anomaly detection sees this run's data (``refresh_before_checks=False`` checks first,
    as a validate-then-aggregate schedule would).
    """
    from pricelens.operators import alerts, quality
    from pricelens.operators.anomalies import price_anomalies
    from pricelens.tables import Tables

    t = Tables(spark, root)
    # What this store already knows counts together with what the root holds, so that a
    # repeated run reports no drift and no price jump a second time.
    baselines = t.baselines.unionByName(S.read_baselines(spark, store))
    checked = S.read_baselines(spark, store).where(F.col("check_type") == "field_presence").agg(
        F.max("checked_at")).first()[0]
    new_pages = t.index_pages if checked is None else t.index_pages.where(F.col("fetched_at") > F.lit(checked))
    drift_rows = run_drift_checks(spark, t.catalog_pages, baselines, new_pages, store, now)

    new_listings = new_index = None
    price_stats = spark.createDataFrame([], "records long, error_requests long")
    index_stats = spark.createDataFrame([], "rows_fetched long, rows_inserted long")
    if "prices" in sources:
        result = ingest_prices(spark, t.price_pages, t.catalog_pages, store, now)
        new_listings, price_stats = result.listings, result.stats
    if "index" in sources:
        load_id = S.new_load_id()
        new_index = ingest_index(spark, t.index_pages, t.index_rows, store, now, load_id,
                                 raise_on_failure=False)
        index_stats = spark.read.parquet(
            S.path_join(store, "index_collection_stats", f"load_id={load_id}"))
    listings = t.listings.withColumn("price_month", F.date_format("price_date", "yyyyMM")).unionByName(
        S.read_listings(spark, store).drop("load_id"))
    index_rows = t.index_rows.unionByName(S.read_index_rows(spark, store).drop("load_id"))

    def refresh():
        touched = group_sizes(t.listings).unionByName(S.touched_keys(spark, store))
        return refresh_marts(spark, listings, index_rows, mart_root, now, touched=touched)

    def summary():
        return S.read_summary_mart(spark, mart_root).drop("price_month", "computed_at")

    def checks():
        return quality.run_checks(spark, listings, index_rows, summary, as_of)

    if refresh_before_checks:
        marts, results = refresh(), checks()
    else:
        results, marts = checks(), refresh()
    S.append_check_log(spark, results, store, now)
    flags = t.anomaly_flags.unionByName(
        S.read_store(spark, S.path_join(store, "anomalies"), S.ANOMALY_SCHEMA))
    S.append_anomalies(spark, price_anomalies(summary()), store, flags, now)
    closing = alerts.completion_message(price_stats, index_stats, results, marts)
    table = alerts.quality_alert(results)
    if drift_rows.where("any_drift").count():
        table = table.unionByName(alerts.drift_alert(drift_rows))
    table = table.unionByName(closing.select("level", "title", "message"))
    alerts.deliver_alerts(table, notify)
    return RunAllResult(drift_rows, new_listings, new_index, marts, results, table)


def catalog_drift_check(spark: SparkSession, catalog_pages: DataFrame, baselines: DataFrame,
                        store: str, now: dt.datetime) -> DataFrame:
    """The catalog drift verdict; unless it reports an error, the newest snapshot is
    appended to ``<store>/baselines`` as the new baseline (with the verdict's flag)."""
    from pricelens.operators import drift as D
    from pricelens.sources.catalog import parse_catalog

    verdict = D.check_catalog_drift(catalog_pages, baselines)
    row = verdict.first()
    if row["error"] is None:
        newest = D.newest_catalog_fetch(catalog_pages).select("fetch_id")
        S.append_baseline(spark, parse_catalog(catalog_pages).join(newest, "fetch_id"), store,
                          "KOSTAT", "item_catalog", bool(row["drift"]), row["details"], now)
    return spark.createDataFrame([row], verdict.schema)


def quality_run(spark: SparkSession, listings: DataFrame, index_rows: DataFrame,
                anomaly_flags: DataFrame, store: str, as_of: dt.date,
                now: dt.datetime) -> DataFrame:
    """The six checks, their results appended to the check log and the newly detected
    anomalies appended to the flag store (skipping flags already stored).

    Price jumps need the summary of the two latest dates only.  It is written once and
    reread for the check and the flags.  If it can't be made, that check fails alone and no
    flags are stored.
    """
    from pricelens.operators import quality
    from pricelens.operators.anomalies import latest_pair, price_anomalies

    stage = S.path_join(store, "_staging", f"summary_{S.new_load_id()}")

    @functools.cache
    def summary() -> DataFrame:
        daily_price_summary(latest_pair(listings)).write.mode("overwrite").parquet(stage)
        return spark.read.parquet(stage)

    results = quality.run_checks(spark, listings, index_rows, summary, as_of)
    S.append_check_log(spark, results, store, now)
    try:
        S.append_anomalies(spark, price_anomalies(summary()), store, anomaly_flags, now)
    except Exception as exc:  # the check's row has told it already
        log.warning("no price jumps were stored: %s", exc)
    S.remove_own_folder(spark, stage)
    return results
