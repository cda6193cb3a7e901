"""Reports over a data root: each function reads the tables it needs under ``root``
(``<root>/<table>.parquet``) and returns a lazy DataFrame.

They are the status, dashboard and audit views of the system with their standard
parameters; every parameter can be overridden by keyword.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens import config
from pricelens.operators import (alerts, anomalies, audit, clean, compare, constant_quality, coverage, cpi,
                                 drift, history, nowcast, quality, status, summary)
from pricelens.plans import jobs
from pricelens.session import new_work_dir
from pricelens.sinks import store
from pricelens.sources import catalog, index_pages, price_pages, requests
from pricelens.sources.mapping import load_mapping
from pricelens.tables import Tables

# The reporting date of the standard reports.
AS_OF = dt.date(2026, 1, 15)
# Items shown by the single-item trend reports.
TREND_ITEM = "G01101"
TREND_INDEX_ITEM = "C1010"


def _summary(t: Tables) -> DataFrame:
    return summary.daily_price_summary(t.listings)


def _latest_summary(t: Tables) -> DataFrame:
    """The summary of the two latest dates only."""
    return summary.daily_price_summary(anomalies.latest_pair(t.listings))


def _cpi(t: Tables) -> DataFrame:
    return cpi.monthly_cpi_index(t.index_rows)


def daily_price_summary(spark: SparkSession, root: str) -> DataFrame:
    """Daily per-item price statistics over all collected listings."""
    return _summary(Tables(spark, root))


def median_discount(spark: SparkSession, root: str) -> DataFrame:
    """Median discount fraction per item and date."""
    return summary.median_discount(Tables(spark, root).listings)


def approx_daily_price_summary(spark: SparkSession, root: str) -> DataFrame:
    """Daily summary with sketch-based quartiles for very large groups."""
    return summary.approx_daily_price_summary(Tables(spark, root).listings)


def monthly_cpi_index(spark: SparkSession, root: str) -> DataFrame:
    """Latest-wins monthly index value per index item."""
    return _cpi(Tables(spark, root))


def load_mapping_table(spark: SparkSession, root: str) -> DataFrame:
    """The item mapping with unique pairs and default confidence."""
    return load_mapping(Tables(spark, root).item_mapping)


def price_vs_cpi(spark: SparkSession, root: str) -> DataFrame:
    """Each daily summary row with its mapped index value for the same month."""
    t = Tables(spark, root)
    return compare.price_vs_cpi(_summary(t), load_mapping(t.item_mapping), _cpi(t))


def comparable_items(spark: SparkSession, root: str) -> DataFrame:
    """Mapping rows with both price and index data."""
    t = Tables(spark, root)
    return compare.comparable_items(load_mapping(t.item_mapping), _summary(t), _cpi(t))


def price_vs_cpi_change(spark: SparkSession, root: str) -> DataFrame:
    """Percent change of price and index per mapped pair, each over its own span."""
    t = Tables(spark, root)
    return compare.price_vs_cpi_change(_summary(t), load_mapping(t.item_mapping), _cpi(t))


def unmatched_price_months(spark: SparkSession, root: str) -> DataFrame:
    """Mapped item-months with price data but no index value."""
    t = Tables(spark, root)
    return compare.unmatched_price_months(_summary(t), load_mapping(t.item_mapping), _cpi(t))


def item_directory(spark: SparkSession, root: str) -> DataFrame:
    """Distinct item codes and names of the summary."""
    return summary.item_directory(_summary(Tables(spark, root))).orderBy("item_code", "item_name")


def price_trend(spark: SparkSession, root: str, item_code: str = TREND_ITEM) -> DataFrame:
    """One item's daily price series."""
    return summary.price_trend(_summary(Tables(spark, root)), item_code)


def index_trend(spark: SparkSession, root: str, item_code: str = TREND_INDEX_ITEM) -> DataFrame:
    """One index item's monthly series dated on the 15th."""
    return cpi.index_trend(_cpi(Tables(spark, root)), item_code)


def latest_price_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Each item's newest summary figures."""
    newest = summary.latest_listings(Tables(spark, root).listings)
    return summary.latest_price_kpis(summary.daily_price_summary(newest))


def latest_two_dates(spark: SparkSession, root: str) -> DataFrame:
    """The two latest summary dates."""
    return anomalies.latest_two_dates(_latest_summary(Tables(spark, root)))


def price_anomalies(spark: SparkSession, root: str, k: float = config.ANOMALY_IQR_K) -> DataFrame:
    """Price jumps between the two latest summary dates."""
    return anomalies.price_anomalies(_latest_summary(Tables(spark, root)), k)


def anomaly_history(spark: SparkSession, root: str, k: float = config.ANOMALY_IQR_K) -> DataFrame:
    """Price jumps between every pair of consecutive summary dates."""
    return anomalies.anomaly_history(_summary(Tables(spark, root)), k)


def check_price_freshness(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Age of the newest listing date against the 21-day limit (one row)."""
    return quality.check_price_freshness(Tables(spark, root).listings, as_of)


def check_index_freshness(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Days since the 15th of the newest index period against the 45-day limit (one row)."""
    return quality.check_index_freshness(Tables(spark, root).index_rows, as_of)


def check_completeness(spark: SparkSession, root: str,
                       expected: int = config.EXPECTED_ITEMS) -> DataFrame:
    """Share of the expected items present on the newest listing date (one row)."""
    return quality.check_completeness(quality.newest_date(Tables(spark, root).listings), expected)


def check_null_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Percent of NULL sale prices on the newest listing date (one row)."""
    return quality.check_null_ratio(quality.newest_date(Tables(spark, root).listings))


def check_value_range(spark: SparkSession, root: str) -> DataFrame:
    """Index values of the newest period outside the valid range (one row)."""
    return quality.check_value_range(Tables(spark, root).index_rows)


def check_price_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Number of price jumps between the two latest summary dates (one row)."""
    return quality.check_price_anomalies(_latest_summary(Tables(spark, root)))


def run_quality_checks(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """The six checks in order, each isolated from the others' failures; results go to a
    new check log and new anomalies to a new flag store."""
    t = Tables(spark, root)
    return jobs.quality_run(spark, t.listings, t.index_rows, t.anomaly_flags,
                            new_work_dir(spark, "quality"), as_of, LOAD_TIME)


def quality_summary(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Status counts and severity of the six checks."""
    t = Tables(spark, root)
    return quality.quality_summary(quality.run_checks(spark, t.listings, t.index_rows,
                                                      lambda: _latest_summary(t), as_of))


def check_history(spark: SparkSession, root: str) -> DataFrame:
    """Logged check results with a metric value, in time order."""
    return status.check_history(Tables(spark, root).check_log)


def latest_check_results(spark: SparkSession, root: str) -> DataFrame:
    """The newest logged result of every check."""
    return status.latest_check_results(Tables(spark, root).check_log)


def recent_runs(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The newest collection runs with status and whole-second duration."""
    return status.recent_runs(Tables(spark, root).run_log, n)


def run_throughput(spark: SparkSession, root: str, n: int = 50) -> DataFrame:
    """Records per successful run among the newest runs."""
    return status.run_throughput(Tables(spark, root).run_log, n)


def open_anomalies(spark: SparkSession, root: str, n: int = 50) -> DataFrame:
    """The newest unresolved anomaly flags."""
    return status.open_anomalies(Tables(spark, root).anomaly_flags, n)


def data_freshness(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Newest price date with its age, and newest index period (one row)."""
    t = Tables(spark, root)
    return status.data_freshness(t.listings, t.index_rows, as_of)


def duplicate_collections(spark: SparkSession, root: str) -> DataFrame:
    """Listings observed more than once per product and date: rows, runs, exact repeats."""
    return audit.duplicate_collections(Tables(spark, root).listings)


def index_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Index values revised between collection runs: first and latest value per key."""
    return audit.index_revisions(Tables(spark, root).index_rows)


def listing_constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    """Listing rows breaking the store's NOT NULL, length and run-reference rules, per rule."""
    t = Tables(spark, root)
    return audit.listing_constraint_violations(t.listings, t.run_log)


def index_constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    """Index rows breaking the store's rules, the per-run key and the mart name rule, per rule."""
    t = Tables(spark, root)
    return audit.index_constraint_violations(t.index_rows, t.run_log)


# ---- sources -------------------------------------------------------------------------

PLAN_START = dt.date(2025, 1, 1)
PLAN_END = dt.date(2025, 3, 5)


def classify_price_pages(spark: SparkSession, root: str) -> DataFrame:
    """OK / NO_DATA / EMPTY / ERROR per archived price page."""
    return price_pages.classify_price_pages(Tables(spark, root).price_pages)


def parse_price_pages(spark: SparkSession, root: str) -> DataFrame:
    """Envelope and one text row per item of every well-formed price page; the other pages
    go to the ``quarantine`` folder of a new store, with the reason."""
    pages = Tables(spark, root).price_pages
    price_pages.quarantined_price_pages(pages).write.parquet(
        store.path_join(new_work_dir(spark, "parsed-pages"), "quarantine"))
    return price_pages.parse_price_pages(pages)


def read_price_pages(spark: SparkSession, root: str) -> DataFrame:
    """Pages a reader consumes per price request, with item counts."""
    return price_pages.read_price_pages(Tables(spark, root).price_pages)


def clean_listings(spark: SparkSession, root: str) -> DataFrame:
    """Typed listing rows from the items of every OK price page."""
    t = Tables(spark, root)
    view = price_pages.price_page_view(t.price_pages).where(F.col("page_status") == "OK")
    rows = clean.clean_listings(price_pages.page_items(view),
                                catalog.current_catalog(t.catalog_pages))
    return rows.select(*clean.CLEAN_LISTING_COLUMNS)


def parse_catalog(spark: SparkSession, root: str) -> DataFrame:
    """(fetch_id, item_code, item_name, validity) of every well-formed catalog page."""
    return catalog.parse_catalog(Tables(spark, root).catalog_pages).drop("fetched_at")


def active_items(spark: SparkSession, root: str) -> DataFrame:
    """Active items of the newest catalog snapshot."""
    return catalog.active_items(catalog.current_catalog(Tables(spark, root).catalog_pages))


def plan_price_requests(spark: SparkSession, root: str, start: dt.date = PLAN_START,
                        end: dt.date = PLAN_END) -> DataFrame:
    """Per active item, date chunks of at most 30 days between ``start`` and ``end``."""
    items = catalog.active_items(catalog.current_catalog(Tables(spark, root).catalog_pages))
    return requests.plan_price_requests(items, start, end)


def classify_index_pages(spark: SparkSession, root: str) -> DataFrame:
    """Result-code label per archived index page."""
    return index_pages.classify_index_pages(Tables(spark, root).index_pages)


def parse_index_pages(spark: SparkSession, root: str) -> DataFrame:
    """Fourteen text fields per returned index row."""
    return index_pages.parse_index_pages(Tables(spark, root).index_pages)


def read_index_pages(spark: SparkSession, root: str) -> DataFrame:
    """Pages a reader consumes per index request."""
    return index_pages.read_index_pages(Tables(spark, root).index_pages)


def clean_index_rows(spark: SparkSession, root: str) -> DataFrame:
    """Typed weight and value of the parsed index rows."""
    rows = index_pages.parse_index_pages(Tables(spark, root).index_pages)
    return clean.clean_index_rows(rows).select(
        "request_id", "page_no", "pos", "stat_code", "item_code1", "item_name1", "time_period",
        "weight", "data_value")


def plan_index_requests(spark: SparkSession, root: str) -> DataFrame:
    """Row windows per index request until its reported total is covered."""
    return requests.plan_index_requests(Tables(spark, root).index_pages)


# ---- jobs and stores ------------------------------------------------------------------

LOAD_TIME = dt.datetime(2026, 1, 15, 0, 0, 0)


def _ok_clean_listings(t: Tables) -> DataFrame:
    view = price_pages.price_page_view(t.price_pages).where(F.col("page_status") == "OK")
    return clean.clean_listings(price_pages.page_items(view),
                                catalog.current_catalog(t.catalog_pages))


def append_listings(spark: SparkSession, root: str, now: dt.datetime = LOAD_TIME) -> DataFrame:
    """Clean listings of every OK page appended to a new store; the stored rows read back."""
    t = Tables(spark, root)
    rows = store.listing_rows(_ok_clean_listings(t).withColumn("api_call_id", F.col("run_id")), now)
    return store.append_listings(spark, rows, new_work_dir(spark, "listings-store"),
                                 store.new_load_id())


def append_index_rows(spark: SparkSession, root: str, now: dt.datetime = LOAD_TIME) -> DataFrame:
    """Clean rows of every OK index page, first per key, stored keys skipped, appended."""
    t = Tables(spark, root)
    view = index_pages.index_page_view(t.index_pages)
    rows = clean.clean_index_rows(index_pages.flatten_rows(view.where(F.col("page_status") == "OK")))
    fresh = store.new_index_rows(rows.withColumn("api_call_id", F.col("run_id")), t.index_rows)
    first_id = store._next_id(t.index_rows)
    inserted = store.append_index_rows(spark, fresh, new_work_dir(spark, "index-store"),
                                       store.new_load_id(), now, first_id)
    return inserted.select("stat_code", "item_code1", "item_name1", "time_period", "weight",
                           "data_value", "api_call_id", "collected_at")


def collection_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per price run over the consumed pages: requests, data, records, errors."""
    t = Tables(spark, root)
    view = price_pages.price_page_view(t.price_pages)
    consumed = price_pages.consumed_pages(view)
    ok = consumed.where(F.col("page_status") == "OK")
    rows = clean.clean_listings(price_pages.page_items(ok), catalog.current_catalog(t.catalog_pages))
    loaded = rows.groupBy("run_id", "request_id").agg(F.count(F.lit(1)).alias("rows"))
    return jobs.collection_stats(consumed, loaded)


def index_collection_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per index run: rows fetched from consumed OK pages, rows that would be inserted."""
    t = Tables(spark, root)
    fresh = store.new_index_rows(jobs.prepare_index_rows(t.index_pages), t.index_rows)
    return jobs.index_collection_stats(t.index_pages, fresh)


def ingest_prices(spark: SparkSession, root: str, now: dt.datetime = LOAD_TIME) -> DataFrame:
    """Price ingest of every archived request into a new store; the rows it wrote."""
    t = Tables(spark, root)
    result = jobs.ingest_prices(spark, t.price_pages, t.catalog_pages,
                                new_work_dir(spark, "price-ingest"), now)
    return result.listings


def ingest_index(spark: SparkSession, root: str, now: dt.datetime = LOAD_TIME) -> DataFrame:
    """Index ingest of every archived request into a new store; the rows it inserted.

    Failed runs are logged in the store's run records; this report does not raise.
    """
    t = Tables(spark, root)
    return jobs.ingest_index(spark, t.index_pages, t.index_rows,
                             new_work_dir(spark, "index-ingest"), now, raise_on_failure=False)


# ---- drift, alerts and logs -----------------------------------------------------------


def latest_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Newest stored baseline per source and check type, one row per item."""
    return drift.latest_baseline(Tables(spark, root).baselines)


def renamed_items(spark: SparkSession, root: str) -> DataFrame:
    """Items of the newest catalog whose name differs from the stored baseline."""
    t = Tables(spark, root)
    return drift.renamed_items(catalog.current_catalog(t.catalog_pages),
                               drift.catalog_baseline(t.baselines))


def catalog_changes(spark: SparkSession, root: str) -> DataFrame:
    """Added, removed and renamed items of the newest catalog against the baseline."""
    t = Tables(spark, root)
    return drift.catalog_changes(catalog.current_catalog(t.catalog_pages),
                                 drift.catalog_baseline(t.baselines))


def check_catalog_drift(spark: SparkSession, root: str, now: dt.datetime | None = None) -> DataFrame:
    """Drift verdict of the newest catalog fetch against the stored baseline; the snapshot
    becomes the new baseline in a new store unless the check reported an error."""
    t = Tables(spark, root)
    return jobs.catalog_drift_check(spark, t.catalog_pages, t.baselines,
                                    new_work_dir(spark, "drift-store"), now or LOAD_TIME)


def catalog_drift_history(spark: SparkSession, root: str) -> DataFrame:
    """Every catalog fetch replayed against a rolling baseline."""
    return drift.catalog_drift_history(Tables(spark, root).catalog_pages)


def check_field_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per index page, fields missing from or added to the fixed field list."""
    return drift.check_field_drift(Tables(spark, root).index_pages)


def append_field_baseline(spark: SparkSession, root: str) -> DataFrame:
    """The field set of every index response stored as a drift baseline in a new store."""
    rows = drift.field_baselines(Tables(spark, root).index_pages)
    return store.append_field_baselines(spark, rows, new_work_dir(spark, "field-baselines")).drop("id")


def run_drift_checks(spark: SparkSession, root: str, now: dt.datetime = LOAD_TIME) -> DataFrame:
    """Both drift checks, the new catalog baseline stored in a new store; a drift alert
    row is delivered (to the log) when any drift was found."""
    t = Tables(spark, root)
    result = jobs.run_drift_checks(spark, t.catalog_pages, t.baselines, t.index_pages,
                                   new_work_dir(spark, "drift-store"), now)
    if result.where(F.col("any_drift")).limit(1).count():
        alerts.deliver_alerts(alerts.drift_alert(result))
    return result


def alert_table(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Alert rows for the quality report and the drift / completion notice."""
    t = Tables(spark, root)
    results = quality.run_checks(spark, t.listings, t.index_rows, lambda: _latest_summary(t), as_of)
    drift_rows = jobs.run_drift_checks(spark, t.catalog_pages, t.baselines, t.index_pages,
                                       None, LOAD_TIME)
    table = alerts.alert_table(results, drift_rows)
    alerts.deliver_alerts(table)
    return table


def append_check_log(spark: SparkSession, root: str, as_of: dt.date = AS_OF,
                     now: dt.datetime = LOAD_TIME) -> DataFrame:
    """The six check results stored in a new check log; the stored rows read back."""
    t = Tables(spark, root)
    results = quality.run_checks(spark, t.listings, t.index_rows, lambda: _latest_summary(t), as_of)
    stored = store.append_check_log(spark, results, new_work_dir(spark, "check-log"), now)
    return stored.drop("id")


def append_baseline(spark: SparkSession, root: str, now: dt.datetime = LOAD_TIME) -> DataFrame:
    """The newest catalog snapshot stored as a baseline with the drift check's verdict."""
    t = Tables(spark, root)
    verdict = drift.check_catalog_drift(t.catalog_pages, t.baselines).first()
    if verdict["error"] is not None:
        return spark.createDataFrame([], store.BASELINE_SCHEMA).drop("id")
    snap = catalog.current_catalog(t.catalog_pages)
    row = store.append_baseline(spark, snap, new_work_dir(spark, "baselines"), "KOSTAT",
                                "item_catalog", bool(verdict["drift"]), verdict["details"], now)
    return row.drop("id")


def append_anomalies(spark: SparkSession, root: str, now: dt.datetime = LOAD_TIME) -> DataFrame:
    """Newly detected anomalies not yet flagged, appended to a new anomaly store."""
    t = Tables(spark, root)
    found = anomalies.price_anomalies(_latest_summary(t))
    return store.append_anomalies(spark, found, new_work_dir(spark, "anomalies"), t.anomaly_flags,
                                  now)


def latest_available_date(spark: SparkSession, root: str, as_of: dt.date = AS_OF,
                          item_code: str = config.PROBE_ITEM) -> DataFrame:
    """Newest date with listings of the probe item, from backward windows."""
    return status.latest_available_date(Tables(spark, root).listings, as_of, item_code)


def run_all(spark: SparkSession, root: str, as_of: dt.date = AS_OF,
            now: dt.datetime = LOAD_TIME) -> DataFrame:
    """The whole scheduled run into a new store and mart; its alert rows."""
    work = new_work_dir(spark, "run-all")
    return jobs.run_all(spark, root, f"{work}/store", f"{work}/marts", as_of, now).alerts


def observed_price_index(spark: SparkSession, root: str) -> DataFrame:
    """Observed monthly median price and the official index, both rebased to 100."""
    t = Tables(spark, root)
    return compare.observed_price_index(t.listings, load_mapping(t.item_mapping), _cpi(t))


def price_index_divergence(spark: SparkSession, root: str, threshold_pts: float = 5.0) -> DataFrame:
    """Observed month-over-month price change against the official index change."""
    return compare.price_index_divergence(observed_price_index(spark, root), threshold_pts)


def price_index_divergence_alerts(spark: SparkSession, root: str, threshold_pts: float = 5.0,
                                  min_months: int = 3) -> DataFrame:
    """Pairs whose price and index changes diverge several months in a row, one row per run."""
    return compare.divergence_alerts(price_index_divergence(spark, root, threshold_pts), min_months)


def online_inflation(spark: SparkSession, root: str) -> DataFrame:
    """Monthly price change of identical online products next to the official index."""
    t = Tables(spark, root)
    return compare.online_inflation(t.listings, t.item_mapping, _cpi(t))


def item_freshness(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Per item, the newest summary date and its age, to see which items stopped arriving."""
    return status.item_freshness(_summary(Tables(spark, root)), as_of)


def collection_coverage(spark: SparkSession, root: str, first: dt.date = dt.date(2024, 1, 1),
                        last: dt.date = dt.date(2025, 12, 31)) -> DataFrame:
    """Which days of each active item are delivered, open after failed runs, or were never asked for."""
    t = Tables(spark, root)
    items = catalog.active_items(catalog.current_catalog(t.catalog_pages))
    return coverage.collection_coverage(coverage.asked_spans(t.run_log), items, t.listings, first, last)


def summary_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every state that each daily summary row has had."""
    return history.summary_versions(Tables(spark, root).listings)


def quality_backfill(spark: SparkSession, root: str, first: dt.date = dt.date(2024, 1, 1),
                     last: dt.date = dt.date(2026, 2, 2)) -> DataFrame:
    """The six checks as of every seventh day, appended to the check log of a new store."""
    t, path = Tables(spark, root), new_work_dir(spark, "quality-backfill")
    days = [first + dt.timedelta(days=n) for n in range(0, (last - first).days + 1, 7)]
    history.past_checks(t.listings, t.index_rows, days).write.parquet(f"{path}/results")
    results = spark.read.parquet(f"{path}/results")
    store.append_past_checks(spark, results, path)
    return results.drop("message")


def resolve_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """The stored price-jump flags, put into a new store, with those closed whose price is back."""
    t, path = Tables(spark, root), new_work_dir(spark, "anomalies")
    t.anomaly_flags.write.parquet(store.path_join(path, "anomalies", "load_id=stored"))
    newest = summary.daily_price_summary(summary.latest_listings(t.listings))
    return store.resolve_anomalies(spark, path, newest)


def constant_quality_index(spark: SparkSession, root: str) -> DataFrame:
    """Price index per item and month that products entering or leaving don't distort."""
    return constant_quality.constant_quality_index(Tables(spark, root).listings)


def nowcast_index(spark: SparkSession, root: str, start: str = "202407", end: str = "202601") -> DataFrame:
    """The official index expected for each mapped pair and month, beside what was published."""
    t = Tables(spark, root)
    return nowcast.nowcast_index(_summary(t), _cpi(t), load_mapping(t.item_mapping), start, end)
