"""Status-page queries over the logs: check history, latest results, runs, flags."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.functions import latest_per_key


def check_history(check_log: DataFrame) -> DataFrame:
    """Logged check results with a metric value, in time order (then id)."""
    return (check_log.where(F.col("metric_value").isNotNull())
            .select("id", "check_name", "status", "metric_value", "threshold", "checked_at")
            .orderBy("checked_at", "id"))


def latest_check_results(check_log: DataFrame) -> DataFrame:
    """The newest logged result of every check name (ties by the greatest id)."""
    latest = latest_per_key(check_log, ["check_name"], ["checked_at", "id"],
                            ["id", "status", "metric_value", "threshold", "details",
                             "checked_at"])
    return latest.select("check_name", "id", "status", "metric_value", "threshold", "details",
                         "checked_at")


def recent_runs(run_log: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` newest runs (started_at, then id, descending) with whole-second durations."""
    micros = F.timestamp_diff("MICROSECOND", F.col("started_at"), F.col("finished_at"))
    half_up = F.when(micros >= 0, F.floor((micros + 500000) / 1000000)).otherwise(
        -F.floor((-micros + 500000) / 1000000))
    return (run_log.orderBy(F.col("started_at").desc(), F.col("id").desc()).limit(n)
            .select("id", "source", "status", "started_at", "finished_at", "records_fetched",
                    half_up.cast("long").alias("duration_s"), "error_message"))


def run_throughput(run_log: DataFrame, n: int = 50) -> DataFrame:
    """Records per successful run among the ``n`` newest runs (filtered after the limit)."""
    return (recent_runs(run_log, n).where(F.col("status") == "SUCCESS")
            .select("id", "source", "started_at", "records_fetched"))


def open_anomalies(anomaly_flags: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` newest unresolved anomaly flags, one row per stored flag."""
    return (anomaly_flags.where(~F.col("resolved"))
            .orderBy(F.col("flagged_at").desc(), "item_code", "price_date",
                     "pct_change", "previous_median", "current_median", "iqr_range", "item_name")
            .limit(n)
            .select("item_code", "item_name", "price_date", "previous_median",
                    "current_median", "pct_change", "iqr_range", "flagged_at"))


def data_freshness(listings: DataFrame, index_rows: DataFrame, as_of: dt.date) -> DataFrame:
    """Newest price date with its age in days and newest index period (one row)."""
    p = listings.agg(F.max("price_date").alias("latest_price_date"))
    i = index_rows.agg(F.max("time_period").alias("latest_index_period"))
    return p.crossJoin(i).select(  # two one-row aggregates
        "latest_price_date",
        F.datediff(F.lit(as_of), F.col("latest_price_date")).cast("int").alias("price_age_days"),
        "latest_index_period")


CHECK_HISTORY_SQL = """
SELECT id, check_name, status, metric_value, threshold, checked_at FROM check_log
WHERE metric_value IS NOT NULL ORDER BY checked_at, id
"""

LATEST_CHECK_RESULTS_SQL = """
SELECT check_name, id, status, metric_value, threshold, details, checked_at FROM (
  SELECT *, row_number() OVER (PARTITION BY check_name ORDER BY checked_at DESC, id DESC) rn
  FROM check_log) WHERE rn = 1
"""

RECENT_RUNS_SQL = """
SELECT id, source, status, started_at, finished_at, records_fetched,
       CAST(CASE WHEN finished_at IS NULL THEN NULL
            ELSE floor((epoch_us(finished_at) - epoch_us(started_at) + 500000) / 1000000) END
            AS BIGINT) AS duration_s,
       error_message
FROM run_log ORDER BY started_at DESC, id DESC LIMIT {n}
"""

RUN_THROUGHPUT_SQL = """
SELECT id, source, started_at, records_fetched FROM (
  SELECT * FROM run_log ORDER BY started_at DESC, id DESC LIMIT {n}) WHERE status = 'SUCCESS'
"""

OPEN_ANOMALIES_SQL = """
SELECT item_code, item_name, price_date, previous_median, current_median, pct_change,
       iqr_range, flagged_at
FROM anomaly_flags WHERE NOT resolved
ORDER BY flagged_at DESC, item_code, price_date, pct_change, previous_median, current_median,
         iqr_range, item_name
LIMIT {n}
"""

DATA_FRESHNESS_SQL = """
SELECT p.d AS latest_price_date, CAST(DATE '{as_of}' - p.d AS INTEGER) AS price_age_days,
       i.t AS latest_index_period
FROM (SELECT max(price_date) d FROM listings) p, (SELECT max(time_period) t FROM index_rows) i
"""


def latest_available_date(listings: DataFrame, as_of: dt.date, item_code: str,
                          windows: list[tuple[int, int]] | None = None) -> DataFrame:
    """Newest date with data for a probe item, searching backward windows from ``as_of``.

    Windows ``(a, b)`` cover ``[as_of - a, as_of - b]`` and are tried in order; the first
    holding any listing of the item gives its greatest date.  One pass: a single scan of
    the item's rows in the overall span, one ``max`` per window.  When no window has data
    the query raises instead of returning a row.
    """
    from pricelens.config import PROBE_WINDOWS
    windows = windows or PROBE_WINDOWS
    lo = max(a for a, _ in windows)
    hi = min(b for _, b in windows)
    from pricelens.functions.partitions import prune_months
    d = F.col("price_date")
    listings = prune_months(listings, as_of - dt.timedelta(days=lo), as_of - dt.timedelta(days=hi))
    rows = listings.where((F.col("item_code") == F.lit(item_code))
                          & d.between(F.lit(as_of - dt.timedelta(days=lo)),
                                      F.lit(as_of - dt.timedelta(days=hi))))
    per_window = [F.max(F.when(d.between(F.lit(as_of - dt.timedelta(days=a)),
                                         F.lit(as_of - dt.timedelta(days=b))), d))
                  for a, b in windows]
    found = F.coalesce(*per_window, F.raise_error(F.lit(
        f"no listing data for {item_code} in the {lo} days before {as_of}")))
    return rows.agg(found.alias("latest_date"))


def item_freshness(summary: DataFrame, as_of: dt.date) -> DataFrame:
    """Per item: the newest summary date, its age in days and the number of dates seen."""
    agg = summary.groupBy("item_code").agg(F.max("price_date").alias("latest_date"),
                                           F.count(F.lit(1)).alias("dates"))
    return agg.select("item_code", "latest_date",
                      F.datediff(F.lit(as_of), F.col("latest_date")).alias("age_days"),
                      F.col("dates").cast("long"))

ITEM_FRESHNESS_SQL = """
WITH s AS (SELECT DISTINCT item_code, price_date FROM listings WHERE sale_price > 0)
SELECT item_code, max(price_date) AS latest_date,
       CAST(DATE '{as_of}' - max(price_date) AS INTEGER) AS age_days, count(*) AS dates
FROM s GROUP BY item_code
"""

LATEST_AVAILABLE_DATE_SQL = """
WITH r AS (SELECT price_date FROM listings WHERE item_code = '{item_code}'),
w AS (
  SELECT (SELECT max(price_date) FROM r WHERE price_date BETWEEN DATE '{as_of}' - 3 AND DATE '{as_of}' - 2) AS w1,
         (SELECT max(price_date) FROM r WHERE price_date BETWEEN DATE '{as_of}' - 30 AND DATE '{as_of}' - 2) AS w2,
         (SELECT max(price_date) FROM r WHERE price_date BETWEEN DATE '{as_of}' - 60 AND DATE '{as_of}' - 30) AS w3,
         (SELECT max(price_date) FROM r WHERE price_date BETWEEN DATE '{as_of}' - 90 AND DATE '{as_of}' - 60) AS w4)
SELECT coalesce(w1, w2, w3, w4) AS latest_date FROM w
"""
