"""Price-jump detection between consecutive summary dates.

An item is flagged when its median moved by more than ``k`` times the current
interquartile range (p75 - p25) between the previous and the current date.  Dates are
the distinct dates of the whole summary, not per item: an item missing on either date
is never flagged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.config import ANOMALY_IQR_K
from pricelens.functions import latest_per_key, pct_change
from pricelens.functions.partitions import on_dates
from pricelens.operators.summary import DAILY_PRICE_SUMMARY_SQL

ANOMALY_COLUMNS = ["item_code", "item_name", "price_date", "previous_median",
                   "current_median", "pct_change", "iqr_range"]


def latest_two_dates(summary: DataFrame) -> DataFrame:
    """The greatest and second greatest distinct dates of the summary, rank 1 first."""
    top = summary.select("price_date").distinct().orderBy(F.col("price_date").desc()).limit(2)
    # At most two rows reach this window, so its single partition is bounded.
    return top.select(
        F.row_number().over(Window.orderBy(F.col("price_date").desc())).cast("int").alias("rank"),
        "price_date")


def latest_pair(listings: DataFrame) -> DataFrame:
    """Listings of the two latest dates that have a summary, which is all that price jumps
    between them need.  The dates are found first (two rows), then only they are read."""
    dates = (listings.where(F.col("sale_price") > 0).select("price_date").distinct()
             .orderBy(F.col("price_date").desc()).limit(2).collect())
    return on_dates(listings, [r[0] for r in dates])


def flag_jumps(current: DataFrame, previous: DataFrame, k: float = ANOMALY_IQR_K, by: tuple[str, ...] = ()) -> DataFrame:
    """Join current rows to the same item's previous-date row and keep the jumps.

    ``by`` names further columns that must be equal on both sides and are kept.
    """
    cur = current.select(
        *by, "item_code", "item_name", "price_date", "pair_previous",
        F.col("median_price").alias("current_median"),
        (F.col("p75_price") - F.col("p25_price")).alias("iqr_range"))
    prev = previous.select(
        *by, "item_code", F.col("price_date").alias("pair_previous"),
        F.col("median_price").alias("previous_median"))
    joined = cur.join(prev, [*by, "item_code", "pair_previous"])
    change = F.abs(F.col("current_median").cast("long") - F.col("previous_median").cast("long"))
    flagged = joined.where(
        (F.col("previous_median") > 0) & (F.col("current_median") > 0)
        & (F.col("iqr_range") > 0) & (change > F.lit(float(k)) * F.col("iqr_range")))
    return flagged.select(
        *by, "item_code", "item_name", "price_date",
        F.col("pair_previous").alias("previous_date"),
        "previous_median", "current_median",
        pct_change(F.col("current_median"), F.col("previous_median")).alias("pct_change"),
        F.col("iqr_range").cast("int").alias("iqr_range"))


def price_anomalies(summary: DataFrame, k: float = ANOMALY_IQR_K) -> DataFrame:
    """Items whose median jumped between the two latest summary dates."""
    dates = latest_two_dates(summary)
    pair = dates.agg(
        F.max(F.when(F.col("rank") == 1, F.col("price_date"))).alias("pair_current"),
        F.max(F.when(F.col("rank") == 2, F.col("price_date"))).alias("pair_previous"))
    # ``pair`` is a single row, so broadcasting it is bounded.
    current = summary.join(F.broadcast(pair), summary.price_date == pair.pair_current)
    previous = summary.join(F.broadcast(pair.select("pair_previous")),
                            summary.price_date == F.col("pair_previous")).drop("pair_previous")
    return flag_jumps(current, previous, k).select(*ANOMALY_COLUMNS)


def anomaly_history(summary: DataFrame, k: float = ANOMALY_IQR_K) -> DataFrame:
    """The anomaly rule applied to every pair of consecutive distinct summary dates.

    The pair table has one row per distinct date (bounded by the calendar span), and the
    summary is joined to it on the current and on the previous date.
    """
    dates = summary.select("price_date").distinct()
    # One row per calendar day in the data: a few thousand rows even over decades.
    pairs = dates.select(
        F.col("price_date").alias("pair_current"),
        F.lag("price_date").over(Window.orderBy("price_date")).alias("pair_previous"),
    ).where(F.col("pair_previous").isNotNull())
    current = summary.join(pairs, summary.price_date == pairs.pair_current)
    return flag_jumps(current, summary, k).select(
        "item_code", "item_name", "price_date", "previous_date", "previous_median",
        "current_median", "pct_change", "iqr_range")


def prices_back(flags: DataFrame, summary: DataFrame, k: float = ANOMALY_IQR_K) -> DataFrame:
    """``flags`` with those resolved whose item is back at its price from before the jump.

    Only the item's newest summary row counts.  It must be later than the flag and its median
    within ``k`` times the flag's interquartile range of the previous median.  A flag that is
    resolved already stays so; ``summary`` may be cut to each item's newest row.
    """
    newest = latest_per_key(summary, ["item_code"], ["price_date"], ["price_date", "median_price"]).select(
        "item_code", F.col("price_date").alias("newest_date"), F.col("median_price").alias("newest_median"))
    away = F.abs(F.col("newest_median").cast("long") - F.col("previous_median"))
    back = (F.col("newest_date") > F.col("price_date")) & (away <= F.lit(float(k)) * F.col("iqr_range"))
    return flags.join(newest, "item_code", "left").select(
        *[F.when(back, True).otherwise(F.col("resolved")).alias(c) if c == "resolved" else c for c in flags.columns])


# DuckDB statements of the anomaly rule over a ``listings`` view (k is formatted in).
_SUMMARY_SQL = f"WITH summary AS ({DAILY_PRICE_SUMMARY_SQL})"

PRICE_ANOMALIES_SQL = _SUMMARY_SQL + """,
d AS (SELECT DISTINCT price_date FROM summary ORDER BY price_date DESC LIMIT 2),
pair AS (SELECT max(price_date) AS cur, CASE WHEN count(*) = 2 THEN min(price_date) END AS prev FROM d)
SELECT c.item_code, c.item_name, c.price_date, p.median_price AS previous_median,
       c.median_price AS current_median,
       CAST(round_even((c.median_price - p.median_price) * 100.0 / p.median_price, 2)
            AS DECIMAL(8,2)) AS pct_change,
       c.p75_price - c.p25_price AS iqr_range
FROM summary c JOIN pair ON c.price_date = pair.cur
JOIN summary p ON p.item_code = c.item_code AND p.price_date = pair.prev
WHERE p.median_price > 0 AND c.median_price > 0 AND c.p75_price - c.p25_price > 0
  AND abs(c.median_price - p.median_price) > {k} * (c.p75_price - c.p25_price)
"""

ANOMALY_HISTORY_SQL = _SUMMARY_SQL + """,
d AS (SELECT DISTINCT price_date FROM summary),
pairs AS (SELECT price_date AS cur, lag(price_date) OVER (ORDER BY price_date) AS prev FROM d)
SELECT c.item_code, c.item_name, c.price_date, pairs.prev AS previous_date,
       p.median_price AS previous_median, c.median_price AS current_median,
       CAST(round_even((c.median_price - p.median_price) * 100.0 / p.median_price, 2)
            AS DECIMAL(8,2)) AS pct_change,
       c.p75_price - c.p25_price AS iqr_range
FROM summary c JOIN pairs ON c.price_date = pairs.cur
JOIN summary p ON p.item_code = c.item_code AND p.price_date = pairs.prev
WHERE p.median_price > 0 AND c.median_price > 0 AND c.p75_price - c.p25_price > 0
  AND abs(c.median_price - p.median_price) > {k} * (c.p75_price - c.p25_price)
"""

LATEST_TWO_DATES_SQL = _SUMMARY_SQL + """
SELECT CAST(row_number() OVER (ORDER BY price_date DESC) AS INTEGER) AS rank, price_date
FROM (SELECT DISTINCT price_date FROM summary ORDER BY price_date DESC LIMIT 2)
"""

APPEND_ANOMALIES_SQL = "WITH a AS (" + PRICE_ANOMALIES_SQL + """)
SELECT a.*, TIMESTAMP '{now}' AS flagged_at, false AS resolved FROM a
WHERE NOT EXISTS (SELECT 1 FROM anomaly_flags f WHERE f.item_code = a.item_code
                  AND f.price_date = a.price_date)
"""

RESOLVE_ANOMALIES_SQL = _SUMMARY_SQL + """,
newest AS (SELECT item_code, max(price_date) AS day, max_by(median_price, price_date) AS median
           FROM summary GROUP BY item_code)
SELECT f.* REPLACE (CASE WHEN n.day > f.price_date AND abs(n.median - f.previous_median) <= {k} * f.iqr_range
                         THEN true ELSE f.resolved END AS resolved)
FROM anomaly_flags f LEFT JOIN newest n USING (item_code)
"""
