"""Daily price summary mart: per item and date, counts, mean, range and exact quartiles.

Only listings with a positive sale price are summarised.  Quartiles are exact,
linearly interpolated percentiles (Spark's ``percentile`` keeps a value -> count map
per group, so its memory follows the number of distinct prices, not rows, and it
combines partially before the shuffle).
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelens.functions import exact_mean, half_even_int, to_decimal_15
from pricelens.operators.quantiles import exact_quantiles, running_quantiles

KEYS = ["item_code", "price_date"]


def _discount_fraction() -> Column:
    """``(sale - discount) / sale`` in double precision, NULL without a discount price."""
    sale = F.col("sale_price")
    disc = F.col("discount_price")
    return F.when(disc.isNotNull(), (sale.cast("double") - disc.cast("double")) / sale.cast("double"))


def daily_price_summary(listings: DataFrame, split_groups: bool = False, by: tuple[str, ...] = ()) -> DataFrame:
    """One row per (item_code, price_date) over listings with ``sale_price > 0``.

    Columns: item_code, item_name (greatest non-NULL name), price_date, product_count,
    median_price, mean_price decimal(12,2), min_price, max_price, p25_price, p75_price,
    median_discount decimal(5,2).

    ``split_groups`` computes the exact quartiles with
    :func:`pricelens.operators.quantiles.exact_quantiles`, which spreads one group's
    values over value buckets: use it when a single (item, date) may hold hundreds of
    millions of listings.  Both ways give identical results.

    ``by`` names further columns to group by; they come first in the result.
    """
    if by and split_groups:
        raise ValueError("split groups can't be grouped by further columns")
    sale = F.col("sale_price")
    kept = listings.where(sale > 0).select(
        *by, "item_code", "item_name", "price_date", "sale_price",
        _discount_fraction().alias("discount_fraction"))
    if split_groups:
        return _summary_split(kept)
    agg = kept.groupBy(*by, *KEYS).agg(
        F.max("item_name").alias("item_name"),
        F.count(F.lit(1)).alias("n"),
        F.sum(sale.cast("long")).alias("total"),
        F.min(sale).alias("min_price"),
        F.max(sale).alias("max_price"),
        F.percentile(sale, [0.25, 0.5, 0.75]).alias("q"),
        F.percentile("discount_fraction", F.lit(0.5)).alias("d"),
    )
    return _summary_columns(agg, by)


def _summary_columns(agg: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    return agg.select(
        *by, "item_code", "item_name", "price_date",
        F.col("n").cast("int").alias("product_count"),
        half_even_int(F.col("q")[1]).alias("median_price"),
        exact_mean(F.col("total"), F.col("n")).alias("mean_price"),
        "min_price", "max_price",
        half_even_int(F.col("q")[0]).alias("p25_price"),
        half_even_int(F.col("q")[2]).alias("p75_price"),
        to_decimal_15(F.col("d"), 5, 2).alias("median_discount"),
    )


def _summary_split(kept: DataFrame, interpolate: bool = True) -> DataFrame:
    sale = F.col("sale_price")
    base = kept.groupBy(*KEYS).agg(
        F.max("item_name").alias("item_name"), F.count(F.lit(1)).alias("n"),
        F.sum(sale.cast("long")).alias("total"), F.min(sale).alias("min_price"),
        F.max(sale).alias("max_price"))
    q = exact_quantiles(kept, KEYS, "sale_price", [0.25, 0.5, 0.75], interpolate=interpolate)
    d = exact_quantiles(kept, KEYS, "discount_fraction", [0.5], interpolate=interpolate).select(
        *KEYS, F.col("q")[0].alias("d"))
    return _summary_columns(base.join(q, KEYS).join(d, KEYS, "left"))


def value_counts(listings: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """How many listings each item and date has at each pair of sale and discount price.

    Only positive sale prices count.  The counts of two sets of listings, put together with
    a union, are counts of both sets, so a summary can grow without its old listings.
    ``by`` names further columns to count by.
    """
    return (listings.where(F.col("sale_price") > 0)
            .groupBy(*KEYS, *by, "sale_price", "discount_price")
            .agg(F.max("item_name").alias("item_name"), F.count(F.lit(1)).alias("listings")))


def summary_of_counts(counts: DataFrame) -> DataFrame:
    """The daily price summary of the listings behind :func:`value_counts`."""
    sale, n = F.col("sale_price"), F.col("listings")
    agg = counts.withColumn("discount_fraction", _discount_fraction()).groupBy(*KEYS).agg(
        F.max("item_name").alias("item_name"), F.sum(n).alias("n"), F.sum(sale.cast("long") * n).alias("total"),
        F.min(sale).alias("min_price"), F.max(sale).alias("max_price"),
        F.percentile(sale, [0.25, 0.5, 0.75], n).alias("q"),
        F.percentile("discount_fraction", F.lit(0.5), n).alias("d"))
    return _summary_columns(agg)


def growing_summary(listings: DataFrame, by: str) -> DataFrame:
    """The daily price summary of the listings up to each value of the date column ``by``.

    One row per item, date and value of ``by`` that has listings of them.  Each listing is
    counted once, however many values follow.  Rows without an item, a date or ``by`` don't count.
    """
    counts = value_counts(listings.dropna(subset=[*KEYS, by]), (by,))
    until, sale, n = Window.partitionBy(*KEYS).orderBy(by), F.col("sale_price"), F.col("listings")
    running = [F.max("item_name").over(until).alias("item_name"), F.sum(n).over(until).alias("n"),
               F.sum(sale.cast("long") * n).over(until).alias("total"),
               F.min(sale).over(until).alias("min_price"), F.max(sale).over(until).alias("max_price")]
    counts = counts.select(*KEYS, by, *running, "sale_price", _discount_fraction().alias("discount_fraction"),
                           "listings", (F.row_number().over(until) == 1).alias("begins"))
    values = ["sale_price", "discount_fraction", "listings", "begins"]
    schema = counts.drop(*values).schema.add("q", T.ArrayType(T.DoubleType())).add("d", T.DoubleType())

    def quartiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _whole_groups(batches):
            begins, date = group["begins"].to_numpy(), group[by].to_numpy()
            fresh = begins | np.append(True, date[1:] != date[:-1])
            day, listings, price = np.cumsum(fresh) - 1, group["listings"].to_numpy(), group["sale_price"].to_numpy()
            fraction, known = group["discount_fraction"].to_numpy(), group["discount_fraction"].is_valid().to_numpy()
            q, d = [], []
            for a, b in pairwise([*np.flatnonzero(begins), len(begins)]):
                own, days = day[a:b] - day[a], day[b - 1] - day[a] + 1
                q.append(running_quantiles(own, days, price[a:b], listings[a:b], [0.25, 0.5, 0.75]))
                own, has = own[known[a:b]], known[a:b]
                d.append(running_quantiles(own, days, fraction[a:b][has], listings[a:b][has], [0.5]))
            found = group.drop_columns(values).take(np.flatnonzero(fresh))
            found = found.append_column("q", pa.array(list(np.concatenate(q)), pa.list_(pa.float64())))
            yield from found.append_column("d", pa.array(np.concatenate(d)[:, 0], from_pandas=True)).to_batches()

    # The window has put each item and date into one task, in order; the sort only says so.
    return _summary_columns(counts.sortWithinPartitions(*KEYS, by).mapInArrow(quartiles, schema), (by,))


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables that end where a group ends; ``begins`` marks the first row of each group."""
    held = []
    for batch in batches:
        begins = np.flatnonzero(batch.column("begins").to_numpy(zero_copy_only=False))
        if held and len(begins):
            yield pa.Table.from_batches([*held, batch[:begins[-1]]])
            held = []
            batch = batch[begins[-1]:]
        held.append(batch)
    if held:
        table = pa.Table.from_batches(held)
        if len(table):
            yield table


def group_sizes(listings: DataFrame) -> DataFrame:
    """The number of ``listings`` with a positive sale price per item and date."""
    return listings.where(F.col("sale_price") > 0).groupBy(*KEYS).agg(F.count(F.lit(1)).alias("listings"))


def summary_by_size(listings: DataFrame, large: list[tuple]) -> DataFrame:
    """The daily price summary, where the ``large`` groups alone are split over tasks.

    ``large`` lists the (item_code, price_date) keys with more listings than one task should
    hold.  There are at most as many as such groups fit into the table, so the list is short.
    """
    if not large:
        return daily_price_summary(listings)
    keys = F.broadcast(listings.sparkSession.createDataFrame(large, "item_code string, price_date date"))
    return daily_price_summary(listings.join(keys, KEYS, "left_anti")).unionByName(
        daily_price_summary(listings.join(keys, KEYS, "left_semi"), split_groups=True))


def median_discount(listings: DataFrame) -> DataFrame:
    """The median discount fraction per (item_code, price_date) on its own.

    One row per key with at least one positive sale price; NULL where no kept row has a
    discount price.
    """
    kept = listings.where(F.col("sale_price") > 0).select(
        *KEYS, _discount_fraction().alias("discount_fraction"))
    agg = kept.groupBy(*KEYS).agg(F.percentile("discount_fraction", F.lit(0.5)).alias("d"))
    return agg.select(*KEYS, to_decimal_15(F.col("d"), 5, 2).alias("median_discount"))


def approx_daily_price_summary(listings: DataFrame) -> DataFrame:
    """The daily summary with uninterpolated quartiles, for very large groups.

    Quartiles and the median discount are the kept values at or just below the quantile's
    rank.  They come from counts per value and value bucket, which add up the same in any
    order, so the result doesn't depend on partitioning and no group is held in one task.
    """
    kept = listings.where(F.col("sale_price") > 0).select(
        "item_code", "item_name", "price_date", "sale_price",
        _discount_fraction().alias("discount_fraction"))
    return _summary_split(kept, interpolate=False)


def item_directory(summary: DataFrame) -> DataFrame:
    """Distinct (item_code, item_name) pairs of the summary; a renamed item appears twice."""
    return summary.select("item_code", "item_name").distinct()


def price_trend(summary: DataFrame, item_code: str) -> DataFrame:
    """One item's daily series, ordered by date."""
    return (summary.where(F.col("item_code") == F.lit(item_code))
            .select("price_date", "product_count", "median_price", "mean_price",
                    "min_price", "max_price", "p25_price", "p75_price", "median_discount")
            .orderBy("price_date"))


def latest_listings(listings: DataFrame) -> DataFrame:
    """Per item, the listings of its newest date that has a summary."""
    newest = (listings.where(F.col("sale_price") > 0).groupBy("item_code")
              .agg(F.max("price_date").alias("price_date")))
    return listings.join(newest, KEYS, "left_semi")


def latest_price_kpis(summary: DataFrame) -> DataFrame:
    """Each item's newest summary row as headline figures, discount in percent."""
    from pricelens.functions import latest_per_key
    latest = latest_per_key(
        summary, ["item_code"], ["price_date"],
        ["item_name", "price_date", "product_count", "median_price", "min_price",
         "max_price", "median_discount"])
    md = F.col("median_discount")
    return latest.select(
        "item_code", "item_name", "price_date", "product_count", "median_price",
        "min_price", "max_price",
        F.when(md > 0, md * 100).cast("decimal(7,2)").alias("discount_pct"))


# DuckDB statement of the daily summary over a ``listings`` view, used to test the
# Spark operator: the same rounding rules written in another engine.
DAILY_PRICE_SUMMARY_SQL = """
SELECT item_code, max(item_name) AS item_name, price_date,
       CAST(count(*) AS INTEGER) AS product_count,
       CAST(round_even(quantile_cont(sale_price, 0.5), 0) AS INTEGER) AS median_price,
       CAST(CAST((sum(CAST(sale_price AS BIGINT)) * 200 + count(*)) // (2 * count(*))
            AS DECIMAL(38,0)) / 100 AS DECIMAL(12,2)) AS mean_price,
       min(sale_price) AS min_price, max(sale_price) AS max_price,
       CAST(round_even(quantile_cont(sale_price, 0.25), 0) AS INTEGER) AS p25_price,
       CAST(round_even(quantile_cont(sale_price, 0.75), 0) AS INTEGER) AS p75_price,
       TRY_CAST(TRY_CAST(printf('%.14e', quantile_cont(
           CASE WHEN discount_price IS NOT NULL
                THEN (CAST(sale_price AS DOUBLE) - CAST(discount_price AS DOUBLE))
                     / CAST(sale_price AS DOUBLE) END, 0.5)) AS DECIMAL(38,18))
           AS DECIMAL(5,2)) AS median_discount
FROM listings
WHERE sale_price > 0
GROUP BY item_code, price_date
"""

MEDIAN_DISCOUNT_SQL = """
SELECT item_code, price_date,
       TRY_CAST(TRY_CAST(printf('%.14e', quantile_cont(
           CASE WHEN discount_price IS NOT NULL
                THEN (CAST(sale_price AS DOUBLE) - CAST(discount_price AS DOUBLE))
                     / CAST(sale_price AS DOUBLE) END, 0.5)) AS DECIMAL(38,18))
           AS DECIMAL(5,2)) AS median_discount
FROM listings
WHERE sale_price > 0
GROUP BY item_code, price_date
"""


_SUMMARY_CTE = f"WITH summary AS ({DAILY_PRICE_SUMMARY_SQL})"

ITEM_DIRECTORY_SQL = _SUMMARY_CTE + """
SELECT DISTINCT item_code, item_name FROM summary
"""

PRICE_TREND_SQL = _SUMMARY_CTE + """
SELECT price_date, product_count, median_price, mean_price, min_price, max_price, p25_price,
       p75_price, median_discount
FROM summary WHERE item_code = '{item_code}' ORDER BY price_date
"""

LATEST_PRICE_KPIS_SQL = _SUMMARY_CTE + """
SELECT item_code, item_name, price_date, product_count, median_price, min_price, max_price,
       CAST(CASE WHEN median_discount > 0 THEN median_discount * 100 END AS DECIMAL(7,2))
         AS discount_pct
FROM (SELECT *, row_number() OVER (PARTITION BY item_code ORDER BY price_date DESC) AS rn
      FROM summary) WHERE rn = 1
"""
