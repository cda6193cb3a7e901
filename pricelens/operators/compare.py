"""Price-versus-index comparison: the daily summary joined to the index mart.

Joins are plain equi-joins.  The mapping and the index mart are small dimension
tables; AQE broadcasts them when their measured size is under
``spark.sql.autoBroadcastJoinThreshold`` and falls back to a shuffle join otherwise,
so no side is broadcast on trust.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.operators.cpi import MONTHLY_CPI_INDEX_SQL
from pricelens.operators.summary import DAILY_PRICE_SUMMARY_SQL
from pricelens.sources.mapping import LOAD_MAPPING_SQL


def price_vs_cpi(summary: DataFrame, mapping: DataFrame, cpi: DataFrame) -> DataFrame:
    """Each summary row with the index value of its mapped item in the same month.

    A month without an index value drops the row; a code mapped twice gives two rows.
    """
    s = summary.select(
        F.col("item_code").alias("kostat_item_code"),
        F.col("item_name").alias("kostat_item_name"),
        "price_date", "median_price", "product_count",
        F.date_format("price_date", "yyyyMM").alias("price_month"))
    m = mapping.select("kostat_code", "ecos_code")
    c = cpi.select(F.col("item_code").alias("cpi_item_code"),
                   F.col("item_name").alias("cpi_item_name"),
                   F.col("index_value").alias("cpi_index"), "year_month")
    joined = (s.join(m, s.kostat_item_code == m.kostat_code)
              .join(c, (F.col("ecos_code") == c.cpi_item_code)
                    & (F.col("price_month") == c.year_month)))
    return joined.select(
        "kostat_item_code", "kostat_item_name", "price_date", "median_price",
        "product_count", "cpi_item_code", "cpi_item_name", "cpi_index", "year_month",
        "kostat_code", "ecos_code")


def comparable_items(mapping: DataFrame, summary: DataFrame, cpi: DataFrame) -> DataFrame:
    """Mapping rows whose price code has summary data and whose index code has index data."""
    price_codes = summary.select(F.col("item_code").alias("kostat_code")).distinct()
    index_codes = cpi.select(F.col("item_code").alias("ecos_code")).distinct()
    return (mapping.select("kostat_code", "kostat_name", "ecos_code", "ecos_name")
            .join(price_codes, "kostat_code", "left_semi")
            .join(index_codes, "ecos_code", "left_semi")
            .select("kostat_code", "kostat_name", "ecos_code", "ecos_name")
            .distinct())


def _span_change(points, first, last):
    return F.when((points >= 2) & (first > 0),
                  (last.cast("double") - first.cast("double")) / first.cast("double") * 100)


def price_vs_cpi_change(summary: DataFrame, mapping: DataFrame, cpi: DataFrame) -> DataFrame:
    """Percent change of median price and of the index per mapped pair, each over its own span.

    The spans need not align; both are output.  Needs at least two points and a positive
    first value on a side, else that side's change is NULL.
    """
    price = summary.groupBy(F.col("item_code").alias("kostat_code")).agg(
        F.count(F.lit(1)).alias("price_points"),
        F.min("price_date").alias("price_start"),
        F.max("price_date").alias("price_end"),
        F.min_by("median_price", "price_date").alias("first_price"),
        F.max_by("median_price", "price_date").alias("last_price"))
    index = cpi.groupBy(F.col("item_code").alias("ecos_code")).agg(
        F.count(F.lit(1)).alias("cpi_points"),
        F.min("year_month").alias("cpi_start"),
        F.max("year_month").alias("cpi_end"),
        F.min_by("index_value", "year_month").alias("first_index"),
        F.max_by("index_value", "year_month").alias("last_index"))
    pairs = mapping.select("kostat_code", "ecos_code").distinct()
    joined = pairs.join(price, "kostat_code").join(index, "ecos_code")
    return joined.select(
        "kostat_code", "ecos_code", "price_points", "price_start", "price_end",
        _span_change(F.col("price_points"), F.col("first_price"), F.col("last_price"))
        .alias("price_pct_change"),
        "cpi_points", "cpi_start", "cpi_end",
        _span_change(F.col("cpi_points"), F.col("first_index"), F.col("last_index"))
        .alias("cpi_pct_change"))


def unmatched_price_months(summary: DataFrame, mapping: DataFrame, cpi: DataFrame) -> DataFrame:
    """Mapped item-months with price data but no index value (dropped by the comparison)."""
    months = summary.groupBy(
        F.col("item_code").alias("kostat_code"),
        F.date_format("price_date", "yyyyMM").alias("year_month"),
    ).agg(F.count(F.lit(1)).alias("summary_rows"))
    pairs = mapping.select("kostat_code", "ecos_code").distinct()
    have = cpi.select(F.col("year_month"), F.col("item_code").alias("ecos_code"))
    return (months.join(pairs, "kostat_code")
            .join(have, ["year_month", "ecos_code"], "left_anti")
            .select("kostat_code", "ecos_code", "year_month", "summary_rows"))


# DuckDB statements over the ``listings``, ``index_rows`` and ``item_mapping`` views,
# used to test the Spark operators; the marts are common table expressions.
_MARTS_SQL = (f"WITH summary AS ({DAILY_PRICE_SUMMARY_SQL}), cpi AS ({MONTHLY_CPI_INDEX_SQL}), "
              f"mapping AS ({LOAD_MAPPING_SQL})")

PRICE_VS_CPI_SQL = _MARTS_SQL + """
SELECT s.item_code AS kostat_item_code, s.item_name AS kostat_item_name, s.price_date,
       s.median_price, s.product_count, c.item_code AS cpi_item_code,
       c.item_name AS cpi_item_name, c.index_value AS cpi_index, c.year_month,
       m.kostat_code, m.ecos_code
FROM summary s
JOIN mapping m ON s.item_code = m.kostat_code
JOIN cpi c ON m.ecos_code = c.item_code AND strftime(s.price_date, '%Y%m') = c.year_month
"""

COMPARABLE_ITEMS_SQL = _MARTS_SQL + """
SELECT DISTINCT kostat_code, kostat_name, ecos_code, ecos_name FROM mapping
WHERE kostat_code IN (SELECT item_code FROM summary)
  AND ecos_code IN (SELECT item_code FROM cpi)
"""

PRICE_VS_CPI_CHANGE_SQL = _MARTS_SQL + """,
p AS (
  SELECT item_code AS kostat_code, count(*) AS price_points, min(price_date) AS price_start,
         max(price_date) AS price_end, arg_min(median_price, price_date) AS f,
         arg_max(median_price, price_date) AS l
  FROM summary GROUP BY item_code),
i AS (
  SELECT item_code AS ecos_code, count(*) AS cpi_points, min(year_month) AS cpi_start,
         max(year_month) AS cpi_end, arg_min(index_value, year_month) AS f,
         arg_max(index_value, year_month) AS l
  FROM cpi GROUP BY item_code),
pairs AS (SELECT DISTINCT kostat_code, ecos_code FROM mapping)
SELECT pairs.kostat_code, pairs.ecos_code, p.price_points, p.price_start, p.price_end,
       CASE WHEN p.price_points >= 2 AND p.f > 0
            THEN (CAST(p.l AS DOUBLE) - CAST(p.f AS DOUBLE)) / CAST(p.f AS DOUBLE) * 100 END
         AS price_pct_change,
       i.cpi_points, i.cpi_start, i.cpi_end,
       CASE WHEN i.cpi_points >= 2 AND i.f > 0
            THEN (CAST(i.l AS DOUBLE) - CAST(i.f AS DOUBLE)) / CAST(i.f AS DOUBLE) * 100 END
         AS cpi_pct_change
FROM pairs JOIN p ON pairs.kostat_code = p.kostat_code JOIN i ON pairs.ecos_code = i.ecos_code
"""

UNMATCHED_PRICE_MONTHS_SQL = _MARTS_SQL + """,
months AS (
  SELECT item_code AS kostat_code, strftime(price_date, '%Y%m') AS year_month,
         count(*) AS summary_rows
  FROM summary GROUP BY 1, 2)
SELECT m.kostat_code, p.ecos_code, m.year_month, m.summary_rows
FROM months m JOIN (SELECT DISTINCT kostat_code, ecos_code FROM mapping) p
  ON m.kostat_code = p.kostat_code
WHERE NOT EXISTS (SELECT 1 FROM cpi c WHERE c.year_month = m.year_month
                  AND c.item_code = p.ecos_code)
"""


def observed_price_index(listings: DataFrame, mapping: DataFrame, cpi: DataFrame) -> DataFrame:
    """Observed monthly price level next to the official index, both rebased to 100.

    Per mapped pair and month with both an observed price and an index value: the exact
    median of the month's positive sale prices (rounded half to even) and the index value;
    each is divided by its value in the pair's first such month and multiplied by 100,
    so the two series compare movements rather than levels.
    """
    from pricelens.functions import half_even_int
    from pricelens.operators.quantiles import exact_quantiles
    keys = ["item_code", "year_month"]
    priced = listings.where(F.col("sale_price") > 0).select(
        "item_code", F.date_format("price_date", "yyyyMM").alias("year_month"), "sale_price")
    # An item's month can hold very many listings, so its median is found by value bucket.
    monthly = (priced.groupBy(*keys).agg(F.count(F.lit(1)).alias("listings"))
               .join(exact_quantiles(priced, keys, "sale_price", [0.5]), keys))
    monthly = monthly.select(F.col("item_code").alias("kostat_code"), "year_month", "listings",
                             half_even_int(F.col("q")[0]).alias("median_price"))
    pairs = mapping.select("kostat_code", "ecos_code").distinct()
    index = cpi.select(F.col("item_code").alias("ecos_code"), "year_month", "index_value")
    both = monthly.join(pairs, "kostat_code").join(index, ["ecos_code", "year_month"])
    base = both.where((F.col("median_price") > 0) & (F.col("index_value") > 0)) \
        .groupBy("kostat_code", "ecos_code").agg(
            F.min_by(F.struct("median_price", "index_value"), "year_month").alias("b"))
    out = both.join(base, ["kostat_code", "ecos_code"])
    return out.select(
        "kostat_code", "ecos_code", "year_month", F.col("listings").cast("long"), "median_price",
        (F.col("median_price").cast("double") / F.col("b.median_price").cast("double") * 100)
        .alias("price_index"),
        "index_value",
        (F.col("index_value").cast("double") / F.col("b.index_value").cast("double") * 100)
        .alias("official_index"))


OBSERVED_PRICE_INDEX_SQL = _MARTS_SQL + """,
monthly AS (
  SELECT item_code AS kostat_code, strftime(price_date, '%Y%m') AS year_month,
         count(*) AS listings,
         CAST(round_even(quantile_cont(sale_price, 0.5), 0) AS INTEGER) AS median_price
  FROM listings WHERE sale_price > 0 GROUP BY 1, 2),
both_ AS (
  SELECT m.kostat_code, p.ecos_code, m.year_month, m.listings, m.median_price, c.index_value
  FROM monthly m JOIN (SELECT DISTINCT kostat_code, ecos_code FROM mapping) p
    ON m.kostat_code = p.kostat_code
  JOIN cpi c ON c.item_code = p.ecos_code AND c.year_month = m.year_month),
base AS (
  SELECT kostat_code, ecos_code, arg_min(median_price, year_month) AS bm,
         arg_min(index_value, year_month) AS bi
  FROM both_ WHERE median_price > 0 AND index_value > 0 GROUP BY 1, 2)
SELECT b.kostat_code, b.ecos_code, b.year_month, b.listings, b.median_price,
       CAST(b.median_price AS DOUBLE) / CAST(base.bm AS DOUBLE) * 100 AS price_index,
       b.index_value,
       CAST(b.index_value AS DOUBLE) / CAST(base.bi AS DOUBLE) * 100 AS official_index
FROM both_ b JOIN base USING (kostat_code, ecos_code)
"""


def month_number(year_month: str) -> Column:
    """Months since year 0 of a ``yyyyMM`` text, so that consecutive months differ by one;
    NULL for years and quarters."""
    return F.substring(year_month, 1, 4).try_cast("int") * 12 + F.substring(year_month, 5, 2).try_cast("int")


def price_index_divergence(index_view: DataFrame, threshold_pts: float = 5.0) -> DataFrame:
    """Month-over-month change of the observed price against the official index.

    ``index_view`` is :func:`observed_price_index`.  Per mapped pair, each month is compared
    with the calendar month before it; months whose previous month is missing are left out.
    Both changes are in percent and ``flagged`` marks an absolute difference above
    ``threshold_pts`` percentage points.  The window holds one pair's months, a few dozen
    rows per year.
    """
    w = Window.partitionBy("kostat_code", "ecos_code").orderBy("year_month")
    prev = index_view.select(
        "kostat_code", "ecos_code", "year_month", "median_price", "index_value",
        F.lag("year_month").over(w).alias("previous_month"),
        F.lag("median_price").over(w).alias("prev_price"),
        F.lag("index_value").over(w).alias("prev_index"))
    price_chg = F.when(F.col("prev_price") > 0, (F.col("median_price").cast("double")
                       - F.col("prev_price").cast("double")) / F.col("prev_price").cast("double") * 100)
    index_chg = F.when(F.col("prev_index") > 0, (F.col("index_value").cast("double")
                       - F.col("prev_index").cast("double")) / F.col("prev_index").cast("double") * 100)
    out = prev.where(month_number("year_month") == month_number("previous_month") + 1).select(
        "kostat_code", "ecos_code", "year_month", "previous_month",
        price_chg.alias("price_change_pct"), index_chg.alias("index_change_pct"))
    gap = F.col("price_change_pct") - F.col("index_change_pct")
    return out.select("*", gap.alias("gap_pts"),
                      F.coalesce(F.abs(gap) > F.lit(threshold_pts), F.lit(False)).alias("flagged"))


PRICE_INDEX_DIVERGENCE_SQL = "WITH v AS (" + OBSERVED_PRICE_INDEX_SQL + """),
p AS (
  SELECT kostat_code, ecos_code, year_month, median_price, index_value,
         lag(year_month) OVER w AS previous_month, lag(median_price) OVER w AS prev_price,
         lag(index_value) OVER w AS prev_index
  FROM v WINDOW w AS (PARTITION BY kostat_code, ecos_code ORDER BY year_month)),
c AS (
  SELECT kostat_code, ecos_code, year_month, previous_month,
         CASE WHEN prev_price > 0 THEN (CAST(median_price AS DOUBLE) - CAST(prev_price AS DOUBLE))
              / CAST(prev_price AS DOUBLE) * 100 END AS price_change_pct,
         CASE WHEN prev_index > 0 THEN (CAST(index_value AS DOUBLE) - CAST(prev_index AS DOUBLE))
              / CAST(prev_index AS DOUBLE) * 100 END AS index_change_pct
  FROM p WHERE strptime(year_month, '%Y%m') = strptime(previous_month, '%Y%m') + INTERVAL 1 MONTH)
SELECT *, price_change_pct - index_change_pct AS gap_pts,
       coalesce(abs(price_change_pct - index_change_pct) > 5.0, false) AS flagged
FROM c
"""


def divergence_alerts(divergence: DataFrame, min_months: int = 3) -> DataFrame:
    """Runs of consecutive flagged months per pair, one alert row per run.

    ``divergence`` is :func:`price_index_divergence`.  Consecutive means calendar months in
    a row.  The number of a month less its rank among the pair's flagged months is constant
    within a run.  The window and the grouping share the pair partitioning, and a pair holds
    one row per month, so no window grows with the data volume.
    Runs of at least ``min_months`` months are returned with their span, length, largest
    absolute gap and mean gap (positive: prices rose faster than the index).
    """
    pair = ["kostat_code", "ecos_code"]
    w = Window.partitionBy(*pair).orderBy("year_month")
    flagged = divergence.where("flagged").select(
        *pair, "year_month", "gap_pts",
        (month_number("year_month") - F.row_number().over(w)).alias("run"))
    runs = flagged.groupBy(*pair, "run").agg(
        F.min("year_month").alias("first_month"),
        F.max("year_month").alias("last_month"),
        F.count(F.lit(1)).alias("months"),
        F.max(F.abs("gap_pts")).alias("max_abs_gap_pts"),
        F.avg("gap_pts").alias("mean_gap_pts"))
    return runs.where(F.col("months") >= min_months).select(
        *pair, "first_month", "last_month", "months", "max_abs_gap_pts", "mean_gap_pts")


# Alert rows over the divergence statement; {min_months} is the shortest run reported.
DIVERGENCE_ALERTS_SQL = "WITH d AS (" + PRICE_INDEX_DIVERGENCE_SQL + """),
f AS (
  SELECT kostat_code, ecos_code, year_month, gap_pts,
         strptime(year_month, '%Y%m')
         - to_months(CAST(row_number() OVER (PARTITION BY kostat_code, ecos_code ORDER BY year_month) AS INTEGER)) AS run
  FROM d WHERE flagged)
SELECT kostat_code, ecos_code, min(year_month) AS first_month, max(year_month) AS last_month,
       count(*) AS months, max(abs(gap_pts)) AS max_abs_gap_pts, avg(gap_pts) AS mean_gap_pts
FROM f GROUP BY kostat_code, ecos_code, run HAVING count(*) >= {min_months}
"""


def _since_last_month(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Adds ``change``: the value over that of the calendar month before; others are left out."""
    w = Window.partitionBy(*keys).orderBy("year_month")
    paired = df.where(month_number("year_month").isNotNull()).select("*", F.lag("year_month").over(w).alias("_month"), F.lag(value).over(w).alias("_value"))
    return (paired.where((month_number("year_month") == month_number("_month") + 1)
                         & (F.col(value) > 0) & (F.col("_value") > 0))
            .withColumn("change", F.col(value).cast("double") / F.col("_value").cast("double"))
            .drop("_month", "_value"))


def online_inflation(listings: DataFrame, mapping: DataFrame, cpi: DataFrame) -> DataFrame:
    """Monthly price change of identical online products next to the official index.

    A product's monthly price is the mean over its listings.  An item's change is the
    geometric mean over its products that have a price in both months.  Both sides are
    weighted by the official weights and chained to an index that starts at 100.  Products
    and items are reduced to one row per month before the chaining window, so that window
    holds months only.
    """
    product = ["item_code", "product_id"]
    prices = (listings.where((F.col("sale_price") > 0) & F.col("product_id").isNotNull())
              .groupBy(*product, F.date_format("price_date", "yyyyMM").alias("year_month"))
              .agg(F.avg("sale_price").alias("price")))
    items = (_since_last_month(prices, product, "price").groupBy("item_code", "year_month")
             .agg(F.exp(F.avg(F.log("change"))).alias("online")))
    official = (_since_last_month(cpi, ["item_code"], "index_value").where(F.col("weight") > 0)
                .select(F.col("item_code").alias("ecos_code"), "year_month",
                        F.col("weight").cast("double").alias("weight"), F.col("change").alias("official")))
    pairs = (mapping.select("kostat_code", "ecos_code")
             .join(items.withColumnRenamed("item_code", "kostat_code"), "kostat_code")
             .join(official, ["ecos_code", "year_month"]))

    def mean(column: str) -> Column:
        return F.sum(F.col(column) * F.col("weight")) / F.sum("weight")

    months = pairs.groupBy("year_month").agg(
        F.count("*").alias("pairs"), mean("online").alias("online_change"), mean("official").alias("official_change"))
    so_far = Window.orderBy("year_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return months.select(
        "*", (100 * F.exp(F.sum(F.log("online_change")).over(so_far))).alias("online_index"),
        (100 * F.exp(F.sum(F.log("official_change")).over(so_far))).alias("official_index"))


ONLINE_INFLATION_SQL = """
WITH p AS (
  SELECT item_code, product_id, date_trunc('month', price_date) AS m, avg(sale_price) AS price
  FROM listings WHERE sale_price > 0 AND product_id IS NOT NULL GROUP BY ALL),
i AS (
  SELECT a.item_code AS kostat_code, a.m, exp(avg(ln(a.price / b.price))) AS online
  FROM p a JOIN p b ON a.item_code = b.item_code AND a.product_id = b.product_id AND a.m = b.m + INTERVAL 1 MONTH
  GROUP BY ALL),
c AS (SELECT *, strptime(year_month, '%Y%m') AS m FROM (""" + MONTHLY_CPI_INDEX_SQL + """)
      WHERE regexp_full_match(year_month, '[0-9]{6}')),
o AS (
  SELECT a.item_code AS ecos_code, a.m, CAST(a.weight AS DOUBLE) AS w,
         CAST(a.index_value AS DOUBLE) / CAST(b.index_value AS DOUBLE) AS official
  FROM c a JOIN c b ON a.item_code = b.item_code AND a.m = b.m + INTERVAL 1 MONTH
  WHERE a.index_value > 0 AND b.index_value > 0 AND a.weight > 0),
r AS (
  SELECT strftime(i.m, '%Y%m') AS year_month, count(*) AS pairs, sum(online * w) / sum(w) AS online_change,
         sum(official * w) / sum(w) AS official_change
  FROM item_mapping JOIN i USING (kostat_code) JOIN o ON o.ecos_code = item_mapping.ecos_code AND o.m = i.m
  GROUP BY ALL)
SELECT *, 100 * exp(sum(ln(online_change)) OVER (ORDER BY year_month)) AS online_index,
       100 * exp(sum(ln(official_change)) OVER (ORDER BY year_month)) AS official_index
FROM r
"""
