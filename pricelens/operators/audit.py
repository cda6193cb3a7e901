"""Audits of the raw stores: repeated collections, index revisions, late rows, pending
mart keys and the constraint rules a relational store would enforce on write."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.operators.cpi import monthly_cpi_index
from pricelens.operators.summary import daily_price_summary

LISTING_COLUMNS = ["collected_at", "item_code", "item_name", "product_id", "product_name",
                   "sale_price", "discount_price", "benefit_price", "price_date",
                   "api_call_id"]


def duplicate_collections(listings: DataFrame) -> DataFrame:
    """(item, product, date) keys observed more than once: rows, runs and exact repeats.

    Two aggregations: exact repeats are counted per full row first (map-side combined),
    then rolled up per key, so no key's rows are ever gathered in one place.
    """
    rows = listings.where(F.col("product_id").isNotNull()).select(*LISTING_COLUMNS)
    per_row = rows.groupBy(*LISTING_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    per_key = per_row.groupBy("item_code", "product_id", "price_date").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct("api_call_id").alias("runs"))
    return per_key.where(F.col("rows") > 1).select(
        "item_code", "product_id", "price_date", F.col("rows").cast("long").alias("rows"),
        F.col("runs").cast("long").alias("runs"),
        (F.col("rows") - F.col("distinct_rows")).cast("long").alias("exact_repeats"))


def index_revisions(index_rows: DataFrame) -> DataFrame:
    """Keys whose index value changed between collection runs: first and latest value."""
    rows = index_rows.where(F.col("data_value").isNotNull() & F.col("item_code1").isNotNull())
    order = F.struct("collected_at", "id")
    agg = rows.groupBy("stat_code", "item_code1", "time_period").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_distinct("data_value").alias("distinct_values"),
        F.min_by("data_value", order).alias("first_value"),
        F.max_by("data_value", order).alias("latest_value"))
    return agg.where(F.col("distinct_values") >= 2).select(
        "stat_code", "item_code1", "time_period", F.col("versions").cast("long"),
        F.col("distinct_values").cast("long"), "first_value", "latest_value",
        (F.col("latest_value") - F.col("first_value")).cast("decimal(11,2)").alias("revision"))


def pending_price_keys(listings: DataFrame, summary_mart: DataFrame) -> DataFrame:
    """(item_code, price_date) keys of the raw listings with no row in the summary mart."""
    keys = listings.select("item_code", "price_date").distinct()
    return keys.join(summary_mart.select("item_code", "price_date"),
                     ["item_code", "price_date"], "left_anti")


def pending_index_keys(index_rows: DataFrame, cpi_mart: DataFrame) -> DataFrame:
    """(time_period, item_code1) keys with a value and no row in the index mart."""
    keys = (index_rows.where(F.col("data_value").isNotNull() & F.col("item_code1").isNotNull())
            .select("time_period", "item_code1").distinct())
    mart = cpi_mart.select(F.col("year_month").alias("time_period"),
                           F.col("item_code").alias("item_code1"))
    return keys.join(mart, ["time_period", "item_code1"], "left_anti")


def late_listings(listings: DataFrame, summary_mart: DataFrame, arrived_after) -> DataFrame:
    """Mart keys that received listings collected at or after ``arrived_after``.

    ``late_rows`` counts those listings (any price); ``stale_median`` is the mart's value
    and ``fresh_median`` the median recomputed from all listings of the key.
    """
    late = (listings.where(F.col("collected_at") >= F.lit(arrived_after))
            .groupBy("item_code", "price_date").agg(F.count(F.lit(1)).alias("late_rows")))
    mart = summary_mart.select("item_code", "price_date",
                               F.col("median_price").alias("stale_median"))
    touched = mart.join(late, ["item_code", "price_date"])
    fresh_rows = listings.join(touched.select("item_code", "price_date"),
                               ["item_code", "price_date"], "left_semi")
    fresh = daily_price_summary(fresh_rows).select(
        "item_code", "price_date", F.col("median_price").alias("fresh_median"))
    return (touched.join(fresh, ["item_code", "price_date"], "left")
            .select("item_code", "price_date", F.col("late_rows").cast("long"),
                    "stale_median", "fresh_median"))


def _rule_counts(df: DataFrame, rules: dict) -> DataFrame:
    """One row per rule with its violation count, from a single aggregate pass."""
    agg = df.agg(*[F.count_if(cond).alias(name) for name, cond in rules.items()])
    stack = ", ".join(f"'{name}', `{name}`" for name in rules)
    return agg.selectExpr(f"stack({len(rules)}, {stack}) AS (rule, violations)").select(
        "rule", F.col("violations").cast("long"))


def listing_constraint_violations(listings: DataFrame, run_log: DataFrame) -> DataFrame:
    """Counts of listing rows breaking NOT NULL, length and run-reference rules."""
    runs = run_log.select(F.col("id").alias("_run_id")).distinct()
    tagged = listings.join(runs, listings.api_call_id == runs._run_id, "left")
    rules = {
        "not_null_collected_at": F.col("collected_at").isNull(),
        "not_null_item_code": F.col("item_code").isNull(),
        "not_null_price_date": F.col("price_date").isNull(),
        "not_null_api_call_id": F.col("api_call_id").isNull(),
        "length_item_code": F.char_length("item_code") > 10,
        "length_item_name": F.char_length("item_name") > 100,
        "length_product_id": F.char_length("product_id") > 30,
        "run_reference": F.col("api_call_id").isNotNull() & F.col("_run_id").isNull(),
    }
    return _rule_counts(tagged, rules)


def index_constraint_violations(index_rows: DataFrame, run_log: DataFrame) -> DataFrame:
    """Counts of index rows breaking the store's rules, the per-run key and the mart name rule."""
    runs = run_log.select(F.col("id").alias("_run_id")).distinct()
    tagged = index_rows.join(runs, index_rows.api_call_id == runs._run_id, "left")
    rules = {
        "not_null_stat_code": F.col("stat_code").isNull(),
        "not_null_time_period": F.col("time_period").isNull(),
        "not_null_api_call_id": F.col("api_call_id").isNull(),
        "length_stat_code": F.char_length("stat_code") > 20,
        "length_item_code1": F.char_length("item_code1") > 20,
        "length_item_name1": F.char_length("item_name1") > 200,
        "length_unit_name": F.char_length("unit_name") > 50,
        "length_time_period": F.char_length("time_period") > 10,
        "run_reference": F.col("api_call_id").isNotNull() & F.col("_run_id").isNull(),
    }
    base = _rule_counts(tagged, rules)
    keyed = index_rows.where(F.col("item_code1").isNotNull())
    key = ["stat_code", "item_code1", "time_period", "api_call_id"]
    dup = (keyed.groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
           .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("violations"))
           .select(F.lit("unique_run_key").alias("rule"), "violations"))
    mart = (monthly_cpi_index(index_rows).agg(F.count_if(F.col("item_name").isNull())
                                              .cast("long").alias("violations"))
            .select(F.lit("mart_item_name").alias("rule"), "violations"))
    return base.unionByName(dup).unionByName(mart)


DUPLICATE_COLLECTIONS_SQL = """
WITH r AS (SELECT * FROM listings WHERE product_id IS NOT NULL),
k AS (SELECT item_code, product_id, price_date, count(*) AS rows,
             count(DISTINCT api_call_id) AS runs FROM r GROUP BY 1, 2, 3),
d AS (SELECT item_code, product_id, price_date, count(*) AS distinct_rows FROM
      (SELECT DISTINCT * FROM r) GROUP BY 1, 2, 3)
SELECT k.item_code, k.product_id, k.price_date, k.rows, k.runs,
       k.rows - d.distinct_rows AS exact_repeats
FROM k JOIN d USING (item_code, product_id, price_date) WHERE k.rows > 1
"""

INDEX_REVISIONS_SQL = """
SELECT stat_code, item_code1, time_period, count(*) AS versions,
       count(DISTINCT data_value) AS distinct_values,
       arg_min(data_value, (collected_at, id)) AS first_value,
       arg_max(data_value, (collected_at, id)) AS latest_value,
       CAST(arg_max(data_value, (collected_at, id)) - arg_min(data_value, (collected_at, id))
            AS DECIMAL(11,2)) AS revision
FROM index_rows WHERE data_value IS NOT NULL AND item_code1 IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(DISTINCT data_value) >= 2
"""

LISTING_CONSTRAINT_VIOLATIONS_SQL = """
WITH t AS (SELECT l.*, r.id AS run_id FROM listings l
           LEFT JOIN (SELECT DISTINCT id FROM run_log) r ON l.api_call_id = r.id)
SELECT * FROM (
  SELECT 'not_null_collected_at' AS rule, count(*) FILTER (WHERE collected_at IS NULL) AS violations FROM t
  UNION ALL SELECT 'not_null_item_code', count(*) FILTER (WHERE item_code IS NULL) FROM t
  UNION ALL SELECT 'not_null_price_date', count(*) FILTER (WHERE price_date IS NULL) FROM t
  UNION ALL SELECT 'not_null_api_call_id', count(*) FILTER (WHERE api_call_id IS NULL) FROM t
  UNION ALL SELECT 'length_item_code', count(*) FILTER (WHERE length(item_code) > 10) FROM t
  UNION ALL SELECT 'length_item_name', count(*) FILTER (WHERE length(item_name) > 100) FROM t
  UNION ALL SELECT 'length_product_id', count(*) FILTER (WHERE length(product_id) > 30) FROM t
  UNION ALL SELECT 'run_reference', count(*) FILTER (WHERE api_call_id IS NOT NULL AND run_id IS NULL) FROM t)
"""

INDEX_CONSTRAINT_VIOLATIONS_SQL = """
WITH t AS (SELECT x.*, r.id AS run_id FROM index_rows x
           LEFT JOIN (SELECT DISTINCT id FROM run_log) r ON x.api_call_id = r.id),
k AS (SELECT count(*) - count(DISTINCT (stat_code, item_code1, time_period, api_call_id)) AS v
      FROM index_rows WHERE item_code1 IS NOT NULL),
m AS (SELECT item_name1 FROM (
        SELECT *, row_number() OVER (PARTITION BY time_period, item_code1
                                     ORDER BY collected_at DESC, id DESC) AS rn
        FROM index_rows WHERE data_value IS NOT NULL AND item_code1 IS NOT NULL) WHERE rn = 1)
SELECT 'not_null_stat_code' AS rule, count(*) FILTER (WHERE stat_code IS NULL) AS violations FROM t
UNION ALL SELECT 'not_null_time_period', count(*) FILTER (WHERE time_period IS NULL) FROM t
UNION ALL SELECT 'not_null_api_call_id', count(*) FILTER (WHERE api_call_id IS NULL) FROM t
UNION ALL SELECT 'length_stat_code', count(*) FILTER (WHERE length(stat_code) > 20) FROM t
UNION ALL SELECT 'length_item_code1', count(*) FILTER (WHERE length(item_code1) > 20) FROM t
UNION ALL SELECT 'length_item_name1', count(*) FILTER (WHERE length(item_name1) > 200) FROM t
UNION ALL SELECT 'length_unit_name', count(*) FILTER (WHERE length(unit_name) > 50) FROM t
UNION ALL SELECT 'length_time_period', count(*) FILTER (WHERE length(time_period) > 10) FROM t
UNION ALL SELECT 'run_reference', count(*) FILTER (WHERE api_call_id IS NOT NULL AND run_id IS NULL) FROM t
UNION ALL SELECT 'unique_run_key', CAST(v AS BIGINT) FROM k
UNION ALL SELECT 'mart_item_name', count(*) FILTER (WHERE item_name1 IS NULL) FROM m
"""
