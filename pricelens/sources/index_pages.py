"""The paged index source: archived JSON pages of (index table, period range) requests.

A good page is ``{"StatisticSearch": {"list_total_count": n, "row": [...]}}``; an error
is ``{"RESULT": {"CODE", "MESSAGE"}}``.  Bodies are parsed with a declared schema; rows
are read as ``map<string,string>`` so that key sets (for drift) and NULL-valued keys
survive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelens.config import INDEX_FIELDS, INDEX_PAGE_SIZE

INDEX_BODY_SCHEMA = T.StructType([
    T.StructField("StatisticSearch", T.StructType([
        T.StructField("list_total_count", T.StringType()),
        T.StructField("row", T.ArrayType(T.MapType(T.StringType(), T.StringType()))),
    ])),
    T.StructField("RESULT", T.StructType([
        T.StructField("CODE", T.StringType()),
        T.StructField("MESSAGE", T.StringType()),
    ])),
])

# Source field -> output column of a flattened index row.
FIELD_COLUMNS = [
    ("STAT_CODE", "stat_code"), ("STAT_NAME", "stat_name"),
    ("ITEM_CODE1", "item_code1"), ("ITEM_NAME1", "item_name1"),
    ("ITEM_CODE2", "item_code2"), ("ITEM_NAME2", "item_name2"),
    ("ITEM_CODE3", "item_code3"), ("ITEM_NAME3", "item_name3"),
    ("ITEM_CODE4", "item_code4"), ("ITEM_NAME4", "item_name4"),
    ("UNIT_NAME", "unit_name"), ("WGT", "weight"), ("TIME", "time_period"),
    ("DATA_VALUE", "data_value"),
]

FAILED_STATUSES = ["AUTH_ERROR", "RATE_LIMIT", "RETRY", "UNEXPECTED"]


def index_page_view(pages: DataFrame) -> DataFrame:
    """Pages with the body parsed once: result code, has_data, total, rows, page_status."""
    j = F.from_json("body", INDEX_BODY_SCHEMA, {"mode": "PERMISSIVE"})
    parsed = pages.select(*[c for c in pages.columns if c != "body"], j.alias("_j"))
    ss = F.col("_j.StatisticSearch")
    code = F.coalesce(F.col("_j.RESULT.CODE"), F.lit(""))
    status = (F.when(code.contains("100"), "AUTH_ERROR")
              .when(code.contains("200"), "NO_DATA")
              .when(code.contains("602"), "RATE_LIMIT")
              .when(code.contains("400") | code.contains("500") | code.contains("600"), "RETRY")
              .when(ss.isNotNull(), "OK")
              .otherwise("UNEXPECTED"))
    rows = F.when(ss.isNotNull(), ss["row"])
    return parsed.select(
        *[c for c in parsed.columns if c != "_j"],
        code.alias("result_code"),
        ss.isNotNull().alias("has_data"),
        F.when(ss.isNotNull(), F.coalesce(ss["list_total_count"].try_cast("long"), F.lit(0)))
        .otherwise(0).alias("total_count"),
        rows.alias("rows"),
        F.when(rows.isNull(), F.lit(0)).otherwise(F.size(rows)).cast("int").alias("row_count"),
        status.alias("page_status"))


def classify_index_pages(pages: DataFrame) -> DataFrame:
    """Each page labelled by result code: AUTH_ERROR, NO_DATA, RATE_LIMIT, RETRY, else
    OK when the body holds StatisticSearch and UNEXPECTED when it does not."""
    return index_page_view(pages).select("request_id", "page_no", "page_status")


def flatten_rows(view: DataFrame) -> DataFrame:
    """One row of 14 text fields per element of StatisticSearch.row (pos from 0)."""
    exploded = view.where(F.col("rows").isNotNull()).select(
        "request_id", "run_id", "page_no", "page_status",
        F.posexplode("rows").alias("pos", "r"))
    return exploded.select(
        "request_id", "run_id", "page_no", "page_status", F.col("pos").cast("int").alias("pos"),
        *[F.try_element_at(F.col("r"), F.lit(src)).alias(dst) for src, dst in FIELD_COLUMNS])


def parse_index_pages(pages: DataFrame) -> DataFrame:
    """Flattened rows of every page whose body has StatisticSearch.row."""
    return flatten_rows(index_page_view(pages)).select(
        "request_id", "page_no", "pos", *[dst for _, dst in FIELD_COLUMNS])


def consumed_index_pages(view: DataFrame, page_size: int = INDEX_PAGE_SIZE) -> DataFrame:
    """Pages a reader consumes per request: page 1 always; then as many pages as the
    total of page 1 needs, stopping after any page without StatisticSearch.

    Same distributed form as the price reader: per-request limits from aggregates and a
    page-to-successor join, no per-request window.
    """
    from pricelens.sources.price_pages import consumed_limits
    one = view.dropDuplicates(["request_id", "page_no"])
    limits = consumed_limits(one, ~F.col("has_data"))
    need = one.groupBy("request_id").agg(
        F.max(F.when(F.col("page_no") == 1, F.col("total_count"))).alias("_total"))
    need = need.select("request_id", F.greatest(F.lit(1), F.ceil(
        F.coalesce(F.col("_total"), F.lit(0)) / F.lit(page_size))).alias("_need"))
    return (one.join(limits, "request_id").join(need, "request_id")
            .where((F.col("page_no") <= F.col("last_page")) & (F.col("page_no") <= F.col("_need")))
            .drop("last_page", "_need"))


def read_index_pages(pages: DataFrame, page_size: int = INDEX_PAGE_SIZE) -> DataFrame:
    """Pages consumed per request with their row count and whether they held data."""
    return consumed_index_pages(index_page_view(pages), page_size).select(
        "request_id", "page_no", "row_count", "has_data")


# DuckDB statements over an ``index_pages`` view, used to test the Spark parsing.
_PAGE_FLAGS_SQL = """
SELECT request_id, page_no, body,
       CASE WHEN json_valid(body) THEN coalesce(json_extract_string(body, '$.RESULT.CODE'), '')
            ELSE '' END AS code,
       CASE WHEN json_valid(body)
            THEN coalesce(json_type(json_extract(body, '$.StatisticSearch')) <> 'NULL', false)
            ELSE false END AS has_ss
FROM index_pages
"""

CLASSIFY_INDEX_PAGES_SQL = f"""
SELECT request_id, page_no,
       CASE WHEN contains(code, '100') THEN 'AUTH_ERROR'
            WHEN contains(code, '200') THEN 'NO_DATA'
            WHEN contains(code, '602') THEN 'RATE_LIMIT'
            WHEN contains(code, '400') OR contains(code, '500') OR contains(code, '600') THEN 'RETRY'
            WHEN has_ss THEN 'OK' ELSE 'UNEXPECTED' END AS page_status
FROM ({_PAGE_FLAGS_SQL})
"""

PARSE_INDEX_PAGES_SQL = f"""
WITH p AS ({_PAGE_FLAGS_SQL}),
r AS (
  SELECT request_id, page_no, i AS pos,
         json_extract(body, '$.StatisticSearch.row[' || i || ']') AS j
  FROM p, range(0, CAST(coalesce(json_array_length(body, '$.StatisticSearch.row'), 0) AS BIGINT)) t(i)
  WHERE has_ss)
SELECT request_id, page_no, CAST(pos AS INTEGER) AS pos,
       json_extract_string(j, '$.STAT_CODE') AS stat_code,
       json_extract_string(j, '$.STAT_NAME') AS stat_name,
       json_extract_string(j, '$.ITEM_CODE1') AS item_code1,
       json_extract_string(j, '$.ITEM_NAME1') AS item_name1,
       json_extract_string(j, '$.ITEM_CODE2') AS item_code2,
       json_extract_string(j, '$.ITEM_NAME2') AS item_name2,
       json_extract_string(j, '$.ITEM_CODE3') AS item_code3,
       json_extract_string(j, '$.ITEM_NAME3') AS item_name3,
       json_extract_string(j, '$.ITEM_CODE4') AS item_code4,
       json_extract_string(j, '$.ITEM_NAME4') AS item_name4,
       json_extract_string(j, '$.UNIT_NAME') AS unit_name,
       json_extract_string(j, '$.WGT') AS weight,
       json_extract_string(j, '$.TIME') AS time_period,
       json_extract_string(j, '$.DATA_VALUE') AS data_value
FROM r
"""

_CHECK_FIELD_DRIFT_TEMPLATE = f"""
WITH p AS ({_PAGE_FLAGS_SQL}),
k AS (
  SELECT request_id, page_no, has_ss,
         CASE WHEN has_ss THEN coalesce(json_array_length(body, '$.StatisticSearch.row'), 0) END AS n,
         CASE WHEN has_ss THEN json_keys(json_extract(body, '$.StatisticSearch.row[0]')) END AS keys
  FROM p),
d AS (
  SELECT request_id, page_no, has_ss, n,
         CASE WHEN NOT has_ss THEN NULL WHEN n = 0 THEN CAST([] AS VARCHAR[])
              ELSE list_sort(list_distinct(list_filter({{fields}}, lambda x: NOT list_contains(keys, x)))) END
           AS missing,
         CASE WHEN NOT has_ss THEN NULL WHEN n = 0 THEN CAST([] AS VARCHAR[])
              ELSE list_sort(list_distinct(list_filter(keys, lambda x: NOT list_contains({{fields}}, x)))) END
           AS extra
  FROM k)
SELECT request_id, page_no,
       CASE WHEN NOT has_ss THEN true ELSE len(missing) > 0 OR len(extra) > 0 END AS drift,
       missing, extra
FROM d
"""

CHECK_FIELD_DRIFT_SQL = _CHECK_FIELD_DRIFT_TEMPLATE.format(
    fields="[" + ", ".join(f"'{f}'" for f in INDEX_FIELDS) + "]")


CLEAN_INDEX_ROWS_SQL = "WITH p AS (" + PARSE_INDEX_PAGES_SQL + """)
SELECT request_id, page_no, pos, stat_code, item_code1, item_name1, time_period,
       TRY_CAST(TRY_CAST(CASE WHEN weight IN ('null', '') THEN NULL ELSE weight END
                         AS DECIMAL(38,18)) AS DECIMAL(10,2)) AS weight,
       TRY_CAST(TRY_CAST(CASE WHEN data_value IN ('-', '') THEN NULL ELSE data_value END
                         AS DECIMAL(38,18)) AS DECIMAL(10,2)) AS data_value
FROM p
"""

_PAGE_TOTALS_SQL = f"""
SELECT request_id, page_no, stat_code, start_period, end_period, has_ss,
       CASE WHEN has_ss THEN coalesce(json_array_length(body, '$.StatisticSearch.row'), 0)
            ELSE 0 END AS row_count,
       CASE WHEN has_ss THEN coalesce(TRY_CAST(json_extract_string(
                body, '$.StatisticSearch.list_total_count') AS BIGINT), 0) ELSE 0 END AS total
FROM ({_PAGE_FLAGS_SQL.replace("SELECT request_id, page_no, body,",
                               "SELECT request_id, page_no, stat_code, start_period, end_period, body,")})
"""

PLAN_INDEX_REQUESTS_SQL = f"""
WITH t AS ({_PAGE_TOTALS_SQL}),
r AS (SELECT request_id, arg_min(stat_code, page_no) AS stat_code,
             arg_min(start_period, page_no) AS start_period, arg_min(end_period, page_no) AS end_period,
             max(CASE WHEN page_no = 1 THEN total END) AS total
      FROM t GROUP BY request_id),
w AS (SELECT r.*, unnest(generate_series(1, greatest(coalesce(total, 0), 1), {INDEX_PAGE_SIZE}))
               AS page_start FROM r)
SELECT request_id, CAST(page_start AS INTEGER) AS page_start,
       CAST(page_start + {INDEX_PAGE_SIZE - 1} AS INTEGER) AS page_end,
       concat_ws('/', 'StatisticSearch', '{{api_key}}', 'json', 'kr', CAST(page_start AS VARCHAR),
                 CAST(page_start + {INDEX_PAGE_SIZE - 1} AS VARCHAR), stat_code, 'M', start_period,
                 end_period) AS path
FROM w
"""

READ_INDEX_PAGES_SQL = f"""
WITH t AS (SELECT DISTINCT ON (request_id, page_no) * FROM ({_PAGE_TOTALS_SQL})),
lim AS (
  SELECT request_id,
         max(CASE WHEN page_no = 1 THEN 1 ELSE 0 END) AS has_first,
         min(CASE WHEN NOT has_ss THEN page_no END) AS first_stop,
         min(CASE WHEN NOT EXISTS (SELECT 1 FROM t n WHERE n.request_id = t.request_id
                                   AND n.page_no = t.page_no + 1) THEN page_no END) AS before_gap,
         greatest(1, CAST(ceil(coalesce(max(CASE WHEN page_no = 1 THEN total END), 0)
                               / {INDEX_PAGE_SIZE}.0) AS BIGINT)) AS need
  FROM t GROUP BY request_id)
SELECT t.request_id, t.page_no, CAST(t.row_count AS INTEGER) AS row_count, t.has_ss AS has_data
FROM t JOIN lim USING (request_id)
WHERE lim.has_first = 1 AND t.page_no <= least(coalesce(lim.first_stop, lim.before_gap), lim.before_gap)
  AND t.page_no <= lim.need
"""


def _ok_rows_sql(pages_sql: str) -> str:
    """Typed rows (with run_id) of the OK pages among ``pages_sql`` (index_pages rows)."""
    return f"""
WITH f AS (
  SELECT request_id, run_id, page_no, body,
         CASE WHEN json_valid(body) THEN coalesce(json_extract_string(body, '$.RESULT.CODE'), '')
              ELSE '' END AS code,
         CASE WHEN json_valid(body)
              THEN coalesce(json_type(json_extract(body, '$.StatisticSearch')) <> 'NULL', false)
              ELSE false END AS has_ss
  FROM ({pages_sql})),
ok AS (SELECT * FROM f WHERE has_ss AND NOT (contains(code, '100') OR contains(code, '200')
       OR contains(code, '602') OR contains(code, '400') OR contains(code, '500')
       OR contains(code, '600'))),
r AS (SELECT request_id, run_id, page_no, i AS pos,
             json_extract(body, '$.StatisticSearch.row[' || i || ']') AS j
      FROM ok, range(0, CAST(coalesce(json_array_length(body, '$.StatisticSearch.row'), 0) AS BIGINT)) t(i))
SELECT request_id, run_id, page_no, pos,
       json_extract_string(j, '$.STAT_CODE') AS stat_code,
       json_extract_string(j, '$.ITEM_CODE1') AS item_code1,
       json_extract_string(j, '$.ITEM_NAME1') AS item_name1,
       json_extract_string(j, '$.TIME') AS time_period,
       TRY_CAST(TRY_CAST(CASE WHEN json_extract_string(j, '$.WGT') IN ('null', '') THEN NULL
                              ELSE json_extract_string(j, '$.WGT') END AS DECIMAL(38,18)) AS DECIMAL(10,2)) AS weight,
       TRY_CAST(TRY_CAST(CASE WHEN json_extract_string(j, '$.DATA_VALUE') IN ('-', '') THEN NULL
                              ELSE json_extract_string(j, '$.DATA_VALUE') END AS DECIMAL(38,18)) AS DECIMAL(10,2)) AS data_value,
       run_id AS api_call_id
FROM r
"""


def _inserted_sql(rows_sql: str, collected_at: str) -> str:
    """First row per (stat, item, period, run) by (page_no, pos, request_id); NULL codes
    all kept; keys already in ``index_rows`` skipped."""
    return f"""
WITH c AS ({rows_sql}),
k AS (SELECT * FROM (SELECT *, row_number() OVER (
        PARTITION BY stat_code, item_code1, time_period, api_call_id
        ORDER BY page_no, pos, request_id) AS rn FROM c WHERE item_code1 IS NOT NULL)
      WHERE rn = 1),
fresh AS (
  SELECT stat_code, item_code1, item_name1, time_period, weight, data_value, api_call_id FROM k
  WHERE NOT EXISTS (SELECT 1 FROM index_rows x WHERE x.item_code1 IS NOT NULL
                    AND x.stat_code = k.stat_code AND x.item_code1 = k.item_code1
                    AND x.time_period = k.time_period AND x.api_call_id = k.api_call_id)
  UNION ALL
  SELECT stat_code, item_code1, item_name1, time_period, weight, data_value, api_call_id
  FROM c WHERE item_code1 IS NULL)
SELECT *, TIMESTAMP '{collected_at}' AS collected_at FROM fresh
"""


APPEND_INDEX_ROWS_SQL = _inserted_sql(_ok_rows_sql("SELECT * FROM index_pages"), "2026-01-15 00:00:00")

_CONSUMED_PAGES_SQL = f"""
SELECT p.* FROM (SELECT DISTINCT ON (request_id, page_no) * FROM index_pages) p
JOIN ({READ_INDEX_PAGES_SQL}) c USING (request_id, page_no)
"""

INGEST_INDEX_SQL = _inserted_sql(_ok_rows_sql(_CONSUMED_PAGES_SQL), "2026-01-15 00:00:00")

INDEX_COLLECTION_STATS_SQL = f"""
WITH flags AS ({CLASSIFY_INDEX_PAGES_SQL}),
consumed AS (SELECT c.request_id, c.page_no, c.row_count, f.page_status, p.run_id
             FROM ({READ_INDEX_PAGES_SQL}) c
             JOIN (SELECT DISTINCT request_id, page_no, page_status FROM flags) f USING (request_id, page_no)
             JOIN (SELECT DISTINCT request_id, page_no, run_id FROM index_pages) p USING (request_id, page_no)),
fetched AS (SELECT run_id, sum(CASE WHEN page_status = 'OK' THEN row_count ELSE 0 END) AS rows_fetched,
                   count(*) FILTER (WHERE page_status IN ('AUTH_ERROR', 'RATE_LIMIT', 'RETRY', 'UNEXPECTED'))
                     AS failed_pages
            FROM consumed GROUP BY run_id),
ins AS (SELECT api_call_id AS run_id, count(*) AS rows_inserted FROM ({INGEST_INDEX_SQL}) GROUP BY 1),
runs AS (SELECT DISTINCT run_id FROM index_pages)
SELECT runs.run_id, CAST(coalesce(rows_fetched, 0) AS BIGINT) AS rows_fetched,
       CAST(coalesce(rows_inserted, 0) AS BIGINT) AS rows_inserted,
       CAST(coalesce(failed_pages, 0) AS BIGINT) AS failed_pages
FROM runs LEFT JOIN fetched USING (run_id) LEFT JOIN ins USING (run_id)
"""
