"""Monthly index mart: the newest collected version of each (period, index item)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.functions import latest_per_key


def monthly_cpi_index(index_rows: DataFrame) -> DataFrame:
    """Latest-wins index value per (time_period, item_code1).

    Rows with a NULL value or code are dropped first; then the version with the greatest
    ``collected_at`` wins, ties by the greatest ``id``.  ``stat_code`` is not part of the
    key, so two index tables sharing an item code compete (filter first to keep one).
    Columns: year_month, item_code, item_name, index_value, weight, parent_code (NULL).
    """
    rows = index_rows.where(F.col("data_value").isNotNull() & F.col("item_code1").isNotNull())
    latest = latest_per_key(rows, ["time_period", "item_code1"], ["collected_at", "id"],
                            ["item_name1", "data_value", "weight"])
    return latest.select(
        F.col("time_period").alias("year_month"),
        F.col("item_code1").alias("item_code"),
        F.col("item_name1").alias("item_name"),
        F.col("data_value").cast("decimal(10,2)").alias("index_value"),
        F.col("weight").cast("decimal(10,2)").alias("weight"),
        F.lit(None).cast("string").alias("parent_code"),
    )


def index_trend(cpi: DataFrame, item_code: str) -> DataFrame:
    """One index item's series by month, each month dated on its 15th for plotting."""
    ym = F.col("year_month")
    plot = F.when(ym.rlike(r"^[0-9]{6}$"),
                  F.try_to_date(F.concat(ym, F.lit("15")), "yyyyMMdd"))
    return (cpi.where(F.col("item_code") == F.lit(item_code))
            .select("year_month", "index_value", plot.alias("plot_date"))
            .orderBy("year_month"))


# DuckDB statement of the latest-wins index mart over an ``index_rows`` view.
MONTHLY_CPI_INDEX_SQL = """
SELECT time_period AS year_month, item_code1 AS item_code, item_name1 AS item_name,
       CAST(data_value AS DECIMAL(10,2)) AS index_value,
       CAST(weight AS DECIMAL(10,2)) AS weight, CAST(NULL AS VARCHAR) AS parent_code
FROM (
  SELECT *, row_number() OVER (PARTITION BY time_period, item_code1
                               ORDER BY collected_at DESC, id DESC) AS rn
  FROM index_rows WHERE data_value IS NOT NULL AND item_code1 IS NOT NULL
) WHERE rn = 1
"""

INDEX_TREND_SQL = f"WITH cpi AS ({MONTHLY_CPI_INDEX_SQL})" + """
SELECT year_month, index_value,
       CASE WHEN regexp_full_match(year_month, '[0-9]{{6}}')
            THEN try_strptime(year_month || '15', '%Y%m%d')::DATE END AS plot_date
FROM cpi WHERE item_code = '{item_code}' ORDER BY year_month
"""
