"""Physical plans: filters and column pruning reach the scan, partitions are pruned, and
no Python evaluation appears in the relational operators."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from builders import D, listings
from pricelens.plans import reports
from pricelens.session import new_work_dir
from pricelens.sinks import store


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_summary_scan_is_pruned_and_filtered(spark, small):
    plan = _plan(reports.daily_price_summary(spark, small))
    assert "PushedFilters: [IsNotNull(sale_price), GreaterThan(sale_price,0)]" in plan
    assert "ReadSchema: struct<item_code:string,item_name:string,sale_price:int," \
           "discount_price:int,price_date:date>" in plan


def test_trend_filter_is_pushed_below_the_aggregate(spark, small):
    plan = _plan(reports.price_trend(spark, small))
    assert "EqualTo(item_code,G01101)" in plan


def test_listing_store_prunes_months(spark):
    root = new_work_dir(spark, "plan-test")
    rows = listings(spark, [("A", D, 1, None), ("A", dt.date(2025, 5, 1), 2, None)])
    store.append_listings(spark, store.listing_rows(rows, dt.datetime(2026, 1, 15)), root, "L1")
    plan = _plan(store.read_listings(spark, root).where(F.col("price_month") == "202505"))
    assert "PartitionFilters: [isnotnull(price_month" in plan


@pytest.mark.parametrize("name", ["daily_price_summary", "monthly_cpi_index", "price_vs_cpi",
                                  "anomaly_history", "clean_listings", "parse_index_pages",
                                  "catalog_drift_history", "duplicate_collections",
                                  "check_null_ratio", "read_price_pages"])
def test_no_python_evaluation(spark, small, name):
    plan = _plan(getattr(reports, name)(spark, small))
    assert "EvalPython" not in plan and "MapInPandas" not in plan and "PythonUDF" not in plan


def test_forced_refresh_prunes_store_months(spark):
    from pricelens.functions.partitions import prune_months
    root = new_work_dir(spark, "prune-test")
    rows = listings(spark, [("A", D, 1, None), ("A", dt.date(2025, 5, 1), 2, None)])
    store.append_listings(spark, store.listing_rows(rows, dt.datetime(2026, 1, 15)), root, "L1")
    stored = store.read_listings(spark, root)
    pruned = prune_months(stored, dt.date(2025, 5, 1), dt.date(2025, 5, 1))
    assert "PartitionFilters: [isnotnull(price_month" in _plan(pruned)
    assert pruned.count() == 1
