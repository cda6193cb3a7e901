"""Refreshing marts from stored counts and keys, against summaries of all listings."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pricelens.operators.cpi import monthly_cpi_index
from pricelens.operators.summary import daily_price_summary, summary_by_size, summary_of_counts, value_counts
from pricelens.plans import jobs
from pricelens.session import new_work_dir
from pricelens.sinks import store
from pricelens.tables import SUMMARY_COLUMNS, Tables

NOW = dt.datetime(2026, 1, 15)


@pytest.fixture(scope="module")
def tables(spark, odd):
    return Tables(spark, odd)


def rows(df, columns=SUMMARY_COLUMNS):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def keyed(listings):
    return listings.dropna(subset=["item_code", "price_date"])


def test_counts_add_up_to_the_summary(tables):
    halves = [tables.listings.where(F.crc32("product_id") % 2 == n) for n in (0, 1)]
    halves.append(tables.listings.where(F.col("product_id").isNull()))
    counts = value_counts(halves[0]).unionByName(value_counts(halves[1])).unionByName(value_counts(halves[2]))
    assert rows(summary_of_counts(counts)) == rows(daily_price_summary(tables.listings))


def test_large_groups_give_the_same_summary(spark, tables, monkeypatch):
    sizes = tables.listings.groupBy("item_code", "price_date").count().where("count > 3 AND item_code IS NOT NULL")
    large = [tuple(r)[:2] for r in sizes.dropna().collect()]
    assert large
    wanted = rows(daily_price_summary(tables.listings))
    assert rows(summary_by_size(tables.listings, large)) == wanted
    monkeypatch.setattr(jobs, "LARGE_GROUP", 3)
    root = new_work_dir(spark, "large")
    jobs.refresh_marts(spark, keyed(tables.listings), tables.index_rows, root, NOW)
    assert rows(store.read_summary_mart(spark, root)) == rows(daily_price_summary(keyed(tables.listings)))


def test_stored_keys_tell_what_a_mart_lacks(spark, tables):
    root = new_work_dir(spark, "keys")
    listings = tables.listings.withColumn("price_month", F.date_format("price_date", "yyyyMM"))
    for load, late in (("a", False), ("b", True)):
        cut = F.col("price_date") >= F.lit(dt.date(2025, 1, 1))
        store.append_listings(spark, listings.where(cut if late else ~cut), root, load)
        stored, keys = store.read_listings(spark, root), store.touched_keys(spark, root)
        assert keys.agg(F.sum("listings")).first()[0] == stored.where("sale_price > 0").count()
        jobs.refresh_marts(spark, stored, tables.index_rows, root, NOW, touched=keys)
        assert rows(store.read_summary_mart(spark, root)) == rows(daily_price_summary(stored))
    again = jobs.refresh_marts(spark, stored, tables.index_rows, root, NOW, touched=keys)
    assert {r.mart: r.upserted for r in again.collect()}["summary"] == 0
