"""Past states of the summary and the checks, against the same operators run day by day."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from pricelens.operators import history, quantiles
from pricelens.operators.summary import daily_price_summary
from pricelens.session import new_work_dir
from pricelens.tables import SUMMARY_COLUMNS, Tables

DAYS = [dt.date(2023, 12, 4), dt.date(2024, 6, 3), dt.date(2025, 1, 6), dt.date(2025, 7, 7), dt.date(2026, 2, 2)]


@pytest.fixture(scope="module")
def tables(spark, odd):
    return Tables(spark, odd)


def before(table, day):
    return table.where(F.col("collected_at") < F.lit(dt.datetime.combine(day, dt.time())))


def test_versions_of_any_day_are_its_summary(spark, tables):
    path = new_work_dir(spark, "versions")
    history.summary_versions(tables.listings).write.parquet(path)
    versions = spark.read.parquet(path)
    for day in DAYS[1:]:
        valid = versions.where(history.on_day(versions, F.lit(day))).select(*SUMMARY_COLUMNS)
        summary = daily_price_summary(before(tables.listings, day)).select(*SUMMARY_COLUMNS)
        assert sorted(valid.collect(), key=str) == sorted(summary.collect(), key=str), day
    assert versions.groupBy("item_code", "price_date", "valid_from").count().where("count > 1").count() == 0


def test_versions_count_each_listing_once(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "CELLS_AT_ONCE", 100)  # a few days at a time
    r = random.Random(4)
    rows = [(dt.datetime(2025, 1, 1) + dt.timedelta(days=r.randrange(60)), code, dt.date(2025, 1, 1), f"name {r.randrange(9)}",
             r.randrange(-5, 90), r.choice([None, 3, 20])) for code in "AB" for _ in range(300)]
    listings = spark.createDataFrame(rows, "collected_at timestamp_ntz, item_code string, price_date date, "
                                           "item_name string, sale_price int, discount_price int")
    versions = history.summary_versions(listings)
    assert "Generate" not in versions._jdf.queryExecution().toString()  # no listing is repeated for later days
    versions = spark.createDataFrame(versions.collect(), versions.schema)
    for day in (dt.date(2025, 1, 9), dt.date(2025, 2, 3), dt.date(2025, 4, 1)):
        valid = versions.where(history.on_day(versions, F.lit(day))).select(*SUMMARY_COLUMNS)
        assert sorted(valid.collect()) == sorted(daily_price_summary(before(listings, day)).select(*SUMMARY_COLUMNS).collect())
