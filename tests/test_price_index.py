"""The constant-quality index against one large least-squares fit, and estimates of the official index."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricelens.operators.constant_quality import constant_quality_index
from pricelens.operators.cpi import monthly_cpi_index
from pricelens.operators.nowcast import nowcast_index
from pricelens.operators.summary import daily_price_summary
from pricelens.sources.mapping import load_mapping
from pricelens.tables import Tables


@pytest.fixture(scope="module")
def tables(spark, odd):
    return Tables(spark, odd)


def indexed(listings):
    return {(r.item_code, r.year_month): r for r in constant_quality_index(listings).collect()}


def test_index_equals_a_fit_with_an_effect_per_product_and_month(tables):
    listings = tables.listings.where("sale_price > 0").dropna(subset=["product_id", "price_date", "item_code"])
    prices = listings.select("item_code", "product_id", "sale_price", F.date_format("price_date", "yyyyMM").alias(
        "month")).toPandas().groupby(["item_code", "product_id", "month"])["sale_price"].mean().reset_index()
    got = indexed(listings)
    assert len(got) == len(prices[["item_code", "month"]].drop_duplicates())
    for item in sorted(prices.item_code.unique())[:12]:
        own = prices[prices.item_code == item]
        products, months = sorted(own.product_id.unique()), sorted(own.month.unique())
        x = np.zeros((len(own), len(products) + len(months)))
        x[np.arange(len(own)), np.searchsorted(products, own.product_id)] = 1
        x[np.arange(len(own)), len(products) + np.searchsorted(months, own.month)] = 1
        effects = dict(zip(months, np.linalg.lstsq(x, np.log(own.sale_price), rcond=None)[0][len(products):]))
        for month in months:
            row = got[item, month]
            assert row.price_index == pytest.approx(100 * np.exp(effects[month] - effects[row.base_month]), rel=1e-8)
            assert row.products == (own.month == month).sum()


def test_months_without_common_products_start_anew(spark):
    from .builders import listings
    day = {m: dt.date(2025, m, 3) for m in (1, 2, 3, 4, 5)}
    frame = listings(spark, [("A", day[m], price, None) for m, price in
                             ((1, 100), (2, 110), (4, 50), (5, 100), (3, 70), (1, 0))])
    # Made-up products: one sold in months 1 and 2, one in 4 and 5, one in month 3 alone.
    names = F.element_at(F.create_map(*[F.lit(x) for m, p in ((1, "p"), (2, "p"), (3, "q"), (4, "r"), (5, "r")) for x in (m, p)]),
                         F.month("price_date"))
    rows = indexed(frame.withColumn("product_id", names))
    assert {m: (r.base_month, round(r.price_index, 6), r.products) for (_, m), r in rows.items()} == {
        "202501": ("202501", 100, 1), "202502": ("202501", 110, 1), "202503": ("202503", 100, 1),
        "202504": ("202504", 100, 1), "202505": ("202504", 200, 1)}
    assert constant_quality_index(frame.limit(0)).count() == 0


def test_estimates_know_nothing_of_later_months(tables):
    summary, cpi, mapping = daily_price_summary(tables.listings), monthly_cpi_index(tables.index_rows), load_mapping(tables.item_mapping)
    whole = nowcast_index(summary, cpi, mapping, "202407", "202601").toPandas()
    key = ["kostat_code", "ecos_code", "year_month"]
    assert len(whole) and not whole.duplicated(key).any() and whole.estimate.notna().all()
    cut = nowcast_index(summary.where(F.col("price_date") < F.lit(dt.date(2025, 4, 1))), cpi.where("year_month < '202503'"),
                        mapping, "202407", "202503").toPandas()
    both = whole.merge(cut, on=key)
    assert len(both) == len(cut) == (whole.year_month <= "202503").sum()
    assert np.allclose(both.estimate_x, both.estimate_y, atol=2e-6)
    known = whole.dropna(subset=["actual"]).astype({"actual": float, "last_value": float})
    error, naive = (known.estimate - known.actual).abs().median(), (known.last_value - known.actual).abs().median()
    assert error <= 1.1 * naive + 0.05
