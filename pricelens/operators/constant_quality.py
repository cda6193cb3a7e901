"""A price index per item that products entering or leaving the market don't distort.

All products and months of an item are compared at once: the logarithm of each product's
monthly price is explained by an effect of the product and an effect of the month, fitted by
least squares (the time-product-dummy method).  A product therefore only speaks about the
months in which it was priced, whatever its own price level.

The product effects are eliminated first.  What is left is one equation per month, built from
sums over all products that Spark adds up before the shuffle.  Only these sums, at most the
square of the number of calendar months per item, meet in the task that solves them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RESULT = "item_code string, year_month string, base_month string, products long, price_index double"


def _month_effects(links: np.ndarray, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per month, the first month it is linked with and its effect relative to that month.

    ``links`` holds how strongly two months are linked through common products, ``sums`` the
    summed deviations of each month's log prices from their products' means.
    """
    base, effect = np.full(len(sums), -1), np.zeros(len(sums))
    equations = np.diag(links.sum(axis=1)) - links
    for first in range(len(sums)):
        if base[first] >= 0:
            continue
        linked, new = np.zeros(len(sums), bool), np.arange(len(sums)) == first
        while new.any():
            linked |= new
            new = (links[new] > 0).any(axis=0) & ~linked
        base[linked] = first
        others = np.flatnonzero(linked)[1:]
        effect[others] = np.linalg.solve(equations[np.ix_(others, others)], sums[others])
    return base, effect


def _solve_item(entries: pd.DataFrame) -> pd.DataFrame:
    months = entries[entries["other"].isna()].sort_values("year_month")
    place = {m: i for i, m in enumerate(months["year_month"])}
    links = np.zeros((len(months), len(months)))
    for one, other, value in entries.loc[entries["other"].notna(), ["year_month", "other", "value"]].itertuples(index=False):
        links[place[one], place[other]] = links[place[other], place[one]] = value
    base, effect = _month_effects(links, months["value"].to_numpy())
    return pd.DataFrame({
        "item_code": months["item_code"], "year_month": months["year_month"],
        "base_month": months["year_month"].to_numpy()[base], "products": months["products"].astype("int64"),
        "price_index": 100 * np.exp(effect)})


def constant_quality_index(listings: DataFrame) -> DataFrame:
    """The price index of each item and month, 100 in the first month of each set of linked months.

    Two months are linked if a product has prices in both, or through a chain of linked
    months.  A product's price in a month is the mean over its listings.  Listings without a
    positive sale price, a product id or a date don't count.  ``products`` is the number of
    products priced in the month.
    """
    product = ["item_code", "product_id"]
    monthly = (listings.where((F.col("sale_price") > 0) & F.col("product_id").isNotNull() & F.col("price_date").isNotNull())
               .groupBy(*product, F.date_format("price_date", "yyyyMM").alias("year_month"))
               .agg(F.ln(F.avg("sale_price")).alias("price")))
    # One entry per calendar month at most.
    series = monthly.groupBy(*product).agg(
        F.sort_array(F.collect_list("year_month")).alias("months"), F.avg("price").alias("mean"),
        F.collect_list(F.struct("year_month", "price")).alias("prices"))
    sums = series.select("item_code", "mean", F.explode("prices").alias("p")).groupBy(
        "item_code", F.col("p.year_month").alias("year_month")).agg(
        F.sum(F.col("p.price") - F.col("mean")).alias("value"), F.count(F.lit(1)).alias("products"))
    # Products priced in the same months link them alike, so they are counted together.
    alike = series.where(F.size("months") > 1).groupBy("item_code", "months").agg(F.count(F.lit(1)).alias("n"))
    links = (alike.select("item_code", "months", (F.col("n") / F.size("months")).alias("share"),
                          F.explode("months").alias("year_month"))
             .select("item_code", "year_month", "share", F.explode("months").alias("other"))
             .where(F.col("other") > F.col("year_month"))
             .groupBy("item_code", "year_month", "other").agg(F.sum("share").alias("value")))
    entries = sums.withColumn("other", F.lit(None).cast("string")).unionByName(
        links.withColumn("products", F.lit(0).cast("long")))
    return entries.groupBy("item_code").applyInPandas(_solve_item, RESULT)
