"""Estimates of the official index before it is published, from prices already collected.

The estimate starts from the newest official value and moves it by a share of the change that
the online prices have shown since.  The share says how far official values have followed
online prices so far: it is fitted anew for each month, over all items, from the months before
it.  So an estimate never depends on anything later than its own month, and past months show
how good the estimates are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Changes beyond this size (in logarithms) count as this size in the fit and the estimate.
LARGEST_CHANGE = 0.25
# Weight of the assumption that official values don't follow at all, in squared changes.
CAUTION = 0.05


def month_number(month: F.Column) -> F.Column:
    """Months since year 0 of a ``yyyyMM`` text; NULL unless it is a calendar month."""
    return F.when(month.rlike("^[0-9]{4}(0[1-9]|1[0-2])$"),
                  F.substring(month, 1, 4).cast("int") * 12 + F.substring(month, 5, 2).cast("int") - 1)


def _month_text(number: str) -> F.Column:
    return F.format_string("%04d%02d", F.floor(F.col(number) / 12), F.col(number) % 12 + 1)


def _bounded(change: F.Column) -> F.Column:
    return F.greatest(F.lit(-LARGEST_CHANGE), F.least(F.lit(LARGEST_CHANGE), change))


def monthly_prices(summary: DataFrame) -> DataFrame:
    """Per item and month number, the mean logarithm of its daily median prices."""
    return (summary.where(F.col("median_price") > 0)
            .groupBy("item_code", month_number(F.date_format("price_date", "yyyyMM")).alias("month"))
            .agg(F.avg(F.ln("median_price")).alias("price")))


def nowcast_index(summary: DataFrame, cpi: DataFrame, mapping: DataFrame, start: str, end: str) -> DataFrame:
    """One row per mapped pair and month between ``start`` and ``end`` (yyyyMM) that follows an official value.

    ``last_value`` is the newest official value before the month, ``estimate`` the one expected
    for it and ``actual`` the one published, NULL if there is none.  Without online prices in
    both months the estimate is the last value.
    """
    pair = ["kostat_code", "ecos_code"]
    values = cpi.select(F.col("item_code").alias("ecos_code"), month_number(F.col("year_month")).alias("month"),
                        F.col("index_value").alias("actual")).dropna()
    # All months of the calendar from the first official value on: a few hundred per item.
    last = F.lit(int(end[:4]) * 12 + int(end[4:]) - 1)
    months = values.groupBy("ecos_code").agg(F.min("month").alias("low")).where(F.col("low") < last).select(
        "ecos_code", F.explode(F.sequence(F.col("low"), last)).alias("month"))
    before = Window.partitionBy("ecos_code").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    known = F.when(F.col("actual").isNotNull(), F.struct("actual", "month"))
    series = months.join(values, ["ecos_code", "month"], "left").withColumn(
        "last", F.last(known, ignorenulls=True).over(before)).where(F.col("last").isNotNull()).select(
        "ecos_code", "month", "actual", F.col("last.actual").alias("last_value"), F.col("last.month").alias("last_month"))
    pairs = mapping.select(*pair).dropna().distinct().join(series, "ecos_code")
    prices = monthly_prices(summary)
    now = prices.select(F.col("item_code").alias("kostat_code"), "month", F.col("price").alias("price_now"))
    then = prices.select(F.col("item_code").alias("kostat_code"), F.col("month").alias("last_month"),
                         F.col("price").alias("price_then"))
    moved = pairs.join(now, ["kostat_code", "month"], "left").join(then, ["kostat_code", "last_month"], "left").select(
        *pair, "month", "last_value", "actual",
        _bounded(F.coalesce(F.col("price_now") - F.col("price_then"), F.lit(0.0))).alias("online"))
    # One row per calendar month: how official values followed online prices in all months before.
    both = (F.col("actual") > 0) & (F.col("last_value") > 0)
    official = F.when(both, _bounded(F.ln(F.col("actual").cast("double") / F.col("last_value").cast("double"))))
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    follow = moved.groupBy("month").agg(
        F.coalesce(F.sum(F.col("online") * official), F.lit(0.0)).alias("common"),
        F.coalesce(F.sum(F.when(both, F.col("online") * F.col("online"))), F.lit(0.0)).alias("own")).select(
        "month", (F.coalesce(F.sum("common").over(so_far), F.lit(0.0))
                  / (F.coalesce(F.sum("own").over(so_far), F.lit(0.0)) + CAUTION)).alias("share"))
    share = F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col("share")))
    # Sums of doubles depend on their order in the last digits, so the estimate is rounded.
    return moved.join(follow, "month").select(
        *pair, _month_text("month").alias("year_month"), F.col("last_value").cast("decimal(10,2)").alias("last_value"),
        F.round(F.col("last_value").cast("double") * F.exp(share * F.col("online")), 6).alias("estimate"),
        F.col("actual").cast("decimal(10,2)").alias("actual")).where(F.col("year_month").between(start, end))
