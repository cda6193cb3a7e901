"""Partition pruning for date-bounded reads of the raw listing store."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def on_dates(listings: DataFrame, dates: list[dt.date]) -> DataFrame:
    """Listings of the given dates; with a ``price_month`` column only their months are read."""
    if "price_month" in listings.columns:
        months = sorted({d.strftime("%Y%m") for d in dates})
        listings = listings.where(F.col("price_month").isin(months))
    return listings.where(F.col("price_date").isin(dates))


def prune_months(listings: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Add a ``price_month`` range filter when the listings carry that partition column.

    Spark cannot derive the month partition from a ``price_date`` predicate, so a
    date-bounded read of the store states the month range as well; on a plain table
    without the column this is a no-op.
    """
    if "price_month" not in listings.columns:
        return listings
    return listings.where(F.col("price_month").between(start.strftime("%Y%m"), end.strftime("%Y%m")))
