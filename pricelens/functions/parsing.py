"""Lenient text-to-number and strict text-to-date parsing of source fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def lenient_int(col: Column) -> Column:
    """Text with thousands commas removed as a 32-bit integer; NULL if not an integer.

    ``'1,500,000'`` -> 1500000, ``''``, ``'N/A'`` and NULL -> NULL.
    """
    return F.replace(col, F.lit(","), F.lit("")).try_cast("int")


def strict_date(col: Column) -> Column:
    """``year-month-day`` with 1 or 2 digit month and day; anything else is NULL.

    ``2025-1-5`` and ``2025-01-05`` parse, ``2025/01/05`` and ``2025-02-30`` do not.
    """
    shaped = col.rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z")
    return F.when(shaped, col.try_cast("date"))


def lenient_decimal(col: Column, markers: tuple[str, ...] = (), precision: int = 10,
                    scale: int = 2) -> Column:
    """Text as ``decimal(precision, scale)`` rounded half up; NULL for markers or non-numbers.

    Commas are not removed, so ``'1,000'`` is NULL.
    """
    cleaned = F.when(~col.isin(*markers), col) if markers else col
    return cleaned.try_cast("decimal(38,18)").try_cast(f"decimal({precision},{scale})")
