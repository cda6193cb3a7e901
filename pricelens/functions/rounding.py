"""Rounding rules the marts and checks must follow exactly.

* Percentiles are doubles rounded half to even to an integer.
* Means are exact and rounded half up to two decimals (integer arithmetic on the sum).
* The median discount is a double first rounded to 15 significant digits, then half
  away from zero to two decimals (so the median of 0.01 and 0.06, 0.034999..., is 0.04).
* Percent changes are exact ratios rounded half to even.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def half_even_int(col: Column) -> Column:
    """A double rounded half to even to a 32-bit integer (2.5 -> 2, 3.5 -> 4)."""
    return F.bround(col, 0).cast("int")


def exact_mean(total: Column, count: Column, scale: int = 2,
               precision: int = 12) -> Column:
    """``total / count`` rounded half up (away from zero) to ``scale`` decimals, exactly.

    ``total`` is an integer sum, ``count`` a positive row count; the quotient is formed
    in integer arithmetic so no intermediate rounding happens.
    """
    factor = 10 ** scale
    num = total.cast("long") * (2 * factor)
    den = count.cast("long") * 2
    mag = (F.abs(num) + count.cast("long")).cast("decimal(38,0)")
    units = F.floor(mag / den.cast("decimal(38,0)")).cast("decimal(38,0)")
    signed = F.when(num < 0, -units).otherwise(units)
    return (signed / F.lit(factor)).cast(f"decimal({precision},{scale})")


def to_decimal_15(col: Column, precision: int, scale: int) -> Column:
    """A double taken to 15 significant digits, then half away from zero to ``scale``.

    Values that do not fit ``decimal(precision, scale)`` become NULL.
    """
    text = F.format_string("%.14e", col)
    wide = F.when(col.isNotNull() & ~F.isnan(col), text).try_cast("decimal(38,18)")
    return wide.try_cast(f"decimal({precision},{scale})")


def round_ratio(num: Column, den: Column, scale: int) -> Column:
    """``num / den`` as a double rounded half to even to ``scale`` decimals."""
    exact = num.cast("decimal(38,0)") / den.cast("decimal(38,0)")
    return F.bround(exact, scale).cast("double")


def pct_change(current: Column, previous: Column, precision: int = 8,
               scale: int = 2) -> Column:
    """Signed percent change ``(current - previous) / previous * 100``, half to even."""
    # Whole numbers only: the quotient of wide decimals would be rounded before it is rounded.
    over = (current.cast("long") - previous.cast("long")).cast("decimal(38,0)") * (100 * 10 ** scale)
    size, by = F.abs(over), F.abs(previous.cast("decimal(20,0)"))
    part = size % by
    whole = ((size - part) / by).cast("decimal(38,0)")
    up = (2 * part > by) | ((2 * part == by) & (whole % 2 == 1))
    units = whole + F.when(up, 1).otherwise(0)
    sign = F.when((over < 0) != (previous < 0), -1).otherwise(1)
    return (units * sign / F.lit(10 ** scale)).try_cast(f"decimal({precision},{scale})")
