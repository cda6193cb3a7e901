"""Rounding and lenient parsing rules."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from pricelens.functions import (exact_mean, half_even_int, lenient_decimal, lenient_int,
                                 pct_change, strict_date, to_decimal_15)


def test_half_even_int(spark):
    df = spark.createDataFrame([(2.5,), (3.5,), (-2.5,), (2.4999,), (None,)], "x double")
    got = [r[0] for r in df.select(half_even_int(F.col("x"))).collect()]
    assert got == [2, 4, -2, 2, None]


def test_exact_mean_half_up(spark):
    df = spark.createDataFrame([(5, 2), (10, 3), (20, 3), (1, 8), (-5, 2)], "s long, n long")
    got = [r[0] for r in df.select(exact_mean(F.col("s"), F.col("n"))).collect()]
    assert got == [Decimal("2.50"), Decimal("3.33"), Decimal("6.67"), Decimal("0.13"),
                   Decimal("-2.50")]


def test_fifteen_digit_rounding(spark):
    # The median of 0.01 and 0.06 is 0.034999... in binary; 15 digits make it 0.035.
    df = spark.createDataFrame([((0.01 + 0.06) / 2,), (0.125,), (-0.125,), (0.2,), (None,)],
                               "x double")
    got = [r[0] for r in df.select(to_decimal_15(F.col("x"), 5, 2)).collect()]
    assert got == [Decimal("0.04"), Decimal("0.13"), Decimal("-0.13"), Decimal("0.20"), None]


def test_pct_change_half_even(spark):
    # 63.165001... must not become a tie on the way; 25.125 and 25.135 are ties.
    cases = [(169207, 103703, "63.17"), (10010, 8000, "25.12"), (100108, 80000, "25.14"), (1, 3, "-66.67"),
             (5, 5, "0.00")]
    df = spark.createDataFrame([c[:2] for c in cases], "c int, p int")
    got = [r[0] for r in df.select(pct_change(F.col("c"), F.col("p"))).collect()]
    assert got == [Decimal(c[2]) for c in cases]


def test_lenient_int(spark):
    cases = {"7": 7, "31,900": 31900, "2,147,483,647": 2147483647, "2147483648": None, "-4": -4,
             "sold out": None, "8.0": None, "   ": None}
    df = spark.createDataFrame([(c,) for c in cases] + [(None,)], "s string")
    got = {r.s: r.x for r in df.select("s", lenient_int(F.col("s")).alias("x")).collect()}
    assert got == {**cases, None: None}


def test_lenient_decimal(spark):
    # Each source marks a missing number in its own way.
    weights = {"63.2": Decimal("63.20"), "7": Decimal("7.00"), "0.015": Decimal("0.02"), "null": None,
               "": None, "6,3": None, "-": None}
    df = spark.createDataFrame([(c,) for c in weights] + [(None,)], "s string")
    got = {r.s: r.x for r in df.select("s", lenient_decimal(F.col("s"), ("null", "")).alias("x")).collect()}
    assert got == {**weights, None: None}


def test_strict_date(spark):
    df = spark.createDataFrame([("2025-1-5",), ("2025-01-05",), ("2025/01/05",), ("2025-02-30",),
                                ("",), (None,), ("2025-01-05 ",)], "s string")
    got = [r[0] for r in df.select(strict_date(F.col("s"))).collect()]
    assert got == [dt.date(2025, 1, 5), dt.date(2025, 1, 5), None, None, None, None, None]


def test_rows_of_a_page_are_counted_as_they_are_cleaned(spark):
    from pricelens.operators.clean import clean_listings, is_listing
    dates = ["2025-1-5", "2025-01-05", "2025-01-05\n", " 2025-01-05", "2025/01/05", "2025-02-30", "20250105", "", None]
    items = spark.createDataFrame([("A", "p", "n", "1", "1", "1", d) for d in dates],
                                  "item_code string, pi string, pn string, sp string, dp string, bp string, sd string")
    names = spark.createDataFrame([("A", "a")], "item_code string, item_name string")
    kept = items.where(is_listing(F.struct("sd"))).count()
    assert kept == clean_listings(items, names).count() == 2
