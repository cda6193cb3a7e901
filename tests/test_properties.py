"""Property tests: the summary equals exact arithmetic and does not depend on partitioning."""

import datetime as dt
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal
from fractions import Fraction

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from builders import listings
from pricelens.operators.summary import daily_price_summary


def _quantile(sorted_vals, p):
    """Linear interpolation at position p * (n - 1), in exact fractions."""
    pos = Fraction(p) * (len(sorted_vals) - 1)
    lo = int(pos)
    hi = min(lo + 1, len(sorted_vals) - 1)
    return Fraction(sorted_vals[lo]) + (Fraction(sorted_vals[hi]) - Fraction(sorted_vals[lo])) * (pos - lo)


def _half_even(fr):
    return int((Decimal(fr.numerator) / Decimal(fr.denominator)).quantize(Decimal(1), ROUND_HALF_EVEN))


def _expected(prices):
    kept = sorted(p for p in prices if p is not None and p > 0)
    if not kept:
        return None
    n = len(kept)
    mean = (Decimal(sum(kept)) / Decimal(n)).quantize(Decimal("0.01"), ROUND_HALF_UP)
    return (n, _half_even(_quantile(kept, Fraction(1, 2))), mean, kept[0], kept[-1],
            _half_even(_quantile(kept, Fraction(1, 4))), _half_even(_quantile(kept, Fraction(3, 4))))


prices = st.lists(st.one_of(st.none(), st.integers(min_value=-5, max_value=200000)),
                  min_size=1, max_size=40)


@settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))
@given(groups=st.lists(prices, min_size=1, max_size=4))
def test_summary_equals_exact_arithmetic(spark, groups):
    d = dt.date(2025, 1, 1)
    rows = [(f"G{g}", d, p, None) for g, ps in enumerate(groups) for p in ps]
    got = {r.item_code: (r.product_count, r.median_price, r.mean_price, r.min_price, r.max_price,
                         r.p25_price, r.p75_price)
           for r in daily_price_summary(listings(spark, rows)).collect()}
    want = {f"G{g}": _expected(ps) for g, ps in enumerate(groups) if _expected(ps) is not None}
    assert got == want


def test_summary_does_not_depend_on_partitioning(spark, small):
    from pricelens.tables import read_table
    base = read_table(spark, small, "listings")
    results = []
    for parts in (1, 3, 11):
        shuffled = base.repartition(parts)
        results.append(sorted((tuple(r) for r in daily_price_summary(shuffled).collect()), key=str))
    assert results[0] == results[1] == results[2]


def test_split_group_quantiles_equal_builtin(spark, odd):
    from pricelens.tables import read_table
    listings_ = read_table(spark, odd, "listings")
    a = sorted((tuple(r) for r in daily_price_summary(listings_).collect()), key=str)
    b = sorted((tuple(r) for r in daily_price_summary(listings_, split_groups=True).collect()), key=str)
    assert a == b


def test_split_quantiles_on_one_hot_group(spark):
    from pricelens.operators.quantiles import exact_quantiles
    from pyspark.sql import functions as F
    # One group holds most rows, spread over many value buckets; a second group is tiny.
    hot = spark.range(0, 20000).select(F.lit("hot").alias("k"), ((F.col("id") * 7919) % 100003).alias("v"))
    cold = spark.createDataFrame([("cold", 5), ("cold", 1)], "k string, v long")
    df = hot.unionByName(cold)
    got = {r.k: list(r.q) for r in exact_quantiles(df, ["k"], "v", [0, 0.25, 0.5, 1]).collect()}
    want = {r.k: list(r.q) for r in df.groupBy("k").agg(
        F.percentile("v", [0.0, 0.25, 0.5, 1.0]).alias("q")).collect()}
    assert got == want


def test_approx_summary_within_rank_tolerance(spark, odd):
    from collections import defaultdict

    from pricelens.operators.summary import approx_daily_price_summary
    from pricelens.tables import read_table
    listings_ = read_table(spark, odd, "listings")
    groups = defaultdict(list)
    for r in listings_.where("sale_price > 0").select("item_code", "price_date", "sale_price").collect():
        groups[(r.item_code, r.price_date)].append(r.sale_price)
    exact = {(r.item_code, r.price_date): r for r in daily_price_summary(listings_).collect()}
    approx = approx_daily_price_summary(listings_).collect()
    assert len(approx) == len(exact)
    for r in approx:
        vals = sorted(groups[(r.item_code, r.price_date)])
        n = len(vals)
        tol = max(1, 0.01 * n)
        e = exact[(r.item_code, r.price_date)]
        assert (r.product_count, r.mean_price, r.min_price, r.max_price) == \
            (e.product_count, e.mean_price, e.min_price, e.max_price)
        for p, v in ((0.25, r.p25_price), (0.5, r.median_price), (0.75, r.p75_price)):
            ranks = [i for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(i - p * (n - 1)) for i in ranks) <= tol


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(first=st.lists(st.tuples(st.sampled_from("ABC"), st.integers(1, 6), st.integers(1, 500)),
                      min_size=1, max_size=12),
       second=st.lists(st.tuples(st.sampled_from("ABCD"), st.integers(1, 6), st.integers(1, 500)),
                       min_size=1, max_size=12))
def test_upsert_idempotent_and_equals_recompute(spark, first, second):
    from pricelens.session import new_work_dir
    from pricelens.sinks import store
    now = dt.datetime(2026, 1, 15)

    def rows(spec):
        return [(code, dt.date(2025, 1 + (day % 3), day), price, None) for code, day, price in spec]
    a = daily_price_summary(listings(spark, rows(first)))
    b = daily_price_summary(listings(spark, rows(second)))
    root = new_work_dir(spark, "upsert-prop")
    store.upsert_summary(spark, root, a, now)
    store.upsert_summary(spark, root, b, now)
    once = sorted((tuple(r) for r in store.read_summary_mart(spark, root).drop("computed_at", "price_month").collect()), key=str)
    store.upsert_summary(spark, root, b, now)
    twice = sorted((tuple(r) for r in store.read_summary_mart(spark, root).drop("computed_at", "price_month").collect()), key=str)
    assert once == twice
    # Expected: every key of b with b's values, the other keys of a unchanged.
    b_rows = {(r.item_code, r.price_date): tuple(r) for r in b.collect()}
    a_rows = {(r.item_code, r.price_date): tuple(r) for r in a.collect()}
    want = sorted(list(b_rows.values()) + [v for k, v in a_rows.items() if k not in b_rows], key=str)
    assert once == want
