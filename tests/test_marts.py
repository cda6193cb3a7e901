"""Daily summary, median discount, latest-wins index, comparison and anomalies."""

import datetime as dt
from decimal import Decimal

import pytest

from builders import D, index_rows, listings
from pricelens.operators import anomalies, compare, cpi, summary
from pricelens.sources.mapping import load_mapping
from pricelens.tables import SCHEMAS


def _one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_summary_filters_and_rounds(spark):
    rows = [("A", D, p, None) for p in (1, 2, 3, 4, 0, -5, None)]
    r = _one(summary.daily_price_summary(listings(spark, rows)))
    assert (r.product_count, r.p25_price, r.median_price, r.p75_price) == (4, 2, 2, 3)
    assert r.mean_price == Decimal("2.50") and r.min_price == 1 and r.max_price == 4
    assert r.median_discount is None


def test_summary_median_half_even_and_empty_group(spark):
    rows = [("A", D, 3, None), ("A", D, 4, None), ("B", D, None, None), ("B", D, 0, None)]
    out = summary.daily_price_summary(listings(spark, rows)).collect()
    assert [(r.item_code, r.median_price) for r in out] == [("A", 4)]


def test_median_discount_cases(spark):
    rows = [("A", D, 100, 99), ("A", D, 100, 94),      # median of 0.01 and 0.06 -> 0.04
            ("B", D, 100, None), ("B", D, 50, None),    # no discounts -> NULL
            ("C", D, 100, 120)]                         # discount above price -> -0.20
    got = {r.item_code: r.median_discount
           for r in summary.median_discount(listings(spark, rows)).collect()}
    assert got == {"A": Decimal("0.04"), "B": None, "C": Decimal("-0.20")}


def test_summary_name_is_greatest_non_null(spark):
    rows = [("A", D, 10, None, None), ("A", D, 20, None, "b"), ("A", D, 30, None, "a")]
    assert _one(summary.daily_price_summary(listings(spark, rows))).item_name == "b"


def test_latest_wins_index(spark):
    t = dt.datetime(2025, 1, 1)
    rows = [(1, t, "C1", "202501", Decimal("100")),
            (2, t + dt.timedelta(days=1), "C1", "202501", Decimal("101")),
            (3, t + dt.timedelta(days=2), "C1", "202501", None),
            (4, t, "C2", "202501", Decimal("90")), (5, t, "C2", "202501", Decimal("91")),
            (6, t, None, "202501", Decimal("5"))]
    got = {r.item_code: r.index_value for r in cpi.monthly_cpi_index(index_rows(spark, rows)).collect()}
    assert got == {"C1": Decimal("101.00"), "C2": Decimal("91.00")}


def test_price_vs_cpi_drops_unmatched_month_and_doubles_mapped_code(spark):
    s = summary.daily_price_summary(listings(spark, [
        ("A", dt.date(2025, 1, 5), 10, None), ("A", dt.date(2025, 2, 5), 10, None)]))
    t = dt.datetime(2025, 3, 1)
    c = cpi.monthly_cpi_index(index_rows(spark, [(1, t, "X", "202501", Decimal("100")),
                                                 (2, t, "Y", "202501", Decimal("101"))]))
    m = load_mapping(spark.createDataFrame(
        [("A", "a", "X", "x", None, None), ("A", "a", "Y", "y", None, "LOW"),
         ("A", "a", "Y", "y", None, "LOW")], SCHEMAS["item_mapping"]))
    out = compare.price_vs_cpi(s, m, c).collect()
    assert sorted(r.ecos_code for r in out) == ["X", "Y"]
    assert {r.price_date for r in out} == {dt.date(2025, 1, 5)}
    conf = {r.ecos_code: r.confidence for r in m.collect()}
    assert conf == {"X": "HIGH", "Y": "LOW"}


@pytest.mark.parametrize("current,flag", [(120, None), (121, Decimal("21.00")), (79, Decimal("-21.00"))])
def test_anomaly_threshold_is_strict(spark, current, flag):
    d1, d2 = dt.date(2025, 1, 1), dt.date(2025, 1, 2)
    # Previous median 100; current prices c-10, c, c+10 give p25 c-5, p75 c+5: IQR 10.
    rows = [("A", d1, 100, None)] + [("A", d2, p, None) for p in (current - 10, current, current + 10)]
    rows += [("B", d1, 50, None)]   # B missing on the current date: never flagged
    out = anomalies.price_anomalies(summary.daily_price_summary(listings(spark, rows)), 2.0).collect()
    if flag is None:
        assert out == []
    else:
        assert [(r.item_code, r.pct_change, r.iqr_range) for r in out] == [("A", flag, 10)]


def test_anomaly_zero_iqr_not_flagged(spark):
    d1, d2 = dt.date(2025, 1, 1), dt.date(2025, 1, 2)
    rows = [("A", d1, 100, None), ("A", d2, 500, None)]
    s = summary.daily_price_summary(listings(spark, rows))
    assert anomalies.price_anomalies(s).count() == 0
    assert [r.rank for r in anomalies.latest_two_dates(s).collect()] == [1, 2]


def _runs_by_hand(rows, min_months):
    """Plain-Python run finder over (pair, month, flagged, gap) rows."""
    out, by_pair = [], {}
    for k, e, m, f, g in rows:
        by_pair.setdefault((k, e), []).append((m, f, g))
    for (k, e), months in by_pair.items():
        run = []
        for m, f, g in sorted(months) + [(None, False, None)]:
            if f:
                run.append((m, g))
                continue
            if len(run) >= min_months:
                gaps = [x for _, x in run if x is not None]
                out.append((k, e, run[0][0], run[-1][0], len(run), max(abs(x) for x in gaps),
                            sum(gaps) / len(gaps)))
            run = []
    return sorted(out)


def test_divergence_alerts_find_consecutive_flagged_runs(spark):
    cols = "kostat_code string, ecos_code string, year_month string, previous_month string, " \
           "price_change_pct double, index_change_pct double, gap_pts double, flagged boolean"
    # Pair A has a 3-month run, an unflagged break and a 2-month run; pair B has one run
    # of 4 with a flagged month given out of order; pair C has a NULL gap (never flagged).
    spec = [("A", "X", "202401", True, 6.0), ("A", "X", "202402", True, -8.0),
            ("A", "X", "202403", True, 7.5), ("A", "X", "202404", False, 1.0),
            ("A", "X", "202405", True, 9.0), ("A", "X", "202406", True, 9.0),
            ("B", "Y", "202403", True, -6.0), ("B", "Y", "202401", True, 10.0),
            ("B", "Y", "202402", True, 12.0), ("B", "Y", "202404", True, 20.0),
            ("C", "Z", "202401", False, None), ("C", "Z", "202402", True, 30.0)]
    df = spark.createDataFrame([(k, e, m, None, None, None, g, f) for k, e, m, f, g in spec], cols)
    for n in (1, 2, 3):
        got = sorted(tuple(r) for r in compare.divergence_alerts(df, n).collect())
        want = _runs_by_hand(spec, n)
        assert [g[:5] for g in got] == [w[:5] for w in want]
        assert all(g[5] == pytest.approx(w[5]) and g[6] == pytest.approx(w[6])
                   for g, w in zip(got, want))
    assert [r.months for r in compare.divergence_alerts(df, 3).orderBy("kostat_code").collect()] == [3, 4]
