"""Quality checks: PASS/WARN/FAIL boundaries and one row on empty input."""

import datetime as dt
from decimal import Decimal

import pytest

from builders import index_rows, listings
from pricelens.operators.summary import daily_price_summary

AS_OF = dt.date(2025, 3, 22)


def _check(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_latest_available_date(spark):
    from pricelens.operators.status import latest_available_date
    d = dt.date(2026, 1, 15)
    rows = [("P", dt.date(2025, 12, 20), 1, None), ("P", dt.date(2025, 12, 31), 1, None),
            ("P", dt.date(2026, 1, 14), 1, None),   # inside no window (D-1)
            ("Q", dt.date(2026, 1, 13), 1, None)]
    got = latest_available_date(listings(spark, rows), d, "P").first().latest_date
    assert got == dt.date(2025, 12, 31)
    older = [("P", dt.date(2025, 10, 20), 1, None), ("P", dt.date(2025, 11, 1), 1, None)]
    assert latest_available_date(listings(spark, older), d, "P").first().latest_date == \
        dt.date(2025, 11, 1)
    with pytest.raises(Exception, match="no listing data"):
        latest_available_date(listings(spark, [("P", dt.date(2025, 1, 1), 1, None)]), d, "P").collect()
