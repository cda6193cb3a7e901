"""Small input tables built inside tests (all rows are made up for the tests)."""

import datetime as dt

from pricelens.tables import SCHEMAS

D = dt.date(2025, 3, 1)
T0 = dt.datetime(2025, 3, 2, 9, 0, 0)


def listings(spark, rows):
    """rows: (item_code, price_date, sale_price, discount_price[, item_name])."""
    out = []
    for i, r in enumerate(rows):
        code, day, sale, disc = r[:4]
        name = r[4] if len(r) > 4 else "item"
        out.append((T0, code, name, f"P{i}", f"product {i}", sale, disc, None, day, "run-1"))
    return spark.createDataFrame(out, SCHEMAS["listings"])


def index_rows(spark, rows):
    """rows: (id, collected_at, item_code1, time_period, data_value[, stat_code, name])."""
    out = []
    for r in rows:
        rid, at, code, period, value = r[:5]
        stat = r[5] if len(r) > 5 else "771Y031"
        name = r[6] if len(r) > 6 else "name"
        out.append((rid, at, stat, "stat", code, name, None, None, None, None, None, None,
                    "2020=100", None, period, value, "run-1"))
    return spark.createDataFrame(out, SCHEMAS["index_rows"])
