"""Drift sequences, upserts, raw appends and run records (each store in a new folder)."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from builders import D, index_rows, listings
from pricelens.operators import alerts, drift
from pricelens.operators.summary import daily_price_summary
from pricelens.session import new_work_dir
from pricelens.sinks import store
from pricelens.sources.catalog import parse_catalog
from pricelens.tables import SCHEMAS

NOW = dt.datetime(2026, 1, 15)


def _catalog_page(fetch, at, items):
    """A made-up catalog page holding (code, name) items, all active."""
    body = "<response><body><items>" + "".join(
        f"<item><ic>{c}</ic><in>{n}</in><ed>2024년 1월 1일 이후</ed></item>" for c, n in items
    ) + "</items></body></response>"
    return (fetch, at, 1, body)


def test_three_run_catalog_drift(spark):
    t = dt.datetime(2025, 1, 1)
    fetches = [_catalog_page("f1", t, [("a", "A"), ("b", "B")]),
               _catalog_page("f2", t + dt.timedelta(days=7), [("b", "B2"), ("c", "C")]),
               _catalog_page("f3", t + dt.timedelta(days=14), [("b", "B2"), ("c", "C")]),
               # A deliberately truncated page, made up for the test.
               ("f4", t + dt.timedelta(days=21), 1, "<response><body><items>")]
    pages = spark.createDataFrame(fetches, SCHEMAS["catalog_pages"])
    hist = {r.fetch_id: (r.drift, r.error, r.added, r.removed, r.renamed)
            for r in drift.catalog_drift_history(pages).collect()}
    assert hist == {"f1": (False, False, 0, 0, 0), "f2": (True, False, 1, 1, 1),
                    "f3": (False, False, 0, 0, 0), "f4": (False, True, None, None, None)}

    # The same sequence through the stored-baseline check, rolling the baseline forward.
    root = new_work_dir(spark, "drift-test")
    seen = []
    for i in range(1, 4):
        upto = pages.where(F.col("fetch_id").isin([f"f{k}" for k in range(1, i + 1)]))
        baselines = store.read_store(spark, f"{root}/baselines", SCHEMAS["baselines"])
        r = drift.check_catalog_drift(upto, baselines).first()
        seen.append((r.drift, r.added, r.removed, r.renamed, r.error))
        newest = drift.newest_catalog_fetch(upto).select("fetch_id")
        store.append_baseline(spark, parse_catalog(upto).join(newest, "fetch_id"), root,
                              "KOSTAT", "item_catalog", bool(r.drift), r.details, NOW)
    assert seen == [(False, 0, 0, 0, None), (True, 1, 1, 1, None), (False, 0, 0, 0, None)]
    base = store.read_store(spark, f"{root}/baselines", SCHEMAS["baselines"])
    latest = {r.item_code: r.item_name for r in drift.latest_baseline(base).collect()}
    assert latest == {"b": "B2", "c": "C"}
    # An error fetch reports an error and keeps the baseline.
    r = drift.check_catalog_drift(pages, base).first()
    assert r.error is not None and r.drift is False and r.added is None


def test_upsert_is_idempotent_and_keeps_other_keys(spark):
    root = new_work_dir(spark, "mart-test")
    d2 = dt.date(2025, 3, 2)
    first = daily_price_summary(listings(spark, [("A", D, 10, None), ("B", D, 20, None),
                                                 ("A", d2, 30, None)]))
    assert store.upsert_summary(spark, root, first, NOW) == 3
    upd = daily_price_summary(listings(spark, [("A", D, 11, None), ("A", D, 13, 12)]))
    assert store.upsert_summary(spark, root, upd, NOW) == 1
    once = sorted(tuple(r) for r in store.read_summary_mart(spark, root).drop("computed_at").collect())
    store.upsert_summary(spark, root, upd, NOW)
    twice = sorted(tuple(r) for r in store.read_summary_mart(spark, root).drop("computed_at").collect())
    assert once == twice
    got = {(r.item_code, r.price_date): (r.median_price, r.median_discount)
           for r in store.read_summary_mart(spark, root).collect()}
    assert got == {("A", D): (12, Decimal("0.08")), ("B", D): (20, None), ("A", d2): (30, None)}


def test_upsert_cpi_keeps_parent_code_and_overwrites_with_null(spark):
    root = new_work_dir(spark, "cpi-test")
    t = dt.datetime(2025, 1, 1)
    from pricelens.operators.cpi import monthly_cpi_index
    base = monthly_cpi_index(index_rows(spark, [(1, t, "C", "202501", Decimal(100))]))
    store.upsert_cpi(spark, root, base, NOW)
    upd = base.withColumn("index_value", F.lit(Decimal("101.00")).cast("decimal(10,2)")) \
        .withColumn("weight", F.lit(None).cast("decimal(10,2)"))
    store.upsert_cpi(spark, root, upd, NOW)
    r = store.read_cpi_mart(spark, root).first()
    assert (r.index_value, r.weight, r.parent_code) == (Decimal("101.00"), None, None)


def test_index_row_keys(spark):
    t = dt.datetime(2025, 1, 1)
    cols = ["request_id", "page_no", "pos", "stat_code", "stat_name", "item_code1", "item_name1",
            "item_code2", "item_name2", "item_code3", "item_name3", "item_code4", "item_name4",
            "unit_name", "weight", "time_period", "data_value", "api_call_id"]

    def row(page, pos, code, run, value):
        return ("r", page, pos, "S", "s", code, "n", None, None, None, None, None, None, "u",
                Decimal(1), "202501", Decimal(value), run)
    new = spark.createDataFrame(
        [row(1, 0, "K", "run1", 1), row(1, 1, "K", "run1", 2),     # same key twice in a run
         row(1, 2, "K", "run2", 3),                                 # same key, other run
         row(1, 3, None, "run1", 4), row(1, 4, None, "run1", 5),    # NULL code twice
         row(1, 5, "OLD", "run1", 6)],                              # already stored
        "request_id string, page_no int, pos int, stat_code string, stat_name string, "
        "item_code1 string, item_name1 string, item_code2 string, item_name2 string, "
        "item_code3 string, item_name3 string, item_code4 string, item_name4 string, "
        "unit_name string, weight decimal(10,2), time_period string, data_value decimal(10,2), "
        "api_call_id string").select(*cols)
    existing = index_rows(spark, [(1, t, "OLD", "202501", Decimal(9), "S")]) \
        .withColumn("api_call_id", F.lit("run1"))
    root = new_work_dir(spark, "index-test")
    out = store.append_index_rows(spark, store.new_index_rows(new, existing), root, "L1", NOW, 100)
    got = sorted((r.item_code1 or "-", r.api_call_id, int(r.data_value)) for r in out.collect())
    assert got == [("-", "run1", 4), ("-", "run1", 5), ("K", "run1", 1), ("K", "run2", 3)]
    assert out.select("id").distinct().count() == 4 and out.agg(F.min("id")).first()[0] >= 100


def test_append_listings_doubles_and_rejects(spark):
    root = new_work_dir(spark, "listing-test")
    rows = listings(spark, [("A", D, 10, None), ("A", D, 10, None), (None, D, 5, None)])
    shaped = store.listing_rows(rows, NOW)
    a = store.append_listings(spark, shaped, root, "L1")
    b = store.append_listings(spark, shaped, root, "L2")
    assert a.count() == 2 and b.count() == 2
    assert store.read_listings(spark, root).count() == 4
    assert {r.price_month for r in a.collect()} == {"202503"}
    store.append_listings(spark, shaped, root, "L2")     # rerunning a load replaces it
    assert store.read_listings(spark, root).count() == 4


def test_run_log_state(spark):
    t = dt.datetime(2025, 1, 1)
    ev = spark.createDataFrame([
        ("r1", "start", "KOSTAT", "e", "{}", t, "RUNNING", 0, None, None),
        ("r1", "finish", None, None, None, t + dt.timedelta(seconds=5), "SUCCESS", 42, None, 200),
        ("r2", "start", "ECOS", "e", "{}", t, "RUNNING", 0, None, None),
        ("r3", "start", "ECOS", "e", "{}", t, "RUNNING", 0, None, None),
        ("r3", "finish", None, None, None, t, "FAILED", 7, "boom", None),
        ("r4", "finish", None, None, None, t, "SUCCESS", 1, None, 200)], store.RUN_EVENT_SCHEMA)
    got = {r.id: (r.status, r.records_fetched) for r in store.run_log_state(ev).collect()}
    assert got == {"r1": ("SUCCESS", 42), "r2": ("RUNNING", 0), "r3": ("FAILED", 0)}


def test_rejected_index_updates_are_kept_once_with_a_reason(spark):
    root, schema = new_work_dir(spark, "rejects"), "year_month string, item_code string, item_name string, " \
        "index_value decimal(10,2), weight decimal(10,2)"
    rows = [("202501", "A", None, Decimal("1.5"), None), ("202501", "B", "b", None, Decimal("2")), ("202501", "C", "c", Decimal("3"), None),
            ("202502", "A", None, None, None)]
    for n in (3, 3, 4):
        assert store.upsert_cpi(spark, root, spark.createDataFrame(rows[:n], schema), NOW) == 1
    got = sorted((r.year_month, r.item_code, r.reason) for r in store.read_cpi_rejects(spark, root).collect())
    assert got == [("202501", "A", "not_null_item_name"), ("202501", "B", "not_null_index_value"),
                   ("202502", "A", "not_null_item_name,not_null_index_value")]
