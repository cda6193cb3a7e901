"""Price ingest: failing requests, run records, quarantine and reruns (pages made up)."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from pricelens.plans import jobs
from pricelens.session import new_work_dir
from pricelens.sinks import store
from pricelens.tables import SCHEMAS

NOW = dt.datetime(2026, 1, 15)


def _body(n, code=None):
    head = f"<header><resultCode>{code}</resultCode></header>" if code else ""
    items = "".join(f"<item><pi>{i}</pi><pn>p{i}</pn><sp>1,{i:03d}</sp><sd>2025-1-{1 + i % 28}</sd></item>"
                    for i in range(n))
    return f"<response>{head}<body><items>{items}</items></body></response>"


def _pages(spark):
    t = dt.datetime(2025, 2, 1)
    rows = [
        # run A: one good request, one request whose first page failed with HTTP 503
        ("a1", "runA", "X", 1, 200, _body(3)),
        ("a2", "runA", "X", 1, 503, "<html><body>503 Service Unavailable</body></html>"),
        # run B: a no-data request and a good one; a truncated page after the stop is ignored
        ("b1", "runB", "Y", 1, 200, _body(0, "21")),
        ("b2", "runB", "Y", 1, 200, _body(2)),
        ("b2", "runB", "Y", 2, 200, "<response><body><items><item>"),
    ]
    out = [(req, run, item, dt.date(2025, 1, 1), dt.date(2025, 1, 30), no, t, status, body)
           for req, run, item, no, status, body in rows]
    return spark.createDataFrame(out, SCHEMAS["price_pages"])


def _catalog(spark):
    body = ("<response><body><items><item><ic>X</ic><in>ex</in><ed>2024년 1월 1일 이후</ed></item>"
            "<item><ic>Y</ic><in>why</in><ed>2024년 1월 1일 이후</ed></item></items></body></response>")
    return spark.createDataFrame([("f", dt.datetime(2025, 1, 1), 1, body)], SCHEMAS["catalog_pages"])


def test_failed_request_fails_its_run_and_keeps_good_rows(spark):
    root = new_work_dir(spark, "ingest-test")
    result = jobs.ingest_prices(spark, _pages(spark), _catalog(spark), root, NOW)
    rows = result.listings.collect()
    assert sorted((r.api_call_id, r.product_id) for r in rows) == \
        [("runA", "0"), ("runA", "1"), ("runA", "2"), ("runB", "0"), ("runB", "1")]
    assert {r.item_name for r in rows} == {"ex", "why"}
    assert {r.sale_price for r in rows} == {1000, 1001, 1002}
    runs = {r.id: (r.status, r.records_fetched) for r in result.runs.collect()}
    assert runs == {"runA": ("FAILED", 0), "runB": ("SUCCESS", 2)}
    stats = {r.run_id: (r.requests, r.with_data, r.without_data, r.records, r.error_requests,
                        list(r.error_items)) for r in result.stats.collect()}
    assert stats == {"runA": (2, 1, 0, 3, 1, ["X"]), "runB": (2, 1, 1, 2, 0, [])}
    quarantine = spark.read.parquet(f"{root}/quarantine").collect()
    assert [(q.request_id, q.reason) for q in quarantine] == [("a2", "http status 503")]
    # Rerunning the same pages adds nothing: every page is already in the ledger.
    again = jobs.ingest_prices(spark, _pages(spark), _catalog(spark), root, NOW)
    assert again.listings.count() == 0
    assert store.read_listings(spark, root).count() == 5
    assert {r.id: r.status for r in again.runs.collect()} == {"runA": "FAILED", "runB": "SUCCESS"}


@pytest.mark.parametrize("broken", ["append_listings", "write_partitions"])
def test_interrupted_ingest_ends_with_the_same_rows(spark, monkeypatch, broken):
    # Either the listings or the page ledger can't be written at first.
    root = new_work_dir(spark, "interrupted")
    real = getattr(store, broken)

    def fail(*args, **kwargs):
        if broken == "append_listings" or args[1].endswith("page_ledger"):
            raise OSError("made up: no space left")
        return real(*args, **kwargs)

    monkeypatch.setattr(store, broken, fail)
    with pytest.raises(OSError, match="made up"):
        jobs.ingest_prices(spark, _pages(spark), _catalog(spark), root, NOW)
    monkeypatch.undo()
    assert store.read_listings(spark, root).count() == 0
    result = jobs.ingest_prices(spark, _pages(spark), _catalog(spark), root, NOW)
    assert result.listings.count() == store.read_listings(spark, root).count() == 5
    assert {r.id: (r.status, r.records_fetched) for r in result.runs.collect()} == {
        "runA": ("FAILED", 0), "runB": ("SUCCESS", 2)}


def test_pages_are_parsed_once(spark, small):
    from pricelens.plans import reports
    for report, parses in (("clean_listings", 2), ("parse_price_pages", 1), ("parse_catalog", 1)):
        plan = getattr(reports, report)(spark, small)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("from_xml") == parses, report  # clean_listings reads the catalog too


def test_index_ingest_logs_then_raises_failed_runs(spark):
    fields = ["STAT_CODE", "STAT_NAME", "ITEM_CODE1", "ITEM_NAME1", "ITEM_CODE2", "ITEM_NAME2",
              "ITEM_CODE3", "ITEM_NAME3", "ITEM_CODE4", "ITEM_NAME4", "UNIT_NAME", "WGT", "TIME",
              "DATA_VALUE"]

    def row(code, value):
        r = {f: None for f in fields}
        r.update(STAT_CODE="S", ITEM_CODE1=code, ITEM_NAME1=code.lower(), TIME="202501",
                 WGT="null", DATA_VALUE=value)
        return r
    # Made-up pages: run ok has data and a repeated key; run bad got an auth error;
    # run empty got "no data", which does not fail a run.
    docs = [("r1", "ok", {"StatisticSearch": {"list_total_count": 3,
                                              "row": [row("C1", "101.5"), row("C1", "99"), row("C2", "-")]}}),
            ("r2", "bad", {"RESULT": {"CODE": "INFO-100", "MESSAGE": "made up"}}),
            ("r3", "empty", {"RESULT": {"CODE": "INFO-200", "MESSAGE": "made up"}})]
    pages = spark.createDataFrame(
        [(req, run, "S", "202501", "202501", 1, dt.datetime(2025, 2, 1), json.dumps(d))
         for req, run, d in docs], SCHEMAS["index_pages"])
    existing = spark.createDataFrame([], SCHEMAS["index_rows"])
    root = new_work_dir(spark, "index-ingest-test")
    with pytest.raises(jobs.IngestFailed, match="bad"):
        jobs.ingest_index(spark, pages, existing, root, NOW)
    states = {r.id: r.status for r in store.run_log_state(store.read_run_events(spark, root)).collect()}
    assert states == {"ok": "SUCCESS", "bad": "FAILED", "empty": "SUCCESS"}
    rows = sorted((r.item_code1, r.data_value) for r in store.read_index_rows(spark, root).collect())
    assert [(c, None if v is None else float(v)) for c, v in rows] == [("C1", 101.5), ("C2", None)]


def test_index_rows_without_a_code_are_stored_once(spark):
    row = {"STAT_CODE": "S", "ITEM_CODE1": None, "TIME": "202501", "DATA_VALUE": "101.5"}
    body = json.dumps({"StatisticSearch": {"list_total_count": 2, "row": [row, row]}})
    page = ("r1", "run", "S", "202501", "202501", 1, dt.datetime(2025, 2, 1), body)
    pages = spark.createDataFrame([page], SCHEMAS["index_pages"])
    more = spark.createDataFrame([page, ("r2", *page[1:])], SCHEMAS["index_pages"])
    existing, root = spark.createDataFrame([], SCHEMAS["index_rows"]), new_work_dir(spark, "index-ingest-test")
    assert jobs.ingest_index(spark, pages, existing, root, NOW).count() == 2
    assert jobs.ingest_index(spark, pages, existing, root, NOW).count() == 0
    assert jobs.ingest_index(spark, more, existing, root, NOW).count() == 2
    stored = store.read_index_rows(spark, root)
    assert stored.count() == 4 == stored.select("id").distinct().count()
