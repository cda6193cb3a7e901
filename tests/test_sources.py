"""Page parsing, classification, paging rules and request planning."""

import datetime as dt
import json
import xml.etree.ElementTree as ET

import pandas as pd
import pytest

from pricelens.config import INDEX_FIELDS
from pricelens.operators import drift
from pricelens.sources import catalog, index_pages, price_pages
from pricelens.tables import SCHEMAS, read_table

FIELDS = ["pi", "pn", "sp", "dp", "bp", "sd"]


def _xml_items(body):
    """Brute-force reading of a price page with the standard library."""
    try:
        root = ET.fromstring(body)
    except ET.ParseError:
        return None
    out = []
    for item in root.findall("./body/items/item"):
        row = {}
        for f in FIELDS:
            el = item.find(f)
            row[f] = el.text if el is not None and el.text not in (None, "") else None
        out.append(row)
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_price_pages_parse_like_elementtree(spark, data_dir, scale):
    pages = read_table(spark, f"{data_dir}/{scale}", "price_pages")
    expected = []
    for r in pages.collect():
        items = _xml_items(r.body) if r.body is not None else None
        for pos, it in enumerate(items or []):
            expected.append((r.request_id, r.page_no, pos, *[it[f] for f in FIELDS]))
    got = [tuple(x) for x in price_pages.parse_price_pages(pages)
           .select("request_id", "page_no", "pos", *FIELDS).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def _page(spark, rows):
    """rows: (request_id, page_no, http_status, n_items[, code]); made-up pages."""
    out = []
    for req, no, status, n, *code in rows:
        head = f"<header><resultCode>{code[0]}</resultCode></header>" if code else ""
        items = "".join(f"<item><pi>{i}</pi><sp>1,000</sp><sd>2025-1-{1 + i % 28}</sd></item>"
                        for i in range(n))
        body = f"<response>{head}<body><items>{items}</items></body></response>"
        out.append((req, "run", "A", dt.date(2025, 1, 1), dt.date(2025, 1, 30), no,
                    dt.datetime(2025, 2, 1), status, body))
    return spark.createDataFrame(out, SCHEMAS["price_pages"])


def test_read_price_pages_stop_rule(spark):
    pages = _page(spark, [
        ("full", 1, 200, 1000), ("full", 2, 200, 1000), ("full", 3, 200, 5), ("full", 4, 200, 7),
        ("gap", 1, 200, 1000), ("gap", 3, 200, 10),
        ("fail", 1, 200, 1000), ("fail", 2, 503, 0), ("fail", 3, 200, 10),
        ("nodata", 1, 200, 0, "21"), ("nodata", 2, 200, 10)])
    got = {(r.request_id, r.page_no): r.item_count
           for r in price_pages.read_price_pages(pages, page_size=1000).collect()}
    assert got == {("full", 1): 1000, ("full", 2): 1000, ("full", 3): 5, ("gap", 1): 1000,
                   ("fail", 1): 1000, ("fail", 2): 0, ("nodata", 1): 0}


def test_classify_price_pages(spark):
    pages = _page(spark, [("a", 1, 200, 3, "30"), ("b", 1, 200, 0, "21"), ("c", 1, 200, 0, "00"),
                          ("d", 1, 200, 0), ("e", 1, 200, 0, "99"), ("f", 1, 503, 2)])
    got = {r.request_id: (r.page_status, r.item_count)
           for r in price_pages.classify_price_pages(pages).collect()}
    assert got == {"a": ("OK", 3), "b": ("NO_DATA", 0), "c": ("EMPTY", 0), "d": ("EMPTY", 0),
                   "e": ("ERROR", 0), "f": ("ERROR", 2)}


def test_catalog_cases(spark):
    # A made-up catalog page: a repeated code (the later one wins) and an empty code.
    body = ("<response><body><items>"
            "<item><rn>8</rn><ic>K77</ic><in>tea</in><ed>2021년 3월 2일 이후</ed></item>"
            "<item><rn>9</rn><ic>Q05</ic><in>lamp oil</in><ed>2020년 7월 31일 이전</ed></item>"
            "<item><rn>10</rn><ic>K77</ic><in> green tea </in><ed>2022년 3월 3일 이후</ed></item>"
            "<item><rn>4</rn><ic></ic><in>x</in><ed></ed></item>"
            "</items></body></response>")
    pages = spark.createDataFrame([("f1", dt.datetime(2025, 1, 1), 1, body)],
                                  SCHEMAS["catalog_pages"])
    cat = catalog.current_catalog(pages)
    rows = {r.item_code: (r.item_name, r.validity) for r in cat.collect()}
    assert rows == {"K77": (" green tea ", "2022년 3월 3일 이후"),
                    "Q05": ("lamp oil", "2020년 7월 31일 이전")}
    assert [r.item_code for r in catalog.active_items(cat).collect()] == ["K77"]
    assert catalog.active_items(cat, ["Q05"]).count() == 0


def _index_pages(spark, bodies):
    """Index pages made up for the test from (request_id, page_no, JSON document)."""
    rows = [(req, "run", "901Y009", "202401", "202412", no, dt.datetime(2025, 1, 1), json.dumps(b))
            for req, no, b in bodies]
    return spark.createDataFrame(rows, SCHEMAS["index_pages"])


def _row(**over):
    r = {f: "x" for f in INDEX_FIELDS}
    r.update(over)
    return {k: v for k, v in r.items() if v != "<drop>"}


def test_field_drift(spark):
    pages = _index_pages(spark, [
        ("a", 1, {"StatisticSearch": {"list_total_count": 1, "row": [_row(WGT="<drop>", FOO="1")]}}),
        ("b", 1, {"StatisticSearch": {"list_total_count": 1, "row": [_row(WGT=None)]}}),
        ("c", 1, {"StatisticSearch": {"list_total_count": 0, "row": []}}),
        ("d", 1, {"RESULT": {"CODE": "INFO-200"}})])
    got = {r.request_id: (r.drift, r.missing, r.extra)
           for r in drift.check_field_drift(pages).collect()}
    assert got == {"a": (True, ["WGT"], ["FOO"]), "b": (False, [], []), "c": (False, [], []),
                   "d": (True, None, None)}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_index_pages_flatten_like_json(spark, data_dir, scale):
    pages = read_table(spark, f"{data_dir}/{scale}", "index_pages")
    expected = []
    for r in pages.collect():
        try:
            doc = json.loads(r.body)
        except (TypeError, ValueError):
            continue
        ss = doc.get("StatisticSearch") if isinstance(doc, dict) else None
        if not isinstance(ss, dict) or ss.get("row") is None:
            continue
        for pos, row in enumerate(ss["row"]):
            expected.append((r.request_id, r.page_no, pos, row.get("ITEM_CODE1"), row.get("WGT"),
                             row.get("TIME"), row.get("DATA_VALUE")))
    got = [tuple(x) for x in index_pages.parse_index_pages(pages).select(
        "request_id", "page_no", "pos", "item_code1", "weight", "time_period", "data_value").collect()]
    norm = lambda rows: sorted([tuple(None if v is None else str(v) for v in r) for r in rows])
    assert norm(got) == norm(expected)


def _sequential_reader(rows, page_size=1000):
    """Brute force: read each request page by page the way a client would."""
    by_req = {}
    for r in rows:
        by_req.setdefault(r.request_id, {})[r.page_no] = r
    out = {}
    for req, pages in by_req.items():
        n = 1
        while n in pages:
            r = pages[n]
            items = None
            if r.http_status == 200 and r.body is not None:
                items = _xml_items(r.body)
            count = len(items) if items is not None else 0
            out[(req, n)] = count
            if items is None or count == 0 or count < page_size:
                break
            n += 1
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd", "sf0.01"])
def test_read_price_pages_like_sequential_reader(spark, data_dir, scale):
    pages = read_table(spark, f"{data_dir}/{scale}", "price_pages")
    want = _sequential_reader(pages.collect())
    got = {(r.request_id, r.page_no): r.item_count
           for r in price_pages.read_price_pages(pages).collect()}
    assert got == want


def archive_replay(archive):
    """A fetch double serving pages from a small archived table."""
    store = {(r.request_id, r.page_no): (r.http_status, r.body) for r in archive.collect()}
    return lambda req, page_no: store.get((req["request_id"], page_no), (200, None))


def _py_int(text):
    if text is None:
        return None
    try:
        v = int(text.replace(",", "").strip())
    except ValueError:
        return None
    return v if -2**31 <= v < 2**31 else None


def _py_date(text):
    import re
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", text):
        return None
    try:
        y, m, d = (int(x) for x in text.split("-"))
        return dt.date(y, m, d)
    except ValueError:
        return None


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_clean_listings_like_python(spark, data_dir, scale):
    from pricelens.plans import reports
    root = f"{data_dir}/{scale}"
    pages = read_table(spark, root, "price_pages").collect()
    want = []
    for r in pages:
        if r.http_status != 200 or r.body is None:
            continue
        items = _xml_items(r.body)
        if not items:
            continue
        for pos, it in enumerate(items):
            day = _py_date(it["sd"])
            if day is None:
                continue
            want.append((r.request_id, r.page_no, pos, r.item_code, it["pi"], it["pn"],
                         _py_int(it["sp"]), _py_int(it["dp"]), _py_int(it["bp"]), day))
    got = [tuple(x) for x in reports.clean_listings(spark, root).select(
        "request_id", "page_no", "pos", "item_code", "product_id", "product_name", "sale_price",
        "discount_price", "benefit_price", "price_date").collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
