"""The paged price source: archived XML pages of (item, date window) requests.

A reader asks for pages 1, 2, ... of a request and stops after the first page that
failed, could not be parsed, had no items or had fewer items than the page size; the
reported total is ignored.  Replaying that rule over the archive tells which pages an
ingest consumes.  Bodies are archived once per (run, request, page), so a rerun rereads
the archive instead of refetching.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.config import PRICE_PAGE_SIZE
from pricelens.sources.xml_pages import envelope_columns, parse_envelope

PRICE_FIELDS = ["pi", "pn", "sp", "dp", "bp", "sd"]
PAGE_KEYS = ["request_id", "page_no"]


def price_page_view(pages: DataFrame) -> DataFrame:
    """Pages with their envelope parsed once: result_code, total_count, items array,
    item_count, parsed flag, quarantine reason and page_status."""
    x = parse_envelope(F.col("body"), PRICE_FIELDS)
    parsed = pages.select(*[c for c in pages.columns if c != "body"], x.alias("_x"))
    view = parsed.select(*[c for c in parsed.columns if c != "_x"],
                         *envelope_columns(F.col("_x"), F.col("http_status")))
    code = F.col("result_code")
    failed = F.col("reason").isNotNull()
    status = (F.when(failed, "ERROR")
              .when(F.col("item_count") > 0, "OK")
              .when(code == "21", "NO_DATA")
              .when(code.isin("", "00"), "EMPTY")
              .otherwise("ERROR"))
    return view.withColumn("page_status", status)


def classify_price_pages(pages: DataFrame) -> DataFrame:
    """Each page labelled OK (has items, whatever the code), NO_DATA (code 21), EMPTY
    (code '' or 00) or ERROR (other codes, failed fetch, NULL or malformed body)."""
    return price_page_view(pages).select("request_id", "page_no", "page_status", "item_count")


def parse_price_pages(pages: DataFrame) -> DataFrame:
    """One text row per ``<item>`` of every well-formed page, in document order."""
    view = price_page_view(pages).where(F.col("parsed"))
    rows = view.select("request_id", "page_no", "result_code", "total_count",
                       F.posexplode("items").alias("pos", "it"))
    return rows.select("request_id", "page_no", F.col("pos").cast("int").alias("pos"),
                       "result_code", "total_count", *[F.col("it")[f].alias(f) for f in PRICE_FIELDS])


def quarantined_price_pages(pages: DataFrame) -> DataFrame:
    """Pages that yield no rows because the fetch failed or the body is NULL or malformed."""
    return (price_page_view(pages).where(F.col("reason").isNotNull())
            .select("request_id", "page_no", "reason"))


def consumed_limits(pages: DataFrame, stop) -> DataFrame:
    """Per request, the last page a sequential reader consumes.

    A reader takes pages 1, 2, ... and stops after the first page with ``stop`` or before
    the first missing page number.  Both limits are found without gathering a request's
    pages in one task: the first stop is a per-request ``min`` (combined map-side), and a
    gap is a page whose successor does not exist (an equi-join of page p to page p + 1).
    Returns (request_id, last_page); requests without page 1 consume nothing.
    """
    keys = pages.select("request_id", "page_no", stop.alias("_stop")).groupBy(
        "request_id", "page_no").agg(F.max(F.col("_stop").cast("int")).alias("_stop"))
    nxt = keys.select("request_id", (F.col("page_no") - 1).alias("page_no"),
                      F.lit(True).alias("_has_next"))
    marked = keys.join(nxt, ["request_id", "page_no"], "left")
    limits = marked.groupBy("request_id").agg(
        F.min(F.when(F.col("_stop") == 1, F.col("page_no"))).alias("first_stop"),
        F.min(F.when(F.col("_has_next").isNull(), F.col("page_no"))).alias("before_gap"),
        F.max((F.col("page_no") == 1).cast("int")).alias("has_first"))
    last = F.least(F.coalesce("first_stop", "before_gap"), F.col("before_gap"))
    return limits.where(F.col("has_first") == 1).select("request_id", last.alias("last_page"))


def consumed_pages(view: DataFrame, page_size: int = PRICE_PAGE_SIZE) -> DataFrame:
    """The pages a reader consumes per request (from :func:`price_page_view`).

    Copies of a (request_id, page_no) collapse to one; then pages up to the request's
    consumed limit are kept.  The join back to the pages is on request_id with a one-row-
    per-request side, which AQE broadcasts or splits when a request is hot.
    """
    one = view.dropDuplicates(PAGE_KEYS)
    stop = (F.col("reason").isNotNull() | (F.col("item_count") == 0)
            | (F.col("item_count") < page_size))
    limits = consumed_limits(one, stop)
    return one.join(limits, "request_id").where(F.col("page_no") <= F.col("last_page")) \
        .drop("last_page")


def read_price_pages(pages: DataFrame, page_size: int = PRICE_PAGE_SIZE) -> DataFrame:
    """Pages consumed per request with their item counts (0 for failed or unparseable)."""
    consumed = consumed_pages(price_page_view(pages), page_size)
    return consumed.select("request_id", "page_no",
                           F.when(F.col("reason").isNull(), F.col("item_count"))
                           .otherwise(0).cast("int").alias("item_count"))


def page_items(view: DataFrame) -> DataFrame:
    """One text row per item of the given (parsed) pages, keeping the request columns."""
    keep = [c for c in ("request_id", "run_id", "item_code", "page_no", "fetched_at")
            if c in view.columns]
    rows = view.where(F.col("items").isNotNull()).select(
        *keep, F.posexplode("items").alias("pos", "it"))
    return rows.select(*keep, F.col("pos").cast("int").alias("pos"),
                       *[F.col("it")[f].alias(f) for f in PRICE_FIELDS])
