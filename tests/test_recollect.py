"""Open days of failed runs, and the closing message (run records made up)."""

import datetime as dt

import pytest

from pricelens.operators.alerts import completion_message
from pricelens.tables import SCHEMAS

NOW = dt.datetime(2025, 4, 1)


def test_completion_message_leaves_out_skipped_sources(spark):
    prices = spark.createDataFrame([(1200, 1), (34, 0)], "records long, error_requests long")
    index = spark.createDataFrame([], "rows_fetched long, rows_inserted long")
    checks = spark.createDataFrame([("PASS",), ("WARN",), ("FAIL",), ("WARN",)], "status string")
    marts = spark.createDataFrame([("summary", 7), ("cpi", 0)], "mart string, upserted long")
    row = completion_message(prices, index, checks, marts).first()
    assert (row.level, row.price_records, row.price_errors, row.index_fetched, row.failures, row.warnings,
            row.summary_upserted, row.cpi_upserted) == ("INFO", 1234, 1, 0, 1, 2, 7, 0)
    assert "1234" in row.message and "ndex:" not in row.message


def catalog(spark):
    item = "<item><ic>{0}</ic><in>{0}</in><ed>2024년 1월 1일 이후</ed></item>"
    body = f"<response><body><items>{item.format('X')}{item.format('Y')}</items></body></response>"
    return spark.createDataFrame([("f", NOW, 1, body)], SCHEMAS["catalog_pages"])


def listing_page(request):
    """A made-up answer with one listing for every asked day."""
    days = (request["end_date"] - request["start_date"]).days + 1
    rows = "".join(f"<item><pi>p</pi><pn>n</pn><sp>100</sp><dp/><bp/><sd>{request['start_date'] + dt.timedelta(days=d)}</sd></item>"
                   for d in range(days))
    return 200, f"<response><body><items>{rows}</items></body></response>"
