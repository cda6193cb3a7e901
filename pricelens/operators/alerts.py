"""Alert rows (level, title, message) for the quality report, drift and run completion,
and their delivery to a notifier."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.operators.quality import quality_summary

log = logging.getLogger(__name__)

STATUS_MARKS = {"PASS": "[+]", "WARN": "[!]", "FAIL": "[X]"}


def quality_alert(results: DataFrame) -> DataFrame:
    """One row: level from the severity, one line per check in order, value lines, totals.

    ``results`` holds ordinal, check, status, value, threshold, message (six rows).
    """
    mark = (F.when(F.col("status") == "PASS", STATUS_MARKS["PASS"])
            .when(F.col("status") == "WARN", STATUS_MARKS["WARN"]).otherwise(STATUS_MARKS["FAIL"]))
    line = F.concat(mark, F.lit(" "), F.col("check"), F.lit(": "),
                    F.coalesce(F.col("message"), F.lit("")))
    value_line = F.when(F.col("value").isNotNull() & F.col("threshold").isNotNull(),
                        F.format_string("    value: %s (threshold: %s)",
                                        F.col("value").cast("string"),
                                        F.col("threshold").cast("string")))
    text = F.concat_ws("\n", line, value_line)
    # Six check rows per report: collecting them into one message is bounded.
    body = results.agg(F.sort_array(F.collect_list(F.struct("ordinal", text.alias("t")))).alias("l"))
    summary = quality_summary(results)
    row = body.crossJoin(summary)
    lines = F.array_join(F.transform("l", lambda x: x["t"]), "\n")
    totals = F.format_string("%d failures, %d warnings, %d passed", F.col("fail_count"),
                             F.col("warn_count"), F.col("pass_count"))
    empty = F.size("l") == 0
    message = F.when(empty, F.lit("No quality checks ran: all checks passed")).otherwise(
        F.concat_ws("\n", lines, totals))
    title = (F.when(F.col("severity") == "CRITICAL", "Some checks failed")
             .when(F.col("severity") == "WARNING", "Some checks need a look")
             .otherwise("All checks are fine"))
    return row.select(F.col("severity").alias("level"), title.alias("title"), message.alias("message"))


def drift_alert(drift: DataFrame) -> DataFrame:
    """One row: WARNING listing the drifting checks if any drift, else INFO completion."""
    agg = drift.agg(F.max(F.col("drift").cast("int")).alias("d"),
                    F.sort_array(F.collect_list(F.when(F.col("drift"), F.concat_ws(
                        "/", "source", "check_type")))).alias("which"))
    any_drift = F.coalesce(F.col("d"), F.lit(0)) == 1
    return agg.select(
        F.when(any_drift, "WARNING").otherwise("INFO").alias("level"),
        F.when(any_drift, "Source data changed shape").otherwise("The run is complete").alias("title"),
        F.when(any_drift, F.concat(F.lit("Changed: "), F.array_join("which", ", ")))
        .otherwise(F.lit("The source data kept its shape")).alias("message"))


def completion_message(prices: DataFrame, index: DataFrame, checks: DataFrame,
                       marts: DataFrame) -> DataFrame:
    """One INFO row that closes a run: what was collected, checked and refreshed.

    ``prices`` and ``index`` are the collection statistics per run; a source without runs
    was skipped and is not mentioned.  ``checks`` are the check results and ``marts`` the
    refresh counts.  Every input is reduced to one row before they are put side by side.
    """
    def total(column):
        return F.coalesce(F.sum(column), F.lit(0)).cast("long")

    def refreshed(mart):
        return total(F.when(F.col("mart") == mart, F.col("upserted"))).alias(f"{mart}_upserted")

    row = (prices.agg(F.count("*").alias("price_runs"), total("records").alias("price_records"),
                      total("error_requests").alias("price_errors"))
           .crossJoin(index.agg(F.count("*").alias("index_runs"), total("rows_fetched").alias("index_fetched"),
                                total("rows_inserted").alias("index_inserted")))
           .crossJoin(checks.agg(F.count_if(F.col("status") == "FAIL").alias("failures"),
                                 F.count_if(F.col("status") == "WARN").alias("warnings")))
           .crossJoin(marts.agg(refreshed("summary"), refreshed("cpi"))))
    message = F.concat_ws(
        "; ",
        F.when(F.col("price_runs") > 0, F.format_string(
            "Prices: %d listings stored, %d requests failed", "price_records", "price_errors")),
        F.when(F.col("index_runs") > 0, F.format_string(
            "Index: %d rows fetched, %d stored", "index_fetched", "index_inserted")),
        F.format_string("Checks: %d failed, %d warned", "failures", "warnings"),
        F.format_string("Marts: %d price summaries and %d index values refreshed",
                        "summary_upserted", "cpi_upserted"))
    return row.select(F.lit("INFO").alias("level"), F.lit("Scheduled run finished").alias("title"),
                      message.alias("message"), "price_records", "price_errors", "index_fetched",
                      "index_inserted", "failures", "warnings", "summary_upserted", "cpi_upserted")


def alert_table(results: DataFrame, drift: DataFrame) -> DataFrame:
    """The quality-report alert followed by the drift or completion alert."""
    return quality_alert(results).unionByName(drift_alert(drift))


def deliver_alerts(alerts: DataFrame, notify: Callable[[str, str, str], None] | None = None) -> int:
    """Send each alert row to ``notify(level, title, message)`` or to the log.

    Alert tables hold a couple of rows, so they are collected.  A delivery failure is
    logged and never fails the job.  Returns the number of alerts delivered.
    """
    sent = 0
    for r in alerts.collect():
        try:
            if notify is None:
                log.log(logging.WARNING if r["level"] != "INFO" else logging.INFO,
                        "%s: %s\n%s", r["level"], r["title"], r["message"])
            else:
                notify(r["level"], r["title"], r["message"])
            sent += 1
        except Exception as exc:  # delivery must not fail the job
            log.error("alert delivery failed: %s", exc)
    return sent
