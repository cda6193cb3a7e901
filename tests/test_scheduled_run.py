"""The scheduled run, twice on one store, and the isolation of its checks."""

import datetime as dt

from pyspark.sql import functions as F
from pricelens.plans import jobs, reports
from pricelens.session import new_work_dir
from pricelens.sinks import store
from pricelens.tables import Tables

AS_OF, NOW = reports.AS_OF, reports.LOAD_TIME


def test_second_run_repeats_nothing(spark, small):
    work = new_work_dir(spark, "run-twice")
    sent = []

    def run(now):
        result = jobs.run_all(spark, small, f"{work}/store", f"{work}/marts", AS_OF, now,
                              notify=lambda *alert: sent.append(alert))
        return (result, store.read_listings(spark, f"{work}/store").count(),
                spark.read.parquet(f"{work}/store/anomalies").count())

    first, listings, flags = run(NOW)
    assert first.listings.count() == listings > 0 and first.index_rows.count() > 0
    assert first.checks.count() == 6 and sent[-1][0] == "INFO" and f"{listings} listings" in sent[-1][2]
    second, listings_again, flags_again = run(NOW + dt.timedelta(days=1))
    assert not any(r.drift or r.error for r in second.drift.collect())
    assert (listings_again, flags_again) == (listings, flags)
    assert second.listings.count() == 0 and second.index_rows.count() == 0
    assert {r.mart: r.upserted for r in second.marts.collect()}["summary"] == 0


def test_a_broken_column_costs_only_its_own_checks(spark, small):
    t = Tables(spark, small)
    broken = t.listings.withColumn("sale_price", F.raise_error(F.lit("made up: unreadable")).cast("int"))
    rows = jobs.quality_run(spark, broken, t.index_rows, t.anomaly_flags, new_work_dir(spark, "broken"),
                            AS_OF, NOW).collect()
    failed = {r.check for r in rows if r.status == "FAIL" and "made up: unreadable" in r.message}
    assert len(rows) == 6 and failed == {"kostat_null_ratio", "price_anomalies"}


def test_divergence_counts_calendar_months(spark):
    from pricelens.operators.compare import divergence_alerts, price_index_divergence
    months = ["202411", "202412", "202501", "202502", "202504", "202505", "202506"]
    view = spark.createDataFrame([("K", "E", m, 100 * 2 ** i, 100.0) for i, m in enumerate(months)],
                                 "kostat_code string, ecos_code string, year_month string, median_price int, index_value double")
    changes = price_index_divergence(view)
    assert sorted(r.year_month for r in changes.collect()) == ["202412", "202501", "202502", "202505", "202506"]
    assert [(r.first_month, r.last_month) for r in divergence_alerts(changes).collect()] == [("202412", "202502")]
