"""What the summary and the quality checks said, or would have said, on any past day.

A day sees what was collected before it began.  Nothing is computed day by day: rows are
grouped by the first day that sees them, and each day combines the groups up to it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions.partitions import on_dates
from pricelens.operators import quality
from pricelens.operators.anomalies import flag_jumps
from pricelens.operators.summary import KEYS, growing_summary
from pricelens.tables import SUMMARY_COLUMNS


def first_day_seen() -> Column:
    """The first day that sees a row."""
    return F.date_add(F.to_date("collected_at"), 1)


def summary_versions(listings: DataFrame) -> DataFrame:
    """Every state of each daily summary row, with ``valid_from`` and ``valid_to``.

    ``valid_to`` is the first day on which the state no longer holds, NULL while it does.  For
    every day the rows valid on it are the summary of all listings collected before it.

    A listing is counted once, on the first day that sees it; later days build on that.
    """
    states = growing_summary(listings.withColumn("valid_from", first_day_seen()), "valid_from")
    order = Window.partitionBy(*KEYS).orderBy("valid_from")
    state = F.struct(*[c for c in SUMMARY_COLUMNS if c not in KEYS])
    changed = states.withColumn("same", state.eqNullSafe(F.lag(state).over(order))).where("not same").drop("same")
    return changed.select(*KEYS, "valid_from", F.lead("valid_from").over(order).alias("valid_to"),
                          *[c for c in SUMMARY_COLUMNS if c not in KEYS])


def on_day(versions: DataFrame, day: Column) -> Column:
    """Whether a version holds on a day."""
    return (F.col("valid_from") <= day) & (F.col("valid_to").isNull() | (F.col("valid_to") > day))


def past_checks(listings: DataFrame, index_rows: DataFrame, days: list[dt.date]) -> DataFrame:
    """The six quality checks as of each day: as_of, check, status, value, threshold, message.

    All days come from the same few passes over the data; only dates and periods that are the
    newest on one of the days are read in detail.
    """
    spark = listings.sparkSession
    asked = spark.createDataFrame([(d,) for d in days], "as_of date")
    listings, index_rows = listings.withColumn("seen", first_day_seen()), index_rows.withColumn("seen", first_day_seen())
    sees = F.col("seen") <= F.col("as_of")

    def newest(rows: DataFrame, column: str) -> DataFrame:
        """The greatest value that each day sees; from one row per collection day."""
        daily = rows.groupBy("seen").agg(F.max(column).alias("value"))
        latest = asked.join(daily, sees, "left").groupBy("as_of").agg(F.max("value").alias("latest"))
        # One row per asked day; written into the plan, as three checks need it.
        return spark.createDataFrame(latest.collect(), latest.schema)

    date, period = newest(listings, "price_date"), newest(index_rows, "time_period")
    dates = [r["latest"] for r in date.collect() if r["latest"]]
    per_item = on_dates(listings, dates).groupBy(F.col("price_date").alias("latest"), "item_code", "seen").agg(
        F.count("*").alias("rows"), F.count_if(F.col("sale_price").isNull()).alias("missing"))
    current = date.join(per_item, "latest").where(sees).groupBy("as_of").agg(
        F.count_distinct("item_code").alias("n"), F.sum("rows").alias("total"), F.sum("missing").alias("nulls"))
    current = asked.join(current, "as_of", "left").fillna(0)

    periods = [r["latest"] for r in period.collect() if r["latest"] is not None]
    values = index_rows.where(F.col("time_period").isin(periods) & F.col("data_value").isNotNull()).withColumnRenamed(
        "time_period", "latest")
    values = period.join(values, "latest").where(sees).groupBy("as_of").agg(*quality.value_range())
    values = asked.join(values, "as_of", "left").fillna(0, ["total", "outliers"])

    day = F.col("as_of")
    return (quality.judge_price_freshness(date, day)
            .unionByName(quality.judge_index_freshness(period, day))
            .unionByName(quality.judge_completeness(current))
            .unionByName(quality.judge_null_ratio(current))
            .unionByName(quality.judge_value_range(values))
            .unionByName(quality.judge_price_anomalies(_past_jumps(listings, asked))))


def _past_jumps(listings: DataFrame, asked: DataFrame) -> DataFrame:
    """Per day the number of price jumps between the two latest summary dates that it sees."""
    spark = listings.sparkSession
    first = listings.where(F.col("sale_price") > 0).groupBy("price_date").agg(F.min("seen").alias("seen"))
    rank = F.row_number().over(Window.partitionBy("as_of").orderBy(F.desc("price_date")))
    latest = asked.join(first, F.col("seen") <= F.col("as_of")).withColumn("rank", rank).where("rank <= 2")
    pairs = latest.groupBy("as_of").agg(F.count("*").alias("dates"), F.max("price_date").alias("cur"),
                                        F.min("price_date").alias("prev"))
    pairs = spark.createDataFrame(pairs.collect(), pairs.schema)  # one row per asked day
    dates = sorted({d for r in pairs.where("dates = 2").collect() for d in (r["cur"], r["prev"])})
    versions = summary_versions(on_dates(listings, dates))
    pair = pairs.where("dates = 2").select("as_of", "cur", F.col("prev").alias("pair_previous"))
    valid = on_day(versions, F.col("as_of"))
    current = versions.join(pair, F.col("price_date") == F.col("cur")).where(valid)
    previous = versions.join(pair, F.col("price_date") == F.col("pair_previous")).where(valid).drop("pair_previous")
    flags = flag_jumps(current, previous, by=("as_of",)).groupBy("as_of").agg(F.count("*").alias("flags"))
    return asked.join(pairs, "as_of", "left").join(flags, "as_of", "left").fillna(0, ["dates", "flags"])
