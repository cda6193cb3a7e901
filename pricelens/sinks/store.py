"""Parquet stores: append-only raw tables, partition-rewriting upserts and logs.

Layout under a store root::

    listings/price_month=YYYYMM/load_id=L/   raw listings (append-only)
    listing_keys/load_id=L/                  items and dates a load has listings of, with their number
    index_rows/load_id=L/                    raw index rows (append-only)
    index_ledger/load_id=L/                  index pages stored per (run, request, page)
    page_ledger/load_id=L/                   pages stored per (run, request, page)
    quarantine/load_id=L/                    pages that could not be loaded, with reason
    run_events/load_id=L/                    run start and finish events
    loads/load_id=L/                         one mark per complete load
    mart/summary/price_month=YYYYMM/         daily summary mart
    mart/cpi/year_month=P/                   monthly index mart
    check_log/, baselines/, anomalies/       append-only logs

Every append writes its own ``load_id`` partition with dynamic partition overwrite, so
re-running a load (after a lost executor or a restarted stream batch) replaces exactly
what that load wrote and nothing else: appends are idempotent per load.  A load's listings
and ledger rows count from the moment its mark in ``loads`` is there, which is written last.
What an interrupted load left behind is never read, so its pages are simply loaded again.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelens.operators.summary import group_sizes
from pricelens.tables import CPI_SCHEMA, SCHEMAS, SUMMARY_SCHEMA, schema_of


def path_join(root: str, *parts: str) -> str:
    """Join path parts with ``/`` (works for local paths and URIs alike)."""
    return "/".join([root.rstrip("/"), *parts])


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this library created earlier in the same run."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath):
        fs.delete(hpath, True)


def new_load_id() -> str:
    """A new unique load id."""
    return uuid.uuid4().hex


def read_store(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a store folder with a declared schema; an absent folder reads as empty."""
    if not _exists(spark, path):
        return spark.createDataFrame([], schema)
    # Partition columns come back last; restore the declared order.
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def write_partitions(df: DataFrame, path: str, partition_by: list[str],
                     sort_by: list[str] | None = None) -> None:
    """Overwrite only the partitions present in ``df`` (dynamic partition overwrite).

    ``rebalance`` lets AQE split a hot partition value over several tasks instead of
    sending one month's rows to a single writer.  ``sort_by`` orders the rows inside each
    file, so that filters on those columns skip row groups.
    """
    df = df.hint("rebalance", *partition_by)
    if sort_by:
        df = df.sortWithinPartitions(*partition_by, *sort_by)
    (df.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


# ---- raw listings ---------------------------------------------------------------------

LISTING_STORE_SCHEMA = schema_of(
    "collected_at timestamp_ntz, item_code string, item_name string, product_id string, "
    "product_name string, sale_price int, discount_price int, benefit_price int, "
    "price_date date, api_call_id string, price_month string, load_id string")
LISTING_OUTPUT = [f.name for f in SCHEMAS["listings"].fields] + ["price_month"]
LISTING_NOT_NULL = ["collected_at", "item_code", "price_date", "api_call_id"]


def listing_rows(clean: DataFrame, now: dt.datetime) -> DataFrame:
    """Clean listing rows (with ``api_call_id``) shaped as stored listings."""
    return clean.select(
        F.lit(now).cast("timestamp_ntz").alias("collected_at"),
        "item_code", "item_name", "product_id", "product_name", "sale_price",
        "discount_price", "benefit_price", "price_date", "api_call_id",
        F.date_format("price_date", "yyyyMM").alias("price_month"))


LOAD_SCHEMA = schema_of("load_id string, completed_at timestamp_ntz")


def complete_load(spark: SparkSession, store: str, load_id: str) -> None:
    """Mark a load as complete: from now on its rows are read."""
    mark = spark.range(1).select(F.current_timestamp().cast("timestamp_ntz").alias("completed_at"))
    mark.coalesce(1).write.mode("overwrite").parquet(path_join(store, "loads", f"load_id={load_id}"))


def of_complete_loads(spark: SparkSession, store: str, rows: DataFrame) -> DataFrame:
    """Only the rows whose load was completed."""
    loads = read_store(spark, path_join(store, "loads"), LOAD_SCHEMA).select("load_id")
    return rows.join(loads, "load_id", "left_semi").select(*rows.columns)


def append_listings(spark: SparkSession, rows: DataFrame, store: str, load_id: str,
                    complete: bool = True) -> DataFrame:
    """Append listing rows to ``<store>/listings`` partitioned by price_month.

    Rows breaking a NOT NULL rule are not written; they go to ``listing_rejects`` with
    the broken rule.  No deduplication: appending the same input under two loads doubles
    the rows.  ``complete=False`` leaves it to the caller to complete the load after
    further writes.  Returns the rows this load stored, read back.
    """
    bad = None
    for c in LISTING_NOT_NULL:
        cond = F.col(c).isNull()
        bad = cond if bad is None else bad | cond
    reason = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(f"not_null_{c}"))
                                for c in LISTING_NOT_NULL])
    shaped = rows.select(*LISTING_OUTPUT).withColumn("load_id", F.lit(load_id))
    rejects = shaped.where(bad).withColumn("reason", reason)
    good = shaped.where(~bad)
    with ThreadPoolExecutor(max_workers=2) as pool:
        done = [pool.submit(lambda: rejects.write.mode("overwrite").parquet(
                    path_join(store, "listing_rejects", f"load_id={load_id}"))),
                pool.submit(write_partitions, good, path_join(store, "listings"),
                            ["price_month", "load_id"], ["price_date", "item_code"])]
        for f in done:
            f.result()
    stored = read_store(spark, path_join(store, "listings"), LISTING_STORE_SCHEMA).where(F.col("load_id") == load_id)
    group_sizes(stored).write.mode("overwrite").parquet(path_join(store, "listing_keys", f"load_id={load_id}"))
    if complete:
        complete_load(spark, store, load_id)
    return read_listings(spark, store).where(F.col("load_id") == load_id).select(*LISTING_OUTPUT)


def read_listings(spark: SparkSession, store: str) -> DataFrame:
    """The raw listing store under ``store`` (empty if nothing was written yet)."""
    return of_complete_loads(spark, store, read_store(spark, path_join(store, "listings"),
                                                      LISTING_STORE_SCHEMA))


TOUCHED_SCHEMA = schema_of("item_code string, price_date date, listings long, load_id string")


def touched_keys(spark: SparkSession, store: str) -> DataFrame:
    """Per complete load, each item and date it has priced listings of and their number.

    Finding out what a mart lacks takes these few rows instead of the raw listings.
    """
    return of_complete_loads(spark, store, read_store(
        spark, path_join(store, "listing_keys"), TOUCHED_SCHEMA)).drop("load_id")


# ---- raw index rows ------------------------------------------------------------------

INDEX_STORE_SCHEMA = T.StructType(SCHEMAS["index_rows"].fields + [
    T.StructField("load_id", T.StringType())])
INDEX_KEY = ["stat_code", "item_code1", "time_period", "api_call_id"]


def new_index_rows(clean: DataFrame, existing: DataFrame) -> DataFrame:
    """Rows to insert: first by (page_no, pos) per key within the input, NULL-coded rows
    always kept, and keys already present in ``existing`` skipped.

    The first-wins choice is an aggregate (``min_by``), combined map-side; NULL codes are
    routed around it because a relational key with a NULL never conflicts.
    """
    keyed = clean.where(F.col("item_code1").isNotNull())
    unkeyed = clean.where(F.col("item_code1").isNull())
    cols = [c for c in clean.columns if c not in INDEX_KEY]
    # (page_no, pos) can tie across two requests of one run; request_id settles it.
    order = F.struct("page_no", "pos", *(["request_id"] if "request_id" in clean.columns else []))
    first = keyed.groupBy(*INDEX_KEY).agg(F.min_by(F.struct(*cols), order).alias("r"))
    first = first.select(*INDEX_KEY, *[F.col("r")[c].alias(c) for c in cols])
    stored = existing.where(F.col("item_code1").isNotNull()).select(*INDEX_KEY).distinct()
    fresh = first.join(stored, INDEX_KEY, "left_anti")
    return fresh.unionByName(unkeyed.select(*fresh.columns))


def append_index_rows(spark: SparkSession, rows: DataFrame, store: str, load_id: str,
                      now: dt.datetime, first_id: int, pages: DataFrame | None = None) -> DataFrame:
    """Append new index rows with fresh unique ids (``first_id`` upward, gaps allowed).

    ``pages`` (run_id, request_id, page_no) are recorded as loaded together with the rows.
    Both count once the load is complete.  Stored rows are never changed.  Returns the rows this load inserted, read back.
    """
    shaped = rows.select(
        (F.lit(first_id) + F.monotonically_increasing_id()).alias("id"),
        F.lit(now).cast("timestamp_ntz").alias("collected_at"),
        "stat_code", "stat_name", "item_code1", "item_name1", "item_code2", "item_name2",
        "item_code3", "item_name3", "item_code4", "item_name4", "unit_name",
        F.col("weight").cast("decimal(10,2)"), "time_period",
        F.col("data_value").cast("decimal(10,2)"), "api_call_id",
        F.lit(load_id).alias("load_id"))
    write_partitions(shaped, path_join(store, "index_rows"), ["load_id"])
    if pages is not None:
        write_partitions(pages.select("run_id", "request_id", "page_no", F.lit(load_id).alias("load_id")),
                         path_join(store, "index_ledger"), ["load_id"])
    complete_load(spark, store, load_id)
    return read_index_rows(spark, store).where(F.col("load_id") == load_id).drop("load_id")


def read_index_rows(spark: SparkSession, store: str) -> DataFrame:
    """The raw index store under ``store`` (empty if nothing was written yet)."""
    return of_complete_loads(spark, store, read_store(spark, path_join(store, "index_rows"), INDEX_STORE_SCHEMA))


INDEX_LEDGER_SCHEMA = schema_of("run_id string, request_id string, page_no int, load_id string")


def loaded_index_pages(spark: SparkSession, store: str) -> DataFrame:
    """The index pages whose rows are stored under ``store``."""
    return of_complete_loads(spark, store, read_store(spark, path_join(store, "index_ledger"), INDEX_LEDGER_SCHEMA))


# ---- marts ---------------------------------------------------------------------------

SUMMARY_STORE_SCHEMA = T.StructType(SUMMARY_SCHEMA.fields + [
    T.StructField("price_month", T.StringType())])
CPI_STORE_SCHEMA = CPI_SCHEMA
SUMMARY_KEYS = ["item_code", "price_date"]
CPI_KEYS = ["year_month", "item_code"]


def read_summary_mart(spark: SparkSession, mart_root: str) -> DataFrame:
    """The daily summary mart under ``mart_root`` (empty before the first refresh)."""
    return read_store(spark, path_join(mart_root, "summary"), SUMMARY_STORE_SCHEMA)


def read_cpi_mart(spark: SparkSession, mart_root: str) -> DataFrame:
    """The monthly index mart under ``mart_root`` (empty before the first refresh)."""
    return read_store(spark, path_join(mart_root, "cpi"), CPI_STORE_SCHEMA)


def merge_rows(target: DataFrame, updates: DataFrame, keys: list[str], update_cols: list[str],
               keep_cols: list[str], now: dt.datetime) -> DataFrame:
    """``INSERT ... ON CONFLICT DO UPDATE`` as a full outer join on the keys.

    Update keys take every ``update_cols`` value from the update (a NULL overwrites; the
    choice is made on a presence flag, not on NULL-ness) and a new ``computed_at``;
    ``keep_cols`` keep the target's value (NULL for new keys); target-only keys are
    unchanged.  Nothing is deleted.
    """
    t = target.select(*keys, *[F.col(c).alias(f"t_{c}") for c in update_cols + keep_cols],
                      F.col("computed_at").alias("t_computed_at"), F.lit(True).alias("_in_t"))
    u = updates.select(*keys, *[F.col(c).alias(f"u_{c}") for c in update_cols],
                       F.lit(True).alias("_in_u"))
    j = t.join(u, keys, "full_outer")
    has_u = F.col("_in_u").isNotNull()
    out = [F.col(k) for k in keys]
    out += [F.when(has_u, F.col(f"u_{c}")).otherwise(F.col(f"t_{c}")).alias(c) for c in update_cols]
    out += [F.col(f"t_{c}").alias(c) for c in keep_cols]
    out.append(F.when(has_u, F.lit(now).cast("timestamp_ntz"))
               .otherwise(F.col("t_computed_at")).alias("computed_at"))
    return j.select(*out)


def upsert_summary(spark: SparkSession, mart_root: str, updates: DataFrame,
                   now: dt.datetime) -> int:
    """Upsert daily summary rows into ``<mart_root>/summary`` by (item_code, price_date)."""
    cols = [f.name for f in SUMMARY_SCHEMA.fields if f.name not in SUMMARY_KEYS + ["computed_at"]]
    upd = updates.select(*SUMMARY_KEYS, *cols).withColumn(
        "price_month", F.date_format("price_date", "yyyyMM"))
    # price_month is a function of price_date, so every key lives in one partition.
    return _upsert_partitioned(spark, path_join(mart_root, "summary"), SUMMARY_STORE_SCHEMA,
                               "price_month", upd, SUMMARY_KEYS, cols, [], now,
                               path_join(mart_root, "_staging"))


def upsert_cpi(spark: SparkSession, mart_root: str, updates: DataFrame,
               now: dt.datetime) -> int:
    """Upsert monthly index rows into ``<mart_root>/cpi`` by (year_month, item_code).

    Existing ``parent_code`` values are left alone.  Rows with a NULL item_name or
    index_value break the mart's NOT NULL rules: they are not written but kept with the
    broken rules, see :func:`read_cpi_rejects`.
    """
    required = ["item_name", "index_value"]
    upd = updates.select(*CPI_KEYS, "item_name", "index_value", "weight") \
        .withColumn("_reject", F.greatest(*[F.col(c).isNull() for c in required])) \
        .withColumn("reason", F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(f"not_null_{c}")) for c in required]))
    return _upsert_partitioned(spark, path_join(mart_root, "cpi"), CPI_STORE_SCHEMA, "year_month",
                               upd, CPI_KEYS, ["item_name", "index_value", "weight"],
                               ["parent_code"], now, path_join(mart_root, "_staging"),
                               rejects=mart_root)


CPI_REJECT_SCHEMA = schema_of("year_month string, item_code string, item_name string, index_value decimal(10,2), "
                              "weight decimal(10,2), reason string")


def read_cpi_rejects(spark: SparkSession, mart_root: str) -> DataFrame:
    """Every rejected index update once, however often it came, with the rules it breaks."""
    return read_store(spark, path_join(mart_root, "cpi_rejects"), CPI_REJECT_SCHEMA)


def _keep_rejects(spark: SparkSession, rejects: DataFrame, mart_root: str) -> None:
    """Append the rejects that aren't kept yet; equal rows, NULLs included, are one reject."""
    columns = CPI_REJECT_SCHEMA.fieldNames()
    known = read_cpi_rejects(spark, mart_root).select(F.struct(*columns).alias("reject"))
    new = rejects.select(*columns).distinct().select(F.struct(*columns).alias("reject")).alias("new")
    new = new.join(known.alias("known"), F.to_json("new.reject") == F.to_json("known.reject"), "left_anti")
    new.select("reject.*").write.mode("append").parquet(path_join(mart_root, "cpi_rejects"))


def _upsert_partitioned(spark, path, schema, part, upd, keys, update_cols, keep_cols, now,
                        stage_root, rejects: str | None = None) -> int:
    """Merge ``upd`` (carrying the partition column) into a partitioned mart.

    The updates are staged once (a written table: later steps reread it instead of
    recomputing its lineage).  One small job then counts them per partition value; the
    touched values are calendar months, a bounded list.  Only those partitions of the
    target are read, merged and rewritten whole, so their other keys survive; dynamic
    overwrite commits after every task has finished reading.  Returns the number of rows
    written from the updates, counted before writing.
    """
    stage = path_join(stage_root, f"_stage_{uuid.uuid4().hex}")
    if "_reject" not in upd.columns:
        upd = upd.withColumn("_reject", F.lit(False))
    upd.write.mode("overwrite").parquet(stage)
    staged = spark.read.parquet(stage)
    per_part = staged.groupBy(part, "_reject").count().collect()
    count = sum(r["count"] for r in per_part if not r["_reject"])
    if rejects is not None and any(r["_reject"] for r in per_part):
        _keep_rejects(spark, staged.where(F.col("_reject")), rejects)
    touched = sorted({r[part] for r in per_part if not r["_reject"]})
    if touched:
        good = staged.where(~F.col("_reject")).drop("_reject")
        target = read_store(spark, path, schema).where(F.col(part).isin(touched))
        merged = merge_rows(target, good, keys + ([] if part in keys else [part]), update_cols,
                            keep_cols, now)
        write_partitions(merged.select(*[f.name for f in schema.fields]), path, [part])
    remove_own_folder(spark, stage)
    return count


# ---- logs ----------------------------------------------------------------------------

CHECK_LOG_SCHEMA = SCHEMAS["check_log"]
BASELINE_SCHEMA = SCHEMAS["baselines"]
ANOMALY_SCHEMA = SCHEMAS["anomaly_flags"]


def _next_id(df: DataFrame) -> int:
    r = df.agg(F.max("id")).first()[0]
    return (r or 0) + 1


def append_past_checks(spark: SparkSession, results: DataFrame, store: str) -> DataFrame:
    """Store results that carry their own day ``as_of`` as checked at its start.

    A check that the log already holds for that time is not stored again.
    """
    known = read_store(spark, path_join(store, "check_log"), CHECK_LOG_SCHEMA).select(
        F.col("check_name").alias("check"), F.to_date("checked_at").alias("as_of"),
        F.col("checked_at").alias("at")).where(F.col("at") == F.col("as_of").cast("timestamp_ntz")).drop("at")
    fresh = results.join(known.distinct(), ["check", "as_of"], "left_anti")
    return append_check_log(spark, fresh, store, F.col("as_of"))


def append_check_log(spark: SparkSession, results: DataFrame, store: str,
                     now: dt.datetime | Column) -> DataFrame:
    """Store check results (check, status, value, threshold, message) in the check log.

    ``source`` is the text before the first ``_`` (NULL without one); ``details`` is the
    JSON object ``{"message": ...}``; each row gets a new unique id.
    """
    path = path_join(store, "check_log")
    existing = read_store(spark, path, CHECK_LOG_SCHEMA)
    first = _next_id(existing)
    chk = F.col("check")
    rows = results.select(
        (F.lit(first) + F.monotonically_increasing_id()).alias("id"),
        chk.alias("check_name"),
        F.when(chk.contains("_"), F.substring_index(chk, "_", 1)).alias("source"),
        "status",
        F.col("value").cast("decimal(12,4)").alias("metric_value"),
        F.col("threshold").cast("decimal(12,4)").alias("threshold"),
        F.to_json(F.struct(F.col("message").alias("message"))).alias("details"),
        F.lit(now).cast("timestamp_ntz").alias("checked_at"))
    rows.write.mode("append").parquet(path)
    return read_store(spark, path, CHECK_LOG_SCHEMA).where(F.col("id") >= first)


def append_baseline(spark: SparkSession, snapshot: DataFrame, store: str, source: str,
                    check_type: str, drift: bool, details: str | None,
                    now: dt.datetime) -> DataFrame:
    """Store a catalog snapshot (item_code, item_name, validity) as a baseline row.

    ``baseline_value`` is one JSON object from code to ``{"ed", "name"}`` with sorted
    keys: a catalog holds a few hundred items, so one snapshot is one bounded document.
    """
    path = path_join(store, "baselines")
    existing = read_store(spark, path, BASELINE_SCHEMA)
    first = _next_id(existing)
    entry = F.struct(F.col("item_code"),
                     F.struct(F.col("validity").alias("ed"), F.col("item_name").alias("name")))
    doc = snapshot.agg(F.to_json(F.map_from_entries(F.sort_array(F.collect_list(entry))))
                       .alias("baseline_value"))
    row = doc.select(
        F.lit(first).cast("long").alias("id"), F.lit(source).alias("source"),
        F.lit(check_type).alias("check_type"),
        F.coalesce("baseline_value", F.lit("{}")).alias("baseline_value"),
        F.lit(now).cast("timestamp_ntz").alias("checked_at"),
        F.lit(bool(drift)).alias("drift_detected"),
        F.lit(details).cast("string").alias("drift_details"))
    row.write.mode("append").parquet(path)
    return read_store(spark, path, BASELINE_SCHEMA).where(F.col("id") == first)


def read_baselines(spark: SparkSession, store: str) -> DataFrame:
    """All baselines under ``store`` (empty if none was written yet)."""
    return read_store(spark, path_join(store, "baselines"), BASELINE_SCHEMA)


def append_field_baselines(spark: SparkSession, rows: DataFrame, store: str) -> DataFrame:
    """Append field-set baselines with new ids; the rows this call stored, read back."""
    first = _next_id(read_baselines(spark, store))
    rows = rows.withColumn("id", F.lit(first) + F.monotonically_increasing_id())
    rows.select(*BASELINE_SCHEMA.fieldNames()).write.mode("append").parquet(path_join(store, "baselines"))
    return read_baselines(spark, store).where(F.col("id") >= first)


def append_anomalies(spark: SparkSession, anomalies: DataFrame, store: str, existing: DataFrame,
                     now: dt.datetime) -> DataFrame:
    """Store anomalies whose (item_code, price_date) has no stored flag yet."""
    stored = existing.select("item_code", "price_date").distinct()
    fresh = anomalies.join(stored, ["item_code", "price_date"], "left_anti").select(
        "item_code", "item_name", "price_date", "previous_median", "current_median",
        "pct_change", "iqr_range", F.lit(now).cast("timestamp_ntz").alias("flagged_at"),
        F.lit(False).alias("resolved"))
    load_id = new_load_id()
    path = path_join(store, "anomalies", f"load_id={load_id}")
    fresh.write.mode("overwrite").parquet(path)
    return read_store(spark, path, ANOMALY_SCHEMA)


def read_anomalies(spark: SparkSession, store: str) -> DataFrame:
    """All flags under ``store``, with those resolved that :func:`resolve_anomalies` has closed."""
    flags = read_store(spark, path_join(store, "anomalies"), ANOMALY_SCHEMA)
    closed = read_store(spark, path_join(store, "resolved_anomalies"), schema_of("flag string")).distinct()
    joined = flags.withColumn("flag", _flag_text()).join(closed.withColumn("closed", F.lit(True)), "flag", "left")
    return joined.select(*[F.coalesce("closed", "resolved").alias(c) if c == "resolved" else c for c in flags.columns])


def _flag_text() -> Column:
    """All that identifies a flag; equal flags are resolved together."""
    return F.to_json(F.struct(*[c for c in ANOMALY_SCHEMA.fieldNames() if c != "resolved"]))


def resolve_anomalies(spark: SparkSession, store: str, summary: DataFrame) -> DataFrame:
    """Close the open flags under ``store`` whose price is back; returns all flags.

    Stored flags are never rewritten: what is closed is appended beside them, so none can
    get lost and a second run adds nothing.
    """
    from pricelens.operators.anomalies import prices_back
    still_open = read_anomalies(spark, store).where(~F.coalesce("resolved", F.lit(False)))
    closed = prices_back(still_open, summary).where("resolved").select(_flag_text().alias("flag")).distinct()
    closed.write.mode("append").parquet(path_join(store, "resolved_anomalies"))
    return read_anomalies(spark, store)


# ---- run records ---------------------------------------------------------------------

RUN_EVENT_SCHEMA = schema_of(
    "id string, event string, source string, endpoint string, request_params string, "
    "at timestamp_ntz, status string, records_fetched int, error_message string, "
    "http_status int")
STORED_EVENT_SCHEMA = T.StructType(RUN_EVENT_SCHEMA.fields + [
    T.StructField("recorded_at", T.TimestampNTZType())])


def append_run_events(spark: SparkSession, events: DataFrame, store: str, load_id: str,
                      event: str) -> None:
    """Append run start or finish events (one folder per load and event kind)."""
    path = path_join(store, "run_events", f"load_id={load_id}", f"event={event}")
    events = events.withColumn("recorded_at", F.lit(dt.datetime.now(dt.UTC).replace(tzinfo=None)))
    events.select(*STORED_EVENT_SCHEMA.fieldNames()).write.mode("overwrite").parquet(path)


def read_run_events(spark: SparkSession, store: str) -> DataFrame:
    """All run start and finish events under ``store``."""
    return read_store(spark, path_join(store, "run_events"), STORED_EVENT_SCHEMA)


def run_log_state(events: DataFrame) -> DataFrame:
    """Fold start and finish events into one state row per started run.

    No finish: RUNNING with 0 records.  With one (the latest wins): its status, time,
    counts and error; a FAILED run keeps 0 records.  A finish without a start is ignored.
    Of events with the same time, the one recorded last wins.
    """
    if "recorded_at" not in events.columns:
        events = events.withColumn("recorded_at", F.col("at"))
    starts = events.where(F.col("event") == "start")
    starts = starts.groupBy("id").agg(F.min_by(
        F.struct("source", "endpoint", "request_params", "at"), "at").alias("s"))
    finishes = events.where(F.col("event") == "finish").groupBy("id").agg(F.max_by(
        F.struct("at", "status", "records_fetched", "error_message", "http_status"),
        F.struct("at", "recorded_at"))
        .alias("f"))
    j = starts.join(finishes, "id", "left")
    done = F.col("f").isNotNull()
    status = F.when(done, F.col("f.status")).otherwise("RUNNING")
    return j.select(
        "id", F.col("s.source").alias("source"), F.col("s.endpoint").alias("endpoint"),
        F.col("s.request_params").alias("request_params"), F.col("s.at").alias("started_at"),
        F.col("f.at").alias("finished_at"), status.alias("status"),
        F.when(~done | (status == "FAILED"), F.lit(0))
        .otherwise(F.coalesce(F.col("f.records_fetched"), F.lit(0))).cast("int")
        .alias("records_fetched"),
        F.col("f.error_message").alias("error_message"),
        F.col("f.http_status").cast("int").alias("http_status"))
