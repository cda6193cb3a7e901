"""Compare a Spark DataFrame with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["listings", "index_rows", "run_log", "price_pages", "index_pages", "catalog_pages",
          "baselines", "check_log", "anomaly_flags", "item_mapping"]

SPARK_TO_DUCK = {
    "string": "VARCHAR", "int": "INTEGER", "bigint": "BIGINT", "double": "DOUBLE",
    "date": "DATE", "timestamp_ntz": "TIMESTAMP", "boolean": "BOOLEAN",
}


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def compare(df, sql: str, root: str, ordered: bool = False, check_types: bool = True):
    """Return a list of problems (empty when the results agree)."""
    con = duck(root)
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    types = [str(d[1]) for d in rel.description]
    drows = [tuple(_norm(v) for v in r) for r in rel.fetchall()]
    problems = []
    if cols != df.columns:
        problems.append(f"columns differ: spark {df.columns} duckdb {cols}")
    if check_types:
        for f, t in zip(df.schema.fields, types):
            st = f.dataType.simpleString()
            want = SPARK_TO_DUCK.get(st, st.upper())
            if want.replace(" ", "") != t.replace(" ", "") and not (
                    st.startswith("array") and t.endswith("[]")):
                problems.append(f"type of {f.name}: spark {st} duckdb {t}")
    srows = rows_of_spark(df)
    if not ordered:
        srows = sorted(srows, key=_key)
        drows = sorted(drows, key=_key)
    if len(srows) != len(drows):
        problems.append(f"row count: spark {len(srows)} duckdb {len(drows)}")
    bad = [(a, b) for a, b in zip(srows, drows) if a != b]
    if bad:
        problems.append(f"{len(bad)} rows differ, first: spark {bad[0][0]} duckdb {bad[0][1]}")
    return problems
