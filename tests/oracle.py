"""Compare a Spark job with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
import os

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = (
    "contact_rows", "api_responses", "transform_records", "dag_runs", "task_events",
    "xcom_entries", "alert_rules",
)


def duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.isdir(path):
            path = os.path.join(path, "*.parquet")
        elif not os.path.exists(path):
            continue
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v, json_text: bool = False):
    if v is None:
        return None
    if json_text and isinstance(v, str):
        return json.dumps(json.loads(v), sort_keys=True, ensure_ascii=False)
    if isinstance(v, bool):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            delta = v - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
            return ("ts", delta // dt.timedelta(microseconds=1))
        return ("ntz", v.isoformat(" "))
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "item"):
        return norm(v.item())
    return v


def spark_rows(df: DataFrame, json_cols=()) -> list[tuple]:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.TimestampType):
            cols.append(F.unix_micros(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    out = []
    for r in df.select(*cols).collect():
        row = []
        for f, v in zip(df.schema.fields, r):
            if isinstance(f.dataType, T.TimestampType) and v is not None:
                row.append(("ts", v))
            else:
                row.append(norm(v, f.name in json_cols))
        out.append(tuple(row))
    return out


def duck_rows(con, sql: str, json_cols=()) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    names = rel.columns
    rows = [tuple(norm(v, n in json_cols) for n, v in zip(names, r)) for r in rel.fetchall()]
    return names, rows


def assert_same(df: DataFrame, con, sql: str, json_cols=()) -> int:
    names, expected = duck_rows(con, sql, json_cols)
    got = spark_rows(df, json_cols)
    assert list(df.columns) == list(names), (df.columns, names)
    exp_sorted, got_sorted = sorted(expected, key=_sort_key), sorted(got, key=_sort_key)
    bad = [(e, g) for e, g in zip(exp_sorted, got_sorted) if not _same_row(e, g)]
    if len(exp_sorted) != len(got_sorted) or bad:
        raise AssertionError(
            f"{len(got)} rows vs {len(expected)} expected\nfirst differences (expected, got): {bad[:5]}"
        )
    return len(got)


def _sort_key(row):
    return tuple(("f", round(v, 4)) if isinstance(v, float) else ("o", repr(v)) for v in row)


def _same_value(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same_value(x, y) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def _same_row(a, b) -> bool:
    return len(a) == len(b) and all(_same_value(x, y) for x, y in zip(a, b))
