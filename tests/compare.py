"""Run a Spark report and its DuckDB SQL on the same table folder and compare
the results as multisets of rows (float cells to 9 significant digits)."""

from __future__ import annotations

import collections
import datetime as dt
import math
import os

import duckdb

TABLES = ("pipelines", "topic_records", "wire_messages", "probes", "stored_logs", "metric_samples",
          "pipeline_records", "document_sources")


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(base, t + '.parquet')}')")
    return con


def _cell(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return v
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "as_integer_ratio") and not isinstance(v, int):
        return float(f"{float(v):.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(_cell(x) for x in v)
    return v


def spark_rows(df) -> collections.Counter:
    return collections.Counter(tuple(_cell(x) for x in r) for r in df.collect())


def sql_rows(con, sql: str) -> collections.Counter:
    return collections.Counter(tuple(_cell(x) for x in r) for r in con.execute(sql).fetchall())


def diff(a: collections.Counter, b: collections.Counter, limit: int = 5) -> str:
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"spark-only {sum((a - b).values())}: {only_a}\nsql-only {sum((b - a).values())}: {only_b}"
