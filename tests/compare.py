"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

DATASET_TABLES = ("landed_lines", "landing_files", "ingestion_log")


def duckdb_rows(data_dir: str, sql: str, tables=DATASET_TABLES):
    con = duckdb.connect()
    for t in tables:
        if not os.path.exists(f"{data_dir}/{t}.parquet"):
            continue
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, decimal.Decimal):
        return (2, format(v.normalize(), "f") if v == v.to_integral() else format(v.normalize(), "f"))
    if isinstance(v, float):
        if math.isnan(v):
            return (3, "nan")
        return (3, f"{v:.9g}")
    if isinstance(v, int):
        return (2, str(v))
    if isinstance(v, (dt.datetime, dt.date)):
        return (4, v.isoformat())
    if isinstance(v, (list, tuple)):
        return (5, tuple(_norm(x) for x in v))
    return (6, str(v))


def normalized(rows):
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def diff(spark_df, data_dir: str, sql: str, limit: int = 5):
    """Empty list when equal; otherwise a few describing lines."""
    cols, expected = duckdb_rows(data_dir, sql)
    got = [tuple(r) for r in spark_df.collect()]
    out = []
    if list(spark_df.columns) != cols:
        out.append(f"columns {spark_df.columns} != {cols}")
    a, b = normalized(got), normalized(expected)
    if a != b:
        sa, sb = set(a), set(b)
        out.append(f"rows {len(a)} vs expected {len(b)}")
        out.extend(f"  extra {r}" for r in list(sa - sb)[:limit])
        out.extend(f"  missing {r}" for r in list(sb - sa)[:limit])
    return out
