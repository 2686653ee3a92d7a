"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["visits_train", "visits_test", "chief_complaints", "patient_history",
          "sample_submission", "experiment_log"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = f"{data_dir}/{t}.parquet"
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v, places):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, list):
        return tuple(_norm(x, places) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def rows_equal(spark_rows, duck_rows, places: int = 6):
    """Order-free multiset comparison with rounded doubles."""
    a = sorted((tuple(_norm(v, places) for v in r) for r in spark_rows), key=repr)
    b = sorted((tuple(_norm(v, places) for v in r) for r in duck_rows), key=repr)
    return a == b, a, b


def compare(df, sql: str, data_dir: str, places: int = 6):
    con = duck(data_dir)
    d = con.execute(sql).fetchall()
    s = [tuple(r) for r in df.collect()]
    ok, a, b = rows_equal(s, d, places)
    if not ok:
        sa, sb = set(a), set(b)
        only_s = [r for r in a if r not in sb][:5]
        only_d = [r for r in b if r not in sa][:5]
        raise AssertionError(f"spark {len(a)} rows, duckdb {len(b)} rows; "
                             f"only spark: {only_s}; only duckdb: {only_d}")
    return len(a)
