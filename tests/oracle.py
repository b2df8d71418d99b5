"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLE_NAMES = ("images", "record_files", "class_names", "model_params", "model_outputs",
               "runs", "loss_history", "accuracy_history")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLE_NAMES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, places) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), places)
    if isinstance(v, pd.Timestamp):
        return v.value // 1000
    if hasattr(v, "timestamp"):
        return int(round(v.timestamp() * 1e6))
    if isinstance(v, bytes | bytearray | memoryview):
        return bytes(v)
    return v


def rows_of(records, columns, places):
    return sorted((tuple(_norm(r[c], places) for c in columns) for r in records),
                  key=lambda t: repr(_coarse(t)))


def _coarse(v):
    """A sort key that ignores rounding noise in doubles."""
    if isinstance(v, float):
        return round(v, 3) + 0.0
    if isinstance(v, tuple):
        return tuple(_coarse(x) for x in v)
    return v


def _close(a, b, tol):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, sql: str, tables_dir: str, places: int = 12, tol: float = 1e-6):
    """Spark rows equal the SQL rows as multisets; doubles agree within ``tol``."""
    columns = spark_df.columns
    got = rows_of([r.asDict() for r in spark_df.collect()], columns, places)
    con = duck(tables_dir)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    missing = [c for c in columns if c not in names]
    assert not missing, f"reference lacks columns {missing}"
    want = rows_of([dict(zip(names, row)) for row in cur.fetchall()], columns, places)
    assert len(got) == len(want), f"{len(got)} rows, reference has {len(want)}"
    for g, w in zip(got, want):
        assert _close(g, w, tol), f"row differs:\n spark {g}\n ref   {w}"
