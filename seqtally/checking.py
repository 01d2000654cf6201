"""Compare a Spark result with the rows of a check SQL statement run in DuckDB.

Used by the test suite: the tables of a folder are registered as DuckDB views
under their table names, the check SQL runs there, and the two row bags
are compared order-insensitively with a small tolerance on doubles.
"""

from __future__ import annotations

import datetime as _dt
import glob
import math
import os

from pyspark.sql import DataFrame


def duckdb_rows(folder: str, sql: str):
    import duckdb

    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, int(v))
    if isinstance(v, (int, float)):
        if isinstance(v, float) and math.isnan(v):
            return (2, "nan")
        return (1, float(v))
    if isinstance(v, _dt.datetime):
        return (3, v.isoformat())
    if isinstance(v, _dt.date):
        return (3, v.isoformat())
    return (4, str(v))


def _close(a, b, rel=1e-9, abs_=1e-9):
    if a[0] != b[0]:
        return False
    if a[0] == 1:
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=abs_)
    return a == b


def compare_rows(got, want, rel=1e-9):
    """Return a list of differences between two row bags (empty when equal)."""
    g = sorted(tuple(_norm(v) for v in r) for r in got)
    w = sorted(tuple(_norm(v) for v in r) for r in want)
    problems = []
    if len(g) != len(w):
        problems.append(f"row count {len(g)} != {len(w)}")
    for a, b in zip(g, w):
        if len(a) != len(b) or not all(_close(x, y, rel) for x, y in zip(a, b)):
            problems.append(f"{a} != {b}")
            if len(problems) > 5:
                break
    return problems


def compare_with_sql(df: DataFrame, folder: str, sql: str, rel=1e-9):
    cols, want = duckdb_rows(folder, sql)
    got_cols = df.columns
    problems = []
    if [c.lower() for c in got_cols] != [c.lower() for c in cols]:
        problems.append(f"columns {got_cols} != {cols}")
    got = [tuple(r) for r in df.collect()]
    return problems + compare_rows(got, want, rel)
