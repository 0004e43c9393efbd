"""Compare a Spark result with DuckDB SQL run over the same Parquet files."""

import glob
import math
import os

import duckdb


def duck(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, rel.fetchall()


def _norm(v):
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return str(v)[:19]
    if isinstance(v, float) and (math.isnan(v) or math.isinf(v)):
        return None
    return v


def _key(row):
    return tuple((v is None, str(type(v)) if v is None else "", v if v is not None else 0)
                 if not isinstance(v, float) else (False, "f", round(v, 6)) for v in row)


def _close(a, b, rel, abs_tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_matches(df, data_dir, sql, rel=1e-6, abs_tol=1e-9):
    cols, expected = duck(data_dir, sql)
    assert list(df.columns) == list(cols), (df.columns, cols)
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    exp = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(exp), (len(got), len(exp))
    got.sort(key=_key)
    exp.sort(key=_key)
    for g, e in zip(got, exp):
        for a, b in zip(g, e):
            assert _close(a, b, rel, abs_tol), (g, e)
