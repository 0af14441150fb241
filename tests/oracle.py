"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet files."""

from __future__ import annotations

import math
import os

import duckdb


def duck_rows(root: str, sql: str, tables: list[str] | None = None):
    con = duckdb.connect()
    for f in sorted(os.listdir(root)):
        if f.endswith(".parquet"):
            name = f[: -len(".parquet")]
            if tables is None or name in tables:
                con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(root, f)}')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, res.fetchall()


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return str(v)
        r = round(v, digits)
        return 0.0 if r == 0 else r
    if hasattr(v, "item"):
        return v.item()
    return v


def normalized(rows, digits=6):
    out = [tuple(_norm(v, digits) for v in row) for row in rows]
    return sorted(out, key=lambda t: tuple((x is None, str(type(x)), str(x)) for x in t))


def assert_matches(df, root: str, sql: str, digits: int = 6, rel: float | None = None):
    """Same columns, same bag of rows (doubles compared after rounding)."""
    cols, expected = duck_rows(root, sql)
    assert df.columns == cols, (df.columns, cols)
    got = [tuple(r) for r in df.collect()]
    assert len(got) == len(expected), (len(got), len(expected))
    g, e = normalized(got, digits), normalized(expected, digits)
    if rel is None:
        mismatches = [(a, b) for a, b in zip(g, e) if a != b]
        assert not mismatches, mismatches[:5]
    else:
        for a, b in zip(g, e):
            for x, y in zip(a, b):
                if isinstance(x, float) and isinstance(y, float):
                    assert math.isclose(x, y, rel_tol=rel, abs_tol=rel), (a, b)
                else:
                    assert x == y, (a, b)
