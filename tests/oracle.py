"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb


def duck(data_dir: str):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return "<null>"
    if isinstance(v, bool):
        return str(v)
    if isinstance(v, (float, int)):
        v = float(v)
        if math.isnan(v):
            return "nan"
        if abs(v) < 1e-9:
            return "0"
        return f"{v:.9g}"
    return str(v)


def rows_of(columns, records):
    return sorted(tuple(_norm(r[c]) for c in columns) for r in records)


def compare(df, sql: str, data_dir: str):
    """Assert equal row multisets (columns by name, numbers to 9 significant digits)."""
    got = [r.asDict() for r in df.collect()]
    cols = df.columns
    con = duck(data_dir)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    want = [dict(zip(names, r)) for r in res.fetchall()]
    missing = [c for c in cols if c not in names]
    assert not missing, f"oracle lacks columns {missing}"
    a, b = rows_of(cols, got), rows_of(cols, want)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    diff = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diff, f"{len(diff)} rows differ, first: {diff[:3]}"
