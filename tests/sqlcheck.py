"""Compare a Spark result with the same query run by DuckDB over the same Parquet files."""

from __future__ import annotations

import glob
import math
import os

import duckdb


def duck_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, [tuple(r) for r in rel.fetchall()]


def _same(a, b, rel: float = 1e-9, abs_: float = 1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def _row_same(r1, r2) -> bool:
    return len(r1) == len(r2) and all(_same(a, b) for a, b in zip(r1, r2))


def _sort_key(row):
    return tuple((v is None, round(v, 6) if isinstance(v, float) else _sort_key(v) if isinstance(v, list) else v) for v in row)


def compare(df, data_dir: str, sql: str, ordered: bool = False) -> list[str]:
    """Differences between the Spark DataFrame ``df`` and ``sql`` run in DuckDB ('' list = equal)."""
    cols, expected = duck_rows(data_dir, sql)
    got = [tuple(r) for r in df.collect()]
    problems = []
    if list(df.columns) != list(cols):
        problems.append(f"columns {df.columns} != {cols}")
    if len(got) != len(expected):
        problems.append(f"rows {len(got)} != {len(expected)}")
        return problems
    if not ordered:
        got = sorted(got, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    bad = [(g, e) for g, e in zip(got, expected) if not _row_same(g, e)]
    if bad:
        problems.append(f"{len(bad)} rows differ, first: {bad[0]}")
    return problems
