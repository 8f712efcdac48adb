"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for file in os.listdir(data_dir):
        name, kind = os.path.splitext(file)
        if kind == ".parquet":
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(data_dir, file)}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (list, tuple)):
        return v.item()
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, bool):
            out.append((1, str(v)))
        elif isinstance(v, (int, float)):
            out.append((2, round(float(v), 6)))
        else:
            out.append((3, str(v)))
    return out


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(spark_rows: list[tuple], expected_rows: list[tuple], rel: float = 1e-9, abs_: float = 1e-9):
    left = sorted([tuple(_norm(v) for v in r) for r in spark_rows], key=_key)
    right = sorted([tuple(_norm(v) for v in r) for r in expected_rows], key=_key)
    assert len(left) == len(right), f"row count {len(left)} != {len(right)}"
    for i, (a, b) in enumerate(zip(left, right)):
        assert len(a) == len(b), f"row {i}: width {len(a)} != {len(b)}"
        for j, (x, y) in enumerate(zip(a, b)):
            assert _close(x, y, rel, abs_), f"row {i} col {j}: {x!r} != {y!r}\nspark={a}\nduck ={b}"


def compare(df, sql: str, data_dir: str, rel: float = 1e-9, abs_: float = 1e-9):
    names, rows = duckdb_rows(sql, data_dir)
    assert [c.lower() for c in df.columns] == [n.lower() for n in names], f"{df.columns} != {names}"
    assert_same_rows([tuple(r) for r in df.collect()], rows, rel, abs_)
