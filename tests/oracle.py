"""Compare a Spark result with DuckDB SQL over the same parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["search_log", "search_requests", "request_truth", "history_lines"]


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool)):
        return float(v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) if not isinstance(v, (int, float)) else (1, float(v))
                 for v in row)


def same_rows(a: list[tuple], b: list[tuple], rel: float = 1e-9) -> str | None:
    """None if the two bags of rows are equal (doubles to a relative tolerance), else a message."""
    a = sorted((tuple(_norm(v) for v in r) for r in a), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in b), key=_key)
    if len(a) != len(b):
        return f"row counts differ: {len(a)} vs {len(b)}"
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) or isinstance(v, float):
                if u is None or v is None:
                    if u is not v:
                        return f"{x} vs {y}"
                elif not math.isclose(u, v, rel_tol=rel, abs_tol=1e-9):
                    return f"{x} vs {y}"
            elif u != v:
                return f"{x} vs {y}"
    return None


def compare(df, sql: str, folder: str, rel: float = 1e-9) -> str | None:
    cols, expected = duck(sql, folder)
    got = [tuple(r) for r in df.select(*cols).collect()]
    return same_rows(got, expected, rel)
