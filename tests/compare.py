"""Row-set comparison of a Spark result with a DuckDB result, with a float tolerance."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = ("link_lines", "page_titles", "weather_obs", "small_graphs", "line_crawls", "mirror_lines")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the data folder's tables registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return ("m", tuple(sorted((_norm(k), _norm(x)) for k, x in v.items())))
    if isinstance(v, datetime.datetime):
        return ("t", v.replace(tzinfo=None))
    return ("v", v)


def _sort_key(row):
    def k(v):
        tag, x = v
        if tag == "f":
            return ("f", round(x, 6) if not math.isnan(x) else "nan")
        if tag == "l" or tag == "m":
            return (tag, tuple(k(y) if isinstance(y, tuple) and len(y) == 2 and isinstance(y[0], str) else repr(y) for y in x))
        return (tag, "" if x is None else repr(x))
    return tuple(k(v) for v in row)


def _close(a, b, rel: float, abs_tol: float) -> bool:
    ta, xa = a
    tb, xb = b
    if ta == "f" or tb == "f":
        if xa is None or xb is None:
            return xa is None and xb is None
        xa, xb = float(xa), float(xb)
        if math.isnan(xa) or math.isnan(xb):
            return math.isnan(xa) and math.isnan(xb)
        return math.isclose(xa, xb, rel_tol=rel, abs_tol=abs_tol)
    if ta in ("l", "m") and tb in ("l", "m"):
        return len(xa) == len(xb) and all(_close(p, q, rel, abs_tol) for p, q in zip(xa, xb))
    return xa == xb


def compare(spark_rows, duck_rows, rel: float = 1e-9, abs_tol: float = 1e-12) -> str | None:
    """``None`` when both row multisets agree, else a short description of the first difference."""
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_sort_key)
    b = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_sort_key)
    if len(a) != len(b):
        return f"row counts differ: spark {len(a)}, duckdb {len(b)}"
    for i, (ra, rb) in enumerate(zip(a, b)):
        if len(ra) != len(rb) or not all(_close(x, y, rel, abs_tol) for x, y in zip(ra, rb)):
            return f"row {i} differs: spark {ra} duckdb {rb}"
    return None
