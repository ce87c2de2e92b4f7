"""Helpers to compare result rows from Spark and DuckDB."""

from __future__ import annotations

import decimal
import math

import duckdb

from emporium.sources.tables import TABLE_NAMES


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the nine tables of ``folder`` as views."""
    con = duckdb.connect()
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def rows(records) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in records), key=_key)


def same_rows(left, right, rel: float = 1e-9) -> tuple[bool, str]:
    """Bag equality of two row lists, doubles compared with a relative tolerance."""
    a, b = rows(left), rows(right)
    if len(a) != len(b):
        return False, f"{len(a)} rows against {len(b)}"
    for x, y in zip(a, b):
        if len(x) != len(y):
            return False, f"{x} against {y}"
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, (int, float)):
                if not math.isclose(u, v, rel_tol=rel, abs_tol=rel):
                    return False, f"{x} against {y}"
            elif u != v:
                return False, f"{x} against {y}"
    return True, ""
