"""Compare a Spark result with rows from DuckDB, ignoring row order."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb


def register_views(con: duckdb.DuckDBPyConnection, root: str, names: list[str]) -> None:
    con.execute("SET TimeZone = 'UTC'")
    for name in names:
        con.execute(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM '{root}/{name}.parquet'")


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6) if abs(v) < 1e12 else float(f"{v:.12g}")
    if isinstance(v, Decimal):
        return _norm(float(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def close(a, b, rel=1e-9) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=rel, abs_tol=1e-6):
                return False
        elif x != y:
            return False
    return True


def diff(spark_rows, duck_rows, limit: int = 5) -> str | None:
    """None when equal; otherwise a short description of the difference."""
    s, d = normalise(spark_rows), normalise(duck_rows)
    if len(s) == len(d) and all(close(a, b) for a, b in zip(s, d)):
        return None
    ss, dd = set(s), set(d)
    return (f"spark {len(s)} rows, duckdb {len(d)} rows; only spark: {sorted(ss - dd, key=_key)[:limit]}; "
            f"only duckdb: {sorted(dd - ss, key=_key)[:limit]}")
