"""Row-set comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def _norm(value):
    if hasattr(value, "asDict"):
        value = value.asDict(recursive=True)
    if isinstance(value, pd.Timestamp):
        value = value.to_pydatetime()
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return value
    if hasattr(value, "item") and not isinstance(value, (list, dict, str, bytes)):
        try:
            return _norm(value.item())
        except (AttributeError, ValueError):
            pass
    if isinstance(value, dict):
        return tuple((k, _norm(v)) for k, v in value.items())
    if isinstance(value, (list, tuple)) or hasattr(value, "tolist"):
        seq = value.tolist() if hasattr(value, "tolist") else value
        return tuple(_norm(v) for v in seq)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def _sort_key(row):
    return tuple((v is None, repr(type(v).__name__) if v is None else str(v)) for v in row)


def rows_of_spark(df) -> list[tuple]:
    out = []
    for row in df.collect():
        out.append(tuple(_norm(row[i].asDict(recursive=True) if hasattr(row[i], "asDict") else row[i])
                         for i in range(len(row))))
    return out


def rows_of_duck(con, sql: str) -> list[tuple]:
    cur = con.execute(sql)
    return [tuple(_norm(v) for v in row) for row in cur.fetchall()]


def same_rows(left: list[tuple], right: list[tuple], ordered: bool = False, rel: float = 1e-9) -> str | None:
    """None when the two row lists match (as multisets unless ordered), else a message."""
    if len(left) != len(right):
        return f"row counts differ: {len(left)} vs {len(right)}"
    a = left if ordered else sorted(left, key=_sort_key)
    b = right if ordered else sorted(right, key=_sort_key)
    for i, (x, y) in enumerate(zip(a, b)):
        if len(x) != len(y):
            return f"row {i} widths differ: {x} vs {y}"
        for u, v in zip(x, y):
            if isinstance(u, float) or isinstance(v, float):
                if u is None or v is None:
                    if u is not v:
                        return f"row {i}: {x} vs {y}"
                elif not math.isclose(float(u), float(v), rel_tol=rel, abs_tol=1e-12):
                    return f"row {i}: {x} vs {y}"
            elif u != v:
                return f"row {i}: {x} vs {y}"
    return None
