"""Comparing a Spark result with the rows of a DuckDB reference query.

Both sides are reduced to multisets of canonical rows: maps become sorted
item tuples, lists become tuples, timestamps become naive UTC values and
doubles are compared to 9 significant digits (NaN equal to NaN).
"""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd


class Rows:
    """Column names and rows (tuples) of a query result."""

    def __init__(self, columns, rows):
        self.columns = list(columns)
        self.rows = [tuple(r) for r in rows]

    def __len__(self):
        return len(self.rows)


def duck_frame(data_dir: str, sql: str) -> Rows:
    """Run ``sql`` in DuckDB with every table of ``data_dir`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(Path(data_dir).glob("*.parquet")):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return Rows(columns, cur.fetchall())


def spark_frame(df) -> Rows:
    """Collect a Spark DataFrame."""
    return Rows(df.columns, df.collect())


def _canon(v, digits=9):
    if v is None:
        return None
    if isinstance(v, float) or isinstance(v, np.floating):
        f = float(v)
        if math.isnan(f):
            return "NaN"
        if math.isinf(f):
            return "inf" if f > 0 else "-inf"
        return float(f"{f:.{digits}g}") + 0.0
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, np.integer)):
        return int(v)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "asDict"):
        return tuple(_canon(x, digits) for x in v)
    if isinstance(v, dict):
        if set(v) == {"key", "value"} and isinstance(v["key"], (list, np.ndarray)):
            v = dict(zip(v["key"], v["value"]))
        return tuple(sorted((str(k), _canon(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_canon(x, digits) for x in v)
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def canonical_rows(frame: Rows) -> Counter:
    return Counter(tuple(_canon(x) for x in row) for row in frame.rows)


def _nearly_equal(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(map(_nearly_equal, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9)
    return a == b


def _left_over(frame: Rows, excess: Counter) -> list:
    """The rows behind ``excess``, with all digits."""
    excess, found = Counter(excess), []
    for row in frame.rows:
        rounded = tuple(_canon(x) for x in row)
        if excess[rounded] > 0:
            excess[rounded] -= 1
            found.append(tuple(_canon(x, 17) for x in row))
    return sorted(found, key=_by_keys)


def _by_keys(row):
    """Sorts rows by what is no number with a fraction, then by these."""
    return repr([x for x in row if not isinstance(x, float)]), repr([x for x in row if isinstance(x, float)])


def diff_frames(got: Rows, want: Rows) -> str:
    """Empty when both hold the same columns and the same multiset of rows,
    else a short description of the difference.  Doubles that lie on both
    sides of a rounding border count as equal."""
    if got.columns != want.columns:
        return f"columns differ: {got.columns} vs {want.columns}"
    a, b = canonical_rows(got), canonical_rows(want)
    extra, missing = a - b, b - a
    left, right = (_left_over(*x) for x in ((got, extra), (want, missing)))
    if len(left) == len(right) and all(map(_nearly_equal, left, right)):
        return ""
    return (
        f"{sum(extra.values())} rows only in the result, e.g. {sorted(extra, key=repr)[:2]}; "
        f"{sum(missing.values())} rows only in the reference, e.g. {sorted(missing, key=repr)[:2]}"
    )
