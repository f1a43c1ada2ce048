"""Frame comparison for Spark results against DuckDB statements or hand-worked rows."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import pandas as pd


def normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = pd.DataFrame(index=range(len(df)))
    for c in df.columns:
        s = df[c].reset_index(drop=True)
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            s = s.dt.tz_convert("UTC").dt.tz_localize(None)
        if pd.api.types.is_datetime64_any_dtype(s):
            s = s.astype("datetime64[us]")
            s = s.map(lambda v: None if pd.isna(v) else v.isoformat())
        elif s.dtype == object:
            s = s.map(_plain)
        out[c] = s.astype(object).where(s.notna(), None)
    return out


def _plain(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat() if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day).isoformat()
    return v


def _same(a, b, rel=1e-9, abs_=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and math.isnan(a):
        return isinstance(b, float) and math.isnan(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def _key(row):
    return tuple((v is None, str(round(v, 4)) if isinstance(v, float) else str(v)) for v in row)


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, ordered: bool = False, abs_tol: float = 1e-6):
    a, e = normalise(actual), normalise(expected)
    assert list(a.columns) == list(e.columns), (list(a.columns), list(e.columns))
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    arows = [tuple(r) for r in a.itertuples(index=False)]
    erows = [tuple(r) for r in e.itertuples(index=False)]
    if not ordered:
        arows.sort(key=_key)
        erows.sort(key=_key)
    for i, (ra, re_) in enumerate(zip(arows, erows)):
        for c, va, ve in zip(a.columns, ra, re_):
            assert _same(va, ve, abs_=abs_tol), f"row {i} column {c}: {va!r} != {ve!r}\n{ra}\n{re_}"
