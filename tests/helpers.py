"""Comparison helpers shared by the tests."""

import datetime

import pandas as pd


def _fmt(v):
    if v is None:
        return "<NULL>"
    try:
        if pd.isna(v):
            return "<NULL>"
    except (TypeError, ValueError):
        pass
    if isinstance(v, (pd.Timestamp, datetime.datetime)):
        v = pd.Timestamp(v)
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return str(v.date()) if v == v.normalize() else str(v)
    if isinstance(v, datetime.date):
        return str(v)
    if isinstance(v, float):
        if v == 0:
            return "0"
        if v.is_integer() and abs(v) < 1e15:
            return str(int(v))
        return f"{v:.6g}"
    if hasattr(v, "tolist"):
        return str(v.tolist())
    return str(v)


def normalised(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        df[c] = df[c].astype(object).map(_fmt)
    return df.sort_values(list(df.columns)).reset_index(drop=True)


def _is_float(series: pd.Series) -> bool:
    return any(isinstance(v, float) and not float(v).is_integer() for v in series.dropna())


def assert_same_rows(got: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9):
    """Same multiset of rows; non-integral floats compare within a relative tolerance."""
    assert list(got.columns) == list(expected.columns)
    assert len(got) == len(expected), (len(got), len(expected))
    floats = [c for c in got.columns if _is_float(got[c]) or _is_float(expected[c])]
    keys = [c for c in got.columns if c not in floats]
    ga = got.copy()
    gb = expected.copy()
    for df in (ga, gb):
        for c in keys:
            df[c] = df[c].astype(object).map(_fmt)
        for c in floats:
            df[c] = pd.to_numeric(df[c], errors="coerce")
    order = keys + floats
    ga = ga.sort_values(order, na_position="first").reset_index(drop=True)
    gb = gb.sort_values(order, na_position="first").reset_index(drop=True)
    for c in keys:
        if not ga[c].equals(gb[c]):
            bad = ga[c] != gb[c]
            raise AssertionError(f"column {c} differs:\n{ga[bad].head(10).to_string()}\n{gb[bad].head(10).to_string()}")
    for c in floats:
        x, y = ga[c].to_numpy(dtype=float), gb[c].to_numpy(dtype=float)
        both_nan = pd.isna(x) & pd.isna(y)
        close = abs(x - y) <= rel * (1 + abs(y))
        if not (both_nan | close).all():
            raise AssertionError(f"column {c} differs beyond tolerance:\n{ga[~(both_nan | close)].head(10).to_string()}")
