"""Comparison of a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd


def _null_to_none(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _normalize(pdf: pd.DataFrame) -> pd.DataFrame:
    out = pd.DataFrame(index=range(len(pdf)))
    for name in pdf.columns:
        col = pdf[name].reset_index(drop=True)
        if isinstance(col.dtype, pd.DatetimeTZDtype):
            col = col.dt.tz_convert("UTC").dt.tz_localize(None)
        if pd.api.types.is_datetime64_any_dtype(col):
            col = col.astype("datetime64[us]").astype(object).where(col.notna(), None)
        elif col.dtype == object and col.map(lambda v: hasattr(v, "isoformat")).any():
            col = col.map(lambda v: None if v is None else pd.Timestamp(v).to_pydatetime())
        elif pd.api.types.is_float_dtype(col):
            col = col.astype(object).where(col.notna(), None)
        elif pd.api.types.is_integer_dtype(col) or pd.api.types.is_bool_dtype(col):
            col = col.astype(object).where(col.notna(), None)
        else:
            col = col.astype(object).where(col.notna(), None)
        out[name] = pd.Series([_null_to_none(v) for v in col], dtype=object)
    return out


def _sort_key(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return (0, "")
    if isinstance(v, float):
        return (1, f"{v:.6e}")
    if isinstance(v, (int, np.integer)):
        return (1, f"{int(v):+025d}")
    return (1, str(v))


def same_rows(spark_df, duck_pdf: pd.DataFrame, rel: float = 1e-9) -> tuple[bool, str]:
    """Whether the Spark DataFrame and the pandas frame hold the same multiset of rows."""
    left = spark_df.toPandas()
    if sorted(left.columns) != sorted(duck_pdf.columns):
        return False, f"columns differ: {list(left.columns)} vs {list(duck_pdf.columns)}"
    if len(left) != len(duck_pdf):
        return False, f"row counts differ: {len(left)} vs {len(duck_pdf)}"
    cols = list(left.columns)
    a = _normalize(left[cols])
    b = _normalize(duck_pdf[cols])
    float_cols = [c for c in cols if any(isinstance(v, float) for v in a[c]) or any(isinstance(v, float) for v in b[c])]
    order = [c for c in cols if c not in float_cols] + float_cols
    ra = sorted(a[order].itertuples(index=False, name=None), key=lambda r: [_sort_key(v) for v in r])
    rb = sorted(b[order].itertuples(index=False, name=None), key=lambda r: [_sort_key(v) for v in r])
    for i, (x, y) in enumerate(zip(ra, rb)):
        for name, u, v in zip(order, x, y):
            if u is None or v is None:
                if not (u is None and v is None):
                    return False, f"row {i} column {name}: {u!r} vs {v!r}"
            elif name in float_cols:
                if not math.isclose(float(u), float(v), rel_tol=rel, abs_tol=1e-9):
                    return False, f"row {i} column {name}: {u!r} vs {v!r}"
            elif u != v:
                return False, f"row {i} column {name}: {u!r} vs {v!r}"
    return True, "same"
