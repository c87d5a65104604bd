"""Comparison helpers for Spark results against reference rows."""

from __future__ import annotations

import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(pdf: pd.DataFrame, cols: list[str]) -> list[tuple]:
    pdf = pdf[cols].astype(object).where(pdf[cols].notna(), None)
    return [tuple(_norm(v) for v in r) for r in pdf.itertuples(index=False, name=None)]


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_same_rows(got: pd.DataFrame, exp: pd.DataFrame, *, tol: float = 1e-9, cols=None):
    """Multiset equality of rows, with a relative/absolute tolerance on floats."""
    cols = list(cols or exp.columns)
    assert list(got.columns) == list(exp.columns) or set(cols) <= set(got.columns), (
        f"columns differ: {list(got.columns)} vs {list(exp.columns)}"
    )
    g = sorted(rows_of(got, cols), key=lambda r: _sort_key(tuple(round(v, 6) if isinstance(v, float) else v for v in r)))
    e = sorted(rows_of(exp, cols), key=lambda r: _sort_key(tuple(round(v, 6) if isinstance(v, float) else v for v in r)))
    assert len(g) == len(e), f"row count {len(g)} != {len(e)}"
    for a, b in zip(g, e):
        for c, x, y in zip(cols, a, b):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, f"{c}: {x!r} vs {y!r} in {a} / {b}"
                else:
                    assert math.isclose(x, y, rel_tol=tol, abs_tol=tol), f"{c}: {x!r} vs {y!r} in {a} / {b}"
            else:
                assert x == y, f"{c}: {x!r} vs {y!r} in {a} / {b}"
