"""Numeric expressions: division without infinities, half-even rounding, clipping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_div(a: Column, b: Column) -> Column:
    """``a / b``, null when either side is null or ``b`` is zero (never infinite)."""
    return F.try_divide(a, b)


def round_half_even(c: Column, places: int) -> Column:
    """Round to ``places`` decimals by scaling and rounding half to even.

    This is how NumPy rounds floats; ``-0.0`` is normalised to ``0.0``.
    """
    scale = float(10**places)
    return F.rint(c * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def clip(c: Column, lo: float, hi: float) -> Column:
    return F.least(F.greatest(c, F.lit(float(lo))), F.lit(float(hi)))


def null_outside(c: Column, lo: float | None = None, hi: float | None = None) -> Column:
    """Keep ``c`` only where ``lo <= c <= hi``; values outside become null (row kept)."""
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (c >= F.lit(lo))
    if hi is not None:
        cond = cond & (c <= F.lit(hi))
    return F.when(cond, c)
