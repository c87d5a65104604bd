"""Row-keeping clean-up operators: plausibility masks and survivor filters."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def mask_outside(df: DataFrame, limits: Mapping[str, tuple[float | None, float | None]]) -> DataFrame:
    """Null each named column where it is below ``lo`` or above ``hi`` (strictly); rows stay.

    The limits themselves are kept.  ``None`` leaves a side open.
    """
    exprs = {}
    for col, (lo, hi) in limits.items():
        c = F.col(col)
        bad = F.lit(False)
        if lo is not None:
            bad = bad | (c < F.lit(lo))
        if hi is not None:
            bad = bad | (c > F.lit(hi))
        exprs[col] = F.when(bad, F.lit(None).cast("double")).otherwise(c)
    return df.withColumns(exprs)


def keep_survivors(df: DataFrame, entity: str, period: str, at) -> DataFrame:
    """Keep every row of the entities that have at least one row with ``period == at``."""
    alive = df.where(F.col(period) == F.lit(at)).select(entity).distinct()
    return df.join(alive, entity, "left_semi").select(*df.columns)
