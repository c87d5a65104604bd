"""Keyword flags over text columns and weighted flag counts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_true(flag: Column, weight: Column | None = None) -> Column:
    """Number of rows (times ``weight``) where ``flag`` is true; a null flag counts as false."""
    w = F.lit(1).cast("long") if weight is None else weight.cast("long")
    return F.coalesce(F.sum(F.when(flag, w).otherwise(F.lit(0).cast("long"))), F.lit(0).cast("long"))


def count_flags(
    df: DataFrame,
    keys: Sequence[str],
    flags: Mapping[str, Column],
    *,
    weight: str | None = None,
    records: str | None = None,
) -> DataFrame:
    """Per key, the (weighted) number of rows where each flag is true.

    ``weight`` names a column holding how many times each row counts (for example the number
    of register entries it joins to), so duplicated rows need not be materialised.
    """
    w = F.col(weight) if weight else None
    aggs = []
    if records:
        aggs.append(
            (F.sum(w).cast("long") if w is not None else F.count(F.lit(1))).alias(records)
        )
    aggs += [count_true(expr, w).alias(name) for name, expr in flags.items()]
    return df.groupBy(*keys).agg(*aggs)
