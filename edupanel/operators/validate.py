"""Row validation on entry: the first failing check names the issue; rows split clean/quarantine."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_issue(checks: Sequence[tuple[str, Column]]) -> Column:
    """Name of the first check whose failure condition is true; null when all pass.

    A failure condition that evaluates to null counts as passing, so conditions should test
    for null explicitly where null is a failure.
    """
    return F.coalesce(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks])


def with_issue(df: DataFrame, checks: Sequence[tuple[str, Column]], name: str = "issue") -> DataFrame:
    return df.withColumn(name, first_issue(checks))


def split_valid(flagged: DataFrame, issue: str = "issue") -> tuple[DataFrame, DataFrame]:
    """(passing rows without the issue column, failing rows with it)."""
    return flagged.where(F.col(issue).isNull()).drop(issue), flagged.where(F.col(issue).isNotNull())


def code_year_mismatch(code_year: str = "code_year", entity: str = "provider_code", period: str = "ref_year") -> Column:
    """True unless ``code_year`` is exactly ``<entity>-<period>`` in decimal."""
    expected = F.concat(F.col(entity).cast("string"), F.lit("-"), F.col(period).cast("string"))
    return ~F.coalesce(F.col(code_year) == expected, F.lit(False))
