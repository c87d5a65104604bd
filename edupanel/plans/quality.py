"""Entry checks of the load, staff and rate extracts.

Each check writes the passing rows to a clean table and the failing rows, with the first
failing check as ``issue``, to a quarantine table; the two add up to the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edupanel.functions import fields
from edupanel.operators.validate import code_year_mismatch, with_issue
from edupanel.plans.providers import RATE_TABLES
from edupanel.sources.tables import Tables

RATE_RANGE = (0.0, 100.0)


def load_checks(load: DataFrame) -> DataFrame:
    v = F.col("EFTSL")
    return with_issue(
        load,
        [
            ("bad_code_year", code_year_mismatch()),
            ("null_eftsl", v.isNull()),
            ("negative_eftsl", v < 0),
            ("unknown_field", F.col("primary_BFOE").isNull() | ~F.col("primary_BFOE").isin(fields.LABELS)),
            ("null_citizenship", F.col("citizenship").isNull()),
        ],
    )


def staff_checks(staff: DataFrame, providers: DataFrame) -> DataFrame:
    codes = providers.select("provider_code").where(F.col("provider_code").isNotNull()).distinct().withColumn(
        "_known", F.lit(True)
    )
    known = staff.join(codes, "provider_code", "left")
    all_fte, sal = F.col("tab1_academic_FTE"), F.col("tab2_academic_FTE")
    flagged = with_issue(
        known,
        [
            ("bad_code_year", code_year_mismatch()),
            ("nonpositive_all_fte", all_fte.isNull() | (all_fte <= 0)),
            ("salaried_out_of_range", sal.isNull() | (sal < 0) | (sal > all_fte)),
            ("unknown_provider", F.col("_known").isNull()),
        ],
    )
    return flagged.drop("_known").select(*staff.columns, "issue")


def rate_checks(t: Tables) -> DataFrame:
    load_years = t.student_load().select("code_year").where(F.col("code_year").isNotNull()).distinct().withColumn(
        "_has_load", F.lit(True)
    )
    parts = []
    for table, _, rate_col, _, _ in RATE_TABLES:
        r = t.get(table).select(F.lit(table).alias("source"), "code_year", F.col(rate_col).alias("rate"))
        parts.append(r)
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    joined = stacked.join(load_years, "code_year", "left")
    lo, hi = RATE_RANGE
    flagged = with_issue(
        joined,
        [
            ("null_rate", F.col("rate").isNull()),
            ("out_of_range", (F.col("rate") < lo) | (F.col("rate") > hi)),
            ("no_load", F.col("_has_load").isNull()),
        ],
    )
    return flagged.select("source", "code_year", "rate", "issue")


def write_split(flagged: DataFrame, path: str) -> tuple[str, str]:
    """Write passing and failing rows as the ``status=clean`` and ``status=quarantine`` partitions
    of ``path``; returns the two folders.

    Each is written by itself, as rows arrive: a write of both at once would sort every task's rows
    by status, in memory that grows with them. The issue is null for passing rows.
    """
    folders = f"{path}/status=clean", f"{path}/status=quarantine"
    for folder, rows in zip(folders, (F.col("issue").isNull(), F.col("issue").isNotNull())):
        flagged.where(rows).write.mode("overwrite").parquet(folder)
    return folders
