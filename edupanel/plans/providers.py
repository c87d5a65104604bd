"""Provider dimension, sector benchmarks, outcome rates and staffing features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edupanel.functions.numeric import safe_div

# Fill-ins for providers outside the university groupings.
DEFAULT_AFFILIATION = "NUHEP"
DEFAULT_AFFIL_STATUS = "current"

# (table, panel column, rate column, measure, student group) for the six outcome extracts.
RATE_TABLES = [
    ("success_rate_overall", "success_all", "success_rate", "success", "all"),
    ("success_rate_domestic", "success_dom", "success_rate", "success", "domestic"),
    ("success_rate_international", "success_int", "success_rate", "success", "international"),
    ("attrition_rate_overall", "attrition_all", "attrition_rate", "attrition", "all"),
    ("attrition_rate_domestic", "attrition_dom", "attrition_rate", "attrition", "domestic"),
    ("attrition_rate_international", "attrition_int", "attrition_rate", "attrition", "international"),
]

FIRST_PANEL_YEAR_AFTER = 2012


def provider_dimension(providers: DataFrame) -> DataFrame:
    """Providers with a missing affiliation set to NUHEP and a missing status to current."""
    return providers.fillna({"affiliation": DEFAULT_AFFILIATION, "affil_status": DEFAULT_AFFIL_STATUS})


def sector_benchmarks(averages: DataFrame) -> DataFrame:
    return averages


def benchmark_identity_check(averages: DataFrame, rel_tol: float = 1e-6) -> DataFrame:
    """Compare each published salaried ratio with ``ssr_all / (1 - sessional_share)``."""
    implied = safe_div(F.col("ssr_all_type_avg"), F.lit(1.0) - F.col("sessional_prop_type_avg"))
    return (
        averages.select("TEQSA_type", "ref_year", "ssr_salaried_type_avg", implied.alias("implied"))
        .withColumn("residual", F.col("ssr_salaried_type_avg") - F.col("implied"))
        .select(
            "TEQSA_type",
            "ref_year",
            "implied",
            "residual",
            (F.abs("residual") <= F.lit(rel_tol) * F.abs("implied")).alias("ok"),
        )
    )


def performance_rates(rates: dict[str, DataFrame], after_year: int = FIRST_PANEL_YEAR_AFTER) -> DataFrame:
    """Six rates side by side, one row per overall-success row after ``after_year``.

    The other five extracts are left-joined on the exact code_year: only the overall success
    table carries the year, so rows found only elsewhere can never pass the year filter. Spark
    would judge the extracts by their compressed files, which may hold twenty times as much, and
    send whole ones through the driver; they are merged instead.
    """
    overall = rates["success_rate_overall"].where(F.col("ref_year") > after_year).select(
        "provider_code", "ref_year", "code_year", F.col("success_rate").alias("success_all")
    )
    out = overall
    for table, col, rate_col, _, _ in RATE_TABLES[1:]:
        out = out.join(rates[table].select("code_year", F.col(rate_col).alias(col)).hint("merge"), "code_year", "left")
    return out.select(
        "provider_code", "ref_year", "code_year",
        "success_all", "success_dom", "success_int", "attrition_all", "attrition_dom", "attrition_int",
    )


def rates_long(rates: dict[str, DataFrame]) -> DataFrame:
    """All six extracts stacked: code_year, measure, student_group, rate."""
    parts = [
        rates[table].select(
            "code_year",
            F.lit(measure).alias("measure"),
            F.lit(group).alias("student_group"),
            F.col(rate_col).alias("rate"),
        )
        for table, _, rate_col, measure, group in RATE_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


STAFF_COLUMNS = [
    "code_year", "all_fte", "salaried_fte", "senior_fte", "senior_headcount",
    "sessional_fte", "sessional_prop", "senior_prop", "ssr_all",
]


def staff_features(staff: DataFrame, load_totals: DataFrame) -> DataFrame:
    """Staffing ratios per staff row whose code_year has load; ``load_totals`` has code_year, eftsl."""
    s = staff.select(
        "code_year",
        F.col("tab1_academic_FTE").alias("all_fte"),
        F.col("tab2_academic_FTE").alias("salaried_fte"),
        F.col("tab3_senior_FTE").alias("senior_fte"),
        F.col("tab3_senior_headcount_mod").alias("senior_headcount"),
    )
    joined = s.join(load_totals.select("code_year", "eftsl"), "code_year", "inner")
    return staff_ratios(joined).select(*STAFF_COLUMNS)


def staff_ratios(df: DataFrame) -> DataFrame:
    """Add sessional FTE and the three ratios to rows with all/salaried/senior FTE and eftsl."""
    sessional = F.col("all_fte") - F.col("salaried_fte")
    return df.withColumns(
        {
            "sessional_fte": sessional,
            "sessional_prop": safe_div(sessional, F.col("all_fte")),
            "senior_prop": safe_div(F.col("senior_fte"), F.col("all_fte")),
            "ssr_all": safe_div(F.col("eftsl"), F.col("all_fte")),
        }
    )


def staff_fte_by_sector(staff: DataFrame, providers: DataFrame) -> DataFrame:
    joined = staff.join(providers.select("provider_code", "TEQSA_type"), "provider_code", "inner")
    return (
        joined.groupBy("ref_year", "TEQSA_type")
        .agg(
            F.sum("tab1_academic_FTE").alias("all_fte"),
            F.sum("tab2_academic_FTE").alias("salaried_fte"),
            F.countDistinct("provider_code").alias("providers"),
        )
        .select(
            "ref_year", "TEQSA_type", "all_fte", "salaried_fte",
            safe_div(F.col("all_fte") - F.col("salaried_fte"), F.col("all_fte")).alias("sessional_prop"),
            "providers",
        )
    )
