"""The provider-by-year panel and the reports built on it.

``panel_all`` joins, per rate row after 2012: provider attributes, the six rates, staffing
features, load composition (the dominant field rows, postgraduate and international shares)
and the sector benchmarks, then masks implausible staffing values.  Everything keyed by
``code_year`` is joined first so that sort-merge joins share one hash partitioning.  Tables that
grow with the number of providers are always merged: judged by their compressed files, Spark would
broadcast them long after they have become large.  The 20 benchmark rows, and per-code_year
aggregates whose measured shuffle output is small, are broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edupanel.functions import fields
from edupanel.functions import text as T
from edupanel.operators.clean import keep_survivors, mask_outside
from edupanel.operators.composition import mix_columns
from edupanel.plans import decisions as D
from edupanel.plans import load as L
from edupanel.plans import providers as P
from edupanel.sources.tables import Tables

# The 17 numeric panel columns that the imputer fills, in their list order.
IMPUTED = [
    "primary_bfoe_prop", "bfoe_entropy", "bfoe_gini_impurity", "postgrad_prop", "int_prop",
    "sessional_prop_type_avg", "sessional_prop", "senior_prop", "ssr_all_type_avg",
    "ssr_salaried_type_avg", "ssr_all", "success_dom", "success_int", "success_all",
    "attrition_dom", "attrition_int", "attrition_all",
]

PANEL_COLUMNS = [
    "provider_name", "prv", "affiliation", "affil_status", "profit", "type", "ownership",
    "TEQSA_type", "ref_year", "code_year", "success_all", "success_dom", "success_int",
    "attrition_all", "attrition_dom", "attrition_int", "all_fte", "salaried_fte", "senior_fte",
    "senior_headcount", "sessional_fte", "sessional_prop", "senior_prop", "ssr_all",
    "primary_bfoe", "eftsl_sum", "primary_bfoe_prop", "bfoe_entropy", "bfoe_gini_impurity",
    "postgrad_prop", "int_prop", "ssr_all_type_avg", "ssr_salaried_type_avg",
    "sessional_prop_type_avg",
]

# Staffing values treated as implausible and masked before imputation.
MASKS = {"ssr_all": (0.00001, None), "sessional_prop": (0.00001, 0.99999)}

FINAL_YEAR = 2017


def rate_tables(t: Tables) -> dict[str, DataFrame]:
    return {name: t.get(name) for name, *_ in P.RATE_TABLES}


def panel_unmasked(t: Tables) -> DataFrame:
    """The joined panel before masking (see module docstring)."""
    rates = P.performance_rates(rate_tables(t))
    profile = L.load_profile(t.student_load())
    staff = t.academic_staff().select(
        "code_year",
        F.col("tab1_academic_FTE").alias("all_fte"),
        F.col("tab2_academic_FTE").alias("salaried_fte"),
        F.col("tab3_senior_FTE").alias("senior_fte"),
        F.col("tab3_senior_headcount_mod").alias("senior_headcount"),
    )
    x = rates.join(profile, "code_year", "left").join(staff.hint("merge"), "code_year", "left")

    has_load = F.col("rows").isNotNull()
    staff_vals = {
        "all_fte": F.col("all_fte"), "salaried_fte": F.col("salaried_fte"),
        "senior_fte": F.col("senior_fte"), "senior_headcount": F.col("senior_headcount"),
    }
    x = x.withColumns({k: F.when(has_load, v) for k, v in staff_vals.items()})
    x = P.staff_ratios(x)

    mix = mix_columns(fields.CODES, **{k: v for k, v in L.MIX_COLUMNS.items() if k != "category"}, ties="_ties")
    x = x.withColumn("eftsl_sum", mix["eftsl_sum"])
    x = x.withColumns(
        {
            "_ties": mix["_ties"],
            "primary_bfoe_prop": mix["primary_bfoe_prop"],
            "bfoe_entropy": mix["bfoe_entropy"],
            "bfoe_gini_impurity": mix["bfoe_gini_impurity"],
            "postgrad_prop": F.when(F.col("level_rows") > 0, L.postgrad_prop()),
            "int_prop": F.when(F.col("citizenship_rows") > 0, L.int_prop()),
        }
    )
    x = x.withColumn("primary_bfoe", F.explode_outer("_ties"))
    # A code_year without a dominant field has no field-mix row: all its mix values are null.
    matched = F.col("primary_bfoe").isNotNull()
    x = x.withColumns(
        {c: F.when(matched, F.col(c)) for c in ["eftsl_sum", "primary_bfoe_prop", "bfoe_entropy", "bfoe_gini_impurity"]}
    )

    dim = P.provider_dimension(t.providers()).where(F.col("provider_name").isNotNull())
    x = x.join(dim.hint("merge"), "provider_code", "inner")
    bench = P.sector_benchmarks(t.sector_averages())
    x = x.join(bench, ["TEQSA_type", "ref_year"], "left")
    return x.select(*PANEL_COLUMNS)


def apply_masks(df: DataFrame) -> DataFrame:
    return mask_outside(df, MASKS)


def panel_all(t: Tables) -> DataFrame:
    return apply_masks(panel_unmasked(t))


class YearTextError(ValueError):
    """A kept decision names a year that is not an integer, so the strict panel cannot be built."""


def check_decision_years(t: Tables, rules: D.KeywordRules = D.DEFAULT_RULES) -> None:
    bad = D.year_quarantine(t.regulator_decisions(), rules).limit(5).collect()
    if bad:
        shown = ", ".join(f"{r['prv']!r}: {r['year_text']!r}" for r in bad)
        raise YearTextError(f"decision titles end in a non-integer year ({shown}, ...)")


def panel_survivors(
    t: Tables, rules: D.KeywordRules = D.DEFAULT_RULES, final_year: int = FINAL_YEAR, strict: bool = True
) -> DataFrame:
    """Panel with each provider-year's negative flag(s), for providers present in ``final_year``.

    ``strict`` fails on decisions whose title year is not an integer; otherwise such decisions
    are left out (they name no year a panel row could match) and reported by the quarantine job.
    """
    if strict:
        check_decision_years(t, rules)
    keys = D.negative_keys(t.regulator_decisions(), rules).where(T.is_digits(F.col("ref_year"))).select(
        F.col("prv").alias("_prv"), F.col("ref_year").try_cast("int").alias("_year"), "dec_negative"
    )
    panel = panel_unmasked(t)
    joined = panel.join(
        keys, (panel["prv"] == keys["_prv"]) & (panel["ref_year"] == keys["_year"]), "left"
    ).drop("_prv", "_year")
    return apply_masks(keep_survivors(joined, "prv", "ref_year", final_year))


# --- reports over the panel ------------------------------------------------------------------

def missing_counts(panel: DataFrame, columns: list[str] = IMPUTED) -> dict[str, int]:
    """Null count per column, from one aggregate over the panel."""
    row = panel.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns]).collect()[0]
    return {c: int(row[c]) for c in columns}


def visit_order(missing: dict[str, int], columns: list[str] = IMPUTED) -> list[str]:
    """Columns by missing count ascending, ties in list order."""
    return sorted(columns, key=lambda c: (missing[c], columns.index(c)))


def missing_profile(panel: DataFrame, columns: list[str] = IMPUTED) -> DataFrame:
    """Null count per column and the visiting order it implies (fewest first, ties in list order)."""
    missing = missing_counts(panel, columns)
    order = visit_order(missing, columns)
    rows = [(c, missing[c], order.index(c) + 1) for c in columns]
    return panel.sparkSession.createDataFrame(rows, "column_name string, missing bigint, visit_order int")


def column_means(panel: DataFrame, columns: list[str] = IMPUTED) -> dict[str, float | None]:
    row = panel.agg(*[F.avg(c).alias(c) for c in columns]).collect()[0]
    return {c: row[c] for c in columns}


def mean_fill(panel: DataFrame, columns: list[str] = IMPUTED, means: dict | None = None) -> DataFrame:
    """Fill nulls of ``columns`` with the column mean over all rows (one small aggregate)."""
    means = means if means is not None else column_means(panel, columns)
    return panel.withColumns(
        {c: F.coalesce(F.col(c), F.lit(means[c]).cast("double")) for c in columns if means[c] is not None}
    )


def survivor_providers(panel: DataFrame, final_year: int = FINAL_YEAR) -> DataFrame:
    alive = panel.where(F.col("ref_year") == final_year).select("prv").distinct()
    return (
        panel.join(alive, "prv", "left_semi")
        .groupBy("prv")
        .agg(F.countDistinct("ref_year").alias("years"), F.min("ref_year").alias("first_year"))
    )


def mask_counts_by_year(unmasked: DataFrame) -> DataFrame:
    (s_lo, _), (p_lo, p_hi) = MASKS["ssr_all"], MASKS["sessional_prop"]
    return unmasked.groupBy("ref_year").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("ssr_all") < s_lo).alias("ssr_masked"),
        F.count_if(F.col("sessional_prop") < p_lo).alias("sessional_low"),
        F.count_if(F.col("sessional_prop") > p_hi).alias("sessional_high"),
    )


STAFFING_MEANS = ["sessional_prop_type_avg", "sessional_prop", "ssr_all_type_avg", "ssr_salaried_type_avg", "ssr_all"]


def sector_staffing_means(panel: DataFrame) -> DataFrame:
    return (
        panel.where(F.col("TEQSA_type").isNotNull())
        .groupBy("ref_year", "TEQSA_type")
        .agg(*[F.avg(c).alias(c) for c in STAFFING_MEANS])
    )


def approx_ssr_quartiles(panel: DataFrame, accuracy: int = 10_000) -> DataFrame:
    q = F.percentile_approx("ssr_all", [0.25, 0.5, 0.75], accuracy)
    return (
        panel.where(F.col("ssr_all").isNotNull() & F.col("TEQSA_type").isNotNull())
        .groupBy("ref_year", "TEQSA_type")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("ref_year", "TEQSA_type", "n", *[F.col("_q")[i].alias(f"q{i + 1}") for i in range(3)])
    )


# --- source coverage and key integrity --------------------------------------------------------

COVERAGE_SOURCES = [
    ("student_load", "has_load"),
    ("academic_staff", "has_staff"),
    ("success_rate_overall", "has_success_all"),
    ("success_rate_domestic", "has_success_dom"),
    ("success_rate_international", "has_success_int"),
    ("attrition_rate_overall", "has_attrition_all"),
    ("attrition_rate_domestic", "has_attrition_dom"),
    ("attrition_rate_international", "has_attrition_int"),
]


def provider_year_coverage(t: Tables) -> DataFrame:
    tagged = None
    for i, (name, _) in enumerate(COVERAGE_SOURCES):
        part = t.get(name).select("code_year", F.lit(i).alias("_src")).where(F.col("code_year").isNotNull())
        tagged = part if tagged is None else tagged.unionByName(part)
    return tagged.groupBy("code_year").agg(
        *[F.bool_or(F.col("_src") == i).alias(col) for i, (_, col) in enumerate(COVERAGE_SOURCES)]
    )


def orphan_keys(t: Tables) -> DataFrame:
    """Provider references in each source that resolve to no provider of the dimension."""
    prov = t.providers()
    codes = prov.select("provider_code").where(F.col("provider_code").isNotNull()).distinct()
    prvs = prov.select(F.col("prv").alias("key")).where(F.col("key").isNotNull()).distinct()
    parts = []
    for name in ["student_load", "academic_staff", "success_rate_overall"]:
        counted = t.get(name).where(F.col("provider_code").isNotNull()).groupBy("provider_code").agg(
            F.count(F.lit(1)).alias("rows")
        )
        orphans = counted.join(codes, "provider_code", "left_anti")
        parts.append(
            orphans.select(F.lit(name).alias("source"), F.col("provider_code").cast("string").alias("key"), "rows")
        )
    dec_key = T.strip_ws(F.col("ProviderID"))
    dec = (
        t.regulator_decisions().select(dec_key.alias("key"))
        .where(F.col("key").isNotNull() & (F.col("key") != ""))
        .groupBy("key").agg(F.count(F.lit(1)).alias("rows"))
    )
    reg = (
        t.provider_register().select(F.col("ProviderID").alias("key"))
        .where(F.col("key").isNotNull())
        .groupBy("key").agg(F.count(F.lit(1)).alias("rows"))
    )
    for name, df in [("regulator_decisions", dec), ("provider_register", reg)]:
        parts.append(df.join(prvs, "key", "left_anti").select(F.lit(name).alias("source"), "key", "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
