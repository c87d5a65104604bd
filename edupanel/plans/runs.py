"""End-to-end runs: imputation, calibration, the two output presets and table maintenance.

Imputation state lives in a folder named by a fingerprint of the raw inputs and the bounds,
under the session's checkpoint folder.  A run that was stopped resumes from its last saved
round, and a finished run over unchanged inputs is reused instead of repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from edupanel import runtime
from edupanel.operators.mice import MiceResult
from edupanel.plans import calibration as C
from edupanel.plans import decisions as D
from edupanel.plans import imputation as IM
from edupanel.plans import panel as PN
from edupanel.sources.csv import read_written_csv, write_csv
from edupanel.sources.tables import Tables

PANEL_INPUTS = [
    "providers", "student_load", "academic_staff", "success_rate_overall", "success_rate_domestic",
    "success_rate_international", "attrition_rate_overall", "attrition_rate_domestic",
    "attrition_rate_international", "sector_averages",
]
DECISION_INPUTS = ["regulator_decisions", "provider_register"]
# Rounding to 6 places moves an observed value by at most 5e-7; a value exactly halfway (such
# as 0.4765625) moves by exactly that, which floating point renders a hair above 5e-7.
ROUNDING_SLACK = 5e-7 + 1e-12


def _input_paths(spark: SparkSession, base: str, names: list[str]) -> list[str]:
    out = []
    for n in names:
        pq = f"{base.rstrip('/')}/{n}.parquet"
        out.append(pq if runtime.path_exists(spark, pq) else f"{base.rstrip('/')}/{n}.csv")
    return out


def mice_state_dir(spark: SparkSession, base: str, tag: str, bounds, inputs: list[str] = PANEL_INPUTS) -> str:
    fp = runtime.fingerprint(spark, _input_paths(spark, base, inputs), tag, sorted(bounds.items()), IM.MAX_ROUNDS)
    return f"{runtime.checkpoint_root(spark)}/edupanel-mice/{tag}-{fp}"


def saved_panel(spark: SparkSession, base: str) -> DataFrame:
    """The full panel, built once and stored, for jobs that read it several times."""
    return runtime.saved(PN.panel_all(Tables(spark, base)), "panel")


def imputed_panel(spark: SparkSession, base: str, bounds=IM.COMBINED_BOUNDS, tag: str = "combined") -> MiceResult:
    """Impute the full panel with ``bounds``, resuming or reusing saved state for these inputs."""
    t = Tables(spark, base)
    state = mice_state_dir(spark, base, tag, bounds)
    return IM.run_mice(PN.panel_all(t), bounds, state_dir=state, resume=True)


def panel_impute(spark: SparkSession, base: str, bounds=IM.COMBINED_BOUNDS, tag: str = "combined") -> DataFrame:
    return IM.finish(imputed_panel(spark, base, bounds, tag).table)


def impute_bounds_check(spark: SparkSession, base: str, bounds=IM.COMBINED_BOUNDS) -> DataFrame:
    """Per imputed column: gaps filled, gaps left, imputed cells out of bounds, observed cells changed.

    Raises when any of the last three is not zero.
    """
    raw = saved_panel(spark, base)
    imp = panel_impute(spark, base, bounds)
    keys = ["code_year", "primary_bfoe"]
    r = raw.select(*[F.col(k).alias(f"r_{k}") for k in keys], *[F.col(c).alias(f"raw_{c}") for c in PN.IMPUTED])
    i = imp.select(*keys, *[F.col(c).alias(f"imp_{c}") for c in PN.IMPUTED])
    same_row = F.col("code_year").eqNullSafe(F.col("r_code_year")) & F.col("primary_bfoe").eqNullSafe(
        F.col("r_primary_bfoe")
    )
    j = i.join(r, same_row, "inner")
    aggs = []
    for c in PN.IMPUTED:
        lo, hi = bounds[c]
        gap = F.col(f"raw_{c}").isNull()
        v = F.col(f"imp_{c}")
        aggs += [
            F.count_if(gap).alias(f"{c}|imputed_cells"),
            F.count_if(v.isNull()).alias(f"{c}|unfilled"),
            F.count_if(gap & ((v < lo) | (v > hi))).alias(f"{c}|out_of_bounds"),
            F.count_if(~gap & (F.abs(v - F.col(f"raw_{c}")) > ROUNDING_SLACK)).alias(f"{c}|changed_observed"),
        ]
    row = j.agg(*aggs).collect()[0]
    rows = [
        (c, row[f"{c}|imputed_cells"], row[f"{c}|unfilled"], row[f"{c}|out_of_bounds"], row[f"{c}|changed_observed"])
        for c in PN.IMPUTED
    ]
    bad = [x for x in rows if x[2] or x[3] or x[4]]
    if bad:
        raise AssertionError(f"imputation check failed for {[b[0] for b in bad]}: {bad}")
    return spark.createDataFrame(
        rows, "column_name string, imputed_cells bigint, unfilled bigint, out_of_bounds bigint, changed_observed bigint"
    )


def staff_adjust(spark: SparkSession, base: str) -> DataFrame:
    return C.staff_adjust(panel_impute(spark, base))


def calibrate_mean_filled(spark: SparkSession, base: str, sessional_multiplier: float = 1.0) -> DataFrame:
    panel = PN.mean_fill(saved_panel(spark, base))
    return C.staff_adjust(panel, sessional_multiplier=sessional_multiplier)


def calibration_scenarios(spark: SparkSession, base: str) -> DataFrame:
    """Calibrated staffing figures per sector and year for nine pairs of multipliers."""
    return C.scenarios(panel_impute(spark, base))


def imputation_backtest(spark: SparkSession, base: str) -> DataFrame:
    """Errors of imputing the latest year's staffing return from everything else."""
    hidden = IM.hide_latest_year(saved_panel(spark, base))
    state = mice_state_dir(spark, base, "backtest", IM.COMBINED_BOUNDS)
    return IM.backtest(hidden, state_dir=state, resume=True)


def sector_benchmark_gap(spark: SparkSession, base: str) -> DataFrame:
    return C.sector_gaps(PN.mean_fill(saved_panel(spark, base)))


def combined_run(spark: SparkSession, base: str, out: str | None = None, strict: bool = True) -> DataFrame:
    """Survivor panel with decisions -> imputation -> calibration -> one 28-column CSV table.

    With ``strict`` it fails, writing nothing, when a kept decision's title year is not an
    integer; otherwise those decisions are left out and written to a quarantine table.
    """
    t = Tables(spark, base)
    survivors = PN.panel_survivors(t, strict=strict)
    tag = "survivors" if strict else "survivors-lenient"
    if not strict:
        D.year_quarantine(t.regulator_decisions()).write.mode("overwrite").parquet(
            runtime.output_path(spark, "decision_year_quarantine")
        )
    state = mice_state_dir(spark, base, tag, IM.COMBINED_BOUNDS, PANEL_INPUTS + DECISION_INPUTS)
    result = IM.run_mice(survivors, IM.COMBINED_BOUNDS, state_dir=state, resume=True)
    adjusted = C.staff_adjust(IM.finish(result.table), extra=["dec_negative"])
    out = out or runtime.output_path(spark, "combined_run" if strict else "combined_run_lenient")
    write_csv(adjusted, out)
    return adjusted


def split_run(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write the raw panel, the imputed and calibrated panel and the decision counts; return the second."""
    t = Tables(spark, base)
    out = out or runtime.output_path(spark, "split_run")
    raw = PN.panel_all(t)
    raw_path = f"{out}/raw_panel"
    # The raw panel is built once: written as CSV, then read back as the imputation input.
    write_csv(raw, raw_path)
    raw_back = read_written_csv(spark, raw_path, StructType([raw.schema[c] for c in raw.columns]))
    state = mice_state_dir(spark, base, "split", IM.SPLIT_BOUNDS)
    result = IM.run_mice(raw_back, IM.SPLIT_BOUNDS, state_dir=state, resume=True)
    adjusted = C.staff_adjust(IM.finish(result.table))
    write_csv(adjusted, f"{out}/adjusted_panel")
    write_csv(D.decision_counts(t.regulator_decisions(), t.provider_register()), f"{out}/decision_counts")
    return adjusted


def adjusted_split_panel(spark: SparkSession, base: str) -> DataFrame:
    return C.staff_adjust(panel_impute(spark, base, IM.SPLIT_BOUNDS, "split"))


def panel_partitioned_write(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Write the adjusted split panel partitioned by ref_year, overwriting only the years written."""
    target = target or runtime.output_path(spark, "adjusted_panel_by_year")
    adjusted = adjusted_split_panel(spark, base)
    adjusted.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("ref_year").parquet(target)
    written = spark.read.parquet(target).join(adjusted.select("ref_year").distinct(), "ref_year", "left_semi")
    return written.groupBy("ref_year").agg(F.count(F.lit(1)).alias("rows"))
