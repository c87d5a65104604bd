"""Runnable jobs: each takes ``(spark, base)``, reads the raw tables under ``base`` and
returns its result as a DataFrame.  Jobs that must leave tables behind write them under the
session's output folder (see :mod:`edupanel.runtime`)."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from edupanel import runtime

from edupanel.plans import decisions as D
from edupanel.plans import load as L
from edupanel.plans import outcomes as O
from edupanel.plans import panel as PN
from edupanel.plans import providers as P
from edupanel.plans import quality as Q
from edupanel.plans import runs as R
from edupanel.plans import imputation as IM
from edupanel.operators.mice import trace_frame
from edupanel.operators.merge import read_partitions
from edupanel.sources.csv import read_csv, read_written_csv, write_csv
from edupanel.sources.schemas import SCHEMAS
from edupanel.streaming import jobs as S
from edupanel.sources.tables import Tables


# --- student load ---------------------------------------------------------------------------

def load_facts(spark: SparkSession, base: str) -> DataFrame:
    return L.load_facts(Tables(spark, base).student_load())


def load_totals(spark: SparkSession, base: str) -> DataFrame:
    return L.load_totals(Tables(spark, base).student_load())


def course_level_totals(spark: SparkSession, base: str) -> DataFrame:
    return L.level_totals(Tables(spark, base).student_load(), "Course_level")


def citizenship_totals(spark: SparkSession, base: str) -> DataFrame:
    return L.level_totals(Tables(spark, base).student_load(), "citizenship")


def postgrad_share(spark: SparkSession, base: str) -> DataFrame:
    return L.postgrad_share(Tables(spark, base).student_load())


def international_share(spark: SparkSession, base: str) -> DataFrame:
    return L.international_share(Tables(spark, base).student_load())


def field_load_wide(spark: SparkSession, base: str) -> DataFrame:
    return L.field_load_wide(Tables(spark, base).student_load())


def field_load_long(spark: SparkSession, base: str) -> DataFrame:
    return L.field_load_long(Tables(spark, base).student_load())


def field_shares(spark: SparkSession, base: str) -> DataFrame:
    return L.field_shares(Tables(spark, base).student_load())


def field_mix(spark: SparkSession, base: str) -> DataFrame:
    return L.field_mix(Tables(spark, base).student_load())


def field_mix_first_tie(spark: SparkSession, base: str) -> DataFrame:
    return L.field_mix(Tables(spark, base).student_load(), ties="first")


def field_dominance_counts(spark: SparkSession, base: str) -> DataFrame:
    return L.field_dominance_counts(Tables(spark, base).student_load())


def load_by_sector_field(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return L.load_by_sector_field(t.student_load(), t.providers())


def international_share_by_sector(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return L.international_share_by_sector(t.student_load(), t.providers())


# --- providers, benchmarks, rates, staff ------------------------------------------------------



def provider_dimension(spark: SparkSession, base: str) -> DataFrame:
    return P.provider_dimension(Tables(spark, base).providers())


def sector_benchmarks(spark: SparkSession, base: str) -> DataFrame:
    return P.sector_benchmarks(Tables(spark, base).sector_averages())


def benchmark_identity_check(spark: SparkSession, base: str) -> DataFrame:
    return P.benchmark_identity_check(Tables(spark, base).sector_averages())


def performance_rates(spark: SparkSession, base: str) -> DataFrame:
    return P.performance_rates(PN.rate_tables(Tables(spark, base)))


def rates_long(spark: SparkSession, base: str) -> DataFrame:
    return P.rates_long(PN.rate_tables(Tables(spark, base)))


def staff_features(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return P.staff_features(t.academic_staff(), L.load_totals(t.student_load()))


def staff_fte_by_sector(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return P.staff_fte_by_sector(t.academic_staff(), t.providers())


# --- regulator decisions ----------------------------------------------------------------------

def decision_title_parts(spark: SparkSession, base: str) -> DataFrame:
    return D.title_parts(Tables(spark, base).regulator_decisions())


def decision_flags(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return D.decision_flags(t.regulator_decisions(), t.provider_register())


def decision_flags_symmetric(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return D.decision_flags(t.regulator_decisions(), t.provider_register(), D.SYMMETRIC_RULES)


def decision_negative_keys(spark: SparkSession, base: str) -> DataFrame:
    return D.negative_keys(Tables(spark, base).regulator_decisions())


def decision_counts_collapsed(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return D.collapsed_counts(t.regulator_decisions(), t.provider_register())


def decision_flag_totals_by_year(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return D.flag_totals_by_year(t.regulator_decisions(), t.provider_register())


def decision_summary_by_sector(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return D.summary_by_sector(t.regulator_decisions(), t.provider_register(), t.providers())


def register_duplicates(spark: SparkSession, base: str) -> DataFrame:
    return D.register_duplicates(Tables(spark, base).provider_register())


def approx_decision_providers(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return D.approx_decision_providers(D.decision_counts(t.regulator_decisions(), t.provider_register()))


# --- panel and reports ------------------------------------------------------------------------

def panel_survivors(spark: SparkSession, base: str) -> DataFrame:
    return PN.panel_survivors(Tables(spark, base))


def panel_survivors_lenient(spark: SparkSession, base: str) -> DataFrame:
    """The survivor panel, leaving out decisions whose title year is not an integer."""
    return PN.panel_survivors(Tables(spark, base), strict=False)


def panel_missing_profile(spark: SparkSession, base: str) -> DataFrame:
    return PN.missing_profile(PN.panel_all(Tables(spark, base)))


def panel_mean_fill(spark: SparkSession, base: str) -> DataFrame:
    return PN.mean_fill(R.saved_panel(spark, base))


def survivor_providers(spark: SparkSession, base: str) -> DataFrame:
    return PN.survivor_providers(R.saved_panel(spark, base))


def mask_counts_by_year(spark: SparkSession, base: str) -> DataFrame:
    return PN.mask_counts_by_year(PN.panel_unmasked(Tables(spark, base)))


def sector_staffing_means(spark: SparkSession, base: str) -> DataFrame:
    return PN.sector_staffing_means(PN.panel_all(Tables(spark, base)))


def approx_ssr_quartiles(spark: SparkSession, base: str) -> DataFrame:
    return PN.approx_ssr_quartiles(PN.panel_all(Tables(spark, base)))


def provider_year_coverage(spark: SparkSession, base: str) -> DataFrame:
    return PN.provider_year_coverage(Tables(spark, base))


def orphan_keys(spark: SparkSession, base: str) -> DataFrame:
    return PN.orphan_keys(Tables(spark, base))


def _write_and_read_csv(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as headed CSV under the output folder and return the table read back."""
    path = runtime.output_path(spark, name)
    write_csv(df, path)
    return read_written_csv(spark, path, df.schema)


def panel_all(spark: SparkSession, base: str) -> DataFrame:
    """The raw panel, written as headed CSV (nulls as empty fields) and returned."""
    return _write_and_read_csv(spark, PN.panel_all(Tables(spark, base)), "raw_panel")


def decision_counts(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return _write_and_read_csv(spark, D.decision_counts(t.regulator_decisions(), t.provider_register()), "decision_counts")


def decision_year_quarantine(spark: SparkSession, base: str) -> DataFrame:
    bad = D.year_quarantine(Tables(spark, base).regulator_decisions())
    path = runtime.output_path(spark, "decision_year_quarantine")
    bad.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# --- entry checks -----------------------------------------------------------------------------

def _quarantined(spark: SparkSession, flagged: DataFrame, name: str, columns: list[str]) -> DataFrame:
    path = runtime.output_path(spark, name)
    Q.write_split(flagged, path)
    schema = StructType([*flagged.schema.fields, StructField("status", StringType())])
    return spark.read.schema(schema).parquet(path).where(F.col("status") == "quarantine").select(*columns)


def load_validation(spark: SparkSession, base: str) -> DataFrame:
    flagged = Q.load_checks(Tables(spark, base).student_load())
    return _quarantined(spark, flagged, "student_load_checked", flagged.columns)


def staff_validation(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    flagged = Q.staff_checks(t.academic_staff(), t.providers())
    return _quarantined(spark, flagged, "academic_staff_checked", ["code_year", "provider_code", "ref_year", "issue"])


def rates_validation(spark: SparkSession, base: str) -> DataFrame:
    flagged = Q.rate_checks(Tables(spark, base))
    path = runtime.output_path(spark, "rates_quarantine")
    # One quarantine table per source: the failing rows, partitioned by source.
    flagged.where(F.col("issue").isNotNull()).write.mode("overwrite").partitionBy("source").parquet(path)
    schema = flagged.select("source", "code_year", "rate", "issue").schema
    return spark.read.schema(schema).parquet(path).select(schema.names)


# --- imputation, calibration and runs ------------------------------------------------------------

def panel_impute(spark: SparkSession, base: str) -> DataFrame:
    return R.panel_impute(spark, base)


def panel_impute_split(spark: SparkSession, base: str) -> DataFrame:
    return R.panel_impute(spark, base, IM.SPLIT_BOUNDS, "split")


def panel_impute_resume(spark: SparkSession, base: str) -> DataFrame:
    """Same as panel_impute; its saved rounds let a stopped run continue where it ended."""
    return R.panel_impute(spark, base)


def mice_convergence_trace(spark: SparkSession, base: str) -> DataFrame:
    return trace_frame(spark, R.imputed_panel(spark, base))


def mice_final_models(spark: SparkSession, base: str) -> DataFrame:
    return IM.models_frame(R.imputed_panel(spark, base))


def _one_column(spark: SparkSession, base: str):
    return IM.one_column_fit(R.saved_panel(spark, base), "ssr_all")


def impute_one_column(spark: SparkSession, base: str) -> DataFrame:
    return _one_column(spark, base)[1]


def bayesian_ridge_fit(spark: SparkSession, base: str) -> DataFrame:
    fit = _one_column(spark, base)[0]
    rows = [(f, float(w)) for f, w in zip(fit.features, fit.coef)]
    rows += [("intercept", fit.intercept), ("noise_precision", fit.alpha), ("weight_precision", fit.lambda_)]
    return spark.createDataFrame(rows, "term string, value double")


def impute_bounds_check(spark: SparkSession, base: str) -> DataFrame:
    return R.impute_bounds_check(spark, base)


def sector_benchmark_gap(spark: SparkSession, base: str) -> DataFrame:
    return R.sector_benchmark_gap(spark, base)


def staff_adjust(spark: SparkSession, base: str) -> DataFrame:
    return R.staff_adjust(spark, base)


def calibrate_mean_filled(spark: SparkSession, base: str) -> DataFrame:
    return R.calibrate_mean_filled(spark, base)


def staff_adjust_multiplier(spark: SparkSession, base: str) -> DataFrame:
    return R.calibrate_mean_filled(spark, base, sessional_multiplier=2.0)


def calibration_scenarios(spark: SparkSession, base: str) -> DataFrame:
    return R.calibration_scenarios(spark, base)


def imputation_backtest(spark: SparkSession, base: str) -> DataFrame:
    return R.imputation_backtest(spark, base)


# --- providers and their outcomes -----------------------------------------------------------------

def provider_scorecard(spark: SparkSession, base: str) -> DataFrame:
    return O.scorecard(R.saved_panel(spark, base))


def decision_followup(spark: SparkSession, base: str) -> DataFrame:
    return O.decision_followup(R.saved_panel(spark, base), decision_negative_keys(spark, base))


def staffing_outcome_model(spark: SparkSession, base: str) -> DataFrame:
    return O.outcome_model(R.saved_panel(spark, base))


# --- end-to-end runs ------------------------------------------------------------------------------

def combined_run(spark: SparkSession, base: str) -> DataFrame:
    return R.combined_run(spark, base)


def combined_run_lenient(spark: SparkSession, base: str) -> DataFrame:
    """The single-output run on the lenient survivor panel (bad decision years quarantined)."""
    return R.combined_run(spark, base, strict=False)


def split_run(spark: SparkSession, base: str) -> DataFrame:
    return R.split_run(spark, base)


def panel_partitioned_write(spark: SparkSession, base: str) -> DataFrame:
    return R.panel_partitioned_write(spark, base)


# --- approximate summaries ------------------------------------------------------------------------

def approx_field_load_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return L.approx_field_load_quantiles(Tables(spark, base).student_load())


def approx_provider_count_by_field(spark: SparkSession, base: str) -> DataFrame:
    return L.approx_provider_count_by_field(Tables(spark, base).student_load())


# --- streams and merges ---------------------------------------------------------------------------

def _state_folder(spark: SparkSession, base: str, name: str, inputs: list[str]) -> str:
    paths = R._input_paths(spark, base, inputs)
    return f"{runtime.checkpoint_root(spark)}/edupanel-streams/{name}-{runtime.fingerprint(spark, paths, name)}"


def _stream_folder(spark: SparkSession, base: str, name: str, arriving: str, fixed: list[str]) -> str:
    """State of a stream over the files of table ``arriving``; it stays the same when files are added.

    A change of a ``fixed`` table starts the stream anew, and so does a new version of an
    arriving table that is one single file.
    """
    source = f"{base.rstrip('/')}/{arriving}.parquet"
    if not runtime.is_dir(spark, source):
        fixed = [arriving, *fixed]
    return _state_folder(spark, base, f"{name}-{hashlib.sha256(source.encode()).hexdigest()[:16]}", fixed)


def decision_counts_stream(spark: SparkSession, base: str) -> DataFrame:
    folder = _stream_folder(spark, base, "decision_counts", "regulator_decisions", ["provider_register"])
    register = Tables(spark, base).provider_register()
    return S.run_decision_counts_stream(spark, base, register, f"{folder}/checkpoint", f"{folder}/result")


def decision_flags_stream(spark: SparkSession, base: str) -> DataFrame:
    folder = _stream_folder(spark, base, "decision_flags", "regulator_decisions", ["provider_register"])
    register = Tables(spark, base).provider_register()
    return S.run_decision_flags_stream(spark, base, register, f"{folder}/checkpoint", f"{folder}/result")


def load_stream_totals(spark: SparkSession, base: str) -> DataFrame:
    folder = _stream_folder(spark, base, "load_totals", "student_load", [])
    return S.run_load_totals_stream(spark, base, f"{folder}/checkpoint", f"{folder}/result")


def decision_counts_merge(spark: SparkSession, base: str) -> DataFrame:
    """Merge the decisions, delivered by publication year, into a count table."""
    t = Tables(spark, base)
    target = _state_folder(spark, base, "decision_counts_by_delivery", R.DECISION_INPUTS)
    decisions = t.regulator_decisions()
    for delivery_id, delivery in D.deliveries_by_publication_year(decisions, f"{target}-deliveries"):
        S.merge_decision_delivery(delivery, t.provider_register(), target, delivery_id)
    return S.merged_decision_counts(spark, target)


def panel_year_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Upsert the panel into a table one reference year at a time."""
    target = _state_folder(spark, base, "panel_upserted", R.PANEL_INPUTS)
    panel = R.saved_panel(spark, base)
    for row in panel.select("ref_year").distinct().collect():
        S.upsert_panel_delivery(panel.where(F.col("ref_year") == row["ref_year"]), target)
    return read_partitions(spark, target, panel.schema)


# --- CSV exchange ---------------------------------------------------------------------------------

def csv_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Write the decision records as headed CSV and read them back by their declared schema.

    The records carry free text with commas, quotes, line breaks and surrounding white space,
    so an exact round trip shows the CSV sink and reader preserve every value and null.
    """
    decisions = Tables(spark, base).regulator_decisions()
    path = runtime.output_path(spark, "regulator_decisions_csv")
    write_csv(decisions, path)
    return read_csv(spark, path, SCHEMAS["regulator_decisions"], multiline=True, missing_tokens=[])
