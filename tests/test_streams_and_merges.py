"""Incremental jobs equal their batch versions across batch splits, restarts and repeats."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from edupanel import jobs, runtime
from edupanel.operators.merge import read_partitions
from edupanel.plans import decisions as D
from edupanel.plans import load as L
from edupanel.sources.tables import Tables
from edupanel.streaming import jobs as S

from helpers import assert_same_rows


def split_copy(src_base: str, name: str, parts: int) -> str:
    """Copy one table into ``parts`` files of a fresh folder, in row order (arrival order)."""
    dest = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table = pq.read_table(os.path.join(src_base, f"{name}.parquet"))
    folder = os.path.join(dest, f"{name}.parquet")
    os.makedirs(folder)
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"part-{i:03d}.parquet"))
    for other in ["provider_register"]:
        src = os.path.join(src_base, f"{other}.parquet")
        os.symlink(src, os.path.join(dest, f"{other}.parquet"))
    return dest


def test_decision_counts_stream_survives_restart(spark, small_dir):
    base = split_copy(small_dir, "regulator_decisions", 4)
    t = Tables(spark, small_dir)
    state = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    register = t.provider_register()
    # First run sees only the first two files, then the rest arrive and the stream restarts.
    folder = os.path.join(base, "regulator_decisions.parquet")
    later = sorted(os.listdir(folder))[2:]
    held = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for f in later:
        os.rename(os.path.join(folder, f), os.path.join(held, f))
    S.run_decision_counts_stream(spark, base, register, state + "/ck", state + "/out")
    for f in later:
        os.rename(os.path.join(held, f), os.path.join(folder, f))
    got = S.run_decision_counts_stream(spark, base, register, state + "/ck", state + "/out")
    again = S.run_decision_counts_stream(spark, base, register, state + "/ck", state + "/out")
    exp = D.decision_counts(t.regulator_decisions(), register)
    assert_same_rows(got.toPandas(), exp.toPandas())
    assert_same_rows(again.toPandas(), exp.toPandas())


def test_stream_job_reads_only_files_that_arrived_since(spark, small_dir):
    base = split_copy(small_dir, "student_load", 3)
    folder, held = os.path.join(base, "student_load.parquet"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.rename(f"{folder}/part-002.parquet", f"{held}/part-002.parquet")
    jobs.load_stream_totals(spark, base)
    os.rename(f"{held}/part-002.parquet", f"{folder}/part-002.parquet")
    got = jobs.load_stream_totals(spark, base)
    assert_same_rows(got.toPandas(), L.load_totals(Tables(spark, small_dir).student_load()).toPandas())
    state = jobs._stream_folder(spark, base, "load_totals", "student_load", [])
    assert [x for x in runtime.list_names(spark, f"{state}/checkpoint/commits") if x.isdigit()] == ["0", "1"]


def test_fingerprint_sees_nested_files(spark, tmp_path):
    (tmp_path / "day=1").mkdir()
    part = tmp_path / "day=1" / "part"
    part.write_text("one")
    before = runtime.fingerprint(spark, [str(tmp_path)])
    assert runtime.fingerprint(spark, [str(tmp_path)]) == before
    part.write_text("two")
    os.utime(part, (1, 1))
    assert runtime.fingerprint(spark, [str(tmp_path)]) != before


def test_state_on_one_machine_is_refused_on_a_cluster():
    runtime.require_shared("local[8]", "/warehouse", "file")
    runtime.require_shared("yarn", "hdfs:///warehouse", "hdfs")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.require_shared("spark://host:7077", "/warehouse", "file")


def test_decision_flags_stream_is_exactly_once(spark, small_dir):
    base = split_copy(small_dir, "regulator_decisions", 3)
    t = Tables(spark, small_dir)
    state = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    S.run_decision_flags_stream(spark, base, t.provider_register(), state + "/ck", state + "/out")
    got = S.run_decision_flags_stream(spark, base, t.provider_register(), state + "/ck", state + "/out")
    exp = D.decision_flags(t.regulator_decisions(), t.provider_register())
    assert_same_rows(got.toPandas(), exp.toPandas())


def test_decision_counts_stream_takes_small_files_together(spark, small_dir):
    base = split_copy(small_dir, "regulator_decisions", 4)
    state = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    S.run_decision_counts_stream(spark, base, Tables(spark, small_dir).provider_register(), state + "/ck", state + "/out")
    assert [x for x in runtime.list_names(spark, state + "/ck/commits") if x.isdigit()] == ["0"]


def test_decision_flags_stream_takes_small_files_together(spark, small_dir):
    base = split_copy(small_dir, "regulator_decisions", 4)
    state = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    S.run_decision_flags_stream(spark, base, Tables(spark, small_dir).provider_register(), state + "/ck", state + "/out")
    assert [x for x in runtime.list_names(spark, state + "/ck/commits") if x.isdigit()] == ["0"]


def test_load_totals_stream_accepts_late_rows(spark, small_dir):
    base = split_copy(small_dir, "student_load", 5)
    state = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    got = S.run_load_totals_stream(spark, base, state + "/ck", state + "/out", files_per_batch=2)
    exp = L.load_totals(Tables(spark, small_dir).student_load())
    assert_same_rows(got.toPandas(), exp.toPandas())


def test_decision_merge_is_idempotent(spark, small_dir):
    t = Tables(spark, small_dir)
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/counts"
    deliveries = D.deliveries_by_publication_year(t.regulator_decisions(), target + "-deliveries")
    for did, d in reversed(deliveries):
        S.merge_decision_delivery(d, t.provider_register(), target, did)
    S.merge_decision_delivery(deliveries[0][1], t.provider_register(), target, deliveries[0][0])
    got = S.merged_decision_counts(spark, target)
    exp = D.decision_counts(t.regulator_decisions(), t.provider_register())
    assert_same_rows(got.toPandas(), exp.toPandas())


def test_panel_upsert_replaces_code_years(spark, small_dir):
    from edupanel.plans import panel as PN

    panel = PN.panel_all(Tables(spark, small_dir)).cache()
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/panel"
    years = sorted(r[0] for r in panel.select("ref_year").distinct().collect())
    # A stale first version of one year, then every year in reverse order, one repeated.
    stale = panel.where(F.col("ref_year") == years[0]).withColumn("success_all", F.lit(-1.0))
    S.upsert_panel_delivery(stale, target)
    some = F.col("code_year") < stale.agg(F.median(F.expr("cast(split(code_year, '-')[0] as int)")).cast("string")).first()[0]
    for rows in (*(panel.where(F.col("ref_year") == y) for y in reversed(years[1:])), panel.where((F.col("ref_year") == years[0]) & some), panel.where(~some), panel.where(~some)):
        S.upsert_panel_delivery(rows, target)
    got = read_partitions(spark, target, panel.schema)
    assert_same_rows(got.toPandas(), panel.toPandas())
