"""Entry checks against a row-by-row statement, calibration on a worked example, approximations."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from edupanel.functions import fields
from edupanel.plans import load as L
from edupanel.plans import panel as PN
from edupanel.plans import quality as Q
from edupanel.sources.tables import Tables


def first_load_issue(r) -> str | None:
    if r.code_year != f"{r.provider_code}-{r.ref_year}" or pd.isna(r.provider_code) or pd.isna(r.ref_year):
        return "bad_code_year"
    if pd.isna(r.EFTSL):
        return "null_eftsl"
    if r.EFTSL < 0:
        return "negative_eftsl"
    if r.primary_BFOE is None or r.primary_BFOE not in fields.LABELS:
        return "unknown_field"
    if r.citizenship is None:
        return "null_citizenship"
    return None


def test_load_checks_match_row_by_row(spark, odd_dir):
    load = Tables(spark, odd_dir).student_load()
    got = Q.load_checks(load).toPandas()
    pdf = load.toPandas().astype(object).where(lambda d: d.notna(), None)
    exp = [first_load_issue(r) for r in pdf.itertuples(index=False)]
    assert sorted(map(str, got["issue"].where(got["issue"].notna(), None))) == sorted(map(str, exp))


def test_field_mix_worked_examples(spark):
    labels = fields.LABELS
    rows = []

    def add(cy, loads):
        for lab, v in loads:
            rows.append((1, 2016, cy, "Undergrad", "Domestic", lab, float(v)))

    add("1-2016", [(labels[0], 50), (labels[1], 30), (labels[2], 20)])
    add("2-2016", [(labels[0], 40), (labels[1], 40), (labels[2], 20)])
    add("3-2016", [(labels[0], 10), (labels[1], 0)])
    add("4-2016", [(lab, 1) for lab in labels])
    add("5-2016", [(labels[0], 10), ("Not stated", 90)])
    add("6-2016", [(labels[0], 0)])
    load = spark.createDataFrame(rows, "provider_code long, ref_year int, code_year string, Course_level string, citizenship string, primary_BFOE string, EFTSL double")
    got = L.field_mix(load).toPandas().groupby("code_year")
    assert set(got.groups) == {"1-2016", "2-2016", "3-2016", "4-2016", "5-2016"}
    g1 = got.get_group("1-2016").iloc[0]
    assert (g1.eftsl_sum, g1.primary_bfoe_prop, round(g1.bfoe_entropy, 6), round(g1.bfoe_gini_impurity, 6)) == (100, 0.5, 1.485475, 0.62)
    assert len(got.get_group("2-2016")) == 2 and round(got.get_group("2-2016").iloc[0].bfoe_entropy, 6) == 1.521928
    g3 = got.get_group("3-2016").iloc[0]
    assert (g3.primary_bfoe_prop, g3.bfoe_entropy, g3.bfoe_gini_impurity) == (1.0, 0.0, 0.0)
    g4 = got.get_group("4-2016")
    assert len(g4) == 13 and round(g4.iloc[0].bfoe_entropy, 6) == round(math.log2(13), 6)
    assert got.get_group("5-2016").iloc[0].eftsl_sum == 10


def _rank_ok(values, q, x, tol=0.01):
    v = np.sort(np.asarray(values))
    n = len(v)
    target = math.ceil(q * n)
    lo = np.searchsorted(v, x, side="left") + 1
    hi = np.searchsorted(v, x, side="right")
    return hi >= target - tol * n and lo <= target + tol * n


def test_approximate_quantiles_and_counts(spark, mid_dir):
    load = Tables(spark, mid_dir).student_load()
    q = L.approx_field_load_quantiles(load).toPandas()
    long = L.field_load_long(load).toPandas()
    long = long[long.eftsl > 0].assign(ref_year=lambda d: d.code_year.str.rsplit("-", n=1).str[-1].astype(int))
    for r in q.itertuples():
        vals = long[(long.ref_year == r.ref_year) & (long.bfoe == r.bfoe)].eftsl
        assert len(vals) == r.n
        assert _rank_ok(vals, 0.5, r.p50) and _rank_ok(vals, 0.9, r.p90)
    approx = L.approx_provider_count_by_field(load).toPandas()
    pdf = load.toPandas()
    pdf = pdf[pdf.primary_BFOE.isin(fields.LABELS) & (pdf.EFTSL > 0)]
    exact = pdf.groupby(["ref_year", "primary_BFOE"]).provider_code.nunique()
    codes = dict(fields.FIELD_LABELS)
    for r in approx.itertuples():
        label = [lab for lab, c in codes.items() if c == r.bfoe][0]
        e = exact[(r.ref_year, label)]
        assert abs(r.providers - e) <= 0.05 * e


def test_mean_fill_and_masks(spark, mid_dir):
    t = Tables(spark, mid_dir)
    panel = PN.panel_all(t)
    filled = PN.mean_fill(panel).toPandas()
    raw = panel.toPandas()
    for c in PN.IMPUTED:
        m = raw[c].mean()
        assert filled[c].isna().sum() == 0 or raw[c].notna().sum() == 0
        assert np.allclose(filled.loc[raw[c].isna(), c], m)
    assert ((raw.ssr_all.dropna() >= 0.00001)).all()
    assert raw.sessional_prop.dropna().between(0.00001, 0.99999).all()


def test_clean_plus_quarantine_equals_input(spark, odd_dir):
    import tempfile

    load = Tables(spark, odd_dir).student_load()
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/checked"
    clean, bad = Q.write_split(Q.load_checks(load), path)
    n_clean = spark.read.parquet(clean).count()
    n_bad = spark.read.parquet(bad).count()
    assert n_clean + n_bad == load.count()
    assert spark.read.parquet(bad).where(F.col("issue").isNull()).count() == 0


def test_quarantine_exists_when_every_row_passes(spark, tmp_path):
    rows = spark.createDataFrame([(1, None), (2, None)], "id int, issue string")
    clean, bad = Q.write_split(rows, f"{tmp_path}/checked")
    assert [spark.read.parquet(x).count() for x in (clean, bad)] == [2, 0]


def test_partitioned_write_rerun_is_unchanged(spark, small_dir):
    import tempfile

    from edupanel.plans import runs as R

    target = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/by_year"
    first = {r.ref_year: r.rows for r in R.panel_partitioned_write(spark, small_dir, target).collect()}
    before = spark.read.parquet(target).toPandas()
    again = {r.ref_year: r.rows for r in R.panel_partitioned_write(spark, small_dir, target).collect()}
    after = spark.read.parquet(target).toPandas()
    assert first == again
    assert len(before) == len(after)
    raw = PN.panel_all(Tables(spark, small_dir)).groupBy("ref_year").count().collect()
    assert {r.ref_year: r["count"] for r in raw} == first
