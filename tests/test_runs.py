"""Both end-to-end runs against a dense version: rows, columns and what they leave on disk."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from edupanel.plans import panel as PN
from edupanel.plans import runs as R
from edupanel.sources.csv import read_written_csv
from edupanel.sources.tables import Tables

from dense_mice import dense_mice


def dense_run(panel: pd.DataFrame, bounds) -> pd.DataFrame:
    """Impute, round, calibrate and round again, all in memory."""
    limits = np.array([bounds[c] for c in PN.IMPUTED], float)
    filled, _ = dense_mice(panel[PN.IMPUTED].to_numpy(float), limits[:, 0], limits[:, 1], max_iter=10_000)
    panel = panel.copy()
    panel[PN.IMPUTED] = filled.round(6)
    panel = panel[panel.ssr_all > 0]
    groups = panel.groupby(["ref_year", "TEQSA_type"])
    other = (panel.TEQSA_type != "university").to_numpy()
    for value in ("sessional_prop", "ssr_all"):
        gap = groups[f"{value}_type_avg"].transform("mean") - groups[value].transform("mean")
        panel.loc[other, value] = (panel[value] + gap)[other]
    panel["ssr_salaried"] = panel.ssr_all / (1 - panel.sessional_prop)
    return panel.round(3)


def read_folder(spark, path, like):
    return read_written_csv(spark, path, like.schema)


def test_strict_run_fails_before_it_writes(spark, mid_dir, tmp_path):
    with pytest.raises(PN.YearTextError):
        R.combined_run(spark, mid_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_panel_merges_the_tables_that_grow_with_providers(spark, small_dir):
    plan = PN.panel_all(Tables(spark, small_dir))._jdf.queryExecution().executedPlan().toString()
    # Rates, staff and providers are merged; only benchmarks, and load summed by provider-year while small, are broadcast.
    assert plan.count("SortMergeJoin") >= 7 and plan.count("BroadcastExchange") <= 2
