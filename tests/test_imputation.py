"""Chained-equation imputation against a dense NumPy statement of the same algorithm."""

from __future__ import annotations

import numpy as np
import pytest

from edupanel import runtime

from dense_mice import bayes_ridge_svd

COLS = ["a", "b", "c", "d"]
LO = [0.0, 0.0, -5.0, 1.0]
HI = [1.0, 50.0, 5.0, 100.0]


def made_up_table(seed: int = 7, n: int = 120):
    """Made-up correlated columns with about a fifth of the cells missing (none fully missing)."""
    rng = np.random.default_rng(seed)
    z = rng.normal(size=(n, 2))
    X = np.column_stack([
        1 / (1 + np.exp(-z[:, 0])),
        20 + 8 * z[:, 0] + 3 * z[:, 1],
        z[:, 1] + 0.3 * rng.normal(size=n),
        50 + 10 * z[:, 0] - 5 * z[:, 1] + rng.normal(size=n),
    ])
    gaps = rng.random(size=X.shape) < [0.1, 0.2, 0.3, 0.15]
    X[gaps] = np.nan
    return X


def to_frame(spark, X):
    rows = [(i, *[None if np.isnan(v) else float(v) for v in row]) for i, row in enumerate(X)]
    return spark.createDataFrame(rows, "row_id long, " + ", ".join(f"{c} double" for c in COLS)).repartition(3)


def _state(spark):
    return runtime.fresh_path(spark, "test-mice")



def test_one_column_fit_matches_dense_fit(spark, mid_dir):
    from edupanel import jobs
    from edupanel.plans import panel as PN
    from edupanel.sources.tables import Tables

    raw = PN.panel_all(Tables(spark, mid_dir)).toPandas()
    filled = raw[PN.IMPUTED].fillna(raw[PN.IMPUTED].mean())
    feats = [c for c in PN.IMPUTED if c != "ssr_all"]
    obs = raw["ssr_all"].notna().to_numpy()
    w, b, alpha, lam = bayes_ridge_svd(filled.loc[obs, feats].to_numpy(), raw.loc[obs, "ssr_all"].to_numpy())
    fit = {r.term: r.value for r in jobs.bayesian_ridge_fit(spark, mid_dir).collect()}
    assert np.allclose([fit[f] for f in feats], w, rtol=1e-5, atol=1e-7)
    assert fit["intercept"] == pytest.approx(b, rel=1e-5, abs=1e-6)
    assert fit["noise_precision"] == pytest.approx(alpha, rel=1e-5)
    assert fit["weight_precision"] == pytest.approx(lam, rel=1e-5)

    got = jobs.impute_one_column(spark, mid_dir).toPandas()
    assert len(got) == len(raw) and got["imputed"].sum() == (~obs).sum()
    assert got.loc[got.imputed, "ssr_all"].between(0, 100).all()
    assert got["ssr_all"].notna().all()


def test_bounds_check_passes_on_odd_rows(spark, odd_dir):
    # The odd tables hold observed shares exactly halfway at the 7th decimal (such as 61/128).
    from edupanel.plans import runs as R

    rows = R.impute_bounds_check(spark, odd_dir).collect()
    assert len(rows) == 17
    assert all(r.unfilled == 0 and r.out_of_bounds == 0 and r.changed_observed == 0 for r in rows)
    assert sum(r.imputed_cells for r in rows) > 0
