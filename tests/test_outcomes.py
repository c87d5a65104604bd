"""Models and reports over the finished panel against dense versions."""

from __future__ import annotations

import numpy as np
import pytest

from edupanel.operators.fixed_effects import fixed_effects_fit
from edupanel.plans import panel as PN
from edupanel.plans.outcomes import OUTCOME_TERMS, outcome_model
from edupanel.sources.tables import Tables


def dense_fit(pdf, outcome, terms):
    """Least squares with a dummy column for every provider and year; weights that the data leave open are None."""
    pdf = pdf.dropna(subset=[outcome, *terms, "e", "t"])
    dummies = [(pdf[c] == v).to_numpy(float) for c in ("e", "t") for v in sorted(pdf[c].unique())]
    X = np.column_stack([*(pdf[c].to_numpy(float) for c in terms), *dummies])
    y, rank = pdf[outcome].to_numpy(float), np.linalg.matrix_rank(X)
    weights = np.linalg.lstsq(X, y, rcond=1e-10)[0]
    spare, inverse, out = len(y) - rank, np.linalg.pinv(X.T @ X, rcond=1e-12), []
    for i in range(len(terms)):
        if np.linalg.matrix_rank(np.delete(X, i, axis=1)) == rank:
            out.append((None, None))
        else:
            squares = ((y - X @ weights) ** 2).sum()
            out.append((weights[i], np.sqrt(squares / spare * inverse[i, i]) if spare else None))
    return out, len(y), pdf.e.nunique()


def made_up_rows(seed=1, entities=30, periods=5):
    """Made-up outcomes with effects per entity and period, gaps, and terms that depend on others."""
    pick, rows = np.random.default_rng(seed), []
    for e in range(entities):
        for t in range(periods):
            if pick.random() < 0.8:
                a, b = pick.normal(size=2) * [1, 50] + [e, 1000]
                y = 2 * a - 0.1 * b + 10 * e + t * t + pick.normal()
                rows.append((f"p{e}", 2000 + t, *(None if pick.random() < 0.05 else float(v) for v in (y, a, b)), float(e), float(a - 3 * t), float(e + t)))
    return rows


@pytest.mark.parametrize("terms", [["a", "b"], ["a", "b", "of_entity"], ["a", "b", "like_a"], ["b", "trend"]])
def test_fixed_effects_equal_a_dense_fit(spark, terms):
    columns = "e string, t int, y double, a double, b double, of_entity double, like_a double, trend double"
    rows = spark.createDataFrame(made_up_rows(), columns).repartition(3)
    found = fixed_effects_fit(rows, "y", terms, "e", "t")
    expected, n, entities = dense_fit(rows.toPandas(), "y", terms)
    assert (found.observations, found.entities) == (n, entities)
    for got, (weight, error) in zip(found.terms, expected):
        assert got.coefficient == (None if weight is None else pytest.approx(weight, rel=1e-8))
        assert got.std_error == (None if error is None else pytest.approx(error, rel=1e-7))


def test_added_constants_change_no_weight(spark):
    columns = "e string, t int, y double, a double, b double, of_entity double, like_a double, trend double"
    rows = spark.createDataFrame(made_up_rows(2), columns)
    moved = rows.selectExpr("e", "t", "y + if(e = 'p3', 500, 0) - if(t = 2001, 70, 0) y", "a", "b")
    one, two = (fixed_effects_fit(x, "y", ["a", "b"], "e", "t") for x in (rows, moved))
    assert [t.coefficient for t in one.terms] == pytest.approx([t.coefficient for t in two.terms], rel=1e-9)


def test_fits_without_observations_to_spare(spark):
    columns = "e string, t int, y double, a double"
    few = fixed_effects_fit(spark.createDataFrame([("p", 1, 1.0, 2.0), ("p", 2, 2.0, 5.0), ("q", 1, 1.0, 1.0), ("q", 2, 4.0, 9.0)], columns), "y", ["a"], "e", "t")
    assert few.terms[0].coefficient == pytest.approx(0.4) and few.terms[0].std_error is None
    none = fixed_effects_fit(spark.createDataFrame([], columns), "y", ["a"], "e", "t")
    assert (none.observations, none.entities, none.terms[0].coefficient) == (0, 0, None)


def test_outcome_model_of_the_panel(spark, odd_dir):
    panel = PN.panel_all(Tables(spark, odd_dir))
    pdf = panel.toPandas().drop_duplicates("code_year").rename(columns={"prv": "e", "ref_year": "t"})
    found = outcome_model(panel).toPandas()
    for outcome, part in found.groupby("outcome"):
        expected, n, providers = dense_fit(pdf, outcome, OUTCOME_TERMS)
        assert list(part.term) == OUTCOME_TERMS and set(part.observations) == {n} and set(part.providers) == {providers}
        for r, (weight, error) in zip(part.itertuples(), expected):
            assert np.isnan(r.coefficient) if weight is None else r.coefficient == pytest.approx(weight, rel=1e-6, abs=1e-9)
            assert np.isnan(r.std_error) if error is None else r.std_error == pytest.approx(error, rel=1e-6, abs=1e-9)
