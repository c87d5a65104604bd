"""Least squares with one constant per entity and one per period, as Spark aggregations.

The constants of the entities are never columns of their own: values are centred on the mean of
their entity, which leaves the other weights as they are (Frisch and Waugh). Entities may
therefore be millions. Periods are few, such as years, and each has a column. Only the sums of
products of the columns reach Spark's driver, which solves a system as large as terms and periods.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edupanel.runtime import saved

#: A term whose squares shrink to this share by centring is constant within every entity.
CONSTANT = 1e-24
#: Eigenvalues of the scaled system below this are zero: some columns determine another.
DEPENDENT = 1e-12


@dataclass
class TermFit:
    term: str
    coefficient: float | None  # None if the data do not determine it
    std_error: float | None  # None without a coefficient, or without observations to spare


@dataclass
class EffectsFit:
    terms: list[TermFit]
    observations: int
    entities: int


def _total(columns: Sequence[Column]) -> Column:
    return reduce(Column.__add__, columns)


def fixed_effects_fit(rows: DataFrame, outcome: str, terms: Sequence[str], entity: str, period: str) -> EffectsFit:
    """Fit ``outcome`` on ``terms`` and constants per ``entity`` and ``period``, over the rows where none is null."""
    needed = [outcome, *terms, entity, period]
    values = rows.where(reduce(Column.__and__, [F.col(c).isNotNull() for c in needed]))
    values = saved(values.select(F.col(entity).alias("entity"), F.col(period).alias("period"),
                                 *[F.col(c).cast("double").alias(f"x{i}") for i, c in enumerate([outcome, *terms])]), "fixed-effects")
    periods = sorted(r[0] for r in values.select("period").distinct().collect())
    names = [f"x{i}" for i in range(1 + len(terms) + len(periods))]
    values = values.withColumns({name: (F.col("period") == p).cast("double") for name, p in zip(names[1 + len(terms):], periods)})
    means = values.groupBy("entity").agg(*[F.avg(c).alias(f"mean_{c}") for c in names])
    centred = values.join(means, "entity").select("entity", *names, *[(F.col(c) - F.col(f"mean_{c}")).alias(f"in_{c}") for c in names])
    centred = saved(centred, "fixed-effects")

    pairs = list(combinations_with_replacement(range(len(names)), 2))
    sums = centred.agg(
        F.count(F.lit(1)), F.count_distinct("entity"), *[F.sum(F.col(c) * F.col(c)) for c in names],
        *[F.sum(F.col(f"in_{names[i]}") * F.col(f"in_{names[j]}")) for i, j in pairs]).first()
    n, entities = sums[0], sums[1]
    if not n:
        return EffectsFit([TermFit(t, None, None) for t in terms], 0, 0)
    raw = np.array(sums[2 : 2 + len(names)])
    products = np.zeros((len(names), len(names)))
    for (i, j), value in zip(pairs, sums[2 + len(names):]):
        products[i, j] = products[j, i] = value

    # Scale every column to length 1; what is constant within all entities stays out.
    inside = np.diag(products)[1:]
    varies = np.flatnonzero(inside > CONSTANT * raw[1:])
    length = np.sqrt(inside[varies])
    values_, axes = np.linalg.eigh(products[1:, 1:][np.ix_(varies, varies)] / np.outer(length, length))
    free = values_ <= DEPENDENT * max(1, len(varies))
    inverse = (axes[:, ~free] / values_[~free]) @ axes[:, ~free].T
    weights = np.zeros(len(names) - 1)
    weights[varies] = inverse @ (products[1:, 0][varies] / length) / length
    determined = np.zeros(len(names) - 1, bool)
    determined[varies] = (axes[:, free] ** 2).sum(axis=1) < 1e-10
    variance = np.zeros(len(names) - 1)
    variance[varies] = np.diag(inverse) / length**2

    fitted = _total([F.lit(float(w)) * F.col(f"in_{c}") for w, c in zip(weights, names[1:])])
    squares = centred.agg(F.sum(F.pow(F.col("in_x0") - fitted, F.lit(2)))).first()[0]
    spare = n - entities - int((~free).sum())
    found = []
    for i, term in enumerate(terms):
        error = float(np.sqrt(variance[i] * squares / spare)) if determined[i] and spare > 0 else None
        found.append(TermFit(term, float(weights[i]) if determined[i] else None, error))
    return EffectsFit(found, n, entities)
