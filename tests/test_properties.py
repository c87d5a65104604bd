"""Property checks of the field mix against a brute-force Python statement, on generated loads."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from edupanel.functions import fields
from edupanel.plans import load as L

LABELS = fields.LABELS + ["Not stated", "01 natural and physical sciences"]

rows_strategy = st.lists(
    st.tuples(
        st.sampled_from(["1-2015", "1-2016", "2-2016", "3-2017"]),
        st.one_of(st.none(), st.sampled_from(LABELS)),
        st.one_of(st.none(), st.integers(min_value=-4, max_value=40).map(lambda q: q * 0.125)),
    ),
    min_size=0,
    max_size=40,
)


def brute_force(rows):
    sums: dict[str, dict[str, float]] = {}
    for cy, label, v in rows:
        if label in fields.LABELS:
            per = sums.setdefault(cy, {c: 0.0 for c in fields.CODES})
            code = fields.CODES[fields.LABELS.index(label)]
            per[code] += 0.0 if v is None else v
    out = {}
    for cy, per in sums.items():
        total = sum(per.values())
        mx = max(per.values())
        if mx == 0:
            continue
        shares = {c: (s / total if total != 0 else None) for c, s in per.items()}
        ent = None if total == 0 else -sum(p * math.log2(p) for p in shares.values() if p and p > 0)
        gini = None if total == 0 else sum(p * (1 - p) for c, p in shares.items() if per[c] != 0)
        for c in fields.CODES:
            if per[c] == mx:
                out[(cy, c)] = (total, None if total == 0 else mx / total, ent, gini)
    return out


def close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, parts=st.integers(min_value=1, max_value=4))
def test_field_mix_matches_brute_force(spark, rows, parts):
    load = spark.createDataFrame(
        [(1, 2016, cy, "Undergrad", "Domestic", lab, v) for cy, lab, v in rows],
        "provider_code long, ref_year int, code_year string, Course_level string, citizenship string, "
        "primary_BFOE string, EFTSL double",
    ).repartition(parts)
    got = {
        (r.code_year, r.primary_bfoe): (r.eftsl_sum, r.primary_bfoe_prop, r.bfoe_entropy, r.bfoe_gini_impurity)
        for r in L.field_mix(load).collect()
    }
    exp = brute_force(rows)
    assert set(got) == set(exp)
    nonnegative = {cy for cy, _, v in rows} - {cy for cy, lab, v in rows if lab in fields.LABELS and v is not None and v < 0}
    for k, vals in got.items():
        assert all(close(a, b) for a, b in zip(vals, exp[k])), (k, vals, exp[k])
        _, prop, ent, gini = vals
        if k[0] in nonnegative:
            # Without negative corrections the shares are a distribution over 13 fields.
            assert 0 < prop <= 1
            assert 0 <= ent <= math.log2(13) + 1e-9
            assert 0 <= gini <= 1 - 1 / 13 + 1e-12
