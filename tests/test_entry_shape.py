"""Smoke checks of the flagship query on the smallest tables."""

from edupanel import jobs


def test_field_mix_smallest(spark, small_dir):
    df = jobs.field_mix(spark, small_dir)
    assert df.columns == ["code_year", "primary_bfoe", "eftsl_sum", "primary_bfoe_prop", "bfoe_entropy", "bfoe_gini_impurity"]
    rows = df.collect()
    assert rows
    for r in rows:
        assert r.primary_bfoe_prop is None or r.primary_bfoe_prop <= 1.0 + 1e-12
