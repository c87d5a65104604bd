"""A marker file always has a whole edition in force, whatever point a writer stops at."""

from __future__ import annotations

import pytest

from edupanel import runtime
from edupanel.sources.csv import MISSING_TOKENS


def test_a_stopped_write_leaves_the_last_edition(spark, tmp_path):
    path = f"{tmp_path}/state/pointer.json"
    assert runtime.read_text(spark, path) is None
    runtime.write_text(spark, path, "one")
    (tmp_path / "state" / "pointer.json.0123abcd.tmp").write_text("half")
    assert runtime.read_text(spark, path) == "one"
    runtime.write_text(spark, path, "two")
    assert runtime.read_text(spark, path) == "two"


@pytest.mark.parametrize("token", ["n/a", "#NA", "<NA>", "-nan"])
def test_customary_missing_tokens(token):
    assert token in MISSING_TOKENS
