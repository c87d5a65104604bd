"""Order of documents, roots and located edits of Merkle fingerprints."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest

from edupanel.llm import merkle


@pytest.mark.parametrize("part_bytes", [1 << 26, 900, 60])
def test_next_document_in_any_number_of_parts(spark, monkeypatch, part_bytes):
    monkeypatch.setattr(merkle, "PART_BYTES", part_bytes)
    pick = random.Random(part_bytes)
    rows = [(pick.randint(-1000, 1000), "".join(pick.choices("ab. \n", k=pick.randint(0, 90)))) for _ in range(120)]
    table = spark.createDataFrame([*{key: (key, text) for key, text in rows}.values(), (2000, None)], "doc_id long, text string").repartition(5)
    order = sorted(((r.doc_id, r.text or "") for r in table.collect()), reverse=True)
    found = {r.doc_id: r for r in merkle.compare_with_next(table).collect()}
    assert len(found) == len(order)
    for (key, text), (_, after) in zip(order, order[1:] + order[:1]):
        half = len(text) // 2
        assert found[key].edited_sha256 == hashlib.sha256((text[: len(text) - half] + after[:half]).encode()).hexdigest()


def test_rows_without_a_key_and_repeated_ones(spark, monkeypatch):
    monkeypatch.setattr(merkle, "PART_BYTES", 50)
    rows = [(None, f"text {i % 20}") for i in range(60)] + [(1, "one")] * 3 + [(1, "other")]
    found = merkle.compare_with_next(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r.doc_id, r.n_chars) for r in found) == Counter((key, len(text)) for key, text in rows)


def test_texts_that_differ_in_white_space_only_have_their_own_roots(spark):
    texts = ["a. b", "a.b", "a.  b", "a.\nb", "a.\n\nb", "a.\n\n\nb", "a. b ", " a. b", "", " ", "\n", "\n\n", "\n\n\n", "x" * 300, "x" * 299, "x, " * 90, "x,  " * 90]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    assert rows.select(merkle.root(merkle.fingerprint(rows.t))).distinct().count() == len(texts)


def test_changed_paragraphs_are_located(spark):
    text = "\n".join(["First line, short.", "Second line.", "", "Third one; longer.", "Last."])
    rows = spark.createDataFrame([(text, text.replace("Second", "2nd").replace("Last", "End"))], "a string, b string")
    found = rows.select(merkle.changed_paragraphs(merkle.fingerprint(rows.a), merkle.fingerprint(rows.b))).first()[0]
    assert found == [1, 3]
