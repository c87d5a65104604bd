"""The audit of sources against plain counting, on small rows with odd ones among them."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from edupanel.llm import divergence


def by_hand(docs, least, top):
    n, documents, groups = defaultdict(Counter), defaultdict(Counter), set()
    for text, lang, source in docs:
        terms = re.findall("[a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda x: x[0].lower(), text or ""))
        lang, source = lang or "", source or ""
        groups.add((lang, source))
        n[lang, source].update(terms)
        documents[lang].update(set(terms))
    rows = set()
    for lang in {lang for lang, _ in groups}:
        kept = [t for t, k in documents[lang].items() if k >= least]
        whole = sum((n[g] for g in groups if g[0] == lang), Counter())

        def share(counts, t):
            return 1 + 1000000000 * (counts[t] + 5) // (sum(counts[x] for x in kept) + 5 * len(kept))

        for g in (g for g in groups if g[0] == lang):
            apart = [(-sum(abs(share(n[g], t) - share(n[o], t)) for t in kept), o[1].encode()) for o in groups if o[0] == lang and o != g]
            marks = [(share(whole, t) - share(n[g], t), t.encode()) for t in kept if n[g][t] and share(n[g], t) > share(whole, t)]
            for part, found in (("pair", sorted(apart)), ("term", sorted(marks)[:top])):
                rows |= {(*g, part, item.decode(), -value, i) for i, (value, item) in enumerate(found, 1)}
    return rows


@pytest.fixture(scope="module")
def docs():
    """Invented texts of three languages and seven sources, with nulls, empty texts and a rare language."""
    pick = random.Random(9)
    out = []
    for i in range(400):
        lang, source = pick.choice(["en", "en", "fr", None]), pick.choice(["a", "b", "ü", "c d", None, "e", "f"])
        letters = "abcdé" if source in ("a", "ü") else "abcdef"
        out.append((" ".join("".join(pick.choices(letters, k=pick.randint(1, 2))).title() for _ in range(pick.randint(0, 30))), lang, source))
    return out + [("one rare text", "xx", "a"), (None, "xx", "b"), ("", "en", "no terms"), ("12 34", "yy", None), out[0], out[0]]


@pytest.mark.parametrize("sources,terms,held", [(256, 8192, 65_536), (2, 7, 20)])
def test_audit_equals_plain_counting(spark, docs, monkeypatch, sources, terms, held):
    for name, value in {"BLOCK_SOURCES": sources, "BLOCK_TERMS": terms, "HELD_TERMS": held, "HELD_COUNTS": held}.items():
        monkeypatch.setattr(divergence, name, value)
    table = spark.createDataFrame(docs, "text string, lang string, source string").withColumn("term", divergence.F.lit(1)).repartition(3)
    found = divergence.audit_sources(table, min_documents=5, top=4).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == by_hand(docs, 5, 4)
    assert divergence.audit_sources(table.limit(0)).count() == 0


def test_skyband_keeps_what_few_dominate():
    pick = np.random.default_rng(2)
    for size, high in ((700, 1000), (700, 5), (3, 2), (0, 1)):
        count, lang_count, name = pick.integers(0, high, size), pick.integers(0, high, size), pick.permutation(size)
        above = ((count >= count[:, None]) & (lang_count <= lang_count[:, None]) & (name < name[:, None])).sum(axis=1)
        assert sorted(divergence.dominated_by_few(count, lang_count, name, 5)) == np.flatnonzero(above < 5).tolist()
