"""Benchmark passages in documents against a search by hand, on small rows with odd ones among them."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from edupanel.llm import decontamination


def words(text):
    return re.findall("[0-9a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda x: x[0].lower(), text or ""))


def by_hand(texts, items):
    """Words, hit words and items of each text, window by window."""
    out = Counter()
    for key, text in texts:
        w, hit, held = words(text), set(), set()
        for item, passage in items:
            p = words(passage)
            size = min(10, len(p))
            for window in {tuple(p[i : i + size]) for i in range(len(p) - size + 1)} if p else ():
                for at in range(len(w) - size + 1):
                    if tuple(w[at : at + size]) == window:
                        hit |= set(range(at, at + size))
                        held.add(item)
        out[key, len(w), len(hit), tuple(sorted(held - {None}))] += 1
    return out


@pytest.fixture(scope="module")
def corpus():
    """Invented texts of few words, so that runs overlap and repeat, with odd rows among them."""
    pick = random.Random(4)
    vocabulary = ["a", "be", "See", "dé", "É", "f0", "Go", "x"]
    items = [(f"i{i}", " ".join(pick.choices(vocabulary, k=pick.randint(1, 30)))) for i in range(3, 20)]
    items += [("i3", items[0][1]), ("short", "x, be! SEE?"), (None, "no id but ten words are in this one here now"), ("none", "..."), ("null", None),
              ("same", "x " * 40)]
    texts = []
    for i in range(60):
        text = " ".join(pick.choices(vocabulary + ["other"] * (i % 5), k=pick.randint(0, 80)))
        texts.append((i, text + (" -- " + pick.choice(items)[1].upper().replace(" ", "\n") if i % 3 == 0 and i else "")) if i % 7 else (i, text))
    texts += [(100, None), (101, ""), (102, "x " * 300), (103, items[-4][1] + " more"), (None, items[2][1]), (None, "nothing"), texts[3], texts[3]]
    return texts, items


def frames(spark, corpus):
    texts, items = corpus
    docs = spark.createDataFrame([(k, t, "own") for k, t in texts], "doc_id long, text string, hash string").repartition(3)
    return docs, spark.createDataFrame(items, "item_id string, text string")


@pytest.mark.parametrize("shard,block", [(8 << 20, 1 << 20), (300, 1 << 20), (8 << 20, 60)])
def test_copies_equal_a_search_by_hand(spark, corpus, monkeypatch, shard, block):
    monkeypatch.setattr(decontamination, "SHARD_BYTES", shard)
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", block)
    docs, items = frames(spark, corpus)
    found = decontamination.benchmark_copies(docs, items).collect()
    assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in found) == by_hand(*corpus)


def test_contaminated_documents_go_and_others_stay_whole(spark, corpus):
    docs, items = frames(spark, corpus)
    clean = Counter({k: n for k, n in by_hand(*corpus).items() if k[2] == 0})
    kept = decontamination.remove_contaminated(docs, items)
    assert kept.columns == docs.columns
    assert Counter((r.doc_id, len(words(r.text))) for r in kept.collect()) == Counter({k[:2]: n for k, n in clean.items()})


def test_longest_matches(spark, corpus):
    texts, items = corpus
    docs, table = frames(spark, corpus)
    found = {r.item_id: r for r in decontamination.longest_matches(docs, table).collect()}
    by_key = {}
    for key, text in texts:
        by_key.setdefault(key, []).append(words(text))
    for item in {item for item, _ in items}:
        passages = [words(t) for i, t in items if i == item]
        longest = max((n for p in passages for i in range(len(p)) for n in range(1, len(p) - i + 1)
                       if any(" ".join(p[i : i + n]) in " ".join(w) and p[i : i + n] in [w[j : j + n] for j in range(len(w))] for ws in by_key.values() for w in ws)), default=0)
        assert (found[item].n_words if item in found else 0) == longest
        if longest:
            r = found[item]
            runs = [p[r.item_start : r.item_start + longest] for p in passages]
            assert any(w[r.start : r.start + longest] in runs for w in by_key[r.doc_id])


def test_empty_tables(spark, corpus):
    docs, items = frames(spark, corpus)
    assert decontamination.benchmark_copies(docs.limit(0), items).count() == 0
    assert decontamination.benchmark_copies(docs, items.limit(0)).where("n_hit = 0 and n_words >= 0").count() == docs.count()
    assert decontamination.longest_matches(docs, items.limit(0)).count() == 0
