"""The whole pipeline over a small table whose own columns have names that its steps use."""

from __future__ import annotations

import random
from collections import Counter
from pathlib import Path

import numpy as np

import corpus_pipeline
from edupanel.llm import common, lines, near_copies, packing

OWN = ["score", "known", "copies", "size", "n_lines", "n_dropped", "_row", "source_size", "target", "row", "rest", "doc", "gone", "part", "set", "length"]


def test_stages_keep_the_columns_of_the_documents(spark, tmp_path):
    pick, words = random.Random(12), {"en": ["the", "of", "word", "town", "hall"], "fr": ["le", "des", "mot", "ville", "été"]}
    rows = []
    for i in range(300):
        lang = pick.choice(["en", "fr"])
        text = " ".join(pick.choice(words[lang]) + pick.choice("abcdefg") for _ in range(60)) + "\nShared line"
        rows += [(i, text, lang, f"s{i % 3}", len(text), *[f"{name} {i}" for name in OWN])] * (1 + (i == 7))
    rows += [(500, "12 34", None, None, 5, *[f"{name} 500" for name in OWN]), (501, None, None, None, None, *[None] * len(OWN))]
    schema = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"`{c}` string" for c in OWN)
    docs = spark.createDataFrame(rows, schema)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    stored = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, stored, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        stored = spark.read.parquet(f"{tmp_path}/{name}")
        assert stored.columns == docs.columns
        found = stored.collect()
        assert found and all(r[c] == f"{c} {r.doc_id}" for r in found for c in OWN)
        assert number == 0 or not any("Shared" in r.text for r in found)
        assert number != 2 or sorted(r.doc_id for r in found) == list(range(300))
    placed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert len(placed) == len(found) and {r.doc_id for r in placed} == {r.doc_id for r in found}


def test_many_equal_rows_fill_no_sequence_twice(spark):
    rows = spark.range(70_000).selectExpr("1L doc_id", "4000L length")
    found = packing.pack_sequences(rows).toPandas()
    assert len(found) == 70_000 and found.groupby("bin_id").length.sum().max() <= 4096
    assert found.groupby("bin_id").capacity.nunique().max() == 1


def test_lines_go_by_hand(spark):
    pick = random.Random(3)
    texts = ["\n".join(pick.choice(["", " a ", "A", "b", "ç", f"own {i}", "rare"]) for _ in range(pick.randint(1, 12))) for i in range(60)] + [None, "", "\n\n"]
    keys = [[line.strip(" \t\n\v\f\r").replace("A", "a") for line in (t or "").split("\n")] for t in texts]
    held = Counter(k for ks in keys for k in set(ks) if k)
    expected = []
    for text, ks in zip(texts, keys):
        kept = [line for line, k in zip((text or "").split("\n"), ks) if held[k] < 30]
        expected.append((len(ks), len(ks) - len(kept), text if len(kept) == len(ks) else "\n".join(kept)))
    table = spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "text string, i int").repartition(4)
    found = lines.drop_shared_lines(table, min_documents=30).orderBy("i").collect()
    assert any(n for _, n, _ in expected) and [(r.n_lines, r.n_dropped, r.text) for r in found] == expected
    long = spark.createDataFrame([("\n".join(f"line {i}" for i in range(20_000)),)] * 12, "text string")
    assert np.unique([r.n_dropped for r in lines.drop_shared_lines(long).collect()]).tolist() == [20_000]


def test_near_copies_are_found_without_storing_the_texts_again(spark):
    pick = random.Random(5)
    texts = [" ".join(f"{pick.getrandbits(60):x}" for _ in range(1500)) for _ in range(60)]
    rows = [(i, text, i % 7) for i, text in enumerate(texts)] + [(100 + i, texts[i] + " end", 1) for i in range(5)]
    # Rows that come twice, without a key, and without words.
    rows += [rows[0], rows[1], (None, texts[2], 1), (None, texts[2], 2), (200, " ", 1), (200, " ", 1), (None, None, None), (None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n int")
    common.release_staged(spark)
    found = near_copies.one_of_each_group(docs).collect()
    stored = [kind for folder in common._staged for _, kind in spark.read.parquet(folder).dtypes]
    assert Counter(tuple(r) for r in found) == Counter(rows[:60] + rows[-4:])
    assert stored and not any("string" in kind for kind in stored)


def test_a_run_keeps_only_the_last_stored_stage(spark, tmp_path):
    words = "the town hall of every old village stands near a river".split()
    rows = [(i, " ".join(random.Random(i).choices(words, k=40)), "en", "s") for i in range(40)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    folder = Path(spark.conf.get("spark.checkpoint.dir"), "edupanel-run")
    before = {name: set(folder.glob(f"{name}/*")) for name, _ in corpus_pipeline.STAGES}
    assert corpus_pipeline.run(spark, str(tmp_path)).count()
    assert [len(set(folder.glob(f"{name}/*")) - old) for name, old in before.items()] == [0, 0, 0, 1, 0]
