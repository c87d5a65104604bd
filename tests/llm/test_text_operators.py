"""Each text operator against a brute-force version, on small rows with odd ones among them."""

from __future__ import annotations

import hashlib
import itertools
import random
from collections import Counter

import numpy as np
import pytest

from edupanel.llm import language, lines, main_text, merkle, mixing, near_copies, neighbours, packing, passages, token_shards

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def docs(spark):
    """Invented texts: copies, edited copies, shared lines, and null, empty and repeated rows."""
    pick = random.Random(3)
    words = ["".join(pick.choices("abcdefgh", k=pick.randint(1, 7))) for _ in range(400)]
    texts = [" ".join(pick.choices(words, k=pick.randint(3, 160))) for _ in range(40)]
    passage = " ".join(pick.choices(words, k=60))
    texts += [texts[0], texts[1] + " more", texts[2][:500] + passage, passage + texts[3], "\n".join([texts[4], passage, passage])]
    texts += [f"{t}\n A shared Line\t" for t in texts[5:16]] + [None, "", " \n\t", "é", "x" * 900, "Ünï çödé " * 60]
    rows = [(i, t, "en", f"s{i % 3}" if i % 7 else None, None) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], (None, "no key here", None, None, 5)], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_passages_are_removed_to_the_byte(docs):
    rows = [(r.text or "").encode() for r in docs.collect()]
    seen = Counter(t[i : i + 200] for t in rows for i in range(len(t) - 199))
    expected = Counter()
    for t in rows:
        gone = {j for i in range(len(t) - 199) if seen[t[i : i + 200]] > 1 for j in range(i, i + 200)}
        expected[bytes(b for j, b in enumerate(t) if j not in gone)] += 1
    assert Counter(bytes(r.kept) for r in passages.remove_passages(docs).collect()) == expected


def test_repeats_are_listed_with_all_occurrences(docs, monkeypatch):
    rows = [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    expected = None
    for most in (passages.ARRAY_CONTEXTS, 2):
        # With two suffixes an array, every anchor is split, down to the single branches of the tree.
        monkeypatch.setattr(passages, "ARRAY_CONTEXTS", most)
        found = {}
        for r in passages.repeated_passages(docs).collect():
            found.setdefault((r.repeat, r.length), []).append((r.id, r.start))
        expected = expected or found
        assert {k: Counter(v) for k, v in found.items()} == {k: Counter(v) for k, v in expected.items()}
    texts = dict(rows)
    for (_, length), places in expected.items():
        key, start = places[0]
        repeat = texts[key][start : start + length]
        everywhere = Counter((i, at) for i, text in rows for at in range(len(text) - length + 1) if text.startswith(repeat, at))
        assert Counter(places) == everywhere


def test_maximal_repeats_list_all_occurrences():
    texts = [b"xxHELLO WORLDyy", b"zzHELLO WORLDqq", b"HELLO THERE"]
    found = {(n, frozenset(places)) for n, places in passages.maximal_repeats(texts, 6)}
    assert (11, frozenset({(0, 2), (1, 2)})) in found
    assert (6, frozenset({(0, 2), (1, 2), (2, 0)})) in found


def test_shared_lines_go_everywhere(docs):
    found = {(r.doc_id, r.text): r.n_dropped for r in lines.drop_shared_lines(docs).collect()}
    assert sum(found.values()) == 11
    assert not any("shared Line" in (text or "") for _, text in found)
    assert found[None, "no key here"] == 0


def test_line_runs_count_over_batches(spark):
    runs = lines.LineRuns(fan_in=2)
    for batch in range(5):
        runs.add(lines.document_lines(spark.createDataFrame([("a\nb",), (f"a\n{batch}",)], "text string")))
    assert runs.frequent(10).count() == 1
    assert runs.frequent(5).count() == 2


def test_line_runs_settle_frequent_lines(spark):
    pick, runs, held = random.Random(12), lines.LineRuns(fan_in=2, enough=6), Counter()
    for _ in range(5):
        batch = [pick.choices("abcdefghijklmnopqrstuvwxyz", weights=range(1, 27), k=5) for _ in range(6)]
        held.update(line for text in batch for line in set(text))
        runs.add(lines.document_lines(spark.createDataFrame([("\n".join(text),) for text in batch], "text string")))
        assert runs.frequent(6).count() == sum(n >= 6 for n in held.values())
        assert runs.frequent(3).count() == sum(n >= 3 for n in held.values())
    with pytest.raises(ValueError):
        runs.frequent(7)


def test_kept_lines_equal_brute_force(spark):
    pick = random.Random(13)
    texts = ["\n".join(pick.choice(["  Line %d\t", "line %d", "LINE %d"]) % min(pick.randint(0, 60), pick.randint(0, 60)) for _ in range(pick.randint(1, 12))) for _ in range(150)]
    texts += [None, "", "\n\n", texts[0], texts[0]]
    keys = [[line.strip(" \t\n\x0b\x0c\r").lower() for line in (text or "").split("\n")] for text in texts]
    held = Counter(key for row in keys for key in set(row) if key)
    expected = []
    for i, (text, row) in enumerate(zip(texts, keys)):
        kept = [line for line, key in zip((text or "").split("\n"), row) if held[key] < 10]
        expected.append((i, len(row), len(row) - len(kept), "\n".join(kept)))
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = lines.drop_shared_lines(table).orderBy("doc_id").collect()
    assert [(r.doc_id, r.n_lines, r.n_dropped, r.text or "") for r in found] == expected
    assert 0 < sum(r.n_dropped for r in found) < sum(r.n_lines for r in found)


def near_groups(texts):
    """Set size and smallest reachable key of each text, by comparing all pairs until nothing changes."""
    def shingles(text):
        w = (text or "").lower().split()
        return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    rows = [(i, shingles(text)) for i, text in texts]
    links = [(a, b) for (a, x), (b, y) in itertools.combinations(rows, 2) if x and y and 100 * len(x & y) >= 75 * len(x | y)]
    group, before = {i: i for i, _ in rows}, None
    while group != before:
        before = dict(group)
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return {i: (len(s), group[i]) for i, s in rows}


def test_near_copies_equal_brute_force(docs):
    expected = near_groups([(r.doc_id, r.text) for r in docs.where("doc_id is not null").collect()])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies.near_copy_groups(docs).collect()}
    assert {i: found[i] for i in expected} == expected


def test_near_copies_of_one_text_with_more_and_more_edits(spark):
    pick = random.Random(11)
    base, texts = [f"w{i}" for i in range(150)], []
    for i in range(160):
        words = list(base)
        for place in pick.sample(range(150), i % 9):
            words[place] = f"edit{pick.random()}"
        texts.append((i, " ".join(words)))
    pick.shuffle(texts)
    expected = near_groups(texts)
    assert 5 < len({group for _, group in expected.values()}) < 100
    found = near_copies.near_copy_groups(spark.createDataFrame(texts, "doc_id long, text string"))
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == expected


def test_bits_never_rule_out_a_similar_set():
    pick = np.random.default_rng(5)
    for _ in range(500):
        base = np.unique(pick.integers(0, 2**63, int(pick.integers(1, 700)), dtype=np.uint64))
        one, two = (base[pick.random(len(base)) < share] for share in pick.random(2))
        bits = [near_copies.odd_bits(x) for x in (one, two)]
        assert near_copies.least_difference(*bits) <= len(np.setxor1d(one, two))


def test_whole_sets_are_stored_for_similar_texts_only(spark, monkeypatch):
    pick, stored, staged = random.Random(2), {}, near_copies.staged
    phrase = [f"p{i}" for i in range(60)]
    texts = [" ".join([f"w{pick.random()}" for _ in range(100)] + phrase) for _ in range(50)]
    texts.append(texts[0] + " more")

    def count_rows(df, name):
        table = staged(df, name)
        stored[name] = stored.get(name, 0) + table.count()
        return table

    monkeypatch.setattr(near_copies, "staged", count_rows)
    found = near_copies.near_copy_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in found.collect()} == {**{i: i for i in range(50)}, 50: 0}
    assert stored["sets"] == 2


def test_one_row_of_each_group_stays(spark):
    one, two, three = (" ".join(f"{name}{i}" for i in range(40)) for name in "abc")
    rows = [(1, one)] * 5 + [(2, one + " more"), (None, two), (None, two), (None, three), (None, one), (3, three + " end"), (4, "alone")]
    kept = near_copies.one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter([(1, one), (None, two), (3, three + " end"), (4, "alone")])


def test_similar_sets_share_a_signature():
    pick = np.random.default_rng(1)
    counts = pick.integers(0, 40, 2**near_copies.SKETCH_BITS).astype(np.uint32)
    for _ in range(300):
        n = int(pick.integers(1, 200))
        base = np.unique(pick.integers(0, 2**63, n, dtype=np.uint64))
        less = np.delete(base, pick.choice(len(base), len(base) // 4, replace=False))
        one, two = (set(near_copies.signatures(x, counts, 12)[0].tolist()) for x in (base, less))
        assert one & two


def test_fingerprints_of_edited_texts(docs):
    rows = sorted({(r.doc_id, r.text or "") for r in docs.where("doc_id is not null").collect()}, reverse=True)
    found = {r.doc_id: r for r in merkle.compare_with_next(docs.where("doc_id is not null")).collect()}
    for (key, text), (_, after) in zip(rows, rows[1:] + rows[:1]):
        half = len(text) // 2
        assert found[key].edited_sha256 == hashlib.sha256((text[: len(text) - half] + after[:half]).encode()).hexdigest()
        assert 0 <= found[key].near_edited <= 1
    assert found[0].fingerprint == found[40].fingerprint
    assert merkle.compare_with_next(docs).count() == docs.count()


def test_half_edited_texts_without_punctuation_stay_half_alike(spark):
    pick = random.Random(6)
    speech = [" ".join("".join(pick.choices("abcdefgh", k=5)) for _ in range(600)) for _ in range(2)]
    unspaced = ["".join(chr(pick.randint(0x4E00, 0x9FFF)) for _ in range(3000)) for _ in range(2)]
    rows = [(1, speech[0]), (2, speech[1]), (3, unspaced[0]), (4, unspaced[1])]
    found = merkle.compare_with_next(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(0.4 < r.near_edited < 0.6 and r.near_next < 0.1 for r in found)
    table = spark.createDataFrame([("x" * 5000, "x" * 2500 + "y" * 2500), (unspaced[0], "new" + unspaced[0])], "a string, b string")
    alike = table.select(merkle.likeness(merkle.fingerprint(table.a), merkle.fingerprint(table.b))).collect()
    assert alike[0][0] > 0.3 and alike[1][0] > 0.9


def test_mix_reaches_its_targets(spark):
    rows = spark.range(3000).selectExpr("id doc_id", "concat('s', id % 4) source", "id % 90 size")
    mixed = mixing.mix_sources(rows)
    assert mixed.exceptAll(mixing.mix_sources(rows)).isEmpty()
    for r in mixed.groupBy("source", "target").agg({"*": "count"}).collect():
        taken = mixed.where(mixed.source == r.source).selectExpr("sum(copies * size)").first()[0]
        assert abs(taken - r.target) <= 90
    assert mixed.selectExpr("max(copies)").first()[0] <= 3


def test_a_row_repeated_very_often_is_dealt_to_many_groups(spark, monkeypatch):
    monkeypatch.setattr(mixing, "GROUP_ROWS", 64)
    largest = spark.sparkContext.accumulator(0)
    rounder = mixing._rounder

    def counted(level, last, seed):
        settle = rounder(level, last, seed)

        def count(table):
            largest.add(int(len(table) > 200))
            return settle(table)

        return count

    monkeypatch.setattr(mixing, "_rounder", counted)
    rows = spark.range(3000).selectExpr("if(id % 3 = 0, id, -1) doc_id", "if(id % 3 = 0, concat('s', id % 2), 's0') source", "7L size")
    for r in mixing.mix_sources(rows).groupBy("source", "target").agg({"copies": "sum"}).collect():
        assert abs(7 * r["sum(copies)"] - r.target) <= 7
    assert largest.value == 0


def test_packing_places_every_piece(docs):
    lengths = [random.Random(i).randint(1, 4096) for i in range(500)]
    placed = Counter()
    for capacity, members in packing.pack(lengths):
        assert sum(lengths[i] for i in members) <= capacity
        placed.update(members)
    assert placed == Counter(range(500))
    assert packing.pack_documents(docs).selectExpr("sum(length)").first()[0] == sum(len((r.text or "").split()) for r in docs.collect())


def test_neighbours_are_exact_for_few_vectors(spark):
    data = np.random.default_rng(2).normal(size=(200, 8))
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(data)] + [(300, None), (301, [0.0] * 8), (302, [float("nan")] * 8), (None, [1.0] * 8)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest_vectors(vectors, vectors.where("vec_id % 50 = 0")).collect()
    unit = data / np.linalg.norm(data, axis=1, keepdims=True)
    for q in range(0, 200, 50):
        order = [int(i) for i in np.argsort(-(unit @ unit[q])) if i != q][:5]
        assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == q] == order


def test_neighbours_found_by_the_pivot_files(spark):
    # Of 8,000 vectors only a tenth are ranked by their cosine, so the files decide.
    data = np.random.default_rng(4).normal(size=(8000, 32))
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(data)], "vec_id long, embedding array<double>")
    found = {(r.query_id, r.vec_id) for r in neighbours.nearest_vectors(vectors, vectors.where("vec_id % 50 = 0")).collect()}
    unit = data / np.linalg.norm(data, axis=1, keepdims=True)
    nearest = {(q, int(i)) for q in range(0, 8000, 50) for i in np.argsort(-(unit @ unit[q]))[:6] if i != q}
    assert len(nearest & found) >= 0.9 * len(nearest)


def test_languages_on_held_out_texts(spark):
    pick, texts = random.Random(5), []
    for name, parts in (("one", ["ba", "do", "ki"]), ("two", ["shu", "vra", "zel"])):
        texts += [(" ".join("".join(pick.choices(parts, k=3)) for _ in range(20)), name) for _ in range(60)]
    table = spark.createDataFrame(texts, "text string, language string")
    found = language.identify(table, language.fit_filters(table.where("hash(text) % 2 = 0")))
    assert found.where("language != lang_pred").count() == 0
    odd = spark.createDataFrame([(None,), ("",), ("12 34",)], "text string")
    assert {r.lang_pred for r in language.identify(odd, language.fit_filters(table)).collect()} == {"und"}


def test_rare_languages_are_learned_from_few_texts(spark):
    pick = random.Random(8)
    texts = [(" ".join("".join(pick.choices(["ba", "do", "ki"], k=3)) for _ in range(20)), "common") for _ in range(2000)]
    texts += [("one text that stands here many times", "common")] * 500
    texts += [(" ".join("".join(pick.choices(["шу", "вра", "зел"], k=3)) for _ in range(20)), "rare") for _ in range(3)]
    table = spark.createDataFrame(texts, "text string, language string")
    filters = language.fit_filters(table, 50)
    assert filters.languages == ["common", "rare"]
    found = language.identify(table, filters)
    assert found.where("language = 'rare' and lang_pred = 'rare' and known > 0.2").count() == 3
    assert found.where("text not like 'one text%' and language != lang_pred").count() == 0
    single = [(i, chr(0x4E00 + 50 * i) * 3 + chr(0x4E10 + 50 * i) * 5, f"l{i}", None, None) for i in range(12)]
    assert language.in_known_language(spark.createDataFrame(single, SCHEMA)).count() == 12


def test_main_text_of_pages(spark):
    page = "<nav>Menu</nav><article><h1>A &amp; B</h1><p>One <b>two</b><br>three<div class='ad'>Buy</div><p>End</article><footer>Foot</footer>"
    plain = "<div>All about the cats of this town</div><div>%s</div>"
    rows = [(1, "http://a/1", page), (2, "http://b/1", plain % "First story"), (3, "http://b/2", plain % "Second tale"), (4, None, None)]
    found = {r.page_id: r.text for r in main_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {1: "A & B\nOne two three\nEnd", 2: "First story", 3: "Second tale", 4: ""}


def test_furniture_is_what_most_pages_of_a_host_hold(spark):
    pick = random.Random(4)
    notice, phrase = "Read more stories in our weekly letter", "as the members of the town council said"
    bodies = [" ".join("".join(pick.choices("abcdefgh", k=6)) for _ in range(30)) for _ in range(12)]
    bodies[1] = bodies[0]
    bodies[2:5] = [f"{text} {phrase} {text[::-1]}" for text in bodies[2:5]]
    rows, expected = [], {}
    for i, body in enumerate(bodies):
        rows.append((i, f"http://plain/{i}", f"<div>{notice}</div><div>{body}</div><div>Page number {i}</div>"))
        rows.append((100 + i, f"http://marked/{i}", f"<main><div>{notice}</div><p>{body}</p></main><div>Page number {i}</div>"))
        expected |= {i: f"{body}\nPage number {i}", 100 + i: body}
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    for part_bytes in (1 << 20, 1000):
        assert {r.page_id: r.text for r in main_text.main_text(pages, part_bytes).collect()} == expected


def test_headlines_in_a_menu_stay_in_their_articles(spark):
    titles = ["Council votes on its new budget", "Rain floods the northern valley", "Old theatre opens its doors again", "Harbour ferry returns in spring"]
    menu = "<nav>" + "".join(f"<li>{title}</li>" for title in titles) + "</nav>"
    rows = [(i, f"http://news/{i}", f"{menu}<article><h1>{title}</h1><p>{str(i) * 30}</p></article>") for i, title in enumerate(titles)]
    # Two pages with one article, whose menus differ.
    rows += [(10 + i, f"http://two/{i}", f"<nav>{i}</nav><article><p>{titles[0]}</p><p>{i}</p></article>") for i in range(2)]
    found = {r.page_id: r.text for r in main_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: f"{title}\n{str(i) * 30}" for i, title in enumerate(titles)} | {10 + i: f"{titles[0]}\n{i}" for i in range(2)}


def test_token_shards_round_trip(docs, tmp_path):
    ranks = {bytes([i]): i for i in range(256)}
    shards = token_shards.token_shards(docs.where("doc_id is not null").dropDuplicates(["doc_id"]), ranks, stride=64, shard_sequences=10).cache()
    parts = {}
    for shard in shards.collect():
        data = np.frombuffer(bytes(shard.tokens), np.uint16).reshape(-1, 64)
        for row, doc, piece, n in zip(data, shard.doc_ids, shard.pieces, shard.lengths):
            parts[doc, piece] = bytes(row[:n].astype(np.uint8))
    texts = {doc: b"".join(parts[k] for k in sorted(parts) if k[0] == doc).decode() for doc, _ in parts}
    assert texts == {r.doc_id: r.text for r in docs.collect() if r.text and r.doc_id is not None}
    files = token_shards.write_shard_files(shards, str(tmp_path)).collect()
    assert all(len(open(f.file, "rb").read()) == f.n_bytes for f in files)


def test_training_order_does_not_depend_on_partitions(docs):
    ranks = {bytes([i]): i for i in range(256)}
    one, two = (token_shards.token_shards(docs.repartition(n), ranks, stride=64, shard_sequences=10).orderBy("shard").collect() for n in (1, 7))
    assert one == two and len(one) > 5
    assert [r.first_slot for r in one] == [10 * i for i in range(len(one))]


def test_empty_tables(empty):
    for operator in (passages.remove_passages, lines.drop_shared_lines, near_copies.near_copy_groups, merkle.compare_with_next,
                     mixing.repeat_to_mix, packing.pack_documents, language.in_known_language):
        assert operator(empty).count() == 0
