"""Find and remove passages that a corpus repeats, exactly and to the byte.

A suffix array of a whole corpus would not fit any task, so suffixes are compared only where they
can share a passage. Of every window of ``least`` bytes, the part with the smallest hash is its
anchor; equal windows have equal anchors at the same place, wherever they stand. All windows that
have one anchor in common form a context, a piece of text of less than twice the window.

* Contexts that occur more than once as a whole are repeats as they are. Inside long copies,
  this is every context.
* Where different contexts have the same anchor, at the ends of copies, their texts are joined
  in an enhanced suffix array. A stack scan over its common-prefix lengths yields the tree of
  intervals; those whose suffixes differ in the byte before them are the maximal repeats, with
  all their occurrences.
* An anchor with more contexts than one array holds is split by the first window of its suffixes:
  all occurrences of a repeat share it. Where even these are too many, the upper part of the tree
  is built by aggregation, one branching at a time, until every branch fits an array.

Every repeated window lies in one of these repeats, so their union is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edupanel.llm.byte_arrays import mix64
from edupanel.llm.common import read_table, staged

LEAST = 200
ANCHOR = 64
#: Texts are scanned in pieces of this length; windows that cross a border belong to the first.
PIECE = 1 << 20
#: Contexts or suffixes in one suffix array, about. Larger groups are split before they are scanned.
ARRAY_CONTEXTS = 20_000
#: Odd multipliers, one for each doubling of the hashed length: 2^64 divided by the golden ratio, plus even steps.
STEPS = [np.uint64((0x9E3779B97F4A7C15 + 0x2545F4914F6CDD1E * i) % 2**64) for i in range(32)]


def rolling_hash(data: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of the ``length`` bytes at each start."""
    h, size, step = data.astype(np.uint64) + np.uint64(1), 1, 0
    while 2 * size <= length:
        h = h[:-size] * STEPS[step] + h[size:]
        size, step = 2 * size, step + 1
    if size < length:
        h = h[: len(data) - length + 1] * STEPS[step] + h[length - size :]
    return mix64(h)


def contexts(data: np.ndarray, least: int = LEAST, anchor: int = ANCHOR) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, first start and number of windows of each run of windows with one anchor."""
    n, width = len(data) - least + 1, least - anchor + 1
    h = rolling_hash(data, anchor)
    rows = np.full(-(-len(h) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    rows[: len(h)] = h
    rows = rows.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    smallest = np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])
    # A new anchor: another hash is smallest, or the last window started with its anchor.
    first = np.concatenate([[0], np.flatnonzero((smallest[1:] != smallest[:-1]) | (h[: n - 1] == smallest[:-1])) + 1])
    return smallest[first], first, np.diff(first, append=n)


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(np.asarray(values, np.uint64).view(np.int64))


def _find_contexts(least: int, anchor: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, value in enumerate(batch["text"]):
                text = value.as_buffer() if value.is_valid else b""
                data, parts = np.frombuffer(text, np.uint8), []
                for at in range(0, len(data) - least + 1, PIECE):
                    hashes, first, n = contexts(data[at : at + PIECE + least - 1], least, anchor)
                    parts.append((hashes, first + at, n))
                if not parts:
                    continue
                hashes, first, n = map(np.concatenate, zip(*parts))
                view = memoryview(text)
                whole = [xxhash.xxh3_64_intdigest(view[a:b]) for a, b in zip(first.tolist(), (first + n + least - 1).tolist())]
                yield pa.RecordBatch.from_arrays(
                    [_signed(hashes), _signed(whole), pa.repeat(batch["id"][row], len(n)), pa.repeat(batch["hash"][row], len(n)),
                     pa.array(first), pa.array(n, pa.int32())],
                    ["anchor", "context", "id", "hash", "start", "windows"])

    return scan


def intervals(common: list[int], before: list[int]) -> Iterator[tuple[int, int, int]]:
    """Maximal repeats of sorted suffixes as ``(length, first, last)``.

    ``common[i]`` is the common prefix of suffixes i - 1 and i, ``before[i]`` the byte before
    suffix i. An interval whose suffixes all follow the same byte is part of a longer repeat.
    """
    changes = np.concatenate([[0], np.cumsum(np.diff(before) != 0)]).tolist() if before else []
    stack = [(0, 0)]
    for i, length in enumerate([*common[1:], 0], 1):
        first = i - 1
        while length < stack[-1][0]:
            depth, first = stack.pop()
            if changes[i - 1] > changes[first]:
                yield depth, first, i - 1
        if length > stack[-1][0]:
            stack.append((length, first))


def _common_prefix(a: bytes, b: bytes) -> int:
    n = min(len(a), len(b))
    differ = int.from_bytes(a[:n]) ^ int.from_bytes(b[:n])
    return n - (differ.bit_length() + 7) // 8


def maximal_repeats(texts: list[bytes], least: int = LEAST) -> Iterator[tuple[int, list[tuple[int, int]]]]:
    """Maximal repeats of at least ``least`` bytes: length and all occurrences ``(text, start)``.

    The start of a text counts as a byte of its own, so repeats that begin there are reported.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(t) for t in texts])
    if len(data) < least:
        return
    owner = np.repeat(np.arange(len(texts)), sizes)
    ends = np.cumsum(sizes)
    starts = np.flatnonzero(np.arange(len(data)) + least <= ends[owner])
    h = rolling_hash(data, least)[starts]
    order = np.argsort(h, kind="stable")
    starts, h = starts[order], h[order]
    before = np.where(starts > (ends - sizes)[owner[starts]], data[starts - 1].astype(np.int64), -1 - owner[starts])
    heads = np.flatnonzero(np.concatenate([[True], h[1:] != h[:-1]]))
    diverse = np.minimum.reduceat(before, heads) != np.maximum.reduceat(before, heads) if len(heads) else heads
    kept = np.repeat(diverse, np.diff(heads, append=len(h)))
    found = []
    for s, b, prefix in zip(starts[kept].tolist(), before[kept].tolist(), h[kept].tolist()):
        text = int(owner[s])
        at = s - int(ends[text] - sizes[text])
        found.append((prefix, texts[text][at:], b, text, at))
    yield from _repeats(found)


def _repeats(found: list[tuple[int, bytes, int, int, int]]) -> Iterator[tuple[int, list[tuple[int, int]]]]:
    """Maximal repeats among suffixes given as ``(group, suffix, byte before, text, start)``; groups have none in common."""
    found.sort()
    common = [0] * len(found)
    for i in range(1, len(found)):
        if found[i][0] == found[i - 1][0]:
            common[i] = _common_prefix(found[i - 1][1], found[i][1])
    for length, first, last in intervals(common, [x[2] for x in found]):
        yield length, [(x[3], x[4]) for x in found[first : last + 1]]


def _occurrences(table: pa.Table, found: list[tuple[int, int, int, int]]) -> pa.Table:
    """Rows for ``(row, start, length, hash of the repeat)``."""
    row, start, length, repeat = map(list, zip(*found)) if found else ([], [], [], [])
    row = pa.array(row, pa.int64())
    return pa.table({"anchor": table["anchor"].take(row), "context": table["context"].take(row), "repeat": _signed(repeat),
                     "at": pa.array(start, pa.int32()), "length": pa.array(length, pa.int32())})


def _scan_array(least: int, nested: bool):
    def scan(table: pa.Table) -> pa.Table:
        texts, copied = table["bytes"].to_pylist(), table["copied"].to_pylist()
        found, longest = [], {}
        for size, places in maximal_repeats(texts, least):
            if nested:
                text, at = places[0]
                repeat = xxhash.xxh3_64_intdigest(texts[text][at : at + size])
                found += [(text, at, size, repeat) for text, at in places if not (copied[text] and size == len(texts[text]))]
            else:
                for place in places:
                    longest[place] = max(size, longest.get(place, 0))
        last = (-1, 0)
        for (text, at), size in sorted(longest.items()):
            if last < (text, at + size):
                last = (text, at + size)
                found.append((text, at, size, xxhash.xxh3_64_intdigest(texts[text][at : at + size])))
        return _occurrences(table, found)

    return scan


def _scan_suffixes(table: pa.Table) -> pa.Table:
    suffixes, starts, copied = (table[c].to_pylist() for c in ("suffix", "at", "copied"))
    rows = list(zip(table["branch"].to_pylist(), suffixes, table["before"].to_pylist(), range(len(table)), starts))
    found = []
    for size, places in _repeats(rows):
        repeat = xxhash.xxh3_64_intdigest(suffixes[places[0][0]][:size])
        found += [(row, at, size, repeat) for row, at in places if not (copied[row] and at == 0 and size == len(suffixes[row]))]
    return _occurrences(table, found)


def _branchings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Where each group of suffixes branches: what its first and last suffix have in common, all have."""
    for batch in batches:
        depth, repeat = [], []
        for low, high in zip(batch["low"].to_pylist(), batch["high"].to_pylist()):
            depth.append(_common_prefix(low, high))
            repeat.append(xxhash.xxh3_64_intdigest(low[: depth[-1]]))
        yield pa.RecordBatch.from_arrays([batch["branch"], pa.array(depth, pa.int32()), _signed(repeat)], ["branch", "length", "repeat"])


def _cut_contexts(least: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = batch["wanted"]
            rows = np.repeat(np.arange(len(batch)), wanted.value_lengths().to_numpy())
            fields = wanted.flatten()
            first, n = fields.field("start").to_numpy(), fields.field("windows").to_numpy()
            texts = [x.as_buffer() for x in batch["text"]]
            cuts = [texts[r][a : a + k + least - 1].to_pybytes() for r, a, k in zip(rows.tolist(), first.tolist(), n.tolist())]
            for i in range(0, len(cuts), ARRAY_CONTEXTS):
                part = slice(i, i + ARRAY_CONTEXTS)
                yield pa.RecordBatch.from_arrays([fields.field(c)[part] for c in ("anchor", "context", "many", "copied")] + [pa.array(cuts[part], pa.binary())],
                                                 ["anchor", "context", "many", "copied", "bytes"])

    return cut


def _windows(least: int):
    """The windows of each context, with the byte before them; the first has one of its own."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for anchor, context, text in zip(batch["anchor"], batch["context"], batch["bytes"]):
                data = np.frombuffer(text.as_buffer(), np.uint8)
                h = rolling_hash(data, least)
                before = np.concatenate([[context.as_py()], data[: len(h) - 1].astype(np.int64)])
                yield pa.RecordBatch.from_arrays([pa.repeat(anchor, len(h)), pa.repeat(context, len(h)), _signed(h), pa.array(np.arange(len(h)), pa.int32()), pa.array(before)],
                                                 ["anchor", "context", "window", "at", "before"])

    return split


def _repeats_of_large_anchors(cut: DataFrame, least: int) -> DataFrame:
    """Maximal repeats in the context texts ``cut`` of anchors that have too many for one array.

    All occurrences of a repeat have their first window in common, so suffixes are grouped by it.
    A group that is still too large shares some text up to the place where it branches: that is a
    repeat, and each branch is a group of its own in the next turn. Every turn goes at least one
    byte deeper into texts of less than two windows.
    """
    windows = staged(cut.mapInArrow(_windows(least), "anchor long, context long, window long, at int, before long"), "windows")
    diverse = F.min("before") != F.max("before")
    again = windows.groupBy("window").agg(diverse.alias("diverse")).where("diverse").select("window")
    places = windows.join(again, "window").groupBy("anchor", "context").agg(F.collect_list(F.struct("window", "at", "before")).alias("places"))
    suffixes = (
        cut.join(places, ["anchor", "context"]).select("anchor", "context", "copied", "bytes", F.inline("places"))
        .select("anchor", "context", "copied", "at", "before", F.substr("bytes", F.col("at") + 1).alias("suffix"), F.col("window").alias("branch"))
    )
    out = "anchor long, context long, repeat long, at int, length int"
    found = []
    while True:
        suffixes = staged(suffixes, "suffixes")
        groups = suffixes.groupBy("branch").agg(F.count(F.lit(1)).alias("n"), diverse.alias("diverse"), F.min("suffix").alias("low"), F.max("suffix").alias("high"))
        groups = staged(groups.where("diverse"), "branches")
        small = suffixes.join(groups.where(F.col("n") <= ARRAY_CONTEXTS).select("branch", "n"), "branch")
        arrays = max(1, -(-(groups.where(F.col("n") <= ARRAY_CONTEXTS).agg(F.sum("n")).first()[0] or 0) // ARRAY_CONTEXTS))
        found.append(small.withColumn("array", F.pmod("branch", F.lit(arrays))).groupBy("array").applyInArrow(_scan_suffixes, out))
        large = groups.where(F.col("n") > ARRAY_CONTEXTS).select("branch", "low", "high")
        if large.isEmpty():
            return reduce(DataFrame.unionAll, found)
        deeper = suffixes.join(large.mapInArrow(_branchings, "branch long, length int, repeat long"), "branch")
        listed = F.col("copied") & (F.col("at") == 0) & (F.col("length") == F.octet_length("suffix"))
        found.append(deeper.where(~listed).select("anchor", "context", "repeat", "at", "length"))
        suffixes = deeper.where(F.octet_length("suffix") > F.col("length")).withColumn(
            "branch", F.xxhash64(F.substring("suffix", F.lit(1), F.col("length") + 1))).drop("length", "repeat")


def _keyed(docs: DataFrame, key: str, text: str) -> DataFrame:
    return docs.select(F.col(key).alias("id"), F.hash(text).alias("hash"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))


def _same_row(a: DataFrame, b: DataFrame) -> Column:
    return a["id"].eqNullSafe(b["id"]) & (a["hash"] == b["hash"])


def repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", least: int = LEAST, anchor: int = ANCHOR,
                      nested: bool = True) -> DataFrame:
    """Repeats of at least ``least`` bytes: ``repeat, length, id, hash, start``, one row per occurrence.

    A repeat is a hash of its text; ``hash`` is a hash of the document's text, which tells
    apart documents of one key. Long repeats come as overlapping pieces that together cover
    them. Every repeat is listed with all its occurrences; without ``nested``, those inside a
    longer repeat may be left out, which covers the same text in fewer rows. Nulls and texts
    shorter than ``least`` have none; repeated rows repeat each other.
    """
    rows = _keyed(docs, key, text)
    kind = rows.schema["id"].dataType.simpleString()
    found = rows.mapInArrow(_find_contexts(least, anchor), f"anchor long, context long, id {kind}, hash int, start long, windows int")
    shared = found.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.min("context").alias("low"), F.max("context").alias("high"))
    shared = shared.where("n > 1").select("anchor", (F.col("low") != F.col("high")).alias("mixed"))
    found = staged(found.join(shared, "anchor"), "shared_anchors")

    place = F.struct("id", "hash", "start", "windows")
    distinct = staged(found.where("mixed").groupBy("anchor", "context").agg(F.count(F.lit(1)).alias("copies"), F.min(place).alias("place")), "contexts")
    sizes = distinct.groupBy("anchor").agg((F.count(F.lit(1)) > ARRAY_CONTEXTS).alias("many"))
    wanted = (
        distinct.join(sizes, "anchor").groupBy("place.id", "place.hash")
        .agg(F.collect_list(F.struct("anchor", "context", "many", (F.col("copies") > 1).alias("copied"), "place.start", "place.windows")).alias("wanted"))
    )
    cut = (
        rows.join(wanted, _same_row(rows, wanted)).select("text", "wanted")
        .mapInArrow(_cut_contexts(least), "anchor long, context long, many boolean, copied boolean, bytes binary")
    )
    cut = staged(cut.dropDuplicates(["anchor", "context"]), "context_texts")
    arrays = max(1, -(-distinct.count() // ARRAY_CONTEXTS))
    inside = (
        cut.where("not many").withColumn("array", F.pmod("anchor", F.lit(arrays))).groupBy("array")
        .applyInArrow(_scan_array(least, nested), "anchor long, context long, repeat long, at int, length int")
    )
    large = cut.where("many")
    if not large.isEmpty():
        inside = inside.unionByName(_repeats_of_large_anchors(large, least))
    whole = (
        found.where("not mixed").select("anchor", "context", "id", "hash", "start", "windows")
        .unionByName(found.join(distinct.where("copies > 1").select("anchor", "context"), ["anchor", "context"]).drop("mixed"))
    )
    ends = found.where("mixed").join(inside, ["anchor", "context"])
    return whole.select(F.col("context").alias("repeat"), (F.col("windows") + least - 1).alias("length"), "id", "hash", "start").unionByName(
        ends.select("repeat", "length", "id", "hash", (F.col("start") + F.col("at")).alias("start")))


def remove_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", least: int = LEAST) -> DataFrame:
    """Each document without the passages that occur again in any document, itself included.

    Returns ``key, n_bytes, kept, removed``: the remaining bytes joined (a cut may fall inside a
    character) and the removed runs as ``start, end``. One row per row of ``docs``; a null text
    is empty.
    """
    rows = _keyed(docs, key, text)
    passages = repeated_passages(docs, key, text, least, nested=False)
    spans = passages.groupBy("id", "hash").agg(F.collect_set(F.struct("start", (F.col("start") + F.col("length")).alias("end"))).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed = [], []
            for value, found in zip(batch["text"], batch["spans"]):
                data, runs = value.as_buffer().to_pybytes(), []
                if found.is_valid:
                    start, end = (found.values.field(c).to_numpy() for c in ("start", "end"))
                    order = np.argsort(start, kind="stable")
                    start, reach = start[order], np.maximum.accumulate(end[order])
                    fresh = np.concatenate([[True], start[1:] > reach[:-1]])
                    last = np.concatenate([np.flatnonzero(fresh)[1:] - 1, [len(start) - 1]])
                    runs = [{"start": a, "end": b} for a, b in zip(start[fresh].tolist(), reach[last].tolist())]
                edges = [0, *[x for run in runs for x in (run["start"], run["end"])], len(data)]
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
                removed.append(runs)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array([len(x.as_buffer()) for x in batch["text"]], pa.int64()), pa.array(kept, pa.binary()),
                 pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                ["id", "n_bytes", "kept", "removed"])

    kind = rows.schema["id"].dataType.simpleString()
    joined = rows.join(spans, _same_row(rows, spans), "left").select(rows["id"], "text", "spans")
    out = joined.mapInArrow(cut, f"id {kind}, n_bytes long, kept binary, removed array<struct<start: long, end: long>>")
    return out.withColumnRenamed("id", key)


def kept_passage_digests(spark: SparkSession, base: str) -> DataFrame:
    """Per document, its bytes, how many stand in repeated passages, and the SHA-256 of the rest."""
    kept = remove_passages(read_table(spark, base, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
                       F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
