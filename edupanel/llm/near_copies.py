"""Near copies: documents whose sets of word shingles have a Jaccard similarity of 0.75 or more.

Documents with equal sets are one set from the start. The search for similar sets is lossless:

* Tokens (hashed shingles) have a global order, rare ones first. Two similar sets of n tokens
  have a common token among the first n - ceil(0.75 n) + 1 of each, so rare tokens of this prefix
  are indexed one by one.
* A prefix that reaches frequent tokens is extended, and combinations of two frequent tokens that
  follow each other are indexed instead. If a set lacks a tokens of the other, and the other b of
  this one, at most a + b such neighbours are torn apart. Similarity of 0.75 means 2 a + b <= n / 2,
  so among the first n / 2 + 2 tokens at least one pair of neighbours survives in both sets.

How frequent a token is comes from a counting sketch of fixed size over all documents. Its errors
can make the search slower but never lose a pair.

Most sets that share a signature are not similar. Each set has a row of bits, one or two a token,
that tells whether an odd number of its tokens falls on a bit. Two sets differ in at least as many
tokens as their bits differ, so most pairs are ruled out without the sets. The rest is verified on
the whole sets, which are stored for these pairs only: first every set against three others of each
list, which covers short lists; then, in long lists that are still in several parts, against one
more, and the sets of different parts against each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edupanel.llm.byte_arrays import mix64
from edupanel.llm.common import hashable, read_table, release_shuffles, staged

WORDS = 5
SKETCH_BITS, SKETCH_BLOCKS = 22, 64
#: Size of the filter of listed sets: 2 MB, and at most 16 million numbers that Spark's driver receives for it.
FILTER_BITS = 24
#: Tokens that the sketch counts so many times more often than the average slot are frequent.
FREQUENT = 8
#: Sets up to this size index every prefix token alone: they may have no pair of neighbours.
SMALL = 12
#: Lists of so many sets have all their pairs among the partners: the first and the last with all, and neighbours.
SHORT_LIST = 4
#: Signatures are listed in so many parts, one after the other, which bounds what one shuffle holds.
LIST_PARTS = 2
#: Texts whose signatures leave a task together.
TOGETHER = 1000
#: Earlier signatures that a long list's row carries, to tell that a pair has met before.
EARLIER = 8

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[32, *range(9, 14)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Odd multipliers that tell positions apart, in a word and in a shingle.
PLACES = mix64(np.arange(1, 4097, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def shingle_set(text: bytes | memoryview | pa.Buffer, words: int = WORDS) -> np.ndarray:
    """Sorted distinct hashes of a text's shingles; a text with fewer words is one shingle."""
    data = np.frombuffer(text, np.uint8)
    space = IS_SPACE[data]
    starts = np.flatnonzero(~space & np.concatenate([[True], space[:-1]])) if len(data) else data
    if not len(starts):
        return np.zeros(0, np.uint64)
    data, space = data[starts[0] :], space[starts[0] :]
    starts = starts - starts[0]
    place = np.arange(len(data)) - np.repeat(starts, np.diff(starts, append=len(data)))
    letters = (LOWER[data].astype(np.uint64) + np.uint64(1)) * PLACES[place % 4096] + (place // 4096).astype(np.uint64)
    letters[space] = 0
    word = mix64(np.add.reduceat(letters, starts))
    size = min(words, len(word))
    total = np.full(len(word) - size + 1, size, np.uint64)
    for k in range(size):
        total += word[k : k + len(total)] * PLACES[k]
    return np.unique(mix64(total))


def _smaller(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(start, TOGETHER) for batch in batches for start in range(0, len(batch), TOGETHER))


def _sets(column: pa.Array) -> Iterator[np.ndarray]:
    return (shingle_set(value.as_buffer() if value.is_valid else b"") for value in column)


def _name(tokens: np.ndarray) -> int:
    """A set's name: equal sets have equal names."""
    return int(np.uint64(xxhash.xxh3_64_intdigest(tokens.tobytes())).view(np.int64)) if len(tokens) else 0


def _shortened(tokens: np.ndarray) -> bytes:
    """The first 48 bits of each token: in one set of a million tokens, two are mistaken for one once in 500 sets."""
    return tokens.astype(">u8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def _tokens(shortened: pa.Buffer) -> np.ndarray:
    wide = np.zeros((len(shortened) // 6, 8), np.uint8)
    wide[:, 2:] = np.frombuffer(shortened, np.uint8).reshape(-1, 6)
    return wide.view(">u8").ravel().astype(np.uint64)


def odd_bits(tokens: np.ndarray) -> np.ndarray:
    """Bits, a power of two of them, on which an odd number of ``tokens`` falls, as bytes."""
    size = max(64, 1 << int(len(tokens) - 1).bit_length()) if len(tokens) else 64
    found = np.bincount((tokens & np.uint64(size - 1)).astype(np.int64), minlength=size)
    return np.packbits((found & 1).astype(np.uint8))


def least_difference(one: np.ndarray, two: np.ndarray) -> int:
    """In how many tokens two sets differ at least, by their :func:`odd_bits`."""
    if len(one) > len(two):
        one, two = two, one
    while len(two) > len(one):
        # The upper half falls on the lower one, as if there had been half as many bits.
        two = two[: len(two) // 2] ^ two[len(two) // 2 :]
    return int(np.bitwise_count(one ^ two).sum())


def _filter_slot(name: Column) -> Column:
    return F.shiftrightunsigned(name, 64 - FILTER_BITS).cast("int")


def _slots(tokens: np.ndarray) -> np.ndarray:
    return (tokens >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Name, size and bits of each set, and in the end the task's sketch in blocks; counts stop at 255."""
    fields = ["id", "set", "n", "bits", "block", "counts"]
    counts = np.zeros(2**SKETCH_BITS, np.uint8)
    kind = pa.null()
    for batch in batches:
        kind, names, sizes, bits = batch["id"].type, [], [], []
        for tokens in _sets(batch["text"]):
            names.append(_name(tokens))
            sizes.append(len(tokens))
            bits.append(odd_bits(tokens).tobytes())
            slots = _slots(tokens)
            counts[slots] += counts[slots] < 255
        yield pa.RecordBatch.from_arrays([batch["id"], pa.array(names, pa.int64()), pa.array(sizes, pa.int64()), pa.array(bits, pa.binary()), pa.nulls(len(batch), pa.int32()), pa.nulls(len(batch), pa.binary())], fields)
    if counts.any():
        blocks = [block.tobytes() for block in np.split(counts, SKETCH_BLOCKS)]
        empty = [pa.nulls(SKETCH_BLOCKS, t) for t in (kind, pa.int64(), pa.int64(), pa.binary())]
        yield pa.RecordBatch.from_arrays([*empty, pa.array(range(SKETCH_BLOCKS), pa.int32()), pa.array(blocks, pa.binary())], fields)


def _add_up(table: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(x.as_buffer(), np.uint8).astype(np.uint32) for x in table["counts"])
    return pa.table({"block": table["block"][:1], "counts": pa.array([total.tobytes()], pa.binary())})


def token_counts(sketches: DataFrame) -> np.ndarray:
    """How many documents have a token in each slot of the sketch, over all tasks' ``block, counts``."""
    parts = sketches.groupBy("block").applyInArrow(_add_up, "block int, counts binary").collect()
    blocks = {row["block"]: np.frombuffer(bytes(row["counts"]), np.uint32) for row in parts}
    return np.concatenate([blocks[i] for i in range(SKETCH_BLOCKS)]) if blocks else np.zeros(2**SKETCH_BITS, np.uint32)


def signatures(tokens: np.ndarray, counts: np.ndarray, frequent: float) -> tuple[np.ndarray, np.ndarray]:
    """What a set is indexed by: single tokens of its prefix, and neighbours of frequent tokens.

    With each signature comes how many of the set's tokens another set surely lacks, if this is
    the first signature that both have: the tokens before it in the global order.
    """
    n = len(tokens)
    prefix = n - (3 * n + 3) // 4 + 1
    found = counts[_slots(tokens)]
    often = found > frequent
    rare, common = tokens[~often], tokens[often]
    # The number of binary digits of the count, then the token: one number to sort by.
    digits = np.frexp(found[~often].astype(np.float32))[1].astype(np.uint64)
    rare = np.sort((digits << np.uint64(58)) | (rare >> np.uint64(6)))
    singles = np.concatenate([rare, common])[:prefix] if n <= SMALL else rare[:prefix]
    if len(rare) >= prefix:
        return singles, np.arange(len(singles))
    common = common[: n // 2 + 2]
    neighbours = mix64(common[:-1] * PLACES[0] + common[1:] * PLACES[1])
    return np.concatenate([singles, neighbours]), np.concatenate([np.arange(len(singles)), np.full(len(neighbours), len(rare))])


def _not_ruled_out(pairs: DataFrame, bits: DataFrame) -> DataFrame:
    """Of pairs ``a, b`` of set names, those that may be similar enough by their bits: no similar pair is missing."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, two = ([np.frombuffer(x.as_buffer(), np.uint8) for x in batch[c]] for c in ("bits_a", "bits_b"))
            least = np.array([least_difference(*x) for x in zip(one, two)], np.int64)
            yield batch.select(["a", "b"]).filter(pa.array(7 * least <= batch["n"].to_numpy()))

    one, two = (bits.select(F.col("set").alias(x), F.col("n").alias(f"n_{x}"), F.col("bits").alias(f"bits_{x}")) for x in "ab")
    both = pairs.join(one, "a").join(two, "b").select("a", "b", (F.col("n_a") + F.col("n_b")).alias("n"), "bits_a", "bits_b")
    return both.mapInArrow(compare, "a long, b long")


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Of pairs ``a, b`` of set names, those similar enough. The sets of a meet at b."""
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, two in zip(batch["tokens_a"], batch["tokens_b"]):
                one, two = (_tokens(x.as_buffer()) for x in (one, two))
                both = len(np.intersect1d(one, two, assume_unique=True))
                keep.append(100 * both >= 75 * (len(one) + len(two) - both))
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    one, two = (sets.select(F.col("set").alias(x), F.col("tokens").alias(f"tokens_{x}")) for x in "ab")
    return pairs.join(one, "a").join(two, "b").select("a", "b", "tokens_a", "tokens_b").mapInArrow(verify, "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """``node, part`` of each linked node: ``part`` is the smallest node that can be reached.

    Every node takes the smallest label among its neighbours, then the label of its label, until
    nothing changes; the number of rounds grows with the logarithm of the longest path.
    """
    both = staged(links.select("a", "b").unionAll(links.select("b", "a")).distinct(), "links")
    labels = staged(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("part")).select("node", F.least("node", "part").alias("part")), "labels")
    while True:
        near = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("part").alias("near"))
        step = labels.join(near, F.col("node") == F.col("a")).select("node", F.col("part").alias("old"), F.least("part", "near").alias("via"))
        jump = labels.select(F.col("node").alias("via"), F.col("part").alias("far"))
        new = staged(step.join(jump, "via").select("node", "old", F.least("via", "far").alias("part")), "labels")
        labels = new.select("node", "part")
        if new.where("part != old").isEmpty():
            return labels


def near_copy_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, n_shingles, component_id``: the smallest key reachable by links, one row per row of ``docs``.

    Texts without words (null, empty, white space) are linked with nothing. Repeated rows are
    linked with each other. A null key never names a group that has another key.
    """
    texts = docs.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    described = staged(texts.mapInArrow(_describe, f"id {kind}, set long, n long, bits binary, block int, counts binary"), "set_names")
    named = described.where("block is null").select("id", "set", "n")
    counts = token_counts(described.where("block is not null").select("block", "counts"))
    context = docs.sparkSession.sparkContext
    shared, frequent = context.broadcast(counts), FREQUENT * max(1.0, float(counts.mean()))

    def listed(part: int) -> DataFrame:
        """Lists of the signatures in one part."""
        def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            seen = set()
            for batch in _smaller(batches):
                found, missed, names, sizes, many = [], [], [], [], []
                for tokens in _sets(batch["text"]):
                    name = _name(tokens)
                    if len(tokens) and name not in seen:
                        seen.add(name)
                        one, two = signatures(tokens, shared.value, frequent)
                        here = one % np.uint64(LIST_PARTS) == part
                        found.append(one[here])
                        missed.append(two[here])
                        names.append(name)
                        sizes.append(len(tokens))
                        many.append(len(found[-1]))
                if found:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate(found).view(np.int64)), pa.array(np.repeat(np.array(names, np.int64), many)),
                         pa.array(np.repeat(np.array(sizes, np.int32), many)), pa.array(np.concatenate(missed).astype(np.int32))],
                        ["signature", "set", "n", "missed"])

        lists = staged(_with_partners(texts.select("text").mapInArrow(index, "signature long, set long, n int, missed int")), "signature_lists")
        release_shuffles(docs.sparkSession)
        return lists

    lists = reduce(DataFrame.unionAll, [listed(part) for part in range(LIST_PARTS)])

    bits = described.where("n > 0").select("set", "n", "bits").dropDuplicates(["set"])
    near = lists.select("set", F.explode("partners").alias("other"))
    near = near.select(F.least("set", "other").alias("a"), F.greatest("set", "other").alias("b")).distinct()
    tested = staged(_not_ruled_out(near, bits), "pairs")
    sets = _whole_sets(tested, texts)
    links = staged(_linked(tested, sets), "links")
    labels = components(links)
    release_shuffles(docs.sparkSession)

    # One more round on the sets at hand joins most parts, so that few are left to compare in full.
    lists = lists.where(F.col("many") > SHORT_LIST)
    more = _not_ruled_out(_one_more_partner(lists, labels).join(tested, ["a", "b"], "left_anti"), bits)
    links = links.unionByName(staged(_linked(staged(more, "pairs"), sets), "links"))
    labels = components(links)
    release_shuffles(docs.sparkSession)

    far = staged(_not_ruled_out(_across_parts(lists, labels).join(tested, ["a", "b"], "left_anti"), bits), "pairs")
    if not far.isEmpty():
        labels = components(links.unionByName(staged(_linked(far, _whole_sets(far, texts)), "links")))
    release_shuffles(docs.sparkSession)

    grouped = named.join(labels, F.col("set") == F.col("node"), "left").withColumn("part", F.coalesce("part", "set"))
    smallest = grouped.where("n > 0").groupBy("part").agg(F.min("id").alias("component_id"))
    return (
        grouped.join(smallest.withColumnRenamed("part", "of"), (F.col("part") == F.col("of")) & (F.col("n") > 0), "left")
        .select(F.col("id").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))
    )


def _whole_sets(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """``set, tokens`` of the sets in ``pairs``, made from the texts again."""
    # A filter of fixed size tells tasks which sets are in pairs, so no text has to meet a pair. Sets
    # that pass by chance only cost space.
    slots = pairs.select(F.explode(F.array(_filter_slot(F.col("a")), _filter_slot(F.col("b")))).alias("slot")).distinct().toPandas()["slot"]
    paired = np.zeros(2**FILTER_BITS, bool)
    paired[slots.to_numpy(np.int64)] = True
    paired = pairs.sparkSession.sparkContext.broadcast(np.packbits(paired))

    def whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, seen = paired.value, set()
        for batch in _smaller(batches):
            found = {}
            for tokens in _sets(batch["text"]):
                name = _name(tokens)
                slot = (name % 2**64) >> (64 - FILTER_BITS)
                if len(tokens) and name not in seen and wanted[slot >> 3] >> (7 - (slot & 7)) & 1:
                    seen.add(name)
                    found[name] = _shortened(tokens)
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.int64()), pa.array(found.values(), pa.binary())], ["set", "tokens"])

    sets = staged(texts.select("text").mapInArrow(whole_sets, "set long, tokens binary").dropDuplicates(["set"]), "sets")
    release_shuffles(pairs.sparkSession)
    return sets


def _may_link(n: Column, missed: Column, other: Column) -> Column:
    """False where too many tokens differ.

    For similar sets, those that only one has are at most 1/7 of the sum of their sizes. Their
    first common signature passes.
    """
    sizes, differ = n + other["n"], missed + other["missed"]
    most = F.least(n - missed, other["n"] - other["missed"])
    return (7 * differ <= sizes) & (7 * most >= 3 * sizes)


def _with_partners(lists: DataFrame) -> DataFrame:
    """Rows of lists with several sets, each with ``many``, the size of its list, and ``partners`` to compare it with.

    Partners are the first and the last set of the list, and the one before in a short list; in a long
    one, the set with the smallest hash, so that the lists of a group mostly choose the same. Rows of
    short lists without partners are left out, as nothing else will be asked of them.
    """
    ordered = Window.partitionBy("signature").orderBy("set")
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # Tasks with equal texts have listed the same set each.
    lists = lists.withColumns({"first": F.first("set").over(whole), "last": F.last("set").over(whole), "before": F.lag("set").over(ordered)})
    lists = lists.where((F.col("first") != F.col("last")) & ~F.col("set").eqNullSafe(F.col("before"))).select("signature", "set", "n", "missed")
    member = F.struct("set", "n", "missed")
    chosen = F.min(F.struct(F.xxhash64("set").alias("order"), member.alias("member"))).over(whole)["member"]
    lists = lists.withColumns({"many": F.count("*").over(whole), "other0": F.first(member).over(whole), "other1": F.last(member).over(whole),
                               "before": F.lag(member).over(ordered), "chosen": chosen})
    lists = lists.withColumn("other2", F.when(F.col("many") <= SHORT_LIST, F.col("before")).otherwise(F.col("chosen")))
    n, missed = F.col("n"), F.col("missed")
    partners = [F.when((F.col(f"other{i}.set") != F.col("set")) & _may_link(n, missed, F.col(f"other{i}")), F.col(f"other{i}.set")) for i in range(3)]
    lists = lists.select("signature", "set", "n", "missed", "many", F.array_compact(F.array(*partners)).alias("partners"))
    return lists.where((F.col("many") > SHORT_LIST) | (F.size("partners") > 0))


def _in_parts(lists: DataFrame, labels: DataFrame) -> DataFrame:
    return lists.join(labels, F.col("set") == F.col("node"), "left").withColumn("part", F.coalesce("part", "set")).drop("node")


def _pairs(rows: DataFrame) -> DataFrame:
    return rows.select(F.least("set", "other.set").alias("a"), F.greatest("set", "other.set").alias("b")).distinct()


def _one_more_partner(lists: DataFrame, labels: DataFrame) -> DataFrame:
    """Distinct pairs ``a < b`` of each set and one of its list, another in each list, if they are in different parts."""
    member = F.struct(F.xxhash64("set", "signature").alias("order"), "set", "n", "missed", "part")
    rows = _in_parts(lists, labels).withColumn("other", F.min(member).over(Window.partitionBy("signature")))
    return _pairs(rows.where((F.col("part") != F.col("other.part")) & _may_link(F.col("n"), F.col("missed"), F.col("other"))))


def _across_parts(lists: DataFrame, labels: DataFrame) -> DataFrame:
    """Distinct pairs ``a < b`` of sets that share a list and may link, but are in different parts.

    Members of a list's largest part are not compared with each other, so the work grows with the
    members outside of it. Two sets often share many lists. A list leaves their pair out if both
    sets have one of the signatures just before this one in common; their first list has none.
    """
    one_list = Window.partitionBy("signature")
    before = Window.partitionBy("set").orderBy("missed", "signature").rowsBetween(-EARLIER, -1)
    rows = _in_parts(lists, labels)
    rows = rows.withColumn("low", F.min("part").over(one_list)).withColumn("high", F.max("part").over(one_list)).where("low != high")
    rows = rows.withColumn("size", F.count("*").over(Window.partitionBy("signature", "part")))
    rows = rows.withColumn("outside", F.col("part") != F.max(F.struct("size", "part")).over(one_list)["part"])
    rows = rows.withColumn("earlier", F.collect_list("signature").over(before))
    rows = staged(rows.select("signature", "set", "n", "missed", "part", "outside", "earlier"), "open_lists")
    others = rows.select("signature", F.struct("set", "n", "missed", "part", "outside", "earlier").alias("other"))
    once = ~F.col("other.outside") | (F.col("set") < F.col("other.set"))
    return _pairs(rows.where("outside").join(others, "signature").where(
        once & (F.col("part") != F.col("other.part")) & _may_link(F.col("n"), F.col("missed"), F.col("other"))
        & ~F.arrays_overlap("earlier", "other.earlier")))


def document_near_copies(spark: SparkSession, base: str) -> DataFrame:
    """Every document with the size of its shingle set and the group of near copies it is in."""
    return near_copy_groups(read_table(spark, base, "documents"))


def one_of_each_group(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Keep one row of each group of near copies, and every row that has none.

    The row with the smallest key stays; null keys come last. Rows are told apart by a hash of their
    content, so of rows with the same key, or with none, only near copies go. ``docs`` must give the
    same rows each time it is read.
    """
    content = hashable(docs)
    name = [F.xxhash64(*content).alias("a"), F.hash(*content).alias("b")]
    row = F.struct(F.col(f"`{key}`").isNull().alias("last"), F.col(f"`{key}`").alias("key"), *name)
    groups = near_copy_groups(docs.select(row.alias("row"), F.col(f"`{text}`").alias("text")), "row").where("n_shingles > 0")
    # Only what goes and what is repeated is stored. Mostly that is little, and Spark need not shuffle the texts to leave it out.
    other = (F.col("row.a") != F.col("component_id.a")) | (F.col("row.b") != F.col("component_id.b"))
    copies = groups.groupBy("row.a", "row.b").agg(F.bool_or(other).alias("gone"), F.count(F.lit(1)).alias("many"))
    copies = staged(copies.where("gone or many > 1"), "copies")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), *name)
    kept = rows.join(copies, ["a", "b"], "left_anti")
    repeated = copies.where("not gone").select("a", "b")
    if not repeated.isEmpty():
        kept = kept.unionAll(rows.join(repeated, ["a", "b"], "left_semi").dropDuplicates(["a", "b"]))
    return kept.select("row.*")
