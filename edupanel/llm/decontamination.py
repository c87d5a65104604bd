"""Find benchmark texts that stand in a corpus word for word, and remove the documents that hold them.

Every task sorts the word suffixes of its own documents into suffix arrays of bounded size. Each
suffix of the benchmark texts is then searched in all of them, one word after the other: the
suffixes that still agree are an interval of the array, and a binary search finds where its next
word begins and ends. The last interval that is not empty is the longest verbatim match.

Benchmark texts travel to the tasks in blocks of bounded size, one pass over the documents each.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edupanel.llm.common import read_table, staged

#: Consecutive words that count as a copy; a shorter benchmark text counts as a whole.
WINDOW = 10
#: A word, once A-Z are lower-cased: digits, letters and everything beyond ASCII.
WORDS = re.compile(rb"[0-9a-z\x80-\xff]+")
#: Words of benchmark text in one block, about, and in one piece of a long text.
BLOCK_WORDS, PIECE_WORDS = 1 << 20, 1 << 16
#: Bytes of documents in one suffix array; a longer document has one of its own.
SHARD_BYTES = 8 << 20


def words_of(text: bytes) -> list[bytes]:
    return WORDS.findall(text.lower())


class SuffixArray:
    """Suffixes of a row of word numbers, sorted by their first ``depth`` words.

    0 stands for a word that no search asks for, and for the end of a document. No suffix starts there.
    """

    def __init__(self, words: np.ndarray, depth: int):
        self.words = np.concatenate([words, np.zeros(2 * depth, np.int64)])
        at = np.flatnonzero(words)
        bits = max(1, int(words.max(initial=0)).bit_length())
        known = min(depth, 62 // bits)
        key = reduce(lambda key, j: (key << bits) | self.words[at + j], range(known), np.zeros(len(at), np.int64))
        while True:
            order = np.argsort(key)
            if known >= depth or not len(at):
                break
            # Suffixes are ranked by the words sorted so far; two ranks side by side sort twice as many.
            rank = np.zeros(len(self.words), np.int64)
            rank[at[order]] = 1 + np.cumsum(np.diff(key[order], prepend=key[order[0]]) != 0)
            if rank[at[order[-1]]] == len(at):
                break
            key = (rank[at] << 32) | rank[at + known]
            known *= 2
        self.starts = at[order]

    def _bound(self, low: np.ndarray, high: np.ndarray, place: int, word: np.ndarray, after: bool) -> np.ndarray:
        """First suffix in ``low .. high`` whose word at ``place`` is not below (or is beyond) ``word``."""
        low, high = low.copy(), high.copy()
        while (open_ := low < high).any():
            middle = (low + high) >> 1
            found = self.words[self.starts[np.minimum(middle, len(self.starts) - 1)] + place]
            below = found <= word if after else found < word
            low = np.where(open_ & below, middle + 1, low)
            high = np.where(open_ & ~below, middle, high)
        return low

    def longest(self, asked: np.ndarray, starts: np.ndarray, most: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Longest match of each suffix ``asked[start:]``, of up to ``most`` words: length, and interval of suffixes."""
        length = np.zeros(len(starts), np.int64)
        first, last = np.zeros(len(starts), np.int64), np.full(len(starts), len(self.starts))
        rows = np.flatnonzero(most > 0)
        while len(rows) and len(self.starts):
            place = int(length[rows[0]])
            word = asked[starts[rows] + place]
            low = self._bound(first[rows], last[rows], place, word, False)
            high = self._bound(low, last[rows], place, word, True)
            on = low < high
            rows = rows[on]
            first[rows], last[rows] = low[on], high[on]
            length[rows] += 1
            rows = rows[length[rows] < most[rows]]
        return length, first, last


class Benchmark:
    """A block of benchmark texts: their words as numbers, and their windows without repeats."""

    def __init__(self, items: pa.Table, window: int):
        texts = [words_of(text) for text in items["words"].to_pylist()]
        self.numbers: dict[bytes, int] = {}
        for words in texts:
            for word in words:
                self.numbers.setdefault(word, len(self.numbers) + 1)
        sizes = np.array([len(words) for words in texts], np.int64)
        self.words = np.fromiter((n for words in texts for n in [*map(self.numbers.get, words), 0]), np.int64)
        self.items, self.offsets = items["item"].combine_chunks(), items["start"].to_numpy()
        self.text_starts = np.cumsum(sizes + 1) - sizes - 1
        found: dict[bytes, list[int]] = {}
        for row, (start, size) in enumerate(zip(self.text_starts.tolist(), sizes.tolist())):
            for at in range(start, start + min(size, max(1, size - window + 1))):
                found.setdefault(self.words[at : min(at + window, start + size)].tobytes(), [at]).append(row)
        self.windows = np.array([places[0] for places in found.values()], np.int64)
        self.lengths = np.array([len(name) // 8 for name in found], np.int64)
        owners = [sorted(set(places[1:])) for places in found.values()]
        self.owner_ends = np.cumsum([0, *map(len, owners)])
        self.owners = np.array([row for rows in owners for row in rows], np.int64)

    def numbered(self, texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
        """Word numbers of documents, with a 0 after each, and the number of words of each."""
        sizes, parts = [], []
        for text in texts:
            words = words_of(text or b"")
            sizes.append(len(words))
            parts += [np.fromiter(map(self.numbers.get, words, repeat(0)), np.int64, len(words)), np.zeros(1, np.int64)]
        return np.concatenate(parts), np.array(sizes, np.int64)


def _spread(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the intervals ``first .. last``, and the interval that each comes from."""
    sizes = last - first
    row = np.repeat(np.arange(len(sizes)), sizes)
    return np.arange(len(row)) - (np.cumsum(sizes) - sizes)[row] + first[row], row


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches, cut where their texts exceed ``SHARD_BYTES`` together."""
    for batch in batches:
        size = np.array([len(x.as_buffer()) if x.is_valid else 0 for x in batch["text"]], np.int64)
        shard = np.cumsum(size) // SHARD_BYTES
        edges = [0, *(np.flatnonzero(np.diff(shard)) + 1).tolist(), len(batch)]
        yield from (batch.slice(a, b - a) for a, b in zip(edges, edges[1:]) if b > a)


def _find_copies(shared, window: int):
    """Per document: its words, the runs of words that stand in benchmark texts, and whose they are."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block: Benchmark = shared.value
        for batch in _shards(batches):
            words, sizes = block.numbered(batch["text"].to_pylist())
            array = SuffixArray(words, window)
            length, first, last = array.longest(block.words, block.windows, block.lengths)
            whole = np.flatnonzero(length == block.lengths)
            at, found = _spread(first[whole], last[whole])
            at, found = array.starts[at], whole[found]
            ends = np.cumsum(sizes + 1)
            # Words inside a copy: count copies that begin and end at each word.
            depth = np.bincount(at, minlength=len(words) + 1) - np.bincount(at + block.lengths[found], minlength=len(words) + 1)
            edge = np.flatnonzero(np.diff(np.cumsum(depth) > 0, prepend=False))
            start, stop = edge[::2], edge[1::2]
            doc = np.searchsorted(ends, start, "right")
            begin = (ends - sizes - 1)[doc]
            spans = pa.StructArray.from_arrays([pa.array(start - begin), pa.array(stop - begin)], ["start", "end"])
            # Each document's distinct windows, then the distinct items that have them.
            windows = np.unique(np.searchsorted(ends, at, "right") * len(block.owner_ends) + found)
            holder, window_ = np.divmod(windows, len(block.owner_ends))
            owner, row = _spread(block.owner_ends[window_], block.owner_ends[window_ + 1])
            holder, item = np.divmod(np.unique(holder[row] * (len(block.items) + 1) + block.owners[owner]), len(block.items) + 1)
            rows = np.arange(len(batch) + 1)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["hash"], pa.array(sizes),
                 pa.ListArray.from_arrays(pa.array(np.searchsorted(doc, rows), pa.int32()), spans),
                 pa.ListArray.from_arrays(pa.array(np.searchsorted(holder, rows), pa.int32()), block.items.take(pa.array(item)))],
                ["id", "hash", "n_words", "spans", "items"])

    return scan


def _find_longest(shared, depth: int):
    """For each benchmark text of the block, its longest match in each shard and where that stands."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block: Benchmark = shared.value
        starts = np.flatnonzero(block.words)
        row = np.searchsorted(block.text_starts, starts, "right") - 1
        most = np.append(block.text_starts, len(block.words))[row + 1] - 1 - starts
        for batch in _shards(batches):
            words, sizes = block.numbered(batch["text"].to_pylist())
            array = SuffixArray(words, depth)
            length, first, _ = array.longest(block.words, starts, most)
            order = np.lexsort((starts, -length, row))
            best = order[np.flatnonzero(np.diff(row[order], prepend=-1))]
            best = best[length[best] > 0]
            at = array.starts[first[best]]
            ends = np.cumsum(sizes + 1)
            doc = np.searchsorted(ends, at, "right")
            yield pa.RecordBatch.from_arrays(
                [block.items.take(pa.array(row[best])), pa.array(length[best]), pa.array(starts[best] - block.text_starts[row[best]] + block.offsets[row[best]]),
                 batch["id"].take(pa.array(doc)), pa.array(at - (ends - sizes - 1)[doc])],
                ["item", "n_words", "item_start", "id", "start"])

    return scan


def _pieces(overlap: int):
    """Benchmark texts as words joined by spaces, long ones in pieces that overlap by ``overlap`` words."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in enumerate(batch["text"].to_pylist()):
                words = words_of(text or b"")
                for start in range(0, max(len(words) - overlap, min(len(words), 1)), PIECE_WORDS):
                    piece = words[start : start + PIECE_WORDS + overlap]
                    yield pa.RecordBatch.from_arrays(
                        [batch["item"].slice(row, 1), pa.array([start]), pa.array([len(piece)]), pa.array([b" ".join(piece)], pa.binary())],
                        ["item", "start", "n", "words"])

    return cut


def _blocks(items: DataFrame, item: str, text: str, window: int) -> Iterator[Benchmark]:
    """The benchmark in blocks of about ``BLOCK_WORDS`` words; at least one, be it empty."""
    rows = items.select(F.col(item).alias("item"), F.col(text).cast("binary").alias("text"))
    kind = rows.schema["item"].dataType.simpleString()
    pieces = staged(rows.mapInArrow(_pieces(window - 1), f"item {kind}, start long, n long, words binary"), "benchmark")
    blocks = max(1, -(-(pieces.agg(F.sum("n")).first()[0] or 0) // BLOCK_WORDS))
    for block in range(blocks):
        yield Benchmark(pieces.where(F.pmod(F.xxhash64("item", "start"), F.lit(blocks)) == block).toArrow(), window)


def _keyed(docs: DataFrame, key: str, text: str) -> DataFrame:
    return docs.select(F.col(key).alias("id"), F.xxhash64(text).alias("hash"), F.col(text).cast("binary").alias("text"))


def benchmark_copies(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id",
                     item_text: str = "text", window: int = WINDOW) -> DataFrame:
    """What each document holds of the benchmark: ``key, hash, n_words, n_hit, spans, items``.

    A run of ``window`` words of an item is a copy wherever it stands; an item with fewer words,
    but not none, is one run. ``spans`` are the runs of words (``start, end``) inside copies,
    ``n_hit`` their words, ``items`` the distinct items they come from, in order; an item without
    an id is not listed, but what it has in common is. ``hash`` is a hash of the text, which tells
    apart documents of one key. One row per row of ``docs``; a null or empty text has no words.
    """
    rows = _keyed(docs, key, text)
    kind, item_kind = rows.schema["id"].dataType.simpleString(), items.schema[item].dataType.simpleString()
    schema = f"id {kind}, hash long, n_words long, spans array<struct<start: long, end: long>>, items array<{item_kind}>"
    context = docs.sparkSession.sparkContext
    found = [rows.mapInArrow(_find_copies(context.broadcast(block), window), schema) for block in _blocks(items, item, item_text, window)]
    merged = (
        reduce(DataFrame.unionAll, found).groupBy("id", "hash", "n_words")
        .agg((F.count(F.lit(1)) / len(found)).cast("int").alias("rows"), F.collect_set("spans").alias("spans"), F.collect_set("items").alias("items"))
        .withColumn("spans", F.array_sort(F.array_distinct(F.flatten("spans"))))
        .withColumn("items", F.array_sort(F.array_compact(F.array_distinct(F.flatten("items")))))
        .withColumn("row", F.explode(F.sequence(F.lit(1), F.col("rows"))))
    )
    # Spans of different blocks may overlap: count each word once.
    none = F.struct(F.lit(0).cast("long").alias("hit"), F.lit(0).cast("long").alias("reach"))
    hit = F.aggregate("spans", none, lambda done, span: F.struct(
        (done["hit"] + F.greatest(span["end"] - F.greatest(done["reach"], span["start"]), F.lit(0))).alias("hit"),
        F.greatest(done["reach"], span["end"]).alias("reach")))["hit"]
    return merged.select(F.col("id").alias(key), "hash", "n_words", hit.alias("n_hit"), "spans", "items")


def longest_matches(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id",
                    item_text: str = "text", most: int = 1000) -> DataFrame:
    """The longest run of each item's words that stands in a document: ``item, n_words, item_start, key, start``.

    ``item_start`` and ``start`` are word positions in the item and the document. Of equally long
    runs, one is returned. An item without any word in common with the documents has no row. Runs
    are followed for up to ``most`` words.
    """
    rows = _keyed(docs, key, text).select("id", "text")
    kind, item_kind = rows.schema["id"].dataType.simpleString(), items.schema[item].dataType.simpleString()
    schema = f"item {item_kind}, n_words long, item_start long, id {kind}, start long"
    context = docs.sparkSession.sparkContext
    found = [rows.mapInArrow(_find_longest(context.broadcast(block), most), schema) for block in _blocks(items, item, item_text, most)]
    order = F.struct((-F.col("n_words")).alias("length"), "id", "start", "item_start")
    best = reduce(DataFrame.unionAll, found).groupBy("item").agg(F.min(order).alias("best"))
    return best.select(F.col("item").alias(item), (-F.col("best.length")).alias("n_words"), "best.item_start", F.col("best.id").alias(key), "best.start")


def remove_contaminated(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """``docs`` without the documents that hold a passage of the benchmark; all columns stay."""
    copies = benchmark_copies(docs, items, key, text, **options).where("n_hit > 0").select(F.col(key).alias("key"), "hash").distinct()
    same = F.col(f"docs.{key}").eqNullSafe(F.col("found.key")) & (F.xxhash64(f"docs.{text}") == F.col("found.hash"))
    return docs.alias("docs").join(copies.alias("found"), same, "left_anti")


def document_contamination(spark: SparkSession, base: str) -> DataFrame:
    """Per document, its words, those that stand in passages of ``benchmark``, and the items concerned."""
    docs, items = (read_table(spark, base, name) for name in ("documents", "benchmark"))
    found = benchmark_copies(docs, items.withColumn("item_id", F.col("item_id").cast("string")))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
