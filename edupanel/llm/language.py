"""Language identification by n-gram Bloom filters whose bits are languages.

One table of bit masks stands for a Bloom filter per language: bit i of a slot is that slot in
the filter of language i. Looking up an n-gram in its slots and joining the masks by AND gives
all languages that contain it. A text's language is the one that contains most of its n-grams,
after taking off the hits that the filter's fill would give by chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from edupanel.llm.byte_arrays import byte_blocks, mix64
from edupanel.llm.common import packed, read_table, unpacked

GRAM = 4
SLOT_BITS = 20
#: Distinct texts of each language that its filter is fitted on, at most.
FIT_TEXTS = 20_000
#: An n-gram enters a language's filter if this share of its fitted documents hold it.
MIN_SHARE = 0.01
UNDETERMINED = "und"
#: Bytes of text whose n-grams a task holds at once; its arrays take about 70 times as much.
BLOCK_BYTES = 1 << 18

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def _grams(data: np.ndarray) -> np.ndarray:
    """The n-grams of lower-cased bytes as 32-bit codes, one for each start."""
    low = LOWER[data].astype(np.uint32)
    return (low[:-3] << 24) | (low[1:-2] << 16) | (low[2:-1] << 8) | low[3:]


def _slots(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    h = mix64(codes.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return (h >> np.uint64(64 - SLOT_BITS)).astype(np.int64), (h & np.uint64(2**SLOT_BITS - 1)).astype(np.int64)


@dataclass
class LanguageFilters:
    """``masks[word, slot]`` holds 64 languages a word; ``fill`` is each language's share of set slots."""

    languages: list[str]
    masks: np.ndarray
    fill: np.ndarray

    def shares(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Share of each text's n-grams that each language contains, corrected for chance hits."""
        n_grams = np.maximum(np.diff(offsets) - GRAM + 1, 0)
        found = np.zeros((len(n_grams), len(self.languages)))
        if len(data) >= GRAM:
            one, two = _slots(_grams(data))
            starts = np.minimum(offsets[:-1], len(one))
            ends = np.minimum(offsets[:-1] + n_grams, len(one))
            total = np.zeros(len(one) + 1, np.int64)
            for i in range(len(self.languages)):
                if i % 64 == 0:
                    both = self.masks[i // 64][one] & self.masks[i // 64][two]
                np.cumsum((both >> np.uint64(i % 64)) & np.uint64(1), out=total[1:])
                found[:, i] = total[ends] - total[starts]
        chance = self.fill**2
        return np.clip((found / np.maximum(n_grams, 1)[:, None] - chance) / (1 - chance), 0, 1)


def _distinct_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, offsets, data in byte_blocks(batch["text"], BLOCK_BYTES):
            if len(data) < GRAM:
                continue
            codes = _grams(data)
            row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(codes)]
            inside = np.arange(len(codes)) + GRAM <= offsets[row + 1]
            pairs = np.unique((row[inside].astype(np.uint64) << np.uint64(32)) | codes[inside])
            language = batch["language"].take(pa.array((pairs >> np.uint64(32)).astype(np.int64) + first))
            yield pa.RecordBatch.from_arrays([language, pa.array((pairs & np.uint64(2**32 - 1)).astype(np.int64))], ["language", "gram"])


def fit_filters(labelled: DataFrame, fit_texts: int = FIT_TEXTS) -> LanguageFilters:
    """Fit on ``labelled`` (``text, language``, both not null), up to ``fit_texts`` distinct texts of each language.

    A language with fewer texts is fitted on all of them, however large the table is. The texts
    with the smallest hashes are chosen. The driver receives the n-grams that pass ``MIN_SHARE``;
    their number is bounded by the sample, not by the corpus.
    """
    labelled = labelled.select("text", "language", F.xxhash64("text").alias("hash"))
    rows = {r[0]: r[1] for r in labelled.groupBy("language").count().collect()}
    place = F.row_number().over(Window.partitionBy("language").orderBy("hash"))
    first = labelled.select("language", "hash").distinct().withColumn("place", place).where(F.col("place") <= fit_texts)
    found = first.groupBy("language").agg(F.count(F.lit(1)), F.max("hash")).collect()
    sizes, last = {r[0]: r[1] for r in found}, [F.lit(x) for r in found for x in (r[0], r[2])]
    chosen = labelled.where(F.col("hash") <= F.create_map(*last)[F.col("language")]).dropDuplicates(["language", "hash"]) if found else labelled
    languages = sorted(sizes, key=lambda x: (-rows[x], x))
    masks = np.zeros((max(1, -(-len(languages) // 64)), 2**SLOT_BITS), np.uint64)
    if languages:
        least = F.create_map(*[F.lit(x) for name in languages for x in (name, max(1.0, MIN_SHARE * sizes[name]))])
        known = (
            chosen.select("text", "language").mapInArrow(_distinct_grams, "language string, gram long")
            .groupBy("language", "gram").count().where(F.col("count") >= least[F.col("language")])
            .select("language", "gram").toPandas()
        )
        for i, name in enumerate(languages):
            for slot in _slots(known["gram"][known["language"] == name].to_numpy(np.uint64)):
                masks[i // 64][slot] |= np.uint64(1 << i % 64)
    fill = np.array([((masks[i // 64] >> np.uint64(i % 64)) & np.uint64(1)).mean() for i in range(len(languages))])
    return LanguageFilters(languages, masks, fill)


def identify(docs: DataFrame, filters: LanguageFilters, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``known``; columns of these names are replaced.

    ``known`` is the share of the text's n-grams that the predicted language contains, ``score``
    its part in the sum over all languages. Texts that are null or have no letter get ``und``
    and 0. A text too short for an n-gram gets the most frequent language and 0.
    """
    docs = docs.drop("lang_pred", "score", "known")
    at = docs.columns.index(text)
    shared = docs.sparkSession.sparkContext.broadcast((filters.languages, filters.masks, filters.fill))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = LanguageFilters(*shared.value)
        names = np.array([*model.languages, UNDETERMINED], dtype=object)
        for batch in batches:
            best, score, known = np.full(len(batch), len(names) - 1), np.zeros(len(batch)), np.zeros(len(batch))
            if model.languages:
                for first, offsets, data in byte_blocks(batch.column(at), BLOCK_BYTES):
                    shares = model.shares(data, offsets)
                    rows = slice(first, first + len(shares))
                    best[rows], known[rows] = shares.argmax(1), shares.max(1)
                    score[rows] = known[rows] / np.maximum(shares.sum(1), 1e-12)
            blank = ~pc.fill_null(pc.match_substring_regex(batch.column(at), r"\p{L}"), False).to_numpy(zero_copy_only=False)
            best[blank], score[blank], known[blank] = len(names) - 1, 0, 0
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names[best], pa.string()), pa.array(score), pa.array(known)],
                [*[f"c{i}" for i in range(batch.num_columns)], "lang_pred", "score", "known"],
            )

    renamed = docs.toDF(*[f"c{i}" for i in range(len(docs.columns))])
    schema = T.StructType(list(renamed.schema)).add("lang_pred", "string").add("score", "double").add("known", "double")
    return renamed.mapInArrow(predict, schema).toDF(*docs.columns, "lang_pred", "score", "known")


def held_out(doc_id: Column) -> Column:
    """A quarter of all documents, chosen by id, that no filter is fitted on."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def fit_on_documents(docs: DataFrame) -> LanguageFilters:
    """Filters from the labelled documents that are not held out."""
    rows = docs.where(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    return fit_filters(rows.select("text", F.col("lang").alias("language")).dropna())


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Predicted language of every document: ``doc_id, held_out, lang_pred, score, known``."""
    docs = read_table(spark, base, "documents")
    found = identify(docs.select("doc_id", "text"), fit_on_documents(docs))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "known")


def in_known_language(docs: DataFrame, least: float = 0.2) -> DataFrame:
    """Keep documents in a learned language: those that know at least ``least`` of a text's n-grams.

    The filters are fitted on labelled documents of all ids, so that a language with a single one is learned.
    """
    found = identify(packed(docs), fit_filters(docs.select("text", F.col("lang").alias("language")).dropna()))
    return unpacked(found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("known") >= least)), docs.columns)
