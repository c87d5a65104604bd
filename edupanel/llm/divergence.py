"""Audit how the sources of each language differ in their words.

A term's share in a source is compared with its share in the other sources of the language, and
with that in the whole language. Shares are whole billionths, smoothed by a count for every term,
so all results are exact.

* Two sources are as far apart as their shares differ, summed over all terms. Tasks hold blocks of
  terms by blocks of sources, and Spark adds up what they find.
* The terms that mark a source most are found through a skyband. A term can only be among the
  first k if fewer than k others have a count in the source that is as high or higher, one in the
  language that is as low or lower, and an earlier name: each of those surely ranks before it. Every
  partition keeps the terms that pass among its own, what they keep is merged and thinned once more, and
  only the rest is ranked by its exact value.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edupanel.llm.common import read_table, staged

#: A term, once A-Z are lower-cased: letters and everything beyond ASCII.
TERMS = re.compile(rb"[a-z\x80-\xff]+")
#: Documents of its language that a term must stand in.
MIN_DOCUMENTS = 30
#: Terms reported for each source.
TOP = 50
WHOLE, SMOOTHING = 1_000_000_000, 5
#: Terms and sources in one block of distances; counts and terms that a task holds before it passes them on.
BLOCK_TERMS, BLOCK_SOURCES, HELD_COUNTS, HELD_TERMS = 8192, 256, 2_000_000, 65_536


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of every term in each language and source, added up as far as memory allows."""
    counts: dict[tuple[str, str], tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))

    def passed_on() -> Iterator[pa.RecordBatch]:
        for (lang, source), (n, documents) in counts.items():
            columns = [pa.repeat(lang, len(n)), pa.repeat(source, len(n)), pa.array(n.keys(), pa.binary()),
                       pa.array(n.values(), pa.int64()), pa.array([documents[term] for term in n], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n", "documents"])
        counts.clear()

    for batch in batches:
        for lang, source, text in zip(*(batch[c].to_pylist() for c in ("lang", "source", "text"))):
            terms = TERMS.findall(text.lower())
            n, documents = counts[lang, source]
            n.update(terms)
            documents.update(set(terms))
        if sum(len(n) for n, _ in counts.values()) > HELD_COUNTS:
            yield from passed_on()
    yield from passed_on()


def term_counts(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Terms in at least ``min_documents`` documents of their language: ``lang, term, lang_n, sources``.

    ``sources`` lists each source that has the term, with its number of occurrences.
    """
    counted = docs.select("lang", "source", F.col("text").cast("binary").alias("text")).mapInArrow(
        _count_terms, "lang string, source string, term binary, n long, documents long")
    return (
        counted.repartition("lang", "term").groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
        .groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("documents").alias("documents"), F.collect_list(F.struct("source", "n")).alias("sources"))
        .where(F.col("documents") >= min_documents).select("lang", F.col("term").cast("string").alias("term"), "lang_n", "sources")
    )


def share(n: Column, total: Column, terms: Column) -> Column:
    """``1 + floor(WHOLE * (n + SMOOTHING) / (total + SMOOTHING * terms))``, exactly; null without terms."""
    parts = (F.lit(WHOLE).cast("decimal(10,0)") * (n + SMOOTHING).cast("decimal(20,0)")).cast("decimal(38,0)")
    whole = F.nullif(total + SMOOTHING * terms, F.lit(0)).cast("decimal(20,0)")
    return 1 + F.call_function("div", parts, whole)


def source_totals(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Every language and source of ``docs``: ``total`` and ``lang_total`` occurrences, number of ``terms``, ``absent`` share.

    ``place`` numbers the sources of a language, of which there are ``n_sources``. ``absent`` is the share of a term that a source lacks.
    """
    totals = terms.select("lang", F.explode("sources").alias("s")).groupBy("lang", "s.source").agg(F.sum("s.n").alias("total"))
    languages = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("lang_n").alias("lang_total"))
    number = Window.partitionBy("lang").orderBy("source")
    return (
        docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(languages, "lang", "left")
        .fillna(0, ["total", "terms", "lang_total"])
        .withColumn("place", F.row_number().over(number) - 1).withColumn("n_sources", F.count(F.lit(1)).over(Window.partitionBy("lang")))
        .withColumn("absent", share(F.lit(0).cast("long"), F.col("total"), F.col("terms")))
    )


def dominated_by_few(count: np.ndarray, lang_count: np.ndarray, name: np.ndarray, k: int) -> np.ndarray:
    """Positions of the terms that fewer than ``k`` others dominate.

    One term dominates another if its ``count`` is not lower, its ``lang_count`` not higher and
    its ``name`` earlier. A term that is left out need not be compared with others: whatever it
    dominates is also dominated by k terms that stay.
    """
    order = np.lexsort((name, lang_count, -count))
    kept = order[:0]
    for at in range(0, len(order), 256):
        block = order[at : at + 256]
        for others in (kept, block):
            better = (lang_count[others] <= lang_count[block, None]) & (name[others] < name[block, None]) & (count[others] >= count[block, None])
            above = better.sum(axis=1) + (above if others is block else 0)
        kept = np.concatenate([kept, block[above < k]])
    return kept


def _skybands(k: int):
    """Thin each source's terms to those that fewer than ``k`` others of the partition dominate."""
    def thin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []

        def thinned() -> list[pa.Table]:
            if not held:
                return []
            table = pa.concat_tables(held).combine_chunks()
            name = pc.rank(table["term"].cast(pa.binary()), tiebreaker="dense").to_numpy()
            count, lang_count = table["n"].to_numpy(), table["lang_n"].to_numpy()
            group = pc.rank(pc.binary_join_element_wise(table["lang"], table["source"], "\0"), tiebreaker="dense").to_numpy()
            order = np.argsort(group, kind="stable")
            rows = [part[dominated_by_few(count[part], lang_count[part], name[part], k)] for part in np.split(order, np.flatnonzero(np.diff(group[order])) + 1)]
            return [table.take(pa.array(np.concatenate(rows)))]

        size = HELD_TERMS
        for batch in batches:
            held.append(pa.Table.from_batches([batch]))
            if sum(map(len, held)) > size:
                held = thinned()
                size = HELD_TERMS + 2 * sum(map(len, held))
        for table in thinned():
            yield from table.to_batches()

    return thin


def marking_terms(terms: DataFrame, totals: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` terms of each source whose share exceeds that of the language most: ``lang, source, item, value, rank``."""
    cells = terms.select("lang", "term", "lang_n", F.explode("sources").alias("s")).select("lang", "term", "lang_n", "s.source", "s.n")
    cells = cells.join(totals, ["lang", "source"])
    own, whole = share(F.col("n"), F.col("total"), F.col("terms")), share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))
    rows = cells.select("lang", "source", "term", "n", "lang_n", (own - whole).alias("value")).where("value > 0")
    kind = "lang string, source string, term string, n long, lang_n long, value long"
    merged = rows.mapInArrow(_skybands(top), kind).repartition("lang", "source").mapInArrow(_skybands(top), kind)
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = merged.select("lang", "source", F.col("term").alias("item"), "value").withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= top)


def _block_distances(cells: pa.Table, sources: pa.Table) -> pa.Table:
    """Distances of all pairs of sources over the terms of one block, beyond those of terms that both lack."""
    place, absent = sources["place"].to_numpy(), sources["absent"].to_numpy()
    order = np.argsort(place)
    place, absent = place[order], absent[order]
    row = pc.rank(cells["term"].combine_chunks(), tiebreaker="dense").to_numpy().astype(np.int64) - 1
    shares = np.repeat(absent[None, :], row.max(initial=-1) + 1, axis=0)
    shares[row, np.searchsorted(place, cells["column"].to_numpy())] = cells["share"].to_numpy()
    first, second, value = [], [], []
    one, two = (np.flatnonzero(place // BLOCK_SOURCES == cells[c][0].as_py()) for c in ("low", "high")) if len(cells) else ([], [])
    for a in one:
        others = two[two > a]
        apart = np.abs(shares[:, others] - shares[:, [a]]).sum(axis=0) - len(shares) * np.abs(absent[others] - absent[a])
        first.append(np.full(len(others), place[a]))
        second.append(place[others])
        value.append(apart)
    lang = cells["lang"][:1].to_pylist() * sum(map(len, value))
    columns = [np.concatenate([*x, np.zeros(0, np.int64)]).astype(np.int64) for x in (first, second, value)]
    return pa.table({"lang": pa.array(lang, pa.string()), "a": columns[0], "b": columns[1], "more": columns[2]})


def source_distances(terms: DataFrame, totals: DataFrame) -> DataFrame:
    """How far each source is from each other of its language, all ranks: ``lang, source, item, value, rank``."""
    block = F.floor(F.col("place") / BLOCK_SOURCES)
    blocks = F.sequence(F.lit(0).cast("long"), F.floor((F.col("n_sources") - 1) / BLOCK_SOURCES))

    def meeting(rows: DataFrame) -> DataFrame:
        """Every block of sources meets every block of its language, itself included."""
        rows = rows.withColumn("own", block).withColumn("other", F.explode(blocks))
        return rows.withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")}).drop("own", "other")

    cells = terms.select("lang", "term", F.explode("sources").alias("s")).select("lang", "term", "s.source", "s.n").join(totals, ["lang", "source"])
    parts = F.floor(F.col("terms") / BLOCK_TERMS) + 1
    cells = cells.withColumns({"share": share(F.col("n"), F.col("total"), F.col("terms")), "part": F.pmod(F.xxhash64("term"), parts)})
    sources = meeting(totals.where("terms > 0").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))))
    keys = ["lang", "low", "high", "part"]
    found = (
        meeting(cells).select(*keys, "term", F.col("place").alias("column"), "share").groupBy(*keys)
        .cogroup(sources.select(*keys, "place", "absent").groupBy(*keys))
        .applyInArrow(_block_distances, "lang string, a long, b long, more long").groupBy("lang", "a", "b").agg(F.sum("more").alias("more"))
    )
    both = found.unionAll(found.select("lang", F.col("b").alias("a"), F.col("a").alias("b"), "more"))
    one = totals.select("lang", "source", F.col("place").cast("long").alias("a"), F.col("absent").alias("one"), "terms")
    two = totals.select("lang", F.col("source").alias("item"), F.col("place").cast("long").alias("b"), F.col("absent").alias("two"))
    pairs = one.join(two, "lang").where("a != b").join(both, ["lang", "a", "b"], "left")
    value = F.coalesce(F.col("terms") * F.abs(F.col("one") - F.col("two")) + F.coalesce("more", F.lit(0)), F.lit(0))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return pairs.select("lang", "source", "item", value.alias("value")).withColumn("rank", F.row_number().over(order))


def audit_sources(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
                  min_documents: int = MIN_DOCUMENTS, top: int = TOP) -> DataFrame:
    """How the sources of each language differ: ``lang, source, part, item, value, rank``.

    Part ``pair`` has the distance to each other source, part ``term`` the ``top`` terms that mark
    the source. Nulls count as empty strings. A language whose terms are all too rare has
    distances of 0 and no terms; a source without terms has distances and no terms of its own.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in ((text, "text"), (lang, "lang"), (source, "source"))])
    terms = staged(term_counts(docs, min_documents), "terms")
    totals = staged(source_totals(docs, terms), "source_totals")
    pairs, marks = source_distances(terms, totals), marking_terms(terms, totals, top)
    out = pairs.withColumn("part", F.lit("pair")).unionByName(marks.withColumn("part", F.lit("term")))
    return out.select("lang", "source", "part", "item", "value", "rank")


def source_divergence(spark: SparkSession, base: str) -> DataFrame:
    """The audit of the table ``documents``."""
    return audit_sources(read_table(spark, base, "documents"))
