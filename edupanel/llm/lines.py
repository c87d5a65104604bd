"""Remove lines that many documents share, with counts kept in levelled sorted runs.

A run is a stored table of line hashes, sorted by hash, with the number of documents that hold
each. Every batch of documents is counted, loses the lines that earlier batches have settled by an
anti-join with their runs, and adds the rest as a run of its own. When a level has ``fan_in`` runs,
they are merged into one run of the next level, so that a line's count is found in few runs and
every hash is rewritten only once per level.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edupanel.llm.common import SPACES, ascii_lower, packed, read_table, staged, unpacked

MIN_DOCUMENTS = 10
#: A table is counted in so many batches, which bounds what one shuffle holds.
BATCHES = 4


def line_keys(text: Column) -> Column:
    """A text's lines as they are compared: stripped at both ends, A-Z in lower case."""
    lines = F.split(ascii_lower(F.coalesce(text, F.lit(""))), "\n", -1)
    return F.transform(lines, lambda line: F.btrim(line, F.lit(SPACES)))


def line_hash(key: Column) -> Column:
    """96 bits of a line key: two lines of a corpus of 10^12 lines practically never collide."""
    return F.struct(F.xxhash64(key).alias("a"), F.hash(key).alias("b"))


def document_lines(docs: DataFrame, text: str = "text", min_chars: int = 1) -> DataFrame:
    """Distinct line hashes ``a, b`` of each row of ``docs``, without lines shorter than ``min_chars``."""
    long_enough = F.filter(line_keys(F.col(text)), lambda key: F.char_length(key) >= min_chars)
    return docs.select(F.explode(F.array_distinct(F.transform(long_enough, line_hash))).alias("line"))


class LineRuns:
    """Line counts over all batches seen so far.

    With ``enough``, a line is settled once so many documents hold it: later batches no longer
    count it, and merging drops it from the other runs.
    """

    def __init__(self, fan_in: int = 4, enough: int | None = None):
        self.fan_in, self.enough = fan_in, enough
        self.levels: list[list[DataFrame]] = []
        self.settled: list[list[DataFrame]] = []

    def add(self, lines: DataFrame) -> None:
        """Store one batch (column ``line``, once per document) as a run, then compact full levels."""
        counts = self._open(lines.groupBy("line.a", "line.b").agg(F.count(F.lit(1)).alias("n")))
        run = staged(counts.sortWithinPartitions("a", "b"), "lines0")
        if self.enough is not None:
            # Only lines of this batch can have become frequent with it.
            earlier = [old.join(run, ["a", "b"], "left_semi") for old in sum(self.levels, [])]
            self._store(self.settled, 0, self._merged([run, *earlier]).where(F.col("n") >= self.enough))
        self._keep(self.levels, 0, run)

    def _open(self, counts: DataFrame) -> DataFrame:
        """``counts`` without settled lines."""
        return reduce(lambda left, run: left.join(run, ["a", "b"], "left_anti"), sum(self.settled, []), counts)

    def _store(self, levels: list[list[DataFrame]], level: int, counts: DataFrame) -> None:
        self._keep(levels, level, staged(counts.sortWithinPartitions("a", "b"), f"lines{level}"))

    def _keep(self, levels: list[list[DataFrame]], level: int, run: DataFrame) -> None:
        while len(levels) <= level:
            levels.append([])
        levels[level].append(run)
        if len(levels[level]) == self.fan_in:
            full, levels[level] = levels[level], []
            merged = self._merged(full)
            self._store(levels, level + 1, merged if levels is self.settled else self._open(merged))

    @staticmethod
    def _merged(runs: list[DataFrame]) -> DataFrame:
        if len(runs) == 1:
            return runs[0]
        return reduce(DataFrame.unionAll, runs).groupBy("a", "b").agg(F.sum("n").alias("n"))

    def frequent(self, min_documents: int) -> DataFrame:
        """Hashes of the lines that at least ``min_documents`` documents hold (up to ``enough``, if that is set)."""
        if self.enough is not None and min_documents > self.enough:
            raise ValueError(f"lines are counted up to {self.enough} documents only")
        settled = sum(self.settled, [])
        runs = [] if min_documents == self.enough else [self._open(self._merged(sum(self.levels, []))).where(F.col("n") >= min_documents)]
        return reduce(DataFrame.unionAll, [*runs, *settled]).select("a", "b")


def _without(lines: Column, gone: Column) -> Column:
    """``lines`` without those at the rising positions ``gone``, joined again: the runs between them are copied whole."""
    def joined(known: Column) -> Column:
        after = F.concat(F.array(F.lit(0)), F.transform(gone, lambda i: i + 1))
        runs = F.zip_with(after, F.concat(gone, F.array(F.size(known))), lambda a, b: F.slice(known, a + 1, b - a))
        return F.array_join(F.flatten(runs), "\n")

    # The outer array holds the lines once, so that they are not split again for each run.
    return F.transform(F.array(lines), joined)[0]


def drop_shared_lines(docs: DataFrame, text: str = "text", min_documents: int = MIN_DOCUMENTS, min_chars: int = 1,
                      runs: LineRuns | None = None) -> DataFrame:
    """``docs`` without the lines that at least ``min_documents`` documents hold.

    Adds ``n_lines`` (before) and ``n_dropped``; columns of these names are replaced, all others
    are kept. A null text counts as one empty line and comes back as null; keys shorter than
    ``min_chars`` always stay. Repeated rows count as documents of their own. Pass ``runs`` of
    earlier tables to count their documents too; this table is added to them.
    """
    runs = runs or LineRuns(fan_in=2, enough=min_documents)
    docs = docs.drop("n_lines", "n_dropped")
    for batch in range(BATCHES):
        runs.add(document_lines(docs.where(F.pmod(F.xxhash64(text), F.lit(BATCHES)) == batch), text, min_chars))
    shared = staged(runs.frequent(min_documents), "shared_lines")
    # Equal texts lose the same lines, so what goes is found once for each text.
    name = [F.xxhash64(text).alias("a"), F.hash(text).alias("b")]
    held = docs.select(F.struct(*name).alias("doc"), F.posexplode(F.transform(line_keys(F.col(text)), lambda key: F.when(F.char_length(key) >= min_chars, line_hash(key)))).alias("at", "line"))
    found = (
        held.select("doc", "at", "line.a", "line.b").join(shared, ["a", "b"], "left_semi")
        .groupBy("doc").agg(F.array_sort(F.collect_set("at")).alias("gone"))
    )
    rows = packed(docs, text)
    rows = rows.withColumn("doc", F.struct(F.xxhash64("text").alias("a"), F.hash("text").alias("b"))).join(found, "doc", "left")
    lines = F.split(F.coalesce(F.col("text"), F.lit("")), "\n", -1)
    rows = rows.withColumn("n_lines", F.size(lines).cast("long")).withColumn("n_dropped", F.coalesce(F.size("gone"), F.lit(0)).cast("long"))
    rows = rows.withColumn("text", F.when(F.col("n_dropped") > 0, _without(lines, F.col("gone"))).otherwise(F.col("text")))
    own = [F.col("text").alias(c) if c == text else F.col(f"rest.`{c}`") for c in docs.columns]
    return rows.select(*own, "n_lines", "n_dropped")


def kept_line_digests(spark: SparkSession, base: str) -> DataFrame:
    """Per document, its lines, those dropped as shared, and the SHA-256 of what stays."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    return drop_shared_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    )


def without_shared_lines(docs: DataFrame) -> DataFrame:
    """The documents, each without the lines that many of them share."""
    return unpacked(drop_shared_lines(packed(docs)), docs.columns)
