"""Mix sources to target weights by pivotal dependent rounding.

Each source's target number of words fixes how many copies of its documents are wanted on
average, such as 1.4. The whole part is given to every document. The fractions are rounded to
0 or 1 in pairs: words move at random from one document's fraction to the other's until one of
the two is whole. A pair's expected copies and its sum of words stay as they were. Pairs are
formed inside small groups; each group leaves at most one open document, and these meet again in
the next level of a reduction tree. The last open document of a source is drawn, and what it
misses is made good with shorter documents of the last level.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from edupanel.llm.common import hashable, read_table, staged, word_count

GROUP_ROWS = 8192
FAN_IN = 1024


def source_targets(sizes: DataFrame, weights: Sequence[float] = (1, 2, 3), max_copies: int = 3) -> DataFrame:
    """Target words per source: ``source, n_rows, source_size, target``.

    Sources in code-point order, null last, take ``weights`` in turn and share the words of all
    sources by them. No target exceeds ``max_copies`` times its source; what is cut off is
    shared among the others by weight. That is one water level: every target is the smaller of
    its limit and level times weight. ``sizes`` has the columns ``source`` and ``size``.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_limit.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    return (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_rows"))
        .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")))
        .withColumn("full_at", max_copies * F.col("source_size") / F.col("weight"))
        .withColumn("left", F.sum("source_size").over(everything)
                    - F.coalesce(F.sum(max_copies * F.col("source_size")).over(before), F.lit(0)))
        .withColumn("level", F.col("left") / F.sum("weight").over(onwards))
        .withColumn("place", F.row_number().over(by_limit))
        .withColumn("level", F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("place", "level"))).over(everything)["level"])
        .withColumn("target", F.least(max_copies * F.col("source_size").cast("double"),
                                      F.coalesce(F.col("level"), F.lit(math.inf)) * F.col("weight")))
        .select("source", "n_rows", "source_size", "target")
    )


def settle_pairs(share: np.ndarray, size: np.ndarray, draws: np.ndarray) -> None:
    """Round ``share`` (0 to 1) in place, leaving at most one entry between 0 and 1.

    The sum of ``share * size`` does not change, nor does any entry's expected value.
    """
    held = -1
    for i in range(len(share)):
        if not 0.0 < share[i] < 1.0:
            continue
        if held < 0:
            held = i
            continue
        j = held
        to_i = min((1 - share[i]) * size[i], share[j] * size[j])
        to_j = min((1 - share[j]) * size[j], share[i] * size[i])
        gain, lose, moved = (i, j, to_i) if draws[i] * (to_i + to_j) < to_j else (j, i, to_j)
        filled = (1 - share[gain]) * size[gain] <= share[lose] * size[lose]
        share[gain] = 1.0 if filled else share[gain] + moved / size[gain]
        share[lose] = share[lose] - moved / size[lose] if filled else 0.0
        for k in (gain, lose):
            if share[k] < 1e-9 or share[k] > 1 - 1e-9:
                share[k] = round(share[k])
        held = next((k for k in (gain, lose) if 0.0 < share[k] < 1.0), -1)


def _make_good(share: np.ndarray, size: np.ndarray, missing: float) -> None:
    """Add or drop single documents, longest first, while that brings the sum of words nearer."""
    for i in range(len(share)):
        change = size[i] if share[i] == 0 else -size[i]
        if size[i] > 0 and abs(missing - change) < abs(missing):
            share[i] = 1 - share[i]
            missing -= change


def _rounder(level: int, last: bool, seed: int):
    def settle(table: pa.Table) -> pa.Table:
        # Long documents first: the one left open in the end is then short, and so is the miss.
        table = table.sort_by([("_size", "descending"), ("_row", "ascending")])
        share, size = (table[c].to_numpy().copy() for c in ("_share", "_size"))
        first = int(table["_row"][0].as_py()) & (2**63 - 1)
        draws = np.random.default_rng([seed, level, first, int(table["_group"][0].as_py())]).random(2 * len(share))
        empty = size <= 0
        share[empty] = draws[: len(share)][empty] < share[empty]
        settle_pairs(share, size, draws)
        if last:
            wanted = float(share @ size)
            left = (share > 0) & (share < 1)
            share[left] = draws[len(share):][left] < share[left]
            _make_good(share, size, wanted - float(share @ size))
        return table.set_column(table.schema.get_field_index("_share"), "_share", pa.array(share))

    return settle


def mix_sources(docs: DataFrame, source: str = "source", size: str = "size", weights: Sequence[float] = (1, 2, 3),
                max_copies: int = 3, seed: int = 17) -> DataFrame:
    """``docs`` with ``copies`` (0 to ``max_copies``), ``source_size`` and ``target``.

    All columns of ``docs`` are kept; columns with the three new names are replaced. A null
    source is a source of its own, null sizes count as 0, and rows without words are drawn
    one by one. Repeated rows are drawn separately. Reruns over the same rows agree.
    """
    new = ["copies", "source_size", "target"]
    docs = docs.drop(*new)
    kept = docs.columns
    sized = docs.select(
        *kept,
        F.col(source).alias("_source"),
        F.coalesce(F.col(size), F.lit(0)).cast("double").alias("_size"),
        F.xxhash64(F.lit(seed), *hashable(docs)).alias("_row"),
        F.monotonically_increasing_id().alias("_number"),
    )
    sized = staged(sized, "sized")
    # Rows go to groups by their content, so that reruns agree. A row that is repeated more often
    # than a group is large is dealt to all groups by its number; which copy is taken is all the same.
    repeated = sized.groupBy(F.col("_row").alias("_again")).count().where(F.col("count") > GROUP_ROWS).select("_again")
    targets = staged(
        source_targets(sized.select(F.col("_source").alias("source"), F.col("_size").cast("long").alias("size")), weights, max_copies)
        .select(F.col("source").alias("_of"), "n_rows", "source_size", "target"),
        "targets",
    )
    wanted = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0)
    state = (
        sized.join(targets, F.col("_source").eqNullSafe(F.col("_of")))
        .join(staged(repeated, "repeated"), F.col("_row") == F.col("_again"), "left")
        .withColumn("_whole", F.floor(wanted + 1e-12).cast("int"))
        .withColumn("_share", F.greatest(F.lit(0.0), wanted - F.col("_whole")))
        .withColumn("_group", F.pmod(F.when(F.col("_again").isNull(), F.col("_row")).otherwise(F.xxhash64("_row", "_number")),
                                      F.ceil(F.col("n_rows") / GROUP_ROWS)))
        .drop("_of", "n_rows", "_again", "_number")
    )
    groups = math.ceil((targets.agg(F.max("n_rows")).first()[0] or 1) / GROUP_ROWS)
    levels = 1 + (math.ceil(math.log(groups, FAN_IN)) if groups > 1 else 0)
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in state.schema])
    settled = []
    for level in range(levels):
        last = level == levels - 1
        state = state.groupBy("_source", "_group").applyInArrow(_rounder(level, last, seed), schema)
        if not last:
            state = staged(state, f"mixed{level}")
        whole = F.col("_share").isin(0.0, 1.0)
        settled.append(state if last else state.where(whole))
        state = state.where(~whole).withColumn("_group", F.floor(F.col("_group") / FAN_IN))
    return reduce(DataFrame.unionAll, settled).select(
        *kept, (F.col("_whole") + F.col("_share").cast("int")).alias("copies"), "source_size", "target"
    )


def mixed_word_counts(spark: SparkSession, base: str) -> DataFrame:
    """How many words the mix takes of each document: ``doc_id, size, source_size, target, taken``."""
    docs = read_table(spark, base, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return mix_sources(docs).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )


def repeat_to_mix(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), max_copies: int = 3) -> DataFrame:
    """The documents themselves, each repeated as often as the mix takes it."""
    sized = docs.select("source", word_count(F.col("text")).alias("size"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    mixed = mix_sources(sized, weights=weights, max_copies=max_copies)
    return mixed.where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
