"""Best-fit packing of token runs into training sequences of several permitted lengths."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edupanel.llm.common import read_table, staged, word_count

CAPACITIES = (512, 1024, 2048, 4096)
#: Fixed cost of a sequence, in tokens: it makes few long sequences cheaper than many short ones.
SEQUENCE_COST = 16
GROUP_PIECES = 16384


def _fill(sizes: list[int], waiting: dict[int, list[int]], capacity: int) -> tuple[int, list[int]]:
    """Start with the longest piece and add the longest that fits the gap until none does."""
    chosen, gap, at = [sizes[-1]], capacity - sizes[-1], len(sizes)
    while gap and (at := bisect_right(sizes, gap, 0, at)):
        n = sizes[at - 1]
        take = min(gap // n, len(waiting[n]) - (n == sizes[-1]))
        chosen += [n] * take
        gap -= n * take
        at -= 1
    return capacity - gap, chosen


def pack(lengths: Sequence[int], capacities: Sequence[int] = CAPACITIES,
         overhead: float = SEQUENCE_COST) -> list[tuple[int, list[int]]]:
    """Bins as ``(capacity, [positions in lengths])``; lengths are 1 to the largest capacity.

    The longest waiting piece starts a bin. Every permitted capacity that holds it is filled on
    trial, and the one with the least cost per packed token is opened. In the end the bin
    shrinks to the smallest capacity that holds its contents.
    """
    capacities = sorted(capacities)
    waiting: dict[int, list[int]] = {}
    for i, n in enumerate(lengths):
        waiting.setdefault(int(n), []).append(i)
    sizes = sorted(waiting)
    bins = []
    while sizes:
        trials = [(c, *_fill(sizes, waiting, c)) for c in capacities if c >= sizes[-1]]
        _, filled, chosen = min(trials, key=lambda t: (t[0] + overhead) / t[1])
        members = [waiting[n].pop() for n in chosen]
        for n in set(chosen):
            if not waiting[n]:
                del waiting[n], sizes[bisect_left(sizes, n)]
        bins.append((next(c for c in capacities if c >= filled), members))
    return bins


def _packer(capacities: Sequence[int], overhead: float, groups: int):
    def place(table: pa.Table) -> pa.Table:
        table = table.sort_by([("_row", "ascending"), ("piece", "ascending")])
        length = table["length"].to_numpy()
        number, capacity, offset = (np.zeros(len(length), np.int64) for _ in range(3))
        for k, (size, members) in enumerate(pack(length, capacities, overhead)):
            members = np.array(members)
            number[members], capacity[members] = k, size
            offset[members] = np.cumsum(length[members]) - length[members]
        group = table["_group"].to_numpy()
        # Groups take turns: group 2 of 7 has the sequences 2, 9, 16 and so on, however many it needs.
        for name, values in (("bin_id", number * groups + group), ("capacity", capacity), ("bin_offset", offset)):
            table = table.append_column(name, pa.array(values))
        return table.drop_columns(["_group", "_row"])

    return place


def pack_sequences(docs: DataFrame, key: str = "doc_id", length: str = "length",
                   capacities: Sequence[int] = CAPACITIES, overhead: float = SEQUENCE_COST) -> DataFrame:
    """Place every document's tokens in training sequences; one row per placed piece.

    Returns ``key, piece, start, length, bin_id, capacity, bin_offset``: tokens ``start`` to
    ``start + length`` of the document stand at ``bin_offset`` of sequence ``bin_id``. Documents
    longer than the largest capacity are cut into pieces of that length. Documents of null or
    no length get one row of length 0 whose bin columns are null. Repeated rows and null keys
    are placed like any other. Pieces are dealt at random to groups of about
    ``GROUP_PIECES``, and each group is packed by itself: at that size a group has pieces for
    every gap, so more rows mean more groups and not longer ones.
    """
    top = max(capacities)
    n = F.coalesce(F.col(length), F.lit(0)).cast("long")
    slim = docs.select(F.col(key), n.alias("_n"), F.monotonically_increasing_id().alias("_row"))
    slim = staged(slim, "lengths")
    pieces = F.greatest(F.lit(1), F.ceil(F.col("_n") / top))
    groups = -(-(slim.agg(F.sum(pieces)).first()[0] or 1) // GROUP_PIECES)
    cut = (
        slim.withColumn("piece", F.explode(F.sequence(F.lit(0).cast("long"), pieces - 1)))
        .select(
            key, "piece", (F.col("piece") * top).alias("start"),
            F.least(F.lit(top).cast("long"), F.col("_n") - F.col("piece") * top).alias("length"), "_row",
            F.pmod(F.xxhash64("_row", "piece"), F.lit(groups)).alias("_group"),
        )
    )
    out = cut.drop("_group", "_row").schema.add("bin_id", "long").add("capacity", "long").add("bin_offset", "long")
    placed = cut.where("length > 0").groupBy("_group").applyInArrow(_packer(capacities, overhead, groups), out)
    nowhere = [F.lit(None).cast("long").alias(c) for c in ("bin_id", "capacity", "bin_offset")]
    return placed.unionByName(cut.where("length <= 0").select(key, "piece", "start", "length", *nowhere))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pack documents whose length is their number of words."""
    rest = [c for c in docs.columns if c not in ("text", "length")]
    return pack_sequences(docs.select(*rest, word_count(F.col("text")).alias("length")))


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document of ``documents`` packed into sequences of 512 to 4096 words."""
    return pack_documents(read_table(spark, base, "documents"))
