"""Approximate nearest neighbours by a permutation index.

A vector is represented by the order of its nearest pivots. The index is a set of inverted
files, one per pivot, that list every vector that has the pivot among its nearest, with the
pivot's place. A query reads the files of its own nearest pivots and adds up how far apart the
places are (Spearman's footrule, absent pivots counting as last). The vectors with the least
distance are then ranked again by their exact cosine.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edupanel.llm.common import read_table, staged

PIVOTS = 256
#: A vector is posted to the files of so many of its nearest pivots.
POSTED = 64
#: Share of a part's vectors, best by footrule, whose exact cosine is computed, and how many at least.
RERANKED, RERANKED_LEAST = 0.1, 512
PART_VECTORS, BLOCK_QUERIES = 8192, 4096


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, posted: int) -> np.ndarray:
    """The ``posted`` nearest pivots of each unit vector, nearest first."""
    return np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")[:, :posted]


@dataclass
class PivotFiles:
    """Inverted files over one part of the vectors: ``rows[p]`` have pivot p at ``places[p]``."""

    rows: list[np.ndarray]
    places: list[np.ndarray]
    n: int

    @classmethod
    def build(cls, order: np.ndarray, n_pivots: int) -> PivotFiles:
        n, posted = order.shape
        by_pivot = np.argsort(order.ravel(), kind="stable")
        ends = np.searchsorted(order.ravel()[by_pivot], np.arange(1, n_pivots))
        return cls(np.split(by_pivot // posted, ends), np.split((by_pivot % posted).astype(np.int32), ends), n)

    def nearness(self, order: np.ndarray) -> np.ndarray:
        """How far the footrule distance to each vector stays below that of no common pivot, halved."""
        near, posted = np.zeros(self.n, np.int64), len(order)
        for place, pivot in enumerate(order):
            near[self.rows[pivot]] += posted - np.maximum(self.places[pivot], place)
        return near


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks()
    return values.flatten().to_numpy().astype(np.float64).reshape(len(values), -1)


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` vectors of largest cosine found for each query: ``query_id, rank, vec_id, score``.

    Both inputs have ``vec_id`` and ``embedding``. A query's own id is no candidate. Ties go to
    the smaller id. Rows with a null id, and vectors that are null, zero or hold a null or
    non-finite component, take no part, nor do those of another length than most. Of several
    rows with one id, the smallest vector counts. Every vector is indexed; only the pivots are a
    sample, of ``PIVOTS`` distinct vectors. Parts of the index and blocks of queries meet in
    tasks of bounded size, each of which returns ``k`` rows a query.
    """
    def usable(rows: DataFrame) -> DataFrame:
        rows = rows.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
        fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        rows = rows.where(F.col("vec_id").isNotNull() & fine & F.exists("embedding", lambda x: x != 0))
        return rows.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))

    index, asked = staged(usable(vectors), "vectors"), staged(usable(queries), "queries")
    out = "query_id long, rank int, vec_id long, score double"
    common = index.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if common is None:
        return index.sparkSession.createDataFrame([], out)
    index, asked = (x.where(F.size("embedding") == common["n"]) for x in (index, asked))
    sample = index.orderBy(F.xxhash64(F.lit(17), "vec_id")).limit(16 * PIVOTS).toPandas()["embedding"]
    pivots = np.array(list(dict.fromkeys(map(tuple, sample)))[:PIVOTS])
    pivots = unit(pivots)
    shared = index.sparkSession.sparkContext.broadcast(pivots)
    parts, blocks = -(-common["count"] // PART_VECTORS), max(1, -(-asked.count() // BLOCK_QUERIES))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = {"query_id": [], "vec_id": [], "score": []}
        if len(left) and len(right):
            left = left.sort_by("vec_id")
            ids, data, asking = left["vec_id"].to_numpy(), unit(_matrix(left["embedding"])), unit(_matrix(right["embedding"]))
            posted = min(POSTED, len(shared.value))
            files = PivotFiles.build(nearest_pivots(data, shared.value, posted), len(shared.value))
            most = min(len(ids), max(RERANKED_LEAST, int(RERANKED * len(ids))))
            orders = nearest_pivots(asking, shared.value, posted)
            for query, vector, order in zip(right["vec_id"].to_pylist(), asking, orders):
                key = files.nearness(order) * len(ids) - np.arange(len(ids))
                rows = np.sort(np.argpartition(-key, most - 1)[:most])
                rows = rows[ids[rows] != query]
                score = data[rows] @ vector
                best = np.lexsort((ids[rows], -score))[:k]
                found["query_id"] += [query] * len(best)
                found["vec_id"] += ids[rows[best]].tolist()
                found["score"] += score[best].tolist()
        return pa.table({"query_id": pa.array(found["query_id"], pa.int64()), "vec_id": pa.array(found["vec_id"], pa.int64()),
                         "score": pa.array(found["score"], pa.float64())})

    dealt = index.select("*", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).alias("part"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    asked = asked.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))).alias("part"),
                         F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"))
    best = dealt.groupBy("part", "block").cogroup(asked.groupBy("part", "block")).applyInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, base: str) -> DataFrame:
    """The five nearest vectors of every fiftieth row of ``embeddings`` by id, among all others."""
    vectors = read_table(spark, base, "embeddings").select("vec_id", "embedding")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % 50 == 0))
