"""Token IDs in training order, as binary shards of fixed-stride sequences.

Documents are tokenised in the order of their keys and cut into sequences. Sequences are numbered
through, so that the order does not depend on how the table is stored, and a keyed
Feistel network turns the numbers into a random-looking order without storing or sorting one:
it permutes the next power of four, and numbers that fall outside are sent through again until
they fall inside (cycle-walking). A shard is a fixed range of slots, and each sequence takes
the same number of bytes, so sequence ``slot`` is found by arithmetic alone and reading can
resume anywhere.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edupanel.llm.byte_arrays import mix64
from edupanel.llm.common import read_table, release_shuffles, staged

#: How a text is split before its parts are encoded by the vocabulary's ranks.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS = "byte_bpe_50k.tiktoken"
STRIDE = 1024
SHARD_SEQUENCES = 1024
ROUNDS = 6
CACHED_WORDS = 500_000
#: A space after white space: such a text can't be cut at its spaces without changing tokens.
RUN_OF_SPACES = re.compile(r"\s ")


class WordCache(dict):
    """Token bytes of words seen before; the split pattern never joins a word with the next space."""

    def __init__(self, ranks: dict[bytes, int], width: type):
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.width = width

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = found = np.array(self.encoding.encode_ordinary(word), self.width).tobytes()
        return found

    def tokens(self, text: str) -> bytes:
        if RUN_OF_SPACES.search(text):
            return np.array(self.encoding.encode_ordinary(text), self.width).tobytes()
        first, *rest = text.split(" ")
        return self[first] + b"".join([self[" " + word] for word in rest])


def load_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def permuted(index: np.ndarray, n: int, key: int) -> np.ndarray:
    """Where a keyed permutation of 0 to ``n - 1`` sends each index."""
    half = np.uint64(max(1, (int(n - 1).bit_length() + 1) // 2))
    low = np.uint64((1 << int(half)) - 1)
    out = np.asarray(index, np.uint64).copy()
    walking = np.ones(len(out), bool)
    while walking.any():
        left, right = out[walking] >> half, out[walking] & low
        for turn in range(ROUNDS):
            salt = np.uint64(int.from_bytes(hashlib.blake2b(f"{key}/{turn}".encode(), digest_size=8).digest()))
            left, right = right, left ^ (mix64((right + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15) ^ salt) & low)
        out[walking] = (left << half) | right
        walking[walking] = out[walking] >= n
    return out.astype(np.int64)


def tokenised(docs: DataFrame, ranks: dict[bytes, int], key: str, text: str, stride: int) -> DataFrame:
    """Sequences of up to ``stride`` tokens, numbered ``place`` within the ``part`` that made them; parts follow each other by key."""
    width = np.uint16 if max(ranks.values()) < 2**16 else np.uint32
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    size = stride * np.dtype(width).itemsize

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordCache(shared.value, width)
        part, place = TaskContext.get().partitionId(), 0
        for batch in batches:
            rows, pieces, tokens = [], [], []
            for row, value in enumerate(batch["text"]):
                found = words.tokens(value.as_py() or "")
                starts = range(0, len(found), size)
                rows += [row] * len(starts)
                pieces += range(len(starts))
                tokens += [found[i : i + size] for i in starts]
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()), pa.array(tokens, pa.binary()),
                 pa.array([part] * len(rows), pa.int32()), pa.array(np.arange(place, place + len(rows)))],
                ["id", "piece", "tokens", "part", "place"])
            place += len(rows)

    source = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    # Rows that are alike up to the last column can change places; it only spreads them.
    order = ["id", "hash", "row"]
    source = source.select("*", F.xxhash64("text").alias("hash"), F.monotonically_increasing_id().alias("row"))
    return source.repartitionByRange(*order).sortWithinPartitions(*order).select("id", "text").mapInArrow(cut, "id long, piece int, tokens binary, part int, place long")


def token_shards(docs: DataFrame, ranks: dict[bytes, int], key: str = "doc_id", text: str = "text", stride: int = STRIDE,
                 shard_sequences: int = SHARD_SEQUENCES, seed: int = 17) -> DataFrame:
    """All tokens of ``docs`` in training order, one row per shard.

    Returns ``shard, first_slot, n_sequences, doc_ids, pieces, lengths, tokens, sha256``.
    Sequence i of a shard is ``tokens[i * stride : i * stride + lengths[i]]`` (little-endian
    16-bit IDs, or 32-bit for larger vocabularies) and holds tokens ``pieces[i] * stride``
    onwards of document ``doc_ids[i]``; the rest of its stride is zero. Null and empty texts
    have no tokens and no sequence. Repeated rows and null keys are sequences like any other.
    """
    sequences = staged(tokenised(docs, ranks, key, text, stride), "sequences")
    release_shuffles(docs.sparkSession)
    counts = staged(sequences.groupBy("part").count(), "sequence_counts")
    n = counts.agg(F.sum("count")).first()[0] or 0
    firsts = counts.select("part", (F.sum("count").over(Window.orderBy("part")) - F.col("count")).alias("first"))
    width = 2 if max(ranks.values()) < 2**16 else 4

    @F.arrow_udf("long")
    def slot(index: pa.Array) -> pa.Array:
        return pa.array(permuted(index.to_numpy(), n, seed))

    def assemble(table: pa.Table) -> pa.Table:
        table = table.sort_by("slot")
        parts = table["tokens"].to_pylist()
        data = b"".join(x.ljust(stride * width, b"\0") for x in parts)
        return pa.table({
            "shard": table["shard"][:1], "first_slot": table["slot"][:1], "n_sequences": pa.array([len(parts)], pa.int32()),
            "doc_ids": pa.array([table["id"].to_pylist()], pa.list_(pa.int64())),
            "pieces": pa.array([table["piece"].to_pylist()], pa.list_(pa.int32())),
            "lengths": pa.array([[len(x) // width for x in parts]], pa.list_(pa.int32())),
            "tokens": pa.array([data], pa.binary()), "sha256": [hashlib.sha256(data).hexdigest()],
        })

    return (
        sequences.join(firsts, "part").select("id", "piece", "tokens", slot(F.col("first") + F.col("place")).alias("slot"))
        .withColumn("shard", F.floor(F.col("slot") / shard_sequences)).repartitionByRange("shard")
        .groupBy("shard").applyInArrow(assemble, "shard long, first_slot long, n_sequences int, doc_ids array<long>, "
                                       "pieces array<int>, lengths array<int>, tokens binary, sha256 string")
    )


def write_shard_files(shards: DataFrame, folder: str) -> DataFrame:
    """Write each shard's tokens to ``folder/shard-<number>.bin``; return ``shard, file, n_bytes``.

    ``folder`` is a URI or path that all executors share and that Arrow can open. A file appears
    under its name only when it is whole, so a task that runs again or twice does no harm.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        files, root = fs.FileSystem.from_uri(folder)
        files.create_dir(root)
        task = TaskContext.get().taskAttemptId()
        for batch in batches:
            names = [f"{root}/shard-{shard:08d}.bin" for shard in batch["shard"].to_pylist()]
            for name, data in zip(names, batch["tokens"]):
                with files.open_output_stream(f"{name}.{task}") as out:
                    out.write(data.as_buffer())
                files.move(f"{name}.{task}", name)
            sizes = [len(data.as_buffer()) for data in batch["tokens"]]
            yield pa.RecordBatch.from_arrays([batch["shard"], pa.array(names, pa.string()), pa.array(sizes, pa.int64())], ["shard", "file", "n_bytes"])

    return shards.select("shard", "tokens").mapInArrow(write, "shard long, file string, n_bytes long")


def document_token_shards(spark: SparkSession, base: str, ranks_file: str | None = None) -> DataFrame:
    """All documents as token shards; ``ranks_file`` defaults to a file in the folder TOKENIZER_DIR names."""
    ranks = load_ranks(ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], RANKS))
    return token_shards(read_table(spark, base, "documents"), ranks)
