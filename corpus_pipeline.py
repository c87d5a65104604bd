"""Prepare the corpus for training: each stage reads what the one before it kept.

``run(spark, sf_dir)`` applies the stages to the table ``documents``. Every stage's result is
written to the shared checkpoint folder and read back, so a failure repeats one stage at most.
It is deleted once the next stage's result is there.
``docs`` must be such a stored table: a stage begins by deleting what the one before it needed
on its way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edupanel.llm.common import read_table, release_staged
from edupanel.llm.language import in_known_language
from edupanel.llm.lines import without_shared_lines
from edupanel.llm.mixing import repeat_to_mix
from edupanel.llm.near_copies import one_of_each_group
from edupanel.llm.packing import pack_documents
from edupanel.runtime import fresh_path, remove_own


def language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are in none of the learned languages."""
    release_staged(spark)
    return in_known_language(docs)


def lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take lines that many documents share out of all of them."""
    release_staged(spark)
    return without_shared_lines(docs)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    release_staged(spark)
    return one_of_each_group(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target weights."""
    release_staged(spark)
    return repeat_to_mix(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents in training sequences."""
    release_staged(spark)
    return pack_documents(docs)


STAGES = [("language", language), ("lines", lines), ("near_copies", near_copies), ("mix", mix), ("pack", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs, before = read_table(spark, sf_dir, "documents"), None
    for name, stage in STAGES[:-1]:
        path = fresh_path(spark, name)
        result = stage(spark, docs, sf_dir)
        result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
        if before:
            remove_own(spark, before)
        before = path
    name, stage = STAGES[-1]
    return stage(spark, docs, sf_dir)
