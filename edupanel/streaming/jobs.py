"""Streaming and merge jobs over regulator decisions and student load.

* :func:`run_decision_counts_stream` keeps raw flag counts per (prv, year, type) in the
  stream's checkpointed state; every micro-batch writes its updated keys, multiplied by their
  register listings (a static table), to a partition of its own, and readers take each key's last.
* :func:`run_decision_flags_stream` appends flag rows through the file sink, whose commit
  log makes the output exactly-once across restarts.
* :func:`run_load_totals_stream` keeps per-code_year totals in state, accepting late rows for
  any year (no watermark: totals never close), and publishes them like the counts.
* :func:`merge_decision_delivery` stores the counts of one delivered batch of decisions under the
  delivery's name, so that a repeat replaces itself; :func:`merged_decision_counts` adds them up.
* :func:`upsert_panel_delivery` replaces all rows of each delivered code_year in a panel table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from edupanel.operators.flags import count_flags
from edupanel.operators.merge import latest, read_partitions, upsert, write_partitions
from edupanel.plans import decisions as D
from edupanel.streaming.sources import stream_table

COUNT_KEYS = ["prv", "ref_year", "DecisionType"]


def _run(query_builder, checkpoint: str):
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


COUNT_FIELDS = [StructField("prv", StringType()), StructField("ref_year", IntegerType()), StructField("DecisionType", StringType()),
                *[StructField(c, LongType()) for c in D.COUNT_COLUMNS]]
TOTAL_FIELDS = [StructField("code_year", StringType()), StructField("eftsl", DoubleType()), StructField("rows", LongType())]


def _publish(path: str, prepare: Callable[[DataFrame], DataFrame]):
    """Write every micro-batch's updated keys to a partition named by its number, which a restart repeats."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_partitions(prepare(batch).withColumn("batch", F.lit(batch_id).cast("long")), path, "batch")

    return handle


def _published(spark: SparkSession, path: str, fields: list[StructField], keys: Sequence[str]) -> DataFrame:
    return latest(read_partitions(spark, path, StructType([*fields, StructField("batch", LongType())])), keys, "batch")


def run_decision_counts_stream(
    spark: SparkSession, base: str, register: DataFrame, checkpoint: str, result: str, files_per_batch: int | None = None
) -> DataFrame:
    stream = stream_table(spark, base, "regulator_decisions", files_per_batch)
    records = D.countable_records(stream)
    raw = count_flags(records, COUNT_KEYS, D.count_expressions())

    def prepare(batch: DataFrame) -> DataFrame:
        # Register listings are static: multiply the updated raw counts at output time.
        copies = D.register_copies(register)
        joined = batch.join(copies, batch["prv"] == copies["ProviderID"], "left").drop("ProviderID")
        w = F.coalesce(F.col("copies"), F.lit(1).cast("long"))
        return joined.select(*COUNT_KEYS, *[(F.col(c) * w).alias(c) for c in D.COUNT_COLUMNS])

    _run(raw.writeStream.outputMode("update").foreachBatch(_publish(result, prepare)), checkpoint)
    return _published(spark, result, COUNT_FIELDS, COUNT_KEYS)


def run_decision_flags_stream(
    spark: SparkSession, base: str, register: DataFrame, checkpoint: str, result: str, files_per_batch: int | None = None
) -> DataFrame:
    stream = stream_table(spark, base, "regulator_decisions", files_per_batch)
    flags = D.decision_flags(stream, register)
    _run(flags.writeStream.format("parquet").option("path", result).outputMode("append"), checkpoint)
    return spark.read.schema(flags.schema).parquet(result)


def run_load_totals_stream(spark: SparkSession, base: str, checkpoint: str, result: str, files_per_batch: int | None = None) -> DataFrame:
    stream = stream_table(spark, base, "student_load", files_per_batch)
    totals = (
        stream.where(F.col("code_year").isNotNull())
        .groupBy("code_year")
        .agg(F.sum("EFTSL").alias("eftsl"), F.count(F.lit(1)).alias("rows"))
    )

    def prepare(batch: DataFrame) -> DataFrame:
        return batch.select("code_year", F.coalesce(F.col("eftsl"), F.lit(0.0)).alias("eftsl"), "rows")

    _run(totals.writeStream.outputMode("update").foreachBatch(_publish(result, prepare)), checkpoint)
    return _published(spark, result, TOTAL_FIELDS, ["code_year"])


def merge_decision_delivery(delivery: DataFrame, register: DataFrame, target: str, delivery_id: str) -> None:
    """Store one delivery's decision counts in ``target``; a repeated delivery replaces itself."""
    counts = D.decision_counts(delivery, register).withColumn("delivery", F.lit(delivery_id))
    write_partitions(counts, target, "delivery")


def merged_decision_counts(spark: SparkSession, target: str) -> DataFrame:
    """Decision counts over all deliveries in ``target``."""
    counts = read_partitions(spark, target, StructType([*COUNT_FIELDS, StructField("delivery", StringType())]))
    return counts.groupBy(*COUNT_KEYS).agg(*[F.sum(c).alias(c) for c in D.COUNT_COLUMNS])


def upsert_panel_delivery(delivery: DataFrame, target: str) -> None:
    """Replace every target row of each code_year in ``delivery`` by the delivered rows."""
    upsert(delivery, target, ["code_year", "ref_year"], "ref_year")
