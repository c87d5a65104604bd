"""Tables that grow by deliveries, kept with Spark's own partition overwrites.

A partition is replaced as a whole when its write has succeeded. So a delivery, or a stream's batch,
that is written to a partition of its own can be repeated at will, and readers never see half of it.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from edupanel import runtime


def write_partitions(rows: DataFrame, path: str, column: str) -> None:
    """Replace the partitions of ``path`` that ``rows`` has values for; all others stay."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(path)


def read_partitions(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The table under ``path``, empty if nothing has been written yet."""
    if not runtime.path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(schema.names)


def latest(rows: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Of the rows of each key, those of its highest ``order``, without that column."""
    newest = F.max(order).over(Window.partitionBy(*keys))
    return rows.withColumn("_newest", newest).where(F.col(order) == F.col("_newest")).drop("_newest", order)


def _same(keys: Sequence[str]) -> Column:
    return reduce(Column.__and__, [F.col(f"old.{k}").eqNullSafe(F.col(f"new.{k}")) for k in keys])


def upsert(delivery: DataFrame, path: str, keys: Sequence[str], partition: str) -> None:
    """Replace all rows of ``path`` that share their ``keys`` with a delivered row by the delivered ones.

    ``partition`` must depend on the keys alone. Only its values that were delivered are rewritten.
    """
    delivery = runtime.saved(delivery, "delivery")
    old = read_partitions(delivery.sparkSession, path, delivery.schema).alias("old")
    touched = old.join(delivery.select(partition).distinct().alias("new"), _same([partition]), "left_semi")
    kept = touched.join(delivery.select(*keys).distinct().alias("new"), _same(keys), "left_anti")
    # Spark does not overwrite what it still reads, so the new partitions are complete before the old ones go.
    write_partitions(runtime.saved(kept.unionByName(delivery), "upsert"), path, partition)
