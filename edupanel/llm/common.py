"""Helpers shared by the text operators."""

from __future__ import annotations

import gc

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edupanel.runtime import fresh_path, remove_own

#: White space between words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"


#: Folders that staged() has written and release_staged() has not deleted yet.
_staged: list[str] = []


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Later steps then start from stored files: a lost executor repeats only its own reads, and
    Spark knows the table's size when it chooses a join.
    """
    path = fresh_path(df.sparkSession, "llm", name)
    _staged.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished queries now.

    It does so when its driver's garbage collector finds that nobody can read them any more, which
    can take half an hour. A job with several large shuffles calls this after each.
    """
    # The plan of the last query stays in use until there is another.
    spark.range(1).collect()
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def release_staged(spark: SparkSession) -> None:
    """Delete all tables that :func:`staged` has written in this process.

    Results that read them must be stored by then; a long job calls this between its steps, so
    that it needs disk for one step at a time.
    """
    while _staged:
        remove_own(spark, _staged.pop())
    release_shuffles(spark)


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def packed(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` as two columns, ``text`` and ``rest``, so that a step's own columns cannot clash with theirs."""
    return docs.select(F.col(f"`{text}`").alias("text"), F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text]).alias("rest"))


def unpacked(rows: DataFrame, columns: list[str], text: str = "text") -> DataFrame:
    """The original ``columns`` of rows made by :func:`packed`; what a step has added goes."""
    return rows.select(*[F.col("text").alias(c) if c == text else F.col(f"rest.`{c}`") for c in columns])


def hashable(df: DataFrame) -> list[Column]:
    """The columns that Spark can hash: those without maps or variants inside."""
    return [F.col(f"`{c}`") for c, kind in df.dtypes if "map<" not in kind and "variant" not in kind]


def word_count(text: Column) -> Column:
    """Number of words; null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only. Pure ASCII text takes Spark's fast path."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, upper, upper.lower())
    )
