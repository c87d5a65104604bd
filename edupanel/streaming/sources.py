"""Streaming readers of the raw tables by their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edupanel import runtime
from edupanel.sources.schemas import SCHEMAS
from edupanel.sources.tables import nan_to_null


#: Size of the new files that one micro-batch takes at most, so that the number of batches does not grow with that of small files.
BATCH_BYTES = 1 << 30


def stream_table(spark: SparkSession, base: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Read ``<base>/<name>.parquet`` as a stream of its files in arrival order.

    A folder is streamed as it is; a single file is streamed from its folder through a file
    name filter.  One micro-batch takes new files of up to ``BATCH_BYTES``, or ``files_per_batch``
    files if that is given.
    """
    schema = SCHEMAS[name]
    base = base.rstrip("/")
    path = f"{base}/{name}.parquet"
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_BYTES)
    reader = spark.readStream.schema(schema).option(*limit)
    if runtime.is_dir(spark, path):
        df = reader.parquet(path)
    else:
        df = reader.option("pathGlobFilter", f"{name}.parquet").parquet(base)
    return nan_to_null(df.select(*[F.col(f.name) for f in schema.fields]))
