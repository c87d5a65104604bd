"""Read the raw tables of a data folder by their declared schemas.

A table ``name`` is found in ``<base>/<name>.parquet`` (file or folder) or, failing that,
``<base>/<name>.csv``.  Columns are selected by name, cast to the declared type, and floating
NaN becomes null on entry so that comparisons and means treat it as missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from edupanel import runtime
from edupanel.sources.csv import read_csv
from edupanel.sources.schemas import SCHEMAS

# Free-text tables whose quoted fields may span lines when delivered as CSV.
_MULTILINE = {"regulator_decisions", "provider_register"}


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace floating NaN by null in every double column."""
    return df.select(
        *[
            F.nanvl(F.col(f.name), F.lit(None).cast("double")).alias(f.name)
            if isinstance(f.dataType, DoubleType)
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def read_table(spark: SparkSession, base: str, name: str, schema: StructType | None = None) -> DataFrame:
    schema = schema or SCHEMAS[name]
    base = base.rstrip("/")
    pq = f"{base}/{name}.parquet"
    if runtime.path_exists(spark, pq):
        # Parquet columns are matched by name, so the declared schema selects and types them.
        return nan_to_null(spark.read.schema(schema).parquet(pq))
    csv = f"{base}/{name}.csv"
    if runtime.path_exists(spark, csv):
        return read_csv(spark, csv, schema, multiline=name in _MULTILINE)
    raise FileNotFoundError(f"no {name}.parquet or {name}.csv under {base}")


class Tables:
    """The raw tables of one data folder, read lazily by declared schema."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base
        self._cache: dict[str, DataFrame] = {}

    def get(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base, name)
        return self._cache[name]

    def providers(self) -> DataFrame:
        return self.get("providers")

    def student_load(self) -> DataFrame:
        return self.get("student_load")

    def academic_staff(self) -> DataFrame:
        return self.get("academic_staff")

    def rates(self, name: str) -> DataFrame:
        return self.get(name)

    def sector_averages(self) -> DataFrame:
        return self.get("sector_averages")

    def regulator_decisions(self) -> DataFrame:
        return self.get("regulator_decisions")

    def provider_register(self) -> DataFrame:
        return self.get("provider_register")
