"""CSV input and output with the conventions of the delivered extracts.

Delivered CSVs have a header row, quoted commas, CRLF line ends, empty fields for missing
values and sometimes a UTF-8 byte-order mark before the first header name.  Spark's CSV
schema is positional, so the reader takes every column as text, finds columns by their
header name and casts them to the declared type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructType

# Cell texts that spreadsheet exports use for a missing value.
MISSING_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]
# The reader's null marker: a text that never occurs in data, so that only an unquoted empty
# field reads as missing while a quoted empty field ("") stays an empty string.
_NULL_MARK = "\u0000"


def _clean_header(name: str) -> str:
    return name.lstrip("\ufeff").strip()


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    *,
    multiline: bool = False,
    missing_tokens: list[str] | None = None,
) -> DataFrame:
    """Read a headed CSV file or folder, selecting and casting columns by name.

    Text columns keep their white space.  Cells equal to a missing-value token (an empty
    unquoted field always) become null; pass ``missing_tokens=[]`` to keep texts such as "NA".
    ``multiline`` allows quoted fields with line breaks (free-text extracts).
    """
    raw = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("multiLine", multiline)
        .option("escape", '"')
        .option("nullValue", _NULL_MARK)
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
        .csv(path)
    )
    by_name = {_clean_header(c): c for c in raw.columns}
    tokens = MISSING_TOKENS if missing_tokens is None else missing_tokens
    cols = []
    for field in schema.fields:
        if field.name not in by_name:
            raise ValueError(f"{path}: column {field.name!r} not found in header {raw.columns}")
        c = F.col(f"`{by_name[field.name]}`")
        if isinstance(field.dataType, StringType):
            expr = F.when(c.isin(tokens), None).otherwise(c) if tokens else c
        else:
            expr = F.when(F.trim(c).isin(tokens) | (F.trim(c) == ""), None).otherwise(F.trim(c)).cast(field.dataType)
        if isinstance(field.dataType, DoubleType):
            expr = F.nanvl(expr, F.lit(None).cast("double"))
        cols.append(expr.alias(field.name))
    return raw.select(*cols)


def write_csv(df: DataFrame, path: str, *, mode: str = "overwrite", file_rows: int = 0) -> None:
    """Write a table as headed CSV parts; missing values are empty fields, no index column.

    White space in text values is written as it is, and an empty string is written quoted so
    that it reads back as an empty string rather than as missing.  ``file_rows`` limits the rows
    of one file, so that more tasks can read a table whose values hold line breaks; 0 is no limit.
    """
    (
        df.write.mode(mode)
        .option("header", True)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("escape", '"')
        .option("maxRecordsPerFile", file_rows)
        .csv(path)
    )


def read_written_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read back a table written by :func:`write_csv` with its known schema."""
    return (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("nullValue", _NULL_MARK)
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .schema(schema)
        .csv(path)
    )
