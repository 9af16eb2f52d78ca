"""Delimited text readers.

Schemas are given, never inferred: inference costs a full extra pass over the
input and turns digit-string identifiers into numbers.  Values are read as
text; typing is the caller's job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType


def string_schema(names: Sequence[str]) -> StructType:
    return StructType([StructField(n, StringType(), True) for n in names])


def _reader(spark: SparkSession, sep: str, quote: str | None):
    reader = (spark.read.option("sep", sep)
              .option("ignoreLeadingWhiteSpace", False)
              .option("ignoreTrailingWhiteSpace", False)
              .option("mode", "PERMISSIVE"))
    if quote is not None:
        reader = reader.option("quote", quote)
    return reader


def read_delimited(spark: SparkSession, path: str, sep: str = "|", quote: str | None = "") -> DataFrame:
    """Read text with a header line and name the fields from it, all as text.

    Without quoting by default: the separator never appears inside a value.
    Empty fields read as NULL; blanks are kept; surplus fields are dropped.
    """
    return _reader(spark, sep, quote).option("header", True).option("inferSchema", False).csv(path)


def read_positional(spark: SparkSession, path: str, names: Sequence[str], sep: str = ";", header: bool = False,
                    quote: str | None = '"', escape: str | None = '"', infer_types: bool = False) -> DataFrame:
    """Read delimited text and name the fields by position from ``names``.

    A header line, when present, is skipped and its names ignored.  Quoted
    fields may hold the separator; a quote inside one is written twice.
    Fields are text unless ``infer_types``, which costs an extra pass over the
    input and turns digit-string identifiers into numbers.
    """
    from sluice.operators.columns import rename_positional
    reader = _reader(spark, sep, quote).option("header", header)
    if escape is not None:
        reader = reader.option("escape", escape)
    if infer_types:
        return rename_positional(reader.option("inferSchema", True).csv(path), names)
    reader = reader.schema(string_schema(names))
    if header:
        reader = reader.option("enforceSchema", True)
    return reader.csv(path)
