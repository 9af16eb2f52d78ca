"""Rows from the ``INSERT`` statements of SQL dump files, without executing anything.

A dump may hold a whole table on one line as ``INSERT INTO t VALUES (..),(..);``
with single-quoted strings using backslash escapes, so tuples and fields are
found with quote-aware regular expressions (possessive quantifiers keep the
matcher linear on long lines).  Lines are spread over tasks by the text
reader; the tuples of one line are exploded and can be repartitioned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

_STRING = r"'(?:[^'\\]++|\\.)*+'"
TUPLE_PATTERN = r"\(((?:" + _STRING + r"|[^'()]++)*+)\)"
FIELD_PATTERN = r"(?:_binary\s*+)?" + _STRING + r"|[^,]++"
# A stand-in for an escaped backslash while the other escapes are decoded.
_SLASH = "\ue000"
# Backslash escapes of MySQL string literals and the characters they stand for.
ESCAPES = [("\\0", "\x00"), ("\\'", "'"), ('\\"', '"'), ("\\b", "\b"), ("\\n", "\n"), ("\\r", "\r"),
           ("\\t", "\t"), ("\\Z", "\x1a")]


def unquote(field: Column) -> Column:
    """A dump field as text: quoted strings unescaped, NULL as NULL, other tokens trimmed."""
    token = F.trim(field)
    quoted = F.regexp_extract(token, r"^(?:_binary\s*+)?'(.*)'$", 1)
    is_quoted = token.rlike(r"^(?:_binary\s*+)?'")
    text = F.replace(quoted, F.lit("\\\\"), F.lit(_SLASH))
    for code, char in ESCAPES:
        text = F.replace(text, F.lit(code), F.lit(char))
    text = F.replace(text, F.lit(_SLASH), F.lit("\\"))
    return F.when(is_quoted, text).when(F.upper(token) == "NULL", F.lit(None)).otherwise(token)


def _typed(text: Column, data_type) -> Column:
    if isinstance(data_type, BooleanType):
        return (F.when(text.isin("\x01", "1", "true", "TRUE", "b'1'"), F.lit(True))
                .when(text.isin("\x00", "0", "false", "FALSE", "b'0'"), F.lit(False)))
    return text.try_cast(data_type)


def read_dump_rows(spark: SparkSession, path: str, schema: StructType, table: str | None = None,
                   partitions: int | None = None) -> DataFrame:
    """Rows of the ``INSERT`` lines under ``path`` with ``schema`` (fields by position)."""
    lines = spark.read.text(path).where(F.col("value").startswith("INSERT INTO"))
    if table is not None:
        lines = lines.where(F.col("value").rlike(r"^INSERT INTO [`\"]?" + table + r"[`\"]?\s"))
    values = F.regexp_extract(F.col("value"), r"(?s)\bVALUES\s*+(.*)$", 1)
    tuples = lines.select(F.explode(F.regexp_extract_all(values, F.lit(TUPLE_PATTERN), 1)).alias("t"))
    if partitions:
        tuples = tuples.repartition(partitions)
    fields = tuples.select(F.regexp_extract_all("t", F.lit(FIELD_PATTERN), 0).alias("f"))
    return fields.select(*[_typed(unquote(F.get(F.col("f"), i)), f.dataType).alias(f.name)
                           for i, f in enumerate(schema.fields)])
