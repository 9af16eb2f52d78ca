"""Bronze search pages: the explicit nested schema and the JSON-lines reader.

The schema is given, never inferred, so a day whose pages lack a field (no
replies, no metrics) still yields every column, and reading costs no extra
inference pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, IntegerType, LongType, StringType, StructField, StructType)

METRICS = StructType([StructField(n, LongType()) for n in ("like_count", "quote_count", "reply_count",
                                                            "retweet_count")])
POST = StructType([
    StructField("author_id", StringType()), StructField("conversation_id", StringType()),
    StructField("created_at", StringType()), StructField("id", StringType()),
    StructField("in_reply_to_user_id", StringType()), StructField("public_metrics", METRICS),
    StructField("text", StringType()),
])
USER = StructType([StructField(n, StringType()) for n in ("created_at", "id", "name", "username")])
PAGE = StructType([
    StructField("query", StringType()), StructField("page_no", IntegerType()),
    StructField("data", ArrayType(POST)),
    StructField("includes", StructType([StructField("users", ArrayType(USER))])),
    StructField("meta", StructType([StructField("next_token", StringType())])),
])
# A bronze page as stored: the page plus the day of the extract run.
BRONZE = StructType([StructField("extract_date", StringType()), *PAGE.fields])


def read_bronze_table(spark: SparkSession, path: str) -> DataFrame:
    """Read bronze pages stored as Parquet, with the explicit page schema (columns matched by name)."""
    return spark.read.schema(BRONZE).parquet(path)


def read_bronze_json(spark: SparkSession, path: str) -> DataFrame:
    """Read landed pages (JSON lines under ``extract_date=`` folders) with the page schema.

    ``extract_date`` comes from the folder names, as a date.
    """
    schema = StructType([*PAGE.fields, StructField("extract_date", StringType())])
    df = spark.read.schema(schema).option("mode", "PERMISSIVE").json(path)
    return df.withColumn("extract_date", F.to_date("extract_date"))
