"""Bronze pages as a stream: silver posts and the account's daily engagement kept current."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from sluice.plans.social import ACCOUNT_ID, clear_partition, daily_engagement, silver_posts, write_partitioned
from sluice.sources.pages import PAGE


def bronze_stream(spark: SparkSession, bronze_root: str, files_per_batch: int | None = None) -> DataFrame:
    """Landed pages (JSON lines under ``extract_date=`` folders) as they arrive."""
    schema = StructType([*PAGE.fields, StructField("extract_date", StringType())])
    reader = spark.readStream.schema(schema)
    return (reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader).json(bronze_root)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")


def silver_posts_stream(spark: SparkSession, bronze_root: str, silver_path: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Bring the posts of every day with newly landed pages to the silver table, partitioned by process_date.

    Each such day is flattened whole from its landed pages and replaces its partition. So a day that lands again, or a
    batch that is repeated after a stop, never counts twice; a day that lands again without posts becomes empty.
    """
    def replace_days(batch: DataFrame, _batch_id: int) -> None:
        days = [row.extract_date for row in batch.select("extract_date").distinct().collect()]
        landed = batch.sparkSession.read.schema(batch.schema).json(bronze_root).where(F.col("extract_date").isin(days))
        posts = silver_posts(landed)
        write_partitioned(posts, silver_path)
        filled = landed.where(F.size("data") > 0).select("extract_date").distinct().collect()
        for day in set(days) - {row.extract_date for row in filled}:
            clear_partition(batch.sparkSession, silver_path, posts.schema, "process_date", day)

    writer = (bronze_stream(spark, bronze_root).writeStream.foreachBatch(replace_days)
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now).start()


def engagement_stream(spark: SparkSession, bronze_root: str, report_path: str, checkpoint: str,
                      account_id: str = ACCOUNT_ID, available_now: bool = True) -> StreamingQuery:
    """Keep the daily engagement report current as pages land.

    The aggregation state (one row per day) lives in the checkpoint; no
    watermark is set, so late posts still update their day.  Each trigger
    replaces the report with the complete current result, so a restart never
    double counts.
    """
    report = daily_engagement(silver_posts(bronze_stream(spark, bronze_root)), account_id)

    def replace(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(report_path)

    writer = (report.writeStream.outputMode("complete").foreachBatch(replace)
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now).start()
