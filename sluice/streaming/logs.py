"""Filtering log lines continuously."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluice.plans.operations import filter_ip, only_files, valid_ipv4

LOG_SCHEMA = "file string, line string"


def filter_ip_stream(spark: SparkSession, source: str, out: str, checkpoint: str, ip: str,
                     files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Lines of '.log' files holding ``ip``, appended to Parquet files at ``out``.

    ``source`` holds Parquet files of (file, line) as they arrive.  The file
    sink's commit log and the checkpoint make a restart resume after the last
    committed batch: no line is lost or written twice.
    """
    if not valid_ipv4(ip):
        raise ValueError(f"not an IPv4 address: {ip!r}")
    reader = spark.readStream.schema(LOG_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    lines = reader.parquet(source)
    writer = (filter_ip(only_files(lines, ".log"), ip).writeStream.format("parquet")
              .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(out)


def log_lines_stream(spark: SparkSession, folder: str, suffix: str = ".log", files_per_batch: int | None = None):
    """(file, line) for every line of text files landing in ``folder`` whose names end in ``suffix``."""
    reader = spark.readStream.option("pathGlobFilter", f"*{suffix}")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.text(folder).select(F.col("_metadata.file_name").alias("file"), F.col("value").alias("line"))


def filter_ip_text_stream(spark: SparkSession, folder: str, out: str, checkpoint: str, ip: str,
                          available_now: bool = True) -> StreamingQuery:
    """Lines holding ``ip`` from '.log' text files as they land, appended to Parquet at ``out``."""
    if not valid_ipv4(ip):
        raise ValueError(f"not an IPv4 address: {ip!r}")
    writer = (filter_ip(log_lines_stream(spark, folder), ip).writeStream.format("parquet")
              .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(out)
