"""Operations: log filtering and word counts, host alerts, process reports and per-name logs.

Logs are text lines with the name of their file.  Filters are JVM regular
expressions or substring tests, so they run inside generated code and every
line is read once; arguments are validated on the driver before any job runs,
and an invalid argument yields an empty result rather than a scan.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.numbers import truncated_percent, truncated_ratio
from sluice.functions.text import word_count
from sluice.operators.topk import top_k_per_group
from sluice.tables import read_table

# HTTP methods a log filter accepts.
METHODS = ("GET", "POST", "PUT", "DELETE")
_IPV4 = re.compile(r"^(\d{1,3})\.(\d{1,3})\.(\d{1,3})\.(\d{1,3})$", re.ASCII)


def valid_ipv4(ip: str | None) -> bool:
    """Four dot-separated decimal numbers 0-255, no signs or blanks."""
    m = _IPV4.fullmatch(ip or "")
    return bool(m) and all(int(part) <= 255 for part in m.groups())


def ip_pattern(ip: str) -> str:
    """A regex for ``ip`` not preceded or followed by a digit or a dot."""
    return r"(?<![0-9.])" + re.escape(ip) + r"(?![0-9.])"


# ------------------------------------------------------------------- logs

def read_text_files(spark: SparkSession, folder: str, suffix: str = ".log", recursive: bool = True) -> DataFrame:
    """(file, line) for every line of the files in ``folder`` whose names end in ``suffix``."""
    reader = spark.read.option("pathGlobFilter", f"*{suffix}").option("recursiveFileLookup", recursive)
    df = reader.text(folder)
    return df.select(F.col("_metadata.file_name").alias("file"), F.col("value").alias("line"))


def only_files(lines: DataFrame, suffix: str) -> DataFrame:
    return lines.where(F.col("file").endswith(suffix))


def filter_ip(lines: DataFrame, ip: str) -> DataFrame:
    """Lines holding the whole address ``ip``; an invalid address gives no rows."""
    if not valid_ipv4(ip):
        return lines.where(F.lit(False))
    return lines.where(F.col("line").rlike(ip_pattern(ip)))


def filter_method(lines: DataFrame, method: str) -> DataFrame:
    """Lines holding the upper-cased ``method`` (case-sensitive); other methods give no rows."""
    upper = (method or "").upper()
    if upper not in METHODS:
        return lines.where(F.lit(False))
    return lines.where(F.col("line").contains(upper))


def word_totals(lines: DataFrame) -> DataFrame:
    """One row: number of distinct files and of whitespace-separated words."""
    return lines.agg(F.count_distinct("file").alias("n_files"),
                     F.coalesce(F.sum(word_count(F.col("line"))), F.lit(0)).cast("long").alias("n_words"))


# ------------------------------------------------------------------ hosts

def memory_alerts(samples: DataFrame, threshold: int = 30) -> DataFrame:
    """Samples whose truncated used-memory percentage exceeds ``threshold``."""
    pct = truncated_percent(F.col("used_kb"), F.col("total_kb"))
    return (samples.select("host", "sampled_at", "used_kb", "total_kb", pct.alias("used_pct"))
            .where(F.col("used_pct") > threshold))


def http_alerts(samples: DataFrame, ok: int = 200) -> DataFrame:
    """Probes whose status is not ``ok``; a missing response alerts too."""
    return samples.where(~F.col("status").eqNullSafe(ok)).select("host", "sampled_at", "status")


def process_count(processes: DataFrame) -> DataFrame:
    return processes.groupBy("host", "sampled_at").agg(F.count(F.lit(1)).alias("n_processes"))


def top_processes(processes: DataFrame, k: int = 10) -> DataFrame:
    """The k largest processes per (host, sample), with size in MB truncated to two decimals."""
    order = [F.desc_nulls_last("size_kb"), F.asc_nulls_last("pid")]
    top = top_k_per_group(processes, ["host", "sampled_at"], order, k, spread_by=F.hash("pid"))
    return top.select("host", "sampled_at", "rank", "pid", "name", "size_kb",
                      truncated_ratio(F.col("size_kb"), F.lit(1024)).alias("size_mb"))


def process_log_lines(top: DataFrame) -> DataFrame:
    """(name, line) with 'yyyy-MM-dd,HH:mm:ss,S MB' for each top process.

    An unknown time or size leaves its fields empty, so every process still gets a line.
    """
    ts = F.col("sampled_at").cast("timestamp")
    when = F.coalesce(F.date_format(ts, "yyyy-MM-dd,HH:mm:ss"), F.lit(","))
    size = F.coalesce(F.col("size_mb").cast("decimal(20,2)").cast("string"), F.lit(""))
    line = F.concat(when, F.lit(","), size, F.lit(" MB"))
    return top.select("name", line.alias("line"))


def append_process_logs(top: DataFrame, root: str) -> None:
    """Append each line to the log of its process name (one folder per name); never overwrite."""
    process_log_lines(top).write.mode("append").partitionBy("name").text(root)


def read_process_logs(spark: SparkSession, root: str) -> DataFrame:
    # A declared partition column keeps names such as '007' as they are.
    return spark.read.schema("value string, name string").text(root).select("name", F.col("value").alias("line"))


# ------------------------------------------------------------------- jobs

def _log(spark, data_dir):
    return read_table(spark, data_dir, "server_log")


def log_filter_ip_job(spark, data_dir, ip: str = "10.40.0.17"):
    """Log lines holding a whole, validated IPv4 address."""
    return filter_ip(only_files(_log(spark, data_dir), ".log"), ip)


def log_filter_method_job(spark, data_dir, method: str = "post"):
    """Log lines of one HTTP method given in any case."""
    return filter_method(only_files(_log(spark, data_dir), ".log"), method)


def log_word_count_job(spark, data_dir):
    """Files and whitespace-separated words over all '.txt' log rows."""
    return word_totals(only_files(_log(spark, data_dir), ".txt"))


# ------------------------------------------------- expected rows as DuckDB SQL

LOG_FILTER_IP_SQL = r"""
SELECT file, line FROM server_log
WHERE suffix(file, '.log') AND regexp_matches(line, '(^|[^0-9.])10\.40\.0\.17([^0-9.]|$)')"""

LOG_FILTER_METHOD_SQL = "SELECT file, line FROM server_log WHERE suffix(file, '.log') AND contains(line, 'POST')"

LOG_WORD_COUNT_SQL = r"""
SELECT count(DISTINCT file) AS n_files,
       coalesce(sum(len(regexp_extract_all(line, '[^ \t\n\v\f\r]+'))), 0)::BIGINT AS n_words
FROM server_log WHERE suffix(file, '.txt')"""
