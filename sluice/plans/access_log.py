"""Access logs: each line read as a request or set aside, and the traffic of every hour.

A line is ``CLIENT X X [dd/Mon/yyyy:HH:mm:ss +hhmm] "REQUEST" STATUS BYTES`` and may go on after a space. All lines are parsed in one
scan into one stored table with a part for requests and a part for rejected lines, so nothing is lost.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.plans.operations import only_files
from sluice.session import work_dir
from sluice.tables import read_table

MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
LINE = (r"^([^ ]+) [^ ]+ [^ ]+ \[([0-9]{2})/(" + "|".join(MONTHS) + r")/([0-9]{4}):([0-9]{2}:[0-9]{2}:[0-9]{2}) ([+-][0-9]{2})([0-9]{2})\] "
        r'"([^"]*)" ([0-9]{3}) ([0-9]+|-)(?: |\z)')
REQUEST_COLUMNS = ["file", "at", "client", "request", "status", "bytes"]


def _instant(day: Column, month: Column, year: Column, time: Column, hours: Column, minutes: Column) -> Column:
    """The instant written in a line; NULL where the calendar or the clock has no such time."""
    number = F.lpad(F.array_position(F.array(*map(F.lit, MONTHS)), month).cast("string"), 2, "0")
    east = F.abs(hours.cast("int")) * 3600 + minutes.cast("int") * 60
    zone = F.when((east < 86_400) & (minutes < "60"), F.when(hours.startswith("-"), -east).otherwise(east))
    written = F.try_to_timestamp(F.concat(year, F.lit("-"), number, F.lit("-"), day, F.lit(" "), time, F.lit("Z")),
                                 F.lit("yyyy-MM-dd HH:mm:ssX"))
    return F.timestamp_seconds(F.unix_seconds(written) - zone)


def parse_lines(lines: DataFrame) -> DataFrame:
    """(file, line) rows with the fields of their request and ``rejected``, true where the line isn't one.

    A '-' for the bytes is 0. A repeated line is a request each time.
    """
    # One replacement puts the fields in a row; only the last one, the request, may hold a blank.
    parts = F.when(F.col("line").rlike(LINE), F.split(
        F.regexp_replace("line", rf"(?s){LINE}.*", "$2 $3 $4 $5 $6 $7 $9 $10 $1 $8"), " ", 10))
    split = lines.select("file", "line", parts.alias("_parts"))
    day, month, year, time, hours, minutes, status, size, client, request = (F.element_at("_parts", k) for k in range(1, 11))
    fields = split.select("file", "line", F.when(F.col("_parts").isNotNull(), F.struct(
        _instant(day, month, year, time, hours, minutes).alias("at"), client.alias("client"), request.alias("request"),
        status.cast("int").alias("status"), F.when(size == "-", 0).otherwise(size.try_cast("long")).alias("bytes"))).alias("r"))
    rejected = F.col("r.at").isNull() | F.col("r.bytes").isNull()
    return fields.select("file", "line", "r.*", rejected.alias("rejected"))


def store_requests(lines: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Parse ``lines`` in one scan into ``path``; returns the requests and, with file and line, the rejected lines."""
    parsed = parse_lines(lines)
    text = F.when(F.col("rejected"), F.col("line"))
    parsed.withColumn("line", text).write.mode("overwrite").partitionBy("rejected").parquet(path)
    stored = lines.sparkSession.read.schema(parsed.schema).parquet(path)
    return stored.where("NOT rejected").select(*REQUEST_COLUMNS), stored.where("rejected").select("file", "line")


def _plain_client() -> Column:
    return F.regexp_replace("client", "^::ffff:", "")


def hourly_traffic(requests: DataFrame) -> DataFrame:
    """Per UTC hour: requests, distinct clients, server errors (status 500 to 599) and bytes sent.

    An IPv4 client written as an IPv6 address counts as the same client.
    """
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("at") / 3600) * 3600)
    return requests.groupBy(hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("n_requests"), F.count_distinct(_plain_client()).alias("n_clients"),
        F.count_if(F.col("status").between(500, 599)).alias("n_errors"), F.sum("bytes").alias("n_bytes"))


def _merged_visits(parts: DataFrame, gap_seconds: int, *keys: str) -> DataFrame:
    """Parts of visits joined where, within ``keys``, one starts at most ``gap_seconds`` after all before it have ended."""
    order = Window.partitionBy(*keys).orderBy("started_at", "ended_at")
    ended = F.max("ended_at").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce((F.unix_seconds("started_at") - F.unix_seconds(ended) > gap_seconds).cast("int"), F.lit(0))
    numbered = parts.withColumn("_starts", starts).withColumn(
        "_visit", F.sum("_starts").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return numbered.groupBy(*keys, "_visit").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
        *[F.sum(c).alias(c) for c in ("n_requests", "n_errors", "n_bytes")]).drop("_visit")


def client_visits(requests: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """The visits of each client: requests of which each comes at most ``gap_minutes`` after the one before.

    Visits are first found within each hour and then joined over the hours, so a client that sends a large share of
    all requests is spread over many tasks, and only a few rows an hour of it meet.
    """
    one = requests.groupBy(_plain_client().alias("client"), F.col("at").alias("started_at")).agg(
        F.count(F.lit(1)).alias("n_requests"), F.count_if(F.col("status").between(500, 599)).alias("n_errors"),
        F.sum("bytes").alias("n_bytes"))
    parts = one.withColumns({"ended_at": F.col("started_at"), "_hour": F.floor(F.unix_seconds("started_at") / 3600)})
    gap = 60 * gap_minutes
    return _merged_visits(_merged_visits(parts, gap, "client", "_hour"), gap, "client").select(
        "client", "started_at", "ended_at", "n_requests", "n_errors", "n_bytes")


def _log_requests(spark: SparkSession, data_dir: str, out_dir: str | None) -> DataFrame:
    lines = only_files(read_table(spark, data_dir, "server_log"), ".log")
    return store_requests(lines, out_dir or os.path.join(work_dir(spark, "access-log"), "lines"))[0]


def client_visits_job(spark: SparkSession, data_dir: str, gap_minutes: int = 30, out_dir: str | None = None) -> DataFrame:
    """Visits of each client in the access logs, with their duration, size and server errors."""
    return client_visits(_log_requests(spark, data_dir, out_dir), gap_minutes)


def access_log_report_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hourly requests, clients, errors and bytes of all '.log' files; unreadable lines are kept aside."""
    return hourly_traffic(_log_requests(spark, data_dir, out_dir))


_REQUESTS_SQL = r"""
WITH p AS (SELECT regexp_extract(line, '^([^ ]+) [^ ]+ [^ ]+ \[([0-9]{2}/(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}) ([+-][0-9]{2})([0-9]{2})\] "[^"]*" ([0-9]{3}) ([0-9]+|-)(?: |$)',
                                  ['client', 'at', 'h', 'm', 'status', 'bytes']) AS r FROM server_log WHERE suffix(file, '.log')),
     q AS (SELECT r.client AS client, r.status AS status, r.bytes AS bytes, try_strptime(r.at, '%d/%b/%Y:%H:%M:%S')
                  - to_minutes(CAST((r.h[1] || '1') AS INT) * (abs(CAST(r.h AS INT)) * 60 + CAST(r.m AS INT))) AS moment FROM p WHERE r.client <> '')"""

ACCESS_LOG_REPORT_SQL = _REQUESTS_SQL + r"""
SELECT date_trunc('hour', moment) AS hour, count(*) AS n_requests, count(DISTINCT regexp_replace(client, '^::ffff:', '')) AS n_clients,
       count(*) FILTER (WHERE status BETWEEN '500' AND '599') AS n_errors, CAST(sum(CASE bytes WHEN '-' THEN 0 ELSE CAST(bytes AS BIGINT) END) AS BIGINT) AS n_bytes
FROM q WHERE moment IS NOT NULL GROUP BY 1"""

CLIENT_VISITS_SQL = _REQUESTS_SQL + r""",
     r AS (SELECT regexp_replace(client, '^::ffff:', '') AS client, moment, status,
                  CASE bytes WHEN '-' THEN 0 ELSE CAST(bytes AS BIGINT) END AS bytes FROM q WHERE moment IS NOT NULL),
     s AS (SELECT *, coalesce(moment > lag(moment) OVER (PARTITION BY client ORDER BY moment) + INTERVAL 30 MINUTES, false) AS starts FROM r),
     v AS (SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY client ORDER BY moment RANGE UNBOUNDED PRECEDING) AS visit FROM s)
SELECT client, min(moment) AS started_at, max(moment) AS ended_at, count(*) AS n_requests,
       count(*) FILTER (WHERE status BETWEEN '500' AND '599') AS n_errors, CAST(sum(bytes) AS BIGINT) AS n_bytes
FROM v GROUP BY client, visit"""
