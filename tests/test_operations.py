"""Log filters, word counts, alerts and process reports on small hand-made rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sluice.plans import operations
from tests.oracle import assert_same_rows


def _lines(spark, rows):
    return spark.createDataFrame(rows, "file string, line string")


def test_ip_matches_whole_address_only(spark):
    lines = _lines(spark, [("a.log", "10.0.0.1 - GET /"), ("a.log", "10.0.0.11 - GET /"),
                           ("a.log", "x10.0.0.1"), ("a.log", "::ffff:10.0.0.1 -"), ("a.log", "110.0.0.1"),
                           ("a.log", "10.0.0.1.5"), ("a.log", "")])
    got = sorted(r.line for r in operations.filter_ip(lines, "10.0.0.1").collect())
    assert got == ["10.0.0.1 - GET /", "::ffff:10.0.0.1 -", "x10.0.0.1"]


@pytest.mark.parametrize("ip", ["999.0.0.1", "10.0.0", "+10.0.0.1", " 10.0.0.1", "10.0.0.1 ", "a.b.c.d", "", None])
def test_invalid_ip_is_rejected(spark, ip):
    assert not operations.valid_ipv4(ip)
    assert operations.filter_ip(_lines(spark, [("a.log", "10.0.0.1")]), ip).count() == 0


def test_method_filter(spark):
    lines = _lines(spark, [("a.log", '"GET /x"'), ("a.log", '"POST /x"'), ("a.log", '"get /api/POST"'),
                           ("a.log", '"post /y"')])
    assert sorted(r.line for r in operations.filter_method(lines, "post").collect()) == ['"POST /x"', '"get /api/POST"']
    assert operations.filter_method(lines, "patch").count() == 0


def test_word_count_single_file_and_empty_lines(spark):
    lines = _lines(spark, [("a.txt", "one two  three"), ("a.txt", ""), ("a.txt", "\tfour\n")])
    row = operations.word_totals(lines).first()
    assert (row.n_files, row.n_words) == (1, 4)


def test_memory_threshold_boundary(spark):
    samples = spark.createDataFrame([("h", dt.datetime(2026, 1, 1), 309, 1000), ("h", dt.datetime(2026, 1, 1), 310, 1000),
                                     ("h", dt.datetime(2026, 1, 1), 999, 0), ("h", dt.datetime(2026, 1, 1), 5, None)],
                                    "host string, sampled_at timestamp, used_kb long, total_kb long")
    assert [r.used_pct for r in operations.memory_alerts(samples, 30).collect()] == [31]


def test_http_alert_includes_missing_status(spark):
    samples = spark.createDataFrame([("h", None, 200), ("h", None, 500), ("h", None, None)],
                                    "host string, sampled_at timestamp, status int")
    assert sorted((r.status is None) for r in operations.http_alerts(samples).collect()) == [False, True]


def test_top_processes_hot_group_and_truncation(spark):
    rows = [("h", dt.date(2026, 1, 1), pid, "p", pid * 10) for pid in range(1, 5001)]
    rows += [("h", dt.date(2026, 1, 1), 9001, "p", 2047), ("g", dt.date(2026, 1, 1), 1, "q", 2047)]
    procs = spark.createDataFrame(rows, "host string, sampled_at date, pid long, name string, size_kb long")
    top = operations.top_processes(procs, 3).orderBy("host", "rank").collect()
    assert [(r.host, r.rank, r.pid) for r in top] == [("g", 1, 1), ("h", 1, 5000), ("h", 2, 4999), ("h", 3, 4998)]
    assert str(top[0].size_mb) == "1.99"


def test_process_logs_append(spark, scratch):
    top = spark.createDataFrame([("h", dt.date(2026, 1, 2), 1, 1, "nginx", 2047, 1.99)],
                                "host string, sampled_at date, rank int, pid long, name string, size_kb long, "
                                "size_mb double").withColumn("size_mb", F.col("size_mb").cast("decimal(20,2)"))
    operations.append_process_logs(top, scratch)
    operations.append_process_logs(top, scratch)
    got = [tuple(r) for r in operations.read_process_logs(spark, scratch).collect()]
    assert got == [("nginx", "2026-01-02,00:00:00,1.99 MB")] * 2


def test_text_files_by_name(spark, scratch):
    for name, body in [("a.log", "x\n\ny\n"), ("b.txt", "z\n")]:
        open(f"{scratch}/{name}", "w").write(body)
    got = sorted(tuple(r) for r in operations.read_text_files(spark, scratch, ".log").collect())
    assert got == [("a.log", ""), ("a.log", "x"), ("a.log", "y")]


@pytest.mark.parametrize("name", ["log_filter_ip", "log_filter_method", "log_word_count"])
def test_against_expected_sql(spark, sf001, name):
    job = getattr(operations, f"{name}_job")
    assert_same_rows(job(spark, sf001), getattr(operations, f"{name.upper()}_SQL"), sf001)


def test_wall_clock_utc_is_zone_independent(spark):
    from sluice.functions.dates import wall_clock_utc
    df = spark.createDataFrame([(dt.datetime(2026, 6, 1, 23, 59, 59, 123456),)], "ts timestamp_ntz")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        micros = df.select(F.unix_micros(wall_clock_utc(F.col("ts")))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert micros == int(dt.datetime(2026, 6, 1, 23, 59, 59, 123456, tzinfo=dt.timezone.utc).timestamp() * 1e6)


def test_top_k_per_group_matches_a_plain_sort(spark):
    import random

    from sluice.operators.topk import top_k_per_group
    rng = random.Random(7)
    # Group 'hot' holds most rows; sizes repeat so ties are broken by id.
    rows = [("hot" if rng.random() < 0.7 else f"g{rng.randrange(5)}", i, rng.randrange(50)) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, id long, size long")
    got = top_k_per_group(df, ["g"], [F.desc("size"), F.asc("id")], 7, spread_by=F.hash("id"), buckets=5)
    got = sorted((r.g, r.rank, r.id) for r in got.collect())
    want = []
    for g in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))[:7]
        want += [(g, i + 1, r[1]) for i, r in enumerate(ordered)]
    assert got == sorted(want)
