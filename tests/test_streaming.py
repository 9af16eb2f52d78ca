"""Streaming jobs: results after stops and restarts equal the batch results."""

from __future__ import annotations

from pyspark.sql import functions as F

from sluice.plans import operations, social
from sluice.streaming import logs, social as streaming_social


def test_log_stream_resumes_without_loss_or_repeats(spark, scratch):
    batches = [[("a.log", "10.0.0.1 x"), ("a.log", "10.0.0.11 y")], [("b.txt", "10.0.0.1 z")],
               [("a.log", "10.0.0.1 x"), ("c.log", "no")]]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, "file string, line string").coalesce(1).write.parquet(f"{scratch}/in/b{i}")
        if i != 1:
            logs.filter_ip_stream(spark, f"{scratch}/in/*", f"{scratch}/out", f"{scratch}/ckpt", "10.0.0.1") \
                .awaitTermination()
    got = sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/out").collect())
    assert got == [("a.log", "10.0.0.1 x"), ("a.log", "10.0.0.1 x")]


def test_silver_and_engagement_streams_match_batch(spark, sf0001, scratch):
    pages = spark.read.parquet(f"{sf0001}/search_pages.parquet")
    days = sorted(r.extract_date for r in pages.select("extract_date").distinct().collect())
    for chunk in (days[:40], days[40:]):
        social.land_bronze(pages.where(F.col("extract_date").isin(chunk)), f"{scratch}/bronze")
        streaming_social.silver_posts_stream(spark, f"{scratch}/bronze", f"{scratch}/silver",
                                             f"{scratch}/c1").awaitTermination()
        streaming_social.engagement_stream(spark, f"{scratch}/bronze", f"{scratch}/report",
                                           f"{scratch}/c2").awaitTermination()
    silver = spark.read.parquet(f"{scratch}/silver").select(*social.POST_COLUMNS, "process_date")
    batch = social.silver_posts(pages).select(*social.POST_COLUMNS, "process_date")
    assert silver.exceptAll(batch).count() == 0 and batch.exceptAll(silver).count() == 0
    report = spark.read.parquet(f"{scratch}/report")
    want = social.daily_engagement(batch)
    assert report.exceptAll(want).count() == 0 and want.exceptAll(report).count() == 0


def test_a_day_that_lands_again_replaces_its_silver_posts(spark, sf0001, scratch):
    pages = spark.read.parquet(f"{sf0001}/search_pages.parquet")
    full = [r.extract_date for r in pages.where(F.size("data") > 1).select("extract_date").distinct().orderBy("extract_date").take(3)]
    pages = pages.where(F.col("extract_date").isin(full))
    # The second day lands again with the first post of each page only, the third without any.
    data = F.when(F.col("extract_date") == full[1], F.slice("data", 1, 1)).otherwise(F.slice("data", 1, 0))
    again = pages.where(F.col("extract_date") != full[0]).withColumn("data", data)
    for landed in (pages, again):
        social.land_bronze(landed, f"{scratch}/bronze")
        streaming_social.silver_posts_stream(spark, f"{scratch}/bronze", f"{scratch}/silver", f"{scratch}/c").awaitTermination()
    silver = spark.read.parquet(f"{scratch}/silver").select(*social.POST_COLUMNS, "process_date")
    want = social.silver_posts(pages.where(F.col("extract_date") == full[0]).unionByName(again)).select(silver.columns)
    assert want.count() and silver.exceptAll(want).count() == 0 and want.exceptAll(silver).count() == 0


def test_invalid_address_refuses_to_start(spark, scratch):
    import pytest
    with pytest.raises(ValueError):
        logs.filter_ip_stream(spark, scratch, f"{scratch}/o", f"{scratch}/c", "300.1.1.1")
    assert operations.valid_ipv4("10.40.0.17")


def test_text_log_stream_resumes(spark, scratch):
    import os
    os.makedirs(f"{scratch}/in")
    # Made-up log lines for the test.
    open(f"{scratch}/in/a.log", "w").write("10.0.0.1 GET /\n10.0.0.11 GET /\n")
    open(f"{scratch}/in/a.txt", "w").write("10.0.0.1 ignored\n")
    logs.filter_ip_text_stream(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck", "10.0.0.1").awaitTermination()
    open(f"{scratch}/in/b.log", "w").write("x 10.0.0.1\n")
    logs.filter_ip_text_stream(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck", "10.0.0.1").awaitTermination()
    got = sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/out").collect())
    assert got == [("a.log", "10.0.0.1 GET /"), ("b.log", "x 10.0.0.1")]
