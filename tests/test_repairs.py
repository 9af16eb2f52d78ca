"""Inputs that are rare but must not stop a job or change its result. All rows are made up for the tests."""

from __future__ import annotations

import io
import os
import time
import urllib.parse

import pytest
from pyspark.sql import functions as F
from sluice.functions.numbers import decimal_comma
from sluice.operators.ranking import next_marked_time
from sluice.plans import operations, registry, social
from sluice.sources import search_api
from sluice.sources.archives import parse_delimited_lines
from sluice.sources.pages import PAGE, read_bronze_json


def test_text_that_is_no_number(spark):
    values = ["1000,50", "12d", "Infinity", "NaN", "1.234,56", "-3", None]
    rows = spark.createDataFrame([(v,) for v in values], "v string").select(decimal_comma(F.col("v"))).collect()
    assert [r[0] for r in rows] == [1000.5, None, None, None, None, -3.0, None]


def test_quotes_inside_archived_fields(spark):
    from pyspark.sql.types import StructType
    lines = spark.createDataFrame([('"BAR ""DO ZE"" LTDA";"ends in \\";"x"',)], "line string")
    row = parse_delimited_lines(lines, StructType.fromDDL("a string, b string, c string")).first()
    assert tuple(row) == ('BAR "DO ZE" LTDA', "ends in \\", "x")


def test_process_names_that_look_like_numbers(spark, scratch):
    spark.createDataFrame([("007", "a line")], "name string, line string").write.partitionBy("name").text(f"{scratch}/logs")
    assert [tuple(r) for r in operations.read_process_logs(spark, f"{scratch}/logs").collect()] == [("007", "a line")]


def test_address_with_line_break_is_refused():
    assert operations.valid_ipv4("10.0.0.1") and not operations.valid_ipv4("10.0.0.1\n")


@pytest.mark.parametrize("buckets", [1, 4])
def test_next_marked_time(spark, buckets):
    rows = [("a", t, t % 3 == 0) for t in range(12)] + [("b", 5, True)]
    found = next_marked_time(spark.createDataFrame(rows, "g string, t long, m boolean"), "g", "t", "m", buckets=buckets)
    wanted = {("a", t): next((u for u in range(t + 1, 12) if u % 3 == 0), None) for t in range(12)} | {("b", 5): None}
    assert {(r.g, r.t): r.next_us for r in found.collect()} == wanted


def test_backfill_rerun_empties_a_vanished_day(spark, scratch):
    post = {"id": "1", "created_at": "2026-03-01T10:00:00.000Z", "text": "made up"}
    rows = [(day, "q", 1, [post | {"id": day}], None, None) for day in ("2026-03-01", "2026-03-02")]
    schema = "extract_date string, query string, page_no int, " + ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in PAGE.fields if f.name in ("data", "includes", "meta"))
    pages = spark.createDataFrame(rows, schema)
    social.run_backfill(spark, pages, scratch, "2026-03-01", "2026-03-02")
    again = social.run_backfill(spark, pages.where("extract_date = '2026-03-01'"), scratch, "2026-03-01", "2026-03-02")
    assert {str(r.process_date): (r.n_pages, r.n_posts) for r in again.collect()} == {"2026-03-01": (1, 1), "2026-03-02": (0, 0)}
    assert [str(r[0]) for r in social.read_partitioned(spark, f"{scratch}/silver/tweet").select("process_date").collect()] == ["2026-03-01"]


def test_search_requests_name_the_wanted_fields(monkeypatch):
    asked = []
    monkeypatch.setattr(search_api.urllib.request, "urlopen",
                        lambda request, timeout: asked.append(request.full_url) or io.BytesIO(b'{"meta": {}}'))
    window = search_api.SearchWindow("a b", "2026-03-01", "2026-03-01T09:00:00Z", "2026-03-02T09:00:00Z")
    assert search_api._http_get("http://example.invalid/search", None, 1.0)(window, "t1") == {"meta": {}}
    sent = dict(urllib.parse.parse_qsl(urllib.parse.urlsplit(asked[0]).query))
    assert sent["query"] == "a b" and sent["next_token"] == "t1" and sent["expansions"] == "author_id"
    assert "public_metrics" in sent["tweet.fields"].split(",") and "username" in sent["user.fields"].split(",")


def test_search_extract_logs_each_request(spark, scratch):
    windows = spark.createDataFrame([("2026-02-28", "a b", 3), ("2026-03-01", "a b", 1)], "extract_date string, query string, pages int")

    def serve(row):
        def search(sent):
            # Made-up pages; each one names the next until the last.
            n = int(sent.get("next_token", 1))
            return {"data": [{"id": f"{row['extract_date']}/{n}", "text": "olá"}], "meta": {"next_token": str(n + 1)} if n < row["pages"] else {}}
        return search

    log = social.run_search_extract(windows, serve, scratch).collect()
    assert sorted((str(r.extract_date), r.request_no, r.next_token) for r in log) == [
        ("2026-02-28", 1, None), ("2026-02-28", 2, "2"), ("2026-02-28", 3, "3"), ("2026-03-01", 1, None)]
    assert {(r.start_time, r.end_time) for r in log} == {("2026-02-28T09:00:00.00Z", "2026-03-01T09:00:00.00Z"),
                                                         ("2026-03-01T09:00:00.00Z", "2026-03-02T09:00:00.00Z")}
    landed = read_bronze_json(spark, f"{scratch}/bronze").selectExpr("page_no", "inline(data)").collect()
    assert sorted((r.page_no, r.id, r.text) for r in landed) == [
        (1, "2026-02-28/1", "olá"), (1, "2026-03-01/1", "olá"), (2, "2026-02-28/2", "olá"), (3, "2026-02-28/3", "olá")]


@pytest.mark.parametrize("fault", ["token '2'", "no such page"])
def test_a_broken_chain_of_pages_fails(spark, scratch, fault):
    def serve(row):
        def search(sent):
            if fault == "no such page" and "next_token" in sent:
                raise LookupError(fault)
            return {"data": None, "meta": {"next_token": "2"}}
        return search

    windows = spark.createDataFrame([("2026-03-01", "q")], "extract_date string, query string")
    with pytest.raises(Exception, match=fault):
        social.run_search_extract(windows, serve, scratch)
    assert not os.path.exists(f"{scratch}/bronze")


def test_largest_chains_without_a_name(spark):
    places = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "cnpj_basico string")
    names = spark.createDataFrame([("a", "A"), ("c", "C")], "cnpj_basico string, razao_social_nome_empresarial string")
    found = registry.largest_chains(places, names, 2).collect()
    assert [(r.cnpj_basico, r.razao_social_nome_empresarial, r.share) for r in sorted(found, key=lambda r: r["rank"])] == [
        ("a", "A", 0.5), ("b", None, 0.25)]
