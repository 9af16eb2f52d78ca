"""Social lake: silver flattening, gold reports, reruns and backfill."""

from __future__ import annotations

import datetime as dt

import pytest

from sluice.plans import social
from sluice.sources.pages import BRONZE, read_bronze_json
from tests.oracle import assert_same_rows


def _page(day, page_no, posts, users=(), token=None):
    data = None if posts is None else [
        (a, c, ts, i, r, None if m is None else m, "olá") for (i, a, c, r, ts, m) in posts]
    return (day, "q", page_no, data, {"users": [tuple(u) for u in users]}, {"next_token": token})


def _pages(spark, rows):
    return spark.createDataFrame(rows, BRONZE)


def test_interaction_counts_small_case(spark):
    ts = "2026-03-01T10:00:00.000Z"
    pages = _pages(spark, [_page("2026-03-01", 1, [
        ("1", "A", "c1", None, ts, (1, 0, 0, 0)), ("2", "A", "c1", "A", ts, (1, 0, 0, 0)),
        ("3", "B", "c1", "A", ts, (1, 0, 0, 0)), ("4", "C", "c2", None, ts, (1, 0, 0, 0))])])
    posts = social.silver_posts(pages)
    row = social.daily_interaction(posts, "A").first()
    assert (row.n_tweets, row.n_conversation, row.account_conversation, row.account_reply) == (4, 2, 2, 3)
    row = social.daily_interaction(posts, "A", count_once=True).first()
    assert (row.n_tweets, row.n_conversation, row.account_conversation, row.account_reply) == (4, 2, 1, 2)
    assert row.weekday == "Sun"


def test_silver_keeps_missing_fields_and_skips_empty_pages(spark):
    pages = _pages(spark, [_page("2026-03-01", 1, None), _page("2026-03-01", 2, []),
                           _page("2026-03-02", 1, [("9", "A", "c", None, "2026-03-02T10:00:00Z", None)])])
    rows = social.silver_posts(pages).collect()
    assert len(rows) == 1 and rows[0].in_reply_to_user_id is None and rows[0].like_count is None
    assert rows[0].process_date == dt.date(2026, 3, 2)


def test_backfill_window_edges_and_reruns(spark, scratch):
    pages = _pages(spark, [
        _page("2026-01-01", 1, [("1", "A", "c", None, "2026-01-02T08:59:59.000Z", (1, 1, 1, 1)),
                                ("2", "A", "c", None, "2026-01-02T09:00:00.000Z", (1, 1, 1, 1)),
                                ("3", "A", "c", None, "garbage", (1, 1, 1, 1))], [("x", "u1", "n", "u")]),
        _page("2026-01-03", 1, [("4", "B", "c", None, "2026-01-03T09:00:00Z", (1, 1, 1, 1))]),
    ])
    got = {r.process_date.isoformat(): tuple(r)[1:] for r in social.run_backfill(spark, pages, scratch).collect()}
    assert got == {"2026-01-01": (1, 3, 1, 2), "2026-01-02": (0, 0, 0, 0), "2026-01-03": (1, 1, 0, 0)}
    first = sorted(map(tuple, spark.read.parquet(f"{scratch}/silver/tweet").collect()))
    social.run_backfill(spark, pages, scratch)
    assert sorted(map(tuple, spark.read.parquet(f"{scratch}/silver/tweet").collect())) == first
    # A rerun of one day whose pages now hold nothing empties that day only.
    emptied = _pages(spark, [_page("2026-01-03", 1, [])])
    social.run_backfill(spark, emptied, scratch, "2026-01-03", "2026-01-03")
    days = {r.process_date for r in spark.read.parquet(f"{scratch}/silver/tweet").collect()}
    assert days == {dt.date(2026, 1, 1)}


def test_partition_rerun_touches_one_day(spark, sf0001, scratch):
    from sluice.tables import read_table
    pages = read_table(spark, sf0001, "search_pages")
    social.write_partitioned(social.silver_posts(pages), f"{scratch}/silver")
    before = social.read_partitioned(spark, f"{scratch}/silver")
    other = before.where("process_date <> DATE'2026-04-15'").count()
    social.rerun_silver_day(spark, pages.where("page_no = 1"), f"{scratch}/silver", "2026-04-15")
    after = social.read_partitioned(spark, f"{scratch}/silver")
    assert after.where("process_date <> DATE'2026-04-15'").count() == other
    want = social.silver_posts(pages.where("page_no = 1 AND extract_date = '2026-04-15'")).count()
    assert after.where("process_date = DATE'2026-04-15'").count() == want


def test_partitioned_scan_prunes(spark, sf0001, scratch):
    from sluice.tables import read_table
    social.write_partitioned(social.silver_posts(read_table(spark, sf0001, "search_pages")), f"{scratch}/silver")
    df = social.read_partitioned(spark, f"{scratch}/silver", "2026-04-01", "2026-04-03")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(process_date" in plan
    assert {r.process_date.day for r in df.select("process_date").distinct().collect()} == {1, 2, 3}


def test_bronze_round_trip_keeps_unicode(spark, sf0001, scratch):
    from sluice.tables import read_table
    pages = read_table(spark, sf0001, "search_pages")
    social.land_bronze(pages, f"{scratch}/bronze")
    raw = spark.read.text(f"{scratch}/bronze").collect()
    assert any("ç" in r.value for r in raw) and not any("\\u00e7" in r.value for r in raw)
    back = read_bronze_json(spark, f"{scratch}/bronze")
    cols = ["query", "page_no", "data", "includes", "meta"]
    a = pages.select(*cols).exceptAll(back.select(*cols)).count()
    b = back.select(*cols).exceptAll(pages.select(*cols)).count()
    assert a == 0 and b == 0


def test_approx_distinct_within_bounds(spark, sf001):
    from tests.oracle import duckdb_rows
    exact = {r[0]: r[1:] for r in duckdb_rows(
        f"SELECT created_date, count(DISTINCT id), count(DISTINCT conversation_id), count(DISTINCT author_id) "
        f"FROM {social._POSTS_DATED_SQL} GROUP BY 1", sf001)}
    for r in social.approx_daily_distinct_job(spark, sf001).collect():
        key = r.created_date.isoformat() if r.created_date else None
        for got, want in zip(tuple(r)[1:], exact[key]):
            assert abs(got - want) <= (2 if want < 40 else 0.05 * want)


QUERIES = ["account_reply_latency", "silver_tweets", "silver_users", "daily_engagement", "daily_interaction",
           "daily_interaction_count_once", "daily_interaction_with_total", "account_lookup", "account_posts",
           "extract_run_check", "bronze_page_sink", "daily_backfill"]


@pytest.mark.parametrize("name", QUERIES)
def test_against_expected_sql(spark, sf001, name):
    job = getattr(social, f"{name}_job")
    assert_same_rows(job(spark, sf001), getattr(social, f"{name.upper()}_SQL"), sf001)


def test_latest_posts_keep_one_copy_per_id(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/search_pages.parquet")
    posts = social.silver_posts(pages)
    got = {r.id: tuple(r) for r in social.latest_posts(posts).collect()}
    best = {}
    for r in posts.collect():
        if r.id is None:
            continue
        key = (r.process_date, *[-1 if r[m] is None else r[m] for m in social.METRIC_COLUMNS],
               r.created_at or "", r.text or "")
        if r.id not in best or key > best[r.id][0]:
            best[r.id] = (key, tuple(r[c] for c in social.POST_COLUMNS) + (r.process_date,))
    assert got == {k: v[1] for k, v in best.items()}


def test_run_day_edges(spark):
    from pyspark.sql import functions as F

    from sluice.functions.dates import iso_instant, run_day
    df = spark.createDataFrame([("2026-01-02T08:59:59.999Z",), ("2026-01-02T09:00:00Z",), ("x",)], "c string")
    got = [r[0] for r in df.select(run_day(iso_instant(F.col("c")))).collect()]
    assert got == [dt.date(2026, 1, 1), dt.date(2026, 1, 2), None]


def test_backfill_from_search_files(spark, scratch):
    import json
    import os
    day = f"{scratch}/api/q/2026-01-01"
    os.makedirs(day)
    post = {"author_id": "1", "conversation_id": "c", "created_at": "2026-01-01T10:00:00.000Z", "id": "9",
            "public_metrics": {"like_count": 1, "quote_count": 0, "reply_count": 0, "retweet_count": 0},
            "text": "olá"}
    json.dump({"data": [post], "meta": {"next_token": "t2"}}, open(f"{day}/_first.json", "w"))
    json.dump({"data": [post], "includes": {"users": [{"id": "1", "username": "u"}]}, "meta": {}},
              open(f"{day}/t2.json", "w"))
    out = social.run_backfill_from_search(spark, "q", "2026-01-01", "2026-01-02", f"{scratch}/lake",
                                          transport="file", root=f"{scratch}/api")
    got = {r.process_date.isoformat(): tuple(r)[1:] for r in out.collect()}
    assert got == {"2026-01-01": (2, 2, 1, 0), "2026-01-02": (0, 0, 0, 0)}


def test_json_report_replaces_old_rows_and_can_be_one_file(spark, scratch):
    import glob
    old = spark.createDataFrame([(dt.date(1999, 1, 1), 1)], "created_date date, n long")
    social.write_json_report(old, f"{scratch}/r")
    new = spark.createDataFrame([(dt.date(2026, 1, i), i) for i in range(1, 6)], "created_date date, n long")
    back = social.write_json_report(new.repartition(3), f"{scratch}/r", single_file=True)
    assert sorted(r.n for r in back.collect()) == [1, 2, 3, 4, 5]
    assert len(glob.glob(f"{scratch}/r/part-*")) == 1


def test_next_marked_time_across_buckets(spark):
    import random

    from sluice.operators.ranking import next_marked_time
    rng = random.Random(3)
    # One hot group spans several buckets; times repeat so "strictly later" matters.
    rows = [(i, "hot" if rng.random() < 0.8 else f"c{rng.randrange(4)}", rng.randrange(60), rng.random() < 0.3)
            for i in range(600)]
    df = spark.createDataFrame(rows, "id long, g string, t long, m boolean")
    got = {r.id: r.next_us for r in next_marked_time(df, "g", "t", "m", buckets=5).collect()}
    for i, g, t, _ in rows:
        later = [t2 for _, g2, t2, m2 in rows if g2 == g and m2 and t2 > t]
        assert got[i] == (min(later) if later else None)


def test_reply_latency_small_case(spark):
    def post(i, author, conv, ts):
        return (author, conv, ts, i, None, (0, 0, 0, 0), "x")
    pages = spark.createDataFrame([("2026-01-01", "q", 1, [
        post("1", "A", "c", "2026-01-01T10:00:00.000Z"), post("2", "A", "c", "2026-01-01T10:00:10.000Z"),
        post("3", "B", "c", "2026-01-01T10:00:10.000Z"), post("4", "B", "c", "2026-01-01T10:01:00.000Z"),
        post("5", "A", "d", "2026-01-02T09:00:00.000Z"), post("1", "A", "c", "2026-01-01T10:00:00.000Z")],
        {"users": []}, {"next_token": None})], BRONZE)
    got = {r.created_date.isoformat(): tuple(r)[1:] for r in
           social.account_reply_latency(social.silver_posts(pages), "A").collect()}
    assert got == {"2026-01-01": (2, 2, 30.0, 50.0), "2026-01-02": (1, 0, None, None)}


def test_count_once_never_exceeds_default(spark, sf001):
    posts = social.silver_posts(spark.read.parquet(f"{sf001}/search_pages.parquet"))
    default = {r.created_date: r for r in social.daily_interaction(posts).collect()}
    once = {r.created_date: r for r in social.daily_interaction(posts, count_once=True).collect()}
    assert default.keys() == once.keys()
    for day, a in default.items():
        b = once[day]
        assert (a.n_tweets, a.n_conversation, a.weekday) == (b.n_tweets, b.n_conversation, b.weekday)
        assert b.account_conversation <= a.account_conversation and b.account_reply <= a.account_reply


def test_extract_run_check_small_case(spark):
    ts = "2026-01-01T10:00:00.000Z"
    post = ("9", "A", "c", None, ts, (1, 0, 0, 0))
    pages = _pages(spark, [
        _page("2026-01-01", 1, [post, ("8", "A", "c", None, ts, None)], token="t1"),
        _page("2026-01-01", 2, [post], token=""),
        _page("2026-01-02", 1, None, token="t9"),
    ])
    got = {r.extract_date.isoformat(): tuple(r)[1:] for r in social.extract_run_check(pages).collect()}
    assert got == {"2026-01-01": (2, 0, 1, True, 1), "2026-01-02": (1, 1, 0, False, 0)}


def test_influence_solves_the_reply_network(spark, sf001):
    import numpy as np

    from sluice.plans import accounts
    pages = spark.read.parquet(f"{sf001}/search_pages.parquet")
    found = {r.user_id: (r.n_replies, r.influence) for r in accounts.account_influence(pages).collect()}
    posts = {(p.id, p.author_id, p.in_reply_to_user_id) for r in pages.select("data").collect() for p in r.data or []}
    posts = [(a, b) for i, a, b in posts if None not in (i, a, b) and a != b]
    users = sorted({u for pair in posts for u in pair})
    weight = np.zeros((len(users), len(users)))
    for a, b in posts:
        weight[users.index(a), users.index(b)] += 1
    sent = weight.sum(1, keepdims=True)
    step = np.where(sent > 0, weight / np.maximum(sent, 1), 1 / len(users))
    exact = np.linalg.solve(np.eye(len(users)) - 0.85 * step.T, np.full(len(users), 0.15 / len(users)))
    assert [found[u][0] for u in users] == weight.sum(0).tolist() and len(found) == len(users)
    assert np.allclose([found[u][1] for u in users], exact, rtol=1e-3)
    assert accounts.account_influence(pages.where("false")).count() == 0


def test_erased_users_leave_every_layer(spark, scratch):
    from sluice.plans import accounts
    from sluice.sources.pages import BRONZE, read_bronze_json
    post = lambda author, i: (author, None, None, i, None, None, "made up")
    user = lambda i: (None, i, None, None)
    pages = spark.createDataFrame([
        ("2026-01-01", "q", 1, [post("x", "1"), post("a", "2"), post(None, "3")], ([user("x"), user("a")],), ("t",)),
        ("2026-01-01", "q", 1, [post("x", "1")], None, None), ("2026-01-02", "q", 1, [post("x", "4")], ([user("x")],), None),
        ("2026-01-03", "q", 1, [post("a", "5")], None, None), ("2026-01-04", "q", 1, None, None, None)], BRONZE)
    social.land_bronze(pages, f"{scratch}/bronze")
    social.write_partitioned(social.silver_posts(pages), f"{scratch}/tweet")
    social.write_partitioned(social.silver_users(pages), f"{scratch}/user")
    files = lambda day: {f for f in spark.read.parquet(f"{scratch}/tweet").inputFiles() if day in f}
    untouched = files("2026-01-03")
    users = spark.createDataFrame([("x",), ("x",), (None,), ("nobody",)], "id string")
    erase = lambda: accounts.erase_users(users, f"{scratch}/bronze", f"{scratch}/tweet", f"{scratch}/user")
    assert sorted(map(str, erase().collect())) == [
        "Row(extract_date=datetime.date(2026, 1, 1), n_posts=2, n_users=1)", "Row(extract_date=datetime.date(2026, 1, 2), n_posts=1, n_users=1)"]
    bronze = read_bronze_json(spark, f"{scratch}/bronze")
    left = sorted((str(r.extract_date), None if r.data is None else [p.id for p in r.data], r.meta and r.meta.next_token) for r in bronze.collect())
    assert left == [("2026-01-01", [], None), ("2026-01-01", ["2", "3"], "t"), ("2026-01-02", [], None), ("2026-01-03", ["5"], None),
                    ("2026-01-04", None, None)]
    assert {r.id for r in spark.read.parquet(f"{scratch}/tweet").collect()} == {"2", "3", "5"}
    assert {r.id for r in spark.read.parquet(f"{scratch}/user").collect()} == {"a"}
    assert untouched and untouched == files("2026-01-03")
    assert erase().count() == 0


def test_erased_users_are_worked_out_once_for_all_layers(spark, scratch):
    from sluice.plans import accounts
    from sluice.sources.pages import BRONZE, read_bronze_json
    page = lambda day, number, *authors: (day, None, number, [(a, None, None, None, None, None, "made up") for a in authors], ([(None, "x", None, None)],), None)
    pages = spark.createDataFrame([page("2026-01-01", 1, "x", "a"), page("2026-01-01", 1, "x", "a"), page("2026-01-01", None, "a"),
                                   page("2026-01-02", 1, "x", "a"), page("2026-01-02", None, None, "y")], BRONZE)
    social.land_bronze(pages, f"{scratch}/bronze")
    social.write_partitioned(social.silver_posts(pages), f"{scratch}/tweet")
    social.write_partitioned(social.silver_users(pages), f"{scratch}/user")
    computed = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    users = spark.createDataFrame([("x",), ("y",), (None,)], "id string").mapInArrow(count, "id string")
    found = accounts.erase_users(users, f"{scratch}/bronze", f"{scratch}/tweet", f"{scratch}/user").collect()
    assert sorted((r.extract_date.day, r.n_posts, r.n_users) for r in found) == [(1, 2, 3), (2, 2, 2)]
    left = [(p.author_id, len(r.includes.users)) for r in read_bronze_json(spark, f"{scratch}/bronze").collect() for p in r.data]
    assert sorted(left, key=str) == [("a", 0)] * 4 + [(None, 0)]
    assert computed.value == 3
