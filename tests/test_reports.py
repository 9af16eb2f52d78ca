"""Reports that compare, rank or forecast, on small made-up rows with odd ones among them."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from sluice.operators.components import connected_components, groups_by_shared
from sluice.plans import access_log, hashtags, registry, sales_reports
from sluice.tables import read_table
from tests.oracle import assert_same_rows


def _groups(nodes, links):
    """Least member of each node's group, by merging."""
    group = {n: n for n in nodes}

    def root(n):
        while group[n] != n:
            n = group[n]
        return n

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        group[b] = a
    return {n: root(n) for n in nodes}


def test_components_of_chains_stars_and_random_links(spark):
    draw = random.Random(1)
    chain = [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(150)]
    zigzag = [(f"z{(i * 7) % 40:02d}", f"z{(i * 7 + 7) % 40:02d}") for i in range(39)]
    star = [("s99", f"s{i:02d}") for i in range(60)]
    loose = [(f"r{draw.randrange(200):03d}", f"r{draw.randrange(200):03d}") for _ in range(130)]
    links = chain + zigzag + star + loose
    found = connected_components(spark.createDataFrame([*links, ("alone", None)], "a string, b string")).collect()
    linked = {n for a, b in links if a != b for n in (a, b)}
    assert len(found) == len(linked) and dict(map(tuple, found)) == _groups(linked, [x for x in links if x[0] != x[1]])
    assert connected_components(spark.createDataFrame([("a", "a")], "a string, b string")).count() == 0


def test_one_value_shared_by_many_nodes(spark):
    members = spark.range(5000).selectExpr("lpad(id, 5, '0') AS node", "'same' AS value")
    assert groups_by_shared(members, "node", "value").groupBy("component").count().collect() == [("00000", 5000)]


def test_company_groups(spark):
    companies = spark.createDataFrame([(f"{i:02d}",) for i in range(9)], "cnpj_basico string")
    partners = spark.createDataFrame(
        [("07", "*1*", "Ana "), ("03", " *1*", "ANA"), ("03", "*2*", "Rui"), ("05", "*2*", "rui"), ("05", "*2*", "Rui"),
         ("00", "*2*", "Eva"), ("01", None, "Rui"), ("02", None, "Rui"), ("01", "*3*", " "), ("02", "*3*", " "),
         ("99", "*4*", "Ivo"), ("01", "*4*", "Ivo"), ("99", "*5*", "Ivo"), ("02", "*5*", "Ivo")],
        "cnpj_basico string, cnpj_ou_cpf_do_socio string, nome_do_socio_ou_razao_social string")
    sites = spark.createDataFrame([("05", "X@y.example"), ("06", "x@Y.example "), ("08", ""), ("04", ""), ("04", None)],
                                  "cnpj_basico string, correio_eletronico string")
    found = {r.cnpj_basico: (r.group_id, r.n_companies) for r in registry.company_groups(companies, partners, sites).collect()}
    # 01 and 02 have partners in common only with 99, which isn't a company.
    assert found == {f"{i:02d}": ("03", 4) if i in (3, 5, 6, 7) else (f"{i:02d}", 1) for i in range(9)}


@pytest.mark.parametrize("block", [2, 1000])
def test_products_of_large_baskets_are_paired_once(spark, monkeypatch, block):
    monkeypatch.setattr(sales_reports, "BASKET_BLOCK", block)
    rows = [(1, "b"), (1, "a"), (1, "a"), (2, "a"), (2, "b"), (2, "c"), (2, "d"), (2, "e"), (3, "e"), (4, "é"), (4, "a")]
    found = {tuple(r)[:5]: r.lift for r in sales_reports.products_bought_together(
        spark.createDataFrame(rows, "numero long, codigo_do_produto string")).collect()}
    baskets = [{p for n, p in rows if n == k} for k in (1, 2, 3, 4)]
    count = lambda *ps: sum(set(ps) <= b for b in baskets)
    pairs = {(p, q) for b in baskets for p in b for q in b if p < q}
    assert found == {(p, q, count(p, q), count(p), count(q)): count(p, q) * 4 / count(p) / count(q) for p, q in pairs}


def test_sales_reports_match_sql(spark, sf001):
    assert_same_rows(sales_reports.seller_commissions_job(spark, sf001), sales_reports.SELLER_COMMISSIONS_SQL, sf001)
    assert_same_rows(sales_reports.products_bought_together_job(spark, sf001), sales_reports.PRODUCTS_BOUGHT_TOGETHER_SQL, sf001)


def test_log_lines_are_requests_or_set_aside(spark, scratch):
    good = '10.0.0.1 - ana [28/Feb/2026:23:30:00 -0130] "GET /a b HTTP/1.1" 503 17'
    lines = [good, good + ' "-" "agent"', good.replace("10.0.0.1", "::ffff:10.0.0.1").replace("17", "-"), good.replace("503", "200").replace("-0130", "+0000")]
    bad = ["", " " + good, good + "x", good.replace("28/Feb", "30/Feb"), good.replace("Feb", "feb"), good.replace(":23:", ":24:"),
           good.replace(" - ", "  "), good.replace("503", "5030"), good.replace("/a b", '/"b'), good.replace("2026", "２０２６"), good.replace("17", "1７")]
    table = spark.createDataFrame([("web.log", x) for x in lines + bad], "file string, line string")
    requests, rejected = access_log.store_requests(table, f"{scratch}/lines")
    assert sorted(r.line for r in rejected.collect()) == sorted(bad)
    assert {r.request for r in requests.collect()} == {"GET /a b HTTP/1.1"}
    hour = lambda *at: int(dt.datetime(*at, tzinfo=dt.timezone.utc).timestamp())
    found = {(int(r.hour.timestamp()), *r[1:]) for r in access_log.hourly_traffic(requests).collect()}
    assert found == {(hour(2026, 3, 1, 1), 3, 1, 3, 34), (hour(2026, 2, 28, 23), 1, 1, 0, 17)}


def test_access_log_report_matches_sql(spark, sf001):
    assert_same_rows(access_log.access_log_report_job(spark, sf001), access_log.ACCESS_LOG_REPORT_SQL, sf001)


def test_hashtags_of_any_script(spark):
    texts = ["#Água #água x#no #a-b ##c", "#नमस्ते! (#x_1)", "# #", None, "é#no _#no #٣"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(hashtags.hashtags(F.col("t"))).collect()
    assert [r[0] and sorted(r[0]) for r in rows] == [["a", "c", "água"], ["x_1", "नमस्ते"], [], None, ["٣"]]


def test_hashtag_trends(spark, sf001):
    post = "struct<author_id:string,created_at:string,id:string,text:string>"
    data = [[("u1", "2026-03-01T10", "1", "#b #a"), ("u2", "2026-03-01T10", "2", "#B"), (None, "2026-03-02T", "3", "#b"), ("u1", "2026-02-30T", "4", "#b")],
            None, [("u2", "2026-03-01T10", "2", "#B"), ("u1", "2026-03-04T", "5", "#b"), ("u1", "2026-03-04T", None, "#b"), ("u1", None, "6", "#b")]]
    found = {tuple(map(str, r)) for r in hashtags.hashtag_trends(spark.createDataFrame([(d,) for d in data], f"data array<{post}>")).collect()}
    assert found == {("2026-03-01", "b", "2", "2", "2", "1"), ("2026-03-01", "a", "1", "1", "1", "2"), ("2026-03-02", "b", "1", "0", "-1", "1"),
                     ("2026-03-04", "b", "1", "1", "1", "1")}
    assert_same_rows(hashtags.hashtag_trends_job(spark, sf001), hashtags.HASHTAG_TRENDS_SQL, sf001)


def _cases(spark, monthly):
    return spark.createDataFrame([(f"{m}-15", str(n), uf) for uf, m, n in monthly], "data_iniSE string, casos string, uf string")


@pytest.mark.parametrize("job, sql", [(sales_reports.sales_summary_job, sales_reports.SALES_SUMMARY_SQL),
                                      (access_log.client_visits_job, access_log.CLIENT_VISITS_SQL),
                                      (registry.establishment_survival_job, registry.ESTABLISHMENT_SURVIVAL_SQL),
                                      ])
def test_more_reports_match_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sql, sf001)


def test_sales_summary_of_odd_rows(spark, scratch):
    draw = random.Random(2)
    day = lambda: dt.date(draw.randint(2020, 2022), 5, 1) if draw.random() < 0.9 else None
    invoices = [(n, draw.choice(["a", "b", "c", "d", None, "gone"]), "m", day()) for n in range(80)]
    items = [(draw.randrange(85), draw.choice(["p", "q", "r", "s", "gone"]), draw.randint(1, 3) if draw.random() < 0.9 else None, draw.randint(1, 9) / 2)
             for _ in range(250)]
    tables = {"invoices": (invoices + invoices[:5] + [(3, "z", "z", dt.date(2023, 1, 1))], "numero long, cpf string, matricula string, data_venda date"),
              "invoice_items": (items + items[:20], "numero long, codigo_do_produto string, quantidade int, preco double"),
              "buyers": ([("a", "SP"), ("b", "RJ"), ("b", "SP"), ("b", "SP"), ("c", None), ("c", "AC"), ("d", "AC"), (None, "RJ")], "cpf string, estado string"),
              "products": ([("p", "can"), ("q", "jar"), ("q", "can"), ("r", None), ("s", "jar"), ("s", "jar")], "codigo_do_produto string, embalagem string")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).toPandas().to_parquet(f"{scratch}/{name}.parquet")
    assert_same_rows(sales_reports.sales_summary_job(spark, scratch), sales_reports.SALES_SUMMARY_SQL, scratch)
    empty = [read_table(spark, scratch, t).where("false") for t in ("invoices", "invoice_items", "buyers", "products")]
    assert sales_reports.sales_summary(*empty).count() == 0


def test_subtotals_of_sales_multiply_neither_invoices_nor_buyers(spark, sf001):
    plan = sales_reports.sales_summary_job(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    multiplied = [line for line in plan.splitlines() if "Expand" in line]
    assert multiplied and not any(key in line for line in multiplied for key in ("numero", "cpf"))


def test_visits_pass_over_hours_and_end_after_the_gap(spark):
    at = lambda minutes: dt.datetime(2026, 1, 1, 22, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=minutes)
    times = [0, 30, 59.5, 89.5, 119.6, 149, 200, 200]
    rows = [(["c", "::ffff:c"][i % 2], at(t), 500 + 100 * (i % 2), 1) for i, t in enumerate(times)]
    found = access_log.client_visits(spark.createDataFrame(rows, "client string, at timestamp, status int, bytes long")).collect()
    minutes = lambda t: (t.timestamp() - at(0).timestamp()) / 60
    assert sorted((r.client, minutes(r.started_at), minutes(r.ended_at), *r[3:]) for r in found) == [
        ("c", 0, 89.5, 4, 2, 4), ("c", pytest.approx(119.6), 149, 2, 1, 2), ("c", 200, 200, 2, 1, 2)]
