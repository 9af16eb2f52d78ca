"""Registry and partner queries: hand-made edge cases and the expected SQL."""

from __future__ import annotations

import pytest

from sluice.plans import registry
from tests.oracle import assert_same_rows

PARTNER_SCHEMA = ("cnpj_basico string, identificador_de_socio int, nome_do_socio_ou_razao_social string, "
                  "cnpj_ou_cpf_do_socio string, qualificacao_do_socio int, data_de_entrada_sociedade string, "
                  "pais string, representante_legal string, nome_do_representante string, "
                  "qualificacao_do_representante_legal string, faixa_etaria int")


def _partners(spark, rows):
    full = [(r + (None,) * 11)[:11] for r in rows]
    return spark.createDataFrame(full, PARTNER_SCHEMA)


def test_decimal_comma_and_names(spark):
    df = spark.createDataFrame([("1", "ANA DE SOUZA", "1000,50"), ("2", "ANA", "1.234,56"), ("3", "X LTDA ", "n/d"),
                                ("4", None, None), ("5", "B", "0,00"), ("6", "C", "NaN")],
                               "cnpj_basico string, razao_social_nome_empresarial string, capital_social_da_empresa string")
    cap = {r.cnpj_basico: r.capital_social_da_empresa for r in registry.clean_companies(df).collect()}
    assert cap == {"1": 1000.5, "2": None, "3": None, "4": None, "5": 0.0, "6": None}
    names = {r.cnpj_basico: r.last_first for r in registry.company_last_first_name(df).collect()}
    assert names == {"1": "SOUZA, ANA", "2": "ANA, ANA", "3": ", X", "4": None, "5": "B, B", "6": "C, C"}
    labels = {r.cnpj_basico: r.label for r in registry.company_labels(df).collect()}
    assert labels["3"] == "X LTDA  - 3" and labels["4"] == "4"


def test_strict_dates(spark):
    p = _partners(spark, [("1", 2, "A", "x", 1, "20210203"), ("2", 2, "B", "x", 1, "0"),
                          ("3", 2, "C", "x", 1, "20210230"), ("4", 2, "D", "x", 1, None),
                          ("5", 2, "E", "x", 1, "2021023a")])
    got = {r.cnpj_basico: r.data_de_entrada_sociedade for r in registry.clean_partners(p).collect()}
    assert got == {"1": "03/02/2021", "2": None, "3": None, "4": None, "5": None}


def test_top_k_ties_and_nulls(spark):
    p = _partners(spark, [("3", 1, "B", "c", 9, "20200101"), ("1", 1, "A", "c", 9, "0"), ("2", 1, None, "c", 9),
                          ("4", 1, "Z", "c", None), ("5", 1, "A", "b", 9, "20190101")])
    got = [(r.rank, r.cnpj_basico) for r in registry.top_by_qualification(p, 3).orderBy("rank").collect()]
    assert got == [(1, "5"), (2, "1"), (3, "3")]
    got = [(r.rank, r.cnpj_basico) for r in registry.top_by_qualification_entry(p, 5).orderBy("rank").collect()]
    assert got == [(1, "1"), (2, "2"), (3, "5"), (4, "3"), (5, "4")]


def test_age_band_null_year_group_counts_zero(spark):
    p = _partners(spark, [("1", 1, "A", "c", 1, "20200101", None, None, None, "x", 3),
                          ("2", 1, "A", "c", 1, "0", None, None, None, "x", 4),
                          ("3", 1, "A", "c", 1, "20201231", None, None, None, "x", 4)])
    got = {r.year: (r.total_ano, r.faixa_etaria_media) for r in registry.age_band_by_year(p).collect()}
    assert got == {2020: (2, 4.0), None: (0, 4.0)}


def test_with_total_row(spark):
    p = _partners(spark, [("1", 1, "A", "c", 1, "20200101"), ("2", 1, "A", "c", 1, "20110101"),
                          ("3", 1, "A", "c", 1, "20110301"), ("4", 1, "A", "c", 1, "20090301")])
    got = [(r.year, r["count"]) for r in registry.with_total_row(registry.entries_per_year(p), "year", ["count"]).collect()]
    assert sorted(got) == [("2011", 2), ("2020", 1), ("Total", 3)]


def test_entries_ordered_latest_first(spark, sf001):
    years = [r.year for r in registry.partner_entries_per_year_job(spark, sf001).collect()]
    assert years == sorted(years, reverse=True) and min(years) >= 2010


def test_mid_year_sql_matches_column_filter(spark, sf001):
    a = registry.partners_entered_mid_year_job(spark, sf001)
    b = registry.partners_entered_mid_year_sql_job(spark, sf001)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


QUERIES = ["largest_chains", "registry_null_profile", "registry_row_counts", "company_labels", "company_last_first_name",
           "special_situation_years", "registry_company_summary", "companies_with_partners",
           "partners_fill_numeric", "partners_fill_text", "restaurant_partners", "partners_entered_mid_year",
           "partner_age_band_by_year", "partner_entries_per_year", "partner_entries_per_year_with_total",
           "partners_sql_view", "top_partners_by_qualification", "top_partners_by_qualification_entry"]


@pytest.mark.parametrize("name", QUERIES)
def test_against_expected_sql(spark, sf001, name):
    job = getattr(registry, f"{name}_job")
    assert_same_rows(job(spark, sf001), getattr(registry, f"{name.upper()}_SQL"), sf001)


def test_bucketed_tables_summarise_without_shuffle(spark, sf001, scratch):
    import uuid
    db = f"reg_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{scratch}/db'")
    tables = {t: spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("companies", "establishments", "partners")}
    registry.save_bucketed(tables, db, buckets=8)
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        # Without broadcasts the joins are sort-merge joins over co-located buckets.
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        summary = registry.company_summary(spark.table(f"{db}.companies"), spark.table(f"{db}.establishments"),
                                           spark.table(f"{db}.partners"))
        plan = summary._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange hashpartitioning" not in plan, plan
        assert_same_rows(summary, registry.REGISTRY_COMPANY_SUMMARY_SQL, sf001)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
