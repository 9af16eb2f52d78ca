"""Catalog maintenance: DDL, bound inserts, keyed updates, snapshots and JDBC round trips."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from sluice.plans import catalog
from tests.oracle import assert_same_rows


@pytest.fixture()
def db(spark, scratch):
    name = f"t_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{scratch}/db'")
    return name


def _sellers(spark, rows=()):
    return spark.createDataFrame(list(rows), "matricula string, nome string, percentual_comissao double, "
                                             "data_admissao date, de_ferias boolean, bairro string")


def test_create_keeps_or_replaces(spark, db):
    df = _sellers(spark, [("00235", "A", 0.1, dt.date(2020, 1, 1), True, "X")])
    catalog.create_table(spark, f"{db}.s", df.schema)
    df.write.insertInto(f"{db}.s")
    catalog.create_table(spark, f"{db}.s", df.schema)
    assert spark.table(f"{db}.s").count() == 1
    catalog.create_table(spark, f"{db}.s", df.schema, replace=True)
    cols = catalog.table_columns(spark, f"{db}.s").collect()
    assert [(c.position, c.column_name, c.n_rows) for c in cols][:2] == [(1, "matricula", 0), (2, "nome", 0)]


def test_insert_binds_quotes(spark, db):
    catalog.create_table(spark, f"{db}.s", _sellers(spark).schema)
    catalog.insert_values(spark, f"{db}.s", ["1", "O'Brien'); DROP TABLE x; --"], ["matricula", "nome"])
    row = spark.table(f"{db}.s").first()
    assert row.nome == "O'Brien'); DROP TABLE x; --" and row.bairro is None


def test_keyed_update_changes_every_copy(spark, db):
    spark.createDataFrame([(1, 0.1), (1, 0.1), (2, 0.3), (3, None)], "numero long, imposto double") \
        .write.saveAsTable(f"{db}.inv")
    changes = spark.createDataFrame([(1, 0.2), (3, 0.5), (9, 0.9)], "numero long, new_value double")
    catalog.keyed_update(spark, f"{db}.inv", "numero", "imposto", changes)
    assert sorted(tuple(r) for r in spark.table(f"{db}.inv").collect()) == [(1, 0.2), (1, 0.2), (2, 0.3), (3, 0.5)]


def test_snapshot_restore_and_missing(spark, db, scratch):
    _sellers(spark, [("1", "A", 0.1, None, None, None), ("2", "B", 0.2, None, None, None)]).write.saveAsTable(f"{db}.s")
    manifest = catalog.table_snapshot(spark, [f"{db}.s"], f"{scratch}/bk", "2026-01-02").collect()
    assert [(m.table_name, m.n_rows) for m in manifest] == [("s", 2)]
    catalog.truncate_table(spark, f"{db}.s")
    missing = catalog.table_restore(spark, f"{db}.s", f"{scratch}/bk", "2026-01-03").first()
    assert missing.status == "missing" and missing.n_rows is None and spark.table(f"{db}.s").count() == 0
    done = catalog.table_restore(spark, f"{db}.s", f"{scratch}/bk", "2026-01-02").first()
    assert done.status == "restored" and done.n_rows == 2


def test_recreate_needs_permission(spark, db):
    _sellers(spark).write.saveAsTable(f"{db}.s")
    assert catalog.recreate_database(spark, db).first().n_tables == 1
    assert catalog.recreate_database(spark, db, allow_drop=True).first().n_tables == 0


def test_parameterized_select_rejects_unknown_names(spark, sf001):
    df = catalog.parameterized_sql_job(spark, sf001, value="x' OR '1'='1")
    assert df.count() == 0
    with pytest.raises(Exception):
        catalog.parameterized_sql_job(spark, sf001, table="no_such_table").collect()


def test_describe_schema_names_nested_types(spark, sf001):
    rows = {(r.table_name, r.column_name): r.data_type for r in catalog.describe_schema_job(spark, sf001).collect()}
    assert rows[("search_pages", "meta")] == "struct<next_token:string>"
    assert rows[("buyers", "idade")] == "smallint"


@pytest.mark.parametrize("name", ["sql_function", "parameterized_sql", "csv_headerless_sink"])
def test_against_expected_sql(spark, sf001, name):
    job = getattr(catalog, f"{name}_job")
    assert_same_rows(job(spark, sf001), getattr(catalog, f"{name.upper()}_SQL"), sf001)


def test_sql_function_draws_in_range(spark, sf001):
    stats = catalog.sql_function_job(spark, sf001).agg(F.min("draw"), F.max("draw")).first()
    assert 1 <= stats[0] and stats[1] < 1000


def test_recreate_counts_tables_not_views(spark, db):
    _sellers(spark).write.saveAsTable(f"{db}.s")
    _sellers(spark).createOrReplaceTempView("some_view")
    assert catalog.recreate_database(spark, db).first().n_tables == 1


def test_headerless_staging_round_trip(spark, sf001, scratch):
    invoices = spark.read.parquet(f"{sf001}/invoices.parquet")
    lines = catalog.csv_headerless_sink_job(spark, sf001, f"{scratch}/staging")
    assert lines.count() == invoices.count()
    back = spark.read.schema(invoices.schema).option("dateFormat", "yyyy-MM-dd").csv(f"{scratch}/staging")
    assert back.exceptAll(invoices).count() == 0 and invoices.exceptAll(back).count() == 0


def test_update_to_a_release(spark, db):
    columns = "a string, b string, x string, y int"
    stored = [("1", "1", "same", 1), ("1", "2", "old", 1), ("2", "1", None, 1), ("2", "2", "gone", 1), ("3", "1", None, None)]
    release = [("1", "1", "same", 1), ("1", "2", "new", 2), ("2", "1", " ", 1), ("3", "1", None, None), (None, "9", "added", 0)]
    spark.createDataFrame(stored, columns).write.saveAsTable(f"{db}.rel")
    old_files = set(spark.table(f"{db}.rel").inputFiles())
    update = lambda: {tuple(r)[:3]: r.changed_columns for r in catalog.update_to_release(
        spark, f"{db}.rel", spark.createDataFrame(release, columns), ["a", "b"]).collect()}
    assert update() == {("1", "2", "changed"): ["x", "y"], ("2", "1", "changed"): ["x"], ("2", "2", "removed"): None,
                        (None, "9", "added"): None}
    assert sorted(map(str, spark.table(f"{db}.rel").collect())) == sorted(map(str, spark.createDataFrame(release, columns).collect()))
    assert not old_files & set(spark.table(f"{db}.rel").inputFiles())
    assert spark.read.parquet(*old_files).count() == len(stored)
    assert update() == {}


def test_replacing_a_partitioned_table_is_refused(spark, db):
    spark.range(3).selectExpr("id", "id AS day").write.partitionBy("day").saveAsTable(f"{db}.days")
    with pytest.raises(ValueError, match="partitioned"):
        catalog.replace_table(spark, f"{db}.days", spark.table(f"{db}.days"))
