"""Table maintenance on Spark's catalog: create, insert, update, truncate, snapshot and restore.

Tables are Parquet tables in the session catalog.  Parquet tables refuse
``UPDATE`` and key constraints, so an update is a join to the change set
written to a new folder that the catalog then points to, and key rules are checked by
queries (see ``plans.sales.key_violations``).  Values in statements are always
bound as parameters, never spliced into SQL text.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sluice.session import stage
from sluice.tables import read_table

# The lake's own tables, in the order they are described and backed up.
LAKE_TABLES = ["case_reports", "rain_readings", "search_pages", "companies", "establishments", "partners",
               "products", "buyers", "sellers", "invoices", "listing_pages", "server_log"]


def quote_name(name: str) -> str:
    """Quote a (possibly qualified) identifier for SQL text."""
    return ".".join(f"`{part.replace('`', '``')}`" for part in name.split("."))


# ------------------------------------------------------------- describing

def schema_rows(spark: SparkSession, schemas: dict[str, StructType]) -> DataFrame:
    """(table_name, position, column_name, data_type) for each column of each schema."""
    rows = [(t, i + 1, f.name, f.dataType.simpleString())
            for t, s in schemas.items() for i, f in enumerate(s.fields)]
    return spark.createDataFrame(rows, "table_name string, position int, column_name string, data_type string")


def table_columns(spark: SparkSession, table: str) -> DataFrame:
    """(position, column_name, data_type, n_rows) of a catalog table, n_rows counted now."""
    n = spark.table(table).count()
    rows = [(i + 1, f.name, f.dataType.simpleString(), n) for i, f in enumerate(spark.table(table).schema.fields)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string, n_rows bigint")


# ---------------------------------------------------------------- DDL

def create_table(spark: SparkSession, table: str, schema: StructType, replace: bool = False,
                 location: str | None = None) -> None:
    """Create a typed Parquet table if absent; with ``replace``, drop and recreate it empty."""
    ddl = ", ".join(f"{quote_name(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
    if replace:
        spark.sql(f"DROP TABLE IF EXISTS {quote_name(table)}")
    loc = "" if location is None else f" LOCATION '{location}'"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {quote_name(table)} ({ddl}) USING parquet{loc}")


def truncate_table(spark: SparkSession, table: str) -> None:
    spark.sql(f"TRUNCATE TABLE {quote_name(table)}")


def recreate_database(spark: SparkSession, database: str, allow_drop: bool = False) -> DataFrame:
    """Drop a database with all its tables and create it empty, only when ``allow_drop``.

    Returns (database, n_tables) as it stands afterwards.
    """
    if allow_drop:
        spark.sql(f"DROP DATABASE IF EXISTS {quote_name(database)} CASCADE")
        spark.sql(f"CREATE DATABASE {quote_name(database)}")
    n = sum(1 for t in spark.catalog.listTables(database) if not t.isTemporary)
    return spark.createDataFrame([(database, n)], "database string, n_tables bigint")


def list_databases(spark: SparkSession) -> DataFrame:
    """One row per database of the catalog."""
    return spark.sql("SHOW DATABASES").select(F.col("namespace").alias("database"))


def list_tables(spark: SparkSession, database: str) -> DataFrame:
    return spark.sql(f"SHOW TABLES IN {quote_name(database)}").where(~F.col("isTemporary")).select(
        F.lit(database).alias("database"), F.lower("tableName").alias("table_name"))


# ---------------------------------------------------------------- DML

def insert_values(spark: SparkSession, table: str, values: list, columns: list[str] | None = None) -> None:
    """Insert one literal row, binding every value as a parameter."""
    names = {f"v{i}": v for i, v in enumerate(values)}
    markers = ", ".join(f":{k}" for k in names)
    cols = "" if columns is None else " (" + ", ".join(quote_name(c) for c in columns) + ")"
    spark.sql(f"INSERT INTO {quote_name(table)}{cols} VALUES ({markers})", args=names)


def replace_table(spark: SparkSession, table: str, rows: DataFrame) -> None:
    """Make ``rows`` the whole content of ``table``; they may be read from the table itself.

    The rows are written once, to a new folder beside the table's present one, and the catalog then points to it. Until
    that one step readers see the old rows, and a failed write changes nothing. The old folder stays as it is, for jobs
    that still read it. Partitioned tables are refused, since each partition has a folder of its own.
    """
    described = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {quote_name(table)}").collect()}
    if "# Partition Information" in described:
        raise ValueError(f"{table} is partitioned; replace its partitions instead")
    folder = f"{described['Location'].rstrip('/').split('__v_')[0]}__v_{uuid.uuid4().hex[:12]}"
    fields = spark.table(table).schema.fields
    rows.select(*[F.col(quote_name(f.name)).cast(f.dataType) for f in fields]).write.parquet(folder)
    location = folder.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"ALTER TABLE {quote_name(table)} SET LOCATION '{location}'")
    spark.catalog.refreshTable(table)


def table_changes(stored: DataFrame, release: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key whose rows differ: the keys, ``change`` and ``changed_columns``.

    ``change`` is 'added' (only in ``release``), 'removed' (only in ``stored``) or 'changed'; ``changed_columns`` then names
    the columns with other values, in the order of ``stored``. NULL equals only NULL. Both tables have the same columns.
    Of several rows with one key, the greatest counts. The rows of both sides meet in one shuffle by key.
    """
    others = [c for c in stored.columns if c not in keys]
    side = lambda df, name: df.select(*keys, F.struct(*others).alias(name))
    both = (side(stored, "_old").unionByName(side(release, "_new"), allowMissingColumns=True)
            .groupBy(*keys).agg(F.max("_old").alias("_old"), F.max("_new").alias("_new")))
    differing = F.array_compact(F.array(*[
        F.when(~F.col("_old")[c].eqNullSafe(F.col("_new")[c]), F.lit(c)) for c in others]))
    change = (F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed")
              .when(F.size(differing) > 0, "changed"))
    return (both.select(*keys, change.alias("change"), differing.alias("_columns")).where("change IS NOT NULL")
            .select(*keys, "change", F.when(F.col("change") == "changed", F.col("_columns")).alias("changed_columns")))


def update_to_release(spark: SparkSession, table: str, release: DataFrame, keys: list[str]) -> DataFrame:
    """Bring ``table`` to a new release of its rows and return the ``table_changes``.

    The report is stored before the table changes, so it can be read afterwards. Running again finds no change.
    """
    report = stage(table_changes(spark.table(table), release, keys), "release-changes")
    replace_table(spark, table, release)
    return report


def keyed_update(spark: SparkSession, table: str, key: str, column: str, changes: DataFrame) -> None:
    """Set ``column`` to the change set's value for rows whose ``key`` matches; others unchanged.

    ``changes`` has columns (key, new_value) with one row per key. The table is written once and then switched
    to the new files (see ``replace_table``).
    """
    current = spark.table(table)
    dedup = changes.groupBy(key).agg(F.max("new_value").alias("_new"))
    updated = (current.join(dedup.withColumn("_hit", F.lit(True)), key, "left")
               .withColumn(column, F.when(F.col("_hit"), F.col("_new").cast(current.schema[column].dataType))
                           .otherwise(F.col(column))))
    replace_table(spark, table, updated)


def bulk_load_csv(spark: SparkSession, path: str, table: str, sep: str = ",") -> None:
    """Append a headerless delimited file to ``table`` by column position, with the table's types."""
    schema = spark.table(table).schema
    df = (spark.read.schema(schema).option("sep", sep).option("header", False)
          .option("dateFormat", "yyyy-MM-dd").option("mode", "FAILFAST").csv(path))
    df.write.insertInto(table)


# ------------------------------------------------------ snapshot / restore

def table_snapshot(spark: SparkSession, tables: list[str], root: str, snapshot_date: str | None = None,
                   parallel: int = 4) -> DataFrame:
    """Copy each table to ``root/snapshot_date/table``; return (table_name, snapshot_date, n_rows).

    Up to ``parallel`` copies run as concurrent Spark jobs, so small tables do
    not leave the cluster idle while one large table is copied.
    """
    from concurrent.futures import ThreadPoolExecutor
    day = snapshot_date or dt.date.today().isoformat()

    def copy(t: str) -> None:
        spark.table(t).write.mode("overwrite").parquet(f"{root}/{day}/{t.split('.')[-1]}")

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        list(pool.map(copy, tables))
    rows = [(t.split(".")[-1], day) for t in tables]
    manifest = spark.createDataFrame(rows, "table_name string, snapshot_date string")
    counts = None
    for t, d in rows:
        c = spark.read.parquet(f"{root}/{d}/{t}").agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(t).alias("table_name"), "n_rows")
        counts = c if counts is None else counts.unionByName(c)
    return manifest.join(counts, "table_name").select(
        "table_name", F.col("snapshot_date").cast("date").alias("snapshot_date"), "n_rows")


def snapshot_database(spark: SparkSession, database: str, root: str, snapshot_date: str | None = None) -> DataFrame:
    """Back up every table of ``database`` under ``root/snapshot_date``; returns the manifest."""
    tables = [f"{database}.{t.name}" for t in spark.catalog.listTables(database) if not t.isTemporary]
    return table_snapshot(spark, sorted(tables), root, snapshot_date)


def table_restore(spark: SparkSession, table: str, root: str, snapshot_date: str) -> DataFrame:
    """Replace ``table`` with its copy from ``snapshot_date``; report 'missing' if there is none."""
    name = table.split(".")[-1]
    try:
        copy = spark.read.parquet(f"{root}/{snapshot_date}/{name}")
    except AnalysisException:
        return spark.createDataFrame([(name, snapshot_date, "missing", None)],
                                     "table_name string, snapshot_date string, status string, n_rows bigint").select(
            "table_name", F.col("snapshot_date").cast("date").alias("snapshot_date"), "status", "n_rows")
    copy.select(*spark.table(table).columns).write.insertInto(table, overwrite=True)
    n = spark.table(table).count()
    return spark.createDataFrame([(name, snapshot_date, "restored", n)],
                                 "table_name string, snapshot_date string, status string, n_rows bigint").select(
        "table_name", F.col("snapshot_date").cast("date").alias("snapshot_date"), "status", "n_rows")


# -------------------------------------------------------------- SQL surface

RAND_NUM_SQL_BODY = ("CASE WHEN hi <= lo THEN lo ELSE lo + pmod(CAST(conv(substr(md5(concat('{seed}:rand_num:', "
                     "CAST(k AS STRING))), 1, 15), 16, 10) AS BIGINT), hi - lo) END")


def define_rand_num(spark: SparkSession, seed: int = 42, name: str = "rand_num") -> None:
    """Register ``rand_num(lo, hi, k)``: a reproducible integer in [lo, hi) fixed by k and the seed."""
    body = RAND_NUM_SQL_BODY.format(seed=int(seed))
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(lo BIGINT, hi BIGINT, k BIGINT) "
              f"RETURNS BIGINT RETURN {body}")


def parameterized_select(spark: SparkSession, table: str, columns: list[str], filter_column: str, value) -> DataFrame:
    """SELECT columns FROM table WHERE filter_column = value, with every name and value bound."""
    args = {"t": table, "f": filter_column, "v": value}
    args.update({f"c{i}": c for i, c in enumerate(columns)})
    select = ", ".join(f"IDENTIFIER(:c{i})" for i in range(len(columns)))
    return spark.sql(f"SELECT {select} FROM IDENTIFIER(:t) WHERE IDENTIFIER(:f) = :v", args=args)


# ------------------------------------------------------------------- jobs

def describe_schema_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column names and SQL type names of the lake's tables, one row per column."""
    return schema_rows(spark, {t: read_table(spark, data_dir, t).schema for t in LAKE_TABLES})


def sql_function_job(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Register rand_num(lo, hi, k) and apply it to every invoice number in SQL."""
    define_rand_num(spark, seed)
    read_table(spark, data_dir, "invoices").createOrReplaceTempView("invoices")
    return spark.sql("SELECT numero, rand_num(1, 1000, numero) AS draw FROM invoices")


def parameterized_sql_job(spark: SparkSession, data_dir: str, table: str = "invoices",
                          columns: tuple[str, ...] = ("numero", "imposto"), filter_column: str = "matricula",
                          value: str | None = None) -> DataFrame:
    """Chosen columns of rows matching a value, with table, columns and value bound."""
    if table not in LAKE_TABLES:
        raise ValueError(f"no such table: {table!r}")
    read_table(spark, data_dir, table).createOrReplaceTempView(table)
    if value is None:
        value = read_table(spark, data_dir, "sellers").agg(F.min("matricula")).first()[0]
    return parameterized_select(spark, table, list(columns), filter_column, value)


def csv_headerless_sink_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write invoices as headerless comma text and return the lines read back."""
    from sluice.session import work_dir
    from sluice.sinks.files import read_lines, write_csv
    out = out_dir or work_dir(spark, "staging-csv")
    write_csv(read_table(spark, data_dir, "invoices"), out, sep=",", header=False)
    return read_lines(spark, out)


# ------------------------------------------------- expected rows as DuckDB SQL

SQL_FUNCTION_SQL = """
SELECT numero, 1 + (('0x' || substr(md5('42:rand_num:' || CAST(numero AS VARCHAR)), 1, 15))::BIGINT) % 999 AS draw
FROM invoices"""

PARAMETERIZED_SQL_SQL = """
SELECT numero, imposto FROM invoices WHERE matricula = (SELECT min(matricula) FROM sellers)"""

CSV_HEADERLESS_SINK_SQL = """
SELECT concat_ws(',', CAST(numero AS VARCHAR), coalesce(cpf, ''), coalesce(matricula, ''),
                 coalesce(strftime(data_venda, '%Y-%m-%d'), ''), coalesce(CAST(imposto AS VARCHAR), '')) AS line
FROM invoices"""
