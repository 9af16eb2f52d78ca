"""Company registry: load, profile, clean and summarise companies, establishments and partners.

The registry arrives as headerless ';'-delimited files, several per table, with
columns in a fixed order.  Loading names them by position; cleaning turns the
share capital (decimal comma) into a number and the yyyyMMdd date columns into
dd/MM/yyyy text, with impossible or placeholder dates ('0', '20210230') as NULL.

Partner queries (filters, top-k, yearly counts) work on the partners table.
Joins between tables are done on per-company aggregates wherever the result
needs only counts, so a chain with very many establishments is reduced by
map-side partial aggregation before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.functions.dates import reformat_yyyymmdd, strict_yyyymmdd, to_ddmmyyyy
from sluice.functions.numbers import decimal_comma
from sluice.functions.text import label, last_first_name
from sluice.tables import read_table

# Column names of the three registry files, in file order.
COMPANY_COLUMNS = [
    "cnpj_basico", "razao_social_nome_empresarial", "natureza_juridica", "qualificacao_do_responsavel",
    "capital_social_da_empresa", "porte_da_empresa", "ente_federativo_responsavel",
]
ESTABLISHMENT_COLUMNS = [
    "cnpj_basico", "cnpj_ordem", "cnpj_dv", "identificador_matriz_filial", "nome_fantasia", "situacao_cadastral",
    "data_situacao_cadastral", "motivo_situacao_cadastral", "nome_da_cidade_no_exterior", "pais",
    "data_de_inicio_atividade", "cnae_fiscal_principal", "cnae_fiscal_secundaria", "tipo_de_logradouro",
    "logradouro", "numero", "complemento", "bairro", "cep", "uf", "municipio", "ddd_1", "telefone_1", "ddd_2",
    "telefone_2", "ddd_do_fax", "fax", "correio_eletronico", "situacao_especial", "data_da_situacao_especial",
]
PARTNER_COLUMNS = [
    "cnpj_basico", "identificador_de_socio", "nome_do_socio_ou_razao_social", "cnpj_ou_cpf_do_socio",
    "qualificacao_do_socio", "data_de_entrada_sociedade", "pais", "representante_legal", "nome_do_representante",
    "qualificacao_do_representante_legal", "faixa_etaria",
]
REGISTRY_COLUMNS = {"companies": COMPANY_COLUMNS, "establishments": ESTABLISHMENT_COLUMNS,
                    "partners": PARTNER_COLUMNS}
# Partner columns that hold integers.
PARTNER_INT_COLUMNS = ["identificador_de_socio", "qualificacao_do_socio", "faixa_etaria"]
# Date columns of the establishments file, written yyyyMMdd.
ESTABLISHMENT_DATE_COLUMNS = ["data_situacao_cadastral", "data_de_inicio_atividade", "data_da_situacao_especial"]


# ---------------------------------------------------------------- loading

def read_registry_files(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read headerless ';' registry files (a folder or glob) with positional names, all as text."""
    from sluice.sources.delimited import read_positional
    return read_positional(spark, path, REGISTRY_COLUMNS[table], sep=";", header=False, quote='"')


def type_partners(raw: DataFrame) -> DataFrame:
    """Partners as loaded from text, with the integer columns typed."""
    return raw.withColumns({c: F.col(c).try_cast("int") for c in PARTNER_INT_COLUMNS})


# -------------------------------------------------------------- profiling

def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """(table_name, column_name, null_count) for every column, in one pass over ``df``."""
    counts = df.select([F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    return (counts.unpivot([], df.columns, "column_name", "null_count")
                  .select(F.lit(table_name).alias("table_name"), "column_name", "null_count"))


def row_counts(df: DataFrame, table_name: str, key: str = "cnpj_basico") -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n_rows"), F.count(key).alias("n_non_null_key")).select(
        F.lit(table_name).alias("table_name"), "n_rows", "n_non_null_key")


# --------------------------------------------------------------- cleaning

def clean_companies(companies: DataFrame) -> DataFrame:
    return companies.withColumn("capital_social_da_empresa", decimal_comma(F.col("capital_social_da_empresa")))


def clean_establishments(establishments: DataFrame) -> DataFrame:
    return establishments.withColumns({c: reformat_yyyymmdd(F.col(c)) for c in ESTABLISHMENT_DATE_COLUMNS})


def clean_partners(partners: DataFrame) -> DataFrame:
    return partners.withColumn("data_de_entrada_sociedade", reformat_yyyymmdd(F.col("data_de_entrada_sociedade")))


def run_registry_clean(spark: SparkSession, paths: dict[str, str], out_dir: str, bucketed_into: str | None = None,
                       buckets: int = 64) -> dict[str, DataFrame]:
    """Load the three registry tables from text, profile them and write cleaned Parquet.

    ``paths`` maps 'companies', 'establishments' and 'partners' to file globs.
    Writes ``out_dir/null_profile`` and ``out_dir/<table>`` and returns them read back.
    With ``bucketed_into`` (a database), the cleaned tables are also saved there
    bucketed by company key, for shuffle-free joins and per-company summaries.
    """
    from sluice.session import stage
    raw = {t: read_registry_files(spark, p, t) for t, p in paths.items()}
    raw["partners"] = type_partners(raw["partners"])
    # Each table's text is parsed once; profiling and cleaning read the staged copy.
    raw = {t: stage(df, t) for t, df in raw.items()}
    profile = null_profile(raw["companies"], "companies")
    for t in ("establishments", "partners"):
        profile = profile.unionByName(null_profile(raw[t], t))
    profile.write.mode("overwrite").parquet(f"{out_dir}/null_profile")
    cleaners = {"companies": clean_companies, "establishments": clean_establishments, "partners": clean_partners}
    for t, fn in cleaners.items():
        fn(raw[t]).write.mode("overwrite").parquet(f"{out_dir}/{t}")
    result = {t: spark.read.parquet(f"{out_dir}/{t}") for t in cleaners}
    if bucketed_into:
        save_bucketed(result, bucketed_into, buckets)
    result["null_profile"] = spark.read.parquet(f"{out_dir}/null_profile")
    return result


def save_bucketed(tables: dict[str, DataFrame], database: str, buckets: int, key: str = "cnpj_basico") -> None:
    """Save registry tables as catalog tables bucketed and sorted by the company key.

    Later aggregations by company and joins between these tables (same key,
    same bucket count) then read co-located buckets and need no shuffle.
    """
    for name, df in tables.items():
        (df.write.mode("overwrite").format("parquet").bucketBy(buckets, key).sortBy(key)
         .saveAsTable(f"{database}.{name}"))


# ---------------------------------------------------------------- companies

def company_labels(companies: DataFrame) -> DataFrame:
    return companies.select("cnpj_basico", label(F.col("razao_social_nome_empresarial"),
                                                 F.col("cnpj_basico")).alias("label"))


def company_last_first_name(companies: DataFrame) -> DataFrame:
    return companies.select("cnpj_basico", last_first_name(F.col("razao_social_nome_empresarial")).alias("last_first"))


def special_situation_years(establishments: DataFrame) -> DataFrame:
    d = strict_yyyymmdd(F.col("data_da_situacao_especial"))
    return (establishments.select("cnpj_basico", "cnpj_ordem", "situacao_especial", d.alias("d"))
            .where(F.col("d").isNotNull())
            .select("cnpj_basico", "cnpj_ordem", "situacao_especial",
                    to_ddmmyyyy(F.col("d")).alias("data_da_situacao_especial"), F.year("d").alias("year")))


def company_summary(companies: DataFrame, establishments: DataFrame, partners: DataFrame) -> DataFrame:
    """Per company: numeric capital, establishment and partner counts, earliest activity start.

    Establishments and partners are first reduced to one row per company, so
    the joins see unique keys on both sides and no company's rows meet in one
    task before aggregation.
    """
    est = establishments.groupBy("cnpj_basico").agg(
        F.count(F.lit(1)).alias("n_establishments"),
        F.min(strict_yyyymmdd(F.col("data_de_inicio_atividade"))).alias("first_activity"))
    par = partners.groupBy("cnpj_basico").agg(F.count(F.lit(1)).alias("n_partners"))
    return (companies.select("cnpj_basico", decimal_comma(F.col("capital_social_da_empresa")).alias("capital"))
            .join(est, "cnpj_basico", "left").join(par, "cnpj_basico", "left")
            .select("cnpj_basico", "capital",
                    F.coalesce("n_establishments", F.lit(0)).alias("n_establishments"),
                    F.coalesce("n_partners", F.lit(0)).alias("n_partners"), "first_activity"))


def largest_chains(establishments: DataFrame, companies: DataFrame, k: int = 20) -> DataFrame:
    """The k companies with the most establishments, with their share of all establishments.

    Counts are combined map-side and the top k is a distributed top-k. The k keys are
    broadcast to find their names, so the companies table is only scanned.
    """
    total = establishments.count()
    counts = establishments.groupBy("cnpj_basico").agg(F.count(F.lit(1)).alias("n_establishments"))
    order = [F.desc("n_establishments"), F.asc_nulls_last("cnpj_basico")]
    top = _ranked_top(counts, order, k)
    names = companies.select("cnpj_basico", "razao_social_nome_empresarial").join(
        F.broadcast(top.select("cnpj_basico")), "cnpj_basico")
    return (top.join(F.broadcast(names), "cnpj_basico", "left")
            .select("rank", "cnpj_basico", "razao_social_nome_empresarial", "n_establishments",
                    (F.col("n_establishments") / F.lit(total)).alias("share")))


def companies_with_partners(companies: DataFrame, partners: DataFrame) -> DataFrame:
    """Inner join on the company key, keeping one key column.

    A company with very many partners lands in one join partition; adaptive
    execution splits such skewed partitions (the company side is replicated).
    """
    return companies.join(partners, "cnpj_basico", "inner").select(
        *COMPANY_COLUMNS, *[c for c in PARTNER_COLUMNS if c != "cnpj_basico"])


def _identity(*columns: str) -> F.Column:
    """The columns' texts without regard to case and outer blanks, as one value; NULL if one is blank or NULL."""
    texts = [F.lower(F.trim(c)) for c in columns]
    present = texts[0] != ""
    for text in texts[1:]:
        present &= text != ""
    return F.when(present, F.concat_ws("\x00", F.lit(columns[0]), *texts))


def company_groups(companies: DataFrame, partners: DataFrame, establishments: DataFrame) -> DataFrame:
    """Each company with the group it belongs to through shared partners or e-mail addresses, directly or over others.

    A group is named after its least company key. Companies that share nothing are groups of one, and rows of
    partners and establishments without a company are ignored.
    """
    from sluice.operators.components import groups_by_shared
    shared = (partners.select("cnpj_basico", _identity("cnpj_ou_cpf_do_socio", "nome_do_socio_ou_razao_social").alias("identity"))
              .unionByName(establishments.select("cnpj_basico", _identity("correio_eletronico").alias("identity")))
              .where("identity IS NOT NULL").join(companies.select("cnpj_basico"), "cnpj_basico", "left_semi"))
    groups = groups_by_shared(shared, "cnpj_basico", "identity")
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("n_companies"))
    return (companies.select("cnpj_basico").join(groups.withColumnRenamed("node", "cnpj_basico"), "cnpj_basico", "left")
            .join(sizes, "component", "left")
            .select("cnpj_basico", F.coalesce("component", "cnpj_basico").alias("group_id"),
                    F.coalesce("n_companies", F.lit(1)).cast("long").alias("n_companies")))


def establishment_survival(establishments: DataFrame, last_year: int = 2025) -> DataFrame:
    """Per economic sector and age in years: establishments that got so old, those closed at that age, and the share still open.

    Closed ones have the status '08'; a closing after ``last_year`` counts as still open. Rows without a real opening date, opened
    later, or closed on no real date or before their opening are left out. The share multiplies what stays open at each age, so
    establishments that are still young count as far as they are known. Rows are counted by age before anything else.
    """
    opened = strict_yyyymmdd(F.col("data_de_inicio_atividade"))
    closed = F.when(F.col("situacao_cadastral") == "08", strict_yyyymmdd(F.col("data_situacao_cadastral")))
    dated = establishments.select(
        F.substring("cnae_fiscal_principal", 1, 2).alias("sector"), opened.alias("opened"), closed.alias("closed"),
        F.coalesce(F.col("situacao_cadastral") == "08", F.lit(False)).alias("ended"))
    dated = dated.where((F.year("opened") <= last_year) & (~F.col("ended") | F.coalesce(F.col("closed") >= F.col("opened"), F.lit(False))))
    known = F.coalesce(F.year("closed") <= last_year, F.lit(False))
    ages = dated.select("sector", known.alias("known"), (F.when(known, F.year("closed")).otherwise(last_year) - F.year("opened")).alias("age"))
    counts = ages.groupBy("sector", "age").agg(F.count(F.lit(1)).alias("n"), F.count_if("known").alias("n_closed"))
    every = counts.groupBy("sector").agg(F.max("age").alias("oldest")).select(
        "sector", F.explode(F.sequence(F.lit(0), "oldest")).alias("age"))
    filled = (every.join(counts.withColumnRenamed("sector", "of"), F.col("sector").eqNullSafe(F.col("of")) & (every.age == counts.age), "left")
              .select("sector", every.age, *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n", "n_closed")]))
    order = Window.partitionBy("sector").orderBy("age")
    at_risk = filled.withColumn("n_at_risk", F.sum("n").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
    stays = F.product(1 - F.col("n_closed") / F.col("n_at_risk")).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return at_risk.select("sector", "age", "n_at_risk", "n_closed", stays.alias("survival"))


# ----------------------------------------------------------------- partners

def entry_date(partners: DataFrame) -> DataFrame:
    return partners.withColumn("entry_date", strict_yyyymmdd(F.col("data_de_entrada_sociedade")))


def fill_numeric(partners: DataFrame) -> DataFrame:
    ints = [f.name for f in partners.schema.fields if f.dataType.typeName() in ("integer", "long", "short", "double")]
    return partners.fillna(0, subset=ints)


def fill_text(partners: DataFrame) -> DataFrame:
    texts = [f.name for f in partners.schema.fields if f.dataType.typeName() == "string"]
    return partners.fillna("-", subset=texts)


def _tie_break() -> list:
    return [F.asc_nulls_last("nome_do_socio_ou_razao_social"), F.asc_nulls_last("cnpj_ou_cpf_do_socio"),
            F.asc_nulls_last("cnpj_basico")]


def _ranked_top(df: DataFrame, order: list, k: int) -> DataFrame:
    """First ``k`` rows by ``order`` with rank 1..k.

    ``orderBy().limit()`` plans as a distributed top-k (each task keeps k rows);
    only those k rows are then numbered.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_by_qualification(partners: DataFrame, k: int = 5) -> DataFrame:
    order = [F.desc_nulls_last("qualificacao_do_socio"), *_tie_break()]
    return _ranked_top(partners, order, k).select(
        "rank", "nome_do_socio_ou_razao_social", "qualificacao_do_socio", "cnpj_ou_cpf_do_socio", "cnpj_basico")


def top_by_qualification_entry(partners: DataFrame, k: int = 5) -> DataFrame:
    order = [F.desc_nulls_last("qualificacao_do_socio"), F.asc_nulls_first("entry_date"), *_tie_break()]
    return _ranked_top(entry_date(partners), order, k).select(
        "rank", "nome_do_socio_ou_razao_social", "qualificacao_do_socio",
        to_ddmmyyyy(F.col("entry_date")).alias("data_de_entrada_sociedade"), "cnpj_ou_cpf_do_socio", "cnpj_basico")


def name_contains(partners: DataFrame, pattern: str = "RESTAURANTE") -> DataFrame:
    """Rows whose partner name contains ``pattern``, case-sensitive."""
    return partners.where(F.col("nome_do_socio_ou_razao_social").contains(pattern))


def _with_entry_month(partners: DataFrame) -> DataFrame:
    return entry_date(partners).select(
        "nome_do_socio_ou_razao_social", to_ddmmyyyy(F.col("entry_date")).alias("data_de_entrada_sociedade"),
        F.month("entry_date").alias("month"))


def entered_between_months(partners: DataFrame, first: int = 6, last: int = 8) -> DataFrame:
    return _with_entry_month(partners).where(F.col("month").between(first, last))


def entered_where(partners: DataFrame, predicate: str = "month >= 6 and month <= 8") -> DataFrame:
    """Same selection with the predicate over ``month`` given as SQL text."""
    return _with_entry_month(partners).where(predicate)


def age_band_by_year(partners: DataFrame) -> DataFrame:
    """Per entry year: rows with a year (0 for the NULL-year group) and rounded mean age band."""
    return (entry_date(partners).withColumn("year", F.year("entry_date"))
            .groupBy("year").agg(F.count("year").alias("total_ano"),
                                 F.round(F.avg("faixa_etaria"), 0).alias("faixa_etaria_media")))


def entries_per_year(partners: DataFrame, from_year: int = 2010) -> DataFrame:
    return (entry_date(partners).withColumn("year", F.year("entry_date"))
            .where(F.col("year") >= from_year).groupBy("year").count()
            .orderBy(F.desc("year")))


def with_total_row(df: DataFrame, label_col: str, sum_cols: list[str], total_label: str = "Total",
                   fill: dict | None = None) -> DataFrame:
    """Append a row labelled ``total_label`` holding the sums of ``sum_cols``.

    The label column is cast to text first, so the union is well typed.
    """
    body = df.withColumn(label_col, F.col(label_col).cast("string"))
    aggs = [F.sum(c).cast(df.schema[c].dataType).alias(c) for c in sum_cols]
    total = df.agg(*aggs).withColumn(label_col, F.lit(total_label))
    for c, v in (fill or {}).items():
        total = total.withColumn(c, F.lit(v))
    return body.unionByName(total.select(*body.columns))


def sql_view_counts(spark: SparkSession, partners: DataFrame, view: str = "partners") -> DataFrame:
    partners.createOrReplaceTempView(view)
    return spark.sql(f"SELECT identificador_de_socio, count(*) AS n_rows FROM {view} GROUP BY identificador_de_socio")


# ------------------------------------------------------------------- jobs

def _t(spark, data_dir, name):
    return read_table(spark, data_dir, name)


def registry_null_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL count of every column of companies, establishments and partners."""
    out = None
    for t in ("companies", "establishments", "partners"):
        p = null_profile(_t(spark, data_dir, t), t)
        out = p if out is None else out.unionByName(p)
    return out


def registry_row_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and non-NULL key count of each registry table."""
    out = None
    for t in ("companies", "establishments", "partners"):
        p = row_counts(_t(spark, data_dir, t), t)
        out = p if out is None else out.unionByName(p)
    return out


def company_labels_job(spark, data_dir):
    """Each company labelled 'legal name - key'."""
    return company_labels(_t(spark, data_dir, "companies"))


def company_last_first_name_job(spark, data_dir):
    """Each company's legal name as 'last word, first word'."""
    return company_last_first_name(_t(spark, data_dir, "companies"))


def company_groups_job(spark, data_dir):
    """Companies grouped by shared partners and e-mail addresses, over any number of steps."""
    return company_groups(*(_t(spark, data_dir, t) for t in ("companies", "partners", "establishments")))


def establishment_survival_job(spark, data_dir, last_year: int = 2025):
    """Share of each sector's establishments still open after each year of age."""
    return establishment_survival(_t(spark, data_dir, "establishments"), last_year)


def special_situation_years_job(spark, data_dir):
    """Establishments under a special situation, with its date as dd/MM/yyyy and year."""
    return special_situation_years(_t(spark, data_dir, "establishments"))


def registry_company_summary_job(spark, data_dir):
    """Per company: numeric capital, establishment and partner counts, earliest activity."""
    return company_summary(_t(spark, data_dir, "companies"), _t(spark, data_dir, "establishments"),
                           _t(spark, data_dir, "partners"))


def largest_chains_job(spark, data_dir, k: int = 20):
    """The k companies with the most establishments and their share of all establishments."""
    return largest_chains(_t(spark, data_dir, "establishments"), _t(spark, data_dir, "companies"), k)


def companies_with_partners_job(spark, data_dir):
    """Companies joined to their partners on the company key."""
    return companies_with_partners(_t(spark, data_dir, "companies"), _t(spark, data_dir, "partners"))


def partners_fill_numeric_job(spark, data_dir):
    """Partners with NULLs in numeric columns replaced by 0."""
    return fill_numeric(_t(spark, data_dir, "partners"))


def partners_fill_text_job(spark, data_dir):
    """Partners with NULLs in text columns replaced by '-'."""
    return fill_text(_t(spark, data_dir, "partners"))


def top_partners_by_qualification_job(spark, data_dir, k: int = 5):
    """The k partners with the highest qualification code, fully tie-broken."""
    return top_by_qualification(_t(spark, data_dir, "partners"), k)


def top_partners_by_qualification_entry_job(spark, data_dir, k: int = 5):
    """Top-k partners by qualification, earliest entry date first among equals."""
    return top_by_qualification_entry(_t(spark, data_dir, "partners"), k)


def restaurant_partners_job(spark, data_dir, pattern: str = "RESTAURANTE"):
    """Partners whose name contains a pattern, case-sensitive."""
    return name_contains(_t(spark, data_dir, "partners"), pattern)


def partners_entered_mid_year_job(spark, data_dir):
    """Partners who entered in June, July or August of any year."""
    return entered_between_months(_t(spark, data_dir, "partners"), 6, 8)


def partners_entered_mid_year_sql_job(spark, data_dir, predicate: str = "month >= 6 and month <= 8"):
    """Partners selected by a SQL-text predicate over the entry month."""
    return entered_where(_t(spark, data_dir, "partners"), predicate)


def partner_age_band_by_year_job(spark, data_dir):
    """Per entry year: partners with a year and their rounded mean age band."""
    return age_band_by_year(_t(spark, data_dir, "partners"))


def partner_entries_per_year_job(spark, data_dir, from_year: int = 2010):
    """Partner entries per year from a given year on, latest year first."""
    return entries_per_year(_t(spark, data_dir, "partners"), from_year)


def partner_entries_per_year_with_total_job(spark, data_dir, from_year: int = 2010):
    """Yearly partner entry counts plus a 'Total' row."""
    yearly = entries_per_year(_t(spark, data_dir, "partners"), from_year)
    return with_total_row(yearly, "year", ["count"])


def partners_sql_view_job(spark, data_dir):
    """Partners counted per identifier type through a registered view and SQL."""
    return sql_view_counts(spark, _t(spark, data_dir, "partners"))


# ------------------------------------------------- expected rows as DuckDB SQL

# A yyyyMMdd text that is exactly eight digits forming a real date, else NULL.
_ENTRY_DATE_SQL = ("CASE WHEN regexp_matches(data_de_entrada_sociedade, '^[0-9]{8}$') "
                   "THEN TRY_STRPTIME(data_de_entrada_sociedade, '%Y%m%d')::DATE END")


def _strict_date_sql(col: str) -> str:
    return f"CASE WHEN regexp_matches({col}, '^[0-9]{{8}}$') THEN TRY_STRPTIME({col}, '%Y%m%d')::DATE END"


REGISTRY_NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE \"{c}\" IS NULL) AS null_count FROM {t}"
    for t, cols in REGISTRY_COLUMNS.items() for c in cols)

REGISTRY_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS n_rows, count(cnpj_basico) AS n_non_null_key FROM {t}"
    for t in REGISTRY_COLUMNS)

COMPANY_LABELS_SQL = "SELECT cnpj_basico, concat_ws(' - ', razao_social_nome_empresarial, cnpj_basico) AS label FROM companies"

COMPANY_LAST_FIRST_NAME_SQL = """
SELECT cnpj_basico,
       CASE WHEN razao_social_nome_empresarial IS NOT NULL THEN
         regexp_extract(razao_social_nome_empresarial, '([^ ]*)$', 1) || ', ' ||
         split_part(razao_social_nome_empresarial, ' ', 1) END AS last_first
FROM companies"""

SPECIAL_SITUATION_YEARS_SQL = f"""
SELECT cnpj_basico, cnpj_ordem, situacao_especial, strftime(d, '%d/%m/%Y') AS data_da_situacao_especial,
       CAST(year(d) AS INTEGER) AS year
FROM (SELECT *, {_strict_date_sql('data_da_situacao_especial')} AS d FROM establishments) WHERE d IS NOT NULL"""

REGISTRY_CLEAN_COMPANIES_SQL = """
SELECT cnpj_basico, razao_social_nome_empresarial, natureza_juridica, qualificacao_do_responsavel,
       nullif(TRY_CAST(replace(capital_social_da_empresa, ',', '.') AS DOUBLE), 'NaN'::DOUBLE)
         AS capital_social_da_empresa,
       porte_da_empresa, ente_federativo_responsavel
FROM companies"""

REGISTRY_CLEAN_ESTABLISHMENTS_SQL = "SELECT " + ", ".join(
    f"strftime({_strict_date_sql(c)}, '%d/%m/%Y') AS {c}" if c in ESTABLISHMENT_DATE_COLUMNS else c
    for c in ESTABLISHMENT_COLUMNS) + " FROM establishments"

REGISTRY_CLEAN_PARTNERS_SQL = "SELECT " + ", ".join(
    f"strftime({_ENTRY_DATE_SQL}, '%d/%m/%Y') AS {c}" if c == "data_de_entrada_sociedade" else c
    for c in PARTNER_COLUMNS) + " FROM partners"

REGISTRY_COMPANY_SUMMARY_SQL = f"""
SELECT c.cnpj_basico, nullif(TRY_CAST(replace(c.capital_social_da_empresa, ',', '.') AS DOUBLE), 'NaN'::DOUBLE)
         AS capital,
       coalesce(e.n, 0) AS n_establishments, coalesce(p.n, 0) AS n_partners, e.first_activity
FROM companies c
LEFT JOIN (SELECT cnpj_basico, count(*) AS n, min({_strict_date_sql('data_de_inicio_atividade')}) AS first_activity
           FROM establishments GROUP BY cnpj_basico) e USING (cnpj_basico)
LEFT JOIN (SELECT cnpj_basico, count(*) AS n FROM partners GROUP BY cnpj_basico) p USING (cnpj_basico)"""

LARGEST_CHAINS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n DESC, e.cnpj_basico ASC NULLS LAST) AS INTEGER) AS rank, e.cnpj_basico,
       c.razao_social_nome_empresarial, n AS n_establishments, n / (SELECT count(*) FROM establishments) AS share
FROM (SELECT cnpj_basico, count(*) AS n FROM establishments GROUP BY cnpj_basico) e
LEFT JOIN companies c USING (cnpj_basico)
QUALIFY rank <= 20"""

COMPANIES_WITH_PARTNERS_SQL = "SELECT " + ", ".join(
    ["c.cnpj_basico"] + [f"c.{x}" for x in COMPANY_COLUMNS[1:]] + [f"p.{x}" for x in PARTNER_COLUMNS[1:]]
) + " FROM companies c JOIN partners p ON c.cnpj_basico = p.cnpj_basico"

PARTNERS_FILL_NUMERIC_SQL = "SELECT " + ", ".join(
    f"coalesce({c}, 0) AS {c}" if c in PARTNER_INT_COLUMNS else c for c in PARTNER_COLUMNS) + " FROM partners"

PARTNERS_FILL_TEXT_SQL = "SELECT " + ", ".join(
    c if c in PARTNER_INT_COLUMNS else f"coalesce({c}, '-') AS {c}" for c in PARTNER_COLUMNS) + " FROM partners"

RESTAURANT_PARTNERS_SQL = "SELECT * FROM partners WHERE contains(nome_do_socio_ou_razao_social, 'RESTAURANTE')"

PARTNERS_ENTERED_MID_YEAR_SQL = f"""
SELECT nome_do_socio_ou_razao_social, strftime(d, '%d/%m/%Y') AS data_de_entrada_sociedade,
       CAST(month(d) AS INTEGER) AS month
FROM (SELECT *, {_ENTRY_DATE_SQL} AS d FROM partners) WHERE month(d) BETWEEN 6 AND 8"""

PARTNER_AGE_BAND_BY_YEAR_SQL = f"""
SELECT CAST(year(d) AS INTEGER) AS year, count(year(d)) AS total_ano, round(avg(faixa_etaria), 0) AS faixa_etaria_media
FROM (SELECT *, {_ENTRY_DATE_SQL} AS d FROM partners) GROUP BY year(d)"""

PARTNER_ENTRIES_PER_YEAR_SQL = f"""
SELECT CAST(year(d) AS INTEGER) AS year, count(*) AS count
FROM (SELECT *, {_ENTRY_DATE_SQL} AS d FROM partners) WHERE year(d) >= 2010 GROUP BY year(d)"""

PARTNER_ENTRIES_PER_YEAR_WITH_TOTAL_SQL = f"""
SELECT CAST(year AS VARCHAR) AS year, count FROM ({PARTNER_ENTRIES_PER_YEAR_SQL})
UNION ALL SELECT 'Total', sum(count)::BIGINT FROM ({PARTNER_ENTRIES_PER_YEAR_SQL})"""

PARTNERS_SQL_VIEW_SQL = "SELECT identificador_de_socio, count(*) AS n_rows FROM partners GROUP BY identificador_de_socio"

TOP_PARTNERS_BY_QUALIFICATION_SQL = """
SELECT CAST(row_number() OVER w AS INTEGER) AS rank, nome_do_socio_ou_razao_social, qualificacao_do_socio,
       cnpj_ou_cpf_do_socio, cnpj_basico
FROM partners
WINDOW w AS (ORDER BY qualificacao_do_socio DESC NULLS LAST, nome_do_socio_ou_razao_social ASC NULLS LAST,
             cnpj_ou_cpf_do_socio ASC NULLS LAST, cnpj_basico ASC NULLS LAST)
QUALIFY rank <= 5"""

TOP_PARTNERS_BY_QUALIFICATION_ENTRY_SQL = f"""
SELECT CAST(row_number() OVER w AS INTEGER) AS rank, nome_do_socio_ou_razao_social, qualificacao_do_socio,
       strftime(d, '%d/%m/%Y') AS data_de_entrada_sociedade, cnpj_ou_cpf_do_socio, cnpj_basico
FROM (SELECT *, {_ENTRY_DATE_SQL} AS d FROM partners)
WINDOW w AS (ORDER BY qualificacao_do_socio DESC NULLS LAST, d ASC NULLS FIRST,
             nome_do_socio_ou_razao_social ASC NULLS LAST, cnpj_ou_cpf_do_socio ASC NULLS LAST,
             cnpj_basico ASC NULLS LAST)
QUALIFY rank <= 5"""

ESTABLISHMENT_SURVIVAL_SQL = """
WITH e AS (SELECT left(cnae_fiscal_principal, 2) AS sector, situacao_cadastral = '08' AS ended,
                  CASE WHEN regexp_full_match(data_de_inicio_atividade, '[0-9]{8}') THEN try_strptime(data_de_inicio_atividade, '%Y%m%d') END AS opened,
                  CASE WHEN regexp_full_match(data_situacao_cadastral, '[0-9]{8}') THEN try_strptime(data_situacao_cadastral, '%Y%m%d') END AS closed
           FROM establishments),
     a AS (SELECT sector, ended AND year(closed) <= 2025 AS known, CASE WHEN known THEN year(closed) ELSE 2025 END - year(opened) AS age
           FROM e WHERE year(opened) <= 2025 AND (NOT ended OR closed >= opened)),
     s AS (SELECT sector, unnest(range(max(age) + 1)) AS age FROM a GROUP BY sector),
     c AS (SELECT s.sector AS sector, CAST(s.age AS INT) AS age, count(*) AS n_at_risk, count(*) FILTER (WHERE known AND a.age = s.age) AS n_closed
           FROM s JOIN a ON a.sector = s.sector AND a.age >= s.age GROUP BY ALL)
SELECT *, product(1 - n_closed / n_at_risk) OVER (PARTITION BY sector ORDER BY age) AS survival FROM c"""
