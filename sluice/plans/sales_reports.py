"""Reports over stored sales: totals, commissions of the sellers, and products that are bought together.

Repeated copies of invoices and items count once. Sums and counts are made per invoice or product before tables are joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.session import stage
from sluice.tables import read_table

# Products of one basket whose pairs a single task counts with all others of the basket.
BASKET_BLOCK = 1000


def counted_sales(invoices: DataFrame, items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each invoice number once (numero, data_venda, matricula, cpf), and each item once.

    Of several invoices with one number, the first by date, seller and buyer counts.
    """
    order = ["data_venda", "matricula", "cpf"]
    return (invoices.groupBy("numero").agg(F.min(F.struct(*order)).alias("i")).select("numero", "i.*"),
            items.select("numero", "codigo_do_produto", "quantidade", "preco").distinct())


def seller_commissions(invoices: DataFrame, items: DataFrame, sellers: DataFrame) -> DataFrame:
    """Per seller and month of sale: invoices with items, their revenue, and the seller's commission on it.

    Repeated rows count once (see ``counted_sales``). A seller who isn't in ``sellers`` has neither name nor commission.
    """
    first, sold = counted_sales(invoices, items)
    paid = sold.groupBy("numero").agg(F.sum(F.col("quantidade") * F.col("preco")).alias("revenue"))
    monthly = (first.join(paid, "numero")
               .groupBy("matricula", F.trunc("data_venda", "month").alias("month"))
               .agg(F.count(F.lit(1)).alias("n_invoices"), F.sum("revenue").alias("revenue")))
    return (monthly.join(sellers.select("matricula", "nome", "percentual_comissao"), "matricula", "left")
            .select("matricula", "month", "nome", "n_invoices", "revenue",
                    (F.col("revenue") * F.col("percentual_comissao")).alias("commission")))


def _stands_for(column: str, *within: str) -> Column:
    """True where ``column`` has its least value among the rows with the same ``within``, or all of them are NULL."""
    return F.col(column).eqNullSafe(F.min(column).over(Window.partitionBy(*within)))


def sales_summary(invoices: DataFrame, items: DataFrame, buyers: DataFrame, products: DataFrame) -> DataFrame:
    """Invoices, buyers and revenue by year, buyer's state and packaging, and by every subset of the three.

    ``grouped_by`` names the columns of the subset; the others are NULL. A buyer or product that isn't in its table also
    gives NULL, and its sales still count. Revenue is summed per invoice and packaging before the rows are multiplied for the subsets.

    An invoice or buyer that has several rows in a subset counts once there. One of these rows is marked to stand for
    all of them, so that only sums are left to do for the subsets, and no task holds the invoices and buyers of each.
    """
    by = ["year", "estado", "embalagem"]
    # Copies of items are rare, so a task that looked for them in its piece of the file would hold all of the piece.
    first, sold = counted_sales(invoices, items.repartition("numero", "codigo_do_produto"))
    packed = (sold.join(products.select("codigo_do_produto", "embalagem"), "codigo_do_produto", "left")
              .groupBy("numero", "embalagem").agg(F.sum(F.col("quantidade") * F.col("preco")).alias("revenue")))
    bought = (first.join(packed, "numero").withColumn("of_invoice", _stands_for("embalagem", "numero"))
              .groupBy("cpf", F.year("data_venda").alias("year"), "embalagem")
              .agg(F.count(F.lit(1)).alias("n_packed"), F.count_if("of_invoice").alias("n_invoices"), F.sum("revenue").alias("revenue")))
    # A buyer's invoices count in each state that the buyer is listed with, and once where states don't matter.
    states = (buyers.groupBy("cpf", "estado").agg(F.count(F.lit(1)).alias("copies"))
              .withColumn("of_states", _stands_for("estado", "cpf")))
    marked = (bought.withColumn("of_years", _stands_for("year", "cpf", "embalagem"))
              .withColumn("of_packagings", _stands_for("embalagem", "cpf", "year"))
              .withColumn("of_buyer", F.col("of_packagings") & _stands_for("year", "cpf"))
              .join(states, "cpf", "left").withColumn("of_states", F.coalesce("of_states", F.lit(True))))
    sales = marked.groupBy(*by, "of_years", "of_packagings", "of_buyer", "of_states").agg(
        F.sum("n_packed").alias("n_packed"), F.sum("n_invoices").alias("n_invoices"), F.count("cpf").alias("n_buyers"),
        F.sum(F.col("revenue") * F.coalesce("copies", F.lit(1))).alias("revenue"))
    year, state, packaging = (F.grouping(c) == 0 for c in by)
    once = state | F.col("of_states")
    buyer = F.when(year & packaging, True).when(year, F.col("of_packagings")).when(packaging, F.col("of_years")).otherwise(F.col("of_buyer"))
    name = F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in by])
    return sales.cube(*by).agg(
        name.alias("grouped_by"), F.sum(F.when(once, F.when(packaging, F.col("n_packed")).otherwise(F.col("n_invoices")))).alias("n_invoices"),
        F.sum(F.when(once & buyer, F.col("n_buyers"))).alias("n_buyers"), F.sum("revenue").alias("revenue")).select(
        "grouped_by", *by, "n_invoices", "n_buyers", "revenue")


def products_bought_together(items: DataFrame) -> DataFrame:
    """Each pair of products that share a basket (the items of one number), with their baskets and lift.

    ``lift`` compares the baskets with both to what chance would give; 1 means no more often than that. Pairs are
    counted within tasks before they are sent on, and a large basket is dealt over tasks by blocks of its products.
    """
    baskets = stage(items.where("codigo_do_produto IS NOT NULL").groupBy("numero")
                    .agg(F.sort_array(F.collect_set("codigo_do_produto")).alias("products")), "baskets")
    # A basket has at least one product, so the baskets of all products also give the number of baskets.
    n_baskets = baskets.count()
    sold = baskets.select(F.explode("products").alias("product")).groupBy("product").agg(F.count(F.lit(1)).alias("n"))
    small = baskets.where(F.size("products") <= BASKET_BLOCK).select(F.col("products").alias("block"), "products")
    blocks = F.transform(F.sequence(F.lit(1), F.size("products"), F.lit(BASKET_BLOCK)),
                         lambda start: F.slice("products", start, F.lit(BASKET_BLOCK)))
    large = (baskets.where(F.size("products") > BASKET_BLOCK)
             .select("numero", F.posexplode(blocks).alias("part", "block"), "products").repartition("numero", "part"))
    pairs = (small.unionByName(large.select("block", "products"))
             .select(F.explode("block").alias("product_a"), "products")
             .select("product_a", F.explode(F.filter("products", lambda p: p > F.col("product_a"))).alias("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("n_baskets")))
    for side in ("a", "b"):
        pairs = pairs.join(sold.select(F.col("product").alias(f"product_{side}"), F.col("n").alias(f"n_{side}")), f"product_{side}")
    lift = F.col("n_baskets") * F.lit(float(n_baskets)) / (F.col("n_a").cast("double") * F.col("n_b"))
    return pairs.select("product_a", "product_b", "n_baskets", "n_a", "n_b", lift.alias("lift"))


def seller_commissions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue and commission of each seller."""
    return seller_commissions(*(read_table(spark, data_dir, t) for t in ("invoices", "invoice_items", "sellers")))


def sales_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales by year, state and packaging, with all subtotals and the grand total."""
    return sales_summary(*(read_table(spark, data_dir, t) for t in ("invoices", "invoice_items", "buyers", "products")))


def products_bought_together_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products in the same baskets, and how much more often than by chance."""
    return products_bought_together(read_table(spark, data_dir, "invoice_items"))


SELLER_COMMISSIONS_SQL = """
WITH i AS (SELECT * FROM invoices QUALIFY row_number() OVER (PARTITION BY numero ORDER BY data_venda, matricula, cpf) = 1),
     t AS (SELECT numero, sum(quantidade * preco) AS revenue FROM (SELECT DISTINCT * FROM invoice_items) GROUP BY numero),
     m AS (SELECT matricula, CAST(date_trunc('month', data_venda) AS DATE) AS month, count(*) AS n_invoices, sum(revenue) AS revenue
           FROM i JOIN t USING (numero) GROUP BY ALL)
SELECT matricula, month, nome, n_invoices, revenue, revenue * percentual_comissao AS commission
FROM m LEFT JOIN sellers USING (matricula)"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT numero, codigo_do_produto AS p FROM invoice_items),
     s AS (SELECT p, count(*) AS n FROM b GROUP BY p),
     c AS (SELECT x.p AS a, y.p AS b, count(*) AS n FROM b x JOIN b y ON x.numero = y.numero AND x.p < y.p GROUP BY ALL)
SELECT c.a AS product_a, c.b AS product_b, c.n AS n_baskets, sa.n AS n_a, sb.n AS n_b,
       c.n * (SELECT count(DISTINCT numero) FROM b) / (sa.n * sb.n) AS lift
FROM c JOIN s sa ON sa.p = c.a JOIN s sb ON sb.p = c.b"""

SALES_SUMMARY_SQL = """
WITH i AS (SELECT * FROM invoices QUALIFY row_number() OVER (PARTITION BY numero ORDER BY data_venda, matricula, cpf) = 1),
     s AS (SELECT numero, i.cpf AS cpf, CAST(year(data_venda) AS INT) AS year, estado, embalagem, quantidade * preco AS paid
           FROM i JOIN (SELECT DISTINCT * FROM invoice_items) t USING (numero)
           LEFT JOIN buyers b ON b.cpf = i.cpf LEFT JOIN products p ON p.codigo_do_produto = t.codigo_do_produto)
SELECT concat_ws(',', CASE grouping(year) WHEN 0 THEN 'year' END, CASE grouping(estado) WHEN 0 THEN 'estado' END,
                 CASE grouping(embalagem) WHEN 0 THEN 'embalagem' END) AS grouped_by,
       year, estado, embalagem, count(DISTINCT numero) AS n_invoices, count(DISTINCT cpf) AS n_buyers, sum(paid) AS revenue
FROM s GROUP BY CUBE (year, estado, embalagem)"""
