"""Users of the social lake: their influence in the network of replies, and the erasure of those who ask for it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.plans.social import clear_partition, land_bronze, read_partitioned, write_partitioned
from sluice.session import stage
from sluice.sources.pages import read_bronze_json, read_bronze_table
from sluice.tables import table_path

# Largest error of an influence value, as a share of it.
TOLERANCE = 5e-4
# Turns worked out in one Spark job.
TURNS = 10


def account_influence(pages: DataFrame, damping: float = 0.85) -> DataFrame:
    """Each user who replies or is replied to: replies received, and influence, which replies pass on.

    A user hands on ``damping`` of the own influence, shared out by the posts that reply to each other user; the rest, and all
    that users without replies have, goes to everyone alike. The values sum to 1. A post counts once, however often it was landed.

    Everyone has one unit and what others pass on, which is worked out over and over until all that could still arrive is
    below TOLERANCE. Scaling the sums to 1 shares out what the others didn't hand on.
    """
    posts = (pages.select(F.explode("data").alias("p")).select("p.id", F.col("p.author_id").alias("a"), F.col("p.in_reply_to_user_id").alias("b"))
             .where("id IS NOT NULL AND a <> b").distinct())
    replies = stage(posts.groupBy("a", "b").agg(F.count(F.lit(1)).alias("w")), "replies")
    sent = replies.groupBy("a").agg(F.sum("w").alias("total"))
    shares = stage(replies.join(sent, "a").select("a", "b", (damping * F.col("w") / F.col("total")).alias("share")), "reply-shares")
    own = stage(replies.select(F.explode(F.array("a", "b")).alias("user_id")).distinct().select("user_id", F.lit(1.0).alias("x")), "users")
    found, last = own, None
    while last is None or last * damping ** TURNS > TOLERANCE * (1 - damping ** TURNS):
        before = found
        for _turn in range(TURNS):
            passed = shares.join(found.withColumnRenamed("user_id", "a"), "a").select(
                F.col("b").alias("user_id"), (F.col("share") * F.col("x")).alias("x"))
            found = own.unionByName(passed).groupBy("user_id").agg(F.sum("x").alias("x"))
        found = stage(found, "influence")
        # What arrives only grows, and each turn moves at most ``damping`` of the one before.
        total = found.agg(F.sum("x")).first()[0] or 0.0
        last = total - (before.agg(F.sum("x")).first()[0] or 0.0)
    received = replies.groupBy(F.col("b").alias("user_id")).agg(F.sum("w").alias("n_replies"))
    return found.join(received, "user_id", "left").select(
        "user_id", F.coalesce("n_replies", F.lit(0)).alias("n_replies"), (F.col("x") / total).alias("influence"))


def erase_users(users: DataFrame, bronze: str, posts: str, profiles: str) -> DataFrame:
    """Remove the posts and profiles of ``users`` (one column of ids) from the landed pages and both silver tables.

    Returns the number of posts and profiles taken from the pages of each day. Only days that hold something of these users are
    written again. The silver tables come first and the pages, which tell what is left to do, last: a run
    after a stop starts over with the same days. Users are matched by join, so there may be any number of them. They are worked
    out once, and so are those of each page: a hash of the ids on a page finds them when the page is read again for its rewrite.
    """
    spark = users.sparkSession
    schema = "extract_date date, n_posts bigint, n_users bigint"
    erased = stage(users.select(F.col(users.columns[0]).alias("user_id")).where("user_id IS NOT NULL").distinct(), "erased-users")
    landed = read_bronze_json(spark, bronze).withColumn("_page", F.xxhash64("query", "page_no", "data.author_id", "includes.users.id"))
    ids = F.explode(F.array_union(*[F.coalesce(F.transform(c, lambda x: x[f]), F.array().cast("array<string>"))
                                    for c, f in (("data", "author_id"), ("includes.users", "id"))])).alias("user_id")
    gone = stage(landed.select("extract_date", "_page", ids).join(erased, "user_id", "left_semi")
                 .groupBy("extract_date", "_page").agg(F.collect_set("user_id").alias("_gone")), "users-of-pages")
    days = [r.extract_date for r in gone.select("extract_date").distinct().collect()]
    if not days:
        return spark.createDataFrame([], schema)
    for path, column in ((posts, "author_id"), (profiles, "id")):
        table = read_partitioned(spark, path)
        kept = stage(table.where(F.col("process_date").isin(days)).join(erased.withColumnRenamed("user_id", column), column, "left_anti")
                     .select(*table.columns), "kept-rows")
        write_partitioned(kept, path)
        full = {r.process_date for r in kept.select("process_date").distinct().collect()}
        for day in set(days) - full:
            clear_partition(spark, path, kept.schema, "process_date", day)
    without = lambda items, field: F.filter(items, lambda x: ~F.coalesce(F.array_contains("_gone", x[field]), F.lit(False)))
    cleaned = stage(landed.where(F.col("extract_date").isin(days)).join(gone, ["extract_date", "_page"], "left").select(
        "extract_date", "query", "page_no", without("data", "author_id").alias("data"),
        F.when(F.col("includes").isNotNull(), F.struct(without("includes.users", "id").alias("users"))).alias("includes"), "meta",
        *[(F.coalesce(F.size(old), F.lit(0)) - F.coalesce(F.size(without(old, field)), F.lit(0))).alias(n)
          for old, field, n in (("data", "author_id", "n_posts"), ("includes.users", "id", "n_users"))]), "cleaned-pages")
    land_bronze(cleaned, bronze)
    return cleaned.groupBy("extract_date").agg(F.sum("n_posts").alias("n_posts"), F.sum("n_users").alias("n_users"))


def account_influence_job(spark: SparkSession, data_dir: str, damping: float = 0.85) -> DataFrame:
    """Influence of every user in the reply network."""
    return account_influence(read_bronze_table(spark, table_path(data_dir, "search_pages")), damping)
