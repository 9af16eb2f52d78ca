"""Social lake: search-API pages (bronze) → post and user tables (silver) → daily reports (gold).

Bronze holds one search page per row with its ``extract_date`` (the run day;
a run covers posts created from 09:00 UTC that day to 09:00 UTC the next).
Silver flattens pages into one row per post and one row per included user,
partitioned by ``process_date``; nothing is deduplicated.  Gold reports group
posts by the calendar date written in ``created_at``.

All joins here are against per-key aggregates (conversation counts, account
ids), and every aggregation is partial before its shuffle, so one hot
conversation or day is combined map-side; adaptive execution splits skewed
join partitions of the post side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sluice.functions.dates import iso_instant, run_day, text_date, weekday_name
from sluice.session import stage
from sluice.sources.pages import PAGE, read_bronze_json

ACCOUNT_ID = "1504000000000000001"
ACCOUNT_USERNAME = "lumenacademia"

POST_COLUMNS = ["author_id", "conversation_id", "created_at", "id", "in_reply_to_user_id", "like_count",
                "quote_count", "reply_count", "retweet_count", "text"]
METRIC_COLUMNS = ["like_count", "quote_count", "reply_count", "retweet_count"]


# ---------------------------------------------------------------- silver

def silver_posts(pages: DataFrame) -> DataFrame:
    """One row per element of ``data``; metrics flattened; ``process_date`` from the extract day."""
    exploded = pages.select(F.to_date(F.col("extract_date").cast("string")).alias("process_date"),
                            F.explode("data").alias("p"))
    return exploded.select(
        *[F.col(f"p.{c}").alias(c) for c in ("author_id", "conversation_id", "created_at", "id",
                                              "in_reply_to_user_id")],
        *[F.col(f"p.public_metrics.{m}").alias(m) for m in METRIC_COLUMNS],
        F.col("p.text").alias("text"), "process_date")


def silver_users(pages: DataFrame) -> DataFrame:
    """One row per element of ``includes.users``."""
    exploded = pages.select(F.to_date(F.col("extract_date").cast("string")).alias("process_date"),
                            F.explode("includes.users").alias("u"))
    return exploded.select("u.created_at", "u.id", "u.name", "u.username", "process_date")


def write_partitioned(df: DataFrame, path: str, column: str = "process_date", rebalance: bool = True) -> None:
    """Write ``df`` partitioned by ``column``, replacing only the partitions present in ``df``.

    With ``rebalance``, rows are first rebalanced on ``column``: adaptive
    execution then gives each day about one file and splits a day too large for
    one task, instead of every task writing a small file for every day it
    holds.  Input already laid out one day per file (landed bronze) skips it.
    """
    out = df.hint("rebalance", column) if rebalance else df
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy(column).parquet(path))


def clear_partition(spark: SparkSession, path: str, schema: StructType, column: str, value) -> None:
    """Replace one partition folder with an empty file, so the partition reads back empty.

    Dynamic overwrite leaves a partition untouched when the new data has no row
    for it; this is how a rerun that produced nothing replaces stale rows.
    """
    fields = [f for f in schema.fields if f.name != column]
    spark.createDataFrame([], StructType(fields)).write.mode("overwrite").parquet(f"{path}/{column}={value}")


def read_partitioned(spark: SparkSession, path: str, date_from: str | None = None, date_to: str | None = None,
                     column: str = "process_date") -> DataFrame:
    """Read a date-partitioned table; a range on the partition column prunes other folders."""
    df = spark.read.parquet(path).withColumn(column, F.col(column).cast("date"))
    if date_from is not None:
        df = df.where(F.col(column) >= F.lit(date_from).cast("date"))
    if date_to is not None:
        df = df.where(F.col(column) <= F.lit(date_to).cast("date"))
    return df


def rerun_silver_day(spark: SparkSession, pages: DataFrame, silver_path: str, day: str) -> None:
    """Rebuild one day of the silver post table from ``pages`` of that day.

    Only that day's partition changes; if the pages give no post the partition
    is emptied rather than left stale.
    """
    posts = silver_posts(pages.where(F.col("extract_date").cast("string") == day))
    posts = posts.where(F.col("process_date") == F.lit(day).cast("date"))
    if posts.limit(1).count() == 0:
        clear_partition(spark, silver_path, posts.schema, "process_date", day)
    else:
        write_partitioned(posts, silver_path)


def latest_posts(posts: DataFrame) -> DataFrame:
    """One row per post id: the copy from the latest extract, with the largest counts among equals.

    Posts come again on later pages or days with equal or larger like counts;
    ``max_by`` keeps one copy per id and is combined map-side before the shuffle.
    """
    rank = F.struct("process_date", *[F.coalesce(F.col(m), F.lit(-1)).alias(m) for m in METRIC_COLUMNS],
                    F.coalesce("created_at", F.lit("")).alias("c"), F.coalesce("text", F.lit("")).alias("t"))
    kept = posts.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.max_by(F.struct(*[c for c in POST_COLUMNS if c != "id"], "process_date"), rank).alias("p"))
    return kept.select(*[F.col("id") if c == "id" else F.col(f"p.{c}") for c in POST_COLUMNS], "p.process_date")


# ------------------------------------------------------------------ gold

def _dated(posts: DataFrame) -> DataFrame:
    return posts.withColumn("created_date", text_date(F.col("created_at")))


def daily_engagement(posts: DataFrame, account_id: str = ACCOUNT_ID) -> DataFrame:
    """Per created_date, the account's own posts: count, mean metrics and replies."""
    own = _dated(posts.where(F.col("author_id") == account_id))
    return own.groupBy("created_date").agg(
        F.count(F.lit(1)).alias("total_tweets"),
        F.avg("like_count").alias("avg_likes"), F.avg("quote_count").alias("avg_quote"),
        F.avg("reply_count").alias("avg_reply"), F.avg("retweet_count").alias("avg_retweet"),
        F.count("in_reply_to_user_id").alias("total_answer"))


def _with_account_weight(posts: DataFrame, account_id: str) -> DataFrame:
    """Add k: the number of the account's posts in the post's conversation (0 for its own posts).

    The account's posts are first counted per conversation; the post table is
    then joined to that aggregate, so rows are never multiplied.
    """
    per_conversation = (posts.where((F.col("author_id") == account_id) & F.col("conversation_id").isNotNull())
                        .groupBy("conversation_id").agg(F.count(F.lit(1)).alias("account_posts")))
    joined = posts.join(per_conversation, "conversation_id", "left")
    other_author = F.col("author_id").isNotNull() & (F.col("author_id") != account_id)
    k = F.when(other_author, F.coalesce("account_posts", F.lit(0))).otherwise(F.lit(0))
    return joined.withColumn("k", k.cast("long"))


def daily_interaction(posts: DataFrame, account_id: str = ACCOUNT_ID, count_once: bool = False) -> DataFrame:
    """Per created_date: distinct posts and conversations, and interaction with the account.

    By default a post counts once per account post in its conversation, in
    both sums; with ``count_once`` each post counts at most once.
    """
    weighted = _dated(_with_account_weight(posts, account_id))
    reply_to_account = F.coalesce(F.col("in_reply_to_user_id") == account_id, F.lit(False))
    if count_once:
        conv = F.count_if(F.col("k") > 0)
        reply = F.count_if(reply_to_account)
    else:
        conv = F.sum("k")
        reply = F.sum(F.when(reply_to_account, F.greatest(F.col("k"), F.lit(1))).otherwise(F.lit(0)))
    return (weighted.groupBy("created_date").agg(
        F.count_distinct("id").alias("n_tweets"), F.count_distinct("conversation_id").alias("n_conversation"),
        conv.cast("long").alias("account_conversation"), reply.cast("long").alias("account_reply"))
        .withColumn("weekday", weekday_name(F.col("created_date"))))


def interaction_with_total(report: DataFrame) -> DataFrame:
    """Report rows with created_date as text, plus a 'Total' row of summed daily values."""
    sums = ["n_tweets", "n_conversation", "account_conversation", "account_reply"]
    body = report.withColumn("created_date", F.date_format("created_date", "yyyy-MM-dd"))
    total = report.agg(*[F.sum(c).cast("long").alias(c) for c in sums]).select(
        F.lit("Total").alias("created_date"), *sums, F.lit("Week").alias("weekday"))
    return body.select("created_date", *sums, "weekday").unionByName(total)


def write_json_report(report: DataFrame, path: str, single_file: bool = False) -> DataFrame:
    """Replace the whole report at ``path`` with ``report`` as JSON lines; return it read back.

    ``single_file`` writes one file through one task; keep it for small reports only.
    """
    (report.coalesce(1) if single_file else report).write.mode("overwrite").json(path)
    return report.sparkSession.read.schema(report.schema).json(path)


def approx_daily_distinct(posts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate daily distinct posts, conversations and authors (HyperLogLog++ sketches).

    Each day's sketch is built partially in every task and merged, so memory
    per day stays constant however many posts it has.
    """
    return _dated(posts).groupBy("created_date").agg(
        F.approx_count_distinct("id", rsd).alias("n_tweets"),
        F.approx_count_distinct("conversation_id", rsd).alias("n_conversation"),
        F.approx_count_distinct("author_id", rsd).alias("n_authors"))


def account_reply_latency(posts: DataFrame, account_id: str = ACCOUNT_ID) -> DataFrame:
    """Per created_date of the account's posts: how many got a reply from another author, and how fast.

    Posts are first reduced to one copy per id.  For each account post, the
    answer is the earliest post by another author in the same conversation
    created strictly later (any day).  latency is in seconds.
    """
    from sluice.operators.ranking import next_marked_time
    unique = latest_posts(posts).where(F.col("conversation_id").isNotNull())
    timed = unique.withColumn("t_us", F.unix_micros(iso_instant(F.col("created_at")))).where(F.col("t_us").isNotNull())
    other = F.col("author_id").isNotNull() & (F.col("author_id") != account_id)
    marked = timed.select("id", "author_id", "conversation_id", "created_at", "t_us", other.alias("_other"))
    answered = next_marked_time(marked, "conversation_id", "t_us", "_other", "reply_us")
    own = answered.where(F.col("author_id") == account_id).withColumn(
        "latency", (F.col("reply_us") - F.col("t_us")) / 1_000_000)
    return _dated(own).groupBy("created_date").agg(
        F.count(F.lit(1)).alias("n_posts"), F.count("latency").alias("n_answered"),
        F.avg("latency").alias("avg_latency_s"), F.max("latency").alias("max_latency_s"))


# --------------------------------------------------------------- accounts

def account_lookup(pages: DataFrame, username: str = ACCOUNT_USERNAME) -> DataFrame:
    users = pages.select(F.explode("includes.users").alias("u")).select("u.id", "u.name", "u.username")
    return users.where(F.col("username") == username).distinct()


def account_posts(pages: DataFrame, username: str = ACCOUNT_USERNAME) -> DataFrame:
    """Posts whose author is an included user with ``username`` (each post row once)."""
    ids = account_lookup(pages, username).select(F.col("id").alias("author_id")).distinct()
    return silver_posts(pages).join(ids, "author_id", "left_semi")


# -------------------------------------------------------------- run checks

def extract_run_check(pages: DataFrame) -> DataFrame:
    """Per extract day: pages, empty pages, last pages, completeness and repeated post ids."""
    day = F.to_date(F.col("extract_date").cast("string"))
    per_day = pages.groupBy(day.alias("extract_date")).agg(
        F.count(F.lit(1)).alias("n_pages"),
        F.count_if(F.coalesce(F.size("data"), F.lit(-1)) <= 0).alias("n_empty"),
        F.count_if(F.coalesce(F.col("meta.next_token"), F.lit("")) == "").alias("n_last"))
    ids = pages.select(day.alias("extract_date"), F.explode("data.id").alias("id")).where(F.col("id").isNotNull())
    repeated = (ids.groupBy("extract_date", "id").count().where(F.col("count") > 1)
                .groupBy("extract_date").agg(F.count(F.lit(1)).alias("n_repeated_posts")))
    return (per_day.join(repeated, "extract_date", "left")
            .select("extract_date", "n_pages", "n_empty", "n_last", (F.col("n_last") >= 1).alias("complete"),
                    F.coalesce("n_repeated_posts", F.lit(0)).alias("n_repeated_posts")))


# ------------------------------------------------------------------ bronze

def land_bronze(pages: DataFrame, path: str) -> None:
    """Write each page as one JSON line under its ``extract_date=`` folder.

    Rewriting a day replaces that day's folder only; non-ASCII text is written as is.
    """
    (pages.select("extract_date", "query", "page_no", "data", "includes", "meta").hint("rebalance", "extract_date")
          .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
          .partitionBy("extract_date").json(path))


def run_search_extract(windows: DataFrame, connect, out_dir: str) -> DataFrame:
    """Search each (extract_date, query) of ``windows``, land every page and return a log of the requests.

    Pages go to ``out_dir/bronze`` (see ``land_bronze``) and the log to ``out_dir/requests``: one row per request with its
    number in the window and its parameters. Both come from one run of requests; see ``search_answers`` for
    ``connect``. A page that can't be had, or a token that comes again, fails the job before anything is landed.
    """
    from sluice.sources.search_api import search_answers
    spread = int(windows.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    answers = stage(search_answers(windows.repartition(spread, "extract_date", "query"), connect), "search-answers")
    page = F.from_json("page", PAGE)
    land_bronze(answers.select(F.col("extract_date").cast("string").alias("extract_date"), "query", F.col("request_no").alias("page_no"),
                               page["data"].alias("data"), page["includes"].alias("includes"), page["meta"].alias("meta")),
                f"{out_dir}/bronze")
    answers.drop("page").write.mode("overwrite").parquet(f"{out_dir}/requests")
    return windows.sparkSession.read.parquet(f"{out_dir}/requests")


def bronze_summary(bronze: DataFrame) -> DataFrame:
    return bronze.select(F.col("extract_date").cast("date").alias("extract_date"), "page_no",
                         F.coalesce(F.size("data"), F.lit(0)).cast("int").alias("n_posts"))


# ---------------------------------------------------------------- backfill

def backfill_summary(pages: DataFrame, start: str, end: str) -> DataFrame:
    """One row per day in [start, end]: pages, posts, users and posts outside the run window."""
    spark = pages.sparkSession
    days = spark.range(1).select(F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date")))
                                 .alias("process_date"))
    day = F.to_date(F.col("extract_date").cast("string"))
    in_range = pages.withColumn("process_date", day).where(
        F.col("process_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    page_counts = in_range.groupBy("process_date").agg(
        F.count(F.lit(1)).alias("n_pages"),
        F.sum(F.coalesce(F.size("data"), F.lit(0))).alias("n_posts"),
        F.sum(F.coalesce(F.size("includes.users"), F.lit(0))).alias("n_users"))
    window_day = run_day(iso_instant(F.col("p.created_at")))
    outside = (in_range.select("process_date", F.explode("data").alias("p"))
               .groupBy("process_date").agg(
                   F.count_if(F.coalesce(window_day != F.col("process_date"), F.lit(True)))
                   .alias("n_outside_window")))
    counts = page_counts.join(outside, "process_date", "left")
    return days.join(counts, "process_date", "left").select(
        "process_date", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                          for c in ("n_pages", "n_posts", "n_users", "n_outside_window")])


def run_backfill(spark: SparkSession, pages: DataFrame, root: str, start: str | None = None,
                 end: str | None = None) -> DataFrame:
    """Land, transform and summarise every run day in [start, end]; safe to rerun.

    Writes ``root/bronze`` (JSON lines per extract day), ``root/silver/tweet``
    and ``root/silver/user`` (Parquet per process day) and ``root/runs`` (the
    summary).  Each day's partitions are replaced as a whole, so a rerun after
    a stop rewrites the same days and never duplicates rows; days whose rerun
    has no pages are emptied.
    """
    if start is None or end is None:
        bounds = pages.agg(F.min("extract_date").alias("lo"), F.max("extract_date").alias("hi")).first()
        start = start or str(bounds["lo"])
        end = end or str(bounds["hi"])
    day = F.to_date(F.col("extract_date").cast("string"))
    selected = pages.where(day.between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    land_bronze(selected, f"{root}/bronze")
    # Days landed earlier whose pages are gone now (a bounded list of dates).
    folders = spark.read.format("binaryFile").load(f"{root}/bronze")
    landed = folders.select(F.col("extract_date").cast("date").alias("day")).distinct()
    gone = (landed.where(F.col("day").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
            .join(selected.select(day.alias("day")).distinct(), "day", "left_anti"))
    for row in gone.collect():
        spark.createDataFrame([], PAGE).write.mode("overwrite").json(f"{root}/bronze/extract_date={row.day}")
    # The landed JSON is parsed once; both silver tables and the summary read the staged pages.
    bronze = stage(read_bronze_json(spark, f"{root}/bronze").where(
        F.col("extract_date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))), "bronze-pages")
    posts, users = silver_posts(bronze), silver_users(bronze)
    # The pages of a landed day lie together, so the silver writes need no rebalancing.
    write_partitioned(posts, f"{root}/silver/tweet", rebalance=False)
    write_partitioned(users, f"{root}/silver/user", rebalance=False)
    summary = backfill_summary(bronze, start, end)
    summary.write.mode("overwrite").parquet(f"{root}/runs/{start}_{end}")
    result = spark.read.parquet(f"{root}/runs/{start}_{end}")
    # Days in range without posts or users: empty their partitions (a bounded list of dates).
    for row in result.where("n_posts = 0").select("process_date").collect():
        clear_partition(spark, f"{root}/silver/tweet", posts.schema, "process_date", row.process_date)
    for row in result.where("n_users = 0").select("process_date").collect():
        clear_partition(spark, f"{root}/silver/user", users.schema, "process_date", row.process_date)
    return result


def run_backfill_from_search(spark: SparkSession, query: str, start: str, end: str, lake_root: str,
                             **transport) -> DataFrame:
    """Extract every daily window of ``query`` from the paged search source, then backfill it into ``lake_root``."""
    from sluice.sources.search_api import read_search_pages
    pages = read_search_pages(spark, query, start, end, **transport)
    return run_backfill(spark, pages, lake_root, start, end)


# ------------------------------------------------------------------- jobs

def _pages(spark, data_dir):
    from sluice.sources.pages import read_bronze_table
    from sluice.tables import table_path
    return read_bronze_table(spark, table_path(data_dir, "search_pages"))


def _posts(spark, data_dir):
    return silver_posts(_pages(spark, data_dir))


def silver_tweets_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the silver post table partitioned by process_date and read it back."""
    from sluice.session import work_dir
    out = out_dir or work_dir(spark, "silver-tweet")
    write_partitioned(_posts(spark, data_dir), out)
    return read_partitioned(spark, out).select(*POST_COLUMNS, "process_date")


def silver_users_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the silver user table partitioned by process day and read it back."""
    from sluice.session import work_dir
    out = out_dir or work_dir(spark, "silver-user")
    write_partitioned(silver_users(_pages(spark, data_dir)), out)
    return read_partitioned(spark, out).select("created_at", "id", "name", "username", "process_date")


def daily_engagement_job(spark: SparkSession, data_dir: str, account_id: str = ACCOUNT_ID,
                         out_dir: str | None = None) -> DataFrame:
    """The account's daily engagement, written as a JSON report and read back."""
    from sluice.session import work_dir
    out = out_dir or work_dir(spark, "gold-engagement")
    return write_json_report(daily_engagement(_posts(spark, data_dir), account_id), out)


def daily_interaction_job(spark: SparkSession, data_dir: str, account_id: str = ACCOUNT_ID,
                          out_dir: str | None = None) -> DataFrame:
    """Everyone's daily interaction with the account, written as a JSON report and read back."""
    from sluice.session import work_dir
    out = out_dir or work_dir(spark, "gold-interaction")
    return write_json_report(daily_interaction(_posts(spark, data_dir), account_id), out)


def daily_interaction_count_once_job(spark, data_dir, account_id: str = ACCOUNT_ID):
    """Daily interaction report where each post counts at most once."""
    return daily_interaction(_posts(spark, data_dir), account_id, count_once=True)


def daily_interaction_with_total_job(spark, data_dir):
    """Daily interaction report with a 'Total' row of summed daily values."""
    return interaction_with_total(daily_interaction(_posts(spark, data_dir)))


def approx_daily_distinct_job(spark, data_dir):
    """Approximate daily distinct posts, conversations and authors."""
    return approx_daily_distinct(_posts(spark, data_dir))


def latest_posts_job(spark, data_dir):
    """One row per post id: its copy from the latest extract day."""
    return latest_posts(_posts(spark, data_dir))


def account_reply_latency_job(spark, data_dir, account_id: str = ACCOUNT_ID):
    """Per day of the account's posts: posts, posts answered by another author, mean and max latency."""
    return account_reply_latency(_posts(spark, data_dir), account_id)


def account_lookup_job(spark, data_dir, username: str = ACCOUNT_USERNAME):
    """The account's user records among included users, by exact username."""
    return account_lookup(_pages(spark, data_dir), username)


def account_posts_job(spark, data_dir, username: str = ACCOUNT_USERNAME):
    """Posts written by the account named by a username."""
    return account_posts(_pages(spark, data_dir), username)


def extract_run_check_job(spark, data_dir):
    """Per extract day: pages, empty pages, last pages, completeness, repeated posts."""
    return extract_run_check(_pages(spark, data_dir))


def bronze_page_sink_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land search pages as JSON lines per extract day and return a summary read back."""
    from sluice.session import work_dir
    out = out_dir or work_dir(spark, "bronze")
    land_bronze(_pages(spark, data_dir), out)
    return bronze_summary(read_bronze_json(spark, out))


def daily_backfill_job(spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None,
                       root: str | None = None) -> DataFrame:
    """Land, transform and summarise every run day in a date range; safe to rerun."""
    from sluice.session import work_dir
    return run_backfill(spark, _pages(spark, data_dir), root or work_dir(spark, "backfill"), start, end)


# ------------------------------------------------- expected rows as DuckDB SQL

SILVER_TWEETS_SQL = """
SELECT p.author_id, p.conversation_id, p.created_at, p.id, p.in_reply_to_user_id,
       p.public_metrics.like_count, p.public_metrics.quote_count, p.public_metrics.reply_count,
       p.public_metrics.retweet_count, p.text, CAST(extract_date AS DATE) AS process_date
FROM (SELECT extract_date, unnest(data) AS p FROM search_pages)"""

SILVER_USERS_SQL = """
SELECT u.created_at, u.id, u.name, u.username, CAST(extract_date AS DATE) AS process_date
FROM (SELECT extract_date, unnest(includes.users) AS u FROM search_pages)"""

_POSTS_DATED_SQL = f"""
(SELECT *, TRY_CAST(substr(created_at, 1, 10) AS DATE) AS created_date FROM ({SILVER_TWEETS_SQL}))"""

DAILY_ENGAGEMENT_SQL = f"""
SELECT created_date, count(*) AS total_tweets, avg(like_count) AS avg_likes, avg(quote_count) AS avg_quote,
       avg(reply_count) AS avg_reply, avg(retweet_count) AS avg_retweet,
       count(in_reply_to_user_id) AS total_answer
FROM {_POSTS_DATED_SQL} WHERE author_id = '{ACCOUNT_ID}' GROUP BY created_date"""

_WEIGHTED_SQL = f"""
(SELECT p.*, CASE WHEN p.author_id IS NOT NULL AND p.author_id <> '{ACCOUNT_ID}' THEN coalesce(c.n, 0) ELSE 0 END AS k
 FROM {_POSTS_DATED_SQL} p
 LEFT JOIN (SELECT conversation_id, count(*) AS n FROM ({SILVER_TWEETS_SQL})
            WHERE author_id = '{ACCOUNT_ID}' AND conversation_id IS NOT NULL GROUP BY conversation_id) c
 ON p.conversation_id = c.conversation_id)"""

DAILY_INTERACTION_SQL = f"""
SELECT created_date, count(DISTINCT id) AS n_tweets, count(DISTINCT conversation_id) AS n_conversation,
       CAST(sum(k) AS BIGINT) AS account_conversation,
       CAST(sum(CASE WHEN in_reply_to_user_id = '{ACCOUNT_ID}' THEN greatest(k, 1) ELSE 0 END) AS BIGINT)
         AS account_reply,
       strftime(created_date, '%a') AS weekday
FROM {_WEIGHTED_SQL} GROUP BY created_date"""

DAILY_INTERACTION_COUNT_ONCE_SQL = f"""
SELECT created_date, count(DISTINCT id) AS n_tweets, count(DISTINCT conversation_id) AS n_conversation,
       count(*) FILTER (WHERE k > 0) AS account_conversation,
       count(*) FILTER (WHERE in_reply_to_user_id = '{ACCOUNT_ID}') AS account_reply,
       strftime(created_date, '%a') AS weekday
FROM {_WEIGHTED_SQL} GROUP BY created_date"""

DAILY_INTERACTION_WITH_TOTAL_SQL = f"""
SELECT strftime(created_date, '%Y-%m-%d') AS created_date, n_tweets, n_conversation, account_conversation,
       account_reply, weekday FROM ({DAILY_INTERACTION_SQL})
UNION ALL
SELECT 'Total', sum(n_tweets)::BIGINT, sum(n_conversation)::BIGINT, sum(account_conversation)::BIGINT,
       sum(account_reply)::BIGINT, 'Week' FROM ({DAILY_INTERACTION_SQL})"""

LATEST_POSTS_SQL = f"""
SELECT p.author_id, p.conversation_id, p.created_at, id, p.in_reply_to_user_id, p.like_count, p.quote_count,
       p.reply_count, p.retweet_count, p.text, p.process_date
FROM (SELECT id, arg_max(struct_pack(author_id, conversation_id, created_at, in_reply_to_user_id, like_count,
                                     quote_count, reply_count, retweet_count, text, process_date),
                         struct_pack(process_date, l := coalesce(like_count, -1), q := coalesce(quote_count, -1),
                                     r := coalesce(reply_count, -1), t := coalesce(retweet_count, -1),
                                     c := coalesce(created_at, ''), x := coalesce(text, ''))) AS p
      FROM ({SILVER_TWEETS_SQL}) WHERE id IS NOT NULL GROUP BY id)"""

ACCOUNT_REPLY_LATENCY_SQL = f"""
WITH t AS (
  SELECT id, author_id, conversation_id, created_at,
         epoch_us(coalesce(TRY_STRPTIME(created_at, '%Y-%m-%dT%H:%M:%S.%gZ'),
                           TRY_STRPTIME(created_at, '%Y-%m-%dT%H:%M:%SZ'))) AS t_us
  FROM ({LATEST_POSTS_SQL}) WHERE conversation_id IS NOT NULL),
v AS (SELECT * FROM t WHERE t_us IS NOT NULL),
a AS (SELECT a.created_at,
             (SELECT min(o.t_us) FROM v o WHERE o.conversation_id = a.conversation_id AND o.t_us > a.t_us
                AND o.author_id IS NOT NULL AND o.author_id <> '{ACCOUNT_ID}') - a.t_us AS d
      FROM v a WHERE a.author_id = '{ACCOUNT_ID}')
SELECT TRY_CAST(substr(created_at, 1, 10) AS DATE) AS created_date, count(*) AS n_posts, count(d) AS n_answered,
       avg(d / 1000000) AS avg_latency_s, max(d / 1000000) AS max_latency_s
FROM a GROUP BY 1"""

ACCOUNT_LOOKUP_SQL = f"""
SELECT DISTINCT u.id, u.name, u.username FROM (SELECT unnest(includes.users) AS u FROM search_pages)
WHERE u.username = '{ACCOUNT_USERNAME}'"""

ACCOUNT_POSTS_SQL = f"""
SELECT * FROM ({SILVER_TWEETS_SQL}) WHERE author_id IN (SELECT id FROM ({ACCOUNT_LOOKUP_SQL}))"""

EXTRACT_RUN_CHECK_SQL = """
SELECT d.extract_date, n_pages, n_empty, n_last, n_last >= 1 AS complete, coalesce(r.n, 0) AS n_repeated_posts
FROM (SELECT CAST(extract_date AS DATE) AS extract_date, count(*) AS n_pages,
             count(*) FILTER (WHERE data IS NULL OR len(data) = 0) AS n_empty,
             count(*) FILTER (WHERE coalesce(meta.next_token, '') = '') AS n_last
      FROM search_pages GROUP BY 1) d
LEFT JOIN (SELECT extract_date, count(*) AS n FROM (
             SELECT CAST(extract_date AS DATE) AS extract_date, id FROM
               (SELECT extract_date, unnest(data).id AS id FROM search_pages)
             WHERE id IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1) GROUP BY 1) r USING (extract_date)"""

BRONZE_PAGE_SINK_SQL = """
SELECT CAST(extract_date AS DATE) AS extract_date, page_no, CAST(coalesce(len(data), 0) AS INTEGER) AS n_posts
FROM search_pages"""

DAILY_BACKFILL_SQL = """
WITH days AS (
  SELECT CAST(unnest(generate_series(min(CAST(extract_date AS DATE)), max(CAST(extract_date AS DATE)),
                                     INTERVAL 1 DAY)) AS DATE) AS process_date FROM search_pages),
pages AS (SELECT CAST(extract_date AS DATE) AS process_date, * EXCLUDE (extract_date) FROM search_pages),
pc AS (SELECT process_date, count(*) AS n_pages, sum(coalesce(len(data), 0)) AS n_posts,
              sum(coalesce(len(includes.users), 0)) AS n_users FROM pages GROUP BY 1),
posts AS (SELECT process_date, coalesce(TRY_STRPTIME(p.created_at, '%Y-%m-%dT%H:%M:%S.%gZ'),
                                        TRY_STRPTIME(p.created_at, '%Y-%m-%dT%H:%M:%SZ')) AS ts
          FROM (SELECT process_date, unnest(data) AS p FROM pages)),
oc AS (SELECT process_date, count(*) FILTER (WHERE ts IS NULL OR ts < process_date + INTERVAL 9 HOUR
                                             OR ts >= process_date + INTERVAL 33 HOUR) AS n_outside_window
       FROM posts GROUP BY 1)
SELECT d.process_date, coalesce(n_pages, 0)::BIGINT AS n_pages, coalesce(n_posts, 0)::BIGINT AS n_posts,
       coalesce(n_users, 0)::BIGINT AS n_users, coalesce(n_outside_window, 0)::BIGINT AS n_outside_window
FROM days d LEFT JOIN pc USING (process_date) LEFT JOIN oc USING (process_date)"""
