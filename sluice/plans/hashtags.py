"""Hashtags used in posts, ranked for each day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.functions.dates import text_date
from sluice.operators.ranking import with_sorted_positions
from sluice.session import stage
from sluice.tables import read_table

# Letters, combining marks, decimal digits and the underscore, of any script.
WORD_CHARACTERS = r"\p{L}\p{M}\p{Nd}_"
HASHTAG = rf"(?<![{WORD_CHARACTERS}])#([{WORD_CHARACTERS}]+)"


def hashtags(text: F.Column) -> F.Column:
    """The different hashtags of a text, in lower case and without '#'."""
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(HASHTAG), F.lit(1)), F.lower))


def hashtag_trends(pages: DataFrame) -> DataFrame:
    """Per day and hashtag: distinct posts and authors, the change from the calendar day before, and the rank that day.

    The day is the date written in ``created_at``; posts without an id, a text or a real date are left out. Rank 1 has
    the most posts; among equals the hashtag decides. Ranks come from positions in one order over all days, which
    is split into ranges, so a day with very many hashtags is ranked by many tasks.
    """
    day = F.when(F.col("p.created_at").rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}"), text_date(F.col("p.created_at")))
    used = (pages.select(F.explode("data").alias("p")).where("p.id IS NOT NULL")
            .select(day.alias("created_date"), "p.id", "p.author_id", F.explode(hashtags(F.col("p.text"))).alias("hashtag"))
            .where("created_date IS NOT NULL"))
    daily = used.groupBy("created_date", "hashtag").agg(
        F.count_distinct("id").alias("n_posts"), F.count_distinct("author_id").alias("n_authors"))
    # A hashtag has one row a day here, so its rows are few.
    by_day = Window.partitionBy("hashtag").orderBy("created_date")
    follows = F.lag("created_date").over(by_day) == F.date_sub("created_date", 1)
    before = F.when(follows, F.lag("n_posts").over(by_day)).otherwise(0)
    compared = daily.withColumns({"change": F.col("n_posts") - before, "_fewer": -F.col("n_posts")})
    placed = stage(with_sorted_positions(compared, ["created_date", "_fewer", "hashtag"], "_position"), "hashtags")
    starts = placed.groupBy("created_date").agg(F.min("_position").alias("_start"))
    return placed.join(starts, "created_date").select(
        "created_date", "hashtag", "n_posts", "n_authors", "change", (F.col("_position") - F.col("_start") + 1).cast("int").alias("rank"))


def hashtag_trends_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily ranking of hashtags with the change from the day before."""
    return hashtag_trends(read_table(spark, data_dir, "search_pages"))


HASHTAG_TRENDS_SQL = r"""
WITH p AS (SELECT unnest(data) AS p FROM search_pages),
     t AS (SELECT DISTINCT try_cast(left(p.created_at, 10) AS DATE) AS created_date, p.id AS id, p.author_id AS author_id,
                  lower(unnest(regexp_extract_all(p.text, '(?:^|[^\p{L}\p{M}\p{Nd}_])#([\p{L}\p{M}\p{Nd}_]+)', 1))) AS hashtag
           FROM p WHERE p.id IS NOT NULL AND regexp_matches(p.created_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')),
     d AS (SELECT created_date, hashtag, count(DISTINCT id) AS n_posts, count(DISTINCT author_id) AS n_authors
           FROM t WHERE created_date IS NOT NULL GROUP BY ALL)
SELECT d.created_date, d.hashtag, d.n_posts, d.n_authors, d.n_posts - coalesce(b.n_posts, 0) AS change,
       CAST(row_number() OVER (PARTITION BY d.created_date ORDER BY d.n_posts DESC, d.hashtag) AS INT) AS rank
FROM d LEFT JOIN d b ON b.hashtag = d.hashtag AND b.created_date = d.created_date - 1"""
