"""Positions in a global order, exact medians and dense ordinals, without a single-task sort.

A global ``row_number()`` with no partitioning runs in one task.  Instead, rows
are split into ordered buckets, numbered within each bucket, and shifted by the
total of all earlier buckets; the table of bucket totals has one row per bucket,
so it is small by construction and safe to broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions.random import hash60
from sluice.session import cut_lineage


# Rows one bucket should hold at most when the row count is known.
ROWS_PER_BUCKET = 2_000_000


def default_buckets(spark, rows: int | None = None) -> int:
    """Buckets for numbering: from the row count when known, else the session's shuffle parallelism."""
    parallelism = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(64, parallelism) if rows is None else max(64, -(-rows // ROWS_PER_BUCKET))


def _bucket_offsets(bucketed: DataFrame, weight: Column) -> DataFrame:
    totals = bucketed.groupBy("_bucket").agg(F.sum(weight).alias("_total"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    return totals.select("_bucket", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_offset"))


def _running(bucketed: DataFrame, order: Sequence, weight: Column, name: str) -> DataFrame:
    within = Window.partitionBy("_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = bucketed.withColumn("_before", F.coalesce(F.sum(weight).over(within), F.lit(0)))
    offsets = F.broadcast(_bucket_offsets(bucketed, weight))
    return (local.join(offsets, "_bucket")
            .withColumn(name, (F.col("_offset") + F.col("_before")).cast("long"))
            .drop("_bucket", "_before", "_offset"))


def with_sorted_positions(df: DataFrame, order: Sequence[str], name: str = "position",
                          weight: str | None = None, buckets: int | None = None) -> DataFrame:
    """Add the 0-based position of each row in ascending ``order``.

    With ``weight``, the position is the total weight of all earlier rows
    (a row covers positions [position, position + weight)).  Buckets are key
    ranges chosen by sampling; they are fixed once by checkpointing the
    range-partitioned rows, so the bucket totals and the numbering agree.
    """
    n_buckets = buckets or default_buckets(df.sparkSession)
    ranged = cut_lineage(df.repartitionByRange(n_buckets, *order).withColumn("_bucket", F.spark_partition_id()))
    w = F.col(weight) if weight else F.lit(1)
    return _running(ranged, [F.col(c) for c in order], w, name)


def exact_median(df: DataFrame, column: str, buckets: int | None = None) -> DataFrame:
    """One row: the exact median of non-NULL ``column`` (mean of the two middle values).

    Values are first reduced to (value, count), which map-side aggregation does
    cheaply even when one value fills a third of the table; positions are then
    computed over the distinct values only.
    """
    hist = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    placed = with_sorted_positions(hist, [column], "_start", weight="_n", buckets=buckets)
    total = hist.agg(F.sum("_n").alias("n")).first()["n"] or 0
    spark = df.sparkSession
    if total == 0:
        return spark.range(1).select(F.lit(None).cast("double").alias("median"))
    lo, hi = (total - 1) // 2, total // 2
    def covers(k: int) -> Column:
        return (F.col("_start") <= k) & (F.col("_start") + F.col("_n") > k)

    picked = placed.where(covers(lo) | covers(hi)).select(
        F.when(covers(lo), F.col(column).cast("double")).alias("a"),
        F.when(covers(hi), F.col(column).cast("double")).alias("b"))
    return picked.agg(((F.max("a") + F.max("b")) / 2).alias("median"))


def with_hash_ordinals(df: DataFrame, key: str, name: str = "ordinal", buckets: int = 64,
                       salt: str = "ordinal") -> DataFrame:
    """Number rows 0..n-1 by a fixed bijection of their unique ``key`` values.

    Bucket = hash of the key; rows are numbered by key within the bucket and
    shifted by the sizes of earlier buckets.  The numbering depends only on the
    keys, never on partitioning, so draws made against it are reproducible.
    """
    bucketed = df.withColumn("_bucket", F.pmod(hash60(salt, "bucket", F.col(key)), F.lit(buckets)))
    return _running(bucketed, [F.col(key)], F.lit(1), name)


def next_marked_time(df: DataFrame, group: str, time_us: str, marked: str, name: str = "next_us",
                     buckets: int | None = None) -> DataFrame:
    """Add the earliest ``time_us`` of a marked row in the same group that is strictly later.

    Rows are split into key ranges of (group, time), so a group holding a large
    share of the table spans many buckets.  Within a bucket a range window finds
    the next marked time; a row with none there takes the earliest marked time
    of a later bucket of its group, from a table with one row per (bucket, group).
    """
    n_buckets = buckets or default_buckets(df.sparkSession)
    ranged = cut_lineage(df.repartitionByRange(n_buckets, group, time_us)
                         .withColumn("_bucket", F.spark_partition_id()))
    mark_time = F.when(F.col(marked), F.col(time_us))
    # Later rows come first, so that the frame only grows and each row is added once.
    later = (Window.partitionBy("_bucket", group).orderBy(-F.col(time_us))
             .rangeBetween(Window.unboundedPreceding, -1))
    local = ranged.withColumn("_local", F.min(mark_time).over(later))
    firsts = ranged.groupBy("_bucket", group).agg(F.min(mark_time).alias("_first"))
    following = Window.partitionBy(group).orderBy(F.desc("_bucket")).rowsBetween(Window.unboundedPreceding, -1)
    carry = firsts.withColumn("_carry", F.min("_first").over(following)).drop("_first")
    return (local.join(carry, ["_bucket", group], "left")
            .withColumn(name, F.coalesce("_local", "_carry"))
            .drop("_bucket", "_local", "_carry"))
