"""Top-k rows per group without sorting a whole hot group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, groups: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank", spread_by: Column | None = None, buckets: int = 32) -> DataFrame:
    """The first ``k`` rows of each group by ``order``, numbered 1..k.

    Each group is first split into ``buckets`` sub-groups (by a hash of
    ``spread_by``, default all columns) and cut to its top k there; the final
    ranking then sees at most ``buckets * k`` rows per group, so a group holding
    a third of the table is never sorted in one task.  The result is exact,
    because a group's top k are among the union of its sub-groups' top k.
    """
    spread = spread_by if spread_by is not None else F.hash(*[F.col(c) for c in df.columns])
    salted = df.withColumn("_spread", F.pmod(spread, F.lit(buckets)))
    local = Window.partitionBy(*groups, "_spread").orderBy(*order)
    trimmed = salted.withColumn("_r", F.row_number().over(local)).where(F.col("_r") <= k).drop("_r", "_spread")
    final = Window.partitionBy(*groups).orderBy(*order)
    return trimmed.withColumn(rank_col, F.row_number().over(final).cast("int")).where(F.col(rank_col) <= k)
