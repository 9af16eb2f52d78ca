"""Connected components of a table of links: groups hook onto smaller ones, and only links between groups stay."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.common import staged


def _roots(parents: DataFrame) -> DataFrame:
    """The last node on the way from each ``a`` over its parent ``b``; every turn doubles the steps taken."""
    while True:
        further = parents.select(F.col("a").alias("b"), F.col("b").alias("next"))
        parents = staged(parents.select("a", "b").join(further, "b", "left")
                         .select("a", F.coalesce("next", "b").alias("b"), F.col("next").isNotNull().alias("moved")), "roots")
        if parents.where("moved").isEmpty():
            return parents.select("a", "b")


def _between(links: DataFrame, group: DataFrame | None) -> DataFrame:
    """``links`` as links from the larger to the smaller of two groups, without those inside a group."""
    if group is not None:
        for end in ("a", "b"):
            links = (links.join(group.select(F.col("node").alias(end), F.col("component").alias("to")), end, "left")
                     .withColumn(end, F.coalesce("to", end)).drop("to"))
    return staged(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")


def components(links: DataFrame, group: DataFrame | None = None) -> DataFrame:
    """``component``, the smallest node reachable, for each ``node`` of ``links`` (a, b) that isn't that node itself.

    ``group`` has the result for earlier links, which then count too.
    """
    links = _between(links, group)
    while not links.isEmpty():
        roots = _roots(links.groupBy("a").agg(F.min("b").alias("b")))
        joined = roots.select(F.col("a").alias("node"), F.col("b").alias("component"))
        if group is not None:
            moved = group.join(roots.withColumnRenamed("a", "component"), "component", "left")
            joined = joined.unionByName(moved.select("node", F.coalesce("b", "component").alias("component")))
        group = staged(joined, "components")
        links = _between(links, group)
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")) if group is None else group
