"""Groups of nodes that are connected directly or over others, for links of any number and chains of any length."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.session import stage


def groups_by_shared(members: DataFrame, node: str, shared: str) -> DataFrame:
    """(node, component) for every node that shares a value of ``shared`` with another one.

    Each node is linked to the least node with the same value, not to all of them, so a value that a million nodes
    have gives a million links. Values of one node only are dropped before any row is joined.
    """
    hubs = (members.groupBy(shared).agg(F.min(node).alias("low"), F.max(node).alias("high"))
            .where("low < high").select(shared, "low"))
    return connected_components(members.select(shared, F.col(node).alias("high")).join(hubs, shared).select("high", "low"))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (two columns): the least node that it is connected to.

    In each turn every node joins its least neighbour, the trees that this makes shrink to their roots, and only links
    between different roots stay. Tables between turns are written to the shared work folder, so that a turn never
    repeats earlier ones. Links with a NULL end are ignored.
    """
    a, b = links.columns
    links = stage(_ordered(links.select(F.col(a).alias("high"), F.col(b).alias("low"))), "links")
    component = None
    while not links.isEmpty():
        roots = _roots(links.groupBy("high").agg(F.min("low").alias("root")).withColumnRenamed("high", "node"))
        if component is None:
            component = roots.withColumnRenamed("root", "component")
        else:
            moved = component.join(roots.select(F.col("node").alias("component"), "root"), "component", "left")
            component = stage(moved.select("node", F.coalesce("root", "component").alias("component")).unionByName(
                roots.withColumnRenamed("root", "component")), "components")
        for end in ("high", "low"):
            links = (links.join(roots.withColumnRenamed("node", end), end, "left")
                     .withColumn(end, F.coalesce("root", end)).drop("root"))
        links = stage(_ordered(links), "links")
    if component is None:
        return links.select(F.col("high").alias("node"), F.col("low").alias("component"))
    own = component.select(F.col("component").alias("node"), "component").distinct()
    return component.unionByName(own)


def _ordered(links: DataFrame) -> DataFrame:
    """Each link between two different nodes once, from the greater to the lesser one."""
    return links.where("high <> low").select(F.greatest("high", "low").alias("high"), F.least("high", "low").alias("low")).distinct()


def _roots(parents: DataFrame) -> DataFrame:
    """(node, root): where the way from each node over its parents ends. Every turn doubles the steps taken."""
    while True:
        above = parents.select(F.col("node").alias("root"), F.col("root").alias("next"))
        parents = stage(parents.select("node", "root").join(above, "root", "left")
                        .select("node", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if parents.where("moved").isEmpty():
            return parents.select("node", "root")
