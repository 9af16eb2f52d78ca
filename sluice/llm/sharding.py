"""Shard assignment by a weighted hash tree.

A document's key descends a tree of regions, racks and shards. At each level
every child draws ``-ln(u) / weight`` from a hash of the key and the child's
name, and the smallest draw wins, so a child receives keys in proportion to its
weight. The draws of other children don't depend on a changed weight: keys move
only into, or out of, the subtree whose weight changed. A shard that is added
as a region of its own therefore takes rows only into itself.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm.common import documents, parallelism

# A leaf is (shard number, weight); an inner node maps child names to nodes.
Tree = Mapping[str, "Tree | tuple[int, float]"]


def even_tree(regions: int, racks: int, shards: int) -> Tree:
    """A tree of equal shards, numbered from 0 in the order of their places."""
    return {f"region{r}": {f"rack{k}": {f"shard{s}": ((r * racks + k) * shards + s, 1.0) for s in range(shards)}
                           for k in range(racks)} for r in range(regions)}


def weight(node) -> float:
    """Total weight of the shards below a node."""
    return node[1] if isinstance(node, tuple) else sum(weight(child) for child in node.values())


def tree_shard(key: Column, tree: Tree, path: str = "") -> Column:
    """The shard that ``key`` descends to. A NULL key is a key like any other."""
    if isinstance(tree, tuple):
        return F.lit(tree[0])
    children = [(f"{path}/{name}", node) for name, node in tree.items() if weight(node) > 0]
    if len(children) == 1:
        return tree_shard(key, children[0][1], children[0][0])

    def draw(name: str, node) -> Column:
        unit = (F.shiftrightunsigned(F.xxhash64(key, F.lit(name)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        return -F.log(unit) / F.lit(float(weight(node)))

    won = F.array_min(F.array(*[F.struct(draw(name, node).alias("draw"), F.lit(i).alias("child"))
                                for i, (name, node) in enumerate(children)]))["child"]
    shard = F.lit(None).cast("int")
    for i, (name, node) in enumerate(children):
        shard = F.when(won == i, tree_shard(key, node, name)).otherwise(shard)
    return shard


def assign_shards(docs: DataFrame, tree: Tree, grown: Tree | None = None) -> DataFrame:
    """Place every row of ``docs`` (doc_id, text) in a shard and number the rows of each shard.

    Returns doc_id, size (UTF-8 bytes plus 1; a NULL text has none), text_crc32,
    shard, slot (0, 1, 2, ... within the shard) and grown_shard (the shard in
    the ``grown`` tree, else NULL). Repeated rows share a shard and get slots of
    their own. Slots are numbered within hash buckets and shifted by the counts of
    earlier buckets, so no task holds a whole shard.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    buckets = max(64, parallelism(docs.sparkSession))
    placed = docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        tree_shard(F.col("doc_id"), tree).cast("int").alias("shard"),
        (tree_shard(F.col("doc_id"), grown) if grown else F.lit(None)).cast("int").alias("grown_shard"),
        F.pmod(F.xxhash64("doc_id", F.lit("slot")), F.lit(buckets)).cast("int").alias("bucket"))
    earlier = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each shard and bucket, whatever the number of documents.
    offsets = placed.groupBy("shard", "bucket").count().select(
        "shard", "bucket", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    own = Window.partitionBy("shard", "bucket").orderBy("doc_id", "text_crc32")
    return (placed.withColumn("place", F.row_number().over(own))
            .join(F.broadcast(offsets), ["shard", "bucket"])
            .select("doc_id", "size", "text_crc32", "shard",
                    (F.col("before") + F.col("place") - 1).cast("long").alias("slot"), "grown_shard"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 equal shards, and where one more shard would move them."""
    tree = even_tree(regions=2, racks=2, shards=4)
    grown = {**tree, "region2": {"rack0": {"shard0": (16, 1.0)}}}
    return assign_shards(documents(spark, data_dir), tree, grown).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
