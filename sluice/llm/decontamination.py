"""Finding benchmark items in documents, in DataFrame operations alone.

A document's windows have the size of an item. Windows that share a five-word shingle with some
item get a 64-bit SimHash fingerprint of their shingles. Fingerprints are cut into blocks, and an
index of the items' blocks holds every value that differs in at most BLOCK_RADIUS bits, so it finds all
fingerprints within RADIUS. The exact similarity of the weighted shingles decides.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.common import SIMILARITY, WORD, WORDS_SHINGLE, documents, staged

BLOCKS, BLOCK_BITS, BLOCK_RADIUS = 8, 8, 2
# With at most this many different bits, some block differs in at most BLOCK_RADIUS.
RADIUS = BLOCKS * (BLOCK_RADIUS + 1) - 1


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once for each row, however often ``use`` mentions it."""
    return F.get(F.transform(F.array(value), use), 0)


def _shingles(texts: DataFrame, key: str) -> DataFrame:
    """``key`` and the hashes of all shingles of each text in their order. Shorter texts have none."""
    def hashes(words: Column) -> Column:
        starts = F.slice(words, 1, F.greatest(F.lit(0), F.size(words) - (WORDS_SHINGLE - 1)))
        return F.transform(starts, lambda word, i: F.xxhash64(word, *[F.get(words, i + k) for k in range(1, WORDS_SHINGLE)]))

    words = F.regexp_extract_all(F.lower(F.coalesce("text", F.lit(""))), F.lit(WORD), F.lit(0))
    return texts.select(key, _let(words, hashes).alias("shingles"))


def simhash(shingles: Column) -> Column:
    """The bits that more than half of the hashes have.

    Each sum counts several bits at once: four of them, or two where a count could outgrow its 16 places.
    """
    def counted(width: int) -> Column:
        lanes = F.lit(sum(1 << i for i in range(0, 64, width)))

        def lane_sums(hashes: Column, j: int) -> Column:
            return F.aggregate(hashes, F.lit(0).cast("long"),
                               lambda total, h: total + F.shiftrightunsigned(h, j).bitwiseAND(lanes))

        def majority(sums: Column) -> Column:
            def bit(b: int) -> Column:
                count = F.shiftrightunsigned(F.get(sums, b % width), width * (b // width)).bitwiseAND(F.lit((1 << width) - 1))
                return F.when(2 * count > F.get(sums, width), F.lit(1 << b if b < 63 else -1 << 63)).otherwise(F.lit(0)).cast("long")

            return reduce(lambda x, y: x.bitwiseOR(y), [bit(b) for b in range(64)])

        return _let(_let(shingles, lambda h: F.array(*[lane_sums(h, j) for j in range(width)], F.size(h).cast("long"))), majority)

    return F.when(F.size(shingles) < 1 << 15, counted(16)).otherwise(counted(32))


def _repeated(shingles: Column) -> Column:
    """The shingles that occur more than once."""
    return _let(F.sort_array(shingles), lambda s: F.array_distinct(F.filter(s, lambda x, i: x == F.get(s, i - 1))))


def find_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Items (item_id, text) that stand in ``docs`` (doc_id, text), changed by at most a quarter.

    Returns doc_id, item_id, first_word (where the most similar window starts) and similarity: the shared weight of the
    shingles over their total weight, each weighing as often as it occurs. Case is ignored. Texts of fewer
    than five words match nothing, and neither do rows with a NULL id. Rows that repeat an id give one result.
    """
    blocks = F.explode(F.sequence(F.lit(0), F.lit(BLOCKS - 1))).alias("block")
    value = F.expr(f"shiftrightunsigned(fingerprint, block * {BLOCK_BITS}) & {(1 << BLOCK_BITS) - 1}")
    known = staged(_shingles(items.where("item_id IS NOT NULL"), "item_id"), "items").where(F.size("shingles") > 0)
    known = staged(known.select("*", simhash(F.col("shingles")).alias("fingerprint"), F.size("shingles").alias("size")),
                   "item-fingerprints")
    places = staged(known.select("size", F.posexplode("shingles").alias("at", "shingle")).distinct(), "item-shingles")
    texts = docs.where("doc_id IS NOT NULL").select("doc_id", "text")
    found = (_shingles(texts, "doc_id").select("doc_id", F.posexplode("shingles").alias("place", "shingle"))
             .join(places, "shingle").select("doc_id", "size", (F.col("place") - F.col("at")).alias("first_word")))
    starts = staged(found.distinct().groupBy("doc_id", "size").agg(F.collect_set("first_word").alias("starts")), "windows")
    near = texts.join(starts.select("doc_id").distinct(), "doc_id", "left_semi")
    last = F.greatest(F.lit(0), F.size("shingles") - F.col("size"))
    windows = (staged(_shingles(near, "doc_id"), "near-shingles").join(starts, "doc_id")
               .select("doc_id", "size", "shingles", F.explode(F.array_distinct(F.transform(
                   "starts", lambda s: F.least(F.greatest(s, F.lit(0)), last)))).alias("first_word"))
               .select("doc_id", "size", "first_word", F.slice("shingles", F.col("first_word") + 1, F.col("size")).alias("own"))
               .withColumn("fingerprint", simhash(F.col("own"))))
    windows = staged(windows, "fingerprints")
    masks = F.explode(F.filter(F.sequence(F.lit(0), F.lit((1 << BLOCK_BITS) - 1)),
                               lambda m: F.bit_count(m) <= BLOCK_RADIUS)).alias("mask")
    index = (known.select("item_id", "size", "fingerprint", blocks).withColumn("value", value)
             .select("item_id", "size", F.col("fingerprint").alias("wanted"), "block", "value", masks)
             .withColumn("value", F.col("value").bitwiseXOR(F.col("mask"))).drop("mask"))
    pairs = (windows.select("doc_id", "size", "first_word", "fingerprint", blocks).withColumn("value", value)
             .join(index, ["size", "block", "value"])
             .where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("wanted"))) <= RADIUS)
             .select("doc_id", "size", "first_word", "item_id").distinct())
    both = (pairs.join(windows.drop("fingerprint"), ["doc_id", "size", "first_word"])
            .join(known.select("item_id", "shingles"), "item_id"))
    times = lambda shingles, s: F.size(F.filter(shingles, lambda x: x == s))
    # Each common shingle counts once, and only those that both repeat can count more often.
    shared = F.size(F.array_intersect("own", "shingles")) + F.aggregate(
        F.array_intersect(_repeated(F.col("own")), _repeated(F.col("shingles"))), F.lit(0),
        lambda total, s: total + F.least(times("own", s), times("shingles", s)) - 1)
    return (both.withColumn("shared", shared)
            .withColumn("similarity", F.col("shared") / (F.size("own") + F.size("shingles") - F.col("shared")))
            .where(F.col("similarity") >= SIMILARITY).groupBy("doc_id", "item_id")
            .agg(F.max(F.struct("similarity", (-F.col("first_word")).alias("place"))).alias("best"))
            .select("doc_id", "item_id", (-F.col("best.place")).alias("first_word"), "best.similarity"))


def document_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark items in all documents."""
    return find_items(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
