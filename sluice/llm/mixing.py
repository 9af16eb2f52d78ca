"""Mixing sources to target weights with hash-threshold histograms.

Each document has a fixed hash. A source takes whole passes over its documents
and, for the rest of its target, the documents whose hash lies below a
threshold. The threshold comes from sums of words by hash bucket: the bucket
in which the budget runs out is the only one that is divided further. Nothing
is sorted, and a larger budget keeps what a smaller one took. Only the last document of a source, which
brings it nearest to its target, may be another one then.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm.common import WORD, documents, staged

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
# Histograms divide a bucket by 2**LEVEL_BITS, LEVELS times.
LEVEL_BITS = 11
LEVELS = 3
# The document at a threshold may be longer than what is left; a further round fills that with shorter ones.
ROUNDS = 3


def source_targets(totals: DataFrame, budget: float = 1.0, weights: Sequence[float] = WEIGHTS,
                   max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Add ``target`` to one row per source (source, source_size).

    Sources in code-point order, NULL last, take the weights in turn and share
    ``budget`` times all words. A target stops at ``max_repeats`` times its source's
    size, and the excess is shared by weight among the others until none is above.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                        (F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1).cast("int"))
    cap = F.col("source_size") * F.lit(float(max_repeats))
    filled = Window.orderBy("fill", F.col("source").asc_nulls_last())
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    rest = filled.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    every = Window.partitionBy()
    # A source is full once the shared level per unit of weight reaches its cap. Sources fill in this order.
    levels = (totals.withColumn("weight", turn).withColumn("cap", cap)
              .withColumn("fill", F.col("cap") / F.col("weight"))
              .withColumn("level", (F.sum("source_size").over(every) * F.lit(float(budget))
                                    - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
                          / F.sum("weight").over(rest)))
    # The level rises while sources fill up and falls after the first that doesn't, so its maximum is the final one.
    level = F.max("level").over(every)
    return levels.withColumn("target", F.least("cap", level * F.col("weight"))).select(
        "source", "source_size", "target")


def _words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _leading(levels: int) -> Column:
    """The first bits of a document's hash, as a number: its bucket after ``levels`` divisions."""
    return F.shiftrightunsigned("hash", 64 - LEVEL_BITS * levels) if levels else F.lit(0).cast("long")


def _refined(candidates: DataFrame, sources: DataFrame, prefix: str, level: int) -> DataFrame:
    """``sources`` with ``prefix`` moved to the part of its bucket in which ``left`` runs out.

    What lies before that part is taken, and ``left`` falls by its words.
    """
    sums = (candidates.where(_leading(level) == F.col(prefix))
            .groupBy("of", "left", (_leading(level + 1) - F.col(prefix) * (1 << LEVEL_BITS)).alias("part"))
            .agg(F.sum("size").alias("words")))
    upto = Window.partitionBy("of").orderBy("part")
    full = F.col("upto") <= F.col("left")
    ends = (sums.withColumn("upto", F.sum("words").over(upto)).groupBy(F.col("of").alias("source"))
            .agg(F.max(F.when(full, F.col("upto"))).alias("spent"), F.min(F.when(~full, F.col("part"))).alias("part")))
    # No part in which the budget runs out: all of the bucket is taken, if there is any.
    part = F.when(F.col("found"), F.coalesce("part", F.lit(1 << LEVEL_BITS))).otherwise(0)
    return (sources.join(ends.withColumn("found", F.lit(True)), F.col("source").eqNullSafe(F.col("of")), "left")
            .withColumn("left", F.col("left") - F.coalesce("spent", F.lit(0)))
            .withColumn(prefix, F.col(prefix) * (1 << LEVEL_BITS) + part)
            .select(*sources.columns))


def mix_sources(docs: DataFrame, budget: float = 1.0, weights: Sequence[float] = WEIGHTS,
                max_repeats: float = MAX_REPEATS) -> DataFrame:
    """How often the mix repeats each row of ``docs`` (doc_id, text, source).

    Returns doc_id, source, size (words), source_size, target, repeats and taken
    (``size * repeats``). A NULL or empty text has size 0. Rows that repeat a
    doc_id and size are taken alike. Reruns agree.
    """
    rows = staged(docs.select(
        "doc_id", "source", _words(F.col("text")).alias("size"))
        .withColumn("hash", F.xxhash64("doc_id", "size", F.lit("mix"))), "mixing")
    totals = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    sources = staged(source_targets(totals, budget, weights, max_repeats)
                     .withColumn("passes", passes)
                     .withColumn("left", F.col("target") - F.col("passes") * F.col("source_size"))
                     .withColumnRenamed("source", "of"), "mixing-sources")
    same = F.col("source").eqNullSafe(F.col("of"))
    taken = F.lit(False)
    for turn in range(ROUNDS):
        limit, prefix = f"limit{turn}", f"prefix{turn}"
        sources = sources.withColumn(limit, F.col("left")).withColumn(prefix, F.lit(0).cast("long"))
        fits = ~taken & (F.col("size") <= F.col(limit))
        for level in range(LEVELS):
            sources = staged(_refined(rows.join(sources, same).where(fits), sources, prefix, level),
                             f"mixing-{turn}-{level}")
        taken = taken | ((F.col("size") <= F.col(limit)) & (_leading(LEVELS) < F.col(prefix)))
    # What is left may still be nearer to one more document than to nothing, above all in a source with few documents.
    miss = F.abs(F.col("size") - F.col("left"))
    last = (rows.join(sources, same).where(~taken & (F.col("size") > 0) & (miss < F.col("left")))
            .groupBy("of").agg(F.min_by("hash", F.struct(miss, "hash")).alias("last")))
    sources = staged(sources.join(last.withColumnRenamed("of", "source"), F.col("source").eqNullSafe(F.col("of")), "left")
                     .drop("source"), "mixing-last")
    taken = taken | F.coalesce(F.col("hash") == F.col("last"), F.lit(False))
    # Only texts without words can come up for one more than the limit, in a source that stands at it.
    repeats = F.least(F.col("passes") + taken.cast("long"), F.lit(math.ceil(max_repeats)))
    return (rows.join(sources, same).withColumn("repeats", repeats)
            .select("doc_id", "source", "size", "source_size", "target", "repeats",
                    (F.col("size") * F.col("repeats")).alias("taken")))


def repeated(docs: DataFrame) -> DataFrame:
    """Each row of ``docs``, with all its columns, as often as the mix takes it."""
    times = (mix_sources(docs).where("repeats > 0").groupBy("doc_id", "source", "size").agg(F.max("repeats").alias("repeats"))
             .withColumnsRenamed({"doc_id": "id", "source": "of"}))
    rows = docs.select(F.struct("*").alias("row"), _words(F.col("text")).alias("words"))
    same = (F.col("row.doc_id").eqNullSafe(F.col("id")) & F.col("row.source").eqNullSafe(F.col("of"))
            & (F.col("words") == F.col("size")))
    return (rows.join(times, same).withColumn("turn", F.explode(F.sequence(F.lit(1).cast("long"), "repeats")))
            .select("row.*"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """A mix of all documents with as many words as the corpus has."""
    return mix_sources(documents(spark, data_dir)).select("doc_id", "size", "source_size", "target", "taken")
