"""Documents packed into training sequences of one length with little padding.

This is a cutting-stock problem: sequences are the stock and documents the pieces. Lengths are counted in a histogram of
at most ``capacity / GRAIN`` sizes. A linear program over patterns (how many pieces of each size share a sequence) is solved by
column generation: a knapsack over the present prices finds the pattern worth most, until none is worth more than a sequence. The
pattern counts are rounded down, and what is left over is fitted in first-fit order. Documents of each size are
numbered in Spark and take the places of that size one after another.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from sluice.llm.common import BLOCK_BYTES, documents, staged, text_blocks
from sluice.llm.tokens import Encoder
from sluice.session import ship_package

CAPACITY = 4096
END_ID = 2
# Lengths are rounded up to a multiple of this when patterns are sought, which costs half of it for each piece.
GRAIN = 8
# The program ends when its patterns need at most this share more sequences than the best ones would.
TOLERANCE = 0.005
# Rows up to which the table of piece counts is sent to all executors; a larger one is joined by a shuffle.
BROADCAST_ROWS = 500_000
_PIECES = "doc_id long, doc_tokens long, start long, tokens array<int>, size int, part int, place long"


@cache
def _encoder(tokenizer_file: str) -> Encoder:
    """One encoder per worker process, so that later tasks use the words of earlier ones."""
    return Encoder(tokenizer_file)


def pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Token ids of each document and ``end_id``, cut after every ``capacity`` ids.

    ``size`` is the length in grains, and ``place`` numbers the pieces of one size within a ``part``.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("doc_tokens", pa.int64()), ("start", pa.int64()),
                        ("tokens", pa.list_(pa.int32())), ("size", pa.int32()), ("part", pa.int32()), ("place", pa.int64())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        encoder, part = _encoder(tokenizer_file), TaskContext.get().partitionId()
        seen = np.zeros(capacity // GRAIN + 2, np.int64)
        for batch in batches:
            for first, last, data, offsets in text_blocks(batch, limit=BLOCK_BYTES):
                ids, ends = encoder.encode(data, offsets)
                ids[ends[1:] - 1] = end_id
                length = np.diff(ends)
                parts = -(-length // capacity)
                owner = np.repeat(np.arange(len(length)), parts)
                start = (np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts)) * capacity
                size = -(-np.minimum(length[owner] - start, capacity) // GRAIN)
                order = np.argsort(size, kind="stable")
                place = np.empty(len(size), np.int64)
                place[order] = np.arange(len(size)) - np.searchsorted(size[order], size[order])
                place += seen[size]
                seen += np.bincount(size, minlength=len(seen))
                cuts = np.append(ends[owner] + start, ends[-1])
                yield pa.record_batch(
                    [batch.column("doc_id").slice(first, last - first).take(pa.array(owner)), pa.array(length[owner]), pa.array(start),
                     pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(ids)), pa.array(size.astype(np.int32)),
                     pa.array(np.full(len(size), part, np.int32)), pa.array(place)], schema=schema)

    return docs.selectExpr("CAST(doc_id AS LONG) AS doc_id", "text").mapInArrow(encode, _PIECES)


def _dearest(prices: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """The pattern within ``room`` whose pieces have the highest total price (a knapsack with repeats).

    ``prices`` and the pattern have an entry for each size from 0 to ``room``; size 0 stands for a grain left free.
    """
    best, last = [0.0], [0]
    # The best value of each room so far, from the present one down.
    down = np.zeros(2 * room + 1)
    own = prices[1:]
    for c in range(1, room + 1):
        total = down[room - c + 1:room + 1] + own[:c]
        at = int(total.argmax())
        worth = float(total[at])
        keep = worth <= best[-1]
        best.append(best[-1] if keep else worth)
        last.append(0 if keep else at + 1)
        down[room - c] = best[-1]
    pattern, c = np.zeros(room + 1, np.int64), room
    while c > 0:
        pattern[last[c]] += 1
        c -= last[c] or 1
    pattern[0] = 0
    return best[room], pattern


def cutting_patterns(counts: np.ndarray, room: int, tolerance: float = TOLERANCE) -> list[tuple[int, np.ndarray]]:
    """Patterns that use up ``counts`` pieces of each size (index) exactly: how often each is used, and its pieces by size.

    Pieces of one pattern have a total size of at most ``room``. The work grows with the number of sizes, not of pieces.
    """
    sizes = np.flatnonzero(counts)
    if not len(sizes):
        return []
    wanted = counts[sizes].astype(float)
    columns = np.diag(room // sizes)
    inverse = np.diag(1 / np.diag(columns))
    prices = np.full(room + 1, -1.0)
    while True:
        prices[sizes] = inverse.sum(0)
        worth, pattern = _dearest(prices, room)
        if worth <= 1 + tolerance:
            break
        pattern = pattern[sizes]
        use, change = inverse @ wanted, inverse @ pattern
        can = change > 1e-9
        ratio = np.full(len(use), np.inf)
        ratio[can] = np.maximum(use[can], 0) / change[can]
        out = int(ratio.argmin())
        columns[:, out] = pattern
        row = inverse[out] / change[out]
        inverse -= np.outer(change, row)
        inverse[out] = row
    use = np.floor(np.maximum(inverse @ wanted, 0) + 1e-6).astype(np.int64)
    left = counts[sizes] - columns @ use
    while (left < 0).any():
        # Rounding in the inverse may have counted a pattern once too often.
        use[columns[left.argmin()].astype(bool) & (use > 0)] -= 1
        left = counts[sizes] - columns @ use
    found = [(int(n), columns[:, k]) for k, n in enumerate(use) if n]
    found += _first_fit(left, sizes, room)
    full = np.zeros((len(found), len(counts)), np.int64)
    full[:, sizes] = [p for _n, p in found]
    return [(n, p) for (n, _p), p in zip(found, full)]


def _first_fit(left: np.ndarray, sizes: np.ndarray, room: int) -> list[tuple[int, np.ndarray]]:
    """Patterns for ``left`` pieces: the largest first, each into the first sequence with room for it."""
    free, held = np.zeros(0, np.int64), np.zeros((0, len(sizes)), np.int64)
    for k in range(len(sizes) - 1, -1, -1):
        todo = int(left[k])
        for at in np.flatnonzero(free >= sizes[k]).tolist():
            n = min(todo, int(free[at] // sizes[k]))
            held[at, k] += n
            free[at] -= n * sizes[k]
            todo -= n
        each = room // int(sizes[k])
        more = np.zeros((-(-todo // each), len(sizes)), np.int64)
        more[:, k] = each
        if len(more):
            more[-1, k] = todo - each * (len(more) - 1)
        held, free = np.concatenate([held, more]), np.concatenate([free, room - more[:, k] * sizes[k]])
    return [(1, row) for row in held]


def packed(cut: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Each piece of ``cut`` (see ``pieces``) with its ``sequence_id`` and its ``offset`` there.

    ``cut`` is read more than once and must not change in between, so it should be a stored table. Only the
    histogram of sizes comes to the driver, at most ``capacity / GRAIN`` rows.
    """
    room = capacity // GRAIN
    counts = staged(cut.groupBy("size", "part").agg(F.count(F.lit(1)).alias("n")), "piece-counts")
    histogram = np.zeros(room + 1, np.int64)
    for size, n in counts.groupBy("size").agg(F.sum("n")).collect():
        histogram[size] = n
    patterns = cutting_patterns(histogram, room)
    times = np.array([n for n, _p in patterns], np.int64)
    held = np.array([p for _n, p in patterns], np.int64).reshape(-1, room + 1)
    # All pieces in a row, by size: each pattern takes a stretch of those of a size.
    size, pattern = np.nonzero(held.T)
    each, first_sequence = held[pattern, size], (np.cumsum(times) - times)[pattern]
    starts = np.cumsum(each * times[pattern]) - each * times[pattern]

    @F.arrow_udf("long")
    def sequence_of(number: pa.Array) -> pa.Array:
        number = number.to_numpy(zero_copy_only=False)
        at = np.searchsorted(starts, number, "right") - 1
        return pa.array(first_sequence[at] + (number - starts[at]) // each[at])

    before = Window.partitionBy("size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    of_size = F.element_at(F.array(*[F.lit(int(x)) for x in np.cumsum(histogram) - histogram]), F.col("size") + 1)
    offsets = counts.select("size", "part", (of_size + F.coalesce(F.sum("n").over(before), F.lit(0))).alias("_first"))
    if counts.count() <= BROADCAST_ROWS:
        offsets = F.broadcast(offsets)
    within = Window.partitionBy("sequence_id").orderBy(F.desc("_number"))
    return (cut.join(offsets, ["size", "part"]).withColumn("_number", F.col("_first") + F.col("place"))
            .withColumn("sequence_id", sequence_of("_number"))
            .withColumn("offset", F.sum(F.size("tokens")).over(within) - F.size("tokens"))
            .select("sequence_id", "offset", "doc_id", "start", "doc_tokens", "tokens"))


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """The token ids of ``docs`` (doc_id, text) dealt into sequences of at most ``capacity`` ids.

    One row for each piece: sequence_id, offset (ids before it in the sequence), doc_id, start (ids before it in the document),
    doc_tokens and tokens. A document of ``capacity`` ids or fewer stays whole; a longer one is cut into full sequences and a rest.
    A NULL or empty text has only ``end_id``. Rows with repeated or NULL ids are documents of their own, and other columns are
    ignored. An empty table gives no rows. ``tokenizer_file`` is a path on every node.
    """
    ship_package(docs.sparkSession)
    return packed(staged(pieces(docs, tokenizer_file, capacity, end_id), "pieces"), capacity)


@F.arrow_udf(LongType())
def ids_crc32(tokens: pa.Array) -> pa.Array:
    """CRC-32 of each list as little-endian unsigned 32-bit integers."""
    ends = tokens.offsets.to_numpy()
    raw = memoryview(np.ascontiguousarray(tokens.values.to_numpy(zero_copy_only=False).astype("<u4"))).cast("B")
    return pa.array([zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())], pa.int64())


def document_packing(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Pack all documents, and describe each piece: its place in its document and its sequence, and a checksum of its ids."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(documents(spark, data_dir), tokenizer_file).select(
        "doc_id", "start", F.size("tokens").cast("long").alias("length"), ids_crc32("tokens").alias("ids_crc32"), "doc_tokens",
        "sequence_id", F.col("offset").cast("long").alias("offset"))
