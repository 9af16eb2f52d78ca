"""Near-duplicate groups by one-permutation MinHash.

One hash of each five-word shingle serves all bins: its first bits choose the bin, and
the smallest value in a bin is kept. Empty bins copy a full one that a hash sequence of their own chooses
(optimal densification). Bands of bins name buckets. Two bits of every bin make a sketch that goes into the buckets
with each document. In a bucket, documents with similar sketches are joined by stars: a centre gets one edge to each
group around it that it isn't joined with yet. So a bucket yields fewer candidate pairs than it has documents, and
documents that share no more than a common passage yield none. Whole shingle sets confirm the candidates, and only
confirmed links merge groups.

A star leaves out pairs that matter if its own edges fail. So the documents with any candidate are then joined exactly: similar
sets share one of their rarest shingles, and each such pair is tested unless its documents are in one group by then.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.common import (SIMILARITY, WORDS_SHINGLE, documents, lower_ascii, mix, parallelism, range_hashes, staged,
                               text_blocks, word_bounds)
from sluice.llm.components import components
from sluice.session import ship_package

BANDS, ROWS = 32, 4
BINS = BANDS * ROWS
SKETCH_BYTES = BINS // 4
# Documents of a bucket that are compared at a time. Larger buckets are cut in the order of their sketches.
TOGETHER = 512
# Counters of the table that tells rare shingles from common ones. Shingles may share one; that costs time, not links.
COUNTER_BITS = 18
PERCENT = round(100 * SIMILARITY)
_BIN = np.arange(BINS, dtype=np.uint64)


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The sorted distinct hashes of each document's shingles; fewer words than a shingle are one, none are none."""
    starts, ends, firsts = word_bounds(data, offsets)
    words = range_hashes(lower_ascii(data), starts, ends)
    shingles = words.copy()
    for i in range(1, WORDS_SHINGLE):
        shingles[:len(words) - i] = shingles[:len(words) - i] * np.uint64(0x9E3779B97F4A7C15) + words[i:]
    shingles = mix(shingles)
    out = []
    for first, end in zip(firsts[:-1].tolist(), firsts[1:].tolist()):
        if 0 < end - first < WORDS_SHINGLE:
            total = np.uint64(end - first)
            for word in words[first:end]:
                total = np.uint64((int(total) * 0x9E3779B97F4A7C15 + int(word)) % (1 << 64))
            out.append(mix(np.array([total])))
        else:
            out.append(np.unique(shingles[first:max(first, end - WORDS_SHINGLE + 1)]))
    return out


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest hash of each of the BINS bins of a set of sorted shingle hashes."""
    shift = np.uint64(64 - BINS.bit_length() + 1)
    first = np.searchsorted(shingles, _BIN << shift)
    least = shingles[np.minimum(first, len(shingles) - 1)]
    full = (first < len(shingles)) & (least >> shift == _BIN)
    source, empty, attempt = np.arange(BINS), np.flatnonzero(~full), 0
    while len(empty):
        attempt += 1
        source[empty] = (mix(_BIN[empty] + np.uint64(BINS * attempt)) % np.uint64(BINS)).astype(np.int64)
        empty = empty[~full[source[empty]]]
    return least[source]


def bucket_hashes(signatures: np.ndarray) -> np.ndarray:
    """The BANDS buckets of each signature."""
    bands = signatures.reshape(-1, BANDS, ROWS)
    bucket = np.tile(np.arange(BANDS, dtype=np.uint64), (len(bands), 1))
    for i in range(ROWS):
        bucket = mix(bucket + bands[:, :, i])
    return bucket.view(np.int64)


def sketches(signatures: np.ndarray) -> np.ndarray:
    """Two bits of every bin of each signature, four bins a byte."""
    bits = (mix(signatures) & np.uint64(3)).astype(np.uint8).reshape(-1, SKETCH_BYTES, 4)
    return bits[:, :, 0] | bits[:, :, 1] << 2 | bits[:, :, 2] << 4 | bits[:, :, 3] << 6


def set_id(shingles: np.ndarray) -> int | None:
    """A number that stands for a set of shingle hashes; None for an empty one."""
    return int(mix(np.array([shingles.sum() + np.uint64(len(shingles))]))[0].view(np.int64)) if len(shingles) else None


def _described(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, an id of the shingle set, the buckets and the sketch, for each row."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_blocks(batch):
                sets = shingle_sets(data, offsets)
                signatures = np.array([signature(s) if len(s) else _BIN for s in sets])
                yield pa.record_batch([batch.column("doc_id").slice(first, last - first),
                                       pa.array([len(s) for s in sets], pa.int64()), pa.array([set_id(s) for s in sets], pa.int64()),
                                       pa.array(list(bucket_hashes(signatures)), pa.list_(pa.int64())),
                                       pa.array([s.tobytes() for s in sketches(signatures)], pa.binary())],
                                      names=["doc_id", "n_shingles", "same", "buckets", "sketch"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        describe, "doc_id long, n_shingles long, same long, buckets array<long>, sketch binary")


def likenesses(sketch: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Estimated similarities between all rows of ``sketch`` (eight bytes a number); 0 where a link is out of the question.

    That is where the set sizes differ too much, or the estimate lies four standard deviations below SIMILARITY.
    """
    differ = sketch[:, None] ^ sketch[None]
    differ = np.bitwise_count((differ | differ >> np.uint64(1)) & np.uint64(0x5555555555555555)).sum(2, dtype=np.int64)
    like = 1 - differ / (0.75 * BINS)
    small, large = np.minimum(size[:, None], size), np.maximum(size[:, None], size)
    filled = BINS * -np.expm1(-small / BINS)
    least = SIMILARITY - 4 * np.sqrt((SIMILARITY + 1 / 3) * (1 - SIMILARITY) / filled)
    return np.where((like >= least) & (small >= SIMILARITY * large), np.maximum(like, 1e-3), 0)


def stars(like: np.ndarray) -> list[tuple[int, int]]:
    """Edges that join what ``like`` connects, the most similar first and around those with many neighbours."""
    group, edges = np.arange(len(like)), []
    for level in (0.9, 0.8, 0.7, 1e-3):
        close = like >= level
        for centre in np.argsort(-close.sum(1), kind="stable"):
            around = np.flatnonzero(close[centre] & (group != group[centre]))
            if len(around):
                around = around[np.argsort(-like[centre, around], kind="stable")]
                others, first = np.unique(group[around], return_index=True)
                edges += [(centre, other) for other in around[first]]
                group[np.isin(group, others)] = group[centre]
        if (group == group[0]).all():
            break
    return edges


def _shared_buckets(nodes: DataFrame) -> DataFrame:
    """(node, bucket) for the buckets that several nodes have. Of the others, a few remain: those at the edges of a batch.

    Rows are dealt in ranges of the bucket and the node, so that many tasks share a large bucket.
    """
    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bucket = batch.column("bucket").to_numpy()
            kept, equal = np.ones(len(bucket), bool), bucket[1:] == bucket[:-1]
            kept[1:-1] = equal[:-1] | equal[1:]
            yield batch.filter(pa.array(kept))

    rows = nodes.select("node", F.explode("buckets").alias("bucket"))
    return staged(rows.repartitionByRange("bucket", "node").sortWithinPartitions("bucket")
                  .mapInArrow(shared, "node long, bucket long"), "minhash-buckets")


def _candidates(nodes: DataFrame) -> DataFrame:
    """Pairs (a, b) of nodes that may be similar, with their estimated likeness.

    Most buckets have one node only and are dropped first, so that few sketches are sent. Rows are dealt in ranges of the
    bucket and a part of the sketch, so that many tasks share a large bucket and similar documents still meet. Of a bucket
    that isn't compared as a whole, each node also comes as a pair with itself.
    """
    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest, before = None, None
        for batch in chain(batches, [None]):
            parts = [b for b in (rest, batch) if b is not None and len(b)]
            if not parts:
                continue
            rows = pa.Table.from_batches(parts).combine_chunks().to_batches()[0]
            bucket, node, size = (rows.column(c).to_numpy() for c in ("bucket", "node", "size"))
            sketch = np.frombuffer(b"".join(rows.column("sketch").to_pylist()), np.uint64).reshape(len(rows), -1)
            edges = np.concatenate([[0], np.flatnonzero(bucket[1:] != bucket[:-1]) + 1, [len(rows)]])
            rest = None
            if batch is not None and len(rows) - edges[-2] < TOGETHER:
                rest, edges = rows.slice(edges[-2]), edges[:-1]
            if len(edges) == 1:
                continue
            cut = np.diff(edges) > TOGETHER
            cut[0] |= before is None or before == bucket[0]
            cut[-1] |= rest is None
            before = bucket[edges[-1] - 1]
            found = [(n, n, 0.0) for k in np.flatnonzero(cut) for n in node[edges[k]:edges[k + 1]]]
            for k in np.flatnonzero(np.diff(edges) > 1):
                for first in range(edges[k], edges[k + 1], TOGETHER):
                    part = slice(first, min(first + TOGETHER, edges[k + 1]))
                    like = likenesses(sketch[part], size[part])
                    np.fill_diagonal(like, 0)
                    found += [(node[first + x], node[first + y], like[x, y]) for x, y in stars(like)]
            if found:
                a, b, like = zip(*found)
                yield pa.record_batch([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b)), pa.array(like, pa.float64())],
                                      names=["a", "b", "likeness"])

    place = F.expr(f"substring(sketch, cast(pmod(bucket, {SKETCH_BYTES - 8}) as int) + 1, 8)")
    rows = _shared_buckets(nodes).join(nodes.select("node", "size", "sketch"), "node").withColumn("place", place)
    # Comparing takes far longer than the size of the rows suggests, so their partitions aren't merged by size.
    return (rows.repartitionByRange(parallelism(nodes.sparkSession), "bucket", "place")
            .sortWithinPartitions("bucket", "place", "node").drop("place")
            .mapInArrow(pairs, "a long, b long, likeness double").groupBy("a", "b").agg(F.max("likeness").alias("likeness")))


def _node_texts(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """``node`` and a text of it, for each of ``nodes`` (node, doc_id)."""
    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [set_id(s) for _, _, data, offsets in text_blocks(batch) for s in shingle_sets(data, offsets)]
            yield pa.record_batch([pa.array(ids, pa.int64()), batch.column("text")], names=["node", "text"])

    # A doc_id may stand on several rows with other texts.
    rows = docs.select(F.col("doc_id").cast("long"), "text").join(nodes.select("doc_id"), "doc_id", "left_semi")
    return rows.dropDuplicates(["doc_id", "text"]).select("text").mapInArrow(named, "node long, text string")


def _confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of ``pairs`` (a, b) whose whole shingle sets are similar enough."""
    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [[s for _, _, data, offsets in text_blocks(batch, column) for s in shingle_sets(data, offsets)]
                    for column in ("x", "y")]
            kept = []
            for x, y in zip(*sets):
                both = np.concatenate([x, y])
                both.sort(kind="stable")
                common = int((both[1:] == both[:-1]).sum())
                kept.append(100 * common >= PERCENT * (len(both) - common))
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    return staged(pairs.join(texts.select(F.col("node").alias("b"), F.col("text").alias("y")), "b")
                  .join(texts.select(F.col("node").alias("a"), F.col("text").alias("x")), "a")
                  .select("a", "b", "x", "y").mapInArrow(similar, "a long, b long"), "minhash-links")


def _linked(pairs: DataFrame, texts: DataFrame, group: DataFrame, portion: int) -> DataFrame:
    """``group`` after all links among ``pairs`` (a, b).

    Pairs are tested in portions, each four times as large as the one before. Pairs inside one group need no test any more.
    """
    turn = 0
    while True:
        for end in ("a", "b"):
            pairs = (pairs.join(group.select(F.col("node").alias(end), F.col("component").alias(f"{end}_in")), end, "left")
                     .withColumn(f"{end}_in", F.coalesce(f"{end}_in", end)))
        pairs = staged(pairs.where("a_in <> b_in").select("a", "b"), "minhash-pairs")
        left = pairs.count()
        if not left:
            return group
        share = min(1.0, portion * 4.0 ** turn / left)
        chosen = F.pmod(F.xxhash64("a", "b", F.lit(turn)), F.lit(1 << 20)) < F.lit(int(share * (1 << 20)) + 1)
        group = components(_confirmed(pairs.where(chosen), texts), group)
        if share == 1:
            return group
        pairs, turn = pairs.where(~chosen), turn + 1


def _rarity(texts: DataFrame) -> np.ndarray:
    """For each counter of shingles, how common they are: the logarithm of their number in quarters."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNTER_BITS, np.int64)
        for batch in batches:
            for _first, _last, data, offsets in text_blocks(batch):
                places = np.concatenate(shingle_sets(data, offsets)) >> np.uint64(64 - COUNTER_BITS)
                total += np.bincount(places.astype(np.int64), minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], names=["counter", "n"])

    counted = texts.select("text").mapInArrow(count, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    levels = np.zeros(1 << COUNTER_BITS, np.uint8)
    levels[counted["counter"].to_numpy()] = 4 * np.log2(counted["n"].to_numpy())
    return levels


def _rare_shingles(texts: DataFrame, levels: np.ndarray) -> DataFrame:
    """The rarest shingles of each text: enough of them that each similar set has one of them among its own.

    ``onwards`` is the number of shingles of the set from this one on. Of two similar sets, the smaller one has a
    common shingle among those that are ``first``.
    """
    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, done = batch.column("node").to_numpy(), 0
            for _first, _last, data, offsets in text_blocks(batch):
                sets = shingle_sets(data, offsets)
                size = np.array([len(s) for s in sets])
                taken = size - -(-PERCENT * size // 100) + 1
                first = size - -(-2 * PERCENT * size // (100 + PERCENT)) + 1
                ordered = []
                for s, n in zip(sets, taken.tolist()):
                    level = levels[(s >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)]
                    ordered.append(s[np.argsort(level, kind="stable")[:n]])
                place = np.arange(taken.sum()) - np.repeat(np.cumsum(taken) - taken, taken)
                yield pa.record_batch(
                    [pa.array(np.concatenate(ordered).view(np.int64)), pa.array(np.repeat(nodes[done:done + len(sets)], taken)),
                     pa.array(np.repeat(size, taken)), pa.array(np.repeat(size, taken) - place),
                     pa.array(place < np.repeat(first, taken))], names=["shingle", "node", "size", "onwards", "first"])
                done += len(sets)

    return texts.select("node", "text").mapInArrow(rarest, "shingle long, node long, size long, onwards long, first boolean")


def _remaining(texts: DataFrame, group: DataFrame) -> DataFrame:
    """All pairs (a, b) of ``texts`` from two groups that may be similar, judged by their rarest common shingle.

    Of the groups that share a shingle, the one with the most documents is only held against the others, so a
    shingle of a large group costs no more than there are documents outside it.
    """
    inside = texts.select("node").distinct().join(group, "node", "left").withColumn("component", F.coalesce("component", "node"))
    weights = inside.groupBy("component").agg(F.count("*").alias("weight"))
    inside = staged(inside.join(weights, "component"), "minhash-groups")
    rows = staged(_rare_shingles(texts, _rarity(texts)).join(inside, "node"), "minhash-shingles")
    shared = (rows.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                          F.max(F.struct("weight", "component")).alias("main"))
              .where("low <> high").select("shingle", F.col("main.component").alias("main")))
    rows = staged(rows.join(shared, "shingle").drop("weight"), "minhash-shared")
    met = rows.where("component <> main").alias("x").join(rows.alias("y"), F.expr(f"""
        x.shingle = y.shingle AND x.component <> y.component AND (y.component = y.main OR x.node < y.node)
        AND {100 + PERCENT} * least(x.onwards, y.onwards) >= {PERCENT} * (x.size + y.size)
        AND (x.size <= y.size AND x.first OR y.size <= x.size AND y.first)"""))
    return met.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()


def near_duplicates(docs: DataFrame) -> DataFrame:
    """The group of near-duplicates of each row of ``docs`` (doc_id, text).

    Two documents are linked when their shingle sets have a Jaccard similarity of SIMILARITY or more.
    Returns doc_id, n_shingles and component_id, the smallest doc_id reachable over links. Documents without words are
    linked with none. Rows that repeat a doc_id are judged each by its own text; a NULL doc_id belongs to no group.
    """
    ship_package(docs.sparkSession)
    described = staged(_described(docs), "minhash")
    nodes = staged(described.where("same IS NOT NULL AND doc_id IS NOT NULL").groupBy(F.col("same").alias("node")).agg(
        F.min("doc_id").alias("doc_id"), F.min_by(F.struct("buckets", "sketch"), "doc_id").alias("s"),
        F.max("n_shingles").alias("size")).select("node", "doc_id", "size", "s.*"), "minhash-nodes")
    pairs = staged(_candidates(nodes), "minhash-candidates")
    candidates = staged(nodes.join(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "node", "left_semi")
                        .select("node", "doc_id"), "minhash-open")
    texts = staged(_node_texts(docs, candidates), "minhash-texts")
    pairs = pairs.where("a <> b")
    likeliest = pairs.groupBy("b").agg(F.max_by("a", F.struct("likeness", "a")).alias("a"))
    group, portion = components(_confirmed(likeliest, texts)), max(1, candidates.count())
    group = _linked(pairs.select("a", "b"), texts, group, portion)
    group = _linked(_remaining(texts, group), texts, group, portion)
    members = nodes.select("node", "doc_id").join(group, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = members.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = members.join(smallest, "component").select(F.col("node").alias("same"), "component_id")
    return (described.join(named, "same", "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
                    .alias("component_id")))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of each document, and whether it is the one that stays."""
    return near_duplicates(documents(spark, data_dir)).withColumn("kept", F.col("doc_id") == F.col("component_id"))
