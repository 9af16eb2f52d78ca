"""Language-model scores by context-tree weighting over bytes.

A byte is decomposed into eight binary decisions. Each decision has a tree of
contexts, the last 0 to DEPTH bytes; every node holds a Krichevsky-Trofimov
estimate, and the weighting mixes the estimates of all depths by how well each has
coded the training text. The counts come from all training documents, and every context
that occurs is kept. Contexts are dealt in ranges, latest byte first, so nearly every one has all its longer
contexts in the same bucket; the few that reach over an edge are put together from all buckets. The documents get the
costs of the bytes they hold from the buckets.

Texts are read as lower-case words, each followed by a space or, after the last, by
a line feed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.common import documents, lower_ascii, range_hashes, staged, text_blocks, word_bounds
from sluice.llm.exchange import answers, asked, groups, in_parts, met, part_count, replies, with_answers

DEPTH = 5
# Costs travel as whole numbers of this fraction.
UNIT = 2.0 ** -24
# The key of the token that ends each document.
END = np.uint64(0)
SPACE, FEED = 0x20, 0x0A


def byte_stream(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes that the model codes, and where each document starts in them.

    DEPTH line feeds stand before each document and after the last; the first one after a document
    belongs to it.
    """
    starts, ends, firsts = word_bounds(data, offsets)
    sizes = ends - starts + 1
    stops = np.concatenate([[0], np.cumsum(sizes)])
    source = np.arange(stops[-1]) + np.repeat(starts - stops[:-1], sizes)
    stream = lower_ascii(data)[np.minimum(source, max(0, len(data) - 1))] if len(data) else np.zeros(0, np.uint8)
    stream[stops[1:] - 1] = SPACE
    counts = np.diff(firsts)
    # A document's last space gives way to the line feeds.
    last = stops[firsts[1:][counts > 0]] - 1
    stream[last] = FEED
    extra = np.where(counts > 0, DEPTH - 1, DEPTH)
    places = np.concatenate([[0], stops[firsts[1:]]])
    stream = np.insert(stream, np.repeat(places, np.concatenate([[DEPTH], extra])), FEED)
    return stream, stops[firsts] + np.concatenate([[DEPTH], DEPTH + np.cumsum(extra)])


def _coded(stream: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Places of the bytes that belong to documents: all but the DEPTH - 1 further line feeds after each."""
    own = np.ones(len(stream), bool)
    own[:DEPTH] = False
    own[(begins[1:, None] - np.arange(1, DEPTH)).reshape(-1)] = False
    return np.flatnonzero(own)


def _keys(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each coded byte of a block with the DEPTH bytes before it as a number, and where each document starts.

    The latest byte of the context is the highest, the coded byte the lowest.
    """
    stream, begins = byte_stream(data, offsets)
    at = _coded(stream, begins)
    wide = stream.astype(np.uint64)
    key = wide[DEPTH:].copy()
    for i in range(1, DEPTH + 1):
        key |= wide[DEPTH - i:len(wide) - i] << np.uint64(8 * (DEPTH + 1 - i))
    return key[at - DEPTH], np.searchsorted(at, begins)


def _summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in ascending order, with the sums of their counts."""
    joined = np.concatenate([np.zeros(0, np.uint64), *keys])
    order = np.argsort(joined)
    joined = joined[order]
    starts = groups(joined)[0]
    sums = np.concatenate([np.zeros(0, np.int64), *counts])[order]
    return joined[starts], np.add.reduceat(sums, starts) if len(starts) else sums


def context_counts(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys of a part, and how often each stands in its training documents."""
    keys: list[np.ndarray] = []
    counts: list[np.ndarray] = []
    for batch in table.to_batches():
        flags = batch.column("learned").to_numpy(zero_copy_only=False).astype(np.uint64)
        for first, last, data, offsets in text_blocks(batch):
            found, starts = _keys(data, offsets)
            # The lowest bit tells training documents from the others, so that one sort serves both.
            found = found << np.uint64(1) | np.repeat(flags[first:last], np.diff(starts))
            found, times = np.unique(found, return_counts=True)
            keys.append(found >> np.uint64(1))
            counts.append(times * (found & np.uint64(1)).astype(np.int64))
            if len(keys) == 16:
                keys, counts = ([x] for x in _summed(keys, counts))
    found, times = _summed(keys, counts)
    return found, times[:, None]


def context_edges(docs: DataFrame, buckets: int) -> np.ndarray:
    """Inner edges of ``buckets`` with about as many keys each, from the contexts of one document in 64."""
    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _first, _last, data, offsets in text_blocks(batch):
                found = np.unique(_keys(data, offsets)[0]) >> np.uint64(8)
                yield pa.record_batch([pa.array(found.astype(np.int64))], names=["context"])

    some = docs.where(F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(64)) == 0).select("text")
    edges = some.mapInArrow(contexts, "context long").agg(
        F.percentile_approx("context", [b / buckets for b in range(1, buckets)], 10_000)).first()[0] if buckets > 1 else None
    return np.unique(np.array(edges or [], np.uint64)) << np.uint64(8)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Natural logarithm of the gamma function for positive numbers."""
    shift = np.zeros_like(x)
    for i in range(6):
        shift += np.log(x + i)
    y = x + 6
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y ** 3) - shift


def _log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Logarithm of the Krichevsky-Trofimov probability of so many zeros and ones."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1.0) - np.log(np.pi)


@dataclass(frozen=True)
class Nodes:
    """Decisions after contexts of one length, in ascending order of their numbers.

    A number has the decision (1 to 255, as in a heap) above the bytes of the context, the latest byte
    first, so a number without its last byte is that of the next shorter context. ``deeper`` is the logarithm of
    what the longer contexts make of the counts.
    """

    number: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    deeper: np.ndarray

    def weighted(self) -> np.ndarray:
        """Logarithm of the even mix of the node's own estimate and that of the longer contexts."""
        return np.logaddexp(_log_kt(self.zeros, self.ones), self.deeper) - np.log(2)

    def find(self, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``number`` are among the nodes, and the places of those."""
        at = np.searchsorted(self.number, number)
        known = np.append(self.number, np.uint64(0))[at] == number
        return known, at[known]


def _levels(keys: np.ndarray, counts: np.ndarray, bit: int, shared: Nodes) -> tuple[list[Nodes], list[np.ndarray], np.ndarray]:
    """The nodes of one bit's decisions, from the longest contexts to none.

    Also the place of each node in the next level, and of each key in the first. Nodes that are ``shared``
    with other buckets add nothing to the next shorter context.
    """
    context, byte = keys >> np.uint64(8), keys & np.uint64(255)
    decision = (byte | np.uint64(256)) >> np.uint64(8 - bit)
    number = decision << np.uint64(8 * DEPTH) | context
    order = np.argsort(number, kind="stable")
    starts, group = groups(number[order])
    place = np.empty(len(keys), np.int64)
    place[order] = group
    one = (byte >> np.uint64(7 - bit) & np.uint64(1)).astype(bool)
    zeros, ones = (np.bincount(place, counts * x, len(starts)) for x in (~one, one))
    levels, up = [Nodes(number[order][starts], zeros, ones, np.zeros(len(starts)))], []
    for depth in range(DEPTH, 0, -1):
        last = levels[-1]
        # The longest contexts have only their own estimate.
        gives = _log_kt(last.zeros, last.ones) if depth == DEPTH else last.weighted()
        if depth < DEPTH:
            gives[shared.find(last.number)[0]] = 0
        number = last.number >> np.uint64(8)
        starts, group = groups(number)
        levels.append(Nodes(number[starts], *(np.add.reduceat(x, starts) for x in (last.zeros, last.ones, gives))))
        up.append(group)
    return levels, up, place


def _shared(edges: np.ndarray) -> Nodes:
    """Nodes whose contexts may stand in several buckets, still without counts."""
    contexts = [np.unique(np.append(edges >> np.uint64(8 * (DEPTH + 1 - depth)), np.uint64(0)) if depth else np.zeros(1, np.uint64))
                for depth in range(DEPTH)]
    decisions = np.arange(1, 256, dtype=np.uint64)
    number = np.concatenate([(decisions[:, None] << np.uint64(8 * depth) | c).reshape(-1) for depth, c in enumerate(contexts)])
    return Nodes(number, *np.zeros((3, len(number))))


def train(questions: DataFrame, edges: np.ndarray) -> Nodes:
    """What all buckets together know of the contexts that they share: at most DEPTH for each edge."""
    def parts_of_shared(table: pa.Table) -> pa.Table:
        shared = _shared(edges)
        keys, values, _order, _sizes = met(table)
        keys, counts = _summed([keys], [values[:, 0]])
        out = []
        for bit in range(8):
            for nodes in _levels(keys, counts, bit, shared)[0][1:]:
                own = shared.find(nodes.number)[0]
                out.append(pa.table({"number": nodes.number[own].astype(np.int64), "zeros": nodes.zeros[own],
                                     "ones": nodes.ones[own], "deeper": nodes.deeper[own]}))
        return pa.concat_tables(out)

    found = questions.groupBy("bucket").applyInArrow(
        parts_of_shared, "number long, zeros double, ones double, deeper double").toPandas()
    # Sorted by all columns, so that sums don't depend on the order of arrival.
    found = found.sort_values(["number", "zeros", "ones", "deeper"]).groupby("number").sum()
    number = found.index.to_numpy().astype(np.uint64)
    nodes = Nodes(number, *(found[c].to_numpy(copy=True) for c in ("zeros", "ones", "deeper")))
    for depth in range(DEPTH - 1, 0, -1):
        level = slice(*np.searchsorted(number, np.array([1 << 8 * depth, 1 << 8 * (depth + 1)], np.uint64)))
        own = Nodes(number[level], nodes.zeros[level], nodes.ones[level], nodes.deeper[level])
        np.add.at(nodes.deeper, np.searchsorted(number, own.number >> np.uint64(8)), own.weighted())
    return nodes


def costs(keys: np.ndarray, counts: np.ndarray, shared: Nodes) -> np.ndarray:
    """-log10 of the probability of each key's byte after its context, for the distinct keys of a bucket.

    A decision that training never met after a context is estimated by the next shorter one.
    """
    cost = np.zeros(len(keys))
    for bit in range(8):
        levels, up, place = _levels(keys, counts, bit, shared)
        spent, weight, estimate = np.zeros(1), np.ones(1), np.full(1, 0.5)
        for depth, nodes in enumerate(reversed(levels)):
            above = up[DEPTH - depth] if depth else np.zeros(len(nodes.number), np.int64)
            zeros, ones, deeper = nodes.zeros, nodes.ones, nodes.deeper
            if depth < DEPTH:
                known, at = shared.find(nodes.number)
                zeros[known], ones[known], deeper[known] = shared.zeros[at], shared.ones[at], shared.deeper[at]
            spent, weight = spent[above], weight[above]
            one = (ones + 0.5) / (zeros + ones + 1)
            estimate = np.where(zeros + ones > 0, spent + weight * one, estimate[above])
            stay = 1 / (1 + np.exp(np.clip(deeper - _log_kt(zeros, ones), -700, 700)))
            spent, weight = spent + weight * stay * one, weight * (1 - stay)
        one = np.clip(estimate, 1e-12, 1 - 1e-12)[place]
        cost -= np.log10(np.where(keys >> np.uint64(7 - bit) & np.uint64(1), one, 1 - one))
    return cost


def _places(keys: np.ndarray, wanted: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Where each of ``wanted`` stands in ``keys``, by the ``table`` of _hashed; a binary search finds the displaced ones."""
    at = table[_slots(wanted, table)]
    other = np.flatnonzero(keys[at] != wanted)
    at[other] = np.searchsorted(keys, wanted[other])
    return at


def _slots(keys: np.ndarray, table: np.ndarray) -> np.ndarray:
    return keys * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(65 - len(table).bit_length())


def _hashed(keys: np.ndarray) -> np.ndarray:
    """A table from hashes to places in ``keys``, where one key of each hash has its place."""
    table = np.zeros(1 << (8 * len(keys) + 1).bit_length(), np.int32)
    table[_slots(keys, table)] = np.arange(len(keys))
    return table


def _token_keys(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all tokens of a block, each document's last one END, and where each document starts."""
    starts, ends, firsts = word_bounds(data, offsets)
    keys = np.insert(range_hashes(lower_ascii(data), starts, ends), firsts[1:], END)
    return keys, firsts + np.arange(len(firsts))


def score_documents(docs: DataFrame, held_out: Column) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text) by a model of those that aren't ``held_out``.

    Returns doc_id, n_tokens (words and one end), n_known (tokens seen in training), train_tokens,
    base_score (log10 probability by add-one word counts) and score (by context-tree
    weighting). A NULL or empty text has only its end. Rows with a NULL doc_id are held out.
    """
    learned = ~F.coalesce(held_out, F.lit(True))

    def vocabulary(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """The distinct tokens of a part, and how often each stands in its training documents."""
        keys, counts = [np.zeros(0, np.uint64)], [np.zeros(0)]
        for batch in table.to_batches():
            flags = batch.column("learned").to_numpy(zero_copy_only=False)
            for first, last, data, offsets in text_blocks(batch):
                found, starts = _token_keys(data, offsets)
                one, place = np.unique(found, return_inverse=True)
                keys.append(one)
                counts.append(np.bincount(place, np.repeat(flags[first:last], np.diff(starts)), len(one)))
        found, place = np.unique(np.concatenate(keys), return_inverse=True)
        return found, np.bincount(place, np.concatenate(counts), len(found)).astype(np.int64)[:, None]

    def in_training(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        starts, group = groups(keys)
        return np.add.reduceat(counts[:, 0], starts)[group]

    def in_model(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        starts, group = groups(keys)
        cost = costs(keys[starts], np.add.reduceat(counts[:, 0], starts), shared.value)
        return np.rint(cost / UNIT).astype(np.int64)[group]

    count = part_count(docs)
    parts = in_parts(docs, count, learned.alias("learned"))
    edges = context_edges(docs, count)
    questions = staged(asked(parts, context_counts, edges), "contexts")
    shared = docs.sparkSession.sparkContext.broadcast(train(questions, edges))
    # Buckets of contexts are numbered after those of words, so that a part reads the answers about words first.
    model = replies(questions, in_model).withColumn("bucket", F.col("bucket") + F.lit(1 << 30))
    said = staged(answers(parts, vocabulary, in_training, count), "vocabulary")
    size = said.agg(F.coalesce(F.sum("total"), F.lit(0)).alias("tokens"),
                    F.coalesce(F.sum("distinct"), F.lit(0)).alias("words")).first()
    unseen = float(np.log10(size["tokens"] + size["words"] + 1))

    def score(table: pa.Table, both: np.ndarray) -> pa.Table:
        keys, out = vocabulary(table)[0], []
        counts, cost = both[:len(keys)], both[len(keys):] * UNIT
        contexts = context_counts(table)[0]
        hashed = _hashed(contexts)
        for batch in table.to_batches():
            for first, last, data, offsets in text_blocks(batch):
                found, starts = _token_keys(data, offsets)
                times = counts[np.searchsorted(keys, found)]
                tokens = np.diff(starts)
                coded, begins = _keys(data, offsets)
                total = np.concatenate([[0.0], np.cumsum(cost[_places(contexts, coded, hashed)])])
                out.append(pa.record_batch({
                    "doc_id": batch.column("doc_id").slice(first, last - first), "n_tokens": tokens,
                    "n_known": np.add.reduceat((times > 0).astype(np.int64), starts[:-1]),
                    "base_score": np.add.reduceat(np.log10(times + 1.0), starts[:-1]) - tokens * unseen,
                    "score": -np.diff(total[begins])}))
        return pa.Table.from_batches(out)

    return with_answers(parts, said.unionByName(model), score,
                        "doc_id long, n_tokens long, n_known long, base_score double, score double").withColumn(
        "train_tokens", F.lit(size["tokens"]).cast("long"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents by a model of those whose CRC-32 of the doc_id leaves another remainder than 2 by 7."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_documents(documents(spark, data_dir), held_out).withColumn("held_out", held_out).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
