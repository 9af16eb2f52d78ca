"""Substring deduplication with a compressed full-text index per shard.

A shard's texts are indexed once: their word sequence in the order of its suffixes is stored as a
wavelet matrix, which answers how often a word stands before a place. The texts are then
streamed against it from their last word to their first. One backward step adds a word
in front of the match; a match is held at the window's length, so after each step the interval of
places that start with the next window is known, and with it the smallest document that has the window.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.common import documents
from sluice.llm.repeats import Units, find_repeats, n_removed


class WaveletMatrix:
    """A sequence of numbers, one bit plane after the other, each stably split by the bit above."""

    def __init__(self, values: np.ndarray):
        self.bits = max(1, int(values.max()).bit_length())
        self.planes, self.counts, self.zeros = [], [], []
        for bit in range(self.bits - 1, -1, -1):
            ones = (values >> bit & 1).astype(bool)
            padded = np.zeros(-(-(len(ones) + 1) // 64) * 64, np.uint8)
            padded[:len(ones)] = ones
            words = np.packbits(padded, bitorder="little").view(np.uint64)
            self.planes.append(words)
            self.counts.append(np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)]))
            self.zeros.append(len(ones) - int(ones.sum()))
            values = np.concatenate([values[~ones], values[ones]])
        start = np.argsort(values, kind="stable")
        self.first = np.full(1 << self.bits, len(values)) if self.bits < 28 else None
        present, at = np.unique(values[start], return_index=True)
        self.first[present] = np.minimum.reduceat(start, at)

    def rank(self, value: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each ``value`` stands before place ``end``."""
        place = end
        for plane, count, zeros, bit in zip(self.planes, self.counts, self.zeros, range(self.bits - 1, -1, -1)):
            word = place >> 6
            ones = count[word] + np.bitwise_count(plane[word] & ((np.uint64(1) << (place & 63).astype(np.uint64)) - np.uint64(1)))
            place = np.where(value >> bit & 1, zeros + ones, place - ones)
        return place - self.first[value]


def _order(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of a text by their first ``length`` symbols, and a number for each distinct such prefix in that order."""
    rank, size = text, 1
    while size < length:
        step = min(size, length - size)
        following = np.zeros(len(text), np.int64)
        following[:-step] = rank[step:] + 1
        _found, rank = np.unique(rank * (len(text) + 2) + following, return_inverse=True)
        size += step
    order = np.argsort(rank, kind="stable")
    return order, rank[order]


class FullTextIndex:
    """Texts of word numbers (1, 2, ...), each followed by 0, searchable backwards."""

    def __init__(self, text: np.ndarray, owner: np.ndarray, length: int):
        self.length = length
        order, prefix = _order(text, length)
        self.before = np.searchsorted(np.sort(text), np.arange(int(text.max()) + 2))
        self.last = WaveletMatrix(text[order - 1])
        starts = np.flatnonzero(np.concatenate([[True], prefix[1:] != prefix[:-1]]))
        # For each place in the order: where the places with the same window start, and their smallest owner.
        self.start = starts[prefix]
        self.owner = np.minimum.reduceat(owner[order], starts)[prefix]

    def extend(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        """The interval bound that ``place`` becomes when ``symbol`` is put before the match."""
        return self.before[symbol] + self.last.rank(symbol, place)


def smallest_owners(data: np.ndarray, offsets: np.ndarray, owner: np.ndarray, units: Units) -> np.ndarray:
    """The smallest owner of each window of the texts, found by streaming them through an index of all."""
    values, _starts, _ends, firsts = units.bounds(data, offsets)
    sizes = np.diff(firsts)
    words = np.unique(values, return_inverse=True)[1] + 1
    text = np.insert(words, firsts[1:], 0)
    index = FullTextIndex(text, np.repeat(owner, sizes + 1), units.length)
    windows = sizes - units.length + 1
    out = np.empty(windows.sum(), np.int64)
    # The longest texts first: those still being read are always the first ones.
    order = np.argsort(-sizes, kind="stable")
    ends = (firsts[1:] + np.arange(len(sizes)))[order]
    results = np.cumsum(windows)[order]
    left = sizes[order]
    low = np.zeros(len(order), np.int64)
    for read in range(1, int(left[0]) + 1):
        active = int(np.searchsorted(-left, -read, "right"))
        low = index.extend(text[ends[:active] - read], low[:active])
        if read >= units.length:
            out[results[:active] - (read - units.length) - 1] = index.owner[low]
            low = index.start[low]
    return out


def remove_repeated_words(docs: DataFrame, length: int = 50) -> DataFrame:
    """Remove runs of ``length`` or more words that a document with a smaller doc_id has too; see ``find_repeats``."""
    return find_repeats(docs, Units(words=True, length=length), smallest_owners)


def document_word_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of all documents without passages of 50 words that an earlier document has."""
    return remove_repeated_words(documents(spark, data_dir)).select(
        "doc_id", F.col("n_units").alias("n_words"), n_removed().alias("n_removed"),
        F.sha2("kept", 256).alias("kept_sha256"))
