"""Shared pieces of the corpus operators: table access, staging and byte-level text arrays."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from sluice.session import ship_package, work_dir

# One or more characters other than space, tab, line feed, vertical tab, form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"
WORDS_SHINGLE = 5
SIMILARITY = 0.75
# Text bytes that a task turns into arrays at a time; a longer document is handled alone.
BLOCK_BYTES = 1 << 20

_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[0x20, *range(0x09, 0x0E)]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table of a data folder; tasks can import this package afterwards."""
    ship_package(spark)
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as Parquet in the shared work folder and read back."""
    path = os.path.join(work_dir(df.sparkSession, purpose), "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def parallelism(spark: SparkSession) -> int:
    """Partitions for exchanges that an operator sizes itself."""
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))


def text_blocks(batch: pa.RecordBatch, column: str = "text",
                limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Row ranges of a batch with their UTF-8 bytes: ``(first, last, data, offsets)``.

    ``offsets`` has one entry more than there are rows and starts at 0. A NULL
    text has no bytes.
    """
    texts = batch.column(column).cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _valid, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        own = offsets[first:last + 1]
        yield first, last, data[own[0]:own[-1]], own - own[0]
        first = last


def word_bounds(data: np.ndarray, offsets: np.ndarray,
                cut: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte ranges of all words in a block, and each document's first word: ``(starts, ends, firsts)``.

    ``firsts`` has one entry more than there are documents. A word also ends
    before each byte that ``cut`` marks.
    """
    inside = _IS_WORD[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    if cut is not None:
        opens |= cut
        closes[:-1] |= cut[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(opens)
    return starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Bytes with A-Z in lower case; all others unchanged."""
    return _LOWER[data]


def mix(x: np.ndarray) -> np.ndarray:
    """A well-mixed 64-bit value for each 64-bit value (a bijection)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


_BASE = 0x9E3779B97F4A7C15
_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64."""
    size = 1 << max(12, (n - 1).bit_length())
    if size not in _POWERS:
        out = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            out.append(np.multiply.accumulate(steps))
        _POWERS.clear()
        _POWERS[size] = tuple(out)
    return _POWERS[size]


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range ``[start, end)``, equal for equal contents."""
    up, down = _powers(len(data) + 1)
    terms = (mix(np.arange(1, 257, dtype=np.uint64))[data]) * up[:len(data)]
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(terms, out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))
