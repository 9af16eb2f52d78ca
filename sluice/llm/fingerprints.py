"""Order MinHash fingerprints, sensitive to the edit distance between texts.

A text's k-mers are numbered by occurrence, so a repeated k-mer counts as often
as it stands there. Each of the SKETCHES rotated orders of the hashes of k-mer and number together
selects the TUPLE smallest ones; they are put back into text order and hashed together.
Two texts agree on such a value when they share both the k-mers and their order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.common import documents, mix, parallelism

KMER = 6
SKETCHES = 64
TUPLE = 2
# Characters whose hashes are computed at a time.
BLOCK_CHARS = 1 << 18
# K-mers that are numbered at a time, those of a range of hashes. Memory for longer texts doesn't grow beyond that, except for
# a single k-mer that stands there more often.
NUMBERED = 1 << 22


def _kmer_hashes(codes: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each k-mer of the code points; a shorter text is one k-mer."""
    if len(codes) < KMER:
        codes = np.concatenate([codes, np.full(KMER - len(codes), 0x110000, codes.dtype)])
    n = len(codes) - KMER + 1
    packed = np.zeros(n, np.uint64)
    for i in range(KMER):
        packed *= np.uint64(0xD1342543DE82EF95)
        packed += codes[i:i + n]
    return mix(packed)


def _numbered(hashes: np.ndarray) -> np.ndarray:
    """A hash of each k-mer and its number among equal ones, from k-mer hashes in text order."""
    order = np.argsort(hashes, kind="stable")
    ordered = hashes[order]
    first = np.ones(len(hashes), bool)
    first[1:] = ordered[1:] != ordered[:-1]
    occurrence = np.arange(len(hashes)) - np.flatnonzero(first)[np.cumsum(first) - 1]
    out = np.empty_like(hashes)
    out[order] = mix(ordered + occurrence.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return out


def _smallest(named: np.ndarray) -> np.ndarray:
    """For each sketch, the positions in ``named`` of the TUPLE smallest values from its starting point on."""
    order = np.argsort(named)
    starts = np.arange(SKETCHES, dtype=np.uint64) << np.uint64(64 - SKETCHES.bit_length() + 1)
    first = np.searchsorted(named, starts, sorter=order)
    return order[(first[:, None] + np.arange(min(TUPLE, len(named)))) % len(named)]


def sketch(text: str) -> np.ndarray:
    """SKETCHES 32-bit values. The empty text has a fingerprint too, shared with no other text but by chance."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    n = max(1, len(codes) - KMER + 1)
    ranges = -(-n // NUMBERED)
    names, places = [], []
    for part in range(ranges):
        hashes, at = [], []
        for first in range(0, n, BLOCK_CHARS):
            block = _kmer_hashes(codes[first:first + BLOCK_CHARS + KMER - 1])
            own = np.flatnonzero(block % np.uint64(ranges) == part) if ranges > 1 else np.arange(len(block))
            hashes.append(block[own])
            at.append(own + first)
        named = _numbered(np.concatenate(hashes))
        if len(named):
            kept = np.unique(_smallest(named))
            names.append(named[kept])
            places.append(np.concatenate(at)[kept])
    named, places = np.concatenate(names), np.concatenate(places)
    chosen = _smallest(named)
    chosen = np.take_along_axis(chosen, np.argsort(places[chosen], axis=1), axis=1)
    out = np.zeros(SKETCHES, np.uint64)
    for i in range(chosen.shape[1]):
        out = mix(out + named[chosen[:, i]])
    return out.astype(np.uint32)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of equal values in two sketches."""
    return float(np.mean(a == b))


def _with_neighbours(docs: DataFrame, parts: int) -> DataFrame:
    """``docs`` in partitions by ranges of descending doc_id, each followed by the document that comes next.

    The last row of a partition is that next document alone, marked by ``own`` = false; after
    the last document comes the first. A NULL doc_id comes after all others.
    """
    ids = docs.select(F.coalesce("doc_id", F.lit(-2**63)).cast("long").alias("key"))
    # At most ``parts`` numbers, whatever the size of the table.
    bounds = np.array(sorted({int(x) for x in ids.approxQuantile("key", [i / parts for i in range(1, parts)], 0.1 / parts)}),
                      np.int64)

    @F.pandas_udf("int")
    def part(keys):
        return pd.Series(len(bounds) - np.searchsorted(bounds, keys.to_numpy()), dtype="int32")

    placed = docs.withColumn("key", F.coalesce("doc_id", F.lit(-2**63)).cast("long"))
    placed = placed.withColumn("part", part("key"))
    tops = placed.groupBy("part").agg(F.max("key").alias("key")).orderBy("part").collect()
    if not tops:
        return placed.withColumn("own", F.lit(True))
    before = {row["key"]: tops[i - 1]["part"] for i, row in enumerate(tops)}
    first = (placed.where(F.col("key").isin(list(before))).groupBy("key").agg(F.min("text").alias("text"))
             .withColumn("doc_id", F.col("key")))
    moved = F.element_at(F.create_map(*[F.lit(x) for pair in before.items() for x in pair]), F.col("key"))
    return (placed.withColumn("own", F.lit(True))
            .unionByName(first.withColumn("part", moved).withColumn("own", F.lit(False)))
            .repartition(parts, "part").sortWithinPartitions("part", F.desc("own"), F.desc("key"), "text"))


RESULT = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
          "near_edited double, near_next double")


def compare_edited(docs: DataFrame) -> DataFrame:
    """Fingerprint each row of ``docs`` (doc_id, text) and a text edited from it, and compare them.

    In the edited text, the last half of the characters is replaced by as many of the
    first characters of the next document in descending doc_id order (after the last: the
    first). A NULL text is empty. Rows with equal doc_id follow each other by text.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, last = [], None
        for batch in batches:
            for doc_id, text, part, own in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "part", "own"))):
                now = (doc_id, text or "", sketch(text or ""), part)
                if last and last[3] == part:
                    rows.append(_compared(*last[:3], *now[1:3]))
                last = now if own else None
                if len(rows) >= 1000:
                    yield pa.RecordBatch.from_pylist(rows, schema=schema)
                    rows = []
        yield pa.RecordBatch.from_pylist(rows, schema=schema)

    schema = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()),
                        ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()),
                        ("near_edited", pa.float64()), ("near_next", pa.float64())])
    return _with_neighbours(docs.select("doc_id", "text"), parallelism(docs.sparkSession)).mapInArrow(compare, RESULT)


def _compared(doc_id: int, text: str, own: np.ndarray, following: str, other: np.ndarray) -> dict:
    half = len(text) // 2
    edited = text[:len(text) - half] + following[:half]
    changed = sketch(edited)
    return {"doc_id": doc_id, "n_chars": len(text), "edited_sha256": hashlib.sha256(edited.encode()).hexdigest(),
            "fingerprint": own.tobytes().hex(), "edited_fingerprint": changed.tobytes().hex(),
            "near_edited": likeness(own, changed), "near_next": likeness(own, other)}


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, compared with an edited text and with the next document."""
    return compare_edited(documents(spark, data_dir))
