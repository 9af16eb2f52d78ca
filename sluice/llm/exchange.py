"""Corpus-wide facts about keys of texts, without a row for each key.

Documents are dealt into parts by a hash. Each part names its distinct keys
once, with values summed up over the part; keys meet in buckets by their hash, and
every part gets one answer for each of its keys. A key that stands in a third of all
documents arrives once from each part, so no task sees more of it than there are parts.
Keys and values travel as packed arrays.
"""

from __future__ import annotations

from collections.abc import Callable
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.common import parallelism

# Parts, and buckets, per shuffle partition: several even out their sizes, and a task holds one at a time.
PARTS_PER_TASK = 2
# Every part may write to every bucket. There are no more of them than give each such message this many bytes of
# text, so that the number of messages grows with the text and not with the square of the partitions.
MESSAGE_BYTES = 1 << 14
# Parts that are made of short tables too, so that these use several cores.
FEWEST_PARTS = 16


def part_count(docs: DataFrame) -> int:
    """How many parts, and how many buckets, suit the texts of ``docs``."""
    size = docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    return min(PARTS_PER_TASK * parallelism(docs.sparkSession), max(FEWEST_PARTS, isqrt(size // MESSAGE_BYTES)))


def in_parts(docs: DataFrame, count: int, *more: Column) -> DataFrame:
    """``docs`` (doc_id, text and ``more``) with the number of their part, all rows of a part in one partition."""
    part = F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(count)).cast("int")
    return docs.select(part.alias("part"), F.col("doc_id").cast("long").alias("doc_id"), "text", *more).repartition(
        parallelism(docs.sparkSession), "part")


def pack(array: np.ndarray) -> bytes:
    """An array of 64-bit integers as compressed bytes, each byte position on its own."""
    planes = np.ascontiguousarray(array).view(np.uint8).reshape(-1, 8).T
    return len(array).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unpack(data: bytes, kind: type = np.int64) -> np.ndarray:
    """The array that ``pack`` was given."""
    n = int.from_bytes(data[:8], "little")
    if not n:
        return np.zeros(0, kind)
    planes = np.frombuffer(pa.decompress(data[8:], 8 * n, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, n).T).view(kind).reshape(-1)


Question = Callable[..., tuple[np.ndarray, np.ndarray]]
Answer = Callable[[np.ndarray, np.ndarray], np.ndarray]


def even_edges(buckets: int) -> np.ndarray:
    """Inner edges of buckets that share out evenly spread keys."""
    width = -(-(1 << 64) // buckets)
    return np.array([width * b for b in range(1, buckets)], np.uint64)


def asked(parts: DataFrame, question: Question, edges: np.ndarray, known: DataFrame | None = None) -> DataFrame:
    """One row (part, bucket, keys, values) for each part and bucket that share keys; of keys, the steps between them.

    ``question`` takes the table of a part and returns its distinct keys in ascending order
    (uint64) and a value row (int64) for each. ``edges`` has the first key of each bucket but the first.
    With ``known``, the replies to an earlier question, it also takes the answers that the part got.
    """
    def ask(table: pa.Table) -> pa.Table:
        return messages(table, *question(table))

    def ask_further(table: pa.Table, replies: pa.Table) -> pa.Table:
        return messages(table, *question(table, read_answers(replies)))

    def messages(table: pa.Table, keys: np.ndarray, values: np.ndarray) -> pa.Table:
        cuts = [0, *np.searchsorted(keys, edges).tolist(), len(keys)]
        rows = [(b, pack(np.diff(keys[a:z], prepend=np.uint64(0))), pack(values[a:z].reshape(-1)))
                for b, (a, z) in enumerate(zip(cuts[:-1], cuts[1:])) if z > a]
        return pa.table({"part": pa.array([table["part"][0].as_py()] * len(rows), pa.int32()),
                         "bucket": pa.array([r[0] for r in rows], pa.int32()),
                         "keys": pa.array([r[1] for r in rows], pa.binary()),
                         "values": pa.array([r[2] for r in rows], pa.binary())})

    schema = "part int, bucket int, keys binary, values binary"
    if known is None:
        return parts.groupBy("part").applyInArrow(ask, schema)
    return parts.groupBy("part").cogroup(known.groupBy("part")).applyInArrow(ask_further, schema)


def met(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[int]]:
    """The sorted keys that met in a bucket, their value rows, their order on arrival and how many each part sent."""
    keys = [np.cumsum(unpack(x.as_py(), np.uint64)) for x in table["keys"]]
    sizes = [len(k) for k in keys]
    keys = np.concatenate(keys)
    values = np.concatenate([unpack(x.as_py()) for x in table["values"]]).reshape(len(keys), -1)
    order = np.argsort(keys, kind="stable")
    return keys[order], values[order], order, sizes


def replies(questions: DataFrame, answer: Answer) -> DataFrame:
    """One row (part, bucket, answers, distinct, total) for each row of ``questions``.

    ``answer`` takes the sorted keys that met in a bucket
    with their value rows, and returns one integer for each of them. ``distinct`` counts the keys of a
    bucket with a positive answer and ``total`` adds up these answers, both on one row of the bucket.
    """
    def reply(table: pa.Table) -> pa.Table:
        keys, values, order, sizes = met(table)
        ordered = answer(keys, values)
        positive = ordered[groups(keys)[0]]
        del keys, values
        said = np.empty(len(order), np.int64)
        said[order] = ordered
        positive = positive[positive > 0]
        others = [0] * (len(sizes) - 1)
        return pa.table({"part": table["part"], "bucket": table["bucket"],
                         "answers": pa.array([pack(x) for x in np.split(said, np.cumsum(sizes)[:-1])], pa.binary()),
                         "distinct": [len(positive), *others], "total": [int(positive.sum()), *others]})

    return questions.groupBy("bucket").applyInArrow(
        reply, "part int, bucket int, answers binary, distinct long, total long")


def answers(parts: DataFrame, question: Question, answer: Answer, buckets: int, known: DataFrame | None = None) -> DataFrame:
    """The ``replies`` to what is ``asked`` about evenly spread keys."""
    return replies(asked(parts, question, even_edges(buckets), known), answer)


def read_answers(table: pa.Table) -> np.ndarray:
    """The answers of a part, in the order of its keys."""
    rows = sorted(zip(table["bucket"].to_pylist(), table["answers"].to_pylist()))
    return np.concatenate([np.zeros(0, np.int64), *[unpack(data) for _bucket, data in rows]])


def with_answers(parts: DataFrame, said: DataFrame, use: Callable[[pa.Table, np.ndarray], pa.Table],
                 schema: str) -> DataFrame:
    """``use`` applied to the table of each part and the answers to its keys."""
    def both(texts: pa.Table, replies: pa.Table) -> pa.Table:
        return use(texts, read_answers(replies))

    return parts.groupBy("part").cogroup(said.groupBy("part")).applyInArrow(both, schema)


def groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of sorted keys: where each distinct key starts, and the number of each one's group."""
    first = np.ones(len(keys), bool)
    first[1:] = keys[1:] != keys[:-1]
    return np.flatnonzero(first), np.cumsum(first) - 1
