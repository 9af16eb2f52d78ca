"""Token ids as Parquet list columns, in files ordered by document.

Ids are dictionary or delta encoded by the Parquet writer, in row groups of a
chosen size with page indexes, so a reader can fetch only the metadata columns,
only the lists, or only the documents of an id range.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.common import BLOCK_BYTES, documents, parallelism, lower_ascii, range_hashes, text_blocks, word_bounds
from sluice.operators.ranking import with_sorted_positions
from sluice.session import work_dir

# Written after each document.
END_ID = 1
ROW_GROUP_BYTES = 64 << 20
PAGE_BYTES = 256 << 10
# Distinct words whose ids a task remembers; it starts anew beyond that.
REMEMBERED_WORDS = 1_000_000
_LETTER = np.array([chr(i).isalpha() and i < 128 for i in range(256)])
_MARK = np.array([33 <= i < 127 and not chr(i).isalnum() for i in range(256)])
TOKEN_SCHEMA = "doc_id long, n_tokens int, tokens array<int>"


class Encoder:
    """Encodes blocks of documents, remembering the ids of words seen before.

    Words are remembered only for a tokenizer that drops white space, ignores case
    and starts a new piece where punctuation follows a letter; with any other
    tokenizer each document is encoded as a whole. So is a document that holds the text of an added token,
    which may reach over several words.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.by_word = self._ids(["Ab.' c"])[0] == sum(self._ids(["ab", ".'", "c"]), [])
        added = self.tokenizer.get_added_tokens_decoder().values()
        # Such a token is sought in the normalized text, so the text as it stands doesn't show it.
        self.by_word &= not any(token.normalized for token in added)
        self.added = [token.content.encode() for token in added if token.content]
        self._forget()

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _forget(self) -> None:
        self.hashes, self.places = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ids, self.ends = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def _new_words(self, words: list[str]) -> None:
        """Append the ids of ``words``, each encoded alone, to the remembered ones."""
        for first in range(0, len(words), 10_000):
            each = self._ids(words[first:first + 10_000])
            self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(each), np.int32)])
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum([len(ids) for ids in each])])

    def _with_added(self, raw: bytes, offsets: np.ndarray) -> list[int]:
        """The documents of a block that hold the text of an added token."""
        found = set()
        for token in self.added:
            at = raw.find(token)
            while at >= 0:
                document = int(np.searchsorted(offsets, at, "right")) - 1
                found.add(document)
                # One place is enough, except where the text found reaches into the next document.
                at = raw.find(token, max(at + 1, int(offsets[document + 1]) - len(token) + 1))
        return sorted(found)

    def _whole(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        raw = data.tobytes()
        each = self._ids([raw[a:b].decode() for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())])
        return (np.array([i for ids in each for i in [*ids, END_ID]], np.int32),
                np.concatenate([[0], np.cumsum([len(ids) + 1 for ids in each])]))

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all documents of a block in a row, each document closed by END_ID, and their offsets."""
        if not self.by_word:
            return self._whole(data, offsets)
        parts, first = [], 0
        for document in [*self._with_added(data.tobytes(), offsets), len(offsets) - 1]:
            for last, encode in ((document, self._by_word), (min(document + 1, len(offsets) - 1), self._whole)):
                if first < last:
                    own = offsets[first:last + 1]
                    parts.append(encode(data[own[0]:own[-1]], own - own[0]))
                    first = last
        ids, ends = zip(*parts)
        return np.concatenate(ids), np.concatenate([[0], np.cumsum(np.concatenate([np.diff(e) for e in ends]))])

    def _by_word(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if len(self.hashes) > REMEMBERED_WORDS:
            self._forget()
        starts, ends, firsts = word_bounds(data, offsets, cut=_ends_letters(data))
        found, example, place = np.unique(range_hashes(lower_ascii(data), starts, ends),
                                          return_index=True, return_inverse=True)
        at = np.searchsorted(self.hashes, found)
        new = np.append(self.hashes, 0)[at] != found
        new[at == len(self.hashes)] = True
        if new.any():
            raw, known = data.tobytes(), len(self.ends) - 1
            example = example[new]
            self._new_words([raw[a:b].decode() for a, b in zip(starts[example].tolist(), ends[example].tolist())])
            places = np.arange(known, known + len(example))
            at = np.searchsorted(self.hashes, found[new])
            self.hashes, self.places = np.insert(self.hashes, at, found[new]), np.insert(self.places, at, places)
        at = self.places[np.searchsorted(self.hashes, found)][place]
        lengths = self.ends[at + 1] - self.ends[at]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        ids = self.ids[np.arange(ends[-1]) + np.repeat(self.ends[at] - ends[:-1], lengths)]
        closed = ends[firsts]
        return np.insert(ids, closed[1:], END_ID), closed + np.arange(len(closed))


@cache
def _encoder(tokenizer_file: str) -> Encoder:
    """One encoder per worker process, so that later tasks use the words of earlier ones."""
    return Encoder(tokenizer_file)


def _ends_letters(data: np.ndarray) -> np.ndarray:
    """Whether each byte is ASCII punctuation right after an ASCII letter."""
    cut = np.zeros(len(data), bool)
    cut[1:] = _LETTER[data[:-1]] & _MARK[data[1:]]
    return cut


def encoded(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Token ids of each row of ``docs`` (doc_id, text), in the order given; a NULL text has only the end id.

    ``tokenizer_file`` is a path on every node; it is read once per worker process.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int32()), ("tokens", pa.list_(pa.int32()))])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_file)
        for batch in batches:
            for first, last, data, offsets in text_blocks(batch, limit=BLOCK_BYTES):
                ids, ends = encoder.encode(data, offsets)
                yield pa.record_batch([batch.column("doc_id").slice(first, last - first), np.diff(ends).astype(np.int32),
                                       pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, TOKEN_SCHEMA)


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, files: int | None = None) -> None:
    """Encode ``docs`` and write them to ``path`` in ascending doc_id order, NULL first.

    Texts are sent to their place in that order before they are encoded, so each is encoded once.
    """
    ordered = (docs.select("doc_id", "text")
               .repartitionByRange(files or parallelism(docs.sparkSession), "doc_id").sortWithinPartitions("doc_id"))
    (encoded(ordered, tokenizer_file).write
     .option("parquet.writer.version", "v2").option("parquet.enable.dictionary", "true")
     .option("parquet.block.size", str(ROW_GROUP_BYTES)).option("parquet.page.size", str(PAGE_BYTES))
     .option("compression", "zstd").parquet(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The written documents: doc_id, n_tokens and tokens. Select or filter to read less."""
    return spark.read.schema(TOKEN_SCHEMA).parquet(path)


def token_checksums(tokens: DataFrame) -> DataFrame:
    """doc_id, n_tokens and ids_crc32, the CRC-32 of each list as little-endian unsigned 32-bit integers."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("tokens")
            ends = lists.offsets.to_numpy()
            raw = memoryview(np.ascontiguousarray(lists.values.to_numpy(zero_copy_only=False).astype("<u4"))).cast("B")
            crc = [zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
            yield pa.record_batch([batch.column("doc_id"), np.diff(ends).astype(np.int64), pa.array(crc, pa.int64())],
                                  names=["doc_id", "n_tokens", "ids_crc32"])

    return tokens.select("doc_id", "tokens").mapInArrow(sums, "doc_id long, n_tokens long, ids_crc32 long")


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write the token files of all documents, and describe each document as read back from them."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = os.path.join(work_dir(spark, "tokens"), "ids")
    write_tokens(documents(spark, data_dir), path, tokenizer_file)
    read = token_checksums(read_tokens(spark, path))
    return with_sorted_positions(read, ["doc_id"], "start", weight="n_tokens", buckets=parallelism(spark)).select(
        "doc_id", "start", "n_tokens", "ids_crc32")
