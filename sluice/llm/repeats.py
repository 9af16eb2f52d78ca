"""Finding long repeats across documents: which text pieces must be compared, and where.

A window is LENGTH consecutive units (words or bytes). Equal windows have the same
smallest k-mer hash, their anchor. Neighbouring windows with the same anchor form a piece. A piece
matters only if its anchor stands in another document too, which short keys tell first where anchors are many, and its
text is needed only if the pieces with this anchor differ. Such pieces meet in shards by anchor, where
an index over their text finds for every window the smallest doc_id that has it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.common import mix, range_hashes, staged, text_blocks, word_bounds
from sluice.llm.exchange import answers, groups, in_parts, pack, part_count, read_answers, unpack

# Pieces of one anchor that a shard compares at most; with more, single windows are sent by their own hash.
ANCHOR_PIECES = 2000
# Windows in a piece at most, so that long runs of one unit are cut up.
PIECE_WINDOWS = 4096
# Bytes of text whose windows are hashed at a time; small enough for a processor's cache.
HASHED_BYTES = 1 << 15
# Rooms that a shard's texts are dealt into by anchor, and the bytes of text from which rooms are searched in turn.
ROOMS = 64
SEARCHED_BYTES = 1 << 22
BASE = 0x9E3779B97F4A7C15
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
PLACES = np.arange(HASHED_BYTES + 1)
# Answers for anchors whose pieces differ; other answers are doc_ids.
MANY, FEW = np.iinfo(np.int64).min, np.iinfo(np.int64).min + 1


@dataclass(frozen=True)
class Units:
    """What a window is made of. ``kmer`` is at most half of ``length``."""

    words: bool
    length: int = 50
    kmer: int = 8

    def bounds(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Values, starts and ends of all units of a block, and each document's first unit."""
        if self.words:
            starts, ends, firsts = word_bounds(data, offsets)
            return range_hashes(data, starts, ends), starts, ends, firsts
        places = PLACES[:len(data) + 1] if len(data) < len(PLACES) else np.arange(len(data) + 1)
        return BYTE_VALUES[data], places[:-1], places[1:], offsets


_SPACE: dict[str, np.ndarray] = {}


def _space(name: str, n: int) -> np.ndarray:
    """A working array that is used again for each block; new memory costs more than the arithmetic."""
    if name not in _SPACE or len(_SPACE[name]) < n:
        _SPACE[name] = np.empty(max(n, HASHED_BYTES), np.uint64)
    return _SPACE[name][:n]


def _windows(values: np.ndarray, units: Units) -> tuple[np.ndarray, np.ndarray]:
    """Anchor and hash of the window that starts at each unit, as far as windows go.

    Hashes are polynomials in BASE modulo 2**64, made for twice as many units at each step. The
    anchors stay valid until the next call.
    """
    def joined(a: np.ndarray, distance: int, factor: int, out: np.ndarray) -> np.ndarray:
        out = out[:len(a) - distance]
        np.multiply(a[:len(out)], np.uint64(factor), out=out)
        np.add(out, a[distance:], out=out)
        return out

    n = len(values)
    wide, spare, size = values, ["a", "b"], 1
    while 2 * size <= units.length:
        if size <= units.kmer < 2 * size:
            anchors = joined(wide, units.kmer - size, 0xBF58476D1CE4E5B9, _space("c", n))
            turned = _space("d", len(anchors))
            for _turn in range(2):
                np.right_shift(anchors, np.uint64(32), out=turned)
                np.bitwise_xor(anchors, turned, out=anchors)
                np.multiply(anchors, np.uint64(0xD6E8FEB86659FD93), out=anchors)
        wide = joined(wide, size, pow(BASE, size, 1 << 64), _space(spare[0], n))
        spare, size = spare[::-1], 2 * size
    whole = joined(wide, units.length - size, 0x94D049BB133111EB, np.empty(n, np.uint64))
    span, covered, target = units.length - units.kmer + 1, 1, "d"
    while covered < span:
        step = min(covered, span - covered)
        anchors = np.minimum(anchors[:-step], anchors[step:], out=_space(target, len(anchors) - step))
        covered, target = covered + step, "c" if target == "d" else "d"
    return anchors, whole


@dataclass
class Pieces:
    """Pieces of a block: first window, number of windows, document, anchor and a hash of the contents."""

    first: np.ndarray
    size: np.ndarray
    doc: np.ndarray
    anchor: np.ndarray
    content: np.ndarray

    def where(self, kept: np.ndarray) -> Pieces:
        return Pieces(*(x[kept] for x in (self.first, self.size, self.doc, self.anchor, self.content)))


def _pieces(values: np.ndarray, firsts: np.ndarray, units: Units) -> Pieces:
    """All pieces of a block."""
    if len(values) < units.length:
        none = np.zeros(0, np.int64)
        return Pieces(none, none, none, none.astype(np.uint64), none.astype(np.uint64))
    anchors, whole = _windows(values, units)
    n = len(anchors)
    # Windows that reach into the next document belong to none.
    inside = np.zeros(n + 1, np.int32)
    long = np.diff(firsts) >= units.length
    np.add.at(inside, firsts[:-1][long], 1)
    np.add.at(inside, np.minimum(firsts[1:][long] - units.length + 1, n), -1)
    inside = np.cumsum(inside[:-1]) > 0
    new = np.ones(n, bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | (inside[1:] != inside[:-1])
    new[firsts[:-1][firsts[:-1] < n]] = True
    first = np.flatnonzero(new)
    size = np.diff(np.append(first, n))
    if len(size) and size.max() > PIECE_WINDOWS:
        cuts = -(-size // PIECE_WINDOWS)
        within = np.arange(cuts.sum()) - np.repeat(np.cumsum(cuts) - cuts, cuts)
        size = np.minimum(np.repeat(size, cuts) - within * PIECE_WINDOWS, PIECE_WINDOWS)
        first = np.repeat(first, cuts) + within * PIECE_WINDOWS
    kept = inside[first]
    first, size = first[kept], size[kept]
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(whole)])
    content = mix(total[first + size] - total[first] + size.astype(np.uint64))
    # The smallest of many hashes is a small number; mixed once more, anchors spread evenly over the buckets.
    return Pieces(first, size, np.searchsorted(firsts, first, "right") - 1, mix(anchors[first]), content)


# Finds the smallest document that has each window of the texts that meet in a shard. It takes the texts as one
# array of bytes with their offsets, their documents and the units, and returns the windows' documents in a row.
Search = Callable[[np.ndarray, np.ndarray, np.ndarray, Units], np.ndarray]


@dataclass
class _Block:
    """Rows of a part with their text as units, and its pieces."""

    rows: pa.RecordBatch
    ids: np.ndarray
    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray
    pieces: Pieces

    def windows(self, units: Units) -> np.ndarray:
        """The hashes of all windows. They take more space than all else and few blocks need them, so they aren't kept."""
        return _windows(units.bounds(self.data, self.offsets)[0], units)[1]


def _blocks(table: pa.Table, units: Units) -> Iterator[_Block]:
    for batch in table.to_batches():
        ids = batch.column("doc_id").fill_null(np.iinfo(np.int64).max).to_numpy()
        for first, last, data, offsets in text_blocks(batch, limit=HASHED_BYTES):
            values, starts, ends, firsts = units.bounds(data, offsets)
            yield _Block(batch.slice(first, last - first), ids[first:last], data, offsets, starts, ends, firsts,
                         _pieces(values, firsts, units))


def _short(anchor: np.ndarray) -> np.ndarray:
    """The first 40 bits of anchors. Sorted, they travel in 3 bytes each; where two become equal, both are asked about again."""
    return anchor & np.uint64(0xFFFFFFFFFF000000)


def _short_anchors(blocks: Iterator[_Block]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct short anchors of a part, each with 1 if several documents have it."""
    found = [(_short(b.pieces.anchor), b.ids[b.pieces.doc]) for b in blocks]
    if not found:
        return np.zeros(0, np.uint64), np.zeros((0, 1), np.int64)
    anchor, doc = (np.concatenate(x) for x in zip(*found))
    order = np.argsort(anchor)
    anchor, doc = anchor[order], doc[order]
    starts, _group = groups(anchor)
    several = np.minimum.reduceat(doc, starts) != np.maximum.reduceat(doc, starts)
    return anchor[starts], several.astype(np.int64)[:, None]


def _in_several(anchor: np.ndarray, several: np.ndarray) -> np.ndarray:
    """1 for each short anchor of a bucket that stands in several documents, else 0."""
    starts, group = groups(anchor)
    parts = np.diff(np.append(starts, len(anchor)))
    return ((parts > 1) | (np.maximum.reduceat(several[:, 0], starts) > 0)).astype(np.int64)[group]


def _shared_blocks(table: pa.Table, units: Units, shared: np.ndarray | None) -> list[_Block]:
    """The blocks of a part, without the pieces whose short anchors only one document has, if that was asked."""
    blocks = list(_blocks(table, units))
    if shared is not None:
        kept = _answered(blocks, shared, _short)
        for block, several in zip(blocks, kept):
            block.pieces = block.pieces.where(several > 0)
    return blocks


def _anchors(blocks: Iterator[_Block]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct anchors of a part, each with one of its contents, how many there are, and the smallest document."""
    found = [(b.pieces.anchor, b.pieces.content, b.ids[b.pieces.doc]) for b in blocks]
    if not found:
        return np.zeros(0, np.uint64), np.zeros((0, 3), np.int64)
    anchor, content, doc = (np.concatenate(x) for x in zip(*found))
    order = np.lexsort((content, anchor))
    anchor, content, doc = anchor[order], content[order], doc[order]
    starts, group = groups(anchor)
    differs = np.ones(len(anchor), np.int64)
    differs[1:] = (content[1:] != content[:-1]) | (anchor[1:] != anchor[:-1])
    return anchor[starts], np.stack([content[starts].view(np.int64), np.add.reduceat(differs, starts),
                                     np.minimum.reduceat(doc, starts)], axis=1)


def _settle(anchor: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For each anchor of a bucket: the smallest document that has it if all its pieces are equal, else FEW or MANY."""
    starts, group = groups(anchor)
    content, several, doc = values.T
    pieces = np.add.reduceat(several, starts)
    same = (np.maximum.reduceat(content, starts) == np.minimum.reduceat(content, starts)) & (
        np.maximum.reduceat(several, starts) == 1)
    said = np.where(same, np.minimum.reduceat(doc, starts), np.where(pieces > ANCHOR_PIECES, MANY, FEW))
    return said[group]


@dataclass
class _Sent:
    """What a part sends to the shards: one item for each distinct text, in the order of room and key.

    Rooms are numbered through all shards.
    """

    room: np.ndarray
    key: np.ndarray
    windows: np.ndarray

    def places(self, key: np.ndarray) -> np.ndarray:
        """The first window of each of these items among all windows sent."""
        order = np.argsort(self.key)
        starts = np.cumsum(self.windows) - self.windows
        return starts[order[np.searchsorted(self.key[order], key)]]


def _disputed(block: _Block, said: np.ndarray, units: Units, shards: int):
    """Pieces that a shard must compare, single windows where an anchor has MANY: key, room, first window, size, doc."""
    pieces, few, many = block.pieces, said == FEW, said == MANY
    whole = block.windows(units) if many.any() else np.zeros(0, np.uint64)
    size = pieces.size[many]
    single = np.repeat(pieces.first[many], size) + np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    key = np.concatenate([mix(pieces.anchor[few] + (pieces.content[few] << np.uint64(1))), mix(whole[single])])
    route = np.concatenate([pieces.anchor[few], whole[single]])
    return (key, (mix(route) % np.uint64(shards * ROOMS)).astype(np.int64), np.concatenate([pieces.first[few], single]),
            np.concatenate([pieces.size[few], np.ones(len(single), np.int64)]),
            np.concatenate([pieces.doc[few], np.repeat(pieces.doc[many], size)]))


def _answered(blocks: list[_Block], replies: np.ndarray,
              key: Callable[[np.ndarray], np.ndarray] = lambda anchor: anchor) -> list[np.ndarray]:
    """The answer for each piece of each block, where ``key`` of its anchor was asked about."""
    anchors = key(np.concatenate([np.zeros(0, np.uint64), *[b.pieces.anchor for b in blocks]]))
    order = np.argsort(anchors)
    said = np.empty(len(anchors), np.int64)
    said[order] = replies[groups(anchors[order])[1]]
    return np.split(said, np.cumsum([len(b.pieces.anchor) for b in blocks])[:-1])


def _sent(blocks: list[_Block], said: list[np.ndarray], units: Units, shards: int, texts: bool):
    """The items of a part, and their documents and texts if wanted."""
    found, cut = [], []
    for number, (block, answer) in enumerate(zip(blocks, said)):
        key, room, first, size, doc = _disputed(block, answer, units, shards)
        found.append((key, room, size, block.ids[doc], np.full(len(key), number), np.arange(len(key))))
        if texts:
            cut.append((block.data, block.starts[first], block.ends[first + size + units.length - 2]) if len(key) else None)
    if not found:
        return _Sent(*[np.zeros(0, np.int64)] * 3), np.zeros(0, np.int64), []
    key, room, size, doc, block, place = (np.concatenate(x) for x in zip(*found))
    order = np.lexsort((doc, key, room))
    first, _group = groups(key[order])
    best = order[first]
    out = []
    if texts:
        raw = [c and c[0].tobytes() for c in cut]
        out = [raw[b][cut[b][1][p]:cut[b][2][p]] for b, p in zip(block[best].tolist(), place[best].tolist())]
    return _Sent(room[best], key[best], size[best]), doc[best], out


def find_repeats(docs: DataFrame, units: Units, search: Search) -> DataFrame:
    """Remove from each row of ``docs`` (doc_id, text) the windows that a document with a smaller doc_id has too.

    Returns doc_id, n_units, spans (removed units, as first and end positions) and kept (the
    rest as UTF-8: words joined by one space, or bytes as they stand). A NULL text has no units. Rows
    that repeat a doc_id don't count as each other's repeats; a NULL doc_id comes after all others.
    """
    shards = part_count(docs)
    parts = in_parts(docs, shards)
    # Few words are anchors, but one byte in 16 is.
    shared = None if units.words else staged(
        answers(parts, lambda table: _short_anchors(_blocks(table, units)), _in_several, shards), "short-anchors")

    def ask(table: pa.Table, several: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        return _anchors(_shared_blocks(table, units, several))

    said = staged(answers(parts, ask, _settle, shards, shared), "anchors")

    def answered(texts: pa.Table, replies: pa.Table) -> tuple[list[_Block], list[np.ndarray]]:
        of_kind = [read_answers(replies.filter(pa.compute.equal(replies["kind"], kind))) for kind in (0, 1)]
        blocks = _shared_blocks(texts, units, None if units.words else of_kind[0])
        return blocks, _answered(blocks, of_kind[1])

    def send(texts: pa.Table, replies: pa.Table) -> pa.Table:
        items, docs_of, cut = _sent(*answered(texts, replies), units, shards, texts=True)
        shard = items.room // ROOMS
        starts, _group = groups(shard)
        rows = []
        for a, z in zip(starts.tolist(), [*starts[1:].tolist(), len(shard)] if len(starts) else []):
            joined = b"".join(cut[a:z])
            rows.append({"part": texts["part"][0].as_py(), "bucket": int(shard[a]), "docs": pack(docs_of[a:z]),
                         "rooms": pack(items.room[a:z] % ROOMS),
                         "sizes": pack(np.array([len(x) for x in cut[a:z]], np.int64)), "length": len(joined),
                         "texts": pa.compress(joined, "zstd", asbytes=True)})
        return pa.Table.from_pylist(rows, schema=items_schema)

    def compare(table: pa.Table) -> pa.Table:
        sizes = [unpack(x.as_py()) for x in table["sizes"]]
        texts = [pa.decompress(x.as_py(), n.as_py(), "zstd", asbytes=True) for x, n in zip(table["texts"], table["length"])]
        data = np.frombuffer(b"".join(texts), np.uint8)
        lengths = np.concatenate(sizes)
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        of = np.concatenate([unpack(x.as_py()) for x in table["docs"]])
        # Equal texts from several parts are compared once.
        _text, example, text = np.unique(range_hashes(data, offsets[:-1], offsets[1:]), return_index=True,
                                         return_inverse=True)
        owner = np.full(len(example), np.iinfo(np.int64).max)
        np.minimum.at(owner, text, of)
        own, room = lengths[example], np.concatenate([unpack(x.as_py()) for x in table["rooms"]])[example]
        filled = np.bincount(room, own, ROOMS)
        turn = ((np.cumsum(filled) - filled) // SEARCHED_BYTES)[room]
        windows, begins, least, n = np.zeros(len(own), np.int64), np.zeros(len(own), np.int64), [], 0
        for now in np.unique(turn):
            some = np.flatnonzero(turn == now)
            ends = np.concatenate([[0], np.cumsum(own[some])])
            joined = data[np.arange(ends[-1]) + np.repeat(offsets[example[some]] - ends[:-1], own[some])]
            least.append(search(joined, ends, owner[some], units))
            windows[some] = np.diff(units.bounds(joined, ends)[3]) - units.length + 1
            begins[some] = n + np.cumsum(windows[some]) - windows[some]
            n += len(least[-1])
        least = np.concatenate(least)
        count = windows[text]
        stops = np.cumsum(count)
        every = least[np.arange(stops[-1]) + np.repeat(begins[text] - (stops - count), count)]
        cuts = stops[np.cumsum([len(s) for s in sizes])[:-1] - 1]
        return pa.table({"part": table["part"], "bucket": table["bucket"],
                         "answers": pa.array([pack(x) for x in np.split(every, cuts)], pa.binary())})

    def remove(texts: pa.Table, replies: pa.Table) -> pa.Table:
        least = read_answers(replies.filter(pa.compute.equal(replies["kind"], 2)))
        blocks, answers_of = answered(texts, replies)
        items = _sent(blocks, answers_of, units, shards, texts=False)[0]
        out = []
        for block, answer in zip(blocks, answers_of):
            pieces, ids = block.pieces, block.ids
            gone = np.zeros(block.firsts[-1] + 1, np.int32)

            def cover(window: np.ndarray, size: np.ndarray) -> None:
                np.add.at(gone, window, 1)
                np.subtract.at(gone, window + size + units.length - 1, 1)

            plain = (answer > FEW) & (answer < ids[pieces.doc])
            cover(pieces.first[plain], pieces.size[plain])
            key, _room, window, size, doc = _disputed(block, answer, units, shards)
            if len(key):
                within = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
                covered = least[np.repeat(items.places(key), size) + within] < np.repeat(ids[doc], size)
                window = (np.repeat(window, size) + within)[covered]
                cover(window, np.ones(len(window), np.int64))
            out.append(_kept(block, np.cumsum(gone[:-1]) > 0, units))
        return pa.Table.from_batches(out, schema=result)

    items_schema = pa.schema([("part", pa.int32()), ("bucket", pa.int32()), ("docs", pa.binary()), ("rooms", pa.binary()),
                              ("sizes", pa.binary()), ("length", pa.int64()), ("texts", pa.binary())])
    span = pa.struct([("first", pa.int64()), ("end", pa.int64())])
    result = pa.schema([("doc_id", pa.int64()), ("n_units", pa.int64()), ("spans", pa.list_(span)), ("kept", pa.binary())])
    known = said.select("part", "bucket", "answers", F.lit(1).alias("kind"))
    if shared is not None:
        known = known.unionByName(shared.select("part", "bucket", "answers", F.lit(0).alias("kind")))
    found = (parts.groupBy("part").cogroup(known.groupBy("part"))
             .applyInArrow(send, "part int, bucket int, docs binary, rooms binary, sizes binary, length long, texts binary")
             .groupBy("bucket").applyInArrow(compare, "part int, bucket int, answers binary"))
    every = known.unionByName(found.withColumn("kind", F.lit(2)))
    return parts.groupBy("part").cogroup(every.groupBy("part")).applyInArrow(
        remove, "doc_id long, n_units long, spans array<struct<first: long, end: long>>, kept binary")


def _kept(block: _Block, gone: np.ndarray, units: Units) -> pa.RecordBatch:
    """The result rows of a block whose removed units are marked in ``gone``."""
    data, offsets, firsts = block.data, block.offsets, block.firsts
    edges = np.zeros(len(gone) + 1, bool)
    edges[firsts] = True
    opens = np.flatnonzero(gone & (edges[:-1] | ~np.concatenate([[False], gone[:-1]])))
    closes = np.flatnonzero(gone & (edges[1:] | ~np.concatenate([gone[1:], [False]]))) + 1
    doc = np.searchsorted(firsts, opens, "right") - 1
    spans = pa.ListArray.from_arrays(
        pa.array(np.searchsorted(opens, firsts), pa.int32()),
        pa.StructArray.from_arrays([opens - firsts[doc], closes - firsts[doc]], ["first", "end"]))
    raw = data.tobytes()
    if units.words:
        kept = []
        for a, z, u, v in zip(offsets[:-1].tolist(), offsets[1:].tolist(), firsts[:-1].tolist(), firsts[1:].tolist()):
            words = raw[a:z].split()
            kept.append(b" ".join(compress(words, (~gone[u:v]).tolist()) if gone[u:v].any() else words))
    else:
        kept = [data[a:z][~gone[a:z]].tobytes() if gone[a:z].any() else raw[a:z]
                for a, z in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
    return pa.record_batch([block.rows.column("doc_id"), np.diff(firsts).astype(np.int64), spans, pa.array(kept, pa.binary())],
                           names=["doc_id", "n_units", "spans", "kept"])


def n_removed():
    """The number of removed units, from ``spans``."""
    return F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["first"])
