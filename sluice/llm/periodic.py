"""Stretches of a text that repeat with a period, such as a phrase said over and over.

A run is a stretch of consecutive words that equal the words one period later, at least two periods
long, and that no neighbouring word extends. Shifted by its period, a run overlaps itself; the shortest overlap
that a class of periods allows sets the length of the word sequences (grams) indexed for that class. Two places of
one gram whose distance lies in the class are a seed on the diagonal of that distance, and a seed is
extended both ways unless a stretch found on its diagonal covers it already.

A gram inside a run of a much shorter period stands at very many places. Such grams give no seeds: a longer period
that holds them either has another gram too, or joins two runs of the short period that touch.
So the seeds stay within a few for each word, whatever the text repeats.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sluice.llm.common import mix, range_hashes, text_blocks, word_bounds
from sluice.session import ship_package

# Words in the shortest run reported.
MIN_LENGTH = 12
RUN_SCHEMA = "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"


def _agree(words: np.ndarray, i: int, j: int, step: int) -> int:
    """How many words from ``i`` on equal those from ``j`` on, going right (step 1) or left (-1)."""
    done, size = 0, 32
    limit = min(i, j) + 1 if step < 0 else len(words) - max(i, j)
    while done < limit:
        size = min(size, limit - done)
        at = done * step
        if step > 0:
            differ = words[i + at:i + at + size] != words[j + at:j + at + size]
        else:
            differ = (words[i + at - size + 1:i + at + 1] != words[j + at - size + 1:j + at + 1])[::-1]
        first = int(differ.argmax())
        if differ[first]:
            return done + first
        done, size = done + size, size * 4
    return limit


class _Diagonals:
    """The runs found so far, and how far each diagonal is covered."""

    def __init__(self, words: np.ndarray, min_length: int):
        self.words, self.min_length = words, min_length
        self.covered: dict[int, int] = defaultdict(int)
        self.period: dict[tuple[int, int], int] = {}

    def extend(self, at: int, lag: int) -> None:
        """Record the run on the diagonal ``lag`` around the seed at ``at``; a diagonal's seeds come from left to right."""
        if at < self.covered[lag]:
            return
        start = at + 1 - _agree(self.words, at, at + lag, -1)
        end = at + _agree(self.words, at, at + lag, 1)
        self.covered[lag] = end
        if end - start >= max(lag, self.min_length - lag):
            # The same stretch also repeats at multiples of its period, which come later.
            self.period.setdefault((start, end + lag), lag)

    def short_periods(self, gram: int) -> np.ndarray:
        """Rows (period, start, end) of the runs as long as ``gram`` with half its length as period or less."""
        rows = [(p, a, b) for (a, b), p in self.period.items() if 2 * p <= gram <= b - a]
        return np.array(sorted(rows), np.int64).reshape(-1, 3)


def _repeated(keys: np.ndarray, places: np.ndarray, n: int) -> np.ndarray:
    """A number for each of ``n`` places, the same for equal keys; -1 where a key stands once or is missing."""
    out = np.full(n, -1, np.int64)
    _found, number, times = np.unique(keys, return_inverse=True, return_counts=True)
    again = times[number] > 1
    out[places[again]] = number[again]
    return out


def _seeds(number: np.ndarray, skip: np.ndarray, low: int, high: int, most: int) -> np.ndarray:
    """Rows (lag, place) of equal numbers ``low`` to ``high`` - 1 apart, at most ``most`` places on in their group."""
    places = np.flatnonzero((number >= 0) & ~skip)
    places = places[np.argsort(number[places], kind="stable")]
    own = number[places]
    out = []
    for step in range(1, most + 1):
        lag = places[step:] - places[:-step]
        fits = (own[step:] == own[:-step]) & (lag >= low) & (lag < high)
        out.append(np.stack([lag[fits], places[:-step][fits]], 1))
    seeds = np.concatenate(out)
    seeds = seeds[np.lexsort((seeds[:, 1], seeds[:, 0]))]
    # Of neighbouring seeds on a diagonal, the first one covers the others.
    first = np.ones(len(seeds), bool)
    first[1:] = (seeds[1:, 0] != seeds[:-1, 0]) | (seeds[1:, 1] != seeds[:-1, 1] + 1)
    return seeds[first]


def _joined(words: np.ndarray, runs: np.ndarray, low: int, high: int) -> list[list[int]]:
    """Seeds (lag, place) where two touching runs of one short period may form a run of a longer one."""
    out = []
    for (p, a, b), (q, c, _end) in zip(runs[:-1].tolist(), runs[1:].tolist()):
        if p != q or c > b:
            continue
        block = words[b:b + p].tobytes()
        near = words[max(a, b - low - p + 1):b - low + p].tobytes()
        at = near.find(block)
        while at >= 0 and at % 8:
            at = near.find(block, at + 1)
        if at >= 0:
            out += [[lag, b - lag] for lag in range(b - max(a, b - low - p + 1) - at // 8, high, p)
                    if lag >= low and b - lag >= a]
    return out


def find_runs(words: np.ndarray, min_length: int = MIN_LENGTH) -> np.ndarray:
    """Rows (start, end, period) of all runs among ``words`` (64-bit values), by start, then period.

    A run has at least ``min_length`` (an even number) words and two periods; its period is the smallest one.
    """
    n, gram = len(words), min_length // 2
    if n < min_length:
        return np.zeros((0, 3), np.int64)
    found = _Diagonals(words, min_length)
    keys = np.zeros(n - gram + 1, np.uint64)
    for k in range(gram):
        keys = mix(keys + words[k:k + len(keys)])
    number = _repeated(keys, np.arange(len(keys)), len(keys))
    # Periods below ``min_length`` overlap by half of it at least, longer ones by a whole period.
    for lag, at in _seeds(number, np.zeros(len(number), bool), 1, min_length, min_length - 1).tolist():
        found.extend(at, lag)
    while len(number) > gram:
        pair = (number[:-gram] >= 0) & (number[gram:] >= 0)
        places = np.flatnonzero(pair)
        if not len(places):
            break
        number = _repeated(number[places] * n + number[places + gram], places, len(pair))
        gram *= 2
        short = found.short_periods(gram)
        inside = np.zeros(len(number) + 1, np.int64)
        np.add.at(inside, short[:, 1], 1)
        np.add.at(inside, short[:, 2] - gram + 1, -1)
        seeds = _seeds(number, np.cumsum(inside[:-1]) > 0, gram, 2 * gram, 3).tolist()
        for lag, at in sorted(seeds + _joined(words, short, gram, 2 * gram)):
            found.extend(at, lag)
    runs = np.array([(a, b, p) for (a, b), p in found.period.items()], np.int64).reshape(-1, 3)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def periodic_runs(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """The runs of each row's text, and the text with each run collapsed to its first period.

    Takes ``doc_id`` and ``text``; other columns are ignored. One row comes back for each row, also for repeated or
    NULL ids: n_words, runs by start and period (start is a word number from 0), and collapsed, the words that are
    in no run after its first period, joined by one space. A NULL or empty text has no words and no runs. Each text is
    read alone, so the work is spread by rows and nothing is shuffled.
    """
    ship_package(docs.sparkSession)
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_blocks(batch):
                starts, ends, firsts = word_bounds(data, offsets)
                n_docs = last - first
                # A value of its own before each document's words keeps runs within documents.
                at = np.arange(len(starts)) + np.repeat(np.arange(1, n_docs + 1), np.diff(firsts))
                words = mix(np.arange(1, len(starts) + n_docs + 2, dtype=np.uint64))
                words[at] = range_hashes(data, starts, ends)
                runs = find_runs(words, min_length)
                edges = firsts + np.arange(n_docs + 1)
                owner = np.searchsorted(edges, runs[:, 0], "right") - 1
                gone = np.zeros(len(words) + 1, np.int64)
                np.add.at(gone, runs[:, 0] + runs[:, 2], 1)
                np.add.at(gone, runs[:, 1], -1)
                kept = np.cumsum(gone)[at] == 0
                values = pa.StructArray.from_arrays(
                    [pa.array(runs[:, 0] - edges[owner] - 1), pa.array(runs[:, 1] - runs[:, 0]), pa.array(runs[:, 2])],
                    fields=list(run))
                cuts = np.searchsorted(owner, np.arange(n_docs + 1))
                raw = data.tobytes()
                texts = [b" ".join([raw[a:b] for a, b in zip(starts[x:y][kept[x:y]].tolist(), ends[x:y][kept[x:y]].tolist())])
                         for x, y in zip(firsts[:-1].tolist(), firsts[1:].tolist())]
                yield pa.record_batch(
                    [batch.column("doc_id").slice(first, n_docs), pa.array(np.diff(firsts).astype(np.int64)),
                     pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), values), pa.array(texts, pa.binary()).cast(pa.string())],
                    names=["doc_id", "n_words", "runs", "collapsed"])

    return docs.selectExpr("CAST(doc_id AS LONG) AS doc_id", "text").mapInArrow(find, RUN_SCHEMA)
