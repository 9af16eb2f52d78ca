"""Periodic runs against a search of every diagonal, on made-up word sequences with many repeats."""

from __future__ import annotations

import random

import numpy as np
import pytest

from sluice.llm.common import mix
from sluice.llm.periodic import find_runs, periodic_runs


def _all_runs(words: list, shortest: int = 12) -> list[tuple[int, int, int]]:
    found = {}
    for lag in range(1, len(words)):
        i = 0
        while i + lag < len(words):
            start = i
            while i + lag < len(words) and words[i] == words[i + lag]:
                i += 1
            if i + lag - start >= max(shortest, 2 * lag):
                found.setdefault((start, i + lag), lag)
            i += 1
    return sorted((a, b, p) for (a, b), p in found.items())


def _sequences() -> list[list[int]]:
    draw = random.Random(5)
    fibonacci = [[0], [0, 1]]
    while len(fibonacci[-1]) < 200:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    out = [[], [0] * 11, [0] * 12, [0] * 300, [0, 1] * 40 + [0] + [0, 1] * 40, fibonacci[-1]]
    for _ in range(150):
        words: list[int] = []
        while len(words) < 120:
            words += [draw.randrange(2) for _ in range(draw.randint(1, 8))] * draw.randint(1, 9)
        words[draw.randrange(len(words))] = 2
        out.append(words)
    return out


@pytest.mark.parametrize("shortest", [4, 12])
def test_every_run_is_found_once(shortest):
    for words in _sequences():
        found = find_runs(mix(np.array(words, np.uint64) + np.uint64(1)), shortest)
        assert [tuple(r) for r in found.tolist()] == sorted(_all_runs(words, shortest), key=lambda r: (r[0], r[2]))


def test_a_text_of_one_word_takes_few_steps():
    assert find_runs(np.full(300_000, 7, np.uint64)).tolist() == [[0, 300_000, 1]]


def test_runs_and_collapsed_texts(spark):
    chorus = "la di da " * 5
    rows = [(1, f"so  {chorus}end", "x"), (1, f"so  {chorus}end", "x"), (2, None, "y"), (3, "", None), (None, "é\t" * 12, "z"),
            (4, "la " * 11, "z"), (5, "la", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(1)
    found = {(r.doc_id, r.n_words, tuple(map(tuple, r.runs)), r.collapsed) for r in periodic_runs(docs).collect()}
    assert found == {(1, 17, ((1, 15, 3),), "so la di da end"), (2, 0, (), ""), (3, 0, (), ""), (None, 12, ((0, 12, 1),), "é"),
                     (4, 11, (), " ".join(["la"] * 11)), (5, 1, (), "la")}
    assert periodic_runs(docs).count() == len(rows) and periodic_runs(docs.where("false")).count() == 0
