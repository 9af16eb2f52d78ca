"""Benchmark items and source mixes against brute force, with very long items and sources of one document."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from sluice.llm import decontamination, mixing


@pytest.mark.parametrize("n", [1, 9, 32_767, 32_768, 70_000])
def test_simhash_is_the_majority_of_each_bit(spark, n):
    hashes = spark.range(n).select(F.xxhash64("id").alias("h")).agg(F.collect_list("h").alias("h"))
    row = hashes.select("h", decontamination.simhash(F.col("h")).alias("s")).first()
    bits = np.unpackbits(np.array(row.h, "<i8").view(np.uint8).reshape(n, 8), axis=1, bitorder="little").sum(0)
    assert row.s == int(np.packbits(2 * bits > n, bitorder="little").view("<i8")[0])


def test_items_match_a_comparison_of_all_windows(spark):
    draw = random.Random(4)
    words = lambda n: [f"w{draw.randrange(60)}" for _ in range(n)]
    items = {i: words(n) for i, n in enumerate((5, 12, 30, 30, 80))} | {9: ["la"] * 25}
    docs = {i: words(draw.randint(0, 60)) for i in range(40)}
    for i in range(0, 40, 2):
        part = list(draw.choice(list(items.values())))
        for _ in range(len(part) // 40 + (i % 4 == 0)):
            part[draw.randrange(len(part))] = "changed"
        docs[i] = docs[i][:20] + part + docs[i][20:]
    shingles = lambda w: [tuple(w[k:k + 5]) for k in range(len(w) - 4)]
    wanted = set()
    for d, text in docs.items():
        for i, item in items.items():
            own, it = shingles(text), Counter(shingles(item))
            size = sum(it.values())
            for k in range(max(1, len(own) - size + 1)):
                window = Counter(own[k:k + size])
                if window and 100 * (window & it).total() >= 75 * (window | it).total():
                    wanted.add((d, i))
    table = lambda rows, key: spark.createDataFrame([(k, " ".join(w).upper()) for k, w in rows.items()], f"{key} long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.find_items(table(docs, "doc_id"), table(items, "item_id")).collect()} == wanted


def test_an_item_of_100_000_words(spark):
    text = " ".join(f"word{(i * 7919) % 100_003}" for i in range(100_000))
    docs = spark.createDataFrame([(1, "before " + text + " after"), (2, text[:5000])], "doc_id long, text string")
    items = spark.createDataFrame([(5, text)], "item_id long, text string")
    assert [(r.doc_id, r.item_id, r.first_word) for r in decontamination.find_items(docs, items).collect()] == [(1, 5, 1)]


def test_sources_with_few_documents_come_near_their_target(spark):
    rows = [(i, "w " * 10, "a") for i in range(500)] + [(1000, "w " * 400, "b"), (1001, "", "b")] + [(2000 + i, "w " * n, "c") for i, n in enumerate((1, 2, 3))]
    rows += [(3000, "", "c"), (3001, None, None), (3002, "w", None)]
    found = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert len(found) == len(rows) and all(r.taken <= 3 * r["size"] and r.repeats <= 3 for r in found)
    for source in ("a", "b", "c", None):
        own = [r for r in found if r.source == source]
        # One more or one fewer copy of the nearest document would not come closer.
        assert abs(sum(r.taken for r in own) - own[0].target) <= max(r["size"] for r in own) / 2
