"""Packed sequences hold every token once, and patterns come close to the fewest sequences."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest

from sluice.llm.packing import cutting_patterns, pack_documents


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_patterns_use_each_piece_once():
    draw = np.random.default_rng(3)
    for pieces in (1, 40, 3000, 10_000_000):
        counts = np.append(0, draw.multinomial(pieces, draw.dirichlet(np.full(64, 0.5))))
        patterns = cutting_patterns(counts, 64)
        assert (sum(n * p for n, p in patterns) == counts).all()
        assert all(p @ np.arange(65) <= 64 for _n, p in patterns)
    assert cutting_patterns(np.zeros(65, np.int64), 64) == []


def test_patterns_reach_the_optimum():
    # Three sizes that fill a sequence exactly only in one combination.
    counts = np.zeros(101, np.int64)
    counts[[47, 32, 21]] = 1000
    assert sum(n for n, _p in cutting_patterns(counts, 100)) == 1000


def test_sequences_hold_all_tokens(spark, tokenizer_file):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(tokenizer_file)
    rows = [(i, " ".join(f"word{(i * k) % 97}" for k in range(i % 60))) for i in range(200)]
    rows += [(None, "no id"), (7, "again"), (8, None), (9, ""), (10, "long text " * 3000)]
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows], "doc_id long, text string, tokens string, size int").repartition(5)
    found = pack_documents(docs, tokenizer_file, capacity=512, end_id=5).collect()
    wanted, texts = defaultdict(list), defaultdict(list)
    for i, text in rows:
        wanted[i].append([*tokenizer.encode(text or "", add_special_tokens=False).ids, 5])
    sequences = defaultdict(list)
    for r in found:
        sequences[r.sequence_id].append(r)
        if r.doc_tokens <= 512:
            assert r.start == 0 and len(r.tokens) == r.doc_tokens
            texts[r.doc_id].append(r.tokens)
    rest = sorted((r for r in found if r.doc_tokens > 512), key=lambda r: r.start)
    texts[10].append(sum((r.tokens for r in rest), []))
    assert {k: sorted(v) for k, v in texts.items()} == {k: sorted(v) for k, v in wanted.items()}
    for held in sequences.values():
        held.sort(key=lambda r: r.offset)
        assert [r.offset for r in held] == np.cumsum([0, *(len(r.tokens) for r in held)])[:-1].tolist()
        assert sum(len(r.tokens) for r in held) <= 512
    assert len(sequences) <= 1.03 * sum(len(t) for v in wanted.values() for t in v) / 512 + 1
    assert pack_documents(docs.where("false"), tokenizer_file).count() == 0
