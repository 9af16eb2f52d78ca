"""Order MinHash against a plain version of its selection, and its sense of order, on made-up texts."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from sluice.llm import fingerprints
from sluice.llm.common import mix


def _plain_sketch(text: str) -> list[int]:
    """The same values, one k-mer and one sketch at a time."""
    codes = [ord(c) for c in text] + [0x110000] * (fingerprints.KMER - len(text))
    seen, named = Counter(), []
    for i in range(len(codes) - fingerprints.KMER + 1):
        kmer = 0
        for code in codes[i:i + fingerprints.KMER]:
            kmer = (kmer * 0xD1342543DE82EF95 + code) % 2**64
        kmer = int(mix(np.array([kmer], np.uint64))[0])
        named.append((int(mix(np.array([(kmer + seen[kmer] * 0x9E3779B97F4A7C15) % 2**64], np.uint64))[0]), i))
        seen[kmer] += 1
    out = []
    for start in range(0, 2**64, 2**64 // fingerprints.SKETCHES):
        nearest = sorted(named, key=lambda x: (x[0] - start) % 2**64)[:fingerprints.TUPLE]
        value = 0
        for name, _place in sorted(nearest, key=lambda x: x[1]):
            value = int(mix(np.array([(value + name) % 2**64], np.uint64))[0])
        out.append(value % 2**32)
    return out


@pytest.mark.parametrize("numbered", [fingerprints.NUMBERED, 50])
def test_sketches_match_a_plain_version(monkeypatch, numbered):
    monkeypatch.setattr(fingerprints, "NUMBERED", numbered)
    monkeypatch.setattr(fingerprints, "BLOCK_CHARS", 64)
    draw = random.Random(2)
    texts = ["", "a", "abcdef", "a" * 300, "ab " * 90, "né\U0001F600 " * 20]
    texts += ["".join(draw.choice("abc ") for _ in range(draw.randint(5, 400))) for _ in range(10)]
    for text in texts:
        assert fingerprints.sketch(text).tolist() == _plain_sketch(text)


def test_doubled_lines_keep_the_sense_of_order():
    draw = random.Random(4)
    near = {1: [], 2: []}
    for _ in range(12):
        lines = [" ".join(str(draw.randrange(10**6)) for _ in range(10)) for _ in range(100)]
        for times, found in near.items():
            text = [line for line in lines for _ in range(times)]
            turned = draw.sample(text, len(text))
            found.append(fingerprints.likeness(*(fingerprints.sketch("\n".join(x)) for x in (text, turned))))
    assert abs(np.mean(near[1]) - np.mean(near[2])) < 0.12
