"""Near-duplicates among documents that share a template and lie just below the threshold, on made-up texts."""

from __future__ import annotations

import random

from sluice.llm import minhash


def _template_texts(pairs: int) -> list[str]:
    """Two texts a pair. All share a template and have a similarity of 0.72; those of a pair share more, and have 0.77."""
    draw = random.Random(11)
    template = [f"t{i}" for i in range(844)]
    out = []
    for pair in range(pairs):
        both = [f"p{pair}x{draw.random()}" for _ in range(28)]
        out += [" ".join(template + both + [f"o{pair}y{draw.random()}" for _ in range(132)]) for _ in range(2)]
    return out


def test_links_within_a_template_are_all_found(spark):
    texts = _template_texts(600)
    order = list(range(len(texts)))
    random.Random(5).shuffle(order)
    docs = spark.createDataFrame([(order[i], text) for i, text in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in minhash.near_duplicates(docs).collect()}
    assert found == {order[i]: min(order[i], order[i ^ 1]) for i in range(len(texts))}


def test_rows_that_repeat_a_doc_id_are_judged_by_their_own_text(spark):
    a, b = (" ".join(f"{c}{i}" for i in range(40)) for c in "ab")
    rows = [(5, a), (5, b), (5, b), (2, b + " end"), (9, a), (None, a), (7, None)]
    found = minhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id or -1, r.component_id) for r in found.collect() if r.component_id is not None) == [
        (2, 2), (5, 2), (5, 2), (5, 5), (7, 7), (9, 5)]
