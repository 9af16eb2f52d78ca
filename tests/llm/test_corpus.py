"""Corpus operators against brute force, on small made-up texts with odd rows among them."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sluice.llm import (components, context_tree, decontamination, exchange, fingerprints, minhash, mixing, quality,
                        repeats, sharding, tokens)

SCHEMA = "doc_id long, text string, source string, part int, size string"
WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def _texts() -> list[str | None]:
    """Random texts that share passages, with exact copies, repeats of one character, and empty and NULL texts."""
    draw = random.Random(3)
    word = lambda: "".join(draw.choice("abcdeéñ") for _ in range(draw.randint(1, 6)))
    passages = [" ".join(word() for _ in range(70)) for _ in range(4)]
    out: list[str | None] = [None, "", " ", "one", "a" * 300, "a" * 120, "b c " * 200]
    for i in range(40):
        own = " ".join(word() for _ in range(draw.randint(1, 90)))
        out.append(f"{own} {draw.choice(passages)}\n{own[::-1]}" if i % 3 else own)
    return out + [out[9], out[12], out[9].replace("a", "A", 1)]


@pytest.fixture(scope="module")
def rows():
    return [(i, t, f"s{i % 3}" if i % 7 else None, i, "clash") for i, t in enumerate(_texts())]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_anchors_of_bytes_spread_evenly_over_buckets():
    draw = random.Random(5)
    texts = ["".join(draw.choice("abcdefgh ") for _ in range(5000)) for _ in range(20)]
    table = pa.table({"doc_id": range(20), "text": texts})
    anchors = np.concatenate([b.pieces.anchor for b in repeats._blocks(table, repeats.Units(words=False, kmer=20))])
    sizes = np.bincount(np.searchsorted(exchange.even_edges(50), anchors, "right"), minlength=50)
    assert sizes.max() < 2 * sizes.mean()


def test_messages_grow_with_the_text_not_with_the_partitions(spark, docs):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 60)
    try:
        scores = context_tree.score_documents(docs, F.lit(False))
        assert scores.count() == docs.count()
        count = exchange.part_count(docs)
        numbers = exchange.in_parts(docs, count).select("part").distinct().count()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert numbers <= count <= 16


def test_near_duplicates_match_brute_force(docs, rows, nothing):
    sets = {}
    for i, text, *_ in rows:
        words = WORD.findall((text or "").encode().lower())
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                a, b = sorted((group[i], group[j]))
                group = {k: a if g == b else g for k, g in group.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in minhash.near_duplicates(docs).collect()}
    assert found == {i: (len(sets[i]), group[i]) for i in sets}
    assert minhash.near_duplicates(nothing).count() == 0


def test_only_shared_buckets_get_sketches(spark):
    nodes = spark.range(4000).selectExpr("id AS node", "array(id - id % 2, 10000 + id, -1 - int(id = 7)) AS buckets")
    found = {(r.node, r.bucket) for r in minhash._shared_buckets(nodes).collect()}
    shared = {(n, n - n % 2) for n in range(4000)} | {(n, -1) for n in range(4000) if n != 7}
    assert shared <= found and len(found - shared) < 40
    assert minhash._shared_buckets(nodes.where("false")).count() == 0


def test_components_follow_every_link(spark):
    draw = random.Random(7)
    links = [(i, i + 1) for i in range(20)] + [(draw.randint(30, 90), draw.randint(30, 90)) for _ in range(45)] + [(99, 100), (99, 100), (98, 99)]
    group = {i: i for i in range(101)}
    for a, b in links:
        low, high = sorted((group[a], group[b]))
        group = {k: low if g == high else g for k, g in group.items()}
    table = lambda rows: spark.createDataFrame(rows, "a long, b long")
    for found in (components.components(table(links)), components.components(table(links[30:]), components.components(table(links[:30])))):
        assert sorted(map(tuple, found.collect())) == [(k, g) for k, g in group.items() if k != g]
    assert components.components(table([])).count() == 0


def test_benchmark_items_are_found(spark, nothing):
    draw = random.Random(5)
    item = [f"w{draw.randint(0, 9999)}" for _ in range(40)]
    changed = [*item[:20], "other", *item[21:]]
    other = [f"v{i}" for i in range(60)]
    texts = [other + item + other, changed, other, item[:15] + other, item[::-1]]
    docs = spark.createDataFrame([*((i, " ".join(t).upper(), None, 0, "") for i, t in enumerate(texts)), (9, None, None, 0, "")], SCHEMA)
    items = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "too short")], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.first_word) for r in decontamination.find_items(docs, items).collect()}
    assert found == {(0, 1, 60), (1, 1, 0)}
    assert decontamination.find_items(nothing, items).count() == 0


def test_fingerprints_follow_descending_ids(docs, rows, nothing):
    found = {r.doc_id: r for r in fingerprints.compare_edited(docs).collect()}
    for i, text, *_ in rows:
        text, after = text or "", rows[i - 1][1] or ""
        edited = text[:len(text) - len(text) // 2] + after[:len(text) // 2]
        assert found[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert found[i].fingerprint == fingerprints.sketch(text).tobytes().hex()
    assert fingerprints.compare_edited(nothing).count() == 0


def test_order_changes_a_fingerprint():
    text = " ".join(str(i * 7919) for i in range(400))
    turned = text[len(text) // 2:] + text[:len(text) // 2]
    near = fingerprints.likeness(fingerprints.sketch(text), fingerprints.sketch(text.replace("7919", "7918", 1)))
    assert near > fingerprints.likeness(fingerprints.sketch(text), fingerprints.sketch(turned)) > 0


def test_one_more_shard_takes_rows_only_into_itself(docs, nothing):
    tree = sharding.even_tree(2, 1, 3)
    found = sharding.assign_shards(docs, tree, {**tree, "new": (6, 1.0)}).collect()
    assert all(r.grown_shard in (r.shard, 6) for r in found)
    for shard in range(6):
        assert sorted(r.slot for r in found if r.shard == shard) == list(range(sum(r.shard == shard for r in found)))
    assert sharding.assign_shards(nothing, tree).count() == 0


def test_mix_comes_near_its_targets(docs, nothing):
    found = mixing.mix_sources(docs).toPandas()
    assert (found["repeats"] <= 3).all()
    sums = found.groupby("source", dropna=False).agg(taken=("taken", "sum"), target=("target", "first"))
    assert abs(sums["target"].sum() - found["size"].sum()) < 1e-6
    assert (abs(sums["taken"] - sums["target"]) < 0.1 * sums["target"]).all()
    copies = {r.doc_id: r["count"] for r in mixing.repeated(docs).groupBy("doc_id").count().collect()}
    assert copies == {r.doc_id: r.repeats for r in found.itertuples() if r.repeats}
    assert mixing.mix_sources(nothing).count() == 0


def test_tokens_round_trip(spark, docs, rows, scratch):
    from tokenizers import Tokenizer
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokens.write_tokens(docs, f"{scratch}/ids", file, files=3)
    read = tokens.read_tokens(spark, f"{scratch}/ids")
    whole = Tokenizer.from_file(file)
    wanted = {i: [*whole.encode(t or "", add_special_tokens=False).ids, tokens.END_ID] for i, t, *_ in rows}
    assert {r.doc_id: list(r.tokens) for r in read.collect()} == wanted
    sums = {r.doc_id: r.ids_crc32 for r in tokens.token_checksums(read).collect()}
    assert sums == {i: zlib.crc32(np.array(x, "<u4").tobytes()) for i, x in wanted.items()}


def test_model_is_a_distribution():
    draw = np.random.default_rng(2)
    contexts = np.unique(draw.integers(0, 1 << 8 * context_tree.DEPTH, 50).astype(np.uint64))
    keys = (contexts[:, None] << np.uint64(8) | np.arange(256, dtype=np.uint64)).reshape(-1)
    nothing = context_tree.Nodes(np.zeros(0, np.uint64), *np.zeros((3, 0)))
    cost = context_tree.costs(keys, draw.integers(0, 3, len(keys)), nothing)
    assert np.allclose(np.sum(10.0 ** -cost.reshape(-1, 256), axis=1), 1)


def _context_tree_scores(learned: list[bytes], scored: dict[int, bytes]) -> dict[int, float]:
    """log10 probabilities by context-tree weighting, node by node."""
    depth = context_tree.DEPTH
    counts, longer = defaultdict(lambda: [0, 0]), defaultdict(set)

    def steps(text: bytes):
        text = b"\n" * depth + b" ".join(WORD.findall(text.lower())) + b"\n"
        for i in range(depth, len(text)):
            for bit in range(8):
                yield text[i - depth:i][::-1], (256 | text[i]) >> (8 - bit), text[i] >> (7 - bit) & 1

    for text in learned:
        for context, decision, one in steps(text):
            for d in range(depth + 1):
                counts[decision, context[:d]][one] += 1
                if d:
                    longer[decision, context[:d - 1]].add((decision, context[:d]))

    def own(node) -> float:
        zeros, ones = counts[node]
        return math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.lgamma(zeros + ones + 1) - math.log(math.pi)

    @cache
    def deeper(node) -> float:
        return sum(own(n) if len(n[1]) == depth else np.logaddexp(own(n), deeper(n)) - math.log(2) for n in longer[node])

    @cache
    def probability(context: bytes, decision: int) -> float:
        spent, weight, estimate = 0.0, 1.0, 0.5
        for d in range(depth + 1):
            node = decision, context[:d]
            if node not in counts:
                break
            one = (counts[node][1] + 0.5) / (sum(counts[node]) + 1)
            estimate = spent + weight * one
            stay = 1 / (1 + math.exp(min(700, deeper(node) - own(node)))) if d < depth else 1
            spent, weight = spent + weight * stay * one, weight * (1 - stay)
        return estimate

    return {i: sum(math.log10(p if one else 1 - p) for context, decision, one in steps(text)
                   for p in [probability(context, decision)]) for i, text in scored.items()}


def test_tokens_equal_those_of_whole_texts():
    from tokenizers import Tokenizer
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    # Made up for the test: texts of added tokens, also cut by the end of a document, and words of no or two pieces.
    texts = ["one <|endoftext|> two", "a<|startoftext|>b<|endoftext|>", "<|endo", "ftext|> three", "", "<|ENDOFTEXT|>",
             "\u0085 ab1 cd", "x <|endoftext|", "> y <|endoftext|>", "it's \u0130b"]
    whole = Tokenizer.from_file(file)
    for some in (texts, texts[2:4], texts[6:7], texts[:1]):
        raw = [t.encode() for t in some]
        ids, ends = tokens.Encoder(file).encode(np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0, *map(len, raw)]))
        found = [ids[a:b].tolist() for a, b in zip(ends[:-1], ends[1:])]
        assert found == [[*whole.encode(t, add_special_tokens=False).ids, tokens.END_ID] for t in some]


def test_language_model_matches_brute_force(docs, rows, nothing):
    texts = {i: (text or "").encode() for i, text, *_ in rows}
    wanted = _context_tree_scores([t for i, t in texts.items() if i % 5], texts)
    found = {r.doc_id: r.score for r in context_tree.score_documents(docs, F.col("doc_id") % 5 == 0).collect()}
    assert found == pytest.approx(wanted, abs=1e-3)
    assert context_tree.score_documents(nothing, F.lit(False)).count() == 0


def test_language_model_keeps_rare_contexts(spark):
    draw = random.Random(11)
    passage = lambda letters: "".join(draw.choice(letters) for _ in range(300))
    rare, unseen = passage("qxzjkvwy"), passage("qxzjkvwy")
    texts = ["the rain in the plain " * 1000 for _ in range(120)] + [rare, rare, rare, unseen]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    score = {r.doc_id: r.score for r in context_tree.score_documents(docs, F.col("doc_id") >= 122).collect()}
    assert score[122] > 0.5 * score[123]


def test_quality_is_learned_from_documents(spark):
    draw = random.Random(1)
    good = lambda: " ".join("".join(draw.choice("abcdefgh") for _ in range(draw.randint(2, 8))) for _ in range(150)) + "."
    bad = lambda: good() + " " + "BUY!! " * 120
    rows = [(i, good() if i % 2 else bad(), i % 2) for i in range(200)] + [(200, None, None), (201, "", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.train(docs.drop("quality"), docs.where("doc_id < 120").select("doc_id", "quality"))
    found = docs.select("doc_id", "quality", quality.quality_score(model, F.col("text")).alias("score")).collect()
    held = [r for r in found if 120 <= r.doc_id < 200]
    assert np.mean([(r.score > 0.5) == bool(r.quality) for r in held]) > 0.95
    assert all(0 <= r.score <= 1 for r in found)
