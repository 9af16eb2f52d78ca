"""Text quality by attention-based multiple-instance learning.

A document is a bag of passages, and only the document has a label. Every passage is encoded from how
kinds of characters follow each other and how its words repeat. Gated attention learns from the document labels which
passages decide, and the score comes from the weighted mean of the passage codes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.common import documents, range_hashes, text_blocks, word_bounds

PASSAGE_WORDS = 48
# Labelled documents that the model is fitted on; they are chosen by a hash of doc_id.
TRAINING_DOCUMENTS = 6000
HIDDEN, ATTENTION = 24, 12
STEPS, BATCH = 800, 256
THRESHOLD = 0.3

# Kinds of characters: lower case, upper case, digits, blanks, line breaks, beyond ASCII, and groups of marks.
_KINDS = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\r\n\v\f", ".,;:", "!?",
          "|/\\-_", "#$%&*+=~^@<>", "\"'`()[]{}"]
_KIND = np.full(256, len(_KINDS))
for _i, _characters in enumerate(_KINDS):
    _KIND[list(_characters.encode())] = _i
N_KINDS = len(_KINDS) + 1
FEATURES = N_KINDS * N_KINDS + 3


def passages(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features of all passages of a block, and each document's first passage. A text without words is one empty passage."""
    starts, ends, firsts = word_bounds(data, offsets)
    words = np.diff(firsts)
    count = np.maximum(1, -(-words // PASSAGE_WORDS))
    first = np.concatenate([[0], np.cumsum(count)])
    doc = np.repeat(np.arange(len(words)), words)
    of_word = first[doc] + (np.arange(len(starts)) - firsts[doc]) // PASSAGE_WORDS
    n = first[-1]
    out = np.zeros((n, FEATURES), np.float32)
    if not len(starts):
        return out, first
    # A passage reaches up to the next one; what stands before a document's first word belongs to its first passage.
    begins = np.zeros(len(data), np.int64)
    opens = np.concatenate([[True], of_word[1:] != of_word[:-1]])
    begins[starts[opens]] = np.diff(of_word[opens], prepend=0)
    place = np.cumsum(begins)
    kind = _KIND[data]
    pairs = np.bincount(place[1:] * N_KINDS * N_KINDS + kind[:-1] * N_KINDS + kind[1:], minlength=n * N_KINDS * N_KINDS)
    size = np.maximum(1, np.bincount(place, minlength=n))[:, None]
    out[:, :N_KINDS * N_KINDS] = np.sqrt(pairs.reshape(n, -1) / size)
    hashes = range_hashes(data, starts, ends)
    total = np.maximum(1, np.bincount(of_word, minlength=n))
    again = np.concatenate([[False], (hashes[1:] == hashes[:-1]) & (of_word[1:] == of_word[:-1])])
    distinct = np.unique(hashes ^ (of_word.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)[1]
    out[:, -3] = np.bincount(of_word, again, n) / total
    out[:, -2] = np.bincount(of_word[distinct], minlength=n) / total
    out[:, -1] = np.bincount(of_word, ends - starts, n) / total / 10
    return out, first


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Model:
    """Weights of the passage encoder, the gated attention and the document score."""

    weights: dict[str, np.ndarray]

    def forward(self, x: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        """All layers for passages ``x`` of documents that start at ``first``."""
        w, bags = self.weights, np.diff(first)
        code = np.tanh((x - w["mean"]) / w["spread"] @ w["encode"] + w["encode0"])
        look, gate = np.tanh(code @ w["look"]), _sigmoid(code @ w["gate"])
        raw = (look * gate) @ w["attend"]
        raw = np.exp(raw - np.repeat(np.maximum.reduceat(raw, first[:-1]), bags))
        share = raw / np.repeat(np.add.reduceat(raw, first[:-1]), bags)
        pooled = np.add.reduceat(share[:, None] * code, first[:-1])
        return {"code": code, "look": look, "gate": gate, "share": share, "pooled": pooled,
                "score": _sigmoid(pooled @ w["decide"] + w["decide0"])}

    def gradients(self, x: np.ndarray, first: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        """Slopes of the mean log loss for each trained weight."""
        w, bags, y = self.weights, np.diff(first), self.forward(x, first)
        error = (y["score"] - label) / len(label)
        to_pooled = np.repeat(error, bags)[:, None] * w["decide"]
        worth = (to_pooled * y["code"]).sum(axis=1)
        to_raw = y["share"] * (worth - np.repeat(np.add.reduceat(y["share"] * worth, first[:-1]), bags))
        to_both = to_raw[:, None] * w["attend"]
        to_look = to_both * y["gate"] * (1 - y["look"] ** 2)
        to_gate = to_both * y["look"] * y["gate"] * (1 - y["gate"])
        to_code = y["share"][:, None] * to_pooled + to_look @ w["look"].T + to_gate @ w["gate"].T
        to_code *= 1 - y["code"] ** 2
        return {"encode": ((x - w["mean"]) / w["spread"]).T @ to_code, "encode0": to_code.sum(axis=0),
                "look": y["code"].T @ to_look, "gate": y["code"].T @ to_gate,
                "attend": (y["look"] * y["gate"]).T @ to_raw, "decide": y["pooled"].T @ error, "decide0": error.sum()}


def fit(bags: list[np.ndarray], labels: np.ndarray) -> Model:
    """A model of passage features and document labels; the same input gives the same model."""
    draw = np.random.default_rng(7)
    every = np.concatenate(bags)
    w = {"mean": every.mean(axis=0), "spread": every.std(axis=0) + 0.02,
         "encode": draw.normal(0, FEATURES ** -0.5, (FEATURES, HIDDEN)), "encode0": np.zeros(HIDDEN),
         "look": draw.normal(0, HIDDEN ** -0.5, (HIDDEN, ATTENTION)),
         "gate": draw.normal(0, HIDDEN ** -0.5, (HIDDEN, ATTENTION)),
         "attend": draw.normal(0, 1, ATTENTION), "decide": draw.normal(0, HIDDEN ** -0.5, HIDDEN), "decide0": np.zeros(())}
    model = Model(w)
    trained = [k for k in w if k not in ("mean", "spread")]
    slope, square = ({k: np.zeros_like(w[k]) for k in trained} for _ in range(2))
    for step in range(1, STEPS + 1):
        chosen = draw.integers(0, len(bags), min(BATCH, len(bags)))
        some = [bags[i] for i in chosen]
        first = np.concatenate([[0], np.cumsum([len(b) for b in some])])
        for k, g in model.gradients(np.concatenate(some), first, labels[chosen]).items():
            g = g + 1e-4 * w[k]
            slope[k] = 0.9 * slope[k] + 0.1 * g
            square[k] = 0.99 * square[k] + 0.01 * g * g
            rate = 0.01 * (1 - step / (STEPS + 1))
            w[k] = w[k] - rate * (slope[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-8)
    return model


def train(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit a model on ``docs`` (doc_id, text) and ``labels`` (doc_id, quality 0 or 1).

    Only passage features of at most TRAINING_DOCUMENTS documents come to the driver.
    Rows without a label don't count; of repeated ones the lower label does. Without labels every text scores 1.
    """
    chosen = (labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS))

    @F.arrow_udf("array<float>")
    def features(text: pa.Array) -> pa.Array:
        out = []
        for _first, _last, data, offsets in text_blocks(pa.record_batch([text], names=["text"])):
            x, first = passages(data, offsets)
            out += [x[a:b].reshape(-1) for a, b in zip(first[:-1], first[1:])]
        return pa.array(out, pa.list_(pa.float32()))

    rows = (docs.select("doc_id", "text").join(chosen, "doc_id").dropDuplicates(["doc_id"])
            .select("doc_id", "quality", features("text").alias("x")).toArrow().sort_by("doc_id"))
    if not len(rows):
        return Model({"empty": np.zeros(0)})
    return fit([np.array(x.values).reshape(-1, FEATURES) for x in rows["x"]], rows["quality"].to_numpy().astype(float))


def quality_score(model: Model, text: Column) -> Column:
    """Score of a text from 0 to 1; a NULL text counts as empty."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        out = [np.zeros(0)]
        for _first, _last, data, offsets in text_blocks(pa.record_batch([texts], names=["text"])):
            out.append(model.forward(*passages(data, offsets))["score"] if "decide" in model.weights
                       else np.ones(len(offsets) - 1))
        return pa.array(np.concatenate(out), pa.float64())

    return score(text)


def held_out() -> Column:
    """Documents kept from training: the CRC-32 of doc_id is divisible by 5."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(True))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for each document, learned from the labelled ones that aren't held out."""
    docs = documents(spark, data_dir)
    model = train(docs, spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out()))
    return (docs.select("doc_id", held_out().alias("held_out"), quality_score(model, F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))
