"""From raw documents to token files: the stages a corpus passes before training.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it keeps, with the columns of the
documents table; the last one returns what it wrote. ``run`` writes each result as Parquet in
the shared work folder and reads it again, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm import decontamination, minhash, mixing, quality, tokens
from sluice.llm.common import staged
from sluice.session import ship_package, work_dir


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    ship_package(spark)
    model = quality.train(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return docs.where(quality.quality_score(model, F.col("text")) >= quality.THRESHOLD)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest doc_id. A NULL doc_id stays."""
    groups = minhash.near_duplicates(docs)
    later = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(later, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without any item of the benchmark."""
    found = decontamination.find_items(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them: up to three times, or not at all."""
    return mixing.repeated(docs)


def write_token_files(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the documents' token ids and return them as read back: doc_id, n_tokens, tokens."""
    path = os.path.join(work_dir(spark, "corpus-tokens"), "ids")
    tokens.write_tokens(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return tokens.read_tokens(spark, path)


STAGES = [
    ("quality", keep_good_texts),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_items),
    ("mixing", mix_to_weights),
    ("tokens", write_token_files),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages on the documents of a data folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name)
    return docs
