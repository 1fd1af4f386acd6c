"""Prepares a document corpus for training a language model.

Each stage takes the session, the documents that its predecessor kept and the folder with
the other tables, and returns the documents that go on; the last returns token streams.
``run`` writes every stage's result and hands the next one the written table, so a failed
run loses one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bridgeflow.llm import bpe, decontaminate, jaccard_join, repeats, toxicity
from bridgeflow.llm.tables import written


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that a model learned from the folder's labels calls toxic.

    Without usable labels every text scores 0.5, and all documents stay.
    """
    weights = toxicity.fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(toxicity.score(spark, F.col("text"), weights) <= 0.5)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that is alike in 80 of 100 word 5-grams."""
    groups = jaccard_join.similar_groups(docs)
    return docs.join(groups.where("component_id < doc_id"), "doc_id", "left_anti")


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages out of the texts that occur elsewhere in the documents as well."""
    cut = repeats.without_repeats(docs).withColumn("n_chars", F.length("text").cast("long"))
    return cut.select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold a benchmark item."""
    leaks = decontaminate.contained_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(leaks, "doc_id", "left_anti")


def to_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with the text that they decode to."""
    vocabulary = bpe.read_vocabulary(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    return bpe.encoded_documents(docs, vocabulary)


STAGES = [
    ("toxicity", drop_toxic),
    ("n-gram Jaccard join", drop_near_copies),
    ("substring dedup", cut_repeats),
    ("benchmark decontamination", drop_leaks),
    ("BPE encoding and decoding", to_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
