"""Toxicity of texts by FTRL-proximal logistic regression over hashed word n-grams.

Features are the distinct words, word pairs and word pairs with one word between them of
a text (letters A-Z in lower case, ASCII punctuation as separators), hashed to
``2 ** FEATURE_BITS`` coordinates.  Follow-the-regularised-leader with per-coordinate
learning rates and an L1 penalty leaves a few thousand non-zero weights, which are
broadcast to score any number of texts.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bridgeflow.llm.memory import frees_memory
from bridgeflow.llm.words import Words, byte_table, mix, words_of

FEATURE_BITS = 20
TRAINING_ROWS = 16_000
EPOCHS = 4
LEARNING_RATE = 0.3
L1 = 8.0
L2 = 1.0
TOXIC_WEIGHT = 3.0

_TABLE = byte_table(lower=True, split_on=string.punctuation.encode())


class Weights(NamedTuple):
    """The non-zero weights by coordinate, in ascending order, and the intercept."""

    coordinates: np.ndarray
    values: np.ndarray
    intercept: float


def _features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """(text within the group, coordinate) of every n-gram occurrence."""
    own = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    h, shift = words.hashes, np.uint64(64 - FEATURE_BITS)
    texts, coordinates = [own], [h >> shift]
    for gap in (1, 2):
        pairs = mix(h[:-gap] * np.uint64(2 * gap + 1) + h[gap:]) >> shift
        inside = own[gap:] == own[:-gap]
        texts.append(own[gap:][inside])
        coordinates.append(pairs[inside])
    return np.concatenate(texts), np.concatenate(coordinates).astype(np.int64)


def _probability(x):
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def _ftrl(rows: list[np.ndarray], labels: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Train on the rows in order, several times; non-zero coordinates and weights."""
    z, n = np.zeros((1 << FEATURE_BITS) + 1), np.zeros((1 << FEATURE_BITS) + 1)

    def weights(i):
        rate = (1 + np.sqrt(n[i])) / LEARNING_RATE + L2
        return np.where(np.abs(z[i]) > L1, (np.sign(z[i]) * L1 - z[i]) / rate, 0)

    for _ in range(EPOCHS):
        for i, label in zip(rows, labels):
            w = weights(i)
            g = (_probability(w.sum()) - label) * (TOXIC_WEIGHT if label else 1.0)
            z[i] += g - (np.sqrt(n[i] + g * g) - np.sqrt(n[i])) / LEARNING_RATE * w
            n[i] += g * g
    w = weights(np.arange(len(z)))
    found = np.flatnonzero(w)
    return found, w[found]


@frees_memory
def _train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    keys, labels, rows = [], [], []
    for batch in batches:
        keys += batch["key"].to_pylist()
        labels += batch["label"].to_pylist()
        for words in words_of(batch["text"], _TABLE):
            texts, coordinates = _features(words)
            both = np.unique(texts << FEATURE_BITS | coordinates)
            cuts = np.searchsorted(both >> FEATURE_BITS, np.arange(1, len(words.bounds) - 1))
            # The last coordinate is in every row: the intercept.
            rows += [np.append(x, 1 << FEATURE_BITS).astype(np.int32)
                     for x in np.split(both & ((1 << FEATURE_BITS) - 1), cuts)]
    order = sorted(range(len(keys)), key=lambda i: (keys[i], labels[i], len(rows[i])))
    found, values = _ftrl([rows[i] for i in order], [labels[i] for i in order])
    yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), pa.array(values, pa.float64())],
                                     ["coordinate", "weight"])


def fit(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id",
        text_column: str = "text", label_column: str = "toxic",
        max_rows: int = TRAINING_ROWS) -> Weights:
    """Weights learned from labelled documents.

    ``labels`` has 1 for toxic and 0 for clean documents; other values are left out.  At
    most ``max_rows`` labelled documents, chosen by a hash of their id, are read, so
    training takes one task of bounded size however large the corpus is.  Without
    labelled documents every text scores 0.5.
    """
    sample = (
        labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label"))
        .where(F.col("label").isin(0, 1) & F.col("id").isNotNull())
        .select("id", "label", F.xxhash64(F.col("id").cast("string")).alias("key"))
        .orderBy("key", "id", "label").limit(max_rows)
    )
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    rows = texts.join(F.broadcast(sample), "id").select("key", "label", "text").repartition(1)
    found = rows.mapInArrow(_train, "coordinate long, weight double").toPandas().sort_values("coordinate")
    coordinates, values = found["coordinate"].to_numpy(np.int64), found["weight"].to_numpy(np.float64)
    last = coordinates == 1 << FEATURE_BITS
    return Weights(coordinates[~last], values[~last], float(values[last].sum()))


def score(spark: SparkSession, text: Column, weights: Weights) -> Column:
    """Probability (double) that ``text`` is toxic; NULL and empty texts give the intercept's."""
    shared = spark.sparkContext.broadcast(weights)

    @F.arrow_udf("double")
    @frees_memory
    def probability(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coordinates, values, intercept = shared.value
        table = np.zeros(1 << FEATURE_BITS, np.float32)
        table[coordinates] = values
        for texts in batches:
            total = np.full(len(texts), intercept)
            for words in words_of(texts, _TABLE):
                own, at = _features(words)
                hit = np.flatnonzero(table[at])
                both = np.unique(own[hit] << FEATURE_BITS | at[hit])
                weight = table[both & ((1 << FEATURE_BITS) - 1)]
                n = len(words.bounds) - 1
                total[words.first : words.first + n] += np.bincount(both >> FEATURE_BITS, weight, n)
            yield pa.array(_probability(total), pa.float64())

    return probability(text)


def held_out(id_column: Column) -> Column:
    """Whether a document is kept from training: a fifth of them, by checksum of the id."""
    return F.crc32(id_column.cast("string").cast("binary")) % 5 == 0


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document under ``root``, learned from its labels.

    Columns: doc_id, held_out (the document was kept from training), score (0 to 1) and
    predicted (1 from a score of 0.5).
    """
    documents = spark.read.parquet(f"{root}/documents.parquet")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    weights = fit(documents, labels.where(~held_out(F.col("doc_id"))))
    scored = documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                              score(spark, F.col("text"), weights).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
