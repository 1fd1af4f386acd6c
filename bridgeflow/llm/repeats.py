"""Removes long word sequences that occur more than once in a corpus, by seed and extend.

A sequence counts as repeated from ``WINDOW`` consecutive words on.  Winnowing picks a seed
in each such window, the word 8-gram with the smallest hash, so equal windows have equal
seeds.  Documents are joined on these seeds, about one for every fourteen words.  Where a
seed is shared, the match is extended over the words on both sides of it, window by window,
and documents are joined on the windows that hold.  Overlapping windows make up the maximal
repeats, and their words are cut out everywhere.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bridgeflow.llm.memory import each_batch
from bridgeflow.llm.tables import written
from bridgeflow.llm.words import byte_table, windows, words_of

WINDOW = 35
SEED_WORDS = 8

_TABLE = byte_table()
_NONE = np.zeros(0, np.int64)


def window_seeds(hashes: np.ndarray) -> np.ndarray:
    """The seed of each window: the smallest hash of the 8-grams within it."""
    least, span, want = windows(hashes, SEED_WORDS), 1, WINDOW - SEED_WORDS + 1
    if len(least) < want:
        return np.zeros(0, np.uint64)
    while span < want:
        step = min(span, want - span)
        least, span = np.minimum(least[:-step], least[step:]), span + step
    return least


def _lists(found: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(x) for x in found])]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate([_NONE, *found]).view(np.int64))


def _values(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A list column's values and where each list starts and ends; NULL is empty."""
    sizes = column.value_lengths().fill_null(0).to_numpy()
    return column.flatten().to_numpy(), np.concatenate([[0], np.cumsum(sizes)])


@F.arrow_udf(T.StructType([T.StructField("n_words", T.LongType()), T.StructField("digest", T.BinaryType()),
                           T.StructField("seeds", T.ArrayType(T.LongType()))]))
@each_batch
def _sketch(texts: pa.Array) -> pa.Array:
    sizes, digests, seeds = [], [], []
    for w in words_of(texts, _TABLE):
        for a, b in zip(w.bounds[:-1], w.bounds[1:]):
            own = w.hashes[a:b]
            sizes.append(b - a)
            digests.append(hashlib.blake2b(own, digest_size=16).digest())
            seeds.append(np.unique(window_seeds(own)).view(np.int64))
    return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), _lists(seeds)],
                                      ["n_words", "digest", "seeds"])


@F.arrow_udf(T.ArrayType(T.LongType()))
@each_batch
def _extended(rows: pa.StructArray, seeds: pa.Array) -> pa.Array:
    """Distinct hashes of the windows around the given seeds; texts are the rows' first field."""
    found, (values, cuts) = [], _values(seeds)
    for w in words_of(rows.field(0), _TABLE):
        for i, (a, b) in enumerate(zip(w.bounds[:-1], w.bounds[1:]), w.first):
            own, wanted = w.hashes[a:b], values[cuts[i] : cuts[i + 1]].view(np.uint64)
            held = np.isin(window_seeds(own), wanted)
            found.append(np.unique(windows(own, WINDOW)[held]).view(np.int64))
    return _lists(found)


@F.arrow_udf(T.StructType([T.StructField("text", T.StringType()), T.StructField("n_words", T.LongType()),
                           T.StructField("n_removed", T.LongType())]))
@each_batch
def _cut(rows: pa.StructArray, shared: pa.Array, copied: pa.Array) -> pa.Array:
    """The texts without words in a shared window, or in one that the text itself repeats."""
    texts, kept, sizes, removed, (values, cuts) = rows.field(0), [], [], [], _values(shared)
    whole = copied.fill_null(False).to_pylist()
    for w in words_of(texts, _TABLE):
        for i, (a, b) in enumerate(zip(w.bounds[:-1], w.bounds[1:]), w.first):
            runs, n = windows(w.hashes[a:b], WINDOW), b - a
            sizes.append(n)
            gone = np.zeros(n, bool)
            if whole[i] and len(runs):
                gone[:] = True
            elif len(runs):
                order = np.sort(runs)
                again = order[1:][order[1:] == order[:-1]]
                at = np.flatnonzero(np.isin(runs, np.concatenate([values[cuts[i] : cuts[i + 1]].view(np.uint64), again])))
                edges = np.bincount(at, minlength=n + 1) - np.bincount(at + WINDOW, minlength=n + 1)
                gone = np.cumsum(edges)[:n] > 0
            removed.append(int(gone.sum()))
            if not removed[-1]:
                kept.append(texts[i].as_py())
                continue
            # Keep what runs from a kept word to the next removed one.
            turns = np.flatnonzero(np.diff(np.concatenate([[True], gone, [True]]).astype(np.int8)))
            first, last = turns[::2], turns[1::2]
            ends = np.where(last < n, w.starts[np.minimum(a + last, b - 1)], w.ends[b - 1])
            kept.append(b"".join(w.data[x:y].tobytes() for x, y in zip(w.starts[a + first], ends)).decode())
    return pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array(sizes, pa.int64()),
                                       pa.array(removed, pa.int64())], ["text", "n_words", "n_removed"])


def _held_twice(rows: DataFrame, value: str) -> DataFrame:
    """doc and a list of the values that another document has as well."""
    beside = Window.partitionBy(value).orderBy("doc")
    return (rows.select("doc", value, F.lag("doc").over(beside).alias("before"), F.lead("doc").over(beside).alias("after"))
            .where("before IS NOT NULL OR after IS NOT NULL").groupBy("doc").agg(F.collect_list(value).alias(f"{value}s")))


def without_repeats(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``documents`` with repeated passages cut out of the text, and n_words and n_removed.

    A word (a longest run without white space) goes when it lies in a window of 35
    consecutive words that also starts elsewhere in the corpus, in the same document or
    another one; windows are those of the input.  Other text is left as it is.  NULL texts
    stay NULL with 0 words.  Rows that repeat an id count as copies; rows without one lose
    only what they repeat themselves.  Input columns named like the new ones are replaced.
    """
    text = F.col(text_column)
    sketches = written(documents.select(F.col(id_column).alias("doc"), _sketch(text).alias("s"))
                       .where("doc IS NOT NULL").select("doc", "s.*").where(F.col("n_words") >= WINDOW), "seeds")
    # Copies go as a whole; one of them stands for all when others are compared with them.
    copies = sketches.groupBy("digest").agg(F.count("*").alias("rows"), F.min("doc").alias("first"))
    known = sketches.select("doc", "digest").join(copies, "digest")
    copied = known.where("rows > 1").select("doc").distinct()
    standing = sketches.join(known.where("doc > first").select("doc"), "doc", "left_anti").dropDuplicates(["doc"])
    seeds = _held_twice(standing.select("doc", F.explode("seeds").alias("seed")), "seed")
    # Both joins take the same rows by the same key, so that texts are shuffled once.  Whole rows
    # are passed on for this: each join would else leave out other columns than the other one.
    row = F.struct(text, *(F.col(f"`{c}`") for c in documents.columns if c != text_column))
    known = documents.where(F.col(id_column).isNotNull())
    found = known.join(seeds.withColumnRenamed("doc", "_doc"), F.col(id_column) == F.col("_doc"))
    windowed = found.select("_doc", F.explode(_extended(row, F.col("seeds"))).alias("window")).withColumnRenamed("_doc", "doc")
    repeats = _held_twice(windowed.repartition("window").distinct(), "window").join(
        copied.withColumn("copied", F.lit(True)), "doc", "full").select(
        F.col("doc").alias("_doc"), F.col("windows").alias("_windows"), F.col("copied").alias("_copied"))
    found = known.join(repeats, F.col(id_column) == F.col("_doc"), "left").unionByName(
        documents.where(F.col(id_column).isNull()), allowMissingColumns=True)
    found = found.withColumn("_cut", _cut(row, F.col("_windows"), F.col("_copied")))
    return found.withColumns({text_column: F.col("_cut.text"), "n_words": F.col("_cut.n_words"),
                              "n_removed": F.col("_cut.n_removed")}).drop("_doc", "_windows", "_copied", "_cut")


def plain_words(text: Column) -> Column:
    """The words of ``text`` joined by one space; NULL is empty."""
    return F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), "[\t-\r ]+", " "))


def repeat_removal(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document are repeats, and a digest of the words that stay."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return without_repeats(documents).select(
        "doc_id", "n_words", "n_removed", F.sha2(plain_words(F.col("text")).cast("binary"), 256).alias("kept_sha256"))
