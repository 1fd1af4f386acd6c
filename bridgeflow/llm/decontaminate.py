"""Finds benchmark items inside documents by MinHash containment search.

An item leaks into a document when at least ``threshold`` of the item's distinct word
5-grams occur in it.  Comparing equal-sized signatures would miss short items in long
documents, so the sketch size follows the item: items are partitioned by size, and an item
of n shingles in a partition of sizes up to u keeps its floor((1 - threshold) * u) + 1
smallest shingle hashes.  A document with enough of the item holds at least one of these,
so the search misses nothing.  The exact count of shared shingles then decides.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bridgeflow.llm.memory import frees_memory
from bridgeflow.llm.tables import written
from bridgeflow.llm.words import byte_table, shingles, words_of

SHINGLE_WORDS = 5
THRESHOLD = 0.8
#: Documents are first tested on so many leading bits of a shingle's hash.
FILTER_BITS = 20

_TABLE = byte_table(lower=True, split_on=string.punctuation.encode())


@F.arrow_udf(T.ArrayType(T.LongType()))
def shingle_hashes(texts: pa.Array) -> pa.Array:
    """Distinct hashes of the word 5-grams; fewer words count as one, no words as none."""
    found = [shingles(w.hashes[a:b], SHINGLE_WORDS).view(np.int64)
             for w in words_of(texts, _TABLE) for a, b in zip(w.bounds[:-1], w.bounds[1:])]
    return _lists(found)


def _lists(found: list[np.ndarray]) -> pa.Array:
    offsets = np.zeros(len(found) + 1, np.int32)
    np.cumsum([len(x) for x in found], out=offsets[1:])
    return pa.ListArray.from_arrays(offsets, np.concatenate(found) if found else np.zeros(0, np.int64))


@F.arrow_udf(T.IntegerType())
def run_words(texts: pa.Array) -> pa.Array:
    """How many words the shingles of an item have: five, or all words of a shorter item."""
    return pa.array(np.concatenate([np.zeros(0, np.int64), *(
        np.minimum(np.diff(w.bounds), SHINGLE_WORDS) for w in words_of(texts, _TABLE))]), pa.int32())


def _known_shingles(spark: SparkSession, text: Column, known: dict[int, np.ndarray]) -> Column:
    """Distinct shingle hashes of ``text`` whose leading bits are in ``known``.

    ``known`` has a table for each number of words that items' shingles have, with an entry
    for each value of the leading bits, so its size is fixed; with very many items it lets
    more through, and the join after it sorts them out.
    """
    shared = spark.sparkContext.broadcast({size: np.packbits(table) for size, table in known.items()})

    @F.arrow_udf("array<long>")
    @frees_memory
    def found_in(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        from bridgeflow.llm.words import runs_of

        tables = {size: np.unpackbits(table).astype(bool) for size, table in shared.value.items()}
        for texts in batches:
            found = []
            for w in words_of(texts, _TABLE):
                own = [[np.zeros(0, np.uint64)] for _ in w.bounds[1:]]
                for size, table in tables.items():
                    runs = runs_of(w.hashes, size, SHINGLE_WORDS)
                    hits = np.flatnonzero(table[runs >> np.uint64(64 - FILTER_BITS)])
                    cuts = np.searchsorted(hits, w.bounds)
                    for text_runs, b, i, j in zip(own, w.bounds[1:], cuts[:-1], cuts[1:]):
                        if i < j:  # a run that goes on into the next text is not one
                            at = hits[i:j]
                            text_runs.append(runs[at[at <= b - size]])
                found += [np.unique(np.concatenate(x)).view(np.int64) for x in own]
            yield _lists(found)

    return found_in(text)


def item_shingles(items: DataFrame, id_column: str, text_column: str, threshold: float) -> DataFrame:
    """A row for each item and shingle: item_id, run_words, n_shingles, shingle, in_sketch."""
    sets = items.select(F.col(id_column).alias("item_id"), run_words(text_column).alias("run_words"),
                        shingle_hashes(text_column).alias("set"))
    rows = sets.select("item_id", "run_words", F.size("set").alias("n_shingles"), F.explode("set").alias("shingle")).distinct()
    # Sizes are partitioned by powers of two.
    upper = F.pow(F.lit(2), F.ceil(F.log2("n_shingles")))
    keep = F.floor((1 - F.lit(threshold)) * upper + 1e-9) + 1
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy("shingle"))
    return rows.withColumn("in_sketch", rank <= keep)


def candidate_pairs(rows: DataFrame, index: DataFrame) -> DataFrame:
    """Documents (id, shingle) and items that share a shingle of the item's sketch."""
    return rows.join(index.where("in_sketch"), "shingle").select("id", "item_id", "n_shingles").distinct()


def contained_items(documents: DataFrame, items: DataFrame, id_column: str = "doc_id",
                    text_column: str = "text", item_id_column: str = "item_id",
                    item_text_column: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds.

    Columns: the document's id, item_id, n_shingles (distinct ones of the item), n_shared
    and containment.  NULL and empty texts and items are in no pair, an item of fewer than
    five words is in every text that has these words in a row, and repeated rows count once.
    """
    spark = documents.sparkSession
    index = written(item_shingles(items, item_id_column, item_text_column, threshold), "benchmark-shingles")
    leading = F.shiftrightunsigned("shingle", 64 - FILTER_BITS).cast("int")
    # Collected: one row for each leading value and number of words at most.
    leads = index.select("run_words", leading.alias("at")).distinct().toPandas()
    known = {int(size): np.zeros(1 << FILTER_BITS, bool) for size in leads["run_words"].unique()}
    for size, table in known.items():
        table[leads["at"][leads["run_words"] == size].to_numpy(np.int64)] = True
    hits = documents.select(
        F.col(id_column).alias("id"), _known_shingles(spark, F.col(text_column), known).alias("set"))
    hits = written(hits.where(F.size("set") > 0), "benchmark-hits")
    rows = hits.select("id", F.explode("set").alias("shingle"))
    pairs = candidate_pairs(rows, index).alias("pair")
    wanted = pairs.join(index.alias("item"), F.expr("pair.item_id <=> item.item_id AND pair.n_shingles = item.n_shingles"))
    wanted = wanted.select("pair.*", "item.shingle").alias("wanted")
    shared = wanted.join(rows.alias("row"), F.expr("wanted.id <=> row.id AND wanted.shingle = row.shingle")).groupBy(
        "wanted.id", "wanted.item_id", "wanted.n_shingles").agg(F.count_distinct("wanted.shingle").alias("n_shared"))
    return shared.select(
        F.col("id").alias(id_column), "item_id", F.col("n_shingles").cast("long"), "n_shared",
        (F.col("n_shared") / F.col("n_shingles")).alias("containment"),
    ).where(F.col("containment") >= threshold)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every document under ``root`` that holds a benchmark item, with the items it holds."""
    return contained_items(spark.read.parquet(f"{root}/documents.parquet"),
                           spark.read.parquet(f"{root}/benchmark.parquet"))
