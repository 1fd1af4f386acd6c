"""Similarity join of documents on the Jaccard similarity of their word n-grams.

Candidates come from PartEnum signatures.  Sets are banded by size so that similar sets
are in the same or in neighbouring bands.  Similar sets of a band differ in at most k
shingles, so if the shingles' domain is cut into more than k partitions, some partitions
hold the same shingles in both; each partition's content is a signature.  Many documents
have an empty partition, which says little: with ``spare`` more partitions than needed, a
set with at most so many empty ones shares a filled one with every similar set, and only
sets with more of them sign the empty ones too.

Documents that share a signature are compared by parity bitmaps, whose distance never
exceeds the sets' difference, and what remains by the sets themselves.  Groups of similar
documents are joined by a few links instead of all their pairs; a second pass looks at what
the first left apart.  No similar pair is missed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bridgeflow.llm.components import components
from bridgeflow.llm.memory import each_batch, frees_memory
from bridgeflow.llm.tables import written
from bridgeflow.llm.words import byte_table, mix, shingles, words_of

#: Documents with one signature that a task compares at a time.
BLOCK = 2_000

_TABLE = byte_table(lower=True)


def _sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    for w in words_of(texts, _TABLE):
        for a, b in zip(w.bounds[:-1], w.bounds[1:]):
            yield shingles(w.hashes[a:b], size)


def _digest(own: np.ndarray) -> bytes:
    return hashlib.blake2b(own, digest_size=16).digest()


def most_differences(sizes, percent: int):
    """How many shingles two sets can differ in that have ``sizes`` together and are similar."""
    return sizes * (100 - percent) // (100 + percent)


def _bitmap(own: np.ndarray, percent: int) -> bytes:
    """For each of some bits, whether an odd number of the set's shingles fall on it."""
    bits = 1 << max(10, int(16 * most_differences(2 * len(own), percent)).bit_length())
    return np.packbits(np.bincount((own & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1).tobytes()


class Bands:
    """Size bands: sets more than one band apart are never similar."""

    def __init__(self, percent: int):
        self.percent, self.starts = percent, [1]

    def of(self, size: int) -> int:
        while self.starts[-1] <= size:
            self.starts.append(self.starts[-1] * 100 // self.percent + 1)
        return int(np.searchsorted(self.starts, size, "right")) - 1

    def largest(self, band: int) -> int:
        while len(self.starts) < band + 2:
            self.starts.append(self.starts[-1] * 100 // self.percent + 1)
        return self.starts[band + 1] - 1


def signatures(own: np.ndarray, bands: Bands) -> np.ndarray:
    """Signatures of a sorted set, for its own band and the next one."""
    band, found = bands.of(len(own)), []
    sums = np.zeros(len(own) + 1, np.uint64)
    np.cumsum(mix(own + np.uint64(1)), out=sums[1:])
    for at in (band, band + 1):
        needed = int(most_differences(2 * bands.largest(at), bands.percent)) + 1
        spare = 0 if needed == 1 else 1 + needed // 8
        n = needed + spare
        edges = (np.arange(1, n, dtype=np.uint64) << np.uint64(32)) // np.uint64(n) << np.uint64(32)
        cuts = np.concatenate([[0], np.searchsorted(own, edges), [len(own)]])
        parts = np.arange(n, dtype=np.uint64) + np.uint64(at << 40)
        signed = mix(mix(sums[cuts[1:]] - sums[cuts[:-1]]) + parts)
        filled = cuts[1:] > cuts[:-1]
        found.append(signed[filled] if n - filled.sum() <= spare else signed)
    return np.concatenate(found)


def _sketches(text: Column, size: int, percent: int) -> Column:
    @F.arrow_udf("n_shingles long, digest binary, bitmap binary")
    @each_batch
    def sketched(texts: pa.Array) -> pa.Array:
        found = [(len(s), _digest(s), _bitmap(s, percent)) for s in _sets(texts, size)]
        columns = zip(*found) if found else ((), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.binary(), pa.binary()))],
            ["n_shingles", "digest", "bitmap"])

    return sketched(text)


def _signatures(text: Column, size: int, percent: int) -> Column:
    @F.arrow_udf("array<long>")
    @frees_memory
    def signed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bands, seen = Bands(percent), set()
        for texts in batches:
            found = []
            for own in _sets(texts, size):
                # Copies are linked by their digests; a task signs one of them.
                new = len(own) and (key := _digest(own)) not in seen
                found.append(signatures(own, bands).view(np.int64) if new else np.zeros(0, np.int64))
                if new:
                    seen.add(key)
            offsets = np.concatenate([[0], np.cumsum([len(x) for x in found])]).astype(np.int32)
            yield pa.ListArray.from_arrays(offsets, np.concatenate(found))

    return signed(text)


def _set_column(text: Column, size: int) -> Column:
    @F.arrow_udf("array<long>")
    @each_batch
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array([s.view(np.int64) for s in _sets(texts, size)], pa.list_(pa.int64()))

    return hashed(text)


def _near(sizes: np.ndarray, maps: list[bytes], percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each document, which ones the bitmaps allow to be similar to it."""
    shortest = min(map(len, maps))
    folded = np.zeros((len(maps), shortest), np.uint8)
    for i, m in enumerate(maps):
        folded[i] = np.bitwise_xor.reduce(np.frombuffer(m, np.uint8).reshape(-1, shortest), axis=0)
    folded = folded.view(np.uint64)
    for i in range(len(maps)):
        apart = np.bitwise_count(folded ^ folded[i]).sum(axis=1, dtype=np.int64)
        yield i, apart <= most_differences(sizes + sizes[i], percent)


def _candidates(percent: int, all_apart: bool):
    """Pairs within a signature's documents: enough to connect what the bitmaps allow, or
    with ``all_apart`` every allowed pair of different components."""

    def pairs(table: pa.Table) -> pa.Table:
        ids, groups = table["doc"].to_numpy(), table["component"].to_numpy()
        sizes, maps = table["n_shingles"].to_numpy(), table["bitmap"].to_pylist()
        left, right, reached = [], [], np.zeros(len(ids), bool)
        for i, near in _near(sizes, maps, percent):
            if all_apart:
                near &= (groups != groups[i]) & (ids > ids[i])
            else:  # each document hangs on the first that may be similar to it
                near &= ~reached
                near[: i + 1] = False
                reached |= near
            left.append(np.full(near.sum(), ids[i]))
            right.append(ids[near])
        return pa.table({"a": np.concatenate(left), "b": np.concatenate(right)},
                        schema=pa.schema([("a", pa.int64()), ("b", pa.int64())]))

    return pairs


def _compared(buckets: DataFrame, percent: int, all_apart: bool) -> DataFrame:
    """Candidate pairs of all buckets; a large bucket is compared block by block."""
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("doc"), blocks).cast("int")
    others = F.explode(F.sequence(F.lit(0), blocks - 1))
    rows = buckets.withColumn("own", own).withColumn("other", others).select(
        "signature", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
        "doc", "component", "n_shingles", "bitmap")
    return rows.groupBy("signature", "i", "j").applyInArrow(
        _candidates(percent, all_apart), "a long, b long").select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _similar(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs whose sets are similar."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc")).distinct()
    sets = written(texts.join(wanted, "doc", "left_semi").select("doc", _set_column(F.col("text"), size).alias("set")), "sets")
    both = pairs.join(sets.select(F.col("doc").alias("a"), F.col("set").alias("x")), "a").join(
        sets.select(F.col("doc").alias("b"), F.col("set").alias("y")), "b")
    shared, sizes = F.size(F.array_intersect("x", "y")), F.size("x") + F.size("y")
    return both.select("a", "b", shared.alias("shared"), sizes.alias("sizes")).where(
        100 * F.col("shared").cast("long") >= percent * (F.col("sizes") - F.col("shared")).cast("long")).select("a", "b")


def similar_groups(documents: DataFrame, size: int = 5, percent: int = 80, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """Each document's id, n_shingles and component_id, the smallest id that links reach.

    Documents are linked when their sets of ``size``-word shingles (A-Z in lower case) have
    a Jaccard similarity of at least ``percent`` / 100.  A text of fewer words has its
    whole word sequence as one shingle; NULL texts and those without words have none and
    are linked with nothing.  Ids are integers that identify documents; rows without an id
    keep a NULL component, and rows that repeat an id are one document.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("doc"), F.col(text_column).alias("text"))
    sketch = _sketches(F.col("text"), size, percent)
    sketches = written(texts.select("doc", sketch.alias("s")).select("doc", "s.*"), "sketches")
    filled = sketches.where((F.col("n_shingles") > 0) & F.col("doc").isNotNull())

    signed = texts.where(F.col("doc").isNotNull()).select(
        "doc", F.explode(_signatures(F.col("text"), size, percent)).alias("signature"))
    beside = Window.partitionBy("signature").orderBy("doc")
    shared = written(signed.select("doc", "signature", F.lag("doc").over(beside).alias("before"),
                                   F.lead("doc").over(beside).alias("after"))
                     .where("before IS NOT NULL OR after IS NOT NULL").select("signature", "doc").distinct(), "signatures")
    # Similar documents share many signatures; of those with the same documents, one is enough.
    counted = shared.groupBy("signature").agg(F.count("*").alias("members"), F.bit_xor(F.xxhash64("doc")).alias("who"))
    chosen = counted.where("members > 1").groupBy("members", "who").agg(F.min("signature").alias("signature"))
    details = filled.select("doc", "n_shingles", "bitmap").dropDuplicates(["doc"])
    buckets = written(shared.join(chosen, "signature").join(details, "doc").select(
        "signature", "members", "doc", "n_shingles", "bitmap"), "buckets")
    near = written(texts.join(buckets.select("doc").distinct(), "doc", "left_semi"), "texts")

    copies = filled.groupBy("digest").agg(F.min("doc").alias("b")).join(filled, "digest").select(
        F.col("doc").alias("a"), "b").where("a > b")
    first = written(_compared(buckets.withColumn("component", F.col("doc")), percent, False), "pairs")
    links = written(_similar(first, near, size, percent).union(copies), "links")
    found = components(links)
    known = buckets.join(found.withColumnRenamed("node", "doc"), "doc", "left").withColumn(
        "component", F.coalesce("component", "doc"))
    open_buckets = known.groupBy("signature").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    second = _compared(known.join(open_buckets, "signature", "left_semi"), percent, True)
    second = written(second.join(first, ["a", "b"], "left_anti"), "pairs")
    more = written(_similar(second, near, size, percent), "links")
    if not more.isEmpty():
        found = components(links.union(more))
    return sketches.join(found, F.col("doc") == F.col("node"), "left").select(
        F.col("doc").alias(id_column), "n_shingles", F.coalesce("component", "doc").alias("component_id"))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near copies among all documents: 90 of 100 word 3-grams in common."""
    return similar_groups(spark.read.parquet(f"{root}/documents.parquet"), size=3, percent=90)
