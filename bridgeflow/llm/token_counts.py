"""Token counts from a stored cache, so that no content is encoded twice.

The cache is a Parquet table with the digest of a text's content, the digest of the
tokenizer and the count.  Texts that differ only in white space share a digest where the
tokenizer drops white space.  A run encodes one text for each digest that the cache lacks,
appends the counts and then joins every document with its own.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bridgeflow.llm.memory import frees_memory
from bridgeflow.llm.tables import written
from bridgeflow.session import new_run_dir, path_exists

CACHE_SCHEMA = "content string, tokenizer string, n_tokens long"
CONTEXT_TOKENS = 2048
CACHED_CHUNKS = 600_000


def content_digest(text: Column, drops_space: bool) -> Column:
    text = F.coalesce(text, F.lit(""))
    if drops_space:
        text = F.trim(F.regexp_replace(text, r"[\t-\r ]+", " "))
    return F.sha2(text.cast("binary"), 256)


class ChunkCounts(dict):
    """Token counts of text between white space, as the tokenizers library gives them."""

    def __init__(self, definition: str):
        super().__init__()
        self.library = Tokenizer.from_str(definition)
        self.library.no_truncation()
        self.library.no_padding()

    def __missing__(self, chunk: bytes) -> int:
        n = len(self.library.encode(chunk.decode(), add_special_tokens=False).ids)
        if len(self) >= CACHED_CHUNKS:
            self.clear()
        if len(chunk) <= 64:
            self[chunk] = n
        return n


def count_tokens(spark: SparkSession, text: Column, definition: str, drops_space: bool) -> Column:
    """Tokens of ``text`` (long), without added special tokens.

    A tokenizer that drops white space never joins text over it, so there each piece between
    white space is encoded once and its count used again.
    """
    shared = spark.sparkContext.broadcast(definition)

    @F.arrow_udf("long")
    @frees_memory
    def counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = ChunkCounts(shared.value)
        for texts in batches:
            if drops_space:
                raw = texts.cast(pa.binary()).to_pylist()
                yield pa.array([sum(map(known.__getitem__, (x or b"").split())) for x in raw], pa.int64())
            else:
                yield pa.array([len(known.library.encode(x or "", add_special_tokens=False).ids)
                                for x in texts.to_pylist()], pa.int64())

    return counts(text)


def _read(spark: SparkSession, cache: str, tokenizer: str) -> DataFrame:
    """Counts by content; one row each, also if two runs have added the same content."""
    stored = (spark.read.schema(CACHE_SCHEMA).parquet(cache) if path_exists(spark, cache)
              else spark.createDataFrame([], CACHE_SCHEMA))
    return stored.where(F.col("tokenizer") == tokenizer).groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))


def token_counts(documents: DataFrame, definition: str, cache: str, drops_space: bool = False,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each document's id, n_bytes (UTF-8) and n_tokens, adding what is new to ``cache``.

    ``definition`` is the content of a tokenizer file, ``cache`` a folder shared by the
    cluster.  NULL texts count as empty.  Rows that repeat are all returned.
    """
    spark = documents.sparkSession
    tokenizer = hashlib.sha256(definition.encode()).hexdigest()
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    digests = written(texts.select(
        "id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
        content_digest(F.col("text"), drops_space).alias("content")), "content-digests")
    misses = digests.join(_read(spark, cache, tokenizer), "content", "left_anti")
    # The smallest id, so that a step that is repeated chooses the same text.
    chosen = misses.groupBy("content").agg(F.min("id").alias("chosen"))
    fresh = texts.join(chosen, texts["id"].eqNullSafe(chosen["chosen"]), "left_semi").select(
        content_digest(F.col("text"), drops_space).alias("content"), F.lit(tokenizer).alias("tokenizer"),
        count_tokens(spark, F.col("text"), definition, drops_space).alias("n_tokens"))
    fresh.write.mode("append").parquet(cache)
    return digests.join(_read(spark, cache, tokenizer), "content").select(
        F.col("id").alias(id_column), "n_bytes", "n_tokens")


def document_lengths(spark: SparkSession, root: str, tokenizers: str | None = None,
                     cache: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 2,048 tokens.

    ``tokenizers`` is the folder with ``word_bpe_49k.json``, by default the one named by
    the environment variable TOKENIZER_DIR.  Without ``cache`` the counts are stored in a
    new folder.
    """
    with open(f"{tokenizers or os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", encoding="utf-8") as f:
        definition = f.read()
    documents = spark.read.parquet(f"{root}/documents.parquet")
    counts = token_counts(documents, definition, cache or new_run_dir(spark, "token-counts"), drops_space=True)
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
