"""Byte-pair encoding and decoding of text columns, exact to the vocabulary file.

A word's encoding is found without replaying merges.  For every prefix of a word, exactly
one token can come last in its encoding.  An automaton over the vocabulary lists the tokens
that end at each place, longest first; the right one is the first that is compatible with
the last token of the prefix before it.  Following these tokens back from the word's end
gives its ids.

Encodings are binary columns of little-endian unsigned 32-bit ids, the form in which token
streams are stored for training.
"""

from __future__ import annotations

import json
import os
import struct
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from bridgeflow.llm.memory import frees_memory

CACHED_WORDS = 500_000
CACHED_PAIRS = 400_000
SLICE = 256
_END = "\x00"


def byte_characters() -> list[str]:
    """The character that byte-level vocabularies write for each byte: itself where Latin-1
    has a visible one, else the next free character from U+0100 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    free = iter(range(256, 512))
    return [chr(b if b in visible else next(free)) for b in range(256)]


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordEncoder(dict):
    """Ids (as bytes) of text between white space; what was encoded lately is kept.

    For vocabularies with an end-of-word mark whose tokens never span white space.
    """

    def __init__(self, definition: str):
        super().__init__()
        spec, library = json.loads(definition), Tokenizer.from_str(definition)
        # Only these two are kept, not the library's own copy of the vocabulary.
        self.normalizer, self.pre_tokenizer = library.normalizer, library.pre_tokenizer
        model, mark = spec["model"], spec["model"]["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        if any(not t["special"] or t["normalized"] for t in spec["added_tokens"]) or not mark:
            raise ValueError("the vocabulary needs an end-of-word mark and plain special tokens")
        self.pieces = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        self.characters = byte_characters()
        # How each token came about: the merge's rank and its two parts.
        ids, self.made, self.merges, self.pairs = model["vocab"], {}, {}, {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            self.merges[ids[left], ids[right]] = rank
            self.made.setdefault(ids[left + right], (rank, ids[left], ids[right]))
        self.endings, self.sizes = ahocorasick.Automaton(), {}
        for token, i in ids.items():
            if token not in self.special:
                plain = token.removesuffix(mark)
                self.sizes[i] = len(plain)
                self.endings.add_word(plain + _END * token.endswith(mark), i)
        self.endings.make_automaton()
        # Special tokens as a text may hold them, to be cut out before anything else.
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")").split

    def compatible(self, a: int, b: int) -> bool:
        """Whether ``a`` then ``b`` is the encoding of their joined text.

        It is unless some merge over the border came before those inside; the merges are
        undone from the latest on, keeping the two tokens at the border.
        """
        before = len(self.merges)
        while True:
            if self.merges.get((a, b), before) < before:
                return False
            left, right = self.made.get(a), self.made.get(b)
            if left and (not right or left[0] > right[0]):
                before, a = left[0], left[2]
            elif right:  # of equal merges the left one comes first
                before, b = right[0] + 1, right[1]
            else:
                return True

    def encode_word(self, word: str) -> list[int]:
        """Ids of one word, given in the vocabulary's byte characters."""
        n, sizes, pairs = len(word), self.sizes, self.pairs
        last = [-1] * (n + 1)
        for at, i in self.endings.iter(word + _END):
            end = at + 1 if at < n else n
            if last[end] >= 0 or at == n - 1:  # the last character counts with its end mark only
                continue
            start = end - sizes[i]
            if start:
                before = last[start]
                pair = before << 32 | i  # one number takes half of a tuple's memory
                fits = pairs.get(pair)
                if fits is None:
                    if len(pairs) >= CACHED_PAIRS:
                        pairs.clear()
                    fits = pairs[pair] = self.compatible(before, i)
                if not fits:
                    continue
            last[end] = i
        ids, end = [], n
        while end:
            ids.append(last[end])
            end -= sizes[last[end]]
        return ids[::-1]

    def encode_chunk(self, chunk: str) -> bytes:
        if chunk.isprintable() and (chunk.isascii() or max(chunk) < "\u0100") and "<" not in chunk:
            # Latin letters and signs: normalising only changes their case.
            words = self.pieces(chunk.lower())
            if words != [chunk]:
                return b"".join([self[w.encode()] for w in words])
            if not chunk.isascii():
                words = ["".join(map(self.characters.__getitem__, chunk.encode()))]
            return _packed(self.encode_word(words[0]))
        ids = []
        for part in self.cut(chunk):
            if part in self.special:
                ids.append(self.special[part])
            else:
                words = self.pre_tokenizer.pre_tokenize_str(self.normalizer.normalize_str(part))
                ids += [i for word, _ in words for i in self.encode_word(word)]
        return _packed(ids)

    def __missing__(self, chunk: bytes) -> bytes:
        ids = self.encode_chunk(chunk.decode())
        if len(self) >= CACHED_WORDS:
            self.clear()
        if len(chunk) <= 64:
            self[chunk] = ids
        return ids

    def encode(self, text: bytes) -> bytes:
        return b"".join(map(self.__getitem__, text.split()))


class TokenTexts(list):
    """Each id's token, as text."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        tokens = {i: t for t, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
        super().__init__(tokens.get(i, "") for i in range(max(tokens) + 1))

    def decode(self, ids: bytes) -> str:
        return " ".join(map(self.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def read_vocabulary(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()


def encoded_documents(documents: DataFrame, vocabulary: str, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """Each document's id, its token ids (binary) and decoded, the text that they give.

    ``vocabulary`` is the content of a tokenizer file.  NULL and empty texts have no ids;
    special tokens written out in a text get their own, as the file's library does.
    Decoding joins the tokens by one space, special tokens included.  Every row gives one.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    @frees_memory
    def converted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Made anew in each task: workers live on, and later steps need their memory.
        encoder, tokens = WordEncoder(shared.value), TokenTexts(shared.value)
        for batch in batches:
            for at in range(0, len(batch), SLICE):  # small batches keep the worker small
                part = batch.slice(at, SLICE)
                ids = [encoder.encode(x or b"") for x in part[1].cast(pa.binary()).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part[0], pa.array(ids, pa.binary()), pa.array(map(tokens.decode, ids), pa.string())],
                    [id_column, "ids", "decoded"])

    rows = documents.select(id_column, F.col(text_column).alias("_text"))
    return rows.mapInArrow(converted, T.StructType([
        rows.schema[0], T.StructField("ids", T.BinaryType()), T.StructField("decoded", T.StringType())]))


def token_streams(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Length and digests of every document's token ids and of the text they decode to.

    ``tokenizers`` is the folder with ``word_bpe_49k.json``, by default the one named by
    the environment variable TOKENIZER_DIR.
    """
    vocabulary = read_vocabulary(f"{tokenizers or os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    return encoded_documents(spark.read.parquet(f"{root}/documents.parquet"), vocabulary).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
