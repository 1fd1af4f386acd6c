"""Formats conversations as token sequences with a loss mask, and reads them back.

Every turn is the ids of ``<|turn|>``, the role, ``<|text|>``, the text and ``<|end|>``.
Roles and texts are encoded on their own, as plain text, and the markers' reserved ids are
spliced in between, so nothing in a text can pass for a marker.  In the formatted text a
control string inside a text is escaped as well: a backslash is put after its first
character, and one more where there are some already, which can be undone exactly.  The
loss mask follows from prefix sums over where trained segments start and end.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: What chat templates in wide use read as control strings.
CONTROLS = (TURN, TEXT, END, "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|im_start|>",
            "<|im_end|>", "<|startoftext|>", "<|endoftext|>")
TRAINED_ROLE = "assistant"
#: Texts that are encoded at once; their tokens take many times their bytes.
SLICE = 256
TOKENS = pa.struct([("ids", pa.list_(pa.int32())), ("trained", pa.list_(pa.int32()))])

_ESCAPE = regex.compile("|".join(regex.escape(c[0]) + r"(?=\\*" + regex.escape(c[1:]) + ")" for c in CONTROLS))
_UNESCAPE = regex.compile("|".join("(?<=" + regex.escape(c[0]) + r")\\(?=\\*" + regex.escape(c[1:]) + ")" for c in CONTROLS))


def escape(text: str) -> str:
    return _ESCAPE.sub(lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    return _UNESCAPE.sub("", text)


class Codec:
    """Plain text to ids and back; markers have the ids after the vocabulary's."""

    def __init__(self, definition: str):
        self.library = Tokenizer.from_str(definition)
        self.library.encode_special_tokens = True
        self.first = self.library.get_vocab_size(with_added_tokens=True)

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.library.encode_batch(texts, add_special_tokens=False)]

    def decode(self, ids: np.ndarray) -> str:
        return self.library.decode(ids.tolist(), skip_special_tokens=False)

    def turns(self, ids: np.ndarray, trained: np.ndarray) -> Iterator[tuple[str, str, str]]:
        """Role, text and the part of the text under the mask, of each turn."""
        marks = np.flatnonzero(ids >= self.first)
        for turn, text, end in marks.reshape(-1, 3):
            inside = slice(text + 1, end)
            yield (unescape(self.decode(ids[turn + 1 : text])), unescape(self.decode(ids[inside])),
                   unescape(self.decode(ids[inside][trained[inside]])))


def _encoded_turns(spark: SparkSession, role: Column, text: Column, definition: str) -> Column:
    """Ids of a turn, and 1 where training starts, -1 where it ends and 0 elsewhere."""
    shared = spark.sparkContext.broadcast(definition)

    @F.arrow_udf("ids array<int>, trained array<int>")
    def encoded(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        codec = Codec(shared.value)
        turn, text_mark, end = range(codec.first, codec.first + 3)

        def encode_slice(roles: list, texts: list) -> pa.Array:
            heads = codec.encode([escape(r or "") for r in roles])
            bodies = codec.encode([escape(t or "") for t in texts])
            sizes = np.array([len(h) + len(b) + 3 for h, b in zip(heads, bodies)])
            offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            ids, steps = np.empty(offsets[-1], np.int32), np.zeros(offsets[-1], np.int32)
            for at, role, head, body in zip(offsets, roles, heads, bodies):
                own = [turn, *head, text_mark, *body, end]
                ids[at : at + len(own)] = own
                if role == TRAINED_ROLE and body:
                    steps[at + len(head) + 2], steps[at + len(own) - 1] = 1, -1
            return pa.StructArray.from_arrays([pa.ListArray.from_arrays(offsets, x) for x in (ids, steps)], ["ids", "trained"])

        for batch in batches:
            parts = [encode_slice(*(c.slice(at, SLICE).to_pylist() for c in batch)) for at in range(0, len(batch[0]), SLICE)]
            yield pa.concat_arrays(parts) if parts else pa.array([], TOKENS)

    return encoded(role, text)


@F.arrow_udf(T.ArrayType(T.BooleanType()))
def _mask(steps: pa.Array) -> pa.Array:
    """Prefix sums of the steps: above 0 from where training starts to where it ends.

    The steps of a conversation add up to 0, so one sum runs over all of them.
    """
    inside = np.cumsum(steps.flatten().to_numpy()) > 0
    offsets = np.concatenate([[0], np.cumsum(steps.value_lengths().to_numpy())]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.array(inside))


def format_conversations(turns: DataFrame, definition: str) -> DataFrame:
    """One row per conversation: conv_id, ids and trained, the loss mask over the ids.

    ``turns`` has conv_id, turn, role and text; ``definition`` is the content of a byte-level
    tokenizer file.  Turns are ordered by number, then role and text, so repeated numbers
    have a fixed order too.  NULL texts and roles are empty; rows without a conv_id make up
    one conversation.
    """
    encoded = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                           F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "tokens", _encoded_turns(turns.sparkSession, F.col("role"), F.col("text"), definition))
    rows = encoded.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("turn", "role", "text", "tokens"))).alias("turns"))
    steps = F.flatten(F.col("turns.tokens.trained"))
    return rows.select("conv_id", F.flatten(F.col("turns.tokens.ids")).alias("ids"), _mask(steps).alias("trained"))


def read_back(formatted: DataFrame, definition: str) -> DataFrame:
    """What the token sequences say: conv_id, turns (role and text), trained_text and text.

    ``trained_text`` is what lies under the loss mask, without escapes; ``text`` is the whole
    formatted conversation.
    """
    shared = formatted.sparkSession.sparkContext.broadcast(definition)

    @F.arrow_udf("turns array<struct<role: string, text: string>>, trained_text string, text string")
    def read(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        codec = Codec(shared.value)
        for ids, masks in batches:
            found = []
            for own, mask in zip(ids, masks):
                turns = list(codec.turns(own.values.to_numpy(), mask.values.to_numpy(zero_copy_only=False)))
                found.append({"turns": [{"role": r, "text": t} for r, t, _ in turns],
                              "trained_text": "".join(t for _, _, t in turns),
                              "text": "".join(TURN + escape(r) + TEXT + escape(t) + END for r, t, _ in turns)})
            yield pa.array(found, pa.struct([
                ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
                ("trained_text", pa.string()), ("text", pa.string())]))

    return formatted.select("conv_id", read("ids", "trained").alias("r")).select("conv_id", "r.*")


def conversation_digests(turns: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Formats ``turns`` and reports per conversation what is read back from the tokens.

    Columns: conv_id, n_turns, turns_sha256 (each turn's role, a line feed, its text and a
    line feed), loss_chars and loss_sha256 (the text under the loss mask) and
    formatted_chars.  ``tokenizers`` is the folder with ``byte_bpe_50k.json``, by default
    the one named by the environment variable TOKENIZER_DIR.
    """
    with open(f"{tokenizers or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json", encoding="utf-8") as f:
        definition = f.read()
    read = read_back(format_conversations(turns, definition), definition)
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("turns_sha256"),
        F.length("trained_text").cast("long").alias("loss_chars"),
        F.sha2(F.col("trained_text").cast("binary"), 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"))
