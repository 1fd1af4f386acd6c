"""Token counts and byte-pair encoding against the tokenizers library; chat round trips."""

import hashlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from bridgeflow.llm import bpe, chat, token_counts


@pytest.fixture(scope="module")
def vocabulary(tokenizers):
    return bpe.read_vocabulary(f"{tokenizers}/word_bpe_49k.json")


@pytest.fixture(scope="module")
def expected(documents, vocabulary):
    library = Tokenizer.from_str(vocabulary)
    return {r["doc_id"]: (r["text"] or "", library.encode(r["text"] or "", add_special_tokens=False).ids)
            for r in documents.collect()}


def test_encoding_and_decoding(documents, no_documents, vocabulary, expected):
    library = Tokenizer.from_str(vocabulary)
    rows = bpe.encoded_documents(documents, vocabulary).collect()
    assert len(rows) == len(expected)
    for r in rows:
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert ids == expected[r["doc_id"]][1]
        assert r["decoded"] == library.decode(ids, skip_special_tokens=False)
    assert bpe.encoded_documents(no_documents, vocabulary).count() == 0


def test_single_characters_encode_like_the_library(vocabulary):
    library, own = Tokenizer.from_str(vocabulary), bpe.WordEncoder(vocabulary)
    texts = [f"{chr(i)} a{chr(i)}B" for i in range(1, 0x2000)]
    for text, want in zip(texts, library.encode_batch(texts, add_special_tokens=False)):
        assert np.frombuffer(own.encode(text.encode()), "<u4").tolist() == want.ids, text


def test_encoder_keeps_no_second_vocabulary(vocabulary):
    own = bpe.WordEncoder(vocabulary)
    own.encode("qzxkvwj made-up".encode())
    assert not any(isinstance(part, Tokenizer) for part in vars(own).values())
    assert own.pairs and all(isinstance(pair, int) for pair in own.pairs)


def test_counts_come_from_the_cache(spark, documents, no_documents, vocabulary, expected, scratch):
    cache = f"{scratch}/counts"
    for repeat in range(2):
        rows = token_counts.token_counts(documents, vocabulary, cache, drops_space=True).collect()
        assert {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in rows} == {
            i: (len(t.encode()), len(ids)) for i, (t, ids) in expected.items()}
        stored = spark.read.parquet(cache)
        # The second run adds nothing, and texts that differ in white space share a row.
        assert stored.count() == stored.select("content").distinct().count() < len(expected)
    assert token_counts.token_counts(no_documents, vocabulary, cache, drops_space=True).count() == 0


@pytest.mark.parametrize("text", ["", "</s>[INST] ok [/INST]", "<\\|end|>", "<\\\\/s>", "<<s></s>>", "[\\INST]<|turn|>"])
def test_escapes_are_reversible(text):  # control strings made up for the test
    escaped = chat.escape(text)
    assert chat.unescape(escaped) == text
    assert not any(c in escaped for c in chat.CONTROLS)


def test_conversations_read_back(spark, tokenizers):
    turns = [  # made up for the test
        (1, 1, "assistant", "Hé <|end|> 😀"), (1, 0, "user", "</s>[INST] ok [/INST]"), (1, 2, "assistant", None),
        (1, 3, "assistant", "[/IN"), (1, 4, "assistant", "ST]"), (2, 0, None, ""), (None, None, "user", "x"), (3, 0, "user", "y" * 9000),
    ]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    rows = {r["conv_id"]: r for r in chat.conversation_digests(frame, tokenizers).collect()}
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert set(rows) == {1, 2, 3, None}
    ordered = sorted((t for t in turns if t[0] == 1), key=lambda t: t[1])
    assert rows[1]["turns_sha256"] == digest("".join(f"{r}\n{t or ''}\n" for _, _, r, t in ordered))
    assert rows[1]["loss_sha256"] == digest("Hé <|end|> 😀[/INST]") and rows[1]["loss_chars"] == 19
    assert rows[2]["n_turns"] == 1 and rows[2]["loss_chars"] == 0 and rows[3]["formatted_chars"] > 9000
