"""Small document tables with odd rows.  All texts here are made up for the tests."""

import os
import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_words string, ids string, score string"


def made_up_texts() -> list:
    r = random.Random(7)
    words = [a + b for a in ("ka", "lo", "mi", "Tu", "é", "ßo") for b in ("ra", "n", "st,", "be.", "ing")]
    text = lambda n: " ".join(r.choices(words, k=n))
    long, shared, base = text(400), text(60), text(200).split(" ")
    near = [base[:i] + ["other"] + base[i + 1 :] for i in range(0, 40, 4)]
    return [
        None, "", " \n\t ", "one", "One", "two words", "two words", long, long, long.upper(), long.replace(" ", "\n  "),
        text(80) + " " + shared + " " + text(30), shared, shared + " end", shared + " mid " + shared,
        *(" ".join(n) for n in near), " ".join(base), "a " * 90, "x" * 5000, "<|endoftext|> İ Σ\x00 ς 漢字 😀 'll",
        *(text(r.randint(1, 120)) for _ in range(40)), text(20_000),
    ]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, "en", "s", len(t or ""), "clash", None, None) for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def tokenizers() -> str:
    return os.environ["TOKENIZER_DIR"]

