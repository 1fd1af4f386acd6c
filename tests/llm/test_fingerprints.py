"""Fingerprints against the exact generalised Jaccard similarity.  All texts are made up."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from bridgeflow.llm.fingerprints import DIGITS, SAMPLES, fingerprints, likeness


def _pair(i: int, shared: dict, left: dict, right: dict) -> list:
    """Two texts with words of their own and shared ones, each as often as stated."""
    def text(counts):
        return " ".join(f"w{i}x{w}" for w, n in counts.items() for _ in range(n))
    a, b = Counter(left), Counter(right)
    for w, (x, y) in shared.items():
        a[w], b[w] = x, y
    return [(i, text(a), text(b))]


@pytest.mark.parametrize("shared,left,right,want", [
    ({"s": (1, 1), "t": (1, 1)}, {"a": 1}, {"b": 1}, 2 / 4),
    ({"s": (1, 4)}, {"a": 1}, {"b": 1}, 1 / 6),
    ({"s": (3, 5), "t": (2, 2), "u": (1, 1)}, {"a": 2}, {}, 6 / 10),
    ({"s": (1, 1)}, {str(i): 1 for i in range(9)}, {}, 1 / 10),
])
def test_samples_agree_as_often_as_texts_are_alike(spark, shared, left, right, want):
    rows = [r for i in range(1500) for r in _pair(i, shared, left, right)]
    pairs = spark.createDataFrame(rows, "id long, a string, b string")
    prints = fingerprints(pairs.select("id", F.inline(F.array(*[
        F.struct(F.lit(s).alias("side"), F.col(s).alias("text")) for s in "ab"]))))
    sides = prints.groupBy("id").pivot("side", ["a", "b"]).agg(F.first("fingerprint"))
    found = sides.agg(F.avg(likeness("a", "b"))).first()[0]
    assert found == pytest.approx(want, abs=0.012)


def test_every_document_has_a_fingerprint(documents):
    rows = fingerprints(documents.select("doc_id", "text", "n_words", F.lit("x").alias("fingerprints"))).collect()
    texts = {r.doc_id: r.text for r in documents.collect()}
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    by_words = {}
    for r in rows:
        words = tuple(sorted((texts[r.doc_id] or "").split()))
        assert len(r.fingerprint) == DIGITS * SAMPLES and r.n_words == "clash"
        assert by_words.setdefault(words, r.fingerprint) == r.fingerprint
        assert (set(r.fingerprint) == {"0"}) == (not words)
    assert len(set(by_words.values())) > 50


def test_no_documents(no_documents):
    assert fingerprints(no_documents.select("doc_id", "text")).count() == 0


def test_no_python_in_the_plan(documents):
    plan = fingerprints(documents.select("doc_id", "text"))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
