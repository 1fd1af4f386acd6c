"""Merkle manifests against a plain Python tree.  All rows are made up."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from bridgeflow.llm.manifest import folded, proof_digest, row_digest, seal


def sha(*texts) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def tree(hashes: list, width: int) -> tuple[str, list]:
    """The root of a list of hashes, and for each of them what lies beside its path."""
    at, paths = list(range(len(hashes))), [[] for _ in hashes]
    while len(hashes) > 1:
        for leaf, i in enumerate(at):
            run = hashes[i // width * width:][:width]
            paths[leaf].append(("".join(run[:i % width]), "".join(run[i % width + 1:])))
        at = [i // width for i in at]
        hashes = [sha(*hashes[i : i + width]) for i in range(0, len(hashes), width)]
    return hashes[0], paths


@pytest.mark.parametrize("width", [2, 8])
def test_proofs_match_a_plain_tree(spark, width):
    r = random.Random(width)
    rows = [(g, k, sha(str(g), str(k)), r.random() < 0.5) for g, n in ((None, 1), ("a", 70), ("b", 8), ("é", 9), ("", 65))
            for k in range(n)]
    want = {}
    groups = sorted({g for g, *_ in rows}, key=lambda g: (g is not None, (g or "").encode()))
    own = {g: [leaf for h, _, leaf, _ in rows if h == g] for g in groups}
    root, above = tree([tree(own[g], width)[0] for g in groups], width)
    for g, top in zip(groups, above):
        subroot, paths = tree(own[g], width)
        want |= {leaf: (subroot, root, path + top) for leaf, path in zip(own[g], paths)}
    r.shuffle(rows)
    leaves = spark.createDataFrame(rows, "path_of string, node long, leaf string, altered boolean").repartition(5)
    presented = F.when(F.col("altered"), row_digest(F.lit("x"))).otherwise(F.col("leaf"))
    found = seal(leaves, "path_of", "node", width).withColumn("folds", folded(presented)).withColumn("proof", proof_digest()).collect()
    assert {f.leaf: (f.subroot, f.root, [tuple(p) for p in f.path]) for f in found} == want
    assert len(found) == len(rows) and all((f.folds == root) != f.altered for f in found)
    assert all(f.proof == sha(*[h for p in f.path for h in p]) for f in found)


def test_equal_keys_and_few_leaves(spark):
    schema = "g string, k long, leaf string"
    assert seal(spark.createDataFrame([], schema), "g", "k").collect() == []
    one = seal(spark.createDataFrame([(None, None, sha("a"))], schema), "g", "k").collect()
    assert [(r.subroot, r.root, r.path) for r in one] == [(sha("a"), sha("a"), [])]
    rows = [("a", 1, sha(str(i % 3))) for i in range(20)]
    copies = seal(spark.createDataFrame(rows, schema), "g", "k").collect()
    assert len(copies) == 20 and {r.root for r in copies} == {tree(sorted(r[2] for r in rows), 8)[0]}


def test_values_cannot_run_into_each_other(spark):
    rows = [("ab", "c"), ("a", "bc"), (None, "abc"), ("", "abc"), ("-", "c"), (None, None), ("é", None)]
    found = spark.createDataFrame(rows, "a string, b string").select("a", "b", row_digest("a", "b").alias("d")).collect()
    value = lambda v: "-" if v is None else f"{len(v.encode())}:{v}"
    assert [r.d for r in found] == [sha(value(a), value(b)) for a, b in rows] and len({r.d for r in found}) == len(rows)
