"""The prefix trie against a plain Python one.  All conversations are made up."""

import hashlib
import random
from collections import defaultdict

import pytest

from bridgeflow.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, node string"


def plain_trie(conversations: dict) -> dict:
    """Each node's row by smallest member and depth, from sequences of (role, text)."""
    members, children = defaultdict(list), defaultdict(list)
    for c in sorted(conversations):
        for depth in range(len(conversations[c]) + 1):
            members[conversations[c][:depth]].append(c)
    for key in members:
        if key:
            children[key[:-1]].append(key)
    leaves, saved, rows = {}, {}, {}
    for key in sorted(members, key=len, reverse=True):
        own, size = members[key], len(key[-1][1].encode()) if key else 0
        leaves[key] = sum(leaves[c] for c in children[key]) or 1
        saved[key] = sum(saved[c] for c in children[key]) + (len(own) - 1) * size
        ends = ",".join(str(c) for c in own if len(conversations[c]) == len(key))
        rows[own[0], len(key)] = (own[0], len(key), members[key[:-1]][0] if key else None, len(own), len(children[key]),
                                  leaves[key], saved[key], hashlib.sha256(ends.encode()).hexdigest())
    return rows


@pytest.fixture
def conversations() -> dict:
    r = random.Random(3)
    texts = ["", "hé", "hello", "a\x00b", "x" * 300, " ", "[INST]"]
    found = {c: tuple((r.choice(["user", "assistant", ""]), r.choice(texts)) for _ in range(r.choice([0, 1, 2, 3, 3, 9])))
             for c in r.sample(range(-50, 5000), 400)}
    common = (("user", "hello"), ("assistant", "hé"))
    return found | {c: common + (found[c] if c % 3 else ()) for c in found if c % 2} | {6000: common * 200}


@pytest.mark.parametrize("shard", [4_096, 7])
def test_matches_a_plain_trie(spark, conversations, shard):
    rows = [(c, t, role or None, text or None, "clash", None) for c, turns in conversations.items()
            for t, (role, text) in enumerate(turns)] + [(None, 0, "user", "no conversation", None, None)]
    random.Random(1).shuffle(rows)
    listed = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(6), listed, shard).collect()
    want = plain_trie(conversations)
    assert {tuple(r)[:2]: tuple(r) for r in found} == want and len(found) == len(want)


def test_repeated_turns_and_no_turns(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).collect() == []
    rows = [(c, t, "user", x, None, None) for c in (1, 2) for t, x in ((None, "first"), (0, "b"), (0, "a"), (0, "a"))]
    found = prefix_trie(spark.createDataFrame(rows[::-1], SCHEMA)).collect()
    assert sorted((r.depth, r.n_convs, r.n_children) for r in found) == [(0, 2, 1), (1, 2, 1), (2, 2, 1), (3, 2, 1), (4, 2, 0)]
    assert {r.saved_tokens for r in found if r.depth == 0} == {len("firstbaa")}
