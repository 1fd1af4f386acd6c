"""Similarity joins, repeated passages, benchmark items and near vectors by brute force."""

import itertools
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from bridgeflow.llm import cover_tree, decontaminate, jaccard_join, repeats

SPACE = re.compile("[ \t-\r]+")


def words(text, lower=False):
    text = text or ""
    if lower:
        text = "".join(c.lower() if c.isascii() else c for c in text)
    return [w for w in SPACE.split(text) if w]


def shingles(own, n):
    return {tuple(own)} if 0 < len(own) < n else {tuple(own[i : i + n]) for i in range(len(own) - n + 1)}


def groups(ids, linked):
    root = {i: i for i in ids}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in linked:
        a, b = top(a), top(b)
        root[max(a, b)] = min(a, b)
    return {i: top(i) for i in ids}


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_similar_groups(documents, no_documents, size, percent):
    sets = {r["doc_id"]: shingles(words(r["text"], lower=True), size) for r in documents.collect()}
    linked = [(a, b) for a, b in itertools.combinations(sets, 2)
              if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    want = groups(sets, linked)
    rows = jaccard_join.similar_groups(documents, size, percent).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == {
        i: (len(s), want[i]) for i, s in sets.items()}
    assert len(set(want.values())) < len(want) - 8
    assert jaccard_join.similar_groups(no_documents).count() == 0


def test_repeats_are_cut(documents, no_documents):
    own = {r["doc_id"]: words(r["text"]) for r in documents.collect()}
    seen = Counter(tuple(w[i : i + 35]) for w in own.values() for i in range(len(w) - 34))
    rows = repeats.without_repeats(documents).select("doc_id", "n_words", "n_removed", "text", "lang").collect()
    assert len(rows) == len(own)
    for r in rows:
        w = own[r["doc_id"]]
        gone = {j for i in range(len(w) - 34) if seen[tuple(w[i : i + 35])] > 1 for j in range(i, i + 35)}
        assert (r["n_words"], r["n_removed"]) == (len(w), len(gone))
        assert words(r["text"]) == [x for i, x in enumerate(w) if i not in gone]
    assert any(0 < r["n_removed"] < r["n_words"] for r in rows)
    assert repeats.without_repeats(no_documents).count() == 0


def test_texts_with_further_columns_are_shuffled_once(spark, documents):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")  # joins as large tables have them
    try:
        cut = repeats.without_repeats(documents).withColumn("n_chars", F.length("text").cast("long")).select(documents.columns)
        assert len(cut.collect()) == documents.count()
    finally:
        spark.conf.set(threshold, before)
    plan = cut._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert re.search(r"ReusedExchange \[[^]]*\btext#", plan)


def test_benchmark_items_are_found(spark, documents, no_documents):
    texts = {r["doc_id"]: r["text"] for r in documents.collect()}
    source = words(texts[11])
    items = {0: " ".join(source[85:120]), 1: " ".join(source[5:40]).upper().replace(" ", "! "), 2: None, 3: "", 4: "one",
             5: " ".join(source[10:30] + ["changed"] + source[31:60]), 6: "not in any of these texts at all"}
    normal = lambda t: shingles(words(re.sub(r"[!-/:-@\[-`{-~]", " ", t or ""), lower=True), 5)
    sets = {i: normal(t) for i, t in texts.items()}
    want = {(i, j) for j, t in items.items() for i, s in sets.items()
            if normal(t) and len(normal(t) & s) >= 0.8 * len(normal(t))}
    frame = spark.createDataFrame(list(items.items()), "item_id long, text string")
    found = decontaminate.contained_items(documents, frame).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == want and len(found) == len(want) >= 4
    assert decontaminate.contained_items(no_documents, frame).count() == 0
    assert decontaminate.contained_items(documents, frame.limit(0)).count() == 0


def test_short_items_inside_longer_texts(spark):
    texts = ["so the answer is forty two, they said", "forty two", "Two forty", "the end of forty", "two", None, "forty", "Two"]
    items = {1: "Forty two!", 2: "two", 3: "answer is forty two", 4: "said forty", 5: "the answer is forty two", 6: "two forty"}
    plain = lambda t: f" {' '.join(re.findall('[a-z]+', (t or '').lower()))} "
    want = {(i, j) for i, t in enumerate(texts) for j, item in items.items() if plain(item) in plain(t)}
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    found = decontaminate.contained_items(documents, spark.createDataFrame(list(items.items()), "item_id long, text string"))
    assert sorted((r["doc_id"], r["item_id"]) for r in found.collect()) == sorted(want)


def test_only_sketches_find_candidates(spark):
    item = " ".join(f"w{i}" for i in range(64))
    index = decontaminate.item_shingles(spark.createDataFrame([(1, item)], "item_id long, text string"), "item_id", "text", 0.8)
    # One document for each shingle of the item.
    rows = index.select(F.col("shingle").alias("id"), "shingle")
    found = {r["id"] for r in decontaminate.candidate_pairs(rows, index).collect()}
    assert found == set(sorted(r["id"] for r in rows.collect())[:13])


@pytest.mark.parametrize("block", [8_000, 7])
def test_near_vectors(spark, monkeypatch, block):
    monkeypatch.setattr(cover_tree, "BLOCK", block)
    r = np.random.default_rng(3)
    base = r.normal(size=(12, 8))
    points = [*base, *base[:3], *(base[0] + r.normal(size=(15, 8)) * 0.12), *(base[1] * 5 + r.normal(size=(6, 8)))]
    rows = [(i, p.tolist(), int(i % 5 == 0)) for i, p in enumerate(points)]
    rows += [(100, None, 0), (101, [0.0] * 8, 0), (102, [1.0] * 7 + [None], 0), (103, [float("nan")] * 8, 0), (104, base[0].tolist(), None)]
    usable = {i: (np.array(v) / np.linalg.norm(v), label) for i, v, label in rows if i < 100}
    linked = [(a, b) for a, b in itertools.combinations(usable, 2)
              if usable[a][1] == usable[b][1] and usable[a][0] @ usable[b][0] >= 0.93]
    want, n = groups([x[0] for x in rows], linked), Counter(i for pair in linked for i in pair)
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = cover_tree.near_vectors(frame).collect()
    assert {x["vec_id"]: (x["n_links"], x["component_id"], x["kept"]) for x in found} == {
        i: (n[i], want[i], want[i] == i) for i in want}
    assert cover_tree.near_vectors(frame.limit(0)).count() == 0


@pytest.mark.parametrize("bunch", [1, 5, 256])
def test_trees_find_each_link_once(monkeypatch, bunch):
    """Tight, loose and equal points, in one tree and across two."""
    monkeypatch.setattr(cover_tree, "BUNCH", bunch)
    monkeypatch.setattr(cover_tree, "CENTRES", 3)
    r = np.random.default_rng(4)
    centres = r.normal(size=(6, 5))
    points = np.concatenate([np.repeat(centres[:1], 40, 0), *(c + r.normal(size=(60, 5)) * s for c, s in zip(centres, (0, .01, .1, .3, 1, 3)))])
    points /= np.linalg.norm(points, axis=1)[:, None]
    sides = r.permutation(len(points))
    near = points @ points.T >= 0.93
    np.fill_diagonal(near, False)
    for first, second in ((sides, None), (sides[:150], sides[150:])):
        a = cover_tree.Node(points, first, 2.0)
        b = a if second is None else cover_tree.Node(points, second, 2.0)
        found = np.zeros(near.shape, int)
        for x, y, linked in cover_tree.linked_points(points, a, b, 0.93):
            if linked is None:
                linked = ~np.equal.outer(x, y)
            found[np.ix_(x, y)] += linked
            if second is not None or x[0] not in y:
                found[np.ix_(y, x)] += linked.T
        want = near.copy()
        if second is not None:
            want[np.ix_(first, first)] = want[np.ix_(second, second)] = False
        assert (found == want).all()
