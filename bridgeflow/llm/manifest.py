"""Merkle manifest of a dataset: one root to publish, and a short proof for every row.

Each group of rows has a tree of its own, whose root is one leaf of the dataset's tree.  In
both, runs of consecutive nodes are hashed to their parent, level by level.  A level is an
equi-join of its nodes with the places of their siblings: every node thereby gets the
hashes to its left and right, which are its part of the proof, and the first node of a run
also has all that its parent's hash takes.  Hashes are lower-case hexadecimal text.

Levels are written tables whose sizes fall by the width of a run, so a lost executor costs
at most one level, and no task handles more than its share of the nodes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bridgeflow.functions.broadcast import broadcast_if_small
from bridgeflow.llm.ordering import numbered
from bridgeflow.llm.tables import written

WIDTH = 8
PATH = "array<struct<left: string, right: string>>"


def digest(*parts: str | Column) -> Column:
    """SHA-256 of the concatenated texts."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def row_digest(*columns: str | Column) -> Column:
    """Digest of a row's values, in which no value can run into the next one.

    A value counts as its length in UTF-8 bytes, a colon and its text; NULL is ``-``.
    """
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def _with_siblings(nodes: DataFrame, width: int) -> DataFrame:
    """Each node with its run's hashes to its ``left`` and ``right``, joined to one text.

    ``nodes`` has tree, nodes (how many the level has), node (its place from 0), hash and row.
    """
    start = F.col("node") - F.col("node") % width
    places = F.sequence(start, F.least(start + width, F.col("nodes")) - 1)
    asked = nodes.select("tree", "nodes", F.col("node").alias("own"), F.explode(places).alias("node"))
    found = asked.join(nodes.select("tree", "node", "hash", "row"), ["tree", "node"])
    itself = F.col("node") == F.col("own")
    run = F.array_sort(F.collect_list(F.struct("node", "hash"))).alias("run")
    runs = found.groupBy("tree", "nodes", "own").agg(run, F.first(F.when(itself, F.col("row")), ignorenulls=True).alias("row"))

    def side(chosen) -> Column:
        return F.array_join(F.transform(F.filter("run", chosen), lambda x: x["hash"]), "")

    return runs.select(
        "tree", "nodes", F.col("own").alias("node"), "row",
        F.get("run", (F.col("own") % width).cast("int"))["hash"].alias("hash"),
        side(lambda x: x["node"] < F.col("own")).alias("left"), side(lambda x: x["node"] > F.col("own")).alias("right"))


def _levels(nodes: DataFrame, width: int) -> tuple[list[DataFrame], DataFrame]:
    """The levels of all trees from the leaves up, and the nodes that are roots, with their height."""
    levels, roots = [], None
    while True:
        top = nodes.where("nodes = 1").select("tree", "hash", F.lit(len(levels)).alias("height"))
        roots = top if roots is None else roots.union(top)
        nodes = nodes.where("nodes > 1")
        if nodes.isEmpty():
            return levels, roots
        levels.append(written(_with_siblings(nodes, width), "manifest-level"))
        nodes = levels[-1].where(F.col("node") % width == 0).select(
            "tree", F.ceil(F.col("nodes") / width).alias("nodes"), (F.col("node") / width).cast("long").alias("node"),
            digest("hash", "right").alias("hash"), F.lit(None).cast(nodes.schema["row"].dataType).alias("row"))


def _with_paths(levels: list[DataFrame], tops: DataFrame, width: int) -> DataFrame:
    """Tree, node, row and path of the nodes in the lowest level, where it has siblings.

    ``tops`` has tree, height and path, what follows above each tree's own root.  A path lists
    the hashes to the left and right, level by level up to the dataset's root.
    """
    zero = F.lit(0).cast("long")
    above = None
    for height in range(len(levels), 0, -1):
        roots = tops.where(F.col("height") == height).select("tree", zero.alias("parent"), "path")
        above = roots if above is None else roots.unionByName(above.select("tree", F.col("node").alias("parent"), "path"))
        own = levels[height - 1].withColumn("parent", (F.col("node") / width).cast("long"))
        above = own.join(above, ["tree", "parent"]).select(
            "tree", "node", "row", F.concat(F.array(F.struct("left", "right")), "path").alias("path"))
    return above


def seal(leaves: DataFrame, group: str, key: str, width: int = WIDTH) -> DataFrame:
    """``leaves`` with ``subroot`` (their group's root), ``root`` (the dataset's) and ``path``.

    ``leaves`` has a ``leaf`` digest and any other columns, which are kept.  Leaves are in the
    order of ``key`` within their ``group``, equal keys in that of their digests; groups are
    in their own order.  NULL is a group and comes first, as does a NULL key.  A run has
    ``width`` nodes, or what is left at a level's end; a lone leaf is its tree's root.
    Without leaves there is no root and no row.
    """
    own = written(leaves.select(F.col(group).alias("group"), F.col(key).alias("key"), F.col("leaf").alias("hash"),
                                F.struct(*leaves.columns).alias("row")), "manifest-leaves")
    placed = numbered(own, "group", "key", "hash").withColumnRenamed("ordinal", "node")
    sizes = own.groupBy("group").agg(F.count("*").alias("nodes")).withColumn("all", F.lit(0))
    trees = written(numbered(sizes, "all", "group").select(
        F.col("group").alias("_group"), "nodes", F.col("ordinal").alias("tree")), "manifest-trees")
    nodes = placed.join(broadcast_if_small(trees), F.col("group").eqNullSafe(F.col("_group"))).select(
        "tree", "nodes", "node", "hash", "row")
    levels, subroots = _levels(nodes, width)
    subroots = written(subroots, "manifest-subroots")

    top_levels, root = _levels(subroots.select(
        F.lit(0).alias("tree"), F.lit(trees.count()).alias("nodes"), F.col("tree").alias("node"), "hash",
        F.struct("tree", "hash", "height").alias("row")), width)
    root = root.first()
    if root is None:
        return own.select("row.*", *[F.lit(None).cast("string").alias(c) for c in ("subroot", "root")],
                          F.array().cast(PATH).alias("path"))
    end = F.array().cast(PATH).alias("path")
    if top_levels:
        last = subroots.sparkSession.range(1).select(F.lit(0).alias("tree"), F.lit(root["height"]).alias("height"), end)
        tops = _with_paths(top_levels, last, width).select("row.*", "path")
    else:
        tops = subroots.select("*", end)
    tops = written(tops, "manifest-tops")

    lone = nodes.where("nodes = 1").join(tops.select("tree", "path"), "tree").select("tree", "node", "row", "path")
    proofs = _with_paths(levels, tops, width).unionByName(lone) if levels else lone
    subroot = broadcast_if_small(tops.select("tree", F.col("hash").alias("subroot")))
    return proofs.join(subroot, "tree").select("row.*", "subroot", F.lit(root["hash"]).alias("root"), "path")


def proof_digest(path: str = "path") -> Column:
    """Digest of all hashes of a path, level by level and from left to right."""
    return digest(F.array_join(F.transform(path, lambda s: F.concat(s["left"], s["right"])), ""))


def folded(leaf: str | Column, path: str = "path") -> Column:
    """The root that follows from a leaf's digest and its path."""
    return F.aggregate(path, F.col(leaf) if isinstance(leaf, str) else leaf,
                       lambda below, s: digest(s["left"], below, s["right"]))
