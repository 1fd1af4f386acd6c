"""Near-duplicate embeddings by cover trees, compared two at a time.

Unit vectors with a cosine of at least c are at most sqrt(2 - 2c) apart, so similar vectors
are close points.  Points of one label are dealt into cells around pivots.  Two cells are
compared only if their pivots are no farther apart than both covering radii and the limit
together.  A comparison builds a cover tree of each cell, whose nested levels have halving
radii, and descends both trees at once: a pair of nodes too far apart for any link is left
out, and one so close that all its points link is taken as a whole.  Trees end at nodes of a
few hundred points; those of two such nodes are compared by one matrix product.  The result
has every pair at or above the threshold and no other.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bridgeflow.llm.components import components
from bridgeflow.llm.tables import written

THRESHOLD = 0.93
#: Points that a task builds a tree of.
BLOCK = 8_000
#: Points that a node may hold without nodes below it.
BUNCH = 256
#: Points that are tried as centres at a time.
CENTRES = 64
#: Pivots over all labels; they are sent to every task.
PIVOTS = 4_096
#: Bounds are widened by this much against rounding; the threshold itself is tested exactly.
SLACK = 1e-6


class Node:
    """Points within ``radius`` of a centre, and the nodes below, each of half the radius.

    Points that would be alone in such a node share bunches, whose radius may be wider.
    """

    def __init__(self, points: np.ndarray, members: np.ndarray, limit: float, split: bool = True):
        self.members, self.centre, self.below = members, members[0], []
        self.radius = float(_distances(points[members], points[self.centre][None]).max())
        if not split or len(members) <= BUNCH or self.radius <= 1e-7:
            return
        rest, loose = members, []
        while len(rest):  # the first points left cover what is near them, each what the last ones didn't
            near = _distances(points[rest], points[rest[:CENTRES]]) <= limit / 2
            free = np.ones(len(rest), bool)
            for i in range(near.shape[1]):
                if free[i]:
                    near[i, i] = True
                    own = rest[near[:, i] & free]
                    free &= ~near[:, i]
                    if len(own) > 1:
                        self.below.append(Node(points, own, limit / 2))
                    else:
                        loose.append(own)
            rest = rest[free]
        loose = np.concatenate([members[:0], *loose])
        self.below += [Node(points, loose[i : i + BUNCH], limit, False) for i in range(0, len(loose), BUNCH)]


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * (a @ b.T), 0))


def linked_points(points: np.ndarray, a: Node, b: Node, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray | None]]:
    """Points of two trees, or of one with itself, and a matrix of which are linked; None if all are.

    Each link across two trees is in one matrix.  Points of one node are compared both ways.
    """
    limit, open_pairs = math.sqrt(2 - 2 * threshold), [(a, b)]
    while open_pairs:
        a, b = open_pairs.pop()
        if not (a.below or b.below):
            for at in range(0, len(a.members), BUNCH):
                part = a.members[at : at + BUNCH]
                linked = points[part] @ points[b.members].T >= threshold
                if a is b:
                    linked[np.arange(len(part)), at + np.arange(len(part))] = False
                if linked.any():
                    yield part, b.members, linked
            continue
        left, right = a.below or [a], b.below or [b]
        apart = _distances(points[[x.centre for x in left]], points[[x.centre for x in right]])
        reach = np.add.outer([x.radius for x in left], [x.radius for x in right])
        for i, j in zip(*np.nonzero(apart - reach <= limit + SLACK)):
            if a is b and i > j:
                continue
            if apart[i, j] + reach[i, j] <= limit - SLACK:
                yield left[i].members, right[j].members, None
            else:
                open_pairs.append((left[i], right[j]))


def _compare(threshold: float):
    def links(table: pa.Table) -> pa.Table:
        ids, side = table["vec"].to_numpy(), table["side"].to_numpy()
        weights = table["copies"].to_numpy()
        points = np.stack(table["unit"].to_numpy())
        first, second = np.flatnonzero(side != 1), np.flatnonzero(side == 1)
        a = Node(points, first, 2.0)
        b = Node(points, second, 2.0) if len(second) else a
        count, root = np.zeros(len(ids), np.int64), np.arange(len(ids))

        def tops(at: np.ndarray) -> np.ndarray:
            while (root[at] != at).any():
                at = root[at]
            return at

        def join(at: np.ndarray) -> None:
            found = np.unique(tops(at))
            root[found] = found[np.argmin(ids[found])]

        for x, y, linked in linked_points(points, a, b, threshold):
            within = b is a and np.isin(x[0], y)  # nodes of one tree share all points or none
            if linked is None:
                count[x] += weights[y].sum() - (weights[x] if within else 0)
                count[y] += 0 if within else weights[x].sum()
                join(np.concatenate([x, y]))
                continue
            count[x] += linked @ weights[y]
            count[y] += 0 if within else weights[x] @ linked
            for i in np.flatnonzero(linked.any(axis=1)):
                join(np.append(y[linked[i]], x[i]))
        kept = np.flatnonzero((count > 0) | (root != np.arange(len(ids))))
        return pa.table({"vec": ids[kept], "links": count[kept], "root": ids[tops(kept)]},
                        schema=pa.schema([("vec", pa.int64()), ("links", pa.int64()), ("root", pa.int64())]))

    return links


def _cells(spark: SparkSession, points: DataFrame) -> DataFrame:
    """Each point's nearest pivot of its label (-1 without one) and the distance to it."""
    n = min(PIVOTS, points.count() // BLOCK)
    pivots = points.select("label", "unit", "vec").orderBy(F.xxhash64("vec"), "vec").limit(n).toPandas()
    shared = spark.sparkContext.broadcast(
        {k: (g.index.to_numpy(), np.stack(g["unit"])) for k, g in pivots.groupby("label")} if n else {})

    @F.arrow_udf("cell int, away double, pivot array<double>")
    def nearest(labels: pa.Array, units: pa.Array) -> pa.Array:
        found = []
        for label, unit in zip(labels.to_pylist(), units):
            at, centres = shared.value.get(label, (None, None))
            if at is None:
                found.append({"cell": -1, "away": 2.0, "pivot": None})
                continue
            away = _distances(centres, unit.values.to_numpy()[None])[:, 0]
            i = int(away.argmin())
            found.append({"cell": int(at[i]), "away": float(away[i]), "pivot": centres[i]})
        return pa.array(found, pa.struct([("cell", pa.int32()), ("away", pa.float64()), ("pivot", pa.list_(pa.float64()))]))

    return points.withColumn("near", nearest("label", "unit")).select("*", "near.*").drop("near")


def near_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                 label_column: str = "label", threshold: float = THRESHOLD) -> DataFrame:
    """Each vector's id, n_links, component_id and kept (it is its component's smallest id).

    Vectors are linked when their labels are equal and their cosine, in double precision,
    is at least ``threshold``.  Vectors without a label, or that are NULL, zero or have NULL
    or non-finite components, are linked with nothing, nor are vectors of unlike length.
    Rows without an id are left out, and rows that repeat one are one vector.
    """
    spark = vectors.sparkSession
    values = F.col("v").cast("array<double>")
    norm = F.sqrt(F.aggregate(values, F.lit(0.0), lambda s, x: s + x * x))
    rows = vectors.select(F.col(id_column).cast("long").alias("vec"), F.col(vector_column).alias("v"),
                          F.col(label_column).cast("string").alias("label")).where("vec IS NOT NULL").dropDuplicates(["vec"])
    usable = rows.where("label IS NOT NULL AND v IS NOT NULL").withColumn("norm", norm).where(
        (F.col("norm") > 0) & (F.col("norm") < float("inf")))  # NULL and NaN fail one of these
    usable = usable.select("vec", F.concat_ws("/", "label", F.size("v").cast("string")).alias("label"),
                           F.transform(values, lambda x: x / F.col("norm")).alias("unit"),
                           F.sha2(F.concat_ws(",", F.col("v").cast("array<string>")).cast("binary"), 256).alias("digest"))
    usable = written(usable, "vectors")
    # Equal vectors are compared once.
    groups = usable.groupBy("label", "digest").agg(F.min("vec").alias("first"), F.count("*").alias("copies"))
    points = usable.join(groups.select(F.col("first").alias("vec"), "copies"), "vec")
    points = written(_cells(spark, points), "points")
    cells = points.groupBy("label", "cell").agg(F.count("*").alias("n"), F.max("away").alias("radius"),
                                                F.first("pivot").alias("pivot"))
    other = cells.select("label", *[F.col(c).alias(f"{c}2") for c in ("cell", "n", "radius", "pivot")])
    apart = F.sqrt(F.greatest(F.lit(0.0), 2 - 2 * F.aggregate(F.zip_with("pivot", "pivot2", lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)))
    limit = math.sqrt(2 - 2 * threshold) + SLACK
    blocks = lambda n: F.explode(F.sequence(F.lit(0), F.ceil(F.col(n) / BLOCK).cast("int") - 1))
    pairs = cells.join(other, "label").where(
        (F.col("cell") <= F.col("cell2")) & (F.coalesce(apart, F.lit(0.0)) <= F.col("radius") + F.col("radius2") + limit))
    pairs = pairs.withColumn("block", blocks("n")).withColumn("block2", blocks("n2")).where(
        "cell < cell2 OR block <= block2").select("label", "cell", "block", "cell2", "block2")
    sides = pairs.withColumn("side", F.explode(F.expr(
        "IF(cell = cell2 AND block = block2, array(0), array(0, 1))"))).select(
        "label", F.expr("IF(side = 0, cell, cell2)").alias("cell"), F.expr("IF(side = 0, block, block2)").alias("block"),
        "side", F.concat_ws("/", "cell", "block", "cell2", "block2").alias("pair"))
    sized = points.join(cells.select("label", "cell", "n"), ["label", "cell"]).withColumn(
        "block", F.pmod(F.xxhash64("vec"), F.ceil(F.col("n") / BLOCK)).cast("int"))
    links = written(sized.join(sides, ["label", "cell", "block"]).select("label", "pair", "side", "vec", "copies", "unit")
                    .groupBy("label", "pair").applyInArrow(_compare(threshold), "vec long, links long, root long"), "vector-links")
    counts = links.groupBy("vec").agg(F.sum("links").alias("links"))
    copies = usable.join(groups, ["label", "digest"]).select("vec", "first", "copies")
    found = components(links.select("vec", "root").union(copies.select("vec", "first")))
    n_links = copies.join(counts, F.col("first") == counts["vec"], "left").select(
        copies["vec"], (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return rows.select("vec").join(n_links, "vec", "left").join(found, F.col("vec") == F.col("node"), "left").select(
        F.col("vec").alias(id_column), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component", "vec").alias("component_id"),
        (F.coalesce("component", "vec") == F.col("vec")).alias("kept"))


def near_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups of all embeddings of one label with a cosine of 0.93 or more."""
    return near_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
