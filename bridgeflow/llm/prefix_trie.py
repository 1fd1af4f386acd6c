"""Prefix trie over conversations: which openings they share, and what caching these saves.

A node is a sequence of first turns.  Conversations are dealt out by ranges of their id into
shards.  A shard has vertical bitmaps: for each position and turn, the bitset of the
conversations with that turn there.  From the root down, a node's bitset is intersected with
the postings of its members' next turns, which gives its children; the bits left over are
the conversations that end at the node.  Shards then only add up their counts per node, so
an opening that most conversations share costs one row per shard.

A node is known by its smallest conversation and its depth, and a conversation is the
smallest of a run of nodes at the end of its own path.  Totals over a subtree therefore
follow from a second descent, which adds up what each conversation's own nodes have.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bridgeflow.llm.tables import written

SHARD_CONVERSATIONS = 4_096
#: A shard also ends after the conversation that brings it to so many turns.
SHARD_TURNS = 200_000
BATCH_ROWS = 20_000

_NODES = pa.schema([("node", pa.binary()), ("parent", pa.binary()), ("depth", pa.int64()), ("conv_id", pa.int64()),
                    ("n_convs", pa.int64()), ("text_bytes", pa.int64()), ("saved", pa.int64()), ("leaves", pa.int64()),
                    ("ends", pa.string())])
_NODES_SQL = ("node binary, parent binary, depth long, conv_id long, n_convs long, text_bytes long, saved long, "
              "leaves long, ends string")


def _bits(bitset: int) -> Iterator[int]:
    while bitset:
        low = bitset & -bitset
        yield low.bit_length() - 1
        bitset ^= low


def shard_nodes(ids: list[int], turns: list[list[tuple[bytes, int]]], own: list[tuple[int, int]]) -> Iterator[tuple]:
    """The nodes of one shard, depth first; a node's row comes after those of its subtree.

    ``ids`` ascend.  ``turns`` has the digest and text bytes of each conversation's turns,
    ``own`` two numbers to add up over the members of every node.
    """
    postings: dict[tuple[int, bytes], int] = defaultdict(int)
    ends: dict[int, int] = defaultdict(int)
    for i, sequence in enumerate(turns):
        for position, (turn, _) in enumerate(sequence):
            postings[position, turn] |= 1 << i
        ends[len(sequence)] |= 1 << i

    def opened(key: bytes, parent: bytes | None, depth: int, members: int, size: int) -> list:
        done = members & ends[depth]
        ending = list(_bits(done))
        sums = [sum(own[i][k] for i in ending) for k in (0, 1)]
        first = ids[(members & -members).bit_length() - 1]
        return [members ^ done, sums, (key, parent, depth, first, members.bit_count(), size),
                ",".join(str(ids[i]) for i in ending) or None]

    stack = [opened(b"", None, 0, (1 << len(ids)) - 1, 0)]
    while stack:
        rest, sums, row, ending = top = stack[-1]
        if rest:
            key, depth = row[0], row[2]
            turn, size = turns[(rest & -rest).bit_length() - 1][depth]
            child = rest & postings[depth, turn]
            top[0] ^= child
            stack.append(opened(hashlib.blake2b(key + turn, digest_size=16).digest(), key, depth + 1, child, size))
        else:
            yield (*row, *sums, ending)
            stack.pop()
            if stack:
                stack[-1][1] = [a + b for a, b in zip(stack[-1][1], sums)]


def _shards(rows: Iterator[tuple], size: int) -> Iterator[tuple]:
    """Nodes of all shards of a partition whose rows are sorted by conversation and turn."""
    ids, turns, own, n = [], [], [], 0
    for conv_id, conversation in groupby(rows, itemgetter(0)):
        sequence, saved, leaves = [], 0, 0
        for _, digest, text_bytes, more_saved, more_leaves in conversation:
            if digest is None:
                saved, leaves = saved + more_saved, leaves + more_leaves
            else:
                sequence.append((digest, text_bytes))
        ids.append(conv_id)
        turns.append(sequence)
        own.append((saved, leaves))
        n += len(sequence)
        if len(ids) >= size or n >= SHARD_TURNS:
            yield from shard_nodes(ids, turns, own)
            ids, turns, own, n = [], [], [], 0
    if ids:
        yield from shard_nodes(ids, turns, own)


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches, ended by number or by the size of their last text."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[-1] or "")
        if len(held) == BATCH_ROWS or size > 1 << 24:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _descend(turns: DataFrame, shard: int) -> DataFrame:
    """Every shard's nodes, from rows of conv_id, turn, digest, text_bytes, saved and leaves."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches(_shards((r for b in batches for r in zip(*(c.to_pylist() for c in b.columns))), shard), _NODES)

    dealt = turns.repartitionByRange("conv_id").sortWithinPartitions("conv_id", "turn", "digest")
    return dealt.select("conv_id", "digest", "text_bytes", "saved", "leaves").mapInArrow(run, _NODES_SQL)


def _end_digests(nodes: DataFrame) -> DataFrame:
    """Per node, the digest of the ids that end there, of all shards in their order.

    Shards hold ascending ranges of ids, so their lists follow one another; the digest reads
    them in turn and keeps none.
    """
    schema = pa.schema([("node", pa.binary()), ("ends_sha256", pa.string())])

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        rows = (r for b in batches for r in zip(b.column(0).to_pylist(), b.column(1).to_pylist()))
        for node, lists in groupby(rows, itemgetter(0)):
            state = hashlib.sha256(next(lists)[1].encode())
            for _, ids in lists:
                state.update(b"," + ids.encode())
            yield node, state.hexdigest()

    ending = nodes.where("ends IS NOT NULL").repartition("node").sortWithinPartitions("node", "conv_id")
    return ending.select("node", "ends").mapInArrow(
        lambda batches: _batches(digests(batches), schema), "node binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard: int = SHARD_CONVERSATIONS) -> DataFrame:
    """The nodes of the trie over ``turns`` (conv_id, turn, role, text).

    Columns: conv_id, the smallest one that starts with the node's turns; depth, their number;
    parent_conv_id; n_convs; n_children; n_leaves, nodes without children in the subtree that
    the node tops; saved_tokens, over that subtree, the UTF-8 bytes of each node's last text
    times its conversations after the first, which is what a shared cache needn't read again;
    and ends_sha256, the digest of the comma-separated ids of the conversations that have just
    these turns.

    Turns are in the order of ``turn``, NULL first, and equal numbers in that of a digest of
    their content.  NULL roles and texts are empty.  Rows without a conv_id belong to no
    conversation and are left out.  ``conversations`` (conv_id) adds conversations that may
    have no turns.  Without conversations there is no node.  Bitsets have up to ``shard`` bits.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    content = F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary")
    none = F.lit(0).cast("long")
    steps = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.substring(F.unhex(F.sha2(content, 256)), 1, 16).alias("digest"),
        F.octet_length(text).cast("long").alias("text_bytes"), none.alias("saved"), none.alias("leaves"))

    def marked(rows: DataFrame, saved=none, leaves=none) -> DataFrame:
        return rows.where("conv_id IS NOT NULL").select(
            F.col("conv_id").cast("long"), *[F.lit(None).cast(t).alias(c) for c, t in
                                             (("turn", "long"), ("digest", "binary"), ("text_bytes", "long"))],
            saved.alias("saved"), leaves.alias("leaves"))

    if conversations is not None:
        steps = steps.unionByName(marked(conversations))
    steps = written(steps, "turn-digests")

    found = written(_descend(steps, shard).drop("saved", "leaves"), "trie-shards")
    nodes = found.groupBy("node").agg(
        F.min("parent").alias("parent"), F.min("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        F.sum("n_convs").alias("n_convs"), F.max("text_bytes").alias("text_bytes"))
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = written(nodes.join(children, "node", "left").fillna(0, ["n_children"])
                    .withColumn("saved", (F.col("n_convs") - 1) * F.col("text_bytes")), "trie-nodes")

    own = marked(nodes.groupBy("conv_id").agg(F.sum("saved").alias("saved"), F.count_if(F.col("n_children") == 0).alias("leaves")),
                 F.col("saved"), F.col("leaves"))
    totals = _descend(steps.unionByName(own), shard).groupBy("node").agg(
        F.sum("saved").alias("all_saved"), F.sum("leaves").alias("n_leaves"))
    # A node's members also bring what its own conversation has in the nodes above.
    above = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    saved = F.col("all_saved") - F.coalesce(F.sum("saved").over(above), F.lit(0))

    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    empty = hashlib.sha256(b"").hexdigest()
    return (nodes.join(totals, "node").withColumn("saved_tokens", saved)
            .join(_end_digests(found), "node", "left").join(parents, "parent", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.lit(empty)).alias("ends_sha256")))
