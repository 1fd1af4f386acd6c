"""The stablecoin transfer network: where money goes after an anomaly, and who it passes through."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bridgeflow import DEFAULT_ZONE
from bridgeflow.functions.broadcast import broadcast_if_small
from bridgeflow.functions.time import local_wall_clock_to_instant
from bridgeflow.operators.flows import book_triples
from bridgeflow.schemas import MONEY
from bridgeflow.session import cut_lineage

CASE = ["day", "chain", "bridge"]


def _bridge_addresses(book: DataFrame) -> DataFrame:
    """Every address that belongs to a bridge on some chain."""
    return broadcast_if_small(book_triples(book).select(F.col("bridge_address").alias("address"))
                              .where("address IS NOT NULL").distinct().withColumn("is_bridge", F.lit(True)))


def _marked(rows: DataFrame, book: DataFrame) -> DataFrame:
    return rows.join(_bridge_addresses(book), "address", "left").fillna(False, ["is_bridge"])


def money_trail(cases: DataFrame, legs: DataFrame, transfers: DataFrame, book: DataFrame,
                hops: int = 3, days: int = 7, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Addresses that the payouts of each case (day, chain, bridge) reach within ``hops`` transfers.

    ``legs`` and ``transfers`` have ``block_timestamp``.  Money that reaches an address moves on
    with every later transfer from it, on any chain, until the end of the ``days``-th day after
    the case's; bridges pass nothing on.  For each number of transfers only an address's
    earliest arrival matters, and only addresses that were reached anew, or earlier than
    before, are followed in the next step.
    """
    until = local_wall_clock_to_instant(F.date_add("day", days + 1), 0, zone)
    moves = cut_lineage(transfers.where("amount > 0 AND from_address IS NOT NULL AND to_address IS NOT NULL").select(
        F.col("from_address").alias("address"), F.col("to_address").alias("to"), F.col("block_timestamp").alias("moved_at")))
    paid = legs.where("from_is_bridge AND NOT to_is_bridge AND amount > 0 AND counterparty IS NOT NULL")
    first = paid.join(broadcast_if_small(cases.select(*CASE).distinct()), CASE, "left_semi").groupBy(
        *CASE, F.col("counterparty").alias("address")).agg(F.min("block_timestamp").alias("reached_at"))
    reached = cut_lineage(_marked(first.withColumn("transfers", F.lit(0)).withColumn("before", F.lit(None).cast("timestamp")), book))
    for hop in range(1, hops + 1):
        moving = reached.where("NOT is_bridge AND (before IS NULL OR reached_at < before)")
        step = moving.join(moves, "address").where((F.col("moved_at") >= F.col("reached_at")) & (F.col("moved_at") < until)).groupBy(
            *CASE, F.col("to").alias("address")).agg(F.min("moved_at").alias("reached_at"))
        known = reached.select(*CASE, "address", "reached_at", "transfers", F.col("reached_at").alias("before"))
        step = step.select("*", F.lit(hop).alias("transfers"), F.lit(None).cast("timestamp").alias("before"))
        both = known.unionByName(step).groupBy(*CASE, "address").agg(
            *[F.min(c).alias(c) for c in ("reached_at", "transfers", "before")])
        reached = cut_lineage(_marked(both, book))
    return reached.select(*CASE, "address", "transfers", "reached_at", "is_bridge")


def address_influence(transfers: DataFrame, book: DataFrame, damping: float = 0.85, tolerance: float = 0.001,
                      max_steps: int = 200) -> DataFrame:
    """Every address's share of the money that keeps moving through the transfer network.

    From an address, money moves on with probability ``damping``, in proportion to what the
    address sent to others; otherwise, and where nothing was sent, it starts anew at any address.
    Starting anew favours no address, so only the scores' ratios are sought: each address has 1
    plus what its senders pass on.  That is worked out for addresses that send, known by numbers,
    again and again until no score changes by more than ``tolerance`` of itself in the steps to
    come, by the last step's change; then once for all addresses.
    """
    pairs = transfers.where("amount > 0 AND from_address <> to_address").groupBy(
        F.col("from_address").alias("source"), F.col("to_address").alias("address")).agg(F.sum("amount").cast(MONEY).alias("usd"))
    pairs = cut_lineage(pairs)
    sent = pairs.groupBy(F.col("source").alias("address")).agg(F.sum("usd").cast(MONEY).alias("sent_usd"))
    received = pairs.groupBy("address").agg(F.sum("usd").cast(MONEY).alias("received_usd"))
    nodes = cut_lineage(sent.join(received, "address", "full").fillna(0, ["sent_usd", "received_usd"])
                        .withColumn("id", F.monotonically_increasing_id()))
    sources = nodes.select(F.col("address").alias("source"), F.col("id").alias("from"), "sent_usd")
    targets = nodes.select("address", F.col("id").alias("to"), (F.col("sent_usd") > 0).alias("sends"))
    shares = pairs.join(sources, "source").select(
        "from", "address", (F.col("usd").cast("double") / F.col("sent_usd").cast("double")).alias("share"))
    # Laid out by sender once, so that the steps move scores only.
    parts = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    links = cut_lineage(shares.join(targets, "address").select("from", "to", "sends", "share").repartition(parts, "from"))
    senders = nodes.where("sent_usd > 0").select("id")

    def passed_on(links: DataFrame, scores: DataFrame, to: DataFrame) -> DataFrame:
        given = links.join(scores.select(F.col("id").alias("from"), "score"), "from").groupBy(F.col("to").alias("id")).agg(
            F.sum(F.col("score") * F.col("share")).alias("given"))
        return to.join(given, "id", "left").withColumn("score", 1 + damping * F.coalesce("given", F.lit(0.0))).drop("given")

    # The first guess has the right sum, which would otherwise take most steps to build up.
    kept = links.where("sends").agg(F.sum("share")).first()[0] or 0.0
    scores = senders.withColumn("score", F.lit(1 / (1 - damping * kept / max(senders.count(), 1))))
    for _ in range(max_steps):
        new = cut_lineage(passed_on(links.where("sends"), scores, scores.withColumnRenamed("score", "old")))
        change = new.agg(F.max(F.abs(F.col("score") - F.col("old")) / F.col("score"))).first()[0] or 0.0
        scores = new.drop("old")
        if change * damping / (1 - damping) <= tolerance:
            break
    ratios = cut_lineage(passed_on(links, scores, nodes))
    total = ratios.agg(F.sum("score")).first()[0] or 1.0
    return _marked(ratios.withColumn("score", F.col("score") / total), book).select(
        "address", "score", "received_usd", "sent_usd", "is_bridge")
