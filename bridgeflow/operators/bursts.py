"""Bursts of bridge deposits by one address, which can spread a sum over several days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bridgeflow.functions.broadcast import broadcast_if_small
from bridgeflow.operators.flows import TRANSFER_KEY, book_triples
from bridgeflow.schemas import MONEY

GAP_HOURS = 24
LEAST_DEPOSITS = 3
_MICROS_PER_HOUR = 3_600_000_000


def deposit_spans(legs: DataFrame, hours: int = GAP_HOURS) -> DataFrame:
    """Each address's bridge deposits by day and span of ``hours``: how many, when and what.

    ``legs`` also has ``block_timestamp``.  A transfer is one deposit however many legs it
    has, with their largest amount.  Deposits in one span are never further apart than
    ``hours``, so they belong to one burst, and no task needs all deposits of an address.
    """
    paid = legs.where(F.col("to_is_bridge") & F.col("counterparty").isNotNull())
    deposits = paid.groupBy("day", *TRANSFER_KEY, "block_timestamp", F.col("counterparty").alias("address")).agg(
        F.max("amount").alias("amount"), F.collect_set("bridge").alias("bridges"))
    span = F.floor(F.unix_micros("block_timestamp") / (hours * _MICROS_PER_HOUR)).alias("span")
    return deposits.groupBy("day", "address", span).agg(
        F.min("block_timestamp").alias("started_at"), F.max("block_timestamp").alias("ended_at"),
        F.count("*").alias("deposits"), F.sum(F.coalesce("amount", F.lit(0))).cast(MONEY).alias("amount_usd"),
        F.array_distinct(F.flatten(F.collect_set("bridges"))).alias("bridges"))


def deposit_bursts(spans: DataFrame, book: DataFrame, hours: int = GAP_HOURS, least: int = LEAST_DEPOSITS) -> DataFrame:
    """Runs of at least ``least`` deposits, each at most ``hours`` after the one before.

    An address has at most a few spans per day, whatever the number of its deposits.
    """
    by_time = Window.partitionBy("address").orderBy("started_at", "ended_at")
    before = F.max("ended_at").over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.unix_micros("started_at") - F.unix_micros(before) > hours * _MICROS_PER_HOUR
    numbered = spans.withColumn("new", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("burst", F.sum("new").over(by_time))
    found = numbered.groupBy("address", "burst").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("deposits").alias("deposits"),
        F.sum("amount_usd").cast(MONEY).alias("amount_usd"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("bridges")))).alias("bridges")).where(F.col("deposits") >= least)
    own = broadcast_if_small(book_triples(book).select(F.col("bridge_address").alias("address")).distinct())
    return found.drop("burst").join(own.withColumn("is_bridge", F.lit(True)), "address", "left").fillna(False, ["is_bridge"])
