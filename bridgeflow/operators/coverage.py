"""Payouts that no earlier deposit into the same bridge covers, and how long covered money waited."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bridgeflow.operators.flows import LEG_AMOUNT
from bridgeflow.schemas import MONEY
from bridgeflow.session import cut_lineage

#: Deposits on any chain can be paid out on every other.
POOL = ["bridge", "token_symbol"]
PAYOUT_KEY = ["day", "chain", *POOL]

# A running total; the sum or difference of two keeps 18 places.
TOTAL = T.DecimalType(37, 18)

MICROS_PER_HOUR = 3_600_000_000


def _dealt(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` stored with ``part``, the number of the range they lie in within ``POOL`` and ``order``.

    A pool with very many rows spans several parts, each of which is then read by itself;
    what a part needs of the earlier ones is a single row for each.
    """
    return cut_lineage(rows.repartitionByRange(*POOL, *order).withColumn("part", F.spark_partition_id()))


def _in_part(*order: str):
    return Window.partitionBy("part", *POOL).orderBy(*order)


def _earlier_parts():
    return Window.partitionBy(*POOL).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)


def _total(value: Column) -> Column:
    return F.coalesce(value, F.lit(0)).cast(TOTAL)


def _covered(legs: DataFrame) -> DataFrame:
    """Deposits and payouts in money's order: each one's ``start`` and ``end`` on the line of all
    money deposited in its pool, oldest first; a payout's ``uncovered`` part lies outside.

    A pool's balance is its running total less the total's least value so far, or less 0, since
    it can't fall below 0.  Each new least value is money that a payout did not find.
    """
    order = ["at", "is_payout", "chain", "transaction_hash", "log_index", "bridge_address", "amount"]
    moves = _dealt(legs.where("amount IS NOT NULL AND to_is_bridge <> from_is_bridge").select(
        "day", *POOL, F.col("block_timestamp").alias("at"), F.col("from_is_bridge").alias("is_payout"),
        "chain", "transaction_hash", "log_index", "bridge_address", F.col("amount").cast(LEG_AMOUNT).alias("amount")), *order)
    zero = F.lit(0).cast(LEG_AMOUNT)
    moves = moves.withColumns({"deposit": F.when(F.col("is_payout"), zero).otherwise(F.col("amount")),
                               "payout": F.when(F.col("is_payout"), F.col("amount")).otherwise(zero)})
    so_far = _in_part(*order).rowsBetween(Window.unboundedPreceding, 0)
    before = _in_part(*order).rowsBetween(Window.unboundedPreceding, -1)
    moves = moves.withColumns({f"{c}s": _total(F.sum(c).over(so_far)) for c in ("deposit", "payout")})
    moves = moves.withColumn("balance", (F.col("deposits") - F.col("payouts")).cast(TOTAL)).withColumns(
        {"low": F.min("balance").over(so_far), "low_before": F.min("balance").over(before)})
    parts = moves.groupBy("part", *POOL).agg(
        F.sum("deposit").alias("all_deposits"), F.sum("payout").alias("all_payouts"), F.min("balance").alias("part_low"))
    parts = parts.select("part", *POOL, "part_low", _total(F.sum("all_deposits").over(_earlier_parts())).alias("old_deposits"),
                         _total(F.sum("all_payouts").over(_earlier_parts())).alias("old_payouts"))
    parts = parts.withColumn("old_balance", (F.col("old_deposits") - F.col("old_payouts")).cast(TOTAL)).withColumn(
        "old_low", F.least(_total(F.lit(0)), F.min((F.col("old_balance") + F.col("part_low")).cast(TOTAL)).over(_earlier_parts())))
    lowest = lambda low: F.least("old_low", (F.col("old_balance") + F.col(low)).cast(TOTAL))
    placed = moves.join(parts.drop("part_low"), ["part", *POOL]).select(
        *PAYOUT_KEY, "at", "is_payout", "amount", (F.col("old_deposits") + F.col("deposits")).cast(TOTAL).alias("deposited"),
        (F.col("old_payouts") + F.col("payouts")).cast(TOTAL).alias("paid"), lowest("low").alias("low"),
        lowest("low_before").alias("low_before"))
    placed = placed.withColumn("uncovered", (F.col("low_before") - F.col("low")).cast(TOTAL)).withColumn(
        "covered", (F.col("amount") - F.col("uncovered")).cast(TOTAL)).withColumn(
        "end", F.when(F.col("is_payout"), F.col("paid") + F.col("low")).otherwise(F.col("deposited")).cast(TOTAL))
    return cut_lineage(placed.select(*PAYOUT_KEY, "at", "is_payout", "amount", "covered", "uncovered",
                                     (F.col("end") - F.col("covered")).cast(TOTAL).alias("start"), "end"))


def _waits(placed: DataFrame) -> DataFrame:
    """Per day, chain and pool of payouts, the sum of covered money times the hours it waited.

    The starts of deposits and payouts cut the line of money into pieces.  Each piece belongs
    to the last deposit and the last payout that start at or before it, so there are no more
    pieces than legs, however many deposits a payout uses up.
    """
    payout = F.when(F.col("is_payout"), F.struct("end", "at", "day", "chain"))
    cuts = _dealt(placed.where("covered > 0").select(
        *POOL, "start", F.when(~F.col("is_payout"), F.col("at")).alias("deposit_at"), payout.alias("payout")), "start")
    in_order = _in_part("start")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    # Times and ends only grow along the line, so the last value is the largest.
    pieces = cuts.select("part", *POOL, "start", F.lead("start").over(in_order).alias("next"),
                         *[F.max(c).over(so_far).alias(c) for c in ("deposit_at", "payout")])
    parts = cuts.groupBy("part", *POOL).agg(F.min("start").alias("first"), F.max("deposit_at").alias("d"), F.max("payout").alias("p"))
    parts = parts.select("part", *POOL, F.lead("first").over(Window.partitionBy(*POOL).orderBy("part")).alias("next_part"),
                         F.max("d").over(_earlier_parts()).alias("old_deposit_at"), F.max("p").over(_earlier_parts()).alias("old_payout"))
    pieces = pieces.join(parts, ["part", *POOL]).select(
        *POOL, "start", F.coalesce("next", "next_part").alias("next"), F.coalesce("deposit_at", "old_deposit_at").alias("deposit_at"),
        F.coalesce("payout", "old_payout").alias("payout"))
    size = (F.least("next", "payout.end") - F.col("start")).cast("double")
    hours = (F.unix_micros("payout.at") - F.unix_micros("deposit_at")) / MICROS_PER_HOUR
    return pieces.where(size > 0).groupBy("payout.day", "payout.chain", *POOL).agg(F.sum(size * hours).alias("waited"))


def payout_coverage(legs: DataFrame) -> DataFrame:
    """How much of each day's payouts earlier deposits cover, per chain, bridge and token.

    ``legs`` also has ``block_timestamp``.  Legs only into a bridge are deposits and legs only out
    of it payouts.  Each payout uses up money deposited on any chain and not used yet, oldest
    first; what it doesn't find stays uncovered.  At equal times deposits come first.
    ``mean_wait_hours`` is weighted by amount, and NULL where nothing is covered.
    """
    placed = _covered(legs)
    sums = [F.sum(c).cast(MONEY).alias(name) for c, name in (
        ("amount", "payout_usd"), ("covered", "covered_usd"), ("uncovered", "uncovered_usd"))]
    daily = placed.where("is_payout").groupBy(*PAYOUT_KEY).agg(F.count("*").alias("payouts"), *sums)
    wait = F.when(F.col("covered_usd") > 0, F.col("waited") / F.col("covered_usd").cast("double"))
    return daily.join(_waits(placed), PAYOUT_KEY, "left").select(
        *PAYOUT_KEY, "payouts", "payout_usd", "covered_usd", "uncovered_usd", wait.alias("mean_wait_hours"))
