"""Daily summaries of each bridge's wallets and transfer sizes, and reports over many days.

A bridge's day is kept as two sketches of fixed size: a theta sketch of its wallets and a KLL
sketch of its amounts.  Sketches of any days can be merged, so weekly and monthly figures
need neither the transfers again nor a sum of daily counts, which would count a wallet once
per day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bridgeflow.functions.broadcast import broadcast_if_small

BRIDGE_DAY = ["day", "chain", "bridge"]
ALL_BRIDGES = "_TOTAL"

# Errors of about 1.6 % of a wallet count, and of 0.2 % points of an amount's rank.
_WALLET_LOG_SIZE, _AMOUNT_SIZE = 12, 3_000


def daily_sketches(legs: DataFrame) -> DataFrame:
    """Per day, chain and bridge with a leg: ``wallets`` and ``amounts``, two sketches.

    Legs that are equal in every column count once; amounts of 0 or less and NULLs are left
    out.  Partial sketches are merged, so a busy bridge is summarised by many tasks.
    """
    amount = F.when(F.col("amount") > 0, F.col("amount").cast("double"))
    return legs.distinct().groupBy(*BRIDGE_DAY).agg(
        F.theta_sketch_agg("counterparty", _WALLET_LOG_SIZE).alias("wallets"),
        F.kll_sketch_agg_double(amount, _AMOUNT_SIZE).alias("amounts"))


def _wallets(sketch) -> F.Column:
    return F.coalesce(F.theta_sketch_estimate(F.theta_union_agg(sketch, _WALLET_LOG_SIZE)), F.lit(0)).cast("long")


def wallets_between(sketches: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Estimated distinct wallets of each chain and bridge over the days from ``start`` to ``end``."""
    return sketches.where(F.col("day").between(F.lit(start), F.lit(end))).groupBy("chain", "bridge").agg(
        _wallets("wallets").alias("wallets"))


def active_wallets(sketches: DataFrame) -> DataFrame:
    """Estimated distinct wallets over the 7 and 30 days up to each day, per chain and bridge.

    There is a row for every calendar day from a bridge's first to its last, and one per chain
    with all bridges together, named ``_TOTAL``.
    """
    both = F.explode(F.array(F.col("bridge"), F.lit(ALL_BRIDGES))).alias("bridge")
    rows = sketches.select("day", "chain", both, "wallets")
    last = rows.groupBy("chain", "bridge").agg(F.max("day").alias("last_day"))
    age = F.explode(F.sequence(F.lit(0), F.lit(29))).alias("age")
    aged = rows.select("day", "chain", "bridge", "wallets", age).join(broadcast_if_small(last), ["chain", "bridge"]).select(
        F.date_add("day", F.col("age")).alias("day"), "chain", "bridge", "age", "wallets", "last_day")
    counts = aged.where("day <= last_day").groupBy(*BRIDGE_DAY).agg(
        _wallets(F.when(F.col("age") < 7, F.col("wallets"))).alias("wallets_7d"), _wallets("wallets").alias("wallets_30d"))
    span = rows.groupBy("chain", "bridge").agg(F.explode(F.sequence(F.min("day"), F.max("day"))).alias("day"))
    return span.join(counts, BRIDGE_DAY, "left").fillna(0, ["wallets_7d", "wallets_30d"]).select(
        *BRIDGE_DAY, "wallets_7d", "wallets_30d")


def unusual_transfers(legs: DataFrame, sketches: DataFrame, days: int = 30, least: int = 100,
                      share: float = 0.99, steps: int = 20) -> DataFrame:
    """Legs larger than at least ``share`` of their bridge's legs of the ``days`` days before.

    ``size_rank`` is the estimated share of these with a smaller amount, in ``steps`` steps
    from ``share`` to 1.  Legs with fewer than ``least`` others to compare with are not judged.
    The legs meet only the amounts at these steps, a short list per bridge and day.
    """
    later = F.explode(F.sequence(F.date_add("day", 1), F.date_add("day", days))).alias("day")
    ranks = [share + (1 - share) * i / steps for i in range(steps + 1)]
    base = sketches.where(F.kll_sketch_get_n_double("amounts") > 0).select(later, "chain", "bridge", "amounts").groupBy(
        *BRIDGE_DAY).agg(F.kll_merge_agg_double("amounts").alias("base")).where(F.kll_sketch_get_n_double("base") >= least)
    limits = base.select(*BRIDGE_DAY, F.kll_sketch_get_quantile_double("base", F.lit(ranks)).alias("limits"))
    amount = F.col("amount").cast("double")
    large = legs.where("amount > 0").distinct().join(broadcast_if_small(limits), BRIDGE_DAY).where(amount > F.col("limits")[0])
    passed = F.size(F.filter("limits", lambda x: x < amount)) - 1
    return large.select(*legs.columns, (share + (1 - share) * passed / steps).alias("size_rank"))
