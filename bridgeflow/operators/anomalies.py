"""Anomaly scores per bridge and day, flagged bridges, and ranked evidence rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bridgeflow.functions.broadcast import broadcast_if_small
from bridgeflow.operators.flows import LEG_AMOUNT, book_triples
from bridgeflow.schemas import CENTS, EVIDENCE_COLUMNS, MONEY


def _by_day(*keys: str):
    return Window.partitionBy(*keys).orderBy(F.unix_date("day"))


def net_baselines(flows: DataFrame, days: int = 30) -> DataFrame:
    """Each bridge's daily net flow, and count, mean and deviation of its prior ``days`` days.

    Only days that have rows and a non-NULL net count (a range frame on the calendar day,
    so gaps are not filled with zeros).
    """
    per_bridge = flows.groupBy("day", "chain", "bridge").agg(
        F.sum("net_amount_usd").cast("double").alias("net_usd")
    )
    prior = _by_day("chain", "bridge").rangeBetween(-days, -1)
    return per_bridge.select(
        "day", "chain", "bridge", "net_usd", F.count("net_usd").over(prior).alias("n_obs"),
        F.avg("net_usd").over(prior).alias("mean"), F.stddev_samp("net_usd").over(prior).alias("sd"),
    )


def anomaly_scores(flows: DataFrame, days: int = 30, min_obs: int = 7,
                   threshold: float = 3.0) -> DataFrame:
    """Z-score of each bridge's daily net flow against its own prior ``days`` days.

    The baseline is that of :func:`net_baselines`.  The score is NULL with fewer
    than ``min_obs`` such days, a zero deviation or a NULL net; the flag is
    ``abs(z) >= threshold`` and false when the score is NULL.
    """
    z = F.when(
        (F.col("n_obs") >= min_obs) & (F.col("sd") != 0) & F.col("net_usd").isNotNull(),
        (F.col("net_usd") - F.col("mean")) / F.col("sd"),
    )
    return net_baselines(flows, days).select(
        "day", "chain", "bridge", z.alias("zscore_30d"), "net_usd",
        F.coalesce(F.abs(z) >= F.lit(threshold), F.lit(False)).alias("is_anom_bridge"),
    )


def anomalous_bridges(scores: DataFrame, k: int = 12) -> DataFrame:
    """Per day and chain, the flagged bridges ranked by strength of anomaly, at most ``k``."""
    order = Window.partitionBy("day", "chain").orderBy(
        F.abs("zscore_30d").desc(), F.abs("net_usd").desc(), F.col("bridge").asc()
    )
    ranked = scores.where(F.col("is_anom_bridge")).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select(
        "day", "chain", "bridge", "rank", "zscore_30d", "net_usd"
    )


def flow_evidence(flows: DataFrame, bridges: DataFrame | None = None, k: int = 200) -> DataFrame:
    """Top ``k`` bridge-token rows per day and chain by absolute net, rounded to cents.

    With ``bridges`` (rows of ``day, chain, bridge``), only those bridges' rows are
    candidates and only their days and chains appear.  Ranking uses the rounded net,
    NULLs last, then bridge and token.
    """
    rows = flows
    if bridges is not None:
        rows = rows.join(bridges.select("day", "chain", "bridge"), ["day", "chain", "bridge"], "left_semi")
    cents = rows.select(
        "chain", "day", "bridge", "token_symbol",
        F.round("in_amount_usd", 2).cast(CENTS).alias("in_usd"),
        F.round("out_amount_usd", 2).cast(CENTS).alias("out_usd"),
        F.round("net_amount_usd", 2).cast(CENTS).alias("net_usd"),
        "tx_count", "unique_wallets",
    )
    order = Window.partitionBy("day", "chain").orderBy(
        F.abs("net_usd").desc_nulls_last(), F.col("bridge").asc(), F.col("token_symbol").asc()
    )
    ranked = cents.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select(*EVIDENCE_COLUMNS, "rank")


def anomaly_evidence(flows: DataFrame, scores: DataFrame, k: int = 200,
                     max_bridges: int = 12) -> DataFrame:
    """Evidence rows of the anomalous bridges of each day and chain."""
    return flow_evidence(flows, anomalous_bridges(scores, max_bridges), k)


def top_flows(flows: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` largest flows by absolute net of every day and chain, all bridges."""
    return flow_evidence(flows, None, k)


def net_flow_shifts(scores: DataFrame, slack: float = 0.5, limit: float = 3.0, alarm: float = 4.0) -> DataFrame:
    """Lasting shifts in each bridge's net flow, by cumulative sums of its daily scores.

    ``shift_up`` adds up what each score, at most ``limit`` either way, has above ``slack``, and
    never falls below 0; ``shift_down`` does so for negative scores.  The larger one gives the
    ``direction`` once it reaches ``alarm``, and ``shifted_since`` is when it last left 0.  Such
    a sum is the running total less its least value so far, or less 0.
    """
    by_day = Window.partitionBy("chain", "bridge").orderBy("day")
    z = F.least(F.greatest("zscore_30d", F.lit(-limit)), F.lit(limit))
    rows = scores.where("zscore_30d IS NOT NULL").select(
        "day", "chain", "bridge", *[F.sum(sign * z - slack).over(by_day).alias(c) for c, sign in (("up", 1), ("down", -1))])
    rows = rows.select("day", "chain", "bridge", *[
        (F.col(c) - F.least(F.min(c).over(by_day), F.lit(0.0))).alias(f"shift_{c}") for c in ("up", "down")])
    larger = F.greatest("shift_up", "shift_down")
    rows = rows.withColumn("run", F.count_if(larger == 0).over(by_day))
    since = F.min(F.when(larger > 0, F.col("day"))).over(Window.partitionBy("chain", "bridge", "run").orderBy("day"))
    direction = F.when(larger >= alarm, F.when(F.col("shift_up") >= F.col("shift_down"), F.lit("up")).otherwise(F.lit("down")))
    return rows.select("day", "chain", "bridge", "shift_up", "shift_down", direction.alias("direction"),
                       F.when(larger >= alarm, since).alias("shifted_since"))


DRIVERS = ("arbitrage", "asset_migration", "bridge_rebalancing", "unknown")


def anomaly_drivers(legs: DataFrame, flows: DataFrame, flagged: DataFrame, book: DataFrame, days: int = 30) -> DataFrame:
    """How much of each flagged bridge-day's net flow each kind of counterparty makes up.

    A day's counterparty is one of the chain's own bridge addresses (``bridge_rebalancing``),
    moves money both in and out (``arbitrage``) or only one way (``asset_migration``), or is
    ``unknown``.  ``usual_net_usd`` is the mean over the earlier days that the bridge's score
    was made of, whether or not they have such legs.
    """
    key = ["day", "chain", "bridge"]
    flagged = flagged.select(*key)
    own = broadcast_if_small(book_triples(book).select("chain", F.col("bridge_address").alias("counterparty")).distinct())
    zero = F.lit(0).cast(LEG_AMOUNT)
    amount = F.coalesce(F.col("amount").cast(LEG_AMOUNT), zero)
    signed = F.when(F.col("to_is_bridge"), amount).otherwise(zero) - F.when(F.col("from_is_bridge"), amount).otherwise(zero)
    per_wallet = legs.join(broadcast_if_small(flagged.select("chain", "bridge").distinct()), ["chain", "bridge"], "left_semi").groupBy(
        *key, "counterparty").agg(F.count("*").alias("legs"), F.sum(signed).cast(MONEY).alias("net_usd"),
                                  (F.max("to_is_bridge") & F.max("from_is_bridge")).alias("both_ways"))
    driver = (F.when(F.col("counterparty").isNull(), F.lit("unknown")).when(F.col("is_own"), F.lit("bridge_rebalancing"))
              .when(F.col("both_ways"), F.lit("arbitrage")).otherwise(F.lit("asset_migration")))
    daily = per_wallet.join(own.withColumn("is_own", F.lit(True)), ["chain", "counterparty"], "left").groupBy(
        *key, driver.alias("driver")).agg(F.sum("legs").alias("legs"), F.count("counterparty").alias("wallets"),
                                          F.sum("net_usd").cast(MONEY).alias("net_usd"))
    nets = flows.groupBy(*key).agg(F.sum("net_amount_usd").alias("net")).where("net IS NOT NULL").select(*key)
    later = F.explode(F.sequence(F.date_add("day", 1), F.date_add("day", days))).alias("day")
    base_days = nets.select("chain", "bridge", later).groupBy(*key).agg(F.count("*").alias("n_days"))
    usual = daily.join(nets, key, "left_semi").select("chain", "bridge", "driver", "net_usd", later).groupBy(*key, "driver").agg(
        F.sum("net_usd").cast("double").alias("usual"))
    rows = flagged.select(*key, F.explode(F.array(*map(F.lit, DRIVERS))).alias("driver"))
    return rows.join(base_days, key, "left").join(daily, [*key, "driver"], "left").join(usual, [*key, "driver"], "left").select(
        *key, "driver", F.coalesce("legs", F.lit(0)).alias("legs"), F.coalesce("wallets", F.lit(0)).alias("wallets"),
        F.coalesce("net_usd", F.lit(0).cast(MONEY)).alias("net_usd"),
        (F.coalesce("usual", F.lit(0.0)) / F.col("n_days")).alias("usual_net_usd"))


def main_drivers(drivers: DataFrame, flagged: DataFrame) -> DataFrame:
    """Per flagged bridge-day, the driver that departs most from its usual net flow in the
    direction of the anomaly; of equal ones, the first by name."""
    key = ["day", "chain", "bridge"]
    above = F.col("net_usd").cast("double") - F.col("usual_net_usd")
    departs = F.when(F.col("zscore_30d") > 0, -above).otherwise(above)
    return drivers.join(flagged.select(*key, "zscore_30d"), key).groupBy(*key).agg(
        F.min(F.struct(departs.alias("departs"), "driver"))["driver"].alias("main_driver"))
