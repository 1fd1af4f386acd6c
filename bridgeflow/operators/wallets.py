"""Reports on the wallets and token contracts behind the bridge flows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bridgeflow.functions.broadcast import broadcast_if_small
from bridgeflow.operators.flows import LEG_AMOUNT, STABLE_SYMBOLS, book_triples, stable_tokens
from bridgeflow.schemas import MONEY
from bridgeflow.session import cut_lineage

MICROS_PER_HOUR = 3_600_000_000


def _amount(counts) -> F.Column:
    """A leg's amount where ``counts``, else 0; a NULL amount is 0."""
    zero = F.lit(0).cast(LEG_AMOUNT)
    return F.when(counts, F.coalesce(F.col("amount").cast(LEG_AMOUNT), zero)).otherwise(zero)


def new_and_returning_wallets(legs: DataFrame) -> DataFrame:
    """Wallets per day, chain and bridge: how many, how many for the first time, and so far.

    Each wallet's days are compared within the wallet, and the running total adds one row
    per day, so a busy bridge is never gathered in one task.
    """
    days = legs.select("day", "chain", "bridge", "counterparty").distinct()
    first = F.min("day").over(Window.partitionBy("chain", "bridge", "counterparty"))
    known = F.col("counterparty").isNotNull()
    daily = days.withColumn("is_new", known & (F.col("day") == first)).groupBy("day", "chain", "bridge").agg(
        F.count("counterparty").alias("wallets"), F.count_if("is_new").alias("new_wallets"))
    upto = Window.partitionBy("chain", "bridge").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select("day", "chain", "bridge", "wallets", "new_wallets",
                        (F.col("wallets") - F.col("new_wallets")).alias("returning_wallets"),
                        F.sum("new_wallets").over(upto).alias("wallets_to_date"))


def large_address_alerts(legs: DataFrame, book: DataFrame, threshold: int = 100_000) -> DataFrame:
    """Addresses that moved at least ``threshold`` USD through a chain's bridges on one day.

    ``in_usd`` is what the address paid into bridges, ``out_usd`` what it got; a
    self-transfer counts in both.  ``is_bridge`` marks addresses of the chain's own book.
    """
    paid, got = _amount(F.col("to_is_bridge")), _amount(F.col("from_is_bridge"))
    moved = legs.where("counterparty IS NOT NULL").groupBy("day", "chain", F.col("counterparty").alias("address")).agg(
        F.sum(paid).cast(MONEY).alias("in_usd"), F.sum(got).cast(MONEY).alias("out_usd"),
        F.sum(paid - got).cast(MONEY).alias("net_usd"), F.sum(paid + got).alias("moved"),
        F.count("*").alias("legs"), F.sort_array(F.collect_set("bridge")).alias("bridges"))
    own = broadcast_if_small(book_triples(book).select("chain", F.col("bridge_address").alias("address")).distinct())
    return moved.where(F.col("moved") >= threshold).drop("moved").join(
        own.withColumn("is_bridge", F.lit(True)), ["chain", "address"], "left").select(
        "day", "chain", "address", "in_usd", "out_usd", "net_usd", "legs", "bridges",
        F.coalesce("is_bridge", F.lit(False)).alias("is_bridge"))


def cross_chain_routes(legs: DataFrame, hours: int = 168) -> DataFrame:
    """Deposits by bridge and route, the route ending where the same wallet was paid next.

    ``legs`` also has ``block_timestamp``.  A deposit's payout is the earliest one by the
    same bridge to the same wallet on another chain, at most ``hours`` later; of equally
    early ones it is that of the smallest chain name.

    Time is cut into spans of ``hours``.  A payout is put in its own span and the one
    before, so a wallet's rows are read span by span, latest first, remembering the last
    payout seen and the last one on another chain than that.
    """
    micros, span = F.unix_micros("block_timestamp"), hours * MICROS_PER_HOUR
    payout = F.col("from_is_bridge") & ~F.col("to_is_bridge")
    known = F.col("counterparty").isNotNull()
    events = legs.where(~payout | known).select(
        "day", "chain", "bridge", "counterparty", "amount", micros.alias("at"), payout.alias("is_payout"),
        # Rows without a wallet match nothing; they are spread instead of meeting in one group.
        F.when(~known, F.xxhash64("transaction_hash", "log_index")).alias("spread"))
    own = F.floor(F.col("at") / span)
    events = events.withColumn("span", F.explode(F.when(F.col("is_payout"), F.array(own, own - 1)).otherwise(F.array(own))))
    latest_first = Window.partitionBy("bridge", "counterparty", "spread", "span").orderBy(
        F.desc("at"), F.desc("is_payout"), F.desc("chain"))
    so_far = latest_first.rowsBetween(Window.unboundedPreceding, 0)
    before = latest_first.rowsBetween(Window.unboundedPreceding, -1)
    paid = F.when(F.col("is_payout"), F.struct("at", "chain"))
    seen = events.withColumns({"next": F.last(paid, True).over(so_far), "later": F.last(paid, True).over(before)})
    turn = F.when(F.col("is_payout") & (F.col("later.chain") != F.col("chain")), F.col("later"))
    seen = seen.withColumn("other", F.last(turn, True).over(so_far)).where(~F.col("is_payout"))
    found = F.when(F.col("next.chain") != F.col("chain"), F.col("next")).otherwise(F.col("other"))
    routed = seen.withColumn("found", found).withColumn(
        "found", F.when(known & (F.col("found.at") - F.col("at") <= span), F.col("found")))
    return routed.groupBy("day", "bridge", F.col("chain").alias("from_chain"), F.col("found.chain").alias("to_chain")).agg(
        F.count("*").alias("deposits"), F.count_distinct("counterparty").alias("wallets"),
        F.sum(_amount(F.lit(True))).cast(MONEY).alias("amount_usd"),
        F.avg((F.col("found.at") - F.col("at")) / MICROS_PER_HOUR).alias("mean_hours"))


def _next_time(rows: DataFrame, keys: list[str], asks: str, answer) -> F.Column:
    """For each row, the earliest ``at`` of the ``answer`` rows of its ``keys`` that is not
    before it; ``asks`` marks the other rows."""
    latest_first = Window.partitionBy(*keys).orderBy(F.desc("at"), F.col(asks))
    return F.last(F.when(answer, F.col("at")), True).over(latest_first.rowsBetween(Window.unboundedPreceding, 0))


def round_trip_volume(legs: DataFrame, book: DataFrame, hours: int = 168) -> DataFrame:
    """Deposits by day, chain and bridge, and those whose wallet is soon back where it started.

    ``legs`` also has ``block_timestamp``.  A deposit returns if the same wallet then has a
    payout and a deposit on another chain and a payout on the first one, in this order and
    within ``hours``, through any bridges.  Wallets that belong to a bridge are left out.

    Time is cut into spans of ``hours``, and every leg is put in its own span and the one
    before.  In a span, each payout elsewhere is followed to the next deposit there, that to
    the next payout at home, and a deposit takes the earliest return that begins after it.
    All of these are searches in sorted rows, so no two lists of legs are paired.
    """
    span = hours * MICROS_PER_HOUR
    own = broadcast_if_small(book_triples(book).select(F.col("bridge_address").alias("wallet")).distinct())
    used = legs.where("counterparty IS NOT NULL AND (to_is_bridge OR from_is_bridge)").withColumnRenamed("counterparty", "wallet")
    at = F.unix_micros("block_timestamp")
    place = F.floor(at / span)
    events = cut_lineage(used.join(own, "wallet", "left_anti").select(
        "day", "chain", "bridge", "wallet", "amount", at.alias("at"), (~F.col("to_is_bridge")).alias("is_payout"),
        F.posexplode(F.array(place, place - 1)).alias("copy", "span")))
    where = ["wallet", "span"]
    leaves = _next_time(events, [*where, "chain"], "is_payout", ~F.col("is_payout"))
    visits = events.withColumn("left_at", leaves).where("is_payout AND left_at IS NOT NULL").select(
        *where, F.col("chain").alias("visited"), F.col("at").alias("came_at"), F.col("left_at").alias("at"))
    homes = events.where("is_payout").select(*where, "chain").distinct()
    asked = visits.join(homes, where).where("chain <> visited").drop("visited").withColumn("asks", F.lit(True))
    payouts = events.where("is_payout").select(*where, "chain", "at", F.lit(False).alias("asks"))
    both = asked.unionByName(payouts, allowMissingColumns=True)
    returns = both.withColumn("back_at", _next_time(both, [*where, "chain"], "asks", ~F.col("asks"))).where(
        "asks AND back_at IS NOT NULL").select(*where, "chain", F.col("came_at").alias("at"), "back_at", F.lit(False).alias("asks"))
    deposits = events.where("copy = 0 AND NOT is_payout").select(
        *where, "day", "chain", "bridge", "amount", "at", F.lit(True).alias("asks"))
    latest_first = Window.partitionBy(*where, "chain").orderBy(F.desc("at"), "asks").rowsBetween(Window.unboundedPreceding, 0)
    judged = deposits.unionByName(returns, allowMissingColumns=True).withColumn("back_at", F.min("back_at").over(latest_first))
    back = F.coalesce(F.col("back_at") - F.col("at") <= span, F.lit(False))
    return judged.where("asks").withColumn("back", back).groupBy("day", "chain", "bridge").agg(
        F.count("*").alias("deposits"), F.count_distinct("wallet").alias("wallets"),
        F.sum(_amount(F.lit(True))).cast(MONEY).alias("deposit_usd"), F.count_if("back").alias("returned_deposits"),
        F.count_distinct(F.when(F.col("back"), F.col("wallet"))).alias("returned_wallets"),
        F.sum(_amount(F.col("back"))).cast(MONEY).alias("returned_usd"))


def token_contract_exposure(legs: DataFrame, catalog: DataFrame, symbols=STABLE_SYMBOLS) -> DataFrame:
    """How much of each stablecoin's bridge flow comes from each token contract.

    ``legs`` also has ``token_address``.  ``repeated_legs`` is above 0 where repeated
    catalog rows count a transfer more than once.
    """
    key = ["chain", "token_symbol", "token_address"]
    contracts = stable_tokens(catalog, symbols).groupBy(*key).agg(F.count("*").alias("catalog_rows"))
    leg = F.struct("transaction_hash", "log_index", "bridge", "bridge_address")
    used = legs.groupBy(*key).agg(F.count("*").alias("n"), F.count_distinct(leg).alias("n_distinct"),
                                  F.sum("amount").cast(MONEY).alias("amount_usd"))
    total = F.sum(F.col("amount_usd").cast("double")).over(Window.partitionBy("chain", "token_symbol"))
    return contracts.join(used, key, "left").select(
        *key, "catalog_rows", F.coalesce("n", F.lit(0)).alias("legs"),
        F.coalesce(F.col("n") - F.col("n_distinct"), F.lit(0)).alias("repeated_legs"), "amount_usd",
        F.when(total != 0, F.col("amount_usd").cast("double") / total).alias("share"))
