"""Stablecoin bridge flows: valued transfers, bridge legs and daily flow totals.

Plan shape of :func:`daily_flows_from_tables`, the job whose cost grows with the raw
data: one pruned scan of the transfers, a broadcast semi-join to the stablecoin token
keys, an ``explode`` of the two endpoints and a broadcast equi-join to the bridge book
(an equi-join instead of ``to = address OR from = address``, which would plan a
nested loop).  Repeated export rows are removed on the leg key, which has one row per
transfer and book address and so spreads evenly even when one bridge or token carries
a large share of all rows.  The aggregation combines map-side before it shuffles.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bridgeflow import DEFAULT_ZONE
from bridgeflow.functions.amounts import token_amount
from bridgeflow.functions.broadcast import broadcast_if_small
from bridgeflow.functions.time import day_bounds_utc, local_midnight_utc, local_day
from bridgeflow.schemas import FLOW_KEYS, FLOW_MEASURES, MONEY

# Stablecoin symbols counted 1:1 as USD, compared with the upper-cased catalog symbol.
STABLE_SYMBOLS = ("USDT", "USDC", "DAI", "TUSD", "USDP", "FRAX", "USDE")

TRANSFER_KEY = ["chain", "transaction_hash", "log_index"]

# A leg's amount is below 10^15, so the difference of two, and sums of it, keep 18 places.
LEG_AMOUNT = T.DecimalType(34, 18)


def stable_tokens(catalog: DataFrame, symbols=STABLE_SYMBOLS) -> DataFrame:
    """Catalog rows counted as stablecoins; repeated catalog rows are kept on purpose.

    The symbol is upper-cased but not trimmed, so ``usdt`` counts and ``USDT `` or
    ``USDC.e`` do not.
    """
    return catalog.select(
        F.col("chain"),
        F.lower("address").alias("token_address"),
        F.upper("symbol").alias("token_symbol"),
        F.col("decimals"),
    ).where(F.col("token_symbol").isin(list(symbols)))


def book_triples(book: DataFrame) -> DataFrame:
    """Distinct lower-cased (chain, bridge, bridge_address) of the book; notes ignored."""
    return book.select(
        F.lower("chain").alias("chain"),
        F.lower(F.coalesce("bridge", F.lit("unknown"))).alias("bridge"),
        F.lower("bridge_address").alias("bridge_address"),
    ).distinct()


def in_day_range(transfers: DataFrame, start: dt.date | None, end: dt.date | None,
                 zone: str = DEFAULT_ZONE, column: str = "block_timestamp") -> DataFrame:
    """Keep rows whose local day lies in ``[start, end]``, filtering on the raw instant.

    The bounds are UTC literals taken from each local midnight, so the predicate is
    pushed into the Parquet scan (a filter on the derived day would not be).
    """
    ts = F.col(column)
    if start is not None and end is not None:
        lo, hi = day_bounds_utc(start, end, zone)
        return transfers.where((ts >= F.lit(lo)) & (ts < F.lit(hi)))
    if start is not None:
        return transfers.where(ts >= F.lit(local_midnight_utc(start, zone)))
    if end is not None:
        return transfers.where(ts < F.lit(local_midnight_utc(end + dt.timedelta(days=1), zone)))
    return transfers


def _normalised(transfers: DataFrame, zone: str) -> DataFrame:
    return transfers.select(
        local_day(F.col("block_timestamp"), zone).alias("day"),
        F.col("chain"),
        F.col("transaction_hash"),
        F.col("log_index"),
        F.col("block_timestamp"),
        F.lower("token_address").alias("token_address"),
        F.lower("from_address").alias("from_address"),
        F.lower("to_address").alias("to_address"),
        F.col("value"),
    )


def stable_transfers(transfers: DataFrame, catalog: DataFrame, zone: str = DEFAULT_ZONE,
                     start: dt.date | None = None, end: dt.date | None = None,
                     symbols=STABLE_SYMBOLS) -> DataFrame:
    """Stablecoin transfers with their local ``day`` and exact face amount in USD.

    A transfer counts once however often it was exported, and pairs with every
    stablecoin catalog row of its chain and token address (case ignored).  Repeated
    export rows are exact copies, so a plain ``distinct`` of the projected columns
    removes them with a hash aggregation (no sort, map-side combined).
    """
    tokens = broadcast_if_small(stable_tokens(catalog, symbols))
    token_keys = tokens.select("chain", "token_address").distinct()
    rows = (
        _normalised(in_day_range(transfers, start, end, zone), zone)
        .join(token_keys, ["chain", "token_address"], "left_semi")
        .distinct()
        .join(tokens, ["chain", "token_address"], "inner")
    )
    return rows.select(
        "day", "chain", "transaction_hash", "log_index", "block_timestamp", "token_address",
        "token_symbol", "from_address", "to_address", "value", "decimals",
        token_amount(F.col("value"), F.col("decimals")).alias("amount"),
    )


def attribute_legs(rows: DataFrame, book: DataFrame) -> DataFrame:
    """One row per (transfer row, book triple) of the same chain touching either endpoint.

    ``rows`` needs lower-cased ``chain, from_address, to_address``.  A transfer between
    two book addresses gives a leg per address; a self-transfer gives one leg that is
    both inbound and outbound.
    """
    books = broadcast_if_small(book_triples(book))
    exploded = rows.withColumn(
        "bridge_address", F.explode(F.array_distinct(F.array("from_address", "to_address")))
    )
    return exploded.join(books, ["chain", "bridge_address"], "inner")


def _leg_columns(legs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Direction flags and counterparty, plus any ``keep`` columns of the transfer."""
    to_bridge = F.coalesce(F.col("to_address") == F.col("bridge_address"), F.lit(False))
    from_bridge = F.coalesce(F.col("from_address") == F.col("bridge_address"), F.lit(False))
    return legs.select(
        "day", "chain", "bridge", "bridge_address", "token_symbol", "transaction_hash",
        "log_index", "amount",
        to_bridge.alias("to_is_bridge"),
        from_bridge.alias("from_is_bridge"),
        F.when(to_bridge, F.col("from_address")).otherwise(F.col("to_address")).alias("counterparty"),
        *keep,
    )


def legs_for_tokens(transfers: DataFrame, tokens: DataFrame, book: DataFrame,
                    zone: str = DEFAULT_ZONE, start: dt.date | None = None,
                    end: dt.date | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Bridge legs of the transfers of ``tokens`` (rows of chain, lower-cased
    token_address, token_symbol, decimals; repeated rows each count).

    Repeated export rows are dropped after the book join, when only bridge-touching
    rows remain, and the token join that may multiply rows comes after that.  Legs of
    one transfer differ in bridge or address, so ``distinct`` removes exactly the copies.
    """
    token_side = broadcast_if_small(tokens)
    token_keys = token_side.select("chain", "token_address").distinct()
    rows = (
        _normalised(in_day_range(transfers, start, end, zone), zone)
        .join(token_keys, ["chain", "token_address"], "left_semi")
    )
    legs = (
        attribute_legs(rows, book)
        .distinct()
        .join(token_side, ["chain", "token_address"], "inner")
        .withColumn("amount", token_amount(F.col("value"), F.col("decimals")))
    )
    return _leg_columns(legs, keep)


def bridge_legs(transfers: DataFrame, catalog: DataFrame, book: DataFrame,
                zone: str = DEFAULT_ZONE, start: dt.date | None = None,
                end: dt.date | None = None, symbols=STABLE_SYMBOLS) -> DataFrame:
    """Bridge legs of stablecoin transfers, with direction flags and counterparty.

    Equal to attributing :func:`stable_transfers` to the book; see
    :func:`legs_for_tokens` for the order of the steps.
    """
    return legs_for_tokens(transfers, stable_tokens(catalog, symbols), book, zone, start, end)


def daily_flows(legs: DataFrame) -> DataFrame:
    """In, out, net, leg count and distinct counterparties per day, chain, bridge, token.

    A NULL amount is a skipped term: a group of only NULL inbound legs has NULL in and
    net, but its legs still count.
    """
    zero = F.lit(0).cast(MONEY)
    inbound = F.when(F.col("to_is_bridge"), F.col("amount")).otherwise(zero)
    outbound = F.when(F.col("from_is_bridge"), F.col("amount")).otherwise(zero)
    signed = F.coalesce(inbound, zero).cast(LEG_AMOUNT) - F.coalesce(outbound, zero).cast(LEG_AMOUNT)
    totals = legs.groupBy(*FLOW_KEYS).agg(
        F.sum(signed).cast(MONEY).alias("net"),
        F.sum(inbound).cast(MONEY).alias("in_amount_usd"),
        F.sum(outbound).cast(MONEY).alias("out_amount_usd"),
        F.count(F.lit(1)).alias("tx_count"),
        F.count_distinct("counterparty").alias("unique_wallets"),
    )
    return totals.select(
        *FLOW_KEYS, "in_amount_usd", "out_amount_usd",
        F.when(F.col("in_amount_usd").isNotNull() & F.col("out_amount_usd").isNotNull(), F.col("net")).alias("net_amount_usd"),
        "tx_count", "unique_wallets",
    )


def daily_flows_from_tables(transfers: DataFrame, catalog: DataFrame, book: DataFrame,
                            zone: str = DEFAULT_ZONE, start: dt.date | None = None,
                            end: dt.date | None = None, symbols=STABLE_SYMBOLS) -> DataFrame:
    return daily_flows(bridge_legs(transfers, catalog, book, zone, start, end, symbols))


def approx_daily_flows(legs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Flow groups with exact leg counts and a HyperLogLog++ distinct counterparty count.

    Cheaper than the exact count for wide backfills: no shuffle on the counterparty,
    only fixed-size sketches merged per group.
    """
    return legs.groupBy(*FLOW_KEYS).agg(
        F.count(F.lit(1)).alias("tx_count"),
        F.approx_count_distinct("counterparty", rsd).alias("unique_wallets_approx"),
    )


def chain_daily_totals(flows: DataFrame) -> DataFrame:
    """Per day and chain: summed amounts (as double), legs, wallet counts and pairs."""
    return flows.groupBy("day", "chain").agg(
        F.sum("in_amount_usd").cast("double").alias("in_usd"),
        F.sum("out_amount_usd").cast("double").alias("out_usd"),
        F.sum("net_amount_usd").cast("double").alias("net_usd"),
        F.sum("tx_count").alias("txs"),
        F.sum("unique_wallets").alias("uw"),
        F.count(F.lit(1)).alias("n_pairs"),
    )


def flow_drilldown(flows: DataFrame) -> DataFrame:
    """Flows at chain, bridge and token level in one grouping-sets aggregation."""
    g = flows.groupingSets(
        [["day", "chain"], ["day", "chain", "bridge"], ["day", "chain", "bridge", "token_symbol"]],
        "day", "chain", "bridge", "token_symbol",
    ).agg(
        F.sum("in_amount_usd").cast(MONEY).alias("in_usd"),
        F.sum("out_amount_usd").cast(MONEY).alias("out_usd"),
        F.sum("net_amount_usd").cast(MONEY).alias("net_usd"),
        F.sum("tx_count").alias("tx_count"),
        F.sum("unique_wallets").alias("unique_wallets"),
        F.grouping("bridge").alias("no_bridge"),
        F.grouping("token_symbol").alias("no_token"),
    )
    level = (F.when(F.col("no_bridge") == 1, F.lit("chain"))
             .when(F.col("no_token") == 1, F.lit("bridge"))
             .otherwise(F.lit("token")))
    return g.select(
        level.alias("level"), "day", "chain", "bridge", "token_symbol",
        "in_usd", "out_usd", "net_usd", "tx_count", "unique_wallets",
    )


def flows_change_report(before: DataFrame, after: DataFrame) -> DataFrame:
    """Keys an upsert inserted or changed, with net and leg count before and after.

    A key is ``updated`` when any of the five measures differs (NULL equals NULL).
    Nothing is ever deleted, so keys only in ``before`` cannot occur.
    """
    b = before.select(*FLOW_KEYS, *[F.col(m).alias(f"{m}_b") for m in FLOW_MEASURES])
    joined = after.join(b, FLOW_KEYS, "left")
    inserted = F.col("net_amount_usd_b").isNull() & F.col("tx_count_b").isNull()
    changed = F.lit(False)
    for m in FLOW_MEASURES:
        changed = changed | ~F.col(m).eqNullSafe(F.col(f"{m}_b"))
    return joined.where(inserted | changed).select(
        *FLOW_KEYS,
        F.when(inserted, F.lit("inserted")).otherwise(F.lit("updated")).alias("change"),
        F.col("net_amount_usd_b").alias("net_before"), F.col("net_amount_usd").alias("net_after"),
        F.col("tx_count_b").alias("tx_before"), F.col("tx_count").alias("tx_after"),
    )


def counterparty_concentration(legs: DataFrame) -> DataFrame:
    """How concentrated each bridge's daily inflow is on its largest sender.

    Over inbound legs with a known counterparty, per day, chain and bridge: the legs,
    the distinct senders, the sender with the largest inbound amount (ties: smallest
    address), its amount, the bridge's inbound total and the top sender's share of it.
    Two aggregation levels (per sender, then per bridge), both combined map-side, so a
    bridge with millions of senders is never gathered in one task.
    """
    inbound = legs.where(F.col("to_is_bridge") & F.col("counterparty").isNotNull())
    per_sender = inbound.groupBy("day", "chain", "bridge", "counterparty").agg(
        F.sum("amount").cast(MONEY).alias("sender_in"), F.count(F.lit(1)).alias("n"))
    order = F.struct(F.col("sender_in").isNull(), -F.col("sender_in"), F.col("counterparty"))
    per_bridge = per_sender.groupBy("day", "chain", "bridge").agg(
        F.sum("n").alias("inbound_legs"),
        F.count(F.lit(1)).alias("inbound_wallets"),
        F.min_by(F.struct("counterparty", "sender_in"), order).alias("top"),
        F.sum("sender_in").cast(MONEY).alias("in_usd"),
    )
    share = F.when(F.col("in_usd") != 0, F.col("top.sender_in").cast("double") / F.col("in_usd").cast("double"))
    return per_bridge.select(
        "day", "chain", "bridge", "inbound_legs", "inbound_wallets",
        F.col("top.counterparty").alias("top_counterparty"),
        F.col("top.sender_in").alias("top_in_usd"), "in_usd", share.alias("top_share"),
    )
