"""Hourly USD prices attached as of each transfer, and flows of priced tokens.

An as-of lookup ("the latest price at or before the block time") has no built-in
join in Spark.  Prices are prints at the start of UTC hours, so for each priced token
a dense grid of hours is built from the price table alone (first to last print) holding
the latest printed hour at or before each hour; a transfer joins the grid on its floor
hour, capped at the last print, an equi-join.  The grid grows with tokens × hours, not
with transfers, and the transfer side is never gathered per token, so a token carrying
a third of all transfers still spreads over all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bridgeflow import DEFAULT_ZONE
from bridgeflow.functions.broadcast import broadcast_if_small
from bridgeflow.operators.flows import FLOW_KEYS, TRANSFER_KEY, legs_for_tokens

SECONDS_PER_HOUR = 3600


def _hour_number(ts) -> F.Column:
    return F.floor(F.unix_seconds(ts) / F.lit(SECONDS_PER_HOUR)).cast("long")


def hourly_prints(prices: DataFrame) -> DataFrame:
    """One row per (chain, token, hour) with the mean of its non-NULL prints."""
    return prices.where(F.col("price_usd").isNotNull()).select(
        "chain", F.lower("token_address").alias("token_address"),
        _hour_number(F.col("hour")).alias("hour_n"), "price_usd",
    ).groupBy("chain", "token_address", "hour_n").agg(F.avg("price_usd").alias("price_usd"))


def price_scope(prices: DataFrame) -> DataFrame:
    """Distinct (chain, lower-cased token_address) of the price table."""
    return prices.select("chain", F.lower("token_address").alias("token_address")).distinct()


def price_grid(prints: DataFrame) -> DataFrame:
    """Per token and hour from its first to its last print: the latest printed hour at or
    before it, that hour's price, and the token's last printed hour (``last_n``).

    Built from the price table alone; the window is partitioned by token over its hours,
    so its size is bounded by the price history, whatever the transfer volume.
    """
    span = prints.groupBy("chain", "token_address").agg(
        F.min("hour_n").alias("first_n"), F.max("hour_n").alias("last_n"))
    hours = span.select(
        "chain", "token_address", "last_n",
        F.explode(F.sequence("first_n", "last_n")).alias("hour_n"))
    marked = hours.join(prints, ["chain", "token_address", "hour_n"], "left")
    upto = Window.partitionBy("chain", "token_address").orderBy("hour_n").rowsBetween(
        Window.unboundedPreceding, 0)
    seen = F.last(F.when(F.col("price_usd").isNotNull(), F.struct("hour_n", "price_usd")),
                  ignorenulls=True).over(upto)
    return marked.withColumn("seen", seen).select(
        "chain", "token_address", F.col("hour_n").alias("lookup_n"), "last_n",
        F.col("seen.hour_n").alias("price_hour_n"), F.col("seen.price_usd").alias("price_usd"))


def attach_prices(rows: DataFrame, prices: DataFrame) -> DataFrame:
    """Add ``price_hour_n`` and ``price_usd`` to rows with chain, token_address, hour_n.

    A row after its token's last print looks up the last printed hour (no staleness
    limit); a row before the first print finds no grid row and gets NULLs.
    """
    prints = hourly_prints(prices)
    grid = broadcast_if_small(price_grid(prints))
    # One row per token: small enough to broadcast long after the grid is not, so that
    # rows are never shuffled by their token alone.
    bounds = broadcast_if_small(prints.groupBy("chain", "token_address").agg(F.max("hour_n").alias("last_n")))
    keyed = rows.join(bounds, ["chain", "token_address"], "left").withColumn(
        "lookup_n", F.least(F.col("hour_n"), F.col("last_n")))
    return keyed.join(grid.drop("last_n"), ["chain", "token_address", "lookup_n"], "left").drop(
        "lookup_n", "last_n")


def asof_prices(transfers: DataFrame, prices: DataFrame) -> DataFrame:
    """Each in-scope transfer with the latest hourly price at or before its block time.

    In scope: the price table has a row for the transfer's chain and token address
    (case ignored).  ``price_hour`` is NULL when no print precedes the transfer; there
    is no staleness limit.
    """
    scope = broadcast_if_small(price_scope(prices))
    rows = transfers.select(
        *TRANSFER_KEY, F.lower("token_address").alias("token_address"), "block_timestamp"
    ).distinct().join(scope, ["chain", "token_address"], "left_semi").withColumn(
        "hour_n", _hour_number(F.col("block_timestamp")))
    out = attach_prices(rows, prices)
    return out.select(
        *TRANSFER_KEY, "token_address", "block_timestamp",
        F.timestamp_seconds(F.col("price_hour_n") * SECONDS_PER_HOUR).alias("price_hour"),
        "price_usd",
    )


def priced_flows(transfers: DataFrame, catalog: DataFrame, book: DataFrame, prices: DataFrame,
                 zone: str = DEFAULT_ZONE) -> DataFrame:
    """Daily bridge flows of priced (non-stable) tokens valued at the as-of hourly price.

    The transfers are scanned once: the legs keep their block time and token, and join
    the price grid directly, so only bridge legs of priced tokens are looked up.
    """
    scope = price_scope(prices)
    tokens = catalog.select(
        "chain", F.lower("address").alias("token_address"), F.upper("symbol").alias("token_symbol"),
        "decimals",
    ).join(scope, ["chain", "token_address"], "left_semi")
    legs = legs_for_tokens(transfers, tokens, book, zone, keep=("token_address", "block_timestamp")).withColumn(
        "hour_n", _hour_number(F.col("block_timestamp")))
    valued = attach_prices(legs, prices).withColumn(
        "value_usd", F.col("amount").cast("double") * F.col("price_usd"))
    inbound = F.when(F.col("to_is_bridge"), F.col("value_usd")).otherwise(F.lit(0.0))
    outbound = F.when(F.col("from_is_bridge"), F.col("value_usd")).otherwise(F.lit(0.0))
    totals = valued.groupBy(*FLOW_KEYS).agg(
        F.sum(inbound).alias("in_usd"), F.sum(outbound).alias("out_usd"),
        F.count(F.lit(1)).alias("tx_count"), F.count_distinct("counterparty").alias("unique_wallets"),
    )
    return totals.select(*FLOW_KEYS, "in_usd", "out_usd", (F.col("in_usd") - F.col("out_usd")).alias("net_usd"),
                         "tx_count", "unique_wallets")


def priced_token_statement(transfers: DataFrame, catalog: DataFrame, book: DataFrame, prices: DataFrame) -> DataFrame:
    """Whether the catalog lets each priced token's bridge transfers into :func:`priced_flows`.

    A token without a catalog row (``missing``) gives no legs, as its decimals are unknown;
    one whose rows all lack a symbol (``no_symbol``) gives legs without a symbol.  Repeated
    catalog rows each count a leg.
    """
    token = ["chain", "token_address"]
    scope = price_scope(prices)
    unnamed = scope.select(*token, F.lit(None).cast("string").alias("token_symbol"),
                           F.lit(None).cast("string").alias("decimals"))
    touched = legs_for_tokens(transfers, unnamed, book, keep=("token_address",)).groupBy(*token).agg(
        F.count_distinct("transaction_hash", "log_index").alias("bridge_transfers"), F.count("*").alias("touches"))
    listed = catalog.groupBy("chain", F.lower("address").alias("token_address")).agg(
        F.count("*").alias("catalog_rows"), F.count_if(F.col("symbol").isNull()).alias("rows_without_symbol"))
    status = F.when(F.col("catalog_rows") == 0, "missing").when(
        F.col("catalog_rows") == F.col("rows_without_symbol"), "no_symbol").otherwise("listed")
    return scope.join(listed, token, "left").join(touched, token, "left").fillna(0).select(
        *token, "catalog_rows", "rows_without_symbol", status.alias("status"), "bridge_transfers",
        (F.col("touches") * F.col("catalog_rows")).alias("legs"))
