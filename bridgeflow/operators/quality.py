"""Checks on the raw transfer export: repeats, invalid rows, coverage, late arrivals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bridgeflow import DEFAULT_ZONE
from bridgeflow.functions.amounts import is_digits
from bridgeflow.functions.broadcast import broadcast_if_small
from bridgeflow.functions.time import local_day, local_wall_clock_to_instant
from bridgeflow.operators.flows import STABLE_SYMBOLS, TRANSFER_KEY
from bridgeflow.schemas import TOKEN_TRANSFERS

TRANSFER_COLUMNS = [f.name for f in TOKEN_TRANSFERS.fields]

# The daily flow run for local day d starts at 07:55 on d+1, local time.
SCHEDULED_RUN_SECONDS = 7 * 3600 + 55 * 60


def transfer_dedup(transfers: DataFrame) -> DataFrame:
    """One row per (chain, transaction_hash, log_index); repeated rows are exact copies."""
    return transfers.select(*TRANSFER_COLUMNS).distinct()


def _bad_value(value) -> F.Column:
    return ~F.coalesce(is_digits(value), F.lit(False))


def transfer_quarantine(transfers: DataFrame, catalog: DataFrame, *keep: Column) -> DataFrame:
    """Each failing transfer key with the reason, one row per (key, reason).

    ``keep`` are further columns of the transfers, which are equal in all copies of a key.

    Reasons: ``bad_value``, ``missing_endpoint``, ``unknown_token`` (no catalog row of the
    chain with that address, case ignored) and ``repeated``.  The checks are made per
    row; unknown tokens are listed first, so that the transfers meet only that short
    list and are not shuffled by token when the catalog is large.  The
    per-key aggregation holds only counts and boolean maxima and runs as a hash
    aggregation with map-side combining; copies of a key are identical, so the maxima
    are the key's own flags.
    """
    token = ["chain", "token_address"]
    rows = transfers.select(
        *TRANSFER_KEY, *keep, F.lower("token_address").alias("token_address"), "value", "from_address", "to_address")
    key = [c for c in rows.columns if c not in ("token_address", "value", "from_address", "to_address")]
    known = catalog.select("chain", F.lower("address").alias("token_address"))
    unknown = broadcast_if_small(
        rows.select(*token).distinct().join(known, token, "left_anti").withColumn("unknown", F.lit(True)))
    rows = rows.join(unknown, token, "left")
    no_token = F.col("chain").isNull() | F.col("token_address").isNull()
    keys = rows.groupBy(*key).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.max(_bad_value(F.col("value"))).alias("bad_value"),
        F.max(F.col("from_address").isNull() | F.col("to_address").isNull()).alias("missing_endpoint"),
        F.max(F.col("unknown").isNotNull() | no_token).alias("unknown_token"),
    )
    reasons = F.array(
        F.when(F.col("bad_value"), F.lit("bad_value")),
        F.when(F.col("missing_endpoint"), F.lit("missing_endpoint")),
        F.when(F.col("unknown_token"), F.lit("unknown_token")),
        F.when(F.col("n_rows") > 1, F.lit("repeated")),
    )
    return keys.select(
        *key,
        F.explode(F.filter(reasons, lambda r: r.isNotNull())).alias("reason"),
        "n_rows",
    )


def daily_coverage(transfers: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Per chain and every local day from its first to its last day with rows: volumes.

    Days without rows appear with zero counts, so gaps in an export are visible before
    the flows of those days are trusted.
    """
    rows = transfers.select(
        "chain",
        F.col("transaction_hash"),
        F.col("log_index"),
        local_day(F.col("block_timestamp"), zone).alias("day"),
        F.lower("transaction_hash").alias("tx"),
        "block_number",
        _bad_value(F.col("value")).alias("bad"),
    ).distinct()
    per_day = rows.groupBy("chain", "day").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("tx").alias("n_transactions"),
        F.min("block_number").alias("first_block"),
        F.max("block_number").alias("last_block"),
        F.sum(F.col("bad").cast("long")).alias("bad_values"),
    )
    calendar = per_day.groupBy("chain").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day")
    ).select("chain", F.explode(F.sequence("first_day", "last_day")).alias("day"))
    return calendar.join(per_day, ["chain", "day"], "left").select(
        "chain", "day",
        F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
        F.coalesce("n_transactions", F.lit(0)).alias("n_transactions"),
        "first_block", "last_block",
        F.coalesce("bad_values", F.lit(0)).alias("bad_values"),
    )


def arrived_late(zone: str = DEFAULT_ZONE, run_seconds: int = SCHEDULED_RUN_SECONDS) -> Column:
    """Whether a transfer reached the export after its local day's scheduled flow run."""
    next_day = F.date_add(local_day(F.col("block_timestamp"), zone), 1)
    return F.col("ingested_at") > local_wall_clock_to_instant(next_day, run_seconds, zone)


def late_arrival_restatements(transfers: DataFrame, zone: str = DEFAULT_ZONE,
                              run_seconds: int = SCHEDULED_RUN_SECONDS) -> DataFrame:
    """Local days with transfers that arrived after that day's scheduled flow run."""
    rows = transfers.select(
        "chain", "transaction_hash", "log_index",
        local_day(F.col("block_timestamp"), zone).alias("day"), "ingested_at",
        arrived_late(zone, run_seconds).alias("late"),
    ).distinct()
    late = F.col("late")
    return rows.groupBy("chain", "day").agg(
        F.sum(late.cast("long")).alias("late_rows"),
        F.count(F.lit(1)).alias("total_rows"),
        F.max(F.when(late, F.col("ingested_at"))).alias("last_ingested_at"),
    ).where(F.col("late_rows") > 0)


def stable_token_map(catalog: DataFrame, symbols=STABLE_SYMBOLS) -> DataFrame:
    """Per chain and stablecoin symbol, the contracts the flow job counts as that coin."""
    rows = catalog.select(
        "chain", F.upper("symbol").alias("token_symbol"),
        F.lower("address").alias("address"), "decimals",
    ).where(F.col("token_symbol").isin(list(symbols)))
    grouped = rows.groupBy("chain", "token_symbol").agg(
        F.array_sort(F.collect_set("address")).alias("addresses"),
        F.count(F.lit(1)).alias("catalog_rows"),
        F.array_sort(F.collect_set("decimals")).alias("decimals"),
    )
    return grouped.select(
        "chain", "token_symbol", F.size("addresses").cast("long").alias("n_addresses"),
        "addresses", "catalog_rows", "decimals",
    )
