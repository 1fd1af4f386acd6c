"""Attestation records: digests, anomaly flags and evidence counts of stored briefings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bridgeflow import DEFAULT_CHAIN
from bridgeflow.functions.keccak import keccak256_hex
from bridgeflow.functions.text import has_anomaly, json_element_count

ROW_ID = ["day", "chain", "created_at"]


def flag_anomaly_text(df: DataFrame, column: str, name: str = "has_anomaly") -> DataFrame:
    """``df`` with the keyword anomaly flag of its text column ``column`` added."""
    return df.withColumn(name, has_anomaly(F.col(column)))


def anomaly_text_flags(archive: DataFrame) -> DataFrame:
    """The keyword anomaly flag of each stored briefing text."""
    return archive.select(*ROW_ID, has_anomaly(F.col("summary_text")).alias("has_anomaly"))


def snapshot_row_counts(archive: DataFrame) -> DataFrame:
    """Evidence rows recorded in each stored snapshot (0 for a snapshot cut short)."""
    return archive.select(*ROW_ID, json_element_count(F.col("source_rows_json")).alias("evidence_rows"))


def briefing_digests(archive: DataFrame) -> DataFrame:
    """Keccak-256 of each stored briefing text, the value published to the registry."""
    return archive.select(*ROW_ID, keccak256_hex(F.col("summary_text")).alias("summary_hash"))


def in_days(archive: DataFrame, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Archive rows with ``start <= day <= end`` (either bound optional)."""
    if start is not None:
        archive = archive.where(F.col("day") >= F.lit(start))
    if end is not None:
        archive = archive.where(F.col("day") <= F.lit(end))
    return archive


def attestation_records(archive: DataFrame, start: dt.date | None = None,
                        end: dt.date | None = None, chain: str = DEFAULT_CHAIN) -> DataFrame:
    """Registry publication records of stored briefings, one per archive row."""
    rows = in_days(archive, start, end)
    return rows.select(
        F.col("day").cast("string").alias("day"),
        F.coalesce("chain", F.lit(chain)).alias("chain"),
        keccak256_hex(F.col("summary_text")).alias("summaryHash"),
        has_anomaly(F.col("summary_text")).alias("hasAnomaly"),
        json_element_count(F.col("source_rows_json")).alias("evidenceRows"),
        "model",
        F.lit("").alias("uri"),
        "created_at",
    )


def registry_key_text(day, chain):
    """The registry's key text, ``day|chain``."""
    return F.concat(day, F.lit("|"), chain)


def registry_storage_keys(records: DataFrame) -> DataFrame:
    """The registry storage key (Keccak-256 of ``day|chain``) per attested key."""
    keys = records.select("day", "chain").distinct()
    text = registry_key_text(F.col("day"), F.col("chain"))
    return keys.select("day", "chain", text.alias("key_text"), keccak256_hex(text).alias("storage_key"))


def publication_order(records: DataFrame) -> DataFrame:
    """Records numbered 1, 2, ... in publication order: by day, then ``created_at``.

    Numbers are the row's rank within its day plus the count of all earlier days, so
    only the per-day counts (one row per day) meet in a single window.
    """
    within = Window.partitionBy("day").orderBy("created_at", "chain", "summaryHash")
    ranked = records.withColumn("n_in_day", F.row_number().over(within))
    per_day = records.groupBy("day").agg(F.count(F.lit(1)).alias("n"))
    offsets = per_day.select(
        "day", (F.sum("n").over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("before"))
    return ranked.join(offsets, "day").select(
        (F.coalesce("before", F.lit(0)) + F.col("n_in_day")).cast("long").alias("seq"),
        *records.columns,
    )
