"""Incremental flow jobs driven by Structured Streaming.

Transfers arrive as Parquet files in a landing folder, read with the fixed schema.
Every micro-batch is handled in ``foreachBatch`` by keyed, idempotent writes:

1. the batch's rows are inserted into a stored, deduplicated transfer table,
   partitioned by chain and local day, skipping keys already stored (so a repeated
   row counts once whenever its copy arrives, and a replayed batch changes nothing);
2. the local days the batch touched are recomputed from all stored rows of those days
   and replace those day partitions of the flow store, which absorbs late rows: a row
   arriving ten days late simply restates its own day.

Exact distinct counterparty counts are not supported by streaming aggregations, and the
state that matters (rows seen so far) is large, so it lives in the stored table instead
of the state store.  Progress is checkpointed in the shared folder; after a stop the
query resumes from its checkpoint, and any batch it re-runs is absorbed by the keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bridgeflow import DEFAULT_ZONE
from bridgeflow.functions.time import local_day
from bridgeflow.operators import anomalies, book as book_ops, flows, quality
from bridgeflow.operators.flows import TRANSFER_KEY
from bridgeflow.schemas import ALERTS, FLOWS_DAILY, QUARANTINE, QUARANTINE_KEY, STORED_TRANSFERS, TOKEN_TRANSFERS
from bridgeflow.sources import stores

TRANSFER_COLUMNS = [f.name for f in TOKEN_TRANSFERS.fields]
ALERT_KEY = ["day", "chain", "bridge"]


def read_transfer_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Transfers arriving in ``landing`` as a stream, with the fixed ten-column schema."""
    reader = spark.readStream.schema(TOKEN_TRANSFERS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def land_transfers(spark: SparkSession, batch: DataFrame, store: str, zone: str = DEFAULT_ZONE) -> list:
    """Insert the batch's unseen transfer keys into ``{store}/transfers``.

    Returns the (chain, day) partitions the batch touched, as a list: it is bounded by
    the chains and days one batch spans.  Only those partitions of the stored table are
    read to find keys already stored.
    """
    path = f"{store}/transfers"
    rows = batch.select(*TRANSFER_COLUMNS).distinct().withColumn(
        "day", local_day(F.col("block_timestamp"), zone))
    with stores.staged(spark, rows, f"{store}/batch") as fresh:
        touched_rows = fresh.select("chain", "day").distinct().collect()
        if not touched_rows:
            return []
        stored = stores.read_store(spark, path, STORED_TRANSFERS)
        known = stores.listed_partitions(stored, touched_rows, ["chain", "day"]).select(*TRANSFER_KEY)
        new_rows = fresh.join(known, TRANSFER_KEY, "left_anti").dropDuplicates(TRANSFER_KEY)
        (new_rows.hint("rebalance", "chain", "day").write.mode("append")
         .partitionBy("chain", "day").parquet(path))
    return touched_rows


def stored_transfers(spark: SparkSession, store: str) -> DataFrame:
    return stores.read_store(spark, f"{store}/transfers", STORED_TRANSFERS)


def restate_days(spark: SparkSession, store: str, touched_rows: list, catalog: DataFrame,
                 book: DataFrame, zone: str = DEFAULT_ZONE) -> None:
    """Recompute whole touched days from the stored rows and replace those partitions.

    A day is recomputed from every stored row of it, so its new flows are complete and
    replace the day's partition directly (dynamic partition overwrite); other days are
    not rewritten.
    """
    days = [(r.day,) for r in touched_rows]
    rows = stores.listed_partitions(stored_transfers(spark, store), days, ["day"]).drop("day")
    day_flows = flows.daily_flows_from_tables(rows, catalog, book, zone).select(*FLOWS_DAILY.fieldNames())
    (day_flows.hint("rebalance", "day").sortWithinPartitions("day", "chain", "bridge", "token_symbol")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(f"{store}/flows_daily"))


def stored_flows(spark: SparkSession, store: str) -> DataFrame:
    return stores.read_store(spark, f"{store}/flows_daily", FLOWS_DAILY)


def refresh_alerts(spark: SparkSession, store: str, touched_rows: list, days: int = 30) -> None:
    """Score the bridges whose baselines the touched days affect; record new alerts once.

    A day ``d`` feeds the scores of days ``d .. d+days``, so only flows from the earliest
    touched day minus ``days`` on are read, and only scores from that day on are kept.
    """
    if not touched_rows:
        return
    first = min(r.day for r in touched_rows)
    recent = stored_flows(spark, store).where(F.col("day") >= F.date_sub(F.lit(first), days))
    scores = anomalies.anomaly_scores(recent, days=days).where(F.col("day") >= F.lit(first))
    flagged = scores.where(F.col("is_anom_bridge")).select(*ALERT_KEY, "zscore_30d", "net_usd")
    stores.insert_new(spark, f"{store}/alerts", flagged.withColumn("sent_at", F.current_timestamp()),
                      ALERT_KEY, ALERTS, partition_by=["day"])


def write_quarantine(spark: SparkSession, store: str, batch: DataFrame, catalog: DataFrame,
                     zone: str = DEFAULT_ZONE) -> None:
    """Record the batch's failing keys (all checks but ``repeated``) with their reasons."""
    day = local_day(F.col("block_timestamp"), zone).alias("day")
    failing = quality.transfer_quarantine(batch.select(*TRANSFER_COLUMNS).distinct(), catalog, day).where(
        F.col("reason") != "repeated")
    stores.insert_new(spark, f"{store}/transfer_quarantine", failing, QUARANTINE_KEY, QUARANTINE, partition_by=["day"])


def run_flow_stream(spark: SparkSession, landing: str, catalog: DataFrame, book: DataFrame,
                    store: str, checkpoint: str, zone: str = DEFAULT_ZONE,
                    files_per_batch: int | None = None, alerts: bool = False,
                    quarantine: bool = False, restate: bool = True) -> None:
    """Process every file now in ``landing`` (``availableNow``) and stop.

    Run it again, with the same ``checkpoint``, to pick up files that arrived since, or
    to resume after a stop.  All waiting files are one micro-batch unless ``files_per_batch``
    says otherwise: each batch restates whole days, so many small ones repeat that work.
    """
    book_rows = book_ops.first_registrations(book).select("chain", "bridge", "bridge_address")

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        if quarantine:
            write_quarantine(spark, store, batch, catalog, zone)
        touched = land_transfers(spark, batch, store, zone)
        if restate and touched:
            restate_days(spark, store, touched, catalog, book_rows, zone)
            if alerts:
                refresh_alerts(spark, store, touched)

    query = (read_transfer_stream(spark, landing, files_per_batch).writeStream
             .foreachBatch(each_batch)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def current_alerts(spark: SparkSession, store: str) -> DataFrame:
    """Flagged bridge-days according to the current flows (earlier flags that no longer
    hold are absent)."""
    scores = anomalies.anomaly_scores(stored_flows(spark, store))
    return scores.where(F.col("is_anom_bridge")).select(*ALERT_KEY, "zscore_30d", "net_usd")


def ingested_transfers(spark: SparkSession, store: str) -> DataFrame:
    """The stored, deduplicated transfer table in its ten input columns."""
    return stored_transfers(spark, store).select(*TRANSFER_COLUMNS)
