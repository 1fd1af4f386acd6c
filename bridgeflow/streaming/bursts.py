"""Alerts on bursts of bridge deposits while transfers arrive.

Every micro-batch adds its unseen transfers to the stored table, recomputes the deposit spans
of the days that it touched from all stored transfers of these days, and looks for bursts
of the addresses in them.  Late rows thereby extend or join bursts, and a batch that runs
again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bridgeflow import DEFAULT_ZONE
from bridgeflow.operators import bursts, flows
from bridgeflow.schemas import BURST_ALERTS, DEPOSIT_SPANS
from bridgeflow.sources import stores
from bridgeflow.streaming.flows import land_transfers, read_transfer_stream, stored_transfers


def restate_spans(spark: SparkSession, store: str, days: list, catalog: DataFrame, book: DataFrame,
                  zone: str = DEFAULT_ZONE) -> None:
    """Replace the stored deposit spans of ``days``, a list of (day,), by those of their stored transfers."""
    rows = stores.listed_partitions(stored_transfers(spark, store), days, ["day"]).drop("day")
    legs = flows.legs_for_tokens(rows, flows.stable_tokens(catalog), book, zone, keep=("block_timestamp",))
    (bursts.deposit_spans(legs).select(*DEPOSIT_SPANS.fieldNames()).hint("rebalance", "day")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(f"{store}/deposit_spans"))


def send_alerts(spark: SparkSession, store: str, days: list, book: DataFrame) -> None:
    """Add an alert for each burst of the addresses with deposits on ``days``, unless one of
    its deposits lies in a burst that had an alert before."""
    spans = stores.read_store(spark, f"{store}/deposit_spans", DEPOSIT_SPANS)
    touched = stores.listed_partitions(spans, days, ["day"]).select("address").distinct()
    found = bursts.deposit_bursts(spans.join(touched, "address", "left_semi"), book)
    path = f"{store}/burst_alerts"
    sent = stores.read_store(spark, path, BURST_ALERTS).select(
        F.col("address").alias("known"), F.col("started_at").alias("from"), F.col("ended_at").alias("to"))
    same = (F.col("address") == F.col("known")) & (F.col("started_at") <= F.col("to")) & (F.col("ended_at") >= F.col("from"))
    new = found.join(sent, same, "left_anti").withColumn("sent_at", F.current_timestamp())
    with stores.staged(spark, new.select(*BURST_ALERTS.fieldNames()), path) as alerts:
        alerts.write.mode("append").parquet(path)


def run_burst_stream(spark: SparkSession, landing: str, catalog: DataFrame, book: DataFrame, store: str,
                     checkpoint: str, zone: str = DEFAULT_ZONE, files_per_batch: int | None = None) -> None:
    """Process every transfer file now in ``landing`` and stop; run it again, with the same
    ``checkpoint``, for files that arrived since or after a stop.  All waiting files are one
    micro-batch unless ``files_per_batch`` says otherwise."""
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        days = sorted({(r.day,) for r in land_transfers(spark, batch, store, zone)})
        # A batch that stopped after landing its rows has none left to land, but touches the same days.
        if days:
            restate_spans(spark, store, days, catalog, book, zone)
            send_alerts(spark, store, days, book)

    query = (read_transfer_stream(spark, landing, files_per_batch).writeStream.foreachBatch(each_batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def current_bursts(spark: SparkSession, store: str, book: DataFrame) -> DataFrame:
    """All bursts in the transfers stored so far."""
    return bursts.deposit_bursts(stores.read_store(spark, f"{store}/deposit_spans", DEPOSIT_SPANS), book).select(
        "address", "started_at", "ended_at", "deposits", "amount_usd", "bridges", "is_bridge")
