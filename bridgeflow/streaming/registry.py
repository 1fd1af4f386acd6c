"""Registry state kept current from a stream of exported registry logs.

Each micro-batch decodes the registry contract's publications, inserts the ones not
stored yet (keyed by transaction and log position, so a replayed batch adds nothing),
and recomputes the state of only the keys the batch touched from all their stored
publications, so a republished key takes its later hash whichever batch brings it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bridgeflow.functions.broadcast import broadcast_if_small
from bridgeflow.operators import registry
from bridgeflow.schemas import PUBLICATION, REGISTRY_LOGS, REGISTRY_STATE
from bridgeflow.sources import stores

PUBLICATION_KEY = ["txHash", "logIndex"]


def read_log_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(REGISTRY_LOGS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def current_state(spark: SparkSession, store: str) -> DataFrame:
    return stores.read_store(spark, f"{store}/registry_state", REGISTRY_STATE)
