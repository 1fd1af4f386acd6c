"""Readers for the raw input tables, always with their fixed schema (no inference)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bridgeflow.schemas import INPUT_TABLES


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``{root}/{name}.parquet`` with the table's fixed schema."""
    schema = INPUT_TABLES[name]
    return spark.read.schema(schema).parquet(f"{root.rstrip('/')}/{name}.parquet")


def transfers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "token_transfers")


def catalog(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "token_catalog")


def address_book(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "bridge_address_book")


def hourly_prices(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "hourly_prices")


def briefing_requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "briefing_requests")


def model_responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "model_responses")


def briefing_archive(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "briefing_archive")


def registry_logs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "registry_logs")
