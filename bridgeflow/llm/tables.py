"""Intermediate tables that are written once and then read by several steps."""

from __future__ import annotations

from pyspark.sql import DataFrame

from bridgeflow.session import new_run_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a new Parquet table in the cluster's shared folder, read back.

    Later steps read the files instead of computing the rows again, also after an
    executor is lost.  The table stays until the shared folder is cleared.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
