"""Positions of rows in a global order, without gathering them in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bridgeflow.functions.broadcast import broadcast_if_small
from bridgeflow.llm.tables import written

_ROW_BITS = 33  # of monotonically_increasing_id, below the partition's number


def numbered(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """``rows`` with ``ordinal``, counted from 0 within each value of ``group`` in ``order``.

    NULL is a group of its own; NULLs come first in the order.  Rows are dealt out by range,
    so a large group is spread over many tasks, and each part then needs only the number of
    rows before it.  The sorted rows are written once, so that a repeated task can't number
    them differently.  Rows that are equal in ``order`` are numbered in any order.
    """
    placed = written(
        rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
        .withColumn("_at", F.monotonically_increasing_id()), "numbered-rows"
    ).withColumn("_part", F.shiftright("_at", _ROW_BITS))
    parts = placed.groupBy(F.col(group).alias("_group"), F.col("_part").alias("_in")).agg(
        F.min("_at").alias("_first"), F.count("*").alias("_rows"))
    before = Window.partitionBy("_group").orderBy("_in").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("_before", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
    same = F.col(group).eqNullSafe(F.col("_group")) & (F.col("_part") == F.col("_in"))
    return placed.join(broadcast_if_small(parts), same).select(
        *rows.columns, (F.col("_at") - F.col("_first") + F.col("_before")).alias("ordinal"))
