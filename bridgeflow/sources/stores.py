"""Stored Parquet tables with keyed upserts and insert-only merges.

Parquet has no ``MERGE``.  An upsert reads the stored rows of the partitions the
updates touch, keeps those whose key is not updated, adds the updates, writes the
result to a staging folder beside the table (cutting the lineage to the old files),
and then replaces only those partitions with dynamic partition overwrite.  Untouched
partitions are never rewritten.  A table without partition columns is kept in a single
partition, so it is replaced in the same way: new files take over when all are written,
and a failed write raises and leaves the stored rows as they were.  One writer per table
is assumed.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bridgeflow.functions.broadcast import broadcast_if_small
from bridgeflow.session import path_exists, remove_own_folder


def read_store(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The stored table at ``path``; an absent table reads as empty."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def assert_unique_keys(updates: DataFrame, keys: list[str]) -> None:
    """Raise when an update batch holds a key more than once."""
    repeated = updates.groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
    if repeated:
        raise ValueError(f"update batch repeats key {tuple(repeated[0][k] for k in keys)}")


#: The partition column of tables that have no other.
_SINGLE = "_part"


def _write(df: DataFrame, path: str, partition_by: list[str] | None, cluster_by: list[str] | None,
           mode: str) -> None:
    if not partition_by:
        df, partition_by = df.withColumn(_SINGLE, F.lit(0)), [_SINGLE]
    # Rebalance (not repartition) on the partition columns: adaptive execution splits
    # a partition value holding a large share of the rows over several writers and
    # merges small ones, so no single task writes a hot day.
    df = df.hint("rebalance", *partition_by)
    if cluster_by:
        df = df.sortWithinPartitions(*partition_by, *cluster_by)
    writer = df.write.mode(mode).option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)
    writer.parquet(path)


def _staged_replace(spark: SparkSession, merged: DataFrame, path: str, schema: T.StructType,
                    partition_by: list[str] | None, cluster_by: list[str] | None) -> None:
    staging = f"{path.rstrip('/')}.staging-{uuid.uuid4().hex[:12]}"
    merged.select(*schema.fieldNames()).write.mode("errorifexists").parquet(staging)
    try:
        staged = spark.read.schema(schema).parquet(staging)
        _write(staged, path, partition_by, cluster_by, "overwrite")
    finally:
        remove_own_folder(spark, staging)


def upsert(spark: SparkSession, path: str, updates: DataFrame, keys: list[str],
           schema: T.StructType, partition_by: list[str] | None = None,
           cluster_by: list[str] | None = None) -> None:
    """Update-or-insert ``updates`` into the table at ``path`` on ``keys``; delete nothing.

    Matched keys take all of the update's columns, new keys are inserted and stored
    keys absent from the batch keep their values, so applying a batch twice changes
    nothing.  A batch that repeats a key is rejected.  The batch is computed once.
    """
    with staged(spark, updates.select(*schema.fieldNames()), path) as batch:
        _upsert(spark, path, batch, keys, schema, partition_by, cluster_by)


def _upsert(spark: SparkSession, path: str, updates: DataFrame, keys: list[str], schema: T.StructType,
            partition_by: list[str] | None, cluster_by: list[str] | None) -> None:
    assert_unique_keys(updates, keys)
    replace_groups(spark, path, updates, updates, keys, schema, partition_by, cluster_by)


def replace_groups(spark: SparkSession, path: str, rows: DataFrame, groups: DataFrame, keys: list[str],
                   schema: T.StructType, partition_by: list[str] | None = None,
                   cluster_by: list[str] | None = None) -> None:
    """Put ``rows`` in place of the stored rows whose ``keys`` are those of a row of ``groups``.

    ``groups`` also has the ``partition_by`` columns, and only those partitions are read.
    """
    stored = read_store(spark, path, schema)
    if partition_by:
        stored = only_partitions(stored, groups.select(*partition_by).distinct(), partition_by)
    kept = stored.join(groups.select(*keys), keys, "left_anti")
    merged = kept.unionByName(rows)
    if not path_exists(spark, path):
        _write(merged, path, partition_by, cluster_by, "errorifexists")
        return
    _staged_replace(spark, merged, path, schema, partition_by, cluster_by)


def only_partitions(stored: DataFrame, values: DataFrame, columns: list[str]) -> DataFrame:
    """Rows of ``stored`` in the partitions listed in ``values`` (distinct rows of
    ``columns``, which may hold NULLs).

    Each column's smallest and largest listed value become a literal filter, so the
    Parquet scan opens only the partition folders between them; a semi-join then keeps
    the listed ones.
    """
    ends = values.agg(*[f(c).alias(f"{name}_{c}") for c in columns for name, f in (
        ("low", F.min), ("high", F.max), ("nulls", lambda c: F.count_if(F.col(c).isNull())))]).first()
    for c in columns:
        inside = F.lit(False) if ends[f"low_{c}"] is None else F.col(c).between(ends[f"low_{c}"], ends[f"high_{c}"])
        stored = stored.where(inside | F.col(c).isNull() if ends[f"nulls_{c}"] else inside)
    listed = broadcast_if_small(values.select(*[F.col(c).alias(f"_{c}") for c in columns]))
    return stored.join(listed, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in columns], "left_semi")


def listed_partitions(stored: DataFrame, listed: list[tuple], columns: list[str]) -> DataFrame:
    """Rows of ``stored`` in the ``listed`` partitions, tuples of values of ``columns`` (NULL too).

    For short lists that the caller holds anyway, as the days of one batch: the filter is
    made of literals, so it takes no job and opens only the listed partition folders.
    """
    def among(tuples: set[tuple], names: list[str]) -> Column:
        firsts = {t[0] for t in tuples}
        if len(names) == 1:
            known = F.col(names[0]).isin(sorted(firsts - {None}))
            return known | F.col(names[0]).isNull() if None in firsts else known
        return reduce(or_, [F.col(names[0]).eqNullSafe(F.lit(first)) & among({t[1:] for t in tuples if t[0] == first}, names[1:])
                            for first in firsts])

    return stored.where(among(set(map(tuple, listed)), columns) if listed else F.lit(False))


def insert_new(spark: SparkSession, path: str, rows: DataFrame, keys: list[str],
               schema: T.StructType, partition_by: list[str] | None = None) -> None:
    """Insert-only merge: append the rows whose key is not stored yet.

    With ``partition_by``, columns of the key, only the partitions that ``rows`` touch are
    read.  The rows are computed once.
    """
    with staged(spark, rows.select(*schema.fieldNames()), path) as batch:
        stored = read_store(spark, path, schema)
        if partition_by:
            stored = only_partitions(stored, batch.select(*partition_by).distinct(), partition_by)
        fresh = batch.join(stored.select(*keys), keys, "left_anti")
        if not path_exists(spark, path):
            _write(fresh, path, partition_by, None, "errorifexists")
            return
        with staged(spark, fresh, path) as new:
            _write(new, path, partition_by, None, "append")


@contextmanager
def staged(spark: SparkSession, df: DataFrame, near: str) -> Iterator[DataFrame]:
    """Materialise ``df`` once in a fresh folder beside ``near``; removed on exit.

    Used so that a result feeding several writes is computed once, and so that a
    table can be rewritten from rows that were read from it.  Consume the yielded
    DataFrame inside the block.
    """
    path = f"{near.rstrip('/')}.staging-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(path)
    try:
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        remove_own_folder(spark, path)
