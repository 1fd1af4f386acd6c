"""Fixity audit of web archives: finds damaged records by comparing Merkle trees.

A record's hash covers its place and its bytes.  Every tree node covers a fixed range of
offsets of one archive file and hashes its children in order, up to one root per file.  Two
replicas with equal roots are equal.  Where roots differ, only the differing nodes'
children are read and compared, down to the records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bridgeflow.session import new_run_dir

#: Bits of the offset below the lowest nodes (64 KB), by which each level widens, and of the root.
LEAF_BITS, LEVEL_BITS, ROOT_BITS = 16, 6, 40
RECORDS_PER_FILE = 2_000


def warc_records(pages: DataFrame) -> DataFrame:
    """``pages`` (page_id, url, html) as records of WARC files: file, offset and record.

    Pages are dealt into files of about 2,000 records by a hash of their content, and lie
    there in the order of page_id, url and html.  NULL columns are written as empty.
    """
    body = F.coalesce("html", F.lit(""))
    record = F.concat(
        F.lit("WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Target-URI: "), F.coalesce("url", F.lit("")), F.lit("\r\nContent-Type: text/html\r\nContent-Length: "),
        F.octet_length(body).cast("string"), F.lit("\r\n\r\n"), body, F.lit("\r\n\r\n")).cast("binary")
    files = pages.count() // RECORDS_PER_FILE + 1
    rows = pages.select("page_id", "url", "html", record.alias("record"),
                        F.pmod(F.xxhash64("page_id", "url", "html"), F.lit(files)).alias("file"))
    before = Window.partitionBy("file").orderBy("page_id", "url", "html").rowsBetween(Window.unboundedPreceding, -1)
    return rows.select("file", F.coalesce(F.sum(F.octet_length("record").cast("long")).over(before), F.lit(0)).alias("offset"), "record")


def write_tree(records: DataFrame, path: str) -> None:
    """Hash ``records`` (file, offset, record) into a tree, stored by level at ``path``.

    Level 0 holds the records.  NULL records hash as empty; records at one place are hashed
    in the order of their content.
    """
    spark = records.sparkSession
    leaves = records.select(
        "file", F.col("offset").alias("node"), F.octet_length(F.coalesce("record", F.lit(b""))).cast("long").alias("size"),
        F.sha2(F.coalesce("record", F.lit(b"")), 256).alias("content"))
    leaves = leaves.select("file", "node", F.sha2(F.concat_ws(":", F.col("file").cast("string"), F.col("node").cast("string"),
                                                              F.col("size").cast("string"), "content").cast("binary"), 256).alias("hash"))
    leaves.write.parquet(f"{path}/level=0")
    shift, level = LEAF_BITS, 0
    while level == 0 or shift <= ROOT_BITS:
        below = spark.read.parquet(f"{path}/level={level}")
        children = F.array_sort(F.collect_list(F.struct("node", "hash")))
        (below.groupBy("file", F.shiftright("node", LEAF_BITS if level == 0 else LEVEL_BITS).alias("parent")).agg(children.alias("c"))
         .select("file", F.col("parent").alias("node"), F.sha2(F.concat_ws(",", "c.hash").cast("binary"), 256).alias("hash"))
         .write.parquet(f"{path}/level={level + 1}"))
        level, shift = level + 1, shift + LEVEL_BITS


def levels() -> int:
    return 1 + (ROOT_BITS - LEAF_BITS) // LEVEL_BITS


def damaged_records(spark: SparkSession, tree: str, replica: str) -> DataFrame:
    """Where ``replica`` differs from ``tree``: file, offset and status.

    The status is ``changed``, ``missing`` (from the replica) or ``extra`` (only there).
    """
    open_nodes = None
    for level in range(levels(), -1, -1):
        sides = [spark.read.parquet(f"{path}/level={level}") for path in (tree, replica)]
        if open_nodes is not None:
            shift = LEVEL_BITS if level else LEAF_BITS
            parent = F.shiftright("node", shift)
            sides = [s.withColumn("parent", parent).join(open_nodes, ["file", "parent"], "left_semi").drop("parent") for s in sides]
        if level == 0:  # records at one place count together
            sides = [s.groupBy("file", "node").agg(F.concat_ws(",", F.array_sort(F.collect_list("hash"))).alias("hash")) for s in sides]
        left, right = sides[0], sides[1].withColumnRenamed("hash", "other")
        differing = left.join(right, ["file", "node"], "full").where(~F.col("hash").eqNullSafe(F.col("other")))
        open_nodes = differing.select("file", F.col("node").alias("parent"))
    status = F.when(F.col("other").isNull(), "missing").when(F.col("hash").isNull(), "extra").otherwise("changed")
    return differing.select("file", F.col("node").alias("offset"), status.alias("status"))


def audit(records: DataFrame, replica: DataFrame) -> DataFrame:
    """Hash two replicas (file, offset, record) and list the places where they differ."""
    spark = records.sparkSession
    paths = [new_run_dir(spark, "merkle-tree") for _ in range(2)]
    for side, path in zip((records, replica), paths):
        write_tree(side, path)
    return damaged_records(spark, *paths)
