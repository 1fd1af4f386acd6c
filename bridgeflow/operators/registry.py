"""Briefing registry: decoded publication events, current state, lookups and audits.

The registry maps the key ``day|chain`` to a summary hash and lets any later
publication overwrite it, so its state is the last publication per key in chain order
(block, then log position).  All of it is computed from exported logs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Topic 0 of BriefingPublished(string,string,bytes32,bool,uint256,string,string).
PUBLICATION_TOPIC = "0x5ca32eef640db57722da8ca4806a320ab01549c9d0f2b84899fcdd1c347b11d1"
REGISTRY_CONTRACT = "0x7ac3e19b0c44d2f5a83e6b91d0f2c5e4a9d1b3c8"
ZERO_HASH = "0x" + "0" * 64

PROOF_FIELDS = ["contract", "txHash", "blockNumber", "day", "chain", "summaryHash",
                "hasAnomaly", "evidenceRows", "model", "uri"]


def publication_logs(logs: DataFrame, contract: str | None = None) -> DataFrame:
    """Logs whose first topic is the publication event (case ignored), optionally of one
    contract."""
    first_topic = F.lower(F.try_element_at("topics", F.lit(1)))
    pubs = logs.where(first_topic == F.lit(PUBLICATION_TOPIC))
    if contract is not None:
        pubs = pubs.where(F.lower("address") == F.lit(contract.lower()))
    return pubs


_CHAIN_ORDER = ["blockNumber", "logIndex", "txHash"]


def registry_state(publications: DataFrame) -> DataFrame:
    """Per key (day, chain): the hash of its last publication, the count, the last block."""
    order = F.struct(*_CHAIN_ORDER)
    return publications.groupBy("day", "chain").agg(
        F.max_by("summaryHash", order).alias("summaryHash"),
        F.count(F.lit(1)).alias("publications"),
        F.max_by("blockNumber", order).alias("last_block"),
    )


def registry_lookup(keys: DataFrame, state: DataFrame) -> DataFrame:
    """The published hash per key, or 32 zero bytes for a key never published."""
    return keys.select("day", "chain").distinct().join(
        state.select("day", "chain", "summaryHash"), ["day", "chain"], "left"
    ).select("day", "chain", F.coalesce("summaryHash", F.lit(ZERO_HASH)).alias("summaryHash"))


def registry_history(publications: DataFrame) -> DataFrame:
    """Every publication with its version within its key and whether the hash changed."""
    key = Window.partitionBy("day", "chain")
    ordered = key.orderBy(*_CHAIN_ORDER)
    versions = publications.select(
        "day", "chain", "txHash", "blockNumber", "logIndex", "summaryHash",
        F.row_number().over(ordered).alias("version"),
        F.count(F.lit(1)).over(key).alias("n_versions"),
        F.lag("summaryHash").over(ordered).alias("previous_hash"),
    )
    return versions.select(
        "day", "chain", "txHash", "blockNumber", "logIndex", "summaryHash",
        F.col("version").cast("int").alias("version"),
        (F.col("version") == F.col("n_versions")).alias("is_current"),
        F.coalesce(F.col("summaryHash") != F.col("previous_hash"), F.lit(False)).alias("hash_changed"),
    )


def attestation_audit(records: DataFrame, state: DataFrame) -> DataFrame:
    """Per (day, chain): is the stored briefing's hash matching, changed, unpublished or
    unknown on the registry."""
    latest = Window.partitionBy("day", "chain").orderBy(F.col("created_at").desc())
    local = records.withColumn("n", F.row_number().over(latest)).where(F.col("n") == 1).select(
        "day", "chain", F.col("summaryHash").alias("local_hash"))
    remote = state.select("day", "chain", F.col("summaryHash").alias("chain_hash"))
    both = local.join(remote, ["day", "chain"], "full")
    status = (F.when(F.col("local_hash").isNull(), F.lit("unknown"))
              .when(F.col("chain_hash").isNull(), F.lit("unpublished"))
              .when(F.lower("local_hash") == F.lower("chain_hash"), F.lit("matching"))
              .otherwise(F.lit("changed")))
    return both.select("day", "chain", status.alias("status"), "local_hash", "chain_hash")


def proof_records(decoded: DataFrame) -> DataFrame:
    return decoded.select(*PROOF_FIELDS)


def reconciliation_by_model(records: DataFrame, state: DataFrame) -> DataFrame:
    """Per model, how many briefings match the registry, have changed or are unpublished.

    Of several records of a day and chain the latest counts.
    """
    latest = F.max(F.struct("created_at", "summaryHash", "model")).alias("r")
    kept = records.groupBy("day", "chain").agg(latest).select("day", "chain", "r.summaryHash", "r.model")
    published = state.select("day", "chain", F.lower("summaryHash").alias("published"))
    same = F.lower("summaryHash") == F.col("published")
    return kept.join(published, ["day", "chain"], "left").groupBy("model").agg(
        F.count("*").alias("briefings"), F.count_if(same).alias("matching"), F.count_if(~same).alias("changed"),
        F.count_if(F.col("published").isNull()).alias("unpublished"))


def not_yet_published(records: DataFrame, state: DataFrame) -> DataFrame:
    """The latest record of each day and chain whose hash the registry doesn't hold now.

    ``reason`` is ``unpublished`` for a key without a publication and ``changed`` for one
    whose current hash is another.  Of records stored at the same time, the one with the
    larger hash, model and evidence count is the latest.
    """
    ranked = ["created_at", "summaryHash", "model", "evidenceRows"]
    rest = [c for c in records.columns if c not in ("day", "chain", *ranked)]
    latest = records.groupBy("day", "chain").agg(F.max(F.struct(*ranked, *rest)).alias("r"))
    published = state.select("day", "chain", F.lower("summaryHash").alias("published"))
    reason = F.when(F.col("published").isNull(), "unpublished").when(
        F.lower("summaryHash") != F.col("published"), "changed")
    return latest.select("day", "chain", "r.*").join(published, ["day", "chain"], "left").withColumn(
        "reason", reason).where("reason IS NOT NULL").select(*records.columns, "reason")
