"""The whole jobs: daily flow ETL, briefing service, attestation and proof recording.

Each job reads its inputs as DataFrames, writes its stored tables under a ``store``
folder (which must be shared by the cluster) and returns the rows it reports.  All
stored tables are upserted or merged on their keys, so re-running a job, or resuming a
stopped multi-day run, leaves the same store as one uninterrupted run.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bridgeflow import DEFAULT_CHAIN, DEFAULT_ZONE
from bridgeflow.functions.time import local_day, to_date, yesterday_in_zone
from bridgeflow.operators import anomalies, attest, book, briefings, coverage, flows, network, quality, registry, sketches
from bridgeflow.schemas import (
    ADDRESS_BOOK_STORE, ANOMALY_CASES, BRIDGE_SKETCHES, BRIEFING_STORE, CASE_DRIVERS, CASE_KEY, CASE_TRAILS, FLOW_KEYS,
    FLOWS_DAILY, MONEY, PROOF, QUARANTINE, QUARANTINE_KEY,
)
from bridgeflow.session import cut_lineage
from bridgeflow.sources import proofs as proof_files
from bridgeflow.sources import stores
from bridgeflow.streaming.registry import apply_log_batch

FLOW_TABLES = ("flows_daily", "flows_data")
FLOW_CLUSTER = ["chain", "bridge", "token_symbol"]

# JSON files keep milliseconds by default.
MICROSECONDS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

OUTBOX = T.StructType([
    T.StructField("day", T.DateType()),
    T.StructField("chain", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("fallback", T.BooleanType()),
])

RUN_LOG = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("chunk_start", T.DateType()),
    T.StructField("chunk_end", T.DateType()),
])


def _chunks(start: dt.date, end: dt.date, days: int | None) -> list[tuple[dt.date, dt.date]]:
    if days is None:
        return [(start, end)]
    out, lo = [], start
    while lo <= end:
        hi = min(end, lo + dt.timedelta(days=days - 1))
        out.append((lo, hi))
        lo = hi + dt.timedelta(days=1)
    return out


def merge_book_store(spark: SparkSession, store: str, new_rows: DataFrame) -> DataFrame:
    """Insert-only merge of book rows into ``{store}/address_book``; returns the stored book."""
    path = f"{store}/address_book"
    stores.insert_new(spark, path, book.first_registrations(new_rows), book.BOOK_KEY, ADDRESS_BOOK_STORE)
    return stores.read_store(spark, path, ADDRESS_BOOK_STORE)


def upsert_flows(spark: SparkSession, path: str, updates: DataFrame) -> None:
    """Upsert daily flows into the flow table at ``path``.

    Matched (day, chain, bridge, token_symbol) keys take the five new measures, new keys
    are inserted, nothing is deleted; only the touched day partitions are rewritten, and
    the files are clustered by chain, bridge and token.
    """
    stores.upsert(spark, path, updates, FLOW_KEYS, FLOWS_DAILY, partition_by=["day"], cluster_by=FLOW_CLUSTER)


def upsert_briefings(spark: SparkSession, path: str, resolved: DataFrame, now: dt.datetime) -> None:
    """Upsert resolved briefings into the briefing store keyed by (day, chain), stamped
    with ``now``; the latest briefing replaces the stored one."""
    stores.upsert(spark, path, briefings.briefing_updates(resolved, now), ["day", "chain"], BRIEFING_STORE,
                  partition_by=["day"])


def seed_briefings(spark: SparkSession, path: str, archive: DataFrame | None,
                   default_chain: str = DEFAULT_CHAIN) -> None:
    """Start a briefing store with the archived briefings, unless there is one at ``path``."""
    if archive is not None and not stores.path_exists(spark, path):
        stores.upsert(spark, path, briefings.stored_briefings(archive, default_chain), ["day", "chain"],
                      BRIEFING_STORE, partition_by=["day"])


def update_sketches(spark: SparkSession, store: str, legs: DataFrame) -> DataFrame:
    """Store the daily sketches of the days in ``legs``, which must be complete days, in
    ``{store}/bridge_sketches``; returns those of all days stored so far."""
    path = f"{store}/bridge_sketches"
    stores.upsert(spark, path, sketches.daily_sketches(legs), sketches.BRIDGE_DAY, BRIDGE_SKETCHES, partition_by=["day"])
    return stores.read_store(spark, path, BRIDGE_SKETCHES)


def daily_flow_etl(spark: SparkSession, transfers: DataFrame, catalog: DataFrame,
                   book_rows: DataFrame, store: str, start=None, end=None,
                   zone: str = DEFAULT_ZONE, chunk_days: int | None = None,
                   run_id: str | None = None) -> DataFrame:
    """Daily flow job over an inclusive range of local days (default: yesterday).

    Steps: merge the lower-cased address book into the stored book; write the failing
    transfer keys of the range to ``transfer_quarantine``; compute flows per chunk of
    days from the stored book and upsert them into both ``flows_daily`` and
    ``flows_data`` (partitioned by day, clustered by chain, bridge and token).  With a
    ``run_id``, finished chunks are logged and skipped when the run is resumed.
    Returns the stored ``flows_daily`` table.
    """
    start = to_date(start) if start is not None else yesterday_in_zone(zone)
    end = to_date(end) if end is not None else start
    merged_book = merge_book_store(spark, store, book_rows)
    log_path = f"{store}/_flow_runs"
    done = set()
    if run_id is not None:
        log = stores.read_store(spark, log_path, RUN_LOG).where(F.col("run_id") == run_id)
        done = {(r.chunk_start, r.chunk_end) for r in log.collect()}
    for lo, hi in _chunks(start, end, chunk_days):
        if (lo, hi) in done:
            continue
        in_range = flows.in_day_range(transfers, lo, hi, zone)
        day = local_day(F.col("block_timestamp"), zone).alias("day")
        stores.upsert(spark, f"{store}/transfer_quarantine", quality.transfer_quarantine(in_range, catalog, day),
                      QUARANTINE_KEY, QUARANTINE, partition_by=["day"])
        day_flows = flows.daily_flows_from_tables(transfers, catalog, merged_book, zone, lo, hi)
        with stores.staged(spark, day_flows, f"{store}/flows_batch") as batch:
            for table in FLOW_TABLES:
                upsert_flows(spark, f"{store}/{table}", batch)
        if run_id is not None:
            spark.createDataFrame([(run_id, lo, hi)], RUN_LOG).write.mode("append").parquet(log_path)
    return stores.read_store(spark, f"{store}/flows_daily", FLOWS_DAILY)


def daily_briefing_job(spark: SparkSession, requests: DataFrame, flow_rows: DataFrame,
                       responses: DataFrame | None, archive: DataFrame | None, store: str,
                       now: dt.datetime | None = None, send_on_fallback: bool = False,
                       zone: str = DEFAULT_ZONE, default_chain: str = DEFAULT_CHAIN) -> DataFrame:
    """The briefing service over a table of requests.

    Each request is resolved (defaults: yesterday in ``zone``, ``default_chain``); each
    distinct target is briefed once, upserted into ``{store}/briefings`` keyed by day
    and chain (seeded from ``archive`` when the store is new) and, when due, queued in
    ``{store}/outbox``.  Returns one status row per request.  A failed store write
    raises instead of reporting success.
    """
    now = now or dt.datetime.now(dt.timezone.utc)
    resolved = briefings.resolve_requests(requests, zone, default_chain)
    targets = briefings.briefing_targets(resolved)
    flow_rows = cut_lineage(briefings.flows_for_targets(flow_rows, targets))
    scores = anomalies.anomaly_scores(flow_rows)
    context = briefings.briefing_context(flow_rows, scores, targets)
    resolved_briefings = briefings.resolve_briefings(context, responses)
    run_path = f"{store}/briefing_runs/run-{uuid.uuid4().hex[:12]}"
    resolved_briefings.write.mode("errorifexists").parquet(run_path)
    done = spark.read.parquet(run_path)
    path = f"{store}/briefings"
    seed_briefings(spark, path, archive, default_chain)
    upsert_briefings(spark, path, done, now)
    stores.upsert(spark, f"{store}/outbox", briefings.notification_outbox(done, send_on_fallback),
                  ["day", "chain"], OUTBOX, partition_by=["day"])
    status = resolved.join(done.select("day", "chain", "fallback", "reason", "rows", "model"),
                           ["day", "chain"], "left")
    return status.select(
        "request_id", "day", "chain", (F.col("status") == "ok").alias("ok"),
        "fallback", "reason", "rows", "model",
    )


def attestation_job(spark: SparkSession, archive: DataFrame, outbox: str | None = None,
                    day=None, start=None, end=None, chain: str = DEFAULT_CHAIN,
                    dry_run: bool = False, zone: str = DEFAULT_ZONE,
                    now: dt.datetime | None = None, all_days: bool = False) -> DataFrame:
    """Publication records of the chosen days, numbered in publication order.

    Days: ``day``, else the inclusive ``start``..``end`` when both are given, else every stored day when
    ``all_days``, else yesterday in ``zone``.
    Unless ``dry_run``, the records are written as JSON to ``outbox`` for the publisher;
    nothing is written when no briefing matches.
    """
    if day is not None:
        start = end = to_date(day)
    elif (start is None or end is None) and not all_days:
        # Publishing can't be undone, so half a range doesn't select every later or earlier day.
        start = end = yesterday_in_zone(zone, now)
    start = to_date(start) if start else None
    end = to_date(end) if end else None
    records = attest.publication_order(attest.attestation_records(archive, start, end, chain))
    return records if dry_run or outbox is None else _hand_over(spark, records, outbox)


def _hand_over(spark: SparkSession, records: DataFrame, outbox: str) -> DataFrame:
    """Write numbered records as JSON for the publisher; without records, write nothing."""
    with stores.staged(spark, records, outbox) as ready:
        if ready.isEmpty():
            return spark.createDataFrame([], records.schema)
        run_path = f"{outbox}/run-{uuid.uuid4().hex[:12]}"
        ready.orderBy("seq").write.mode("errorifexists").json(run_path, timestampFormat=MICROSECONDS)
    return spark.read.schema(records.schema).json(run_path, timestampFormat=MICROSECONDS)


def attestation_catch_up_job(spark: SparkSession, archive: DataFrame, logs: DataFrame, outbox: str | None = None,
                             dry_run: bool = False, contract: str = registry.REGISTRY_CONTRACT) -> DataFrame:
    """Publication records of the stored briefings that the registry doesn't hold yet.

    Compares every stored briefing with the registry's state in ``logs``, so nothing is
    published twice however often the job runs.  Unless ``dry_run``, the records are
    written as JSON to ``outbox`` for the publisher, or nothing when the registry is current.
    """
    state = registry.registry_state(registry.registry_publications(logs, contract))
    due = cut_lineage(registry.not_yet_published(attest.attestation_records(archive), state))
    records = attest.publication_order(due)
    return records if dry_run or outbox is None else _hand_over(spark, records, outbox)


def briefing_reissue_job(spark: SparkSession, restated: DataFrame, store: str) -> DataFrame:
    """Store restated daily flows and list the briefings whose conclusion they change.

    ``{store}/flows_daily`` holds what the scheduled runs found.  The list is written to
    ``{store}/briefing_reissues`` before the flows are replaced, so a run that fails in
    between can be repeated.  Stored briefings stay; those listed with ``reissue`` are to
    be written again.
    """
    path = f"{store}/flows_daily"
    run_path = f"{store}/briefing_reissues/run-{uuid.uuid4().hex[:12]}"
    with stores.staged(spark, restated.select(*FLOWS_DAILY.fieldNames()), path) as batch:
        before = stores.read_store(spark, path, FLOWS_DAILY)
        after = before.join(batch, FLOW_KEYS, "left_anti").unionByName(batch)
        briefings.conclusion_changes(before, after).write.mode("errorifexists").parquet(run_path)
        upsert_flows(spark, path, batch)
    return spark.read.parquet(run_path)


def proof_recording_job(spark: SparkSession, logs: DataFrame, store: str,
                        contract: str = registry.REGISTRY_CONTRACT, first_only: bool = True) -> DataFrame:
    """Decode the contract's publications, save one proof per transaction, refresh state.

    Proofs are merged into ``{store}/proofs`` (JSON, keyed by transaction), and
    ``{store}/registry_state`` is kept current from every publication stored so far, so
    exports may come in parts, again or out of order.
    Returns the proofs of this run read back from the dataset.
    """
    decoded = registry.proof_records(registry.decode_publications(logs, contract, first_only))
    proof_path = f"{store}/proofs"
    known = proof_files.read_proofs(spark, proof_path) if stores.path_exists(spark, proof_path) else \
        spark.createDataFrame([], PROOF)
    fresh = decoded.join(known.select("txHash"), "txHash", "left_anti")
    with stores.staged(spark, fresh, proof_path) as batch:
        proof_files.write_proofs(batch, proof_path, mode="append")
    apply_log_batch(spark, logs, store, contract)
    saved = proof_files.read_proofs(spark, proof_path)
    return saved.join(decoded.select("txHash"), "txHash", "left_semi").select(*registry.PROOF_FIELDS)


def end_to_end_backfill(spark: SparkSession, transfers: DataFrame, catalog: DataFrame,
                        book_rows: DataFrame, responses: DataFrame | None, archive: DataFrame | None,
                        logs: DataFrame, store: str, start, end, zone: str = DEFAULT_ZONE,
                        now: dt.datetime | None = None) -> DataFrame:
    """Flows, scores, briefings, attestations and registry reconciliation for a range.

    Every local day of ``[start, end]`` and every chain with flows in the range is a
    target.  Flows are upserted into the flow store, briefings into the briefing store;
    each target's new briefing is hashed as it would be attested and compared with the
    registry state decoded from ``logs``.  Returns one row per target.
    """
    start, end = to_date(start), to_date(end)
    now = now or dt.datetime.now(dt.timezone.utc)
    first = start - dt.timedelta(days=briefings.SCORE_DAYS)
    stored = cut_lineage(daily_flow_etl(spark, transfers, catalog, book_rows, store, start, end, zone).where(
        F.col("day").between(F.lit(first), F.lit(end))))
    chains = stored.where(F.col("day") >= F.lit(start)).select("chain").distinct()
    targets = chains.select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("day"), "chain")
    scores = anomalies.anomaly_scores(stored)
    context = briefings.briefing_context(stored, scores, targets)
    resolved = briefings.resolve_briefings(context, responses)
    run_path = f"{store}/briefing_runs/run-{uuid.uuid4().hex[:12]}"
    resolved.write.mode("errorifexists").parquet(run_path)
    done = spark.read.parquet(run_path)
    path = f"{store}/briefings"
    seed_briefings(spark, path, archive)
    upsert_briefings(spark, path, done, now)
    records = attest.attestation_records(done.withColumn("created_at", F.lit(now).cast("timestamp")))
    state = registry.registry_state(registry.registry_publications(logs))
    audit = registry.attestation_audit(records, state).where(F.col("local_hash").isNotNull())
    summary = done.select(F.col("day").cast("string").alias("day"), "chain", "route", "fallback", "model",
                          F.col("rows").alias("evidence_rows"))
    return summary.join(audit, ["day", "chain"], "left").select(
        F.col("day").cast("date").alias("day"), "chain", "route", "fallback", "model", "evidence_rows",
        F.col("local_hash").alias("summary_hash"), F.col("status").alias("registry_status"), "chain_hash",
    )


TRAIL_DAYS = 7


def trail_of_cases(transfers: DataFrame, catalog: DataFrame, book_rows: DataFrame, cases: DataFrame) -> DataFrame:
    """The money trail of each case (day, chain, bridge), reading only the days it can take."""
    start, end = briefings.target_span(cases, 0)
    legs = flows.legs_for_tokens(transfers, flows.stable_tokens(catalog), book_rows, start=start, end=end, keep=("block_timestamp",))
    moves = flows.stable_transfers(transfers, catalog, start=start, end=end and end + dt.timedelta(days=TRAIL_DAYS))
    return network.money_trail(cases, legs, moves, book_rows, days=TRAIL_DAYS)


def anomaly_case_job(spark: SparkSession, transfers: DataFrame, catalog: DataFrame, book_rows: DataFrame,
                     store: str) -> DataFrame:
    """Open a case for each flagged bridge-day that has none yet in ``{store}/anomaly_cases``.

    A case names the kind of counterparty that drove the anomaly, the payouts of that day which
    no deposit covers, and how far the money went.  The details are kept in ``{store}/case_drivers``
    and ``{store}/case_trails``.  They are stored before the cases, so a run that failed in between
    can be repeated, and open cases are left as they are.  Returns all cases.
    """
    path = f"{store}/anomaly_cases"
    legs = cut_lineage(flows.legs_for_tokens(transfers, flows.stable_tokens(catalog), book_rows, keep=("block_timestamp",)))
    daily = cut_lineage(flows.daily_flows(legs))
    flagged = anomalies.anomalous_bridges(anomalies.anomaly_scores(daily))
    new = cut_lineage(flagged.join(stores.read_store(spark, path, ANOMALY_CASES).select(*CASE_KEY), CASE_KEY, "left_anti"))
    if new.isEmpty():
        return stores.read_store(spark, path, ANOMALY_CASES)
    drivers = cut_lineage(anomalies.anomaly_drivers(legs, daily, new, book_rows))
    trail = cut_lineage(trail_of_cases(transfers, catalog, book_rows, new))
    for table, rows, schema in (("case_drivers", drivers, CASE_DRIVERS), ("case_trails", trail, CASE_TRAILS)):
        stores.replace_groups(spark, f"{store}/{table}", rows, new, CASE_KEY, schema, partition_by=["day"])
    usual = anomalies.net_baselines(daily).select(*CASE_KEY, F.col("mean").alias("usual_net_usd"))
    uncovered = coverage.payout_coverage(legs).groupBy(*CASE_KEY).agg(F.sum("uncovered_usd").cast(MONEY).alias("uncovered_usd"))
    owners = flows.book_triples(book_rows).select(F.col("bridge_address").alias("address"), F.col("bridge").alias("owner")).distinct()
    reached = trail.groupBy(*CASE_KEY).agg(F.count("*").alias("addresses_reached"))
    bridges = trail.where("is_bridge").join(owners, "address").groupBy(*CASE_KEY).agg(
        F.sort_array(F.collect_set("owner")).alias("bridges_reached"))
    cases = new
    for part in (usual, anomalies.main_drivers(drivers, new), uncovered, reached, bridges):
        cases = cases.join(part, CASE_KEY, "left")
    cases = cases.withColumns({"uncovered_usd": F.coalesce("uncovered_usd", F.lit(0).cast(MONEY)),
                               "addresses_reached": F.coalesce("addresses_reached", F.lit(0)),
                               "bridges_reached": F.coalesce("bridges_reached", F.array().cast("array<string>"))})
    stores.insert_new(spark, path, cases, CASE_KEY, ANOMALY_CASES, partition_by=["day"])
    return stores.read_store(spark, path, ANOMALY_CASES)
