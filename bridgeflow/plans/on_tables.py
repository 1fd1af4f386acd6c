"""Each report or job run over a folder of input tables: ``fn(spark, root) -> DataFrame``.

``root`` holds one Parquet file per input table (``token_transfers.parquet`` and so
on).  Every function reads whole tables with fixed schemas and returns a lazy
DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bridgeflow import DEFAULT_ZONE
from bridgeflow.functions.text import has_anomaly
from bridgeflow.functions.time import local_day
from bridgeflow.operators import anomalies, attest, briefings, contrast, coverage, flows, network, prices, quality, registry, sketches, wallets
from bridgeflow.plans import jobs
from bridgeflow.schemas import BRIEFING_STORE
from bridgeflow.session import cut_lineage, new_run_dir
from bridgeflow.sources import stores, tables
from bridgeflow.sources.proofs import read_proofs, write_proofs


def _flows(spark: SparkSession, root: str, zone: str = "Asia/Tokyo", start: dt.date | None = None,
           end: dt.date | None = None) -> DataFrame:
    return flows.daily_flows_from_tables(
        tables.transfers(spark, root), tables.catalog(spark, root),
        tables.address_book(spark, root), zone, start, end,
    )


def _flows_once(spark: SparkSession, root: str) -> DataFrame:
    """Daily flows computed once and checkpointed, for runs that read them several times.

    Spark does not share a repeated sub-plan between branches, so without this every
    branch (scores, evidence, contrast levels) would rescan and re-aggregate the
    transfers; the flows themselves are small.
    """
    return cut_lineage(_flows(spark, root))


def _legs(spark: SparkSession, root: str) -> DataFrame:
    return flows.bridge_legs(
        tables.transfers(spark, root), tables.catalog(spark, root), tables.address_book(spark, root)
    )


def daily_flows(spark: SparkSession, root: str) -> DataFrame:
    """Stablecoin in, out, net, legs and distinct counterparties per Tokyo day and bridge."""
    return _flows(spark, root)


def daily_flows_other_zone(spark: SparkSession, root: str) -> DataFrame:
    """Daily flows with the business day taken in New York, a zone with daylight saving."""
    return _flows(spark, root, zone="America/New_York")


def stable_transfers(spark: SparkSession, root: str) -> DataFrame:
    """Stablecoin transfers with Tokyo day and exact USD amount."""
    return flows.stable_transfers(tables.transfers(spark, root), tables.catalog(spark, root))


def bridge_legs(spark: SparkSession, root: str) -> DataFrame:
    """Bridge legs of stablecoin transfers with direction flags and counterparty."""
    return _legs(spark, root)


def approx_unique_wallets(spark: SparkSession, root: str) -> DataFrame:
    """Flow groups with a sketch-based distinct counterparty count."""
    return flows.approx_daily_flows(_legs(spark, root))


def chain_daily_totals(spark: SparkSession, root: str) -> DataFrame:
    """Chain-level daily totals of the stablecoin bridge flows."""
    return flows.chain_daily_totals(_flows(spark, root))


def flow_drilldown(spark: SparkSession, root: str) -> DataFrame:
    """Flows rolled up at chain, bridge and token level."""
    return flows.flow_drilldown(_flows(spark, root))


def transfer_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Raw transfers with repeated export rows removed."""
    return quality.transfer_dedup(tables.transfers(spark, root))


def transfer_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Failing transfer keys with the reason."""
    return quality.transfer_quarantine(tables.transfers(spark, root), tables.catalog(spark, root))


def daily_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Raw transfer volume per chain and every Tokyo day, empty days included."""
    return quality.daily_coverage(tables.transfers(spark, root))


def late_arrival_restatements(spark: SparkSession, root: str) -> DataFrame:
    """Tokyo days whose transfers arrived after that day's scheduled flow run."""
    return quality.late_arrival_restatements(tables.transfers(spark, root))


def stable_token_map(spark: SparkSession, root: str) -> DataFrame:
    """Token contracts counted as each stablecoin, per chain."""
    return quality.stable_token_map(tables.catalog(spark, root))


def anomaly_scores(spark: SparkSession, root: str) -> DataFrame:
    """Prior-30-day z-scores of each bridge's daily net flow, with the outlier flag."""
    return anomalies.anomaly_scores(_flows(spark, root))


def anomalous_bridges(spark: SparkSession, root: str) -> DataFrame:
    """Flagged bridges per day and chain, strongest first, at most twelve."""
    return anomalies.anomalous_bridges(anomalies.anomaly_scores(_flows(spark, root)))


def anomaly_evidence(spark: SparkSession, root: str) -> DataFrame:
    """Flagged bridges' token flows in cents, largest absolute net first, up to 200."""
    f = _flows_once(spark, root)
    return anomalies.anomaly_evidence(f, anomalies.anomaly_scores(f))


def top_flows(spark: SparkSession, root: str) -> DataFrame:
    """The twenty largest flows by absolute net of every day and chain."""
    return anomalies.top_flows(_flows(spark, root))


def chain_contrast(spark: SparkSession, root: str) -> DataFrame:
    """Chain totals of each day against the day before and the prior seven-day mean."""
    return contrast.chain_contrast(_flows_once(spark, root))


def pair_contrast(spark: SparkSession, root: str) -> DataFrame:
    """Bridge-token flows of each day against the day before and the prior seven-day sum."""
    return contrast.pair_contrast(_flows(spark, root), baseline="sum")


def pair_contrast_mean(spark: SparkSession, root: str) -> DataFrame:
    """Bridge-token contrast against a true seven-day mean."""
    return contrast.pair_contrast(_flows(spark, root), baseline="mean")


def contrast_report(spark: SparkSession, root: str) -> DataFrame:
    """Stacked chain and pair contrast rows with their report position."""
    return contrast.contrast_report(_flows_once(spark, root))


# Briefings ---------------------------------------------------------------------------

BRIEFING_RUN_TIME = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)


def briefing_requests_resolved(spark: SparkSession, root: str) -> DataFrame:
    """Each briefing request's day and chain with the service defaults applied."""
    return briefings.resolve_requests(tables.briefing_requests(spark, root))


def _context(spark: SparkSession, root: str) -> DataFrame:
    targets = briefings.briefing_targets(briefings.resolve_requests(tables.briefing_requests(spark, root)))
    start, end = briefings.target_span(targets)
    f = cut_lineage(_flows(spark, root, start=start, end=end))
    return briefings.briefing_context(f, anomalies.anomaly_scores(f), targets)


def _briefings(spark: SparkSession, root: str) -> DataFrame:
    return briefings.resolve_briefings(_context(spark, root), tables.model_responses(spark, root))


def model_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Route and language-model payload of every requested target."""
    return briefings.model_payloads(_context(spark, root))


def briefing_inputs(spark: SparkSession, root: str) -> DataFrame:
    """Route and stored evidence snapshot of every requested target."""
    return briefings.briefing_inputs(_context(spark, root))


def template_summaries(spark: SparkSession, root: str) -> DataFrame:
    """Fallback briefing text of every requested target."""
    return briefings.template_summaries(_context(spark, root))


def briefings_resolved(spark: SparkSession, root: str) -> DataFrame:
    """The resolved briefing of every requested target: model text or template."""
    return _briefings(spark, root)


def notification_outbox(spark: SparkSession, root: str) -> DataFrame:
    """Chat messages due for the resolved briefings."""
    return briefings.notification_outbox(_briefings(spark, root))


def route_flag_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Briefings whose text flag disagrees with the route the data chose."""
    b = _briefings(spark, root).withColumn("has_anomaly", has_anomaly(F.col("summary_text")))
    disagree = ((F.col("route") == briefings.ANOMALY) & ~F.col("has_anomaly")) | (
        (F.col("route") == briefings.NO_ANOMALY) & F.col("has_anomaly"))
    return b.where(disagree).select("day", "chain", "route", "has_anomaly", "fallback", "model")


def briefings_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Resolved briefings upserted into a store seeded from the archive; the store after."""
    path = f"{new_run_dir(spark, 'briefings_upsert')}/briefings"
    jobs.seed_briefings(spark, path, tables.briefing_archive(spark, root))
    with stores.staged(spark, _briefings(spark, root), path) as done:
        jobs.upsert_briefings(spark, path, done, BRIEFING_RUN_TIME)
    return stores.read_store(spark, path, BRIEFING_STORE)


def daily_briefing_job(spark: SparkSession, root: str) -> DataFrame:
    """The briefing service over all requests; one status row per request."""
    return jobs.daily_briefing_job(
        spark, tables.briefing_requests(spark, root), _flows(spark, root),
        tables.model_responses(spark, root), tables.briefing_archive(spark, root),
        new_run_dir(spark, "briefing_service"), now=BRIEFING_RUN_TIME,
    )


# Attestations --------------------------------------------------------------------------

def anomaly_text_flags(spark: SparkSession, root: str) -> DataFrame:
    """Keyword anomaly flag of each stored briefing text."""
    return attest.anomaly_text_flags(tables.briefing_archive(spark, root))


def snapshot_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Evidence rows recorded in each stored briefing snapshot."""
    return attest.snapshot_row_counts(tables.briefing_archive(spark, root))


def briefing_digests(spark: SparkSession, root: str) -> DataFrame:
    """Keccak-256 digest of each stored briefing text."""
    return attest.briefing_digests(tables.briefing_archive(spark, root))


def attestation_records(spark: SparkSession, root: str) -> DataFrame:
    """Registry publication records of all stored briefings."""
    return attest.attestation_records(tables.briefing_archive(spark, root))


def attestation_job(spark: SparkSession, root: str) -> DataFrame:
    """The attestation job over every stored day, written for the publisher in order."""
    return jobs.attestation_job(
        spark, tables.briefing_archive(spark, root),
        outbox=f"{new_run_dir(spark, 'attestation')}/publish", all_days=True,
    )


def registry_storage_keys(spark: SparkSession, root: str) -> DataFrame:
    """The registry storage key of every attested day and chain."""
    return attest.registry_storage_keys(attest.attestation_records(tables.briefing_archive(spark, root)))


# Registry ------------------------------------------------------------------------------

def decoded_publications(spark: SparkSession, root: str) -> DataFrame:
    """Publication events of the exported logs, first per transaction, decoded."""
    return registry.decode_publications(tables.registry_logs(spark, root))


def proofs_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Decoded publications written as JSON proofs and read back with the fixed schema."""
    path = f"{new_run_dir(spark, 'proofs')}/proofs"
    write_proofs(registry.proof_records(registry.decode_publications(tables.registry_logs(spark, root))), path)
    return read_proofs(spark, path)


def _state(spark: SparkSession, root: str) -> DataFrame:
    return registry.registry_state(registry.registry_publications(tables.registry_logs(spark, root)))


def registry_state(spark: SparkSession, root: str) -> DataFrame:
    """Current registry contents: the last published hash per day and chain."""
    return _state(spark, root)


def registry_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Published hash of every attested day and chain, zero when never published."""
    keys = attest.attestation_records(tables.briefing_archive(spark, root)).select("day", "chain")
    return registry.registry_lookup(keys, _state(spark, root))


def registry_history(spark: SparkSession, root: str) -> DataFrame:
    """Every registry publication with its version and hash changes."""
    return registry.registry_history(registry.registry_publications(tables.registry_logs(spark, root)))


def attestation_audit(spark: SparkSession, root: str) -> DataFrame:
    """Stored briefings reconciled with the registry per day and chain."""
    records = attest.attestation_records(tables.briefing_archive(spark, root))
    return registry.attestation_audit(records, _state(spark, root))


def proof_recording_job(spark: SparkSession, root: str) -> DataFrame:
    """The proof job: decode the registry's publications, save proofs, refresh state."""
    return jobs.proof_recording_job(spark, tables.registry_logs(spark, root), new_run_dir(spark, "proof_job"))


# Stored tables -------------------------------------------------------------------------

def address_book_merge(spark: SparkSession, root: str) -> DataFrame:
    """The bridge book merged insert-only into an empty stored book."""
    return jobs.merge_book_store(spark, new_run_dir(spark, "address_book"), tables.address_book(spark, root))


def daily_flow_etl(spark: SparkSession, root: str) -> DataFrame:
    """The daily flow job over every day of the data, into an empty store."""
    transfers = tables.transfers(spark, root)
    span = transfers.select(local_day(F.col("block_timestamp"), DEFAULT_ZONE).alias("d")).agg(
        F.min("d").alias("lo"), F.max("d").alias("hi")).first()
    return jobs.daily_flow_etl(
        spark, transfers, tables.catalog(spark, root), tables.address_book(spark, root),
        new_run_dir(spark, "flow_etl"), start=span.lo, end=span.hi,
    )


# Prices --------------------------------------------------------------------------------

def asof_prices(spark: SparkSession, root: str) -> DataFrame:
    """Each priced transfer with the latest hourly price at or before its block time."""
    return prices.asof_prices(tables.transfers(spark, root), tables.hourly_prices(spark, root))


def priced_flows(spark: SparkSession, root: str) -> DataFrame:
    """Daily bridge flows of priced tokens valued at hourly prices."""
    return prices.priced_flows(
        tables.transfers(spark, root), tables.catalog(spark, root),
        tables.address_book(spark, root), tables.hourly_prices(spark, root))


def end_to_end_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Flows through registry reconciliation for every day and chain of the data."""
    transfers = tables.transfers(spark, root)
    span = transfers.select(local_day(F.col("block_timestamp"), DEFAULT_ZONE).alias("d")).agg(
        F.min("d").alias("lo"), F.max("d").alias("hi")).first()
    return jobs.end_to_end_backfill(
        spark, transfers, tables.catalog(spark, root), tables.address_book(spark, root),
        tables.model_responses(spark, root), tables.briefing_archive(spark, root),
        tables.registry_logs(spark, root), new_run_dir(spark, "backfill"), span.lo, span.hi,
        now=BRIEFING_RUN_TIME,
    )


def counterparty_concentration(spark: SparkSession, root: str) -> DataFrame:
    """Share of each bridge's daily stablecoin inflow that comes from its largest sender."""
    return flows.counterparty_concentration(_legs(spark, root))


def new_and_returning_wallets(spark: SparkSession, root: str) -> DataFrame:
    """Daily bridge users, split into first-time and returning wallets."""
    return wallets.new_and_returning_wallets(_legs(spark, root))


def large_address_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Addresses that moved 100,000 USD or more through bridges on one day."""
    return wallets.large_address_alerts(_legs(spark, root), tables.address_book(spark, root))


def _detailed_legs(spark: SparkSession, root: str, *keep: str) -> DataFrame:
    """Stablecoin legs with further columns of their transfers."""
    return flows.legs_for_tokens(
        tables.transfers(spark, root), flows.stable_tokens(tables.catalog(spark, root)),
        tables.address_book(spark, root), keep=keep)


def cross_chain_routes(spark: SparkSession, root: str) -> DataFrame:
    """Deposits by the chain where the same wallet was paid out within a week."""
    return wallets.cross_chain_routes(_detailed_legs(spark, root, "block_timestamp"))


def token_contract_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Share of each stablecoin's bridge flow by token contract."""
    return wallets.token_contract_exposure(_detailed_legs(spark, root, "token_address"), tables.catalog(spark, root))


def registry_reconciliation_by_model(spark: SparkSession, root: str) -> DataFrame:
    """Matching, changed and unpublished briefings by the model that wrote them."""
    return registry.reconciliation_by_model(attestation_records(spark, root), _state(spark, root))


def attestation_catch_up_job(spark: SparkSession, root: str) -> DataFrame:
    """Stored briefings that the registry doesn't hold yet, written for the publisher."""
    return jobs.attestation_catch_up_job(
        spark, tables.briefing_archive(spark, root), tables.registry_logs(spark, root),
        outbox=f"{new_run_dir(spark, 'catch_up')}/publish")


def briefing_snapshot_parity(spark: SparkSession, root: str) -> DataFrame:
    """Evidence snapshots as written today, compared with the archived ones by digest."""
    return briefings.snapshot_parity(tables.briefing_archive(spark, root), anomaly_evidence(spark, root))


def priced_flows_statement(spark: SparkSession, root: str) -> DataFrame:
    """How many bridge transfers of each priced token the priced flows count or leave out."""
    return prices.priced_token_statement(
        tables.transfers(spark, root), tables.catalog(spark, root),
        tables.address_book(spark, root), tables.hourly_prices(spark, root))


# Wallets and sizes over many days ---------------------------------------------------------

def active_wallets(spark: SparkSession, root: str) -> DataFrame:
    """Weekly and monthly active wallets per bridge and chain, from stored daily sketches."""
    return sketches.active_wallets(jobs.update_sketches(spark, new_run_dir(spark, "sketches"), _legs(spark, root)))


def unusual_transfers(spark: SparkSession, root: str) -> DataFrame:
    """Transfers larger than 99 % of their bridge's transfers of the 30 days before."""
    legs = _legs(spark, root)
    return sketches.unusual_transfers(legs, jobs.update_sketches(spark, new_run_dir(spark, "sketches"), legs))


# Following anomalies and money ----------------------------------------------------------------

def net_flow_shifts(spark: SparkSession, root: str) -> DataFrame:
    """Lasting shifts in each bridge's net flow."""
    return anomalies.net_flow_shifts(anomalies.anomaly_scores(_flows(spark, root)))


def anomaly_drivers(spark: SparkSession, root: str) -> DataFrame:
    """What kinds of counterparties made up the net flow of each flagged bridge-day."""
    legs = cut_lineage(_legs(spark, root))
    daily = cut_lineage(flows.daily_flows(legs))
    flagged = anomalies.anomalous_bridges(anomalies.anomaly_scores(daily))
    return anomalies.anomaly_drivers(legs, daily, cut_lineage(flagged), tables.address_book(spark, root))


def anomaly_money_trail(spark: SparkSession, root: str) -> DataFrame:
    """Addresses that the payouts of each flagged bridge-day reach within three transfers."""
    return jobs.trail_of_cases(tables.transfers(spark, root), tables.catalog(spark, root),
                               tables.address_book(spark, root), cut_lineage(anomalous_bridges(spark, root)))


def payout_coverage(spark: SparkSession, root: str) -> DataFrame:
    """How much of each day's payouts earlier deposits cover, and how long that money waited."""
    return coverage.payout_coverage(_detailed_legs(spark, root, "block_timestamp"))


def anomaly_case_job(spark: SparkSession, root: str) -> DataFrame:
    """A case for each flagged bridge-day: what drove it, uncovered payouts and where money went."""
    return jobs.anomaly_case_job(
        spark, tables.transfers(spark, root), tables.catalog(spark, root), tables.address_book(spark, root),
        new_run_dir(spark, "anomaly_cases"))


def address_influence(spark: SparkSession, root: str) -> DataFrame:
    """How much stablecoin money ends up passing through each address."""
    return network.address_influence(stable_transfers(spark, root), tables.address_book(spark, root))


def round_trip_volume(spark: SparkSession, root: str) -> DataFrame:
    """Deposits whose wallet comes back through another chain within a week."""
    return wallets.round_trip_volume(_detailed_legs(spark, root, "block_timestamp"), tables.address_book(spark, root))
