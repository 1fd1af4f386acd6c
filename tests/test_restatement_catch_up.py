"""Catch-up publication, briefings to issue again, snapshot texts and the priced-token statement."""

import datetime as dt
import json
import os
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from bridgeflow.functions.keccak import keccak256_many
from bridgeflow.operators import attest, briefings, flows, quality, registry
from bridgeflow.plans import jobs, on_tables
from bridgeflow.schemas import FLOWS_DAILY
from bridgeflow.sources import tables


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_root):
    return f"{data_root}/{request.param}"


def test_catch_up_publishes_what_the_registry_lacks(spark, root, scratch):
    archive, logs = tables.briefing_archive(spark, root), tables.registry_logs(spark, root)
    latest = {}
    for r in attest.attestation_records(archive).collect():
        rank = r.created_at, r.summaryHash, r.model or "", r.evidenceRows
        latest[r.day, r.chain] = max(latest.get((r.day, r.chain), rank), rank)
    state = {(r.day, r.chain): r.summaryHash.lower() for r in on_tables.registry_state(spark, root).collect()}
    want = [(day, at, chain, h, "changed" if (day, chain) in state else "unpublished")
            for (day, chain), (at, h, _, _) in latest.items() if state.get((day, chain)) != h.lower()]
    due = jobs.attestation_catch_up_job(spark, archive, logs, dry_run=True, outbox=f"{scratch}/out")
    assert not os.path.exists(f"{scratch}/out")
    rows = jobs.attestation_catch_up_job(spark, archive, logs, outbox=f"{scratch}/out").orderBy("seq").collect()
    assert sorted(due.collect()) == sorted(rows)
    assert [r.seq for r in rows] == list(range(1, len(want) + 1))
    assert [(r.day, r.created_at, r.chain, r.summaryHash, r.reason) for r in rows] == sorted(want)
    # Once they are published, nothing is left.
    known = on_tables.registry_state(spark, root).join(due, ["day", "chain"], "left_anti")
    now = known.select("day", "chain", "summaryHash").union(due.select("day", "chain", "summaryHash"))
    assert registry.not_yet_published(attest.attestation_records(archive), now).isEmpty()


def test_nothing_to_publish_writes_nothing(spark, scratch, data_root):
    root = f"{data_root}/sf0.001"
    none = tables.briefing_archive(spark, root).where("false")
    assert jobs.attestation_catch_up_job(spark, none, tables.registry_logs(spark, root), f"{scratch}/out").isEmpty()
    assert not os.path.exists(f"{scratch}/out")


def _flow(day, bridge, net):
    return dt.date(2026, 4, 1) + dt.timedelta(day), "base", bridge, "USDC", None, None, None if net is None else Decimal(net), 1, 1


def test_reissue_follows_the_flagged_bridges(spark, scratch):
    calm = [_flow(d, b, 100 + d % 3) for d in range(12) for b in ("alpha", "beta")]
    jobs.upsert_flows(spark, f"{scratch}/flows_daily", spark.createDataFrame(calm, FLOWS_DAILY))
    restated = spark.createDataFrame([_flow(10, "beta", 9_000), _flow(12, "beta", None)], FLOWS_DAILY)
    rows = {r.day.day: r for r in jobs.briefing_reissue_job(spark, restated, scratch).collect()}
    assert len(rows) == 13 and [d for d, r in rows.items() if r.reissue] == [11]
    assert (rows[11].bridges_before, rows[11].bridges_after) == ([], ["beta"])
    assert rows[11].net_before == 202 and rows[11].net_after == 9_101
    assert rows[13].net_before is None and rows[13].net_after is None and not rows[13].reissue
    assert not jobs.briefing_reissue_job(spark, restated, scratch).where("reissue").count()


def test_late_transfers_are_those_of_the_report(spark, root):
    late = tables.transfers(spark, root).where(quality.arrived_late()).select(*flows.TRANSFER_KEY).distinct()
    assert late.count() == sum(r.late_rows for r in on_tables.late_arrival_restatements(spark, root).collect())


def test_snapshot_text(spark):
    odd = 'a"b\\c\n\x01\x1f/é '  # made up: characters that JSON escapes, and some that it doesn't
    columns = ("chain string, day date, bridge string, token_symbol string, in_usd decimal(23,2), "
               "out_usd decimal(23,2), net_usd decimal(23,2), tx_count long, unique_wallets long, rank int")
    day = dt.date(2026, 4, 1)
    rows = [("base", day, odd, "DAI", Decimal("0"), None, Decimal("-1234.5"), 3, 2, 2),
            ("base", day, "alpha", None, Decimal("7"), Decimal("1"), Decimal("6"), 1, 1, 1)]
    text = briefings.evidence_snapshots(spark.createDataFrame(rows, columns)).first().snapshot
    items = [{"chain": c, "day": str(d), "bridge": b, "token_symbol": t, **{k: None if v is None else f"{v:.2f}" for k, v in
              (("in_usd", i), ("out_usd", o), ("net_usd", n))}, "tx_count": x, "unique_wallets": u}
             for c, d, b, t, i, o, n, x, u, _ in rows[::-1]]
    assert text == json.dumps(items, ensure_ascii=False)


def test_snapshot_parity(spark, data_root):
    root = f"{data_root}/sf0.01"
    rows = on_tables.briefing_snapshot_parity(spark, root).collect()
    keys = {(r.day, r.chain) for r in on_tables.anomaly_evidence(spark, root).collect()}
    archive = [r for r in tables.briefing_archive(spark, root).collect() if (r.day, r.chain or "ethereum") in keys]
    stored = Counter(None if r.source_rows_json is None else "0x" + keccak256_many([r.source_rows_json.encode()])[0] for r in archive)
    assert rows and Counter(r.archived_hash for r in rows) == stored
    assert all(r.snapshot_hash == "0x" + keccak256_many([r.snapshot.encode()])[0] for r in rows)
    assert all(r.same == (r.snapshot_hash == r.archived_hash) for r in rows)


def test_priced_tokens(spark, root):
    rows = on_tables.priced_flows_statement(spark, root).collect()
    assert sum(r.legs for r in rows) == sum(r.tx_count for r in on_tables.priced_flows(spark, root).collect())
    listed = defaultdict(list)
    for r in tables.catalog(spark, root).collect():
        listed[r.chain, r.address.lower()].append(r.symbol)
    book = {(r.chain.lower(), r.bridge_address.lower()) for r in tables.address_book(spark, root).collect()
            if r.chain and r.bridge_address}
    moved = defaultdict(set)
    for r in tables.transfers(spark, root).collect():
        if {(r.chain, (a or "").lower()) for a in (r.from_address, r.to_address)} & book:
            moved[r.chain, r.token_address.lower()].add((r.transaction_hash, r.log_index))
    priced = {(r.chain, r.token_address.lower()) for r in tables.hourly_prices(spark, root).collect()}
    assert {tuple(r)[:6] for r in rows} == {
        (*k, len(s), s.count(None), "missing" if not s else "no_symbol" if s.count(None) == len(s) else "listed", len(moved[k]))
        for k in priced for s in [listed[k]]}
