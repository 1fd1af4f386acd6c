"""Wallet and contract reports against plain Python over the same legs."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest

from bridgeflow.functions.keccak import keccak256_many
from bridgeflow.plans import on_tables
from bridgeflow.sources import tables


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def legs(spark, root):
    return on_tables._detailed_legs(spark, root, "block_timestamp", "token_address").collect()


def test_routes(spark, root, legs):
    payouts = defaultdict(list)
    for g in legs:
        if g["from_is_bridge"] and not g["to_is_bridge"] and g["counterparty"]:
            payouts[g["bridge"], g["counterparty"]].append((g["block_timestamp"], g["chain"]))
    want = defaultdict(lambda: [0, set(), Decimal(0)])
    for g in legs:
        if g["to_is_bridge"]:
            t = g["block_timestamp"]
            next_ones = [p for p in payouts[g["bridge"], g["counterparty"]]
                         if p[1] != g["chain"] and t <= p[0] <= t + dt.timedelta(days=7)]
            row = want[g["day"], g["bridge"], g["chain"], min(next_ones)[1] if next_ones else None]
            row[0] += 1
            row[1] |= {g["counterparty"]} - {None}
            row[2] += g["amount"] or 0
    found = on_tables.cross_chain_routes(spark, root).collect()
    assert {tuple(r)[:4]: tuple(r)[4:7] for r in found} == {k: (n, len(w), a) for k, (n, w, a) in want.items()}
    assert all((r["mean_hours"] is None) == (r["to_chain"] is None) for r in found)


def test_wallets(spark, root, legs):
    days = defaultdict(set)
    for g in legs:
        days[g["chain"], g["bridge"], g["day"]] |= {g["counterparty"]} - {None}
    seen, want = defaultdict(set), {}
    for (chain, bridge, day), own in sorted(days.items()):
        new = own - seen[chain, bridge]
        seen[chain, bridge] |= own
        want[day, chain, bridge] = len(own), len(new), len(own) - len(new), len(seen[chain, bridge])
    assert {tuple(r)[:3]: tuple(r)[3:] for r in on_tables.new_and_returning_wallets(spark, root).collect()} == want


def test_large_addresses(spark, root, legs):
    moved = defaultdict(lambda: [Decimal(0), Decimal(0), 0, set()])
    for g in legs:
        if g["counterparty"]:
            row = moved[g["day"], g["chain"], g["counterparty"]]
            row[0] += (g["amount"] or 0) * g["to_is_bridge"]
            row[1] += (g["amount"] or 0) * g["from_is_bridge"]
            row[2] += 1
            row[3].add(g["bridge"])
    own = {(r["chain"].lower(), r["bridge_address"].lower()) for r in tables.address_book(spark, root).collect()
           if r["chain"] and r["bridge_address"]}
    want = {k: (i, o, i - o, n, sorted(b), k[1:] in own) for k, (i, o, n, b) in moved.items() if i + o >= 100_000}
    assert {tuple(r)[:3]: tuple(r)[3:] for r in on_tables.large_address_alerts(spark, root).collect()} == want


def test_contracts(spark, root, legs):
    rows = on_tables.token_contract_exposure(spark, root).collect()
    assert sum(r["legs"] for r in rows) == len(legs)
    distinct = {(g["token_symbol"], *(g[c] for c in ("chain", "token_address", "transaction_hash", "log_index", "bridge", "bridge_address"))) for g in legs}
    assert sum(r["repeated_legs"] for r in rows) == len(legs) - len(distinct)
    assert len({tuple(r)[:3] for r in rows}) == len(rows)


def test_reconciliation_adds_up(spark, root):
    rows = on_tables.registry_reconciliation_by_model(spark, root).collect()
    assert all(r["matching"] + r["changed"] + r["unpublished"] == r["briefings"] for r in rows)
    keys = on_tables.attestation_records(spark, root).select("day", "chain").distinct().count()
    assert sum(r["briefings"] for r in rows) == keys


def test_long_text_among_short_ones():
    texts = [b"a", b"x" * 300_000, b"", *[b"b" * i for i in range(400)]]
    assert keccak256_many(texts) == [keccak256_many([t])[0] for t in texts]
