"""Active wallets, unusual transfers and deposit bursts against plain Python over the same legs."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from bridgeflow.operators import bursts, sketches
from bridgeflow.plans import on_tables
from bridgeflow.schemas import BURST_ALERTS
from bridgeflow.sources import stores, tables
from bridgeflow.streaming.bursts import current_bursts, run_burst_stream

DAY = dt.timedelta(days=1)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def legs(spark, root):
    return on_tables._detailed_legs(spark, root, "block_timestamp").collect()


def test_active_wallets(spark, root, legs):
    users = defaultdict(lambda: defaultdict(set))
    for g in legs:
        for bridge in (g.bridge, "_TOTAL"):
            users[g.chain, bridge][g.day] |= {g.counterparty} - {None}
    want = {}
    for (chain, bridge), days in users.items():
        for i in range((max(days) - min(days)).days + 1):
            day = min(days) + i * DAY
            want[day, chain, bridge] = [len(set().union(*(days.get(day - k * DAY, ()) for k in range(n)))) for n in (7, 30)]
    found = {tuple(r)[:3]: tuple(r)[3:] for r in on_tables.active_wallets(spark, root).collect()}
    assert found.keys() == want.keys()
    assert all(abs(x - y) <= 0.05 * y + 1 for k in want for x, y in zip(found[k], want[k]))


def test_unusual_transfers(spark, root):
    rows = set(on_tables.bridge_legs(spark, root).where("amount > 0").collect())
    by_day = defaultdict(list)
    for g in rows:
        by_day[g.chain, g.bridge, g.day].append(g.amount)
    found = {tuple(r)[:-1]: r.size_rank for r in on_tables.unusual_transfers(spark, root).collect()}
    judged = 0
    for g in rows:
        base = [a for k in range(1, 31) for a in by_day.get((g.chain, g.bridge, g.day - k * DAY), ())]
        rank = sum(a < g.amount for a in base) / len(base) if len(base) >= 100 else 0
        judged += len(base) >= 100
        if tuple(g) in found:
            assert rank >= 0.985 and abs(found.pop(tuple(g)) - rank) <= 0.005
        else:
            assert rank < 0.995
    assert judged and not found


def plain_bursts(legs, hours=24, least=3) -> dict:
    deposits = {}
    for g in legs:
        if g.to_is_bridge and g.counterparty:
            d = deposits.setdefault((g.chain, g.transaction_hash, g.log_index), [g.counterparty, g.block_timestamp, 0, set()])
            d[2], d[3] = max(d[2], g.amount or 0), d[3] | {g.bridge}
    runs = []
    for address, at, amount, names in sorted(deposits.values(), key=lambda d: d[:2]):
        if not runs or runs[-1][0] != address or at - runs[-1][2] > dt.timedelta(hours=hours):
            runs.append([address, at, at, 0, 0, set()])
        run = runs[-1]
        run[2], run[3], run[4], run[5] = at, run[3] + 1, run[4] + amount, run[5] | names
    return {(a, s): (e, n, usd, sorted(b)) for a, s, e, n, usd, b in runs if n >= least}


def test_bursts(spark, root, legs):
    rows = on_tables._detailed_legs(spark, root, "block_timestamp")
    book = tables.address_book(spark, root)
    for hours in (24, 5):
        found = bursts.deposit_bursts(bursts.deposit_spans(rows, hours), book, hours).collect()
        assert {(r.address, r.started_at): (r.ended_at, r.deposits, r.amount_usd, r.bridges) for r in found} == plain_bursts(legs, hours)
    own = {r.bridge_address.lower() for r in book.collect() if r.bridge_address}
    assert all(r.is_bridge == (r.address in own) for r in found)


def test_bursts_are_found_once_across_a_restart(spark, data_root, scratch):
    root = f"{data_root}/sf0.001"
    transfers, catalog, book = (f(spark, root) for f in (tables.transfers, tables.catalog, tables.address_book))
    half = F.pmod(F.xxhash64("transaction_hash"), F.lit(2))
    for part in (0, 1):  # the second half also holds everything that came before
        transfers.where(half <= part).coalesce(1).write.parquet(f"{scratch}/landing/{part}")
        run_burst_stream(spark, f"{scratch}/landing/*", catalog, book, f"{scratch}/store", f"{scratch}/checkpoint")
    found = current_bursts(spark, f"{scratch}/store", book).collect()
    want = plain_bursts(on_tables._detailed_legs(spark, root, "block_timestamp").collect())
    assert {(r.address, r.started_at): (r.ended_at, r.deposits, r.amount_usd, r.bridges) for r in found} == want
    alerts = stores.read_store(spark, f"{scratch}/store/burst_alerts", BURST_ALERTS).collect()
    for r in found:  # a burst may have grown together from two that had an alert each
        assert [a for a in alerts if a.address == r.address and r.started_at <= a.started_at <= r.ended_at]
    assert len({(a.address, a.started_at) for a in alerts}) == len(alerts)
