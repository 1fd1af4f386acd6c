"""Reports that follow anomalies and money, against plain Python over the same rows."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import numpy as np
import pytest

from bridgeflow.operators import network
from bridgeflow.plans import on_tables
from bridgeflow.session import cut_lineage
from bridgeflow.sources import tables

DAY = dt.timedelta(days=1)

@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_root):
    return f"{data_root}/{request.param}"

@pytest.fixture(scope="module")
def legs(spark, root):
    return on_tables._detailed_legs(spark, root, "block_timestamp").collect()

@pytest.fixture(scope="module")
def book(spark, root):
    rows = tables.address_book(spark, root).collect()
    return {(r.chain.lower(), r.bridge_address.lower()) for r in rows if r.chain and r.bridge_address}

def test_net_flow_shifts(spark, root):
    scores = on_tables.anomaly_scores(spark, root).where("zscore_30d IS NOT NULL").collect()
    want, state = {}, defaultdict(lambda: (0.0, 0.0, None))
    for r in sorted(scores, key=lambda r: r.day):
        up, down, since = state[r.chain, r.bridge]
        z = max(-3, min(3, r.zscore_30d))
        up, down = max(0, up + z - 0.5), max(0, down - z - 0.5)
        since = (since or r.day) if max(up, down) > 0 else None
        state[r.chain, r.bridge] = up, down, since
        alarm = max(up, down) >= 4
        want[r.day, r.chain, r.bridge] = (up, down, ("up" if up >= down else "down") if alarm else None, since if alarm else None)
    found = on_tables.net_flow_shifts(spark, root).collect()
    assert len(found) == len(want) and any(r.direction for r in found)
    for r in found:
        up, down, direction, since = want[r.day, r.chain, r.bridge]
        assert (r.shift_up, r.shift_down) == pytest.approx((up, down), abs=1e-9)
        assert (r.direction, r.shifted_since) == (direction, since)

def test_drivers_add_up_to_the_bridge(spark, root, legs, book):
    flagged = {(r.day, r.chain, r.bridge): r for r in on_tables.anomalous_bridges(spark, root).collect()}
    found = on_tables.anomaly_drivers(spark, root).collect()
    assert len(found) == 4 * len(flagged)
    nets = {(r.day, r.chain, r.bridge): r.net_usd for r in on_tables.anomaly_scores(spark, root).collect() if r.net_usd is not None}
    by_day = defaultdict(lambda: defaultdict(lambda: [0, Decimal(0), False, False]))
    for g in legs:
        w = by_day[g.day, g.chain, g.bridge][g.counterparty]
        w[0] += 1
        w[1] += (g.amount or 0) * (g.to_is_bridge - g.from_is_bridge)
        w[2], w[3] = w[2] or g.to_is_bridge, w[3] or g.from_is_bridge

    def totals(day, chain, bridge, driver):
        own = [(a, w) for a, w in by_day[day, chain, bridge].items() if driver == (
            "unknown" if a is None else "bridge_rebalancing" if (chain, a) in book else "arbitrage" if w[2] and w[3] else "asset_migration")]
        return sum(w[0] for _, w in own), sum(a is not None for a, _ in own), sum((w[1] for _, w in own), Decimal(0))

    for r in found:
        assert (r.legs, r.wallets, r.net_usd) == totals(r.day, r.chain, r.bridge, r.driver)
        base = [r.day - k * DAY for k in range(1, 31) if (r.day - k * DAY, r.chain, r.bridge) in nets]
        usual = sum(totals(d, r.chain, r.bridge, r.driver)[2] for d in base) / len(base)
        assert r.usual_net_usd == pytest.approx(float(usual), rel=1e-9, abs=1e-6)

def test_money_trail(spark, root, legs, book):
    bridges = {a for _, a in book}
    sent = defaultdict(set)
    for r in on_tables.stable_transfers(spark, root).collect():
        if r.amount and r.amount > 0 and r.from_address and r.to_address:
            sent[r.from_address].add((r.block_timestamp, r.to_address))
    want = {}
    for case in on_tables.anomalous_bridges(spark, root).collect():
        key = case.day, case.chain, case.bridge
        until = dt.datetime.combine(case.day + 8 * DAY, dt.time()) - dt.timedelta(hours=9)
        at, fewest = {}, {}
        for g in legs:
            if (g.day, g.chain, g.bridge) == key and g.from_is_bridge and not g.to_is_bridge and g.counterparty and (g.amount or 0) > 0:
                at[g.counterparty] = min(at.get(g.counterparty, g.block_timestamp), g.block_timestamp)
                fewest[g.counterparty] = 0
        for hop in (1, 2, 3):
            new = dict(at)
            for a, t in at.items():
                for moved, b in sent[a] if a not in bridges else ():
                    if t <= moved < until:
                        new[b] = min(new.get(b, moved), moved)
                        fewest.setdefault(b, hop)
            at = new
        want |= {(*key, a): (fewest[a], t, a in bridges) for a, t in at.items()}
    found = on_tables.anomaly_money_trail(spark, root).collect()
    assert {tuple(r)[:4]: tuple(r)[4:] for r in found} == want and len(found) == len(want)

def test_money_is_followed_in_time(spark):
    """A made-up network: hours at which money moves on from one address to another."""
    from bridgeflow.operators.network import money_trail
    start = dt.datetime(2026, 4, 1, 3)  # noon in Tokyo
    moves = [("a", "b", 2), ("a", "c", 1), ("b", "d", 1), ("b", "e", 3), ("c", "e", 5), ("e", "f", 4), ("f", "g", 6),
             ("a", "pool", 3), ("pool", "x", 4), ("c", "late", 180), ("c", "b", 1.5), ("e", "a", 9), ("b", "h", 1.7), ("h", "i", 7)]
    rows = [(x, y, Decimal(1), start + dt.timedelta(hours=h)) for x, y, h in moves] + [("a", "zero", Decimal(0), start)]
    transfers = spark.createDataFrame(rows, "from_address string, to_address string, amount decimal(38,18), block_timestamp timestamp")
    cases = spark.createDataFrame([(dt.date(2026, 4, 1), "base", "arc")], "day date, chain string, bridge string")
    legs = spark.createDataFrame(
        [(dt.date(2026, 4, 1), "base", bridge, "a", Decimal(5), start, False, True) for bridge in ("arc", "other")],
        "day date, chain string, bridge string, counterparty string, amount decimal(38,18), block_timestamp timestamp, "
        "to_is_bridge boolean, from_is_bridge boolean")
    book = spark.createDataFrame([("ethereum", "arc", "POOL")], "chain string, bridge string, bridge_address string")
    found = {r.address: (r.transfers, (r.reached_at - start).total_seconds() / 3600, r.is_bridge)
             for r in money_trail(cases, legs, transfers, book).collect()}
    # b is reached directly at 2, but earlier through c; only that way does money get to h in time.
    assert found == {"a": (0, 0, False), "b": (1, 1.5, False), "c": (1, 1, False), "pool": (1, 3, True), "e": (2, 3, False),
                     "f": (3, 4, False), "h": (3, 1.7, False)}


def test_round_trips(spark, root, legs, book):
    bridges, week = {a for _, a in book}, dt.timedelta(hours=168)
    own = defaultdict(list)
    for g in legs:
        if g.counterparty and g.counterparty not in bridges:
            own[g.counterparty].append(g)
    want = defaultdict(lambda: [0, set(), Decimal(0), 0, set(), Decimal(0)])
    for wallet, rows in own.items():
        deposits, payouts = [g for g in rows if g.to_is_bridge], [g for g in rows if not g.to_is_bridge]
        for g in deposits:
            t = g.block_timestamp
            back = any(t <= p.block_timestamp <= d.block_timestamp <= q.block_timestamp <= t + week
                       for p in payouts if p.chain != g.chain for d in deposits if d.chain == p.chain
                       for q in payouts if q.chain == g.chain)
            row = want[g.day, g.chain, g.bridge]
            for i in (0, 3) if back else (0,):
                row[i], row[i + 1], row[i + 2] = row[i] + 1, row[i + 1] | {wallet}, row[i + 2] + (g.amount or 0)
    found = on_tables.round_trip_volume(spark, root).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == {
        k: (n, len(w), a, m, len(v), b) for k, (n, w, a, m, v, b) in want.items()}

def test_a_round_trip_and_its_limits(spark):
    """Made-up wallet histories of one deposit on chain a: hours, chain and kind of each leg."""
    from bridgeflow.operators.wallets import round_trip_volume
    histories = {
        "back": ([(0, "a", "in"), (1, "b", "out"), (1, "b", "in"), (168, "a", "out")], True),
        "late": ([(0, "a", "in"), (1, "b", "out"), (2, "b", "in"), (168.1, "a", "out")], False),
        "order": ([(0, "a", "in"), (3, "b", "out"), (2, "b", "in"), (5, "a", "out")], False),
        "same": ([(0, "a", "in"), (1, "a", "out"), (2, "a", "in"), (3, "a", "out")], False),
        "before": ([(2, "a", "in"), (1, "b", "out"), (3, "b", "in"), (4, "a", "out")], False),
        "other": ([(0, "a", "in"), (1, "b", "out"), (2, "c", "in"), (3, "a", "out")], False),
    }
    start = dt.datetime(2026, 4, 3, 5)
    rows = [(dt.date(2026, 4, 1), c, f"{name}-{c}", name, Decimal(1), start + dt.timedelta(hours=h), kind == "in", kind == "out")
            for name, (legs, _) in histories.items() for h, c, kind in legs]
    legs = spark.createDataFrame(rows, "day date, chain string, bridge string, counterparty string, amount decimal(38,18), "
                                       "block_timestamp timestamp, to_is_bridge boolean, from_is_bridge boolean")
    book = spark.createDataFrame([], "chain string, bridge string, bridge_address string")
    found = {r.bridge: r.returned_deposits for r in round_trip_volume(legs, book).collect()}
    assert {name: found[f"{name}-a"] > 0 for name in histories} == {name: back for name, (_, back) in histories.items()}

def test_influence_solves_its_equation(spark, data_root, root):
    links = defaultdict(Decimal)
    for r in on_tables.stable_transfers(spark, root).collect():
        if r.amount and r.amount > 0 and r.from_address and r.to_address and r.from_address != r.to_address:
            links[r.from_address, r.to_address] += r.amount
    names = {a: i for i, a in enumerate(sorted({a for pair in links for a in pair}))}
    n = len(names)
    sent, received = np.zeros(n), np.zeros(n)
    u, v, w = (np.array(x) for x in zip(*((names[a], names[b], float(x)) for (a, b), x in links.items())))
    np.add.at(sent, u, w)
    np.add.at(received, v, w)
    score = np.full(n, 1 / n)
    for _ in range(400):
        new = np.full(n, 0.15 / n + 0.85 * score[sent == 0].sum() / n)
        np.add.at(new, v, 0.85 * score[u] * w / sent[u])
        score = new
    found = on_tables.address_influence(spark, root).collect()
    assert len(found) == n and sum(r.score for r in found) == pytest.approx(1)
    for r in found:
        i = names[r.address]
        assert r.score == pytest.approx(score[i], rel=0.01)
        assert (float(r.sent_usd), float(r.received_usd)) == pytest.approx((sent[i], received[i]), rel=1e-9)


def test_influence_steps_move_numbers_only(spark, data_root, monkeypatch):
    written = []
    monkeypatch.setattr(network, "cut_lineage", lambda df: written.append(dict(df.dtypes)) or cut_lineage(df))
    on_tables.address_influence(spark, f"{data_root}/sf0.001")
    steps = [types for types in written if "old" in types]
    assert steps and all("string" not in types.values() for types in steps)
