"""Uncovered payouts and anomaly cases, against plain Python over the same rows."""

import datetime as dt
import random
from collections import defaultdict, deque
from decimal import Decimal, localcontext

import pytest

from bridgeflow.operators.coverage import payout_coverage
from bridgeflow.plans import jobs, on_tables
from bridgeflow.schemas import CASE_DRIVERS, CASE_TRAILS
from bridgeflow.sources import stores, tables

CASE = ("day", "chain", "bridge")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_root):
    return f"{data_root}/{request.param}"


def queued(legs):
    """Coverage by one queue of unused deposits for each bridge and token."""
    pools, want = defaultdict(list), defaultdict(lambda: [0, Decimal(0), Decimal(0), Decimal(0), 0.0])
    for g in legs:
        if g.amount is not None and g.to_is_bridge != g.from_is_bridge:
            pools[g.bridge, g.token_symbol].append(g)
    with localcontext() as exact:
        exact.prec = 60
        for (bridge, token), rows in pools.items():
            unused = deque()
            for g in sorted(rows, key=lambda g: (g.block_timestamp, g.from_is_bridge, g.chain, g.transaction_hash,
                                                 g.log_index, g.bridge_address, g.amount)):
                if g.to_is_bridge:
                    unused.append([g.amount, g.block_timestamp])
                    continue
                row, missing = want[g.day, g.chain, bridge, token], g.amount
                while missing and unused:
                    part = min(missing, unused[0][0])
                    row[4] += float(part) * (g.block_timestamp - unused[0][1]).total_seconds() / 3600
                    missing, unused[0][0] = missing - part, unused[0][0] - part
                    if not unused[0][0]:
                        unused.popleft()
                row[0], row[1], row[2], row[3] = row[0] + 1, row[1] + g.amount, row[2] + g.amount - missing, row[3] + missing
    return want


def check_coverage(found, legs):
    want = queued(legs)
    assert len(found) == len(want)
    for r in found:
        n, paid, covered, uncovered, waited = want[tuple(r)[:4]]
        assert (r.payouts, r.payout_usd, r.covered_usd, r.uncovered_usd) == (n, paid, covered, uncovered)
        if covered:
            assert r.mean_wait_hours == pytest.approx(waited / float(covered), rel=1e-9, abs=1e-9)
        else:
            assert r.mean_wait_hours is None


def test_payout_coverage(spark, root):
    found = on_tables.payout_coverage(spark, root).collect()
    check_coverage(found, on_tables._detailed_legs(spark, root, "block_timestamp").collect())


def test_a_pool_over_many_parts(spark):
    """Made-up legs of one busy pool and two small ones; ties in time and amounts of 18 places."""
    chance, start, rows = random.Random(5), dt.datetime(2026, 4, 1), []
    for i in range(3000):
        at = start + dt.timedelta(minutes=chance.randrange(4000))
        kind = chance.choice(["in", "out", "out", "both"] if at.day == 2 else ["in", "in", "out"])
        amount = chance.choice([None, Decimal(0), Decimal(1).scaleb(-18), Decimal(chance.randrange(10**20)).scaleb(-18)])
        rows.append((at.date(), chance.choice("ab"), chance.choice(["hot"] * 50 + ["small"]), chance.choice(["DAI"] * 50 + ["USDT"]),
                     f"{i:04}", 0, "x", amount, at, kind != "out", kind != "in"))
    legs = spark.createDataFrame(rows, "day date, chain string, bridge string, token_symbol string, transaction_hash string, log_index long, "
                                       "bridge_address string, amount decimal(38,18), block_timestamp timestamp, to_is_bridge boolean, "
                                       "from_is_bridge boolean").repartition(8)
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        check_coverage(payout_coverage(legs).collect(), legs.collect())
        assert payout_coverage(legs.limit(0)).collect() == []
    finally:
        spark.conf.set(setting, before)


def grouped(rows):
    by_case = defaultdict(list)
    for r in rows:
        by_case[tuple(r[c] for c in CASE)].append(r)
    return by_case


def test_anomaly_cases(spark, root, scratch):
    given = [f(spark, root) for f in (tables.transfers, tables.catalog, tables.address_book)]
    cases = {tuple(r)[:3]: r for r in jobs.anomaly_case_job(spark, *given, scratch).collect()}
    flagged = {tuple(r[c] for c in CASE): r for r in on_tables.anomalous_bridges(spark, root).collect()}
    assert cases.keys() == flagged.keys()

    drivers = grouped(on_tables.anomaly_drivers(spark, root).collect())
    trail = grouped(on_tables.anomaly_money_trail(spark, root).collect())
    coverage = grouped(on_tables.payout_coverage(spark, root).collect())
    nets = {tuple(r[c] for c in CASE): r.net_usd for r in on_tables.anomaly_scores(spark, root).collect()}
    owners = defaultdict(set)
    for r in given[2].collect():
        if r.bridge_address:
            owners[r.bridge_address.lower()].add((r.bridge or "unknown").lower())
    for key, r in cases.items():
        day, chain, bridge = key
        prior = [nets.get((day - dt.timedelta(days=k), chain, bridge)) for k in range(1, 31)]
        prior = [x for x in prior if x is not None]
        assert (r.zscore_30d, r.net_usd) == pytest.approx((flagged[key].zscore_30d, flagged[key].net_usd))
        assert r.usual_net_usd == pytest.approx(sum(prior) / len(prior))
        sign = -1 if r.zscore_30d > 0 else 1
        assert r.main_driver == min((sign * (float(d.net_usd) - d.usual_net_usd), d.driver) for d in drivers[key])[1]
        assert r.uncovered_usd == sum((c.uncovered_usd for c in coverage[key]), Decimal(0))
        assert r.addresses_reached == len(trail[key])
        assert r.bridges_reached == sorted({b for t in trail[key] for b in owners[t.address]})

    again = jobs.anomaly_case_job(spark, *given, scratch).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, cases.values()))
    assert stores.read_store(spark, f"{scratch}/case_drivers", CASE_DRIVERS).count() == 4 * len(cases)
    assert stores.read_store(spark, f"{scratch}/case_trails", CASE_TRAILS).count() == sum(map(len, trail.values()))
