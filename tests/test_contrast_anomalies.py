import datetime as dt
import decimal
import math
import random

import pytest
from pyspark.sql import functions as F

from bridgeflow.operators import anomalies
from bridgeflow.schemas import FLOWS_DAILY

D = decimal.Decimal
DAY = dt.date(2025, 8, 20)


def _flows(spark, rows):
    data = [(DAY + dt.timedelta(days=off), "ethereum", bridge, token, D(i), D(o), D(i) - D(o), 1, 1)
            for off, bridge, token, i, o in rows]
    return spark.createDataFrame(data, FLOWS_DAILY)


def _contrast_case(spark):
    return _flows(spark, [
        (0, "alpha", "USDC", 100, 40), (0, "beta", "DAI", 0, 20),
        (-1, "alpha", "USDC", 10, 40), (-1, "gamma", "USDT", 30, 0),
        (-7, "alpha", "USDC", 90, 0), (-8, "alpha", "USDC", 999, 0),
    ])


def _brute_scores(series, days=30, min_obs=7, threshold=3.0):
    out = {}
    for d, net in series.items():
        prior = [v for e, v in series.items() if 1 <= (d - e).days <= days and v is not None]
        z = None
        if len(prior) >= min_obs and net is not None:
            m = sum(prior) / len(prior)
            sd = math.sqrt(sum((v - m) ** 2 for v in prior) / (len(prior) - 1))
            if sd != 0:
                z = (net - m) / sd
        out[d] = (z, z is not None and abs(z) >= threshold)
    return out


def test_scores_match_brute_force_with_gaps(spark):
    rng = random.Random(7)
    series, rows = {}, []
    for off in range(-60, 1):
        if rng.random() < 0.25:
            continue  # a calendar gap: the baseline counts only days present
        net = rng.randint(-50, 50) if off != -3 else 5000
        series[DAY + dt.timedelta(days=off)] = float(net)
        rows.append((off, "alpha", "USDC", max(net, 0), max(-net, 0)))
    got = {r.day: (r.zscore_30d, r.is_anom_bridge) for r in anomalies.anomaly_scores(_flows(spark, rows)).collect()}
    want = _brute_scores(series)
    assert set(got) == set(want)
    for d in want:
        gz, gf = got[d]
        wz, wf = want[d]
        assert gf == wf
        assert (gz is None and wz is None) or gz == pytest.approx(wz, rel=1e-9)
    assert got[DAY + dt.timedelta(days=-3)][1]


def test_constant_history_gives_no_score(spark):
    rows = [(off, "alpha", "USDC", 10, 0) for off in range(-10, 1)]
    assert all(r.zscore_30d is None and not r.is_anom_bridge
               for r in anomalies.anomaly_scores(_flows(spark, rows)).collect())


def test_evidence_ranking_and_limits(spark):
    rows = [(0, "alpha", "USDC", 5, 0), (0, "beta", "DAI", 0, 9), (0, "alpha", "DAI", 9, 0),
            (0, "gamma", "USDT", 1, 0)]
    flows = _flows(spark, rows).withColumn(
        "net_amount_usd", F.when(F.col("bridge") == "gamma", F.lit(None)).otherwise(F.col("net_amount_usd")))
    top = [(r.rank, r.bridge, r.token_symbol) for r in anomalies.top_flows(flows, 3).orderBy("rank").collect()]
    assert top == [(1, "alpha", "DAI"), (2, "beta", "DAI"), (3, "alpha", "USDC")]
    only = spark.createDataFrame([(DAY, "ethereum", "beta")], "day date, chain string, bridge string")
    ev = anomalies.flow_evidence(flows, only, 200).collect()
    assert [(r.bridge, str(r.net_usd)) for r in ev] == [("beta", "-9.00")]
