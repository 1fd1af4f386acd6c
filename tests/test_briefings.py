import datetime as dt
import decimal
from bridgeflow.operators import anomalies, briefings
from bridgeflow.schemas import BRIEFING_REQUESTS, FLOWS_DAILY, MODEL_RESPONSES

D = decimal.Decimal
UTC = dt.timezone.utc


def test_request_defaults(spark):
    at = dt.datetime(2026, 3, 2, 0, 30, tzinfo=UTC)  # 09:30 in Tokyo on 03-02
    rows = [(1, at, None, None, "scheduler"), (2, at, "", "BSC", "manual"), (3, at, "2026-03-09", " polygon", "manual"),
            (4, at, " 2026-03-24 ", "base", "manual"), (5, at, "2026/03/25", "base", "manual"),
            (6, at, "yesterday", "", "manual"), (7, at, "2026-02-30", "base", "manual"),
            (8, dt.datetime(2026, 3, 1, 15, 0, tzinfo=UTC), None, "Base", "scheduler")]
    got = {r.request_id: (r.day and str(r.day), r.chain, r.status)
           for r in briefings.resolve_requests(spark.createDataFrame(rows, BRIEFING_REQUESTS)).collect()}
    assert got == {
        1: ("2026-03-01", "ethereum", "ok"), 2: ("2026-03-01", "bsc", "ok"),
        3: ("2026-03-09", " polygon", "ok"), 4: (None, "base", "bad_day"),
        5: (None, "base", "bad_day"), 6: (None, "ethereum", "bad_day"),
        7: (None, "base", "bad_day"), 8: ("2026-03-01", "base", "ok"),
    }


def _history(spark):
    # A quiet bridge with a spike on the last day, and a second chain without anomalies.
    base = dt.date(2026, 4, 1)
    rows = []
    for off in range(20):
        day = base + dt.timedelta(days=off)
        net = 10 + (off % 3) if off < 19 else 5000
        rows.append((day, "ethereum", "alpha", "USDC", D(net), D(0), D(net), 2, 2))
        rows.append((day, "ethereum", "beta", "DAI", D(3), D(1), D(2), 1, 1))
        rows.append((day, "base", "gamma", "USDT", D(1), D(0), D(1), 1, 1))
    return spark.createDataFrame(rows, FLOWS_DAILY)


def test_four_outcomes(spark):
    flows = _history(spark)
    spike = dt.date(2026, 4, 20)
    calm = dt.date(2026, 4, 19)
    targets = spark.createDataFrame(
        [(spike, "ethereum"), (calm, "ethereum"), (spike, "base"), (calm, "base")], "day date, chain string")
    context = briefings.briefing_context(flows, anomalies.anomaly_scores(flows), targets)
    at = dt.datetime(2026, 4, 21, tzinfo=UTC)
    # Made-up model responses for the test; one only whitespace, one retried.
    responses = spark.createDataFrame([
        (1, spike, "ethereum", "m1", "  Abnormal inflow on alpha 　", at),
        (2, calm, "ethereum", "m1", " 　 ", at),
        (3, spike, "base", "m1", "old text", at),
        (4, spike, "base", "m2", "Routine day", at + dt.timedelta(hours=1)),
    ], MODEL_RESPONSES)
    got = {(str(r.day), r.chain): r for r in briefings.resolve_briefings(context, responses).collect()}
    a = got[("2026-04-20", "ethereum")]
    assert (a.route, a.fallback, a.reason, a.model, a.summary_text) == (
        "anomaly", False, "", "m1", "Abnormal inflow on alpha")
    b = got[("2026-04-19", "ethereum")]
    assert (b.route, b.fallback, b.reason, b.model) == ("no_anomaly", True, "no_anomaly_fallback", "template")
    assert b.summary_text.splitlines()[0:3] == [
        "[Cross-Chain Flow Briefing | 2026-04-19]", "Conclusion: No significant anomaly.", "Top flows:"]
    assert b.summary_text.splitlines()[3] == "- ethereum/alpha USDC: net≈10.00, tx=2, wallets=2"
    assert b.summary_text.endswith(briefings.ACTION_LINE)
    c = got[("2026-04-20", "base")]
    assert (c.route, c.fallback, c.reason, c.model, c.summary_text) == (
        "no_anomaly", False, "no_anomaly", "m2", "Routine day")
    assert c.rows == 2  # the chain row and one pair row
    d = got[("2026-04-19", "base")]
    assert (d.fallback, d.reason) == (True, "no_anomaly_fallback")
    # The snapshot of the anomaly target holds its evidence rows in rank order.
    import json
    ev = json.loads(a.source_rows_json)
    assert [r["bridge"] for r in ev] == ["alpha"] and a.rows == 1


def test_template_without_rows_and_anomaly_fallback(spark):
    flows = _history(spark)
    spike = dt.date(2026, 4, 20)
    targets = spark.createDataFrame([(spike, "ethereum"), (dt.date(2030, 1, 1), "ethereum")], "day date, chain string")
    context = briefings.briefing_context(flows, anomalies.anomaly_scores(flows), targets)
    got = {str(r.day): r.summary for r in briefings.template_summaries(context).collect()}
    assert got["2030-01-01"].splitlines() == [
        "[Cross-Chain Flow Briefing | 2030-01-01]", "Conclusion: No significant anomaly.",
        "Top flows: none.", briefings.ACTION_LINE]
    assert "Conclusion: Anomaly detected but model failed (fallback)." in got["2026-04-20"]
    assert "- ethereum/alpha USDC: net≈5000.00, tx=2, wallets=2" in got["2026-04-20"]


def test_payload_shapes(spark):
    import json
    flows = _history(spark)
    targets = spark.createDataFrame([(dt.date(2026, 4, 20), "ethereum"), (dt.date(2026, 4, 20), "base")],
                                    "day date, chain string")
    context = briefings.briefing_context(flows, anomalies.anomaly_scores(flows), targets)
    got = {r.chain: json.loads(r.payload) for r in briefings.model_payloads(context).collect()}
    assert set(got["ethereum"]) == {"date", "chain", "anomaly_bridges", "evidence"}
    assert got["ethereum"]["anomaly_bridges"] == ["alpha"]
    assert set(got["base"]) == {"date", "chain", "contrast"}
    assert got["base"]["contrast"][0]["level"] == "_CHAIN" and got["base"]["contrast"][0]["net_share_of_chain"] is None


def test_outbox_cut_in_code_points(spark):
    text = "异" * 3899 + "😀" + "tail"
    df = spark.createDataFrame([(dt.date(2026, 4, 1), "x", text, False), (dt.date(2026, 4, 2), "x", "t", True)],
                               "day date, chain string, summary_text string, fallback boolean")
    due = briefings.notification_outbox(df).collect()
    assert len(due) == 1 and due[0].message == text[:3900]
    assert len(briefings.notification_outbox(df, send_on_fallback=True).collect()) == 2
