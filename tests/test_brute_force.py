"""Reports without a set-query statement, checked row by row against plain Python."""

import json

import pytest

from bridgeflow.operators import briefings
from bridgeflow.plans import on_tables
from bridgeflow.sources import tables

MASK = (1 << 64) - 1


def _sorted(rows):
    return sorted(rows, key=lambda t: tuple((v is None, str(v)) for v in t))


def _rot(v, n):
    return ((v << n) | (v >> (64 - n))) & MASK if n else v


def _scalar_keccak256(data: bytes) -> str:
    """A plain scalar Keccak-256, written independently of the vectorised one."""
    rc, lfsr = [], 1
    for _ in range(24):
        c = 0
        for j in range(7):
            if lfsr & 1:
                c |= 1 << (2 ** j - 1)
            lfsr = ((lfsr << 1) ^ (0x71 if lfsr & 0x80 else 0)) & 0xFF
        rc.append(c)
    rot = [[0] * 5 for _ in range(5)]
    x, y = 1, 0
    for t in range(24):
        rot[x][y] = ((t + 1) * (t + 2) // 2) % 64
        x, y = y, (2 * x + 3 * y) % 5
    msg = bytearray(data) + b"\x01"
    while len(msg) % 136:
        msg.append(0)
    msg[-1] |= 0x80
    a = [[0] * 5 for _ in range(5)]
    for off in range(0, len(msg), 136):
        block = msg[off:off + 136]
        for i in range(17):
            a[i % 5][i // 5] ^= int.from_bytes(block[8 * i:8 * i + 8], "little")
        for r in range(24):
            c = [a[x][0] ^ a[x][1] ^ a[x][2] ^ a[x][3] ^ a[x][4] for x in range(5)]
            d = [c[(x - 1) % 5] ^ _rot(c[(x + 1) % 5], 1) for x in range(5)]
            a = [[a[x][y] ^ d[x] for y in range(5)] for x in range(5)]
            b = [[0] * 5 for _ in range(5)]
            for x in range(5):
                for y in range(5):
                    b[y][(2 * x + 3 * y) % 5] = _rot(a[x][y], rot[x][y])
            a = [[b[x][y] ^ ((~b[(x + 1) % 5][y]) & b[(x + 2) % 5][y]) for y in range(5)] for x in range(5)]
            a[0][0] ^= rc[r]
    out = b"".join(a[i % 5][i // 5].to_bytes(8, "little") for i in range(4))
    return "0x" + out.hex()


def _flag(text):
    if text is None or text == "":
        return False
    low = text.lower()
    if any(p in low for p in ("no anomaly", "no significant", "未发现显著异常")):
        return False
    return any(p in low for p in ("anomal", "abnormal", "irregular", "异常", "显著"))


def _count(text):
    if text is None or text == "":
        return 0
    try:
        v = json.loads(text)
    except ValueError:
        return 0
    return len(v) if isinstance(v, (list, dict, str)) else 0


@pytest.fixture(scope="module")
def archive_rows(spark, data_root):
    return tables.briefing_archive(spark, f"{data_root}/sf0.01").collect()


def test_digests_match_scalar_keccak(spark, data_root, archive_rows):
    got = {(r.day, r.chain, r.created_at): r.summary_hash
           for r in on_tables.briefing_digests(spark, f"{data_root}/sf0.01").collect()}
    want = {(r.day, r.chain, r.created_at): _scalar_keccak256((r.summary_text or "").encode())
            for r in archive_rows}
    assert all(got[k] == v for k, v in want.items())
    assert len(got) == len(archive_rows)


def test_records_match_python(spark, data_root, archive_rows):
    got = _sorted(map(tuple, on_tables.attestation_records(spark, f"{data_root}/sf0.01").drop("summaryHash").collect()))
    want = _sorted((str(r.day), r.chain or "ethereum", _flag(r.summary_text), _count(r.source_rows_json),
                   r.model, "", r.created_at) for r in archive_rows)
    assert got == want
    counts = _sorted((r.day, r.chain, r.created_at, r.evidence_rows)
                     for r in on_tables.snapshot_row_counts(spark, f"{data_root}/sf0.01").collect())
    assert counts == _sorted((r.day, r.chain, r.created_at, _count(r.source_rows_json)) for r in archive_rows)


def test_storage_keys_match_python(spark, data_root, archive_rows):
    got = {(r.day, r.chain): (r.key_text, r.storage_key)
           for r in on_tables.registry_storage_keys(spark, f"{data_root}/sf0.01").collect()}
    keys = {(str(r.day), r.chain or "ethereum") for r in archive_rows}
    assert set(got) == keys
    for day, chain in sorted(keys):
        text = f"{day}|{chain}"
        assert got[(day, chain)] == (text, _scalar_keccak256(text.encode()))


@pytest.fixture(scope="module")
def resolved(spark, data_root):
    return on_tables.briefings_resolved(spark, f"{data_root}/sf0.01").collect()


def test_outbox_and_mismatch_match_python(spark, data_root, resolved):
    root = f"{data_root}/sf0.01"
    outbox = sorted(map(tuple, on_tables.notification_outbox(spark, root).collect()))
    assert outbox == sorted((r.day, r.chain, r.summary_text[:3900], r.fallback) for r in resolved if not r.fallback)
    mismatch = sorted(map(tuple, on_tables.route_flag_mismatch(spark, root).collect()))
    want = sorted((r.day, r.chain, r.route, _flag(r.summary_text), r.fallback, r.model) for r in resolved
                  if (r.route == "anomaly") != _flag(r.summary_text))
    assert mismatch == want


def test_response_choice_matches_python(spark, data_root, resolved):
    root = f"{data_root}/sf0.01"
    best = {}
    for r in tables.model_responses(spark, root).collect():
        text = (r.text or "").strip()
        if not text:
            continue
        key = (r.day, r.chain)
        rank = (r.received_at, r.response_id)
        if key not in best or rank > best[key][0]:
            best[key] = (rank, text, r.model)
    for b in resolved:
        pick = best.get((b.day, b.chain))
        if pick is None:
            assert b.fallback and b.model == "template"
            assert b.reason == ("model_failed" if b.route == "anomaly" else "no_anomaly_fallback")
        else:
            assert (b.fallback, b.summary_text, b.model) == (False, pick[1], pick[2])
            assert b.reason == ("" if b.route == "anomaly" else "no_anomaly")


def test_payloads_carry_their_rows(spark, data_root, resolved):
    root = f"{data_root}/sf0.01"
    routes = {(b.day, b.chain): b for b in resolved}
    for p in on_tables.model_payloads(spark, root).collect():
        body = json.loads(p.payload)
        b = routes[(p.day, p.chain)]
        assert body["date"] == str(p.day) and body["chain"] == p.chain and p.route == b.route
        if p.route == "anomaly":
            snapshot = json.loads(b.source_rows_json)
            assert body["evidence"] == snapshot[:100]
            assert 1 <= len(body["anomaly_bridges"]) <= 12
        else:
            assert body["contrast"] == json.loads(b.source_rows_json)


def test_store_upsert_and_service_status(spark, data_root, resolved):
    root = f"{data_root}/sf0.01"
    latest = {}
    for r in tables.briefing_archive(spark, root).collect():
        key = (r.day, r.chain or "ethereum")
        if key not in latest or r.created_at > latest[key].created_at:
            latest[key] = r
    store = {(r.day, r.chain): r for r in on_tables.briefings_upsert(spark, root).collect()}
    keys = set(latest) | {(b.day, b.chain) for b in resolved}
    assert set(store) == keys
    updated = {(b.day, b.chain): b for b in resolved}
    for key, row in store.items():
        if key in updated:
            b = updated[key]
            assert (row.model, row.summary_text, row.source_rows_json, row.fallback) == (
                b.model, b.summary_text, b.source_rows_json, b.fallback)
        else:
            old = latest[key]
            assert (row.summary_text, row.created_at, row.fallback) == (old.summary_text, old.created_at, None)
    requests = {r.request_id: r for r in on_tables.briefing_requests_resolved(spark, root).collect()}
    status = on_tables.daily_briefing_job(spark, root).collect()
    assert len(status) == len(requests)
    for s in status:
        req = requests[s.request_id]
        assert s.ok == (req.status == "ok") and s.chain == req.chain
        if s.ok:
            b = updated[(req.day, req.chain)]
            assert (s.fallback, s.reason, s.rows, s.model) == (b.fallback, b.reason, b.rows, b.model)
        else:
            assert s.day is None and s.fallback is None and s.model is None


def test_audit_matches_python(spark, data_root):
    root = f"{data_root}/sf0.01"
    records = on_tables.attestation_records(spark, root).collect()
    latest = {}
    for r in records:
        key = (r.day, r.chain)
        if key not in latest or r.created_at > latest[key].created_at:
            latest[key] = r
    state = {(r.day, r.chain): r.summaryHash for r in on_tables.registry_state(spark, root).collect()}
    want = {}
    for key in set(latest) | set(state):
        local = latest[key].summaryHash if key in latest else None
        remote = state.get(key)
        status = ("unknown" if local is None else "unpublished" if remote is None
                  else "matching" if local.lower() == remote.lower() else "changed")
        want[key] = (status, local, remote)
    got = {(r.day, r.chain): (r.status, r.local_hash, r.chain_hash)
           for r in on_tables.attestation_audit(spark, root).collect()}
    assert got == want
    assert {s for s, _, _ in got.values()} <= {"matching", "changed", "unpublished", "unknown"}


def test_snapshot_cut_keeps_row_count(spark, data_root, monkeypatch):
    root = f"{data_root}/sf0.01"
    full = {(r.day, r.chain): r for r in on_tables.briefing_inputs(spark, root).collect()}
    monkeypatch.setattr(briefings, "SNAPSHOT_CHARS", 50)
    cut = on_tables.briefing_inputs(spark, root).collect()
    for r in cut:
        whole = full[(r.day, r.chain)]
        assert r.snapshot_json == whole.snapshot_json[:50] and r.snapshot_rows == whole.snapshot_rows
        if len(whole.snapshot_json) > 50:
            with pytest.raises(ValueError):
                json.loads(r.snapshot_json)
