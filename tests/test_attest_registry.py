import datetime as dt
import hashlib
import json

from pyspark.sql import functions as F

from bridgeflow.functions.keccak import keccak256_many
from bridgeflow.operators import attest, registry
from bridgeflow.schemas import BRIEFING_ARCHIVE, REGISTRY_LOGS

UTC = dt.timezone.utc


def test_keccak_vectors():
    msgs = [b"", b"abc", b"a" * 135, b"a" * 136, "net≈1".encode(),
            b"BriefingPublished(string,string,bytes32,bool,uint256,string,string)", b"2026-03-01|ethereum"]
    assert keccak256_many(msgs) == [
        "c5d2460186f7233c927e7db2dcc703c0e500b653ca82273b7bfad8045d85a470",
        "4e03657aea45a94fc7d47ba826c8d667c0d1e6e33a64a036ec44f58fa12d6c45",
        "34367dc248bbd832f4e3e69dfaac2f92638bd0bbd18f2912ba4ef454919cf446",
        "a6c4d403279fe3e0af03729caada8374b5ca54d8065329a3ebcaeb4b60aa386e",
        "d70f21658613b0b5ca8198796d0716c6dc1db1a5adc9180986a5253bd3cbc90a",
        registry.PUBLICATION_TOPIC[2:],
        "9428a526bda171b1e2b3d95e3edac79bbb29354f0c1826b880e15b7065387878",
    ]


def test_sponge_agrees_with_sha3_under_sha3_padding():
    import random
    rng = random.Random(1)
    msgs = [bytes(rng.randrange(256) for _ in range(rng.randrange(0, 600))) for _ in range(100)]
    assert keccak256_many(msgs, pad=0x06) == [hashlib.sha3_256(m).hexdigest() for m in msgs]


def test_records_and_publication_order(spark):
    rows = [(dt.date(2026, 3, 2), None, "m", "abc", "[1]", dt.datetime(2026, 3, 3, 9, tzinfo=UTC)),
            (dt.date(2026, 3, 1), "base", "m", None, None, dt.datetime(2026, 3, 2, 9, tzinfo=UTC)),
            (dt.date(2026, 3, 1), "bsc", "m", "x", "[1,2]", dt.datetime(2026, 3, 2, 8, tzinfo=UTC))]
    archive = spark.createDataFrame(rows, BRIEFING_ARCHIVE)
    got = attest.publication_order(attest.attestation_records(archive)).orderBy("seq").collect()
    assert [(r.seq, r.day, r.chain, r.evidenceRows, r.uri) for r in got] == [
        (1, "2026-03-01", "bsc", 2, ""), (2, "2026-03-01", "base", 0, ""), (3, "2026-03-02", "ethereum", 1, "")]
    assert got[1].summaryHash == "0xc5d2460186f7233c927e7db2dcc703c0e500b653ca82273b7bfad8045d85a470"
    keys = attest.registry_storage_keys(attest.attestation_records(archive)).collect()
    assert {r.key_text for r in keys} == {"2026-03-01|base", "2026-03-01|bsc", "2026-03-02|ethereum"}


def _word(n: int) -> str:
    return f"{n:064x}"


def encode_publication(day, chain, digest, flag, rows, model, uri) -> str:
    """Standard contract encoding of the seven event fields (four strings are dynamic)."""
    texts = [day, chain, model, uri]
    tails, offset = [], 7 * 32
    offsets = []
    for t in texts:
        b = t.encode()
        offsets.append(offset)
        padded = b + b"\0" * (-len(b) % 32)
        tails.append(_word(len(b)) + padded.hex())
        offset += 32 + len(padded)
    head = [_word(offsets[0]), _word(offsets[1]), digest[2:], _word(1 if flag else 0), _word(rows),
            _word(offsets[2]), _word(offsets[3])]
    return "0x" + "".join(head) + "".join(tails)


CONTRACT = "0x7Ac3E19b0C44d2F5a83E6b91D0f2c5E4A9d1B3c8"
OTHER = "0x" + "11" * 20
H1, H2 = "0x" + "ab" * 32, "0x" + "cd" * 32
TOPIC = registry.PUBLICATION_TOPIC.upper().replace("0X", "0x")


def _logs(spark):
    good = encode_publication("2026-03-01", "ethereum", H1, False, 8, "model-a", "")
    again = encode_publication("2026-03-01", "ethereum", H2, True, 2, "模型", "ipfs://x")
    other_day = encode_publication("2026-03-02", "base", H1, False, 1, "m", "")
    huge_rows = good[:2 + 4 * 64] + "f" * 64 + good[2 + 5 * 64:]
    past_end = good[:2 + 64 * 7 + 10]
    ts = dt.datetime(2026, 3, 2, tzinfo=UTC)
    rows = [
        ("0xAA", 10, 0, ts, CONTRACT, [TOPIC], good),
        ("0xbb", 11, 1, ts, CONTRACT, [registry.PUBLICATION_TOPIC, "0x01"], other_day),
        ("0xbb", 11, 2, ts, CONTRACT, [registry.PUBLICATION_TOPIC], again),   # second event of a transaction
        ("0xcc", 12, 0, ts, OTHER, [registry.PUBLICATION_TOPIC], again),      # another contract
        ("0xdd", 13, 0, ts, CONTRACT, [registry.PUBLICATION_TOPIC], huge_rows),
        ("0xee", 14, 0, ts, CONTRACT, [registry.PUBLICATION_TOPIC], past_end),
        ("0xff", 15, 0, ts, CONTRACT, [registry.PUBLICATION_TOPIC], good[:-1]),  # odd-length hex
        ("0x99", 16, 0, ts, CONTRACT, [], good),                                  # no topics
        ("0x98", 17, 0, ts, CONTRACT, ["0x" + "00" * 32], good),                   # unrelated event
    ]
    return spark.createDataFrame(rows, REGISTRY_LOGS)


def test_audit_statuses(spark):
    state = spark.createDataFrame([("d1", "c", "0xAB"), ("d2", "c", "0x01"), ("d4", "c", "0x02")],
                                  "day string, chain string, summaryHash string")
    t = dt.datetime(2026, 1, 1, tzinfo=UTC)
    records = spark.createDataFrame([("d1", "c", "0xab", t), ("d2", "c", "0x99", t), ("d3", "c", "0x03", t),
                                     ("d2", "c", "0x01", t - dt.timedelta(days=1))],
                                    "day string, chain string, summaryHash string, created_at timestamp")
    got = {r.day: r.status for r in registry.attestation_audit(records, state).collect()}
    assert got == {"d1": "matching", "d2": "changed", "d3": "unpublished", "d4": "unknown"}
