import datetime as dt
import os

from pyspark.sql import functions as F

from bridgeflow.operators import flows, prices, quality
from bridgeflow.schemas import HOURLY_PRICES, TOKEN_TRANSFERS
from bridgeflow.sources import tables
from bridgeflow.streaming import bursts as burst_stream
from bridgeflow.streaming import flows as flow_stream

UTC = dt.timezone.utc


def test_stream_restart_equals_batch(spark, data_root, scratch):
    root = f"{data_root}/sf0.001"
    t, c, b = tables.transfers(spark, root), tables.catalog(spark, root), tables.address_book(spark, root)
    cut = dt.datetime(2026, 4, 15, tzinfo=UTC)
    landing, store, ckpt = f"{scratch}/landing", f"{scratch}/store", f"{scratch}/ckpt"
    # Arrival order: rows ingested before the cut arrive first, the rest (with copies) later.
    t.where(F.col("ingested_at") < F.lit(cut)).coalesce(1).write.parquet(f"{landing}/a")
    flow_stream.run_flow_stream(spark, f"{landing}/*", c, b, store, ckpt)
    t.where(F.col("ingested_at") >= F.lit(cut)).coalesce(1).write.parquet(f"{landing}/b")
    t.limit(50).coalesce(1).write.parquet(f"{landing}/c")  # copies of earlier rows arriving again
    flow_stream.run_flow_stream(spark, f"{landing}/*", c, b, store, ckpt)
    got = sorted(map(tuple, flow_stream.stored_flows(spark, store).collect()))
    want = sorted(map(tuple, flows.daily_flows_from_tables(t, c, b).collect()))
    assert got == want
    dedup = sorted(map(tuple, quality.transfer_dedup(t).collect()))
    assert sorted(map(tuple, flow_stream.ingested_transfers(spark, store).collect())) == dedup


def _ts(s):
    return dt.datetime.fromisoformat(s).replace(tzinfo=UTC)


def test_asof_prices_match_brute_force(spark):
    tok = "0x" + "ab" * 20
    price_rows = [("ethereum", tok.upper().replace("0X", "0x"), _ts("2026-03-01 00:00:00"), 1.0, "a"),
                  ("ethereum", tok, _ts("2026-03-01 01:00:00"), None, "a"),
                  ("ethereum", tok, _ts("2026-03-01 03:00:00"), 3.0, "a"),
                  ("ethereum", tok, _ts("2026-03-01 03:00:00"), 5.0, "b")]
    price_df = spark.createDataFrame(price_rows, HOURLY_PRICES)
    times = ["2026-02-28 23:59:59", "2026-03-01 00:00:00", "2026-03-01 02:59:59", "2026-03-01 03:00:00",
             "2026-03-05 10:00:00"]
    rows = [(f"0x{i:02x}", i, i, _ts(ts), "ethereum", tok, "0x01", "0x02", "1", _ts(ts)) for i, ts in enumerate(times)]
    rows.append(("0x99", 0, 0, _ts("2026-03-01 05:00:00"), "base", tok, "0x01", "0x02", "1", _ts("2026-03-01 05:00:00")))
    got = {r.transaction_hash: (r.price_hour, r.price_usd) for r in
           prices.asof_prices(spark.createDataFrame(rows, TOKEN_TRANSFERS), price_df).collect()}
    assert set(got) == {f"0x{i:02x}" for i in range(5)}
    h0, h3 = dt.datetime(2026, 3, 1, 0), dt.datetime(2026, 3, 1, 3)
    assert got["0x00"] == (None, None)
    assert got["0x01"] == (h0, 1.0) and got["0x02"] == (h0, 1.0)
    assert got["0x03"] == (h3, 4.0) and got["0x04"] == (h3, 4.0)


def test_approx_wallets_within_bounds(spark, data_root):
    root = f"{data_root}/sf0.01"
    legs = flows.bridge_legs(tables.transfers(spark, root), tables.catalog(spark, root), tables.address_book(spark, root))
    exact = flows.daily_flows(legs).select(*flows.FLOW_KEYS, "unique_wallets")
    approx = flows.approx_daily_flows(legs)
    pairs = exact.join(approx, flows.FLOW_KEYS).collect()
    errs = [abs(r.unique_wallets_approx - r.unique_wallets) for r in pairs]
    assert all(e <= 0.15 * r.unique_wallets + 1 for e, r in zip(errs, pairs))
    assert sum(e <= 0.05 * r.unique_wallets + 1 for e, r in zip(errs, pairs)) >= 0.95 * len(pairs)


def _batches(checkpoint: str) -> int:
    return sum(name.isdigit() for name in os.listdir(f"{checkpoint}/commits"))


def test_waiting_transfer_files_are_one_batch(spark, data_root, scratch):
    root = f"{data_root}/sf0.001"
    t, c, b = tables.transfers(spark, root), tables.catalog(spark, root), tables.address_book(spark, root)
    t.repartition(3).write.parquet(f"{scratch}/landing")
    found = []
    for name, options in (("whole", {}), ("single", {"files_per_batch": 1})):
        flow_stream.run_flow_stream(spark, f"{scratch}/landing", c, b, f"{scratch}/{name}", f"{scratch}/{name}-checkpoint",
                                    restate=False, **options)
        found.append(sorted(map(tuple, flow_stream.ingested_transfers(spark, f"{scratch}/{name}").collect())))
    assert (_batches(f"{scratch}/whole-checkpoint"), _batches(f"{scratch}/single-checkpoint")) == (1, 3)
    assert found[0] == found[1] == sorted(map(tuple, quality.transfer_dedup(t).collect()))


def test_waiting_deposit_files_are_one_batch(spark, data_root, scratch):
    root = f"{data_root}/sf0.001"
    c, b = tables.catalog(spark, root), tables.address_book(spark, root)
    tables.transfers(spark, root).repartition(3).write.parquet(f"{scratch}/transfers")
    burst_stream.run_burst_stream(spark, f"{scratch}/transfers", c, b, f"{scratch}/bursts", f"{scratch}/bursts-checkpoint")
    assert _batches(f"{scratch}/bursts-checkpoint") == 1
