import datetime as dt
import decimal
import itertools
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from bridgeflow.operators import anomalies, briefings, flows, quality
from bridgeflow.plans import jobs
from bridgeflow.schemas import BRIDGE_ADDRESS_BOOK, FLOW_KEYS, FLOWS_DAILY, QUARANTINE
from bridgeflow.sources import stores, tables

D = decimal.Decimal
UTC = dt.timezone.utc


def _rows(spark, spec):
    return spark.createDataFrame(
        [(dt.date(2026, 4, d), "ethereum", b, "USDC", D(i), D(0), D(i), n, n) for d, b, i, n in spec], FLOWS_DAILY)


def _read(spark, path):
    return sorted(map(tuple, stores.read_store(spark, path, FLOWS_DAILY).collect()))


def test_upsert_replaces_inserts_and_keeps(spark, scratch):
    path = f"{scratch}/flows"
    stores.upsert(spark, path, _rows(spark, [(1, "a", 1, 1), (2, "a", 2, 2), (2, "b", 3, 3)]), FLOW_KEYS,
                  FLOWS_DAILY, partition_by=["day"], cluster_by=["chain", "bridge", "token_symbol"])
    updates = _rows(spark, [(2, "a", 20, 20), (3, "c", 30, 30)])
    stores.upsert(spark, path, updates, FLOW_KEYS, FLOWS_DAILY, partition_by=["day"])
    once = _read(spark, path)
    assert [(r[0].day, r[2], int(r[4])) for r in once] == [(1, "a", 1), (2, "a", 20), (2, "b", 3), (3, "c", 30)]
    stores.upsert(spark, path, updates, FLOW_KEYS, FLOWS_DAILY, partition_by=["day"])
    assert _read(spark, path) == once


def test_upsert_rejects_repeated_keys(spark, scratch):
    with pytest.raises(ValueError):
        stores.upsert(spark, f"{scratch}/f", _rows(spark, [(1, "a", 1, 1), (1, "a", 2, 2)]), FLOW_KEYS, FLOWS_DAILY)


def test_untouched_partitions_are_not_rewritten(spark, scratch):
    import os
    path = f"{scratch}/flows"
    stores.upsert(spark, path, _rows(spark, [(1, "a", 1, 1), (2, "a", 2, 2)]), FLOW_KEYS, FLOWS_DAILY,
                  partition_by=["day"])
    day1 = f"{path}/day=2026-04-01"
    before = sorted(os.listdir(day1))
    stores.upsert(spark, path, _rows(spark, [(2, "a", 5, 5)]), FLOW_KEYS, FLOWS_DAILY, partition_by=["day"])
    assert sorted(os.listdir(day1)) == before


def test_only_listed_partitions_are_read(spark, scratch):
    rows = [(dt.date(2026, 4, d) if d else None, d) for d in range(10)]
    spark.createDataFrame(rows, "day date, n int").write.partitionBy("day").parquet(scratch + "/t")
    stored = spark.read.schema("n int, day date").parquet(scratch + "/t")
    for wanted in ([3, 5], [0, 7], [0], []):
        listed = spark.createDataFrame([r[:1] for r in rows if r[1] in wanted], "day date")
        got = stores.only_partitions(stored, listed, ["day"])
        assert sorted(r.n for r in got.collect()) == wanted
    plan = stores.only_partitions(stored, spark.createDataFrame([rows[3][:1]], "day date"), ["day"])
    assert "PartitionFilters: [isnotnull(day" in plan._jdf.queryExecution().toString()


def test_address_book_merge_is_insert_only(spark, scratch):
    t0 = dt.datetime(2025, 1, 1, tzinfo=UTC)
    rows = spark.createDataFrame([
        ("Ethereum", "Alpha", "0xAA", "seed", t0), ("ethereum", "alpha", "0xaa", "later", t0 + dt.timedelta(days=1)),
        ("ethereum", "alpha", "0xaa ", None, t0), ("base", "beta", "0xbb", None, None),
    ], BRIDGE_ADDRESS_BOOK)
    stored = jobs.merge_book_store(spark, scratch, rows)
    got = sorted((r.chain, r.bridge, r.bridge_address, r.notes) for r in stored.collect())
    assert got == [("base", "beta", "0xbb", None), ("ethereum", "alpha", "0xaa", "seed"),
                   ("ethereum", "alpha", "0xaa ", None)]
    again = jobs.merge_book_store(spark, scratch, rows.withColumn("notes", F.lit("changed")))
    assert sorted((r.chain, r.bridge, r.bridge_address, r.notes) for r in again.collect()) == got


def test_flow_job_rerun_and_resume(spark, data_root, scratch):
    root = f"{data_root}/sf0.001"
    t, c, b = tables.transfers(spark, root), tables.catalog(spark, root), tables.address_book(spark, root)
    start, end = dt.date(2026, 3, 1), dt.date(2026, 3, 12)
    whole = sorted(map(tuple, flows.daily_flows_from_tables(t, c, b, start=start, end=end).collect()))
    one = jobs.daily_flow_etl(spark, t, c, b, f"{scratch}/one", start, end)
    assert sorted(map(tuple, one.collect())) == whole
    jobs.daily_flow_etl(spark, t, c, b, f"{scratch}/one", dt.date(2026, 3, 5), dt.date(2026, 3, 5))
    assert sorted(map(tuple, stores.read_store(spark, f"{scratch}/one/flows_daily", FLOWS_DAILY).collect())) == whole
    # A run stopped after its first chunk, then resumed with the same run id.
    jobs.daily_flow_etl(spark, t, c, b, f"{scratch}/two", start, dt.date(2026, 3, 4), chunk_days=4, run_id="r1")
    resumed = jobs.daily_flow_etl(spark, t, c, b, f"{scratch}/two", start, end, chunk_days=4, run_id="r1")
    assert sorted(map(tuple, resumed.collect())) == whole
    twin = stores.read_store(spark, f"{scratch}/two/flows_data", FLOWS_DAILY)
    assert sorted(map(tuple, twin.collect())) == whole


def test_attestation_job_publishes_nothing_without_briefings(spark, data_root, scratch):
    import os
    archive = tables.briefing_archive(spark, f"{data_root}/sf0.001")
    none = jobs.attestation_job(spark, archive, outbox=f"{scratch}/out", day="2031-01-01")
    assert none.count() == 0 and not os.path.exists(f"{scratch}/out")
    dry = jobs.attestation_job(spark, archive, outbox=f"{scratch}/out", day="2026-03-05", dry_run=True)
    assert dry.count() > 0 and not os.path.exists(f"{scratch}/out")
    done = jobs.attestation_job(spark, archive, outbox=f"{scratch}/out", start="2026-03-05", end="2026-03-06")
    seqs = sorted(r.seq for r in done.collect())
    assert seqs == list(range(1, len(seqs) + 1))


@pytest.mark.parametrize("partition_by", [None, ["day"]])
def test_a_failed_write_keeps_the_stored_rows(spark, scratch, monkeypatch, partition_by):
    path, write = f"{scratch}/flows", stores._write
    stores.upsert(spark, path, _rows(spark, [(1, "a", 1, 1), (2, "a", 2, 2)]), FLOW_KEYS, FLOWS_DAILY, partition_by)
    before = _read(spark, path)
    broken = F.when(F.col("bridge") == "b", F.raise_error(F.lit("disk full"))).isNull()
    monkeypatch.setattr(stores, "_write", lambda df, *a: write(df.where(broken), *a))
    updates = _rows(spark, [(1, "a", 9, 9), (2, "b", 3, 3)])
    with pytest.raises(Exception, match="disk full"):
        stores.upsert(spark, path, updates, FLOW_KEYS, FLOWS_DAILY, partition_by)
    assert _read(spark, path) == before
    monkeypatch.undo()
    stores.upsert(spark, path, updates, FLOW_KEYS, FLOWS_DAILY, partition_by)
    assert len(_read(spark, path)) == 3


def test_half_a_range_publishes_yesterday_only(spark, data_root):
    archive = tables.briefing_archive(spark, f"{data_root}/sf0.001")
    now = dt.datetime(2026, 5, 11, 3, tzinfo=UTC)
    half = jobs.attestation_job(spark, archive, start="2026-04-01", dry_run=True, now=now)
    want = jobs.attestation_job(spark, archive, day="2026-05-10", dry_run=True)
    assert sorted(half.collect()) == sorted(want.collect()) != []


def _files(path) -> dict:
    """Data files by day folder."""
    return {d.name: sorted(f.name for f in d.iterdir()) for d in Path(path).iterdir() if d.is_dir()}


def test_briefing_run_reads_and_writes_only_its_days(spark, scratch, data_root):
    root, store = f"{data_root}/sf0.01", f"{scratch}/store"
    everything = flows.daily_flows_from_tables(
        tables.transfers(spark, root), tables.catalog(spark, root), tables.address_book(spark, root))
    jobs.upsert_flows(spark, f"{store}/flows_daily", everything)
    stored = stores.read_store(spark, f"{store}/flows_daily", FLOWS_DAILY)
    request = "request_id long, received_at timestamp, day string, chain string, source string"

    def run(day):
        asked = spark.createDataFrame([(1, dt.datetime(2026, 6, 1), day, "base", "manual")], request)
        needed = briefings.flows_for_targets(stored, briefings.briefing_targets(briefings.resolve_requests(asked)))
        first = dt.date.fromisoformat(day) - dt.timedelta(days=30)
        plan = needed._jdf.queryExecution().executedPlan().toString()
        filters = plan[plan.index("PartitionFilters"):].splitlines()[0]
        assert f">= {first}" in filters and f"<= {day}" in filters
        return jobs.daily_briefing_job(spark, asked, stored, tables.model_responses(spark, root),
                                       tables.briefing_archive(spark, root), store).collect()

    assert [r.ok for r in run("2026-05-10")] == [True]
    before = {t: _files(f"{store}/{t}") for t in ("briefings", "outbox")}
    assert [r.ok for r in run("2026-05-11")] == [True]
    for table, days in before.items():
        after = _files(f"{store}/{table}")
        assert all(after[d] == files for d, files in days.items() if d != "day=2026-05-11")


def test_briefings_of_one_day_equal_those_of_all(spark, data_root):
    root = f"{data_root}/sf0.01"
    everything = flows.daily_flows_from_tables(
        tables.transfers(spark, root), tables.catalog(spark, root), tables.address_book(spark, root)).cache()
    targets = everything.where("day = '2026-05-10'").select("day", "chain").distinct()

    def texts(rows):
        context = briefings.briefing_context(rows, anomalies.anomaly_scores(rows), targets)
        return sorted(map(tuple, briefings.resolve_briefings(context).collect()))

    assert texts(everything) == texts(briefings.flows_for_targets(everything, targets))


def test_quarantine_is_kept_by_day(spark, scratch, data_root):
    root = f"{data_root}/odd"
    inputs = [f(spark, root) for f in (tables.transfers, tables.catalog, tables.address_book)]
    for day in ("2026-04-10", "2026-04-11", "2026-04-10"):
        jobs.daily_flow_etl(spark, *inputs, scratch, start=day, end=day)
    kept = stores.read_store(spark, f"{scratch}/transfer_quarantine", QUARANTINE)
    wanted = quality.transfer_quarantine(
        flows.in_day_range(inputs[0], dt.date(2026, 4, 10), dt.date(2026, 4, 11)), inputs[1])
    assert sorted(map(tuple, kept.drop("day").collect())) == sorted(map(tuple, wanted.collect()))
    assert set(_files(f"{scratch}/transfer_quarantine")) == {"day=2026-04-10", "day=2026-04-11"}


def test_listed_partitions_are_filtered_by_literals(spark, scratch):
    rows = [(c, d, n) for n, (c, d) in enumerate(itertools.product(("a", "b", None), (dt.date(2026, 3, 1), dt.date(2026, 3, 2), None)))]
    spark.createDataFrame(rows, "chain string, day date, n int").write.partitionBy("chain", "day").parquet(f"{scratch}/t")
    stored = spark.read.schema("chain string, day date, n int").parquet(f"{scratch}/t")
    for columns, listed in ((["chain", "day"], [rows[0][:2], rows[5][:2], rows[7][:2]]), (["day"], [(rows[1][1],), (None,)]), (["day"], [])):
        found = stores.listed_partitions(stored, listed, columns)
        want = {n for c, d, n in rows if ((c, d) if len(columns) == 2 else (d,)) in listed}
        assert {r.n for r in found.collect()} == want
        assert "Join" not in found._jdf.queryExecution().toString()
