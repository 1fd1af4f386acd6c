import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from bridgeflow.operators import flows
from bridgeflow.operators.sql import statement
from bridgeflow.plans import on_tables
from bridgeflow.schemas import BRIDGE_ADDRESS_BOOK, TOKEN_CATALOG, TOKEN_TRANSFERS
from support import assert_same_rows, duck_over, duck_rows, spark_rows

D = decimal.Decimal
UTC = dt.timezone.utc


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_daily_flows_match_set_query(spark, data_root, scale):
    root = f"{data_root}/{scale}"
    got = on_tables.daily_flows(spark, root)
    cols, want = duck_rows(duck_over(root), statement("daily_flows"))
    assert got.columns == cols
    assert_same_rows(spark_rows(got), want, exact_decimals=True)


def _ts(s):
    return dt.datetime.fromisoformat(s).replace(tzinfo=UTC)


def _small_tables(spark):
    # Made-up addresses and tokens for the test: A1, A2 are bridge alpha, B1 is beta.
    a1, a2, b1 = "0x" + "a1" * 20, "0x" + "a2" * 20, "0x" + "b1" * 20
    w1, w2 = "0x" + "11" * 20, "0x" + "22" * 20
    usdc, usde, weth, dai = "0x" + "c0" * 20, "0x" + "e0" * 20, "0x" + "ee" * 20, "0x" + "da" * 20
    book = spark.createDataFrame([
        ("ethereum", "alpha", a1, "seed", _ts("2025-01-01 00:00:00")),
        ("Ethereum", "ALPHA", a2.upper().replace("0X", "0x"), None, _ts("2025-01-02 00:00:00")),
        ("ethereum", "beta", b1, "pool", _ts("2025-01-01 00:00:00")),
        ("ethereum", "beta", b1, "again", _ts("2025-02-01 00:00:00")),
    ], BRIDGE_ADDRESS_BOOK)
    catalog = spark.createDataFrame([
        (usdc.upper().replace("0X", "0x"), "ethereum", "USDC", "USD Coin", "6", None, None),
        (usde, "ethereum", "USDe", "USDe", "18", None, None),
        (weth, "ethereum", "WETH", "Wrapped Ether", "18", None, None),
        (dai, "ethereum", "DAI", "Dai", None, None, None),
    ], TOKEN_CATALOG)
    rows = [
        ("2025-08-28 14:59:59", usdc, w1, a1, "7000000"),
        ("2025-08-28 15:00:00", usdc, w1, a1, "100000000"),
        ("2025-08-29 01:00:00", usdc, a1, w1, "30000000"),
        ("2025-08-29 02:00:00", usdc, a1, a2, "10000000"),
        ("2025-08-29 03:00:00", usdc, a2, b1, "5000000"),
        ("2025-08-29 04:00:00", usdc, b1, b1, "2000000"),
        ("2025-08-29 05:00:00", usde, w2, b1, "1500000000000000000"),
        ("2025-08-29 06:00:00", weth, w2, b1, "1000000000000000000"),
        ("2025-08-29 07:00:00", usdc, w1, w2, "4000000"),
        ("2025-08-29 08:00:00", dai, w2, a1, "1000"),
        ("2025-08-29 09:00:00", usdc, None, b1, "1000000"),
        ("2025-08-29 15:00:00", usdc, w1, a1, "9000000"),
    ]
    data = []
    for i, (ts, tok, src, dst, val) in enumerate(rows):
        src = src.upper().replace("0X", "0x") if src else None
        data.append((f"0x{i:064x}", i, 100 + i, _ts(ts), "ethereum", tok, src, dst, val, _ts(ts)))
    data.append(data[1])  # an exported copy of a row counts once
    transfers = spark.createDataFrame(data, TOKEN_TRANSFERS)
    return transfers, catalog, book


def test_flow_edge_cases(spark):
    transfers, catalog, book = _small_tables(spark)
    got = flows.daily_flows_from_tables(transfers, catalog, book).orderBy(
        "day", "bridge", "token_symbol").collect()
    table = [(str(r.day), r.bridge, r.token_symbol,
              None if r.in_amount_usd is None else D(r.in_amount_usd).normalize(),
              D(r.out_amount_usd).normalize(),
              None if r.net_amount_usd is None else D(r.net_amount_usd).normalize(),
              r.tx_count, r.unique_wallets) for r in got]
    assert table == [
        ("2025-08-28", "alpha", "USDC", D(7), D(0), D(7), 1, 1),
        ("2025-08-29", "alpha", "DAI", None, D(0), None, 1, 1),
        ("2025-08-29", "alpha", "USDC", D(110), D(45), D(65), 5, 4),
        ("2025-08-29", "beta", "USDC", D(8), D(2), D(6), 3, 2),
        ("2025-08-29", "beta", "USDE", D("1.5"), D(0), D("1.5"), 1, 1),
        ("2025-08-30", "alpha", "USDC", D(9), D(0), D(9), 1, 1),
    ]


def test_day_range_equals_union_of_single_days(spark):
    transfers, catalog, book = _small_tables(spark)
    whole = flows.daily_flows_from_tables(transfers, catalog, book)
    parts = None
    for day in ["2025-08-28", "2025-08-29", "2025-08-30"]:
        d = dt.date.fromisoformat(day)
        one = flows.daily_flows_from_tables(transfers, catalog, book, start=d, end=d)
        parts = one if parts is None else parts.unionByName(one)
    assert sorted(map(tuple, whole.collect())) == sorted(map(tuple, parts.collect()))


def test_address_case_and_partitioning_do_not_matter(spark):
    transfers, catalog, book = _small_tables(spark)
    base = sorted(map(tuple, flows.daily_flows_from_tables(transfers, catalog, book).collect()))
    shouted = transfers.withColumn("to_address", F.upper("to_address")).repartition(5)
    other = sorted(map(tuple, flows.daily_flows_from_tables(shouted, catalog, book).collect()))
    assert base == other


def test_amount_parsing(spark):
    from bridgeflow.functions.amounts import token_amount
    df = spark.createDataFrame([
        ("1500000", "6"), ("15", "19"), ("25", "19"), (" 42", "6"), ("-5", "0"), ("1e21", "0"),
        ("", "6"), (None, "6"), ("12", None), ("1" + "0" * 77, "18"), ("999999999999999", "0"),
        ("1000000000000000", "0"), ("0x1bc16d674ec80000", "18"), ("12\n", "0"),
    ], "value string, decimals string")
    got = [r.a for r in df.select(token_amount(F.col("value"), F.col("decimals")).alias("a")).collect()]
    assert got == [
        D("1.5"), D("2E-18"), D("3E-18"), None, None, None, None, None, None, None,
        D("999999999999999"), None, None, None,
    ]


def test_plan_pushes_filters_and_avoids_nested_loops(spark, data_root):
    root = f"{data_root}/sf0.001"
    from bridgeflow.sources import tables
    df = flows.daily_flows_from_tables(
        tables.transfers(spark, root), tables.catalog(spark, root), tables.address_book(spark, root),
        start=dt.date(2026, 3, 1), end=dt.date(2026, 3, 3))
    df.write.format("noop").mode("overwrite").save()
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", before)
    assert "BroadcastNestedLoopJoin" not in plan
    assert "CartesianProduct" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "SortAggregate" not in plan
    scans = [line for line in plan.splitlines() if "FileScan" in line and "token_transfers" in line]
    assert len(scans) == 1
    pushed = scans[0].split("PushedFilters: [", 1)[1].split("]", 1)[0]
    assert "GreaterThanOrEqual(block_timestamp" in pushed and "LessThan(block_timestamp" in pushed
    read = scans[0].split("ReadSchema: ", 1)[1]
    assert "ingested_at" not in read and "block_number" not in read


def test_net_keeps_the_eighteenth_place_in_any_total(spark):
    from bridgeflow.operators.flows import daily_flows
    legs = spark.range(20_001).select(
        F.lit("2026-04-01").cast("date").alias("day"), F.lit("base").alias("chain"), F.lit("b").alias("bridge"),
        F.lit("USDC").alias("token_symbol"), (F.col("id") > 0).alias("to_is_bridge"), (F.col("id") == 0).alias("from_is_bridge"),
        F.lit(D("999999999999999.000000000000000001")).cast("decimal(38,18)").alias("amount"), F.lit("0x1").alias("counterparty"))
    got = daily_flows(legs).first()
    assert got.net_amount_usd == D("19998999999999980001.000000000000019999")
