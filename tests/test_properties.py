"""Laws that hold for any input: checked on real tables and on generated rows."""

import datetime as dt
import decimal
import random

from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from bridgeflow.plans import on_tables
from bridgeflow.schemas import FLOWS_DAILY
from bridgeflow.sources import stores

UTC = dt.timezone.utc


def _word(n):
    return f"{n:064x}"


def _encode(texts, digest, flag, rows):
    tails, offsets, offset = [], [], 7 * 32
    for t in texts:
        b = t.encode()
        offsets.append(offset)
        padded = b + b"\0" * (-len(b) % 32)
        tails.append(_word(len(b)) + padded.hex())
        offset += 32 + len(padded)
    head = [_word(offsets[0]), _word(offsets[1]), digest, _word(int(flag)), _word(rows),
            _word(offsets[2]), _word(offsets[3])]
    return "0x" + "".join(head) + "".join(tails)


text = st.text(st.characters(blacklist_categories=("Cs",)), max_size=40)


def test_partition_filter_handles_long_lists(spark, scratch):
    D = decimal.Decimal
    base = dt.date(2026, 1, 1)
    rows = [(base + dt.timedelta(days=d), f"c{c}", "b", "T", D(1), D(0), D(1), 1, 1)
            for d in range(300) for c in range(9)]
    df = spark.createDataFrame(rows, FLOWS_DAILY)
    df.write.partitionBy("chain", "day").parquet(f"{scratch}/s")
    stored = spark.read.schema(df.schema).parquet(f"{scratch}/s")
    rng = random.Random(3)
    for size in (1500, 2500):
        pick = rng.sample([(r.chain, r.day) for r in df.select("chain", "day").collect()], size)
        values = spark.createDataFrame(pick, "chain string, day date")
        got = stores.only_partitions(stored, values, ["chain", "day"]).select("chain", "day").collect()
        assert sorted((r.chain, r.day) for r in got) == sorted(pick)


# Made-up addresses for generated rows: two book addresses of one bridge, one of another
# (listed under two bridges), and wallets.
_BOOK = ["0x" + "a1" * 20, "0x" + "a2" * 20, "0x" + "b1" * 20]
_WALLETS = ["0x" + "c%d" % i * 20 for i in range(1, 4)]
_TOKENS = ["0x" + "d1" * 20, "0x" + "d2" * 20, "0x" + "d3" * 20]
_VALUES = st.one_of(st.integers(0, 10**30).map(str), st.sampled_from(["", " 7", "-5", "1e3", "0x10", "9" * 78]),
                    st.none())


def _case(s: str, upper: bool) -> str:
    return "0x" + s[2:].upper() if upper else s


@settings(max_examples=3, deadline=None, phases=[Phase.explicit, Phase.reuse, Phase.generate])
@given(st.lists(st.tuples(st.sampled_from(_BOOK + _WALLETS + [None]), st.sampled_from(_BOOK + _WALLETS),
                          st.sampled_from(_TOKENS), _VALUES, st.integers(0, 3 * 86400 - 1), st.booleans(),
                          st.booleans()), min_size=1, max_size=60))
def test_flows_equal_the_statement_on_generated_rows(spark, tmp_path_factory, rows):
    from bridgeflow.operators.sql import statement
    from bridgeflow.plans import on_tables
    from support import assert_same_rows, duck_rows, spark_rows

    root = str(tmp_path_factory.mktemp("generated"))
    # Write UTC-adjusted microsecond timestamps, the type of the real tables (Spark's
    # default INT96 would be read by DuckDB as zone-less local times).
    before = spark.conf.get("spark.sql.parquet.outputTimestampType")
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    try:
        _write_generated(spark, root, rows)
    finally:
        spark.conf.set("spark.sql.parquet.outputTimestampType", before)
    con = duckdb_views(root)
    cols, want = duck_rows(con, statement("daily_flows"))
    got = on_tables.daily_flows(spark, root)
    assert got.columns == cols
    assert_same_rows(spark_rows(got), want, exact_decimals=True)


def _write_generated(spark, root, rows):
    from bridgeflow.schemas import BRIDGE_ADDRESS_BOOK, TOKEN_CATALOG, TOKEN_TRANSFERS

    t0 = dt.datetime(2026, 3, 1, tzinfo=UTC)
    data = []
    for i, (src, dst, tok, value, sec, upper, repeat) in enumerate(rows):
        ts = t0 + dt.timedelta(seconds=sec)
        row = (f"0x{i:064x}", i, i, ts, "ethereum", _case(tok, upper), src and _case(src, not upper),
               _case(dst, upper), value, ts)
        data.append(row)
        if repeat:
            data.append(row)
    spark.createDataFrame(data, TOKEN_TRANSFERS).write.parquet(f"{root}/token_transfers.parquet")
    catalog = [(_TOKENS[0], "ethereum", "USDC", "USD Coin", "6", None, None),
               (_TOKENS[1].upper().replace("0X", "0x"), "ethereum", "dai", "Dai", "18", None, None),
               (_TOKENS[1], "ethereum", "DAI", "Dai again", "18", None, None),
               (_TOKENS[2], "ethereum", "WETH", "Wrapped", "18", None, None)]
    spark.createDataFrame(catalog, TOKEN_CATALOG).write.parquet(f"{root}/token_catalog.parquet")
    book = [("ethereum", "alpha", _BOOK[0], "seed", t0), ("Ethereum", "ALPHA", _BOOK[1].upper().replace("0X", "0x"),
                                                          None, t0),
            ("ethereum", "beta", _BOOK[2], None, t0), ("ethereum", "gamma", _BOOK[2], "shared", t0)]
    spark.createDataFrame(book, BRIDGE_ADDRESS_BOOK).write.parquet(f"{root}/bridge_address_book.parquet")


def duckdb_views(root):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("token_transfers", "token_catalog", "bridge_address_book"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con
