import datetime as dt

from pyspark.sql import functions as F

from bridgeflow.functions.time import day_bounds_utc, local_day
from bridgeflow.operators import flows

UTC = dt.timezone.utc
NY = "America/New_York"


def _ts(s):
    return dt.datetime.fromisoformat(s).replace(tzinfo=UTC)


def test_new_york_day_across_daylight_saving(spark):
    instants = ["2026-03-08 04:59:59", "2026-03-08 05:00:00", "2026-03-09 03:59:59", "2026-03-09 04:00:00"]
    df = spark.createDataFrame([(_ts(s),) for s in instants], "ts timestamp")
    got = [str(r.d) for r in df.select(local_day(F.col("ts"), NY).alias("d")).collect()]
    assert got == ["2026-03-07", "2026-03-08", "2026-03-08", "2026-03-09"]
    lo, hi = day_bounds_utc(dt.date(2026, 3, 8), dt.date(2026, 3, 8), NY)
    assert (hi - lo) == dt.timedelta(hours=23)
    kept = flows.in_day_range(df.withColumnRenamed("ts", "block_timestamp"), dt.date(2026, 3, 8),
                              dt.date(2026, 3, 8), NY).count()
    assert kept == 2


def test_local_day_ignores_the_session_zone(spark):
    df = spark.createDataFrame([(_ts("2026-02-28 15:00:00"),), (_ts("2026-02-28 14:59:59"),)], "ts timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        got = [str(r.d) for r in df.select(local_day(F.col("ts"), "Asia/Tokyo").alias("d")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == ["2026-03-01", "2026-02-28"]


def test_other_zone_keeps_every_leg(spark, data_root):
    from bridgeflow.plans import on_tables
    root = f"{data_root}/sf0.01"
    key = ["chain", "bridge", "token_symbol"]
    tokyo = on_tables.daily_flows(spark, root).groupBy(*key).agg(F.sum("tx_count").alias("n"))
    york = on_tables.daily_flows_other_zone(spark, root).groupBy(*key).agg(F.sum("tx_count").alias("n"))
    assert sorted(map(tuple, tokyo.collect())) == sorted(map(tuple, york.collect()))
