"""Streams over a lake that grows between runs equal the batch models; restarts resume."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows
from tidemark.operators import candles, orderbook, staging, traders
from tidemark.sources.lake import read_lake
from tidemark.sources.tables import folder_dates, upsert, write_table
from tidemark.streaming import jobs


def _deliver_in_two(spark, sf001, name, lake):
    df = read_lake(spark, sf001, name)
    dates = folder_dates(df)
    cut = len(dates) // 2
    yield write_table(df.where(F.col("date").isin(dates[:cut])), lake, ["date"], mode="append")
    yield write_table(df.where(F.col("date").isin(dates[cut:])), lake, ["date"], mode="append")


@pytest.fixture
def lake(scratch):
    return {"src": f"{scratch}/lake", "out": f"{scratch}/out", "ck": f"{scratch}/ck"}


def test_staged_stream_keeps_last_folder_copies(spark, sf001, lake):
    for _ in _deliver_in_two(spark, sf001, "fills", lake["src"]):
        jobs.stream_staged_fills(spark, lake["src"], lake["out"], lake["ck"])
    got = spark.read.parquet(lake["out"]).select(*staging.STAGED_FILL_COLUMNS)
    staged = staging.stage_fills(staging.venue_perp_fills(read_lake(spark, sf001, "fills")))
    last = staged.groupBy("trade_id", "trader").agg(F.max("partition_date").alias("_p"))
    expect = staged.join(last, ["trade_id", "trader"]).where(F.col("partition_date") == F.col("_p")).drop("_p")
    assert_same_rows(got.collect(), expect.select(*staging.STAGED_FILL_COLUMNS).collect())


def test_trader_daily_stream_equals_batch(spark, sf001, lake):
    for _ in _deliver_in_two(spark, sf001, "fills", lake["src"]):
        jobs.stream_trader_daily(spark, lake["src"], lake["out"], lake["ck"])
    got = spark.read.parquet(lake["out"])
    staged = staging.stage_fills(staging.venue_perp_fills(read_lake(spark, sf001, "fills")))
    expect = traders.trader_daily(staged)
    assert_same_rows(got.select(*expect.columns).collect(), expect.collect())


def test_top_of_book_stream_emits_each_row_once(spark, sf001, lake):
    for _ in _deliver_in_two(spark, sf001, "order_books", lake["src"]):
        jobs.stream_top_of_book(spark, lake["src"], lake["out"], lake["ck"])
    jobs.stream_top_of_book(spark, lake["src"], lake["out"], lake["ck"])
    got = spark.read.parquet(lake["out"])
    expect = orderbook.top_of_book(read_lake(spark, sf001, "order_books"))
    assert_same_rows(got.select(*expect.columns).collect(), expect.collect())


def test_minute_bars_take_in_late_candles(spark, sf001, lake):
    raw = read_lake(spark, sf001, "candles")
    # A made-up candle that comes ten days after the newest one, for an old bar.
    late = raw.orderBy("timestamp", "dex", "coin").limit(1).withColumns({
        "high": F.col("high") * 2, "date": F.lit(raw.agg(F.max("date")).first()[0] + dt.timedelta(days=10))})
    late = late.select(*[F.col(f.name).cast(f.dataType) for f in raw.schema.fields])
    for _ in _deliver_in_two(spark, sf001, "candles", lake["src"]):
        jobs.stream_candles_1m(spark, lake["src"], lake["out"], lake["ck"])
    late = spark.createDataFrame(late.collect(), raw.schema)
    write_table(late, lake["src"], ["date"], mode="append")
    jobs.stream_candles_1m(spark, lake["src"], lake["out"], lake["ck"])
    got = spark.read.parquet(lake["out"])
    expect = candles.resample_candles(raw.unionByName(late), 60)
    assert_same_rows(got.select(*expect.columns).collect(), expect.collect())


def test_staged_fills_stream_does_not_depend_on_batches(spark, sf001, lake, scratch):
    fills = read_lake(spark, sf001, "fills")
    day = fills.agg(F.min("date")).first()[0]
    one_day = fills.where(F.col("date") == day)
    # Two files of one day folder hold copies of the same fills.
    for _ in range(2):
        write_table(one_day.coalesce(1), lake["src"], ["date"], mode="append")
    tables = []
    for n in (None, 1):
        out = f"{scratch}/out-{n}"
        jobs.stream_staged_fills(spark, lake["src"], out, f"{scratch}/ck-{n}", files_per_batch=n)
        tables.append(sorted(map(str, spark.read.parquet(out).collect())))
    assert tables[0] == tables[1] and len(tables[0]) > 0


def test_top_of_book_stream_over_the_raw_layout(spark, scratch, lake):
    import glob
    import os
    from decimal import Decimal

    from tidemark.sources.layout import lake_path, read_raw, read_raw_stream

    def place(day, coin, t):
        rows = spark.createDataFrame(
            [(t, Decimal(t), [{"px": "99", "sz": "1", "n": 1}], [{"px": "101", "sz": "1", "n": 1}])],
            "block_time_ms long, block_number decimal(20,0), "
            "bids array<struct<px:string,sz:string,n:bigint>>, asks array<struct<px:string,sz:string,n:bigint>>")
        tmp = f"{scratch}/tmp-{day}-{coin}"
        rows.coalesce(1).write.parquet(tmp)
        folder = f"{lake_path(scratch, 'order_books', 'core')}/date={day}"
        os.makedirs(folder, exist_ok=True)
        os.rename(glob.glob(f"{tmp}/*.parquet")[0], f"{folder}/{coin}.parquet")

    place("2024-01-01", "AAA%2FUSD", 1)
    jobs.stream_top_of_book(spark, read_raw_stream(spark, scratch, "order_books", "core"),
                            lake["out"], lake["ck"])
    place("2024-01-02", "BBB", 2)
    jobs.stream_top_of_book(spark, read_raw_stream(spark, scratch, "order_books", "core"),
                            lake["out"], lake["ck"])
    got = spark.read.parquet(lake["out"])
    expect = orderbook.top_of_book(read_raw(spark, scratch, "order_books", "core"))
    assert_same_rows(got.select(*expect.columns).collect(), expect.collect())
    assert {r.coin for r in got.collect()} == {"AAA%2FUSD", "BBB"}


def test_log_of_batches_stays_short(spark, scratch):
    """Rows of 34 made-up batches are all found again, in few folders, also after a restart."""
    log = jobs.BatchLog(f"{scratch}/ck", ["key"])
    for epoch in range(34):
        if epoch == 17:
            log = jobs.BatchLog(f"{scratch}/ck", ["key"])
        for _ in range(1 + (epoch in (9, 10, 20))):  # some batches are replayed
            found = log.with_earlier(spark.createDataFrame([(epoch % 4, epoch)], "key int, n int"), epoch)
        assert sorted(r.n for r in found.collect()) == list(range(epoch % 4, epoch + 1, 4))
    assert [(first, last) for first, last, _ in log.folders(spark)] == [
        (0, 9), (10, 19), (20, 29), (30, 30), (31, 31), (32, 32), (33, 33)]


def test_rows_with_new_keys_are_not_shuffled(spark, scratch):
    """They are stored in the order in which they came, also if the batch is too large for a broadcast."""
    log, limit = jobs.BatchLog(f"{scratch}/ck", ["key"]), "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        for first, day in ((0, "2024-01-01"), (300, "2024-01-02")):
            batch = spark.range(first, first + 300, 1, 1).select(
                F.xxhash64("id").alias("key"), F.col("id").alias("n"), F.lit(day).cast("date").alias("p"))
            upsert(spark, f"{scratch}/out", log.with_earlier(batch, first), ["key"], "p", last_partition_per_key=True)
            stored = spark.read.parquet(f"{scratch}/out/p={day}").collect()
            assert [r.n for r in stored] == list(range(first, first + 300))
    finally:
        spark.conf.set(limit, before)
