"""Reading the raw lake layout: venue folders, file names as data, missing days."""

from __future__ import annotations

import datetime as dt
import glob
import os
from decimal import Decimal

from pyspark.sql import functions as F

from builders import G1_TRADES, frame
from tidemark.operators import orderbook, staging
from tidemark.sources.lake import scan_day, scan_venues
from tidemark.sources.layout import lake_path, read_raw, read_raw_venues

D = dt.date


def _place(df, folder: str, name: str, scratch: str) -> None:
    """Write ``df`` as one Parquet file called ``name`` inside ``folder``."""
    tmp = f"{scratch}/tmp-{name}-{abs(hash(folder))}"
    df.coalesce(1).write.parquet(tmp)
    os.makedirs(folder, exist_ok=True)
    os.rename(glob.glob(f"{tmp}/*.parquet")[0], f"{folder}/{name}")


def test_paths_follow_the_lake_layout():
    assert lake_path("s3a://b", "fills") == "s3a://b/global/fills/raw"
    assert lake_path("s3a://b", "fills", "core", "adl") == "s3a://b/by_dex/core/fills/perp/adl"
    assert lake_path("s3a://b", "order_books", "core") == "s3a://b/by_dex/core/orderbook/1m/perps"
    assert lake_path("s3a://b", "perp_positions", "kilo") == "s3a://b/by_dex/kilo/snapshots/perp"


def test_order_books_take_coin_and_venue_from_the_path(spark, scratch):
    levels = [{"px": "99.95", "sz": "2", "n": 1}]
    rows = spark.createDataFrame(
        [(1, Decimal(1), levels, [{"px": "100.05", "sz": "1", "n": 1}])],
        "block_time_ms long, block_number decimal(20,0), "
        "bids array<struct<px:string,sz:string,n:bigint>>, asks array<struct<px:string,sz:string,n:bigint>>")
    base = lake_path(scratch, "order_books", "core")
    _place(rows, f"{base}/date=2024-01-01", "AAA%2FUSD.parquet", scratch)
    book = read_raw(spark, scratch, "order_books", "core")
    got = book.first()
    assert (got.file_name, got.dex, got.date) == ("AAA%2FUSD.parquet", "core", D(2024, 1, 1))
    assert orderbook.top_of_book(book).first().coin == "AAA%2FUSD"


def test_snapshots_take_capture_time_from_the_file_name(spark, scratch):
    def pos(user, market, size, lev):
        return (user, market, float(size), abs(float(size)) * 100, 1.0, None, "cross", lev, 0.0, 1.0, None)

    cols = ("user string, market string, size double, notional double, entry_price double, "
            "liquidation_price double, leverage_type string, leverage bigint, funding_pnl double, "
            "account_value double, account_mode string")
    base = lake_path(scratch, "perp_positions") + "/date=2024-01-01"
    _place(spark.createDataFrame([pos("a", "AAA", 1, 2), pos("b", "AAA", -2, 5)], cols),
           base, "10_1000.parquet", scratch)
    _place(spark.createDataFrame([pos("a", "AAA", 3, 10)], cols), base, "11_2000.parquet", scratch)
    raw = read_raw(spark, scratch, "perp_positions")
    staged = staging.stage_positions(raw, D(2024, 1, 2))
    assert sorted((r.trader, r.size) for r in staged.collect()) == [("a", 3.0), ("b", -2.0)]


def test_venues_union_and_missing_days(spark, scratch):
    fills = frame(spark, "fills", G1_TRADES)
    for dex in ("core", "alt"):
        rows = fills.withColumn("dex", F.lit(dex)).where(F.col("date") != D(2024, 1, 8))
        rows.write.partitionBy("date").parquet(lake_path(scratch, "fills", dex))
    both = read_raw_venues(spark, scratch, "fills", ["core", "alt"])
    assert both.count() == 2 * (len(G1_TRADES) - 2)
    assert both.where(F.col("date") == D(2024, 1, 8)).count() == 0
    assert {r.dex for r in both.select("dex").distinct().collect()} == {"core", "alt"}


def test_scan_day_and_venue_folders(spark, scratch):
    fills = frame(spark, "fills", G1_TRADES)
    paths = {}
    for dex in ("core", "alt"):
        paths[dex] = f"{scratch}/{dex}"
        fills.drop("dex").write.partitionBy("date").parquet(paths[dex])
    one_day = scan_day(spark, paths["core"], "fills", D(2024, 1, 1))
    assert one_day.count() == 4
    both = scan_venues(spark, paths, "fills")
    assert both.count() == 2 * len(G1_TRADES)
    assert {r.dex for r in both.select("dex").distinct().collect()} == {"core", "alt"}


def test_jobs_run_on_the_raw_layout(spark, scratch):
    from tidemark.plans import fills as fill_jobs
    from tidemark.plans import markets
    from tidemark.sources.lake import LAYOUT_CONF

    fills = frame(spark, "fills", G1_TRADES)
    fills.write.partitionBy("date").parquet(lake_path(scratch, "fills"))
    levels = [{"px": "99", "sz": "1", "n": 1}]
    book = spark.createDataFrame(
        [(1, Decimal(1), levels, [{"px": "101", "sz": "1", "n": 1}])],
        "block_time_ms long, block_number decimal(20,0), "
        "bids array<struct<px:string,sz:string,n:bigint>>, asks array<struct<px:string,sz:string,n:bigint>>")
    for dex in ("core", "kilo"):
        _place(book, f"{lake_path(scratch, 'order_books', dex)}/date=2024-01-01", "AAA.parquet", scratch)
    spark.conf.set(LAYOUT_CONF, "raw")
    try:
        volume = fill_jobs.volume_by_market(spark, scratch).collect()
        tob = markets.top_of_book(spark, scratch).collect()
    finally:
        spark.conf.unset(LAYOUT_CONF)
    assert sum(r.trades for r in volume) == len(G1_TRADES)
    assert sorted((r.dex, r.coin, r.mid) for r in tob) == [("core", "AAA", 100.0), ("kilo", "AAA", 100.0)]


def test_default_days_are_the_same_in_folders_and_in_one_table(spark, scratch, sf001):
    from tidemark.plans.common import middle_date, resolve_as_of
    from tidemark.sources.lake import read_lake, read_table

    flat = read_lake(spark, sf001, "fills")
    flat.write.partitionBy("date").parquet(f"{scratch}/fills")
    lake = read_table(spark, f"{scratch}/fills", "fills")
    exact = sorted(r[0] for r in flat.select("date").distinct().collect())
    assert resolve_as_of(lake, None) == resolve_as_of(flat, None) == exact[-1] + dt.timedelta(days=1)
    assert middle_date(lake) == middle_date(flat)
