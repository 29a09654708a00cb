"""Incremental loads, upserts, schema alignment and partition mirroring on small lakes."""

from __future__ import annotations

import datetime as dt
import glob
import os
from decimal import Decimal

from pyspark.sql import functions as F

from builders import G1_TRADES, frame, trade
from tidemark.operators.staging import stage_fills
from tidemark.sources.lake import read_table
from tidemark.sources.tables import (
    backfill,
    load_increment,
    mirror_partitions,
    sync_columns,
    upsert,
    write_table,
)

D = dt.date
KEYS = ("trade_id", "trader")
#: A made-up late copy of trade 2's time, delivered in a later folder.
LATE = trade(6, "2024-01-01 23:59:59.999", "AAA", 100, 3, "e", "buy", 0, "f", 0,
             date=D(2024, 1, 22))


def _lake(spark, scratch):
    """Day folders of G1 plus the late trade; the first day lacks the late-added columns."""
    lake = f"{scratch}/fills"
    rows = frame(spark, "fills", G1_TRADES + LATE)
    first = rows.where(F.col("date") == D(2024, 1, 1)).drop("deployer_fee", "priority_gas")
    write_table(first, lake, ["date"], mode="append")
    write_table(rows.where(F.col("date") > D(2024, 1, 1)), lake, ["date"], mode="append")
    return read_table(spark, lake, "fills")


def test_old_files_read_late_columns_as_null(spark, scratch):
    df = _lake(spark, scratch)
    assert df.where(F.col("date") == D(2024, 1, 1)).where(F.col("deployer_fee").isNotNull()).count() == 0
    assert df.count() == 12


def test_high_water_mark_drops_late_rows(spark, scratch):
    source = _lake(spark, scratch)
    target = f"{scratch}/staged"
    counts = backfill(spark, source, target, stage_fills)
    assert counts[0] == 4
    assert spark.read.parquet(target).count() == 10
    assert load_increment(spark, source, target, D(2024, 1, 22), stage_fills) == 0
    assert spark.read.parquet(target).count() == 10


def test_lookback_keeps_late_rows_and_reruns_cleanly(spark, scratch):
    source = _lake(spark, scratch)
    target = f"{scratch}/staged"
    backfill(spark, source, target, stage_fills, lookback_days=3)
    before = sorted(map(tuple, spark.read.parquet(target).collect()))
    assert len(before) == 12
    load_increment(spark, source, target, D(2024, 1, 22), stage_fills, lookback_days=3)
    after = sorted(map(tuple, spark.read.parquet(target).collect()))
    assert before == after


def test_upsert_replaces_only_the_batch_key(spark, scratch):
    source = _lake(spark, scratch)
    target = f"{scratch}/staged"
    backfill(spark, source, target, stage_fills)
    taker = stage_fills(source).where((F.col("trade_id") == 1) & F.col("crossed"))
    upsert(spark, target, taker.withColumn("fee", F.lit(9.0)), KEYS, "partition_date")
    fees = {(r.trader, r.crossed): r.fee for r in
            spark.read.parquet(target).where(F.col("trade_id") == 1).collect()}
    assert fees == {("a", True): 9.0, ("b", False): 0.0}
    assert spark.read.parquet(target).count() == 10


def test_upsert_moves_a_key_and_removes_the_emptied_partition(spark, scratch):
    target = f"{scratch}/table"
    first = spark.createDataFrame([(1, "x", 1.0, D(2024, 1, 1))], "k long, t string, v double, p date")
    upsert(spark, target, first, ["k", "t"], "p")
    moved = spark.createDataFrame([(1, "x", 2.0, D(2024, 1, 2))], "k long, t string, v double, p date")
    upsert(spark, target, moved, ["k", "t"], "p")
    assert [tuple(r) for r in spark.read.parquet(target).collect()] == [(1, "x", 2.0, D(2024, 1, 2))]
    assert not os.path.exists(f"{target}/p=2024-01-01")


def test_replaying_a_batch_gives_the_same_table(spark, scratch):
    source = _lake(spark, scratch)
    target = f"{scratch}/staged"
    staged = stage_fills(source)
    first = staged.where(F.col("date") <= D(2024, 1, 7))
    later = staged.where(F.col("date") > D(2024, 1, 7))
    upsert(spark, target, first, KEYS, "partition_date", last_partition_per_key=True)
    upsert(spark, target, later, KEYS, "partition_date", last_partition_per_key=True)
    once = sorted(map(tuple, spark.read.parquet(target).select(*staged.columns).collect()))
    upsert(spark, target, later, KEYS, "partition_date", last_partition_per_key=True)
    twice = sorted(map(tuple, spark.read.parquet(target).select(*staged.columns).collect()))
    assert once == twice and len(once) == 12


def test_rebuild_drops_old_partitions(spark, scratch):
    staged = stage_fills(_lake(spark, scratch))
    first = staged.agg({"partition_date": "min"}).first()[0]
    write_table(staged, f"{scratch}/table", ["partition_date"])
    write_table(staged.where(F.col("partition_date") > first), f"{scratch}/table", ["partition_date"])
    assert spark.read.parquet(f"{scratch}/table").where(F.col("partition_date") == first).count() == 0


def test_upsert_follows_a_schema_change(spark, scratch):
    target = f"{scratch}/table"
    old = spark.createDataFrame([(1, "x", D(2024, 1, 1)), (2, "y", D(2024, 1, 2))],
                                "k long, gone string, p date")
    upsert(spark, target, old, ["k"], "p")
    new = spark.createDataFrame([(2, 2.5, D(2024, 1, 2))], "k long, extra double, p date")
    upsert(spark, target, new, ["k"], "p")
    got = spark.read.parquet(target)
    assert "gone" not in got.columns
    assert sorted((r.k, r.extra) for r in got.collect()) == [(1, None), (2, 2.5)]


def test_upsert_keeps_latest_partition_per_key_when_asked(spark, scratch):
    target = f"{scratch}/table"
    batch = spark.createDataFrame([(1, "x", 1.0, D(2024, 1, 1)), (1, "x", 2.0, D(2024, 1, 2)),
                                   (1, "x", 2.0, D(2024, 1, 2))], "k long, t string, v double, p date")
    upsert(spark, target, batch, ["k", "t"], "p", last_partition_per_key=True)
    assert sorted(r.v for r in spark.read.parquet(target).collect()) == [2.0, 2.0]


def test_sync_columns(spark):
    old = spark.createDataFrame([(1, "a")], "k int, gone string")
    new = spark.createDataFrame([(1, 2.5)], "k long, extra double")
    out = sync_columns(old, new.schema)
    assert out.schema == new.schema and out.first().extra is None


def test_mirror_copies_missing_days_only(spark, scratch):
    source = frame(spark, "fills", G1_TRADES)
    target = f"{scratch}/mirror"
    write_table(source.where(F.col("date") <= D(2024, 1, 7)), target, ["date"], mode="append")
    kept = {p: os.path.getmtime(p) for p in glob.glob(f"{target}/date=*/*.parquet")}
    copied = mirror_partitions(spark, source, target)
    assert copied == [D(2024, 1, 8), D(2024, 1, 22)]
    assert all(os.path.getmtime(p) == t for p, t in kept.items())
    assert mirror_partitions(spark, source, target) == []
    got = sorted(map(tuple, spark.read.schema(source.schema).parquet(target).select(*source.columns).collect()))
    assert got == sorted(map(tuple, source.collect()))


def test_mirror_latest_n(spark, scratch):
    source = frame(spark, "fills", G1_TRADES)
    target = f"{scratch}/mirror"
    write_table(source.where(F.col("date") == D(2024, 1, 1)), target, ["date"], mode="append")
    assert mirror_partitions(spark, source, target, latest=1) == [D(2024, 1, 22)]
    assert Decimal(5) in {r.trade_id for r in spark.read.parquet(target).collect()}


def test_one_pass_replay_equals_daily_runs(spark, scratch):
    from tidemark.sources.tables import replay_loads

    source = _lake(spark, scratch)
    for lookback in (None, 3, 30):
        target = f"{scratch}/daily-{lookback}"
        backfill(spark, source, target, stage_fills, lookback_days=lookback)
        daily = sorted(map(tuple, spark.read.parquet(target).select(*stage_fills(source).columns).collect()))
        one_pass = sorted(map(tuple, replay_loads(stage_fills(source), lookback_days=lookback).collect()))
        assert daily == one_pass, lookback


def test_one_pass_replay_equals_daily_runs_on_a_lake(spark, data_dir, scratch):
    from tidemark.operators.staging import venue_perp_fills
    from tidemark.sources.lake import read_lake
    from tidemark.sources.tables import replay_loads

    source = venue_perp_fills(read_lake(spark, f"{data_dir}/odd", "fills")).where(
        F.col("date") <= D(2026, 8, 12))
    for lookback in (None, 2):
        target = f"{scratch}/daily-{lookback}"
        backfill(spark, source, target, stage_fills, lookback_days=lookback)
        daily = spark.read.parquet(target).select(*stage_fills(source).columns).collect()
        one_pass = replay_loads(stage_fills(source), lookback_days=lookback).collect()
        assert sorted(map(tuple, daily)) == sorted(map(tuple, one_pass)), lookback
