"""Bars, lots, rings, reach, books, survival and drift against plain versions, with large groups in pieces."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import Counter, defaultdict
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from builders import fill, frame, trade, ts
from tidemark.operators import metrics, orderbook, reach, rings, traders
from tidemark.sources import clustered

D = dt.date


@pytest.fixture(params=["whole groups", "groups in pieces"])
def dealt(request, spark):
    """Without coalescing, even a small group is dealt to several tasks."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", str(request.param == "whole groups").lower())
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def random_fills(seed: int, n: int, names="abc", start_position=0) -> list[dict]:
    """Made-up fills of few traders, some at the same moment, some delivered twice."""
    chance = random.Random(seed)
    rows = []
    for i in range(n):
        when = ts("2024-01-01 00:00:00") + dt.timedelta(hours=chance.randrange(n))
        rows.append(fill(i, when.replace(tzinfo=None).isoformat(" "), "AAA", chance.randrange(1, 40) / 4,
                         chance.randrange(0, 12) / 4, chance.choice(names), chance.choice(["buy", "sell"]), 0, 0,
                         chance.random() < 0.8, start_position=Decimal(start_position)))
    return rows + [{**row, "date": D(2024, 3, 1)} for row in rows[::5]]


def test_trade_rings(spark):
    chance = random.Random(3)
    rows = []
    for i in range(160):  # m is a market maker who meets everyone
        seller, buyer = chance.sample("abcdefgh", 2) if i % 2 else chance.sample(["m", chance.choice("abcdefgh")], 2)
        rows += trade(i, f"2024-01-0{1 + i % 2} 10:00:00", "AAA", 1, i + 1, buyer, "buy", 0, seller, 0)
    rows += trade(500, "2024-01-01 10:00:00", "AAA", 1, 9, "a", "buy", 0, "a", 0) + rows[:6]
    sold: Counter[tuple] = Counter()
    for taker, maker in {(rows[i]["trade_id"], i) for i in range(0, 320, 2)}:
        row, other = rows[maker], rows[maker + 1]
        sold[row["timestamp"].date(), other["address"], row["address"]] += float(row["size"])
    expected = set()
    for day, (a, b, c) in itertools.product([D(2024, 1, 1), D(2024, 1, 2)], itertools.permutations("abcdefghm", 3)):
        usd = [sold.get((day, *pair)) for pair in ((a, b), (b, c), (c, a))]
        if a == min(a, b, c) and None not in usd:
            expected.add((day, "core", "AAA", a, b, c, *usd, min(usd)))
    found = [tuple(r) for r in rings.trade_rings(frame(spark, "fills", rows)).collect()]
    assert len(found) == len(expected) > 20 and set(found) == expected


def test_traders_in_range(spark, sf001):
    fills = spark.read.parquet(f"{sf001}/fills.parquet").where("asset_class = 'perp'")
    daily = reach.daily_traders(fills).checkpoint()
    found = reach.traders_in_range(daily, reach.trailing_ranges(daily)).collect()
    seen = defaultdict(set)
    for row in fills.select(F.to_date("timestamp").alias("day"), "address").distinct().collect():
        seen[row.day].add(row.address)
    assert len(found) == 3 * ((max(seen) - min(seen)).days + 1)
    errors = []
    for row in found:
        days = [day for day in seen if row.first_day <= day <= row.last_day]
        exact = len(set().union(*[seen[day] for day in days]))
        errors.append(abs(row.approx_traders - exact) / max(exact, 1))
    assert np.mean(np.array(errors) <= 0.03) >= 0.99
    asked = [(min(seen), max(seen)), (D(1999, 1, 1), D(1999, 2, 1)), (max(seen), min(seen))]
    own = reach.traders_in_range(daily, spark.createDataFrame(asked * 2, "first_day date, last_day date")).collect()
    assert sorted(r.approx_traders > 0 for r in own) == [False, False, True]


def test_clustered_fills_hold_all_rows_and_lookups_read_few(spark, sf001, scratch):
    fills = spark.read.parquet(f"{sf001}/fills.parquet")
    clustered.store_clustered(spark, fills, scratch)
    stored = clustered.read_clustered(spark, scratch)
    assert fills.exceptAll(stored.select(fills.columns)).isEmpty() and stored.count() == fills.count()

    trader = fills.groupBy("address").count().orderBy(F.desc("count")).first()[0]
    own = clustered.fills_of_trader(spark, scratch, trader)
    assert own.count() == fills.where(F.col("address") == trader).count()
    assert len(own.inputFiles()) and "PartitionFilters: [isnotnull(trader_cell" in own._jdf.queryExecution().toString()
    everywhere = len(stored.inputFiles())
    assert stored.where(F.col("address") == trader).select(F.input_file_name()).distinct().count() <= everywhere / 4
    assert clustered.fills_of_trader(spark, scratch, "nobody").isEmpty()

    start, end = ts("2026-08-20 00:00:00"), ts("2026-08-23 00:00:00")
    coin = fills.where("dex = 'core'").groupBy("coin").count().orderBy(F.desc("count")).first()[0]
    found = clustered.fills_of_market(spark, scratch, "core", coin, start, end)
    plain = fills.where((F.col("dex") == "core") & (F.col("coin") == coin) & (F.col("timestamp") >= start) & (F.col("timestamp") < end))
    assert found.count() == plain.count() > 0
    assert found.select(F.input_file_name()).distinct().count() <= everywhere / 4
    assert clustered.fills_of_market(spark, scratch, "core", "nothing", start, end).isEmpty()


def snapshot(block, bids, asks, file_name="AAA.parquet") -> dict:
    sides = {name: [{"px": px, "sz": sz, "n": 1} for px, sz in side] for name, side in (("bids", bids), ("asks", asks))}
    return {"dex": "core", "file_name": file_name, "block_number": Decimal(block), "block_time_ms": block * 10, **sides,
            "date": D(2024, 1, 1)}


def test_book_changes(spark):
    full = [(str(100 - i), "1") for i in range(20)]
    rows = [snapshot(1, [("10", "2"), ("9.0", "1")], [("11", "1")]), snapshot(1, [("10", "2"), ("9.0", "1")], [("11", "1")]),
            snapshot(2, [("10.00", "2.0"), ("9", "0.5"), ("8", "3")], []),
            snapshot(3_000_000, [("9", "1.5"), ("9.0", "1.0")], [("12", "1"), ("12.0", "1")]),
            # A full side says nothing of the prices after its last one.
            snapshot(1, full, [], "B.parquet"), snapshot(2, [("101", "1"), *full[:-1]], [], "B.parquet")]
    found = {(r.coin, int(r.block_number)): tuple(r)[4:] for r in orderbook.book_changes(frame(spark, "order_books", rows)).collect()}
    assert found == {("AAA", 2): (10, 24.0, 4.5, 0.0, 11.0), ("AAA", 3_000_000): (20, 18.0, 44.0, 24.0, 0.0),
                     ("B", 2): (10, 101.0, 0.0, 0.0, 0.0)}


def test_exchanging_snapshots_exchanges_added_and_removed(spark):
    chance = random.Random(5)

    def side(sign):
        best = 100 + sign
        return [(f"{best + sign * i * 0.5}", str(chance.randrange(1, 5))) for i in range(chance.choice([0, 5, 20]))]

    books = [(side(-1), side(1)) for _ in range(30)]
    there = [snapshot(i % 2 + 1, *book, f"{i // 2}.parquet") for i, book in enumerate(books)]
    back = [snapshot(2 - i % 2, *book, f"{i // 2}.parquet") for i, book in enumerate(books)]
    changes = [{r.coin: tuple(r)[5:] for r in orderbook.book_changes(frame(spark, "order_books", rows)).collect()}
               for rows in (there, back)]
    assert len(changes[0]) == 15
    assert changes[0] == {coin: (c[1], c[0], c[3], c[2]) for coin, c in changes[1].items()}


def test_metric_cube_counts_traders_once_at_every_level(spark):
    rows = [fill(i, f"2024-01-0{1 + i % 3} 10:00:00", "XY"[i % 2], 2, 3, "abc"[i % 5 % 3], "buy", 1, 2, i % 4 == 0,
                 dex=("core", "v")[i % 7 > 3], liquidated=i % 6 == 0) for i in range(60)]
    found = {tuple(r)[:3]: r for r in metrics.metric_cube(frame(spark, "fills", rows)).collect()}
    groups = defaultdict(list)
    for row in rows:
        key = (row["timestamp"].date(), row["dex"], row["base_symbol"])
        for kept in itertools.product([True, False], repeat=3):
            groups[tuple(k if keep else None for k, keep in zip(key, kept))].append(row)
    assert found.keys() == groups.keys()
    for key, own in groups.items():
        row, n = found[key], len(own)
        assert (row.unique_traders, row.total_trades) == (len({r["address"] for r in own}), n)
        assert (row.total_volume_usd, row.total_pnl, row.total_fees, row.avg_trade_size) == (6 * n, n, 2 * n, 6)
        assert row.total_liquidations == sum(r["is_liquidation"] for r in own)
        assert row.taker_ratio == pytest.approx(sum(r["crossed"] for r in own) / n)


def test_retention_survival(spark):
    weeks = {"a": [0], "b": [2, 3], "c": [0, 2]}  # left at once, still active, left after two weeks
    rows = [fill(i, f"2024-01-{1 + 7 * week:02} 10:00:00", "AAA", 1, 1, name, "buy", 0, 0, True)
            for i, (name, week) in enumerate((name, week) for name, own in weeks.items() for week in own)]
    found = [tuple(r) for r in traders.retention_survival(frame(spark, "fills", rows)).orderBy("weeks_since_first_trade").collect()]
    assert found == [(0, 3, 1, 0, pytest.approx(2 / 3)), (1, 2, 0, 1, pytest.approx(2 / 3)), (2, 1, 1, 0, 0)]
    assert traders.retention_survival(frame(spark, "fills", [])).isEmpty()
