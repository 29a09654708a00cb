"""Hand-worked cases of the trader, position, order-book and candle models."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from builders import G1_TRADES, frame, ts
from tidemark.operators import candles, metrics, orderbook, positions, staging, traders
from tidemark.operators.fills import market_volume
from tidemark.sources.lake import scan_with_filename

D = dt.date


@pytest.fixture
def g1(spark):
    staged = staging.stage_fills(frame(spark, "fills", G1_TRADES))
    return staged, traders.trader_daily(staged)


def test_trader_daily_rows(g1):
    staged, daily = g1
    assert daily.count() == 8
    assert staged.agg(F.sum("volume_usd")).first()[0] == 2600


def test_trader_summary(g1):
    _, daily = g1
    rows = {r.trader: r for r in traders.trader_summary(daily).collect()}
    expected = {
        "a": (D(2024, 1, 1), 3, 4, 2, 2, 800.0, 100.0, 500 / 3, 4),
        "b": (D(2024, 1, 1), 2, 3, 1, 2, 700.0, -100.0, 200.0, 3),
        "c": (D(2024, 1, 8), 2, 2, 1, 1, 600.0, -1000.0, 300.0, 2),
        "d": (D(2024, 1, 22), 1, 1, 1, 0, 500.0, 0.0, 500.0, 1),
    }
    for trader, (cohort, days, fills, taker, maker, vol, pnl, size, pct) in expected.items():
        r = rows[trader]
        assert (r.cohort_week, r.active_days, r.total_trades, r.total_taker_fills,
                r.total_maker_fills, r.volume_percentile) == (cohort, days, fills, taker, maker, pct)
        assert r.lifetime_volume_usd == pytest.approx(vol)
        assert r.lifetime_pnl == pytest.approx(pnl)
        assert r.avg_trade_size_usd == pytest.approx(size)


def test_cohort_value(g1):
    staged, daily = g1
    found = {(r.cohort_week, r.weeks_since_first_trade): tuple(r)[3:]
             for r in traders.cohort_value(daily, traders.trader_cohorts(staged)).collect()}
    assert found == {  # size, active, volume, fees, PnL, fees per trader
        (D(2024, 1, 1), 0): (2, 2, 1400.0, 3.0, 0.0, 1.5), (D(2024, 1, 1), 1): (2, 1, 100.0, 0.0, 0.0, 0.0),
        (D(2024, 1, 8), 0): (1, 1, 100.0, 1.0, -1000.0, 1.0), (D(2024, 1, 8), 2): (1, 1, 500.0, 0.0, 0.0, 0.0),
        (D(2024, 1, 22), 0): (1, 1, 500.0, 1.0, 0.0, 1.0)}


def test_cohort_retention_declines(g1):
    _, daily = g1
    got = [tuple(r) for r in traders.cohort_retention(daily).collect()]
    assert got == [
        (D(2024, 1, 1), D(2024, 1, 1), 0, 2, 2, 1.0),
        (D(2024, 1, 1), D(2024, 1, 8), 1, 1, 2, 0.5),
        (D(2024, 1, 8), D(2024, 1, 8), 0, 1, 1, 1.0),
        (D(2024, 1, 8), D(2024, 1, 22), 2, 1, 1, 1.0),
        (D(2024, 1, 22), D(2024, 1, 22), 0, 1, 1, 1.0),
    ]


def test_pnl_tiers(g1):
    _, daily = g1
    tiers = {r.pnl_bucket: r.trader_count for r in traders.pnl_distribution(daily).collect()}
    assert tiers == {"Small winner  ($0–$100)": 1, "Loser        (-$100–-$1k)": 1,
                     "Big loser    (<-$1k)": 1, "Breakeven": 1}
    labels = {r.trader: (r.volume_tier, r.pnl_cohort)
              for r in metrics.trader_tiers(traders.trader_summary(daily)).collect()}
    assert labels == {"a": ("Low (<50%)", "0 to 1k"), "b": ("Low (<50%)", "-1k to 0"),
                      "c": ("Low (<50%)", "-1k to 0"), "d": ("Low (<50%)", "0 to 1k")}


def test_taker_split_counts_volume_once(spark):
    out = market_volume(frame(spark, "fills", G1_TRADES)).agg(
        F.sum("taker_volume_usd"), F.sum("half_total_usd")).first()
    assert out[0] == pytest.approx(1300) and out[1] == pytest.approx(1300)


def test_trade_day_ignores_session_zone(spark):
    df = frame(spark, "fills", G1_TRADES)
    before = sorted(r[0] for r in staging.stage_fills(df).select("trade_date").collect())
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        after = sorted(r[0] for r in staging.stage_fills(df).select("trade_date").collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after
    assert before.count(D(2024, 1, 1)) == 4 and before.count(D(2024, 1, 7)) == 2


@pytest.fixture
def g2(spark):
    rows = [
        {"user": "a", "market": "AAA", "size": 1.0, "notional": 100.0, "leverage": 2,
         "leverage_type": "cross", "file_name": "10_1000.parquet"},
        {"user": "b", "market": "AAA", "size": -2.0, "notional": 200.0, "leverage": 5,
         "leverage_type": "isolated", "file_name": "10_1000.parquet"},
        {"user": "a", "market": "AAA", "size": 3.0, "notional": 300.0, "leverage": 10,
         "leverage_type": "cross", "file_name": "11_2000.parquet"},
        {"user": "c", "market": "BBB", "size": 1.0, "notional": 50.0, "leverage": 3,
         "leverage_type": "cross", "file_name": "11_2000.parquet"},
    ]
    for r in rows:
        r.update(entry_price=1.0, funding_pnl=0.0, account_value=1.0, date=D(2024, 1, 1))
    return frame(spark, "perp_positions", rows)


def test_latest_snapshot_per_position(g2):
    staged = staging.stage_positions(g2, D(2024, 1, 2))
    got = sorted((r.trader, r.market, r.size) for r in staged.collect())
    assert got == [("a", "AAA", 3.0), ("b", "AAA", -2.0), ("c", "BBB", 1.0)]
    last = staging.stage_positions_last_file(g2, D(2024, 1, 2))
    assert sorted((r.trader, r.market) for r in last.collect()) == [("a", "AAA"), ("c", "BBB")]


def test_open_interest_forms(g2):
    oi = {r.market: r for r in positions.open_interest(
        staging.stage_positions(g2, D(2024, 1, 2))).collect()}
    aaa = oi["AAA"]
    assert (aaa.open_positions, aaa.gross_oi_usd, aaa.long_oi_usd, aaa.short_oi_usd) == (2, 500, 300, 200)
    assert aaa.avg_leverage == 7.5 and aaa.median_leverage == 7.5
    assert oi["BBB"].short_oi_usd is None
    ls = {r.market: r for r in positions.long_short_notional(g2).collect()}
    assert ls["BBB"].short_notional == 0.0 and ls["AAA"].positions == 3


def _levels(pairs):
    return [{"px": px, "sz": sz, "n": 1} for px, sz in pairs]


@pytest.fixture
def g3(spark):
    rows = [
        {"block_time_ms": 1, "block_number": Decimal(1), "dex": "core", "date": D(2024, 1, 1),
         "file_name": "AAA%2FUSD.parquet",
         "bids": _levels([("99.95", "2"), ("99.92", "1"), ("99.00", "5")]),
         "asks": _levels([("100.05", "1"), ("100.20", "3")])},
        {"block_time_ms": 2, "block_number": Decimal(2), "dex": "core", "date": D(2024, 1, 1),
         "file_name": "AAA%2FUSD.parquet", "bids": [], "asks": _levels([("101", "1")])},
    ]
    return frame(spark, "order_books", rows)


def test_top_of_book_and_depth(g3):
    tob = {r.block_time_ms: r for r in orderbook.top_of_book(g3).collect()}
    assert tob[1].coin == "AAA%2FUSD"
    assert tob[1].spread == pytest.approx(0.10) and tob[1].mid == pytest.approx(100.0)
    assert tob[2].spread is None and tob[2].mid is None
    depth = {r.block_time_ms: r for r in orderbook.depth_within(g3).collect()}
    assert depth[1].bid_10bps_usd == pytest.approx(299.82, abs=1e-9)
    assert depth[1].ask_10bps_usd == pytest.approx(100.05, abs=1e-9)
    assert depth[2].bid_10bps_usd is None and depth[2].ask_10bps_usd == 0.0


def test_explode_levels_keeps_empty_side(g3):
    rows = orderbook.explode_levels(g3).collect()
    bids_1 = [r for r in rows if r.block_time_ms == 1 and r.side == "bids"]
    assert [r.level for r in bids_1] == [1, 2, 3]
    empty = [r for r in rows if r.block_time_ms == 2 and r.side == "bids"]
    assert len(empty) == 1 and (empty[0].level, empty[0].px, empty[0].sz, empty[0].n) == (None,) * 4


def test_book_quality_flags(spark, g3):
    crossed = frame(spark, "order_books", [{
        "block_time_ms": 3, "block_number": Decimal(2), "dex": "core", "date": D(2024, 1, 1),
        "file_name": "AAA%2FUSD.parquet", "bids": _levels([("101", "1"), ("102", "1")]),
        "asks": _levels([("100", "1")])}])
    q = orderbook.book_quality(g3.unionByName(crossed)).first()
    assert (q.snapshots, q.repeated, q.empty_bids, q.empty_asks, q.crossed, q.unordered,
            q.too_deep) == (3, 1, 1, 0, 1, 1, 0)


def test_file_name_comes_back_as_stored(spark, g3, scratch):
    folder = f"{scratch}/book"
    g3.drop("file_name").coalesce(1).write.parquet(folder)
    import glob
    import os
    part = glob.glob(f"{folder}/*.parquet")[0]
    os.rename(part, f"{folder}/AAA%2FUSD.parquet")
    names = {r.file_name for r in scan_with_filename(spark, folder, "order_books").collect()}
    assert names == {"AAA%2FUSD.parquet"}


@pytest.fixture
def g4(spark):
    def bar(when, o, h, lo, c, v, n):
        return {"coin": "AAA", "dex": "core", "asset_class": "perp", "base_symbol": "AAA",
                "quote_symbol": "USDX", "timestamp": ts(when), "open": Decimal(str(o)),
                "high": Decimal(str(h)), "low": Decimal(str(lo)), "close": Decimal(str(c)),
                "volume": Decimal(str(v)), "volume_quote": Decimal(str(v)), "trade_count": n,
                "date": D(2024, 1, 1)}
    return frame(spark, "candles", [
        bar("2024-01-01 00:00:59", 12, 13, 9, 9.5, 2, 1),
        bar("2024-01-01 00:01:00", 9.5, 10, 9.5, 10, 4, 3),
        bar("2024-01-01 00:00:00", 10, 12, 10, 11, 1, 2),
    ])


def test_resample_out_of_order(g4):
    got = {r.bucket_start.minute: (float(r.open), float(r.high), float(r.low), float(r.close),
                                   float(r.volume), r.trade_count)
           for r in candles.resample_candles(g4, 60).collect()}
    assert got == {0: (10, 13, 9, 9.5, 3, 3), 1: (9.5, 10, 9.5, 10, 4, 3)}


def test_retention_by_joins_equals_the_window_plan(g1):
    staged, daily = g1
    joined = traders.cohort_retention_from_tables(daily, traders.trader_cohorts(staged))
    assert [tuple(r) for r in joined.collect()] == [tuple(r) for r in traders.cohort_retention(daily).collect()]


def test_shares_of_a_mean_are_refused_and_of_a_distinct_count_given(g1):
    _, daily = g1
    with pytest.raises(ValueError):
        metrics.percent_of_total(daily, "base_symbol", "avg_trade_size")
    shares = {r.base_symbol: (r.unique_traders, r.percent_of_total) for r in metrics.percent_of_total(
        daily, "base_symbol", "unique_traders").collect()}
    # Traders a, b and c trade AAA; a, b, c and d trade BBB; four in all.
    assert shares == {"AAA": (3, 0.75), "BBB": (4, 1.0)}


def test_weekly_series_and_shares(g1):
    _, daily = g1
    weekly = {r.trade_date: (r.total_volume_usd, r.unique_traders) for r in metrics.metric_series(
        daily, D(2024, 1, 23), days=30, grain="week").collect()}
    assert weekly == {D(2024, 1, 1): (pytest.approx(1400.0), 2), D(2024, 1, 8): (pytest.approx(200.0), 2),
                      D(2024, 1, 22): (pytest.approx(1000.0), 2)}
    shares = metrics.volume_share_by_symbol(daily, D(2024, 1, 23)).collect()
    assert sum(r.percent_of_total for r in shares) == pytest.approx(1.0)
    assert {r.base_symbol: r.total_volume_usd for r in shares} == {"AAA": pytest.approx(1400.0),
                                                                   "BBB": pytest.approx(1200.0)}


def test_fill_subsets(spark):
    from tidemark.operators.fills import fill_subset

    df = frame(spark, "fills", G1_TRADES)
    counts = {k: fill_subset(df, k).count() for k in ("spot", "liquidations", "adl", "builder", "twap")}
    assert counts == {"spot": 0, "liquidations": 1, "adl": 0, "builder": 0, "twap": 0}
    with pytest.raises(ValueError):
        fill_subset(df, "everything")


def test_series_over_the_trader_and_retention_views(g1):
    _, daily = g1
    summary = traders.trader_summary(daily)
    by_start = {r.first_trade_date: r.trader_count for r in metrics.metric_series(
        summary, D(2024, 1, 23), names=["trader_count"], time_col="first_trade_date",
        measures=metrics.TRADER_MEASURES).collect()}
    assert by_start == {D(2024, 1, 1): 2, D(2024, 1, 8): 1, D(2024, 1, 22): 1}
    weekly = {r.cohort_week: r.retained_traders for r in metrics.metric_series(
        traders.cohort_retention(daily), D(2024, 1, 23), grain="week", names=["retained_traders"],
        time_col="cohort_week", measures=metrics.RETENTION_MEASURES).collect()}
    assert weekly == {D(2024, 1, 1): 3, D(2024, 1, 8): 2, D(2024, 1, 22): 1}


def test_weekly_churn(g1):
    _, daily = g1
    got = [tuple(r) for r in traders.trader_churn_weekly(daily).collect()]
    assert got == [(D(2024, 1, 1), 2, 2, 0, 0, 0), (D(2024, 1, 8), 2, 1, 1, 0, 1),
                   (D(2024, 1, 22), 2, 1, 0, 1, 0)]
