"""Hand-worked rows for the reports on fills, candles, snapshots, books and traders."""

import datetime as dt
from decimal import Decimal

import pytest

from builders import G1_TRADES, fill, frame, ts
from tidemark.operators import candles, fills, metrics, orderbook, positions, staging, traders

DAY, NEXT = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
END = dt.date(2024, 1, 23)


def rows_of(df):
    return [tuple(float(v) if isinstance(v, Decimal) else v for v in row) for row in df.collect()]


@pytest.fixture
def daily(spark):
    return traders.trader_daily(staging.stage_fills(frame(spark, "fills", G1_TRADES)))


def test_fills_of_one_market_and_range(spark):
    stored = [fill(3, "2024-01-01 12:00:00", "AAA", 5, 1, "c", "buy", 0, 0, True),
              fill(1, "2024-01-01 10:00:00", "AAA", 3, 2, "b", "sell", 0, 0, True, liquidated=True),
              fill(1, "2024-01-01 10:00:00", "AAA", 3, 2, "a", "buy", 0, 0, False),
              fill(4, "2024-01-01 09:00:00", "BBB", 1, 1, "a", "buy", 0, 0, True),
              fill(5, "2024-01-01 11:00:00", "AAA", 1, 1, "late", "buy", 0, 0, True, liquidated=True, date=NEXT)]
    df = frame(spark, "fills", stored)
    assert [r.trade_id for r in fills.fills_for_coin(df, DAY, "AAA").collect()] == [1, 1, 3]
    assert rows_of(fills.first_fills(df, DAY, "AAA", 2).drop("timestamp")) == [("AAA", "buy", 3, 2), ("AAA", "sell", 3, 2)]
    between = fills.liquidations_between(df, ts("2024-01-01 10:00:00"), ts("2024-01-01 11:00:00"))
    assert [r.address for r in between.collect()] == ["b"]  # the end is left out
    between = fills.liquidations_between(df, ts("2024-01-01 10:00:00"), ts("2024-01-01 11:00:01"))
    assert {r.address for r in between.collect()} == {"b", "late"}


def test_spot_activity_adds_up_sizes_exactly(spark):
    def spot(trade_id, size, **extra):
        return fill(trade_id, "2024-01-01 10:00:00", "AAA", 1, size, "a", "buy", 0, 0, True, asset_class="spot", **extra)

    df = frame(spark, "fills", [spot(1, "0.1"), spot(2, "0.2"), spot(3, 5, quote_symbol="EEE"),
                                fill(4, "2024-01-01 10:00:00", "AAA", 1, 9, "a", "buy", 0, 0, True)])
    assert [tuple(row) for row in fills.spot_activity(df).collect()] == [
        (DAY, "AAA", "USDX", 2, Decimal("0.3")), (DAY, "AAA", "EEE", 1, Decimal(5))]


def test_candle_ranges_and_top_markets(spark):
    def bar(when, coin, volume, date=None):
        return {"coin": coin, "base_symbol": coin, "dex": "core", "timestamp": ts(when), "volume_quote": Decimal(volume),
                "open": Decimal(volume), "date": date or ts(when).date()}

    df = frame(spark, "candles", [
        bar("2024-01-01 10:00:01", "AAA", 2), bar("2024-01-01 10:00:00", "AAA", 1), bar("2024-01-01 10:00:00", "BBB", 3),
        bar("2024-01-01 10:00:00", "CCC", 1), bar("2024-01-01 23:59:59", "AAA", 7, NEXT)])
    assert [float(r.open) for r in candles.candles_for_coin(df, DAY, "AAA").collect()] == [1, 2]
    between = candles.candles_between(df, "AAA", ts("2024-01-01 10:00:01"), ts("2024-01-02 00:00:00"))
    assert sorted(float(r.open) for r in between.collect()) == [2, 7]
    assert rows_of(candles.top_markets(df, 2)) == [  # AAA and BBB tie
        (DAY, 1, "AAA", "core", 3), (DAY, 2, "BBB", "core", 3), (NEXT, 1, "AAA", "core", 7)]


def test_largest_positions_accounts_and_balances(spark):
    def held(dataset, *rows):
        return frame(spark, dataset, [{"date": DAY, "file_name": "7_1.parquet", **row} for row in rows])

    position = held("perp_positions", {"user": "a", "market": "AAA", "size": 5.0}, {"user": "b", "market": "AAA", "size": -9.0},
                    {"user": "c", "market": "BBB", "size": 99.0}, {"user": "d", "market": "AAA", "size": 1.0})
    assert [(r.user, r["size"]) for r in positions.top_positions(position, DAY, "AAA", 2).collect()] == [("b", -9), ("a", 5)]
    account = held("account_values", {"user": "a", "dex": "x", "account_value": -5.0},
                   {"user": "b", "dex": "y", "account_value": 2.0}, {"user": "b", "dex": "x", "account_value": 2.0})
    assert [(r.user, r.dex) for r in positions.top_accounts(account, DAY, 2).collect()] == [("b", "x"), ("b", "y")]
    balance = held("spot_balances", {"user": "a", "token": "T", "balance": 1.0}, {"user": "b", "token": "T", "balance": 3.0},
                   {"user": "c", "token": "t", "balance": 9.0}, {"user": "d", "token": "T", "balance": 9.0, "date": NEXT})
    assert rows_of(positions.top_balances(balance, DAY, "T", 5)) == [("b", 3), ("a", 1)]


def book(ms, bid, ask, coin="AAA", block=1):
    sides = [[{"px": str(px), "sz": "1", "n": 1}] if px else [] for px in (bid, ask)]
    return {"dex": "core", "file_name": f"{coin}.parquet", "block_time_ms": ms, "block_number": Decimal(block),
            "bids": sides[0], "asks": sides[1], "date": DAY}


def test_spreads_and_quotes(spark):
    df = frame(spark, "order_books", [book(3, 98, 102), book(1, 99, 101), book(2, 5, None), book(1, 999, 1001, "BBB")])
    assert rows_of(orderbook.spread_by_coin(df)) == [("core", DAY, "BBB", 2, 1000, 1), ("core", DAY, "AAA", 3, 100, 3)]
    assert rows_of(orderbook.quotes_between(df, "core", "AAA", 1, 2)) == [(1, "99", "101"), (2, "5", None)]


def test_headline_measures_against_the_period_before(daily):
    found = {r.measure: (r.current, r.previous, r.percent_change) for r in metrics.kpi_comparison(daily, END, 15).collect()}
    assert found == {
        "total_volume_usd": (1200, 1400, pytest.approx(-1 / 7)), "unique_traders": (3, 2, 0.5),
        "total_pnl": (-1000, 0, None), "total_liquidations": (1, 0, None)}


def test_largest_symbols(daily):
    assert sorted(rows_of(metrics.top_coin_series(daily, END, 30, 1))) == [
        (DAY, "AAA", 1200), (dt.date(2024, 1, 8), "AAA", 200)]
    assert rows_of(metrics.coin_leaderboard(daily, END)) == [(1, "AAA", 1400, 6, 3), (2, "BBB", 1200, 4, 4)]


def test_measures_by_symbol_trader_and_cohort(spark, daily):
    found = {tuple(r)[:2]: r for r in metrics.fill_metrics(daily).collect()}
    first = found[DAY, "AAA"]
    assert (first.unique_traders, first.total_trades, first.total_volume_usd, first.total_pnl, first.total_fees,
            first.total_liquidations, first.avg_trade_size, first.taker_ratio) == (2, 4, 1200, 50, 2, 0, 300, 0.5)
    summary = traders.trader_summary(daily)
    cohorts = {tuple(r)[:3]: (r.trader_count, r.total_volume) for r in metrics.trader_metrics(summary).collect()}
    low = "Low (<50%)"
    assert cohorts == {(DAY, low, "0 to 1k"): (1, 800), (DAY, low, "-1k to 0"): (1, 700),
                       (dt.date(2024, 1, 8), low, "-1k to 0"): (1, 600), (dt.date(2024, 1, 22), low, "0 to 1k"): (1, 500)}
    assert rows_of(metrics.traders_by_pnl_cohort(summary, END)) == [("-1k to 0", 2), ("0 to 1k", 2)]
    ranked = spark.createDataFrame([(p, DAY) for p in (1, 49, 50, 90, 98, 99, 100)],
                                   "volume_percentile long, first_trade_date date")
    assert rows_of(metrics.traders_by_volume_tier(ranked, END)) == [
        (low, 2), ("Mid (50–90%)", 1), ("Top 10%", 2), ("Top 1%", 2)]
    retention = traders.cohort_retention(daily)
    assert sorted(rows_of(metrics.retention_metrics(retention))) == [
        (DAY, 3, 4, 0.75), (dt.date(2024, 1, 8), 2, 2, 1), (dt.date(2024, 1, 22), 1, 1, 1)]
    assert rows_of(metrics.retention_curve(retention, END)) == [(0, 1, 3), (1, 0.5, 1), (2, 1, 1)]
