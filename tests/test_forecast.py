"""Hand-worked market features, and forecasts held against what happened."""

import datetime as dt
from decimal import Decimal

import pytest

from builders import fill, frame, ts
from tidemark.operators.forecast import churn_forecast, market_features
from tidemark.plans.common import fills as read_fills


def test_features_hold_what_was_known_at_the_hours_end(spark):
    def bar(when, close):
        return {"dex": "core", "coin": "AAA", "asset_class": "perp", "timestamp": ts(when), "open": Decimal(1),
                "high": Decimal(1), "low": Decimal(1), "close": Decimal(close), "volume": Decimal(1),
                "volume_quote": Decimal(1), "trade_count": 1}

    def book(when, bid, ask):
        levels = [[{"px": str(px), "sz": "1", "n": 1}] if px else [] for px in (bid, ask)]
        return {"dex": "core", "file_name": "AAA.parquet", "block_time_ms": int(ts(when).timestamp() * 1000),
                "block_number": Decimal(1), "bids": levels[0], "asks": levels[1]}

    candles = [bar("2024-01-01 10:00:01", 100), bar("2024-01-01 10:59:59", 200), bar("2024-01-01 11:00:00", 100),
               bar("2024-01-01 14:00:00", 50)]
    books = [book("2024-01-01 10:59:59", 99, 101), book("2024-01-01 11:00:00", 98, 102), book("2024-01-01 11:30:00", 98, 0)]
    rates = [{"market": "AAA", "dex": "core", "timestamp": ts(when), "funding_rate": Decimal(value)}
             for when, value in (("2024-01-01 11:00:00", 1), ("2024-01-01 15:00:00", 2))]
    fills = [fill(1, "2024-01-01 10:30:00", "AAA", 10, 3, "a", "buy", 0, 0, True),
             fill(1, "2024-01-01 10:30:00", "AAA", 10, 3, "b", "sell", 0, 0, False, liquidated=True)]
    found = market_features(frame(spark, "candles", candles), frame(spark, "fills", fills),
                            frame(spark, "order_books", books), frame(spark, "funding_rates", rates))
    rows = {r.bucket_start.hour: (float(r.close), r.return_1h, r.net_taker_usd, r.liquidated_usd,
                                  r.spread_bps and round(r.spread_bps, 6), r.funding_rate, r.next_return)
            for r in found.collect()}
    assert rows == {10: (200, None, 30, 30, 200, None, -0.5), 11: (100, -0.5, 0, 0, 400, 1, None),
                    14: (50, None, 0, 0, 400, 1, None)}


@pytest.mark.parametrize("weeks_back", [0, 1])
def test_churn_scores_beat_the_share_of_the_week_before(spark, data_dir, weeks_back):
    fills = read_fills(spark, f"{data_dir}/sf0.1")
    target = dt.date(2026, 9, 7) - dt.timedelta(weeks=weeks_back)
    weeks = {}
    for row in fills.where("asset_class = 'perp'").selectExpr(
            "address", "CAST(date_trunc('week', timestamp) AS DATE) AS week").distinct().collect():
        weeks.setdefault(row.week, set()).add(row.address)
    earlier, last = (weeks[target - dt.timedelta(weeks=n)] for n in (2, 1))
    share = len(earlier & last) / len(earlier)
    rows = churn_forecast(fills, target).collect()
    assert {r.trader for r in rows} == last and {r.trader for r in rows if r.returned} == last & weeks[target]
    error = sum((r.return_score - r.returned) ** 2 for r in rows)
    assert error < sum((share - r.returned) ** 2 for r in rows)


def test_churn_scores_ignore_the_target_week(spark):
    def traded(trader, *days):
        return [fill(day, f"2024-01-{day:02} 10:00:00", "AAA", 1, 1, trader, "buy", 0, 0, True) for day in days]

    past = traded("a", 1, 8, 15) + traded("b", 1, 15) + traded("c", 2, 3)
    later = traded("a", 22) + traded("new", 23, 30)
    week = dt.date(2024, 1, 22)
    before, after = (churn_forecast(frame(spark, "fills", rows), week).collect() for rows in (past, past + later))
    assert {r.trader: r.return_score for r in before} == {r.trader: r.return_score for r in after}
    assert {r.trader: r.returned for r in after} == {"a": True, "b": False}
    assert {r.last_fill_at.day for r in after} == {15}
    assert churn_forecast(frame(spark, "fills", [])).count() == 0
