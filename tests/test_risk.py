"""Hand-worked rows for position changes, liquidation distance and candle checks."""

import datetime as dt
from decimal import Decimal

from builders import fill, frame, ts
from tidemark.operators.candles import reconcile_candles
from tidemark.operators.funding import funding_attribution, trader_statement
from tidemark.operators.risk import liquidation_distance, position_changes, value_at_risk


def position(day, user, size, ms=1, liquidation=None):
    return {"date": dt.date(2024, 1, day), "user": user, "market": "AAA", "size": float(size),
            "notional": 10.0 * size, "liquidation_price": liquidation, "file_name": f"7_{ms}.parquet"}


def test_position_changes_compare_last_captures_of_neighbouring_days(spark):
    rows = [position(1, "a", 2), position(1, "b", 5), position(1, "c", -1), position(1, "same", 3),
            position(1, "early", 9, ms=0),  # closed before the day's last capture
            position(4, "a", -2), position(4, "c", -3), position(4, "c", -3), position(4, "same", 3),
            position(5, "a", -1), position(5, "c", 0), position(5, "d", 1), position(5, "same", 3)]
    found = {(r.date.day, r.user): (r.previous_date.day, r.change, r.previous_size, r["size"], r.notional)
             for r in position_changes(frame(spark, "perp_positions", rows)).collect()}
    assert found == {
        (4, "a"): (1, "flipped", 2, -2, -20), (4, "b"): (1, "closed", 5, 0, 0),
        (4, "c"): (1, "increased", -1, -3, -30), (5, "a"): (4, "reduced", -2, -1, -10),
        (5, "c"): (4, "closed", -3, 0, 0), (5, "d"): (4, "opened", 0, 1, 10)}


def test_liquidation_distance_uses_the_last_mark_before_the_capture(spark):
    noon = int(ts("2024-01-02 12:00:00").timestamp() * 1000)
    marks = [{"market": "AAA", "timestamp": ts(when), "mark_price": Decimal(price)} for when, price in (
        ("2024-01-01 09:00:00", 50), ("2024-01-02 12:00:00", 100), ("2024-01-02 12:01:00", 500))]
    rows = [position(2, "long", 1, noon, 97.0), position(2, "short", -2, noon, 97.0),
            position(2, "far", 3, noon, 20.0), position(2, "none", 4, noon)]
    found = liquidation_distance(frame(spark, "perp_positions", rows), frame(spark, "mark_prices", marks)).collect()
    assert {(r.distance_bucket, r.positions, r.open_notional_usd) for r in found} == {
        ("0-5%", 1, 10), ("past", 1, 20), ("50%+", 1, 30), ("unknown", 1, 40)}


def rate(when, value, market="AAA", **extra):
    return {"market": market, "dex": "core", "timestamp": ts(when), "funding_rate": Decimal(str(value)),
            "date": ts(when).date(), **extra}


def test_funding_changes_are_split_into_rates_and_positions(spark):
    snapshots = [position(1, "a", 10), position(1, "a", 10), position(1, "b", -1), position(3, "a", 20), position(3, "c", 10)]
    rates = [rate("2024-01-01 01:00:00", 0.01), rate("2024-01-01 02:00:00", 0.03),
             rate("2024-01-01 02:00:00", 0.03, date=dt.date(2024, 1, 2)),  # delivered again
             rate("2024-01-03 23:00:00", 0.01)]
    found = {r.side: r for r in funding_attribution(
        frame(spark, "perp_positions", snapshots), frame(spark, "funding_rates", rates)).collect()}
    assert len(found) == 2 and found["long"].previous_date == dt.date(2024, 1, 1)
    # Long: 100 at 0.48 a day before, 300 at 0.24 now.  The short of 10 was closed.
    amounts = {side: [round(x, 9) for x in (r.notional_usd, r.funding_usd, r.change_usd, r.rate_effect_usd,
                                            r.position_effect_usd)] for side, r in found.items()}
    assert amounts == {"long": [300, 72, 24, -48, 72], "short": [0, 0, 4.8, 1.2, 3.6]}
    assert all(abs(r.rate_effect_usd + r.position_effect_usd - r.change_usd) < 1e-9 for r in found.values())


def test_funding_without_a_rate_is_unknown(spark):
    snapshots = [position(1, "a", 10), position(2, "a", 10)]
    [row] = funding_attribution(frame(spark, "perp_positions", snapshots), frame(
        spark, "funding_rates", [rate("2024-01-02 01:00:00", 0.01)])).collect()
    assert abs(row.funding_usd - 24) < 1e-9 and row.change_usd is None and row.rate_effect_usd is None


def test_statement_charges_the_position_held_at_each_funding_time(spark):
    def at(hour):
        return int(ts(f"2024-01-01 {hour:02}:00:00").timestamp() * 1000)

    snapshots = [position(1, "a", 10, at(2)), position(2, "a", 10, at(2)),  # one capture in two folders
                 position(1, "b", 1, at(5)), position(1, "late", 7, at(23))]
    rates = [rate("2024-01-01 01:00:00", 9), rate("2024-01-01 02:00:00", 0.1), rate("2024-01-01 04:00:00", 0.1),
             rate("2024-01-01 05:00:00", -0.5), rate("2024-01-01 06:00:00", 9, market="BBB")]
    fills = [fill(1, "2024-01-01 10:00:00", "AAA", 10, 1, "a", "buy", 7, 2, True),
             fill(1, "2024-01-01 10:00:00", "AAA", 10, 1, "a", "buy", 7, 2, True, date=dt.date(2024, 1, 2)),
             fill(2, "2024-01-02 10:00:00", "AAA", 10, 1, "a", "buy", -1, 0, True)]
    found = trader_statement(frame(spark, "fills", fills), frame(spark, "perp_positions", snapshots),
                             frame(spark, "funding_rates", rates)).collect()
    assert {(r.date.day, r.trader): (r.fills, r.realized_pnl, r.fees, round(r.funding_paid, 9), round(r.net_pnl, 9))
            for r in found} == {(1, "a"): (1, 7, 2, 20, -15), (1, "b"): (0, 0, 0, -5, 5), (2, "a"): (1, -1, 0, 0, -1)}


def test_value_at_risk_applies_every_past_day(spark):
    prices = {1: 100, 2: 110, 3: 99, 5: 49.5}  # +10 %, -10 %, no mark, -50 %
    marks = [{"market": "AAA", "timestamp": ts(f"2024-01-0{day} 10:00:00"), "mark_price": Decimal(str(price))}
             for day, price in prices.items()]
    marks.append({"market": "AAA", "timestamp": ts("2024-01-01 09:00:00"), "mark_price": Decimal(7)})
    snapshots = frame(spark, "perp_positions", [position(1, "old", 5), position(2, "long", 10), position(2, "short", -10),
                                                {**position(2, "long", 1), "market": "NEW"}])
    found = {r.user: r for r in value_at_risk(snapshots, frame(spark, "mark_prices", marks), tail=0.3).collect()}
    assert set(found) == {"long", "short"}
    long, short = found["long"], found["short"]  # the two worst of four days count
    assert (long.positions, long.gross_notional_usd, long.scenarios, long.worst_day) == (2, 110, 4, dt.date(2024, 1, 5))
    assert [round(x, 9) for x in (long.var_95_usd, long.expected_shortfall_usd, long.worst_loss_usd)] == [10, 30, 50]
    assert [round(x, 9) for x in (short.var_95_usd, short.expected_shortfall_usd, short.worst_loss_usd)] == [0, 5, 10]
    [row] = value_at_risk(snapshots, frame(spark, "mark_prices", []), tail=0.3).where("user = 'long'").collect()
    assert (row.positions, row.scenarios, row.var_95_usd, row.worst_day) == (2, 0, None, None)


def test_reconcile_candles_counts_each_fault(spark):
    def bar(when, low, high, volume, day=1):
        return {"dex": "core", "coin": "AAA", "timestamp": ts(when), "low": Decimal(low), "high": Decimal(high),
                "volume": Decimal(volume), "date": dt.date(2024, 1, day)}

    fills = [fill(1, "2024-01-01 10:00:00.100", "AAA", 10, 1, "a", "buy", 0, 0, True),
             fill(2, "2024-01-01 10:00:00.900", "AAA", 12, 2, "a", "buy", 0, 0, True),  # above the bar
             fill(3, "2024-01-01 10:00:01", "AAA", 10, 4, "a", "buy", 0, 0, True),  # no bar
             fill(3, "2024-01-01 10:00:01", "AAA", 10, 4, "a", "buy", 0, 0, True, date=dt.date(2024, 1, 2)),
             fill(4, "2024-01-01 10:00:02", "AAA", 10, 8, "b", "sell", 0, 0, False)]  # a maker's side
    candles = [bar("2024-01-01 10:00:00", 9, 11, 3), bar("2024-01-01 10:00:00", 9, 11, 3, day=2),
               bar("2024-01-01 10:00:02", 9, 11, 8)]
    [row] = reconcile_candles(frame(spark, "fills", fills), frame(spark, "candles", candles)).collect()
    assert tuple(row) == (dt.date(2024, 1, 1), "core", "AAA", 3, 2, 1, 1, 1, 7, 11)
