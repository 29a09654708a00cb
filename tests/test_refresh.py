"""The daily refresh keeps its tables, loads only new fills and can be repeated."""

from __future__ import annotations

import datetime as dt

from builders import G1_TRADES, frame
from tidemark.plans import dashboard


def lake(spark, path: str) -> str:
    """A small made-up lake: five trades on four days and no positions."""
    frame(spark, "fills", G1_TRADES).write.parquet(f"{path}/fills.parquet")
    frame(spark, "perp_positions", []).write.parquet(f"{path}/perp_positions.parquet")
    return path


def test_dashboard_range_ends_where_asked(spark, scratch):
    root = lake(spark, f"{scratch}/lake")
    active = dashboard.daily_active_traders(spark, root, end="2024-01-08", days=7).collect()
    assert {tuple(r) for r in active} == {(dt.date(2024, 1, 1), 2), (dt.date(2024, 1, 7), 2)}
    assert dashboard.daily_active_traders(spark, root, dex="none").count() == 0


def test_shares_of_every_measure(spark, scratch):
    rows = dashboard.measure_shares(spark, lake(spark, f"{scratch}/lake")).collect()
    share = {(r["dimension"], r["group_value"], r["measure"]): (r["value"], r["percent_of_total"]) for r in rows}
    # AAA: trades 1, 2 and 4 of a, b and c; BBB: trades 3 and 5 of a, b, c and d.
    assert share["base_symbol", "AAA", "total_trades"] == (6, 0.6)
    assert share["base_symbol", "AAA", "unique_traders"] == (3, 0.75)
    assert share["base_symbol", "BBB", "unique_traders"] == (4, 1)
    # b lost 100 and c exactly 1,000; a and d lost nothing.
    assert share["pnl_cohort", "-1k to 0", "trader_count"] == (2, 0.5)
    assert share["cohort_week", "2024-01-22", "retained_traders"][0] == 1
    assert not {"avg_trade_size", "taker_ratio", "avg_retention_rate"} & {r["measure"] for r in rows}
