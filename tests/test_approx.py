"""Approximate queries stay within their stated error of the exact answers."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tidemark.plans import dashboard, positions
from tidemark.plans.common import staged
from tidemark.plans.positions import _staged as staged_positions


@pytest.fixture(params=["sf0.01", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_approx_daily_active_traders(spark, root):
    got = {(r.trade_date, r.base_symbol): r.approx_traders
           for r in dashboard.approx_daily_active_traders(spark, root).collect()}
    exact = {(r.trade_date, r.base_symbol): r.n for r in staged(spark, root).groupBy(
        "trade_date", "base_symbol").agg(F.count_distinct("trader").alias("n")).collect()}
    assert got.keys() == exact.keys()
    close = sum(abs(got[k] - n) <= 0.05 * n for k, n in exact.items())
    assert close >= 0.95 * len(exact) and min(got.values()) >= 1


def _rank_ok(values: list, value, q: float) -> bool:
    """Some 1-based rank of ``value`` among sorted ``values`` lies within the allowed error."""
    n = len(values)
    ranks = [i + 1 for i, v in enumerate(sorted(values)) if v == value]
    return any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks)


def test_approx_median_leverage(spark, root):
    groups = defaultdict(list)
    for r in staged_positions(spark, root, None).select("snapshot_date", "market", "leverage").collect():
        groups[(r.snapshot_date, r.market)].append(r.leverage)
    rows = positions.approx_median_leverage(spark, root).collect()
    assert {(r.date, r.market) for r in rows} == set(groups)
    for r in rows:
        values = groups[(r.date, r.market)]
        assert r.positions == len(values)
        assert _rank_ok(values, r.p50_leverage, 0.5) and _rank_ok(values, r.p90_leverage, 0.9)


def test_approx_volume_percentile_bounds(spark, root):
    totals = sorted(r.v for r in staged(spark, root).groupBy("trader").agg(
        F.sum("volume_usd").alias("v")).collect())
    rows = sorted(dashboard.approx_volume_percentile_bounds(spark, root).collect(), key=lambda r: r.p)
    assert [r.p for r in rows] == list(range(1, 100))
    assert all(r.traders == len(totals) for r in rows)
    cuts = [r.cut_volume for r in rows]
    assert cuts == sorted(cuts)
    for r in rows:
        assert _rank_ok(totals, r.cut_volume, r.p / 100)
