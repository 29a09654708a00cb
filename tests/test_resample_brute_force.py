"""Resampling against a plain-Python version on made-up bars with ties, copies and disorder."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from builders import UTC, frame
from conftest import assert_same_rows
from tidemark.operators.candles import resample_candles


def _made_up_bars(seed: int, n: int) -> list[dict]:
    # Made-up candles: a few markets, second-level times with repeats, exact copies, any order.
    rnd = random.Random(seed)
    start = dt.datetime(2024, 1, 1, tzinfo=UTC)
    rows = []
    for _ in range(n):
        o, c = (Decimal(rnd.randint(900, 1100)) / 10 for _ in range(2))
        hi = max(o, c) + Decimal(rnd.randint(0, 20)) / 10
        lo = min(o, c) - Decimal(rnd.randint(0, 20)) / 10
        v = Decimal(rnd.randint(1, 50)) / 4
        rows.append({"coin": rnd.choice(["AAA", "BBB", "kilo:CCC"]), "dex": rnd.choice(["core", "kilo"]),
                     "asset_class": "perp", "base_symbol": "X", "quote_symbol": "USDX",
                     "timestamp": start + dt.timedelta(seconds=rnd.randint(0, 7200)),
                     "open": o, "high": hi, "low": lo, "close": c, "volume": v, "volume_quote": v * c,
                     "trade_count": rnd.randint(1, 9), "date": dt.date(2024, 1, 1)})
    rows += [dict(r) for r in rnd.sample(rows, n // 10)]
    rnd.shuffle(rows)
    return rows


def _brute_force(rows: list[dict], seconds: int) -> list[tuple]:
    groups: dict[tuple, list[dict]] = {}
    for r in rows:
        epoch = int(r["timestamp"].timestamp())
        bucket = dt.datetime.fromtimestamp(epoch - epoch % seconds, UTC).replace(tzinfo=None)
        groups.setdefault((r["dex"], r["coin"], bucket), []).append(r)
    out = []
    for (dex, coin, bucket), rs in groups.items():
        first_t = min(r["timestamp"] for r in rs)
        last_t = max(r["timestamp"] for r in rs)
        out.append((dex, coin, bucket,
                    min(r["open"] for r in rs if r["timestamp"] == first_t),
                    max(r["high"] for r in rs), min(r["low"] for r in rs),
                    min(r["close"] for r in rs if r["timestamp"] == last_t),
                    sum(r["volume"] for r in rs), sum(r["volume_quote"] for r in rs),
                    sum(r["trade_count"] for r in rs)))
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_resample_equals_brute_force_and_composes(spark, seed):
    rows = _made_up_bars(seed, 1500)
    bars = frame(spark, "candles", rows)
    for seconds in (60, 900, 3600):
        assert_same_rows(resample_candles(bars, seconds).collect(), _brute_force(rows, seconds), rel=1e-12)
    two_step = resample_candles(resample_candles(bars, 60), 3600, time_col="bucket_start")
    assert_same_rows(two_step.collect(), _brute_force(rows, 3600), rel=1e-12)
